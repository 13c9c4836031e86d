"""Compute the stable average, an outlier-resistant estimate of a series' typical value.

In a sorted series, a run of two or more consecutive values is *stable* if its mean is positive and
all its values are within the tolerance of that mean. The stable average is the mean of the longest
stable run, with ties going to the lowest run. If no run is stable, it is the upper median.

This module handles series stored in a single array. For longer series, see
``leadsieve.operators.long_series``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    call_function,
    coalesce,
    get,
    greatest,
    lit,
    log2,
    nvl,
    rint,
    sequence,
    shiftright,
    struct,
    transform,
    when,
)

from leadsieve.functions.arrays import array_sum, let

# Maximum array size to search. The search is usually near-linear, but quadratic in the worst case.
MAX_ARRAY_VALUES = 1024
# Prefix sums are only worth their overhead for arrays larger than this.
_SMALL_ARRAY_SIZE = 24

# Pruning bounds are relaxed by this factor, which far exceeds any rounding error.
ROUNDING_MARGIN = 1 + 1e-9

# (minimum, maximum, sum, length, tolerance) -> whether the run is stable.
StabilityTest = Callable[[Column, Column, Column, Column, Column], Column]

_RUN_SCHEMA = "struct<length: bigint, average: double>"


def is_stable(
    low: Column, high: Column, total: Column, length: Column, tolerance: Column
) -> Column:
    """Check a sorted run's stability using doubles; its endpoints deviate most from the mean."""
    mean = total / length
    return (low > 0) & (greatest(mean - low, high - mean) <= mean * tolerance)


def is_exactly_stable(
    low: Column, high: Column, total: Column, length: Column, tolerance: Column
) -> Column:
    """Check a sorted integer run's stability without division, using a whole-percent tolerance."""
    tolerance_pct = rint(tolerance * 100).cast("int")
    max_scaled_deviation = greatest(total - low * length, high * length - total)
    return (low > 0) & (max_scaled_deviation * 100 <= total * tolerance_pct)


def max_spread_ratio(tolerance: Column) -> Column:
    """Return an upper bound on the max/min ratio of a stable run."""
    return (1 + tolerance) / (1 - tolerance) * ROUNDING_MARGIN


def longest_stable_run(
    values: Column,
    tolerance: Column,
    stability_test: StabilityTest = is_stable,
    element_type: str = "double",
) -> Column:
    """Return an ascending array's longest stable run as a struct of ``length`` and ``average``.

    If no run is stable, the length is 0 and the average is the upper median.

    Lengths are tried in descending order from the longest feasible one; the first or second
    usually succeeds. The full stability test sums a run's values in ascending order, so candidates
    are first pruned by their max/min ratio and approximate sum.
    """
    size = F.size(values)

    def find_longest_run(max_ratio: Column, prefix_sums: Column) -> Column:
        def evaluate_run(start: Column, length: Column) -> Column:
            low = get(values, start)
            high = get(values, start + length - 1)
            approx_sum = get(prefix_sums, start + length) - get(prefix_sums, start)
            is_approx_stable = is_stable(
                low, high, approx_sum, length, tolerance + (ROUNDING_MARGIN - 1)
            )
            is_candidate = (high < low * max_ratio) & (
                prefix_sums.isNull() | is_approx_stable
            )

            def build_run_if_stable(total: Column) -> Column:
                passes = stability_test(low, high, total, length, tolerance)
                return when(passes, _run_struct(length, total / length))

            total = array_sum(F.slice(values, start + 1, length), element_type)
            return when(is_candidate, let(total, build_run_if_stable))

        def find_run_of_length(length: Column) -> Column:
            starts = sequence(lit(0), size - length)
            return _find_first_run(starts, lambda start: evaluate_run(start, length))

        def search_lengths_descending(max_length: Column) -> Column:
            return when(
                max_length > 1,
                _find_first_run(sequence(max_length, lit(2)), find_run_of_length),
            )

        return let(
            _max_run_length_within_spread(values, max_ratio), search_lengths_descending
        )

    prefix_sums_expr = when(size > _SMALL_ARRAY_SIZE, _prefix_sums(values))
    longest_run = let(
        max_spread_ratio(tolerance),
        lambda max_ratio: let(
            prefix_sums_expr,
            lambda prefix_sums: find_longest_run(max_ratio, prefix_sums),
        ),
    )
    return coalesce(longest_run, _run_struct(lit(0), get(values, shiftright(size, 1))))


def _prefix_sums(values: Column) -> Column:
    """Return the prefix sums of an array with a leading 0, counting only positive values.

    Each pass doubles the offset (a Hillis-Steele scan) to avoid copying the array once per value.
    """

    def scan_step(sums: Column, exponent: Column) -> Column:
        offset = call_function("shiftleft", lit(1), exponent)
        return transform(
            sums, lambda value, i: nvl(value + get(sums, i - offset), value)
        )

    non_negative = transform(values, lambda value: greatest(value, lit(0.0)))
    exponents = sequence(lit(0), log2(F.size(values)).cast("int"))
    return array_prepend(aggregate(exponents, non_negative, scan_step), 0.0)


def _run_struct(length: Column, average: Column) -> Column:
    return struct(
        length.cast("bigint").alias("length"), average.cast("double").alias("average")
    )


def _find_first_run(candidates: Column, evaluate: Callable[[Column], Column]) -> Column:
    """Return the first non-null result of ``evaluate``, skipping the remaining candidates."""
    null_run = lit(None).cast(_RUN_SCHEMA)
    return aggregate(
        candidates, null_run, lambda acc, candidate: coalesce(acc, evaluate(candidate))
    )


def _max_run_length_within_spread(values: Column, max_ratio: Column) -> Column:
    """Return the length of the longest run whose maximum is below ``max_ratio`` times its minimum.

    Uses a single-pass sliding window that grows when the next value fits and never shrinks.
    """

    def is_within_spread(start: Column | int, end: Column) -> Column:
        return get(values, end) < get(values, start) * max_ratio

    def expand_window(width: Column, end: Column) -> Column:
        return when(is_within_spread(end - width, end), width + 1).otherwise(width)

    size = F.size(values)
    max_width = aggregate(sequence(lit(0), size - 1), lit(0), expand_window)
    return when(is_within_spread(0, size - 1), size).otherwise(max_width)
