"""Aggregates whose results do not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_distinct,
    isnull,
    lit,
    struct,
    try_sum,
    when,
)

_EXACT_DECIMAL_TYPE = "decimal(38,18)"
_EXACT_DECIMAL_LIMIT = 1e20


def min_row(*columns: str) -> Column:
    """Return the group's minimum row by ``columns``, nulls last, as a struct with those fields."""
    fields = []
    for name in columns:
        fields += [isnull(name).alias(f"no_{name}"), name]
    return F.min(struct(*fields))


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0))


def deterministic_sum(amount: Column) -> Column:
    """Sum doubles like ``sum_or_zero``, with a result that is reproducible across runs.

    Floating-point addition is order-dependent, so a total close to a threshold could fall on
    either side of it. Summing as decimals avoids this; only sums outside the decimal range fall
    back to floating point.
    """
    exact_sum = try_sum(amount.try_cast(_EXACT_DECIMAL_TYPE)).cast("double")
    return coalesce(
        when(F.max(F.abs(amount)) < _EXACT_DECIMAL_LIMIT, exact_sum),
        sum_or_zero(amount),
    )


def count_distinct_with_null(column: Column | str) -> Column:
    """Count distinct values, including null."""
    return count_distinct(struct(column))


def ratio_or_null(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return when(denominator > 0, numerator / denominator)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 if either input is null or the denominator is not positive."""
    return coalesce(ratio_or_null(numerator, denominator), lit(0.0))
