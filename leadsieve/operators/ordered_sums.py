"""Sequential summation of doubles in ascending order, for series too large for a single task.

Floating-point addition is not associative, so partial sums cannot be merged. Each running total is
instead accumulated over its series one bounded slice at a time.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from leadsieve.session import materialize, ship_module_to_executors

# Maximum number of distinct values of a series held by one task. Does not affect results.
SLICE_VALUES = 2**22
# Values that occur more often than this are added in closed form instead of being expanded.
_MAX_EXPANDED_COPIES = 64
_VALUES_PER_CHUNK = 2**14

ship_module_to_executors(__name__)


def with_ordered_totals(
    runs: DataFrame, ranked: DataFrame, max_rank: int, slice_values: int = SLICE_VALUES
) -> DataFrame:
    """Add the ``total`` of each run, defined by its ``series``, ``first`` position and ``length``.

    ``ranked`` has one row per distinct ``value`` of a series, with its ``rank``, frequency
    (``copies``) and prefix count (``count_before``). All values in a run must be positive.
    """
    runs = runs.withColumn("total", lit(0.0))
    for start_rank in range(0, max_rank + 1, slice_values):
        part = ranked.filter(
            col("rank").between(start_rank, start_rank + slice_values - 1)
        )
        part = part.select(
            col("series").alias("owner"), "value", "copies", "count_before"
        )
        cogrouped = runs.groupBy("series").cogroup(part.groupBy("owner"))
        runs = materialize(cogrouped.applyInArrow(_accumulate_totals, runs.schema))
    return runs


def add_in_order(total: float, values: np.ndarray, counts: np.ndarray) -> float:
    """Sequentially add the positive ``values`` to ``total``, repeating each by its count."""
    start = 0
    for frequent_idx in [
        *np.flatnonzero(counts > _MAX_EXPANDED_COPIES).tolist(),
        len(values),
    ]:
        for chunk_start in range(start, frequent_idx, _VALUES_PER_CHUNK):
            chunk = slice(
                chunk_start, min(chunk_start + _VALUES_PER_CHUNK, frequent_idx)
            )
            total = float(
                np.cumsum(np.append(total, np.repeat(values[chunk], counts[chunk])))[-1]
            )
        if frequent_idx < len(values):
            total = _add_repeatedly(
                total, float(values[frequent_idx]), int(counts[frequent_idx])
            )
        start = frequent_idx + 1
    return total


def _add_repeatedly(total: float, value: float, count: int) -> float:
    """Add ``value`` to ``total`` ``count`` times, with the same rounding as sequential addition.

    Between consecutive powers of two, every addition after the first has the same rounding error,
    so those additions can be replaced by one multiplication.
    """
    while count and math.isfinite(total):
        previous = total
        total = total + value
        count = count - 1
        exponent = math.frexp(total)[1]
        step = total + value - total
        if not step:
            break
        if (
            previous
            and math.frexp(previous)[1] == exponent == math.frexp(total + value)[1]
        ):
            lower_bound = math.ldexp(0.5, exponent)
            num_steps = min(
                count, max(0, int((lower_bound - (total - lower_bound)) / step) - 1)
            )
            total = total + num_steps * step
            count = count - num_steps
    return total


def _accumulate_totals(runs: pa.Table, part: pa.Table) -> pa.Table:
    part = part.sort_by("count_before")
    values = part["value"].to_numpy()
    starts = part["count_before"].to_numpy()
    ends = starts + part["copies"].to_numpy()
    totals = []
    columns = (runs[name].to_pylist() for name in ("first", "length", "total"))
    for first, length, total in zip(*columns):
        overlap = slice(
            ends.searchsorted(first, "right"), starts.searchsorted(first + length)
        )
        counts = np.minimum(ends[overlap], first + length) - np.maximum(
            starts[overlap], first
        )
        totals.append(add_in_order(total, values[overlap], counts))
    return runs.drop_columns("total").append_column(
        "total", pa.array(totals, pa.float64())
    )
