"""Exact quantiles for groups of any size.

Spark's exact ``percentile`` buffers every distinct value of a group in one task. For large groups,
a quantile sketch first finds a narrow bracket that is guaranteed to contain the quantile. Values
are then clamped to its bounds. This preserves their order, and therefore the exact result, while
only the few distinct values inside the bracket need to be buffered.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    percentile,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from leadsieve.functions.arrays import double_array_literal
from leadsieve.operators.joins import lookup
from leadsieve.operators.ranking import get_max_count
from leadsieve.session import materialize

MAX_COLLECTED_VALUES = 100_000

# Each pass splits a bracket into this many steps, with boundaries accurate to a tenth of a step,
# and keeps at most ``_KEPT_STEPS`` of them.
_STEPS = 1000
_KEPT_STEPS = 6


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    max_values: int = MAX_COLLECTED_VALUES,
) -> DataFrame:
    """Return one row per group that has non-null values, with one column per named quantile.

    Quantile q is linearly interpolated at position q * (n - 1). Null keys form their own group.
    ``df`` is scanned more than once, so it should be materialized.
    """
    values = df.filter(isnotnull(column)).select(
        struct(*group_cols).alias("group"), col(column).cast("double").alias("value")
    )
    group_sizes = values.groupBy("group").count()
    bracket_size = get_max_count(group_sizes, "count")
    if bracket_size <= max_values:
        quantile_exprs = [
            percentile("value", q).alias(name) for name, q in quantiles.items()
        ]
        return (
            values.groupBy("group").agg(*quantile_exprs).select("group.*", *quantiles)
        )

    exploded_q = explode(lit(sorted({float(q) for q in quantiles.values()}))).alias("q")
    brackets = group_sizes.filter(col("count") > max_values).select(
        "group",
        exploded_q,
        lit(float("-inf")).alias("low"),
        lit(float("inf")).alias("high"),
    )
    while bracket_size > max_values:
        brackets = materialize(_narrow_brackets(brackets, values))
        bracket_size = bracket_size * _KEPT_STEPS // _STEPS

    clamped = least(greatest("value", "low"), "high")
    quantile_exprs = [
        percentile(when(col("q") == q, clamped), q).alias(name)
        for name, q in quantiles.items()
    ]
    bracketed = lookup(values.select("*", exploded_q), brackets, ["group", "q"])
    return bracketed.groupBy("group").agg(*quantile_exprs).select("group.*", *quantiles)


def _narrow_brackets(brackets: DataFrame, values: DataFrame) -> DataFrame:
    """Narrow each bracket to the steps around its quantile, with a one-step margin on each side."""
    value = col("value")
    low = col("low")
    high = col("high")
    in_bracket = (value > low) & (value < high)
    grid = double_array_literal(step / _STEPS for step in range(_STEPS + 1))
    bracket_stats = (
        lookup(values, brackets, "group", "inner")
        .groupBy(brackets.columns)
        .agg(
            count("*").alias("size"),
            count_if(value <= low).alias("below"),
            count_if(in_bracket).alias("inside"),
            percentile_approx(when(in_bracket, value), grid, 10 * _STEPS).alias(
                "marks"
            ),
        )
    )
    position = col("q") * (col("size") - 1) - col("below")
    steps_per_value = try_divide(lit(_STEPS), "inside")
    low_index = least(floor((position - 1) * steps_per_value) - 1, lit(_STEPS))
    high_index = greatest(ceil((position + 2) * steps_per_value) + 1, lit(0))
    return bracket_stats.select(
        "group",
        "q",
        coalesce(get("marks", low_index.try_cast("int")), low).alias("low"),
        coalesce(get("marks", high_index.try_cast("int")), high).alias("high"),
    )
