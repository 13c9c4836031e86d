"""Score each establishment's billing history and estimate its income.

``calidad`` is 0 if any measure is ever null or zero, 1 if any value is outside the tolerance
around its measure's stable average, and 2 otherwise. ``precision`` adds completeness: 0 unusable,
1 incomplete, 2 complete but unstable, 3 complete and stable. Income is the sum of the monthly
amounts with low outliers replaced by the stable average; it is null for unusable histories.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    array_repeat,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from leadsieve.functions.arrays import array_sum
from leadsieve.functions.stability import (
    MAX_ARRAY_VALUES,
    longest_stable_run,
    max_spread_ratio,
)
from leadsieve.operators.joins import lookup, split_off_hot_keys
from leadsieve.operators.long_series import find_longest_stable_runs
from leadsieve.rules import DEFAULT_RULES, Rules
from leadsieve.session import materialize

ESTABLISHMENT = "id_establecimiento"
# Frequency weight of a billing row. Defaults to 1 when the column is absent.
COPIES = "copies"
# Maps each billing measure to its stable average column.
MEASURES = {
    "numero_facturas": "promedio_facturas",
    "total_facturas": "promedio_total",
    "ticket_promedio": "promedio_ticket",
}


def score_histories(
    billing: DataFrame,
    rules: Rules = DEFAULT_RULES,
    *,
    also: Mapping[str, Column] | None = None,
    tolerances: Sequence[float] | None = None,
    all_averages: bool = False,
    max_array_values: int = MAX_ARRAY_VALUES,
) -> DataFrame:
    """Score billing rows, already filtered to the target months, per establishment and tolerance.

    The result has ``tolerancia``, ``num_periodos``, ``calidad``, ``precision``,
    ``ingreso_estimado``, ``meses_corregidos`` and, for usable histories, ``promedio_total``.
    ``all_averages`` includes all three stable averages for every history. ``also`` specifies extra
    aggregates to compute in the same pass; ``tolerances`` overrides ``rules.tolerance``.

    History lengths are counted first. Short histories are collected into arrays with one shuffle;
    those longer than ``max_array_values`` use a distributed search.
    """
    tolerances = list(tolerances or [rules.tolerance])
    billing = billing.filter(isnotnull(ESTABLISHMENT))
    is_weighted = COPIES in billing.columns
    if not is_weighted:
        billing = billing.withColumn(COPIES, lit(1))
    period_count = F.sum(COPIES).alias("num_periodos")
    agg_exprs = [
        period_count,
        *(expr.alias(name) for name, expr in (also or {}).items()),
    ]

    def collect_and_score(histories: DataFrame) -> DataFrame:
        # Partial aggregation doesn't shrink the data, and rows shuffle faster than short arrays.
        histories = histories.repartition(ESTABLISHMENT)
        if is_weighted:
            ones = array_repeat(lit(1), col(COPIES).cast("int"))
            histories = histories.withColumn(COPIES, explode(ones))
        arrays = [
            sort_array(collect_list(measure)).alias(measure) for measure in MEASURES
        ]
        collected = histories.groupBy(ESTABLISHMENT).agg(*agg_exprs, *arrays)
        return score_arrays(collected, rules, tolerances, all_averages)

    short_df, long_df = split_off_hot_keys(
        billing, [ESTABLISHMENT], period_count, max_array_values
    )
    if long_df is None:
        return collect_and_score(short_df)
    analyzed = _analyze_long_histories(long_df, agg_exprs, tolerances)
    return collect_and_score(short_df).unionByName(
        _grade_histories(analyzed, rules, all_averages)
    )


def score_arrays(
    histories: DataFrame,
    rules: Rules = DEFAULT_RULES,
    tolerances: Sequence[float] | None = None,
    all_averages: bool = False,
) -> DataFrame:
    """Score rows that have ``num_periodos`` and an ascending array of non-null values per measure.

    This triggers no shuffle or action, so it also works on streaming DataFrames.
    """
    tolerance = col("tolerancia")
    amounts = col("total_facturas")
    max_spread = max_spread_ratio(tolerance)

    def has_null_or_zero(measure: str) -> Column:
        return (size(measure) < col("num_periodos")) | array_contains(measure, 0.0)

    def exceeds_max_spread(measure: str) -> Column:
        return array_max(measure) > array_min(measure) * max_spread

    def has_outliers(measure: str) -> Column:
        return _exceeds_tolerance(
            array_min(measure), array_max(measure), col(MEASURES[measure])
        )

    def values_to_average(measure: str) -> Column:
        # A history that exceeds the maximum spread is unstable regardless of its averages.
        is_needed = ~col("unusable") & (
            ~col("too_wide") | (measure == "total_facturas")
        )
        return col(measure) if all_averages else when(is_needed, col(measure))

    def stable_average(values: Column) -> Column:
        return when(
            values.isNotNull(), longest_stable_run(values, tolerance)["average"]
        )

    low_month_count = when(
        is_low_month(get(amounts, 0)), size(F.filter(amounts, is_low_month))
    )
    imputed_count = col("meses_corregidos")
    imputed_amounts = concat(
        array_repeat("promedio_total", imputed_count),
        F.slice(amounts, imputed_count + 1, size(amounts)),
    )
    analyzed = (
        histories.withColumn(
            "tolerancia", _explode_tolerances(tolerances or [rules.tolerance])
        )
        .withColumns(
            {
                "unusable": _any_measure(has_null_or_zero),
                "too_wide": _any_measure(exceeds_max_spread),
            }
        )
        .withColumn(
            "averages",
            transform(array(*map(values_to_average, MEASURES)), stable_average),
        )
        .withColumns(
            {name: col("averages")[i] for i, name in enumerate(MEASURES.values())}
        )
        .withColumn("meses_corregidos", low_month_count.otherwise(0))
        .withColumns(
            {
                "unstable": col("too_wide") | _any_measure(has_outliers),
                "ingreso_estimado": array_sum(imputed_amounts),
            }
        )
    )
    return _grade_histories(
        analyzed.drop("averages", "too_wide", *MEASURES), rules, all_averages
    )


def is_low_month(amount: Column) -> Column:
    """Whether an amount is a low outlier, given the row's ``promedio_total`` and ``tolerancia``."""
    average = col("promedio_total")
    return (average > 0) & (amount < average * (1 - col("tolerancia")))


def _explode_tolerances(tolerances: Sequence[float]) -> Column:
    return explode(lit(list(tolerances))) if len(tolerances) > 1 else lit(tolerances[0])


def _exceeds_tolerance(min_value: Column, max_value: Column, average: Column) -> Column:
    tolerance = col("tolerancia")
    return (min_value < average * (1 - tolerance)) | (
        max_value > average * (1 + tolerance)
    )


def _any_measure(condition: Callable[[str], Column]) -> Column:
    return reduce(operator.or_, map(condition, MEASURES))


def _analyze_long_histories(
    billing: DataFrame, agg_exprs: Sequence[Column], tolerances: Sequence[float]
) -> DataFrame:
    """Compute stable averages for histories of any length, then compare each row against them."""
    values = billing.unpivot(
        [ESTABLISHMENT, COPIES], list(MEASURES), "measure", "value"
    ).select(struct(ESTABLISHMENT, "measure").alias("series"), "value", COPIES)
    pivot_exprs = [
        F.max(when(col("series.measure") == measure, col("average"))).alias(name)
        for measure, name in MEASURES.items()
    ]
    runs = find_longest_stable_runs(values.filter(isnotnull("value")), tolerances)
    averages = runs.groupBy(f"series.{ESTABLISHMENT}", "tolerancia").agg(*pivot_exprs)
    with_averages = lookup(
        billing.withColumn("tolerancia", _explode_tolerances(tolerances)),
        materialize(averages),
        [ESTABLISHMENT, "tolerancia"],
    )
    amount = col("total_facturas")
    weight = col(COPIES)
    imputed_amount = when(is_low_month(amount), col("promedio_total")).otherwise(amount)
    unusable = _any_measure(lambda name: coalesce(name, lit(0)) == 0)
    unstable = _any_measure(
        lambda name: _exceeds_tolerance(col(name), col(name), col(MEASURES[name]))
    )
    return with_averages.groupBy(ESTABLISHMENT, "tolerancia", *MEASURES.values()).agg(
        *agg_exprs,
        bool_or(unusable).alias("unusable"),
        bool_or(unstable).alias("unstable"),
        F.sum(imputed_amount * weight).alias("ingreso_estimado"),
        F.sum(when(is_low_month(amount), weight).otherwise(0)).alias(
            "meses_corregidos"
        ),
    )


def _grade_histories(
    analyzed: DataFrame, rules: Rules, all_averages: bool
) -> DataFrame:
    """Derive quality and precision levels, and null out the estimate for unusable histories."""
    unusable = col("unusable")
    unstable = col("unstable")
    incomplete = col("num_periodos") < len(rules.months)
    quality = when(unusable, 0).when(unstable, 1).otherwise(2)
    precision = when(unusable, 0).when(incomplete, 1).when(unstable, 2).otherwise(3)
    imputed_count = when(unusable, 0).otherwise(col("meses_corregidos"))
    unused_cols = () if all_averages else ("promedio_facturas", "promedio_ticket")
    return analyzed.withColumns(
        {
            "promedio_total": when(~unusable | all_averages, col("promedio_total")),
            "calidad": quality.cast("tinyint"),
            "precision": precision.cast("tinyint"),
            "ingreso_estimado": when(~unusable, col("ingreso_estimado")),
            "meses_corregidos": imputed_count.cast("bigint"),
        }
    ).drop("unusable", "unstable", *unused_cols)
