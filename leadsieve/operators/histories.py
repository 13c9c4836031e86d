"""Billing history analysis: corrected months, gaps, completeness and daily sales."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    rint,
    sequence,
    sort_array,
    when,
)

from leadsieve.functions.months import has_month, count_months, month_bitmask, in_months
from leadsieve.functions.stability import (
    MAX_ARRAY_VALUES,
    is_exactly_stable,
    longest_stable_run,
)
from leadsieve.operators.joins import lookup
from leadsieve.operators.long_series import find_longest_stable_runs
from leadsieve.operators.scoring import (
    ESTABLISHMENT,
    MEASURES,
    is_low_month,
    score_histories,
)
from leadsieve.rules import BILLING_MONTHS, DEFAULT_RULES, Months, Rules
from leadsieve.session import materialize

SWEEP_PERCENTAGES = (5, 10, 20, 30, 50)

# Daily cents limit that keeps the exact stability test on a full array from overflowing a bigint.
_MAX_ARRAY_CENTS = 2**62 // (100 * MAX_ARRAY_VALUES)


def filter_history_rows(
    billing: DataFrame, months: Months = BILLING_MONTHS
) -> DataFrame:
    """Return the billing rows in the given months that have a non-null establishment ID."""
    in_scope = billing.filter(in_months(months) & isnotnull(ESTABLISHMENT))
    return in_scope.select(ESTABLISHMENT, "periodo", *MEASURES)


def find_corrected_months(
    billing: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the reported and corrected amounts of rows that the income estimate adjusts upward."""
    history = filter_history_rows(billing, rules.months)
    corrections = score_histories(history, rules).select(
        ESTABLISHMENT,
        "tolerancia",
        when(col("meses_corregidos") > 0, col("promedio_total")).alias(
            "promedio_total"
        ),
    )
    return (
        lookup(history, materialize(corrections), ESTABLISHMENT, "inner")
        .filter(is_low_month(col("total_facturas")))
        .select(
            ESTABLISHMENT,
            "periodo",
            col("total_facturas").alias("total_reportado"),
            col("promedio_total").alias("total_corregido"),
        )
    )


def sweep_tolerances(
    billing: DataFrame,
    percentages: Sequence[int] = SWEEP_PERCENTAGES,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Summarize precision levels and income per tolerance, aggregating the histories only once."""
    tolerances = [pct / 100 for pct in percentages]
    scored = score_histories(
        filter_history_rows(billing, rules.months), rules, tolerances=tolerances
    )
    tolerance_pct = rint(col("tolerancia") * 100).cast("int").alias("tolerancia_pct")
    return scored.groupBy(tolerance_pct, "precision").agg(
        F.count("*").alias("establecimientos"),
        F.sum("meses_corregidos").alias("meses_corregidos"),
        F.sum("ingreso_estimado").alias("ingreso_estimado"),
    )


def find_month_gaps(billing: DataFrame, months: Months = BILLING_MONTHS) -> DataFrame:
    """Return each run of missing billing months, labelled as leading, interior or trailing."""
    history = filter_history_rows(billing, months)
    month_masks = history.groupBy(ESTABLISHMENT).agg(
        month_bitmask(months).alias("present")
    )

    def is_missing(index: Column) -> Column:
        return index.between(0, len(months) - 1) & ~has_month(col("present"), index)

    def find_gap_boundaries(offset: int) -> Column:
        indices = sequence(lit(0), lit(len(months) - 1))
        return F.filter(indices, lambda i: is_missing(i) & ~is_missing(i + offset))

    gaps = arrays_zip(find_gap_boundaries(-1), find_gap_boundaries(1))
    first = col("first")
    last = col("last")
    labels = lit(months.labels)
    gap_type = (
        when(first == 0, "inicio")
        .when(last == len(months) - 1, "fin")
        .otherwise("intermedio")
    )
    return (
        month_masks.filter(count_months(col("present")) < len(months))
        .select(ESTABLISHMENT, inline(gaps).alias("first", "last"))
        .select(
            ESTABLISHMENT,
            get(labels, first).alias("desde"),
            get(labels, last).alias("hasta"),
            (last - first + 1).alias("meses"),
            gap_type.alias("tipo"),
        )
    )


def split_by_completeness(
    billing: DataFrame, months: Months = BILLING_MONTHS
) -> DataFrame:
    """Flag establishments whose count of non-zero (month, measure) cells meets a threshold.

    The threshold is computed from the histogram of counts, which has at most three rows per month.
    """
    nonzero_counts = [
        count_months(month_bitmask(months, col(measure) != 0)) for measure in MEASURES
    ]
    grouped = filter_history_rows(billing, months).groupBy(ESTABLISHMENT)
    cell_counts = materialize(grouped.agg(sum(nonzero_counts).alias("celdas")))
    threshold = float(
        find_intermeans_threshold(dict(cell_counts.groupBy("celdas").count().collect()))
    )
    return cell_counts.withColumns(
        {"umbral": lit(threshold), "seleccionado": col("celdas") >= threshold}
    )


def find_intermeans_threshold(histogram: Mapping[int, int]) -> Fraction:
    """Compute the iterative intermeans (ISODATA) threshold of a histogram.

    Start at the overall mean and move to the midpoint of the two class means until convergence.
    """

    def weighted_mean(values: Sequence[int]) -> Fraction:
        count = sum(histogram[value] for value in values)
        return Fraction(sum(value * histogram[value] for value in values), count or 1)

    threshold, previous = weighted_mean(list(histogram)), None
    while threshold != previous:
        previous = threshold
        if below := [value for value in histogram if value < threshold]:
            threshold = (
                weighted_mean(below)
                + weighted_mean([v for v in histogram if v >= threshold])
            ) / 2
    return threshold


def estimate_daily_sales(
    invoices: DataFrame,
    tolerance_pct: int = 20,
    max_array_values: int = MAX_ARRAY_VALUES,
) -> DataFrame:
    """Compute each establishment's stable daily average, testing stability exactly in cents.

    ``invoices`` must be clean invoices. Their dates lie within one century, which bounds each
    establishment's array of daily totals. Arrays that are too long to search quickly, or that
    could overflow a bigint, are exploded and fall back to a distributed search.
    """
    daily_totals = invoices.groupBy(ESTABLISHMENT, "fecha").agg(
        (F.sum("total") * 100).cast("decimal(26,0)").alias("cents")
    )
    series = daily_totals.groupBy(ESTABLISHMENT).agg(
        F.count("*").alias("dias"),
        F.max(F.abs("cents")).alias("largest"),
        collect_list("cents").alias("cents"),
    )
    fits_in_array = (col("dias") <= max_array_values) & (
        col("largest") <= _MAX_ARRAY_CENTS
    )
    tolerance = tolerance_pct / 100
    sorted_cents = when(fits_in_array, sort_array(col("cents").cast("array<bigint>")))
    run = longest_stable_run(
        col("ascending"), lit(tolerance), is_exactly_stable, "bigint"
    )
    array_results = materialize(
        series.withColumn("ascending", sorted_cents).select(
            ESTABLISHMENT,
            "dias",
            when(fits_in_array, run).alias("run"),
            when(~fits_in_array, col("cents")).alias("pending"),
        )
    )

    runs = array_results.filter(isnotnull("run")).select(ESTABLISHMENT, "dias", "run.*")
    pending = array_results.select(
        col(ESTABLISHMENT).alias("series"),
        explode("pending").alias("value"),
        lit(1).alias("copies"),
    )
    if not pending.isEmpty():
        fallback_runs = find_longest_stable_runs(
            pending, [tolerance], is_exactly_stable
        )
        runs = runs.union(fallback_runs.select("series", "size", "length", "average"))
    return runs.select(
        ESTABLISHMENT,
        "dias",
        col("length").alias("dias_estables"),
        (col("average") / 100).alias("promedio_diario"),
    )
