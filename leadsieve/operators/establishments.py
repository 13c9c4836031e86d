"""Build the processed base: one scored and enriched row per establishment with billing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_if,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from leadsieve.functions.aggregates import sum_or_zero
from leadsieve.operators.consolidation import SITE_KEY
from leadsieve.operators.joins import lookup
from leadsieve.operators.quantiles import exact_quantiles
from leadsieve.operators.scoring import COPIES, ESTABLISHMENT, score_histories
from leadsieve.rules import DEFAULT_RULES, Rules
from leadsieve.session import materialize

_ACTIVITY = "actividad_economica"


def _weighted_sum(amount: Column) -> Column:
    return sum_or_zero(amount * col(COPIES))


def score_establishments(
    billed: DataFrame, profiles: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each establishment's totals, scores and profile; unusable histories get no estimate.

    ``billed`` and ``profiles`` come from ``leadsieve.operators.consolidation``. An id that moved
    between sites gets the site profile of its earliest month. Profiles are joined after scoring
    to avoid shuffling their string columns once per month.
    """
    ticket = col("ticket_promedio")
    ticket_count = F.sum(when(ticket.isNotNull(), col(COPIES)))
    scored = score_histories(
        billed,
        rules,
        also={
            "earliest": F.min(struct("periodo", *SITE_KEY)),
            "invoices": _weighted_sum(col("numero_facturas")),
            "ticket": _weighted_sum(ticket) / ticket_count,
            "ingreso_reportado": _weighted_sum(col("total_facturas")),
        },
    )
    with_site_key = scored.select(
        ESTABLISHMENT,
        *[f"earliest.{name}" for name in SITE_KEY],
        "num_periodos",
        col("invoices").alias("numero_facturas"),
        col("ticket").alias("ticket_promedio"),
        "precision",
        "ingreso_estimado",
        "ingreso_reportado",
    )
    return lookup(with_site_key, profiles, SITE_KEY)


def is_benchmark(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether an establishment's history is usable and has exactly one row per month."""
    return (col("num_periodos") == len(rules.months)) & (col("precision") > 0)


def with_median_income(
    df: DataFrame, scored: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``mediana``: the median income of the benchmark establishments in the row's activity.

    A null activity, or one without benchmarks, falls back to the median of all benchmarks.
    """
    activity = col(_ACTIVITY)
    rollup_keys = array_distinct(array(activity, lit(None)))
    incomes = scored.filter(is_benchmark(rules)).select(
        explode(rollup_keys).alias(_ACTIVITY), "ingreso_estimado"
    )
    medians = materialize(
        exact_quantiles(incomes, [_ACTIVITY], "ingreso_estimado", {"mediana": 0.5})
    )
    global_median = medians.filter(activity.isNull()).select("mediana").scalar()
    return lookup(df, medians, _ACTIVITY).withColumn(
        "mediana", coalesce("mediana", global_median)
    )


def impute_incomes(scored: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Impute the income of unusable histories with their activity's median; precision stays 0."""
    income = coalesce("ingreso_estimado", "mediana")
    with_medians = with_median_income(scored, scored, rules)
    return with_medians.withColumn("ingreso_estimado", income).drop("mediana")


def compute_activity_medians(
    scored: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each activity's monthly income for imputation, with benchmark and imputed counts."""
    counts = scored.groupBy(_ACTIVITY).agg(
        count_if(is_benchmark(rules)).alias("referencias"),
        count_if(col("precision") == 0).alias("imputados"),
    )
    return with_median_income(counts, scored, rules).select(
        *counts.columns,
        (isnull(_ACTIVITY) | (col("referencias") == 0)).alias("usa_global"),
        (col("mediana") / len(rules.months)).alias("mediana_ingreso_periodo"),
    )


def compute_uncorrected_incomes(billed: DataFrame) -> DataFrame:
    """Compute uncorrected income per establishment: as reported, and as ticket times invoices."""
    return billed.groupBy(ESTABLISHMENT).agg(
        F.sum(COPIES).alias("num_periodos"),
        _weighted_sum(col("total_facturas")).alias("ingreso_reportado"),
        _weighted_sum(col("ticket_promedio") * col("numero_facturas")).alias(
            "ingreso_por_ticket"
        ),
    )
