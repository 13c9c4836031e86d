"""Monthly billing trends by activity group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    isnotnull,
    lit,
    posexplode,
    when,
)

from leadsieve.functions.aggregates import ratio_or_null
from leadsieve.operators.consolidation import (
    SITE_KEY,
    filter_identified_billing,
    with_copy_counts,
)
from leadsieve.operators.joins import lookup
from leadsieve.operators.scoring import COPIES, ESTABLISHMENT
from leadsieve.rules import BILLING_MONTHS, Months

_GROUP = "tipo_actividad"


def compute_monthly_trend(
    general_info: DataFrame,
    billing: DataFrame,
    balances: DataFrame,
    activities: DataFrame,
    months: Months = BILLING_MONTHS,
) -> DataFrame:
    """Compute each group's consolidated monthly billing, monthly share and month-over-month ratio.

    Billing is first pivoted into one array of monthly amounts per site and id, with nulls for
    missing months. The joins and the establishment count then process each establishment once
    rather than once per month. The window functions run over one row per group and month.
    """
    amount = coalesce("total_facturas", lit(0.0))
    monthly_sums = [
        F.sum(when(col("periodo") == month, amount)) for month in months.labels
    ]
    site_billing = (
        filter_identified_billing(billing)
        .groupBy(*SITE_KEY, ESTABLISHMENT)
        .agg(_monthly_amounts_array(monthly_sums))
    )

    sites_with_group = lookup(general_info, activities, "actividad_economica")
    weighted_sums = [
        F.sum(col("amounts")[month] * col(COPIES)) for month in range(len(months))
    ]
    totals = (
        with_copy_counts(site_billing, sites_with_group, balances, by=[_GROUP])
        .groupBy(_GROUP, ESTABLISHMENT)
        .agg(_monthly_amounts_array(weighted_sums))
        .select(_GROUP, posexplode("amounts").alias("month", "amount"))
        .filter(isnotnull("amount"))
        .groupBy(_GROUP, "month")
        .agg(count("*").alias("establecimientos"), F.sum("amount").alias("monto"))
    )

    total = col("monto")
    month_window = Window.partitionBy("month")
    prev_month_window = Window.partitionBy(_GROUP).orderBy("month").rangeBetween(-1, -1)
    return totals.select(
        _GROUP,
        get(lit(months.labels), "month").alias("periodo"),
        "establecimientos",
        total,
        ratio_or_null(total, F.sum(total).over(month_window)).alias("proporcion"),
        ratio_or_null(total, F.sum(total).over(prev_month_window)).alias(
            "razon_mes_anterior"
        ),
    )


def _monthly_amounts_array(monthly_amounts: list[Column]) -> Column:
    return array(*monthly_amounts).alias("amounts")
