"""Summary aggregations of the bases for reporting."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    inline,
    isnull,
    least,
    lit,
    posexplode,
    regexp_replace,
    sort_array,
    struct,
    when,
    xxhash64,
)

from leadsieve.functions.aggregates import (
    count_distinct_with_null,
    deterministic_sum,
    ratio_or_zero,
    sum_or_zero,
)
from leadsieve.operators.joins import left_join_null_safe, lookup
from leadsieve.operators.quantiles import exact_quantiles
from leadsieve.operators.ranking import top_per_group
from leadsieve.operators.selection import (
    in_income_band,
    is_company,
    is_person,
    size_segment,
)
from leadsieve.rules import DEFAULT_RULES, Rules

TOTAL_LABEL = "TOTAL"
# Activity groups with at least this many leads are highlighted in the report.
PROMINENT_LEADS = 100

_GROUP = "tipo_actividad"


def aggregate_metrics(
    df: DataFrame, metrics: Mapping[str, Column], name_col: str, value_col: str
) -> DataFrame:
    """Compute several aggregates in one pass and unpivot them to ``name_col`` and ``value_col``."""
    entries = [
        struct(lit(label).alias(name_col), expr.alias(value_col))
        for label, expr in metrics.items()
    ]
    return df.agg(array(*entries).alias("entries")).select(inline("entries"))


def compute_overall_metrics(leads: DataFrame) -> DataFrame:
    """Count leads, distinct activity groups and leads with a balance."""
    metrics = {
        "RUCs unicos": count("*"),
        "Tipos de actividad": count_distinct_with_null(_GROUP),
        "RUCs con balance 2024": count("valor_balance_2024"),
    }
    return aggregate_metrics(leads, metrics, "metrica", "valor")


def summarize_leads_by(leads: DataFrame, group_col: str) -> DataFrame:
    """Compute lead count, share and mean income by ``group_col``, plus a total row."""
    metrics = (
        count("*").alias("rucs"),
        coalesce(avg("ingreso_estimado_2025"), lit(0.0)).alias("ingreso_promedio"),
    )
    overall = leads.agg(*metrics)
    groups = leads.groupBy(group_col).agg(*metrics)
    groups = groups.select(
        lit(False).alias("es_total"),
        group_col,
        "rucs",
        ratio_or_zero(col("rucs"), overall.select("rucs").scalar()).alias("proporcion"),
        "ingreso_promedio",
    )
    total = overall.select(
        lit(True), lit(TOTAL_LABEL), "rucs", lit(1.0), "ingreso_promedio"
    )
    return groups.union(total)


def summarize_leads_by_activity(leads: DataFrame) -> DataFrame:
    """Summarize leads by activity group, adding the median ticket and a prominent-group flag."""
    is_total = col("es_total")
    exploded_leads = leads.withColumn(
        "es_total", explode(lit([False, True]))
    ).withColumn(_GROUP, when(is_total, TOTAL_LABEL).otherwise(col(_GROUP)))
    group_cols = ["es_total", _GROUP]
    medians = exact_quantiles(
        exploded_leads, group_cols, "ticket_promedio_2025", {"ticket_mediana": 0.5}
    )
    return (
        left_join_null_safe(summarize_leads_by(leads, _GROUP), medians, group_cols)
        .fillna({"ticket_mediana": 0.0})
        .withColumn("destacado", ~is_total & (col("rucs") >= PROMINENT_LEADS))
    )


def format_summary(summary: DataFrame) -> DataFrame:
    """Format ``summarize_leads_by`` output: largest group first, total last, rounded to cents."""
    amount_cols = [
        name
        for name in ("ingreso_promedio", "ticket_mediana")
        if name in summary.columns
    ]
    rounded = summary.withColumns({name: F.round(name, 2) for name in amount_cols})
    return format_plain_decimals(
        rounded.orderBy("es_total", desc("rucs"), summary.columns[1])
    )


def format_plain_decimals(df: DataFrame) -> DataFrame:
    """Format doubles as strings so large values aren't exported in scientific notation (``1.0E7``)."""

    def to_plain_string(name: str) -> Column:
        amount = col(name)
        decimal_str = when(
            F.abs(amount) >= 1, amount.try_cast("decimal(38,18)").cast("string")
        )
        return coalesce(
            regexp_replace(decimal_str, r"\.?0+$", ""), amount.cast("string")
        )

    return df.withColumns(
        {name: to_plain_string(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def rank_by_amount(sales: DataFrame) -> DataFrame:
    """Sum the billed amount and invoice count per taxpayer, sorted by amount descending."""
    totals = sales.groupBy("numero_ruc").agg(
        F.sum("total_facturas").alias("total_monto"),
        F.sum("numero_facturas").alias("total_facturas"),
    )
    return totals.orderBy(desc_nulls_last("total_monto"), "numero_ruc")


def activity_totals(segment: DataFrame) -> DataFrame:
    """Compute the segment's person and company counts, income and mean ticket per activity."""
    return segment.groupBy("actividad_economica", _GROUP).agg(
        count_if(is_person()).alias("personas"),
        count_if(is_company()).alias("sociedades"),
        sum_or_zero("ingreso_estimado").alias("ingreso_estimado"),
        avg("ticket_promedio").alias("ticket_promedio"),
    )


def summarize_precision_levels(processed: DataFrame) -> DataFrame:
    """Count establishments and sum their income per precision level, sorted by level ascending."""
    levels = processed.groupBy("precision").agg(
        count("*").alias("establecimientos"),
        sum_or_zero("ingreso_estimado").alias("ingreso_estimado"),
    )
    return levels.orderBy("precision")


def get_largest_groups(taxpayers: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` activity groups by taxpayer count, ranked from 1."""
    groups = taxpayers.groupBy(_GROUP).agg(count("*").alias("rucs"))
    sort_key = struct(-col("rucs"), isnull(_GROUP), _GROUP, "rucs")
    top_groups = (
        groups.orderBy(sort_key)
        .limit(top_n)
        .agg(collect_list(sort_key).alias("podium"))
    )
    return top_groups.select(posexplode(sort_array("podium"))).select(
        (col("pos") + 1).alias("puesto"), f"col.{_GROUP}", "col.rucs"
    )


def get_top_leads(leads: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` leads by income for each activity group and taxpayer type."""
    group_cols = [_GROUP, "tipo_contribuyente"]
    order_by = [F.round("ingreso_estimado_2025", 2).desc(), "numero_ruc"]
    return top_per_group(leads, group_cols, order_by, top_n).select(
        *group_cols, "puesto", "numero_ruc", "nombre_comercial", "ingreso_estimado_2025"
    )


def compare_income_bases(
    taxpayers: DataFrame, establishments: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare each company's size segment under estimated and reported income."""
    estimated = col("ingreso_estimado")
    reported = col("ingreso_reportado")
    totals = establishments.groupBy("numero_ruc").agg(
        deterministic_sum(reported).alias("ingreso_reportado")
    )
    selection_differs = in_income_band(estimated, rules) != in_income_band(
        reported, rules
    )
    return (
        taxpayers.filter(is_company())
        .join(totals, "numero_ruc")
        .select(
            "numero_ruc",
            estimated,
            reported,
            size_segment(estimated, rules).alias("segmento_estimado"),
            size_segment(reported, rules).alias("segmento_reportado"),
            selection_differs.alias("cambia_seleccion"),
        )
    )


def income_to_revenue_ratios(
    taxpayers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Divide each taxpayer's annualized estimated income by declared revenue if both are positive."""
    income = col("ingreso_estimado")
    revenue = col("valor_balance_2024")
    annualized_income = income * 12 / len(rules.months)
    comparable = taxpayers.filter((income > 0) & (revenue > 0))
    return comparable.select(
        _GROUP, "precision", (annualized_income / revenue).alias("razon")
    )


def ratio_quartiles(ratios: DataFrame) -> DataFrame:
    """Compute quartiles of ``income_to_revenue_ratios`` by activity group and precision level."""
    group_cols = [_GROUP, "precision"]
    quartiles = {"razon_p25": 0.25, "razon_mediana": 0.5, "razon_p75": 0.75}
    counts = ratios.groupBy(group_cols).agg(count("*").alias("rucs"))
    return left_join_null_safe(
        counts, exact_quantiles(ratios, group_cols, "razon", quartiles), group_cols
    )


def stratified_sample(
    df: DataFrame, stratum_col: str, key_col: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample up to ``sample_size`` rows per stratum and add their sampling weight (``peso``).

    Rows are selected by a hash of the unique ``key_col``, so the sample doesn't depend on
    partitioning or row order.
    """
    sampled = top_per_group(
        df, [stratum_col], [xxhash64(lit(seed), key_col), key_col], sample_size
    )
    weight = count("*") / least(count("*"), lit(sample_size))
    weights = df.groupBy(stratum_col).agg(weight.alias("peso"))
    return lookup(sampled.drop("puesto"), weights, stratum_col, nulls_match=True)
