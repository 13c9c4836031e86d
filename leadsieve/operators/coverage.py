"""Completeness metrics for the consolidated base, the segment and billing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
)

from leadsieve import schemas
from leadsieve.functions.aggregates import ratio_or_zero, sum_or_zero
from leadsieve.operators.consolidation import (
    SITE_KEY,
    prepare_balances,
    prepare_billing,
)
from leadsieve.operators.extraction import CONTACT_DETAILS
from leadsieve.operators.joins import left_join_skewed, lookup
from leadsieve.operators.scoring import ESTABLISHMENT, MEASURES
from leadsieve.session import materialize

# Columns of the consolidated base that describe an establishment, grouped by source.
DESCRIPTIVE_GROUPS = {
    "informacion_general": (*schemas.GENERAL_INFO.names, ESTABLISHMENT),
    "balances": ("nombre", "descripcion_rama", "valor_balance_2024"),
    "contactabilidad": CONTACT_DETAILS,
}
SALES_GROUP = "informacion_ventas"

SEGMENT_VARIABLES = (
    "razon_social",
    "nombre_comercial",
    "cedula_representante_legal",
    "valor_balance_2024",
    "precision",
    "numero_facturas",
    "ingreso_estimado",
    "ticket_promedio",
)


def _flag_populated_columns(
    df: DataFrame, key: tuple[str, ...], count_column: str
) -> DataFrame:
    """Count rows per key and add ``has_<column>`` flags for columns with any non-null value."""
    flags = [bool_or(isnotnull(name)).alias(f"has_{name}") for name in df.columns]
    return df.groupBy(*key).agg(count("*").alias(count_column), *flags)


def compute_consolidated_coverage(
    general_info: DataFrame,
    billing: DataFrame,
    balances: DataFrame,
    contact_details: DataFrame,
) -> DataFrame:
    """Compute the coverage of each column of the consolidated base and the contact details.

    Sales columns are counted by row; all others by establishment, where those without an id count
    as one. Each input is pre-aggregated to counts and flags, so the base itself is never built.
    """
    sales_conditions = {
        f"filled_{name}": isnotnull(name) for name in ("periodo", *MEASURES)
    }
    sales_conditions |= {f"positive_{name}": col(name) > 0 for name in MEASURES}
    sales_counts = prepare_billing(billing).groupBy(*SITE_KEY, ESTABLISHMENT)
    sales_counts = sales_counts.agg(
        *[
            count_if(condition).alias(name)
            for name, condition in sales_conditions.items()
        ]
    )

    balance_flags = _flag_populated_columns(
        prepare_balances(balances), ("numero_ruc",), "filings"
    )
    contact_flags = contact_details.withColumnsRenamed(
        {name: f"has_{name}" for name in CONTACT_DETAILS}
    )
    sites = _flag_populated_columns(general_info, SITE_KEY, "versions")
    sites = lookup(sites, balance_flags.drop("has_numero_ruc"), "numero_ruc")
    sites = lookup(sites, contact_flags, "numero_ruc")

    copy_count = col("versions") * coalesce("filings", lit(1))
    flag_columns = [
        f"has_{name}" for names in DESCRIPTIVE_GROUPS.values() for name in names
    ]
    establishments = (
        left_join_skewed(sites, materialize(sales_counts), SITE_KEY)
        .withColumn(f"has_{ESTABLISHMENT}", isnotnull(ESTABLISHMENT))
        .groupBy(ESTABLISHMENT)
        .agg(
            *[bool_or(name).alias(name) for name in flag_columns],
            *[F.sum(col(name) * copy_count).alias(name) for name in sales_conditions],
        )
    )

    def build_metrics(group: str, name: str, covered: Column, total: Column) -> Column:
        positive_count = (
            sum_or_zero(f"positive_{name}") if name in MEASURES else lit(None)
        )
        return struct(
            lit(group).alias("grupo"),
            lit(name).alias("columna"),
            covered.alias("cubiertos"),
            total.alias("total"),
            ratio_or_zero(covered, total).alias("cobertura"),
            positive_count.cast("bigint").alias("positivos"),
        )

    metrics = [
        build_metrics(group, name, count_if(f"has_{name}"), count("*"))
        for group, names in DESCRIPTIVE_GROUPS.items()
        for name in names
    ] + [
        build_metrics(
            SALES_GROUP,
            name,
            sum_or_zero(f"filled_{name}"),
            sum_or_zero("filled_periodo"),
        )
        for name in ("periodo", *MEASURES)
    ]
    return establishments.agg(array(*metrics).alias("lines")).select(inline("lines"))


def compute_segment_coverage(segment: DataFrame) -> DataFrame:
    """Compute each column's non-null taxpayer count, coverage and mean per activity group."""

    def build_metrics(name: str) -> Column:
        mean = lit(None) if segment.schema[name].dataType == schemas.TEXT else avg(name)
        return struct(
            lit(name).alias("variable"),
            count("*").alias("rucs"),
            count(name).alias("cubiertos"),
            (count(name) / count("*")).alias("cobertura"),
            mean.cast("double").alias("promedio"),
        )

    metrics = array(*map(build_metrics, SEGMENT_VARIABLES)).alias("lines")
    return (
        segment.groupBy("tipo_actividad")
        .agg(metrics)
        .select("tipo_actividad", inline("lines"))
    )


def compute_billing_coverage(general_info: DataFrame, billing: DataFrame) -> DataFrame:
    """Return one row counting taxpayers with any establishment id and those with any id missing."""
    sites = general_info.select(*SITE_KEY).distinct()
    ids = materialize(
        prepare_billing(billing).select(*SITE_KEY, ESTABLISHMENT).distinct()
    )
    active_count = lookup(ids, sites, SITE_KEY, "inner", large=True).agg(
        count_distinct(ESTABLISHMENT)
    )

    has_id = isnotnull(ESTABLISHMENT)
    id_flags = ids.groupBy(*SITE_KEY).agg(
        bool_or(has_id).alias("any"), bool_and(has_id).alias("all")
    )
    taxpayers = (
        sites.join(id_flags, list(SITE_KEY), "left")
        .fillna(False)
        .groupBy("numero_ruc")
        .agg(bool_or("any").alias("any"), bool_and("all").alias("all"))
    )
    total = count("*")
    missing_id_count = count_if(~col("all"))
    return taxpayers.agg(
        total.alias("rucs_total"),
        count_if("any").alias("rucs_con_id"),
        missing_id_count.alias("rucs_sin_id"),
        active_count.scalar().alias("establecimientos_activos"),
        ratio_or_zero(missing_id_count, total).alias("proporcion_sin_id"),
    )
