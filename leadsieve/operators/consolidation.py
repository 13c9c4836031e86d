"""Join the register with billing, balances and representatives.

Duplicate keys fan out in the consolidated base: every register row of an establishment joins to
every billing row and every balance. ``consolidate`` builds that full product. Code that only needs
aggregates starts from ``billed_rows`` and ``build_site_profiles`` instead, which carry the same
information with each billing row appearing once, so hot keys never fan out.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when

from leadsieve import schemas
from leadsieve.functions.aggregates import min_row
from leadsieve.functions.keys import representative_id, parse_digits
from leadsieve.operators.joins import left_join_skewed, lookup
from leadsieve.operators.scoring import COPIES, ESTABLISHMENT

# A site is an establishment as identified by the register's composite key.
SITE_KEY = ("numero_ruc", "numero_establecimiento")
_REGISTER_COLUMNS = tuple(
    name for name in schemas.GENERAL_INFO.names if name not in SITE_KEY
)
_REPRESENTATIVE_ID_COLUMN = "cedula_representante_legal"
_REVENUE_COLUMN = "valor_balance_2024"


@dataclass(frozen=True)
class Extracts:
    """The four extracts that make up the consolidated base."""

    general_info: DataFrame
    billing: DataFrame
    balances: DataFrame
    representatives: DataFrame


def prepare_balances(balances: DataFrame) -> DataFrame:
    """Select and rename the revenue columns used in the consolidated base."""
    return balances.select(
        col("ruc").alias("numero_ruc"),
        "nombre",
        "descripcion_rama",
        col("valor").alias(_REVENUE_COLUMN),
    )


def prepare_billing(billing: DataFrame) -> DataFrame:
    """Rename the billing join key to match the register."""
    return billing.withColumnRenamed("codigo_establecimiento", "numero_establecimiento")


def consolidate(extracts: Extracts) -> DataFrame:
    """Build the consolidated base. Billing is joined last to avoid shuffling the wide result."""
    representatives = extracts.representatives.select(
        "numero_ruc", _REPRESENTATIVE_ID_COLUMN
    )
    with_representatives = lookup(extracts.general_info, representatives, "numero_ruc")
    with_representatives = with_representatives.withColumn(
        _REPRESENTATIVE_ID_COLUMN, _resolve_representative_id()
    )
    with_balances = left_join_skewed(
        with_representatives, prepare_balances(extracts.balances), ["numero_ruc"]
    )
    with_billing = left_join_skewed(
        with_balances, prepare_billing(extracts.billing), SITE_KEY
    )
    return with_billing.select(schemas.CONSOLIDATED_BASE.names)


def filter_identified_billing(billing: DataFrame) -> DataFrame:
    """Return the billing rows that have an establishment id, using the register's join key."""
    return prepare_billing(billing).filter(isnotnull(ESTABLISHMENT))


def with_copy_counts(
    df: DataFrame, general_info: DataFrame, balances: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Keep the rows of registered sites and add ``copies``, their consolidation fan-out factor.

    ``by`` lists extra register columns to include. Each row is then repeated once per distinct
    value at its site, so either their cardinality or the number of rows per site must be low.
    """
    return lookup(
        df,
        _count_site_copies(general_info, balances, by),
        SITE_KEY,
        "inner",
        large=True,
    )


def _count_site_copies(
    general_info: DataFrame, balances: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    version_counts = general_info.groupBy(*SITE_KEY, *by).agg(
        count("*").alias("versions")
    )
    filing_counts = (
        prepare_balances(balances)
        .groupBy("numero_ruc")
        .agg(count("*").alias("filings"))
    )
    copy_count = col("versions") * coalesce("filings", lit(1))
    return lookup(version_counts, filing_counts, "numero_ruc").select(
        *SITE_KEY, *by, copy_count.alias(COPIES)
    )


def billed_rows(
    general_info: DataFrame, billing: DataFrame, balances: DataFrame
) -> DataFrame:
    """Return registered sites' billing rows that have an establishment id, with copy counts."""
    return with_copy_counts(filter_identified_billing(billing), general_info, balances)


def count_rows_per_taxpayer(
    general_info: DataFrame, billing: DataFrame, balances: DataFrame
) -> DataFrame:
    """Count each taxpayer's consolidated rows (``filas``) without building the full join."""
    billing_counts = prepare_billing(billing).groupBy(*SITE_KEY).count()
    sites = _count_site_copies(general_info, balances).join(
        billing_counts, list(SITE_KEY), "left"
    )
    row_count = col(COPIES) * coalesce("count", lit(1))
    return sites.groupBy("numero_ruc").agg(F.sum(row_count).alias("filas"))


def build_site_profiles(general_info: DataFrame, billed: DataFrame) -> DataFrame:
    """Build one profile for each site in ``billed_rows`` by taking its minimum register row.

    Most sites have no billing, so they are filtered out first to avoid comparing their strings.
    """
    billed_sites = lookup(
        general_info, billed.select(*SITE_KEY).distinct(), SITE_KEY, "left_semi"
    )
    return _min_row_per_site(billed_sites, _REGISTER_COLUMNS)


def with_taxpayer_details(
    df: DataFrame, extracts: Extracts, one_row_each: bool = False
) -> DataFrame:
    """Add each taxpayer's representative and minimum revenue, as in the consolidated base.

    Both are unique per taxpayer, so Spark prunes either join from plans that don't use its column.
    With one row per taxpayer (``one_row_each``), there is no skew and the joins reuse partitioning.
    """
    balances = prepare_balances(extracts.balances)
    revenue = balances.groupBy("numero_ruc").agg(
        F.min(_REVENUE_COLUMN).alias(_REVENUE_COLUMN)
    )
    join = DataFrame.join if one_row_each else lookup
    for details in (
        extracts.representatives.select("numero_ruc", _REPRESENTATIVE_ID_COLUMN),
        revenue,
    ):
        df = join(df, details, "numero_ruc", "left")
    return df.withColumn(_REPRESENTATIVE_ID_COLUMN, _resolve_representative_id())


def split_consolidated(consolidated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a stored base into ``billed_rows`` and site profiles with taxpayer details."""
    active = consolidated.filter(isnotnull(ESTABLISHMENT))
    profile_columns = (*_REGISTER_COLUMNS, _REPRESENTATIVE_ID_COLUMN, _REVENUE_COLUMN)
    billed = active.drop(*profile_columns, "nombre", "descripcion_rama").withColumn(
        COPIES, lit(1)
    )
    return billed, _min_row_per_site(active, profile_columns)


def find_malformed_representatives(representatives: DataFrame) -> DataFrame:
    """Find representatives with a non-numeric id, such as passport holders."""
    return representatives.filter(
        isnotnull(_REPRESENTATIVE_ID_COLUMN)
        & parse_digits(col(_REPRESENTATIVE_ID_COLUMN)).isNull()
    )


def get_representative_sources(
    general_info: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Return the resolved representative id and its source for each taxpayer and taxpayer type."""
    declared_id = col(_REPRESENTATIVE_ID_COLUMN)
    source = (
        when(parse_digits(declared_id).isNotNull(), "declarada")
        .when(_resolve_representative_id().isNotNull(), "derivada")
        .when(declared_id.isNotNull(), "no_numerica")
        .otherwise("desconocida")
    )
    taxpayers = general_info.select("numero_ruc", "tipo_contribuyente").distinct()
    return lookup(taxpayers, representatives, "numero_ruc").select(
        *taxpayers.columns,
        _resolve_representative_id().alias(_REPRESENTATIVE_ID_COLUMN),
        source.alias("origen"),
    )


def _min_row_per_site(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    min_rows = df.groupBy(*SITE_KEY).agg(min_row(*columns).alias("least"))
    return min_rows.select(*SITE_KEY, *[f"least.{name}" for name in columns])


def _resolve_representative_id() -> Column:
    return representative_id(
        col(_REPRESENTATIVE_ID_COLUMN), col("tipo_contribuyente"), col("numero_ruc")
    )
