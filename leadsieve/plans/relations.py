"""Jobs that link taxpayers to each other and to records that have no taxpayer number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadsieve.operators import relations
from leadsieve.plans.extracts import KeyList, resolve_keys
from leadsieve.plans.invoices import load_clean_invoices
from leadsieve.sources.tables import Tables


def link_balances_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link financial statements without a taxpayer number to companies by fuzzy name matching.

    Names match if they share at least 60% of their words. ``candidatos`` counts all matching
    companies, so links with more than one candidate should be reviewed.
    """
    tables = Tables(spark, data_dir)
    return relations.link_statements(tables.balances, tables.register)


def business_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group taxpayers that share representatives or phones, so sales can treat them as one account.

    Groups are connected components, identified by their lowest taxpayer number. Placeholder values,
    such as an all-zero phone number, do not create links.
    """
    tables = Tables(spark, data_dir)
    return relations.group_related_taxpayers(tables.register, tables.payroll)


def supplier_tiers(
    spark: SparkSession,
    data_dir: str,
    keys: KeyList = "ventas",
    clean_dir: str | None = None,
) -> DataFrame:
    """Traverse the supply chain upstream from a key list and return each supplier's hop count.

    A supplier is any seller with a clean invoice issued to the buyer's taxpayer number. The
    taxpayers in the key list are at ``nivel`` 0.
    """
    tables = Tables(spark, data_dir)
    clean_df = load_clean_invoices(tables, clean_dir, with_buyer=True)
    return relations.trace_suppliers(clean_df, resolve_keys(tables, keys))
