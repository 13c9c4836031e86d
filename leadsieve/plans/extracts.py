"""Extracts: Parquet backups of the subsets of the raw tables that downstream jobs use.

Each job overwrites its own folder in ``out_dir`` and returns the data read back from it. The
previous backup is replaced only once the new one is complete, and is archived in ``_anteriores``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadsieve.operators import extraction
from leadsieve.operators.summaries import rank_by_amount
from leadsieve.rules import BILLING_MONTHS, DEFAULT_RULES, INVOICE_MONTHS, Months, Rules
from leadsieve.session import resolve_output_folder
from leadsieve.sources.backups import (
    label_by_month,
    label_by_source_month,
    read_months,
    store_extract,
)
from leadsieve.sources.key_lists import require_keys
from leadsieve.sources.tables import Tables

# The name of a stored key list, or a DataFrame of keys (``clave``).
KeyList = str | DataFrame | None


def resolve_keys(tables: Tables, keys: KeyList) -> DataFrame:
    """Return the keys to filter an extract by, raising an error if no key list is given."""
    return (
        tables.keys(keys)
        if isinstance(keys, str)
        else require_keys(keys).select("clave")
    )


def _build_billing_extract(
    tables: Tables, months: Months = BILLING_MONTHS
) -> DataFrame:
    return label_by_month(extraction.filter_billing_by_months(tables.billing, months))


def _build_sales_extract(
    tables: Tables, keys: KeyList, months: Months = BILLING_MONTHS
) -> DataFrame:
    return label_by_month(
        extraction.listed_sales(tables.billing, resolve_keys(tables, keys), months)
    )


def _build_invoices_extract(
    tables: Tables, keys: KeyList, months: Months = INVOICE_MONTHS
) -> DataFrame:
    invoices_df = extraction.filter_invoices_by_source_month(tables.invoices, months)
    return label_by_source_month(
        extraction.listed_invoices(invoices_df, resolve_keys(tables, keys))
    )


def _build_representatives_extract(tables: Tables, keys: KeyList) -> DataFrame:
    keys_df = resolve_keys(tables, keys)
    return extraction.get_representatives_by_keys(
        tables.register, tables.payroll, keys_df
    )


def build_recipe_extract(
    recipe: str,
    tables: Tables,
    keys: KeyList,
    months: Months | None,
    ignore_case: bool = False,
) -> DataFrame:
    """Build the extract for the recipe named in a job description."""
    match recipe:
        case "billing_months":
            return _build_billing_extract(tables, months or BILLING_MONTHS)
        case "listed_sales":
            return _build_sales_extract(tables, keys, months or BILLING_MONTHS)
        case "listed_invoices":
            return _build_invoices_extract(tables, keys, months or INVOICE_MONTHS)
        case "representatives":
            return _build_representatives_extract(tables, keys)
        case "general_info":
            return extraction.general_info(tables.register, ignore_case)
        case "balances":
            return extraction.filter_revenue_accounts(tables.balances, ignore_case)
        case "contacts":
            return extraction.get_employer_contacts(tables.register, tables.payroll)
        case "register_attributes":
            return extraction.get_register_attributes(tables.register)
        case "cadastre_attributes":
            return extraction.get_cadastre_attributes(tables.cadastre)
    raise ValueError(f"there is no recipe {recipe!r}")


def _write_extract(df: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    return store_extract(df, resolve_output_folder(df.sparkSession, out_dir) / name)


def extract_billing_months(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: Months = BILLING_MONTHS,
) -> DataFrame:
    """Back up the billing summaries for the analysis period, partitioned by month.

    Scoring reads this copy, so it is not cleaned: invalid and duplicate rows are kept, and only the
    load timestamp is dropped. Overwrites all of ``facturacion``, including months from earlier runs.
    """
    return _write_extract(
        _build_billing_extract(Tables(spark, data_dir), months), out_dir, "facturacion"
    )


def extract_general_info(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Back up the attributes of every establishment whose taxpayer isn't suspended.

    Suspended taxpayers are not sales prospects. The filter applies per register row and also drops
    rows with a null status. Written to ``informacion_general``.
    """
    df = extraction.general_info(Tables(spark, data_dir).register, rules.ignore_case)
    return _write_extract(df, out_dir, "informacion_general")


def extract_balances(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Back up the revenue that companies declared in their financial statements.

    This is the only measure of company size that is independent of billing. Every filing of the
    revenue account is kept, including restatements. Written to ``balances``.
    """
    df = extraction.filter_revenue_accounts(
        Tables(spark, data_dir).balances, rules.ignore_case
    )
    return _write_extract(df, out_dir, "balances")


def extract_contacts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Back up contact details for each employer whose legal representative is on a payroll.

    The taxpayer register has no phone numbers, so the branch phone and the representative's phone
    and email come from the payroll table. One row per employer, written to ``contactabilidad``.
    """
    tables = Tables(spark, data_dir)
    df = extraction.get_employer_contacts(tables.register, tables.payroll)
    return _write_extract(df, out_dir, "contactabilidad")


def extract_representatives(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keys: KeyList = "representantes",
) -> DataFrame:
    """Back up the legal representative of each employer in the key list.

    Only people found in the payroll table qualify; if there are several, the lowest id is
    selected. One row per employer, written to ``cedula_representantes``.
    """
    return _write_extract(
        _build_representatives_extract(Tables(spark, data_dir), keys),
        out_dir,
        "cedula_representantes",
    )


def extract_listed_sales(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keys: KeyList = "ventas",
    months: Months = BILLING_MONTHS,
) -> DataFrame:
    """Back up the billing summaries of the taxpayers in the key list, partitioned by month.

    Provides the sales history for analyses of selected taxpayers, such as a tax withholding study.
    Written to ``ventas``. Raises an error if ``keys`` is None.
    """
    return _write_extract(
        _build_sales_extract(Tables(spark, data_dir), keys, months), out_dir, "ventas"
    )


def extract_listed_invoices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keys: KeyList = "establecimientos",
    months: Months = INVOICE_MONTHS,
) -> DataFrame:
    """Back up the invoices of the establishments in the key list, partitioned by source month.

    The month comes from the source table, regardless of the invoice date. Invoices are not
    validated. Written to ``facturas``. Raises an error if ``keys`` is None.
    """
    return _write_extract(
        _build_invoices_extract(Tables(spark, data_dir), keys, months),
        out_dir,
        "facturas",
    )


def extract_register_attributes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the distinct combinations of status, activity, class and tax flags in the register.

    Use it to check which codes and labels actually occur before writing a filter against them.
    Written to ``informacion_rucs``.
    """
    df = extraction.get_register_attributes(Tables(spark, data_dir).register)
    return _write_extract(df, out_dir, "informacion_rucs")


def extract_cadastre_attributes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the distinct combinations of status, activity, class and tax flags in the cadastre.

    Cadastre values are spelled differently from those in the register and are not normalized.
    Written to ``informacion_rucs_complementaria``.
    """
    df = extraction.get_cadastre_attributes(Tables(spark, data_dir).cadastre)
    return _write_extract(df, out_dir, "informacion_rucs_complementaria")


def extract_register_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a full snapshot of the taxpayer register and report its row count.

    Categorization starts from this snapshot in ``registro_rucs``, so it is isolated from changes
    to the source.
    """
    folder = resolve_output_folder(spark, out_dir)
    snapshot_df = (folder / "registro_rucs").publish(Tables(spark, data_dir).register)
    folder.report("registro_rucs", filas=snapshot_df.count())
    return snapshot_df


def top_taxpayers_by_amount(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keys: KeyList = "ventas",
) -> DataFrame:
    """Refresh the sales backup and use it to rank all listed taxpayers by billed amount.

    ``total_monto`` is in dollars, while ``total_facturas`` here is an invoice count.
    """
    backup_folder = resolve_output_folder(spark, out_dir)
    store_extract(
        _build_sales_extract(Tables(spark, data_dir), keys), backup_folder / "ventas"
    )
    return rank_by_amount(read_months(backup_folder, "ventas"))
