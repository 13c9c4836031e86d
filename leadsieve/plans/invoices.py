"""Jobs on invoice-level data, the largest table.

Deduplicating invoices to their latest version shuffles the whole table. If several jobs need the
clean invoices, run ``clean_invoices`` once and pass its ``out_dir`` to the others as ``clean_dir``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leadsieve import schemas
from leadsieve.functions.months import format_month, format_month_label
from leadsieve.operators import invoices, profiles, sketches
from leadsieve.operators.histories import estimate_daily_sales
from leadsieve.rules import INVOICE_MONTHS, Months
from leadsieve.session import run_concurrently, resolve_output_folder
from leadsieve.sources.location import Location, rebalance_by_label
from leadsieve.sources.tables import Tables

CLEAN = "facturas_limpias"
QUARANTINE = "cuarentena"


def load_clean_invoices(
    tables: Tables, clean_dir: str | None, with_buyer: bool = False
) -> DataFrame:
    """Read the clean invoices from ``clean_dir`` if given, or compute them from the raw table."""
    if clean_dir is None:
        return invoices.get_latest_invoices(tables.invoices, with_buyer)
    location = Location(tables.spark, clean_dir) / CLEAN
    location.require_complete()
    return location.read_parts(
        map(location.output, location.labels()), schemas.CLEAN_INVOICES
    )


def clean_invoices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each invoice's latest valid version, partitioned by month, and quarantine invalid rows.

    Invoices are deduplicated by seller and invoice number. The results are written to
    ``facturas_limpias`` and ``cuarentena``, and the report accounts for every input row.
    """
    raw_df = Tables(spark, data_dir).invoices
    folder = resolve_output_folder(spark, out_dir)
    month = format_month_label(format_month(col("fecha")))
    latest_df = rebalance_by_label(invoices.get_latest_invoices(raw_df), month)
    (clean_df, clean_count), (_, quarantined_count), input_count = run_concurrently(
        spark,
        [
            partial((folder / CLEAN).store_counting, latest_df, label=month),
            partial(
                (folder / QUARANTINE).store_counting,
                invoices.get_invalid_invoices(raw_df),
            ),
            raw_df.count,
        ],
    )
    folder.report(
        CLEAN,
        recibidas=input_count,
        conservadas=clean_count,
        reemplazadas=input_count - clean_count - quarantined_count,
        en_cuarentena=quarantined_count,
    )
    return clean_df


def invoice_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize invalid invoices and their amounts by source table and validation error.

    A row with several errors is counted under the first, as it is in the quarantine.
    """
    return invoices.summarize_errors_by_source(Tables(spark, data_dir).invoices)


def billing_from_invoices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clean_dir: str | None = None,
) -> DataFrame:
    """Rebuild the monthly billing summaries from the clean invoices.

    Invoices are aggregated by invoice date, including late-arriving ones. Written to
    ``facturacion_reconstruida``, partitioned by month.
    """
    summary_df = invoices.build_monthly_summary(
        load_clean_invoices(Tables(spark, data_dir), clean_dir)
    )
    target = resolve_output_folder(spark, out_dir) / "facturacion_reconstruida"
    month = format_month_label(col("periodo"))
    return target.store(rebalance_by_label(summary_df, month), month)


def reconcile_invoices_billing(
    spark: SparkSession,
    data_dir: str,
    months: Months = INVOICE_MONTHS,
    clean_dir: str | None = None,
) -> DataFrame:
    """Reconcile the source billing summaries against the invoices for each month.

    Only establishments that have invoices are compared. A month matches if the counts are equal and
    the amounts are within half a cent.
    """
    tables = Tables(spark, data_dir)
    return invoices.reconcile_with_summaries(
        load_clean_invoices(tables, clean_dir), tables.billing, months
    )


def buyer_concentration(
    spark: SparkSession, data_dir: str, clean_dir: str | None = None
) -> DataFrame:
    """Measure how much each seller depends on anonymous sales and on its top buyer.

    This distinguishes retailers from suppliers to a few businesses. Buyer ids are compared after
    stripping padding and leading zeros.
    """
    clean_df = load_clean_invoices(Tables(spark, data_dir), clean_dir, with_buyer=True)
    return invoices.build_customer_profiles(clean_df)


def sales_to_withholding_agents(
    spark: SparkSession, data_dir: str, clean_dir: str | None = None
) -> DataFrame:
    """Break down each seller's monthly sales by buyer tax status to estimate potential withholding.

    Statuses come from either register, in order of precedence: special taxpayer, withholding agent,
    required to keep accounts. Sales with a missing or unmatched taxpayer number are shown separately.
    """
    tables = Tables(spark, data_dir)
    tax_conditions_df = profiles.get_tax_conditions(tables.register, tables.cadastre)
    return invoices.sales_by_buyer_condition(
        load_clean_invoices(tables, clean_dir, True), tax_conditions_df
    )


def daily_stable_average(
    spark: SparkSession, data_dir: str, percent: int = 20, clean_dir: str | None = None
) -> DataFrame:
    """Estimate each establishment's sales on a typical trading day.

    This is the stable average of its daily totals with a ``percent`` tolerance, compared exactly in
    cents. ``dias_estables`` is the number of days in the average.
    """
    return estimate_daily_sales(
        load_clean_invoices(Tables(spark, data_dir), clean_dir), percent
    )


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a sketch per seller and source table, and estimate distinct buyers from the sketches.

    Sketches are mergeable, so buyers can later be counted for any set of months without rescanning
    the invoices. They are written to ``resumenes_de_compradores``.
    """
    target = resolve_output_folder(spark, out_dir) / "resumenes_de_compradores"
    sketches_df = target.store(sketches.sketch_buyers(Tables(spark, data_dir).invoices))
    return sketches.estimate_buyers(sketches_df)


def approx_dominant_parties(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find heavy hitters in the invoice feed, such as retail chains and placeholder buyers.

    Every seller or buyer id in at least ``min_share`` of the rows is returned with its approximate
    count. Ids below half of that share are never returned.
    """
    party_cols = ["ruc_vendedor", "id_comprador"]
    return sketches.frequent_values(
        Tables(spark, data_dir).invoices, party_cols, min_share
    )
