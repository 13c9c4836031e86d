"""Single invoices: which rows are usable, which version counts, and what they add up to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    dayofmonth,
    desc,
    isnotnull,
    isnull,
    lit,
    make_date,
    struct,
    when,
)

from leadsieve.functions.aggregates import ratio_or_null, sum_or_zero
from leadsieve.functions.keys import buyer_id, parse_key
from leadsieve.functions.months import format_month, in_months
from leadsieve.operators.joins import lookup
from leadsieve.operators.ranking import top_per_group
from leadsieve.rules import INVOICE_MONTHS, Months
from leadsieve.schemas import CLEAN_INVOICES, MONEY_SUM

INVOICE_KEY = ("ruc_vendedor", "numero_comprobante")
_BUYER = ("id_comprador", "tipo_id_comprador")
# Of an invoice's versions, the greatest by these columns counts.
VERSION_ORDER = ("recibido_en", "total", "fecha", "id_establecimiento", *_BUYER)
SUMMARY_KEY = ("numero_ruc", "id_establecimiento", "periodo")

FIRST_YEAR, LAST_YEAR = 2000, 2099
_HALF_A_CENT = 0.005


def validate_invoices(invoices: DataFrame) -> DataFrame:
    """Add the date of issue (``fecha``) and, for unusable rows, the first defect (``motivo``)."""
    year = col("anio")
    month = col("mes")
    day = col("dia")
    plausible = (
        year.between(FIRST_YEAR, LAST_YEAR) & month.between(1, 12) & day.between(1, 31)
    )
    # Counting on from the first of the month never fails; a day that the month lacks spills over.
    counted = when(plausible, date_add(make_date(year, month, lit(1)), day - 1))
    defect = (
        when(coalesce("numero_comprobante", lit("")) == "", "sin_comprobante")
        .when(isnull("ruc_vendedor"), "sin_vendedor")
        .when(isnull("id_establecimiento"), "sin_establecimiento")
        .when(isnull("total"), "sin_total")
        .when(isnull("fecha"), "fecha_invalida")
    )
    dated = invoices.withColumn("fecha", when(dayofmonth(counted) == day, counted))
    return dated.withColumn("motivo", defect)


def get_valid_invoices(invoices: DataFrame) -> DataFrame:
    """The usable rows, with their date of issue."""
    return validate_invoices(invoices).filter(isnull("motivo")).drop("motivo")


def get_invalid_invoices(invoices: DataFrame) -> DataFrame:
    """The unusable rows, with their defect."""
    return validate_invoices(invoices).filter(isnotnull("motivo")).drop("fecha")


def summarize_errors_by_source(invoices: DataFrame) -> DataFrame:
    """Per source table and defect: the rows, their amount and their share of the table."""
    rows = col("filas")
    return (
        validate_invoices(invoices)
        .groupBy("tabla_origen", "motivo")
        .agg(count("*").alias("filas"), F.sum("total").cast(MONEY_SUM).alias("total"))
        .withColumn(
            "proporcion", rows / F.sum(rows).over(Window.partitionBy("tabla_origen"))
        )
        .filter(isnotnull("motivo"))
    )


def get_latest_invoices(invoices: DataFrame, with_buyer: bool = True) -> DataFrame:
    """The clean invoices: of the usable rows of each invoice, the one received last.

    The buyer only breaks the last ties, so jobs that don't need it leave it out of the shuffle.
    """
    unwanted = () if with_buyer else _BUYER
    order = [desc(name) for name in VERSION_ORDER if name not in unwanted]
    # Invoice numbers all start alike. Leading with a hash lets the sort compare plain integers.
    rows = get_valid_invoices(invoices).withColumn("scatter", F.hash(*INVOICE_KEY))
    latest = top_per_group(rows, ["scatter", *INVOICE_KEY], order, 1)
    return latest.select(CLEAN_INVOICES.names).drop(*unwanted)


def summary_key() -> list[Column]:
    """The row of the monthly summary that a clean invoice belongs to."""
    return [
        col("ruc_vendedor").alias("numero_ruc"),
        col("id_establecimiento"),
        format_month(col("fecha")).alias("periodo"),
    ]


def with_mean_ticket(summary: DataFrame) -> DataFrame:
    """Complete a summary of counts and amounts with ``ticket_promedio``."""
    mean = ratio_or_null(col("total_facturas").cast("double"), col("numero_facturas"))
    return summary.withColumn("ticket_promedio", mean)


def build_monthly_summary(clean: DataFrame) -> DataFrame:
    """The billing summary of each seller, establishment and month of issue."""
    totals = clean.groupBy(*summary_key()).agg(
        count("*").alias("numero_facturas"),
        F.sum("total").cast(MONEY_SUM).alias("total_facturas"),
    )
    return with_mean_ticket(totals)


def reconcile_with_summaries(
    clean: DataFrame, billing: DataFrame, months: Months = INVOICE_MONTHS
) -> DataFrame:
    """Set the delivered monthly summaries against the invoices of establishments that have any.

    Both sides are reduced to one row per establishment and month before they meet.
    """
    key = ["id_establecimiento", "periodo"]
    detail = clean.groupBy(
        "id_establecimiento", format_month(col("fecha")).alias("periodo")
    ).agg(
        count("*").alias("facturas_detalle"),
        F.sum("total").cast("double").alias("monto_detalle"),
    )
    delivered = (
        billing.filter(in_months(months) & isnotnull("id_establecimiento"))
        .groupBy(key)
        .agg(
            sum_or_zero("numero_facturas").alias("facturas_resumen"),
            sum_or_zero("total_facturas").alias("monto_resumen"),
        )
    )
    same_count = col("facturas_detalle") == col("facturas_resumen")
    same_amount = F.abs(col("monto_detalle") - col("monto_resumen")) < _HALF_A_CENT
    state = (
        when(isnull("facturas_resumen"), "solo_detalle")
        .when(isnull("facturas_detalle"), "solo_resumen")
        .when(same_count & same_amount, "cuadra")
        .otherwise("difiere")
    )
    months_with_detail = count("facturas_detalle").over(
        Window.partitionBy("id_establecimiento")
    )
    return (
        detail.join(delivered, key, "full")
        .withColumns({"estado": state, "covered": months_with_detail > 0})
        .filter(col("covered") & in_months(months))
        .drop("covered")
    )


def build_customer_profiles(clean: DataFrame) -> DataFrame:
    """For each seller: its sales, their anonymous part, its buyers and the biggest of them."""
    buyer, amount = col("buyer"), col("amount")
    purchases = clean.groupBy(
        "ruc_vendedor", buyer_id(col("id_comprador")).alias("buyer")
    ).agg(F.sum("total").alias("amount"))
    standing = when(buyer.isNotNull(), struct((-amount).alias("rank"), buyer, amount))
    sellers = purchases.groupBy("ruc_vendedor").agg(
        F.sum(amount).cast(MONEY_SUM).alias("monto"),
        sum_or_zero(when(buyer.isNull(), amount))
        .cast(MONEY_SUM)
        .alias("monto_anonimo"),
        count(buyer).alias("compradores"),
        F.min(standing).alias("biggest"),
    )
    dependence = ratio_or_null(
        col("biggest.amount").cast("double"), col("monto").cast("double")
    )
    return sellers.withColumns(
        {
            "comprador_principal": col("biggest.buyer"),
            "proporcion_principal": dependence,
        }
    ).drop("biggest")


def sales_by_buyer_condition(clean: DataFrame, conditions: DataFrame) -> DataFrame:
    """Each seller's monthly invoices, buyers and amount by the buyer's ``condicion``.

    Invoices are summed per buyer first, so the join sees each trading pair once a month.
    """
    buyer = when(col("tipo_id_comprador") == "RUC", parse_key(col("id_comprador")))
    purchases = clean.groupBy(
        "ruc_vendedor",
        format_month(col("fecha")).alias("periodo"),
        buyer.alias("numero_ruc"),
    ).agg(count("*").alias("facturas"), F.sum("total").alias("monto"))
    unlisted = when(isnull("numero_ruc"), "sin_ruc").otherwise("desconocido")
    condition = coalesce("condicion", unlisted).alias("condicion_comprador")
    return (
        lookup(purchases, conditions, "numero_ruc", large=True)
        .groupBy("ruc_vendedor", "periodo", condition)
        .agg(
            F.sum("facturas").alias("facturas"),
            count("numero_ruc").alias("compradores"),
            F.sum("monto").cast(MONEY_SUM).alias("monto"),
        )
    )


def build_supplier_edges(clean: DataFrame) -> DataFrame:
    """Each pair of a taxpayer (``source``) and one that has sold to it (``target``)."""
    return (
        clean.filter(col("tipo_id_comprador") == "RUC")
        .select(
            parse_key(col("id_comprador")).alias("source"),
            col("ruc_vendedor").alias("target"),
        )
        .filter(col("source") != col("target"))
        .distinct()
    )
