"""Reports on the lead base and the selection funnel that produces it.

``data_dir`` is either the raw table directory or a build directory, in which case the stored
scores are reused; see ``leadsieve.plans.funnel.open_funnel``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadsieve import schemas
from leadsieve.operators import (
    coverage,
    extraction,
    profiles,
    selection,
    summaries,
    trends,
)
from leadsieve.plans.extracts import KeyList, resolve_keys
from leadsieve.plans.funnel import open_funnel
from leadsieve.plans.stages import CONTACTABLE, read_base
from leadsieve.rules import DEFAULT_RULES, Rules
from leadsieve.session import (
    run_concurrently,
    materialize,
    resolve_output_folder,
    create_small_dataframe,
)
from leadsieve.sources.delimited import write_spreadsheet
from leadsieve.sources.location import Location
from leadsieve.sources.tables import Tables

REPORT = "reporte"
BY_TAXPAYER_TYPE = "por_tipo_contribuyente"
BY_ACTIVITY = "por_tipo_actividad"


def build_glossary(spark: SparkSession) -> DataFrame:
    """Return the name, data type and description of each lead base column."""
    entries = [
        (name, dtype.simpleString(), comment)
        for name, dtype, comment in schemas.LEAD_GLOSSARY
    ]
    return create_small_dataframe(
        spark, entries, "columna string, tipo string, descripcion string"
    )


def write_report(leads: DataFrame, report_dir: Location) -> DataFrame:
    """Write a stored lead base, its summaries and glossary as CSV; return the overall metrics."""
    metrics = summaries.compute_overall_metrics(leads)
    sheets = {
        "generales": metrics,
        BY_TAXPAYER_TYPE: summaries.format_summary(
            summaries.summarize_leads_by(leads, "tipo_contribuyente")
        ),
        BY_ACTIVITY: summaries.format_summary(
            summaries.summarize_leads_by_activity(leads)
        ),
        "glosario": build_glossary(report_dir.spark),
    }
    write_jobs = [
        partial(write_spreadsheet, df, report_dir / name) for name, df in sheets.items()
    ]
    run_concurrently(
        report_dir.spark,
        [*write_jobs, partial(write_lead_sheet, leads, report_dir / "base")],
    )
    return metrics


def write_lead_sheet(leads: DataFrame, target: Location) -> None:
    """Write leads as spreadsheet CSV, with taxpayer numbers as text and amounts to two decimals."""
    money_columns = [name for name, dtype in leads.dtypes if dtype == "double"]
    write_spreadsheet(leads, target, identifiers=["numero_ruc"], money=money_columns)


def commercial_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the spreadsheet report and its underlying lead base; return the overall metrics.

    ``reporte`` contains one directory of CSV files per sheet: overall metrics, leads by taxpayer
    type and by activity group, the glossary, and the lead records.
    """
    report_dir = resolve_output_folder(spark, out_dir) / REPORT
    (report_dir / CONTACTABLE).write(open_funnel(spark, data_dir, rules).leads)
    return write_report(read_base(report_dir, CONTACTABLE), report_dir)


def _export_summary(summary: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    summary = materialize(summary)
    target = resolve_output_folder(summary.sparkSession, out_dir) / REPORT / name
    write_spreadsheet(summaries.format_summary(summary), target)
    return summary


def report_by_taxpayer_type(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report lead count and mean income by taxpayer type (individual or company).

    The row flagged ``es_total`` covers all leads. The returned metrics are unrounded; the CSV in
    ``reporte`` is sorted and rounded to two decimals.
    """
    leads = open_funnel(spark, data_dir, rules).leads
    leads = materialize(leads.select("tipo_contribuyente", "ingreso_estimado_2025"))
    return _export_summary(
        summaries.summarize_leads_by(leads, "tipo_contribuyente"),
        out_dir,
        BY_TAXPAYER_TYPE,
    )


def report_by_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report lead count, mean income and median ticket size by activity group.

    Ticket size uses the median because a few wholesalers would skew the mean. ``destacado`` flags
    groups large enough for a dedicated campaign. A sorted CSV, rounded to two decimals, is written
    to ``reporte``.
    """
    required_columns = [
        "tipo_actividad",
        "ingreso_estimado_2025",
        "ticket_promedio_2025",
    ]
    leads = materialize(
        open_funnel(spark, data_dir, rules).leads.select(required_columns)
    )
    return _export_summary(
        summaries.summarize_leads_by_activity(leads), out_dir, BY_ACTIVITY
    )


def funnel_drop_reasons(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the reason each registered taxpayer was selected or rejected as a lead.

    ``motivo`` names the first filter that drops the taxpayer, or is ``seleccionado``. The estimated
    income shows how close a rejected taxpayer came to qualifying.
    """
    return open_funnel(spark, data_dir, rules).verdicts


def funnel_summary(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the taxpayers remaining after each funnel stage and compute the conversion rate.

    Always returns six rows. ``porcentaje`` is relative to the consolidated base.
    """
    funnel = open_funnel(spark, data_dir, rules)
    return selection.funnel_counts(funnel.verdicts, funnel.histories)


def active_establishment_counts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the taxpayers that have establishments with and without billing records.

    Returns one row measuring the first and most selective filter. A taxpayer with both kinds of
    establishment is included in both counts.
    """
    funnel = open_funnel(spark, data_dir, rules)
    return coverage.compute_billing_coverage(funnel.general_info, funnel.billing)


def column_coverage(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the fill rate of each column in the consolidated base and its contact data.

    Sales columns are counted per monthly row and all others per establishment, so that long
    histories are not weighted more heavily than short ones.
    """
    funnel = open_funnel(spark, data_dir, rules)
    contacts = extraction.get_contact_availability(
        funnel.tables.register, funnel.tables.payroll
    )
    return coverage.compute_consolidated_coverage(
        funnel.general_info, funnel.billing, funnel.balances, contacts
    )


def coverage_by_activity(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each column's coverage and mean per activity group in the segment.

    Shows which groups have enough data for reliable statistics. Only nulls count as missing.
    """
    return coverage.compute_segment_coverage(
        open_funnel(spark, data_dir, rules).segment
    )


def segment_by_activity(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate the segment by economic activity to show the composition of each group.

    Returns one row per activity description; unclassified activities have no group.
    """
    return summaries.activity_totals(open_funnel(spark, data_dir, rules).segment)


def precision_histogram(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the establishment count and total income for each precision level.

    Income at level 0 is imputed entirely from medians.
    """
    return summaries.summarize_precision_levels(
        open_funnel(spark, data_dir, rules).establishments
    )


def top_activity_types(
    spark: SparkSession, data_dir: str, size: int = 10, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the top activity groups by taxpayer count in the commercial segment.

    Excluded groups are ranked too, to show the impact of excluding them.
    """
    return summaries.get_largest_groups(
        open_funnel(spark, data_dir, rules).segment, size
    )


def top_leads_per_activity(
    spark: SparkSession, data_dir: str, size: int = 10, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the top leads by income for each activity group and taxpayer type.

    Incomes are compared to the cent, and ties are broken by ascending taxpayer number.
    """
    return summaries.get_top_leads(open_funnel(spark, data_dir, rules).leads, size)


def monthly_activity_trend(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each activity group's monthly billing, share and month-over-month growth.

    Amounts are as reported. ``razon_mes_anterior`` is null after a month without positive billing.
    """
    funnel = open_funnel(spark, data_dir, rules)
    return trends.compute_monthly_trend(
        funnel.general_info,
        funnel.billing,
        funnel.balances,
        funnel.tables.activities,
        rules.months,
    )


def segment_by_income_basis(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Identify companies whose size classification depends on the income correction.

    Every company is classified by both reported and corrected income. ``cambia_seleccion`` flags
    those that fall within an income band on only one of the two.
    """
    funnel = open_funnel(spark, data_dir, rules)
    return summaries.compare_income_bases(funnel.taxpayers, funnel.scored, rules)


def income_vs_balance(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare estimated income with declared revenue, by activity group and precision level.

    Returns the quartiles of the ratio of annualized estimated income to revenue. A median far
    from 1 means that the estimate is biased for that kind of taxpayer.
    """
    taxpayers = open_funnel(spark, data_dir, rules).taxpayers
    ratios = summaries.income_to_revenue_ratios(taxpayers, rules)
    return summaries.ratio_quartiles(materialize(ratios))


def lead_contact_sheet(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build a contact sheet with each lead's usable phone numbers and email addresses.

    Placeholders and duplicates are dropped. Leads with no usable contact details get empty arrays.
    """
    funnel = open_funnel(spark, data_dir, rules)
    leads = materialize(
        funnel.leads.select("numero_ruc", "razon_social", "nombre_comercial")
    )
    return profiles.build_contact_sheet(leads, funnel.tables.contacts)


def withholding_profile(
    spark: SparkSession,
    data_dir: str,
    keys: KeyList = "ventas",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the withholding flag, bookkeeping flag and sales for each taxpayer in ``keys``.

    A flag is set if either register sets it. Every key gets a row, even with no match in any table.
    """
    tables = Tables(spark, data_dir)
    return profiles.get_withholding_status(
        resolve_keys(tables, keys),
        tables.register,
        tables.cadastre,
        tables.billing,
        rules.months,
    )
