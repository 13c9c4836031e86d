"""Every batch job that runs on a folder of raw tables, by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from leadsieve.plans import (
    audits,
    bases,
    extracts,
    incremental,
    invoices,
    leads,
    models,
    relations,
    reports,
    scores,
)

# A job takes a session and a folder, then options that all have defaults.
Job = Callable[..., DataFrame]

JOBS_BY_AREA: dict[str, tuple[Job, ...]] = {
    "Extracts": (
        extracts.extract_billing_months,
        extracts.extract_general_info,
        extracts.extract_balances,
        extracts.extract_contacts,
        extracts.extract_representatives,
        extracts.extract_listed_sales,
        extracts.extract_listed_invoices,
        extracts.extract_register_attributes,
        extracts.extract_cadastre_attributes,
        extracts.extract_register_snapshot,
        extracts.top_taxpayers_by_amount,
    ),
    "Bases": (
        bases.consolidated_base,
        bases.processed_base,
        bases.taxpayer_rollup,
        bases.filtered_base,
        bases.presented_base,
        bases.presented_key_list,
        bases.contactable_base,
        bases.contact_preview,
        incremental.roll_base_forward,
    ),
    "Leads": (
        leads.rimpe_tier_leads,
        leads.enrich_lead_contacts,
        leads.export_leads_spreadsheet,
        leads.case_blind_changes,
    ),
    "Scores": (
        scores.stable_average,
        scores.establishment_precision,
        scores.establishment_income,
        scores.low_month_corrections,
        scores.tolerance_sweep,
        scores.missing_month_gaps,
        scores.stable_completeness_split,
        scores.activity_median_income,
        scores.income_pair,
        scores.commercial_name,
    ),
    "Reports": (
        reports.commercial_report,
        reports.report_by_taxpayer_type,
        reports.report_by_activity,
        reports.funnel_drop_reasons,
        reports.funnel_summary,
        reports.active_establishment_counts,
        reports.column_coverage,
        reports.coverage_by_activity,
        reports.segment_by_activity,
        reports.precision_histogram,
        reports.top_activity_types,
        reports.top_leads_per_activity,
        reports.monthly_activity_trend,
        reports.segment_by_income_basis,
        reports.income_vs_balance,
        reports.lead_contact_sheet,
        reports.withholding_profile,
    ),
    "Audits": (
        audits.quality_checks,
        audits.reconcile_income,
        audits.lost_records,
        audits.unclassified_activities,
        audits.join_key_audit,
        audits.orphan_billing,
        audits.moved_establishments,
        audits.key_list_audit,
        audits.representative_ids,
        audits.register_vs_cadastre,
        audits.review_sample,
        audits.approx_register_profile,
        audits.approx_activity_quantiles,
    ),
    "Invoices": (
        invoices.clean_invoices,
        invoices.invoice_defects,
        invoices.billing_from_invoices,
        invoices.reconcile_invoices_billing,
        invoices.buyer_concentration,
        invoices.sales_to_withholding_agents,
        invoices.daily_stable_average,
        invoices.approx_distinct_buyers,
        invoices.approx_dominant_parties,
    ),
    "Relations": (
        relations.link_balances_by_name,
        relations.business_groups,
        relations.supplier_tiers,
    ),
    "Models": (
        models.classify_activity_type,
        models.group_activities,
        models.map_activities_to_taxonomy,
        models.predict_taxpayer_income,
        models.forecast_monthly_billing,
        models.cluster_billing_seasons,
    ),
}


def batch_jobs() -> dict[str, Job]:
    """All jobs by name."""
    return {job.__name__: job for jobs in JOBS_BY_AREA.values() for job in jobs}
