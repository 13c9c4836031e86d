"""Tests that deterministic jobs match their SQL definitions and all jobs handle empty tables."""

from functools import partial

import pytest

from leadsieve.plans.build import BaseBuild
from leadsieve.plans.catalog import batch_jobs
from leadsieve.plans.definitions import load_definitions
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_jobs_concurrently,
    run_sql,
    get_sample_dir,
)

JOBS = batch_jobs()
DEFINITIONS = load_definitions()
JOBS_WITH_DEFINITIONS = {name: job for name, job in JOBS.items() if name in DEFINITIONS}

# Expected row counts for reports that return rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "active_establishment_counts": 1,
    "approx_register_profile": 19,
    "column_coverage": 20,
    "commercial_report": 3,
    "funnel_summary": 6,
    "quality_checks": 11,
    "report_by_activity": 1,
    "report_by_taxpayer_type": 1,
}

# Together, these jobs read every output of a stored build.
BUILD_DEPENDENT_REPORTS = (
    "activity_median_income",
    "column_coverage",
    "commercial_report",
    "funnel_summary",
    "income_pair",
    "lost_records",
    "presented_key_list",
    "reconcile_income",
    "segment_by_income_basis",
    "taxpayer_rollup",
)

JOBS_ON_CLEAN_INVOICES = (
    "billing_from_invoices",
    "buyer_concentration",
    "daily_stable_average",
    "reconcile_invoices_billing",
    "supplier_tiers",
)


@pytest.fixture(scope="module")
def on_a_stored_build(spark, odd_dir):
    build = BaseBuild(spark, odd_dir)
    build.run()
    reports = {name: JOBS[name] for name in BUILD_DEPENDENT_REPORTS}
    return run_jobs_concurrently(spark, reports, build.folder.path)


@pytest.fixture(scope="module")
def on_odd_tables(spark, odd_dir):
    return run_jobs_concurrently(spark, JOBS_WITH_DEFINITIONS, odd_dir)


@pytest.fixture(scope="module")
def on_empty_tables(spark, empty_dir):
    return run_jobs_concurrently(spark, JOBS, empty_dir)


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_job_matches_sql_definition_on_edge_case_tables(on_odd_tables, odd_dir, name):
    expected = run_sql(DEFINITIONS[name], odd_dir)
    assert expected.num_rows > 0
    assert_same_rows(on_odd_tables[name].result(), expected)


@pytest.mark.parametrize("name", BUILD_DEPENDENT_REPORTS)
def test_report_matches_sql_definition_on_stored_build(
    on_a_stored_build, odd_dir, name
):
    assert_same_rows(
        on_a_stored_build[name].result(), run_sql(DEFINITIONS[name], odd_dir)
    )


def test_invoice_jobs_match_sql_definitions_on_stored_clean_invoices(
    spark, folder, odd_dir
):
    with pytest.raises(FileNotFoundError):
        JOBS["buyer_concentration"](spark, odd_dir, clean_dir=folder.path)
    JOBS["clean_invoices"](spark, odd_dir, folder.path)
    jobs = {
        name: partial(JOBS[name], clean_dir=folder.path)
        for name in JOBS_ON_CLEAN_INVOICES
    }
    for name, future in run_jobs_concurrently(spark, jobs, odd_dir).items():
        assert_same_rows(future.result(), run_sql(DEFINITIONS[name], odd_dir))


@pytest.mark.parametrize(
    "name", ["contactable_base", "stable_average", "daily_stable_average"]
)
def test_job_matches_sql_definition_on_sample_tables(spark, name):
    data_dir = get_sample_dir("sf0.01")
    assert_same_rows(JOBS[name](spark, data_dir), run_sql(DEFINITIONS[name], data_dir))


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(on_empty_tables, empty_dir, name):
    result = on_empty_tables[name].result()
    assert result.num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    if name in JOBS_WITH_DEFINITIONS:
        assert_same_rows(result, run_sql(DEFINITIONS[name], empty_dir))


def test_reports_return_zeros_on_empty_tables(on_empty_tables):
    def get_distinct_rows(name, *columns):
        return set(collect_sorted_rows(on_empty_tables[name].result(), *columns))

    assert get_distinct_rows("funnel_summary", "rucs", "porcentaje") == {(0, 0.0)}
    assert get_distinct_rows("commercial_report", "valor") == {(0,)}
    assert get_distinct_rows("column_coverage", "cubiertos", "total", "cobertura") == {
        (0, 0, 0.0)
    }
    assert get_distinct_rows("report_by_activity") == {
        (True, "TOTAL", 0, 1.0, 0.0, 0.0, False)
    }
    assert get_distinct_rows("active_establishment_counts") == {(0, 0, 0, 0, 0.0)}
    checks = get_distinct_rows("quality_checks", "control", "aprobado")
    assert [name for name, passed in checks if not passed] == ["base_vacia"]
