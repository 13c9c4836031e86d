"""Tests for sketch error bounds and for uniform, deterministic stratified sampling."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, kll_sketch_get_n_double, when

from leadsieve.operators import sketches
from leadsieve.operators.summaries import stratified_sample
from leadsieve.plans import audits, invoices
from leadsieve.plans.definitions import load_definitions
from leadsieve.sources.tables import Tables
from tests.support import (
    make_df,
    collect_sorted_rows,
    run_sql,
    get_sample_dir,
    write_tables,
)


@pytest.fixture(params=["odd", "sample"])
def data_dir(request, odd_dir) -> str:
    return odd_dir if request.param == "odd" else get_sample_dir("sf0.1")


def assert_quantiles_within_rank_error(spark, data_dir):
    active_rows = run_sql(load_definitions()["active_rows"], data_dir)
    groups = defaultdict(list)
    for activity, amount in collect_sorted_rows(
        active_rows, "actividad_economica", "total_facturas"
    ):
        if amount is not None:
            groups[False, activity].append(amount)
            groups[True, None].append(amount)
    actual = collect_sorted_rows(audits.approx_activity_quantiles(spark, data_dir))
    assert len(actual) == len(groups)
    for is_total, activity, row_count, *quantiles in actual:
        values = sorted(groups[is_total, activity])
        assert row_count == len(values) and quantiles == sorted(quantiles)
        for q, quantile in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            assert quantile in values
            assert bisect_left(values, quantile) <= (q + 0.01) * row_count
            assert bisect_right(values, quantile) >= (q - 0.01) * row_count


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    assert_quantiles_within_rank_error(spark, data_dir)


def test_sketches_apply_weights_without_replicating_rows(spark):
    weighted_rows = [("a", 1, 2**40), ("a", 2, 3), ("a", 3, 10**12)]
    df = make_df(spark, "g string, v double, n bigint", weighted_rows)
    sketches_df = sketches.sketch_values(df, ["g", "n"], "v")
    quantiles_df = sketches.compute_sketch_quantiles(
        sketches_df, "g", "n", {"low": 0.5, "high": 0.55}
    )
    total_weight = 2**40 + 3 + 10**12
    assert collect_sorted_rows(quantiles_df) == [
        (False, "a", total_weight, 1, 3),
        (True, None, total_weight, 1, 3),
    ]


def test_rank_error_is_bounded_for_skewed_site_with_multiple_activities(
    spark, tmp_path
):
    loaded_at = datetime(2025, 3, 1, tzinfo=UTC)
    site = {"numero_establecimiento": 1, "estado_contribuyente": "ACTIVO"}
    registrations = [
        (1, "PAN"),
        (1, "PAN"),
        (1, "SAL"),
        (1, None),
        (2, "SAL"),
        (2, "SOL"),
    ]
    amounts = [(1, float(n * n)) for n in range(5_003)] + [
        (2, -1.0 - n) for n in range(900)
    ]
    data_dir = write_tables(
        tmp_path,
        registro_rucs=[
            {**site, "numero_ruc": r, "actividad_economica": a}
            for r, a in registrations
        ],
        facturacion=[
            (ruc, 1, ruc, "2025/01", 1, total, 1, loaded_at) for ruc, total in amounts
        ],
    )
    assert_quantiles_within_rank_error(spark, data_dir)
    billing_df = Tables(spark, data_dir).billing
    sketches_df = sketches.sketch_values(billing_df, ["numero_ruc"], "total_facturas")
    assert collect_sorted_rows(
        sketches_df.select(kll_sketch_get_n_double("sketch"))
    ) == [(900,), (5_003,)]


def test_estimates_distinct_buyers_from_stored_sketches(spark, folder, data_dir):
    source_tables = defaultdict(set)
    buyers = defaultdict(set)
    invoices_df = Tables(spark, data_dir).invoices.dropna(subset="ruc_vendedor")
    for seller, table, buyer in collect_sorted_rows(
        invoices_df[["ruc_vendedor", "tabla_origen", "id_comprador"]]
    ):
        source_tables[seller].add(table)
        buyers[seller].add((buyer or "").strip(" ").lstrip("0"))
    estimates_df = invoices.approx_distinct_buyers(spark, data_dir, folder.path)
    assert all(folder.path in file for file in estimates_df.inputFiles())
    actual = collect_sorted_rows(estimates_df)
    assert [row[:2] for row in actual] == sorted(
        (seller, len(t)) for seller, t in source_tables.items()
    )
    for seller, _, estimate in actual:
        exact = len(buyers[seller] - {"", "9999999999999"})
        assert estimate == pytest.approx(exact, rel=0.05, abs=2 if exact else 0)


def test_register_profile_is_exact_except_for_distinct_counts(spark, data_dir):
    columns = Tables(spark, data_dir).register.toArrow().to_pydict()
    actual = collect_sorted_rows(audits.approx_register_profile(spark, data_dir))
    assert len(actual) == 19
    for name, row_count, null_count, empty_count, distinct_count in actual:
        values = columns[name]
        assert (row_count, null_count, empty_count) == (
            len(values),
            values.count(None),
            values.count(""),
        )
        assert distinct_count == pytest.approx(len(set(values)), rel=0.05)


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    value = when(bucket < 10, "").when(bucket < 14, "rare").when(bucket < 400, "chain")
    value = value.when(bucket < 900, col("id").cast("string"))
    df = spark.range(0, 300_000, 1, 6).select(
        value.alias("text"), col("id").alias("number")
    )
    assert collect_sorted_rows(sketches.frequent_values(df, ["text", "number"])) == [
        ("text", "", pytest.approx(3_000, abs=600)),
        ("text", "chain", pytest.approx(115_800, abs=600)),
    ]


def test_dominant_party_estimates_are_within_error_bounds(spark, data_dir):
    raw_invoices = Tables(spark, data_dir).invoices.toArrow()
    counts = Counter(
        (name, str(value))
        for name in ("ruc_vendedor", "id_comprador")
        for value in raw_invoices[name].drop_null().to_pylist()
    )
    estimates = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            invoices.approx_dominant_parties(spark, data_dir)
        )
    }
    assert {
        party for party, count in counts.items() if count >= 0.01 * len(raw_invoices)
    } <= estimates.keys()
    for party, estimate in estimates.items():
        assert counts[party] >= 0.005 * len(raw_invoices)
        assert estimate == pytest.approx(counts[party], abs=0.002 * len(raw_invoices))


def test_stratified_sample_is_uniform_deterministic_and_weighted(spark):
    stratum = when(col("id") < 10, 0).otherwise(1 + col("id") % 2)
    df = spark.range(20_010).withColumn("level", stratum)
    sample = collect_sorted_rows(stratified_sample(df, "level", "id", 500, seed=1))
    assert Counter(row[1:] for row in sample) == {
        (0, 1.0): 10,
        (1, 20.0): 500,
        (2, 20.0): 500,
    }
    assert all(
        200 < n < 300 for n in Counter(key // 5003 for key, _, _ in sample).values()
    )
    assert sample == collect_sorted_rows(
        stratified_sample(df.repartition(7), "level", "id", 500, seed=1)
    )
    assert sample != collect_sorted_rows(
        stratified_sample(df, "level", "id", 500, seed=2)
    )


def test_review_sample_is_representative_of_processed_base(spark, odd_dir):
    processed = run_sql(load_definitions()["processed_base"], odd_dir)
    sample = collect_sorted_rows(audits.review_sample(spark, odd_dir, per_level=3))
    assert Counter(row[2] for row in sample) == dict.fromkeys(range(4), 3)
    assert sum(row[-1] for row in sample) == pytest.approx(processed.num_rows)
    population = collect_sorted_rows(
        processed, "id_establecimiento", "numero_ruc", "precision"
    )
    assert {row[:3] for row in sample} <= set(population)
