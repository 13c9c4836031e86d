"""Tests for query plan scalability: pushdown, shuffle counts and skew handling."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    when,
    xxhash64,
)

from leadsieve.operators import extraction, invoices, sketches
from leadsieve.operators.joins import left_join_skewed, lookup
from leadsieve.operators.similarity import match_names, word_set
from leadsieve.plans import audits, reports, scores
from leadsieve.plans.funnel import Funnel
from leadsieve.plans.invoices import CLEAN, clean_invoices
from leadsieve.sources.location import rebalance_by_label
from leadsieve.sources.pieces import PiecewiseBackup
from leadsieve.sources.tables import Tables
from tests.support import (
    list_parquet_files,
    capture_jobs_and_stages,
    collect_sorted_rows,
    get_sample_dir,
    settings,
    count_jobs_and_shuffles,
)

# Disable auto-broadcast and lower the AQE thresholds so a partition of a few MB counts as skewed.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df) -> int:
    return len(re.findall(r"\bExchange (hash|range|Single)", get_physical_plan(df)))


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 500)
    return spark.range(0, 300_000, 1, 8).select(
        key.alias("k"), xxhash64("id").alias("payload")
    )


def test_skew_join_applies_between_two_aggregations(spark, hot_rows):
    with settings(spark, LARGE_SCALE_CONF):
        joined_df = lookup(hot_rows, hot_rows.groupBy("k").count(), "k")
        result = joined_df.groupBy("k").agg(F.max(col("payload") % col("count")))
        result.collect()
        assert "skew=true" in get_physical_plan(result)


def test_left_join_handles_right_side_skew(spark, hot_rows):
    keys = spark.range(600).toDF("k")
    with settings(spark, LARGE_SCALE_CONF):
        result = left_join_skewed(keys, hot_rows, ["k"]).agg(
            count("*"), F.max("payload")
        )
        assert result.collect()[0][0] == 300_100
        assert "skew=true" in get_physical_plan(result)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_large_lookup_avoids_broadcast_and_handles_skew(spark, hot_rows, how):
    with settings(
        spark, LARGE_SCALE_CONF | {"spark.sql.autoBroadcastJoinThreshold": "10m"}
    ):
        joined_df = lookup(hot_rows, spark.range(600).toDF("k"), "k", how, large=True)
        result = joined_df.agg(count("*"), F.max("payload"))
        assert result.collect()[0][0] == 300_000
        assert "skew=true" in get_physical_plan(
            result
        ) and "Broadcast" not in get_physical_plan(result)


def test_orphan_billing_audit_does_not_broadcast_register(spark, odd_dir):
    result = audits.orphan_billing(spark, odd_dir)
    assert result.collect()
    assert "Broadcast" not in get_physical_plan(result)


@pytest.mark.parametrize("stem", ["A B C D", "A B C D E F G H I J K"])
def test_near_duplicate_names_match_without_pairwise_comparison(spark, stem):
    near_duplicates = spark.range(20_000).select(
        col("id").alias("owner"),
        word_set(concat_ws(" ", lit(stem), "id")).alias("words"),
    )
    alternate_names = near_duplicates.filter("owner % 2 = 0").withColumn(
        "words", lit(["OTHER"])
    )
    result = match_names(
        near_duplicates.toDF("asker", "words"), near_duplicates.union(alternate_names)
    )
    assert (
        result.filter("owner = asker and similarity = 1 and candidates = 20000").count()
        == 20_000
    )


def test_owner_with_many_names_matches_without_pairwise_comparison(spark):
    digit_tokens = [
        concat(lit(position), expr(f"id div {40**position} % 40"))
        for position in range(3)
    ]
    names = spark.range(40**3).select(
        "id", array(*digit_tokens, lit("SA")).alias("words")
    )
    result = match_names(names, names.withColumn("owner", lit(7)))
    assert (
        result.filter("owner = 7 and similarity = 1 and candidates = 1").count()
        == 40**3
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        info_plan = get_physical_plan(extraction.general_info(tables.register))
        gaps_plan = get_physical_plan(scores.missing_month_gaps(spark, odd_dir))
    assert (
        "Not(EqualTo(estado_contribuyente,SUSPENDIDO))" in info_plan
        and "direccion" not in info_plan
    )
    assert (
        "In(periodo" in gaps_plan
        and "struct<id_establecimiento:bigint,periodo:string>" in gaps_plan
    )


def test_scoring_shuffles_once_to_count_histories_and_once_to_aggregate_them(
    spark, odd_dir
):
    _, shuffle_count = count_jobs_and_shuffles(
        spark, lambda: scores.establishment_income(spark, odd_dir).collect()
    )
    assert shuffle_count == 2
    assert "Python" not in get_physical_plan(
        scores.establishment_income(spark, odd_dir)
    )


def test_rebalance_by_label_splits_skewed_partition_and_limits_file_count(
    spark, folder, hot_rows
):
    label = when(col("k") == 0, "hot").when(col("k") < 13, col("k").cast("string"))
    df = hot_rows.filter(label.isNotNull()).repartition(32)
    with settings(
        spark,
        LARGE_SCALE_CONF | {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "400k"},
    ):
        assert folder.store(rebalance_by_label(df, label), label).count() == df.count()
    assert len(list_parquet_files(folder.output("hot"))) > 1
    assert len(list_parquet_files(folder)) < 2 * len(folder.labels())


def test_clean_invoices_writes_one_file_per_month_regardless_of_task_count(
    spark, folder
):
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, {"spark.sql.shuffle.partitions": "32", **no_coalesce_conf}):
        clean_invoices(spark, get_sample_dir("sf0.001"), folder.path)
    assert len(list_parquet_files(folder / CLEAN)) == len((folder / CLEAN).labels())


def test_compaction_writes_one_file_per_task_without_buffering_rows(spark, folder):
    session = spark.newSession()
    writers_conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    source = when(col("id") < 8_100, "large").when(col("id") < 8_200, "small")
    df = session.range(10_300).withColumn("source", source)
    backup = PiecewiseBackup(folder, "merged", df.schema, "source")
    _, stages = capture_jobs_and_stages(
        session, lambda: backup.merge(df, rows_per_file=1_000)
    )
    (write_stage,) = [stage for stage in stages if stage.outputRecords() == 10_300]
    task_ids = [file.name.split("-")[1] for file in list_parquet_files(backup.target)]
    assert len(task_ids) == len(set(task_ids)) == 9 + 1 + 3
    assert write_stage.peakExecutionMemory() == 0
    assert collect_sorted_rows(backup.read()) == collect_sorted_rows(df)
    assert session.conf.get(writers_conf_key, None) is None


def test_table_sketches_use_two_stage_aggregation(hot_rows):
    for result in (
        sketches.frequent_values(hot_rows, ["k"]),
        sketches.profile_columns(hot_rows),
    ):
        assert count_shuffles(
            result
        ) == 2 and "hashpartitioning(_group" in get_physical_plan(result)


def test_invoices_are_partially_deduplicated_before_single_shuffle(spark, odd_dir):
    latest_df = invoices.get_latest_invoices(
        Tables(spark, odd_dir).invoices, with_buyer=False
    )
    plan = get_physical_plan(latest_df)
    assert count_shuffles(latest_df) == 1 and "id_comprador" not in plan
    assert re.search(r"WindowGroupLimit .*Partial", plan.partition("Exchange")[2])


def test_reports_read_only_required_tables(spark, odd_dir):
    assert "afiliados" not in "".join(Funnel(spark, odd_dir).leads.inputFiles())
    plan = get_physical_plan(reports.funnel_summary(spark, odd_dir))
    assert not re.search("Python|Cartesian|NestedLoop|regexp_extract_all", plan)
