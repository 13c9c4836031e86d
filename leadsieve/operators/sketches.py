"""Approximate aggregations using bounded-size sketches, for tables too large to count exactly."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    explode,
    floor,
    getbit,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    log2,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from leadsieve.functions.aggregates import sum_or_zero
from leadsieve.functions.arrays import double_array_literal
from leadsieve.functions.keys import buyer_id

# HyperLogLog with 2**14 registers: at most 16 KiB per sketch, 0.8% standard error.
HLL_BITS = 14
# A KLL sketch of this size has a rank error of about 0.1%.
QUANTILE_SKETCH_SIZE = 2000
_QUANTILE_POINTS = 200
# Number of frequent-value counters; the count error is below 4 / TRACKED_VALUES of all rows.
TRACKED_VALUES = 10_000
# Table-wide sketches are pre-aggregated into this many groups before the final single-task merge.
MERGE_GROUPS = 512


def sketch_values(df: DataFrame, group_cols: Sequence[str], column: str) -> DataFrame:
    """Build a mergeable quantile ``sketch`` of a column's non-null values for each group."""
    sketch = kll_sketch_agg_double(column, QUANTILE_SKETCH_SIZE).alias("sketch")
    return df.filter(isnotnull(column)).groupBy(*group_cols).agg(sketch)


def compute_sketch_quantiles(
    sketches: DataFrame, group_col: str, weight_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate weighted quantiles from the ``sketch`` column, per group and overall (``es_total``).

    Each sketch is weighted by ``weight_col``, but KLL merges don't support weights. Instead, a
    sketch is included in one merge per set bit of its weight, and evenly spaced quantiles of those
    few merged sketches are combined by weight. The rank error is below 0.5%.
    """
    is_total = col("es_total")
    bit_positions = sequence(lit(0), floor(log2(col(weight_col) * 1.5)).cast("int"))
    merged_sketch = kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch")
    sketches_by_bit = (
        sketches.withColumn("digit", explode(bit_positions))
        .filter(getbit(weight_col, "digit") == 1)
        .groupBy(group_col, "digit")
        .agg(merged_sketch)
        .groupingSets([[group_col, "digit"], ["digit"]], group_col, "digit")
        .agg((grouping(group_col) == 1).alias("es_total"), merged_sketch)
    )
    rank_grid = double_array_literal(
        [(i + 0.5) / _QUANTILE_POINTS for i in range(_QUANTILE_POINTS)]
    )
    value_count = kll_sketch_get_n_double("sketch")
    weighted_count = call_function("shiftleft", value_count, col("digit")).cast(
        "decimal(20,0)"
    )
    weighted_points = (
        sketches_by_bit.withColumn("stands_for", weighted_count)
        .withColumn(
            "mark", explode(kll_sketch_get_quantile_double("sketch", rank_grid))
        )
        .groupBy(is_total, group_col, "mark")
        .agg(F.sum("stands_for").alias("weight"))
    )
    group_window = Window.partitionBy(is_total, group_col)
    rank = F.sum("weight").over(group_window.orderBy("mark")) / F.sum("weight").over(
        group_window
    )
    quantile_exprs = [
        F.min(when(col("rank") >= q, col("mark"))) for q in quantiles.values()
    ]
    return (
        weighted_points.withColumn("rank", rank)
        .groupBy(is_total, group_col)
        .agg((F.sum("weight") / _QUANTILE_POINTS).cast("bigint"), *quantile_exprs)
        .toDF("es_total", group_col, "filas", *quantiles)
    )


def _by_merge_group(df: DataFrame) -> GroupedData:
    return df.withColumn("_group", spark_partition_id() % MERGE_GROUPS).groupBy(
        "_group"
    )


def sketch_buyers(invoices: DataFrame) -> DataFrame:
    """Build an HLL sketch of the buyers for each seller and source table."""
    sketch = hll_sketch_agg(buyer_id(col("id_comprador")), HLL_BITS)
    invoices_with_seller = invoices.filter(isnotnull("ruc_vendedor"))
    return invoices_with_seller.groupBy("ruc_vendedor", "tabla_origen").agg(
        sketch.alias("resumen")
    )


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate each seller's distinct buyer count across the source tables in ``sketches``."""
    return sketches.groupBy("ruc_vendedor").agg(
        count("*").alias("tablas"),
        hll_sketch_estimate(hll_union_agg("resumen")).alias("compradores"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact null and empty counts and approximate distinct counts per column in one pass.

    Values are hashed first, so nulls and empty strings are included in the distinct count.
    """

    def build_partial_profile(name: str, dtype: str) -> Column:
        is_empty = col(name) == "" if dtype == "string" else lit(False)
        return struct(
            count("*").alias("filas"),
            count_if(isnull(name)).alias("nulos"),
            count_if(is_empty).alias("vacios"),
            hll_sketch_agg(xxhash64(name), HLL_BITS).alias("sketch"),
        )

    profiles = array(*[build_partial_profile(name, dtype) for name, dtype in df.dtypes])
    partial_aggs = _by_merge_group(df).agg(profiles.alias("profiles"))

    def merge_profiles(index: int, name: str) -> Column:
        profile = col("profiles")[index]
        counts = [
            sum_or_zero(profile[field]).alias(field)
            for field in ("filas", "nulos", "vacios")
        ]
        distinct_count = hll_sketch_estimate(hll_union_agg(profile["sketch"], True))
        return struct(
            lit(name).alias("columna"), *counts, distinct_count.alias("distintos")
        )

    merged_profiles = array(
        *[merge_profiles(*column) for column in enumerate(df.columns)]
    )
    return partial_aggs.agg(merged_profiles.alias("profiles")).select(
        inline("profiles")
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find each column's values that occur in at least ``min_share`` of the rows, in one pass.

    The cutoff is 75% of ``min_share``, so sketch error can neither drop a value that reaches
    ``min_share`` nor include one below half of it.
    """
    cutoff = 0.75 * min_share
    top_k = math.ceil(2 / min_share)
    max_tracked = max(TRACKED_VALUES, 50 * top_k)

    def build_sketch(name: str) -> Column:
        values = col(name).cast("string")
        return call_function("approx_top_k_accumulate", values, lit(max_tracked)).alias(
            name
        )

    def estimate_top_k(name: str) -> Column:
        merged_sketch = call_function(
            "approx_top_k_combine", col(name), lit(max_tracked)
        )
        top_values = call_function("approx_top_k_estimate", merged_sketch, lit(top_k))
        return struct(lit(name).alias("campo"), top_values.alias("top"))

    partial_aggs = _by_merge_group(df).agg(
        count("*").alias("all_rows"), *map(build_sketch, columns)
    )
    summaries = array(*map(estimate_top_k, columns)).alias("summaries")
    return (
        partial_aggs.groupBy(lit(True))
        .agg(F.sum("all_rows").alias("all_rows"), summaries)
        .select("all_rows", inline("summaries"))
        .select("all_rows", "campo", inline("top").alias("valor", "filas"))
        .filter(isnotnull("valor") & (col("filas") >= cutoff * col("all_rows")))
        .drop("all_rows")
    )
