"""Per-group ranking and prefix sums that avoid sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, spark_partition_id

from leadsieve.session import materialize


def get_max_count(df: DataFrame, column: str) -> int:
    """Return the maximum of a count column, or 0 if empty, avoiding an aggregation's shuffle."""
    max_row = df.select(column).orderBy(desc(column)).first()
    return max_row[0] if max_row else 0


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    limit: int,
    rank_col: str = "puesto",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies a limit of up to 1,000 on both sides of the shuffle, so each task shuffles at most
    ``limit`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def with_prefix_sums(
    df: DataFrame, group_col: str, order_col: str, **amounts: Column
) -> DataFrame:
    """Add an exclusive prefix sum within each group for every named amount.

    ``group_col`` must be non-null and ``order_col`` unique within a group. Rows are evenly range
    partitioned; each partition is summed locally and offset by the totals of preceding partitions.
    Range boundaries are sampled, so the partitioned data is materialized before both uses to keep
    retried tasks consistent.
    """
    partitioned = materialize(
        df.repartitionByRange(group_col, order_col).withColumns(
            {"_slice": spark_partition_id(), **amounts}
        )
    )

    def prefix_sum(name: str, partition_by: Sequence[str], order_by: str) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(order_by)
        total = F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1))
        return coalesce(total, lit(0))

    slice_keys = [group_col, "_slice"]
    offsets = (
        partitioned.groupBy(slice_keys)
        .agg(*[F.sum(name).alias(name) for name in amounts])
        .select(
            *slice_keys,
            *[
                prefix_sum(name, [group_col], "_slice").alias(f"_{name}")
                for name in amounts
            ],
        )
    )
    local_sums = partitioned.withColumns(
        {name: prefix_sum(name, slice_keys, order_col) for name in amounts}
    )
    return local_sums.join(offsets, slice_keys).select(
        *df.columns, *[(col(name) + col(f"_{name}")).alias(name) for name in amounts]
    )
