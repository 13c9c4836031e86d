"""Readers for the tables of a text corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadsieve.sources.tables import Tables

# A file of up to this size usually has one row group, which only one task can read.
_ONE_TASK_BYTES = 64 * 2**20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from ``data_dir``."""
    return Tables(spark, data_dir).read(table_name)


def read_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Like ``read_table``, but repartition a single small file to parallelize costly per-row work."""
    tables = Tables(spark, data_dir)
    df = tables.read(table_name)
    size_bytes = (tables.folder / f"{table_name}.parquet").size()
    if size_bytes > _ONE_TASK_BYTES or len(df.inputFiles()) > 1:
        return df
    return df.repartition(
        min(spark.sparkContext.defaultParallelism, 1 + size_bytes // 2**20)
    )
