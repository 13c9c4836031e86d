"""Spark session configuration, shared storage and materialization of intermediate results."""

from __future__ import annotations

import re
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, struct

from leadsieve.sources.location import Location

T = TypeVar("T")

SHARED_DIR_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

# Without concurrent writers, each task sorts its rows by output partition before writing.
UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

# Both groups of settings affect performance only, not results.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    **UNSORTED_WRITES,
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# This much Parquet expands to a few hundred megabytes, which one task can sort in memory.
STORED_BYTES_PER_PARTITION = 64 * 2**20
MAX_PARTITIONS = 200_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs; ``master`` defaults to that of ``spark-submit``.

    ``settings`` and the cluster configuration take precedence over ``DEFAULT_SETTINGS``.
    """
    builder = SparkSession.builder.appName("leadsieve")
    builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_missing_conf(spark, DEFAULT_SETTINGS)
    return spark


def set_missing_conf(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not already configured and return their keys."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys


@contextmanager
def defaulting_to(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already configured, unsetting them on exit."""
    applied_keys = set_missing_conf(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Scale the initial shuffle partition count to the input size; AQE coalesces any excess.

    AQE never adds partitions to an aggregation or sort, so too few would cause disk spills.
    """
    num_partitions = min(input_bytes // STORED_BYTES_PER_PARTITION, MAX_PARTITIONS)
    if num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        set_missing_conf(spark, {INITIAL_PARTITIONS_SETTING: str(num_partitions)})


def get_shared_dir(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``, which outlives any executor.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if path is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_DIR_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="leadsieve-"))
        path = sc.getCheckpointDir()
    return Location(spark, path)


def resolve_output_folder(spark: SparkSession, out_dir: str | None = None) -> Location:
    """Return ``out_dir`` if given, otherwise a unique location under the shared directory."""
    if out_dir is not None:
        return Location(spark, out_dir)
    return get_shared_dir(spark) / f"leadsieve-output-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared directory and read it back, so it is computed only once.

    This truncates the lineage, and the data survives executor loss. Unlike a checkpoint, it also
    gives downstream steps column pruning and accurate size statistics for join planning. The
    temporary directory is deleted when the application ends.
    """
    return get_shared_dir(df.sparkSession).store_temporarily(df)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals, avoiding the Python workers of ``createDataFrame``."""
    rows_array = array(*[struct(*map(lit, row)) for row in rows])
    return spark.tvf.inline(rows_array.cast(f"array<struct<{schema}>>"))


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def ship_module_to_executors(module_name: str) -> None:
    """Register a module or package to be pickled by value, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
