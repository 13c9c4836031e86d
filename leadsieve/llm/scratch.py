"""Intermediate tables that survive executor loss and release their disk space early."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from leadsieve.session import materialize, set_missing_conf, get_shared_dir

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class ScratchTables(ExitStack):
    """The working tables of one operator, in the folder named by ``spark.checkpoint.dir``.

    Once a table is written nothing needs the shuffles that led to it, so Spark is told to drop
    their files at once. An operator's peak disk use is then that of its largest step.
    """

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a Parquet table that lasts until the ``with`` block exits."""
        folder = self.enter_context(get_shared_dir(df.sparkSession).scratch_folder())
        with _shuffle_cleanup_enabled(df.sparkSession):
            df.write.parquet(folder.path, compression="zstd")
        return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a table that lasts until the application ends."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    added_keys = set_missing_conf(spark, _SHUFFLE_CLEANUP_CONF)
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)
