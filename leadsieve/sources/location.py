"""Path operations and Parquet dataset I/O on any file system that Spark supports."""

from __future__ import annotations

import json
import logging
import re
import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit, sha2, when
from pyspark.sql.types import StructType

from leadsieve.schemas import check_schema

log = logging.getLogger("leadsieve")

SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# The partition column of a dataset, as in ``salida=2025_01``. Its values are called labels.
OUTPUT_LABEL = "salida"
# Sibling directory that holds the previous versions of a published dataset.
PREVIOUS_VERSIONS_DIR = "_anteriores"
_DATASET_ENTRY_PREFIXES = ("part-", f"{OUTPUT_LABEL}=")
_SCRATCH = "leadsieve-scratch"
_HADOOP_PATH = "org.apache.hadoop.fs.Path"


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(columns)


def safe_label(name: Column) -> Column:
    """Return ``name`` if it is safe to use in a partition path, otherwise its SHA-256 hash."""
    return when(name.rlike(r"\A[0-9A-Za-z_-]{1,128}\z"), name).otherwise(
        sha2(name, 256)
    )


def rebalance_by_label(df: DataFrame, label: Column) -> DataFrame:
    """Rebalance rows by label before a partitioned write, splitting skewed partitions by size.

    After a shuffle on any other key, every task would write a small file for every label.
    """
    return (
        df.withColumn(OUTPUT_LABEL, label)
        .hint("rebalance", OUTPUT_LABEL)
        .drop(OUTPUT_LABEL)
    )


class Location:
    """A file or directory path. ``location / "name"`` returns a child path.

    Each dataset has its own directory, so overwriting one never affects another that shares its
    name prefix.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._is_own = False

    def __truediv__(self, name: str) -> Location:
        if name in ("", ".", "..") or "/" in name:
            raise ValueError(f"{name!r} is not the name of an entry inside {self.path}")
        return Location(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    def _hadoop_path(self, path: str | None = None):
        return getattr(self.spark._jvm, _HADOOP_PATH)(path or self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path().getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, independent of the working directory."""
        return self._file_system.makeQualified(self._hadoop_path()).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._hadoop_path())

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        return self._file_system.getContentSummary(self._hadoop_path()).getLength()

    def is_complete(self) -> bool:
        """Return whether this directory has the ``_SUCCESS`` marker of a completed write."""
        return (self / SUCCESS_MARKER).exists()

    def names(self, pattern: str = "*", holding: str | None = None) -> list[str]:
        """List child names matching a glob, optionally only those containing the file ``holding``."""
        escaped_path = re.sub(r"([*?\[\]{}\\])", r"\\\1", self.path)
        glob = "/".join(part for part in (escaped_path, pattern, holding) if part)
        statuses = self._file_system.globStatus(self._hadoop_path(glob)) or []
        paths = (status.getPath() for status in statuses)
        return sorted(
            (path.getParent() if holding else path).getName() for path in paths
        )

    def labels(self) -> list[str]:
        """List this dataset's partition labels."""
        return [name.partition("=")[2] for name in self.names(f"{OUTPUT_LABEL}=*")]

    def new_entry(self, prefix: str) -> Location:
        """Return a unique child path with the given prefix."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def output(self, label: str) -> Location:
        """Return the partition directory for ``label``."""
        return self / f"{OUTPUT_LABEL}={label}"

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        if not self.exists():
            raise FileNotFoundError(self.path)
        stream = self._file_system.open(self._hadoop_path())
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file."""
        stream = self._file_system.create(self._hadoop_path(), True)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def report(self, subject: str, **metrics: object) -> None:
        """Log a job's metrics and write them to ``_informes/<subject>.json`` in this directory."""
        text = json.dumps(metrics, ensure_ascii=False)
        log.info("%s: %s", subject, text)
        (self / "_informes" / f"{subject}.json").write_text(text + "\n")

    def replacing_writer(
        self, df: DataFrame, label: Column | None = None
    ) -> DataFrameWriter:
        """Return an overwrite-mode writer. Raise if this path holds anything but a dataset."""
        self._require_replaceable()
        self._is_own |= not self.exists()
        writer = _partitioned_writer(df, label)
        writer.option(_SUCCESS_MARKER_SETTING, True).option(
            "partitionOverwriteMode", "static"
        )
        return writer.mode("overwrite")

    def write(self, df: DataFrame, label: Column | None = None) -> None:
        """Write ``df`` as Parquet, overwriting the whole dataset, including stale partitions.

        If ``label`` is given, write one partition per value in a single pass.
        """
        self.replacing_writer(df, label).parquet(self.path)

    @contextmanager
    def publishing(self) -> Iterator[Location]:
        """Yield a sibling staging directory that replaces this one only if the block succeeds.

        The data is written once and then renamed. The previous dataset is never overwritten: it
        moves to the sibling ``_anteriores`` directory until a retention policy expires it.
        """
        self._require_replaceable()
        parent_uri, _, name = self.uri.rpartition("/")
        parent_dir = Location(self.spark, parent_uri)
        with parent_dir.scratch_folder("_nuevo") as staging_dir:
            yield staging_dir
            (staging_dir / SUCCESS_MARKER).write_text("")
            if self.exists():
                version = f"{name}-{time.strftime('%Y%m%dT%H%M%S')}"
                self._move_to((parent_dir / PREVIOUS_VERSIONS_DIR).new_entry(version))
            staging_dir._move_to(self)

    def publish(self, df: DataFrame, label: Column | None = None) -> DataFrame:
        """Like ``store``, but a failure at any point leaves the previous dataset readable."""
        with self.publishing() as staging_dir:
            staging_dir.write(df, label)
        return self._read_back(df, label)

    def discard_if_own(self) -> None:
        """Delete this directory only if it was created by a write from this instance."""
        if self._is_own:
            self._file_system.delete(self._hadoop_path(), True)
            self._is_own = False

    def store(self, df: DataFrame, label: Column | None = None) -> DataFrame:
        """Write ``df`` and return a DataFrame backed by the written files."""
        self.write(df, label)
        return self._read_back(df, label)

    def store_counting(
        self,
        df: DataFrame,
        condition: Column | None = None,
        label: Column | None = None,
    ) -> tuple[DataFrame, int]:
        """Like ``store``, but also count all rows, or those matching ``condition``, while writing."""
        observation = Observation()
        count = F.count("*") if condition is None else count_if(condition)
        return (
            self.store(df.observe(observation, count.alias("rows")), label),
            observation.get["rows"],
        )

    def store_temporarily(
        self, df: DataFrame, label: Column | None = None
    ) -> DataFrame:
        """Like ``store``, but use a new subdirectory that is deleted when the application exits."""
        temp_dir = self.new_entry(_SCRATCH)
        _partitioned_writer(df, label).option(_SUCCESS_MARKER_SETTING, False).parquet(
            temp_dir.path, "errorifexists"
        )
        self._file_system.deleteOnExit(temp_dir._hadoop_path())
        return temp_dir._read_back(df, label)

    @contextmanager
    def scratch_folder(self, prefix: str = _SCRATCH) -> Iterator[Location]:
        """Yield a unique temporary subdirectory and delete it when the block exits."""
        temp_dir = self.new_entry(prefix)
        try:
            yield temp_dir
        finally:
            self._file_system.delete(temp_dir._hadoop_path(), True)

    def require_complete(self) -> None:
        """Raise if the dataset is missing or partially written."""
        if not self.is_complete():
            raise FileNotFoundError(f"no completely written dataset at {self.path}")

    def read(self, schema: StructType) -> DataFrame:
        """Read the dataset, validating that it is complete and has exactly the declared columns."""
        self.require_complete()
        df = self.spark.read.parquet(self.path)
        check_schema(df.schema, schema, self.path, exact=True)
        return df

    def read_output(self, label: str, schema: StructType) -> DataFrame:
        """Read one partition. Empty partitions have no directory, so a missing one reads as empty."""
        return self.read_parts(filter(Location.exists, [self.output(label)]), schema)

    def read_parts(
        self, locations: Iterable[Location], schema: StructType
    ) -> DataFrame:
        """Read the given Parquet subdirectories as one DataFrame, empty if there are none."""
        paths = [location.path for location in locations]
        if not paths:
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _read_back(self, df: DataFrame, label: Column | None) -> DataFrame:
        stored_df = self.spark.read.schema(df.schema).parquet(self.path)
        return stored_df if label is None else stored_df.drop(OUTPUT_LABEL)

    def _require_replaceable(self) -> None:
        unexpected = [
            name
            for name in self.names("[!_.]*")
            if not name.startswith(_DATASET_ENTRY_PREFIXES)
        ]
        if unexpected or self._file_system.isFile(self._hadoop_path()):
            raise FileExistsError(
                f"{self.path} holds something other than an earlier output"
            )

    def _move_to(self, target: Location) -> None:
        self._file_system.mkdirs(target._hadoop_path().getParent())
        if not self._file_system.rename(self._hadoop_path(), target._hadoop_path()):
            raise OSError(f"could not rename {self.path} to {target.path}")


def _partitioned_writer(df: DataFrame, label: Column | None) -> DataFrameWriter:
    if label is None:
        return df.write
    return df.withColumn(OUTPUT_LABEL, label).write.partitionBy(OUTPUT_LABEL)
