"""Shared input, checkpoint and restart handling for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from leadsieve.session import defaulting_to
from leadsieve.sources.location import Location
from leadsieve.sources.revisions import KeyedTable

# State has one row per taxpayer or establishment, which is too large for the executor heaps.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would cost an extra read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    input_dir: Location, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories using the given schema."""
    reader = input_dir.spark.readStream.schema(schema)
    reader.options(maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True)
    return reader.parquet(input_dir.path)


class StreamJob(ABC):
    """A streaming job that stores its output and checkpoints in one directory.

    Restarting a job on the same directory resumes from its checkpoints and processes every
    row exactly once.
    """

    def __init__(self, folder: Location) -> None:
        self.folder = folder

    @abstractmethod
    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored result as of the last completed batch."""

    def start(self, stream_df: DataFrame, **trigger: object) -> list[StreamingQuery]:
        """Run in the background; ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        trigger = trigger or {"processingTime": "1 minute"}
        with defaulting_to(stream_df.sparkSession, ROCKSDB_STATE_SETTINGS):
            return [
                writer.option(
                    "checkpointLocation", (self.folder / "_avance" / name).path
                )
                .trigger(**trigger)
                .start()
                for name, writer in self.writers(stream_df).items()
            ]

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the stored result."""
        queries = self.start(stream_df, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.read()


class AggregateJob(StreamJob):
    """A streaming aggregation job that upserts the rows changed by each micro-batch."""

    schema: StructType
    key: tuple[str, ...]

    def __init__(self, folder: Location) -> None:
        super().__init__(folder)
        self.table = KeyedTable(folder / "tabla", self.schema, self.key)

    @abstractmethod
    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Aggregate the input stream to one row per key."""

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the rows changed by a micro-batch. Spark replays a batch that was interrupted."""
        self.table.upsert(batch_df, batch_id)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        writer = self.aggregate(stream_df).writeStream.outputMode("update")
        return {"tabla": writer.foreachBatch(self.store_batch)}

    def read(self) -> DataFrame:
        return self.table.read()


def append_to(target: Location, stream_df: DataFrame) -> DataStreamWriter:
    """Return a Parquet append writer. The sink's metadata log hides uncommitted batches' files."""
    return stream_df.writeStream.format("parquet").option("path", target.path)
