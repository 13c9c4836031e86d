"""A backup that is taken in many small pieces and then merged into few files of bounded size."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, pmod, xxhash64
from pyspark.sql.types import StructType

from leadsieve.operators.joins import lookup
from leadsieve.session import (
    MAX_PARTITIONS,
    UNSORTED_WRITES,
    defaulting_to,
    materialize,
)
from leadsieve.sources.location import OUTPUT_LABEL, Location, safe_label

ROWS_PER_FILE = 2_000_000
CHUNK_COLUMN = "pieza"


class PiecewiseBackup:
    """The dataset ``folder/name``, with one output for each value of the column ``source``."""

    def __init__(
        self, folder: Location, name: str, schema: StructType, source: str
    ) -> None:
        self.folder, self.target = folder, folder / name
        self.schema, self.source = schema, source

    @contextmanager
    def pieces(self, rows: DataFrame, piece: Column) -> Iterator[DataFrame]:
        """Write one piece for each output and value of ``piece``, and give them as read back.

        They are removed when the block ends, unless it ends with an error.
        """
        stored = self.folder.new_entry("_piezas")
        labelled = rows.withColumns({OUTPUT_LABEL: self._label(), CHUNK_COLUMN: piece})
        writer = stored.replacing_writer(
            labelled.hint("rebalance", OUTPUT_LABEL, CHUNK_COLUMN)
        )
        writer.partitionBy(OUTPUT_LABEL, CHUNK_COLUMN).parquet(stored.path)
        yield rows.sparkSession.read.schema(labelled.schema).parquet(stored.path).drop(
            OUTPUT_LABEL
        )
        stored.discard_if_own()

    def merge(self, pieces: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Publish the pieces, or the backup as it was ``read``, as the backup.

        An output within ``rows_per_file`` becomes one file. A larger one is dealt over as many
        tasks as it needs files at least, and so gets at most twice that many. Rows go straight
        from the shuffle into their file, without a sort that would hold them in memory.
        """
        dealt = self._dealt(pieces.select(self.schema.names), rows_per_file)
        with self.target.publishing() as staged, defaulting_to(
            dealt.sparkSession, UNSORTED_WRITES
        ):
            writer = staged.replacing_writer(dealt, self._label())
            writer.option("maxRecordsPerFile", rows_per_file).parquet(staged.path)

    def read(self) -> DataFrame:
        """The rows of the merged backup."""
        self.target.require_complete()
        return self.target.read_parts(
            map(self.target.output, self.target.labels()), self.schema
        )

    def _dealt(self, rows: DataFrame, rows_per_file: int) -> DataFrame:
        """The rows in one partition for each file that their outputs need.

        Partitions are numbered from one row per output; a hash would put several files in one.
        """
        files = col("_files")
        sizes = rows.groupBy(self.source).agg(
            ceil(count("*") / rows_per_file).alias("_files")
        )
        first = F.sum(files).over(Window.orderBy(self.source)) - files
        outputs = materialize(sizes.withColumn("_first", first))
        total = outputs.agg(F.sum(files)).first()[0] or 1
        number = col("_first") + pmod(xxhash64(*rows.columns), files)
        return (
            lookup(rows, outputs, self.source, nulls_match=True)
            .repartitionById(min(total, MAX_PARTITIONS), number.cast("int"))
            .select(rows.columns)
        )

    def _label(self) -> Column:
        return safe_label(col(self.source))
