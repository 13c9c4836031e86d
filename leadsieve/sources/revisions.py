"""Versioned tables stored as numbered Parquet directories.

Plain Parquet cannot be safely updated in place. Each update instead writes the next
``revision=N`` directory, which becomes visible to readers only once it is committed. An
interrupted update is therefore invisible, and a retry simply overwrites that directory. This
module never deletes revisions from earlier runs; ``superseded`` lists those that can be expired.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from leadsieve.schemas import LONG, get_column_types, schema_of
from leadsieve.sources.location import SUCCESS_MARKER, Location, rebalance_by_label

_REVISION = "revision"


class VersionedTable:
    """A table in which each revision is a full snapshot. Supports one writer at a time."""

    def __init__(self, folder: Location, schema: StructType) -> None:
        self.folder = folder
        self.schema = schema

    def revisions(self) -> list[int]:
        """List the committed revision numbers in ascending order."""
        names = self.folder.names(f"{_REVISION}=*", holding=SUCCESS_MARKER)
        return sorted(int(name.partition("=")[2]) for name in names)

    def location(self, revision: int) -> Location:
        """Return the directory of a revision."""
        return self.folder / f"{_REVISION}={revision}"

    def add(self, df: DataFrame, label: Column | None = None) -> int:
        """Write the next revision and return its number."""
        revision = max(self.revisions(), default=-1) + 1
        df = df.select(self.schema.names)
        self.location(revision).write(
            df if label is None else rebalance_by_label(df, label), label
        )
        return revision

    def read(self) -> DataFrame:
        """Read the latest revision, or return an empty DataFrame if there is none."""
        return self.folder.read_parts(
            map(self.location, self.revisions()[-1:]), self.schema
        )

    def superseded(self) -> list[Location]:
        """List the directories that new readers no longer need."""
        return [self.location(revision) for revision in self.revisions()[:-1]]


class PartitionedTable(VersionedTable):
    """A table partitioned by a label such as month; a revision replaces only its own partitions."""

    def parts(self) -> dict[str, Location]:
        """Map each partition label to the location of its latest version."""
        return dict(self._all_parts())

    def read(self, labels: Sequence[str] | None = None) -> DataFrame:
        """Read the latest version of all partitions, or of those with the given labels."""
        partitions = self.parts()
        selected = (
            partitions.keys() if labels is None else partitions.keys() & set(labels)
        )
        return self.folder.read_parts(
            [partitions[label] for label in sorted(selected)], self.schema
        )

    def superseded(self) -> list[Location]:
        current_paths = {location.path for location in self.parts().values()}
        return [
            location
            for _, location in self._all_parts()
            if location.path not in current_paths
        ]

    def _all_parts(self) -> list[tuple[str, Location]]:
        folders = map(self.location, self.revisions())
        return [
            (label, folder.output(label))
            for folder in folders
            for label in folder.labels()
        ]


class KeyedTable:
    """A streaming upsert table: batch N writes the rows for its changed keys as revision N.

    To limit the number of directories, every ``merge_every`` batches are compacted into one, every
    ``merge_every`` of those into another, and so on. Each row is thus rewritten a logarithmic number
    of times, and the directories for a batch range follow from its IDs without a file listing.

    Args:
        combine: an aggregation that reduces any of the table's rows to one per key and can be
            reapplied to its own output. By default, the latest row for each key is kept.
        part: a partition label derived from the key. Each directory is partitioned by it, so that
            looking up a few keys does not require a full scan.
        expire: delete directories written by this instance as soon as they are superseded.
            A reader that is still using one fails and must restart.
    """

    def __init__(
        self,
        folder: Location,
        schema: StructType,
        key: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
        merge_every: int = 16,
        part: Column | None = None,
        expire: bool = False,
    ) -> None:
        if merge_every < 2:
            raise ValueError(f"merging takes at least two batches, not {merge_every}")
        self.folder = folder
        self.schema = schema
        self.key = list(key)
        self.combine = combine
        self.merge_every = merge_every
        self.part = part
        self.expire = expire
        self._changes = VersionedTable(
            folder / "cambios", schema_of(**get_column_types(schema), lote=LONG)
        )
        self._merges = folder / "fusiones"
        self._expiring: list[Location] = []

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch with at most one row per key. Replaying a batch is idempotent."""
        if self._holding(batch_id, batch_id + 1).is_complete():
            # Force evaluation: a streaming query commits its state only if the batch is computed.
            df.write.format("noop").mode("append").save()
        else:
            self._write(df, batch_id, batch_id + 1)
        end, span = batch_id + 1, 1
        while end % (span * self.merge_every) == 0:
            span *= self.merge_every
        if not self._holding(end - span, end).is_complete():
            self._write(self.latest(self.history(end, end - span)), end - span, end)
        if self._expiring:
            required_paths = self._needed_after(batch_id)
            for location in self._expiring:
                if location.path not in required_paths:
                    location.discard_if_own()
            self._expiring = [
                location
                for location in self._expiring
                if location.path in required_paths
            ]

    def changed_in(self, batch_id: int) -> DataFrame:
        """Read the rows written by a batch."""
        return self._read([self._holding(batch_id, batch_id + 1)], None).drop("lote")

    def parts_changed_in(self, batch_id: int) -> list[str]:
        """List the labels of the partitions changed by a batch."""
        return self._holding(batch_id, batch_id + 1).labels()

    def history(
        self,
        before: int | None = None,
        since: int = 0,
        parts: Collection[str] | None = None,
    ) -> DataFrame:
        """Read all stored row versions for batches ``[since, before)``, in all or some partitions."""
        end = self._last_batch() + 1 if before is None else before
        return self._read(list(self._covering(since, end)), parts)

    def latest(self, history_df: DataFrame) -> DataFrame:
        """Reduce rows returned by ``history`` to the final row for each key."""
        if self.combine is not None:
            return self.combine(history_df).select(self.schema.names)
        value_cols = [name for name in self.schema.names if name not in self.key]
        latest_df = history_df.groupBy(self.key).agg(
            max_by(struct(*value_cols), "lote").alias("row")
        )
        return latest_df.select(*self.key, "row.*").select(self.schema.names)

    def look_up(
        self, keys_df: DataFrame, parts: Collection[str], before: int
    ) -> DataFrame:
        """Return each given key's row prior to batch ``before``, reading only partitions ``parts``."""
        return self.latest(
            self.history(before, parts=parts).join(keys_df, self.key, "left_semi")
        )

    def read(self) -> DataFrame:
        """Read the current row for each key."""
        return self.latest(self.history())

    def superseded(self) -> list[Location]:
        """List the directories that neither new readers nor a replay of the last batch need."""
        locations = [
            self._changes.location(batch_id) for batch_id in self._changes.revisions()
        ]
        locations += [
            self._merges / name for name in self._merges.names(holding=SUCCESS_MARKER)
        ]
        required_paths = self._needed_after(self._last_batch())
        return [
            location for location in locations if location.path not in required_paths
        ]

    def _last_batch(self) -> int:
        return max(self._changes.revisions(), default=-1)

    def _needed_after(self, batch_id: int) -> set[str]:
        ranges = [(0, batch_id), (0, batch_id + 1), (batch_id, batch_id + 1)]
        return {
            location.path for bounds in ranges for location in self._covering(*bounds)
        }

    def _holding(self, start: int, end: int) -> Location:
        """Return the directory for exactly the batches ``[start, end)``."""
        if end - start == 1:
            return self._changes.location(start)
        return self._merges / f"lotes_{start}_{end - 1}"

    def _covering(self, since: int, before: int) -> Iterator[Location]:
        """Yield the fewest committed directories that cover exactly batches ``[since, before)``."""
        while since < before:
            span = 1
            while (
                since % (next_span := span * self.merge_every) == 0
                and since + next_span <= before
            ):
                span = next_span
            while span and not self._holding(since, since + span).is_complete():
                span //= self.merge_every
            if span:
                yield self._holding(since, since + span)
            since += span or 1

    def _read(
        self, folders: list[Location], parts: Collection[str] | None
    ) -> DataFrame:
        if self.part is not None:
            select_labels = set if parts is None else set(parts).intersection
            folders = [
                folder.output(label)
                for folder in folders
                for label in sorted(select_labels(folder.labels()))
            ]
        return self.folder.read_parts(folders, self._changes.schema)

    def _write(self, df: DataFrame, start: int, end: int) -> None:
        df = df.select(*self.schema.names, lit(end - 1).cast("bigint").alias("lote"))
        target = self._holding(start, end)
        target.write(
            df if self.part is None else rebalance_by_label(df, self.part), self.part
        )
        if self.expire:
            self._expiring.append(target)
