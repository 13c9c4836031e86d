"""Find the few entries with duplicate keys in a very large set of small entries.

Entries are shuffled as arrays, one row per task and shard, which is several times cheaper than one
row per entry. For each key, a task sends only one entry to that key's shard. The rest are already
known to be duplicates and are distributed evenly across shards, which prevents hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructField, StructType

from leadsieve.llm.batches import to_list_array, run_start_mask
from leadsieve.llm.hashing import splitmix64

ENTRIES_PER_SHARD = 250_000
_MAX_BUFFERED_ENTRIES = 500_000

EntryGenerator = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def find_duplicate_key_entries(
    df: DataFrame, generate_entries: EntryGenerator, schema: str, estimated_count: int
) -> DataFrame:
    """Generate entries from ``df`` and return those whose bigint ``key`` occurs more than once.

    ``estimated_count`` is the approximate number of entries, used to choose the shard count. Each
    partition of ``df`` is sorted first so that shard assignment is deterministic on task retry.
    """
    entry_schema = StructType.fromDDL(schema)
    field_names = entry_schema.names
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_shards = max(2 * num_partitions, estimated_count // ENTRIES_PER_SHARD)

    def pack_by_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(generate_entries(batches)):
            keys = batch["key"].to_numpy()
            is_first, is_duplicate = _first_and_duplicate_masks(keys)
            shard_ids = (
                splitmix64(np.where(is_first, keys, np.arange(len(keys)))) % num_shards
            ).astype(np.int64)
            order = np.sort(shard_ids * len(keys) + np.arange(len(keys))) % len(keys)
            starts = np.flatnonzero(run_start_mask(shard_ids[order]))
            sizes = np.diff(starts, append=len(keys))
            columns = [
                *batch.select(field_names).take(order).columns,
                is_duplicate[order],
            ]
            packed_columns = [to_list_array(column, sizes) for column in columns]
            yield pa.record_batch(
                [*packed_columns, shard_ids[order[starts]]],
                [*field_names, "repeats", "shard"],
            )

    def select_duplicates(shard: pa.Table) -> pa.Table:
        entries = pa.table({name: pc.list_flatten(shard[name]) for name in field_names})
        _, is_duplicate = _first_and_duplicate_masks(entries["key"].to_numpy())
        return entries.filter(
            is_duplicate | pc.list_flatten(shard["repeats"]).to_numpy()
        )

    packed_schema = StructType(
        [StructField(field.name, ArrayType(field.dataType)) for field in entry_schema]
    )
    packed_schema = StructType(
        [*packed_schema, *StructType.fromDDL("repeats array<boolean>, shard bigint")]
    )
    packed_df = df.sortWithinPartitions(*df.columns).mapInArrow(
        pack_by_shard, packed_schema
    )
    return packed_df.groupBy("shard").applyInArrow(select_duplicates, entry_schema)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= _MAX_BUFFERED_ENTRIES:
            yield pa.concat_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.concat_batches(buffer)


def _first_and_duplicate_masks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: one entry per distinct key, and all entries with a duplicate key."""
    order = np.argsort(keys)
    is_run_start = run_start_mask(keys[order])
    is_first = np.empty_like(is_run_start)
    is_duplicate = np.empty_like(is_run_start)
    is_first[order] = is_run_start
    is_duplicate[order] = ~(is_run_start & np.roll(is_run_start, -1))
    return is_first, is_duplicate
