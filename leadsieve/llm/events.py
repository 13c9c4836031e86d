"""Count the events in a corpus, such as words or byte n-grams, and sum their weights per text.

The event table grows with the corpus, so it cannot be broadcast. However, a few events account for
most occurrences. A size-limited head of frequent events is broadcast and only the long tail is
joined, which gives the same sums as joining every event.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, log2, octet_length

from leadsieve.llm import batches
from leadsieve.llm.scratch import ScratchTables
from leadsieve.operators.joins import lookup

ROW_KEY = ["id_hash", "text_hash"]

_MAX_HEAD_EVENT_BYTES = 32
# Extract events from small chunks that fit in the CPU cache, but count or look them up in larger
# chunks, since each such call builds a hash table.
_EXTRACTED_BYTES, _CHUNK_BYTES = 2**17, 2**22
_MAX_BUFFERED_COUNTS = 1_000_000

EventExtractor = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


@dataclass(frozen=True)
class EventType:
    """A type of event and the function that extracts it from text.

    Attributes:
        data_type: the Spark type of an event.
        extract: returns the flattened events of a batch of texts and the event count of each
            text, which must be at least one.
    """

    data_type: str
    extract: EventExtractor

    def count(self, texts_df: DataFrame) -> DataFrame:
        """Count each ``event`` across all texts (``seen``) and training texts (``trained``)."""
        schema = f"event {self.data_type}, seen bigint, trained bigint"
        counts_df = texts_df.select("text", "is_training")
        counts_df = counts_df.mapInArrow(
            partial(_count_events, extract=self.extract), schema
        )
        # Counts are already pre-aggregated per task, so skip Spark's map-side aggregation.
        by_event = counts_df.repartition("event").groupBy("event")
        return by_event.agg(
            F.sum("seen").alias("seen"), F.sum("trained").alias("trained")
        )

    def totals(
        self,
        texts_df: DataFrame,
        weights_df: DataFrame,
        max_head_events: int,
        scratch: ScratchTables,
    ) -> DataFrame:
        """Return the number of ``events`` and the sum of each weight per distinct ``ROW_KEY``.

        ``weights_df`` must contain every ``event`` in the texts, its ``seen`` count, and weight
        columns of type double.
        """
        weight_cols = [
            name for name in weights_df.columns if name not in ("event", "seen")
        ]
        in_head = _head_condition(weights_df, max_head_events)
        head = (
            weights_df.filter(in_head)
            .select("event", *weight_cols)
            .toArrow()
            .combine_chunks()
        )
        head_broadcast = texts_df.sparkSession.sparkContext.broadcast(head)
        sum_head = partial(_sum_head_events, extract=self.extract, head=head_broadcast)

        fields = [f"{name} bigint" for name in (*ROW_KEY, "events")]
        fields += [
            f"rare array<{self.data_type}>",
            *(f"{name} double" for name in weight_cols),
        ]
        head_sums_df = texts_df.select(*ROW_KEY, "text").mapInArrow(
            sum_head, ", ".join(fields)
        )
        head_sums_df = scratch.store(head_sums_df.dropDuplicates(ROW_KEY))
        rare_df = head_sums_df.select(*ROW_KEY, explode("rare").alias("event"))
        rare_weights_df = lookup(
            rare_df, weights_df.filter(~in_head), "event", "inner"
        ).select(*ROW_KEY, *weight_cols)
        combined_df = head_sums_df.drop("rare").unionByName(
            rare_weights_df, allowMissingColumns=True
        )
        return combined_df.groupBy(*ROW_KEY).agg(
            *(F.sum(name).alias(name) for name in ("events", *weight_cols))
        )


def _count_events(
    rows: Iterable[pa.RecordBatch], extract: EventExtractor
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.Table] = []
    for batch in batches.rebatch_by_size(rows, "text", _CHUNK_BYTES):
        for is_training in (False, True):
            texts = batch["text"].filter(pc.equal(batch["is_training"], is_training))
            if len(texts):
                chunks = (events for events, _ in _extract_in_chunks(texts, extract))
                events, counts = pa.chunked_array(chunks).value_counts().flatten()
                train_counts = pc.multiply(counts, int(is_training))
                buffer.append(
                    pa.table({"event": events, "seen": counts, "trained": train_counts})
                )
        if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
            buffer = [_merge_counts(buffer)]
            if len(buffer[0]) > _MAX_BUFFERED_COUNTS // 2:
                yield from buffer.pop().to_batches(2**16)
    if buffer:
        yield from _merge_counts(buffer).to_batches(2**16)


def _merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
    table = pa.concat_tables(partial_counts)
    encoded = table["event"].combine_chunks().dictionary_encode()
    counts, train_counts = (
        np.bincount(encoded.indices, column).astype(int) for column in table.columns[1:]
    )
    return pa.table(
        {"event": encoded.dictionary, "seen": counts, "trained": train_counts}
    )


def _sum_head_events(
    rows: Iterable[pa.RecordBatch], extract: EventExtractor, head: Broadcast[pa.Table]
) -> Iterator[pa.RecordBatch]:
    """Sum the weights of each text's head events and collect its remaining events in ``rare``."""
    head_events = head.value["event"]
    weight_cols = head.value.column_names[1:]
    weights = {name: np.append(head.value[name].to_numpy(), 0) for name in weight_cols}
    for batch in batches.rebatch_by_size(rows, "text", _CHUNK_BYTES):
        chunks = _extract_in_chunks(batch["text"], extract)
        remaining_idx = pc.index_in(
            pa.chunked_array(events for events, _ in chunks), head_events
        )
        results = []
        for events, counts in chunks:
            head_idx = (
                remaining_idx[: len(events)].fill_null(len(head_events)).to_numpy()
            )
            remaining_idx = remaining_idx[len(events) :]
            offsets, rare = batches.lengths_to_offsets(counts), np.flatnonzero(
                head_idx == len(head_events)
            )
            rare = batches.to_list_array(
                events.take(rare), np.diff(np.searchsorted(rare, offsets))
            )
            sums = {
                name: np.add.reduceat(weights[name].take(head_idx), offsets[:-1])
                for name in weight_cols
            }
            results.append(pa.record_batch({"events": counts, "rare": rare} | sums))
        head_sums = pa.concat_batches(results)
        columns = [*batch.select(ROW_KEY).columns, *head_sums.columns]
        yield pa.record_batch(columns, [*ROW_KEY, *head_sums.column_names])


def _extract_in_chunks(
    texts: pa.Array, extract: EventExtractor
) -> list[tuple[pa.Array, np.ndarray]]:
    return [
        extract(texts[row_slice])
        for row_slice in batches.slice_by_text_bytes(texts, _EXTRACTED_BYTES)
    ]


def _head_condition(events_df: DataFrame, max_head_events: int) -> Column:
    """Return a predicate that selects at most ``max_head_events`` of the most frequent short events."""
    is_short = octet_length(col("event").cast("string")) <= _MAX_HEAD_EVENT_BYTES
    frequency_bucket = floor(2 * log2("seen"))
    cumulative_count = 0
    for bucket, num_events in sorted(
        events_df.filter(is_short).groupBy(frequency_bucket).count().collect()
    )[::-1]:
        cumulative_count += num_events
        if cumulative_count > max_head_events:
            return is_short & (frequency_bucket > bucket)
    return is_short
