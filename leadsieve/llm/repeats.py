"""Remove every long byte string that occurs more than once in a corpus, using a suffix array.

A *window* is the first ``min_bytes`` bytes of a suffix. The suffix array is built in buckets:

1. Every window has an *anchor* (minimizer): its fixed-length substring with the smallest hash. This
   depends only on the window's bytes, so equal windows have equal anchors at equal offsets. A
   window whose anchor occurs nowhere else is the only one in its bucket and needs no sorting.
2. Consecutive windows with the same anchor are grouped into a *segment*. Identical segments are
   pre-aggregated before the shuffle, so duplicates do not cause bucket skew.
3. Each bucket's suffixes are sorted by ``SuffixSorter``. A suffix that shares a full window with
   neither neighbour is unique. Only those are emitted, since each has exactly one source position.

Edge cases: null text is treated as empty, and text shorter than a window is unchanged. Every row is
a separate document, so a duplicate row counts as a repeat; ``doc_id`` may be null or non-unique.
Long texts are searched in overlapping pieces, with the same result. Empty input gives empty output.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from leadsieve.llm import batches
from leadsieve.llm.columns import rename_and_replace, unique_column_name
from leadsieve.llm.hashing import PrefixHashes, splitmix64
from leadsieve.llm.repeated_keys import find_duplicate_key_entries
from leadsieve.llm.scratch import ScratchTables, checkpoint_table
from leadsieve.llm.suffix_sort import SuffixSorter
from leadsieve.operators.joins import split_off_hot_keys

# Tuning parameters that do not affect results: the number of windows of one text that a task
# processes at a time, and the distinct segment count above which a bucket is split by window.
PIECE_WINDOWS = 2**16
MAX_SEGMENTS = 2048

_PIECE_KEY = ["owner", "piece"]
_POSITION_SCHEMA = "owner bigint, piece bigint, start int"
_WINDOW_RUN_SCHEMA = f"{_POSITION_SCHEMA}, windows int"
_SEGMENT_SCHEMA = f"key bigint, {_WINDOW_RUN_SCHEMA}, anchor int"
_SEGMENT_BYTES_SCHEMA = (
    f"key bigint, anchor int, bytes binary, copies bigint, {_POSITION_SCHEMA}"
)
_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
_SPAN_FIELDS = ["start", "end"]


def find_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    output: str = "repeats",
    piece_windows: int = PIECE_WINDOWS,
    max_segments: int = MAX_SEGMENTS,
) -> DataFrame:
    """Add the struct column ``output`` to ``docs``, replacing any existing column of that name.

    Its ``spans`` are the maximal UTF-8 byte ranges covered by substrings of ``min_bytes`` bytes
    that also occur elsewhere, in the same text or another. ``kept`` holds the remaining bytes.
    """
    spans_col = unique_column_name(docs, "spans")
    remove_spans_udf = arrow_udf(
        _remove_spans, f"struct<spans: {_SPANS_SCHEMA}, kept: binary>"
    )
    annotated_df = _with_spans(docs, spans_col, min_bytes, piece_windows, max_segments)
    return rename_and_replace(
        annotated_df.withColumn(spans_col, remove_spans_udf(_text_bytes(), spans_col)),
        spans_col,
        output,
    )


def remove_repeats(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove repeated substrings from ``text``, dropping rows whose text is removed entirely.

    A partially removed multi-byte character is dropped in full. Rows without repeats are unchanged.
    """

    def strip_spans(data: bytes | None, spans: list[dict] | None) -> str | None:
        if spans is None:
            return None
        starts = [0, *(s["end"] for s in spans)]
        ends = [*(s["start"] for s in spans), len(data)]
        return "".join(
            data[start:end].decode(errors="ignore") for start, end in zip(starts, ends)
        )

    def strip_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(strip_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    temp_col = unique_column_name(docs, "spans")
    # Mark the UDF nondeterministic, or Spark evaluates it for both the filter and the projection.
    strip_spans_udf = arrow_udf(strip_spans_batch, "string").asNondeterministic()
    cleaned_text = strip_spans_udf(when(isnotnull(temp_col), _text_bytes()), temp_col)
    cleaned_df = _with_spans(
        docs, temp_col, min_bytes, PIECE_WINDOWS, MAX_SEGMENTS
    ).withColumn(temp_col, cleaned_text)
    filtered_df = cleaned_df.filter(~col(temp_col).eqNullSafe(""))
    return filtered_df.withColumn("text", coalesce(temp_col, "text")).drop(temp_col)


def _with_spans(
    docs: DataFrame, spans_col: str, width: int, piece_windows: int, max_segments: int
) -> DataFrame:
    """Add the sorted, possibly overlapping spans of each text's repeats; null if it has none."""
    if width < 1:
        raise ValueError("a repeat needs at least one byte")
    with ScratchTables() as scratch:
        candidates = scratch.store(
            _find_candidate_pieces(
                _split_into_pieces(docs, width, piece_windows), width
            )
        )
        segment_bytes = candidates.mapInArrow(
            partial(_extract_segment_bytes, width=width), _SEGMENT_BYTES_SCHEMA
        )
        segments = _split_skewed_buckets(
            scratch.store(_count_segments(segment_bytes)), width, max_segments
        )
        sorted_segments = segments.repartition("key").sortWithinPartitions("key")
        unique_windows = sorted_segments.mapInArrow(
            partial(_find_unique_windows, width=width), _WINDOW_RUN_SCHEMA
        )
        spans = checkpoint_table(_covered_spans(candidates, unique_windows, width))
    join_condition = [
        column == col(spans_col)[field] for field, column in _row_key_columns().items()
    ]
    joined_df = docs.join(
        spans.select(struct("*").alias(spans_col)), join_condition, "left"
    )
    return joined_df.withColumn(spans_col, col(spans_col)["spans"])


def _text_bytes() -> Column:
    return coalesce("text", lit("")).cast("binary")


def _row_key_columns() -> dict[str, Column]:
    """Return the join key columns. Rows with equal keys have the same text, hence the same result."""
    return {"owner": xxhash64("doc_id"), "text_hash": xxhash64("text")}


def _split_into_pieces(docs: DataFrame, width: int, piece_windows: int) -> DataFrame:
    """Split texts into overlapping pieces so that every window falls in exactly one piece."""
    key_columns = [column.alias(name) for name, column in _row_key_columns().items()]
    last_window_start = octet_length("bytes") - width
    return (
        docs.select(*key_columns, _text_bytes().alias("bytes"))
        .filter(last_window_start >= 0)
        .withColumn(
            "offset", explode(sequence(lit(0), last_window_start, lit(piece_windows)))
        )
        .withColumn("piece", xxhash64("text_hash", "offset"))
        .withColumn(
            "bytes", substring("bytes", col("offset") + 1, piece_windows + width - 1)
        )
    )


def _anchor_bytes(width: int) -> int:
    """Return the anchor length. Longer means fewer chance matches; shorter means fewer segments."""
    return max(1, width * 2 // 5)


def _find_candidate_pieces(pieces: DataFrame, width: int) -> DataFrame:
    """Return pieces that may contain repeats, with the ``segments`` whose anchor is duplicated."""
    total_bytes = pieces.agg(F.sum(octet_length("bytes"))).first()[0] or 0
    estimated_count = 2 * total_bytes // (width - _anchor_bytes(width) + 2)
    generate_entries = partial(_anchored_segments, width=width)
    duplicates = find_duplicate_key_entries(
        pieces.select(*_PIECE_KEY, "bytes"),
        generate_entries,
        _SEGMENT_SCHEMA,
        estimated_count,
    )
    segments = collect_list(struct("start", "windows", "key", "anchor")).alias(
        "segments"
    )
    return pieces.join(
        duplicates.distinct().groupBy(*_PIECE_KEY).agg(segments), _PIECE_KEY
    )


def _anchored_segments(
    pieces: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows sharing an anchor, with its hash as ``key`` and its offset in the run."""
    anchor_length = _anchor_bytes(width)
    position_mask = np.uint64(2**32 - 1)
    for batch in batches.rebatch_by_size(pieces, "bytes", 2**16):
        data, offsets = batches.flatten_to_bytes(batch["bytes"])
        hashes = splitmix64(PrefixHashes(data).windows(anchor_length))
        sort_keys = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        minimizers = batches.sliding_minimum(sort_keys, width - anchor_length + 1)

        ends = offsets[1:] - width + 1
        is_run_start = batches.run_start_mask(minimizers)
        is_run_start[offsets[:-1]] = True
        starts = np.flatnonzero(is_run_start)
        row_idx = np.searchsorted(offsets, starts, "right") - 1
        window_counts = (
            np.minimum(np.append(starts[1:], len(minimizers)), ends[row_idx]) - starts
        )
        starts, row_idx, window_counts = (
            column[window_counts > 0] for column in (starts, row_idx, window_counts)
        )
        anchor_positions = (minimizers[starts] & position_mask).astype(np.int64)
        yield pa.record_batch(
            {
                "key": hashes[anchor_positions].view(np.int64),
                **{name: batch[name].take(row_idx) for name in _PIECE_KEY},
                "start": (starts - offsets[row_idx]).astype(np.int32),
                "windows": window_counts.astype(np.int32),
                "anchor": (anchor_positions - starts).astype(np.int32),
            }
        )


def _extract_segment_bytes(
    suspects: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's distinct segments with their bytes, ``copies`` count and first position."""
    for batch in batches.rebatch_by_size(suspects, "bytes", 2**16):
        texts, segments = batch["bytes"].to_pylist(), batch["segments"].flatten()
        row_idx = batches.lengths_to_parent_indices(
            batch["segments"].value_lengths().to_numpy()
        )
        start = segments.field("start").to_numpy()
        end = start + segments.field("windows").to_numpy() + width - 1
        byte_ranges = zip(row_idx.tolist(), start.tolist(), end.tolist())
        segment_bytes = pa.array(
            [texts[i][low:high] for i, low, high in byte_ranges], pa.binary()
        )
        encoded = segment_bytes.dictionary_encode()
        _, first_idx, copies = np.unique(
            encoded.indices, return_index=True, return_counts=True
        )
        yield pa.record_batch(
            {
                **{
                    name: segments.field(name).take(first_idx)
                    for name in ("key", "anchor")
                },
                "bytes": encoded.dictionary,
                "copies": copies,
                **{name: batch[name].take(row_idx[first_idx]) for name in _PIECE_KEY},
                "start": start[first_idx],
            }
        )


def _count_segments(segments: DataFrame) -> DataFrame:
    """Count copies per distinct segment. The position is meaningful only when ``copies`` is 1."""
    position_aggs = [F.min(name).alias(name) for name in (*_PIECE_KEY, "start")]
    return segments.groupBy("key", "anchor", "bytes").agg(
        F.sum("copies").alias("copies"), *position_aggs
    )


def _split_skewed_buckets(
    segments: DataFrame, width: int, max_segments: int
) -> DataFrame:
    """Reduce skew by re-keying each window of an oversized bucket on a hash of all its bytes."""
    regular_df, hot_df = split_off_hot_keys(segments, ["key"], count("*"), max_segments)
    if hot_df is None:
        return regular_df
    shift = explode(sequence(lit(0), octet_length("bytes") - width))
    window = substring("bytes", col("shift") + 1, width)
    start = col("start") + col("shift")
    windows_df = hot_df.withColumn("shift", shift).withColumns(
        {"key": xxhash64(window), "anchor": lit(0), "bytes": window, "start": start}
    )
    return regular_df.unionByName(_count_segments(windows_df))


def _find_unique_windows(
    segments: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Sort the segments' suffixes and yield runs of unique windows. Input must be sorted by key."""
    for batch in batches.rebatch_by_key(
        batches.rebatch_by_size(segments, "bytes", 2**18), "key"
    ):
        data, offsets = batches.flatten_to_bytes(batch["bytes"])
        window_counts = np.diff(offsets) - width + 1
        row_idx, shift = batches.lengths_to_parent_indices(
            window_counts
        ), batches.concat_ranges(0, window_counts)
        starts = offsets[row_idx] + shift
        bucket_base = np.cumsum(batches.run_start_mask(batch["key"].to_numpy())) * width
        buckets = (bucket_base + batch["anchor"].to_numpy())[row_idx] - shift
        order, lcp = SuffixSorter(data, width).sort(starts, buckets)

        is_unmatched = (lcp < width) & (np.roll(lcp, -1) < width)
        is_unique = np.zeros(len(data) + len(batch), bool)
        # Pad each segment with one slot so that runs never cross into the next segment.
        is_unique[(starts + row_idx)[order]] = (
            is_unmatched & (batch["copies"].to_numpy() == 1)[row_idx[order]]
        )
        run_starts, run_ends = batches.find_true_runs(is_unique)
        padded_offsets = offsets + np.arange(len(offsets))
        row_idx = np.searchsorted(padded_offsets, run_starts, "right") - 1
        yield pa.record_batch(
            {
                **{name: batch[name].take(row_idx) for name in _PIECE_KEY},
                "start": (
                    batch["start"].to_numpy()[row_idx]
                    + run_starts
                    - padded_offsets[row_idx]
                ).astype(np.int32),
                "windows": (run_ends - run_starts).astype(np.int32),
            }
        )


def _covered_spans(
    suspects: DataFrame, unique_windows: DataFrame, width: int
) -> DataFrame:
    """Return the possibly overlapping ``spans`` of each text's non-unique candidate windows."""

    def subtract_runs(
        candidate_runs: pa.Array, unique_runs: pa.Array, offsets: pa.Array
    ) -> pa.Array:
        positions, deltas = [], []
        for runs, sign in ((candidate_runs, 1), (unique_runs, -1)):
            row_idx = batches.lengths_to_parent_indices(
                runs.value_lengths().fill_null(0).to_numpy()
            )
            start = row_idx << 32 | runs.flatten().field("start").to_numpy()
            positions += [start, start + runs.flatten().field("windows").to_numpy()]
            deltas += [np.full(len(row_idx), sign), np.full(len(row_idx), -sign)]
        positions, inverse = np.unique(np.concatenate(positions), return_inverse=True)
        run_starts, run_ends = batches.find_true_runs(
            np.cumsum(np.bincount(inverse, np.concatenate(deltas))) > 0
        )
        row_idx = positions[run_starts] >> 32
        base_offset = offsets.to_numpy()[row_idx] - (row_idx << 32)
        bounds = [
            positions[run_starts] + base_offset,
            positions[run_ends] + base_offset + width - 1,
        ]
        spans = pa.StructArray.from_arrays(bounds, _SPAN_FIELDS)
        return batches.to_list_array(
            spans, np.bincount(row_idx, minlength=len(offsets))
        )

    unique_runs_df = unique_windows.groupBy(*_PIECE_KEY).agg(
        collect_list(struct("start", "windows")).alias("unique")
    )
    spans = arrow_udf(subtract_runs, _SPANS_SCHEMA)("segments", "unique", "offset")
    pieces = (
        suspects.drop("bytes")
        .dropDuplicates(_PIECE_KEY)
        .join(unique_runs_df, _PIECE_KEY, "left")
    )
    return (
        pieces.select(*_row_key_columns(), explode(spans).alias("span"))
        .groupBy(*_row_key_columns())
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge each text's sorted spans where they overlap or are adjacent, and remove those bytes."""
    data, offsets = batches.flatten_to_bytes(texts)
    row_idx = batches.lengths_to_parent_indices(
        spans.value_lengths().fill_null(0).to_numpy()
    )
    start, end = (spans.flatten().field(name).to_numpy() for name in _SPAN_FIELDS)
    is_span_start = batches.run_start_mask(row_idx) | (start > np.roll(end, 1))
    row_idx = row_idx[is_span_start]
    start = start[is_span_start]
    end = end[np.roll(is_span_start, -1)]

    boundaries = np.column_stack(
        [start + offsets[row_idx], end + offsets[row_idx]]
    ).ravel()
    run_lengths = np.diff(boundaries, prepend=0, append=len(data))
    remaining_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    removed_counts = np.bincount(row_idx, end - start, len(texts)).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(offsets - batches.lengths_to_offsets(removed_counts)),
        pa.py_buffer(remaining_bytes),
    ]
    merged_spans = pa.StructArray.from_arrays([start, end], _SPAN_FIELDS)
    fields = {
        "spans": batches.to_list_array(
            merged_spans, np.bincount(row_idx, minlength=len(texts))
        ),
        "kept": pa.Array.from_buffers(pa.large_binary(), len(texts), buffers).cast(
            texts.type
        ),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))
