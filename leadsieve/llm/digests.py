"""Similarity digests from statistically improbable features.

Based on Roussev, "Data fingerprinting with similarity digests", 2010. Every 64-byte window is
ranked by how rare its entropy is. Windows that rank first in enough neighbourhoods are selected as
features and inserted into a chain of small Bloom filters. Two chains are compared by their bit
overlap beyond what is expected by chance.

Edge cases: null is treated as empty, and a text shorter than a window is one feature, so every text
has a digest. A digest depends only on the text and the rarity table, and grows with the text.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from leadsieve.llm import batches
from leadsieve.llm.columns import text_or_empty
from leadsieve.llm.hashing import splitmix64

WINDOW_BYTES = 64
NEIGHBOURHOOD = 64
MIN_POPULARITY = 16
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5
ENTROPY_CLASSES = 1001

# Prose windows have about 4 bits of entropy out of a possible 6, and rarity grows with the distance
# from that value. Use ``measure_rarity`` to compute the empirical table for a corpus.
PROSE_RARITY = np.abs(np.arange(ENTROPY_CLASSES) - (ENTROPY_CLASSES * 4 // 6))

_CHUNK_BYTES = 2**17
_FILTER_PAIR_BATCH_SIZE = 2**12
_NOISE_DEVIATIONS = 3


def digest(text: Column | str, rarity: np.ndarray = PROSE_RARITY) -> Column:
    """Compute the text's similarity digest, a base64-encoded chain of Bloom filters."""
    precedence = (rarity.max() - rarity).astype(np.uint64) << np.uint64(32)

    def digest_batch(texts: pa.Array) -> pa.Array:
        row_slices = batches.slice_by_text_bytes(texts, _CHUNK_BYTES)
        chains = (
            chain
            for row_slice in row_slices
            for chain in _build_filter_chains(texts[row_slice], precedence)
        )
        return pa.array(map(base64.b64encode, chains), pa.string())

    return arrow_udf(digest_batch, "string")(text_or_empty(text))


def digest_similarity(one: Column | str, other: Column | str) -> Column:
    """Score the containment of the smaller digest in the larger, 0 to 1; null if either is null."""

    def compare_batch(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(_compare_digests, left.to_pylist(), right.to_pylist()), pa.float64()
        )

    return arrow_udf(compare_batch, "double")(one, other)


def measure_rarity(docs_df: DataFrame) -> np.ndarray:
    """Rank entropy classes by frequency over all windows in the corpus; the most common is rank 0.

    Digests are comparable only if they were built with the same rarity table.
    """

    def count_entropy_classes(
        record_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(ENTROPY_CLASSES, np.int64)
        for batch in batches.rebatch_by_size(record_batches, "text", _CHUNK_BYTES):
            data, offsets = _flatten_and_pad(batch["text"])
            classes = np.delete(entropy_classes(data), _cross_boundary_windows(offsets))
            counts += np.bincount(classes, minlength=ENTROPY_CLASSES)
        yield pa.record_batch(
            {"entropy": np.arange(ENTROPY_CLASSES), "windows": counts}
        )

    texts_df = docs_df.select(text_or_empty("text").alias("text"))
    by_entropy = texts_df.mapInArrow(
        count_entropy_classes, "entropy bigint, windows bigint"
    ).groupBy("entropy")
    window_counts = dict(by_entropy.sum("windows").collect())
    classes_by_frequency = sorted(
        range(ENTROPY_CLASSES), key=lambda entropy: -window_counts.get(entropy, 0)
    )
    return np.argsort(classes_by_frequency)


def entropy_classes(data: np.ndarray) -> np.ndarray:
    """Return the entropy of each window, in thousandths of the maximum entropy.

    As the window slides, the sum of ``c * log2(c)`` over its byte counts is updated incrementally
    from the incoming and outgoing bytes. Integer arithmetic avoids floating-point drift.
    """
    matches_before, matches_after = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, WINDOW_BYTES):
        is_same = (data[distance:] == data[:-distance]).view(np.uint8)
        matches_before[distance:] += is_same
        matches_after[:-distance] += is_same
    counts = np.arange(1, WINDOW_BYTES + 1)
    c_log_c = counts * np.log2(counts)
    increments = np.diff(
        np.round(c_log_c / c_log_c[-1] * (ENTROPY_CLASSES - 1 << 20)), prepend=0
    ).astype(int)
    deltas = increments.take(matches_before)
    deltas[WINDOW_BYTES:] -= increments.take(matches_after[:-WINDOW_BYTES])
    return ENTROPY_CLASSES - 1 - (np.cumsum(deltas)[WINDOW_BYTES - 1 :] >> 20)


def _flatten_and_pad(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``flatten_to_bytes``, but pad short texts to one window with 0xFF (invalid in UTF-8)."""
    padded = [
        text.ljust(WINDOW_BYTES, b"\xff")
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    return np.frombuffer(b"".join(padded), np.uint8), batches.lengths_to_offsets(
        [*map(len, padded)]
    )


def _cross_boundary_windows(offsets: np.ndarray) -> np.ndarray:
    """Return the indices of windows that span two texts."""
    return (offsets[1:-1, None] - np.arange(1, WINDOW_BYTES)).ravel()


def _select_features(
    data: np.ndarray, offsets: np.ndarray, precedence: np.ndarray
) -> np.ndarray:
    """Select windows that are the leftmost rarest in at least ``MIN_POPULARITY`` neighbourhoods."""
    rank_keys = precedence[entropy_classes(data)]
    rank_keys |= np.arange(len(rank_keys), dtype=np.uint64)
    rank_keys[_cross_boundary_windows(offsets)] = sentinel = np.uint64(2**64 - 1)
    padding = np.full(NEIGHBOURHOOD - 1, sentinel)
    minima = batches.sliding_minimum(
        np.concatenate([padding, rank_keys, padding]), NEIGHBOURHOOD
    )
    run_starts = np.flatnonzero(batches.run_start_mask(minima))
    popular_idx = run_starts[np.diff(run_starts, append=len(minima)) >= MIN_POPULARITY]
    return minima[popular_idx].astype(np.uint32)


def _build_filter_chains(texts: pa.Array, precedence: np.ndarray) -> Iterator[bytes]:
    data, offsets = _flatten_and_pad(texts)
    starts = _select_features(data, offsets, precedence)
    hashes = np.zeros(len(starts), np.uint64)
    for word in sliding_window_view(data, WINDOW_BYTES)[starts].view("<u8").T:
        hashes = splitmix64(hashes ^ word)

    text_idx = np.searchsorted(offsets, starts, "right") - 1
    order = np.lexsort([hashes, text_idx])
    distinct_idx = np.sort(
        order[batches.run_start_mask(text_idx[order], hashes[order])]
    )
    hashes = hashes[distinct_idx]
    text_idx = text_idx[distinct_idx]
    feature_counts = np.bincount(text_idx, minlength=len(texts))
    filter_offsets = batches.lengths_to_offsets(
        -(-feature_counts // FEATURES_PER_FILTER)
    )
    filter_idx = (
        filter_offsets[text_idx]
        + batches.concat_ranges(0, feature_counts) // FEATURES_PER_FILTER
    )
    bits = np.zeros((filter_offsets[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit_idx = np.divmod(hashes, FILTER_BITS)
        bits[filter_idx, bit_idx] = True
    filters = np.packbits(bits, axis=1)
    return (
        filters[start:end].tobytes() for start, end in pairwise(filter_offsets.tolist())
    )


def _compare_digests(one: str | None, other: str | None) -> float | None:
    """Average the best-match score of each filter in the smaller chain, weighted by its set bits."""
    if one is None or other is None:
        return None
    if one == other:
        return 1.0
    chains = [
        (np.bitwise_count(c).sum(axis=1), c)
        for c in map(_decode_filters, sorted((one, other)))
    ]
    (smaller_popcounts, smaller), (larger_popcounts, larger) = sorted(
        chains, key=lambda chain: chain[0].sum()
    )
    weighted_sum = 0.0
    batch_size = max(1, _FILTER_PAIR_BATCH_SIZE // len(larger))
    for start in range(0, len(smaller), batch_size):
        popcounts = smaller_popcounts[start : start + batch_size]
        overlaps = np.bitwise_count(
            smaller[start : start + batch_size, None] & larger
        ).sum(axis=2)
        weighted_sum += popcounts @ _normalized_overlaps(
            overlaps, popcounts[:, None], larger_popcounts
        ).max(axis=1)
    return min(1.0, weighted_sum / smaller_popcounts.sum())


def _decode_filters(encoded: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(encoded), np.uint64).reshape(
        -1, FILTER_BITS // 64
    )


def _normalized_overlaps(
    overlaps: np.ndarray, left_popcounts: np.ndarray, right_popcounts: np.ndarray
) -> np.ndarray:
    """Rescale each filter pair's bit overlap so the noise floor is 0 and the maximum possible is 1."""
    expected = left_popcounts * right_popcounts / FILTER_BITS
    variance = (
        expected
        * (1 - left_popcounts / FILTER_BITS)
        * (1 - right_popcounts / FILTER_BITS)
    )
    cutoff = expected + _NOISE_DEVIATIONS * np.sqrt(variance)
    return np.maximum(overlaps - cutoff, 0) / np.maximum(
        np.minimum(left_popcounts, right_popcounts) - cutoff, 1e-9
    )
