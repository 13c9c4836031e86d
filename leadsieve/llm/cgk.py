"""Search word sequences for passages within a given edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký, STOC 2016) is a random walk over a sequence.
Each step emits the current word, then advances or stays based on a hash of the step and the word.
Two walks misaligned by an edit tend to realign, so a small edit distance becomes a small
Hamming distance. Each LSH table has its own walk and samples a few of its steps.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from leadsieve.llm.batches import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from leadsieve.llm.hashing import GOLDEN_GAMMA, splitmix64

SAMPLED_STEPS = 4
# Passages are bucketed by length, within this factor; each bucket shares a window size.
_SIZE_FACTOR = 1.25
_TRIALS = 1000
_PAIR_SLOT_BITS = 23
_WINDOW_BATCH_SIZE = 2**14


@dataclass(frozen=True)
class LshTable:
    """A single LSH table, defined by its random walk seed and the steps it samples."""

    seed: int
    steps: frozenset[int]

    def keys(self, words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
        """Hash the sampled steps of each window's embedding, zero-padding past the window's end."""
        key = np.full(len(starts), self.seed, np.uint64)
        position = starts.copy()
        for step in range(max(self.steps) + 1):
            if step % 64 == 0:
                random_bits = splitmix64(words ^ np.uint64(self.seed + step)).view(
                    np.int64
                )
            if step in self.steps:
                key = splitmix64(
                    key + words.take(position, mode="clip") * (position < starts + size)
                )
            position += random_bits.take(position, mode="clip") >> step % 64 & 1
        return key


def sample_lsh_tables(size: int, max_edits: int, recall: float) -> list[LshTable]:
    """Sample LSH tables until they reach ``recall`` on trial passages with ``max_edits`` edits."""
    rng = np.random.default_rng([size, max_edits])
    originals = rng.integers(1, 2**63, (_TRIALS, size + max_edits), np.uint64)
    edited = np.array(
        [_apply_random_edits(row, size, max_edits, rng) for row in originals.tolist()],
        np.uint64,
    )
    trials = [words[:, :size].ravel() for words in (originals, edited)]
    starts = np.arange(_TRIALS) * size
    is_found = np.zeros(_TRIALS, bool)
    tables = []
    # A walk averages two steps per word, so later steps would often sample only padding.
    num_steps = size * 3 // 2
    while is_found.mean() < recall:
        sampled_steps = rng.choice(
            num_steps, min(SAMPLED_STEPS, num_steps), replace=False
        )
        tables.append(
            LshTable(int(rng.integers(2**62)), frozenset(sampled_steps.tolist()))
        )
        is_found |= np.equal(
            *(tables[-1].keys(words, starts, size) for words in trials)
        )
    return tables


def _apply_random_edits(
    words: list[int], size: int, num_edits: int, rng: np.random.Generator
) -> list[int]:
    for pos in sorted(rng.choice(size, num_edits, replace=False), reverse=True):
        new_word = int(rng.integers(1, 2**63))
        words[pos : pos + 1] = ([], [new_word], [new_word, words[pos]])[new_word % 3]
    return words[:size]


class _SizeClass:
    """LSH tables for passages of similar length, each embedded by its first ``size`` words."""

    def __init__(
        self, passages: dict[int, np.ndarray], max_edit_ratio: float, recall: float
    ) -> None:
        lengths = [len(words) for words in passages.values()]
        self.size = min(lengths)
        self.edits = int(max_edit_ratio * max(lengths))
        self.tables = sample_lsh_tables(self.size, self.edits, recall)
        words = np.concatenate([passage[: self.size] for passage in passages.values()])
        starts = np.arange(len(passages)) * self.size
        keys = np.array([table.keys(words, starts, self.size) for table in self.tables])
        self.keys = np.sort(keys)
        self.passages = np.array([*passages], np.int32)[np.argsort(keys)]

    def collisions(self, words: np.ndarray, starts: np.ndarray) -> set[tuple[int, int]]:
        """Return the (passage index, window start) pairs that collide in any table."""
        lengths = np.minimum(np.diff(starts, append=starts[-1] + self.size), self.size)
        window_words = words[concat_ranges(starts, lengths)]
        offsets = lengths_to_offsets(lengths)[:-1]
        candidates = set()
        for table, index_keys, passage_ids in zip(
            self.tables, self.keys, self.passages
        ):
            query_keys = table.keys(window_words, offsets, self.size)
            lower_bounds = np.searchsorted(index_keys, query_keys)
            hits = np.flatnonzero(
                index_keys.take(lower_bounds, mode="clip") == query_keys
            )
            counts = (
                np.searchsorted(index_keys, query_keys[hits], "right")
                - lower_bounds[hits]
            )
            matched_ids = passage_ids[concat_ranges(lower_bounds[hits], counts)]
            candidates.update(
                zip(
                    matched_ids.tolist(),
                    starts[hits[lengths_to_parent_indices(counts)]].tolist(),
                )
            )
        return candidates


class PassageIndex:
    """LSH index for finding hashed passages with up to ``max_edit_ratio`` of their words edited."""

    def __init__(
        self, passages: Sequence[np.ndarray], max_edit_ratio: float, recall: float
    ) -> None:
        def get_size_class(passage_id: int) -> int:
            return int(np.log(len(passages[passage_id])) / np.log(_SIZE_FACTOR))

        size_groups = itertools.groupby(
            sorted(range(len(passages)), key=get_size_class), get_size_class
        )
        self._classes = [
            _SizeClass({i: passages[i] for i in passage_ids}, max_edit_ratio, recall)
            for _, passage_ids in size_groups
        ]
        self._has_pair = np.zeros(2**_PAIR_SLOT_BITS, bool)
        for words in passages:
            self._has_pair[_pair_slots(words)] = True

    def candidates(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield candidate matches as (passage index, window start) pairs.

        An edit changes at most two bigrams. A window that shares too few bigrams with the indexed
        passages therefore cannot match, and is pruned before embedding.
        """
        cumulative_hits = lengths_to_offsets(self._has_pair[_pair_slots(words)]).astype(
            np.int16
        )
        for size_class in self._classes:
            num_bigrams = size_class.size - 1
            hits = (
                cumulative_hits[num_bigrams:]
                - cumulative_hits[: max(0, len(cumulative_hits) - num_bigrams)]
            )
            starts = np.flatnonzero(hits >= num_bigrams - 2 * size_class.edits)
            for offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
                yield from size_class.collisions(
                    words, starts[offset : offset + _WINDOW_BATCH_SIZE]
                )


def _pair_slots(words: np.ndarray) -> np.ndarray:
    return (
        (words[:-1] * np.uint64(GOLDEN_GAMMA) + words[1:]) >> 64 - _PAIR_SLOT_BITS
    ).view(np.int64)


def find_closest_substring(pattern: Sequence, text: Sequence) -> tuple[int, int, int]:
    """Return (edit distance, start, end) for the substring of ``text`` closest to ``pattern``."""
    distance, end = _find_best_match_end(pattern, text)
    _, length = _find_best_match_end(pattern[::-1], text[:end][::-1])
    return distance, end - length, end


def _find_best_match_end(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the best match's edit distance and end offset, using Myers' bit-vector algorithm.

    Each column of the edit distance matrix is stored as bitmasks of its positive and negative
    vertical deltas (``vp``, ``vn``). ``hp`` and ``hn`` hold the horizontal deltas, and ``d0``
    marks zero diagonal deltas.
    """
    symbol_masks: dict = {}
    for pos, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << pos
    last_bit = len(pattern) - 1
    full_mask = (1 << len(pattern)) - 1
    vp, vn, distance = full_mask, 0, len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, start=1):
        xv = symbol_masks.get(symbol, 0) | vn
        d0 = (((xv & vp) + vp) ^ vp) | xv
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += (hp >> last_bit & 1) - (hn >> last_bit & 1)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = hp << 1 & d0 & full_mask
        best = min(best, (distance, end))
    return best
