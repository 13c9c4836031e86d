"""Suffix sorting with hash-based comparisons.

Two suffixes are compared by binary searching for their longest common prefix (LCP), with one
polynomial hash comparison per step; the next symbol then determines the order. A merge sort
vectorizes these comparisons across all suffixes in a pass. Hashes can collide, so the final order
is verified against the actual symbols and misordered buckets are re-sorted. The result is exact.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from leadsieve.llm.batches import concat_ranges, run_start_mask
from leadsieve.llm.hashing import GOLDEN_GAMMA, PrefixHashes

_VERIFY_BATCH_SIZE = 2**20


class SuffixSorter:
    """Sorts the suffixes of a sequence of unsigned symbols by their first ``depth`` symbols.

    The sequence is zero-padded at the end. ``base`` is the polynomial hash base, any odd number.
    """

    def __init__(
        self, symbols: np.ndarray, depth: int, base: int = GOLDEN_GAMMA
    ) -> None:
        self._depth = depth
        self._symbols = np.concatenate([symbols, np.zeros(depth, symbols.dtype)])
        self._prefixes = sliding_window_view(self._symbols, depth)
        self._hashes = PrefixHashes(self._symbols, base)

    def sort(
        self, starts: np.ndarray, buckets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort the suffixes at ``starts`` by bucket, then lexicographically within each bucket.

        Returns:
            The suffix array, as indices into ``starts``, and the LCP array: the length of each
            entry's common prefix with the previous entry in its bucket.
        """
        order = np.argsort(buckets, kind="stable")
        is_bucket_start = run_start_mask(buckets[order])
        bucket_starts = np.flatnonzero(is_bucket_start)
        bucket_sizes = np.diff(bucket_starts, append=len(order))
        width = 1
        while (is_unsorted := bucket_sizes > width).any():
            self._merge(
                order,
                starts,
                bucket_starts[is_unsorted],
                bucket_sizes[is_unsorted],
                width,
            )
            width *= 2

        non_first_slots = np.flatnonzero(~is_bucket_start)
        lcp, misordered_slots = self._verify(starts[order], non_first_slots)
        if len(misordered_slots):
            for bucket in np.unique(
                np.searchsorted(bucket_starts, misordered_slots, "right") - 1
            ):
                entries = order[
                    bucket_starts[bucket] : bucket_starts[bucket] + bucket_sizes[bucket]
                ]
                entries[:] = entries[
                    np.lexsort(self._prefixes[starts[entries]].T[::-1])
                ]
            lcp, _ = self._verify(starts[order], non_first_slots)
        return order, lcp

    def _merge(
        self,
        order: np.ndarray,
        starts: np.ndarray,
        bucket_starts: np.ndarray,
        bucket_sizes: np.ndarray,
        width: int,
    ) -> None:
        """Merge adjacent pairs of sorted runs of this width in the given buckets, in place."""
        slots = concat_ranges(bucket_starts, bucket_sizes)
        pair_offsets = concat_ranges(0, bucket_sizes) % (2 * width)
        entries = order[slots]
        suffixes = starts[entries]
        is_right = pair_offsets >= width
        right_idx = np.flatnonzero(is_right)
        right_suffixes = suffixes[right_idx]
        left_starts = right_idx - pair_offsets[right_idx]
        # Binary search for the number of left-run suffixes that precede each right-run suffix.
        ranks = np.zeros(len(right_idx), np.int64)
        step = width // 2
        while step:
            ranks += step * self._at_most(
                suffixes[left_starts + ranks + step - 1], right_suffixes
            )
            step //= 2
        ranks += self._at_most(suffixes[left_starts + ranks], right_suffixes)
        # Hash collisions can make the ranks non-monotonic; this keeps the result a permutation.
        ranks = np.maximum.accumulate(left_starts + ranks) - left_starts
        is_right_slot = np.zeros(len(slots), bool)
        is_right_slot[right_idx - width + ranks] = True
        order[slots[is_right_slot]], order[slots[~is_right_slot]] = (
            entries[is_right],
            entries[~is_right],
        )

    def _at_most(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each suffix in ``left`` sorts at or before its counterpart in ``right``."""
        remaining = self._depth
        while remaining > 1:
            step = remaining // 2
            hashes = [
                self._hashes.between(start, start + step) for start in (left, right)
            ]
            advance = step * (hashes[0] == hashes[1])
            left, right, remaining = left + advance, right + advance, remaining - step
        return self._symbols[left] <= self._symbols[right]

    def _verify(
        self, suffixes: np.ndarray, non_first_slots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare adjacent suffixes symbol by symbol; return the LCP array and misordered slots."""
        lcp = np.zeros(len(suffixes), np.int64)
        is_misordered = np.zeros(len(suffixes), bool)
        batch_size = max(1, _VERIFY_BATCH_SIZE // self._depth)
        for start in range(0, len(non_first_slots), batch_size):
            slots = non_first_slots[start : start + batch_size]
            prev_suffixes = suffixes[slots - 1]
            curr_suffixes = suffixes[slots]
            length = (
                self._prefixes[prev_suffixes] != self._prefixes[curr_suffixes]
            ).argmax(axis=1)
            prev_symbols = self._symbols[prev_suffixes + length]
            curr_symbols = self._symbols[curr_suffixes + length]
            lcp[slots] = np.where(prev_symbols == curr_symbols, self._depth, length)
            is_misordered[slots] = prev_symbols > curr_symbols
        return lcp, np.flatnonzero(is_misordered)
