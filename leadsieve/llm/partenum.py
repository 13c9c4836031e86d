"""PartEnum signatures: sets that meet a Jaccard threshold are guaranteed to share some of them.

Based on Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins", VLDB 2006.

Sets are banded by size, since within a band the threshold bounds the Hamming distance (the number
of differing features) between two sets. The feature domain is hashed into groups of three cells,
and each subset of two cells gives one signature: a hash of the set's features in those cells. One
difference leaves one of its group's signatures intact, so invalidating a whole group takes two, and
there are too many groups for a matching pair to invalidate them all.

A set need not emit every signature. It selects those covering the most features, in an order that
is consistent across sets, until invalidating them all would exceed the maximum Hamming distance to
a match, plus a small margin.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from leadsieve.llm.batches import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from leadsieve.llm.hashing import splitmix64

# Band b holds the pairs whose larger set has over 2**(b-1) and at most 2**b features. A signature
# encodes its band as its remainder modulo NUM_BANDS.
NUM_BANDS = 32
_CELLS_PER_GROUP = 3


@dataclass(frozen=True)
class PartEnum:
    """The signature scheme for one Jaccard similarity threshold."""

    threshold: Fraction

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the similarity threshold must be above 0 and at most 1")

    def reaches(
        self, intersection_size: np.ndarray, total_size: np.ndarray
    ) -> np.ndarray:
        """Return whether two sets with this intersection and combined size meet the threshold."""
        union_size = np.maximum(total_size - intersection_size, 1)
        return (
            self.threshold.denominator * intersection_size
            >= self.threshold.numerator * union_size
        )

    def differences(self, total_size: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between two matching sets of this combined size."""
        ratio = (1 - self.threshold) / (1 + self.threshold)
        return total_size * ratio.numerator // ratio.denominator

    def spare(self, band: np.ndarray) -> np.ndarray:
        """Return how many signatures a set may safely drop; matching sets share more than this.

        All sets must drop signatures in the same global order, such as most frequent first.
        """
        return (self.differences(2 << band) + 6) // 8

    def signatures(
        self, features: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures for a batch of hashed feature sets, and the count for each set."""
        max_match_sizes = sizes * self.threshold.denominator // self.threshold.numerator
        band_counts = np.where(
            sizes > 0, _size_band(max_match_sizes) - _size_band(sizes) + 1, 0
        )
        # From here on, there is one entry per (set, band) pair.
        set_idx = lengths_to_parent_indices(band_counts)
        band = concat_ranges(_size_band(sizes), band_counts)
        size = sizes[set_idx]
        margin = self.spare(band) + 1
        match_size_limit = np.minimum(max_match_sizes[set_idx], 1 << band)
        # Half a group per difference would suffice; with more, no set has to emit empty signatures.
        num_groups = 8 + (self.differences(2 << band) + margin) * 2 // 3

        entry_features = features[
            concat_ranges(lengths_to_offsets(sizes)[set_idx], size)
        ]
        cell_idx = (entry_features >> np.uint64(33)).astype(np.int64) % np.repeat(
            num_groups * _CELLS_PER_GROUP, size
        )
        cell_idx += np.repeat(
            lengths_to_offsets(num_groups)[:-1] * _CELLS_PER_GROUP, size
        )
        cell_sums = np.zeros(num_groups.sum() * _CELLS_PER_GROUP, np.uint64)
        np.add.at(cell_sums, cell_idx, entry_features)
        feature_counts = _leave_one_out(np.bincount(cell_idx, minlength=len(cell_sums)))

        entry_idx = lengths_to_parent_indices(num_groups * _CELLS_PER_GROUP)
        selected = _select_top_signatures(
            feature_counts,
            entry_idx,
            self.differences(size + match_size_limit) + margin,
        )
        entry_idx = entry_idx[selected]
        subset_idx = (
            selected - lengths_to_offsets(num_groups * _CELLS_PER_GROUP)[entry_idx]
        )
        hashes = splitmix64(
            _leave_one_out(cell_sums)[selected] + splitmix64(subset_idx)
        ).view(np.int64)
        return hashes & -NUM_BANDS | band[entry_idx], np.bincount(
            set_idx[entry_idx], minlength=len(sizes)
        )


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.searchsorted(1 << np.arange(NUM_BANDS - 1), sizes)


def _leave_one_out(cells: np.ndarray) -> np.ndarray:
    """Return, for each cell, the sum of the other cells in its group."""
    return (
        np.repeat(
            sum(cells[offset::_CELLS_PER_GROUP] for offset in range(_CELLS_PER_GROUP)),
            _CELLS_PER_GROUP,
        )
        - cells
    )


def _select_top_signatures(
    feature_counts: np.ndarray, entry_idx: np.ndarray, min_diffs: np.ndarray
) -> np.ndarray:
    """Select each entry's top signatures by feature count, until invalidating them costs ``min_diffs``."""
    count = len(feature_counts)
    sort_keys = (
        entry_idx * 64 + 63 - np.minimum(feature_counts, 63)
    ) * count + np.arange(count)
    group_sort_keys = [
        sort_keys[offset::_CELLS_PER_GROUP] for offset in range(_CELLS_PER_GROUP)
    ]
    # Invalidating a group's first signature takes one difference, and its last takes a second.
    cost = np.zeros(count, np.int64)
    cost[np.minimum.reduce(group_sort_keys) % count] = 1
    cost[np.maximum.reduce(group_sort_keys) % count] = 1
    order = np.sort(sort_keys) % count
    cumulative_cost = lengths_to_offsets(cost[order])[:-1]
    cost_limit = (
        cumulative_cost[np.searchsorted(entry_idx, np.arange(len(min_diffs)))]
        + min_diffs
    )
    return order[cumulative_cost < cost_limit[entry_idx]]
