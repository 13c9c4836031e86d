"""Word shingle sets: hashed for candidate generation, and exact for verification.

Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer words than the shingle
width has its whole word sequence as its only shingle; a text with no words has no shingles.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from leadsieve.llm.batches import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_start_mask,
    split_words,
)
from leadsieve.llm.hashing import GOLDEN_GAMMA, hash_strings, splitmix64


def hashed_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, concatenated, and the count per text."""
    words, counts = split_words(texts)
    offsets = lengths_to_offsets(counts + width)
    padded_hashes = np.zeros(offsets[-1] + width, np.uint64)
    padded_hashes[concat_ranges(offsets[:-1], counts)] = hash_strings(words)
    window_hashes = np.zeros(offsets[-1], np.uint64)
    for position in range(width):
        window_hashes = (
            window_hashes * np.uint64(GOLDEN_GAMMA)
            + padded_hashes[position : position + len(window_hashes)]
        )

    counts = np.maximum(counts - width + 1, np.minimum(counts, 1))
    hashes = splitmix64(window_hashes[concat_ranges(offsets[:-1], counts)])
    row_idx = lengths_to_parent_indices(counts)
    for start, end in pairwise(lengths_to_offsets(counts).tolist()):
        hashes[start:end].sort()
    is_first = run_start_mask(row_idx, hashes)
    return hashes[is_first], np.bincount(row_idx[is_first], minlength=len(texts))


def exact_shingles(text: str, width: int) -> set[bytes]:
    """Return the text's set of shingles as unhashed byte strings."""
    words = text.encode().lower().split()
    shifted = [words[position:] for position in range(min(width, len(words)))]
    return set(map(b" ".join, zip(*shifted)))
