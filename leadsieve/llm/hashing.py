"""Vectorised 64-bit hashes that are deterministic across machines and runs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

# 2**64 divided by the golden ratio; odd, so it has an inverse modulo 2**64.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a bijective mix of 64-bit integers."""
    mixed = values.astype(np.uint64) + np.uint64(GOLDEN_GAMMA)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the XXH3 hash of each string, hashing each distinct value only once."""
    encoded = strings.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[encoded.indices.to_numpy()]


class PrefixHashes:
    """Polynomial prefix hashes for computing any substring's hash in constant time."""

    def __init__(self, symbols: np.ndarray, base: int = GOLDEN_GAMMA) -> None:
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(_powers(base, len(symbols)) * symbols, out=self._sums[1:])
        self._shifts = _powers(pow(base, -1, 2**64), len(symbols) + 1)

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the hash of each substring ``[start, end)``."""
        return (self._sums[ends] - self._sums[starts]) * self._shifts[starts]

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of every sliding window of length ``width``."""
        return self.between(slice(None, -width), slice(width, None))


def _powers(base: int, count: int) -> np.ndarray:
    """Return powers 1 to ``count`` of ``base``. An outer product is far faster than a long cumprod."""
    low_powers = np.cumprod(np.full(1024, base, np.uint64))
    block_factors = np.full(count // len(low_powers) + 1, low_powers[-1])
    block_factors[0] = 1
    return np.outer(np.cumprod(block_factors), low_powers).ravel()[:count]
