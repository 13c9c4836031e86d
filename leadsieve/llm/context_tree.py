"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995).

A byte is predicted as eight binary decisions. Each decision has a context tree over the preceding
bytes, with a Krichevsky-Trofimov (KT) estimator at each node. A node's weighted probability is the
mean of its KT estimate of the training bits and the product of its children's weighted
probabilities. A prediction mixes the estimates of all depths in those same proportions.

An n-gram is packed into an integer: the lowest byte is the predicted one, the next is the byte
before that, and so on. Weights are computed one depth at a time, from a table of the n-grams of
that length. A context has at most 256 n-grams and 256 children regardless of its frequency, so
there are no hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, log10, shiftright

from leadsieve.llm import batches
from leadsieve.llm.scratch import ScratchTables

MAX_DEPTH = 6
END_OF_TEXT = b"\n"

_BITS = np.arange(8)
# For each of an n-gram's eight decisions, the probability is ``own + rest * child probability``,
# and ``weighted`` is the weighted log probability that its node propagates to the parent.
_WEIGHTED_SCHEMA = (
    "event bigint, seen bigint, trained bigint, "
    "own array<double>, rest array<double>, weighted array<double>"
)


def byte_grams(texts: pa.Array, depth: int) -> tuple[pa.Array, np.ndarray]:
    """Return one n-gram per byte of normalized text, and the n-gram count of each text.

    Texts are normalized to lowercase words joined by single spaces, followed by ``END_OF_TEXT``.
    """
    words, counts = batches.split_words(texts)
    joined = pc.binary_join(
        batches.to_list_array(words.cast(pa.binary()), counts), b" "
    )
    data, offsets = batches.flatten_to_bytes(
        pc.binary_join_element_wise(END_OF_TEXT * 7, joined, END_OF_TEXT, b"")
    )
    counts = np.diff(offsets) - 7
    ngrams = (
        np.ndarray(len(data) - 7, ">i8", data, strides=1) & (1 << 8 * depth + 8) - 1
    )
    padding_idx = (offsets[1:-1, None] - np.arange(1, 8)).ravel()
    return pa.array(np.delete(ngrams, padding_idx)), counts


def score_ngrams(counts_df: DataFrame, depth: int, scratch: ScratchTables) -> DataFrame:
    """Compute each n-gram's ``score``: the log10 probability of its last byte given its context."""
    level_dfs, ngrams_df = [], counts_df
    for length in range(depth + 1, 0, -1):
        partitioned_df = ngrams_df.withColumn(
            "context", shiftright("event", 8)
        ).repartition("context")
        weighted_df = partitioned_df.sortWithinPartitions("context").mapInArrow(
            _compute_node_weights, _WEIGHTED_SCHEMA
        )
        level_dfs.append(scratch.store(weighted_df))
        ngrams_df = (
            level_dfs[-1]
            .groupBy(_last_bytes(length - 1).alias("event"))
            .agg(
                F.sum("seen").alias("seen"),
                F.sum("trained").alias("trained"),
                _per_bit(lambda bit: F.sum(col("weighted")[bit])).alias("children"),
            )
        )

    mixture_df = level_dfs.pop()
    own, rest, parent_own, parent_rest = map(
        col, ("own", "rest", "upper_own", "upper_rest")
    )
    for length, level_df in enumerate(reversed(level_dfs), start=1):
        parent_df = mixture_df.select("event", "own", "rest").toDF(
            "shorter", "upper_own", "upper_rest"
        )
        mixture_df = level_df.join(
            parent_df, _last_bytes(length) == col("shorter")
        ).select(
            "event",
            "seen",
            _per_bit(lambda bit: parent_own[bit] + parent_rest[bit] * own[bit]).alias(
                "own"
            ),
            _per_bit(lambda bit: parent_rest[bit] * rest[bit]).alias("rest"),
        )
    return mixture_df.select(
        "event", "seen", sum(log10(own[bit]) for bit in range(8)).alias("score")
    )


def _last_bytes(num_bytes: int) -> Column:
    return col("event").bitwiseAND((1 << 8 * num_bytes) - 1)


def _per_bit(expr_for_bit: Callable[[int], Column]) -> Column:
    return array(*map(expr_for_bit, range(8)))


def _compute_node_weights(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute node weights for n-grams sorted by context. Nodes without children are leaves.

    A node's key is its context, followed by a sentinel 1 bit and the bits decided so far.
    Probabilities of training bits are in log space, so an n-gram's ``children`` column holds its
    additive contribution to the log of their product.
    """
    for batch in batches.rebatch_by_key(rows, "context"):
        ngrams = batch["event"].to_numpy()[:, None]
        with_sentinel = ngrams & 0xFF | 0x100
        node_keys, bits = (
            ngrams & ~0xFF | with_sentinel >> 8 - _BITS,
            (with_sentinel >> 7 - _BITS & 1).ravel(),
        )
        _, first_idx, node_idx = np.unique(
            node_keys.ravel(), return_index=True, return_inverse=True
        )
        train_counts = np.repeat(batch["trained"].to_numpy(), 8)
        bit_counts = np.array(
            [np.bincount(node_idx, train_counts * (bits == bit)) for bit in (0, 1)]
        )
        total = bit_counts.sum(axis=0)

        log_kt = (
            _log_gamma(bit_counts + 0.5).sum(axis=0)
            - _log_gamma(total + 1)
            - math.log(math.pi)
        )
        log_weighted = log_kt
        kt_weight = np.ones(len(first_idx))
        if "children" in batch.column_names:
            log_sum = np.logaddexp(
                log_kt, np.bincount(node_idx, batch["children"].flatten())
            )
            log_weighted = log_sum - math.log(2)
            kt_weight = np.exp(log_kt - log_sum)

        # Several n-grams can share a node; only the first emits its value, to avoid double counting.
        propagated = np.zeros(len(node_idx))
        propagated[first_idx] = log_weighted
        own = (kt_weight * (bit_counts + 0.5) / (total + 1))[bits, node_idx]
        result = batch.select(["event", "seen", "trained"])
        for name, values in (
            ("own", own),
            ("rest", 1 - kt_weight[node_idx]),
            ("weighted", propagated),
        ):
            result = result.append_column(
                name, batches.to_list_array(values, np.full(len(batch), 8))
            )
        yield result


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse_idx = np.unique(values, return_inverse=True)
    return np.array([*map(math.lgamma, distinct)])[inverse_idx].reshape(values.shape)
