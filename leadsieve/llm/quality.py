"""Score text quality by weighted k-nearest-neighbour voting in a latent semantic space.

A text's terms are its hashed byte bigrams, word shapes, word repetition indicators and length
buckets. A truncated SVD of the labelled texts' centred term weights defines the latent space. Their
vectors are broadcast, and every document is compared with all of them in batches.

Edge cases: null text is treated as empty, and empty text is scored like any other. A score depends
only on the text. Null labels are ignored, and multiple labels for one document are averaged. All
examples tied for k-th nearest get a vote. With no training examples, every text scores 0.5.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, isnotnull, xxhash64

from leadsieve.llm import batches
from leadsieve.llm.columns import text_or_empty
from leadsieve.llm.hashing import splitmix64
from leadsieve.llm.shared import PortableBroadcast

MAX_EXAMPLES = 8192
ACCEPT_THRESHOLD = 0.3
# Votes are weighted by cosine to this power, so a few close examples outweigh many distant ones.
VOTE_POWER = 8

_PAIR_TERMS = 896
_SHAPE_TERMS = 96
_RECURRENCE_TERMS = 3
_LENGTH_TERMS = 10
_NUM_TERMS = _PAIR_TERMS + _SHAPE_TERMS + _RECURRENCE_TERMS + _LENGTH_TERMS
_PRODUCT_BATCH_SIZE = 2**19
_EPSILON = 1e-9


@dataclass(frozen=True)
class KnnModel:
    """A fitted k-NN model: the latent space, plus the examples' unit ``vectors`` and ``labels``."""

    basis: np.ndarray
    origin: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    count: int

    @classmethod
    def fit(
        cls, terms: np.ndarray, labels: np.ndarray, dimensions: int, count: int
    ) -> KnnModel:
        """Fit by projecting the centred ``terms`` onto their leading right singular vectors."""
        mean = terms.sum(axis=0, dtype=np.float64) / max(len(terms), 1)
        centred = terms - mean.astype(terms.dtype)
        _, eigenvectors = np.linalg.eigh((centred.T @ centred).astype(np.float64))
        basis = np.ascontiguousarray(eigenvectors[:, -dimensions:])
        return cls(
            basis,
            mean @ basis,
            _l2_normalize(terms @ basis - mean @ basis),
            labels,
            count,
        )

    def vote(self, terms: np.ndarray) -> np.ndarray:
        """Return the mean label of each row's nearest neighbours, weighted by cosine similarity."""
        scores = np.full(len(terms), self.labels.mean() if len(self.labels) else 0.5)
        if not len(self.labels):
            return scores
        embeddings = _l2_normalize(terms @ self.basis - self.origin)
        kth = -min(self.count, len(self.labels))
        for rows in batches.slice_by_size(
            np.full(len(terms), len(self.labels)), _PRODUCT_BATCH_SIZE
        ):
            cosines = embeddings[rows] @ self.vectors.T
            cutoff = np.maximum(np.partition(cosines, kth)[:, kth] - _EPSILON, _EPSILON)
            row_idx, example_idx = np.divmod(
                np.flatnonzero(cosines >= cutoff[:, None]), len(self.labels)
            )
            weights = cosines[row_idx, example_idx] ** VOTE_POWER
            total_weight = np.bincount(row_idx, weights, len(cosines))
            weighted_votes = np.bincount(
                row_idx, weights * self.labels[example_idx], len(cosines)
            )
            np.divide(
                weighted_votes, total_weight, out=scores[rows], where=total_weight > 0
            )
        return np.minimum(scores, 1)


class QualityClassifier:
    """A classifier trained on ``labels`` (``doc_id``, ``quality`` of 0 or 1) for some ``docs``.

    Training uses only the ``max_examples`` labelled documents with the lowest id hashes, which
    bounds the data collected and broadcast regardless of corpus size.
    """

    def __init__(
        self,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        dimensions: int = 48,
        neighbours: int = 15,
    ) -> None:
        train_terms, train_labels = _collect_training_examples(
            docs, labels, max_examples
        )
        model = KnnModel.fit(train_terms, train_labels, dimensions, neighbours)
        self._model = PortableBroadcast(docs.sparkSession, model)

    def score(self, text: Column | str) -> Column:
        """Return a score from 0 to 1 estimating how likely the text is to be labelled good."""
        model = self._model

        def score_batch(texts: pa.Array) -> pa.Array:
            scores = np.empty(len(texts))
            for rows in batches.slice_by_text_bytes(texts):
                scores[rows] = model.value.vote(term_weights(texts[rows]))
            return pa.array(scores)

        return arrow_udf(score_batch, "double")(text_or_empty(text))

    def accepted(
        self, docs: DataFrame, threshold: float = ACCEPT_THRESHOLD
    ) -> DataFrame:
        """Filter to the documents that score at least ``threshold``, keeping all columns."""
        return docs.filter(self.score("text") >= threshold)


def term_weights(texts: pa.Array) -> np.ndarray:
    """Return one row per text of square-root term frequencies, normalized per term type."""
    data, offsets = batches.flatten_to_bytes(texts)
    byte_counts = np.diff(offsets)
    prev_bytes = np.roll(data, 1)
    prev_bytes[offsets[:-1][byte_counts > 0]] = ord(" ")
    hash_buckets = (splitmix64(np.arange(2**16)) % _PAIR_TERMS).astype(np.int64)
    bigrams = hash_buckets.take(prev_bytes.astype(np.uint16) << 8 | data)

    words, word_counts = batches.split_words(texts)
    row_idx = batches.lengths_to_parent_indices(word_counts)
    word_ids = words.dictionary_encode().indices.to_numpy()
    # 0 = first occurrence in the text, 1 = seen earlier, 2 = same as the preceding word.
    recurrence = 2 - batches.run_start_mask(row_idx, word_ids).astype(np.int64)
    recurrence[np.unique(row_idx * len(words) + word_ids, return_index=True)[1]] = 0
    shapes = (
        np.minimum(pc.binary_length(words).to_numpy(), _SHAPE_TERMS // 3 - 1) * 3
        + recurrence
    )

    # Assign each text two adjacent length buckets so that similar lengths always share one.
    magnitude = np.minimum(np.frexp(word_counts)[1], _LENGTH_TERMS - 2)
    length_buckets = np.column_stack([magnitude, magnitude + 1]).ravel()
    return np.hstack(
        [
            _sqrt_term_frequencies(bigrams, byte_counts, _PAIR_TERMS),
            _sqrt_term_frequencies(shapes, word_counts, _SHAPE_TERMS),
            _sqrt_term_frequencies(recurrence, word_counts, _RECURRENCE_TERMS),
            _sqrt_term_frequencies(
                length_buckets, np.full(len(texts), 2), _LENGTH_TERMS
            )
            / 2,
        ]
    )


def _sqrt_term_frequencies(
    terms: np.ndarray, counts: np.ndarray, width: int
) -> np.ndarray:
    flat_idx = np.repeat(np.arange(len(counts)) * width, counts) + terms
    term_counts = np.bincount(flat_idx, minlength=len(counts) * width).reshape(
        -1, width
    )
    return np.sqrt(term_counts / np.maximum(counts, 1)[:, None]).astype(np.float32)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), _EPSILON
    )


def _collect_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect term weights and labels for at most ``limit`` documents, in deterministic order."""

    def featurize(record_batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.rebatch_by_size(record_batches, "text"):
            terms = pa.array(
                map(np.ndarray.tobytes, term_weights(batch["text"])), pa.binary()
            )
            yield batch.drop_columns("text").append_column("terms", terms)

    is_good = (col("quality") > 0).cast("double")
    doc_labels = labels.filter(isnotnull("quality")).groupBy("doc_id")
    doc_labels = doc_labels.agg(avg(is_good).alias("label"))
    matched_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = broadcast(
        matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    )
    examples = (
        docs.select("doc_id", text_or_empty("text").alias("text"))
        .join(sampled_labels, "doc_id")
        .select(xxhash64("doc_id").alias("draw"), "label", "text")
        .mapInArrow(featurize, "draw bigint, label double, terms binary")
        .groupBy("draw", "label")
        .agg(F.min("terms").alias("terms"))
        .toArrow()
        .sort_by("draw")
    )
    data, _ = batches.flatten_to_bytes(examples["terms"].combine_chunks())
    return data.view(np.float32).reshape(-1, _NUM_TERMS), examples["label"].to_numpy()
