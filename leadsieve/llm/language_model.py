"""Score texts with a context-tree model trained on the corpus and a word-unigram baseline."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log10, xxhash64

from leadsieve.llm import batches, context_tree
from leadsieve.llm.columns import text_or_empty
from leadsieve.llm.events import ROW_KEY, EventType
from leadsieve.llm.scratch import ScratchTables, checkpoint_table
from leadsieve.operators.joins import lookup

# Maximum number of words, and separately of n-grams, to broadcast. Does not affect results.
MAX_BROADCAST = 500_000


def score_texts(
    docs: DataFrame,
    is_training: Column | None = None,
    depth: int = 4,
    max_broadcast: int = MAX_BROADCAST,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true (all by default), then score every row.

    Both models treat a text as its words, with A-Z lowercased, followed by an end-of-text marker.

    Returns:
        For each row, ``doc_id`` and ``is_training``; from the context tree of ``depth`` bytes, the
        log10 probability ``score``, ``n_bytes`` and ``bits_per_byte``; from the baseline with
        add-one smoothing, ``base_score``, ``n_tokens``, ``n_known`` and ``train_tokens``.

    Edge cases: a text that is null or has no words consists of only the end-of-text marker.
    Duplicate rows are each counted and scored; ``doc_id`` may be null. Rows where ``is_training``
    is null are excluded from training. With no training rows, every byte costs 8 bits. Other
    columns are ignored.
    """
    if not 0 <= depth <= context_tree.MAX_DEPTH:
        raise ValueError(f"depth must be from 0 to {context_tree.MAX_DEPTH}")
    training_flag = (
        lit(True) if is_training is None else coalesce(is_training, lit(False))
    )
    texts = docs.select(
        "doc_id",
        training_flag.alias("is_training"),
        xxhash64("doc_id").alias("id_hash"),
        xxhash64("text").alias("text_hash"),
        text_or_empty("text").alias("text"),
    )
    ngrams = EventType("bigint", partial(context_tree.byte_grams, depth=depth))
    with ScratchTables() as scratch:
        counts = scratch.store(ngrams.count(texts))
        model = scratch.store(context_tree.score_ngrams(counts, depth, scratch))
        scores = ngrams.totals(texts, model, max_broadcast, scratch)
        scores = scratch.store(scores.withColumnRenamed("events", "n_bytes"))
        baseline = _score_unigrams(texts, max_broadcast, scratch)
        scored_docs = lookup(
            lookup(texts.drop("text"), scores, ROW_KEY), baseline, ROW_KEY
        )
        bits = -col("score") / math.log10(2)
        return checkpoint_table(
            scored_docs.drop(*ROW_KEY).withColumn(
                "bits_per_byte", bits / col("n_bytes")
            )
        )


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split each text into words and append an empty string as its end-of-text marker."""
    words, counts = batches.split_words(texts)
    indices = np.insert(np.arange(len(words)), np.cumsum(counts), len(words))
    return (
        pa.concat_arrays([words, pa.array([""], words.type)]).take(indices),
        counts + 1,
    )


def _score_unigrams(
    texts: DataFrame, max_broadcast: int, scratch: ScratchTables
) -> DataFrame:
    unigrams = EventType("string", _tokens)
    counts = scratch.store(unigrams.count(texts))
    is_known = col("trained") > 0
    n_train_tokens, vocab_size = (
        counts.agg(F.sum("trained"), count_if(is_known)).fillna(0).first()
    )
    weights = counts.select(
        "event",
        "seen",
        log10((col("trained") + 1) / (n_train_tokens + vocab_size + 1)).alias(
            "base_score"
        ),
        is_known.cast("double").alias("n_known"),
    )
    return unigrams.totals(texts, weights, max_broadcast, scratch).select(
        *ROW_KEY,
        "base_score",
        col("events").alias("n_tokens"),
        col("n_known").cast("bigint"),
        lit(n_train_tokens).cast("bigint").alias("train_tokens"),
    )
