"""Test the unigram and context-tree weighting models against their textbook definitions."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from leadsieve.llm.language_model import score_texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_random_text,
    sample_rows,
    with_conflicting_columns,
    tokenize,
)
from tests.support import collect_sorted_rows


class ReferenceContextTree:
    """Sequential reference implementation of context-tree weighting (CTW).

    A bit's probability is the ratio of the root probabilities after and before observing it.
    """

    def __init__(self, depth):
        self.depth = depth
        self.nodes = defaultdict(
            lambda: {"counts": (0, 0), "own": 0.0, "below": 0.0, "mixed": 0.0}
        )

    def log10(self, text, learn):
        data = b"\n" * self.depth + " ".join(tokenize(text)).encode() + b"\n"
        log_prob = 0.0
        for pos in range(self.depth, len(data)):
            context = data[pos - self.depth : pos]
            bits = f"{data[pos]:08b}"
            for bit_index in range(8):
                log_prob += self._step(
                    context, bits[:bit_index], int(bits[bit_index]), learn
                )
        return log_prob / math.log(10)

    def _step(self, context, bit_prefix, bit, learn):
        log_ratio = 0.0
        for suffix_start in range(self.depth + 1):
            node = self.nodes[context[suffix_start:], bit_prefix]
            zeros, ones = node["counts"]
            log_kt = node["own"] + math.log(
                (node["counts"][bit] + 0.5) / (zeros + ones + 1)
            )
            log_children = node["below"] + log_ratio
            log_mean = max(log_kt, log_children) + math.log(
                (1 + math.exp(-abs(log_kt - log_children))) / 2
            )
            log_weighted = log_mean if suffix_start else log_kt
            log_ratio = log_weighted - node["mixed"]
            if learn:
                node.update(
                    counts=(zeros + 1 - bit, ones + bit),
                    own=log_kt,
                    below=log_children,
                    mixed=log_weighted,
                )
        return log_ratio


@pytest.mark.parametrize("depth, max_broadcast", [(4, 10**6), (2, 0), (6, 40)])
def test_scores_match_reference_models(spark, depth, max_broadcast):
    vocabulary = make_random_text("words", 40).title().split()
    texts = [
        " ".join(random.Random(n).choices(vocabulary[: 10 + n], k=n)) for n in range(30)
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS]),
        (7, texts[7]),
        (7, "new"),
        (None, texts[9]),
    ]
    training_texts = [
        text for doc_id, text in rows if doc_id is not None and doc_id % 3
    ]
    tree = ReferenceContextTree(depth)
    counts = Counter()
    for text in training_texts:
        tree.log10(text, learn=True)
        counts.update([*tokenize(text), None])

    def compute_expected_row(doc_id, text):
        token_counts = [counts[token] for token in [*tokenize(text), None]]
        base_score = sum(
            math.log10((c + 1) / (counts.total() + len(counts) + 1))
            for c in token_counts
        )
        return (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            base_score,
            tree.log10(text, False),
        )

    docs_df = with_conflicting_columns(make_documents(spark, rows))
    scores_df = score_texts(docs_df, col("doc_id") % 3 != 0, depth, max_broadcast)
    actual = collect_sorted_rows(
        scores_df,
        "doc_id",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )
    expected = sorted(
        (compute_expected_row(*row) for row in rows),
        key=lambda row: (row[0] is None, row[:2]),
    )
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4:] for row in actual] == [
        pytest.approx(row[4:], rel=1e-8) for row in expected
    ]


def test_held_out_text_has_fewer_bits_per_byte_than_shuffled_text(spark):
    rows = sample_rows("documents", "doc_id", "text")
    held_out = " ".join(text for doc_id, text in rows if doc_id < 40)
    rows += [
        (-1, held_out),
        (-2, "".join(random.Random(0).sample(held_out, len(held_out)))),
    ]
    scores_df = score_texts(make_documents(spark, rows), col("doc_id") >= 40)
    bits_per_byte = dict(collect_sorted_rows(scores_df, "doc_id", "bits_per_byte"))
    assert bits_per_byte[-1] < 3.2 < 6 < bits_per_byte[-2]


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scores_df = score_texts(make_documents(spark, [(1, "some text")]), lit(False))
    assert collect_sorted_rows(scores_df, "n_known", "base_score", "bits_per_byte") == [
        pytest.approx((0, 0, 8))
    ]
