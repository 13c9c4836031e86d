"""Test feature selection and scoring for similarity digests."""

import base64
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from leadsieve.llm import digests
from leadsieve.llm.digests import (
    digest,
    entropy_classes,
    digest_similarity,
    measure_rarity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    make_random_text,
)
from tests.support import evaluate_column_function, make_df, collect_sorted_rows


def compute_similarity_scores(spark, pairs):
    pairs_df = make_df(
        spark, "n int, one string, other string", [(n, *p) for n, p in enumerate(pairs)]
    )
    scores_df = pairs_df.select("n", digest_similarity(digest("one"), digest("other")))
    return [score for _, score in collect_sorted_rows(scores_df)]


def test_sliding_window_entropy_matches_brute_force():
    data = (make_random_text(0, 200) + "a" * 100).encode() + bytes(range(200))
    histograms = (Counter(data[i : i + 64]).values() for i in range(len(data) - 63))
    expected = [
        -sum(c / 64 * math.log2(c / 64) for c in counts) / 6 * 1000
        for counts in histograms
    ]
    assert entropy_classes(np.frombuffer(data, np.uint8)) == pytest.approx(
        expected, abs=1.001
    )


def test_feature_selection_matches_brute_force_rarity_voting():
    texts = [
        make_random_text(n, num_words)
        for n, num_words in enumerate([300, 0, 3, 12, 40, 100])
    ]
    data, offsets = digests._flatten_and_pad(pa.array(texts))
    expected = []
    for start, end in zip(offsets, offsets[1:]):
        rarity = digests.PROSE_RARITY[entropy_classes(data[start:end])]
        window_starts = range(-63, len(rarity))
        votes = Counter(
            max(i, 0) + rarity[max(i, 0) : i + 64].argmax() for i in window_starts
        )
        expected += sorted(start + pos for pos, count in votes.items() if count >= 16)
    precedence = (1000 - digests.PROSE_RARITY).astype(np.uint64) << np.uint64(32)
    assert digests._select_features(data, offsets, precedence).tolist() == expected


def test_digest_is_independent_of_row_order_and_grows_with_text_length(spark):
    texts = [*EDGE_CASE_TEXTS, make_random_text(1, 300), make_random_text(2, 100_000)]
    text_digests = evaluate_column_function(spark, digest, texts)
    assert text_digests == evaluate_column_function(spark, digest, texts[::-1])[::-1]
    assert text_digests[0] == text_digests[1]
    assert len(set(text_digests)) == len(texts) - 1
    assert [len(base64.b64decode(encoded)) // 256 for encoded in text_digests[:-1]] == [
        1
    ] * 8
    assert len(base64.b64decode(text_digests[-1])) // 256 > 50


@pytest.mark.parametrize("words", [400, 20_000])
def test_similarity_increases_with_shared_content(spark, words):
    text = make_random_text("one", words)
    other_text = make_random_text("other", words)
    mixed_text = text[: len(text) // 2] + other_text[: len(text) // 2]
    candidates = [
        text,
        apply_random_edits(text, words // 200, 0),
        mixed_text,
        other_text,
    ]
    identical, near_duplicate, half_shared, unrelated = compute_similarity_scores(
        spark, [(text, candidate) for candidate in candidates]
    )
    assert (
        identical
        == 1
        > near_duplicate
        > 0.7
        > half_shared
        > 0.3
        > 0.05
        > unrelated
        >= 0
    )
    assert compute_similarity_scores(spark, [(mixed_text, text)]) == [half_shared]


def test_short_and_null_texts_require_exact_match(spark):
    pairs = [(None, ""), ("", "x"), ("x", "x"), ("x", make_random_text(0, 5000))]
    assert compute_similarity_scores(spark, pairs) == [1, 0, 1, 0]
    assert evaluate_column_function(
        spark, lambda col: digest_similarity(col, col), [None]
    ) == [None]


def test_most_common_entropy_class_has_lowest_rarity(spark):
    docs_df = make_documents(
        spark, enumerate(["ab" * 5000, make_random_text(0, 100), None])
    )
    rarity = measure_rarity(docs_df)
    assert rarity.argmin() == entropy_classes(np.frombuffer(b"ab" * 32, np.uint8))[0]
    assert docs_df.select(digest("text", rarity)).distinct().count() == 3
    assert len(measure_rarity(docs_df.limit(0))) == digests.ENTROPY_CLASSES
