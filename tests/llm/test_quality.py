"""Tests for the quality classifier's k-NN voting and its accuracy on held-out labels."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from leadsieve.llm import jobs
from leadsieve.llm.quality import VOTE_POWER, KnnModel, QualityClassifier, term_weights
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    TABLE_SCHEMAS,
    make_documents,
    make_random_text,
    sample_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import (
    evaluate_column_function,
    make_df,
    collect_sorted_rows,
    get_sample_dir,
)


def make_corrupted_text(seed):
    """Generate synthetic, deliberately corrupted text."""
    return make_random_text(seed, 50).upper().replace(" ", "$$$ ")


def test_batched_votes_match_per_query_votes():
    rng = np.random.default_rng(0)
    terms = rng.random((4000, 30))
    labels = rng.random(4000)
    queries = rng.random((300, 30))
    model = KnnModel.fit(terms, labels, dimensions=8, count=5)
    mean = terms.mean(axis=0)
    basis = np.linalg.svd(terms - mean, full_matrices=False).Vh[:8].T
    latent = (terms - mean) @ basis
    for query, score in zip((queries - mean) @ basis, model.vote(queries)):
        similarities = (
            latent @ query / np.linalg.norm(latent, axis=1) / np.linalg.norm(query)
        )
        nearest = np.argsort(similarities)[-5:]
        weights = similarities[nearest] ** VOTE_POWER
        assert score == pytest.approx(np.average(labels[nearest], weights=weights))


def test_term_weights_do_not_depend_on_other_rows_in_batch():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "same same",
        "same",
        make_random_text(0, 50_000),
    ]
    per_row_weights = np.vstack([term_weights(pa.array([text])) for text in texts])
    assert (term_weights(pa.array(texts)) == per_row_weights).all()


def test_held_out_accuracy_on_sample_data(spark):
    labels = dict(sample_rows("labels", "doc_id", "quality", scale="sf0.1"))
    scores = jobs.quality_scores(spark, get_sample_dir("sf0.1")).collect()
    held_out = [row for row in scores if row.held_out and row.doc_id in labels]
    for label, min_recall in ((1, 0.99), (0, 0.95)):
        assert (
            np.mean(
                [r.predicted == label for r in held_out if labels[r.doc_id] == label]
            )
            >= min_recall
        )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory):
    docs = [
        (n, make_corrupted_text(n) if n % 3 == 0 else make_random_text(n, 50))
        for n in range(60)
    ]

    def compute_scores(held_out_label):
        is_held_out = [zlib.crc32(str(n).encode()) % 5 == 0 for n in range(60)]
        labels = [
            (n, held_out_label if is_held_out[n] else int(n % 3 > 0)) for n in range(60)
        ]
        data_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=docs, labels=labels
        )
        scores = collect_sorted_rows(jobs.quality_scores(spark, data_dir))
        assert [row[1] for row in scores] == is_held_out
        return scores

    assert compute_scores(0) == compute_scores(1)


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        (n, make_corrupted_text(n) if n % 2 else make_random_text(n, 50))
        for n in range(20)
    ]
    labels = [(n, 1 - n % 2) for n in range(20)] + [
        (0, 1),
        (2, None),
        (None, 0),
        (99, 0),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, [*rows, rows[0], (None, make_corrupted_text(0))])
    )
    classifier = QualityClassifier(
        docs_df, make_df(spark, TABLE_SCHEMAS["labels"], labels), neighbours=3
    )
    assert collect_sorted_rows(classifier.accepted(docs_df)) == [
        (*r, *CONFLICTING_COLUMNS) for r in [rows[0], *rows[::2]]
    ]
    scores = evaluate_column_function(spark, classifier.score, EDGE_CASE_TEXTS)
    assert scores[0] == scores[1]
    assert all(0 <= score <= 1 for score in scores)


def test_tied_neighbours_all_vote_and_empty_training_set_scores_one_half(spark):
    docs_df = make_documents(spark, [(n, "the same text") for n in range(4)])
    labels_df = make_df(
        spark, TABLE_SCHEMAS["labels"], [(n, int(n > 0)) for n in range(4)]
    )
    for train_labels_df, expected_score in (
        (labels_df, 0.75),
        (labels_df.limit(0), 0.5),
    ):
        classifier = QualityClassifier(docs_df, train_labels_df, neighbours=1)
        assert evaluate_column_function(spark, classifier.score, ["the same text"]) == [
            pytest.approx(expected_score)
        ]
