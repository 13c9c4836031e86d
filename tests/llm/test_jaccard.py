"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from leadsieve.llm import jobs
from leadsieve.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from leadsieve.llm.partenum import NUM_BANDS, PartEnum
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    brute_force_similar_pairs,
    brute_force_connected_components,
    make_documents,
    apply_random_edits,
    make_random_text,
    sample_rows,
    get_shingles,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, get_sample_dir


def expected_groups(rows, width, threshold):
    component_ids = brute_force_connected_components(rows, width, threshold)
    return Counter(
        (doc_id, len(get_shingles(text, width)), component_ids[doc_id])
        for doc_id, text in rows
    )


@pytest.fixture(scope="module")
def corpus():
    """Return documents with edited variants above and below the similarity threshold.

    Also includes a transitive chain of edits, shared boilerplate, exact duplicates and edge cases.
    """
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two words",
        "two\tWORDS",
        "two words more",
    ]
    for size in (12, 40, 66, 130, 300):
        texts += [
            apply_random_edits(make_random_text(size, size), n % (2 + size // 40), n)
            for n in range(30)
        ]
    for step in range(12):
        texts.append(apply_random_edits(texts[-1], 4, ("chain", step)))
    texts += [
        f"{make_random_text('notice', 90)} {make_random_text(('own', n), 3 + n)}"
        for n in range(40)
    ]
    texts += [
        make_random_text("long", 30_000),
        apply_random_edits(make_random_text("long", 30_000), 300, 0),
    ]
    rows = [(1000 - 7 * i, text) for i, text in enumerate(texts)]
    return [*rows, rows[20], (None, texts[20]), (None, None)]


@pytest.mark.parametrize("threshold", ["0.4", "0.8", "0.85", "1"])
def test_sets_at_threshold_share_more_signatures_than_can_be_pruned(threshold):
    scheme = PartEnum(Fraction(threshold))
    rng = np.random.default_rng(0)
    for union_size in [*range(1, 200), 511, 512, 513, 600, 5000]:
        overlap = -(
            -union_size * scheme.threshold.numerator // scheme.threshold.denominator
        )
        for num_left_only in {0, (union_size - overlap) // 2}:
            elements = rng.integers(0, 2**64, union_size, np.uint64)
            sets = [elements[: num_left_only + overlap], elements[num_left_only:]]
            signatures, counts = scheme.signatures(
                np.concatenate(sets), np.array([*map(len, sets)])
            )
            shared_signatures = np.intersect1d(
                signatures[: counts[0]], signatures[counts[0] :]
            )
            counts_by_band = np.bincount(
                shared_signatures % NUM_BANDS, minlength=NUM_BANDS
            )
            assert (counts_by_band > scheme.spare(np.arange(NUM_BANDS))).any()


@pytest.mark.parametrize(
    "width, threshold, block_bytes", [(5, 0.8, 2**20), (4, 0.85, 4000)]
)
def test_near_duplicate_groups_match_brute_force(
    spark, corpus, width, threshold, block_bytes
):
    docs_df = with_conflicting_columns(make_documents(spark, corpus))
    groups_df = find_near_duplicate_groups(docs_df, width, threshold, block_bytes)
    assert Counter(collect_sorted_rows(groups_df)) == expected_groups(
        corpus, width, threshold
    )


def test_pairs_and_membership_cover_all_brute_force_edges(spark, corpus):
    pairs_df, membership_df = find_similar_pairs(
        make_documents(spark, corpus), block_bytes=9000
    )
    representatives = dict(collect_sorted_rows(membership_df))
    edges = {
        tuple(sorted((representatives[a], representatives[b])))
        for a, b in brute_force_similar_pairs(corpus, 5, 0.8)
    }
    assert collect_sorted_rows(pairs_df, "source", "target") == sorted(
        (a, b) for a, b in edges if a != b
    )


def test_similarity_threshold_is_inclusive(spark):
    words = make_random_text("edge", 23).split()
    rows = [(1, " ".join(words)), (2, " ".join(words[:20])), (3, " ".join(words[4:]))]
    groups_df = find_near_duplicate_groups(make_documents(spark, rows), 4, 0.85)
    assert collect_sorted_rows(groups_df) == [(1, 20, 1), (2, 17, 1), (3, 16, 3)]


def test_drop_near_duplicates_keeps_one_row_per_group_and_all_columns(spark):
    text = make_random_text("kept", 200)
    rows = [
        (5, text),
        (5, text),
        (6, apply_random_edits(text, 1, 0)),
        (7, ""),
        (8, ""),
        (None, text),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_documents(spark, rows))
    )
    expected = [(5, text), (7, ""), (8, ""), (None, text)]
    assert collect_sorted_rows(deduplicated_df) == [
        (*row, *CONFLICTING_COLUMNS) for row in expected
    ]


def test_near_duplicate_components_job_matches_brute_force_on_sample_data(spark):
    groups_df = jobs.near_duplicate_components(spark, get_sample_dir("sf0.001"))
    rows = sample_rows("documents", "doc_id", "text")
    assert Counter(collect_sorted_rows(groups_df)) == expected_groups(rows, 4, 0.85)
