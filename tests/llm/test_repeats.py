"""Tests for suffix sorting and repeat detection against brute-force implementations."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadsieve.llm import jobs
from leadsieve.llm.hashing import GOLDEN_GAMMA
from leadsieve.llm.repeats import find_repeats, remove_repeats
from leadsieve.llm.suffix_sort import SuffixSorter
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    make_random_text,
    sample_rows,
    sha256,
    with_conflicting_columns,
    brute_force_remove_repeats,
)
from tests.support import collect_sorted_rows, get_sample_dir


# With base 1, all anagrams have the same hash, so verification must correct the sort order.
@pytest.mark.parametrize("base", [GOLDEN_GAMMA, 1])
@settings(deadline=None, database=None)
@given(st.text("abc", max_size=150), st.integers(1, 20), st.integers(1, 3))
def test_suffix_sort_matches_string_sort(base, text, depth, bucket_count):
    starts = np.arange(len(text))
    sorter = SuffixSorter(np.frombuffer(text.encode(), np.uint8), depth, base)
    order, lcp_lengths = sorter.sort(starts, starts % bucket_count)
    keys = [
        f"{start % bucket_count}{text[start : start + depth]:\0<{depth}}"
        for start in order
    ]
    assert sorted(order) == list(starts)
    assert keys == sorted(keys)
    expected_lengths = [
        len(os.path.commonprefix(pair)) - 1 for pair in zip(["", *keys], keys)
    ]
    assert list(lcp_lengths) == [max(0, length) for length in expected_lengths]


def test_skips_fallback_sort_without_hash_collisions(monkeypatch):
    symbols = np.random.default_rng(0).integers(1, 3, 3000).astype(np.uint8)
    monkeypatch.delattr(np, "lexsort")
    order, _ = SuffixSorter(symbols, 50).sort(np.arange(3000), np.zeros(3000))
    prefixes = [symbols[start : start + 50].tobytes() for start in order]
    assert prefixes == sorted(prefixes)


def make_corpus(width):
    rng = random.Random(width)
    passage = make_random_text("passage", width)
    exact_width = "".join(rng.choices("0123456789", k=width))
    too_short = "".join(rng.choices("ABCDEFGHIJ", k=width - 1))
    texts = [
        *EDGE_CASE_TEXTS,
        f"<{exact_width}>",
        f"[{exact_width}]",
        f"<{too_short}>",
        f"[{too_short}]",
        "é" * width,
    ]
    texts += ["".join(rng.choices("ab", k=rng.randint(1, 400))) for _ in range(10)]
    texts += [
        f"{make_random_text(n, n)} {passage} {make_random_text(-n, 9)}"
        for n in range(25)
    ]
    texts += [
        apply_random_edits(make_random_text("near", 300), n, n) for n in range(1, 6)
    ]
    texts += [
        make_random_text("loop", 7) * 30,
        make_random_text("long", 25_000) + passage,
        exact_width[1:],
        exact_width[:1],
    ]
    duplicate = (-1, make_random_text("twin", 80))
    return [
        *enumerate(texts),
        duplicate,
        duplicate,
        (0, passage),
        (None, passage),
        (None, make_random_text("none", 80)),
    ]


@pytest.mark.parametrize(
    "width, options",
    [(200, {}), (200, {"piece_windows": 300, "max_segments": 3}), (13, {}), (1, {})],
)
def test_spans_match_brute_force(spark, width, options):
    rows = make_corpus(width)
    actual = find_repeats(
        with_conflicting_columns(make_documents(spark, rows)), width, **options
    ).collect()
    expected = brute_force_remove_repeats([text for _, text in rows], width)
    assert Counter(
        (row.doc_id, tuple(map(tuple, row.repeats.spans)), bytes(row.repeats.kept))
        for row in actual
    ) == Counter(
        (doc_id, tuple(spans), cleaned)
        for (doc_id, _), (spans, cleaned) in zip(rows, expected)
    )
    assert {row.found for row in actual} == {"found"}


def test_removal_respects_character_boundaries_and_preserves_unaffected_rows(spark):
    passage = make_random_text("shared", 60)
    rows = [
        (1, f"one é{passage}à"),
        (2, f"two ©{passage}á"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    cleaned_df = remove_repeats(with_conflicting_columns(make_documents(spark, rows)))
    expected = [(1, "one "), (2, "two "), (4, None), (5, "")]
    assert collect_sorted_rows(cleaned_df) == [
        (*row, *CONFLICTING_COLUMNS) for row in expected
    ]


def test_job_matches_brute_force_on_sample_data(spark):
    rows = sample_rows("documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(cleaned),
            len(spans),
            sha256(cleaned),
        )
        for (doc_id, text), (spans, cleaned) in zip(
            rows, brute_force_remove_repeats([t for _, t in rows], 200)
        )
    ]
    assert collect_sorted_rows(
        jobs.repeated_passages(spark, get_sample_dir("sf0.001"))
    ) == sorted(expected)
