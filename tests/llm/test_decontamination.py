"""Test that benchmark leak detection meets its target recall with no false positives."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadsieve.llm import jobs
from leadsieve.llm.cgk import find_closest_substring
from leadsieve.llm.decontamination import SearchConfig, drop_contaminated, find_leaks
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    TABLE_SCHEMAS,
    make_documents,
    apply_random_edits,
    make_random_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows, get_sample_dir


def reference_edit_distance(pattern, text, match_substring=True):
    row = [0 if match_substring else length for length in range(len(text) + 1)]
    for pattern_symbol in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (pattern_symbol != text_symbol),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return min(row) if match_substring else row[-1]


def collect_leaks(spark, texts, items, config=SearchConfig()):
    docs_df = with_conflicting_columns(make_documents(spark, enumerate(texts)))
    leaks_df = find_leaks(
        docs_df, make_df(spark, TABLE_SCHEMAS["benchmark"], items), config
    )
    return [[tuple(leak) for leak in row.leaks] for row in sorted(leaks_df.collect())]


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=70), st.text("abc", max_size=90))
def test_closest_substring_matches_reference_edit_distance(pattern, text):
    distance, start, end = find_closest_substring(pattern, text)
    assert (
        distance
        == reference_edit_distance(pattern, text)
        == reference_edit_distance(pattern, text[start:end], False)
    )


@pytest.mark.parametrize("share, recall", [(0, 1), (0.1, 0.99), (0.2, 0.97)])
def test_recall_against_brute_force(spark, share, recall):
    items = [make_random_text(("item", n), 8 + n % 56) for n in range(300)]
    edited_items = [
        apply_random_edits(item, int(share * len(item.split())), item) for item in items
    ]
    texts = [
        f"{make_random_text(n, n % 30)} {edited} {make_random_text(-n, n % 7)}"
        for n, edited in enumerate(edited_items)
    ]
    leaks_by_doc = collect_leaks(spark, texts, enumerate(items))
    for i, leaks in enumerate(leaks_by_doc):
        expected = (i, reference_edit_distance(items[i].split(), texts[i].split()))
        assert [leak[:2] for leak in leaks] in ([expected], [])
    assert np.mean([bool(leaks) for leaks in leaks_by_doc]) >= recall


def test_ignores_case_and_punctuation_and_reports_code_point_offsets(spark):
    item = "Die Straße ist heute, wie so oft, völlig leer"
    texts = [
        f"🙂 Groß: {item.upper().replace(' ', '!! ')}.",
        "今日は天気がとても良い。明日",
    ]
    leaks_by_doc = collect_leaks(spark, texts, [(7, item), (8, "天気がとても良い")])
    assert leaks_by_doc == [[(7, 0, 8, len(texts[0]) - 1)], [(8, 0, 3, 11)]]


def test_items_split_across_documents_or_heavily_edited_are_not_flagged(spark):
    words = make_random_text("item", 40).split()
    edited_words = ["other" if i % 4 == 1 else word for i, word in enumerate(words)]
    texts = [" ".join(part) for part in (words[:20], words[20:], edited_words)]
    assert collect_leaks(spark, texts, [(1, " ".join(words))]) == [[], [], []]


@pytest.mark.parametrize("block_passages", [3, 20_000])
def test_edge_case_results_are_independent_of_block_size(spark, block_passages):
    long_item = make_random_text("long", 200)
    short_item = make_random_text("plain", 20)
    items = [
        (1, None),
        (2, "..."),
        (3, long_item),
        (4, short_item),
        (4, short_item),
        (None, short_item),
        (5, "zebra"),
    ]
    excerpt = " ".join(long_item.split()[50:150])
    texts = [
        *EDGE_CASE_TEXTS,
        long_item,
        excerpt,
        f"{make_random_text(0, 60_000)} {short_item} {short_item}",
        "A zebra!",
    ]
    leaks_by_doc = collect_leaks(
        spark, texts, items, SearchConfig(block_passages=block_passages)
    )
    expected = [*[[]] * len(EDGE_CASE_TEXTS), [3], [3], [None, 4], [5]]
    assert [[leak[0] for leak in leaks] for leaks in leaks_by_doc] == expected


def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    rows = [
        (1, make_random_text(1, 30)),
        (1, make_random_text(2, 30)),
        (None, None),
        (None, None),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    benchmark_df = make_df(
        spark, TABLE_SCHEMAS["benchmark"], [(1, make_random_text(1, 30))]
    )
    assert collect_sorted_rows(drop_contaminated(docs_df, benchmark_df)) == [
        (*row, *CONFLICTING_COLUMNS) for row in rows[1:]
    ]
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 4


def test_benchmark_leaks_job_flags_contaminated_sample_documents(spark):
    items = [
        text.casefold() for (text,) in sample_rows("benchmark", "text", scale="sf0.01")
    ]
    rows = sample_rows("documents", "doc_id", "text", scale="sf0.01")
    expected = [
        (doc_id, any(item in text.casefold() for item in items))
        for doc_id, text in rows
    ]
    leaks_df = jobs.benchmark_leaks(spark, get_sample_dir("sf0.01"))
    assert collect_sorted_rows(leaks_df, "doc_id", "contaminated") == sorted(expected)
