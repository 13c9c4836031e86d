"""Tests for each pipeline stage's filtering and for all jobs on empty and edge-case tables."""

import os

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from leadsieve.llm import jobs
from leadsieve.llm.__main__ import main
from leadsieve.llm.bpe import TOKENIZER_DIR_ENV_VAR
from leadsieve.llm.jobs import JOBS
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    TABLE_SCHEMAS,
    apply_random_edits,
    make_random_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import make_df, collect_sorted_rows, run_jobs_concurrently


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    benchmark_text = make_random_text("item", 20)
    passage = make_random_text("passage", 55)
    clean = {n: make_random_text(n, 200) for n in range(40)}
    # Synthetic, deliberately corrupted text.
    low_quality = {
        n: make_random_text(n, 200).upper().replace(" ", "!! ") for n in range(100, 120)
    }
    duplicates = {200: clean[0], 201: apply_random_edits(clean[1], 2, 0)}
    with_repeats = {
        300: f"{make_random_text(300, 150)} ({passage})",
        301: f"[{passage}] {make_random_text(301, 150)}",
    }
    contaminated = {
        400: f"{make_random_text(400, 150)} {apply_random_edits(benchmark_text, 2, 0)}"
    }
    texts = clean | low_quality | duplicates | with_repeats | contaminated
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, "xx", "made up", len(text)) for doc_id, text in texts.items()
        ],
        labels=[
            (doc_id, int(doc_id in clean), 0)
            for doc_id in clean | low_quality
            if doc_id % 10
        ],
        benchmark=[(1, benchmark_text)],
    )
    tokens_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))

    trimmed = {
        doc_id: text.replace(passage, "") for doc_id, text in with_repeats.items()
    }
    expected = {
        "quality": clean | duplicates | with_repeats | contaminated,
        "near_duplicates": clean | with_repeats | contaminated,
        "repeated_passages": clean | trimmed | contaminated,
        "decontamination": clean | trimmed,
    }
    for stage, expected_docs in expected.items():
        rows = [
            (doc_id, text, "xx", "made up", len(text))
            for doc_id, text in expected_docs.items()
        ]
        assert (
            collect_sorted_rows(spark.read.parquet(str(tmp_path / "out" / stage)))
            == rows
        )
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], jobs.VOCABULARY_FILE)
    )
    encoded = {
        doc_id: tokenizer.encode(text).ids for doc_id, text in (clean | trimmed).items()
    }
    assert collect_sorted_rows(tokens_df) == [
        (doc_id, ids, len(ids)) for doc_id, ids in encoded.items()
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_preserve_null_rows_and_extra_columns(spark, tmp_path, name, stage):
    rows = [
        (1, None, None, None, None),
        (2, "", "", "", 0),
        (None, "short", None, None, 5),
    ]
    docs_df = with_conflicting_columns(make_df(spark, TABLE_SCHEMAS["documents"], rows))
    result_df = stage(
        spark, docs_df, write_corpus(tmp_path, benchmark=[(1, make_random_text(0, 20))])
    )
    if name == "tokens":
        assert collect_sorted_rows(result_df, "doc_id", "n_tokens") == [
            (1, 0),
            (2, 0),
            (None, 1),
        ]
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert collect_sorted_rows(result_df) == [
            (*row, *CONFLICTING_COLUMNS) for row in rows
        ]


def test_empty_tables_give_empty_results(spark, tmp_path):
    futures = run_jobs_concurrently(
        spark, JOBS | {"all": corpus_pipeline.run}, write_corpus(tmp_path)
    )
    assert {
        name: len(future.result()) for name, future in futures.items()
    } == dict.fromkeys(futures, 0)


@pytest.mark.parametrize(
    "texts", [[None], EDGE_CASE_TEXTS], ids=["only nulls", "odd texts"]
)
def test_jobs_preserve_row_count_for_edge_case_input(spark, tmp_path, texts):
    rows = [*enumerate(texts), *enumerate(texts), (None, None)]
    data_dir = write_corpus(
        tmp_path,
        documents=rows,
        benchmark=rows,
        labels=[(0, 1, 0), (0, 0, None), (None, None, None)],
        pages=[(page_id, text and f"http://{text}/0", text) for page_id, text in rows],
    )
    row_counts = {
        name: len(future.result())
        for name, future in run_jobs_concurrently(spark, JOBS, data_dir).items()
    }
    assert row_counts == dict.fromkeys(JOBS, len(rows))


def test_cli_saves_job_output(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=[(1, "two words")])
    main(["token_digests", "--data", data_dir, "--save", str(tmp_path / "saved")])
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "saved")), "doc_id", "n_tokens"
    ) == [(1, 2)]
