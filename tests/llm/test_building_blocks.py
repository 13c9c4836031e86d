"""Test the helpers that limit shuffle skew and disk usage in the operators."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from leadsieve.llm.batches import split_words, rebatch_by_key
from leadsieve.llm.repeated_keys import find_duplicate_key_entries
from leadsieve.llm.scratch import ScratchTables
from leadsieve.session import get_shared_dir
from tests.llm.support import EDGE_CASE_TEXTS, tokenize
from tests.support import collect_sorted_rows


def test_finds_duplicate_keys_within_and_across_partitions(spark):
    row_id = col("id")
    key = (
        when(row_id % 3 == 0, -1)
        .when(row_id % 1000 == 1, row_id % 15_000)
        .otherwise(row_id)
    )
    entries_df = spark.range(0, 30_000, 1, 6).withColumn("key", key)
    duplicates_df = find_duplicate_key_entries(
        entries_df, iter, "key bigint, id bigint", 30_000
    )
    assert collect_sorted_rows(duplicates_df, "id") == [
        (n,) for n in range(30_000) if n % 3 == 0 or n % 1000 == 1
    ]


def test_scratch_tables_use_shared_dir_and_are_cleaned_up_on_failure(spark):
    shared_dir = get_shared_dir(spark)
    names_before = shared_dir.names()
    with pytest.raises(ZeroDivisionError), ScratchTables() as scratch:
        assert scratch.store(spark.range(5)).count() == 5
        assert len(shared_dir.names()) == len(names_before) + 1
        raise ZeroDivisionError
    assert shared_dir.names() == names_before


def test_rebatch_by_key_keeps_each_group_in_one_batch():
    keys = np.repeat(np.arange(5), [1, 7, 2, 1, 4])
    batches = [
        pa.record_batch({"key": keys[i : i + 3]}) for i in range(0, len(keys), 3)
    ]
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert rebatched == [[0], [1] * 7, [2, 2, 3], [4] * 4]


def test_split_words_handles_sliced_array():
    texts = [text or "" for text in [*EDGE_CASE_TEXTS, "\x0bA\x0cB\r"]]
    words, counts = split_words(pa.array(["skipped words", *texts])[1:])
    assert words.to_pylist() == [word for text in texts for word in tokenize(text)]
    assert counts.tolist() == [len(tokenize(text)) for text in texts]
