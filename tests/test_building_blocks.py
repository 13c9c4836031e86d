"""Tests for skew-tolerant joins, prefix sums and quantiles against reference implementations."""

from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, count

from leadsieve.operators.joins import (
    among,
    left_join_skewed,
    lookup,
    anti_join_values,
    split_off_hot_keys,
)
from leadsieve.operators.quantiles import exact_quantiles
from leadsieve.operators.ranking import with_prefix_sums
from tests.support import assert_same_rows, make_df, collect_sorted_rows


def test_joins_match_builtin_joins_on_null_and_duplicate_keys(spark):
    left_df = make_df(
        spark, "k int, a int", [(1, 1), (1, 1), (2, 2), (None, 3), (4, 4)]
    )
    right_df = make_df(
        spark, "k bigint, b int", [(1, 5), (1, 6), (None, 7), (3, 8), (4, 9)]
    )
    keys_df = right_df.select("k")
    assert collect_sorted_rows(lookup(left_df, right_df, "k")) == collect_sorted_rows(
        left_df.join(right_df, "k", "left")
    )
    for max_matches in (1, 2):
        assert_same_rows(
            left_join_skewed(left_df, right_df, ["k"], max_matches),
            lookup(left_df, right_df, "k"),
        )
    assert collect_sorted_rows(among(left_df, "k", keys_df)) == [(1, 1), (1, 1), (4, 4)]
    assert collect_sorted_rows(anti_join_values(left_df, "k", keys_df)) == [
        (2, 2),
        (None, 3),
    ]
    assert (None, 3, 7) in collect_sorted_rows(
        lookup(left_df, right_df, "k", nulls_match=True)
    )


def test_join_keys_allow_mixed_integer_widths_and_reject_incompatible_types(spark):
    bigint_df = spark.range(100).toDF("k")
    assert among(bigint_df, "k", bigint_df.select(col("k").cast("int"))).count() == 100
    with pytest.raises(TypeError, match="bigint and string"):
        among(bigint_df, "k", bigint_df.select(col("k").cast("string")))


def test_split_off_hot_keys_preserves_all_rows(spark):
    df = make_df(spark, "k int", zip([1, 1, 1, 2, 2, None, None, None]))
    regular_df, hot_df = split_off_hot_keys(df, ["k"], count("*"), 2)
    assert collect_sorted_rows(hot_df) == [(1,)] * 3
    assert_same_rows(regular_df.union(hot_df), df)
    assert split_off_hot_keys(df, ["k"], count("*"), 3) == (df, None)


def test_prefix_sums_accumulate_across_partitions(spark):
    amounts = {"hot": list(range(500)), "small": [7, 9]}
    rows = [(group, amount) for group in amounts for amount in reversed(amounts[group])]
    df = make_df(spark, "g string, amount bigint", rows)
    result_df = with_prefix_sums(df, "g", "amount", before=col("amount"))
    assert collect_sorted_rows(result_df) == [
        (group, amount, prefix_sum)
        for group, values in amounts.items()
        for amount, prefix_sum in zip(values, accumulate(values, initial=0))
    ]


@pytest.mark.parametrize("max_held", [10**6, 500, 3])
def test_quantiles_are_exact_regardless_of_buffer_limit(spark, max_held):
    rng = np.random.default_rng(5)
    groups = {
        "spread": rng.lognormal(0, 3, 30_000),
        "repeats": rng.integers(0, 4, 2_001).astype(float),
        "split": np.repeat([1.0, 9.0], 1000),
        None: np.array([-1.0, 2.0, 3.0, 50.0, 51.0, 52.0]),
        "single": np.array([7.0]),
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    df = make_df(
        spark, "g string, v double", [*rows, ("single", None), ("unknown", None)]
    )
    probabilities = {"least": 0.0, "low": 0.25, "middle": 0.5, "most": 1.0}
    actual = collect_sorted_rows(
        exact_quantiles(df, ["g"], "v", probabilities, max_held)
    )
    assert {row[0]: row[1:] for row in actual} == {
        name: pytest.approx(
            tuple(np.quantile(values, list(probabilities.values()))), rel=1e-12
        )
        for name, values in groups.items()
    }
