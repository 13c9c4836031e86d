"""Tests for key parsing, month ranges and order-independent aggregates."""

import pytest
from pyspark.sql.functions import col, lit

from leadsieve.functions.aggregates import (
    count_distinct_with_null,
    min_row,
    deterministic_sum,
)
from leadsieve.functions.keys import buyer_id, parse_key, representative_id
from leadsieve.rules import Months, Rules
from tests.support import evaluate_column_function, make_df


def test_parse_key_accepts_only_ascii_digits(spark):
    valid_keys = {" 0017 ": 17, "9" * 18: int("9" * 18), "0": 0}
    invalid_keys = [
        None,
        "",
        "9" * 19,
        "17.0",
        "1e3",
        "-1",
        "+1",
        "1 7",
        "\t17",
        "17\n",
        "١٧",
    ]
    assert evaluate_column_function(spark, parse_key, [*valid_keys, *invalid_keys]) == [
        *valid_keys.values(),
        *[None] * len(invalid_keys),
    ]


def test_buyer_id_is_null_for_anonymous_buyers(spark):
    ids = [" 0170 ", "ab1", "000", " 09999999999999", "", None]
    assert evaluate_column_function(spark, buyer_id, ids) == [
        "170",
        "ab1",
        None,
        None,
        None,
        None,
    ]


def test_representative_id_is_padded_but_never_truncated(spark):
    def make_id_parser(taxpayer_type):
        return lambda id_col: representative_id(
            id_col, lit(taxpayer_type), lit(912345678001)
        )

    raw_ids = ["123", "000123456789012", "AB1", " 123", None]
    normalized_ids = ["0000000123", "123456789012"]
    assert (
        evaluate_column_function(spark, make_id_parser("SOCIEDAD"), raw_ids)
        == normalized_ids + [None] * 3
    )
    assert (
        evaluate_column_function(spark, make_id_parser("PERSONA NATURAL"), raw_ids)
        == normalized_ids + ["0912345678"] * 3
    )


def test_month_ranges_span_year_boundaries():
    assert Months("2025/12", "2026/01").shifted(-1).labels == ["2025/11", "2025/12"]
    assert len(Rules().months) == 14
    assert len(Months("2000/01", "2025/01")) == 301
    for first, last in [("2025/1", "2025/02"), ("2025/02", "2025/01")]:
        with pytest.raises(ValueError):
            Months(first, last)


def test_aggregates_are_order_independent_and_count_null_as_distinct(spark):
    rows = [
        (0.1, None),
        (0.2, "b"),
        (0.3, "a"),
        (1e15, "a"),
        (-1e15, None),
        (None, None),
    ]
    for ordered_rows in (rows, rows[::-1]):
        df = make_df(spark, "amount double, name string", ordered_rows).coalesce(1)
        min_row_amount = min_row("name", "amount")["amount"]
        result_df = df.agg(
            deterministic_sum(col("amount")),
            count_distinct_with_null("name"),
            min_row_amount,
        )
        assert tuple(result_df.first()) == (0.6, 3, 0.3)
    large_amounts_df = make_df(spark, "amount double", [(1e30,), (1.0,)])
    assert large_amounts_df.agg(deterministic_sum(col("amount"))).first()[0] == 1e30
