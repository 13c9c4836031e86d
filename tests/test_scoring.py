"""Tests for stable averages, quality scores and income estimates, using a brute-force reference."""

import random
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from leadsieve.functions.stability import longest_stable_run
from leadsieve.operators.histories import (
    find_intermeans_threshold,
    estimate_daily_sales,
)
from leadsieve.operators.long_series import find_longest_stable_runs
from leadsieve.operators.ordered_sums import add_in_order
from leadsieve.operators.scoring import score_histories
from leadsieve.rules import Months, Rules
from tests.support import assert_same_rows, make_df, collect_sorted_rows

HISTORY_SCHEMA = (
    "id_establecimiento bigint, numero_facturas double, total_facturas double, "
    "ticket_promedio double"
)


def brute_force_best_stable_run(values, tolerance):
    """Return the length and average of the longest stable run, found by exhaustive search."""
    values = sorted(values)
    stable_runs = [
        (length, -start, total / length)
        for start, low in enumerate(values)
        for length, total in enumerate(accumulate(values[start:]), 1)
        if length > 1
        and total > 0
        and max(total / length - low, values[start + length - 1] - total / length)
        <= total / length * tolerance
    ]
    length, _, average = max(stable_runs, default=(0, 0, values[len(values) // 2]))
    return length, average


def generate_random_series(rng, max_length):
    """Sample a series from a random distribution; small integers often hit the tolerance exactly."""
    sample_value = rng.choice(
        [
            lambda: rng.choice([8, 8, 9, 12, 12, 13]),
            lambda: rng.randint(-3, 15),
            lambda: round(rng.lognormvariate(6, 1)),
            lambda: round(rng.gauss(1000, 120)),
            lambda: rng.choice([0, 0, -4]),
            lambda: 2 ** rng.randint(0, 40),
        ]
    )
    return [float(sample_value()) for _ in range(rng.randint(1, max_length))]


def collect_stable_runs(spark, series, tolerance=0.2):
    arrays_df = make_df(
        spark, "id int, v array<double>", enumerate(map(sorted, series))
    )
    result = arrays_df.select(
        "id", longest_stable_run(col("v"), lit(tolerance)).alias("run")
    )
    return [row[1:] for row in collect_sorted_rows(result.select("id", "run.*"))]


def test_stable_average_of_known_series(spark):
    cases = [
        ([10, 10, 10], (3, 10)),
        ([10, 11, 10, 100], (3, 31 / 3)),
        ([], (0, None)),
        ([42.5], (0, 42.5)),
        ([1, 10, 100, 1000], (0, 100)),
        ([8, 12], (2, 10)),
        ([1, 1, 50, 50], (2, 1)),
        ([-5, -5, -5, 0, 0], (0, -5)),
    ]
    assert collect_stable_runs(spark, [values for values, _ in cases]) == [
        run for _, run in cases
    ]


@pytest.mark.parametrize("tolerance", [0.05, 0.2, 0.5])
def test_array_search_matches_brute_force_exactly(spark, tolerance):
    rng = random.Random(1)
    series = [generate_random_series(rng, 30) for _ in range(600)]
    series += [[value * 0.07 for value in values] for values in series]
    assert collect_stable_runs(spark, series, tolerance) == [
        brute_force_best_stable_run(s, tolerance) for s in series
    ]


def test_long_bimodal_arrays_match_brute_force_exactly(spark):
    rng = random.Random(9)

    def generate_daily_series(weekend_level, noise):
        levels = [
            weekend_level if day % 7 > 4 else 8 for day in range(rng.randint(25, 200))
        ]
        return [0.07 * level * rng.gauss(1, noise) for level in levels] + [
            -1e18,
            0.0,
            1e18,
        ]

    series = [
        generate_daily_series(level, noise)
        for level in (11, 12, 13)
        for noise in (0, 0.02, 0.2) * 4
    ]
    assert collect_stable_runs(spark, series) == [
        brute_force_best_stable_run(values, 0.2) for values in series
    ]


def test_distributed_search_matches_brute_force(spark):
    rng = random.Random(2)
    series = [
        [(value, rng.choice([1, 1, 2, 9])) for value in generate_random_series(rng, 60)]
        for _ in range(150)
    ]
    series.append([(float(round(rng.lognormvariate(12, 0.4))), 1) for _ in range(1300)])
    rows = [
        (series_id, *entry)
        for series_id, entries in enumerate(series)
        for entry in entries
    ]
    values_df = make_df(spark, "series int, value double, copies bigint", rows)
    expanded = [
        [value for value, count in entries for _ in range(count)] for entries in series
    ]
    result = find_longest_stable_runs(values_df, [0.2, 0.5]).select(
        "series", "tolerancia", "length", "average"
    )
    assert sorted(collect_sorted_rows(result)) == [
        (series_id, tolerance, *brute_force_best_stable_run(entries, tolerance))
        for series_id, entries in enumerate(expanded)
        for tolerance in (0.2, 0.5)
    ]


def test_weighted_sum_matches_sequential_addition():
    rng = random.Random(5)
    for _ in range(300):
        values = np.sort(
            [rng.choice([0.1, 8.4, 1 + 2**-40, rng.random()]) for _ in range(4)]
        )
        counts = np.array([rng.choice([1, 3, 65, 20_000]) for _ in values])
        start = rng.choice([0.0, 1e-3, 2.0**53, 1e18])
        expected = np.cumsum(np.append(start, np.repeat(values, counts)))[-1]
        assert add_in_order(start, values, counts) == expected


def test_distributed_search_matches_brute_force_for_cents_at_tolerance_boundary(spark):
    rng = random.Random(6)
    series = [
        [
            (round(value * scale, 2), rng.choice([1, 1, 2, 30]))
            for value in generate_random_series(rng, 25)
        ]
        for scale in (0.07, 0.35, 1.05) * 50
    ]
    for scale in range(1, 120):
        endpoints = [
            (round(factor * scale, 2), rng.randint(1, 60)) for factor in (0.08, 0.12)
        ]
        series.append([*endpoints, *[(scale / 10, 1)] * (scale % 3)])
    rows = [
        (series_id, *entry)
        for series_id, entries in enumerate(series)
        for entry in entries
    ]
    values_df = make_df(spark, "series int, value double, copies bigint", rows)
    result = find_longest_stable_runs(values_df, [0.2], slice_values=10)
    assert collect_sorted_rows(result, "series", "length", "average") == [
        (
            series_id,
            *brute_force_best_stable_run(
                [value for value, count in entries for _ in range(count)], 0.2
            ),
        )
        for series_id, entries in enumerate(series)
    ]


def test_scores_at_tolerance_boundary_are_consistent_across_array_size_limit(spark):
    amounts = {
        1024: [8.4, 12.6] * 512,
        1026: [8.4, 12.6] * 513,
        1027: [8.4, 12.6] * 513 + [1.0],
    }
    history_df = make_df(
        spark,
        HISTORY_SCHEMA,
        [(key, 1, total, 1) for key in amounts for total in amounts[key]],
    )
    columns = ("id_establecimiento", "promedio_total", "precision", "ingreso_estimado")
    assert collect_sorted_rows(score_histories(history_df), *columns) == [
        (
            key,
            brute_force_best_stable_run(amounts[key], 0.2)[1],
            2,
            pytest.approx(income),
        )
        for key, income in zip(amounts, [10_752.0, 10_773.0, 10_781.4])
    ]


def test_distributed_search_finds_known_run_in_deep_tree(spark):
    # The inliers form a stable run with mean 500,000; the powers of two are too large to extend it.
    inliers = spark.range(400_000, 600_001, 5).select(
        col("id").cast("double").alias("value")
    )
    outliers = spark.range(21, 60).select(F.pow(lit(2), "id"))
    values_df = inliers.union(outliers).withColumns(
        {"series": lit(1), "copies": lit(1)}
    )
    assert collect_sorted_rows(
        find_longest_stable_runs(values_df, [0.2]), "length", "average"
    ) == [(40_001, 500_000)]


def test_distributed_search_does_not_expand_weighted_rows(spark):
    rows = [(1, 8.0, 10**12), (1, 12.0, 3 * 10**11), (1, 10.0, 10**12), (1, 500.0, 7)]
    values_df = make_df(spark, "series int, value double, copies bigint", rows)
    assert collect_sorted_rows(
        find_longest_stable_runs(values_df, [0.2]), "length", "average"
    ) == [(2 * 10**12, 9.0)]


def test_quality_levels(spark):
    histories = {
        0: [(10, 0, 5), (10, 100, 10)],
        1: [(None, 100, 10), (10, 100, 10)],
        2: [(10, 100, 10), (11, 105, 9.5), (10, 98, 9.8)],
        3: [(10, 100, 10), (10, 100, 10), (50, 500, 10)],
        4: [(10, 100, -10), (10, 100, -10)],
        5: [(8, 100, 10), (8, 100, 10), (12, 100, 10)],
    }
    history_df = make_df(
        spark,
        HISTORY_SCHEMA,
        [(key, *month) for key in histories for month in histories[key]],
    )
    levels = collect_sorted_rows(
        score_histories(history_df), "id_establecimiento", "calidad"
    )
    assert [level for _, level in levels] == [0, 0, 2, 1, 1, 1]


def test_imputes_only_low_months_of_usable_histories(spark):
    amounts = {
        0: [100, 100, 0],
        1: [100, 10],
        2: [100, 100, 10],
        3: [100] * 3,
        4: [100, 100, 900],
    }
    history_df = make_df(
        spark,
        HISTORY_SCHEMA,
        [(key, 1, total, 1) for key in amounts for total in amounts[key]],
    )
    scores = score_histories(history_df, Rules(months=Months("2025/01", "2025/03")))
    columns = (
        "id_establecimiento",
        "precision",
        "ingreso_estimado",
        "meses_corregidos",
    )
    assert collect_sorted_rows(scores, *columns) == [
        (0, 0, None, 0),
        (1, 1, 200, 1),
        (2, 2, 300, 1),
        (3, 3, 300, 0),
        (4, 2, 1100, 0),
    ]


@pytest.mark.parametrize("all_averages", [False, True])
def test_long_and_weighted_histories_match_array_based_scoring(spark, all_averages):
    rng = random.Random(3)
    rows = [
        (key, rng.randint(9, 11), total, None if key == 5 else 4, rng.choice([1, 1, 3]))
        for key in range(60)
        for total in (
            generate_random_series(rng, 12)
            if key % 4
            else [100.0 + n for n in range(14)]
        )
    ] + [(99, None, None, None, 20)]
    weighted_df = make_df(spark, f"{HISTORY_SCHEMA}, copies bigint", rows)
    expanded_df = make_df(
        spark, HISTORY_SCHEMA, [row[:4] for row in rows for _ in range(row[4])]
    )
    options = {"tolerances": [0.1, 0.2], "also": {"peak": F.max("total_facturas")}}
    assert_same_rows(
        score_histories(
            weighted_df, all_averages=all_averages, max_array_values=8, **options
        ),
        score_histories(expanded_df, all_averages=all_averages, **options),
    )


@pytest.mark.parametrize("max_array_values", [1000, 10])
def test_daily_sales_estimate_matches_exact_arithmetic(spark, max_array_values):
    rng = random.Random(4)
    step = Decimal("0.07")
    series = [
        [int(value) * step for value in generate_random_series(rng, 50)]
        for _ in range(60)
    ]
    rows = [
        (key, date(2025, 1, 1) + timedelta(day), amount)
        for key, totals in enumerate(series)
        for day, total in enumerate(totals)
        for amount in (total - 1, Decimal(1))
    ]
    invoices = make_df(
        spark, "id_establecimiento bigint, fecha date, total decimal(14,2)", rows
    )
    result = collect_sorted_rows(
        estimate_daily_sales(invoices, max_array_values=max_array_values)
    )
    for (_, days, length, average), totals in zip(result, series, strict=True):
        expected = brute_force_best_stable_run(map(Fraction, totals), Fraction(1, 5))
        assert (days, length) == (len(totals), expected[0])
        assert average == pytest.approx(float(expected[1]))


@pytest.mark.parametrize(
    ("histogram", "threshold"),
    [
        ({42: 9}, 42),
        ({0: 1, 42: 1}, 21),
        ({0: 5, 36: 5, 42: 90}, Fraction(396, 19)),
        ({}, 0),
    ],
)
def test_completeness_threshold_converges(histogram, threshold):
    assert find_intermeans_threshold(histogram) == threshold
