"""Tests for name matching against a brute-force pairwise comparison."""

import random
from fractions import Fraction

import pytest

from leadsieve.operators.similarity import match_names, word_set
from tests.support import evaluate_column_function, make_df, collect_sorted_rows


def test_word_set_tokenizes_company_names(spark):
    assert evaluate_column_function(
        spark, word_set, ["Cóndor & hijos, s.a. 24-CÓNDOR", ". ,"]
    ) == [
        ["24", "CÓNDOR", "HIJOS", "SA"],
        [],
    ]


@pytest.mark.parametrize(
    ("threshold", "max_short_words", "max_rare_uses"),
    [
        (Fraction(3, 5), 8, 32),
        (Fraction(3, 5), 4, 130),
        (Fraction(1, 3), 6, 200),
        (Fraction(1), 0, 0),
    ],
)
def test_name_matching_agrees_with_brute_force_jaccard(
    spark, threshold, max_short_words, max_rare_uses
):
    rng = random.Random(8)

    def generate_name():
        return sorted(
            set(rng.choices("ABCDEFGHIJKLMN", range(14, 0, -1), k=rng.randrange(18)))
        )

    reference_names = [(rng.randrange(900), generate_name()) for _ in range(500)]
    query_names = [(query_id, generate_name()) for query_id in range(150)] + [
        (150, ["Z"])
    ]
    expected = []
    for query_id, query_words in query_names:
        similarities = [
            (
                Fraction(
                    len({*query_words} & {*reference_words}),
                    len({*query_words, *reference_words}) or 1,
                ),
                -owner,
            )
            for owner, reference_words in reference_names
        ]
        matches = [match for match in similarities if match[0] >= threshold]
        best_match = (
            (-max(matches)[1], float(max(matches)[0])) if matches else (None, None)
        )
        expected.append((query_id, *best_match, len({owner for _, owner in matches})))

    result = match_names(
        make_df(spark, "number int, words array<string>", query_names),
        make_df(spark, "owner bigint, words array<string>", reference_names),
        threshold,
        max_short_words,
        max_rare_uses,
    )
    assert (
        collect_sorted_rows(result, "number", "owner", "similarity", "candidates")
        == expected
    )
