"""Test dictionary joins against a brute-force comparison of all value-term pairs."""

import math
import random
from fractions import Fraction

import pytest

from colsight.functions.similarity import DEFAULT_SIMILARITY, SimilarityConfig
from colsight.operators import matching
from tests.support import assert_rows, frame, values_frame

TERM_SCHEMA = "dict_name string, term string"
# A small alphabet makes near matches common. It includes multibyte characters.
ALPHABET = "ABÉ🚧"


def lcs_length(a: str, b: str) -> int:
    prev_row = [0] * (len(b) + 1)
    for x in a:
        row = [0]
        for j, y in enumerate(b):
            row.append(prev_row[j] + 1 if x == y else max(row[j], prev_row[j + 1]))
        prev_row = row
    return prev_row[-1]


def misspell(term: str, rng: random.Random) -> str:
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(term) + 1)
        term = term[:pos] + rng.choice(["", *ALPHABET]) + term[pos + rng.randrange(2) :]
    return term


@pytest.mark.parametrize(
    "similarity", [DEFAULT_SIMILARITY, SimilarityConfig(70, band=4, min_length=2)]
)
def test_fuzzy_join_matches_brute_force_reference(spark, similarity):
    rng = random.Random(2)
    terms = sorted(
        {"".join(rng.choices(ALPHABET, k=rng.randint(3, 26))) for _ in range(60)}
    )
    values = sorted({misspell(term, rng) for term in terms * 15})
    expected = []
    for value in values:
        candidates = [
            (-Fraction(200 * lcs_length(value, term), len(value + term)), term)
            for term in terms
            if len(value) >= similarity.min_length
            and abs(len(term) - len(value)) <= similarity.band
        ]
        negated_score, term = min(candidates, default=(0, None))
        if (
            score := math.floor(Fraction(1, 2) - negated_score)
        ) >= similarity.threshold:
            expected.append((value, "D", term, score))

    dictionary = frame(spark, [("D", term) for term in terms], TERM_SCHEMA)
    matches_df = matching.match_fuzzy(
        values_frame(spark, [None, *values]), dictionary, similarity
    )
    assert 100 < len(expected) < len(values)
    assert_rows(matches_df, expected)


@pytest.fixture(scope="module")
def terms(spark):
    rows = [
        ("CITY", "ALBANY"),
        ("CITY", "NEW ALBANY"),
        ("LAST_NAME", "ALBANY"),
        ("CITY", "A.B*C+D"),
        ("NEIGHBORHOOD", "BAYRIDGE"),
    ]
    return frame(spark, rows, TERM_SCHEMA)


def test_exact_join_flags_each_row_once(spark, terms):
    expected = {" albany": True, "Bay-Ridge": True, "AL BANY": False, None: False}
    values = values_frame(spark, expected)
    flagged_df = matching.flag_matches(values, matching.match_exact(values, terms))
    assert_rows(flagged_df, expected.items())


def test_token_join_distinguishes_partial_and_full_matches(spark, terms):
    values = values_frame(spark, ["albany/ALBANY", "New Albany", "--", None])
    matches_df = matching.match_tokens(values, terms.filter("dict_name = 'CITY'"))
    assert_rows(
        matches_df, [("albany/ALBANY", "CITY", True), ("New Albany", "CITY", False)]
    )


def test_fragment_join_treats_regex_metacharacters_as_literals(spark, terms):
    values = values_frame(spark, ["LBANY", "LBANYX", "BANY", ".B*C+", ".....", None])
    expected = [
        ("LBANY", "CITY", 2, "ALBANY"),
        ("LBANY", "LAST_NAME", 1, "ALBANY"),
        (".B*C+", "CITY", 1, "A.B*C+D"),
    ]
    assert_rows(matching.match_fragments(values, terms), expected)
