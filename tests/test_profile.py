"""Test the generic column profile and its individual statistics."""

import math
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest

from colsight.operators import profile
from colsight.operators.cells import count_values, union_tables, unpivot_table
from colsight.operators.inference import convert_values
from tests.support import assert_rows, frame, collect_rows, values_frame

KEYS = ["column_name"]
COLUMN = "cell_value"
CELLS = ["1", "3", "3", None, "", None, "2.5", "201905", "ab", "ab", "cdef"]
MAY = "2019-05-01 00:00:00"


@pytest.fixture(scope="module")
def values(spark):
    return count_values(unpivot_table(values_frame(spark, CELLS)), KEYS)


def test_full_profile_of_mixed_type_column(values):
    fill_stats = (8, 3, 7, [None, "3", "ab", "1", "2.5"])
    integer_stats = (3, 1, 3, 7 / 3, math.sqrt(8 / 9))
    real_stats = (1, 2.5, 2.5, 2.5, 0.0)
    text_stats = (2, ["ab", "cdef"], ["cdef", "ab"], 3.0)
    expected = (
        COLUMN,
        *fill_stats,
        *integer_stats,
        *real_stats,
        1,
        MAY,
        MAY,
        *text_stats,
    )
    assert_rows(profile.profile_values(values, KEYS), [expected])


@pytest.mark.parametrize(
    ("statistic", "expected"),
    [
        (profile.fill_counts, [(8, 3, 7)]),
        (profile.integer_stats, [(3, 1, 3, 7 / 3, math.sqrt(8 / 9))]),
        (profile.real_stats, [(1, 2.5, 2.5, 2.5, 0.0)]),
        (profile.date_stats, [(1, MAY, MAY)]),
        (profile.text_stats, [(2, 3.0)]),
        (
            profile.type_counts,
            [
                ("INTEGER", 3, 2, 3 / 8),
                ("REAL", 1, 1, 1 / 8),
                ("DATE/TIME", 1, 1, 1 / 8),
                ("TEXT", 3, 2, 3 / 8),
            ],
        ),
    ],
)
def test_individual_statistics(values, statistic, expected):
    assert_rows(statistic(convert_values(values), KEYS).drop(*KEYS), expected)


@pytest.mark.parametrize(
    ("ranking", "first"),
    [
        (profile.frequent_values, None),
        (profile.shortest_values, "ab"),
        (profile.longest_values, "cdef"),
    ],
)
def test_individual_rankings(values, ranking, first):
    assert_rows(
        ranking(convert_values(values), KEYS, 1).select("rank", "cell_value"),
        [(1, first)],
    )


def test_mean_and_stddev_are_numerically_stable(spark):
    columns = {
        "long identifiers": {str(10**37 + n): 1 for n in (1, 2, 4)},
        "both extremes": {"9" * 38: 3, "-" + "9" * 38: 1},
        "one stray in billions": {"0": 1, "1000000007": 4 * 10**12},
        "huge reals": {"1.5e308": 2, "-1e308": 1},
        "tiny reals": {"1e-200": 1, "3e-200": 1},
        "all equal": {"0.1": 3, "0.10": 7},
        "all zero": {"0.0": 3},
    }
    rows = [
        (name, value, n)
        for name, counts in columns.items()
        for value, n in counts.items()
    ]
    rows += [
        ("infinite", "inf", 1),
        ("infinite", "1.5", 9),
        ("nan", "NaN", 1),
        ("nan", "2.0", 5),
    ]
    values = frame(spark, rows, "column_name string, cell_value string, freq bigint")
    moments = profile.profile_values(values, KEYS).selectExpr(
        "column_name",
        "array(nvl(integer_mean, real_mean), nvl(integer_stddev, real_stddev))",
    )
    actual = dict(collect_rows(moments))

    for name, counts in columns.items():
        total = sum(counts.values())
        mean = sum(Fraction(value) * n for value, n in counts.items()) / total
        variance = (
            sum((Fraction(value) - mean) ** 2 * n for value, n in counts.items())
            / total
        )
        stddev = (Decimal(variance.numerator) / variance.denominator).sqrt()
        assert actual[name] == pytest.approx(
            [float(mean), float(stddev)], rel=1e-12, abs=0
        ), name
    assert all(map(math.isnan, actual["infinite"] + actual["nan"]))


def test_unpivot_casts_to_string_and_handles_special_column_names(spark):
    row = (7, datetime(2024, 3, 9, 23, 59), 1e7, [1, 2], b"\xff", True)
    schema = (
        "`a.b` int, `it's` timestamp_ntz, c double, d array<int>, e binary, f boolean"
    )
    cells = unpivot_table(frame(spark, [row], schema))
    assert collect_rows(cells) == [
        (1, "a.b", "7"),
        (2, "it's", "2024-03-09"),
        (3, "c", "1.0E7"),
        (4, "d", "[1,2]"),
        (5, "e", "0xFF"),
        (6, "f", "true"),
    ]


def test_empty_table_profile_includes_all_columns(spark):
    profile_df = profile.profile_records(
        *union_tables({"bare": frame(spark, [], "a int, b string")})
    )
    stats_df = profile_df.select(
        "column_name", "distinct_values", "frequent_values", "longest_values"
    )
    assert_rows(stats_df, [("a", 0, [], None), ("b", 0, [], None)])
