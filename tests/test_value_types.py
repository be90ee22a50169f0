"""Tests for type inference and conversion of individual values."""

import random
from datetime import date, datetime

import pytest

from colsight.functions.value_types import DATE_FORMATS
from colsight.operators.inference import convert_values, infer_types
from tests.cases import VALUES_BY_TYPE
from tests.support import assert_rows, values_frame


def parse_with_stdlib(value: str) -> tuple:
    """Parse a value with the standard library and return (type, integer, real, date)."""
    for date_format in DATE_FORMATS:
        try:
            return "DATE/TIME", None, None, datetime.strptime(value, date_format).date()
        except ValueError:
            continue
    try:
        number = float(value)
    except ValueError:
        return "TEXT", None, None, None
    if set(value) & set(".eEn"):
        return "REAL", None, number, None
    return "INTEGER", int(value), None, None


def test_infers_types_of_example_values(spark):
    expected = [
        (value, dtype) for dtype, values in VALUES_BY_TYPE.items() for value in values
    ]
    expected.append((None, None))
    assert_rows(
        infer_types(values_frame(spark, [value for value, _ in expected])), expected
    )


def test_conversion_matches_stdlib_on_random_values(spark):
    rng = random.Random(1)
    tokens = [
        "0",
        "1",
        "02",
        "12",
        "29",
        "31",
        "1900",
        "2024",
        *"--//..+_e ",
        "inf",
        "nan",
    ]
    values = {"".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(20_000)}
    date_parts = ["0", "2", "02", " 2", "13", "29", "30", "0000", "1900", "2024"]
    values |= {
        rng.choice("-/.").join(rng.choices(date_parts, k=3)) for _ in range(5_000)
    }
    converted = convert_values(values_frame(spark, values))
    assert_rows(converted, [(value, *parse_with_stdlib(value)) for value in values])


def test_infers_types_of_very_long_values(spark):
    n = 100_000
    expected = {
        "1_" * n + "1": "REAL",
        "0_" * n + "7": "INTEGER",
        "1" * n + "x": "TEXT",
    }
    assert_rows(infer_types(values_frame(spark, expected)), expected.items())


def test_custom_date_formats_override_defaults(spark):
    converted = convert_values(
        values_frame(spark, ["10001", "31.12.2020"]), ["%d.%m.%Y"]
    )
    assert_rows(
        converted.select("cell_value", "value_type", "date_value"),
        [("10001", "INTEGER", None), ("31.12.2020", "DATE/TIME", date(2020, 12, 31))],
    )


def test_rejects_unsupported_date_format_directives(spark):
    with pytest.raises(ValueError, match="%Y, %m and %d"):
        infer_types(values_frame(spark, []), ["%H:%M"])
