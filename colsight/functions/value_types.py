"""Infer whether a cell value is an integer, a real, a date or plain text, and cast it.

Casting is not a reliable type check: Spark parses '12D' as a double and rejects '1_000'. Each type
is therefore defined by a regex, and only matching values are cast. All unbounded quantifiers are
possessive, which keeps matching linear and avoids stack overflows on long values.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from colsight.functions.text import SPACE, trim

INTEGER = "INTEGER"
REAL = "REAL"
DATE = "DATE/TIME"
TEXT = "TEXT"
VALUE_TYPES = (INTEGER, REAL, DATE, TEXT)

# Dates take precedence over numbers, so the first format parses 10001 as January 1000.
DATE_FORMATS = ("%Y%m", "%Y-%m-%d", "%m/%d/%Y", "%m/%Y", "%Y.%m.%d")

_DATE_PARTS = {
    "%Y": r"(?!0000)(\d{4})",
    "%m": r"(1[0-2]|0?[1-9])",
    "%d": r"(?: (?=\d(?!\d)))?(3[01]|[12]\d|0?[1-9])",
}
_DIGITS = r"\d++(?:_\d++)*+"
_START = rf"\A{SPACE}*+[+-]?+"
_END = rf"{SPACE}*+\z"
_INTEGER = rf"{_START}(?={_DIGITS}{_END})[0_]*+(?:\d_?+){{0,38}}+{_END}"
_MANTISSA = rf"(?:{_DIGITS}(?:\.(?:{_DIGITS})?+)?+|\.{_DIGITS})"
_REAL = rf"{_START}(?i:{_MANTISSA}(?:e[+-]?+{_DIGITS})?+|nan|infinity|inf){_END}"


def value_type(value: Column, date_formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Return the value's type, or null for null input. Integers over 38 digits count as reals."""
    return (
        F.when(F.isnotnull(to_date(value, date_formats)), DATE)
        .when(value.rlike(_INTEGER), INTEGER)
        .when(value.rlike(_REAL), REAL)
        .when(F.isnotnull(value), TEXT)
    )


def to_integer(value: Column) -> Column:
    """Cast an INTEGER value to decimal(38,0)."""
    return _clean_numeric_string(value).try_cast("decimal(38,0)")


def to_real(value: Column) -> Column:
    """Cast an INTEGER or REAL value to double."""
    # A signed NaN is the only value that matches the numeric patterns but that Spark cannot cast.
    return F.coalesce(
        _clean_numeric_string(value).try_cast("double"), F.lit(float("nan"))
    )


def to_date(value: Column, date_formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a date in any of the given formats, or return null. A missing day defaults to 1.

    Formats consist of %Y, %m, an optional %d and literal characters.
    """
    pattern, iso_template = _build_date_rewrite(date_formats)
    iso_date = F.rtrim(F.regexp_replace(value, pattern, iso_template), F.lit("-"))
    return F.when(value.rlike(pattern), iso_date.try_cast("date"))


def _clean_numeric_string(value: Column) -> Column:
    return F.replace(trim(value), F.lit("_"))


def _build_date_rewrite(date_formats: Sequence[str]) -> tuple[str, str]:
    """Build one regex for all formats and a replacement that rewrites a match as year-month-day.

    The replacement concatenates the capture groups of every format; groups from non-matching
    formats are empty.
    """
    tokenized_formats = [
        re.findall("%.|.", date_format) for date_format in date_formats
    ]
    directives = [
        token
        for tokens in tokenized_formats
        for token in tokens
        if token.startswith("%")
    ]
    if not set(directives) <= set(_DATE_PARTS):
        raise ValueError(
            f"Date formats may only use %Y, %m and %d: {list(date_formats)}"
        )
    alternatives = "|".join(
        "".join(_DATE_PARTS.get(token, re.escape(token)) for token in tokens)
        for tokens in tokenized_formats
    )
    iso_template = "-".join(
        "".join(
            f"${group}"
            for group, directive in enumerate(directives, 1)
            if directive == date_part
        )
        for date_part in _DATE_PARTS
    )
    return rf"\A(?:{alternatives})\z", iso_template
