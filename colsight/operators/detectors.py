"""Declarative detection rules for the 23 semantic types.

A detector normalizes `cell_value` into `text`, optionally tokenizes it into `words`, and lists
its rules in order. Values are not trimmed or case-folded unless the detector specifies it: the
dictionaries are uppercase and expect uppercase data.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from colsight.functions import patterns
from colsight.functions.literals import sql_array, sql_string
from colsight.functions.routing import OTHER
from colsight.functions.text import squash, strip_edges, trim
from colsight.operators.lexicon import (
    EMPTY_PROBE,
    Probe,
    all_terms,
    describes_code,
    is_fragment,
    is_misspelled,
    is_term,
)
from colsight.operators.matching import MIN_FRAGMENT_LENGTH

# These rules match any single token, so they only count when the column name suggests the type.
CATCH_ALL_RULES = ("LONE_TOKEN",)


@dataclass(frozen=True)
class Rule:
    """A rule that matches if the SQL condition `when` is true and the lexicon `probe` succeeds."""

    matched_by: str
    when: str = "true"
    probe: Probe = EMPTY_PROBE


@dataclass(frozen=True)
class Detector:
    """The rules for one semantic type and the inputs they require."""

    rules: Sequence[Rule]
    clean: Callable[[str], Column] = F.col
    uses_words: bool = False
    dictionaries: Sequence[str] = ()
    uses_codes: bool = False
    # Set when a single regex defines the type, so it can be detected with a simple filter.
    pattern: str | None = None


def _rlike_sql(pattern: str, column: str = "text") -> str:
    return f"{column} RLIKE {sql_string(pattern)}"


def _build_pattern_detector(
    pattern: str, clean: Callable[[str], Column] = F.col
) -> Detector:
    return Detector([Rule("PATTERN", _rlike_sql(pattern))], clean, pattern=pattern)


def _build_term_detector(
    dictionary: str, clean: Callable[[str], Column], *extra_rules: Rule
) -> Detector:
    exact_match_rule = Rule("TERM", probe=is_term(dictionary))
    return Detector([exact_match_rule, *extra_rules], clean, dictionaries=[dictionary])


_HAS_SPACE = "contains(text, ' ')"
_IS_SINGLE_WORD = f"NOT {_HAS_SPACE} AND length(text) >= {MIN_FRAGMENT_LENGTH}"
_BEFORE_SPACE = "substring_index(text, ' ', 1)"
_AFTER_SPACE = "substring(text, instr(text, ' ') + 1)"

_SCHOOL_LEVEL = _build_term_detector(
    "SCHOOL_LEVEL",
    trim,
    Rule("FIRST_WORD", _HAS_SPACE, is_term("SCHOOL_LEVEL", _BEFORE_SPACE)),
    Rule("REST", _HAS_SPACE, is_term("SCHOOL_LEVEL", _AFTER_SPACE)),
)

_BOROUGH = _build_term_detector(
    "BOROUGH",
    trim,
    Rule("LETTER", f"array_contains({sql_array(patterns.BOROUGH_LETTERS)}, text)"),
    Rule("FUZZY", probe=is_misspelled("BOROUGH")),
)

# Match make-and-model values on the first word. A single word may be truncated or misspelled.
_CAR_MAKE = _build_term_detector(
    "CAR_MAKE",
    strip_edges,
    Rule("FIRST_WORD", _HAS_SPACE, is_term("CAR_MAKE", _BEFORE_SPACE)),
    Rule("FRAGMENT", _IS_SINGLE_WORD, is_fragment("CAR_MAKE")),
    Rule("FUZZY", _IS_SINGLE_WORD, is_misspelled("CAR_MAKE")),
)

# Two-tone colors are either concatenated (BKWH) or delimited (BK/WH).
_COLOR = Detector(
    [
        Rule("TERM", probe=is_term("COLOR")),
        Rule(
            "HALVES",
            "size(words) = 1 AND length(get(words, 0)) = 4",
            all_terms("COLOR", "substring(get(words, 0), 2 * i + 1, 2)", "2"),
        ),
        Rule(
            "TOKENS",
            "size(words) > 1",
            all_terms("COLOR", "get(words, i)", "size(words)"),
        ),
    ],
    trim,
    uses_words=True,
    dictionaries=["COLOR"],
)

# Match a code followed by words from its description. A single token always matches because
# there is no description to validate.
_BUILDING_CLASS = Detector(
    [
        Rule("LONE_TOKEN", "size(words) = 1"),
        Rule(
            "DESCRIPTION",
            probe=describes_code(
                "get(words, 0)", "get(words, i + 1)", "size(words) - 1"
            ),
        ),
    ],
    uses_words=True,
    uses_codes=True,
)

# Two leading capitals indicate a title or an initial, in which case only the surname is checked.
_IS_ABBREVIATED = _rlike_sql(patterns.TWO_CAPITALS, "cell_value")
_FIRST_NAME = is_term("FIRST_NAME", "upper(get(words, i))")
_SURNAME = is_term("LAST_NAME", "upper(get(words, size(words) - 1))")
_FULL_NAME = all_terms(
    "FIRST_NAME", "upper(get(words, i))", "size(words)", last_in="LAST_NAME"
)


def _clean_name(value: str) -> Column:
    stripped = f"btrim({value}, {sql_string(patterns.NAME_EDGE_CHARACTERS)})"
    return F.expr(f"IF({_IS_ABBREVIATED}, {value}, {stripped})")


_PERSON_NAME = Detector(
    [
        Rule("INITIALS", _rlike_sql(patterns.INITIALS, "cell_value")),
        Rule("SURNAME", _IS_ABBREVIATED, _SURNAME),
        Rule("NAMES", f"NOT {_IS_ABBREVIATED}", _FULL_NAME),
        Rule("NAMES", f"size(words) = 1 AND NOT {_IS_ABBREVIATED}", _FIRST_NAME),
    ],
    _clean_name,
    uses_words=True,
    dictionaries=["FIRST_NAME", "LAST_NAME"],
)

DETECTORS = {
    "ADDRESS": _build_pattern_detector(patterns.ADDRESS, F.lower),
    "AREA_OF_STUDY": _build_term_detector("AREA_OF_STUDY", trim),
    "BOROUGH": _BOROUGH,
    "BUILDING_CLASSIFICATION": _BUILDING_CLASS,
    "BUSINESS_NAME": _build_pattern_detector(patterns.BUSINESS, F.upper),
    "CAR_MAKE": _CAR_MAKE,
    "CITY": _build_term_detector("CITY", strip_edges),
    "CITY_AGENCY": _build_term_detector(
        "CITY_AGENCY", F.col, Rule("KEYWORD", _rlike_sql(patterns.AGENCY))
    ),
    "COLLEGE_NAME": _build_pattern_detector(patterns.COLLEGE, F.lower),
    "COLOR": _COLOR,
    "LAT_LON_CORD": _build_pattern_detector(patterns.COORDINATES),
    "LOCATION_TYPE": _build_term_detector("LOCATION_TYPE", trim),
    "NEIGHBORHOOD": _build_term_detector(
        "NEIGHBORHOOD", squash, Rule("FUZZY", probe=is_misspelled("NEIGHBORHOOD"))
    ),
    "PARK_PLAYGROUND": _build_pattern_detector(patterns.PARK),
    "PERSON_NAME": _PERSON_NAME,
    "PHONE_NUMBER": _build_pattern_detector(patterns.PHONE_NUMBER),
    "SCHOOL_LEVEL": _SCHOOL_LEVEL,
    "SCHOOL_NAME": _build_pattern_detector(patterns.SCHOOL, F.lower),
    "STREET_NAME": _build_pattern_detector(patterns.STREET_NAME, F.lower),
    "SUBJECT_IN_SCHOOL": _build_term_detector("SUBJECT_IN_SCHOOL", trim),
    "VEHICLE_TYPE": _build_term_detector(
        "VEHICLE_TYPE", strip_edges, Rule("KEYWORD", _rlike_sql(patterns.VEHICLE))
    ),
    "WEBSITE": _build_pattern_detector(patterns.WEBSITE, F.lower),
    "ZIP_CODE": _build_pattern_detector(patterns.ZIP_CODE),
    OTHER: Detector([Rule("NONE")]),
}
