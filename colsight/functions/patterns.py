"""Keyword lists and patterns that detect a semantic type from the value alone.

The patterns are Java regular expressions for `Column.rlike`, in which `\\d` is an ASCII digit.
Unbounded quantifiers are possessive, so values of any length are matched in linear time.
"""

import re
from collections.abc import Sequence

from colsight.functions.text import ALPHANUMERIC, SPACE, WORD

# Street name suffixes and their abbreviations.
STREET_SUFFIXES = (
    "avenue",
    "ave",
    "boulevard",
    "blvd",
    "circle",
    "cir",
    "court",
    "ct",
    "drive",
    "dr",
    "highway",
    "hwy",
    "park",
    "parkway",
    "pkwy",
    "road",
    "rd",
    "square",
    "sq",
    "street",
    "st",
    "trail",
    "trl",
)
# Suffixes used to match street names but not addresses.
PLACE_SUFFIXES = ("place", "pl")
# Legal entity suffixes. These are regex fragments: a dot matches any single character.
LEGAL_SUFFIXES = (
    "CO",
    "CORP",
    "GROUP",
    "INC",
    "LLC",
    "LLP",
    "LTD",
    "PC",
    "PE",
    "PLLC",
    "RA",
    "P.C",
    "P.E",
    "R.A",
)
# Stems of industry terms that appear in company names.
INDUSTRY_STEMS = ("ARCHITECT", "ASSOC", "CONSULT", "DESIGN", "ENGINEER")
# Substrings of school and college names. The spaces are part of the keywords.
SCHOOL_KEYWORDS = (
    "acad ",
    "academic",
    "academy",
    "center",
    "elementary",
    " hs",
    "institute",
    "is ",
    "jhs ",
    "ms ",
    "preparatory",
    "ps ",
    "sch ",
    "sch-",
    "school",
)
COLLEGE_KEYWORDS = ("academy", "college", "university")
# Substrings of agency names.
AGENCY_KEYWORDS = (
    "ADJUSTMENT",
    "ADMIN",
    "AGENCY",
    "AUTHORITY",
    "BD",
    "BOARD",
    "CENTER",
    "COMM.",
    "COMMISSION",
    "CORP.",
    "COUNCIL",
    "DEPARTMENT",
    "DEPT",
    "DEV.",
    "LIBRARY",
    "MANAGEMENT",
    "OFF.",
    "OFFICE",
    "SERVICE",
)
# Whole-word keywords for open spaces and vehicle types.
PARK_WORDS = (
    "BEACH",
    "FIELD",
    "GARDEN",
    "PARK",
    "PARKWAY",
    "PLAYGROUND",
    "PLAZA",
    "RINK",
    "SQUARE",
    "TRIANGLE",
)
VEHICLE_WORDS = (
    "AMBULANCE",
    "BUS",
    "CAB",
    "CONVERTIBLE",
    "MOTORCYCLE",
    "MOTORSCOOTER",
    "SEDAN",
    "TAXI",
    "TRUCK",
    "VAN",
    "VEH",
    "VEHICLE",
    "WAGON",
)
# One-letter borough codes.
BOROUGH_LETTERS = ("K", "M", "Q", "R", "X")
# Leading and trailing punctuation to strip from person names.
NAME_EDGE_CHARACTERS = "[]+,/-._;"


def _any_of(keywords: Sequence[str]) -> str:
    """Build a regex matching any keyword. A first-character lookahead avoids trying each in turn."""
    first_chars = re.escape("".join(sorted({keyword[0] for keyword in keywords})))
    return f"(?=[{first_chars}])(?:{'|'.join(map(re.escape, keywords))})"


def _any_token(words: Sequence[str]) -> str:
    return rf"(?:\A|[^{ALPHANUMERIC}_]){_any_of(words)}(?!{WORD})"


def _degrees_pattern(below_limit_pattern: str, limit: int) -> str:
    """Build a regex for a signed decimal with no zero padding and magnitude at most `limit`."""
    return rf"[+-]?(?:(?:{below_limit_pattern})(?:\.\d++)?|{limit}(?:\.0++)?)"


_LATITUDE = _degrees_pattern(r"\d|[1-8]\d", 90)
_LONGITUDE = _degrees_pattern(r"\d|[1-9]\d|1[0-7]\d", 180)
_PHONE_SEPARATOR = rf"[{SPACE}./-]?"
_HOST_LABEL = r"[a-z\d]++(?:-[a-z\d]++)*+"

# Matched against the value in its original case.
COORDINATES = rf"\A\({_LATITUDE},{SPACE}*+{_LONGITUDE}\)\z"
PHONE_NUMBER = rf"\A(?:\+?1)?(?:\d{{3}}|\(\d{{3}}\)?){_PHONE_SEPARATOR}\d{{3}}{_PHONE_SEPARATOR}\d{{4}}\z"
ZIP_CODE = r"\A(?![0-]*+\z|[9-]*+\z)\d{4,5}(?:-\d{3,4})?\z"
AGENCY = _any_of(AGENCY_KEYWORDS)
PARK = _any_token(PARK_WORDS)
VEHICLE = _any_token(VEHICLE_WORDS)
INITIALS = rf"\A[A-Z]\.{SPACE}*+[A-Z]\."
TWO_CAPITALS = rf"\A[A-Z]\.*+{SPACE}*+[A-Z]"

# Matched against the lower-cased value.
WEBSITE = rf"\A(?:https?://)?(?:{_HOST_LABEL}\.)++{WORD}{{2,}}+(?:/[^{SPACE}]*+)?\z"
ADDRESS = rf"\d(?:th|st|rd)?{SPACE}++{_any_of(STREET_SUFFIXES)}[^{ALPHANUMERIC}_]?(?:{SPACE}|\z)"
STREET_NAME = (
    rf"(?s)\A(?>.*[^{SPACE}])(?<={'|'.join(STREET_SUFFIXES + PLACE_SUFFIXES)})"
)
SCHOOL = _any_of(SCHOOL_KEYWORDS)
COLLEGE = _any_of(COLLEGE_KEYWORDS)

# Matched against the upper-cased value. With (?d), a dot matches anything except a line feed.
BUSINESS = rf"(?d){_any_of(INDUSTRY_STEMS)}|(?:\A|{SPACE})(?:{'|'.join(LEGAL_SUFFIXES)})(?:[.{SPACE}]|\z)"


def _word_boundary_pattern(keywords: Sequence[str], suffix: str = "") -> str:
    """Build a regex matching a keyword plus `suffix` as a whole word in an upper-cased value."""
    keyword_pattern = _any_of([keyword.strip(" -").upper() for keyword in keywords])
    return rf"(?:\A|{SPACE}){keyword_pattern}{suffix}(?!{WORD})"


# Whole-word variants for the types whose keywords also match as substrings.
WHOLE_WORD_PATTERNS = {
    "BUSINESS_NAME": f"{_word_boundary_pattern(LEGAL_SUFFIXES)}|{_word_boundary_pattern(INDUSTRY_STEMS, f'{WORD}*+')}",
    "CITY_AGENCY": _word_boundary_pattern(AGENCY_KEYWORDS, "(?:S|ISTRATION)?"),
    "COLLEGE_NAME": _word_boundary_pattern(COLLEGE_KEYWORDS),
    "SCHOOL_NAME": _word_boundary_pattern(SCHOOL_KEYWORDS),
    "STREET_NAME": _word_boundary_pattern(
        STREET_SUFFIXES + PLACE_SUFFIXES, rf"{SPACE}*+\z"
    ),
}
