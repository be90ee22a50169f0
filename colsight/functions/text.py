"""Unicode-aware text normalisation and tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex character classes for Unicode whitespace, letters and digits, and token characters.
SPACE = r"\p{IsWhite_Space}"
ALPHANUMERIC = r"\p{L}\p{N}"
WORD = rf"[{ALPHANUMERIC}_]"

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Characters stripped from the ends of dictionary terms, and separators ignored in place names.
EDGE_CHARACTERS = "[]_-`/., '"
SEPARATORS = ". /-_,"


def empty_to_null(value: Column | str) -> Column:
    """Convert empty strings to null so that empty cells have a single representation."""
    return F.nullif(value, F.lit(""))


def trim(value: Column | str) -> Column:
    """Strip Unicode whitespace from both ends; Spark's `trim` only strips ASCII spaces."""
    return F.btrim(value, F.lit(WHITE_SPACE))


def fold(value: Column | str) -> Column:
    """Trim and upper-case so that comparisons ignore case and surrounding whitespace."""
    return F.upper(trim(value))


def strip_edges(value: Column | str) -> Column:
    """Strip the spaces and punctuation in `EDGE_CHARACTERS` from both ends."""
    return F.btrim(value, F.lit(EDGE_CHARACTERS))


def squash(value: Column | str) -> Column:
    """Trim and remove all separators so that 'BAY-RIDGE' and 'BAY RIDGE' compare equal."""
    return F.translate(trim(value), SEPARATORS, "")


def tokenize(value: Column | str) -> Column:
    """Extract tokens of consecutive letters, digits and underscores, in order."""
    return F.regexp_extract_all(value, F.lit(WORD + "+"), 0)


def char_ngrams(value: Column | str, length: int) -> Column:
    """Return the distinct character n-grams of the given `length`."""
    return F.array_distinct(
        F.regexp_extract_all(value, F.lit(f"(?s)(?=(.{{{length}}}))."), 1)
    )


def shape(value: Column | str) -> Column:
    """Return a value's format mask, e.g. 'A A. 99' for 'Elm St. 42'."""
    letters_masked = F.regexp_replace(value, r"\p{L}+", "A")
    return F.translate(
        F.regexp_replace(letters_masked, SPACE + "+", " "), "012345678", "9" * 9
    )
