"""Combine all dictionaries into one lookup table so that a single join serves every detector.

A detector declares its lookup keys as a `Probe`. A key matches when the lexicon has an entry
with that key whose match condition, if any, holds for the detector's `text`. The probe builders
and the entry builder live in the same module because their key formats must agree.
"""

from collections.abc import Collection
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colsight.functions.similarity import (
    DEFAULT_SIMILARITY,
    segment_key_sql,
    fuzzy_match_sql,
)
from colsight.operators.joins import lookup_join
from colsight.operators.matching import (
    first_ngram_sql,
    build_ngram_index,
    materialize_index,
    build_segment_index,
)
from colsight.workspace import Measured

# Dictionaries that support fuzzy matching (misspellings) and substring matching (truncated terms).
FUZZY_DICTIONARIES = ("BOROUGH", "CAR_MAKE", "NEIGHBORHOOD")
FRAGMENT_DICTIONARIES = ("CAR_MAKE",)

# The first character of a section name identifies its entry type.
_TERM, _FUZZY, _FRAGMENT, _LENGTH, _CODE_WORDS = "=", "~", "<", "#", "@"


class Probe(NamedTuple):
    """SQL for `count` lookup keys in a `section`, indexed by `i`; either any or all must match."""

    section: str
    key: str
    count: str = "1"
    needs_all: bool = False


# Always matches. Used by rules that need no dictionary.
EMPTY_PROBE = Probe("''", "''")


def is_term(dictionary: str, text: str = "text") -> Probe:
    """Build a probe for an exact match between `text` and a dictionary term."""
    return Probe(f"'{_TERM}{dictionary}'", text)


def all_terms(
    dictionary: str, text: str, count: str, last_in: str | None = None
) -> Probe:
    """Build a probe requiring `count` exact matches. `last_in` overrides the last one's dictionary."""
    section = is_term(dictionary).section
    if last_in:
        section = f"IF(i = {count} - 1, {is_term(last_in).section}, {section})"
    return Probe(section, text, count, needs_all=True)


def is_misspelled(dictionary: str) -> Probe:
    """Build a probe for a fuzzy match between `text` and a dictionary term."""
    key = segment_key_sql("text", "text_length", "pieces", "i")
    return Probe(f"'{_FUZZY}{dictionary}'", key, "pieces")


def is_fragment(dictionary: str) -> Probe:
    """Build a probe requiring `text` to be a substring of a term and close in length to some term."""
    return Probe(
        f"IF(i = 0, '{_FRAGMENT}{dictionary}', '{_LENGTH}{dictionary}')",
        f"IF(i = 0, {first_ngram_sql('text')}, string(text_length))",
        "2",
        needs_all=True,
    )


def describes_code(code: str, word: str, count: str = "1") -> Probe:
    """Build a probe requiring all `count` words to appear in the code's description."""
    return Probe(
        f"'{_CODE_WORDS}'", f"concat_ws(' ', {code}, {word})", count, needs_all=True
    )


def get_probe_input_columns(lexicon: Measured) -> list[str]:
    """Return SQL for the probe inputs other than `text`. `pieces` is 0 if length rules out a match."""
    max_length = lexicon.figures["longest"] + DEFAULT_SIMILARITY.band
    length_in_range = (
        f"text_length BETWEEN {DEFAULT_SIMILARITY.min_length} AND {max_length}"
    )
    num_segments = (
        f"IF({length_in_range}, {DEFAULT_SIMILARITY.piece_count('text_length')}, 0)"
    )
    return ["length(text) AS text_length", f"{num_segments} AS pieces"]


def build_lexicon(
    terms: DataFrame | None = None,
    codes: DataFrame | None = None,
    only: Collection[str] | None = None,
) -> Measured:
    """Build and materialize the lookup table from (dict_name, term) and (code, words) rows.

    If given, `only` restricts the terms to those dictionaries. Duplicate terms do not affect matches.
    """
    entry_dfs = [] if terms is None else _build_term_entries(terms, only)
    if codes is not None:
        probe = describes_code("code", "word")
        words = codes.selectExpr("code", "explode(words) AS word")
        entry_dfs.append(_build_index_entries(words, probe.section, probe.key))
    if not entry_dfs:
        raise ValueError("A lexicon needs terms, codes or both.")
    single_row = entry_dfs[0].sparkSession.range(1, numPartitions=1)
    entry_dfs.append(
        _build_index_entries(single_row, EMPTY_PROBE.section, EMPTY_PROBE.key)
    )
    return materialize_index(reduce(DataFrame.unionByName, entry_dfs))


def filter_matching_probes(probes: DataFrame, lexicon: Measured) -> DataFrame:
    """Return the probe rows whose `section`, `key` and `text` match a lexicon entry."""
    match_sql = f"""
        CASE
            WHEN term IS NULL OR term = text THEN true
            WHEN startswith(section, '{_FRAGMENT}') THEN contains(term, text)
            ELSE {fuzzy_match_sql("text", "term", "slack")}
        END"""
    condition = F.expr(match_sql) if lexicon.figures["longest"] else None
    return lookup_join(probes, lexicon, ["section", "key"], "semi", condition)


def _build_term_entries(
    terms: DataFrame, only: Collection[str] | None
) -> list[DataFrame]:
    def filter_terms(dictionaries: Collection[str]) -> DataFrame | None:
        selected = [name for name in dictionaries if only is None or name in only]
        return terms.filter(F.col("dict_name").isin(selected)) if selected else None

    entry_dfs = []
    if (exact_terms := terms if only is None else filter_terms(only)) is not None:
        entry_dfs.append(
            _build_index_entries(exact_terms, f"'{_TERM}' || dict_name", "term")
        )
    if (fuzzy_terms := filter_terms(FUZZY_DICTIONARIES)) is not None:
        segments = build_segment_index(fuzzy_terms)
        entry_dfs.append(
            _build_index_entries(
                segments, f"'{_FUZZY}' || dict_name", "key", "term", "slack"
            )
        )
    if (fragment_terms := filter_terms(FRAGMENT_DICTIONARIES)) is not None:
        length_range = f"sequence(length(term) - {DEFAULT_SIMILARITY.band}, length(term) + {DEFAULT_SIMILARITY.band})"
        lengths = fragment_terms.selectExpr(
            "dict_name", f"explode({length_range}) AS length"
        )
        entry_dfs.append(
            _build_index_entries(
                build_ngram_index(fragment_terms),
                f"'{_FRAGMENT}' || dict_name",
                "key",
                "term",
            )
        )
        entry_dfs.append(
            _build_index_entries(lengths, f"'{_LENGTH}' || dict_name", "string(length)")
        )
    return entry_dfs


def _build_index_entries(
    df: DataFrame, section: str, key: str, term: str = "string(NULL)", slack: str = "0"
) -> DataFrame:
    """Project rows to lexicon entries. Those with a `term` must match the text as well as the key."""
    return df.selectExpr(
        f"{section} AS section", f"{key} AS key", f"{term} AS term", f"{slack} AS slack"
    )
