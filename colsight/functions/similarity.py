"""Fuzzy matching of values to dictionary terms by longest common subsequence (LCS).

All functions in this module take and return SQL expressions.
"""

from dataclasses import dataclass

# Two Unicode noncharacters: the first pads terms, the second replaces it if it occurs in the data.
_PAD = "\uffff"
_PAD_REPLACEMENT = "\ufffe"


@dataclass(frozen=True)
class SimilarityConfig:
    """Thresholds for fuzzy matching a value of length m to a term of length n.

    The similarity score is 200 * LCS / (m + n). It must round to at least `threshold`, the lengths
    may differ by at most `band`, and the value must have at least `min_length` characters.

    To find candidate pairs with an equi-join, a value allowed k edits is split into k + 1 segments.
    An edit affects at most one segment, so every matching term contains an unchanged segment near
    its original position (Li et al., "Pass-Join", VLDB 2011).
    """

    threshold: int = 88
    band: int = 2
    min_length: int = 5

    def piece_count(self, m: str) -> str:
        """Return SQL for the number of segments in a value of length `m`."""
        return f"int({201 - 2 * self.threshold}L * (2 * {m} + {self.band}) DIV 200 + 1)"

    def slack(self, m: str, n: str) -> str:
        """Return SQL for the maximum number of a value's characters that the LCS may omit."""
        return f"({m} - int(({2 * self.threshold - 1}L * ({m} + {n}) + 399) DIV 400))"


DEFAULT_SIMILARITY = SimilarityConfig()


def segment_key_sql(value: str, length: str, num_segments: str, index: str) -> str:
    """Return SQL for the join key of a value's segment at the zero-based `index`."""
    start = f"{index} * {length} DIV {num_segments}"
    end = f"({index} + 1) * {length} DIV {num_segments}"
    segment = f"substring(substring({value}, 1, int({end})), int({start}) + 1)"
    return f"concat_ws(':', string({length}), string({index}), {segment})"


def fuzzy_match_sql(value: str, term: str, slack: str) -> str:
    """Return SQL that checks whether a value matches a candidate term with the same join key.

    A banded edit distance rejects most pairs before the LCS is computed.
    """
    max_edits = f"2 * {slack} + length({term}) - length({value})"
    meets_threshold = (
        f"{lcs_length_sql(value, term, slack)} >= length({value}) - {slack}"
    )
    return (
        f"IF(levenshtein({value}, {term}, {max_edits}) < 0, false, {meets_threshold})"
    )


def lcs_length_sql(value: str, term: str, slack: str) -> str:
    """Return SQL for the LCS length: exact within `slack` of the value length, else a lower bound.

    Padding around each of the term's characters lets the value's unmatched characters be
    substituted for padding. The edit distance is then the padded length minus the LCS, so the
    built-in `levenshtein` does the dynamic programming.
    """
    padded_length = f"length({term}) * ({slack} + 1) + {slack}"
    value, term = (
        f"replace({text}, '{_PAD}', '{_PAD_REPLACEMENT}')" for text in (value, term)
    )
    padded_term = f"concat_ws(repeat('{_PAD}', {slack}), '', split({term}, ''), '')"
    return f"({padded_length} - levenshtein({value}, {padded_term}))"
