"""Represent texts as NumPy arrays of code points for classifier feature extraction."""

import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from colsight.llm.batches import SLICE_BYTES, lengths_to_offsets

SPACE = ord(" ")
_MARK = 0
# Derived from the golden ratio. It is odd, so it is invertible modulo 2^64.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# End a section at nearby whitespace, falling back to a UTF-8 character boundary.
_SECTION_END = re.compile(rb"\S{0,1000}(?:\s|\Z)|[\x80-\xbf]{0,3}")


class Characters(NamedTuple):
    """Concatenated code points of several texts. Text `i` is `codes[bounds[i]:bounds[i + 1]]`.

    Each text is padded with a space at both ends, so none is empty and no word spans two texts.
    """

    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def decode(cls, texts: list[bytes]) -> "Characters":
        """Decode UTF-8 values, replacing malformed bytes with U+FFFD."""
        padded = [f" {text.decode(errors='replace')} " for text in texts]
        codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        return cls(codes, lengths_to_offsets([len(text) for text in padded]))

    def folded(self, keep_digits: bool = False) -> "Characters":
        """Return the texts lowercased, with non-word characters replaced by spaces.

        Combining marks, such as Indic vowel signs, are kept when they follow a word character.
        """
        codes = _build_folding_table(keep_digits).take(self.codes)
        if (is_mark := codes == _MARK).any():
            starts, ends = find_true_runs(is_mark)
            follows_word_char = np.repeat(codes[starts - 1] != SPACE, ends - starts)
            codes[is_mark] = np.where(follows_word_char, self.codes[is_mark], SPACE)
        return self._replace(codes=codes)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position. `positions` must be ascending."""
        counts = np.diff(np.searchsorted(positions, self.bounds))
        return np.repeat(np.arange(len(counts)), counts)


def iter_sections(texts: pa.Array) -> Iterator[tuple[np.ndarray, Characters]]:
    """Yield row indices along with the next size-bounded section of each row's text.

    The first iteration includes every row. Only very long texts continue into later iterations,
    which bounds their working memory. Split points depend only on the text itself.
    """
    contents = texts.to_pylist()
    start_offsets = dict.fromkeys(range(len(contents)), 0)
    while start_offsets:
        rows, sections = list(start_offsets), []
        for row in rows:
            start = start_offsets.pop(row)
            end = _SECTION_END.match(contents[row], start + SLICE_BYTES).end()
            sections.append(contents[row][start:end])
            if end < len(contents[row]):
                start_offsets[row] = end
        yield np.array(rows), Characters.decode(sections)


class SpanHasher:
    """Computes the 64-bit hash of any span of a code point array in constant time.

    Uses a polynomial rolling hash: the difference of two prefix sums, shifted to position zero.
    """

    def __init__(self, codes: np.ndarray):
        use_cached_powers = len(codes) <= 2 * SLICE_BYTES
        powers, self._inverses = (
            _default_hash_powers()
            if use_cached_powers
            else _compute_hash_powers(len(codes))
        )
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * powers[: len(codes)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix_bits(
            (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        )


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of True runs. `mask` must begin and end with False."""
    edges = np.flatnonzero(mask[1:] != mask[:-1]) + 1
    return edges[::2], edges[1::2]


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash mixer that diffuses each input bit across the 64-bit word."""
    for shift in (32, 29):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(HASH_MULTIPLIER)
    return values ^ (values >> np.uint64(32))


def all_characters() -> np.ndarray:
    """Return every code point as a single-character string, for building lookup tables."""
    return np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")


@cache
def _build_folding_table(keep_digits: bool) -> np.ndarray:
    characters = all_characters()
    is_word_char = (np.char.isalnum if keep_digits else np.char.isalpha)(characters)
    table = np.where(is_word_char, characters.view("<u4"), np.uint32(SPACE))
    uppercase_codes = np.flatnonzero(is_word_char & np.char.isupper(characters))
    table[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    # The combining marks of all scripts are in the first two Unicode planes.
    table[
        [code for code in range(0x20000) if unicodedata.category(chr(code))[0] == "M"]
    ] = _MARK
    return table


def _compute_hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    bases = HASH_MULTIPLIER, pow(HASH_MULTIPLIER, -1, 2**64)
    return tuple(np.cumprod(np.full(count, base, np.uint64)) for base in bases)


@cache
def _default_hash_powers() -> tuple[np.ndarray, np.ndarray]:
    return _compute_hash_powers(2 * SLICE_BYTES)
