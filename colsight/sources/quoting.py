"""Find record boundaries in a split of delimited text whose quoted fields may span lines.

Each line either preserves the quote state, toggles it, or resets it to a fixed value. The same
holds for a whole split, so splits can be summarised independently and combined afterwards.
"""

import codecs
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from colsight.sources.text_files import Lines, Split, cut, slice_lines


class SplitSummary(NamedTuple):
    """Metadata about a split that is needed to parse the other splits of its file.

    Records whether the split ends inside quotes for each initial state, the byte offset of its
    last line with an unescaped quote (-1 if none), and whether it has a non-empty line.
    """

    open_from_outside: bool
    open_from_inside: bool
    last_quote: int
    has_text: bool


class Dialect:
    """A quoting dialect, defined by regexes for the text `within` quotes and `after` them.

    If `returns_break` is set, a lone carriage return also terminates a line.
    """

    def __init__(self, separator: str, within: str, after: str, returns_break: bool):
        fields = (
            f'(?:(?:"{within}"{after}|[^"{separator}][^{separator}]*)?{separator})*'
        )
        self._opens = rf'(?s)\A{fields}"{within}\\?\z'
        self._stays_open = (
            rf'(?s)\A(?:{within}"{after}{separator}{fields}")?{within}\\?\z'
        )
        self._closes = rf'(?s)\A{within}"{after}(?:{separator}|\z)'
        self._returns_break = returns_break

    def summarize(self, split: Split) -> SplitSummary:
        """Summarise a split in a single pass, without knowing its initial quote state."""
        states, last_quote, has_text = (False, True), -1, False
        for lines in map(_strip_bom, split.own_lines(self._returns_break)):
            states = tuple(bool(is_open[-1]) for is_open in self._states(lines, states))
            last_quote = max(last_quote, self._last_closing(lines))
            has_text = (
                has_text or len(_non_empty_records(lines.content, lines.bounds)) > 0
            )
        return SplitSummary(*states, last_quote, has_text)

    def records(
        self, split: Split, in_quotes: bool, last_quote: int | None
    ) -> Iterator[pa.Array]:
        """Yield the non-empty records that start in a split, given the initial `in_quotes` state.

        The last record may extend past the split. A record with an unterminated quote ends at the
        end of its line. Such quotes are detected using `last_quote`, computed over the whole file.
        If it is None, a second reader looks ahead, only as far as needed.
        """
        lookahead = map(self._last_closing, split.lines(self._returns_break))
        closing_offsets = lookahead if last_quote is None else iter([last_quote])
        pending = []
        in_previous_record = in_quotes
        closing_offset = -1
        for lines in map(_strip_bom, split.lines(self._returns_break)):
            (is_open,) = self._states(lines, (in_quotes,))
            offsets = lines.position + lines.bounds
            while closing_offset < offsets[is_open].max(initial=-1):
                if (next_offset := next(closing_offsets, None)) is None:
                    break
                closing_offset = max(closing_offset, next_offset)
            is_open &= offsets <= closing_offset
            in_quotes = is_open[-1]
            breaks = np.flatnonzero(~is_open)
            is_past_end = lines.owned < len(lines.bounds) - 1
            if len(breaks):
                ends = lines.bounds[breaks[: np.searchsorted(breaks, lines.owned) + 1]]
                if any(pending):
                    record = b"".join(
                        [*pending, lines.content[lines.bounds[0] : ends[0]]]
                    )
                    yield _non_empty_records(record, np.array([0, len(record)]))
                yield _non_empty_records(lines.content, ends)
                if is_past_end and breaks[-1] >= lines.owned:
                    return
                pending = [lines.content[ends[-1] : lines.bounds[-1]]]
                in_previous_record = False
            elif not in_previous_record:
                pending.append(lines.content[lines.bounds[0] : lines.bounds[-1]])
            elif is_past_end:
                return

    def _states(
        self, lines: Lines, initial_states: tuple[bool, ...]
    ) -> list[np.ndarray]:
        """For each initial state, return a mask of the line boundaries that are inside quotes."""
        if b'"' not in lines.content:
            return [np.full(len(lines.bounds), state) for state in initial_states]
        from_outside = np.append(False, _matches(lines, self._opens))
        from_inside = np.append(False, _matches(lines, self._stays_open))
        toggled = np.logical_xor.accumulate(from_outside & ~from_inside)
        last_reset = np.maximum.accumulate(
            (from_outside == from_inside) * np.arange(len(toggled))
        )
        base_states = (from_outside ^ toggled)[last_reset]
        return [
            np.where(last_reset, base_states, state) ^ toggled
            for state in initial_states
        ]

    def _last_closing(self, lines: Lines) -> int:
        """Return the byte offset of the last line with an unescaped quote, or -1 if none."""
        if b'"' not in lines.content:
            return -1
        starts = lines.position + lines.bounds[:-1]
        return int(starts[_matches(lines, self._closes)].max(initial=-1))


# TSV datasets use backslash escapes; CSV sheets escape a quote by doubling it.
TSV = Dialect("\t", within=r'(?:[^"\\]|\\.)*', after="[^\t]*", returns_break=False)
CSV = Dialect(",", within='(?:[^"]|"")*', after='(?:[^",][^,]*)?', returns_break=True)


def _matches(lines: Lines, pattern: str) -> np.ndarray:
    mask = pc.match_substring_regex(cut(lines.content, lines.bounds), pattern)
    return mask.to_numpy(zero_copy_only=False)


def _non_empty_records(content: bytes, bounds: np.ndarray) -> pa.Array:
    records = slice_lines(content, bounds)
    return records.filter(pc.binary_length(records).to_numpy() > 0)


def _strip_bom(lines: Lines) -> Lines:
    """Skip a UTF-8 byte order mark at the start of the file."""
    if lines.position + lines.bounds[0] or not lines.content.startswith(
        codecs.BOM_UTF8
    ):
        return lines
    return lines._replace(bounds=np.append(len(codecs.BOM_UTF8), lines.bounds[1:]))
