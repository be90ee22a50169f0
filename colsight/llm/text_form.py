"""Surface features of text: character classes, word lengths and repetition."""

from functools import cache

import numpy as np
import pyarrow as pa

from colsight.llm.batches import run_bounds
from colsight.llm.characters import (
    Characters,
    SpanHasher,
    all_characters,
    find_true_runs,
    iter_sections,
)

_BLANK, _LINE_END, _LETTER, _CAPITAL, _DIGIT, _STOP, _PAUSE, _EXCLAMATION, _SYMBOL = (
    range(9)
)
_NUM_CHAR_CLASSES = 9
# Inclusive lower edges of the word-length histogram bins.
_LENGTH_BIN_EDGES = np.array([1, 2, 3, 4, 6, 9, 13, 20])
_WORD_NGRAM_SIZES = (1, 2, 4)
FEATURE_COUNT = (
    _NUM_CHAR_CLASSES**2 + len(_LENGTH_BIN_EDGES) + 2 * (len(_WORD_NGRAM_SIZES) + 1) + 3
)


def extract_surface_features(texts: pa.Array) -> np.ndarray:
    """Return a row of `FEATURE_COUNT` features, roughly in [0, 1], for each full UTF-8 text.

    For very long texts, features are averaged over all sections, weighted by section length.
    """
    weighted_sums = np.zeros((len(texts), FEATURE_COUNT))
    lengths = np.zeros((len(texts), 1))
    for rows, section in iter_sections(texts):
        section_lengths = np.diff(section.bounds)[:, None]
        weighted_sums[rows] += section_lengths * _compute_section_features(
            section, len(rows)
        )
        lengths[rows] += section_lengths
    return weighted_sums / lengths


def _compute_section_features(characters: Characters, num_texts: int) -> np.ndarray:
    char_classes = _build_char_class_table().take(characters.codes)
    hasher = SpanHasher(characters.codes)
    starts, ends = find_true_runs(char_classes > _LINE_END)
    text_ids = characters.owners(starts)
    word_counts = np.bincount(text_ids, minlength=num_texts)

    def compute_histograms(
        rows: np.ndarray, bins: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            rows * num_bins + bins, minlength=num_texts * num_bins
        ).reshape(-1, num_bins)
        # Take the square root so that letters do not dominate the rare classes.
        return np.sqrt(counts / counts.sum(axis=1, keepdims=True).clip(1))

    char_text_ids = np.repeat(np.arange(num_texts), np.diff(characters.bounds))
    length_bins = np.searchsorted(_LENGTH_BIN_EDGES, ends - starts, "right") - 1
    features = [
        compute_histograms(
            char_text_ids,
            char_classes * _NUM_CHAR_CLASSES + np.roll(char_classes, -1),
            _NUM_CHAR_CLASSES**2,
        ),
        compute_histograms(text_ids, length_bins, len(_LENGTH_BIN_EDGES)),
        np.log1p(word_counts) / 10,
        1 / np.sqrt(1 + word_counts),
    ]
    for n in _WORD_NGRAM_SIZES:
        last_word_idx = np.arange(n - 1, len(text_ids))
        last_word_idx = last_word_idx[
            text_ids[last_word_idx] == text_ids[last_word_idx - n + 1]
        ]
        ngram_hashes = hasher(starts[last_word_idx - n + 1], ends[last_word_idx])
        features += _repetition_ratios(ngram_hashes, text_ids[last_word_idx], num_texts)
        if n == 1:
            repeats_previous = (ngram_hashes[1:] == ngram_hashes[:-1]) & (
                text_ids[1:] == text_ids[:-1]
            )
            features.append(
                np.sqrt(
                    np.bincount(text_ids[1:], repeats_previous, num_texts)
                    / word_counts.clip(1)
                )
            )

    in_line = char_classes != _LINE_END
    in_line[characters.bounds[:-1]] = in_line[characters.bounds[1:] - 1] = False
    line_starts, line_ends = find_true_runs(in_line)
    line_hashes = hasher(line_starts, line_ends)
    features += _repetition_ratios(
        line_hashes, characters.owners(line_starts), num_texts
    )
    return np.column_stack(features)


def _repetition_ratios(
    hashes: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> list[np.ndarray]:
    """Return per-text fractions of items that repeat any earlier item and the most frequent one."""
    keys = np.sort(
        text_ids.astype(np.uint64) << np.uint64(40) | hashes >> np.uint64(24)
    )
    run_offsets = run_bounds(keys)
    repeat_counts = np.diff(run_offsets) - 1
    run_text_ids = text_ids[run_offsets[:-1]]
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, run_text_ids, repeat_counts)
    item_counts = np.bincount(text_ids, minlength=num_texts).clip(1)
    return [
        np.bincount(run_text_ids, repeat_counts, num_texts) / item_counts,
        max_repeats / item_counts,
    ]


@cache
def _build_char_class_table() -> np.ndarray:
    characters = all_characters()
    table = np.full(len(characters), _SYMBOL, np.uint8)
    table[np.char.isalpha(characters)] = _LETTER
    table[np.char.isupper(characters)] = _CAPITAL
    table[np.char.isdigit(characters)] = _DIGIT
    table[np.char.isspace(characters)] = _BLANK
    overrides = {
        "\n\r": _LINE_END,
        ".。": _STOP,
        ",;:、，": _PAUSE,
        "!?！？": _EXCLAMATION,
    }
    for chars, char_class in overrides.items():
        table[list(map(ord, chars))] = char_class
    return table
