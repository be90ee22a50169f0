"""Tokenize text with a `tokenizers` file, caching each distinct word's token ids per worker."""

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from colsight.llm.batches import (
    from_binary,
    lengths_to_offsets,
    slices_by_size,
    to_binary,
)
from colsight.llm.characters import SpanHasher

# Per-worker size limit for cached words and their token ids. The hash table takes another 16 MB.
REMEMBERED_BYTES = 24 * 1024 * 1024
_SLOT_BITS = 22
_SLICE_BYTES = 1024 * 1024
_BYTES_PER_CALL = 16 * 1024

_BYTES = np.arange(256)
_IS_BREAK = np.isin(_BYTES, list(b" \n.,"))
_IS_LETTER = np.isin(_BYTES | 0x20, list(b"abcdefghijklmnopqrstuvwxyz"))
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MAY_BE_SPACE = np.isin(_BYTES, [0x80, 0x81, 0x9A, 0xA0, 0xC2])
_PROBE_TEXT = (
    "It's one, two.\nThree  four.five,6 ...\n\n  é ü\t x. 中文 'd, end.) 7 8\n".encode()
)


class Encoder:
    """Encodes texts as token ids, appending `end_id` to each text. Serializable for use in tasks.

    The ids match `Tokenizer.encode(text, add_special_tokens=False)`. The tokenizer file is read
    once and broadcast, so executors do not need a local copy.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.id_count = 1 + max(
            end_id, *Tokenizer.from_str(definition).get_vocab().values()
        )
        self.dtype = np.dtype("<u2" if self.id_count <= 2**16 else "<u4")
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each UTF-8 text as the raw bytes of a `dtype` array."""
        slices = slices_by_size(texts, _SLICE_BYTES)
        token_ids = pa.concat_arrays(
            [self._encode_slice(texts[rows]) for rows in slices]
        )
        # Without this, Arrow's allocator retains the old buffers freed as the word cache grows.
        pa.default_memory_pool().release_unused()
        return token_ids

    def _encode_slice(self, texts: pa.Array) -> pa.Array:
        tokenizer = _get_caching_tokenizer(self._definition.value, self.dtype)
        content, text_offsets = from_binary(texts, np.uint8)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[text_offsets] = True
        if tokenizer.splits_at_words:
            is_boundary[find_word_boundaries(content)] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary(content, boundaries).dictionary_encode()
        encoded = tokenizer.encode(words.dictionary).take(words.indices)
        token_ids, word_offsets = from_binary(encoded, self.dtype)
        token_offsets = word_offsets[np.searchsorted(boundaries, text_offsets)]
        return to_binary(
            np.insert(token_ids, token_offsets[1:], self.end_id),
            token_offsets + np.arange(len(token_offsets)),
        )


def find_word_boundaries(content: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte offsets that common pre-tokenizer patterns never match across.

    A boundary is a space or newline after a visible character, or a period or comma after a letter.
    """
    offsets = np.flatnonzero(_IS_BREAK.take(content[2:])) + 2
    prev_byte = content[offsets - 1]
    after_visible = np.where(
        prev_byte < 0x80, prev_byte > 0x20, ~_MAY_BE_SPACE[content[offsets - 2]]
    )
    return offsets[
        np.where(content[offsets] <= 0x20, after_visible, _IS_LETTER[prev_byte])
    ]


class _CachingTokenizer:
    """A tokenizer that caches token ids for the first words it sees, which include the common ones.

    Each hash table slot holds the cache index of one word, or 0 for the empty word.
    """

    def __init__(self, definition: str, dtype: np.dtype):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._dtype = dtype
        self._slots = np.zeros(2**_SLOT_BITS, np.int32)
        self._words = self._ids = pa.array([b""])
        self.splits_at_words = _respects_word_boundaries(self._tokenizer)
        self._separators = [
            (token.content.encode(), token_id)
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
            if self.splits_at_words
            and token.special
            and not token.lstrip
            and not token.normalized
        ]

    def encode(self, words: pa.Array) -> pa.Array:
        """Return the token ids for an array of distinct words, tokenizing only cache misses."""
        content, offsets = from_binary(words, np.uint8)
        slots = (
            SpanHasher(content)(offsets[:-1], offsets[1:]).view(np.int64)
            % 2**_SLOT_BITS
        )
        cache_indices = self._slots[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(cache_indices), words))
        insertable = misses[cache_indices[misses] == 0]
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        token_ids = pa.concat_arrays([self._ids, *self._tokenize(words.take(misses))])
        self._words, self._ids = (
            pa.concat_arrays([self._words, words.take(misses)]),
            token_ids,
        )
        self._slots[slots[insertable]] = cache_indices[insertable]
        while self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            num_retained = len(self._words) * 3 // 4
            self._slots[self._slots >= num_retained] = 0
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )
        return token_ids.take(cache_indices)

    def _tokenize(self, words: pa.Array) -> Iterator[pa.Array]:
        """Tokenize words, joining them with a special token when possible to cut call overhead."""
        for rows in slices_by_size(words, _BYTES_PER_CALL):
            texts = words[rows].to_pylist()
            if self._separators:
                separator, separator_id = self._separators[-1]
                token_ids = self._ids_of(separator.join(texts))
                separator_idx = np.flatnonzero(token_ids == separator_id)
                if len(separator_idx) == len(texts) - 1:
                    lengths = (
                        np.diff(separator_idx, prepend=-1, append=len(token_ids)) - 1
                    )
                    yield to_binary(
                        np.delete(token_ids, separator_idx), lengths_to_offsets(lengths)
                    )
                    continue
            yield pa.array(
                [self._ids_of(text).tobytes() for text in texts], pa.binary()
            )

    def _ids_of(self, text: bytes) -> np.ndarray:
        decoded = [text.decode(errors="replace")]
        (encoding,) = self._tokenizer.encode_batch_fast(
            decoded, add_special_tokens=False
        )
        return np.array(encoding.ids, self._dtype)


@lru_cache(maxsize=1)
def _get_caching_tokenizer(definition: str, dtype: np.dtype) -> _CachingTokenizer:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _CachingTokenizer(definition, dtype)


def _respects_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Check whether splitting text at `find_word_boundaries` leaves pre-tokenization unchanged."""

    def split_words(content: bytes) -> list[str]:
        boundaries = [
            0,
            *find_word_boundaries(np.frombuffer(content, np.uint8)),
            len(content),
        ]
        return [content[start:end].decode() for start, end in pairwise(boundaries)]

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    may_span_boundary = any(
        token.rstrip
        or token.single_word
        or _IS_BREAK[list(token.content.encode())].any()
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    if tokenizer.pre_tokenizer is None or may_span_boundary:
        return False
    return pre_tokenize(_PROBE_TEXT.decode()) == [
        part for word in split_words(_PROBE_TEXT) for part in pre_tokenize(word)
    ]
