"""A static range asymmetric numeral system (rANS) codec with interleaved lanes.

Symbol `i` belongs to lane `i % num_lanes`. Every lane has a 64-bit state, and all lanes share one
stream of 32-bit words, so one NumPy operation advances them all (Duda, "Asymmetric numeral
systems", 2013; Giesen, "Interleaved entropy coders", 2014).
"""

import zlib
from functools import cached_property

import numpy as np

_STATE_LOWER_BOUND = 1 << 31
_WORD_BITS = np.uint64(32)
# A lane's final state takes 8 bytes, so short inputs get fewer lanes.
_MAX_LANES = 4096
_SYMBOLS_PER_LANE = 512


class FrequencyTable:
    """Symbol frequencies that sum to a power of two, shared by the encoder and the decoder."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        self.starts = np.cumsum(self.frequencies) - self.frequencies
        self.total = int(self.frequencies.sum())
        if self.total.bit_count() != 1:
            raise ValueError("The frequencies must sum to a power of two.")
        self.precision = np.uint64(self.total.bit_length() - 1)
        self.checksum = zlib.crc32(self.to_bytes())

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Normalize counts to sum to a power of two, keeping every observed symbol nonzero."""
        observed = counts > 0
        total = 1 << min(int(observed.sum()).bit_length() + 6, 24)
        probabilities = counts / max(counts.sum(), 1)
        frequencies = observed + (probabilities * (total - observed.sum())).astype(
            np.int64
        )
        frequencies[counts.argmax()] += total - frequencies.sum()
        return cls(frequencies)

    @classmethod
    def from_bytes(cls, data: bytes) -> "FrequencyTable":
        """Deserialize a table written by `to_bytes`."""
        return cls(np.frombuffer(data, "<u4"))

    def to_bytes(self) -> bytes:
        """Serialize the table as one little-endian 32-bit frequency per symbol."""
        return self.frequencies.astype("<u4").tobytes()

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode symbols, returning the final lane states and the code words in decoding order."""
        num_lanes = min(_MAX_LANES, len(symbols) // _SYMBOLS_PER_LANE + 1)
        states = np.full(num_lanes, _STATE_LOWER_BOUND, "<u8")
        words = [np.empty(0, "<u4")]
        for offset in reversed(range(0, len(symbols), num_lanes)):
            chunk = symbols[offset : offset + num_lanes].astype(np.intp)
            state = states[: len(chunk)]
            frequency = self.frequencies[chunk]
            if not frequency.all():
                raise ValueError("A symbol is missing from the frequency table.")
            overflow = np.flatnonzero(
                state >= frequency << (np.uint64(63) - self.precision)
            )
            words.append(state[overflow].astype("<u4"))
            state[overflow] >>= _WORD_BITS
            state += (
                state // frequency * (np.uint64(self.total) - frequency)
                + self.starts[chunk]
            )
        return states, np.concatenate(words[::-1])

    def decode(
        self, states: np.ndarray, words: np.ndarray, num_symbols: int
    ) -> np.ndarray:
        """Decode `num_symbols` symbols from the states and words returned by `encode`."""
        states = states.astype(np.uint64)
        symbols = np.empty(num_symbols, "<u4")
        pos = 0
        for offset in range(0, num_symbols, len(states)):
            state = states[: num_symbols - offset]
            slot = state & np.uint64(self.total - 1)
            chunk = self._symbol_of_slot.take(slot.view(np.int64)).astype(np.intp)
            symbols[offset : offset + len(chunk)] = chunk
            state >>= self.precision
            state *= self.frequencies[chunk]
            state += slot - self.starts[chunk]
            underflow = np.flatnonzero(state < _STATE_LOWER_BOUND)
            state[underflow] = (
                state[underflow] << _WORD_BITS | words[pos : pos + len(underflow)]
            )
            pos += len(underflow)
        if pos != len(words) or (states != _STATE_LOWER_BOUND).any():
            raise ValueError(
                "Decoding did not end in the state in which encoding began."
            )
        return symbols

    @cached_property
    def _symbol_of_slot(self) -> np.ndarray:
        alphabet_size = len(self.frequencies)
        symbols = np.arange(alphabet_size, dtype=np.min_scalar_type(alphabet_size))
        return np.repeat(symbols, self.frequencies.astype(np.intp))
