"""Tokenize and hash a batch of texts directly on its UTF-8 bytes, without creating a Python object per word."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

from topicloom.llm.ragged import (
    binary_array,
    lengths_to_bounds,
    bytes_of,
    concat_ranges,
)

# Lookup tables marking the byte values that can be part of a word.
NOT_WHITE_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
NOT_PUNCTUATION = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

# The constants of the SplitMix64 generator (Steele et al., 2014).
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))
_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function, in which every output bit depends on every input bit."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


class Words:
    """A tokenized batch of texts, stored as offsets into a shared byte buffer.

    Word i is ``data[starts[i]:stops[i]]``, and text j contains words ``bounds[j]`` to ``bounds[j + 1] - 1``.
    In ``data``, each text is followed by one space. A null text has no words. ``lower`` lowercases ASCII only.
    """

    def __init__(
        self,
        texts: pa.Array,
        word_byte_table: bytes = NOT_WHITE_SPACE,
        lower: bool = False,
    ):
        data, text_offsets = bytes_of(texts)
        delimited = np.insert(data, text_offsets[1:], ord(" ")).tobytes()
        # Pad the buffer so that eight bytes can be read from the start of any word.
        self._padded = (delimited.lower() if lower else delimited) + bytes(8)
        self.data = np.frombuffer(self._padded, np.uint8, len(delimited))
        self.text_bounds = text_offsets + np.arange(len(text_offsets))
        word_boundaries = np.flatnonzero(
            np.diff(
                np.frombuffer(delimited.translate(word_byte_table), bool), prepend=False
            )
        )
        self.starts = word_boundaries[::2].copy()
        self.stops = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def to_arrow(self) -> pa.LargeBinaryArray:
        word_and_gap_offsets = np.append(
            np.column_stack([self.starts, self.stops]), len(self.data)
        )
        return binary_array(self.data, word_and_gap_offsets).take(
            np.arange(0, 2 * len(self.starts), 2)
        )

    def passages(
        self, start_indices: np.ndarray, stop_indices: np.ndarray
    ) -> list[bytes]:
        """Return the text of each range of words. Ranges must be non-empty."""
        return [
            self._padded[start:stop]
            for start, stop in zip(
                self.starts[start_indices], self.stops[stop_indices - 1]
            )
        ]

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed in eight-byte chunks."""
        lengths = self.stops - self.starts
        hashes = (
            self._eight_bytes(self.starts, lengths)
            + lengths.astype(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
        word_indices = np.repeat(long_words, n_extra_chunks)
        chunks = self._eight_bytes(
            self.starts[word_indices] + chunk_offsets,
            lengths[word_indices] - chunk_offsets,
        )
        hashes[long_words] += np.add.reduceat(
            mix64(chunks + chunk_offsets.astype(np.uint64) * GOLDEN_RATIO_64),
            lengths_to_bounds(n_extra_chunks)[:-1],
        )
        return mix64(hashes)

    def stem_hashes(self, length: int) -> np.ndarray:
        """Return a 64-bit hash of each word's first ``length`` bytes. ``length`` must be at most eight."""
        return mix64(
            self._eight_bytes(self.starts, np.minimum(self.stops - self.starts, length))
        )

    def sequence_hashes(
        self, start_indices: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Return a 64-bit rolling hash of each given word sequence, in constant time per sequence."""
        n_words = len(self.hashes)
        prefix_sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(
            self.hashes * np.cumprod(np.full(n_words, GOLDEN_RATIO_64)),
            out=prefix_sums[1:],
        )
        return mix64(
            (prefix_sums[start_indices + lengths] - prefix_sums[start_indices])
            * np.cumprod(np.full(n_words, _GOLDEN_RATIO_64_INVERSE))[start_indices]
        )

    def _eight_bytes(self, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        unaligned = np.ndarray(len(self.data), "<u8", self._padded, strides=(1,))
        return unaligned[offsets] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
