"""Vectorized word splitting and hashing for batches of texts, without a Python object per word."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowlake.llm.arrays import (
    decode_binary_column,
    lengths_to_offsets,
    mix64,
    concat_ranges,
)

WHITESPACE = b" \t\n\v\f\r"
PUNCTUATION = string.punctuation.encode()

# Odd multipliers for two independent hashes of a sequence of words.
HASH_BASE = 0x9E3779B97F4A7C15
SECONDARY_HASH_BASE = 0xD6E8FEB86659FD93

_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


class Words:
    """The words in a batch of texts, defined as maximal runs of non-separator bytes.

    A null text has no words. `data` holds the UTF-8 bytes of each text followed by a newline, and
    `text_bounds`, `starts` and `ends` are byte offsets into it. The words of text `i` are those
    from `bounds[i]` to `bounds[i + 1]`.
    """

    def __init__(
        self, texts: pa.Array, lower: bool = False, separators: bytes = WHITESPACE
    ):
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        values, self.text_bounds = decode_binary_column(terminated_texts, np.uint8)
        # The padding lets `hash_spans` read eight bytes from any position.
        content = values.tobytes() + b"\n" * 8
        content = content.lower() if lower else content
        self.data = np.frombuffer(content, np.uint8)
        is_word_byte = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(content.translate(is_word_byte), bool)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def per_word(self, values: np.ndarray) -> np.ndarray:
        """Repeat each text's value for all of its words."""
        return np.repeat(values, self.counts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return self.per_word(np.arange(len(self.counts)))

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return self.per_word(self.bounds[1:]) - np.arange(len(self))

    def hashes(self) -> np.ndarray:
        return self.hash_spans(self.starts, self.ends)

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of all bytes in each span of `data`."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = ends - starts
        hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        hashes += lengths.view(np.uint64) * SECONDARY_HASH_BASE
        long_indices = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_indices] - 1) // 8
        offsets = 8 * concat_ranges(1, n_extra_chunks)
        span_indices = np.repeat(long_indices, n_extra_chunks)
        chunks = (
            uint64_view[starts[span_indices] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - offsets, 8)]
        )
        chunks += offsets.view(np.uint64) * HASH_BASE
        hashes[long_indices] += np.add.reduceat(
            mix64(chunks), lengths_to_offsets(n_extra_chunks)[:-1]
        )
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's `width`-word shingles, and their per-text offsets.

        A shorter text yields a single shingle of all its words, or none if it has no words.
        """
        padded = np.zeros(len(self) + width * (len(self.counts) + 1), np.uint64)
        text_starts = self.bounds[:-1] + width * np.arange(len(self.counts))
        padded[concat_ranges(text_starts, self.counts)] = self.hashes()
        n_shingles = np.maximum(self.counts - width + 1, self.counts > 0)
        return window_hashes(
            padded, concat_ranges(text_starts, n_shingles), width
        ), lengths_to_offsets(n_shingles)


def window_hashes(
    hashes: np.ndarray, starts: np.ndarray, width: int, base: int = HASH_BASE
) -> np.ndarray:
    """Return a hash of the `width`-word window at each start position."""
    combined = hashes[starts]
    for offset in range(1, width):
        combined *= base
        combined += hashes[offset:][starts]
    return mix64(combined)


def extend(history_hash: np.ndarray, word_hash: np.ndarray) -> np.ndarray:
    """Return an n-gram's hash from the hashes of its history (0 if empty) and its last word."""
    return mix64(history_hash * HASH_BASE + word_hash)
