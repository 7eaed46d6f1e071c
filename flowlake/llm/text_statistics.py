"""Per-text word, character and line counts, and the ratio features used by the quality models."""

from __future__ import annotations

import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from flowlake.llm.arrays import build_span_mask, distinct, mix64, reduce_segments
from flowlake.llm.words import PUNCTUATION, Words, window_hashes

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 5
SHORT_WORD_BYTES = 3

_BYTE_CLASSES = {
    "n_symbols": SYMBOLS,
    "n_punctuation": PUNCTUATION.translate(None, SYMBOLS),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_continuation_bytes": bytes(range(0x80, 0xC0)),
}
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES.values(), 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",  # code points in words
    "n_symbols",
    "n_dup_lines",  # non-blank lines that duplicate an earlier line
    "n_repeat_words",  # words in a 5-gram that occurs more than once
    "n_lines",  # non-blank lines
    "n_punctuation",  # ASCII punctuation, excluding SYMBOLS
    "n_capitals",
    "n_digits",
    "n_short_words",
    "n_stutters",  # words that repeat one of the previous two
)
COUNTS_SCHEMA = ", ".join(f"{name} long" for name in COUNT_COLUMNS)


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute `COUNT_COLUMNS` over each full text. All counts are 0 for a null or empty text."""
    words = Words(texts)
    hashes = words.hashes()
    text_indices = words.owners()
    lengths = words.ends - words.starts

    def count_words_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.bounds))

    # Salt the hashes with the text index so that words from different texts never match.
    hashes += words.per_word(mix64(np.arange(len(texts), dtype=np.uint64)))
    repeats_recent_word = np.zeros(len(words), bool)
    for lag in (1, 2):
        repeats_recent_word[lag:] |= hashes[lag:] == hashes[:-lag]
    starts = np.flatnonzero(words.remaining() >= REPEAT_WORDS)
    windows = distinct(window_hashes(hashes, starts, REPEAT_WORDS))
    duplicate_starts = starts[(windows.totals() > 1)[windows.inverse]]

    counts = _byte_counts(words) | _line_counts(words)
    return counts | {
        "n_words": words.counts,
        "word_chars": reduce_segments(lengths, words.bounds)
        - counts["n_continuation_bytes"],
        "n_repeat_words": count_words_per_text(
            build_span_mask(duplicate_starts, REPEAT_WORDS, len(words))
        ),
        "n_short_words": count_words_per_text(lengths <= SHORT_WORD_BYTES),
        "n_stutters": count_words_per_text(repeats_recent_word),
    }


def compute_ratios(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    """Return one row of length-normalized ratio features per text.

    The ratios are smoothed with pseudocounts equivalent to twenty words of plain prose, so that
    short texts don't become outliers by chance.
    """
    n_words = counts["n_words"] + 20
    n_chars = counts["word_chars"] + 100
    n_special_chars = counts["n_symbols"] + counts["n_punctuation"]
    return np.column_stack(
        [
            np.log(n_chars / n_words),
            (counts["n_short_words"] + 8) / n_words,
            counts["n_symbols"] / n_chars,
            np.minimum(counts["n_symbols"] / n_words, 1),
            (n_special_chars + counts["n_digits"] + 3) / n_chars,
            (counts["n_capitals"] + 2) / n_chars,
            counts["n_stutters"] / n_words,
            counts["n_repeat_words"] / n_words,
            counts["n_dup_lines"] / (counts["n_lines"] + 1),
        ]
    )


def _byte_counts(words: Words) -> dict[str, np.ndarray]:
    byte_classes = np.frombuffer(
        words.data.tobytes().translate(_CLASS_OF_BYTE), np.uint8
    )
    positions = np.flatnonzero(byte_classes != 0)
    matched_classes = byte_classes[positions]
    return {
        name: np.diff(
            np.searchsorted(positions[matched_classes == class_id], words.text_bounds)
        )
        for class_id, name in enumerate(_BYTE_CLASSES, 1)
    }


def _line_counts(words: Words) -> dict[str, np.ndarray]:
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    has_word = np.diff(np.searchsorted(words.starts, ends), prepend=0) > 0
    starts, ends = starts[has_word], ends[has_word]
    n_lines = np.diff(np.searchsorted(starts, words.text_bounds))
    text_indices = np.repeat(np.arange(len(n_lines)), n_lines)
    first_indices = distinct(
        words.hash_spans(starts, ends) ^ mix64(text_indices.view(np.uint64))
    ).first
    n_distinct = np.bincount(text_indices[first_indices], minlength=len(n_lines))
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}
