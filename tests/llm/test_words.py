"""Property-based tests comparing the array helpers with pure Python implementations."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import example, given
from hypothesis import strategies as st

from flowlake.llm.arrays import (
    KeyIndex,
    distinct,
    slice_by_weight,
    encode_varint_column,
    decode_varint_column,
)
from flowlake.llm.text_statistics import text_counts
from flowlake.llm.words import Words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    deterministic_settings,
    get_shingles,
    split_words,
)

TEXT_FRAGMENTS = [
    " ",
    "\n",
    "\r",
    "\t",
    "a ",
    "A ",
    "b\n",
    "é",
    "\x00",
    "😀",
    "#",
    "<|>",
    "eightfold",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join)
)
HASHES = st.lists(st.integers(0, 2**64 - 1) | st.sampled_from([0, 1, 2, 2**64 - 1]))


@deterministic_settings
@given(TEXTS)
@example(EDGE_CASE_TEXTS)
def test_word_hashes_are_consistent_and_collision_free(texts):
    words = Words(pa.array(["sliced off", *texts], pa.string())[1:])
    expected_words = [word for text in texts for word in split_words(text)]
    hashes = words.hashes().tolist()
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected_words, hashes, strict=True)))
        == len(set(expected_words))
        == len(set(hashes))
    )


@deterministic_settings
@given(TEXTS)
@example(EDGE_CASE_TEXTS)
def test_hashed_shingles_preserve_intersection_sizes(texts):
    hashes, offsets = Words(pa.array(texts, pa.string()), lower=True).shingles(5)
    actual = [set(hashes[start:stop]) for start, stop in pairwise(offsets)]
    expected = [get_shingles(text) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@deterministic_settings
@given(TEXTS)
@example(EDGE_CASE_TEXTS)
def test_rule_statistics_match_reference(texts):
    counts = text_counts(pa.array(texts, pa.string()))
    for row_index, text in enumerate(texts):
        words = split_words(text)
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        windows = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        window_counts = Counter(windows)
        repeat_starts = [
            start for start, window in enumerate(windows) if window_counts[window] > 1
        ]
        expected = {
            "n_words": len(words),
            "word_chars": sum(map(len, words)),
            "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len(
                {start + offset for start in repeat_starts for offset in range(5)}
            ),
        }
        assert {name: counts[name][row_index] for name in expected} == expected


@deterministic_settings
@given(HASHES, HASHES)
def test_key_index_finds_distinct_keys(stored_keys, probe_keys):
    unique = distinct(np.array(stored_keys, np.uint64))
    sorted_keys = sorted(set(stored_keys))
    assert unique.first.tolist() == [stored_keys.index(key) for key in sorted_keys]
    indices = (
        KeyIndex(unique.keys)
        .find(np.array(stored_keys + probe_keys, np.uint64))
        .tolist()
    )
    assert indices == [
        sorted_keys.index(key) if key in sorted_keys else -1
        for key in stored_keys + probe_keys
    ]
    assert indices[: len(stored_keys)] == unique.inverse.tolist()


@deterministic_settings
@given(st.lists(st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(0, 20_000))))
def test_varint_round_trip(rows):
    values = np.array(rows, np.int64).reshape(-1, 2)
    column = encode_varint_column(values, np.arange(len(rows) + 1))
    assert decode_varint_column(column[::-1]).tolist() == values[::-1].ravel().tolist()


def test_row_exceeding_weight_limit_gets_its_own_slice():
    assert list(slice_by_weight(np.array([2, 2, 9, 1, 3, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]
