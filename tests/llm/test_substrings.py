"""Test that anchor-based deduplication finds every duplicate window that brute force finds."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from flowlake.llm.substrings import DIFFERENCE_COVERS, remove_duplicate_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    remove_repeated_windows,
    generate_words,
    split_words,
)


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [3, 20, 50])
def test_removes_duplicate_passages_across_offsets_and_lengths(spark, window):
    rng = random.Random(window)
    texts = []
    for offset in range(32):
        for length in (window - 1, window, window + 1):
            passage = generate_words(rng, length)
            texts += [
                passage + generate_words(rng, 3),
                generate_words(rng, offset) + passage,
            ]
    base = generate_words(rng, 400)
    texts += [
        base,
        base,
        apply_random_edits(rng, base, 9),
        base[:90] + base[30:200],
        ["a", "b", "c"] * 40,
    ]
    texts += [rng.choices("xy", k=300) for _ in range(8)]
    texts = [
        rng.choice([" ", "\n", " \t"]).join(words) for words in texts
    ] + EDGE_CASE_TEXTS
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))

    result = remove_duplicate_passages(
        make_documents_df(spark, rows), window, block_bytes=9_000
    ).collect()
    assert {row.doc_id: split_words(row.text) for row in result} == dict(
        remove_repeated_windows(rows, window)
    )
    for row in result:
        original_text = dict(rows)[row.doc_id]
        removed_positions = {pos for span in row.removed for pos in range(*span)}
        remaining_words = [
            word
            for pos, word in enumerate(split_words(original_text))
            if pos not in removed_positions
        ]
        assert (row.n_words, row.n_removed) == (
            len(split_words(original_text)),
            len(removed_positions),
        )
        assert split_words(row.text) == remaining_words
        assert removed_positions or row.text == original_text


def test_edge_case_rows_and_conflicting_columns(spark):
    text = " ".join(generate_words(random.Random(1), 30))
    rows = [
        (None, text),
        (7, text),
        (7, text),
        (9, f" start\n{text}\tend "),
        (None, None),
    ]
    result = remove_duplicate_passages(
        make_documents_df(spark, rows, "n_words", "block", "rows", "a.b")
    )
    assert Counter(
        (row.doc_id, row.text, row.n_words, row.block) for row in result.collect()
    ) == {
        (7, text, 30, "other"): 1,
        (7, "", 30, "other"): 1,
        (9, " start\nend ", 32, "other"): 1,
        (None, "", 30, "other"): 1,
        (None, None, 0, "other"): 1,
    }


def test_empty_table(spark):
    assert remove_duplicate_passages(make_documents_df(spark, [])).collect() == []
