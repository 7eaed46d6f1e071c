"""Test that signature trees find every similar pair that an all-pairs comparison finds."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from flowlake.llm import jaccard
from flowlake.llm.frames import Workspace
from flowlake.llm.graph import EDGE_SCHEMA, find_connected_components
from flowlake.llm.jaccard import find_near_duplicate_groups, find_similar_pairs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    all_links,
    make_documents_df,
    apply_random_edits,
    generate_words,
    get_shingles,
    smallest_reached,
)


@pytest.fixture(scope="module")
def rows():
    """Build exact duplicates, near-threshold variants, an edit chain, prefixes and texts sharing a passage."""
    rng = random.Random(7)
    base, chain, prefix_source, passage = (generate_words(rng, 120) for _ in range(4))
    texts = [base] * 5 + [
        apply_random_edits(rng, base, rng.randint(1, 5)) for _ in range(90)
    ]
    texts += [chain := apply_random_edits(rng, chain, 3) for _ in range(50)]
    texts += [
        prefix_source[:length] for length in (4, 5, 7, 8, 19, 24, 34, 44, 58, 120)
    ]
    texts += [passage + generate_words(rng, rng.randint(10, 40)) for _ in range(40)]
    texts += [rng.choices("xy", k=rng.randint(5, 40)) for _ in range(60)]
    texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS
    return list(zip(rng.sample(range(-999, 999), len(texts)), texts, strict=True))


@pytest.mark.parametrize("page_sets", [4, 512])
def test_components_match_brute_force(spark, rows, page_sets):
    roots = smallest_reached(all_links(rows))
    result = find_near_duplicate_groups(
        make_documents_df(spark, rows), page_sets=page_sets, block_bytes=30_000
    )
    expected = [
        (id_, len(get_shingles(text)), roots.get(id_, id_)) for id_, text in rows
    ]
    assert sorted(map(tuple, result.collect())) == sorted(expected)


def test_similar_pairs_and_duplicates_match_brute_force(spark, rows):
    canonical_docs = {
        get_shingles(text, 3): (id_, text) for id_, text in sorted(rows, reverse=True)
    }
    pairs, duplicates = find_similar_pairs(
        make_documents_df(spark, rows), width=3, percent=80, page_sets=7
    )
    actual = [((row.left_id, row.right_id), row.jaccard) for row in pairs.collect()]
    assert sorted(actual) == sorted(all_links(canonical_docs.values(), 3, 80).items())
    canonical_ids = {
        id_: canonical_docs[shingles][0]
        for id_, text in rows
        if (shingles := get_shingles(text, 3))
    }
    assert dict(duplicates.collect()) == {
        id_: canonical for id_, canonical in canonical_ids.items() if id_ != canonical
    }


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(2)
    pair_counts = []
    original_compare = jaccard._compare
    base = generate_words(rng, 200)
    rows = [(id_, " ".join(apply_random_edits(rng, base, 1))) for id_ in range(1_200)]

    def compare_spy(find_edges, schema, pairs, pages):
        pair_counts.append(pairs.count())
        return original_compare(find_edges, schema, pairs, pages)

    monkeypatch.setattr(jaccard, "_compare", compare_spy)
    result = find_near_duplicate_groups(make_documents_df(spark, rows), page_sets=8)
    assert {row.component_id for row in result.collect()} == {0}
    assert sum(pair_counts) < 3 * len(rows) / 8


def test_edge_case_rows_and_conflicting_columns(spark):
    rows = [(None, "a b"), (5, "a b"), (5, "a b"), (5, "c"), (3, "C"), (8, "A\nB")]
    rows += [(1, ""), (2, "")]
    docs = make_documents_df(spark, rows, "component_id", "size", "root", "label")
    assert Counter(map(tuple, find_near_duplicate_groups(docs).collect())) == {
        (None, 1, None): 1,
        (5, 1, 3): 3,
        (3, 1, 3): 1,
        (8, 1, 3): 1,
        (1, 0, 1): 1,
        (2, 0, 2): 1,
    }


def test_empty_table(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_connected_components_of_graph_too_large_for_one_task(spark):
    rng = random.Random(3)
    path = rng.sample(range(1_000), 200)
    edges = [
        *zip(path, path[1:], strict=False),
        *((5_000, leaf) for leaf in range(2_000, 2_150)),
    ]
    edges += [
        (rng.randrange(3_000, 3_200), rng.randrange(3_000, 3_200)) for _ in range(90)
    ]
    roots = find_connected_components(
        spark.createDataFrame(edges, EDGE_SCHEMA), Workspace(spark), edges_per_task=50
    )
    expected = [
        (node, root) for node, root in smallest_reached(edges).items() if node != root
    ]
    assert sorted(map(tuple, roots.collect())) == sorted(expected)
