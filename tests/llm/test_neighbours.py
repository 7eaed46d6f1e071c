"""Test that multi-index search has high recall against brute force and returns exact scores."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlake.llm.neighbours import MultiIndex, Quantiser

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(
    matrix: np.ndarray, query_ids, k: int
) -> list[tuple[int, int, int]]:
    neighbours = []
    for query_id in query_ids:
        order = np.argsort(-(matrix * matrix[query_id]).sum(axis=1), kind="stable")
        neighbours += [
            (query_id, rank, id_)
            for rank, id_ in enumerate(order[order != query_id][:k], 1)
        ]
    return neighbours


def test_cells_are_sorted_by_summed_distance():
    rng = np.random.default_rng(0)
    codebook_a = rng.normal(size=(5, 2))
    codebook_b = rng.normal(size=(7, 3))
    query = rng.normal(size=5)
    distances = -np.add.outer(codebook_a @ query[:2], codebook_b @ query[2:]).ravel()
    assert (
        list(Quantiser(codebook_a, codebook_b).cells_by_distance(query))
        == np.argsort(distances).tolist()
    )


def test_partial_scan_reaches_target_recall_on_clustered_vectors(spark):
    rng = np.random.default_rng(1)
    matrix = rng.choice(rng.normal(size=(40, 16)), 4_000) + 0.3 * rng.normal(
        size=(4_000, 16)
    )
    vectors = spark.createDataFrame(enumerate(matrix.tolist()), VECTOR_SCHEMA)
    index = MultiIndex(vectors, k=10, sample_rows=2_000)
    queries = vectors.filter("vec_id % 20 = 0")
    calibration = index.calibrate(queries, sample_rows=80)
    assert calibration.recall >= 0.96
    assert calibration.entries < len(matrix) / 4

    actual = index.search(queries, calibration.entries, shard_entries=300).collect()
    expected = {
        (query_id, id_)
        for query_id, _, id_ in brute_force_neighbours(matrix, range(0, 4_000, 20), 10)
    }
    assert len(actual) == len(expected)
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.9 * len(
        expected
    )
    expected_scores = [matrix[row.query_id] @ matrix[row.vec_id] for row in actual]
    assert [row.score for row in actual] == pytest.approx(expected_scores, rel=1e-12)


def test_exhaustive_search_is_exact_with_ties_and_duplicates(spark):
    matrix = np.random.default_rng(2).integers(1, 4, (600, 5)).astype(float)
    matrix[::3] = [3, 3, 1, 3, 2]
    vectors = spark.createDataFrame(enumerate(matrix.tolist()), VECTOR_SCHEMA)
    actual = MultiIndex(vectors).search(
        vectors.filter("vec_id % 10 = 0"), 600, shard_entries=16
    )
    assert sorted(row[:3] for row in actual.collect()) == brute_force_neighbours(
        matrix, range(0, 600, 10), 20
    )


def test_edge_case_rows_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, [0.0, -1.0, 5.0]),
        (None, [1.0, 1.0]),
    ]
    vectors = spark.createDataFrame(
        rows + list(enumerate(invalid_vectors, 10)), VECTOR_SCHEMA
    )
    vectors = vectors.withColumns(
        {name: F.lit("other") for name in ("cell", "rank", "score")}
    )
    assert sorted(map(tuple, MultiIndex(vectors).search(vectors).collect())) == [
        (1, 1, 2, 3.0),
        (1, 2, 3, -2.0),
        (2, 1, 1, 3.0),
        (2, 2, 3, 0.0),
        (3, 1, 2, 0.0),
        (3, 2, 1, -2.0),
    ]


def test_empty_index_and_no_queries(spark):
    empty_df, single_row_df = (
        spark.createDataFrame(rows, VECTOR_SCHEMA) for rows in ([], [(1, [1.0])])
    )
    assert MultiIndex(empty_df).search(single_row_df).collect() == []
    assert MultiIndex(single_row_df).search(empty_df).collect() == []
