"""Test the predefined queries on the sample tables."""

from __future__ import annotations

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from flowlake.llm import queries, statements
from flowlake.llm.bpe import read_ranks
from tests.llm.corpora import split_words
from tests.llm.test_bpe import make_tiktoken_encoding
from tests.llm.test_neighbours import brute_force_neighbours
from tests.support.tables import assert_same_rows


@pytest.fixture
def folder(dataset):
    return dataset("sf0.01")


def read_column_by_id(folder: str, table: str, column: str) -> dict:
    arrow_table = pq.read_table(f"{folder}/{table}.parquet")
    return dict(
        zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist(), strict=True)
    )


@pytest.fixture
def texts(folder):
    return read_column_by_id(folder, "documents", "text")


def sha256(content) -> str:
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize(
    ("query", "column", "folds", "remainder", "least"),
    [
        (queries.quality_scores, "quality", 3, 1, 0.98),
        (queries.toxicity_scores, "toxic", 5, 0, 0.9),
    ],
)
def test_held_out_accuracy(
    spark, folder, texts, query, column, folds, remainder, least
):
    rows = query(spark, folder).collect()
    labels = read_column_by_id(folder, "labels", column)
    held_out = {
        id_: zlib.crc32(str(id_).encode()) % folds == remainder for id_ in texts
    }
    assert {row.doc_id: row.held_out for row in rows} == held_out
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) >= least


def test_isolation_forest_matches_quality_labels(spark, folder):
    labels = read_column_by_id(folder, "labels", "quality")
    rows = queries.rule_verdicts(spark, folder).filter("NOT base_failed").collect()
    assert (
        np.mean(
            [row.kept == labels[row.doc_id] for row in rows if row.doc_id in labels]
        )
        > 0.99
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.repeated_passages, statements.REPEATED_PASSAGES_SQL),
        (queries.near_duplicates, statements.NEAR_DUPLICATES_SQL),
    ],
    ids=["repeated_passages", "near_duplicates"],
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        expected = conn.sql(statement).df().to_dict("records")
    assert_same_rows(query(spark, folder), expected)


def test_token_round_trip(spark, folder, texts):
    encode = make_tiktoken_encoding(read_ranks(queries.RANKS_FILE)).encode_ordinary
    expected = []
    for id_, text in texts.items():
        token_ids = np.array(encode(text), "<u4")
        expected.append((id_, len(token_ids), sha256(token_ids), sha256(text.encode())))
    assert sorted(
        map(tuple, queries.token_round_trip(spark, folder).collect())
    ) == sorted(expected)


def test_language_model_outperforms_unigram_baseline_on_held_out_texts(spark, folder):
    rows = queries.language_model_scores(spark, folder).filter("held_out").collect()
    assert 0 > sum(row.score for row in rows) > sum(row.base_score for row in rows)


def test_packed_sequences_are_nearly_full(spark, folder, texts):
    bins = (
        queries.packed_sequences(spark, folder)
        .groupBy("bin_id")
        .sum("n_tokens")
        .collect()
    )
    total_words = sum(len(split_words(text)) for text in texts.values())
    assert (
        sum(n_tokens for _, n_tokens in bins) == total_words > 0.98 * 1024 * len(bins)
    )


def test_nearest_neighbours_reach_target_recall(spark, folder):
    vectors = read_column_by_id(folder, "embeddings", "embedding")
    matrix = np.array([vectors[id_] for id_ in range(len(vectors))])
    expected = {
        (query_id, id_)
        for query_id, _, id_ in brute_force_neighbours(
            matrix, range(0, len(matrix), 20), 20
        )
    }
    actual = set(
        queries.nearest_neighbours(spark, folder).select("query_id", "vec_id").collect()
    )
    assert len(actual) == len(expected)
    assert len(actual & expected) >= 0.9 * len(expected)
