"""Test that the pipeline removes exactly the bad content injected into a synthetic corpus."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, run
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    insulting,
    junk,
    generate_words,
    split_words,
)

CLEAN_DOCUMENTS = [
    generate_words(random.Random(seed), 80 + seed * 4) for seed in range(300)
]


def table(spark, rows, *conflicting_columns):
    source = F.expr("nullif(string(doc_id % 7), '0')")
    metadata_columns = {
        "lang": F.lit(None).cast("string"),
        "source": source,
        "n_chars": F.length("text"),
    }
    return make_documents_df(spark, rows, *conflicting_columns).withColumns(
        metadata_columns
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(1)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [(id_, " ".join(words)) for id_, words in enumerate(CLEAN_DOCUMENTS)]
    rows[200] = (200, " ".join(CLEAN_DOCUMENTS[200] + CLEAN_DOCUMENTS[100][:60]))
    rows += [(id_, junk(rng, 200)) for id_ in range(1_000, 1_030)]
    rows += [(id_, insulting(rng, 200)) for id_ in range(2_000, 2_060)]
    rows += [
        (3_000, rows[5][1]),
        (3_001, " ".join(apply_random_edits(rng, CLEAN_DOCUMENTS[50], 3))),
        rows[9],
    ]
    rows += enumerate(EDGE_CASE_TEXTS, 4_000)
    table(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [
        (id_, int(id_ // 1_000 != 1), int(id_ // 1_000 == 2)) for id_, _ in rows[:390:2]
    ]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_packs_only_clean_text(spark, folder):
    words_by_doc = defaultdict(list)
    for chunk in run(spark, folder).orderBy("piece").collect():
        words_by_doc[chunk.doc_id] += split_words(chunk.text)
    assert words_by_doc == dict(enumerate(CLEAN_DOCUMENTS))


# Expected output IDs of each stage for the edge-case rows below; -1 represents null.
LEFT = [[-1, 1, 1], [-1, 1, 1, 2, 3], [-1, 1, 2, 3], [-1, 1, 2, 3], [-1, 1, 1, 2, 3]]


@pytest.mark.parametrize("number", range(len(STAGES)), ids=[name for name, _ in STAGES])
def test_stage_handles_edge_case_rows_and_empty_table(spark, folder, number):
    first_text, second_text = (" ".join(words) for words in CLEAN_DOCUMENTS[:2])
    rows = [(1, first_text), (1, first_text), (None, second_text), (2, None), (3, "")]
    docs = table(
        spark, rows, "kept", "predicted", "component_id", "copy", "n_removed", "bin_id"
    )
    _, stage = STAGES[number]
    result = stage(spark, docs, folder)
    assert sorted(row.doc_id or -1 for row in result.collect()) == LEFT[number]
    assert number == len(STAGES) - 1 or tuple(result.columns) == DOCUMENT_COLUMNS
    assert stage(spark, table(spark, []), folder).collect() == []
