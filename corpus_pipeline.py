"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes `(spark, docs, data_dir)` and processes the previous stage's output. All but the
last return only the columns of `documents`. Labelled examples are read from `data_dir`. Empty
input produces empty output; other edge cases are documented on each stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlake.llm.frames import Workspace
from flowlake.llm.jaccard import find_near_duplicate_groups
from flowlake.llm.packing import pack_documents
from flowlake.llm.quality_rules import (
    fit_rules,
    evaluate_documents,
    with_rule_statistics,
)
from flowlake.llm.queries import read_table
from flowlake.llm.substrings import remove_duplicate_passages
from flowlake.llm.toxicity import fit_toxicity, score_toxicity
from flowlake.session import build_session

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by the rules or the forest model, including null and empty texts."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    # Computing the statistics twice is cheaper than persisting or shuffling the text.
    with Workspace(spark) as workspace:
        statistics = workspace.stage(with_rule_statistics(docs).drop("text"))
        rules = fit_rules(statistics, read_table(spark, data_dir, "labels"))
    return evaluate_documents(docs, rules).filter("kept").select(*DOCUMENT_COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on `data_dir`. Null text is treated as empty."""
    examples, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scores = score_toxicity(
        docs.select(*DOCUMENT_COLUMNS), fit_toxicity(examples, labels)
    )
    return scores.filter("predicted = 0").select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each near-duplicate group.

    Ties are broken by the remaining columns, ascending. Rows with a null ID or no words are never
    grouped with other documents and are retained.
    """
    groups = find_near_duplicate_groups(docs)
    duplicate_ids = groups.filter("doc_id != component_id").select("doc_id").distinct()
    docs = docs.select(*DOCUMENT_COLUMNS)
    id_window = Window.partitionBy("doc_id").orderBy(
        *map(F.asc_nulls_last, DOCUMENT_COLUMNS[1:])
    )
    ranked = docs.filter("doc_id IS NOT NULL").withColumn(
        "copy", F.row_number().over(id_window)
    )
    deduplicated = (
        ranked.filter("copy = 1").drop("copy").join(duplicate_ids, "doc_id", "anti")
    )
    return deduplicated.unionByName(docs.filter("doc_id IS NULL"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove repeats of earlier passages and drop documents whose words are all removed."""
    deduplicated = remove_duplicate_passages(docs.select(*DOCUMENT_COLUMNS))
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    retained = deduplicated.filter("n_removed = 0 OR n_removed < n_words")
    return retained.withColumn("n_chars", length).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all documents into sequences, chunking long ones; see `pack_documents`."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir`, materialising each result as Parquet."""
    docs = read_table(spark, data_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage_fn in filter_stages:
            docs = workspace.stage(stage_fn(spark, docs, data_dir))
        return Workspace(spark).stage(final_stage(spark, docs, data_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
