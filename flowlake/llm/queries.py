"""Queries that run each operator on a directory of tables, as functions of `(spark, data_dir)`.

The directory contains the `documents`, `labels` and `embeddings` tables as Parquet. Where an
operator's output is large, the query returns a digest of it instead.
"""

from __future__ import annotations

import hashlib
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowlake.lake.scratch import stage
from flowlake.llm.bpe import Tokenizer, read_ranks
from flowlake.llm.chat import format_conversations, parse, iter_rows, unescape
from flowlake.llm.jaccard import find_near_duplicate_groups
from flowlake.llm.language_model import score_documents
from flowlake.llm.neighbours import MultiIndex
from flowlake.llm.packing import pack_documents
from flowlake.llm.quality_ranker import fit_ranker, score_quality
from flowlake.llm.quality_rules import apply_rules, fit_rules, with_rule_statistics
from flowlake.llm.substrings import remove_duplicate_passages
from flowlake.llm.supervision import in_fold
from flowlake.llm.toxicity import fit_toxicity, score_toxicity
from flowlake.operators.partitioning import repartition_if_small
from flowlake.sources.inputs import input_path

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"), "doc_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability, holding out a third of the labels for evaluation."""
    docs = _read_documents(spark, data_dir)
    is_held_out = in_fold(3, 1)
    ranker = fit_ranker(docs, read_table(spark, data_dir, "labels").where(~is_held_out))
    scores = score_quality(docs, ranker)
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "strength"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, holding out a fifth of the labels for evaluation."""
    docs = _read_documents(spark, data_dir)
    is_held_out = in_fold(5, 0)
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    scores = score_toxicity(docs, model)
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "margin"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the quality rules."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    statistics = stage(with_rule_statistics(docs).drop("text"))
    results = apply_rules(
        statistics, fit_rules(statistics, read_table(spark, data_dir, "labels"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select("doc_id", *count_columns, "base_failed", "kept", "anomaly")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's word counts and a digest of the remaining text."""
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return remove_duplicate_passages(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its group of exact and near duplicates."""
    return find_near_duplicate_groups(_read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 6/7 of the corpus."""
    scores = score_documents(
        _read_documents(spark, data_dir), is_training=~in_fold(7, 2)
    )
    metric_columns = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    return scores.select(
        "doc_id", (~F.col("is_training")).alias("held_out"), *metric_columns
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    return pack_documents(_read_documents(spark, data_dir))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer = Tokenizer(spark, read_ranks(RANKS_FILE, tokenizer_dir))
    return tokenizer.round_trip(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).drop("text")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each one whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return MultiIndex(vectors, k=20).search(vectors.where("vec_id % 20 = 0"))


def conversation_digests(events: DataFrame) -> DataFrame:
    """Format the conversations in an event log, then hash each one's parsed turns and loss spans.

    Hashing is sequential, so each conversation's parts are streamed through it in order.
    """
    schema = StructType.fromDDL(
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
        " formatted_chars long"
    )
    row_type = pa.struct(to_arrow_schema(schema))

    def digest_partition(batches):
        conversations = groupby(iter_rows(batches), itemgetter("conv_id"))
        rows = (_conversation_digest(*conversation) for conversation in conversations)
        while batch_rows := list(islice(rows, 4096)):
            yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, row_type))

    parts = format_conversations(events).repartition("conv_id")
    return parts.sortWithinPartitions("conv_id", "part", "piece").mapInArrow(
        digest_partition, schema
    )


def _conversation_digest(conv_id: int | None, parts) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in parse(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["stop"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
