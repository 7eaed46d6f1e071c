"""Filter documents with two fixed rules and an isolation forest over their text statistics.

The rules reject texts that are too short or too repetitive. The forest detects other low-quality
texts as outliers, without needing a rule for each kind: it learns the corpus distribution, and
labelled rows are only used to choose the anomaly threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlake.llm.frames import with_computed_columns
from flowlake.llm.isolation_forest import IsolationForest
from flowlake.llm.supervision import (
    find_best_threshold,
    sample_by_hash,
    label_histogram,
    clean_labels,
)
from flowlake.llm.text_statistics import (
    COUNT_COLUMNS,
    COUNTS_SCHEMA,
    compute_ratios,
    text_counts,
)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Labelled rows are grouped by anomaly score at this precision, which bounds the number of groups.
_ANOMALY_DECIMALS = 4


@dataclass(frozen=True)
class QualityRules:
    forest: IsolationForest
    max_anomaly: float


def with_rule_statistics(docs: DataFrame) -> DataFrame:
    """Add `COUNT_COLUMNS` for each full `text`, and `base_failed` (true if a fixed rule fails).

    A null or empty text has zero counts and fails. Rows are processed independently, and existing
    columns are preserved unless an added column has the same name.
    """
    return with_computed_columns(docs, text_counts, COUNTS_SCHEMA).withColumn(
        "base_failed", _fails_base_rules()
    )


def fit_rules(
    stats_df: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    n_trees: int = 200,
    rows_per_tree: int = 256,
) -> QualityRules:
    """Fit the forest on the output of `with_rule_statistics`. Persist it first; it is read twice.

    Each tree samples `rows_per_tree` rows; larger samples let similar anomalies mask each other.
    The threshold minimises misclassifications over all labelled rows that pass the fixed rules
    (1 is good, 0 is bad). If none of those rows is labelled bad, the forest rejects nothing.
    """
    sample = sample_by_hash(
        stats_df.select("doc_id", *COUNT_COLUMNS), n_trees * rows_per_tree
    ).toArrow()
    features = compute_ratios({name: sample[name].to_numpy() for name in COUNT_COLUMNS})
    forest = IsolationForest(features, n_trees, rows_per_tree)

    passing_df = stats_df.filter("NOT base_failed").select("doc_id", *COUNT_COLUMNS)
    labels = clean_labels(labels, label_col)
    scores, bad_counts, good_counts = label_histogram(
        passing_df, _anomaly_score(forest), labels, _ANOMALY_DECIMALS
    )
    return QualityRules(forest, find_best_threshold(scores, good_counts, bad_counts))


def apply_rules(stats_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Add `anomaly` (0 to 1) and `kept` to the output of `with_rule_statistics`.

    Identical texts get the same result.
    """
    return stats_df.withColumn("anomaly", _anomaly_score(rules.forest)).withColumn(
        "kept", _passes_rules(rules)
    )


def evaluate_documents(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Combine `with_rule_statistics` and `apply_rules`, using a single Python worker per task."""

    def score_batch(texts):
        counts = text_counts(texts)
        return counts | {"anomaly": rules.forest.anomaly(compute_ratios(counts))}

    scored = with_computed_columns(
        docs, score_batch, f"{COUNTS_SCHEMA}, anomaly double"
    )
    return scored.withColumn("base_failed", _fails_base_rules()).withColumn(
        "kept", _passes_rules(rules)
    )


def _fails_base_rules() -> Column:
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return (F.col("n_words") < MIN_WORDS) | is_repetitive


def _passes_rules(rules: QualityRules) -> Column:
    return ~F.col("base_failed") & (F.col("anomaly") < rules.max_anomaly)


def _anomaly_score(forest: IsolationForest) -> Column:
    @F.arrow_udf("double")
    def score_anomalies(counts: pa.Array) -> pa.Array:
        features = compute_ratios(
            {name: counts.field(name).to_numpy() for name in COUNT_COLUMNS}
        )
        return pa.array(forest.anomaly(features))

    return score_anomalies(F.struct(*COUNT_COLUMNS))
