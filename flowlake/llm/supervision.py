"""Helpers for sampling labelled examples and calibrating scores against them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a row is in `fold`, based on the CRC-32 of its `doc_id`; false for null ids."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def clean_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one `label` per `doc_id`, ignoring values other than 0 and 1. Conflicts resolve to 1."""
    valid_labels = labels.filter(F.col("doc_id").isNotNull() & F.col(column).isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.max(column).cast("int").alias("label"))


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows by hash, so the result is independent of partitioning."""
    return df.orderBy(F.xxhash64(*df.columns), *df.columns).limit(max_rows)


def label_histogram(
    df: DataFrame, value: Column, labels: DataFrame, decimals: int
) -> tuple[np.ndarray, ...]:
    """Return the bins of `value` and the number of rows labelled 0 and 1 in each.

    `labels` is the output of `clean_labels`, and every labelled row is counted. `value` must have
    a bounded range, so that rounding it to `decimals` places bounds the size of the result.
    """
    grouped = df.join(labels, "doc_id").groupBy(F.round(value, decimals).alias("level"))
    histogram = grouped.agg(*(F.count_if(F.col("label") == label) for label in (0, 1)))
    return tuple(
        column.to_numpy() for column in histogram.toArrow().sort_by("level").columns
    )


def find_best_threshold(
    values: np.ndarray, negative_weights: np.ndarray, positive_weights: np.ndarray
) -> float:
    """Return the threshold that minimizes the weighted classification error.

    Values at or above the threshold are classified as positive. Ties are broken by taking the
    midpoint of the widest gap. The threshold is infinite if predicting a single class is best, and
    is `+inf` (all negative) for empty input.
    """
    unique_values, inverse = np.unique(values, return_inverse=True)
    errors = np.append(
        0,
        np.cumsum(
            np.bincount(
                inverse, positive_weights - negative_weights, len(unique_values)
            )
        ),
    )
    best_splits = np.flatnonzero(errors <= errors.min() + 1e-9)
    inner_splits = best_splits[(best_splits > 0) & (best_splits < len(unique_values))]
    if not len(inner_splits):
        return np.inf if best_splits[-1] == len(unique_values) else -np.inf
    split = inner_splits[
        np.argmax(unique_values[inner_splits] - unique_values[inner_splits - 1])
    ]
    return float(unique_values[split - 1] + unique_values[split]) / 2


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
