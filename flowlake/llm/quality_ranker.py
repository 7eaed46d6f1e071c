"""A Bradley-Terry quality classifier trained on pairwise comparisons.

Each document's strength is a weighted sum of its text features. The probability that one document
is preferred to another is the logistic function of their strength difference, so the weights
minimise the logistic loss on the feature differences of preference pairs. Strengths only define a
ranking; a corpus-wide quantile of them provides the decision threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlake.lake.scratch import stage
from flowlake.llm.arrays import build_list_column
from flowlake.llm.frames import with_computed_columns
from flowlake.llm.supervision import (
    find_best_threshold,
    sample_by_hash,
    label_histogram,
    sigmoid,
    clean_labels,
)
from flowlake.llm.text_statistics import compute_ratios, text_counts

# Quantiles are computed from a histogram of all strengths, with a bounded number of bins.
_STEPS_PER_UNIT = 256
_MAX_STRENGTH = 200.0
_STRENGTH_DECIMALS = 2
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class Ranker:
    weights: np.ndarray
    # The strength threshold that best separates all labelled rows.
    label_cut: float

    def strengths(self, features: np.ndarray) -> np.ndarray:
        return np.clip(
            (features * self.weights).sum(axis=1), -_MAX_STRENGTH, _MAX_STRENGTH
        )


def fit_ranker(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 20_000,
    pairs_per_example: int = 8,
) -> Ranker:
    """Fit a ranker on random pairs in which a document labelled 1 is preferred to one labelled 0.

    Weights are fitted on at most `max_examples` labelled documents, whose features are collected
    while their texts stay on the executors. The threshold is fitted on all labelled rows. If either
    class is missing there are no pairs, and all documents get the same strength.
    """
    labels = clean_labels(labels, label_col)
    labelled = labels.join(docs.select("doc_id"), "doc_id", "semi")
    examples, features = _collect_examples(
        docs, sample_by_hash(labelled, max_examples), max_examples
    )
    targets = examples["label"].to_numpy()
    weights = np.zeros(features.shape[1])
    positives = features[targets == 1]
    negatives = features[targets == 0]
    if len(positives) and len(negatives):
        rng = np.random.default_rng(0)
        n_pairs = pairs_per_example * len(features)
        weights = fit_pairwise_weights(
            rng.choice(positives, n_pairs), rng.choice(negatives, n_pairs)
        )
    scored = _compute_strengths(docs, Ranker(weights, 0))
    histogram = label_histogram(scored, F.col("strength"), labels, _STRENGTH_DECIMALS)
    return Ranker(weights, find_best_threshold(*histogram))


def fit_ranker_to_pairs(
    docs: DataFrame, pairs: DataFrame, max_pairs: int = 10_000
) -> Ranker:
    """Fit a ranker on at most `max_pairs` preference pairs of `winner_id` and `loser_id`.

    Pairs with an unknown id are ignored. Comparisons don't define a decision threshold, so this
    ranker rejects nothing unless `reject_share` is passed to `score_quality`.
    """
    pairs = sample_by_hash(pairs.select("winner_id", "loser_id").dropna(), max_pairs)
    doc_ids = pairs.select(
        F.explode(F.array(*pairs.columns)).alias("doc_id")
    ).distinct()
    examples, features = _collect_examples(docs, doc_ids, 2 * max_pairs)
    indices = [pc.index_in(ids, examples["doc_id"]) for ids in pairs.toArrow().columns]
    winners, losers = pa.table(indices, names=pairs.columns).drop_null().columns
    if not len(winners):
        return Ranker(np.zeros(features.shape[1]), -np.inf)
    return Ranker(fit_pairwise_weights(features[winners], features[losers]), -np.inf)


def _collect_examples(
    docs: DataFrame, sample: DataFrame, max_rows: int
) -> tuple[pa.Table, np.ndarray]:
    """Collect `sample`, which has at most `max_rows` rows, and the feature matrix of its texts."""

    def featurise(texts):
        matrix = _extract_features(texts)
        return {
            "features": build_list_column(
                matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1)
            )
        }

    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    examples = with_computed_columns(texts, featurise, "features array<double>").drop(
        "text"
    )
    # Reapply the limit, as duplicate ids can fan out the join.
    examples = sample_by_hash(examples, max_rows).toArrow()
    n_features = _extract_features(pa.array([""])).shape[1]
    return examples, examples["features"].combine_chunks().flatten().to_numpy().reshape(
        -1, n_features
    )


def fit_pairwise_weights(
    winners: np.ndarray, losers: np.ndarray, ridge: float = 1e-3
) -> np.ndarray:
    """Fit L2-regularised Bradley-Terry weights on row-aligned `winners` and `losers` features."""
    # Clamp the scale to avoid amplifying near-constant features.
    scale = np.maximum(np.sqrt(np.mean((winners - losers) ** 2, axis=0)), 0.05)
    differences = (winners - losers) / scale
    weights = np.zeros(differences.shape[1])
    for _ in range(_NEWTON_STEPS):
        error_probs = sigmoid(-differences @ weights)
        gradient = ridge * weights - error_probs @ differences / len(error_probs)
        hessian = (
            (differences.T * (error_probs * (1 - error_probs)))
            @ differences
            / len(error_probs)
        )
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return weights / scale


def score_quality(
    docs: DataFrame, ranker: Ranker, reject_share: float | None = None
) -> DataFrame:
    """Score each row's full `text`, and reject the lowest-scoring `reject_share` of all rows.

    The default is the fraction that best matches the ranker's labels. Returns `doc_id`,
    `strength`, `score` (the probability of being preferred to a document at the threshold) and
    `predicted` (1 if `score` is at least 0.5).

    Rows with equal strength get the same prediction. A null text is treated as empty. Each row is
    scored separately, even if its id is null or duplicated. Other columns are ignored. A ranker
    trained on a single class always predicts that class, and one trained on no labels predicts 0.
    """
    scored = stage(_compute_strengths(docs, ranker))
    bins = scored.groupBy(
        F.floor(F.col("strength") * _STEPS_PER_UNIT).alias("step")
    ).count()
    bins = bins.toArrow().sort_by("step")
    centres = (bins["step"].to_numpy() + 0.5) / _STEPS_PER_UNIT
    cdf = np.append(0, np.cumsum(bins["count"]) / max(1, np.sum(bins["count"])))
    if reject_share is None:
        reject_share = cdf[np.searchsorted(centres, ranker.label_cut)]

    # The threshold is the midpoint between the last rejected bin and the first accepted one.
    padded_centres = (
        np.concatenate([centres[:1] - 2, centres, centres[-1:] + 2])
        if len(bins)
        else [0, 0]
    )
    cutoff_idx = np.argmin(np.abs(cdf - reject_share))
    threshold = float(padded_centres[cutoff_idx] + padded_centres[cutoff_idx + 1]) / 2
    score = 1 / (1 + F.exp(threshold - F.col("strength")))
    return scored.withColumns({"score": score, "predicted": (score >= 0.5).cast("int")})


def _compute_strengths(docs: DataFrame, ranker: Ranker) -> DataFrame:
    def score_batch(texts):
        return {"strength": ranker.strengths(_extract_features(texts))}

    return with_computed_columns(
        docs.select("doc_id", "text"), score_batch, "strength double"
    ).drop("text")


def _extract_features(texts: pa.Array) -> np.ndarray:
    counts = text_counts(texts)
    return np.column_stack(
        [compute_ratios(counts), np.log1p(counts["n_words"]), counts["n_words"] == 0]
    )
