"""Test that the quality and toxicity models classify held-out documents correctly."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from flowlake.llm.isolation_forest import IsolationForest
from flowlake.llm.quality_ranker import (
    fit_pairwise_weights,
    fit_ranker,
    fit_ranker_to_pairs,
    score_quality,
)
from flowlake.llm.quality_rules import apply_rules, fit_rules, with_rule_statistics
from flowlake.llm.supervision import find_best_threshold, sigmoid
from flowlake.llm.toxicity import ClassModels, fit_toxicity, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    insulting,
    junk,
    generate_words,
)

CONFLICTING_COLUMNS = (
    "score",
    "predicted",
    "label",
    "size",
    "n_words",
    "kept",
    "anomaly",
    "features",
    "a.b",
)
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 5_000),
    (None, "no id"),
    (6_000, "twice"),
    (6_000, "twice"),
]
COUNT, LABELLED = 800, 500


def is_positive(doc_id: int) -> bool:
    return doc_id % 9 == 0


def make_corpus(spark, make_positive_text):
    rng = random.Random(1)
    lengths = [rng.randint(30, 400) for _ in range(COUNT)]
    texts = [
        (
            make_positive_text(rng, length)
            if is_positive(id_)
            else " ".join(generate_words(rng, length))
        )
        for id_, length in enumerate(lengths)
    ]
    return make_documents_df(
        spark, [*enumerate(texts), *EDGE_CASE_ROWS], *CONFLICTING_COLUMNS
    )


@pytest.fixture
def labels(spark):
    rows = [
        (id_, int(not is_positive(id_)), int(is_positive(id_)))
        for id_ in range(LABELLED)
    ]
    edge_cases = [
        rows[0],
        (None, 1, 1),
        (LABELLED, None, None),
        (LABELLED + 1, 7, 7),
        (-1, 0, 0),
    ]
    return spark.createDataFrame(
        rows + edge_cases, "doc_id long, quality int, toxic int"
    )


def held_out_accuracy(rows, predicts_positive) -> float:
    assert len(rows) == COUNT + len(EDGE_CASE_ROWS)
    held_out = [row for row in rows if row.doc_id in range(LABELLED, COUNT)]
    return np.mean(
        [predicts_positive(row) == is_positive(row.doc_id) for row in held_out]
    )


def test_pairwise_fit_recovers_true_weights():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    left, right = rng.normal(size=(2, 20_000, 3))
    left_wins = (rng.random(len(left)) < sigmoid((left - right) @ weights))[:, None]
    winners = np.where(left_wins, left, right)
    losers = np.where(left_wins, right, left)
    assert fit_pairwise_weights(winners, losers, ridge=1e-6) == pytest.approx(
        weights, abs=0.1
    )


def test_quality_ranker(spark, labels):
    docs = make_corpus(spark, junk)
    ranker = fit_ranker(docs, labels, max_examples=400)
    rows = score_quality(docs, ranker).collect()
    assert held_out_accuracy(rows, lambda row: not row.predicted) >= 0.99
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    strict_rows = score_quality(docs, ranker, reject_share=0.4).collect()
    assert np.mean([row.predicted for row in strict_rows]) == pytest.approx(
        0.6, abs=0.01
    )


def test_quality_ranker_trains_on_explicit_pairs(spark):
    docs = make_corpus(spark, junk)
    pairs = [(id_ + 1, id_) for id_ in range(LABELLED) if is_positive(id_)]
    pairs = spark.createDataFrame(
        [*pairs, (1, None), (-5, 2)], "winner_id long, loser_id long"
    )
    rows = score_quality(
        docs, fit_ranker_to_pairs(docs, pairs), reject_share=1 / 9
    ).collect()
    assert held_out_accuracy(rows, lambda row: not row.predicted) >= 0.98


def test_quality_threshold_minimises_errors_over_all_labels(spark):
    rng = random.Random(3)
    lengths = [rng.randint(30, 200) for _ in range(COUNT)]
    is_good = np.array([length + rng.gauss(0, 30) > 100 for length in lengths])
    docs = make_documents_df(
        spark,
        [(id_, " ".join(generate_words(rng, n))) for id_, n in enumerate(lengths)],
    )
    noisy_labels = spark.createDataFrame(
        enumerate(map(int, is_good)), "doc_id long, quality int"
    )
    ranker = fit_ranker(docs, noisy_labels, max_examples=30)
    strengths = np.round(
        [row.strength for row in sorted(score_quality(docs, ranker).collect())], 2
    )
    errors = [
        np.sum((strengths >= threshold) != is_good)
        for threshold in [ranker.label_cut, *strengths]
    ]
    assert errors[0] == min(errors)


def test_quality_rules(spark, labels):
    statistics = with_rule_statistics(make_corpus(spark, junk))
    rows = apply_rules(statistics, fit_rules(statistics, labels)).collect()
    assert held_out_accuracy(rows, lambda row: not row.kept) >= 0.99
    assert sum(not (row.kept or row.base_failed) for row in rows) > COUNT / 20
    assert all(
        row.base_failed and not row.kept
        for row in rows
        if row.doc_id not in range(COUNT)
    )


def test_isolation_forest_scores_outliers_higher():
    rows = np.random.default_rng(0).normal(size=(2_000, 3))
    inlier_score, outlier_score = IsolationForest(rows, 100, 256).anomaly(
        np.array([[0.0, 0, 0], [5, -5, 5]])
    )
    assert inlier_score < 0.45 < 0.65 < outlier_score
    assert IsolationForest(np.ones((9, 2)), 5, 256).anomaly(
        np.ones((1, 2))
    ) == pytest.approx(0.5)


def test_toxicity(spark, labels):
    docs = make_corpus(spark, insulting)
    rows = score_toxicity(docs, fit_toxicity(docs, labels, max_bytes=500_000)).collect()
    assert held_out_accuracy(rows, lambda row: row.predicted) >= 0.99
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert not any(row.predicted for row in rows if row.doc_id not in range(COUNT))


def test_toxicity_threshold_uses_labelled_texts_too_long_for_training(spark):
    rng = random.Random(4)
    toxic = [insulting(rng, 100) for _ in range(60)]
    non_toxic = [" ".join(generate_words(rng, 100)) for _ in range(60)]
    # Long texts that quote a toxic passage are labelled as non-toxic.
    long_texts = [
        " ".join([insulting(rng, 3_600), *generate_words(rng, 900)]) for _ in range(40)
    ]
    docs = make_documents_df(spark, list(enumerate(toxic + non_toxic + long_texts)))
    train_labels = docs.selectExpr("doc_id", "int(doc_id < 60) AS toxic")
    assert min(len(text.encode()) for text in long_texts) > 25_000
    rows = score_toxicity(
        docs, fit_toxicity(docs, train_labels, max_bytes=50_000)
    ).collect()
    assert np.mean([row.predicted == (row.doc_id < 60) for row in rows]) >= 0.95


def test_toxicity_with_too_few_examples_for_a_holdout(spark):
    rng = random.Random(5)
    # "grobnik" is a made-up insult.
    texts = [
        generate_words(rng, 80) + ["grobnik"] * 4 * (id_ % 25 == 0)
        for id_ in range(150)
    ]
    docs = make_documents_df(spark, list(enumerate(map(" ".join, texts))))
    train_labels = docs.filter("doc_id < 75").selectExpr(
        "doc_id", "int(doc_id % 25 = 0) AS toxic"
    )
    flagged = score_toxicity(docs, fit_toxicity(docs, train_labels)).filter(
        "predicted = 1"
    )
    assert sorted(row.doc_id for row in flagged.collect()) == list(range(0, 150, 25))


def test_class_model_probabilities_sum_to_one():
    rng = random.Random(2)
    is_toxic = np.arange(80) % 2 == 0
    texts = [
        " ".join(rng.choices("abcx" if toxic else "abcd", k=6)) for toxic in is_toxic
    ]
    models = ClassModels(pa.array(texts), is_toxic)
    for context in ("a", "x", "new"):
        # In the last case, the context is followed by the end-of-text token.
        continuations = pa.array(
            [f"{context} {word}" for word in [*"abcdx", "new", ""]]
        )
        next_token_log_probs = models.token_logs(continuations)[0][:, 1::3]
        assert np.exp(next_token_log_probs).sum(axis=1) == pytest.approx([1, 1])


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_empty_or_unlabelled_table(spark, labels, rows):
    docs = make_documents_df(spark, rows)
    statistics = with_rule_statistics(make_documents_df(spark, rows))
    for scores in (
        score_quality(docs, fit_ranker(docs, labels)),
        score_toxicity(docs, fit_toxicity(docs, labels)),
    ):
        assert [row.predicted for row in scores.collect()] == [0] * len(rows)
    rules = fit_rules(statistics, labels)
    assert rules.max_anomaly == np.inf
    assert len(apply_rules(statistics, rules).collect()) == len(rows)


def test_best_threshold_is_midpoint_between_classes():
    values = np.array([1.0, 2, 2, 6, 7])
    targets = np.array([0, 0, 0, 1, 1])
    assert find_best_threshold(values, 1 - targets, targets) == 4
    assert find_best_threshold(values, np.ones(5), np.zeros(5)) == np.inf
    assert find_best_threshold(values, np.zeros(5), np.ones(5)) == -np.inf
