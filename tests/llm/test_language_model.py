"""Test the n-gram automaton against a reference implementation of the smoothing formula."""

from __future__ import annotations

import random
from collections import Counter
from math import log10

import pytest
from pyspark.sql import functions as F

from flowlake.llm.language_model import score_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    split_words,
)

START, END = " start", " end"


def get_ngrams(text, n):
    tokens = [START] * (n - 1) + split_words(text, lower=True) + [END]
    return [tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)]


class ReferenceModel:
    def __init__(self, texts, order):
        self.counts = Counter(
            ngram for text in texts for ngram in get_ngrams(text, order)
        )
        self.totals = Counter(ngram[:-1] for ngram in self.counts.elements())
        self.followers = Counter(ngram[:-1] for ngram in self.counts)
        count_of_counts = Counter(self.counts.values())
        self.discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 2
        )
        self.lower = ReferenceModel(texts, order - 1) if order > 1 else None

    def chance(self, ngram):
        backoff_prob = (
            self.lower.chance(ngram[1:]) if self.lower else 1 / (len(self.counts) + 1)
        )
        if not (total := self.totals[ngram[:-1]]):
            return backoff_prob
        backoff_mass = self.discount * self.followers[ngram[:-1]]
        return (
            max(self.counts[ngram] - self.discount, 0) + backoff_mass * backoff_prob
        ) / total


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, order):
    rng = random.Random(order)
    texts = [" ".join(generate_words(rng, rng.randint(1, 200))) for _ in range(60)]
    texts += [" ".join(rng.choices("aAbcd", k=rng.randint(0, 50))) for _ in range(40)]
    rows = list(enumerate(texts + texts[:9] + EDGE_CASE_TEXTS + EDGE_CASE_TEXTS))
    train_texts = [text for id_, text in rows if id_ % 4]
    model = ReferenceModel(train_texts, order)
    unigrams = ReferenceModel(train_texts, 1).counts
    docs = make_documents_df(spark, rows)
    result = score_documents(
        docs, F.expr("doc_id % 4 != 0"), order, block_bytes=8_000
    ).collect()

    assert sorted(row.doc_id for row in result) == list(range(len(rows)))
    for row in result:
        text = rows[row.doc_id][1]
        counts = [unigrams[unigram] for unigram in get_ngrams(text, 1)]
        base_score = sum(
            log10((count + 1) / (unigrams.total() + len(unigrams) + 1))
            for count in counts
        )
        score = sum(log10(model.chance(ngram)) for ngram in get_ngrams(text, order))
        assert (row.n_tokens, row.n_known) == (len(counts), sum(map(bool, counts)))
        assert row.train_tokens == unigrams.total()
        assert (row.base_score, row.score) == pytest.approx(
            (base_score, score), rel=1e-9
        )


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceModel(["a b a c", "b b a", "c"], 3)
    for context in [(START, START), ("a", "b"), ("new", "a"), ("new", "new")]:
        probabilities = [
            model.chance((*context, word)) for word in ("a", "b", "c", END, "unknown")
        ]
        assert sum(probabilities) == pytest.approx(1)


def test_edge_case_rows_and_conflicting_columns(spark):
    docs = make_documents_df(
        spark, [(1, "a b"), (1, "a b"), (None, "a z"), (2, None)], "score", "block"
    )
    result = score_documents(docs, F.col("doc_id") > 0, order=2)
    assert Counter(row[:5] for row in result.collect()) == {
        (1, True, 3, 3, 7): 2,
        (None, False, 3, 2, 7): 1,
        (2, True, 1, 1, 7): 1,
    }


def test_empty_training_set_and_empty_table(spark):
    untrained_scores = score_documents(
        make_documents_df(spark, [(1, "a b")]), F.lit(False), order=2
    )
    assert tuple(untrained_scores.first()) == (1, False, 3, 0, 0, 0.0, 0.0)
    assert (
        score_documents(make_documents_df(spark, []), F.lit(True), order=2).collect()
        == []
    )
