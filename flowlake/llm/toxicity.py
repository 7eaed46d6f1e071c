"""A toxicity classifier built from two Kneser-Ney bigram models, one toxic and one non-toxic.

A text's *margin* is the difference between its two per-token log-likelihoods. Independently trained
models would differ on every rare n-gram by chance, and on every topic and language because of their
training mix. An n-gram therefore gets per-class counts only if it is significantly more frequent in
toxic documents. All other n-grams use counts pooled across the classes, and both models back off to
a shared unigram distribution.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlake.llm.arrays import (
    DistinctKeys,
    KeyIndex,
    lengths_to_offsets,
    distinct,
    reduce_segments,
)
from flowlake.llm.frames import Workspace, broadcast_model, with_computed_columns
from flowlake.llm.supervision import (
    find_best_threshold,
    sample_by_hash,
    label_histogram,
    sigmoid,
    clean_labels,
)
from flowlake.llm.words import PUNCTUATION, WHITESPACE, Words, extend

DISCOUNT = 0.75
_STEM_BYTES = 4
_FOLDS = 4
_SHINGLE_WORDS = 5
# Cap on how many occurrences of an n-gram in one text count towards the significance test.
_MIN_SIGNIFICANT_COUNT = 3
# Clipping range and rounding precision for the margin histogram of labelled rows.
_MAX_MARGIN = 2.0
_MARGIN_DECIMALS = 4
# End-of-text token, which is also the history of the next text's first word.
_BOUNDARY = 1


class _Tokens:
    """Lowercased word tokens without ASCII punctuation, and the bigram ending at each token.

    Longer words are preceded by a stem token, so that rare forms share the stem's statistics.
    """

    def __init__(self, texts: pa.Array) -> None:
        words = Words(texts, lower=True, separators=WHITESPACE + PUNCTUATION)
        stem_ends = np.minimum(words.ends, words.starts + _STEM_BYTES)
        is_long = stem_ends < words.ends
        positions = lengths_to_offsets(1 + is_long)
        long_indices = np.flatnonzero(is_long)
        self.bounds = positions[words.bounds] + np.arange(len(words.bounds))
        positions = positions[:-1] + words.owners()
        self.words = np.full(self.bounds[-1], _BOUNDARY, np.uint64)
        self.words[positions] = words.hash_spans(words.starts, stem_ends)
        self.words[positions[long_indices] + 1] = words.hash_spans(
            words.starts[long_indices], words.ends[long_indices]
        )
        self.pairs = extend(np.roll(self.words, 1), self.words)


class ClassModels:
    """Both bigram models in backoff form. Each table has one row per class: non-toxic, then toxic."""

    def __init__(self, texts: pa.Array, is_toxic: np.ndarray) -> None:
        tokens = _Tokens(texts)
        words = distinct(tokens.words)
        bigrams = distinct(tokens.pairs)
        history_ids = words.inverse[bigrams.first - 1]
        word_ids = words.inverse[bigrams.first]
        text_indices = np.repeat(np.arange(len(texts)), np.diff(tokens.bounds))
        is_toxic_word = _is_significantly_toxic(words, text_indices, is_toxic)
        is_toxic_bigram = (
            _is_significantly_toxic(bigrams, text_indices, is_toxic)
            | is_toxic_word[word_ids]
        )

        # Reserve the last index for out-of-vocabulary words.
        vocab_size = len(words.keys) + 1
        is_toxic_word = np.append(is_toxic_word, False)
        empty_history = np.zeros(vocab_size, np.int64)
        pooled_continuations = np.bincount(word_ids, minlength=vocab_size)
        pooled_probs, _ = _interpolate(
            pooled_continuations, 1.0, empty_history, 1, 1 / vocab_size
        )
        tables = []
        for in_class in (~is_toxic[text_indices], is_toxic[text_indices]):
            # Scale per-class counts up to the total token count.
            class_weight = len(in_class) / max(1, in_class.sum())
            class_counts = bigrams.totals(in_class)
            class_continuations = np.bincount(word_ids, class_counts > 0, vocab_size)
            continuations = np.where(
                is_toxic_word, class_continuations, pooled_continuations
            )
            weights = np.where(is_toxic_word, class_weight, 1)
            unigram_probs, _ = _interpolate(
                continuations, weights, empty_history, 1, pooled_probs
            )
            counts = np.where(is_toxic_bigram, class_counts, bigrams.totals())
            weights = np.where(is_toxic_bigram, class_weight, 1)
            tables.append(
                (
                    unigram_probs,
                    *_interpolate(
                        counts,
                        weights,
                        history_ids,
                        vocab_size,
                        unigram_probs[word_ids],
                    ),
                )
            )
        self._single, self._pair, self._backoff = map(np.log, zip(*tables, strict=True))
        self._words = KeyIndex(words.keys)
        self._pairs = KeyIndex(bigrams.keys)

    def token_logs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's natural log-probability under each model, and per-text token offsets."""
        tokens = _Tokens(texts)
        word_ids = self._words.find(tokens.words)
        bigram_ids = self._pairs.find(tokens.pairs)
        log_probs = self._backoff.take(
            np.roll(word_ids, 1), axis=1
        ) + self._single.take(word_ids, axis=1)
        known_positions = np.flatnonzero(bigram_ids >= 0)
        log_probs[:, known_positions] = self._pair.take(
            bigram_ids[known_positions], axis=1
        )
        return log_probs, tokens.bounds

    def margins(self, texts: pa.Array) -> np.ndarray:
        (non_toxic_log_probs, toxic_log_probs), offsets = self.token_logs(texts)
        return reduce_segments(
            toxic_log_probs - non_toxic_log_probs, offsets
        ) / np.diff(offsets)


def _interpolate(
    counts, weights, history_ids: np.ndarray, n_histories: int, lower_order_probs
):
    """Apply absolute discounting to weighted counts and interpolate with `lower_order_probs`.

    Returns the probability of each n-gram and the backoff weight of each history.
    """
    discounts = DISCOUNT * weights * (counts > 0)
    totals = np.bincount(history_ids, weights * counts, n_histories)
    divisors = np.where(totals > 0, totals, 1)
    backoff = np.where(
        totals > 0, np.bincount(history_ids, discounts, n_histories) / divisors, 1
    )
    return (weights * counts - discounts) / divisors[history_ids] + backoff[
        history_ids
    ] * lower_order_probs, backoff


def _is_significantly_toxic(
    ngrams: DistinctKeys, text_indices: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Flag n-grams significantly more frequent in toxic texts, correcting for multiple testing.

    Counts are normalized by text length, since long texts contain many rare words by chance.
    Repeats within a text are not independent, so the test statistic is capped at twice the one
    based on document frequency.

    Insults in a low-resource language would be diluted among all toxic texts. Toxic texts with no
    flagged n-gram are therefore retested until their top n-gram is no longer significant.
    """
    n_ngrams = len(ngrams.keys)
    postings = distinct(text_indices * n_ngrams + ngrams.inverse)
    ngram_ids = ngrams.inverse[postings.first]
    posting_texts = text_indices[postings.first]
    capped_counts = np.minimum(postings.totals(), _MIN_SIGNIFICANT_COUNT)
    threshold = np.log(2 + np.count_nonzero(np.bincount(ngram_ids) > 1))

    def count_frequencies(text_mask: np.ndarray) -> tuple:
        mask = text_mask[posting_texts]
        doc_stats = np.bincount(ngram_ids[mask], minlength=n_ngrams), [text_mask.sum()]
        return (
            *doc_stats,
            np.bincount(ngram_ids[mask], capped_counts[mask], n_ngrams),
            [capped_counts[mask].sum()],
        )

    non_toxic_stats = count_frequencies(~is_toxic)

    def compute_llr(toxic_mask: np.ndarray) -> np.ndarray:
        doc_freqs, n_docs, term_freqs, n_terms = map(
            np.array, zip(non_toxic_stats, count_frequencies(toxic_mask), strict=True)
        )
        return np.minimum(
            _log_likelihood_ratio(term_freqs, n_terms),
            2 * _log_likelihood_ratio(doc_freqs, n_docs),
        )

    is_significant = compute_llr(is_toxic) > threshold
    is_unexplained = is_toxic.copy()
    while True:
        is_unexplained[posting_texts[is_significant[ngram_ids]]] = False
        llr = compute_llr(is_unexplained)
        if llr.max(initial=0) <= threshold:
            return is_significant
        is_significant[np.argmax(llr)] = True


def _log_likelihood_ratio(counts: np.ndarray, class_totals: np.ndarray) -> np.ndarray:
    """Return the G-test log-likelihood ratio for n-grams overrepresented in the toxic class, else 0."""
    is_overrepresented = (counts[1] > 2) & (
        counts[1] * class_totals[0] > counts[0] * class_totals[1]
    )
    llr = np.zeros(len(is_overrepresented))
    for observed in (
        counts[:, is_overrepresented],
        class_totals - counts[:, is_overrepresented],
    ):
        expected = observed.sum(axis=0) * class_totals / class_totals.sum()
        ratio = np.divide(
            observed, expected, out=np.ones(expected.shape), where=observed > 0
        )
        llr[is_overrepresented] += (observed * np.log(ratio)).sum(axis=0)
    return llr


@dataclass(frozen=True)
class ToxicityModel:
    models: ClassModels
    # The log-odds of being toxic are `slope * margin + intercept`.
    slope: float
    intercept: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "toxic",
    max_examples: int = 20_000,
    max_bytes: int = 6_000_000,
) -> ToxicityModel:
    """Train on full labelled texts, up to `max_examples` and `max_bytes`, with half for each class.

    These limits also bound the size of the model, which is broadcast. The decision threshold is
    calibrated on all other labelled rows and on the training examples' out-of-fold margins. With
    a single class or no labels, every text's score is the base rate of toxic labels.
    """
    docs = docs.select("doc_id", "text")
    labels = clean_labels(labels, column)
    examples = _collect_examples(docs, labels, max_examples, max_bytes)
    texts = examples["text"].combine_chunks()
    is_toxic = examples["label"].to_numpy() == 1
    keep_mask = np.zeros(len(texts), bool)
    for in_class in (is_toxic, ~is_toxic):
        keep_mask[in_class] = _non_duplicate_mask(texts.filter(in_class))
    texts = texts.filter(keep_mask)
    is_toxic = is_toxic[keep_mask]

    out_of_fold_histogram = _out_of_fold_margins(texts, is_toxic), ~is_toxic, is_toxic
    models = ClassModels(texts, is_toxic)
    sampled_ids = docs.sparkSession.createDataFrame(examples.select(["doc_id"]))
    held_out_histogram = _margin_histogram(
        docs, models, labels.join(F.broadcast(sampled_ids), "doc_id", "anti")
    )
    histogram = map(
        np.concatenate, zip(out_of_fold_histogram, held_out_histogram, strict=True)
    )
    mean_tokens = len(_Tokens(texts).words) / len(texts) if len(texts) else 1
    return ToxicityModel(models, *_calibrate(*histogram, mean_tokens))


def _out_of_fold_margins(texts: pa.Array, is_toxic: np.ndarray) -> np.ndarray:
    """Return each example's margin under models trained on the other folds."""
    folds = np.argsort(np.argsort(is_toxic, kind="stable")) % _FOLDS
    margins = np.zeros(len(texts))
    for fold in np.unique(folds):
        is_training = folds != fold
        margins[~is_training] = ClassModels(
            texts.filter(is_training), is_toxic[is_training]
        ).margins(texts.filter(~is_training))
    return margins


def _margin_histogram(docs: DataFrame, models: ClassModels, labels: DataFrame) -> tuple:
    """Count labelled rows by margin. Scoring all rows before the join avoids shuffling the texts."""
    models_broadcast = broadcast_model(docs.sparkSession, models)

    def compute_margins(texts):
        return {
            "margin": models_broadcast.value.margins(texts).clip(
                -_MAX_MARGIN, _MAX_MARGIN
            )
        }

    scored_docs = with_computed_columns(docs, compute_margins, "margin double")
    histogram = label_histogram(scored_docs, F.col("margin"), labels, _MARGIN_DECIMALS)
    models_broadcast.destroy()
    return histogram


def _calibrate(
    margins, non_toxic_counts, toxic_counts, mean_tokens: float
) -> tuple[float, float]:
    """Fit the slope and intercept of the log-odds from the per-class row counts at each margin.

    The log-odds are 0 at the threshold that misclassifies the fewest rows. If no threshold helps,
    a margin of 0 maps to the class prior. By Bayes' rule the slope would equal a text's token
    count, so it is regularized towards `mean_tokens`.
    """
    # A text that is more likely under the non-toxic model is never classified as toxic.
    threshold, base_log_odds = (
        find_best_threshold(np.maximum(margins, 0), non_toxic_counts, toxic_counts),
        0.0,
    )
    if np.isinf(threshold):
        threshold, base_log_odds = 0.0, np.log(
            (toxic_counts.sum() + 1) / (non_toxic_counts.sum() + 2)
        )

    def loss(slope: float) -> float:
        log_odds = slope * (margins - threshold) + base_log_odds
        log_loss = (
            np.logaddexp(0, log_odds) @ non_toxic_counts
            + np.logaddexp(0, -log_odds) @ toxic_counts
        )
        return log_loss + np.log(slope / mean_tokens) ** 2 / 2

    slope = float(min(np.geomspace(1, 1_000, 61), key=loss))
    return slope, float(base_log_odds - slope * threshold)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `margin`, `score` (the toxicity probability) and `predicted` (1 if `score` >= 0.5).

    Each row is scored independently on its full `text` only. Other columns are preserved, except
    that added columns replace any of the same name. A null text is scored as an empty string.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def compute_scores(texts):
        margin = model_broadcast.value.models.margins(texts)
        score = sigmoid(
            model_broadcast.value.slope * margin + model_broadcast.value.intercept
        )
        return {
            "margin": margin,
            "score": score,
            "predicted": (score >= 0.5).astype(np.int32),
        }

    return with_computed_columns(
        docs, compute_scores, "margin double, score double, predicted int"
    )


def _non_duplicate_mask(texts: pa.Array) -> np.ndarray:
    """Flag texts that don't mostly duplicate earlier ones. Duplicates inflate word significance."""
    shingles, offsets = Words(texts, lower=True).shingles(_SHINGLE_WORDS)
    n_new_shingles = np.diff(
        np.searchsorted(np.sort(distinct(shingles).first), offsets)
    )
    return 2 * n_new_shingles >= np.diff(offsets)


def _collect_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> pa.Table:
    """Sample the training documents and collect their `doc_id`, `label` and `text`."""
    texts = docs.select(
        "doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    texts = texts.withColumn("size", F.octet_length("text"))
    sizes = texts.groupBy("doc_id").agg(F.min("size").alias("size"))
    with Workspace(docs.sparkSession) as workspace:
        labelled = workspace.stage(sizes.join(labels, "doc_id"))
        eligible = labelled.filter(F.col("size") <= max_bytes // 2)
        samples = [
            sample_by_hash(eligible.filter(F.col("label") == label), max_examples // 2)
            for label in (0, 1)
        ]
        label_window = Window.partitionBy("label").orderBy(
            F.xxhash64("doc_id"), "doc_id"
        )
        selected = (
            samples[0]
            .union(samples[1])
            .withColumn("so_far", F.sum("size").over(label_window))
        )
        selected = F.broadcast(selected.filter(F.col("so_far") <= max_bytes // 2))
        examples = texts.join(selected, ["doc_id", "size"]).groupBy("doc_id", "label")
        return examples.agg(F.min("text").alias("text")).toArrow().sort_by("doc_id")
