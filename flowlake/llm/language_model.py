"""Score texts with a corpus-wide n-gram model, evaluated as a weighted backoff automaton.

The model uses interpolated absolute discounting. For a context `h` that was seen in training,

    P(w | h) = (max(c(hw) - D, 0) + D * successors(h) * P(w | h without its first word)) / c(h)

where `successors(h)` is the number of distinct words seen after `h`. Unigrams back off to a uniform
distribution over the vocabulary plus one unknown token. Each order's discount `D` is estimated from
the number of its n-grams that occur once and twice. No n-gram is pruned.

The model is as large as the corpus, so it is never collected on one node. Each block of documents
fetches the global counts of its own n-grams and builds only the states and arcs that its texts can
reach.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlake.llm.arrays import (
    DistinctKeys,
    KeyIndex,
    lengths_to_offsets,
    distinct,
    concat_ranges,
    reduce_segments,
)
from flowlake.llm.blocks import BLOCK_BYTES, Corpus
from flowlake.llm.frames import Workspace
from flowlake.llm.words import Words, extend

_START, _END = 1, 2
_LANE_TOKENS = 32

_SCORE_SCHEMA = (
    "doc_id long, is_training boolean, n_tokens long, n_known long, train_tokens long,"
    " base_score double, score double"
)


def score_documents(
    docs: DataFrame, is_training: Column, order: int = 3, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Train on the rows where `is_training` is true, and score every row's `text`.

    Texts are tokenised into ASCII-lowercased words plus one end token. Returns `doc_id`,
    `is_training`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, and two log10
    probabilities: `score` under the model, and `base_score` under add-one smoothed unigrams.

    A null or empty text yields only the end token. Each row is counted and scored separately, even
    if its id is null or duplicated. A null `is_training` is treated as false, and without training
    rows every score is 0. Other columns are ignored. Task memory depends on the longest document.
    """
    if order < 1:
        raise ValueError("the order is at least 1")
    docs = docs.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        F.coalesce(is_training, F.lit(False)).alias("is_training"),
    )
    corpus = Corpus(docs, Workspace(docs.sparkSession), block_bytes)
    counts_by_order = []
    for n in range(order, 0, -1):
        map_fn = partial(_emit_partial_counts, n)
        reduce_fn = partial(_aggregate_counts, n)
        counts_by_order.insert(
            0, corpus.exchange(map_fn, reduce_fn, given=counts_by_order[:1])
        )
    stats_by_order = [
        _NgramStats(*responses.totals(4)) for responses in counts_by_order
    ]
    return corpus.map(
        partial(_score_block, stats_by_order), _SCORE_SCHEMA, counts_by_order
    )


@dataclass(frozen=True)
class _NgramStats:
    """Count statistics for the training n-grams of one order. `kinds` is the distinct count."""

    occurrences: int
    kinds: int
    seen_once: int
    seen_twice: int

    @property
    def discount(self) -> float:
        return (self.seen_once + 1) / (self.seen_once + 2 * self.seen_twice + 2)


class _TokenStream:
    """A block's texts as one token stream. Each text begins with a start token to pad contexts."""

    def __init__(self, rows: pa.Table) -> None:
        words = Words(rows["text"], lower=True)
        self.bounds = lengths_to_offsets(words.counts + 2)
        self.starts = self.bounds[:-1]
        self.hashes = np.full(self.bounds[-1], _END, np.uint64)
        self.hashes[self.starts] = _START
        self.hashes[concat_ranges(self.starts + 1, words.counts)] = words.hashes()

    def grams(self, n: int) -> DistinctKeys:
        """Hash and deduplicate the n-grams ending at each token. Start tokens get the key `n`."""
        keys = np.zeros_like(self.hashes)
        for length in range(1, n + 1):
            keys = extend(np.roll(keys, 1), self.hashes)
            keys[self.starts] = length
        return distinct(keys)


def _emit_partial_counts(
    n: int, rows: pa.Table, higher_order_counts: np.ndarray | None = None
):
    """Return a block's n-gram keys with their partial occurrence and distinct successor counts.

    Each seen (n+1)-gram is owned by exactly one block, which counts it as its context's successor.
    """
    tokens = _TokenStream(rows)
    ngrams = tokens.grams(n)
    counts = ngrams.totals(
        np.repeat(rows["is_training"].to_numpy(), np.diff(tokens.bounds))
    )
    if higher_order_counts is None:
        return ngrams.keys, counts
    higher_ngrams = tokens.grams(n + 1)
    owned_ends = higher_ngrams.first[
        _unpack_counts(higher_order_counts, higher_ngrams)[0]
    ]
    successors = np.bincount(ngrams.inverse[owned_ends - 1], minlength=len(counts))
    return ngrams.keys, np.column_stack([counts, successors])


def _aggregate_counts(n: int, keys: np.ndarray, *partial_counts: np.ndarray):
    ngrams = distinct(keys)
    counts, *successors = map(ngrams.totals, partial_counts)
    # Occurrence and successor counts are usually equal, so their difference is more compact.
    packed = np.column_stack([2 * counts, *(counts - totals for totals in successors)])
    packed = packed.take(ngrams.inverse, axis=0)
    # Start tokens are counted as context, but are never predicted.
    counts[ngrams.keys == n] = 0
    packed[ngrams.first[counts > 0], 0] += 1
    return packed, [
        counts.sum(),
        (counts > 0).sum(),
        (counts == 1).sum(),
        (counts == 2).sum(),
    ]


def _unpack_counts(packed: np.ndarray, ngrams: DistinctKeys) -> tuple[np.ndarray, ...]:
    """Return each n-gram's ownership flag, count and, if it is a context, successor count."""
    flagged_counts, *deltas = packed.reshape(len(ngrams.keys), -1).T
    return (
        flagged_counts % 2 == 1,
        flagged_counts >> 1,
        (flagged_counts >> 1) - sum(deltas),
    )


class _BackoffAutomaton:
    """An automaton with one state per seen n-gram, reached by an arc from its context's state.

    A state's failure arc leads to its n-gram without the first word. Failure arcs end at the root,
    state 0, which consumes any unknown word. A start token resets any state to the start state.
    """

    def __init__(
        self,
        tokens: _TokenStream,
        counts_by_order: Sequence[np.ndarray],
        stats_by_order: Sequence[_NgramStats],
    ) -> None:
        unigram_stats = stats_by_order[0]
        # Values for the previous order, starting with the empty n-gram.
        ngram_ids = np.zeros(len(tokens.hashes), np.int64)
        prev_counts = np.array([unigram_stats.occurrences])
        successors = np.array([unigram_stats.kinds])
        probs = np.array([1 / (unigram_stats.kinds + 1)])
        states = np.zeros(1, np.int32)

        ngrams_by_order = [tokens.grams(i + 1) for i in range(len(counts_by_order))]
        max_states = 1 + sum(len(ngrams.keys) for ngrams in ngrams_by_order)
        self._keys = np.zeros(max_states, np.uint64)
        self._weight = np.zeros(max_states)
        self._backoff = np.zeros(max_states)
        self._failure = np.zeros(max_states, np.int32)
        self._target = np.arange(max_states, dtype=np.int32)
        new_states = slice(0, 1)
        for ngrams, packed, stats in zip(
            ngrams_by_order, counts_by_order, stats_by_order, strict=True
        ):
            is_context = successors > 0
            backoff_mass = stats.discount * successors / np.maximum(prev_counts, 1)
            self._backoff[states[is_context]] = np.log10(backoff_mass[is_context])
            self._start = states[ngram_ids[0]]

            _, counts, successors = _unpack_counts(packed, ngrams)
            seen = np.flatnonzero(counts)
            context = ngram_ids[ngrams.first[seen] - 1]
            suffix = ngram_ids[ngrams.first[seen]]
            discounted = (counts[seen] - stats.discount) / np.maximum(
                prev_counts[context], 1
            )
            smoothed = discounted + backoff_mass[context] * probs[suffix]
            new_states = slice(new_states.stop, new_states.stop + len(seen))
            self._keys[new_states] = ngrams.keys[seen]
            self._weight[new_states] = np.log10(smoothed)
            self._failure[new_states] = states[suffix]

            ngram_ids, prev_counts = ngrams.inverse, counts
            probs = np.zeros(len(prev_counts))
            states = np.zeros(len(prev_counts), np.int32)
            probs[seen], states[seen] = smoothed, self._target[new_states]
        # Highest-order n-grams are never contexts, so their arcs point directly to their suffixes.
        self._target[new_states] = self._failure[new_states]
        self._unknown = -np.log10(unigram_stats.kinds + 1)
        self._by_key = np.argsort(self._keys[: new_states.stop], kind="stable").astype(
            np.int32
        )
        self._arcs = KeyIndex(self._keys[self._by_key])

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one token. Return the next states and the summed arc weights."""
        states = np.where(tokens == _START, self._start, states)
        weights = np.zeros(len(states))
        pending = np.flatnonzero(tokens != _START)
        while len(pending):
            positions = self._arcs.find(
                extend(self._keys[states[pending]], tokens[pending])
            )
            matched = pending[positions >= 0]
            arcs = self._by_key[positions[positions >= 0]]
            weights[matched] += self._weight[arcs]
            states[matched] = self._target[arcs]

            unmatched = pending[positions < 0]
            prev_states = states[unmatched]
            weights[unmatched] += self._backoff[prev_states] + self._unknown * (
                prev_states == 0
            )
            states[unmatched] = self._failure[prev_states]
            pending = unmatched[prev_states != 0]
        return states, weights

    def traverse(self, tokens: np.ndarray, context_size: int) -> np.ndarray:
        """Return the log10 probability of each token in a single left-to-right pass.

        The stream is split into lanes that advance in lockstep. A state depends only on the last
        `context_size` tokens, so warming up each lane on those reproduces a sequential pass.
        """
        padded = np.pad(
            tokens, (context_size, -len(tokens) % _LANE_TOKENS), constant_values=_START
        )
        n_lanes = (len(padded) - context_size) // _LANE_TOKENS
        states = np.zeros(n_lanes, np.int64)
        weights = np.empty((context_size + _LANE_TOKENS, n_lanes))
        for offset in range(len(weights)):
            states, weights[offset] = self.step(
                states, padded[offset::_LANE_TOKENS][:n_lanes].copy()
            )
        return weights[context_size:].T.ravel()[: len(tokens)]


def _score_block(
    stats_by_order: Sequence[_NgramStats], rows: pa.Table, *counts_by_order: np.ndarray
) -> pa.Table:
    tokens = _TokenStream(rows)
    unigram_stats = stats_by_order[0]
    log_probs = _BackoffAutomaton(tokens, counts_by_order, stats_by_order).traverse(
        tokens.hashes, len(counts_by_order) - 1
    )
    unigrams = tokens.grams(1)
    counts = _unpack_counts(counts_by_order[0], unigrams)[1][unigrams.inverse]
    base_log_probs = np.log10(
        (counts + 1) / (unigram_stats.occurrences + unigram_stats.kinds + 1)
    )
    counts[tokens.starts] = base_log_probs[tokens.starts] = 0
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "is_training": rows["is_training"],
            "n_tokens": np.diff(tokens.bounds) - 1,
            "n_known": reduce_segments(np.sign(counts), tokens.bounds),
            "train_tokens": np.full(len(rows), unigram_stats.occurrences),
            "base_score": reduce_segments(base_log_probs, tokens.bounds),
            "score": reduce_segments(log_probs, tokens.bounds),
        }
    )
