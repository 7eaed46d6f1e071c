"""Passage-level deduplication using anchors sampled at the positions of a difference cover.

A difference cover modulo `period` is a set of residues whose differences give every residue. So
for any two positions, some shift below `period` moves both into the cover. Two identical word
windows therefore contain an identical *anchor* of `window - period + 1` words at the same offset,
starting at cover positions of their documents.

1. Hash and count only the anchors: 4 of every 13 positions for 20-word windows.
2. Extend each duplicated anchor left and right to the windows that contain it.
3. Keep the earliest of each group of identical windows and remove the words of the others.

Anchors only generate candidates. Windows are compared by a 128-bit hash of their 64-bit word hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowlake.llm.arrays import (
    encode_binary_column,
    lengths_to_offsets,
    build_span_mask,
    distinct,
    build_list_column,
    concat_ranges,
    find_run_offsets,
    reduce_segments,
)
from flowlake.llm.blocks import BLOCK_BYTES, Corpus
from flowlake.llm.frames import Workspace
from flowlake.llm.words import SECONDARY_HASH_BASE, Words, window_hashes

# Perfect difference sets, keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}
# Shorter anchors would often match by chance.
MIN_ANCHOR_WORDS = 8

_ADDED_COLUMNS_SCHEMA = (
    "n_words long, n_removed long, removed array<struct<start: long, stop: long>>"
)
_MAX_DOC_ID = 2**63 - 1


def remove_duplicate_passages(
    docs: DataFrame, window: int = 20, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove from `text` every run of `window` words that also occurs earlier in the corpus.

    Earlier means a smaller `doc_id`, or an earlier start in the same document. Duplicates are
    detected on the original input, before any removal. Each word is removed with its trailing
    whitespace; all other text is preserved. Adds `n_words` (before removal), `n_removed` and
    `removed` (the removed spans, as word positions).

    All rows and other columns are preserved, except that added columns replace any of the same
    name. Null, empty and short texts are unchanged. Null ids sort last. Rows that share an id are
    treated as separate documents in input order, so a duplicate row has its text removed.
    Documents are never split, so the longest one determines a task's memory usage.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)
    casts = {
        "doc_id": F.col("doc_id").cast("long"),
        "text": F.col("text").cast("string"),
    }
    docs = docs.drop(*added_schema.names).withColumns(casts)
    # Arrow functions don't accept column names such as `a.b`, so use positional aliases.
    safe_names = (
        name if name in casts else f"_{index}"
        for index, name in enumerate(docs.columns)
    )
    output_names, docs = [*docs.columns, *added_schema.names], docs.toDF(*safe_names)
    corpus = Corpus(docs, Workspace(docs.sparkSession), block_bytes)

    def emit_anchors(rows):
        anchors = _Block(rows, window).anchors
        return anchors.keys, anchors.totals() > 1

    def emit_windows(rows, is_duplicate_anchor):
        block = _Block(rows, window)
        _, first_starts, keys, checks = block.extensions(is_duplicate_anchor)
        ids = block.words.per_word(rows["doc_id"].fill_null(_MAX_DOC_ID).to_numpy())
        return keys, np.column_stack([checks.view(np.int64), ids[first_starts]])

    def deduplicate_block(rows, is_duplicate_anchor, is_earliest):
        block = _Block(rows, window)
        is_duplicate, first_starts, _, _ = block.extensions(is_duplicate_anchor)
        is_duplicate[first_starts[is_earliest > 0]] = False
        is_removed = build_span_mask(
            np.flatnonzero(is_duplicate), window, len(block.words)
        )
        return _remove_words(rows, block.words, is_removed)

    anchor_flags = corpus.exchange(emit_anchors, _find_duplicate_anchors)
    earliest_flags = corpus.exchange(emit_windows, _find_earliest, given=[anchor_flags])
    return corpus.map(
        deduplicate_block,
        StructType([*docs.schema, *added_schema]),
        [anchor_flags, earliest_flags],
    ).toDF(*output_names)


class _Block:
    """The words and anchors of one block."""

    def __init__(self, rows: pa.Table, window: int) -> None:
        max_period = max(1, window - MIN_ANCHOR_WORDS + 1)
        self._period = max(
            period for period in DIFFERENCE_COVERS if period <= max_period
        )
        self._window = window
        self.words = Words(rows["text"])
        self._hashes, self._remaining = self.words.hashes(), self.words.remaining()
        in_cover = np.isin(np.arange(self._period), DIFFERENCE_COVERS[self._period])
        residues = concat_ranges(0, self.words.counts).astype(np.uint32) % self._period
        anchor_width = window - self._period + 1
        self._anchor_starts = np.flatnonzero(
            in_cover[residues] & (self._remaining >= anchor_width)
        )
        self.anchors = distinct(
            window_hashes(self._hashes, self._anchor_starts, anchor_width)
        )

    def extensions(self, is_duplicate_anchor: np.ndarray) -> tuple[np.ndarray, ...]:
        """Extend the duplicated anchors to full candidate windows.

        Returns a mask of window starts, plus the first start and both hashes of each distinct window.
        """
        max_shift = self._period - 1
        duplicate_starts = self._anchor_starts[
            (is_duplicate_anchor > 0)[self.anchors.inverse]
        ]
        is_start = build_span_mask(
            duplicate_starts, self._period, len(self.words) + max_shift
        )[max_shift:]
        is_start &= self._remaining >= self._window
        starts = np.flatnonzero(is_start)
        keys = window_hashes(self._hashes, starts, self._window)
        checks = window_hashes(self._hashes, starts, self._window, SECONDARY_HASH_BASE)
        first_indices = _argmin_per_key(keys, checks, starts)
        return (
            is_start,
            starts[first_indices],
            keys[first_indices],
            checks[first_indices],
        )


def _argmin_per_key(
    keys: np.ndarray, checks: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    order = np.lexsort((ranks, checks, keys))
    return order[find_run_offsets(keys[order], checks[order])[:-1]]


def _find_duplicate_anchors(keys: np.ndarray, is_duplicate_in_block: np.ndarray):
    anchors = distinct(keys)
    return (is_duplicate_in_block > 0) | (anchors.totals() > 1)[anchors.inverse], []


def _find_earliest(keys: np.ndarray, checks: np.ndarray, ids: np.ndarray):
    is_earliest = np.zeros(len(keys), bool)
    is_earliest[_argmin_per_key(keys, checks, ids)] = True
    return is_earliest, []


def _remove_words(rows: pa.Table, words: Words, is_removed: np.ndarray) -> pa.Table:
    text_indices = words.owners()
    run_offsets = find_run_offsets(text_indices, is_removed)
    is_removed_run = is_removed[run_offsets[:-1]]
    starts = run_offsets[:-1][is_removed_run]
    stops = run_offsets[1:][is_removed_run]
    span_text_indices = text_indices[starts]
    span_offsets = np.searchsorted(span_text_indices, np.arange(len(rows) + 1))

    text_ends = words.text_bounds[1:] - 1
    byte_stops = np.minimum(
        np.append(words.starts, len(words.data))[stops], text_ends[span_text_indices]
    )
    removed_bytes = byte_stops - words.starts[starts]
    n_bytes = words.text_bounds[-1]
    keep_mask = ~build_span_mask(words.starts[starts], removed_bytes, n_bytes)
    keep_mask[text_ends] = False
    lengths = (
        np.diff(words.text_bounds) - 1 - reduce_segments(removed_bytes, span_offsets)
    )
    texts = encode_binary_column(
        words.data[:n_bytes][keep_mask], lengths_to_offsets(lengths), pa.string()
    )
    texts = pc.if_else(rows["text"].is_valid(), texts, None)

    word_offsets = words.bounds[span_text_indices]
    spans = pa.StructArray.from_arrays(
        [starts - word_offsets, stops - word_offsets], ["start", "stop"]
    )
    return (
        rows.set_column(rows.schema.get_field_index("text"), "text", texts)
        .append_column("n_words", pa.array(words.counts))
        .append_column(
            "n_removed", pa.array(reduce_segments(stops - starts, span_offsets))
        )
        .append_column("removed", build_list_column(spans, span_offsets))
    )
