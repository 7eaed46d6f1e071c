"""Pack documents into training sequences using best-fit bin packing with conflict constraints.

A sequence never contains two pieces from the same source or duplicate cluster, so a model can't
learn to copy from a neighbouring piece. Pieces are hash-partitioned into groups of a few thousand,
which distributes large sources and clusters evenly, and each group is packed by one task.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlake.llm.arrays import (
    encode_binary_column,
    decode_binary_column,
    concat_ranges,
    slice_by_weight,
)
from flowlake.llm.frames import SLICE_BYTES, text_bytes, limit_arrow_batch_size
from flowlake.llm.jaccard import find_near_duplicate_groups
from flowlake.llm.words import Words
from flowlake.operators.joins import null_safe_join

GROUP_PIECES = 2048
# Only used to estimate the number of pieces.
_BYTES_PER_WORD = 6

_PIECES_SCHEMA = (
    "doc_id long, source string, cluster long, piece long, first_token long, n_tokens long,"
    " text string"
)


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    source: str | None = "source",
    cluster: str | None = None,
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Pack every `text`, without truncation, into bins of at most `capacity` words.

    Only documents longer than a bin are split; their pieces concatenate to the original text.
    Returns one row per piece: `bin_id`, `bin_offset` (word offset within the bin), `doc_id`,
    `source`, `cluster`, `piece` (0-based), `first_token`, `n_tokens` and `text`.

    `source` names the source column; None disables the source constraint. A source with `n` pieces
    needs `n` bins, so disable it for a corpus with few sources. `cluster` names an integer column.
    It defaults to the `component_id` from `find_near_duplicate_groups`, shared by exact and near
    duplicates. That join costs more than the packing, so pass its result if you already have it.

    Null sources and clusters never conflict. A null or empty text yields one piece with no tokens.
    Duplicate rows and rows with a null id are packed like any others. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a bin holds at least one word")
    docs = docs.select(
        F.col("doc_id").cast("long"),
        (F.col(source) if source else F.lit(None)).cast("string").alias("source"),
        *([F.col(cluster).cast("long").alias("cluster")] if cluster else []),
        F.col("text").cast("string"),
    )
    n_rows, total_bytes = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    n_groups = (
        n_rows + (total_bytes or 0) // (_BYTES_PER_WORD * capacity)
    ) // group_pieces + 1
    if not cluster:
        docs = _with_clusters(docs)

    def split_documents(batches):
        for batch in batches:
            for row_slice in slice_by_weight(text_bytes(batch["text"]), SLICE_BYTES):
                yield _split_into_pieces(batch[row_slice], capacity)

    limit_arrow_batch_size(docs.sparkSession)
    return (
        docs.mapInArrow(split_documents, _PIECES_SCHEMA)
        .withColumn(
            "group", F.pmod(F.xxhash64("doc_id", "piece", "text"), F.lit(n_groups))
        )
        .groupBy("group")
        .applyInArrow(
            lambda pieces: _pack_group(pieces, capacity, n_groups),
            f"bin_id long, bin_offset long, {_PIECES_SCHEMA}",
        )
    )


def pack_best_fit(
    sizes: Sequence[int],
    source_masks: Sequence[int],
    cluster_masks: Sequence[int],
    capacity: int,
) -> list[tuple[int, int]]:
    """Assign each item, in order, to the fullest bin with enough space and no conflicting item.

    Returns each item's bin id and offset. Items conflict if their source or cluster bitmasks
    overlap, so a mask of 0 never conflicts.
    """
    # Each bin is (free space, bin id, source bitmask, cluster bitmask), sorted ascending.
    bins: list[tuple[int, int, int, int]] = []
    assignments = []
    for size, source_mask, cluster_mask in zip(
        sizes, source_masks, cluster_masks, strict=True
    ):
        for i in range(bisect_left(bins, (size,)), len(bins)):
            if not (bins[i][2] & source_mask or bins[i][3] & cluster_mask):
                free_space, bin_id, bin_sources, bin_clusters = bins.pop(i)
                break
        else:
            free_space = capacity
            bin_id = len(bins)
            bin_sources = 0
            bin_clusters = 0
        assignments.append((bin_id, capacity - free_space))
        insort(
            bins,
            (
                free_space - size,
                bin_id,
                bin_sources | source_mask,
                bin_clusters | cluster_mask,
            ),
        )
    return assignments


def _with_clusters(docs: DataFrame) -> DataFrame:
    # Rows with a null id use a large text hash as a surrogate key, so they are also separated from
    # their duplicates. A collision with a real id merges two clusters, which only adds conflicts.
    surrogate_id = F.shiftrightunsigned(F.xxhash64("text"), 2) + (1 << 62)
    docs = docs.withColumn("node", F.coalesce("doc_id", surrogate_id))
    duplicate_groups = find_near_duplicate_groups(
        docs.selectExpr("node AS doc_id", "text")
    )
    clusters = duplicate_groups.selectExpr(
        "doc_id AS node", "component_id AS cluster"
    ).distinct()
    return null_safe_join(docs, clusters, ["node"]).drop("node")


def _split_into_pieces(docs: pa.RecordBatch, capacity: int) -> pa.RecordBatch:
    words = Words(docs["text"], lower=True)
    n_pieces = np.maximum(1, -(-words.counts // capacity))
    doc_idx = np.repeat(np.arange(len(docs)), n_pieces)
    piece_idx = concat_ranges(0, n_pieces)

    offsets = words.text_bounds[doc_idx]
    offsets[piece_idx > 0] = words.starts[
        (words.bounds[doc_idx] + piece_idx * capacity)[piece_idx > 0]
    ]
    content, _ = decode_binary_column(docs["text"].fill_null(""), np.uint8)
    # Offsets from `Words` include one extra byte after each text.
    texts = encode_binary_column(
        content, np.append(offsets - doc_idx, len(content)), pa.string()
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "source": docs["source"].take(doc_idx),
            "cluster": docs["cluster"].take(doc_idx),
            "piece": piece_idx,
            "first_token": piece_idx * capacity,
            "n_tokens": np.minimum(
                words.counts[doc_idx] - piece_idx * capacity, capacity
            ),
            "text": pc.if_else(docs["text"].is_valid().take(doc_idx), texts, None),
        }
    )


def _pack_group(pieces: pa.Table, capacity: int, n_groups: int) -> pa.Table:
    sizes = pieces["n_tokens"].to_numpy()
    source_masks, source_counts = _encode_bitmaps(pieces["source"])
    cluster_masks, cluster_counts = _encode_bitmaps(pieces["cluster"])
    # Pack high-conflict pieces first. If packed last, each would need a new bin.
    is_high_conflict = np.maximum(source_counts, cluster_counts) > max(
        1, sizes.sum() / capacity / 4
    )
    sort_table = pieces.append_column("is_crowded", pa.array(is_high_conflict))
    tiebreakers = [
        (name, "ascending") for name in ("doc_id", "piece", "source", "cluster", "text")
    ]
    order = pc.sort_indices(
        sort_table,
        [("is_crowded", "descending"), ("n_tokens", "descending"), *tiebreakers],
    )
    order = order.to_numpy()

    assignments = pack_best_fit(
        sizes[order].tolist(), source_masks[order], cluster_masks[order], capacity
    )
    local_bin_ids, offsets = np.array(assignments).T
    packed = (
        pieces.drop_columns("group").take(order).add_column(0, "bin_offset", [offsets])
    )
    return packed.add_column(
        0, "bin_id", [local_bin_ids * n_groups + pieces["group"][0].as_py()]
    )


def _encode_bitmaps(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a one-hot bitmask and the frequency of each row's value. Both are 0 for nulls."""
    codes = (
        column.combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy() + 1
    )
    counts = np.bincount(codes)
    counts[0] = 0
    return np.array([1 << code >> 1 for code in codes.tolist()], object), counts[codes]
