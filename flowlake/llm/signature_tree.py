"""The lower levels of a signature tree, covering one page of sets within a single task.

Each node stores the bitwise OR of its sets' token bitmaps and the range of their sizes. The overlap
of two nodes' bitmaps is an upper bound on the overlap of any pair of sets below them. At the
leaves, which are single sets, the bound is exact because each token has its own bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from flowlake.llm.arrays import decode_binary_column, distinct

FAN_OUT = 4
_WORDS_PER_BATCH = 1 << 18


class _Level(NamedTuple):
    bitmaps: np.ndarray
    least_size: np.ndarray
    most_size: np.ndarray
    least_label: np.ndarray
    most_label: np.ndarray

    def parents(self) -> _Level:
        offsets = np.arange(0, len(self.bitmaps), FAN_OUT)
        reducers = (np.bitwise_or, np.minimum, np.maximum, np.minimum, np.maximum)
        return _Level(
            *(op.reduceat(x, offsets) for op, x in zip(reducers, self, strict=True))
        )


def meets_similarity_threshold(overlap, left_size, right_size, threshold_pct: int):
    """Return whether the Jaccard similarity is at least `threshold_pct`. Accepts arrays or columns."""
    return 100 * overlap >= threshold_pct * (left_size + right_size - overlap)


def join_pages(
    left: pa.Table, right: pa.Table | None, threshold_pct: int
) -> np.ndarray:
    """Return (left index, right index, overlap) rows for similar sets across two pages or within one.

    A page has `size`, `label` and `tokens` columns; `tokens` may omit tokens unique to one set.
    Sets with the same label are not compared.
    """
    pages = [left] if right is None else [left, right]
    trees = []
    for page, bitmaps in zip(pages, _build_bitmaps(pages), strict=True):
        sizes = page["size"].to_numpy()
        labels = page["label"].to_numpy()
        trees.append([_Level(bitmaps, sizes, sizes, labels, labels)])
    while any(len(tree[-1].bitmaps) > FAN_OUT for tree in trees):
        for tree in trees:
            tree.append(tree[-1].parents())
    root = np.zeros(1, np.int64)
    matches = _descend(trees[0], trees[-1], root, root, right is None, threshold_pct)
    return np.concatenate([np.zeros((0, 3), np.int64), *matches])


def _build_bitmaps(pages: list[pa.Table]) -> Iterator[np.ndarray]:
    """Yield each page's sets as bitmaps over the tokens that can appear in an intersection."""
    tokens, offsets = zip(
        *(decode_binary_column(page["tokens"], np.uint64) for page in pages),
        strict=True,
    )
    vocabulary = distinct(np.concatenate(tokens))
    ids_by_page = np.split(vocabulary.inverse, [len(tokens[0])])[: len(pages)]
    counts = [
        np.bincount(token_ids, minlength=len(vocabulary.keys))
        for token_ids in ids_by_page
    ]
    is_shared = counts[0] > 1 if len(pages) == 1 else (counts[0] > 0) & (counts[1] > 0)
    token_to_bit = np.cumsum(is_shared) - 1
    width = np.count_nonzero(is_shared) // 64 + 1
    for token_ids, set_offsets in zip(ids_by_page, offsets, strict=True):
        n_sets = len(set_offsets) - 1
        has_bit = is_shared[token_ids]
        set_indices = np.repeat(np.arange(n_sets), np.diff(set_offsets))[has_bit]
        bits = token_to_bit[token_ids[has_bit]]
        bitmaps = np.zeros(n_sets * width, np.uint64)
        np.add.at(
            bitmaps, set_indices * width + (bits >> 6), 1 << (bits & 63).view(np.uint64)
        )
        yield bitmaps.reshape(n_sets, width)


def _descend(
    left, right, left_nodes, right_nodes, is_self_join: bool, threshold_pct: int
):
    """Compare the children of the given node pairs and recurse into the pairs that aren't pruned."""
    a, b = left[-1], right[-1]
    left_offsets, right_offsets = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    batch_size = max(1, _WORDS_PER_BATCH // (a.bitmaps.shape[1] * FAN_OUT**2))
    for start in range(0, len(left_nodes), batch_size):
        i = (
            FAN_OUT * left_nodes[start : start + batch_size, None] + left_offsets
        ).ravel()
        j = (
            FAN_OUT * right_nodes[start : start + batch_size, None] + right_offsets
        ).ravel()
        is_valid = (
            (i < len(a.bitmaps))
            & (j < len(b.bitmaps))
            & ((i <= j) | (not is_self_join))
        )
        i, j = i[is_valid], j[is_valid]
        labels_differ = (a.least_label[i] != b.most_label[j]) | (
            a.most_label[i] != b.least_label[j]
        )
        i, j = i[labels_differ], j[labels_differ]

        intersection = a.bitmaps.take(i, axis=0) & b.bitmaps.take(j, axis=0)
        overlap = np.bitwise_count(intersection).sum(axis=1, dtype=np.int64)
        overlap = np.minimum(overlap, np.minimum(a.most_size[i], b.most_size[j]))
        sizes = np.maximum(a.least_size[i], overlap), np.maximum(
            b.least_size[j], overlap
        )
        is_match = meets_similarity_threshold(overlap, *sizes, threshold_pct)
        if len(left) == 1:
            yield np.column_stack([i[is_match], j[is_match], overlap[is_match]])
        else:
            yield from _descend(
                left[:-1],
                right[:-1],
                i[is_match],
                j[is_match],
                is_self_join,
                threshold_pct,
            )
