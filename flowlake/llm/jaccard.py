"""Exact Jaccard similarity join on word shingles, using dual traversal of signature trees.

1. Count shingle frequencies across the corpus. Each set keeps its size and the shingles it shares
   with other sets, and is pruned if it shares too few to match. Identical sets are deduplicated.
2. Apply prefix filtering: similar sets must share one of their rarest shingles. Sets connected this
   way form a *family* with its own tree. No set is replicated across families.
3. Split each family into *pages* of bounded size. Spark traverses the tree above the pages by
   joining node pairs; tasks traverse the levels within pages (see `signature_tree`). Both prune
   node pairs using the upper bound on overlap given by their bitmaps and size ranges.

When computing components, pairs already known to be connected are pruned as well, so the cost of a
near-duplicate group is linear in its size. It can only be quadratic for sets that fall just below
the threshold with many others. Shingles are compared by 64-bit hashes.

Both operators read only `doc_id` and `text`. Lowercasing is ASCII-only. A text with fewer than
`width` words has one shingle. Null or empty texts have none and never match, nor do rows with a
null id. Rows that share an id form one node with the edges of all their texts.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlake.llm.arrays import (
    encode_binary_column,
    decode_binary_column,
    lengths_to_offsets,
    distinct,
    build_list_column,
    mix64,
    serialise_table,
    concat_ranges,
    find_run_offsets,
    reduce_segments,
    slice_by_weight,
    deserialise_table,
)
from flowlake.llm.blocks import BLOCK_BYTES, Corpus
from flowlake.llm.frames import Workspace
from flowlake.llm.graph import (
    EDGE_SCHEMA,
    find_connected_components,
    reduce_to_star_edges,
    with_root,
)
from flowlake.llm.signature_tree import meets_similarity_threshold, join_pages
from flowlake.llm.words import Words
from flowlake.operators.partitioning import repartition_for_fanout

SETS_PER_PAGE = 512
# Sets with more shingles than this use proportionally more of a page's capacity.
_SHINGLES_PER_SET = 512
# Above the page level, bitmaps are hashed to a fixed width.
_BITMAP_BITS = 1 << 15
_FAN_OUT = 8
_PAGES_PER_HUB = 64

_SET_SCHEMA = (
    "doc_id long, size long, fingerprint binary, typicality double, least long,"
    " rarest array<long>, n_leading long, tokens binary"
)
_SIGNATURE_SCHEMA = (
    "family long, page long, least_size long, most_size long, least_label long, most_label long,"
    " slack long, bitmap array<long>"
)


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    page_sets: int = SETS_PER_PAGE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's smallest id).

    Two documents are connected if the Jaccard similarity of their shingles is at least `percent`.
    """
    with Workspace(docs.sparkSession) as workspace:
        sets = _build_shingle_sets(docs, width, percent, block_bytes, workspace)
        members, doc_classes = _group_candidate_sets(sets, workspace)
        find_edges = partial(
            _compare, partial(_find_spanning_edges, percent), EDGE_SCHEMA
        )

        # Most matches are found within a page, or against a page of sets with higher typicality.
        pages = _split_into_pages(members, [F.desc("typicality")], page_sets, workspace)
        ranked_pages, metrics = workspace.stage_measuring(
            _rank_pages(pages.drop("sets")), last="max(node)"
        )
        roots = find_connected_components(
            find_edges(_build_hub_pairs(ranked_pages), pages), workspace
        )

        # Families of one or two pages are now fully compared. Larger ones need a full search.
        if (metrics["last"] or 0) > 1:
            large_families = members.join(
                ranked_pages.filter("node = 2").select("family"), "family", "semi"
            )
            large_families = with_root(large_families, "doc_id", roots, "label")
            order = [F.nullif("label", "doc_id"), F.col("least"), F.col("size")]
            pages = _split_into_pages(large_families, order, page_sets, workspace)
            extra_edges = find_edges(
                _find_candidate_page_pairs(pages, percent, workspace), pages
            )
            roots = find_connected_components(extra_edges.union(roots), workspace)

        doc_edges = with_root(doc_classes, "class_id", roots, "root")
        doc_edges = doc_edges.select(
            F.col("doc_id").alias("source"), F.col("root").alias("target")
        )
        sizes = sets.select("doc_id", F.col("size").alias("n_shingles"))
        result = with_root(
            sizes,
            "doc_id",
            find_connected_components(doc_edges, workspace),
            "component_id",
        )
        return Workspace(docs.sparkSession).stage(result)


def find_similar_pairs(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    page_sets: int = SETS_PER_PAGE,
    block_bytes: int = BLOCK_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the documents with duplicate sets.

    Pairs have `left_id < right_id` and `jaccard`, with each set identified by its smallest doc id.
    The second DataFrame maps every other `doc_id` with the same set to that id, as `class_id`.
    The pair count is quadratic in a group's size; `find_near_duplicate_groups` avoids that cost.
    """
    with Workspace(docs.sparkSession) as workspace:
        sets = _build_shingle_sets(docs, width, percent, block_bytes, workspace)
        members, doc_classes = _group_candidate_sets(sets, workspace)
        pages = _split_into_pages(
            members, [F.col("least"), F.col("size")], page_sets, workspace
        )
        schema = "left_id long, right_id long, jaccard double"
        pairs = _find_candidate_page_pairs(pages, percent, workspace)
        edges = _compare(partial(_find_all_edges, percent), schema, pairs, pages)
        output_workspace = Workspace(docs.sparkSession)
        return output_workspace.stage(edges), output_workspace.stage(
            doc_classes.filter("doc_id != class_id").distinct()
        )


def _build_shingle_sets(
    docs: DataFrame, width: int, percent: int, block_bytes: int, workspace: Workspace
) -> DataFrame:
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "a shingle has at least one word, and the percentage is from 1 to 100"
        )

    def count_shingles(rows):
        keys, ids, _ = _shingle_block(rows, width)
        return keys, np.bincount(ids, minlength=len(keys))

    def sum_counts(keys, counts):
        shingles = distinct(keys)
        return shingles.totals(counts)[shingles.inverse], []

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    with Workspace(docs.sparkSession) as count_workspace:
        corpus = Corpus(texts, count_workspace, block_bytes)
        frequencies = corpus.exchange(count_shingles, sum_counts)
        return workspace.stage(
            corpus.map(
                partial(_build_set_records, width, percent), _SET_SCHEMA, [frequencies]
            )
        )


def _shingle_block(
    rows: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct shingles, each text's set as indices into them, and set offsets."""
    hashes, offsets = Words(rows["text"], lower=True).shingles(width)
    shingles = distinct(hashes)
    postings = np.sort(
        np.repeat(np.arange(len(rows)) << 32, np.diff(offsets)) | shingles.inverse
    )
    postings = postings[find_run_offsets(postings)[:-1]]
    return (
        shingles.keys,
        postings & 0xFFFFFFFF,
        np.searchsorted(postings, np.arange(len(rows) + 1) << 32),
    )


def _build_set_records(
    width: int, percent: int, rows: pa.Table, frequency: np.ndarray
) -> pa.Table:
    """Build one shingle set record per row. Only match candidates get `tokens` and `rarest`."""
    keys, ids, offsets = _shingle_block(rows, width)
    size = np.diff(offsets)
    is_shared = frequency[ids] > 1
    n_shared = reduce_segments(is_shared.astype(np.int64), offsets)
    # Minimum overlap needed to match any set, and to match a set that is at least as large.
    min_overlap = -(-percent * size // 100)
    min_overlap_larger = -(-2 * percent * size // (100 + percent))
    n_shared[(n_shared < min_overlap) | rows["doc_id"].is_null().to_numpy()] = 0

    is_candidate = np.repeat(n_shared > 0, size)
    full_sets = keys[ids[is_candidate]]
    full_offsets = lengths_to_offsets(size * (n_shared > 0))
    fingerprints = reduce_segments(
        np.column_stack([full_sets, mix64(full_sets)]), full_offsets
    )

    ids = ids[is_shared & is_candidate]
    offsets = lengths_to_offsets(n_shared)
    row_indices = np.repeat(np.arange(len(rows)), n_shared)
    by_rarity = keys[ids[np.lexsort((frequency[ids], row_indices))]].view(np.int64)
    n_rarest = np.clip(n_shared - min_overlap + 1, 0, n_shared)
    log_frequency_sum = reduce_segments(np.log(frequency[ids]), offsets)
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "size": size,
            "fingerprint": encode_binary_column(
                fingerprints.ravel(), 2 * np.arange(len(rows) + 1)
            ),
            "typicality": log_frequency_sum / np.maximum(size, 1),
            "least": reduce_segments(by_rarity, offsets, np.minimum),
            "rarest": build_list_column(
                by_rarity[concat_ranges(offsets[:-1], n_rarest)],
                lengths_to_offsets(n_rarest),
            ),
            "n_leading": n_shared - min_overlap_larger + 1,
            "tokens": encode_binary_column(keys[ids], offsets),
        }
    )


def _group_candidate_sets(
    sets: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated candidate sets with their `family`, and each document's `class_id`.

    The rarest shingle shared by two similar sets is in the larger set's `rarest` prefix and among
    the smaller set's first `n_leading`. For each shingle, all sets with it in `rarest` are
    connected to one hub set that has it among its first `n_leading`.
    """
    candidates = sets.filter("typicality > 0")
    first_values = [
        F.first(name).alias(name)
        for name in candidates.drop("doc_id", "fingerprint").columns
    ]
    distinct_sets = candidates.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), *first_values
    )
    distinct_sets = workspace.stage(distinct_sets)
    class_ids = distinct_sets.select("fingerprint", F.col("doc_id").alias("class_id"))
    doc_classes = candidates.join(class_ids, "fingerprint").select("doc_id", "class_id")

    postings = distinct_sets.select(
        "doc_id", "n_leading", F.posexplode("rarest").alias("place", "shingle")
    )
    hubs = (
        postings.filter("place < n_leading")
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("target"))
    )
    edges = postings.select(F.col("doc_id").alias("source"), "shingle").join(
        hubs, "shingle"
    )
    edges = (
        edges.filter("source != target")
        .select("source", "target")
        .mapInArrow(_reduce_edge_batches, EDGE_SCHEMA)
    )
    families = find_connected_components(edges, workspace)
    families = families.union(families.select("root", "root").distinct()).toDF(
        "doc_id", "family"
    )
    members = distinct_sets.join(families, "doc_id").withColumn(
        "label", F.col("doc_id")
    )
    return members, doc_classes


def _reduce_edge_batches(batches):
    for batch in batches:
        yield from reduce_to_star_edges(
            batch["source"].to_numpy(), batch["target"].to_numpy()
        ).to_batches()


def _split_into_pages(
    members: DataFrame, order: list[Column], page_sets: int, workspace: Workspace
) -> DataFrame:
    """Sort each family and split it into pages. Large families are spread across tasks."""

    def build_pages(batches):
        for batch in batches:
            family = batch["family"].to_numpy()
            sets = pa.table(batch).drop_columns("family")
            n_shingles = np.diff(decode_binary_column(batch["tokens"], np.uint64)[1])
            weights = np.maximum(n_shingles, _SHINGLES_PER_SET)
            pages = [
                {
                    "family": family[start],
                    "sets": serialise_table(sets[start:stop][page_slice]),
                }
                for start, stop in pairwise(find_run_offsets(family))
                for page_slice in slice_by_weight(
                    weights[start:stop], page_sets * _SHINGLES_PER_SET
                )
            ]
            yield pa.RecordBatch.from_pylist(pages)

    sorted_members = members.orderBy("family", *order, "doc_id")
    pages = sorted_members.select("family", "doc_id", "label", "size", "tokens")
    pages = pages.mapInArrow(build_pages, "family long, sets binary")
    return workspace.stage(pages.withColumn("page", F.monotonically_increasing_id()))


def _rank_pages(pages: DataFrame) -> DataFrame:
    """Assign each page a zero-based `node` index within its family."""
    family_window = Window.partitionBy("family").orderBy("page")
    return pages.select(
        "family", "page", (F.row_number().over(family_window) - 1).alias("node")
    )


def _build_hub_pairs(ranked_pages: DataFrame) -> DataFrame:
    """Pair each page with itself and with one hub page near the start of its family."""
    left_nodes = F.expr(
        f"explode(array_distinct(array(node, int(node div {_PAGES_PER_HUB}))))"
    )
    right_pages = ranked_pages.select(
        "family", left_nodes.alias("node"), F.col("page").alias("right_page")
    )
    return right_pages.join(
        ranked_pages.withColumnRenamed("page", "left_page"), ["family", "node"]
    )


def _find_candidate_page_pairs(
    pages: DataFrame, percent: int, workspace: Workspace
) -> DataFrame:
    """Return the page pairs that a dual traversal of the upper tree cannot prune."""
    leaves = pages.mapInArrow(_compute_page_signatures, _SIGNATURE_SCHEMA).join(
        _rank_pages(pages), ["family", "page"]
    )
    leaves, metrics = workspace.stage_measuring(leaves, last="max(node)")
    levels = [leaves]
    while _FAN_OUT ** len(levels) <= (metrics["last"] or 0):
        levels.append(workspace.stage(_build_parent_level(levels[-1])))

    pairs = leaves.filter("node = 0").selectExpr(
        "family", "0 AS left_node", "0 AS right_node"
    )
    for level in reversed(levels):
        pairs = pairs.select("family", "left_node", "right_node")
        for side in ("left", "right"):
            node_col = f"{side}_node"
            first_child = F.col(f"{side}_node") * _FAN_OUT
            renames = {
                name: f"{side}_{name}" for name in level.columns if name != "family"
            }
            pairs = pairs.withColumn(
                node_col, F.explode(F.sequence(first_child, first_child + _FAN_OUT - 1))
            )
            pairs = pairs.join(level.withColumnsRenamed(renames), ["family", node_col])
        pairs = pairs.filter("left_node <= right_node").filter(
            _may_contain_match(percent)
        )
    return pairs


def _compute_page_signatures(batches):
    """Yield each page's signature. `slack` is the most shingles any set loses to hash collisions."""
    for batch in batches:
        for family, page, serialised_sets in zip(
            batch["family"], batch["page"], batch["sets"], strict=True
        ):
            sets = deserialise_table(serialised_sets)
            size = sets["size"].to_numpy()
            label = sets["label"].to_numpy()
            tokens, offsets = decode_binary_column(sets["tokens"], np.uint64)
            bits = (tokens % _BITMAP_BITS).view(np.int64)
            postings = np.sort(
                np.repeat(np.arange(len(sets)) * _BITMAP_BITS, np.diff(offsets)) + bits
            )
            collisions = np.bincount(
                postings[1:][postings[1:] == postings[:-1]] // _BITMAP_BITS, minlength=1
            )
            bitmap = np.packbits(np.bincount(bits, minlength=_BITMAP_BITS) > 0).view(
                np.int64
            )
            yield pa.record_batch(
                {
                    "family": [family],
                    "page": [page],
                    "least_size": [size.min()],
                    "most_size": [size.max()],
                    "least_label": [label.min()],
                    "most_label": [label.max()],
                    "slack": [collisions.max()],
                    "bitmap": [bitmap],
                }
            )


def _build_parent_level(level: DataFrame) -> DataFrame:
    bitmap_union = "(a, b) -> zip_with(a, b, (x, y) -> x | y)"
    return level.groupBy(
        "family", F.expr(f"int(node div {_FAN_OUT})").alias("node")
    ).agg(
        *(F.min(name).alias(name) for name in ("least_size", "least_label")),
        *(F.max(name).alias(name) for name in ("most_size", "most_label", "slack")),
        F.expr(f"aggregate(collect_list(bitmap), first(bitmap), {bitmap_union})").alias(
            "bitmap"
        ),
    )


def _may_contain_match(percent: int) -> Column:
    max_overlap = F.expr(
        "aggregate(zip_with(left_bitmap, right_bitmap, (x, y) -> bit_count(x & y)),"
        " least(left_slack, right_slack), (total, bits) -> total + bits)"
    )
    sides = ("left", "right")

    def meets_threshold(overlap: Column) -> Column:
        sizes = (F.greatest(f"{side}_least_size", overlap) for side in sides)
        return meets_similarity_threshold(overlap, *sizes, percent)

    labels_differ = F.expr(
        "left_least_label != right_most_label OR left_most_label != right_least_label"
    )
    # Bind the overlap to a lambda variable so that Spark evaluates it only once.
    return labels_differ & F.exists(
        F.array(F.least(max_overlap, "left_most_size", "right_most_size")),
        meets_threshold,
    )


def _compare(find_edges, schema: str, pairs: DataFrame, pages: DataFrame) -> DataFrame:
    """Apply `find_edges` to each page pair, passing None as the right page for a self-join."""

    def compare_batches(batches):
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"], strict=True):
                edges = find_edges(
                    deserialise_table(left),
                    deserialise_table(right) if right.is_valid else None,
                )
                yield from edges.to_batches()

    # Page ids are non-negative, so a negative join key makes a self-pair fetch its page only once.
    right_key = F.expr("if(left_page = right_page, -1 - right_page, right_page)")
    pairs = pairs.select("left_page", right_key.alias("right_page"))
    for side in ("left", "right"):
        page_data = pages.select(
            F.col("page").alias(f"{side}_page"), F.col("sets").alias(side)
        )
        pairs = pairs.join(page_data, f"{side}_page", "left")
    return repartition_for_fanout(pairs, "left_page", "right_page").mapInArrow(
        compare_batches, schema
    )


def _find_spanning_edges(
    percent: int, left: pa.Table, right: pa.Table | None
) -> pa.Table:
    i, j, _ = join_pages(left, right, percent).T
    right = left if right is None else right
    return reduce_to_star_edges(
        left["label"].to_numpy()[i], right["label"].to_numpy()[j]
    )


def _find_all_edges(percent: int, left: pa.Table, right: pa.Table | None) -> pa.Table:
    i, j, overlap = join_pages(left, right, percent).T
    right = left if right is None else right
    ids = left["doc_id"].to_numpy()[i], right["doc_id"].to_numpy()[j]
    union_size = left["size"].to_numpy()[i] + right["size"].to_numpy()[j] - overlap
    return pa.table(
        {
            "left_id": np.minimum(*ids),
            "right_id": np.maximum(*ids),
            "jaccard": overlap / union_size,
        }
    )
