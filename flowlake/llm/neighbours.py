"""Approximate maximum inner product search with an inverted multi-index.

The two halves of each vector are quantised separately, and a pair of centroids identifies a *cell*.
The distance from a query to a centroid is their negative inner product, so the distance to a cell
is the sum over both halves. Cells are probed in distance order, using a heap, until they yield
enough candidates, which are reranked on their original vectors. The number of candidates needed
depends on the data, so it is calibrated against a brute-force search on a sample of the queries.

Inputs have `vec_id` and `embedding`; other columns are ignored. A row is dropped if its id or
vector is null, or the vector is zero or has a null or non-finite component. Rows are deduplicated
by id, keeping the lexicographically smallest vector. Shorter vectors are zero-padded.
"""

from __future__ import annotations

import heapq
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlake.llm.arrays import (
    lengths_to_offsets,
    build_list_column,
    mix64,
    concat_ranges,
    find_run_offsets,
)
from flowlake.llm.frames import Workspace, broadcast_model
from flowlake.llm.supervision import sample_by_hash
from flowlake.operators.partitioning import repartition_for_fanout

log = logging.getLogger(__name__)

# Limits the size of the codebooks and the cell size table, which are broadcast.
MAX_CENTROIDS = 1024
ENTRIES_PER_CELL = 32
SHARD_ENTRIES = 4096

_KMEANS_ITERATIONS = 10
_ROWS_PER_BATCH = 1024
_QUERIES_PER_BATCH = 64
_RESULT_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Quantiser:
    """A product quantiser with one codebook for each half of a vector."""

    first: np.ndarray
    second: np.ndarray

    @property
    def width(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        left, right = np.hsplit(vectors, [self.first.shape[1]])
        return _find_nearest_centroids(left, self.first) * len(
            self.second
        ) + _find_nearest_centroids(right, self.second)

    def cells_by_distance(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells, nearest first. The heap holds only the frontier of the visited pairs."""
        left, right = np.split(query, [self.first.shape[1]])
        distances = -self.first @ left, -self.second @ right
        rows, columns = (np.argsort(half, kind="stable").tolist() for half in distances)
        row_dists, col_dists = (np.sort(half).tolist() for half in distances)
        heap = [(row_dists[0] + col_dists[0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield rows[i] * len(columns) + columns[j]
            if j + 1 < len(columns):
                heapq.heappush(heap, (row_dists[i] + col_dists[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(heap, (row_dists[i + 1] + col_dists[0], i + 1, 0))


@dataclass(frozen=True)
class SearchBudget:
    """The number of candidates to rerank per query, and the recall it achieved on the sample."""

    entries: int
    recall: float


class MultiIndex:
    """An inverted multi-index over all valid rows, for `k`-nearest-neighbour search.

    Centroids are fitted on at most `sample_rows` vectors. Ties are broken by smallest id, so only
    the first `k + 1` duplicates of a vector can appear in a result, and the rest are not indexed.
    """

    def __init__(
        self, vectors: DataFrame, k: int = 20, sample_rows: int = 20_000
    ) -> None:
        self.k, self._spark = k, vectors.sparkSession
        self._space = Workspace(self._spark)
        entries = _first(_clean_vectors(vectors), k + 1, "embedding", "vec_id").drop(
            "rank"
        )
        with Workspace(self._spark) as fit_workspace:
            entries, metrics = fit_workspace.stage_measuring(
                entries, n_rows="count(*)", width="max(size(embedding))"
            )
            dim = max(2, metrics["width"] or 0)
            sample = _to_matrix(
                sample_by_hash(entries, sample_rows).toArrow()["embedding"], dim
            )
            n_centroids = min(
                MAX_CENTROIDS, math.isqrt(metrics["n_rows"] // ENTRIES_PER_CELL) + 1
            )
            halves = np.hsplit(sample, [dim // 2])
            quantiser = Quantiser(*(_fit_kmeans(half, n_centroids) for half in halves))

            @F.arrow_udf("long")
            def assign_cell(embeddings: pa.Array) -> pa.Array:
                return pa.array(quantiser.cells(_to_matrix(embeddings, dim)))

            self._entries = self._space.stage(
                entries.withColumn("cell", assign_cell("embedding"))
            )
        cell_counts = self._entries.groupBy("cell").count().toArrow()
        self._sizes = np.zeros(len(quantiser.first) * len(quantiser.second), np.int64)
        self._sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        self.quantiser = quantiser

    def calibrate(
        self, queries: DataFrame, target_recall: float = 0.96, sample_rows: int = 256
    ) -> SearchBudget:
        """Find the smallest search budget that reaches `target_recall` on a sample of queries."""
        sample = sample_by_hash(_clean_vectors(queries), sample_rows).toArrow()
        ids = sample["vec_id"].to_numpy()
        vectors = _to_matrix(sample["embedding"], self.quantiser.width)
        ground_truth = self._brute_force(ids, vectors).toArrow()
        query_ids = ground_truth["query_id"].to_numpy()
        true_cells = ground_truth["cell"].to_numpy()
        depths = [np.zeros(0, np.int64)]
        for query_id, query in zip(ids, vectors, strict=True):
            cells = true_cells[query_ids == query_id].tolist()
            remaining, depth_by_cell, n_scanned = set(cells), {}, 0
            for cell in self.quantiser.cells_by_distance(query):
                if not remaining:
                    break
                remaining.discard(cell)
                depth_by_cell[cell], n_scanned = (
                    n_scanned + 1,
                    n_scanned + self._sizes[cell],
                )
            depths.append([depth_by_cell[cell] for cell in cells])
        depths = np.concatenate(depths)
        if not len(depths):
            return SearchBudget(self.k + 1, 1.0)
        n_candidates = max(
            self.k + 1, int(np.quantile(depths, target_recall, method="higher"))
        )
        budget = SearchBudget(n_candidates, float(np.mean(depths <= n_candidates)))
        log.info(
            "%d entries a query give a recall of %.3f", budget.entries, budget.recall
        )
        return budget

    def search(
        self,
        queries: DataFrame,
        n_candidates: int | None = None,
        shard_entries: int = SHARD_ENTRIES,
    ) -> DataFrame:
        """Find up to `k` approximate nearest neighbours per query, excluding the query's own id.

        Returns `query_id`, `rank` (1-based), `vec_id` and `score`, the exact inner product. Each
        query reranks at least `n_candidates` rows, which defaults to the budget from `calibrate`.
        """
        queries = self._space.stage(_clean_vectors(queries))
        n_candidates = max(self.k + 1, n_candidates or self.calibrate(queries).entries)
        # Search duplicate queries once. Fetch an extra neighbour, as each must exclude its own row.
        unique_queries = queries.groupBy("embedding").agg(
            F.min("vec_id").alias("vec_id")
        )
        id_mapping = queries.select(F.col("vec_id").alias("asker"), "embedding").join(
            unique_queries.withColumnRenamed("vec_id", "query_id"), "embedding"
        )
        results = _top_k_per_query(
            self._candidates(unique_queries, n_candidates, shard_entries), self.k + 1
        )
        results = results.join(id_mapping.drop("embedding"), "query_id").filter(
            "vec_id != asker"
        )
        results = results.select(F.col("asker").alias("query_id"), "vec_id", "score")
        return _top_k_per_query(results, self.k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _candidates(
        self, queries: DataFrame, n_candidates: int, shard_entries: int
    ) -> DataFrame:
        """Return each query's top candidates from every shard that it probes.

        Cells are concatenated and split into equal-sized shards, so a skewed cell spans several.
        A task holds one shard in memory at a time and streams the queries routed to it.
        """
        layout = broadcast_model(
            self._spark, (self.quantiser, self._sizes, lengths_to_offsets(self._sizes))
        )
        top_k, dim = self.k + 1, self.quantiser.width

        @F.arrow_udf("long")
        def assign_shard(ids: pa.Array, cells: pa.Array) -> pa.Array:
            _, cell_sizes, cell_offsets = layout.value
            salt = (mix64(ids.to_numpy().view(np.uint64)) >> 1).view(np.int64)
            cells = cells.to_numpy()
            return pa.array(
                (cell_offsets[cells] + salt % cell_sizes[cells]) // shard_entries
            )

        def route_queries(batches):
            for batch in batches:
                for row_idx, query in enumerate(_to_matrix(batch["embedding"], dim)):
                    shards, cells = _route_query(
                        query, *layout.value, n_candidates, shard_entries
                    )
                    probes = batch.take(np.full(len(shards), row_idx))
                    yield probes.append_column("shard", shards).append_column(
                        "cells", cells
                    )

        schema = "vec_id long, embedding array<double>, shard long, cells array<int>"
        queries = repartition_for_fanout(
            queries.select("vec_id", "embedding"), "vec_id"
        )
        entries = self._entries.withColumn("shard", assign_shard("vec_id", "cell"))
        combined = entries.unionByName(
            queries.mapInArrow(route_queries, schema), allowMissingColumns=True
        )
        combined = repartition_for_fanout(combined, "shard").sortWithinPartitions(
            "shard", F.asc_nulls_last("cell")
        )
        return combined.mapInArrow(
            lambda batches: _rerank(batches, dim, top_k), _RESULT_SCHEMA
        )

    def _brute_force(self, query_ids: np.ndarray, queries: np.ndarray) -> DataFrame:
        k, dim = self.k, self.quantiser.width

        def scan_partition(batches):
            for batch in batches:
                ids = batch["vec_id"].to_numpy()
                vectors = _to_matrix(batch["embedding"], dim)
                top_idx, results = _search_top_k(
                    query_ids, queries, ids, vectors, k + 1
                )
                yield results.append_column("cell", batch["cell"].take(top_idx))

        results = self._entries.mapInArrow(
            scan_partition, f"{_RESULT_SCHEMA}, cell long"
        )
        return _top_k_per_query(results.filter("vec_id != query_id"), k)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_df = typed_df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _first(df: DataFrame, n: int, partition_by: str, *order_by) -> DataFrame:
    """Return the top `n` rows per group with their `rank`. Spark also limits groups pre-shuffle."""
    rank = F.row_number().over(Window.partitionBy(partition_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    return _first(candidates, k, "query_id", F.desc("score"), "vec_id")


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(dim, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix[:, :dim]


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    chunks = np.array_split(points, len(points) // _ROWS_PER_BATCH + 1)
    return np.concatenate(
        [np.argmin(half_sq_norms - chunk @ centroids.T, axis=1) for chunk in chunks]
    )


def _fit_kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm, initialised from the first points, which are in random order."""
    centroids = (
        points[:n_centroids].copy() if len(points) else np.zeros((1, points.shape[1]))
    )
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids)
        for centroid_id in np.unique(assignments):
            centroids[centroid_id] = points[assignments == centroid_id].mean(axis=0)
    return centroids


def _route_query(
    query,
    quantiser: Quantiser,
    cell_sizes,
    cell_offsets,
    n_candidates: int,
    shard_entries: int,
):
    """Return the shards that hold a query's nearest cells, and the cells to probe in each."""
    cells = []
    for cell in quantiser.cells_by_distance(query):
        if size := cell_sizes.item(cell):
            cells.append(cell)
            if (n_candidates := n_candidates - size) <= 0:
                break
    cells = np.sort(np.array(cells, np.int32))
    first = cell_offsets[cells] // shard_entries
    last = (cell_offsets[cells + 1] - 1) // shard_entries
    shards = concat_ranges(first, last - first + 1)
    offsets = find_run_offsets(shards)
    return pa.array(shards[offsets[:-1]]), build_list_column(
        np.repeat(cells, last - first + 1), offsets
    )


def _rerank(batches, dim: int, k: int) -> Iterator[pa.RecordBatch]:
    """Buffer each shard's entries, which arrive sorted by cell, then score its queries."""
    current_shard = None
    for batch in batches:
        shards = batch["shard"].to_numpy()
        is_entry = np.asarray(batch["cell"].is_valid())
        for start, stop in pairwise(find_run_offsets(shards, is_entry)):
            rows = batch[start:stop]
            row_ids = rows["vec_id"].to_numpy()
            row_vectors = _to_matrix(rows["embedding"], dim)
            if shards[start] != current_shard:
                current_shard = shards[start]
                ids = row_ids[:0]
                cells = []
                vectors = row_vectors[:0]
            if is_entry[start]:
                ids = np.append(ids, row_ids)
                cells = np.append(cells, rows["cell"])
                vectors = np.vstack([vectors, row_vectors])
                continue
            for offset in range(0, len(rows), _QUERIES_PER_BATCH):
                chunk = slice(offset, offset + _QUERIES_PER_BATCH)
                probe_mask = _build_probe_mask(rows["cells"][chunk], cells)
                yield _search_top_k(
                    row_ids[chunk], row_vectors[chunk], ids, vectors, k, probe_mask
                )[1]


def _build_probe_mask(probe_lists: pa.ListArray, cells: np.ndarray) -> np.ndarray:
    """Build a mask of the entries in each query's probed cells. `cells` must be ascending."""
    probed_cells = probe_lists.flatten().to_numpy()
    query_idx = np.repeat(
        np.arange(len(probe_lists)), probe_lists.value_lengths().to_numpy()
    )
    starts, stops = (
        np.searchsorted(cells, probed_cells, side) for side in ("left", "right")
    )
    probe_mask = np.zeros(len(probe_lists) * len(cells), bool)
    probe_mask[concat_ranges(query_idx * len(cells) + starts, stops - starts)] = True
    return probe_mask.reshape(len(probe_lists), len(cells))


def _search_top_k(
    query_ids, queries, ids, vectors, k: int, probe_mask: np.ndarray | bool = True
):
    """Return the indices and result rows of each query's top `k` probed vectors.

    Matrix multiplication is fast, but its rounding depends on a vector's position, which would
    break ties arbitrarily. It is only used to shortlist vectors within rounding error of the top
    `k`, which are then rescored.
    """
    approx_scores = np.where(probe_mask, queries @ vectors.T, -np.inf)
    cutoffs = np.partition(approx_scores, -k)[:, -k] if len(ids) > k else -np.inf
    score_bounds = np.abs(queries) @ np.abs(vectors).max(axis=0, initial=0)
    cutoffs = cutoffs - 4 * queries.shape[1] * np.finfo(float).eps * score_bounds
    pairs = np.argwhere((approx_scores >= cutoffs[:, None]) & probe_mask)
    chunks = (
        chunk.T for chunk in np.array_split(pairs, len(pairs) // _ROWS_PER_BATCH + 1)
    )
    scores = np.concatenate(
        [np.einsum("ij,ij->i", queries[i], vectors[j]) for i, j in chunks]
    )

    query_idx, vec_idx = pairs.T
    top_idx = np.lexsort((ids[vec_idx], -scores, query_idx))[
        concat_ranges(0, np.bincount(query_idx)) < k
    ]
    query_idx = query_idx[top_idx]
    vec_idx = vec_idx[top_idx]
    results = {
        "query_id": query_ids[query_idx],
        "vec_id": ids[vec_idx],
        "score": scores[top_idx],
    }
    return vec_idx, pa.record_batch(results)
