"""Connected components of a graph with integer node ids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlake.llm.frames import Workspace

EDGE_SCHEMA = "source long, target long"
EDGES_PER_TASK = 500_000


def reduce_to_star_edges(sources: np.ndarray, targets: np.ndarray) -> pa.Table:
    """Reduce each component to a star, with one edge from every other node to its smallest node."""
    nodes, endpoints = np.unique(
        np.concatenate([sources, targets]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = parents != np.arange(len(nodes))
    return pa.table({"source": nodes[is_leaf], "target": nodes[parents[is_leaf]]})


def find_connected_components(
    edges: DataFrame, workspace: Workspace, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    Edges are hashed into even buckets that are reduced to stars, so high-degree nodes cause no
    skew. If there are several buckets, every node is then contracted into its smallest neighbour,
    which at least halves the node count in two passes, and the result is solved recursively.
    """
    edges, n_edges = workspace.stage_counting(edges.filter("source != target"))
    n_buckets = max(1, -(-n_edges // edges_per_task))
    star_edges = (
        edges.withColumn(
            "share", F.pmod(F.xxhash64("source", "target"), F.lit(n_buckets))
        )
        .groupBy("share")
        .applyInArrow(
            lambda rows: reduce_to_star_edges(
                rows["source"].to_numpy(), rows["target"].to_numpy()
            ),
            EDGE_SCHEMA,
        )
    )
    star_edges = workspace.stage(star_edges)
    if n_buckets == 1:
        return star_edges.toDF("node", "root")

    roots = _resolve_roots(
        star_edges.groupBy("source").min("target").toDF("node", "root"), workspace
    )
    contracted_edges = _relabel(
        _relabel(star_edges, "source", roots), "target", roots
    ).distinct()
    contracted_roots = find_connected_components(
        contracted_edges, workspace, edges_per_task
    )
    return workspace.stage(
        _relabel(roots, "root", contracted_roots).unionByName(contracted_roots)
    )


def _resolve_roots(parents: DataFrame, workspace: Workspace) -> DataFrame:
    changed = True
    while changed:
        updated = _relabel(parents.withColumn("before", F.col("root")), "root", parents)
        updated, metrics = workspace.stage_measuring(
            updated, moved="count_if(root != before)"
        )
        parents = updated.select("node", "root")
        changed = metrics["moved"]
    return parents


def _relabel(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    return with_root(df, node_col, roots, node_col).select(*df.columns)


def with_root(
    df: DataFrame, node_col: str, roots: DataFrame, output_col: str
) -> DataFrame:
    """Add the root of `node_col` as `output_col`. A node missing from `roots` is its own root."""
    lookup = roots.select(F.col("node").alias(node_col), F.col("root").alias("_root"))
    return (
        df.join(lookup, node_col, "left")
        .withColumn(output_col, F.coalesce("_root", node_col))
        .drop("_root")
    )
