"""PageRank: the stationary distribution of a damped random walk on a weighted graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlake.lake.scratch import ScratchDir
from flowlake.operators.joins import null_safe_join

STEPS_PER_STAGE = 5
HUB_EDGE_THRESHOLD = 500_000


def random_walk_distribution(
    edges: DataFrame, steps: int, damping: float, hub_edges: int = HUB_EDGE_THRESHOLD
) -> DataFrame:
    """Return each `node` with its `out_weight` and PageRank (`share`) after `steps` iterations.

    `edges` has one row per `source` and `target`, with a `weight`. Ranks start out uniform. In each
    iteration, a `damping` fraction of a node's rank is split across its outgoing edges by weight,
    or retained by a dangling node; the rest is distributed uniformly.

    Each iteration is one join and one aggregation with a map-side combine. The join reuses the
    aggregation's partitioning unless a node's out-degree exceeds `hub_edges`, in which case a
    second shuffle allows the skewed partitions to be split.
    """
    scratch = ScratchDir(edges.sparkSession)
    edges = scratch.stage(edges)
    endpoints = edges.selectExpr(
        "stack(2, source, weight, 1, target, weight * 0, 0) AS (source, weight, edges)"
    )
    agg_exprs = [F.sum("weight").alias("out_weight"), F.sum("edges").alias("edges")]
    nodes, metrics = scratch.stage_measuring(
        endpoints.groupBy("source").agg(*agg_exprs),
        nodes="count(*)",
        hubs=f"count_if(edges > {hub_edges})",
    )
    # Give every node a self-loop, even with probability 0, so no iteration drops a node.
    self_loops = nodes.selectExpr(
        "source", "source AS target", "double(out_weight = 0) AS probability"
    )
    transitions = scratch.stage(
        null_safe_join(edges, nodes, ["source"])
        .selectExpr("source", "target", "weight / out_weight AS probability")
        .union(self_loops)
    )

    # Ranks are scaled so that the uniform rank is 1, and normalized at the end.
    ranks = nodes.selectExpr("source", "1D AS share")
    updated_rank = (
        F.sum(F.expr("share * probability")) * damping + (1 - damping)
    ).alias("share")
    for step in range(1, steps + 1):
        if metrics["hubs"]:
            contributions = null_safe_join(transitions, ranks, ["source"], "inner")
        else:
            contributions = transitions.join(ranks.hint("shuffle_hash"), "source")
        ranks = contributions.groupBy(F.expr("target AS source")).agg(updated_rank)
        if step % STEPS_PER_STAGE == 0 and step < steps:
            ranks = scratch.stage(ranks)
    return nodes.join(ranks, "source").selectExpr(
        "source AS node",
        "out_weight",
        f"try_divide(share, {metrics['nodes']}) AS share",
    )
