"""Connected components of chains, and of graphs whose edges connect nearby grid cells.

The edges within each spatial tile are contracted in a single task. The remaining edges cross tile
boundaries and connect the contracted nodes; the next pass handles them in tiles 16 times as wide.
A chain of any length is therefore resolved in at most five passes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlake.functions.geo import (
    EARTH_RADIUS_KM,
    cartesian_km,
    haversine_km,
    is_valid_coordinate,
)
from flowlake.lake.scratch import ScratchDir
from flowlake.operators import tile_tasks
from flowlake.operators.joins import null_safe_join
from flowlake.operators.spatial import grid_cell_id, explode_neighbour_cells, tile_masks


def with_chain_heads(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add `head`, the first node of the chain that each node belongs to.

    `edges` run from `source` to `target` and must be acyclic, with at most one edge into each node.
    Uses pointer jumping: each pass triples the distance covered, and no task holds a whole chain.
    """
    scratch = ScratchDir(nodes.sparkSession)
    changed = True
    heads = edges.selectExpr("target AS node", "source AS root")
    while changed:
        ancestors = _replace_with_roots(heads.toDF("start", "head"), "head", heads)
        ancestors = _replace_with_roots(
            ancestors.withColumn("before", F.col("head")), "head", heads
        )
        ancestors, metrics = scratch.stage_measuring(
            ancestors, moved="count_if(head != before)"
        )
        heads = ancestors.selectExpr("start AS node", "head AS root")
        changed = metrics["moved"]
    return _replace_with_roots(nodes.withColumn("head", F.col(node_col)), "head", heads)


def with_components(
    nodes: DataFrame, node_col: str, edges: DataFrame, tile_bits: int
) -> DataFrame:
    """Add `component`, the smallest node ID in each node's connected component.

    `edges` has `source`, `target`, and their grid cells `source_cell` and `target_cell`. A task
    holds all nodes of a tile in memory, so each cell should contain only a few nodes.
    """
    scratch = ScratchDir(nodes.sparkSession)
    node_type = nodes.schema[node_col].dataType.simpleString()
    nodes = nodes.withColumn("component", F.col(node_col))
    for mask in tile_masks(tile_bits):
        crosses_tiles = f"(source_cell & {mask}) != (target_cell & {mask})"
        edges, metrics = scratch.stage_measuring(
            edges, crossing=f"count_if({crosses_tiles})"
        )
        roots = (
            edges.filter(f"NOT {crosses_tiles}")
            .selectExpr(f"source_cell & {mask} AS tile", "source", "target")
            .groupBy("tile")
            .applyInArrow(tile_tasks.find_roots, f"node {node_type}, root {node_type}")
        )
        if not metrics["crossing"]:
            return _replace_with_roots(nodes, "component", roots)
        roots = scratch.stage(roots)
        nodes = _replace_with_roots(nodes, "component", roots)
        edges = _replace_with_roots(edges.filter(crosses_tiles), "source", roots)
        edges = _replace_with_roots(edges, "target", roots).withColumns(
            {
                name: F.expr(f"{name} & {mask}")
                for name in ("source_cell", "target_cell")
            }
        )
        edges = edges.distinct()
    raise AssertionError("the last tile holds the whole earth")


def with_proximity_groups(
    points: DataFrame, lat_col: str, lng_col: str, radius_km: float
) -> DataFrame:
    """Add `component`, shared by points that are connected by hops of at most `radius_km`.

    It is null for points without valid coordinates. Cells are small enough that all points in a
    cell are neighbours, so cells serve as the graph's nodes, with an edge wherever any pair of
    their points is within the radius. Dense areas are therefore never expanded into all pairs.
    """
    chord_km = 2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM))
    position = cartesian_km(lat_col, lng_col)
    cell = F.when(
        is_valid_coordinate(lat_col, lng_col),
        grid_cell_id(position, 0.999 * chord_km / math.sqrt(3)),
    )
    indexed_points = ScratchDir(points.sparkSession).stage(
        points.withColumns({"_cell": cell} | dict(zip("xyz", position, strict=True)))
    )
    locations = (
        indexed_points.filter("_cell IS NOT NULL")
        .select("_cell", lat_col, lng_col, *"xyz")
        .distinct()
    )
    bounding_boxes = locations.groupBy(F.col("_cell").alias("target")).agg(
        *(
            F.expr(f"{bound}({axis}) AS {bound}_{axis}")
            for axis in "xyz"
            for bound in ("min", "max")
        )
    )

    # A bounding box within one chord length of a location has its centre within 1.5 chord lengths.
    search_radius_km = 1.5 * chord_km
    centre = [F.expr(f"(min_{axis} + max_{axis}) / 2") for axis in "xyz"]
    squared_box_distance = " + ".join(
        f"pow(greatest(min_{a} - {a}, {a} - max_{a}, 0), 2)" for a in "xyz"
    )
    candidates = (
        locations.withColumn(
            "_near",
            explode_neighbour_cells([F.col(axis) for axis in "xyz"], search_radius_km),
        )
        .join(
            bounding_boxes.withColumn(
                "_near", grid_cell_id(centre, 2 * search_radius_km)
            ),
            "_near",
        )
        .filter(
            f"_cell < target AND sqrt({squared_box_distance}) <= {1.001 * chord_km}"
        )
        .selectExpr(
            "_cell AS source",
            "target",
            f"{lat_col} AS _from_lat",
            f"{lng_col} AS _from_lng",
        )
    )
    is_neighbour = haversine_km("_from_lat", "_from_lng", lat_col, lng_col) <= radius_km
    edges = (
        candidates.join(locations, F.expr("target = _cell") & is_neighbour, "left_semi")
        .selectExpr(
            "source", "target", "source AS source_cell", "target AS target_cell"
        )
        .distinct()
    )
    return with_components(
        indexed_points.drop(*"xyz"), "_cell", edges, tile_bits=8
    ).drop("_cell")


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = null_safe_join(df, roots.withColumnRenamed("node", column), [column])
    return joined.withColumn(column, F.coalesce("root", column)).drop("root")
