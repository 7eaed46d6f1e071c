"""Greedy one-to-one matching of nearby points, partitioned by spatial tile."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowlake.functions.geo import cartesian_km, is_valid_coordinate
from flowlake.lake.scratch import ScratchDir
from flowlake.operators.joins import union_by_name
from flowlake.operators.mutual_best import Cost, Side, match_tile
from flowlake.operators.partitioning import repartition_for_fanout

# Edge length of the cubic tiles in each pass. The last size fits the whole earth in one tile.
_TILE_KM = (25, 307, 3_001, 1_000_000)


def greedy_matching(
    points: DataFrame,
    group_col: str,
    cost_fn: Cost,
    features: Mapping[str, float] | None = None,
) -> DataFrame:
    """Greedily match points within each `group_col` group, taking pairs in order of cost, source
    `id` and target `id`, and skipping any pair whose source or target is already matched.

    `points` must have `id`, `is_source`, `lat` and `lng`. `features` maps each additional numeric
    column used by `cost_fn` to its approximate scale in kilometres per unit. The result has
    `group_col`, `cost`, and the two points' other columns as the structs `source` and `target`.

    Tasks receive points, never candidate pairs. Each tile resolves the points whose outcome cannot
    depend on anything outside it. The rest are retried in larger tiles with different boundaries,
    so the result is identical to that of the sequential algorithm.
    """
    features, point_cols = (
        dict(features or {}),
        points.drop(group_col, "is_source").columns,
    )

    def match_group(table):
        table = table.sort_by("id")
        side_tables = table.filter(table["is_source"]), table.filter(
            pc.invert(table["is_source"])
        )
        matrices = (
            np.array([side[name] for name in (*"xyz", *features)], float)
            for side in side_tables
        )
        sides = tuple(Side(matrix, list(features.values())) for matrix in matrices)
        pairs, unresolved = match_tile(
            sides, [side["border"].to_numpy() for side in side_tables], cost_fn
        )
        sources, targets, costs = np.array(pairs, np.int64).reshape(-1, 3).T
        matched = side_tables[0].take(sources).append_column("cost", [costs])
        matched = matched.append_column("target", side_tables[1]["point"].take(targets))
        remaining = (
            side.take(np.array(indices, np.int64))
            for side, indices in zip(side_tables, unresolved)
        )
        result = pa.concat_tables([matched, *remaining], promote_options="default")
        return result.drop_columns(["border", "tile"])

    position = (
        axis.alias(name) for axis, name in zip(cartesian_km("lat", "lng"), "xyz")
    )
    points = points.filter(is_valid_coordinate("lat", "lng")).select(
        group_col,
        "id",
        "is_source",
        *position,
        *features,
        F.struct(*point_cols).alias("point"),
    )
    scratch = ScratchDir(points.sparkSession)
    matched_dfs = []
    for tile_km in _TILE_KM:
        tile = F.array(*(F.expr(f"floor({axis} / {tile_km} + 0.5D)") for axis in "xyz"))
        centre_offsets = (
            F.abs(F.col(axis) - tile[i] * tile_km) for i, axis in enumerate("xyz")
        )
        # Subtract a 1 mm margin for floating-point error.
        border_km = F.greatest(
            tile_km / 2 - 1e-6 - F.greatest(*centre_offsets), F.lit(0.0)
        )
        tiles = repartition_for_fanout(
            points.withColumns({"tile": tile, "border": border_km}), group_col, "tile"
        )
        point_type = points.schema["point"].dataType
        schema = (
            StructType([*points.schema]).add("cost", "long").add("target", point_type)
        )
        pass_result, metrics = scratch.stage_measuring(
            tiles.groupBy(group_col, "tile").applyInArrow(match_group, schema),
            sources="count_if(cost IS NULL AND is_source)",
            targets="count_if(cost IS NULL AND NOT is_source)",
        )
        matched_dfs.append(pass_result.filter("cost IS NOT NULL"))
        if not (metrics["sources"] and metrics["targets"]):
            break
        points = pass_result.filter("cost IS NULL").drop("cost", "target")
    return union_by_name(*matched_dfs).selectExpr(
        group_col, "cost", "point AS source", "target"
    )
