"""Cluster a fact table by station and report the resulting data layout."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlake.functions.frames import preceding_frame
from flowlake.lake.scratch import stage
from flowlake.lake.table import Table


def cluster_fact(fact: Table, days: Collection[str] | None = None) -> DataFrame:
    """Compact the given ISO date partitions (default: all) and report the table's physical layout.

    Returns one row per `day_utc` and `station` with its `row_count` and its 1-based `first_place`
    and `last_place` row positions within the day. Files are ordered by their station range.
    """
    fact.compact(days)
    if folders := fact.snapshot().folders:
        fact_df = fact.read_folders(folders)
    else:
        fact_df = fact.read().selectExpr("*", "'' AS _file", "0L AS _row")
    day = F.expr(fact.spec.partition.expression)
    station = F.col(fact.spec.clustered_by)
    row_ranges = fact_df.groupBy(
        day.alias("day_utc"), "_file", station.alias("station")
    ).agg(
        F.expr("count(*) AS rows"),
        F.expr("min(_row) AS first"),
        F.expr("max(_row) AS last"),
    )
    row_ranges = stage(row_ranges)
    # Wrap station in a struct so min/max treat null as the lowest value instead of ignoring it.
    file_stats = row_ranges.groupBy("day_utc", "_file").agg(
        F.expr("struct(min(struct(station)), max(struct(station))) AS stations"),
        F.expr("sum(rows) AS size"),
    )
    preceding_files = preceding_frame(
        Window.partitionBy("day_utc").orderBy("stations", "_file")
    )
    start_position = F.coalesce(F.sum("size").over(preceding_files), F.lit(0)) + 1
    return (
        row_ranges.join(
            file_stats.select("_file", start_position.alias("start")), "_file"
        )
        .groupBy("day_utc", "station")
        .agg(
            F.expr("sum(rows) AS row_count"),
            F.expr("min(start + first) AS first_place"),
            F.expr("max(start + last) AS last_place"),
        )
    )
