"""Incrementally refresh silver status and the status fact table from new bronze readings.

Only the affected date partitions are read. New readings are appended, and an existing file is
rewritten only if it contains a duplicate of a new reading, or a reading whose gap changes.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlake.lake import catalog
from flowlake.lake.scratch import ScratchDir
from flowlake.lake.table import Watermark, Table
from flowlake.lake.warehouse import Warehouse
from flowlake.operators.dedupe import deduplicate_by_key
from flowlake.operators.joins import union_by_name, semi_join
from flowlake.operators.sequences import last_time_per_day
from flowlake.plans.facts import fct_station_status, last_observation_per_day
from flowlake.plans.silver import READING_KEY, stg_station_status

# A date partition is compacted once appends push its folder count above this limit.
MAX_FOLDERS_PER_DAY = 64


def rebuild_silver_status(
    silver: Table, bronze: DataFrame, watermark: Watermark | None = None
) -> None:
    """Overwrite silver with the latest version of each bronze reading."""
    with ScratchDir(silver.spark) as scratch:
        silver.copy_from(stg_station_status(bronze, scratch=scratch), watermark)


def refresh_silver_status(warehouse: Warehouse) -> None:
    """Upsert new bronze readings into silver."""
    bronze = warehouse.table(catalog.STATION_STATUS)
    silver = warehouse.table(catalog.STG_STATION_STATUS)
    watermark = Watermark("bronze", bronze.snapshot().version)
    last_version = silver.position(watermark.writer)
    ingest_days = bronze.partitions_written_since(last_version)
    if ingest_days is None:
        rebuild_silver_status(
            silver, bronze.read(version=watermark.position), watermark
        )
        return
    if not ingest_days:
        return
    with ScratchDir(warehouse.spark) as scratch:
        incoming = scratch.stage(
            stg_station_status(bronze.read_written(last_version, watermark.position))
        )
        affected_days = silver.partitions_of(incoming)
        existing = semi_join(silver.read(affected_days), incoming, READING_KEY)
        if existing.isEmpty():
            silver.append(incoming, watermark)
        else:
            # Silver's flags can't break ties, so first deduplicate the full bronze ingestion days.
            reprocessed = stg_station_status(
                bronze.read(ingest_days, watermark.position)
            )
            updates = semi_join(reprocessed, incoming, READING_KEY).withColumn(
                "_is_new", F.lit(True)
            )
            latest = deduplicate_by_key(
                union_by_name(updates, existing),
                READING_KEY,
                ["_ingested_at", "_is_new"],
            )
            silver.merge(
                latest, READING_KEY, watermark, replacing=incoming, within=affected_days
            )
    silver.compact(affected_days, MAX_FOLDERS_PER_DAY)


def refresh_status_fact(warehouse: Warehouse) -> None:
    """Upsert new or rewritten silver readings, and the reading after each, into the fact table.

    Every row holds its station's current key, so a station dimension change forces a full rebuild.
    """
    silver = warehouse.table(catalog.STG_STATION_STATUS)
    stations = warehouse.table(catalog.DIM_STATION)
    fact = warehouse.table(catalog.FCT_STATION_STATUS)
    reporting_days = warehouse.table(catalog.REPORTING_DAYS)
    watermark = Watermark(
        f"silver-with-stations-{stations.snapshot().content}", silver.snapshot().version
    )
    last_version = fact.position(watermark.writer)
    changed_days = silver.partitions_written_since(last_version)
    if changed_days is None:
        reporting_days.replace(last_observation_per_day(silver.read()))
        fact_df = fct_station_status(
            silver.read(), stations.read(), reporting_days.read(), in_day_order=True
        )
        fact.replace(fact_df, watermark, gather=False)
    elif changed_days:
        incoming = silver.read_written(last_version, watermark.position)
        stale_days, station_days = find_stale_days(
            reporting_days, incoming, changed_days
        )
        affected_stations = incoming.select("station_id").distinct()
        readings = semi_join(silver.read(stale_days), affected_stations, ["station_id"])
        with ScratchDir(warehouse.spark) as scratch:
            fact_df = fct_station_status(
                readings, stations.read(), station_days, affected_by=incoming
            )
            fact.merge(
                scratch.stage(fact_df), READING_KEY, watermark, within=stale_days
            )


def find_stale_days(
    reporting_days: Table, readings: DataFrame, changed_days: set[str]
) -> tuple[set[str], DataFrame]:
    """Update `reporting_days` with the readings from `changed_days` and find stale partitions.

    Returns the potentially stale days: each changed day and, for each station that reported on it,
    the next day with a reading, however much later. Also returns the reporting days needed to
    compute their gaps. Older months are included only if a station has no prior day in recent ones.
    """
    updates = last_observation_per_day(readings)
    reporting_days.fold_in(
        updates, lambda combined: last_time_per_day(combined, "station_id", "last_at")
    )
    first_changed_day = min(changed_days, default="")
    months = reporting_days.partitions()
    skipped_months = max(0, bisect_right(months, first_changed_day) - 2)
    affected_stations = updates.select("station_id").distinct()
    station_days = semi_join(
        reporting_days.read(months[skipped_months:]), affected_stations, ["station_id"]
    )

    day = F.expr("string(date(last_at)) AS day")
    window = Window.partitionBy("station_id").orderBy("day")
    adjacent_days = station_days.select("station_id", day).withColumns(
        {
            "next_day": F.lead("day").over(window),
            "is_first": F.lag("day").over(window).isNull(),
        }
    )
    adjacent_days = semi_join(
        adjacent_days, updates.select("station_id", day), ["station_id", "day"]
    )
    rows = adjacent_days.select("next_day", "is_first").distinct().collect()
    if skipped_months and any(row.is_first for row in rows):
        station_days = semi_join(
            reporting_days.read(), affected_stations, ["station_id"]
        )
    return changed_days | {row.next_day for row in rows if row.next_day}, station_days
