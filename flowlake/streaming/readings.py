"""Streaming tables derived from bronze readings. Late-arriving readings are never dropped."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlake.functions.temporal import hour_start
from flowlake.jobs.status_fact import MAX_FOLDERS_PER_DAY, find_stale_days
from flowlake.lake import catalog
from flowlake.lake.scratch import ScratchDir
from flowlake.lake.table import Watermark
from flowlake.lake.warehouse import Warehouse
from flowlake.operators.dedupe import deduplicate_by_key
from flowlake.operators.joins import null_safe_join, semi_join, anti_join
from flowlake.operators.sequences import merge_spans
from flowlake.plans.availability import OccupancyThresholds, with_station_status
from flowlake.plans.facts import last_observation_per_day, with_gap_and_lag
from flowlake.plans.flow import READING_VALIDITY_SECONDS
from flowlake.plans.silver import (
    READING_KEY,
    reading_precedence_columns,
    with_observation_time,
)
from flowlake.plans.stations import current_stations
from flowlake.streaming.runner import run_stream, run_upserts

_READING_VALIDITY_INTERVAL = f"INTERVAL {READING_VALIDITY_SECONDS} SECONDS"


def maintain_board(
    warehouse: Warehouse,
    bronze: DataFrame,
    load_stations: Callable[[], DataFrame],
    thresholds: OccupancyThresholds = OccupancyThresholds(),
    every: str | None = None,
) -> None:
    """Maintain `station_board`: each station's latest reading and status.

    The state store holds one reading per station. `load_stations` returns the station dimension and
    is called for every batch, so that a long-running query picks up capacity changes.
    """
    board_table = warehouse.table(catalog.STATION_BOARD).create()
    latest_expr = F.max(
        F.struct("observed_at_utc", *reading_precedence_columns("is_renting"))
    )
    latest_readings = (
        _filter_valid_keys(bronze)
        .groupBy("station_id")
        .agg(latest_expr.alias("reading"))
    )

    def with_status(updates: DataFrame) -> DataFrame:
        readings = updates.select("station_id", "reading.*")
        with_capacity = null_safe_join(
            readings, current_stations(load_stations(), "capacity"), ["station_id"]
        )
        with_renting_flag = with_capacity.withColumn(
            "is_renting", F.expr("is_renting = 1")
        )
        return with_station_status(with_renting_flag, thresholds)

    run_upserts(
        warehouse,
        "board",
        latest_readings,
        board_table,
        ["station_id"],
        with_status,
        every,
    )


def maintain_gaps(
    warehouse: Warehouse, bronze: DataFrame, every: str | None = None
) -> None:
    """Maintain `reading_gaps`: every reading with its gap and lag, matching a full rebuild.

    Each batch upserts its readings, rewriting only files that hold their duplicates or successors.
    """
    fact_table = warehouse.table(catalog.READING_GAPS).create()
    days_table = warehouse.table(catalog.READING_GAP_DAYS)
    precedence = reading_precedence_columns("num_bikes_available")
    columns = [*READING_KEY, *precedence]

    def process_batch(
        batch: DataFrame, watermark: Watermark, scratch: ScratchDir
    ) -> None:
        if not fact_table.has_files():
            days_table.replace(last_observation_per_day(batch))
            readings = deduplicate_by_key(batch, READING_KEY, precedence)
            fact_table.replace(with_gap_and_lag(readings, days_table.read()), watermark)
            return
        stale_days, known_days = find_stale_days(
            days_table, batch, fact_table.partitions_of(batch)
        )
        station_ids = batch.select("station_id").distinct()
        stored = semi_join(fact_table.read(stale_days), station_ids, ["station_id"])
        readings = deduplicate_by_key(
            batch.union(stored.select(*columns)), READING_KEY, precedence
        )
        updates = scratch.stage(
            with_gap_and_lag(readings, known_days, affected_by=batch)
        )
        fact_table.merge(updates, READING_KEY, watermark, within=stale_days)
        fact_table.compact(stale_days, MAX_FOLDERS_PER_DAY)

    run_stream(
        warehouse,
        "gaps",
        _filter_valid_keys(bronze).select(*columns),
        process_batch,
        every,
    )


def maintain_coverage(
    warehouse: Warehouse, bronze: DataFrame, every: str | None = None
) -> None:
    """Maintain `coverage_sessions`: each station's periods of continuous reporting.

    New readings are merged into adjacent sessions, and a late reading may bridge two sessions.
    """
    sessions_table = warehouse.table(catalog.COVERAGE_SESSIONS).create()
    covered_table = warehouse.table(catalog.COVERED_READINGS)

    def process_batch(
        batch: DataFrame, watermark: Watermark, scratch: ScratchDir
    ) -> None:
        new_readings, metrics = scratch.stage_measuring(
            anti_join(batch.distinct(), covered_table.read_near(batch), READING_KEY),
            first_day=f"string(date(min(observed_at_utc) - {_READING_VALIDITY_INTERVAL}))",
        )
        # Prune partitions: no new reading can affect a session that ended before `first_day`.
        first_day = metrics["first_day"]
        candidate_days = [
            day for day in sessions_table.partitions() if first_day and day >= first_day
        ]
        spans = _aggregate_time_ranges(new_readings, hour_start("observed_at_utc"))
        overlapping = _filter_overlapping_sessions(
            sessions_table.read(candidate_days), _aggregate_time_ranges(new_readings)
        )
        merged = merge_spans(
            spans.union(overlapping), "station_id", READING_VALIDITY_SECONDS
        )
        merge_keys = ["station_id", "session_start"]
        sessions_table.merge(
            merged.toDF(*overlapping.columns),
            merge_keys,
            watermark,
            overlapping,
            within=candidate_days,
        )
        covered_table.append(new_readings, watermark)

    run_stream(
        warehouse,
        "coverage",
        _filter_valid_keys(bronze).select(*READING_KEY),
        process_batch,
        every,
    )


def _filter_valid_keys(bronze: DataFrame) -> DataFrame:
    readings = with_observation_time(bronze)
    return readings.filter("station_id IS NOT NULL AND observed_at_utc IS NOT NULL")


def _aggregate_time_ranges(readings: DataFrame, *group_columns: Column) -> DataFrame:
    return (
        readings.groupBy("station_id", *group_columns)
        .agg(
            F.expr("min(observed_at_utc) AS first_at"),
            F.expr("max(observed_at_utc) AS last_at"),
            F.expr("count(*) AS rows"),
        )
        .select("station_id", "first_at", "last_at", "rows")
    )


def _filter_overlapping_sessions(
    sessions: DataFrame, station_spans: DataFrame
) -> DataFrame:
    return (
        null_safe_join(sessions, station_spans, ["station_id"], "inner")
        .filter(
            f"session_end + {_READING_VALIDITY_INTERVAL} >= first_at AND session_start - {_READING_VALIDITY_INTERVAL} <= last_at"
        )
        .select(*sessions.columns)
    )
