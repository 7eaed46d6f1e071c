"""Current, hourly and daily station availability metrics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlake.functions.columns import ratio
from flowlake.functions.temporal import (
    DAY,
    HOUR,
    day_of_week,
    epoch_seconds,
    hour_start,
    add_seconds,
    to_local,
)
from flowlake.operators.joins import null_safe_join
from flowlake.operators.sequences import days_with_lookback, find_state_runs
from flowlake.plans.demand import WEEKLY_SLOT_KEY
from flowlake.plans.flow import READING_VALIDITY_SECONDS
from flowlake.plans.silver import bike_counts
from flowlake.plans.stations import current_stations

IS_EMPTY = "num_bikes_available <= 0"
IS_FULL = "num_docks_available <= 0"
OUTSIDE_CAPACITY = "(num_bikes_available < 0 OR num_bikes_available > capacity)"


@dataclass(frozen=True)
class OccupancyThresholds:
    """Inclusive fill ratio thresholds for classifying station status."""

    critical_empty: float = 0.1
    low_availability: float = 0.25
    near_capacity: float = 0.9


def with_station_status(df: DataFrame, thresholds: OccupancyThresholds) -> DataFrame:
    """Add `fill_ratio` and `station_status`, null without a bike count or a positive capacity."""
    fill_ratio = F.col("fill_ratio")
    status = (
        F.when(fill_ratio <= thresholds.critical_empty, "CRITICAL_EMPTY")
        .when(fill_ratio <= thresholds.low_availability, "LOW_AVAILABILITY")
        .when(fill_ratio >= thresholds.near_capacity, "NEAR_CAPACITY")
        .when(fill_ratio.isNotNull(), "NORMAL")
    )
    with_fill_ratio = df.withColumn(
        "fill_ratio", ratio("num_bikes_available", "capacity")
    )
    return with_fill_ratio.withColumn("station_status", status)


def current_status(
    status: DataFrame,
    stations: DataFrame,
    thresholds: OccupancyThresholds = OccupancyThresholds(),
) -> DataFrame:
    """Return each current station's latest bike count, regardless of age, and its status."""
    latest_readings = (
        bike_counts(status)
        .groupBy("station_id")
        .agg(*_latest("observed_at_utc", "num_bikes_available", "num_docks_available"))
    )
    station_info = current_stations(stations, "station_name", "capacity")
    return with_station_status(
        station_info.join(latest_readings, "station_id", "left"), thresholds
    )


def capacity_violations(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Return readings of current stations where the bike count is negative or exceeds capacity."""
    with_capacity = null_safe_join(
        status, current_stations(stations, "capacity"), ["station_id"], "inner"
    )
    return with_capacity.filter(OUTSIDE_CAPACITY).select(
        "station_id", "observed_at_utc", "num_bikes_available", "capacity"
    )


def _reading_validity_intervals(status: DataFrame) -> DataFrame:
    """Return each reading's validity interval (`begins`, `ends`) in seconds within each `day`.

    A reading is valid until the next one, for at most `READING_VALIDITY_SECONDS`.
    """
    readings = days_with_lookback(
        bike_counts(status), "observed_at_utc", READING_VALIDITY_SECONDS
    )
    # Offsets are relative to the start of `day`, so they are negative for lookback readings.
    since_midnight = epoch_seconds("observed_at_utc") - F.expr(
        f"bigint(unix_date(day)) * {DAY}"
    )
    next_start = F.lead("begins").over(
        Window.partitionBy("station_id", "day").orderBy("begins")
    )
    return (
        readings.withColumn("begins", since_midnight)
        .withColumn(
            "ends",
            F.least(next_start, F.col("begins") + READING_VALIDITY_SECONDS, F.lit(DAY)),
        )
        .withColumn("begins", F.expr("greatest(begins, 0)"))
        .filter("ends > begins")
    )


def unmet_demand(status: DataFrame, baseline: DataFrame) -> DataFrame:
    """Estimate lost trips per station and UTC hour from time empty or full and baseline demand."""
    hourly_stockouts = (
        _reading_validity_intervals(status)
        .filter(f"{IS_EMPTY} OR {IS_FULL}")
        .selectExpr(
            "*",
            f"explode(sequence(begins - begins % {HOUR}, ends - 1, {HOUR})) AS hour",
        )
        .selectExpr(
            "*", f"least(ends, hour + {HOUR}) - greatest(begins, hour) AS seconds"
        )
        .withColumn(
            "hour_utc", add_seconds(F.col("day").cast("timestamp_ntz"), F.col("hour"))
        )
        .groupBy("station_id", "hour_utc")
        .agg(
            F.expr(f"sum(IF({IS_EMPTY}, seconds, 0)) AS empty_seconds"),
            F.expr(f"sum(IF({IS_FULL}, seconds, 0)) AS full_seconds"),
        )
    )
    local_time = to_local("hour_utc")
    slot_cols = {
        "day_of_week": day_of_week(local_time),
        "local_hour": F.hour(local_time),
    }
    with_baseline = hourly_stockouts.withColumns(slot_cols).join(
        baseline, WEEKLY_SLOT_KEY, "left"
    )
    return with_baseline.selectExpr(
        *hourly_stockouts.columns,
        f"coalesce(departures / days * empty_seconds / {HOUR}, 0D) AS lost_rentals",
        f"coalesce(arrivals / days * full_seconds / {HOUR}, 0D) AS lost_returns",
    )


def occupancy_daily(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the time-weighted mean bike count and time empty and full, per station and UTC day."""
    daily_stats = (
        _reading_validity_intervals(status)
        .withColumn("seconds", F.expr("ends - begins"))
        .groupBy("station_id", "day")
        .agg(
            F.expr("sum(seconds) AS covered_seconds"),
            F.expr(f"sum(IF({IS_EMPTY}, seconds, 0)) AS empty_seconds"),
            F.expr(f"sum(IF({IS_FULL}, seconds, 0)) AS full_seconds"),
            F.expr(
                "sum(double(num_bikes_available) * seconds) / sum(seconds) AS mean_bikes"
            ),
        )
        .withColumnRenamed("day", "day_utc")
    )
    with_capacity = null_safe_join(
        daily_stats, current_stations(stations, "capacity"), ["station_id"]
    )
    return with_capacity.withColumn("occupancy", ratio("mean_bikes", "capacity")).drop(
        "capacity"
    )


def stockout_episodes(status: DataFrame) -> DataFrame:
    """Return each run of consecutive readings in which a station was 'empty' or 'full'.

    `ended_at` is null if the station stopped reporting before the end was observed.
    """
    state = F.expr(f"CASE WHEN {IS_EMPTY} THEN 'empty' WHEN {IS_FULL} THEN 'full' END")
    readings = bike_counts(status).withColumn("state", state)
    state_runs = find_state_runs(
        readings,
        "station_id",
        "observed_at_utc",
        "state",
        max_gap_seconds=READING_VALIDITY_SECONDS,
    )
    is_end_observed = F.col("next_at") <= add_seconds(
        "last_at", READING_VALIDITY_SECONDS
    )
    return state_runs.filter("state IS NOT NULL").select(
        "station_id",
        F.expr("first_at AS started_at"),
        "state",
        F.expr("last_at AS last_seen_at"),
        F.when(is_end_observed, F.col("next_at")).alias("ended_at"),
        F.expr("rows AS readings"),
    )


def active_fleet_hourly(status: DataFrame) -> DataFrame:
    """Return docked fleet totals per UTC hour, using each station's latest reading in the hour."""
    count_cols = ("num_bikes_available", "num_ebikes_available", "num_bikes_disabled")
    latest_readings = (
        bike_counts(status)
        .groupBy(hour_start("observed_at_utc").alias("hour_utc"), "station_id")
        .agg(*_latest(*count_cols, "num_docks_available"))
    )
    return latest_readings.groupBy("hour_utc").agg(
        F.expr("count(*) AS stations"),
        *(
            F.expr(f"coalesce(sum({name}), 0) AS {name.removeprefix('num_')}")
            for name in count_cols
        ),
        F.expr(f"count_if({IS_EMPTY}) AS empty_stations"),
        F.expr(f"count_if({IS_FULL}) AS full_stations"),
    )


def _latest(*columns: str) -> list:
    return [F.expr(f"max_by({name}, observed_at_utc) AS {name}") for name in columns]
