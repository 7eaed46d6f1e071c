"""Fact tables of the star schema: trips and station readings.

The date dimension covers every fact date, and the date and time keys are derived from timestamps.
Both are computed inline, so only the station dimension needs a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlake.functions.geo import haversine_km
from flowlake.functions.temporal import (
    date_key,
    date_of,
    minutes_between,
    seconds_between,
    time_key,
)
from flowlake.lake.catalog import FCT_STATION_STATUS
from flowlake.operators.joins import null_safe_join
from flowlake.operators.sequences import last_time_per_day, with_previous_time
from flowlake.plans.stations import current_stations


def trip_duration_sec() -> Column:
    return seconds_between("started_at_utc", "ended_at_utc")


def trip_distance_km() -> Column:
    return haversine_km("start_lat", "start_lng", "end_lat", "end_lng")


def ingestion_lag_minutes() -> Column:
    """Return the lag from observation to bronze ingestion; clock skew can make it negative."""
    return minutes_between("observed_at_utc", "_ingested_at")


def fct_trip(
    trips: DataFrame, code_lookup: DataFrame, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Build one row per silver trip. `code_lookup` maps `code` and `scope_cols` to `station_key`."""
    for endpoint in ("start", "end"):
        station_keys = code_lookup.selectExpr(
            f"code AS {endpoint}_station_id",
            *scope_cols,
            f"station_key AS {endpoint}_station_key",
        )
        trips = null_safe_join(
            trips, station_keys, [f"{endpoint}_station_id", *scope_cols]
        )
    return trips.select(
        "ride_id",
        date_of("started_at_utc").alias("trip_date"),
        "started_at_utc",
        "ended_at_utc",
        "start_station_key",
        "end_station_key",
        date_key("started_at_utc").alias("start_date_key"),
        date_key("ended_at_utc").alias("end_date_key"),
        time_key("started_at_utc").alias("start_time_key"),
        time_key("ended_at_utc").alias("end_time_key"),
        F.col("member_casual").alias("member_type"),
        "rideable_type",
        trip_duration_sec().alias("trip_duration_sec"),
        trip_distance_km().alias("distance_km"),
        *scope_cols,
    )


def last_observation_per_day(readings: DataFrame) -> DataFrame:
    """Return the latest observation time per station and day. Duplicate readings have no effect."""
    return last_time_per_day(readings, "station_id", "observed_at_utc")


def with_gap_and_lag(
    status: DataFrame,
    daily_latest: DataFrame,
    affected_by: DataFrame | None = None,
    in_day_order: bool = False,
) -> DataFrame:
    """Add `gap_minutes` since the station's previous reading, and `ingestion_lag_minutes`.

    `daily_latest` is the history's `last_observation_per_day`; `status` may be any whole days of
    that history. With `affected_by`, return only those readings and their immediate successors.
    """
    readings = with_previous_time(
        status, "station_id", "observed_at_utc", daily_latest, in_day_order
    )
    if affected_by is not None:
        new_keys = affected_by.selectExpr(
            "station_id", "observed_at_utc", "true AS _is_new"
        ).distinct()
        successor_keys = new_keys.toDF("station_id", "previous_at", "_follows").filter(
            "previous_at IS NOT NULL"
        )
        readings = null_safe_join(readings, new_keys, ["station_id", "observed_at_utc"])
        readings = null_safe_join(
            readings, successor_keys, ["station_id", "previous_at"]
        )
        readings = readings.filter("_is_new OR _follows").drop("_is_new", "_follows")
    return readings.withColumns(
        {
            "gap_minutes": minutes_between("previous_at", "observed_at_utc"),
            "ingestion_lag_minutes": ingestion_lag_minutes(),
        }
    ).drop("previous_at")


def fct_station_status(
    status: DataFrame,
    stations: DataFrame,
    daily_latest: DataFrame | None = None,
    affected_by: DataFrame | None = None,
    in_day_order: bool = False,
) -> DataFrame:
    """Build one row per silver reading with dimension keys, gap and lag; see `with_gap_and_lag`.

    With `in_day_order`, the rows don't need repartitioning on write.
    """
    daily_latest = (
        last_observation_per_day(status) if daily_latest is None else daily_latest
    )
    with_station_key = null_safe_join(
        status, current_stations(stations, "station_key"), ["station_id"]
    )
    readings = with_gap_and_lag(
        with_station_key, daily_latest, affected_by, in_day_order
    )
    key_cols = {
        "date_key": date_key("observed_at_utc"),
        "time_key": time_key("observed_at_utc"),
    }
    return readings.withColumns(key_cols).selectExpr(*FCT_STATION_STATUS.schema)
