"""Ridership and system usage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlake.plans import flow, usage
from flowlake.queries.data import DataLoader


def trips_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and mean duration per hour, with DST-safe local time labels."""
    return usage.trips_per_hour(DataLoader(spark, data_dir).trips("ended_at"))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the local hours of each weekday by number of departures."""
    return usage.peak_hours(DataLoader(spark, data_dir).trips("started_at"))


def busiest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all days by trip count and include the weekly trend."""
    return usage.busiest_days(DataLoader(spark, data_dir).trips("start_station_id"))


def top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 stations by departures, by arrivals and by both combined."""
    return usage.top_stations(DataLoader(spark, data_dir).trips("end_station_id"))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 routes by trip count, with their median duration and mean distance."""
    return usage.top_routes(DataLoader(spark, data_dir).trips("end_lng"))


def usage_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage by rider type and bike type, with subtotals."""
    return usage.usage_by_type(DataLoader(spark, data_dir).trips("member_casual"))


def trip_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month trip growth for each rider type."""
    return usage.trip_growth(DataLoader(spark, data_dir).trips("member_casual"))


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate trip duration percentiles per start station."""
    return usage.duration_percentiles(
        DataLoader(spark, data_dir).trips("start_station_id")
    )


def station_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's monthly net inflow or outflow of bikes."""
    return flow.station_imbalance(DataLoader(spark, data_dir).trips("end_station_id"))


def bike_event_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every rental and return event with the station's running balance of bikes."""
    return flow.with_running_balance(
        DataLoader(spark, data_dir).trips("end_station_id")
    )


def bike_drift_equilibrium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fleet's steady-state distribution across stations.

    Assumes unchanged trip patterns and only partial rebalancing by trucks.
    """
    return flow.drift_equilibrium(DataLoader(spark, data_dir).trips("end_station_id"))
