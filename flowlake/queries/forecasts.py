"""Forecasts and station models, trained on earlier dates and evaluated on later ones."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from flowlake.forecasting import clusters, trips
from flowlake.forecasting.history import TimeSplit, build_station_events
from flowlake.jobs import forecasts as jobs
from flowlake.queries.data import WEEK_START, DataLoader

DEFAULT_TIME_SPLIT = TimeSplit(test_from=WEEK_START, test_until=datetime(2025, 4, 1))


def seasonal_naive_forecast(
    spark: SparkSession, data_dir: str, split: TimeSplit = DEFAULT_TIME_SPLIT
) -> DataFrame:
    """Forecast each station's hourly net flow as its historical mean for that weekday and hour."""
    return trips.forecast_seasonal_baseline(
        _load_station_events(DataLoader(spark, data_dir)), split
    )


def net_flow_forecast(
    spark: SparkSession, data_dir: str, split: TimeSplit = DEFAULT_TIME_SPLIT
) -> DataFrame:
    """Forecast each station's hourly net flow from history and weather using boosted trees."""
    data = DataLoader(spark, data_dir)
    return jobs.forecast_net_flow(
        data.warehouse(), _load_station_events(data), data.read("weather_days"), split
    )


def forecast_error_report(
    spark: SparkSession, data_dir: str, split: TimeSplit = DEFAULT_TIME_SPLIT
) -> DataFrame:
    """Report the mean absolute error of both the net flow model and the seasonal baseline."""
    data = DataLoader(spark, data_dir)
    return jobs.evaluate_net_flow(
        data.warehouse(), _load_station_events(data), data.read("weather_days"), split
    )


def station_demand_forecast(
    spark: SparkSession, data_dir: str, split: TimeSplit = DEFAULT_TIME_SPLIT
) -> DataFrame:
    """Forecast departures per station and three-hour window."""
    data = DataLoader(spark, data_dir)
    return jobs.forecast_demand(
        data.warehouse(), _load_station_events(data), data.read("weather_days"), split
    )


def stockout_risk(
    spark: SparkSession, data_dir: str, test_from: datetime = datetime(2025, 3, 27)
) -> DataFrame:
    """Predict each station's hourly stockout probability from the preceding hours."""
    data = DataLoader(spark, data_dir)
    return jobs.score_stockouts(
        data.warehouse(), data.status("num_bikes_available"), test_from
    )


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into three clusters by daily usage profile, for per-cluster planning."""
    data = DataLoader(spark, data_dir)
    profiles = clusters.build_usage_profiles(
        data.trips("end_station_id"), data.stations()
    )
    return clusters.cluster_usage_profiles(profiles)


def _load_station_events(data: DataLoader) -> DataFrame:
    return build_station_events(data.trips("end_station_id"), data.stations())
