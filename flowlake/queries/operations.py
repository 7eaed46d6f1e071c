"""Queries for station availability, inferred rebalancing and rebalancing recommendations."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.functions.temporal import timestamp_ntz_lit, to_local_datetime
from flowlake.jobs.marts import record_recommendations
from flowlake.lake import catalog
from flowlake.lake.scratch import stage
from flowlake.plans import availability, demand, flow, rebalancing, stations, tours
from flowlake.plans.availability import OccupancyThresholds
from flowlake.plans.rebalancing import RebalancingPolicy
from flowlake.queries.data import WEEK_END, WEEK_START, DataLoader
from flowlake.session import run_concurrently


class RecommendationWindow(NamedTuple):
    """The first and last hourly run, in UTC. All runs use only demand from before `first_run`."""

    first_run: datetime = WEEK_START + timedelta(hours=4)
    last_run: datetime = WEEK_END

    @property
    def first_wall_time(self) -> datetime:
        return to_local_datetime(self.first_run)


def station_status_current(
    spark: SparkSession,
    data_dir: str,
    thresholds: OccupancyThresholds = OccupancyThresholds(),
) -> DataFrame:
    """Return each station's latest bike count, classified as critical, low, normal or near full."""
    data = DataLoader(spark, data_dir)
    status_df = availability.current_status(
        data.status("num_docks_available"), data.stations(), thresholds
    )
    return data.store(catalog.STATION_STATUS_CURRENT, status_df)


def station_occupancy_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time-weighted occupancy and time spent empty or full, per station and day."""
    data = DataLoader(spark, data_dir)
    return availability.occupancy_daily(
        data.status("num_docks_available"), data.stations()
    )


def station_stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which a station had no bikes or no free docks."""
    return availability.stockout_episodes(
        DataLoader(spark, data_dir).status("num_docks_available")
    )


def unmet_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rentals and returns lost while stations were empty or full."""
    data = DataLoader(spark, data_dir)
    return availability.unmet_demand(
        data.status("num_docks_available"), _build_baseline(data)
    )


def active_fleet_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count docked bikes, empty stations and full stations per hour."""
    return availability.active_fleet_hourly(
        DataLoader(spark, data_dir).status("num_ebikes_available")
    )


def station_flow_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the observed change in bikes with the net flow from trips, per station and hour."""
    data = DataLoader(spark, data_dir)
    inputs = (
        data.trips("end_station_id"),
        data.status("num_bikes_available"),
        data.stations(),
    )
    return data.store(catalog.STATION_FLOW_HOURLY, flow.station_flow_hourly(*inputs))


def inferred_rebalancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer truck visits from changes between a station's readings that trips don't explain."""
    data = DataLoader(spark, data_dir)
    inputs = data.trips("end_station_id"), data.status("num_bikes_disabled")
    return flow.infer_truck_visits(
        *inputs, data.stations(), observations=data.observations()
    )


def truck_tour_reconstruction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct likely truck tours, stop by stop, from the inferred visits."""
    return tours.truck_tours(
        inferred_rebalancing(spark, data_dir), DataLoader(spark, data_dir).stations()
    )


def demand_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's mean net flow of bikes per weekday and local hour."""
    return _build_baseline(DataLoader(spark, data_dir))


def rebalancing_recommendation(
    spark: SparkSession,
    data_dir: str,
    policy: RebalancingPolicy = RebalancingPolicy(),
    span: RecommendationWindow = RecommendationWindow(),
) -> DataFrame:
    """Return the history of hourly recommendations to add or remove bikes at stations."""
    data = DataLoader(spark, data_dir)
    warehouse = data.warehouse()
    record_recommendations(warehouse, *_load_recommendation_inputs(data, span), policy)
    return warehouse.read(catalog.RECOMMENDATIONS)


def recommendation_backtest(
    spark: SparkSession,
    data_dir: str,
    span: RecommendationWindow = RecommendationWindow(),
) -> DataFrame:
    """Backtest the hourly recommendations against the operator's inferred rebalancing."""
    data = DataLoader(spark, data_dir)
    # Both sides of the comparison use all three inputs, so stage them to deduplicate only once.
    trip_ends = data.trips("end_station_id").select(*flow.TRIP_END_COLUMNS)
    inputs = trip_ends, data.status("num_bikes_available"), data.stations()
    trips, status, dim_station = run_concurrently(
        spark, [partial(stage, df) for df in inputs]
    )
    baseline = demand.demand_baseline(trips, dim_station, before=span.first_wall_time)
    recommendations = rebalancing.recommendations(status, dim_station, baseline, *span)
    recent_trips = trips.filter(
        F.greatest("started_at_utc", "ended_at_utc")
        >= timestamp_ntz_lit(span.first_run)
    )
    return rebalancing.backtest(
        recommendations, flow.station_flow_hourly(recent_trips, status, dim_station)
    )


def truck_transfer_pairs(
    spark: SparkSession,
    data_dir: str,
    span: RecommendationWindow = RecommendationWindow(),
) -> DataFrame:
    """Convert hourly recommendations into transfers from surplus to nearby deficit stations."""
    data = DataLoader(spark, data_dir)
    recommendations = rebalancing.recommendations(
        *_load_recommendation_inputs(data, span)
    )
    return rebalancing.transfer_pairs(recommendations, data.stations())


def rebalancing_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations within walking distance into zones of interchangeable stations."""
    return stations.rebalancing_zones(DataLoader(spark, data_dir).stations())


def inventory_projection(
    spark: SparkSession, data_dir: str, as_of: datetime = WEEK_END
) -> DataFrame:
    """Project inventory 24 hours ahead without rebalancing to find stations that empty or fill."""
    data = DataLoader(spark, data_dir)
    status_df = availability.current_status(
        data.status("num_docks_available"), data.stations()
    )
    return rebalancing.inventory_projection(status_df, _build_baseline(data), as_of)


def _build_baseline(data: DataLoader, before: datetime | None = None) -> DataFrame:
    return demand.demand_baseline(data.trips("end_station_id"), data.stations(), before)


def _load_recommendation_inputs(data: DataLoader, span: RecommendationWindow) -> tuple:
    baseline = _build_baseline(data, before=span.first_wall_time)
    return data.status("num_bikes_available"), data.stations(), baseline, *span
