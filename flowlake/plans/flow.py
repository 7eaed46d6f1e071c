"""Bike flow derived from trips and from station readings, and the difference between the two.

A change in bike count that trips don't explain indicates truck rebalancing or a data defect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlake.functions.frames import preceding_frame, cumulative_frame
from flowlake.functions.temporal import (
    HOUR,
    date_of,
    hour_start,
    month_start,
    period_start,
    add_seconds,
)
from flowlake.operators.joins import union_by_name
from flowlake.operators.random_walk import random_walk_distribution
from flowlake.operators.sequences import days_with_lookback, with_running_total
from flowlake.plans.silver import bike_counts
from flowlake.plans.stations import resolve_station_ids

# Maximum time a station reading remains valid.
READING_VALIDITY_SECONDS = HOUR
# Minimum unexplained change in bike count that is attributed to a truck visit.
TRUCK_MIN_BIKES = 5

# The silver trip columns this module reads, apart from `ride_id`.
TRIP_END_COLUMNS = (
    "start_station_id",
    "started_at",
    "started_at_utc",
    "end_station_id",
    "ended_at",
    "ended_at_utc",
)


def trip_events(trips: DataFrame, *extra_cols: str, local: bool = False) -> DataFrame:
    """Unpivot trips into events with `code`, `at` and a 1 in `departures` or `arrivals`.

    Events without a station code or timestamp are dropped.
    """
    tz_suffix = "" if local else "_utc"
    stack_expr = f"""stack(2,
        start_station_id, started_at{tz_suffix}, 1, 0,
        end_station_id, ended_at{tz_suffix}, 0, 1)
        AS (code, at, departures, arrivals)"""
    return trips.selectExpr(*extra_cols, stack_expr).filter(
        "code != '' AND at IS NOT NULL"
    )


def events_per_period(events: DataFrame, period_seconds: int) -> DataFrame:
    """Sum events by station code and period, with the period start as `at`."""
    return events.groupBy("code", period_start("at", period_seconds).alias("at")).agg(
        F.expr("sum(departures) AS departures"), F.expr("sum(arrivals) AS arrivals")
    )


def station_flow_hourly(
    trips: DataFrame, status: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return trip net flow, observed net flow and `unexplained_delta` per station and UTC hour.

    Observed flow is the change from the last reading before the hour to the last one within it.
    `has_gap` flags a long reporting gap, in which case the change may belong to earlier hours.
    """
    events = resolve_station_ids(trip_events(trips), stations).withColumn(
        "at", hour_start("at")
    )
    readings = bike_counts(status).select(
        "station_id",
        hour_start("observed_at_utc").alias("at"),
        "observed_at_utc",
        "num_bikes_available",
    )
    hourly_stats = (
        union_by_name(events, readings)
        .groupBy("station_id", F.col("at").alias("hour_utc"))
        .agg(
            F.expr("coalesce(sum(departures), 0) AS trips_out"),
            F.expr("coalesce(sum(arrivals), 0) AS trips_in"),
            F.expr("min(observed_at_utc) AS first_at"),
            F.expr("max(observed_at_utc) AS last_at"),
            F.expr("max_by(num_bikes_available, observed_at_utc) AS bikes"),
        )
    )
    # Each window partition has one row per hour, regardless of trip and reading volume.
    prior_hours = preceding_frame(Window.partitionBy("station_id").orderBy("hour_utc"))
    valid_until = add_seconds(
        F.max("last_at").over(prior_hours), READING_VALIDITY_SECONDS
    )
    with_observed_flow = hourly_stats.withColumns(
        {
            "net_flow_observed": F.col("bikes")
            - F.last("bikes", ignorenulls=True).over(prior_hours),
            "has_gap": F.col("first_at") > valid_until,
        }
    )
    return with_observed_flow.selectExpr(
        "station_id",
        "hour_utc",
        "trips_out",
        "trips_in",
        "trips_in - trips_out AS net_flow_trips",
        "net_flow_observed",
        "net_flow_observed - (trips_in - trips_out) AS unexplained_delta",
        "has_gap",
    )


def infer_truck_visits(
    trips: DataFrame,
    status: DataFrame,
    stations: DataFrame,
    min_bikes: int = TRUCK_MIN_BIKES,
    observations: DataFrame | None = None,
) -> DataFrame:
    """Find bike count changes between closely spaced station readings that trips don't explain.

    Trips and readings are unioned into one timeline, so net trips between two readings are a
    difference of running sums, avoiding a range join. Each station-day partition has at most two
    rows per second. Trips far in time from any reading are filtered out early. Pass `observations`
    to read `observed_at_utc` from a table that is cheaper to scan than `status`.
    """
    observed_hours = (status if observations is None else observations).select(
        hour_start("observed_at_utc").alias("hour")
    )
    hour_and_previous = F.explode(F.array("hour", add_seconds("hour", -HOUR))).alias(
        "hour"
    )
    # Small enough to broadcast: at most two rows per calendar hour.
    covered_hours = F.broadcast(observed_hours.distinct().select(hour_and_previous))
    events = trip_events(trips).join(
        covered_hours, hour_start("at") == F.col("hour"), "left_semi"
    )
    trip_flow = resolve_station_ids(events_per_period(events, 1), stations).selectExpr(
        "station_id", "at", "arrivals - departures AS net_trips"
    )
    readings = bike_counts(status).selectExpr(
        "station_id",
        "observed_at_utc AS at",
        "0L AS net_trips",
        "num_bikes_available AS bikes",
        "num_bikes_disabled AS disabled",
    )
    timeline = days_with_lookback(
        union_by_name(trip_flow, readings), "at", READING_VALIDITY_SECONDS
    )
    # Null `bikes` values sort first, so trips precede a reading in the same second.
    window = Window.partitionBy("station_id", "day").orderBy("at", "bikes")

    def diff_from_previous(name: str) -> Column:
        return F.col(name) - F.lag(name).over(window)

    visits = (
        timeline.withColumn(
            "trips_so_far", F.sum("net_trips").over(cumulative_frame(window))
        )
        .filter("bikes IS NOT NULL")
        .withColumns(
            {
                "from_utc": F.lag("at").over(window),
                "observed_delta": diff_from_previous("bikes"),
                "trip_delta": diff_from_previous("trips_so_far"),
                "disabled_delta": diff_from_previous("disabled"),
            }
        )
        .filter(F.col("at") <= add_seconds("from_utc", READING_VALIDITY_SECONDS))
        .filter(f"day = date(at) AND abs(observed_delta - trip_delta) >= {min_bikes}")
    )
    return visits.selectExpr(
        "station_id",
        "from_utc",
        "at AS to_utc",
        "observed_delta",
        "trip_delta",
        "observed_delta - trip_delta AS unexplained_delta",
        "IF(observed_delta > trip_delta, 'delivery', 'pickup') AS kind",
        "disabled_delta",
    )


def with_running_balance(trips: DataFrame) -> DataFrame:
    """List rentals and returns with a running balance per code; returns sort first on time ties."""
    events = trip_events(trips, "ride_id").selectExpr(
        "ride_id", "code", "at", "departures", "arrivals - departures AS change"
    )
    with_balance = with_running_total(
        events, "code", ["at", "departures", "ride_id"], "change", "balance"
    )
    return with_balance.selectExpr(
        "ride_id",
        "IF(change < 0, 'bike_rented', 'bike_returned') AS event_type",
        "code",
        "at AS event_at_utc",
        "balance",
    )


def station_imbalance(trips: DataFrame) -> DataFrame:
    """Return net flow and total bikes needing daily rebalancing, per code and local month."""
    daily_totals = (
        trip_events(trips, local=True)
        .groupBy("code", date_of("at").alias("day"))
        .agg(F.expr("sum(departures) AS went"), F.expr("sum(arrivals) AS came"))
    )
    return daily_totals.groupBy("code", month_start("day").alias("month_start")).agg(
        F.expr("sum(went) AS departures"),
        F.expr("sum(came) AS arrivals"),
        F.expr("sum(came - went) AS net_flow"),
        F.expr("count_if(came > went) AS days_gaining"),
        F.expr("count_if(came < went) AS days_losing"),
        F.expr("sum(abs(came - went)) AS bikes_to_move"),
    )


def docked_trips(trips: DataFrame) -> DataFrame:
    """Return trips that have both a start and an end station code."""
    return trips.filter("start_station_id != '' AND end_station_id != ''")


def drift_equilibrium(
    trips: DataFrame, steps: int = 20, rebalance_rate: float = 0.15
) -> DataFrame:
    """Estimate the steady-state fleet `share` per code, assuming trip patterns stay the same.

    At each random walk step, bikes follow the trip routes and trucks redistribute the fraction
    `rebalance_rate` uniformly.
    """
    routes = (
        docked_trips(trips)
        .groupBy(
            F.expr("start_station_id AS source"), F.expr("end_station_id AS target")
        )
        .agg(F.expr("count(*) AS weight"))
    )
    shares = random_walk_distribution(routes, steps, 1 - rebalance_rate)
    return shares.selectExpr("node AS code", "out_weight AS departures", "share")
