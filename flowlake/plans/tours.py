"""Reconstruct truck tours from the visits inferred from station readings."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlake.functions.frames import cumulative_frame, unbounded_frame
from flowlake.functions.geo import haversine_km, is_valid_coordinate
from flowlake.functions.temporal import (
    HOUR,
    MINUTE,
    date_of,
    epoch_seconds,
    add_seconds,
    to_local,
)
from flowlake.lake.scratch import stage
from flowlake.operators.components import with_chain_heads
from flowlake.operators.joins import null_safe_join
from flowlake.operators.matching import greedy_matching
from flowlake.operators.mutual_best import Cost
from flowlake.plans.stations import current_stations


@dataclass(frozen=True)
class TruckAssumptions:
    """Truck operating assumptions. A tour never crosses the local hour `shift_change`."""

    max_leg_km: float = 3.0
    max_leg_minutes: int = 45
    speed_kmh: float = 25.0
    stop_minutes: int = 5
    shift_change: int = 4
    same_kind_penalty_minutes: int = 10


def truck_tours(
    visits: DataFrame,
    stations: DataFrame,
    assumptions: TruckAssumptions = TruckAssumptions(),
) -> DataFrame:
    """Assign each visit to exactly one tour as a numbered `stop`; single-stop tours are allowed.

    A leg between two visits is feasible if a truck could drive it in the time their readings
    allow. Legs are matched greedily by lowest cost, with at most one inbound and one outbound leg
    per visit, and the resulting chains are the tours. `bikes_on_board` is the truck's load after
    each stop, assuming the minimum feasible initial load.

    A count change reversed by the next reading is treated as a reporting error. Both visits are
    flagged `is_glitch` and, like visits to stations without valid coordinates, form single-stop
    tours.
    """
    shift_time = add_seconds(to_local("to_utc"), -assumptions.shift_change * HOUR)
    locations = current_stations(stations, "lat", "lng").filter(
        is_valid_coordinate("lat", "lng")
    )
    visits_with_location = null_safe_join(visits, locations, ["station_id"])
    stops = stage(
        visits_with_location.withColumns(
            {
                # Visit IDs sort chronologically. A tour uses the ID of its first stop.
                "visit": F.expr("concat(string(to_utc), '@', station_id)"),
                "service_date": date_of(shift_time),
            }
        )
    )
    stops = _with_glitch_flag(stops)
    legs = _match_legs(stops.filter("NOT is_glitch"), assumptions)
    tour_stops = with_chain_heads(stops, "visit", legs)

    # Stop times strictly increase within one day, which bounds the window partition size.
    tour_window = Window.partitionBy("head").orderBy("visit")
    net_delivered = F.sum("unexplained_delta").over(cumulative_frame(tour_window))
    prev_location = (F.lag(name).over(tour_window) for name in ("lat", "lng"))
    initial_load = F.greatest(
        F.max("delivered").over(unbounded_frame(tour_window)), F.lit(0)
    )
    return tour_stops.withColumn("delivered", net_delivered).select(
        F.expr("head AS tour_id"),
        "service_date",
        F.row_number().over(tour_window).alias("stop"),
        F.count("*").over(unbounded_frame(tour_window)).alias("tour_stops"),
        "station_id",
        "from_utc",
        "to_utc",
        "kind",
        F.expr("abs(unexplained_delta) AS bikes"),
        haversine_km(*prev_location, "lat", "lng").alias("leg_km"),
        (initial_load - F.col("delivered")).alias("bikes_on_board"),
        "is_glitch",
    )


def _with_glitch_flag(stops: DataFrame) -> DataFrame:
    window = Window.partitionBy("station_id", "service_date").orderBy("to_utc")

    def build_delta(time_column: str, sign: str) -> Column:
        return F.expr(f"struct({time_column} AS at, {sign}unexplained_delta AS bikes)")

    reversed_by_next = (
        F.lead(build_delta("from_utc", "-"))
        .over(window)
        .eqNullSafe(build_delta("to_utc", "+"))
    )
    reverses_prev = (
        F.lag(build_delta("to_utc", "-"))
        .over(window)
        .eqNullSafe(build_delta("from_utc", "+"))
    )
    return stops.withColumn("is_glitch", reversed_by_next | reverses_prev)


def _match_legs(stops: DataFrame, assumptions: TruckAssumptions) -> DataFrame:
    """Greedily match visits into (source, target) legs."""
    endpoints = stops.select(
        "service_date",
        F.col("visit").alias("id"),
        F.explode(F.lit([True, False])).alias("is_source"),
        "lat",
        "lng",
        epoch_seconds("from_utc").alias("begins"),
        epoch_seconds("to_utc").alias("ends"),
        F.expr("sign(unexplained_delta) AS direction"),
        # Truncate the hash to 53 bits so it is exactly representable as a double.
        F.expr("shiftright(xxhash64(station_id), 11) AS station"),
    )
    km_per_second = assumptions.speed_kmh / HOUR
    feature_scales = {
        "begins": km_per_second,
        "ends": km_per_second,
        "direction": km_per_second * assumptions.same_kind_penalty_minutes * MINUTE,
        "station": 0.0,
    }
    legs = greedy_matching(
        endpoints, "service_date", _leg_cost(assumptions), feature_scales
    )
    return legs.selectExpr("source.id AS source", "target.id AS target")


def _leg_cost(assumptions: TruckAssumptions) -> Cost:
    """Build a function that returns a leg's cost in seconds, or infinity if it is infeasible.

    Driving time counts twice. Unexplained time and two stops of the same kind add penalties.
    """
    max_km = assumptions.max_leg_km
    seconds_per_km = HOUR / assumptions.speed_kmh
    max_leg_sec = assumptions.max_leg_minutes * MINUTE
    stop_sec = assumptions.stop_minutes * MINUTE
    penalty_sec = assumptions.same_kind_penalty_minutes * MINUTE

    def compute_cost(km, source, target):
        (source_low, source_high), (target_low, target_high) = source, target
        # Lower and upper bounds on each feature's change from source to target.
        min_delta = [
            after - before
            for after, before in zip(target_low, source_high, strict=True)
        ]
        max_delta = [
            after - before
            for after, before in zip(target_high, source_low, strict=True)
        ]
        same_kind, same_station = (
            (min_delta[i] == 0) & (max_delta[i] == 0) for i in (2, 3)
        )
        drive_sec = km * seconds_per_km
        required_sec = drive_sec + stop_sec
        # Required time plus its absolute difference from the time between the visits' midpoints.
        time_cost = np.maximum(
            (min_delta[0] + min_delta[1]) / 2,
            2 * required_sec - (max_delta[0] + max_delta[1]) / 2,
        )
        total = np.floor(
            np.maximum(time_cost, required_sec) + drive_sec + penalty_sec * same_kind
        )
        is_time_feasible = (
            (max_delta[1] > 0)
            & (min_delta[1] <= max_leg_sec)
            & (target_high[1] >= source_low[0] + required_sec)
        )
        return np.where(
            (km <= max_km) & is_time_feasible & ~same_station, total, np.inf
        )

    return compute_cost
