"""Generate and backtest bike rebalancing recommendations."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlake.functions.temporal import (
    HOUR,
    hour_start,
    timestamp_ntz_lit,
    add_seconds,
    to_local,
)
from flowlake.operators.joins import null_safe_join
from flowlake.operators.nearest_pairs import nearest_pairs
from flowlake.plans.demand import with_expected_flow
from flowlake.plans.flow import TRUCK_MIN_BIKES
from flowlake.plans.silver import bike_counts
from flowlake.plans.stations import current_stations

BRING_BIKES = "REDISTRIBUTE_BIKES"
REMOVE_BIKES = "REMOVE_BIKES"
NO_ACTION = "NONE"
ACTIONS = (BRING_BIKES, REMOVE_BIKES, NO_ACTION)


@dataclass(frozen=True)
class RebalancingPolicy:
    """Target fill ratio, action thresholds and peak-hour weighting for rebalancing."""

    target_ratio: float = 0.5
    bring_below: float = 0.25
    remove_above: float = 0.75
    peak_hours: tuple[int, ...] = (7, 8, 9, 16, 17, 18, 19)
    peak_weight: float = 2.0


def recommendations(
    status: DataFrame,
    stations: DataFrame,
    baseline: DataFrame,
    first_run: datetime,
    last_run: datetime,
    policy: RebalancingPolicy = RebalancingPolicy(),
) -> DataFrame:
    """Compute each station's action and priority at every full UTC hour in the given range.

    A station is included if it has positive capacity and reported in the hour up to and including
    the run. Its latest bike count plus the hour's baseline demand gives a projected fill ratio,
    which is compared with the policy thresholds.
    """
    # Assign each reading to the next hourly run, and also to the current one if exactly on the hour.
    next_runs = [
        hour_start(add_seconds("observed_at_utc", offset))
        for offset in (HOUR - 1, HOUR)
    ]
    counts = (
        bike_counts(status)
        .filter(
            F.col("observed_at_utc") >= add_seconds(timestamp_ntz_lit(first_run), -HOUR)
        )
        .filter(F.col("observed_at_utc") <= timestamp_ntz_lit(last_run))
        .withColumn("run_at", F.explode(F.array_distinct(F.array(*next_runs))))
        .filter(
            F.col("run_at").between(
                timestamp_ntz_lit(first_run), timestamp_ntz_lit(last_run)
            )
        )
        .groupBy("station_id", "run_at")
        .agg(F.expr("max_by(num_bikes_available, observed_at_utc) AS bikes_available"))
    )
    capacities = current_stations(stations, "capacity").filter("capacity > 0")
    inventory = null_safe_join(counts, capacities, ["station_id"], "inner").withColumn(
        "wall", to_local("run_at")
    )
    projected = F.expr("(bikes_available + expected_demand) / capacity")
    weight = F.when(
        F.hour("wall").isin(*policy.peak_hours), policy.peak_weight
    ).otherwise(1.0)
    action = (
        F.when(projected < policy.bring_below, BRING_BIKES)
        .when(projected > policy.remove_above, REMOVE_BIKES)
        .otherwise(NO_ACTION)
    )
    output_columns = {
        "fill_ratio": F.expr("bikes_available / capacity"),
        "projected_ratio": projected,
        "priority_score": F.abs(projected - policy.target_ratio)
        * F.col("capacity")
        * weight,
        "action": action,
    }
    with_demand = with_expected_flow(inventory, "wall", baseline, "expected_demand")
    return with_demand.withColumns(output_columns).drop("wall")


def backtest(
    recommended: DataFrame, flow: DataFrame, min_bikes: int = TRUCK_MIN_BIKES
) -> DataFrame:
    """Build a 3x3 confusion matrix of recommended actions vs. those inferred for the next hour.

    On the diagonal, `share` is the precision of that recommended action.
    """
    observed = flow.filter("unexplained_delta IS NOT NULL AND NOT has_gap").selectExpr(
        "station_id",
        "hour_utc AS run_at",
        "abs(unexplained_delta) AS bikes",
        f"""CASE WHEN unexplained_delta >= {min_bikes} THEN '{BRING_BIKES}'
            WHEN unexplained_delta <= -{min_bikes} THEN '{REMOVE_BIKES}'
            ELSE '{NO_ACTION}' END AS observed""",
    )
    pairs = recommended.join(observed, ["station_id", "run_at"]).selectExpr(
        "action AS recommended", "observed", "bikes"
    )
    cells = ", ".join(
        f"struct('{predicted}', '{actual}', NULL)"
        for predicted, actual in product(ACTIONS, ACTIONS)
    )
    empty_cells = recommended.sparkSession.range(0, 1, numPartitions=1).selectExpr(
        f"inline(array({cells}))"
    )
    matrix = (
        pairs.union(empty_cells)
        .groupBy("recommended", "observed")
        .agg(
            F.expr("count(bikes) AS station_hours"),
            F.expr("coalesce(sum(bikes), 0) AS bikes_moved"),
        )
    )
    recommended_hours = F.sum("station_hours").over(Window.partitionBy("recommended"))
    return matrix.withColumn("share", F.try_divide("station_hours", recommended_hours))


def transfer_pairs(
    recommended: DataFrame,
    stations: DataFrame,
    max_metres: int = 2_000,
    policy: RebalancingPolicy = RebalancingPolicy(),
) -> DataFrame:
    """Pair overstocked stations with nearby understocked ones in each run, closest pairs first.

    `bikes` is the smaller of the donor's surplus and the receiver's deficit relative to the target.
    """
    actionable = recommended.filter(F.col("action") != NO_ACTION)
    points = null_safe_join(
        actionable, current_stations(stations, "lat", "lng"), ["station_id"]
    ).selectExpr(
        "run_at",
        "station_id AS id",
        f"action = '{REMOVE_BIKES}' AS is_source",
        "lat",
        "lng",
        f"abs(bikes_available + expected_demand - capacity * {policy.target_ratio}D) AS excess",
    )
    return nearest_pairs(points, "run_at", max_metres).selectExpr(
        "run_at",
        "source.id AS donor_id",
        "target.id AS receiver_id",
        "distance_m",
        "floor(least(source.excess, target.excess)) AS bikes",
    )


def inventory_projection(
    current_status: DataFrame, baseline: DataFrame, as_of: datetime, hours: int = 24
) -> DataFrame:
    """Project each station's hourly inventory from `as_of` using only baseline demand.

    Inventory is clamped between zero and capacity at each step; excess demand is not carried over.
    """
    forecast_steps = (
        current_status.filter("fill_ratio IS NOT NULL")
        .select("station_id", "capacity", "num_bikes_available")
        .withColumn("step", F.expr(f"explode(sequence(0, {hours - 1}))"))
    )
    local_time = to_local(add_seconds(timestamp_ntz_lit(as_of), F.col("step") * HOUR))
    demand = (
        with_expected_flow(forecast_steps, local_time, baseline, "flow")
        .groupBy("station_id", "capacity", "num_bikes_available")
        .agg(F.expr("sort_array(collect_list(struct(step, flow))).flow AS flows"))
    )
    inventory_sql = """aggregate(
        flows,
        array(double(least(greatest(num_bikes_available, 0), capacity))),
        (stocks, flow) ->
            array_append(stocks, least(greatest(element_at(stocks, -1) + flow, 0), capacity))
    )"""
    return (
        demand.selectExpr(
            "station_id",
            "capacity",
            f"posexplode({inventory_sql}) AS (hours_ahead, stock)",
        )
        .filter("hours_ahead > 0")
        .withColumn("projected_bikes", F.round("stock", 6))
        .selectExpr(
            "station_id",
            "hours_ahead",
            "projected_bikes",
            """CASE projected_bikes WHEN 0 THEN 'empty' WHEN capacity THEN 'full' ELSE 'ok' END
                AS outlook""",
        )
    )
