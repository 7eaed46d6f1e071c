"""Write the data marts and the rebalancing recommendation history."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlake.functions.temporal import timestamp_ntz_lit, to_local_datetime
from flowlake.jobs.stations import store_station_xref
from flowlake.lake import catalog
from flowlake.lake.table import Watermark
from flowlake.lake.warehouse import Warehouse
from flowlake.plans.availability import OccupancyThresholds, current_status
from flowlake.plans.demand import demand_baseline, mean_per_slot, weekly_totals
from flowlake.plans.flow import station_flow_hourly, trip_events
from flowlake.plans.health import daily_summary
from flowlake.plans.rebalancing import NO_ACTION, RebalancingPolicy, recommendations
from flowlake.plans.stations import resolve_station_ids
from flowlake.session import run_concurrently

_INPUTS = (catalog.STG_TRIPS, catalog.STG_STATION_STATUS, catalog.DIM_STATION)


def refresh_marts(
    warehouse: Warehouse, thresholds: OccupancyThresholds = OccupancyThresholds()
) -> None:
    """Rebuild the data marts and the public summary. The warehouse must already be built."""
    trips, status, stations = map(warehouse.read, _INPUTS)
    marts = [
        (catalog.STATION_FLOW_HOURLY, station_flow_hourly(trips, status, stations)),
        (catalog.STATION_STATUS_CURRENT, current_status(status, stations, thresholds)),
        (
            catalog.DAILY_SUMMARY,
            daily_summary(trips, status, warehouse.read(catalog.TEST_RESULTS)),
        ),
    ]
    write_tasks = [partial(warehouse.store, table, df) for table, df in marts]
    run_concurrently(
        warehouse.spark,
        [*write_tasks, partial(store_station_xref, warehouse, trips, stations)],
    )


def recommend_hour(
    warehouse: Warehouse,
    as_of: datetime,
    policy: RebalancingPolicy = RebalancingPolicy(),
) -> DataFrame:
    """Record the run at `as_of` floored to the hour; return actionable rows, most urgent first."""
    run_at = as_of.replace(minute=0, second=0, microsecond=0)
    status_table = warehouse.table(catalog.STG_STATION_STATUS)
    status = status_table.read_days((run_at - timedelta(hours=1)).date(), run_at.date())
    stations = warehouse.read(catalog.DIM_STATION)
    baseline = _get_baseline_before(warehouse, to_local_datetime(run_at))
    record_recommendations(
        warehouse, status, stations, baseline, run_at, run_at, policy
    )
    day_df = warehouse.table(catalog.RECOMMENDATIONS).read_days(
        run_at.date(), run_at.date()
    )
    run_df = day_df.filter(F.col("run_at") == timestamp_ntz_lit(run_at))
    return run_df.filter(F.col("action") != NO_ACTION).orderBy(F.desc("priority_score"))


def _get_baseline_before(warehouse: Warehouse, local_time: datetime) -> DataFrame:
    """Return the demand baseline from materialized totals, refreshed when silver trips change.

    Falls back to scanning the trips only if there are trips on or after the run date.
    """
    trips = warehouse.table(catalog.STG_TRIPS)
    totals = warehouse.table(catalog.WEEKLY_TOTALS)
    stations = warehouse.read(catalog.DIM_STATION)
    watermark = Watermark("trips", trips.snapshot().version)
    if not totals.snapshot().covers(watermark):
        totals.replace(
            weekly_totals(trip_events(trips.read(), local=True), "code"), watermark
        )
    if (
        totals.read()
        .filter(F.date_from_unix_date("last_day") >= local_time.date())
        .isEmpty()
    ):
        return mean_per_slot(resolve_station_ids(totals.read(), stations))
    return demand_baseline(trips.read(), stations, before=local_time)


def record_recommendations(
    warehouse: Warehouse,
    status: DataFrame,
    stations: DataFrame,
    baseline: DataFrame,
    first_run: datetime,
    last_run: datetime,
    policy: RebalancingPolicy = RebalancingPolicy(),
) -> None:
    """Compute hourly recommendations for a time range, overwriting existing rows in that range."""
    updates = recommendations(status, stations, baseline, first_run, last_run, policy)
    in_range = F.col("run_at").between(
        timestamp_ntz_lit(first_run), timestamp_ntz_lit(last_run)
    )
    day_offsets = range((last_run.date() - first_run.date()).days + 1)
    days = [
        (first_run.date() + timedelta(days=offset)).isoformat()
        for offset in day_offsets
    ]
    history = warehouse.table(catalog.RECOMMENDATIONS)
    history.rewrite(
        lambda existing: existing.filter(~in_range).unionByName(updates), days
    )
