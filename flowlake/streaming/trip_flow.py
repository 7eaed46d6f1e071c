"""Hourly departures and arrivals per station, updated incrementally as trip files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlake.functions.temporal import hour_start
from flowlake.lake import catalog
from flowlake.lake.scratch import ScratchDir
from flowlake.lake.table import Watermark
from flowlake.lake.warehouse import Warehouse
from flowlake.plans.flow import trip_events
from flowlake.plans.silver import deduplicate_trips, with_utc_times
from flowlake.streaming.runner import run_stream


def maintain_trip_flow(
    warehouse: Warehouse, bronze: DataFrame, every: str | None = None
) -> None:
    """Maintain `trip_flow` from a stream of bronze trips, counting only each ride's latest record.

    `counted_rides` stores the record that was counted, so that a correction can retract it.
    """
    flow_table = warehouse.table(catalog.TRIP_FLOW).create()
    rides_table = warehouse.table(catalog.COUNTED_RIDES)

    def process_batch(
        batch: DataFrame, watermark: Watermark, scratch: ScratchDir
    ) -> None:
        previous = rides_table.read()
        if rides_table.has_files():
            previous = scratch.stage(
                rides_table.read_keys(batch.select("ride_id").distinct())
            )
        latest = scratch.stage(
            deduplicate_trips(previous.union(batch), through="end_station_id")
        )
        flow_table.fold_in(
            _compute_flow_deltas(latest, 1).union(_compute_flow_deltas(previous, -1)),
            _aggregate_flow_totals,
            watermark,
        )
        partitions = (
            rides_table.partitions_of(previous) if rides_table.has_files() else None
        )
        rides_table.merge(
            latest, ["ride_id"], watermark, replacing=previous, within=partitions
        )

    run_stream(
        warehouse,
        "trip-flow",
        bronze.select(*rides_table.spec.schema),
        process_batch,
        every,
    )


def _compute_flow_deltas(rides: DataFrame, sign: int) -> DataFrame:
    return trip_events(with_utc_times(rides)).select(
        "code",
        hour_start("at").alias("hour_utc"),
        F.expr(f"departures * {sign} AS trips_out"),
        F.expr(f"arrivals * {sign} AS trips_in"),
    )


def _aggregate_flow_totals(partial_counts: DataFrame) -> DataFrame:
    return (
        partial_counts.groupBy("code", "hour_utc")
        .agg(F.expr("sum(trips_out) AS trips_out"), F.expr("sum(trips_in) AS trips_in"))
        .filter("trips_out != 0 OR trips_in != 0")
    )
