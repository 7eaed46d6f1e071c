"""Silver and gold model definitions, with their dependencies and write logic."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlake.functions.temporal import utc_now
from flowlake.jobs import trip_refresh
from flowlake.jobs.stations import merge_station_loads
from flowlake.jobs.status_fact import (
    rebuild_silver_status,
    refresh_silver_status,
    refresh_status_fact,
)
from flowlake.lake import catalog
from flowlake.lake.scratch import ScratchDir
from flowlake.lake.table import Watermark, TableSpec
from flowlake.lake.warehouse import Warehouse
from flowlake.plans import dimensions, facts, health, silver, stations


@dataclass(frozen=True)
class BuildOptions:
    """Options that control a build.

    `quarantine` moves invalid trips to the rejected table so they don't fail the silver checks.
    `incremental` merges only changed data; for trips, it also requires `quarantine`.
    `as_of` is the reporting time for the health mart (default: now).
    """

    quarantine: bool = False
    incremental: bool = False
    as_of: datetime | None = None


Writer = Callable[[Warehouse, BuildOptions], None]


@dataclass(frozen=True)
class Model:
    table: TableSpec
    parents: tuple[str, ...]
    write: Writer


MODELS: dict[str, Model] = {}


def _register_model(
    table: TableSpec, *parents: TableSpec
) -> Callable[[Writer], Writer]:
    def register(writer: Writer) -> Writer:
        MODELS[table.name] = Model(
            table, tuple(parent.name for parent in parents), writer
        )
        return writer

    return register


def _register_derived_model(
    table: TableSpec, plan: Callable[..., DataFrame], *parents: TableSpec
) -> None:
    """Register a full-refresh model that runs `plan` on its parents and writes if rows differ."""

    @_register_model(table, *parents)
    def write(warehouse: Warehouse, options: BuildOptions) -> None:
        watermark = _get_input_watermark(warehouse, options, *parents)
        warehouse.table(table).replace_if_different(
            plan(*map(warehouse.read, parents)), watermark
        )


def _get_input_watermark(
    warehouse: Warehouse, options: BuildOptions, *inputs: TableSpec
) -> Watermark | None:
    """For incremental builds, return a watermark that skips the write if no input has changed."""
    version_sum = sum(warehouse.table(table).snapshot().version for table in inputs)
    return Watermark("inputs", version_sum) if options.incremental else None


@_register_model(catalog.STG_TRIPS)
def _stg_trips(warehouse: Warehouse, options: BuildOptions) -> None:
    if options.incremental and options.quarantine:
        trip_refresh.refresh_silver_trips(warehouse)
        return
    trip_refresh.reset_watermarks(warehouse)
    bronze = warehouse.read(catalog.TRIPS)
    if options.quarantine:
        trip_refresh.quarantine_trips(warehouse, bronze)
        return
    with ScratchDir(warehouse.spark) as scratch:
        warehouse.table(catalog.STG_TRIPS).copy_from(
            silver.stg_trips(bronze, scratch=scratch)
        )
    rejected = warehouse.table(catalog.REJECTED_TRIPS)
    if rejected.has_files():
        # Rows quarantined by an earlier build are now back in silver.
        rejected.drop_rows_of(rejected.snapshot().version)


@_register_model(catalog.STG_STATION_STATUS)
def _stg_station_status(warehouse: Warehouse, options: BuildOptions) -> None:
    if options.incremental:
        refresh_silver_status(warehouse)
    else:
        bronze = warehouse.read(catalog.STATION_STATUS)
        rebuild_silver_status(warehouse.table(catalog.STG_STATION_STATUS), bronze)


@_register_model(catalog.STATION_HISTORY)
def _station_history(warehouse: Warehouse, options: BuildOptions) -> None:
    watermark = _get_input_watermark(warehouse, options, catalog.STATION_INFORMATION)
    merge_station_loads(
        warehouse, warehouse.read(catalog.STATION_INFORMATION), watermark
    )


_register_derived_model(
    catalog.DIM_STATION, stations.dim_station, catalog.STATION_HISTORY
)
_register_derived_model(
    catalog.DIM_MEMBER_TYPE, dimensions.dim_member_type, catalog.STG_TRIPS
)
_register_derived_model(
    catalog.DIM_RIDEABLE_TYPE, dimensions.dim_rideable_type, catalog.STG_TRIPS
)


@_register_model(catalog.DIM_TIME)
def _dim_time(warehouse: Warehouse, options: BuildOptions) -> None:
    hours = dimensions.dim_time(warehouse.spark)
    warehouse.table(catalog.DIM_TIME).replace(
        hours, _get_input_watermark(warehouse, options)
    )


@_register_model(catalog.DIM_DATE, catalog.STG_TRIPS, catalog.STG_STATION_STATUS)
def _dim_date(warehouse: Warehouse, options: BuildOptions) -> None:
    date_dim = warehouse.table(catalog.DIM_DATE)
    trips = warehouse.table(catalog.STG_TRIPS)
    status = warehouse.table(catalog.STG_STATION_STATUS)
    days = status.partitions()
    bounds = days[:1] + days[-1:]
    watermark = Watermark("trips", trips.snapshot().version)
    covers_trips = date_dim.snapshot().covers(watermark)
    if not (options.incremental and date_dim.exists()):
        extra_inputs = [trips.read()]
    elif not covers_trips:
        extra_inputs = [trips.read(), date_dim.read()]
    elif date_dim.read().filter(
        F.col("date_day").cast("string").isin(bounds)
    ).count() < len({*bounds}):
        extra_inputs = [date_dim.read()]
    else:
        return
    date_dim.replace(
        dimensions.dim_date(status.read(bounds), *extra_inputs),
        None if covers_trips else watermark,
    )


@_register_model(
    catalog.FCT_TRIP,
    catalog.STG_TRIPS,
    catalog.DIM_STATION,
    catalog.DIM_DATE,
    catalog.DIM_TIME,
)
def _fct_trip(warehouse: Warehouse, options: BuildOptions) -> None:
    if options.incremental and options.quarantine:
        trip_refresh.refresh_trip_fact(warehouse)
        return
    codes = stations.station_codes(warehouse.read(catalog.DIM_STATION))
    trips = facts.fct_trip(warehouse.read(catalog.STG_TRIPS), codes)
    warehouse.table(catalog.FCT_TRIP).copy_from(trips)


@_register_model(
    catalog.FCT_STATION_STATUS,
    catalog.STG_STATION_STATUS,
    catalog.DIM_STATION,
    catalog.DIM_DATE,
    catalog.DIM_TIME,
)
def _fct_station_status(warehouse: Warehouse, options: BuildOptions) -> None:
    if options.incremental:
        refresh_status_fact(warehouse)
    else:
        inputs = map(warehouse.read, (catalog.STG_STATION_STATUS, catalog.DIM_STATION))
        readings = facts.fct_station_status(*inputs, in_day_order=True)
        warehouse.table(catalog.FCT_STATION_STATUS).replace(readings, gather=False)


@_register_model(catalog.PLATFORM_HEALTH, catalog.FCT_TRIP, catalog.FCT_STATION_STATUS)
def _platform_health(warehouse: Warehouse, options: BuildOptions) -> None:
    """Write the health mart. It shows the previous run's checks, as this run's are saved later."""
    inputs = map(
        warehouse.read,
        (catalog.FCT_TRIP, catalog.FCT_STATION_STATUS, catalog.TEST_RESULTS),
    )
    as_of = options.as_of or utc_now()
    recent = warehouse.table(catalog.FCT_STATION_STATUS).read_days(
        (as_of - health.RECENT_WINDOW).date()
    )
    warehouse.table(catalog.PLATFORM_HEALTH).replace(
        health.platform_health(*inputs, as_of, recent)
    )
