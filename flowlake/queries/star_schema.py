"""Queries for the silver, dimension and fact tables."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.jobs.build import QualityGateMode, build
from flowlake.jobs.compaction import cluster_fact
from flowlake.jobs.models import MODELS, BuildOptions
from flowlake.jobs.stations import merge_station_loads, store_station_xref
from flowlake.jobs.trip_fact import merge_new_trips
from flowlake.jobs.trip_refresh import quarantine_trips
from flowlake.lake import catalog
from flowlake.lake.scratch import ScratchDir, stage
from flowlake.lake.table import Table
from flowlake.operators.joins import union_by_name
from flowlake.plans import dimensions, stations
from flowlake.quality.checks import enforce_suite
from flowlake.quality.suites import HISTORY_SUITE
from flowlake.queries.data import WEEK_END, DataLoader
from flowlake.session import run_concurrently


def stg_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each ride, with both local and UTC timestamps."""
    return DataLoader(spark, data_dir).trips()


def stg_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each station reading, with a UTC timestamp and boolean flags."""
    return DataLoader(spark, data_dir).status()


def trips_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid silver trips and return them with their rejection reasons."""
    loader = DataLoader(spark, data_dir)
    warehouse = loader.warehouse()
    quarantine_trips(warehouse, loader.read("bronze_trips"))
    return warehouse.read(catalog.REJECTED_TRIPS).select(
        "ride_id", "_source_file", "reasons"
    )


def station_snapshot_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 station history, with a validity interval for each version."""
    loader = DataLoader(spark, data_dir)
    warehouse = loader.warehouse()
    merge_station_loads(warehouse, loader.read("station_loads"))
    enforce_suite(HISTORY_SUITE, warehouse.read)
    return warehouse.read(catalog.STATION_HISTORY)


def station_xref(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map trip station codes to feed stations by code, falling back to name and distance."""
    loader = DataLoader(spark, data_dir)
    return store_station_xref(
        loader.warehouse(), loader.trips("end_lng"), loader.stations()
    )


def dim_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station dimension, with one surrogate key per station version."""
    loader = DataLoader(spark, data_dir)
    return loader.store(catalog.DIM_STATION, loader.stations())


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension over the full date range of trips and readings."""
    loader = DataLoader(spark, data_dir)
    calendar = dimensions.dim_date(loader.trips("ended_at"), loader.observations())
    return loader.store(catalog.DIM_DATE, calendar)


def small_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the member type, rideable type and time dimensions, and return their union."""
    loader = DataLoader(spark, data_dir)
    warehouse = loader.warehouse()
    types = stage(
        loader.trips("member_casual")
        .select("member_casual", "rideable_type")
        .distinct()
    )
    tables = [
        (catalog.DIM_MEMBER_TYPE, dimensions.dim_member_type(types)),
        (catalog.DIM_RIDEABLE_TYPE, dimensions.dim_rideable_type(types)),
        (catalog.DIM_TIME, dimensions.dim_time(spark)),
    ]
    member_types, rideable_types, hours = run_concurrently(
        spark, [partial(warehouse.store, *pair) for pair in tables]
    )
    return union_by_name(
        member_types.selectExpr(
            "'dim_member_type' AS dimension", "member_type AS dim_value"
        ),
        rideable_types.selectExpr(
            "'dim_rideable_type' AS dimension", "rideable_type AS dim_value"
        ),
        hours.selectExpr(
            "'dim_time' AS dimension", "string(time_key) AS dim_value", "period_of_day"
        ),
    )


def fct_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh the trip fact with each ride's keys, duration and straight-line distance."""
    loader = DataLoader(spark, data_dir)
    return loader.store(catalog.FCT_TRIP, loader.trip_fact(loader.stations()))


def fct_trip_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trip fact in monthly runs, loading only rides after the high-water mark."""
    loader = DataLoader(spark, data_dir)
    fact = loader.warehouse().table(catalog.FCT_TRIP_INCREMENTAL)
    merge_new_trips(
        fact, loader.read("bronze_trips"), loader.stations(), high_water_mark=True
    )
    return fact.read()


def fct_trip_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trip fact with monthly upserts, including late-arriving and corrected rides."""
    loader = DataLoader(spark, data_dir)
    fact = loader.warehouse().table(catalog.FCT_TRIP_MERGED)
    merge_new_trips(fact, loader.read("bronze_trips"), loader.stations())
    return fact.read()


def fct_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the status fact with each reading's keys, lag and gap since the previous reading."""
    loader = DataLoader(spark, data_dir)
    return loader.store(
        catalog.FCT_STATION_STATUS, loader.status_fact(loader.stations())
    )


def fact_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both facts, cluster each day by station and return the resulting layout by station."""
    loader = DataLoader(spark, data_dir)
    warehouse = loader.warehouse()
    station_dim = stage(loader.stations())
    trips, readings = map(
        warehouse.table, (catalog.FCT_TRIP, catalog.FCT_STATION_STATUS)
    )

    def write_trips(scratch: ScratchDir) -> None:
        trips.copy_from(loader.trip_fact(station_dim, scratch))

    def write_readings(scratch: ScratchDir) -> None:
        readings.replace(
            loader.status_fact(station_dim, scratch, in_day_order=True), gather=False
        )

    def cluster_table(fact: Table) -> DataFrame:
        return cluster_fact(fact).select(F.lit(fact.spec.name).alias("fact"), "*")

    with ScratchDir(spark) as scratch:
        run_concurrently(
            spark, [partial(write, scratch) for write in (write_trips, write_readings)]
        )
    return union_by_name(
        *run_concurrently(
            spark, [partial(cluster_table, fact) for fact in (trips, readings)]
        )
    )


def trip_station_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trip to the station versions valid at trip time (a point-in-time join)."""
    loader = DataLoader(spark, data_dir)
    return stations.trip_station_versions(
        loader.trips("end_station_id"), loader.stations()
    )


def warehouse_gated_build(
    spark: SparkSession, data_dir: str, as_of: datetime = WEEK_END
) -> DataFrame:
    """Build all models under each quality gate mode and report their statuses and row counts."""
    loader = DataLoader(spark, data_dir)

    def run_build(gate: QualityGateMode) -> DataFrame:
        warehouse = loader.warehouse(
            "bronze_trips", "bronze_station_status", "station_loads", "test_results"
        )
        report = build(warehouse, gate=gate, options=BuildOptions(as_of=as_of))
        model = F.col("table_name")
        layer_by_model = F.create_map(
            *(
                F.lit(text)
                for name in MODELS
                for text in (name, MODELS[name].table.layer)
            )
        )
        was_built = model.isin(*report.built)
        return warehouse.row_counts(MODELS).select(
            F.lit(gate).alias("gate"),
            model.alias("model"),
            layer_by_model[model].alias("layer"),
            F.when(was_built, "built").otherwise("skipped").alias("status"),
            F.when(was_built, F.col("row_count")).alias("row_count"),
        )

    return union_by_name(
        *run_concurrently(
            spark, [partial(run_build, "error"), partial(run_build, "warn")]
        )
    )
