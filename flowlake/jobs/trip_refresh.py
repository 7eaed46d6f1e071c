"""Incrementally refresh silver trips and the trip fact table from new bronze rides."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from flowlake.lake import catalog
from flowlake.lake.scratch import ScratchDir
from flowlake.lake.table import Watermark, Table
from flowlake.lake.warehouse import Warehouse
from flowlake.operators.differences import diff_rows
from flowlake.operators.joins import union_by_name, anti_join
from flowlake.operators.sieve import key_hash, split_by_bloom_filter
from flowlake.plans.facts import fct_trip
from flowlake.plans.silver import stg_trips, with_rejection_reasons
from flowlake.plans.stations import station_codes
from flowlake.session import run_concurrently

# Each table's watermark is the last bronze version it has processed.
_BRONZE_WATERMARK_KEY = "bronze"
_TABLES_BY_PREDICATE = {
    "reasons IS NULL": catalog.STG_TRIPS,
    "reasons IS NOT NULL": catalog.REJECTED_TRIPS,
}


def quarantine_trips(
    warehouse: Warehouse, bronze: DataFrame, watermark: Watermark | None = None
) -> None:
    """Write valid rides to `stg_trips` and invalid rides, with reasons, to `rejected_trips`."""
    with ScratchDir(warehouse.spark) as scratch:
        validated = with_rejection_reasons(stg_trips(bronze, scratch=scratch))
        writes = [
            partial(
                warehouse.table(table).copy_from, validated.filter(predicate), watermark
            )
            for predicate, table in _TABLES_BY_PREDICATE.items()
        ]
        run_concurrently(warehouse.spark, writes)


def reset_watermarks(warehouse: Warehouse) -> None:
    """Force the next refresh to reprocess all of bronze. Required after bronze rows are removed."""
    for table in (catalog.FCT_TRIP, *_TABLES_BY_PREDICATE.values()):
        warehouse.table(table).forget(_BRONZE_WATERMARK_KEY)


def refresh_silver_trips(warehouse: Warehouse) -> None:
    """Merge newly ingested rides into silver and quarantine, moving any whose validity changed."""
    bronze = warehouse.table(catalog.TRIPS)
    tables = {
        predicate: warehouse.table(table)
        for predicate, table in _TABLES_BY_PREDICATE.items()
    }
    watermark = Watermark(_BRONZE_WATERMARK_KEY, bronze.snapshot().version)
    positions = [table.position(_BRONZE_WATERMARK_KEY) for table in tables.values()]
    if None in positions:
        quarantine_trips(warehouse, bronze.read(version=watermark.position), watermark)
    elif bronze.partitions_written_since(min(positions)) != set():
        new_trips = bronze.read_written(min(positions), watermark.position)
        with ScratchDir(warehouse.spark) as scratch:
            ride_ids = scratch.stage(new_trips.select("ride_id").distinct())
            trip_versions = union_by_name(
                new_trips, *(table.read_keys(ride_ids) for table in tables.values())
            )
            validated = scratch.stage(with_rejection_reasons(stg_trips(trip_versions)))
            merges = [
                partial(
                    table.merge,
                    validated.filter(predicate),
                    ["ride_id"],
                    watermark,
                    replacing=ride_ids,
                )
                for predicate, table in tables.items()
            ]
            run_concurrently(warehouse.spark, merges)


def refresh_trip_fact(warehouse: Warehouse) -> None:
    """Merge newly ingested rides into the fact table. Other rides keep their station keys."""
    bronze = warehouse.table(catalog.TRIPS)
    silver = warehouse.table(catalog.STG_TRIPS)
    fact = warehouse.table(catalog.FCT_TRIP)
    codes = station_codes(warehouse.read(catalog.DIM_STATION))
    watermark = Watermark(
        _BRONZE_WATERMARK_KEY, silver.position(_BRONZE_WATERMARK_KEY) or 0
    )
    last_version = fact.position(_BRONZE_WATERMARK_KEY)
    if fact.snapshot().covers(watermark):
        return
    if not fact.has_files():
        fact.copy_from(fct_trip(silver.read(), codes), watermark)
        return
    with ScratchDir(warehouse.spark) as scratch:
        if last_version is None:
            _merge_differences(fact, fct_trip(silver.read(), codes), watermark, scratch)
        else:
            new_trips = bronze.read_written(last_version, watermark.position)
            ride_ids = scratch.stage(new_trips.select("ride_id").distinct())
            updates = fct_trip(silver.read_keys(ride_ids), codes)
            fact.merge(updates, ["ride_id"], watermark, replacing=ride_ids)


def _merge_differences(
    fact: Table, source: DataFrame, watermark: Watermark, scratch: ScratchDir
) -> None:
    """Apply the inserts, updates and deletes needed to make `fact` match `source`."""
    key_cols = ["ride_id"]
    changes = scratch.stage(diff_rows(fact.read(), source, [*key_cols, "trip_date"]))
    added = changes.filter("is_new")
    # Bloom filter false positives are harmless: an unchanged ride is rewritten as is.
    updates, _ = split_by_bloom_filter(
        source, key_cols, added.select(key_hash(key_cols)), scratch
    )
    to_remove = union_by_name(
        changes.filter("NOT is_new"), anti_join(updates, added, key_cols)
    )
    to_remove = scratch.stage(to_remove.select(*key_cols, "trip_date"))
    partitions = fact.partitions_of(to_remove)
    fact.merge(
        updates,
        key_cols,
        watermark,
        replacing=to_remove,
        within=partitions,
        gather=fact.is_scattered(updates),
    )
