"""Ingest the monthly trip archives into bronze."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlake.functions.temporal import timestamp_ntz_lit, utc_now
from flowlake.lake import catalog
from flowlake.lake.scratch import ScratchDir
from flowlake.lake.table import Watermark, Table
from flowlake.lake.warehouse import Warehouse
from flowlake.operators.joins import null_safe_join, semi_join, anti_join
from flowlake.plans import manifest as plans
from flowlake.plans.audits import rows_per_file
from flowlake.plans.silver import deduplicate_trips
from flowlake.session import run_concurrently
from flowlake.sources.archives import (
    get_loadable_records,
    parse_archives,
    validate_archives,
)
from flowlake.sources.listing import TripBucket, get_listed_objects, period_files

_WRITER_ID = "trip-load"


def ingest_trip_files(
    warehouse: Warehouse,
    pages: DataFrame,
    archives: DataFrame,
    groups: Sequence[str] | None = None,
    periods: Sequence[str] | None = None,
    reload: bool = False,
    bucket: TripBucket = TripBucket(),
) -> DataFrame:
    """Land and load every new or republished archive in the bucket listing `pages`.

    `groups` and `periods` ('YYYY-MM') filter the archives, and `reload` includes those already
    loaded. An invalid archive is skipped entirely and does not block the others. Returns one row
    per group and period with its `outcome`.
    """
    landing, bronze, manifest, last_load = warehouse.create(
        catalog.LANDED_ARCHIVES, catalog.TRIPS, catalog.MANIFEST, catalog.LAST_TRIP_LOAD
    )
    sync_manifest(warehouse)
    now = utc_now()
    with ScratchDir(warehouse.spark) as scratch:
        files = period_files(get_listed_objects(pages, scratch), bucket)
        load_plan = scratch.stage(
            plans.plan_loads(
                plans.requested_files(files, groups, periods), manifest.read(), reload
            )
        )
        archives_to_load = semi_join(
            archives, load_plan.filter("needs_load"), ["source_key"]
        )
        parsed, _ = run_concurrently(
            warehouse.spark,
            [
                lambda: scratch.stage(parse_archives(archives_to_load)),
                lambda: _land_archives(landing, archives, load_plan, now),
            ],
        )
        last_load.replace(plans.load_outcomes(load_plan, validate_archives(parsed)))
        outcomes = last_load.read()
        manifest.rewrite(
            lambda existing: plans.upsert_downloads(existing, outcomes, now)
        )

        valid_files = outcomes.filter("outcome = 'loaded'").selectExpr(
            "source_key", "batch_id AS _batch_id"
        )
        records = null_safe_join(
            parsed.filter("is_record"), valid_files, ["source_key"], "inner"
        ).withColumns(
            {
                "_source_file": F.col("source_key"),
                "_ingested_at": next_ingestion_timestamp(bronze, now),
            }
        )
        # All records share one ingestion timestamp, so they fall into a single partition.
        bronze.append(
            records,
            Watermark(_WRITER_ID, (bronze.position(_WRITER_ID) or 0) + 1),
            gather=False,
        )
    sync_manifest(warehouse)
    return outcomes


def backfill(
    warehouse: Warehouse,
    pages: DataFrame,
    archives: DataFrame,
    first_period: str,
    last_period: str,
    bucket: TripBucket = TripBucket(),
) -> DataFrame:
    """Reload a range of months for all groups; return bronze and silver row counts per file."""
    periods = list_month_periods(first_period, last_period)
    outcomes = ingest_trip_files(
        warehouse, pages, archives, None, periods, True, bucket
    )
    bronze = warehouse.read(catalog.TRIPS)
    counts = rows_per_file(bronze, deduplicate_trips(bronze, through="_source_file"))
    return outcomes.join(
        counts, F.expr("source_key = _source_file"), "left"
    ).selectExpr(
        "file_group",
        "period",
        "outcome",
        "source_key",
        "rows_loaded AS rows_appended",
        "coalesce(bronze_rows, 0) AS bronze_rows",
        "coalesce(silver_rows, 0) AS silver_rows",
    )


def convert_archives(warehouse: Warehouse, archives: DataFrame) -> DataFrame:
    """Write records from valid archives to `converted_trips`, bypassing the listing and manifest.

    Each archive's row count or rejection reason is written to `archive_verdicts`.
    """
    with ScratchDir(warehouse.spark) as scratch:
        parsed = scratch.stage(parse_archives(archives))
        records = get_loadable_records(parsed).withColumn(
            "_batch_id", F.lit(uuid4().hex)
        )
        converted, _ = run_concurrently(
            warehouse.spark,
            [
                lambda: warehouse.store(catalog.CONVERTED_TRIPS, records),
                lambda: warehouse.store(
                    catalog.ARCHIVE_VERDICTS, validate_archives(parsed)
                ),
            ],
        )
    return converted


def list_month_periods(first_period: str, last_period: str) -> list[str]:
    """Return all 'YYYY-MM' periods from `first_period` to `last_period`, inclusive."""
    first, last = (
        datetime.strptime(period, "%Y-%m") for period in (first_period, last_period)
    )
    if first > last:
        raise ValueError(f"{first_period} is later than {last_period}")
    months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    return [f"{month // 12:04d}-{month % 12 + 1:02d}" for month in months]


def _land_archives(
    landing: Table, archives: DataFrame, load_plan: DataFrame, now: datetime
) -> None:
    """Append raw archives to the landing table, once per source key and listed etag."""
    join_keys = ["source_key", "etag"]
    new_files = anti_join(
        load_plan.filter("needs_download").select(*join_keys), landing.read(), join_keys
    )
    new_files = new_files.withColumn("landed_at", timestamp_ntz_lit(now))
    landing.append(
        archives.select("source_key", "content").join(new_files, "source_key")
    )


def sync_manifest(warehouse: Warehouse) -> None:
    """Reconcile the manifest with bronze.

    The bronze commit is the source of truth for a load. If a run fails right after that commit,
    bronze is one load ahead of the manifest. The next run marks those files as loaded before
    planning its own load.
    """
    load_id = warehouse.table(catalog.TRIPS).position(_WRITER_ID)
    if load_id is not None:
        outcomes = warehouse.read(catalog.LAST_TRIP_LOAD)
        warehouse.table(catalog.MANIFEST).rewrite(
            lambda existing: plans.mark_loaded(existing, outcomes),
            mark=Watermark(_WRITER_ID, load_id),
        )


def next_ingestion_timestamp(bronze: Table, now: datetime) -> Column:
    """Return the later of `now` and the latest stored `_ingested_at` plus one microsecond.

    This ensures that reloaded rows take precedence when silver is deduplicated.
    """
    min_timestamp = bronze.read_latest().selectExpr(
        "max(_ingested_at) + INTERVAL 1 MICROSECOND"
    )
    return F.greatest(timestamp_ntz_lit(now), min_timestamp.scalar())
