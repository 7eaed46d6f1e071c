"""End-to-end pipeline entry points for a scheduler. Each is safe to rerun after an interruption."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from flowlake.functions.temporal import utc_now
from flowlake.jobs.build import BuildReport, build
from flowlake.jobs.models import BuildOptions
from flowlake.jobs.stations import refresh_station_list
from flowlake.jobs.trip_ingest import ingest_trip_files
from flowlake.lake import catalog
from flowlake.lake.warehouse import Warehouse
from flowlake.plans.freshness import Downtime
from flowlake.quality.alerts import (
    Alert,
    failed_check_alerts,
    dead_letter_alerts,
    check_freshness,
)
from flowlake.session import run_concurrently
from flowlake.sources.listing import TripBucket
from flowlake.streaming.consume import consume_topic
from flowlake.streaming.publish import publish_changes

_SHARED_MODELS = ("station_snapshot_scd2", "dim_station", "dim_date", "dim_time")
TRIP_MODELS = (
    "stg_trips",
    *_SHARED_MODELS,
    "dim_member_type",
    "dim_rideable_type",
    "fct_trip",
)
STATUS_MODELS = ("stg_station_status", *_SHARED_MODELS, "fct_station_status")


@dataclass(frozen=True)
class CycleReport:
    loaded: int
    build: BuildReport
    freshness: str
    alerts: list[Alert]


def run_monthly_batch(
    warehouse: Warehouse,
    pages: DataFrame,
    archives: DataFrame,
    groups: Sequence[str] | None = None,
    periods: Sequence[str] | None = None,
    bucket: TripBucket = TripBucket(),
) -> BuildReport:
    """Ingest new archives and update the trip fact table.

    Invalid trips are quarantined, and gold is built only if the quality gate passes.
    """
    with warehouse.exclusive("monthly-batch"):
        ingest_trip_files(warehouse, pages, archives, groups, periods, bucket=bucket)
        return build_trip_models(warehouse)


def build_trip_models(warehouse: Warehouse) -> BuildReport:
    """Merge new bronze trips into silver and, if the silver checks pass, into gold."""
    options = BuildOptions(quarantine=True, incremental=True)
    # Skip the status checks: the date dimension uses only the first and last reading dates.
    return build(
        warehouse, TRIP_MODELS, "error", options, unchecked=["stg_station_status"]
    )


def build_status_models(warehouse: Warehouse) -> BuildReport:
    """Merge new bronze readings into silver and gold, validating only the status models."""
    options = BuildOptions(incremental=True)
    return build(warehouse, STATUS_MODELS, "warn", options, unchecked=["stg_trips"])


def run_status_cycle(
    warehouse: Warehouse,
    polls: DataFrame,
    as_of: datetime | None = None,
    downtime: Downtime = Downtime(),
) -> CycleReport:
    """Ingest new polls from the stream, update the status fact table and collect alerts.

    Failed checks and alerts are non-blocking. Raises `LeaseHeldError` if another cycle is running.
    Freshness is evaluated at `as_of` (default: now), excluding planned `downtime`.
    """
    with warehouse.exclusive("status-cycle"):
        loaded_count = _load_status(warehouse, polls)
        as_of = as_of or utc_now()
        latest_readings = warehouse.table(catalog.STATION_STATUS).read_latest(
            as_of.date()
        )
        dead_letters = warehouse.read(catalog.DEAD_LETTERS)
        report, (freshness, freshness_alerts), dlq_alerts = run_concurrently(
            warehouse.spark,
            [
                lambda: build_status_models(warehouse),
                lambda: check_freshness(latest_readings, as_of, downtime),
                lambda: dead_letter_alerts(dead_letters),
            ],
        )
    return CycleReport(
        loaded_count,
        report,
        freshness,
        dlq_alerts + freshness_alerts + failed_check_alerts(report.checks),
    )


def bootstrap(
    warehouse: Warehouse,
    pages: DataFrame,
    archives: DataFrame,
    discovery: DataFrame,
    information_polls: DataFrame,
    status_polls: DataFrame,
    bucket: TripBucket = TripBucket(),
) -> None:
    """Populate landing, bronze and meta from the raw sources only; `status_polls` is a stream."""
    layers = ("landing", "bronze", "meta")
    warehouse.create(
        *(table for table in catalog.TABLES.values() if table.layer in layers)
    )
    run_concurrently(
        warehouse.spark,
        [
            lambda: ingest_trip_files(warehouse, pages, archives, bucket=bucket),
            lambda: refresh_station_list(warehouse, discovery, information_polls),
            lambda: _load_status(warehouse, status_polls),
        ],
    )


def _load_status(warehouse: Warehouse, polls: DataFrame) -> int:
    publish_changes(warehouse, polls)
    return consume_topic(warehouse)
