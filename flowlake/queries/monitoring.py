"""Queries that monitor data quality, source freshness and platform health."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from datetime import datetime, time, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from flowlake.lake import catalog
from flowlake.lake.scratch import ScratchDir, stage
from flowlake.plans import availability, dimensions, freshness, health, stations
from flowlake.quality import checks, suites
from flowlake.quality.alerts import stale_source_alerts
from flowlake.queries.data import WEEK_END, WEEK_START, DataLoader

log = logging.getLogger(__name__)

# The nightly maintenance window, plus an extended one on the Sunday of the reporting week.
PLANNED_DOWNTIME = freshness.Downtime(
    once=[(datetime(2025, 3, 23, 3, 45), datetime(2025, 3, 23, 11))],
    daily=[(time(3, 30), time(4))],
)


def silver_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and record the silver trip and status checks that gate the gold layer."""
    data = DataLoader(spark, data_dir)
    models = {
        "stg_trips": data.trips("member_casual"),
        "stg_station_status": data.status("num_bikes_available"),
    }
    return _run_and_record_checks(data, suites.SILVER_SUITES, models).select(
        "check_name", "failures", "status"
    )


def dimension_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and record the dimension checks: valid keys and one current version per station."""
    data = DataLoader(spark, data_dir)
    # Scan trips once to get the distinct values for all three trip-derived dimensions.
    trip_values = data.trips("member_casual").selectExpr(
        "member_casual",
        "rideable_type",
        "explode(array(date(started_at_utc), date(ended_at_utc))) AS date_day",
    )
    trip_values = stage(trip_values.distinct())
    models = {
        "dim_station": data.stations(),
        "dim_date": dimensions.dim_date(trip_values, data.observations()),
        "dim_time": dimensions.dim_time(spark),
        "dim_member_type": dimensions.dim_member_type(trip_values),
        "dim_rideable_type": dimensions.dim_rideable_type(trip_values),
    }
    results = _run_and_record_checks(data, suites.DIMENSION_SUITES, models)
    return results.select("model", "column_name", "rule", "failures", "status")


def fact_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and record the key, referential integrity and range checks on both fact tables."""
    data = DataLoader(spark, data_dir)
    dim_station = stage(data.stations())
    models = {
        "dim_station": dim_station,
        "fct_trip": data.trip_fact(dim_station),
        "fct_station_status": data.status_fact(dim_station),
    }
    return _run_and_record_checks(data, suites.FACT_SUITES, models).select(
        "check_name", "failures", "status"
    )


def capacity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose bike count is negative or exceeds the station's capacity."""
    data = DataLoader(spark, data_dir)
    return availability.capacity_violations(
        data.status("num_bikes_available"), data.stations()
    )


def station_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of station codes in trips that have a match in the station feed."""
    data = DataLoader(spark, data_dir)
    return stations.match_rate(data.trips("end_station_id"), data.stations())


def station_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station list load with the previous one and with trips to find partial loads."""
    data = DataLoader(spark, data_dir)
    return stations.load_audit(data.read("station_loads"), data.trips("end_station_id"))


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    first_check: datetime = WEEK_START,
    last_check: datetime | None = WEEK_END + timedelta(hours=2),
) -> DataFrame:
    """Check the status table's freshness at each interval, or only once if `last_check` is None."""
    bronze = DataLoader(spark, data_dir).read("bronze_station_status")
    freshness_df, error_metrics = ScratchDir(spark).stage_measuring(
        freshness.source_freshness(bronze, first_check, last_check),
        errors="count_if(status = 'error')",
        last_error_at="string(max(IF(status = 'error', checked_at, NULL)))",
    )
    stale_source_alerts(**error_metrics)
    return freshness_df


def collection_availability(
    spark: SparkSession,
    data_dir: str,
    first_check: datetime = WEEK_START,
    last_check: datetime = WEEK_END + timedelta(hours=2),
    downtime: freshness.Downtime = PLANNED_DOWNTIME,
) -> DataFrame:
    """Report daily status collection availability and alerts, excluding planned downtime."""
    bronze = DataLoader(spark, data_dir).read("bronze_station_status")
    freshness_df = freshness.source_freshness(
        bronze, first_check, last_check, downtime=downtime
    )
    freshness_df = stage(freshness.with_error_onsets(freshness_df))
    for onset in freshness_df.filter("is_onset").collect():
        stale_source_alerts(1, onset.checked_at)
    return freshness.daily_availability(freshness_df)


def lag_slo_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each consumed batch against the SLO: 95% of readings arrive within five minutes."""
    return freshness.lag_slo_by_batch(DataLoader(spark, data_dir).status())


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate ingestion lag percentiles per day."""
    return freshness.daily_lag_percentiles(
        DataLoader(spark, data_dir).status("station_id")
    )


def station_gap_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each station's readings and attribute each to the station or the collector."""
    return freshness.gap_windows(
        DataLoader(spark, data_dir).read("bronze_station_status")
    )


def collector_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals longer than 15 minutes in which no readings were ingested into bronze."""
    return freshness.collector_outages(
        DataLoader(spark, data_dir).read("bronze_station_status")
    )


def check_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the outcomes, error rate and execution time of each recorded data test run."""
    return health.run_summaries(DataLoader(spark, data_dir).read("test_results"))


def check_failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repeated failures of each data test into incidents."""
    return health.failure_incidents(DataLoader(spark, data_dir).read("test_results"))


def mart_platform_health(
    spark: SparkSession, data_dir: str, as_of: datetime = WEEK_END
) -> DataFrame:
    """Build a one-row summary of the latest test run, recent ingestion lag and data volumes."""
    data = DataLoader(spark, data_dir)
    warehouse = data.warehouse("test_results")
    inputs = data.trips("ride_id"), data.status("station_id")
    metrics_df = health.platform_health(
        *inputs, warehouse.read(catalog.TEST_RESULTS), as_of
    )
    mart_df = warehouse.store(catalog.PLATFORM_HEALTH, metrics_df)
    checks.enforce_suite(suites.HEALTH_SUITE, warehouse.read)
    return mart_df


def daily_summary_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily aggregates of trips, readings and tests, without any raw rows."""
    data = DataLoader(spark, data_dir)
    inputs = data.trips("ended_at"), data.status("station_id")
    return data.store(
        catalog.DAILY_SUMMARY, health.daily_summary(*inputs, data.read("test_results"))
    )


def _run_and_record_checks(
    data: DataLoader,
    check_suites: Iterable[checks.Suite],
    models: Mapping[str, DataFrame],
) -> DataFrame:
    results = checks.run_suites(
        data.spark, check_suites, checks.make_scan_counter(models.__getitem__)
    )
    checks.record_results(data.warehouse(), results, str(uuid4()))
    checks.raise_on_errors(results)
    log.info(
        "the next layer %s be built",
        "may" if checks.all_checks_passed(results) else "may not",
    )
    return checks.results_to_df(data.spark, results)
