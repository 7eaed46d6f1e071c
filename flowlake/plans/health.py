"""Platform health metrics: test runs, incidents, data volumes and the public daily summary."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlake.functions.columns import rounded_ratio
from flowlake.functions.temporal import date_of, timestamp_ntz_lit
from flowlake.lake.catalog import DAILY_SUMMARY, PLATFORM_HEALTH
from flowlake.lake.table import TableSpec
from flowlake.operators.joins import join_summaries
from flowlake.operators.percentiles import summarize_distribution
from flowlake.operators.sequences import find_state_runs
from flowlake.plans.facts import ingestion_lag_minutes, trip_duration_sec
from flowlake.plans.freshness import SLO_MINUTES, SLO_SHARE

RECENT_WINDOW = timedelta(hours=1)

_IS_FAILED = "status IN ('error', 'fail')"


def run_summaries(results: DataFrame) -> DataFrame:
    """Return outcome counts, error rate and execution time for each data test run."""
    failed = F.expr(f"count_if({_IS_FAILED})")
    total = F.expr("count(*)")
    return results.groupBy("invocation_id").agg(
        F.expr("max(recorded_at) AS recorded_at"),
        total.alias("tests_total"),
        F.expr("count_if(status = 'pass') AS tests_passed"),
        F.expr("count_if(status = 'warn') AS tests_warned"),
        failed.alias("tests_failed"),
        rounded_ratio(failed, total, 4).alias("test_error_rate"),
        F.expr("sum(failures) AS failing_rows"),
        F.expr("sum(execution_time) AS execution_seconds"),
    )


def failure_incidents(results: DataFrame) -> DataFrame:
    """Group consecutive failures of a test into incidents, so an ongoing problem alerts once."""
    outcomes = (
        results.filter(f"status IN ('pass', 'warn') OR {_IS_FAILED}")
        .groupBy("test_name", "invocation_id")
        .agg(
            F.expr("max(recorded_at) AS recorded_at"),
            F.expr(f"any({_IS_FAILED}) AS failed"),
        )
    )
    state_runs = find_state_runs(
        outcomes, "test_name", "recorded_at", "failed", tie_break="invocation_id"
    )
    return state_runs.filter("failed").selectExpr(
        "test_name",
        "invocation_id AS first_invocation_id",
        "first_at AS started_at",
        "last_at AS last_failed_at",
        "rows AS failed_runs",
        "next_at AS resolved_at",
    )


def platform_health(
    trips: DataFrame,
    status: DataFrame,
    results: DataFrame,
    as_of: datetime,
    recent_status: DataFrame | None = None,
) -> DataFrame:
    """Return one row with the latest test run, the last hour's ingestion lag and total row counts.

    `trips` and `status` may be silver or fact tables. If a subset of `status` is known to cover
    the last hour, pass it as `recent_status`; the full table is then only used for its row count.
    """
    newest_first = F.desc("recorded_at"), F.desc("invocation_id")
    latest_run = run_summaries(results).orderBy(*newest_first).limit(1)
    is_recent = F.col("observed_at_utc") >= timestamp_ntz_lit(as_of - RECENT_WINDOW)
    recent_readings = (status if recent_status is None else recent_status).filter(
        is_recent
    )
    lags = recent_readings.select(ingestion_lag_minutes().alias("lag"))
    lag_stats = summarize_distribution(lags, [], "lag", SLO_SHARE).selectExpr(
        "percentile AS p95_ingestion_lag_minutes",
        "maximum AS max_ingestion_lag_minutes",
        "values AS station_observations_last_hour",
    )
    row_counts = (
        trips.selectExpr("count(*) AS trips_total"),
        status.selectExpr("count(*) AS station_observations_total"),
    )
    metrics = join_summaries([], latest_run, lag_stats, *row_counts)
    return metrics.withColumn("recorded_at", timestamp_ntz_lit(as_of)).select(
        *_coalesce_counts(PLATFORM_HEALTH)
    )


def daily_summary(trips: DataFrame, status: DataFrame, results: DataFrame) -> DataFrame:
    """Summarize trips, readings and failed tests per UTC date; aggregates only, safe to publish."""

    def aggregate_by_day(df: DataFrame, time_col: str, *aggs: Column) -> DataFrame:
        return df.groupBy(date_of(time_col).alias("day_utc")).agg(*aggs)

    daily_stats = join_summaries(
        ["day_utc"],
        aggregate_by_day(
            trips.filter("started_at IS NOT NULL"),
            "started_at_utc",
            F.expr("count(*) AS trips"),
            F.avg(trip_duration_sec()).alias("mean_duration_sec"),
        ),
        aggregate_by_day(
            status.filter("observed_at_utc IS NOT NULL"),
            "observed_at_utc",
            F.expr("count(*) AS readings"),
            F.expr("count(DISTINCT station_id) AS stations_reporting"),
            F.count_if(ingestion_lag_minutes() >= SLO_MINUTES).alias("late_readings"),
        ),
        aggregate_by_day(
            results, "recorded_at", F.expr(f"count_if({_IS_FAILED}) AS tests_failed")
        ),
    )
    return daily_stats.select(*_coalesce_counts(DAILY_SUMMARY))


def _coalesce_counts(table: TableSpec) -> list[Column]:
    """Return the table's columns, with null counts (bigint columns) coalesced to 0."""
    return [
        F.expr(f"coalesce({name}, 0) AS {name}" if sql_type == "bigint" else name)
        for name, sql_type in table.schema.items()
    ]
