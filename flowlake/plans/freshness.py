"""Source freshness, ingestion lag and gap monitoring for station readings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, time, timedelta
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlake.functions.temporal import (
    MINUTE,
    date_of,
    exact_minutes_between,
    timestamp_ntz_lit,
    add_seconds,
)
from flowlake.operators.percentiles import summarize_distribution
from flowlake.operators.sequences import find_gaps
from flowlake.plans.facts import ingestion_lag_minutes
from flowlake.plans.flow import READING_VALIDITY_SECONDS
from flowlake.plans.silver import with_observation_time

# Ingestion SLO: SLO_SHARE of readings must reach bronze in less than SLO_MINUTES.
SLO_SHARE = 0.95
SLO_MINUTES = 5

# Freshness checks warn, then error, after more than this many minutes without a new bronze row.
WARN_AFTER_MINUTES = 15
ERROR_AFTER_MINUTES = 60

CYCLE_SECONDS = 2 * MINUTE


@dataclass(frozen=True)
class Downtime:
    """Planned collector downtime in UTC. Windows are start-inclusive and end-exclusive.

    A `daily` window whose end isn't after its start spans midnight. Windows may overlap.
    """

    once: Sequence[tuple[datetime, datetime]] = ()
    daily: Sequence[tuple[time, time]] = ()

    def windows(
        self, first_check: datetime, last_check: datetime
    ) -> list[tuple[datetime, datetime]]:
        """Return the merged downtime windows that can affect checks in the given range."""
        # Bound the lookback: either every day outside the one-off windows adds at least a minute
        # to the age, or none does.
        lookback_days = (
            ERROR_AFTER_MINUTES
            + 2
            + sum((end - start).days + 2 for start, end in self.once)
        )
        intervals = list(self.once)
        for offset, (start, end) in product(
            range(-lookback_days, (last_check - first_check).days + 2), self.daily
        ):
            days = (
                first_check + timedelta(days=offset + rollover)
                for rollover in (0, end <= start)
            )
            intervals.append(tuple(map(datetime.combine, days, (start, end))))
        merged = []
        for start, end in sorted(intervals):
            if merged and start <= merged[-1][1]:
                merged[-1] = merged[-1][0], max(merged[-1][1], end)
            else:
                merged.append((start, end))
        return merged


def source_freshness(
    bronze: DataFrame,
    first_check: datetime,
    last_check: datetime | None = None,
    interval_seconds: int = CYCLE_SECONDS,
    downtime: Downtime = Downtime(),
) -> DataFrame:
    """Return the latest bronze row's age and freshness status, once or at regular intervals.

    Planned `downtime` is excluded from the age, and checks during it have status 'planned'.
    """
    last_check = last_check or first_check
    num_checks = int((last_check - first_check).total_seconds()) // interval_seconds + 1
    start = timestamp_ntz_lit(first_check)
    # Assign each row to the first check at or after its ingestion time.
    elapsed_seconds = (F.expr("_ingested_at - INTERVAL 1 MICROSECOND") - start).cast(
        "bigint"
    )
    check_index = F.when(
        F.col("_ingested_at") > start, F.floor(elapsed_seconds / interval_seconds) + 1
    ).otherwise(0)
    loads = bronze.filter(F.col("_ingested_at") <= timestamp_ntz_lit(last_check))
    latest_per_check = (
        loads.select(check_index.alias("id"), "_ingested_at")
        .unionByName(bronze.sparkSession.range(num_checks), allowMissingColumns=True)
        .filter(F.col("id") < num_checks)
        .groupBy("id")
        .agg(F.max("_ingested_at").alias("newest"))
    )
    # This unpartitioned window has only one row per check, regardless of the size of bronze.
    cumulative_window = Window.orderBy("id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    check_status = F.expr(f"""CASE WHEN age_minutes <= {WARN_AFTER_MINUTES} THEN 'pass'
        WHEN age_minutes <= {ERROR_AFTER_MINUTES} THEN 'warn' ELSE 'error' END""")
    checks = latest_per_check.select(
        add_seconds(start, F.col("id") * interval_seconds).alias("checked_at"),
        F.max("newest").over(cumulative_window).alias("last_loaded_at"),
    )
    age_start = F.col("last_loaded_at")
    if windows := downtime.windows(first_check, last_check):
        is_planned, downtime_duration = _downtime_terms(windows)
        age_start = age_start + downtime_duration
        check_status = F.when(is_planned, "planned").otherwise(check_status)
    checks = checks.withColumn(
        "age_minutes", exact_minutes_between(age_start, "checked_at")
    )
    return checks.withColumn("status", check_status)


def _downtime_terms(
    windows: Sequence[tuple[datetime, datetime]],
) -> tuple[Column, Column]:
    """Return whether a check falls in planned downtime, and the downtime since the last load."""
    windows_sql = ", ".join(
        f"(TIMESTAMP_NTZ '{start}' AS a, TIMESTAMP_NTZ '{end}' AS b)"
        for start, end in windows
    )
    zero_interval = "INTERVAL '0 0:0:0' DAY TO SECOND"
    overlap = f"greatest(least(pause.b, checked_at) - greatest(pause.a, last_loaded_at), {zero_interval})"
    return (
        F.expr(
            f"exists(array({windows_sql}), pause -> pause.a <= checked_at AND checked_at < pause.b)"
        ),
        F.expr(
            f"aggregate(array({windows_sql}), {zero_interval}, (total, pause) -> total + {overlap})"
        ),
    )


def with_error_onsets(checks: DataFrame) -> DataFrame:
    """Add `is_onset` to flag the first of consecutive errors, ignoring 'planned' checks."""
    # This window has only one row per check, regardless of the size of bronze.
    window = Window.partitionBy(F.expr("status = 'planned'")).orderBy("checked_at")
    was_error = F.lag("status").over(window).eqNullSafe("error")
    return checks.withColumn("is_onset", F.expr("status = 'error'") & ~was_error)


def daily_availability(checks: DataFrame) -> DataFrame:
    """Return daily check counts by status, alert counts and the pass rate outside downtime."""
    statuses = {
        "planned": "planned",
        "passed": "pass",
        "warned": "warn",
        "error": "error",
    }
    return checks.groupBy(date_of("checked_at").alias("day_utc")).agg(
        *(
            F.expr(f"count_if(status = '{status}') AS {name}_checks")
            for name, status in statuses.items()
        ),
        F.expr("count_if(is_onset) AS alerts"),
        F.expr("avg(double(nullif(status, 'planned') = 'pass')) AS availability"),
    )


def lag_slo_by_batch(status: DataFrame) -> DataFrame:
    """Return ingestion lag statistics for each consumed batch, and whether it meets the SLO."""
    lags = status.select("_batch_id", ingestion_lag_minutes().alias("lag"))
    return summarize_distribution(lags, ["_batch_id"], "lag", SLO_SHARE).selectExpr(
        "_batch_id",
        "rows AS readings",
        "minimum AS min_lag_minutes",
        "mean AS mean_lag_minutes",
        "percentile AS p95_lag_minutes",
        "maximum AS max_lag_minutes",
        f"round(percentile, 6) < {SLO_MINUTES} AS slo_met",
    )


def daily_lag_percentiles(status: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Return approximate ingestion lag percentiles per ingestion date."""
    percentiles = F.percentile_approx(
        ingestion_lag_minutes(), [0.5, 0.95, 0.99], int(1 / rank_error)
    )
    return (
        status.filter("observed_at_utc IS NOT NULL")
        .groupBy(date_of("_ingested_at").alias("ingest_date"))
        .agg(F.expr("count(*) AS readings"), percentiles.alias("estimates"))
        .selectExpr(
            "ingest_date",
            "readings",
            "estimates[0] AS p50_minutes",
            "estimates[1] AS p95_minutes",
            "estimates[2] AS p99_minutes",
        )
    )


def collector_outages(bronze: DataFrame) -> DataFrame:
    """Find gaps in bronze ingestion that exceed the freshness warning threshold."""
    gaps = find_gaps(bronze, [], "_ingested_at", WARN_AFTER_MINUTES * MINUTE)
    return gaps.selectExpr("pause_start AS outage_start", "pause_end AS outage_end")


def gap_windows(bronze: DataFrame) -> DataFrame:
    """Find gaps in each station's readings and flag those that overlap a collector outage."""
    readings = with_observation_time(bronze).filter("station_id IS NOT NULL")
    gaps = find_gaps(
        readings, ["station_id"], "observed_at_utc", READING_VALIDITY_SECONDS
    ).selectExpr("station_id", "pause_start AS gap_start", "pause_end AS gap_end")
    # Outages don't overlap, so only the last one starting before a gap ends needs checking. Explode
    # each outage to one row per day until the next starts, making the lookup an equi-join. With
    # fewer than 100 outages per day, the date range bounds both the window and the broadcast size.
    outages = collector_outages(bronze).withColumn(
        "next_start", F.lead("outage_start").over(Window.orderBy("outage_start"))
    )
    outages_by_day = outages.withColumn(
        "day",
        F.expr(
            "explode(sequence(date(outage_start), date(nvl(next_start, outage_start))))"
        ),
    )
    last_outage_day = outages.selectExpr("max(date(outage_start))").scalar()
    overlaps = F.expr(
        """gap_day = day AND outage_start < gap_end AND outage_end > gap_start
        AND (next_start IS NULL OR next_start >= gap_end)"""
    )
    return (
        gaps.withColumn("gap_day", F.least(date_of("gap_end"), last_outage_day))
        .join(F.broadcast(outages_by_day), overlaps, "left")
        .select(
            *gaps.columns,
            exact_minutes_between("gap_start", "gap_end").alias("gap_minutes"),
            F.isnotnull("day").alias("during_outage"),
        )
    )
