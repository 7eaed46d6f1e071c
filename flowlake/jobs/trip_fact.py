"""Incrementally update a trip fact table by merging each month's ingested rows."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlake.functions.temporal import timestamp_ntz_lit, month_start
from flowlake.lake.scratch import ScratchDir
from flowlake.lake.table import Watermark, Table
from flowlake.plans.facts import fct_trip
from flowlake.plans.silver import deduplicate_trips, with_utc_times
from flowlake.plans.stations import latest_version_per_code

# The table's watermark is the latest merged `_ingested_at`, in microseconds.
_WATERMARK_KEY = "deliveries"
_MICROSECOND = timedelta(microseconds=1)


def merge_new_trips(
    fact: Table, bronze: DataFrame, stations: DataFrame, high_water_mark: bool = False
) -> None:
    """Upsert unprocessed bronze rows into the fact table, in one batch per ingestion month.

    Each batch replaces matching rides and uses the station keys valid at the end of its month.
    With `high_water_mark`, only rides that start after the latest stored ride are merged. This is
    cheaper, but misses late-arriving files and corrections.
    """
    last_position = fact.create().position(_WATERMARK_KEY)
    pending = bronze.withColumn("run_month", month_start("_ingested_at"))
    if last_position is not None:
        since = datetime.min + last_position * _MICROSECOND
        pending = pending.filter(F.col("_ingested_at") > timestamp_ntz_lit(since))
    batches = dict(pending.groupBy("run_month").agg(F.max("_ingested_at")).collect())
    if not batches:
        return
    with ScratchDir(fact.spark) as scratch:
        # Build all batches in one pass, regardless of how many months are pending.
        staged = scratch.stage(
            _build_monthly_fact_rows(pending, stations, list(batches), scratch),
            "run_month",
        )
        for month, last_ingested in sorted(batches.items()):
            updates = staged.filter(F.col("run_month") == month)
            if high_water_mark and fact.partitions():
                latest_start = (
                    fact.read(fact.partitions()[-1:])
                    .agg(F.max("started_at_utc"))
                    .first()[0]
                )
                updates = updates.filter(
                    F.col("started_at_utc") > timestamp_ntz_lit(latest_start)
                )
            elif high_water_mark and fact.has_files():
                # No stored ride has a start time, so there is no high-water mark: reprocess all.
                history = bronze.filter(
                    F.col("_ingested_at") <= timestamp_ntz_lit(last_ingested)
                )
                full_batch = history.withColumn("run_month", F.lit(month))
                updates = scratch.stage(
                    _build_monthly_fact_rows(full_batch, stations, [month], scratch)
                )
            watermark = Watermark(
                _WATERMARK_KEY, (last_ingested - datetime.min) // _MICROSECOND
            )
            fact.merge(
                updates, ["ride_id"], watermark, gather=fact.is_scattered(updates)
            )


def _build_monthly_fact_rows(
    bronze: DataFrame, stations: DataFrame, months: list[date], scratch: ScratchDir
) -> DataFrame:
    """Build the fact rows for each `run_month`, using the station versions valid at month end."""
    month_end_stations = (
        stations.withColumn("run_month", F.explode(F.lit(months)))
        .withColumn(
            "month_end", F.expr("CAST(add_months(run_month, 1) AS timestamp_ntz)")
        )
        .filter(
            "valid_from < month_end AND (valid_to IS NULL OR valid_to >= month_end)"
        )
    )
    group_cols = ["run_month"]
    trips = with_utc_times(
        deduplicate_trips(bronze, "member_casual", group_cols, scratch)
    )
    return fct_trip(
        trips, latest_version_per_code(month_end_stations, group_cols), group_cols
    )
