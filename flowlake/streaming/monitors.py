"""Monitoring metrics for the status stream: volume, invalid and duplicate messages, and lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlake.functions.temporal import (
    MINUTE,
    date_of,
    from_epoch_seconds,
    period_start,
)
from flowlake.lake import catalog
from flowlake.lake.scratch import ScratchDir
from flowlake.lake.table import Watermark
from flowlake.lake.warehouse import Warehouse
from flowlake.operators.joins import null_safe_join, union_by_name, semi_join
from flowlake.operators.partitioning import repartition_if_small
from flowlake.plans.facts import ingestion_lag_minutes
from flowlake.plans.freshness import SLO_MINUTES, SLO_SHARE
from flowlake.plans.silver import with_observation_time
from flowlake.sources.messages import validate_messages
from flowlake.streaming.runner import run_stream, run_upserts

_READING_KEYS = ["station_id", "last_reported", "observed_date"]


def maintain_lag_windows(
    warehouse: Warehouse, bronze: DataFrame, every: str | None = None
) -> None:
    """Maintain `lag_windows`: the freshness SLO over one-hour windows sliding every 15 minutes.

    There is no event-time watermark, as no row may be dropped. State grows by only 96 windows a day.
    """
    table = warehouse.table(catalog.LAG_WINDOWS).create()
    windows = (
        with_observation_time(bronze)
        .filter("observed_at_utc IS NOT NULL")
        .select("_ingested_at", ingestion_lag_minutes().alias("lag"))
        .groupBy(F.window("_ingested_at", "60 minutes", "15 minutes"))
        .agg(
            F.expr("count(*) AS deliveries"),
            F.expr(f"count_if(lag < {SLO_MINUTES}) AS on_time"),
            F.expr("max(lag) AS max_lag_minutes"),
        )
        .selectExpr(
            "*",
            "window.start AS window_start",
            f"on_time >= {SLO_SHARE} * deliveries AS slo_met",
        )
    )
    run_upserts(warehouse, "lag-windows", windows, table, ["window_start"], every=every)


def maintain_message_counts(
    warehouse: Warehouse, messages: DataFrame, every: str | None = None
) -> None:
    """Maintain `messages_per_minute`: counts of total, invalid, fresh and duplicate deliveries.

    A reading counts as fresh in the minute of its earliest delivery. `first_deliveries` stores those
    minutes partitioned by observation date, so a batch reads only the relevant partitions.
    A batch appends only readings that are new or have an earlier delivery than the stored one.
    """
    counts_table = warehouse.table(catalog.MESSAGES_PER_MINUTE).create()
    first_deliveries = warehouse.table(catalog.FIRST_DELIVERIES)

    def process_batch(
        batch: DataFrame, watermark: Watermark, scratch: ScratchDir
    ) -> None:
        deliveries = validate_messages(repartition_if_small(batch)).select(
            period_start("received_at", MINUTE).alias("minute_utc"),
            F.isnull("reason").alias("valid"),
            "station_id",
            "last_reported",
            date_of(from_epoch_seconds("last_reported")).alias("observed_date"),
        )
        deliveries = scratch.stage(deliveries)
        valid = deliveries.filter("valid").drop("valid")
        count_deltas = deliveries.selectExpr(
            "minute_utc", "1 AS messages", "int(NOT valid) AS invalid"
        )
        new_or_earlier = scratch.stage(
            _filter_new_or_earlier(
                _get_earliest_deliveries(valid), first_deliveries.read_near(valid)
            )
        )
        deltas = _aggregate_minute_totals(
            union_by_name(count_deltas, _compute_fresh_deltas(new_or_earlier))
        )
        counts_table.fold_in(deltas, _aggregate_minute_totals, watermark)
        first_deliveries.append(new_or_earlier, watermark)

    run_stream(warehouse, "message-counts", messages, process_batch, every)


def _get_earliest_deliveries(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy(*_READING_KEYS).agg(
        F.expr("min(minute_utc) AS minute_utc")
    )


def _filter_new_or_earlier(earliest: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the readings that are new or were delivered before their stored `known_minute`."""
    stored_earliest = _get_earliest_deliveries(
        semi_join(stored, earliest, _READING_KEYS)
    )
    joined = null_safe_join(
        earliest,
        stored_earliest.withColumnRenamed("minute_utc", "known_minute"),
        _READING_KEYS,
    )
    return joined.filter("known_minute IS NULL OR minute_utc < known_minute")


def _compute_fresh_deltas(new_or_earlier: DataFrame) -> DataFrame:
    """Emit +1 for each reading's new first-delivery minute and -1 for its previous one, if any."""
    deltas = new_or_earlier.selectExpr(
        "stack(2, minute_utc, 1, known_minute, -1) AS (minute_utc, fresh)"
    )
    return deltas.filter("minute_utc IS NOT NULL")


def _aggregate_minute_totals(partial_counts: DataFrame) -> DataFrame:
    sums = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("messages", "invalid", "fresh")
    ]
    totals = partial_counts.groupBy("minute_utc").agg(*sums)
    return totals.selectExpr("*", "messages - invalid - fresh AS duplicates")
