"""Queries that run a streaming job over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlake.jobs.runs import run_status_cycle
from flowlake.lake import catalog
from flowlake.lake.warehouse import Warehouse
from flowlake.quality.alerts import dead_letter_alerts, oldest_dead_letters
from flowlake.queries.data import DataLoader
from flowlake.schemas import STATUS_FIELDS
from flowlake.sources.feeds import entry_count
from flowlake.streaming import consume, landing, monitors, publish, readings, trip_flow


def status_poll_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one message for each polled station entry whose report time changed."""
    messages = (
        _build_published_warehouse(DataLoader(spark, data_dir)).status_changes().read()
    )
    return messages.select(
        "poll_id", "entry_index", "station_id", "last_reported", "payload"
    )


def status_feed_landing(
    spark: SparkSession, data_dir: str, batch_bytes: int | None = None
) -> DataFrame:
    """Land all status polls and return each stored document's size, checksum and entry count."""
    loader = DataLoader(spark, data_dir)
    warehouse = loader.warehouse()
    landing.land_polls(warehouse, loader.stream("status_polls", batch_bytes))
    landed_polls = warehouse.read(catalog.LANDED_POLLS).withColumn(
        "entries", entry_count()
    )
    return landed_polls.selectExpr(
        "poll_id",
        "system_id",
        "fetched_at",
        "date(fetched_at) AS fetch_date",
        "bigint(octet_length(body)) AS body_bytes",
        "md5(body) AS body_md5",
        "entries",
    )


def status_seen_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change detection state: the last report time seen for each station."""
    return _build_published_warehouse(DataLoader(spark, data_dir)).read(
        catalog.STATUS_SEEN
    )


def status_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume status messages and return the bronze rows, one per valid message delivery."""
    return _build_consumed_warehouse(DataLoader(spark, data_dir)).read(
        catalog.STATION_STATUS
    )


def status_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status messages that failed to load, with their payload and failure reason."""
    return _build_consumed_warehouse(DataLoader(spark, data_dir)).read(
        catalog.DEAD_LETTERS
    )


def dead_letter_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert if there are dead letters, and return the ten oldest without consuming them."""
    dead_letters = status_dead_letters(spark, data_dir)
    dead_letter_alerts(dead_letters)
    return oldest_dead_letters(dead_letters)


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay dead letters with lenient validation and report each as recovered or archived."""
    return consume.drain_dead_letters(
        _build_consumed_warehouse(DataLoader(spark, data_dir))
    ).selectExpr(
        "message_id",
        "received_at",
        "IF(reason IS NULL, 'recovered', 'archived') AS outcome",
        *(f"IF(reason IS NULL, {name}, NULL) AS {name}" for name in STATUS_FIELDS),
    )


def status_cycle_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full cycle (publish, consume, build, check, alert) and return the status fact."""
    loader = DataLoader(spark, data_dir)
    warehouse = loader.warehouse("bronze_station_status", "station_loads")
    run_status_cycle(warehouse, loader.stream("status_polls"))
    return warehouse.read(catalog.FCT_STATION_STATUS).drop("_batch_id")


def stream_station_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's gap and lag, updating them as late or duplicate readings arrive."""
    loader = DataLoader(spark, data_dir)
    warehouse = loader.warehouse()
    readings.maintain_gaps(warehouse, loader.stream("bronze_station_status"))
    return warehouse.read(catalog.READING_GAPS).drop("_ingested_at")


def stream_current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest status of each reporting station."""
    loader = DataLoader(spark, data_dir)
    warehouse = loader.warehouse()
    readings.maintain_board(
        warehouse, loader.stream("bronze_station_status"), loader.stations
    )
    return warehouse.read(catalog.STATION_BOARD)


def stream_coverage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each station's readings into continuous coverage periods for use in marts."""
    loader = DataLoader(spark, data_dir)
    warehouse = loader.warehouse()
    readings.maintain_coverage(warehouse, loader.stream("bronze_station_status"))
    return warehouse.read(catalog.COVERAGE_SESSIONS)


def stream_lag_slo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the freshness SLO over sliding one-hour windows."""
    loader = DataLoader(spark, data_dir)
    warehouse = loader.warehouse()
    monitors.maintain_lag_windows(warehouse, loader.stream("bronze_station_status"))
    return warehouse.read(catalog.LAG_WINDOWS)


def stream_messages_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, invalid, fresh and duplicate status messages per minute."""
    loader = DataLoader(spark, data_dir)
    warehouse = loader.warehouse()
    monitors.maintain_message_counts(warehouse, loader.stream("status_messages"))
    return warehouse.read(catalog.MESSAGES_PER_MINUTE)


def stream_trip_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly departures and arrivals per station code, retracting superseded ride records."""
    loader = DataLoader(spark, data_dir)
    warehouse = loader.warehouse()
    trip_flow.maintain_trip_flow(warehouse, loader.stream("bronze_trips"))
    return warehouse.read(catalog.TRIP_FLOW)


def _build_published_warehouse(data: DataLoader) -> Warehouse:
    warehouse = data.warehouse()
    publish.publish_changes(warehouse, data.stream("status_polls"))
    return warehouse


def _build_consumed_warehouse(data: DataLoader) -> Warehouse:
    warehouse = data.warehouse()
    consume.consume_messages(warehouse, data.stream("status_messages"))
    return warehouse
