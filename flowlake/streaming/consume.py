"""Ingest status messages into bronze and route invalid ones to a dead-letter table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlake.lake import catalog
from flowlake.lake.scratch import ScratchDir, stage
from flowlake.lake.table import Watermark
from flowlake.lake.warehouse import Warehouse
from flowlake.operators.joins import union_by_name
from flowlake.operators.partitioning import repartition_if_small
from flowlake.session import run_concurrently
from flowlake.sources.messages import REQUIRED_FIELDS, validate_messages
from flowlake.streaming.runner import run_stream

log = logging.getLogger(__name__)

_DRAIN = "dead-letter-drain"
_TOPIC = "topic"


def consume_messages(
    warehouse: Warehouse, messages: DataFrame, every: str | None = None
) -> int:
    """Append a stream's valid messages to bronze and the invalid ones to `dead_letters`.

    Validation is deterministic, so invalid messages are dead-lettered without a retry.
    Returns the number of messages loaded by this call.
    """
    warehouse.create(catalog.STATION_STATUS, catalog.DEAD_LETTERS)
    loaded_counts = []

    def process_batch(
        batch: DataFrame, watermark: Watermark, scratch: ScratchDir
    ) -> None:
        loaded_counts.append(_consume_batch(warehouse, batch, watermark, scratch))

    run_stream(warehouse, "consume", messages, process_batch, every)
    return sum(loaded_counts)


def consume_topic(warehouse: Warehouse) -> int:
    """Consume new batches from the warehouse's status topic, as `consume_messages` does."""
    tables = warehouse.create(catalog.STATION_STATUS, catalog.DEAD_LETTERS)
    last_batch_id = min(table.position(_TOPIC) or 0 for table in tables)
    n_loaded = 0
    for batch_id, batch in warehouse.status_changes().batches_after(last_batch_id):
        with ScratchDir(warehouse.spark) as scratch:
            n_loaded += _consume_batch(
                warehouse, batch, Watermark(_TOPIC, batch_id), scratch
            )
    return n_loaded


def _consume_batch(
    warehouse: Warehouse, batch: DataFrame, watermark: Watermark, scratch: ScratchDir
) -> int:
    bronze = warehouse.table(catalog.STATION_STATUS)
    dlq = warehouse.table(catalog.DEAD_LETTERS)
    validated = validate_messages(
        repartition_if_small(batch.select("message_id", "received_at", "payload"))
    )
    validated = scratch.stage(
        validated.withColumn("payload", F.expr("nvl2(reason, payload, NULL)"))
    )
    n_loaded, n_rejected = run_concurrently(
        warehouse.spark,
        [
            lambda: bronze.append(
                _get_valid_readings(validated, watermark.label), watermark
            ),
            lambda: dlq.append(
                validated.filter("reason IS NOT NULL").hint("rebalance"), watermark
            ),
        ],
    )
    log.info(
        "batch %d: %d messages loaded, %d dead letters",
        watermark.position,
        n_loaded,
        n_rejected,
    )
    return n_loaded


def to_reading_stream(messages: DataFrame) -> DataFrame:
    """Convert a stream's valid messages to bronze readings for the streaming tables."""
    return _get_valid_readings(validate_messages(messages), "live")


def drain_dead_letters(warehouse: Warehouse) -> DataFrame:
    """Revalidate dead letters leniently, loading those that pass and archiving the rest.

    Optional fields that fail conversion become null. Messages are removed from the queue only after
    both tables are written. Returns the parsed messages, with a `reason` for the archived ones.
    """
    dlq = warehouse.table(catalog.DEAD_LETTERS)
    bronze = warehouse.table(catalog.STATION_STATUS)
    # A drain is identified by the queue version it read. An interrupted drain resumes from
    # that same version, even if more messages have arrived since.
    started_version = bronze.position(_DRAIN)
    drained = []
    if started_version != dlq.position(_DRAIN):
        drained.append(_drain_version(warehouse, started_version))
    if dlq.has_files():
        drained.append(_drain_version(warehouse, dlq.snapshot().version))
    return union_by_name(validate_messages(dlq.read(version=0)), *drained)


def _drain_version(warehouse: Warehouse, version: int) -> DataFrame:
    dlq = warehouse.table(catalog.DEAD_LETTERS)
    watermark = Watermark(_DRAIN, version)
    validated = stage(
        validate_messages(dlq.read(version=version), must_convert=REQUIRED_FIELDS)
    )
    warehouse.table(catalog.STATION_STATUS).append(
        _get_valid_readings(validated, watermark.label), watermark
    )
    warehouse.table(catalog.DEAD_LETTER_ARCHIVE).append(
        validated.filter("reason IS NOT NULL"), watermark
    )
    dlq.drop_rows_of(version, watermark)
    return validated


def _get_valid_readings(validated: DataFrame, batch_id: str) -> DataFrame:
    lineage = {"_ingested_at": F.col("received_at"), "_batch_id": F.lit(batch_id)}
    return validated.filter("reason IS NULL").withColumns(lineage)
