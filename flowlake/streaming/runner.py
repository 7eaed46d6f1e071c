"""Run streaming queries that apply each micro-batch to warehouse tables exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from flowlake.lake.scratch import ScratchDir
from flowlake.lake.table import Watermark, Table
from flowlake.lake.warehouse import Warehouse

# A snapshot survives this many later commits, giving in-flight readers time to finish.
RETAINED_VERSIONS = 100


def run_stream(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, Watermark, ScratchDir], None],
    every: str | None = None,
) -> None:
    """Process the available data and return, or keep running if `every` sets a trigger interval.

    After a restart, Spark replays the unfinished batch with the same `Watermark`. `process_batch`
    must pass it to each write, so that committed writes are skipped, and must write its own state
    table last. Data staged in the `ScratchDir` is deleted after the batch.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with a new checkpoint, so scope the watermark by query ID.
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with ScratchDir(warehouse.spark) as scratch:
            process_batch(batch, Watermark(f"{name}-{query_id}", batch_id), scratch)
        warehouse.vacuum(RETAINED_VERSIONS)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.checkpoint_location(name))
        .foreachBatch(run_batch)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_upserts(
    warehouse: Warehouse,
    name: str,
    aggregation: DataFrame,
    table: Table,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    every: str | None = None,
) -> None:
    """Upsert a streaming aggregation into a table, applying `transform` to each batch's updates."""

    def process_batch(
        batch: DataFrame, watermark: Watermark, scratch: ScratchDir
    ) -> None:
        # Materialize the batch even if it is already committed, or the state store won't advance.
        updates = scratch.stage(batch)
        table.merge(transform(updates), keys, watermark, replacing=updates)

    run_stream(warehouse, name, aggregation, process_batch, every)
