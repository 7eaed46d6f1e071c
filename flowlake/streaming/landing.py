"""Store every raw status poll in the landing zone, since the feed provides no history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flowlake.lake import catalog
from flowlake.lake.files import write_files
from flowlake.lake.scratch import ScratchDir
from flowlake.lake.table import Watermark
from flowlake.lake.warehouse import Warehouse
from flowlake.sources.inputs import stream_parquet
from flowlake.streaming.runner import run_stream


def land_polls(
    warehouse: Warehouse, polls: DataFrame, every: str | None = None
) -> None:
    """Append each poll to the landing zone exactly once, as gzipped JSON partitioned by fetch date.

    Polls are not filtered or cleaned, and landed files are immutable.
    """
    landing = warehouse.table(catalog.LANDED_POLLS).create()

    def process_batch(batch: DataFrame, watermark: Watermark, _: ScratchDir) -> None:
        landing.append(batch, watermark)

    run_stream(warehouse, "landing", polls, process_batch, every)


def stream_landed_polls(
    warehouse: Warehouse, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the polls landed so far, to replay them into the status jobs of a new warehouse.

    Reads a scratch copy, because the landing directory may contain files from an interrupted write.
    """
    location = f"{ScratchDir(warehouse.spark).location}/polls"
    write_files(warehouse.read(catalog.LANDED_POLLS), location)
    return stream_parquet(
        warehouse.spark, location, catalog.LANDED_POLLS.schema, batch_bytes
    )
