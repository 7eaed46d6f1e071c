"""A file-based message topic that one job publishes to and others consume as a stream."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession

from flowlake.lake.files import Folder, write_files
from flowlake.schemas import Schema, to_ddl
from flowlake.sources.inputs import stream_parquet


class Topic:
    """Publishes each batch as a subfolder, atomically and exactly once. Batch IDs start at 1."""

    def __init__(self, spark: SparkSession, location: str, schema: Schema) -> None:
        self._spark = spark
        self._schema = schema
        self._folder = Folder(spark, location)
        self._messages = self._folder.make("messages")

    def publish(self, messages_df: DataFrame, batch_id: int) -> DataFrame:
        """Publish a batch unless `batch_id` already exists, and return the stored batch."""
        if not self.has(batch_id):
            staging_folder = self._folder.fresh_name("drafts/")
            write_files(
                messages_df.selectExpr(*self._schema), self._folder.url(staging_folder)
            )
            self._folder.publish(staging_folder, _name(batch_id))
        return self._read(self._folder.url(_name(batch_id)))

    def has(self, batch_id: int) -> bool:
        return self._folder.exists(_name(batch_id))

    def batches_after(self, batch_id: int) -> Iterator[tuple[int, DataFrame]]:
        """Yield each later batch with its ID. Unlike a stream, this avoids listing earlier ones."""
        for next_id in takewhile(self.has, count(batch_id + 1)):
            yield next_id, self._read(self._folder.url(_name(next_id)))

    def read(self) -> DataFrame:
        """Read all published messages without consuming them."""
        return self._read(self._messages)

    def stream(self, batch_bytes: int | None = None) -> DataFrame:
        return stream_parquet(self._spark, self._messages, self._schema, batch_bytes)

    def _read(self, location: str) -> DataFrame:
        reader = self._spark.read.schema(to_ddl(self._schema))
        return reader.parquet(location, recursiveFileLookup=True)


def _name(batch_id: int) -> str:
    return f"messages/batch-{batch_id:010d}"
