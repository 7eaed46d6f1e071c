"""Batch and streaming readers for the input tables, using their declared schemas.

Each table is stored as `<name>.parquet` in the data directory, as a file or a directory of files.
Fetched data may instead be stored in its raw format under a `<name>` directory:

    trip_archives/<key>.zip
    bucket_listings/<file>
    feed_discovery/<system id>/<file>
    status_polls/<system id>/<file>
    information_polls/<percent-encoded feed URL>/<file>

Each raw file is one document, and its modification time is used as the fetch time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from flowlake.functions.temporal import to_ntz
from flowlake.lake.files import Folder
from flowlake.schemas import INPUT_TABLES, Schema, to_ddl
from flowlake.sources.archives import read_archive_files

# About one file split per core keeps micro-batches bounded while using the whole cluster.
BATCH_BYTES_PER_CORE = 128 * 1024**2


def input_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def has_input(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether the table exists as Parquet in `data_dir`."""
    return Folder(spark, data_dir).exists(input_path(".", table))


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    if not _is_raw(spark, data_dir, table):
        return spark.read.schema(to_ddl(INPUT_TABLES[table])).parquet(
            input_path(data_dir, table)
        )
    if table == "trip_archives":
        return read_archive_files(spark, f"{data_dir}/{table}")
    return _read_raw_documents(spark.read, data_dir, table)


def stream_input(
    spark: SparkSession, data_dir: str, table: str, batch_bytes: int | None = None
) -> DataFrame:
    if _is_raw(spark, data_dir, table):
        return _read_raw_documents(_bounded_reader(spark, batch_bytes), data_dir, table)
    return stream_parquet(
        spark, input_path(data_dir, table), INPUT_TABLES[table], batch_bytes
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: Schema, batch_bytes: int | None = None
) -> DataFrame:
    """Stream files from `path`, oldest first, in batches up to `batch_bytes` (minimum one file)."""
    parent, _, name = path.rpartition("/")
    if Folder(spark, parent).is_file(name):
        # The file stream source requires a directory or glob, so use a glob for this single file.
        path = f"{parent}/{{{name}}}"
    reader = _bounded_reader(spark, batch_bytes).schema(to_ddl(schema))
    return reader.parquet(path, recursiveFileLookup=True)


def _bounded_reader(spark: SparkSession, batch_bytes: int | None) -> DataStreamReader:
    max_bytes = (
        batch_bytes or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return spark.readStream.option("maxBytesPerTrigger", max_bytes)


def _is_raw(spark: SparkSession, data_dir: str, table: str) -> bool:
    supports_raw = not {"body", "content"}.isdisjoint(INPUT_TABLES[table])
    return supports_raw and not has_input(spark, data_dir, table)


def _read_raw_documents(
    reader: DataFrameReader | DataStreamReader, data_dir: str, table: str
) -> DataFrame:
    id_column, *source_columns, _, _ = INPUT_TABLES[table]
    files = reader.text(f"{data_dir}/{table}", wholetext=True, recursiveFileLookup=True)
    # Decode twice: the file path is a URL, so the percent-encoded directory name is encoded again.
    dir_name = F.expr(
        "url_decode(url_decode(split_part(_metadata.file_path, '/', -2)))"
    )
    return files.select(
        F.xxhash64("_metadata.file_path").alias(id_column),
        *(dir_name.alias(name) for name in source_columns),
        to_ntz(F.col("_metadata.file_modification_time")).alias("fetched_at"),
        F.col("value").alias("body"),
    )
