"""Helpers to measure a job's shuffle bytes and generate inputs large enough to measure."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flowlake.schemas import STATUS_FIELDS


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        # Run a trivial job, since executor metrics are flushed when a job ends.
        spark.range(1, numPartitions=1).collect()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    job()
    return get_total_shuffle_bytes() - bytes_before


def measure_shuffle_ratio(df: DataFrame, job: Callable[[], object]) -> float:
    """Return the job's shuffle write bytes as a multiple of one full shuffle of `df`."""
    baseline_job = (
        df.repartition(4, df.columns[0]).write.format("noop").mode("overwrite").save
    )
    return measure_shuffle_bytes(df.sparkSession, job) / measure_shuffle_bytes(
        df.sparkSession, baseline_job
    )


def generate_trips(spark: SparkSession) -> DataFrame:
    """Generate two three-day batches of synthetic trips. The second corrects a few earlier rides."""
    return spark.range(40_000, numPartitions=2).selectExpr(
        "left(md5(string(IF(id % 200 = 0, id % 20000, id))), 16) AS ride_id",
        "'classic_bike' AS rideable_type",
        """make_timestamp_ntz(2025, 1 + id DIV 20000, 1 + id % 3, 6 + id % 11, pmod(hash(id), 60),
            pmod(hash(id, 1), 60000) / 1000) AS started_at""",
        "started_at + make_dt_interval(0, 0, 5, pmod(hash(id, 2), 900000) / 1000) AS ended_at",
        "md5(string(pmod(hash(id, 3), 500))) AS start_station_name",
        "string(pmod(hash(id, 3), 500)) AS start_station_id",
        "md5(string(pmod(hash(id, 4), 500))) AS end_station_name",
        "string(pmod(hash(id, 4), 500)) AS end_station_id",
        *(
            f"40 + pmod(hash(id, '{name}'), 100000) / 1e6 AS {name}"
            for name in ("start_lat", "start_lng", "end_lat", "end_lng")
        ),
        "'member' AS member_casual",
        "concat('file-', id DIV 20000) AS _source_file",
        "make_timestamp_ntz(2025, 2 + id DIV 20000, 5, 0, 0, 0) AS _ingested_at",
        "'batch' AS _batch_id",
    )


def generate_readings(spark: SparkSession) -> DataFrame:
    """Generate synthetic readings for 50 stations over three days, with a few duplicates."""
    readings_df = spark.range(40_000, numPartitions=2).selectExpr(
        "md5(string(id % 50)) AS station_id",
        *(
            f"CAST(pmod(hash(id, '{name}'), 30) AS {sql_type}) AS {name}"
            for name, sql_type in STATUS_FIELDS.items()
            if name.startswith(("num_", "is_"))
        ),
        "1742601600 + id * 6 AS last_reported",
        "TIMESTAMP_NTZ '2025-03-22 00:05:00' + make_dt_interval(0, 0, 0, id * 6) AS _ingested_at",
        "md5(string(id DIV 50)) AS _batch_id",
    )
    return readings_df.union(readings_df.filter("last_reported % 1000 = 0"))
