"""Repartitioning helpers that parallelize expensive per-row work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def repartition_if_small(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition a batch scan only if it has fewer partitions than there are cores.

    Documents compress so well that a single input split can take minutes to parse.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, *columns)


def repartition_for_fanout(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition by `columns` across all shuffle partitions ahead of a fan-out.

    Adaptive query execution would otherwise coalesce partitions by their size before the fan-out.
    """
    return df.repartition(get_shuffle_partitions(df), *columns)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
