"""Expire bronze partitions that are past the retention period."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlake.lake.scratch import stage
from flowlake.lake.table import Table
from flowlake.operators.joins import join_summaries

RETENTION_DAYS = 180


def expire_partitions(
    table: Table, as_of: date, keep_days: int = RETENTION_DAYS
) -> DataFrame:
    """Drop partitions more than `keep_days` before `as_of` and return per-partition row counts.

    Files in retained partitions are untouched. Dropped files are deleted immediately if this run
    wrote them; otherwise they are listed in `Table.unused_folders`.
    """
    if table.spec.partition is None:
        raise ValueError(f"{table.spec.name} has no partitions to expire")
    partition_col, partition_expr = table.spec.partition
    cutoff_date = as_of - timedelta(days=keep_days)

    def count_rows_per_day(count_col: str) -> DataFrame:
        grouped = table.read().groupBy(F.expr(partition_expr).alias(partition_col))
        return grouped.agg(F.count("*").alias(count_col))

    table.own_all_files()
    counts_before = count_rows_per_day("rows_before")
    table.drop_partitions(
        [day for day in table.partitions() if day < cutoff_date.isoformat()]
    )
    report = join_summaries(
        [partition_col], counts_before, count_rows_per_day("rows_after")
    ).select(
        partition_col,
        (F.col(partition_col) < cutoff_date).alias("expired"),
        "rows_before",
        F.expr("coalesce(rows_after, 0) AS rows_after"),
    )
    report = stage(report)
    table.vacuum(keep_versions=0)
    return report
