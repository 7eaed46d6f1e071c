"""Skew-resistant, order-dependent calculations per key.

A window partitioned only by key would put the key's entire history in one task. These operators
process slices of the history and combine them through a summary of one or two rows per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlake.functions.frames import preceding_frame, cumulative_frame
from flowlake.functions.temporal import date_of, period_start, add_seconds
from flowlake.lake.scratch import stage
from flowlake.operators.joins import null_safe_join, union_by_name
from flowlake.operators.partitioning import get_shuffle_partitions

# Each range of a skewed key is hashed to a single task, so use several per core to balance load.
_RANGES_PER_CORE = 3


def last_time_per_day(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Return the latest non-null timestamp per key and day, as the key and `last_at`."""
    grouped = df.filter(f"{time_col} IS NOT NULL").groupBy(
        key, date_of(time_col).alias("_day")
    )
    return grouped.agg(F.max(time_col).alias("last_at")).select(key, "last_at")


def with_previous_time(
    df: DataFrame,
    key: str,
    time_col: str,
    daily_last_times: DataFrame,
    range_partition: bool = False,
) -> DataFrame:
    """Add `previous_at`, the key's previous timestamp, or null for rows without a timestamp.

    `daily_last_times` is `last_time_per_day` of the full history; `df` may hold any complete days
    of it. Each day's window is seeded with the last timestamp of the key's previous day. With
    `range_partition`, rows are range-partitioned by day and key, so the result can be written by
    day without another shuffle.
    """
    key_window = Window.partitionBy(key).orderBy("last_at")
    seeds = daily_last_times.select(
        key,
        date_of("last_at").alias("_day"),
        F.lag("last_at").over(key_window).alias(time_col),
        F.lit(True).alias("_seed"),
    )
    day_window = Window.partitionBy(key, "_day").orderBy(time_col)
    seeded = union_by_name(df.withColumn("_day", date_of(time_col)), seeds)
    if range_partition:
        seeded = seeded.repartitionByRange("_day", key)
    return (
        seeded.withColumn("previous_at", F.lag(time_col).over(day_window))
        .filter("_seed IS NULL")
        .drop("_day", "_seed")
    )


def days_with_lookback(
    df: DataFrame, time_col: str, lookback_seconds: int
) -> DataFrame:
    """Add `day`, duplicating rows from each day's last `lookback_seconds` into the next day.

    A window partitioned by key and `day` then includes the full lookback for that day's rows.
    """
    days = F.array_distinct(
        F.array(date_of(time_col), date_of(add_seconds(time_col, lookback_seconds)))
    )
    return df.withColumn("day", F.explode(days))


def find_state_runs(
    df: DataFrame,
    key: str,
    time_col: str,
    state_col: str,
    tie_break: str | None = None,
    max_gap_seconds: int | None = None,
) -> DataFrame:
    """Find each key's maximal runs of consecutive rows with the same state (gaps and islands).

    Null states compare equal. A gap longer than `max_gap_seconds` also ends a run. Each run has the
    key, the state, `first_at`, `last_at`, `rows`, `next_at` (the timestamp of the key's next row)
    and the `tie_break` value of its first row.
    """
    tie_break_cols = [tie_break] if tie_break else []

    def merge_adjacent_runs(
        runs: DataFrame, partition_col: str, can_merge: Column
    ) -> DataFrame:
        """Within a partition, merge each run into the one it continues, where `can_merge` holds."""
        window = Window.partitionBy(key, partition_col).orderBy(
            "first_at", *tie_break_cols
        )
        previous_end = F.lag("last_at").over(window)
        continues_run = (
            can_merge
            & previous_end.isNotNull()
            & F.lag(state_col).over(window).eqNullSafe(F.col(state_col))
        )
        if max_gap_seconds is not None:
            continues_run &= F.col("first_at") <= add_seconds(
                previous_end, max_gap_seconds
            )
        numbered = runs.withColumns(
            {
                "_opens": (~continues_run).cast("int"),
                "_index": F.row_number().over(window),
                "next_at": F.coalesce("next_at", F.lead("first_at").over(window)),
            }
        ).withColumn("_part", F.sum("_opens").over(cumulative_frame(window)))
        return numbered.groupBy(key, partition_col, "_part", state_col).agg(
            F.expr("min(first_at) AS first_at"),
            F.expr("max(last_at) AS last_at"),
            F.expr("sum(rows) AS rows"),
            F.expr("max_by(next_at, _index) AS next_at"),
            *(F.expr(f"min_by({name}, _index) AS {name}") for name in tie_break_cols),
        )

    single_row_runs = df.selectExpr(
        key,
        state_col,
        *tie_break_cols,
        f"CAST({time_col} AS date) AS _day",
        f"{time_col} AS first_at",
        f"{time_col} AS last_at",
        "1 AS rows",
        "CAST(NULL AS timestamp_ntz) AS next_at",
    )
    daily_runs = merge_adjacent_runs(single_row_runs, "_day", F.lit(True))
    # Only a day's first and last runs can cross a day boundary, so they share the null `_lane`
    # partition. The other runs are final and remain partitioned by day.
    partitioned_runs = daily_runs.selectExpr(
        "*",
        "_part = 1 AS _opens_day",
        "IF(_part > 1 AND next_at IS NOT NULL, _day, NULL) AS _lane",
    )
    return merge_adjacent_runs(partitioned_runs, "_lane", F.col("_opens_day")).drop(
        "_lane", "_part"
    )


def merge_spans(spans: DataFrame, key: str, max_gap_seconds: int) -> DataFrame:
    """Merge each key's spans that overlap or are at most `max_gap_seconds` apart.

    Spans have `first_at`, `last_at` and `rows`. Pre-aggregate the input to one span per clock hour,
    so that a key's window partition is bounded by the number of hours covered.
    """
    window = Window.partitionBy(key).orderBy("first_at", "last_at")
    max_previous_end = F.max("last_at").over(preceding_frame(window))
    starts_span = F.when(
        F.col("first_at") <= add_seconds(max_previous_end, max_gap_seconds), 0
    ).otherwise(1)
    return (
        spans.withColumn("_opens", starts_span)
        .withColumn("_span", F.sum("_opens").over(cumulative_frame(window)))
        .groupBy(key, "_span")
        .agg(
            F.expr("min(first_at) AS first_at"),
            F.expr("max(last_at) AS last_at"),
            F.expr("sum(rows) AS rows"),
        )
        .drop("_span")
    )


def find_gaps(
    df: DataFrame, keys: Sequence[str], time_col: str, threshold_seconds: int
) -> DataFrame:
    """Find gaps longer than `threshold_seconds` between a key's consecutive timestamps.

    No such gap fits inside a period of that length, so each period is first aggregated to its
    earliest and latest timestamps. The result has the keys, `pause_start` and `pause_end`.
    """
    periods = (
        df.filter(f"{time_col} IS NOT NULL")
        .groupBy(*keys, period_start(time_col, threshold_seconds))
        .agg(F.min(time_col).alias("pause_end"), F.max(time_col).alias("_last_at"))
    )
    window = Window.partitionBy(*keys).orderBy("pause_end")
    return periods.select(
        *keys, F.lag("_last_at").over(window).alias("pause_start"), "pause_end"
    ).filter(F.col("pause_end") > add_seconds("pause_start", threshold_seconds))


def with_running_total(
    df: DataFrame, key: str, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the running sum of `value_col` per key. `order_by` must not have ties within a key.

    Rows are range-partitioned into roughly equal sizes, which splits skewed keys. Each range
    computes a local running sum and adds the key's total from earlier ranges as an offset.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    partitioned = df.repartitionByRange(
        max(get_shuffle_partitions(df), _RANGES_PER_CORE * parallelism), key, *order_by
    )
    ranges = stage(partitioned.withColumn("_range", F.spark_partition_id()))
    key_window = Window.partitionBy(key).orderBy("_range")
    offsets = (
        ranges.groupBy(key, "_range")
        .agg(F.sum(value_col).alias("_sum"))
        .select(
            key,
            "_range",
            F.sum("_sum").over(preceding_frame(key_window)).alias("_carried"),
        )
        .filter("_carried IS NOT NULL")
    )
    range_window = cumulative_frame(
        Window.partitionBy(key, "_range").orderBy(*order_by)
    )
    # Only a range's first key can start in an earlier one, so at most one row per range is broadcast.
    return (
        null_safe_join(ranges, F.broadcast(offsets), [key, "_range"])
        .withColumn(
            output_col,
            F.sum(value_col).over(range_window) + F.expr("coalesce(_carried, 0)"),
        )
        .drop("_range", "_carried")
    )
