"""Exact percentiles from a histogram, without holding a group's values in memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlake.functions.frames import cumulative_frame, unbounded_frame
from flowlake.operators.joins import null_safe_join

# Ordered log-scale buckets, each about 0.1% wide. Fewer than 90,000 cover all 64-bit integers.
_BUCKET_EXPR = "sign(_value) * floor(1000 * log1p(abs(double(_value))))"


def summarize_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str, quantile: float
) -> DataFrame:
    """Compute `rows`, non-null `values`, `minimum`, `mean`, `percentile` and `maximum` per key.

    The percentile is interpolated linearly at position `quantile * (n - 1)`. Equal values are
    counted before the shuffle, so a group's size is its number of distinct values. For durations
    in whole seconds, that doesn't grow with the row count. With no keys, values are ranked within
    buckets to avoid a global sort in a single task.
    """
    histogram = (
        df.groupBy(*keys, F.col(value_col).alias("_value"))
        .agg(F.expr("count(*) AS _rows"))
        .withColumn("_values", F.expr("IF(_value IS NULL, 0, _rows)"))
    )
    ranked = (
        _with_cumulative_counts(histogram, keys, "_value")
        if keys
        else _with_bucketed_cumulative_counts(histogram)
    )
    ranked = ranked.withColumn("_position", (F.col("_all") - 1) * quantile)
    lower = F.expr("min(IF(_through > floor(_position), _value, NULL))")
    upper = F.expr("min(IF(_through > ceil(_position), _value, NULL))")
    fraction = F.expr("max(_position - floor(_position))")
    return ranked.groupBy(*keys).agg(
        F.expr("coalesce(sum(_rows), 0) AS rows"),
        F.expr("coalesce(sum(_values), 0) AS values"),
        F.expr("min(_value) AS minimum"),
        F.expr("try_divide(sum(double(_value) * _values), sum(_values)) AS mean"),
        (lower + (upper - lower) * fraction).alias("percentile"),
        F.expr("max(_value) AS maximum"),
    )


def _with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Add each key's running sum of `_values` as `_through` and its total as `_all`."""
    window = Window.partitionBy(*keys).orderBy(order_col)
    total = F.sum("_values")
    return counts.withColumns(
        {
            "_through": total.over(cumulative_frame(window)),
            "_all": total.over(unbounded_frame(window)),
        }
    )


def _with_bucketed_cumulative_counts(histogram: DataFrame) -> DataFrame:
    bucketed = histogram.withColumn("_band", F.expr(_BUCKET_EXPR))
    buckets = bucketed.groupBy("_band").agg(F.expr("sum(_values) AS _values"))
    buckets = _with_cumulative_counts(buckets, [], "_band").selectExpr(
        "_band", "_through - _values AS _before", "_all"
    )
    ranked = null_safe_join(
        _with_cumulative_counts(bucketed, ["_band"], "_value").drop("_all"),
        buckets,
        ["_band"],
    )
    return ranked.withColumn("_through", F.expr("_before + _through"))
