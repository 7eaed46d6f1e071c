"""Diff two large tables with the same schema without shuffling full rows.

Each row is represented by a 64-bit hash. Hashes are only compared within a key, so the probability
of missing a changed key is 2 ** -64, regardless of table size. Null is a valid key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlake.operators.joins import union_by_name


def diff_rows(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys of rows whose counts differ, with `is_new` true if `new_df` has more."""
    net_counts = (
        _union_with_sign(old_df, new_df, keys)
        .groupBy(*keys, "_content")
        .agg(F.sum("_sign").alias("_sum"))
    )
    return net_counts.filter("_sum != 0").select(*keys, F.expr("_sum > 0 AS is_new"))


def find_changed_keys(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys whose rows differ between the tables. Each task shuffles one row per key."""
    checksum_diff = F.expr("sum(CAST(_content AS decimal(20, 0)) * _sign) AS _sum")
    return (
        _union_with_sign(old_df, new_df, keys)
        .groupBy(*keys)
        .agg(checksum_diff)
        .filter("_sum != 0")
        .select(*keys)
    )


def _union_with_sign(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*old_df.columns, *map(F.isnull, old_df.columns)).alias(
        "_content"
    )
    return union_by_name(
        old_df.select(*keys, row_hash, F.lit(-1).alias("_sign")),
        new_df.select(*keys, row_hash, F.lit(1).alias("_sign")),
    )
