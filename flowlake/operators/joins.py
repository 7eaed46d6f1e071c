"""Joins between large tables and tables that grow with the data.

These helpers never force a broadcast. Spark broadcasts a side whose size is under
`spark.sql.autoBroadcastJoinThreshold` and uses a shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping the key columns of `left`.

    Adaptive query execution (AQE) only splits a skewed key when both sides of a join come directly
    from a shuffle, but a table just grouped by the join key would reuse its partitioning. Null-safe
    keys hash differently, which forces a shuffle and lets AQE spread a skewed key across tasks.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose key exists in `right`."""
    return null_safe_join(left, right.select(*keys), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose key does not exist in `right`."""
    return null_safe_join(left, right.select(*keys), keys, "left_anti")


def union_by_name(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df


def join_summaries(keys: Sequence[str], *summaries: DataFrame) -> DataFrame:
    """Full outer join summaries that have one row per key, using a single shuffle.

    With no keys, combine the columns of single-row summaries into one row.
    """
    unioned = union_by_name(*summaries)
    agg_exprs = [
        F.expr(f"max({name}) AS {name}") for name in unioned.columns if name not in keys
    ]
    return unioned.groupBy(*keys).agg(*agg_exprs)
