"""Deduplication and top-N selection by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlake.lake.scratch import ScratchDir
from flowlake.operators.sieve import split_duplicate_candidates


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top `n` rows per key, ranked from 1 by the SQL sort expressions in `order_by`.

    Spark also applies the limit before the shuffle, so each task shuffles at most `n` rows per
    key, even for a heavily skewed key.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
    return df.selectExpr("*", f"row_number() OVER ({window}) AS {rank_col}").filter(
        f"{rank_col} <= {n}"
    )


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    scratch: ScratchDir | None = None,
) -> DataFrame:
    """Keep the row with the greatest `order_cols` per key, nulls lowest. Null is a valid key.

    With `scratch`, candidate duplicates are first identified by key hash, then deduplicated and
    staged. Other rows are never shuffled. This suits wide, materialized input, since it is scanned
    three times.
    """
    if scratch:
        candidates, unique_rows = split_duplicate_candidates(df, keys, scratch)
        return unique_rows.unionByName(
            scratch.stage(deduplicate_by_key(candidates, keys, order_cols))
        )
    if len(order_cols) == 1 and {*keys, *order_cols} == set(df.columns):
        # With no other columns to preserve, a hash aggregation avoids sorting.
        return df.groupBy(*keys).agg(F.max(order_cols[0]).alias(order_cols[0]))
    order_by = [f"{name} DESC NULLS LAST" for name in order_cols]
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")
