"""Type 2 slowly changing dimensions (SCD2): every change to a row creates a new version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlake.operators.dedupe import deduplicate_by_key


def merge_versions(
    loads: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    loaded_at_col: str,
    history: DataFrame | None = None,
) -> DataFrame:
    """Merge any number of loads into a version history with `valid_from` and `valid_to`.

    A version is created when a key first appears or any of `tracked_cols` differs from its current
    version; other columns keep the values of the version's first row. A key missing from a load is
    not expired. Rows with a null key are ignored, and duplicate keys in a load resolve to the
    greatest row. Loads no later than a key's current version are ignored, making this idempotent.

    After deduplication a key has one row per load, which bounds its window partition.
    """
    value_cols = [name for name in loads.columns if name not in (key, loaded_at_col)]
    versions = deduplicate_by_key(
        loads.filter(f"{key} IS NOT NULL"), [key, loaded_at_col], value_cols
    )
    versions = versions.selectExpr(key, *value_cols, f"{loaded_at_col} AS valid_from")
    if history is not None:
        existing = history.selectExpr(
            key, *value_cols, "valid_from", "valid_from AS _stored_from"
        )
        versions = (
            versions.unionByName(existing, allowMissingColumns=True)
            .withColumn(
                "_current_from", F.max("_stored_from").over(Window.partitionBy(key))
            )
            .filter(
                "_stored_from IS NOT NULL OR (valid_from <= _current_from) IS NOT TRUE"
            )
        )
    window = Window.partitionBy(key).orderBy("valid_from")
    tracked_values = F.struct(*tracked_cols)
    return (
        versions.withColumn(
            "_unchanged", tracked_values.eqNullSafe(F.lag(tracked_values).over(window))
        )
        .filter("NOT _unchanged")
        .select(
            key,
            *value_cols,
            "valid_from",
            F.lead("valid_from").over(window).alias("valid_to"),
        )
    )
