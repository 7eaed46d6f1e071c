"""Plan archive loads from the ingestion manifest and record their outcomes.

A file is identified by its source key and etag, so a republished month is treated as new.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlake.functions.temporal import timestamp_ntz_lit

_DOWNLOAD_COLUMNS = (
    "source_url",
    "etag",
    "size_bytes",
    "status",
    "batch_id",
    "ingested_at",
)


def requested_files(
    files: DataFrame, groups: Sequence[str] | None, periods: Sequence[str] | None
) -> DataFrame:
    """Filter the file listing to the given groups and periods; None selects all.

    An explicitly requested period gets a row in every group, with status 'not_found' if no file
    is listed for it.
    """

    def explode_distinct(values: Sequence[str]) -> Column:
        return F.explode(F.lit(sorted(set(values))).cast("array<string>"))

    if periods is None:
        return (
            files if groups is None else files.filter(F.col("file_group").isin(*groups))
        )
    if groups is None:
        requested = files.select("file_group").distinct()
    else:
        requested = files.sparkSession.range(1).select(
            explode_distinct(groups).alias("file_group")
        )
    requested = requested.withColumn("period", explode_distinct(periods))
    return requested.join(files, ["file_group", "period"], "left").fillna(
        {"status": "not_found"}
    )


def plan_loads(
    files: DataFrame, manifest: DataFrame, reload: bool = False
) -> DataFrame:
    """Add `batch_id` and the `needs_download` and `needs_load` flags to each period file.

    Files downloaded by an interrupted run are loaded without being downloaded again. With
    `reload`, the same applies to files that were already loaded.
    """
    downloaded = manifest.filter("status IN ('downloaded', 'loaded')").selectExpr(
        "source_key", "etag", "status AS held_as"
    )
    return files.join(downloaded, ["source_key", "etag"], "left").selectExpr(
        *files.columns,
        "concat(period, '-01') AS batch_id",
        "status = 'resolved' AND held_as IS NULL AS needs_download",
        f"status = 'resolved' AND ({reload} OR held_as IS DISTINCT FROM 'loaded') AS needs_load",
    )


def load_outcomes(planned: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Add the `outcome`, `downloaded` and `rows_loaded` columns to each planned file."""
    return planned.join(validation_results, "source_key", "left").selectExpr(
        *planned.columns,
        """CASE WHEN status != 'resolved' THEN status
            WHEN NOT needs_load THEN 'skipped'
            WHEN verdict IS NULL THEN 'missing'
            WHEN verdict != 'ok' THEN 'rejected'
            ELSE 'loaded' END AS outcome""",
        "needs_download AND verdict IS NOT NULL AS downloaded",
        "coalesce(row_count, 0) AS rows_loaded",
    )


def upsert_downloads(
    manifest: DataFrame, outcomes: DataFrame, ingested_at: datetime
) -> DataFrame:
    """Upsert downloaded files into the manifest, preserving any existing `row_count`."""
    downloads = (
        outcomes.filter("downloaded")
        .withColumns(
            {
                "status": F.lit("downloaded"),
                "ingested_at": timestamp_ntz_lit(ingested_at),
            }
        )
        .select("source_key", F.struct(*_DOWNLOAD_COLUMNS).alias("download"))
    )
    updates = {name: F.coalesce(f"download.{name}", name) for name in _DOWNLOAD_COLUMNS}
    return (
        manifest.join(downloads, "source_key", "full")
        .withColumns(updates)
        .drop("download")
    )


def mark_loaded(manifest: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Update the manifest's `status` and `row_count` for loaded files. No rows are inserted."""
    loaded = outcomes.filter("outcome = 'loaded'").select("source_key", "rows_loaded")
    updates = {
        "status": F.expr("IF(rows_loaded IS NULL, status, 'loaded')"),
        "row_count": F.coalesce("rows_loaded", "row_count"),
    }
    return (
        manifest.join(loaded, "source_key", "left")
        .withColumns(updates)
        .drop("rows_loaded")
    )
