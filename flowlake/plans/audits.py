"""Ingestion audits that reconcile source files, the manifest, lake layers and feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlake.functions.columns import ratio
from flowlake.functions.temporal import hour_start
from flowlake.lake.scratch import ScratchDir
from flowlake.operators.change_filter import (
    filter_changed_entries,
    choose_slice_seconds,
)
from flowlake.operators.joins import join_summaries, union_by_name
from flowlake.sources.feeds import explode_reports, parse_status_reports

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def landing_audit(archives: DataFrame, manifest: DataFrame) -> DataFrame:
    """Reconcile archives with the manifest; `finding` flags missing, unrecorded or changed ones."""
    stored = archives.selectExpr(
        "source_key", "etag AS stored_etag", "bigint(length(content)) AS stored_bytes"
    )
    return stored.join(manifest, "source_key", "full").selectExpr(
        "source_key",
        """CASE WHEN stored_bytes IS NULL THEN 'no_archive'
            WHEN etag IS NULL THEN 'no_entry'
            WHEN stored_etag != etag THEN 'etag_differs'
            WHEN stored_bytes != size_bytes THEN 'size_differs'
            ELSE 'ok' END AS finding""",
        "stored_bytes",
        "size_bytes AS recorded_bytes",
        "status AS manifest_status",
    )


def rows_per_file(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Count loads, bronze rows, latest-load rows and silver rows per `_source_file`."""
    bronze_counts = (
        bronze.groupBy("_source_file", "_ingested_at")
        .count()
        .groupBy("_source_file")
        .agg(
            F.expr("count(*) AS loads"),
            F.expr("sum(count) AS bronze_rows"),
            F.expr("max_by(count, _ingested_at) AS last_load_rows"),
        )
    )
    silver_counts = silver.groupBy("_source_file").agg(
        F.expr("count(*) AS silver_rows")
    )
    return bronze_counts.join(silver_counts, "_source_file", "left").fillna(
        {"silver_rows": 0}
    )


def layer_reconciliation(
    bronze: DataFrame, silver: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Extend `rows_per_file` with a check of the manifest row count against the latest load."""
    manifest_counts = manifest.selectExpr(
        "source_key AS _source_file", "row_count AS manifest_rows"
    )
    counts = rows_per_file(bronze, silver)
    return counts.join(manifest_counts, "_source_file", "left").selectExpr(
        *counts.columns,
        "bronze_rows - silver_rows AS duplicate_rows",
        "manifest_rows",
        "manifest_rows = last_load_rows AS manifest_agrees",
    )


def distinct_ride_estimates(bronze: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct ride and route counts, per batch and overall."""
    hash_exprs = {
        "rides": "IF(ride_id IS NOT NULL, xxhash64(ride_id), NULL)",
        "routes": """IF(start_station_id != '' AND end_station_id != '',
            xxhash64(start_station_id, end_station_id), NULL)""",
    }
    batches = bronze.groupBy("_batch_id").agg(
        F.expr("'batch' AS level"),
        F.expr("count(*) AS bronze_rows"),
        *(
            F.expr(f"hll_sketch_agg({sql}, {_SKETCH_BITS}) AS {name}")
            for name, sql in hash_exprs.items()
        ),
    )
    overall = batches.selectExpr(
        "'all' AS level",
        "coalesce(sum(bronze_rows), 0) AS bronze_rows",
        *(f"hll_union_agg({name}) AS {name}" for name in hash_exprs),
    )
    return union_by_name(batches, overall).selectExpr(
        "level",
        "_batch_id",
        "bronze_rows",
        *(f"hll_sketch_estimate({name}) AS {name}" for name in hash_exprs),
    )


def change_filter_savings(polls: DataFrame) -> DataFrame:
    """Return the unusable poll count and the share of changed entries per feed and UTC hour."""
    parsed, metrics = ScratchDir(polls.sparkSession).stage_measuring(
        parse_status_reports(polls, with_payload=False), polls="count(*)"
    )
    group_keys = ["system_id", hour_start("fetched_at").alias("hour_utc")]
    poll_counts = parsed.groupBy(*group_keys).agg(
        F.expr("count(*) AS polls"),
        F.expr("count_if(reports IS NULL) AS unusable_polls"),
        F.expr("coalesce(sum(array_size(reports)), 0) AS entries"),
        F.expr("0L AS published"),
    )
    changes = filter_changed_entries(
        explode_reports(parsed), slice_seconds=choose_slice_seconds(metrics["polls"])
    )
    published_counts = changes.groupBy(*group_keys).agg(F.expr("count(*) AS published"))
    hourly_counts = join_summaries(
        ["system_id", "hour_utc"], poll_counts, published_counts
    )
    return hourly_counts.withColumn("published_share", ratio("published", "entries"))
