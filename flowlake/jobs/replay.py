"""Replay trips from the warehouse's landing zone when the source is no longer available."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlake.functions.temporal import utc_now
from flowlake.jobs.runs import build_trip_models
from flowlake.jobs.trip_ingest import next_ingestion_timestamp, sync_manifest
from flowlake.jobs.trip_refresh import reset_watermarks
from flowlake.lake import catalog
from flowlake.lake.scratch import ScratchDir, stage
from flowlake.lake.warehouse import Warehouse
from flowlake.operators.dedupe import deduplicate_by_key
from flowlake.operators.differences import find_changed_keys
from flowlake.operators.joins import (
    null_safe_join,
    join_summaries,
    union_by_name,
    semi_join,
)
from flowlake.operators.sieve import (
    key_hash,
    split_by_bloom_filter,
    split_duplicate_candidates,
)
from flowlake.plans.audits import landing_audit
from flowlake.plans.manifest import mark_loaded
from flowlake.quality.checks import ChecksFailed
from flowlake.session import run_concurrently
from flowlake.sources.archives import (
    get_loadable_records,
    parse_archives,
    validate_archives,
)

_COUNTS = "bronze_before bronze_after fact_before fact_after rides_added rides_dropped".split()


def read_latest_archives(
    warehouse: Warehouse, scratch: ScratchDir | None = None
) -> DataFrame:
    """Return the most recently landed version of each archive.

    With `scratch`, archives that have only one version skip the shuffle.
    """
    landing = warehouse.read(catalog.LANDED_ARCHIVES)
    if scratch is None:
        return _get_latest_versions(landing)
    duplicate_candidates, unique = split_duplicate_candidates(
        landing, ["source_key"], scratch
    )
    return union_by_name(unique, _get_latest_versions(duplicate_candidates))


def _get_latest_versions(landing: DataFrame) -> DataFrame:
    latest = deduplicate_by_key(
        landing.drop("content"), ["source_key"], ["landed_at", "etag"]
    )
    return semi_join(landing, latest, ["source_key", "etag"])


def audit_landing(warehouse: Warehouse, scratch: ScratchDir | None = None) -> DataFrame:
    """Reconcile landed archives with the manifest to find missing, unrecorded and changed files."""
    return landing_audit(
        read_latest_archives(warehouse, scratch), warehouse.read(catalog.MANIFEST)
    )


def replay_landing(
    warehouse: Warehouse, keys: Sequence[str] | None = None
) -> DataFrame:
    """Replace the bronze rows of the given landed archives (default: all); refresh silver and gold.

    This may delete rides or revert them to an older version. Returns one row per file in landing or
    bronze with its `outcome`, the audit `finding`, its bronze and fact row counts before and after
    the replay, and the number of rides added to or dropped from the fact table.
    """
    spark = warehouse.spark
    key_filter = F.lit(True) if keys is None else F.col("source_key").isin(keys)
    with warehouse.exclusive("monthly-batch"), ScratchDir(spark) as scratch:
        sync_manifest(warehouse)
        audit = audit_landing(warehouse, scratch)
        archives = read_latest_archives(warehouse, scratch)
        findings, parsed, before = run_concurrently(
            spark,
            [
                partial(scratch.stage, audit.select("source_key", "finding")),
                partial(scratch.stage, parse_archives(archives.filter(key_filter))),
                partial(_refresh_and_read_layers, warehouse),
            ],
        )
        outcomes = validate_archives(parsed).selectExpr(
            "source_key",
            "IF(verdict = 'ok', 'loaded', 'rejected') AS outcome",
            "row_count AS rows_loaded",
        )
        outcomes = scratch.stage(outcomes)
        _replace_files(warehouse, parsed, outcomes, scratch)
        after = _refresh_and_read_layers(warehouse)

        change_counts = _count_changes(before, after, scratch)
        file_stats = join_summaries(["source_key"], outcomes, *change_counts).filter(
            key_filter
        )
        report = file_stats.join(findings, "source_key", "left").selectExpr(
            "source_key",
            "IF(outcome = 'loaded', 'replayed', nvl(outcome, 'not_landed')) AS outcome",
            "finding",
            *(f"coalesce({name}, 0) AS {name}" for name in _COUNTS),
        )
        return stage(report)


def _refresh_and_read_layers(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Refresh silver and gold; return bronze and silver trips. Silver's rides match the fact's."""
    if skipped := build_trip_models(warehouse).skipped:
        raise ChecksFailed(
            f"silver failed its checks, so {', '.join(skipped)} stay as they were"
        )
    return warehouse.read(catalog.TRIPS), warehouse.read(catalog.STG_TRIPS)


def _replace_files(
    warehouse: Warehouse, parsed: DataFrame, outcomes: DataFrame, scratch: ScratchDir
) -> None:
    bronze, manifest = warehouse.create(catalog.TRIPS, catalog.MANIFEST)
    batch_ids = scratch.stage(
        manifest.read().selectExpr("source_key AS _source_file", "batch_id")
    )
    lineage = {
        "_ingested_at": next_ingestion_timestamp(bronze, utc_now()),
        "_batch_id": F.expr("coalesce(batch_id, 'replay')"),
    }
    records = get_loadable_records(parsed, scratch)
    records = null_safe_join(records, batch_ids, ["_source_file"]).withColumns(lineage)
    replaced_files = outcomes.filter("outcome = 'loaded'").selectExpr(
        "source_key AS _source_file"
    )
    # Reset watermarks first so the next job detects the deleted rows if this one is interrupted.
    reset_watermarks(warehouse)
    # All records share one ingestion timestamp, so they fall in a single partition.
    bronze.merge(records, ["_source_file"], replacing=replaced_files, gather=False)
    manifest.rewrite(lambda existing: mark_loaded(existing, outcomes))


def _count_changes(
    before: Sequence[DataFrame], after: Sequence[DataFrame], scratch: ScratchDir
) -> list[DataFrame]:
    """Compute the `_COUNTS` metrics for bronze and the fact table, grouped by `source_key`."""
    bronze, silver = (
        union_by_name(
            old.selectExpr("*", "true AS is_old"),
            new.selectExpr("*", "false AS is_old"),
        )
        for old, new in zip(before, after, strict=True)
    )
    # A ride has at most one row before and one after. Unchanged files hold both, so skip them.
    file_key = ["_source_file"]
    old_rides, new_rides = (
        trips.select("ride_id", *file_key) for _, trips in (before, after)
    )
    changed_files = find_changed_keys(old_rides, new_rides, file_key)
    candidates, _ = split_by_bloom_filter(
        silver, file_key, changed_files.select(key_hash(file_key)), scratch
    )
    rides = candidates.selectExpr(
        "*", "count(*) OVER (PARTITION BY ride_id) = 1 AS is_alone"
    )
    source_key = F.col("_source_file").alias("source_key")
    return [
        bronze.groupBy(source_key).agg(
            F.expr("count_if(is_old) AS bronze_before"),
            F.expr("count_if(NOT is_old) AS bronze_after"),
        ),
        silver.groupBy(source_key).agg(
            F.expr("count_if(is_old) AS fact_before"),
            F.expr("count_if(NOT is_old) AS fact_after"),
        ),
        rides.groupBy(source_key).agg(
            F.expr("count_if(is_alone AND NOT is_old) AS rides_added"),
            F.expr("count_if(is_alone AND is_old) AS rides_dropped"),
        ),
    ]
