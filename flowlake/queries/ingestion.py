"""Queries that ingest raw sources into bronze and audit the ingestion."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.jobs import runs, trip_ingest
from flowlake.jobs.replay import replay_landing
from flowlake.jobs.retention import expire_partitions
from flowlake.jobs.stations import refresh_station_list
from flowlake.lake import catalog
from flowlake.lake.scratch import ScratchDir
from flowlake.plans import audits
from flowlake.plans.manifest import plan_loads
from flowlake.queries.data import DataLoader
from flowlake.schemas import LINEAGE_FIELDS
from flowlake.sources import archives, feeds, listing


def bucket_listing_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects in the trip bucket, parsed from its paginated XML listing."""
    return listing.get_listed_objects(
        DataLoader(spark, data_dir).read("bucket_listings"), ScratchDir(spark)
    )


def resolve_period_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each file group and month to a single archive, or flag it as ambiguous."""
    return listing.period_files(bucket_listing_scan(spark, data_dir))


def pending_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the next ingestion: list the archives to load and whether each needs downloading."""
    manifest = DataLoader(spark, data_dir).read("ingestion_manifest")
    pending = plan_loads(resolve_period_files(spark, data_dir), manifest).filter(
        "needs_load"
    )
    return pending.select(
        "source_key", "source_url", "etag", "size_bytes", "needs_download"
    )


def archive_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each trip archive and report its first error, if any."""
    return archives.validate_archives(
        archives.parse_archives(DataLoader(spark, data_dir).read("trip_archives"))
    )


def trip_archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all valid archives, listed or not, to Parquet and return the records with lineage."""
    data = DataLoader(spark, data_dir)
    return trip_ingest.convert_archives(data.warehouse(), data.read("trip_archives"))


def trip_files_ingest(
    spark: SparkSession,
    data_dir: str,
    groups: Sequence[str] | None = None,
    periods: Sequence[str] | None = None,
) -> DataFrame:
    """Load new and republished archives into bronze and return each listed file's outcome."""
    data = DataLoader(spark, data_dir)
    warehouse = data.warehouse("ingestion_manifest")
    outcomes = trip_ingest.ingest_trip_files(
        warehouse, *_read_bucket_tables(data), groups, periods
    )
    file_outcomes = outcomes.filter("source_key IS NOT NULL")
    return file_outcomes.select(
        "source_key", "batch_id", "outcome", "downloaded", "rows_loaded"
    )


def manifest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run trip ingestion and return the manifest with the run's downloads and loads upserted."""
    data = DataLoader(spark, data_dir)
    warehouse = data.warehouse("ingestion_manifest")
    trip_ingest.ingest_trip_files(warehouse, *_read_bucket_tables(data))
    return warehouse.read(catalog.MANIFEST)


def trip_backfill(
    spark: SparkSession,
    data_dir: str,
    first_period: str = "2024-10",
    last_period: str = "2025-03",
) -> DataFrame:
    """Backfill a range of months and return the load results per file group and period."""
    data = DataLoader(spark, data_dir)
    warehouse = data.warehouse("ingestion_manifest", "bronze_trips")
    return trip_ingest.backfill(
        warehouse, *_read_bucket_tables(data), first_period, last_period
    )


def trips_monthly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly batch (load, quarantine, quality gate, gold) and return `fct_trip`."""
    data = DataLoader(spark, data_dir)
    warehouse = data.warehouse("ingestion_manifest", "bronze_trips", "station_loads")
    runs.run_monthly_batch(warehouse, *_read_bucket_tables(data))
    return warehouse.read(catalog.FCT_TRIP)


def landing_replay(
    spark: SparkSession, data_dir: str, keys: Sequence[str] | None = None
) -> DataFrame:
    """Replay landed archives without accessing the source and return the changes per file."""
    tables = "trip_archives", "ingestion_manifest", "bronze_trips", "station_loads"
    return replay_landing(DataLoader(spark, data_dir).warehouse(*tables), keys)


def feed_url_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the URLs of the two station feeds from each discovery document."""
    urls = feeds.extract_feed_urls(DataLoader(spark, data_dir).read("feed_discovery"))
    return urls.select("fetch_id", "system_id", "feed_name", "status", "url")


def station_information_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the bronze station list with each system's latest valid document and return it."""
    data = DataLoader(spark, data_dir)
    warehouse = data.warehouse()
    loads = data.read("station_loads")
    is_latest_load = (
        F.col("_ingested_at") == loads.select(F.max("_ingested_at")).scalar()
    )
    warehouse.table(catalog.STATION_INFORMATION).replace(loads.filter(is_latest_load))
    refresh_station_list(
        warehouse, data.read("feed_discovery"), data.read("information_polls")
    )
    return warehouse.read(catalog.STATION_INFORMATION).drop(*LINEAGE_FIELDS)


def station_information_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per station in each valid archived station document, for replay and audit."""
    documents = feeds.parse_valid_station_lists(
        DataLoader(spark, data_dir).read("information_polls")
    )
    return documents.selectExpr("poll_id", "url", "fetched_at", "inline(stations)")


def status_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse archived status documents into one typed row per entry, for replay and audit."""
    return feeds.parse_status_entries(DataLoader(spark, data_dir).read("status_polls"))


def warehouse_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap an empty warehouse from the raw sources and return the row count per table."""
    data = DataLoader(spark, data_dir)
    warehouse = data.warehouse()
    station_feeds = data.read("feed_discovery"), data.read("information_polls")
    runs.bootstrap(
        warehouse,
        *_read_bucket_tables(data),
        *station_feeds,
        data.stream("status_polls"),
    )
    tables = "trips manifest station_information status_seen station_status dead_letters".split()
    return warehouse.row_counts(tables)


def bronze_retention(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 6, 15)
) -> DataFrame:
    """Expire old partitions in a copy of bronze trips; return daily row counts before and after."""
    bronze = DataLoader(spark, data_dir).warehouse("bronze_trips").table(catalog.TRIPS)
    return expire_partitions(bronze, as_of)


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landed archives with the manifest to find missing, untracked and changed files."""
    data = DataLoader(spark, data_dir)
    return audits.landing_audit(
        data.read("trip_archives"), data.read("ingestion_manifest")
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each source file's row counts across the manifest, bronze and silver."""
    data = DataLoader(spark, data_dir)
    layers = data.read("bronze_trips"), data.trips("_source_file")
    return audits.layer_reconciliation(*layers, data.read("ingestion_manifest"))


def approx_distinct_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct rides and routes per batch to monitor duplicates without deduplicating."""
    return audits.distinct_ride_estimates(
        DataLoader(spark, data_dir).read("bronze_trips")
    )


def change_filter_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed polls and the share of entries passing the change filter, per feed and hour."""
    return audits.change_filter_savings(
        DataLoader(spark, data_dir).read("status_polls")
    )


def _read_bucket_tables(data: DataLoader) -> tuple[DataFrame, DataFrame]:
    return data.read("bucket_listings"), data.read("trip_archives")
