"""Declared schemas of the raw and bronze inputs, as ordered `{column: SQL type}` mappings."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())


LINEAGE_FIELDS = {"_ingested_at": "timestamp_ntz", "_batch_id": "string"}

# The columns of a trip file.
TRIP_FIELDS = {
    "ride_id": "string",
    "rideable_type": "string",
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
    "start_station_name": "string",
    "start_station_id": "string",
    "end_station_name": "string",
    "end_station_id": "string",
    "start_lat": "double",
    "start_lng": "double",
    "end_lat": "double",
    "end_lng": "double",
    "member_casual": "string",
}

# The fields of an entry in the station status feed.
STATUS_FIELDS = {
    "station_id": "string",
    "num_bikes_available": "bigint",
    "num_bikes_disabled": "bigint",
    "num_docks_available": "bigint",
    "num_docks_disabled": "bigint",
    "is_installed": "int",
    "is_renting": "int",
    "is_returning": "int",
    "last_reported": "bigint",
    "num_ebikes_available": "bigint",
}

# The fields of an entry in the station information feed.
STATION_FIELDS = {
    "station_id": "string",
    "short_name": "string",
    "name": "string",
    "lat": "double",
    "lon": "double",
    "capacity": "bigint",
}

BRONZE_TRIPS = TRIP_FIELDS | {"_source_file": "string"} | LINEAGE_FIELDS
BRONZE_STATION_STATUS = STATUS_FIELDS | LINEAGE_FIELDS
STATION_LOADS = STATION_FIELDS | LINEAGE_FIELDS

TRIP_ARCHIVES = {"source_key": "string", "etag": "string", "content": "binary"}

INGESTION_MANIFEST = {
    "source_key": "string",
    "source_url": "string",
    "etag": "string",
    "size_bytes": "bigint",
    "row_count": "bigint",
    "status": "string",
    "batch_id": "string",
    "ingested_at": "timestamp_ntz",
}

_FETCH_FIELDS = {"fetched_at": "timestamp_ntz", "body": "string"}
BUCKET_LISTINGS = {"page_id": "bigint"} | _FETCH_FIELDS
FEED_DISCOVERY = {"fetch_id": "bigint", "system_id": "string"} | _FETCH_FIELDS
INFORMATION_POLLS = {"poll_id": "bigint", "url": "string"} | _FETCH_FIELDS
STATUS_POLLS = {"poll_id": "bigint", "system_id": "string"} | _FETCH_FIELDS

STATUS_MESSAGES = {
    "message_id": "bigint",
    "received_at": "timestamp_ntz",
    "payload": "string",
}

TEST_RESULTS = {
    "invocation_id": "string",
    "test_name": "string",
    "status": "string",
    "failures": "bigint",
    "message": "string",
    "execution_time": "double",
    "recorded_at": "timestamp_ntz",
}

WEATHER_DAYS = {
    "day_utc": "date",
    "temperature_c": "array<double>",
    "precipitation_mm": "array<double>",
    "wind_kmh": "array<double>",
}

INPUT_TABLES = {
    "bronze_trips": BRONZE_TRIPS,
    "bronze_station_status": BRONZE_STATION_STATUS,
    "station_loads": STATION_LOADS,
    "trip_archives": TRIP_ARCHIVES,
    "bucket_listings": BUCKET_LISTINGS,
    "ingestion_manifest": INGESTION_MANIFEST,
    "feed_discovery": FEED_DISCOVERY,
    "information_polls": INFORMATION_POLLS,
    "status_polls": STATUS_POLLS,
    "status_messages": STATUS_MESSAGES,
    "test_results": TEST_RESULTS,
    "weather_days": WEATHER_DAYS,
}
