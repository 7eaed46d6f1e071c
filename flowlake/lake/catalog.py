"""Warehouse table definitions: the layer, schema and partitioning of each table."""

from __future__ import annotations

from flowlake import schemas
from flowlake.lake.table import DatePartition, TableSpec

TABLES: dict[str, TableSpec] = {}


def _parse_columns(ddl: str) -> dict[str, str]:
    return dict(column.split() for column in ddl.split(","))


def _register_table(
    name: str,
    schema: schemas.Schema | str,
    partition: DatePartition | None = None,
    **options,
) -> TableSpec:
    layer, name = name.split(".")
    columns = _parse_columns(schema) if isinstance(schema, str) else schema
    TABLES[name] = TableSpec(layer, name, columns, partition, **options)
    return TABLES[name]


def _partition_by_day(partition_col: str, timestamp_col: str) -> DatePartition:
    return DatePartition(partition_col, f"CAST({timestamp_col} AS date)")


def _partition_by_month(partition_col: str, timestamp_col: str) -> DatePartition:
    return DatePartition(
        partition_col, f"trunc(CAST({timestamp_col} AS date), 'month')"
    )


_OBSERVED_DATE_PARTITION = _partition_by_day("observed_date", "observed_at_utc")
_INGEST_DATE_PARTITION = _partition_by_day("ingest_date", "_ingested_at")
_START_MONTH_PARTITION = _partition_by_month("month", "started_at")

# Landing and bronze: raw source data, typed but otherwise unmodified.

LANDED_ARCHIVES = _register_table(
    "landing.trip_archives",
    schemas.TRIP_ARCHIVES | {"landed_at": "timestamp_ntz"},
    # A row can be hundreds of megabytes, so the writer must not buffer the default 100 rows.
    write_options={
        "parquet.page.size.row.check.min": "1",
        "parquet.page.size.row.check.max": "1",
    },
)
LANDED_POLLS = _register_table(
    "landing.status_polls",
    schemas.STATUS_POLLS,
    _partition_by_day("fetch_date", "fetched_at"),
    file_format="json",
    write_options={
        "compression": "gzip",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
)
CONVERTED_TRIPS = _register_table(
    "landing.converted_trips",
    schemas.TRIP_FIELDS | _parse_columns("_source_file string, _batch_id string"),
)
TRIPS = _register_table("bronze.trips", schemas.BRONZE_TRIPS, _INGEST_DATE_PARTITION)
STATION_STATUS = _register_table(
    "bronze.station_status",
    {"message_id": "bigint"} | schemas.BRONZE_STATION_STATUS,
    _INGEST_DATE_PARTITION,
)
STATION_INFORMATION = _register_table(
    "bronze.station_information",
    {"system_id": "string", "poll_id": "bigint"} | schemas.STATION_LOADS,
)
DEAD_LETTERS = _register_table(
    "bronze.dead_letters", schemas.STATUS_MESSAGES | {"reason": "string"}
)
DEAD_LETTER_ARCHIVE = _register_table("bronze.dead_letter_archive", DEAD_LETTERS.schema)

STATUS_CHANGES = (
    _parse_columns(
        "poll_id bigint, entry_index int, station_id string, last_reported bigint"
    )
    | schemas.STATUS_MESSAGES
)

# Meta: job state and run metadata.

MANIFEST = _register_table("meta.manifest", schemas.INGESTION_MANIFEST)
LAST_TRIP_LOAD = _register_table(
    "meta.last_trip_load",
    """file_group string, period string, source_key string, source_url string, etag string,
    size_bytes bigint, batch_id string, outcome string, downloaded boolean, rows_loaded bigint""",
)
ARCHIVE_VERDICTS = _register_table(
    "meta.archive_verdicts",
    "source_key string, verdict string, csv_members int, row_count bigint",
)
STATUS_SEEN = _register_table(
    "meta.status_seen", "station_id string, last_reported bigint, seen_at timestamp_ntz"
)
PENDING_POLLS = _register_table(
    "meta.pending_polls",
    _parse_columns("poll_id bigint, system_id string, fetched_at timestamp_ntz")
    | {
        "reports": "array<struct<station_id: string, last_reported: bigint, payload: string>>"
    },
)
UNUSABLE_POLLS = _register_table(
    "meta.unusable_polls", "poll_id bigint, system_id string, fetched_at timestamp_ntz"
)
REPORTING_DAYS = _register_table(
    "meta.reporting_days",
    "station_id string, last_at timestamp_ntz",
    _partition_by_month("month", "last_at"),
)
WEEKLY_TOTALS = _register_table(
    "meta.weekly_totals",
    """code string, day_of_week int, local_hour int, departures bigint, arrivals bigint,
    first_day int, last_day int""",
)
TEST_RESULTS = _register_table("meta.test_results", schemas.TEST_RESULTS)

# Silver: deduplicated data with UTC timestamps.

STG_TRIPS = _register_table(
    "silver.stg_trips",
    """ride_id string, rideable_type string, started_at timestamp_ntz,
    started_at_utc timestamp_ntz, ended_at timestamp_ntz, ended_at_utc timestamp_ntz,
    start_station_name string, start_station_id string, end_station_name string,
    end_station_id string, start_lat double, start_lng double, end_lat double, end_lng double,
    member_casual string, _source_file string, _ingested_at timestamp_ntz, _batch_id string""",
    _START_MONTH_PARTITION,
    indexed_by="ride_id",
)
REJECTED_TRIPS = _register_table(
    "silver.rejected_trips",
    STG_TRIPS.schema | {"reasons": "string"},
    _START_MONTH_PARTITION,
    indexed_by="ride_id",
)

_READING_COLUMNS = """num_bikes_available bigint, num_bikes_disabled bigint, num_docks_available bigint,
    num_docks_disabled bigint, is_installed boolean, is_renting boolean, is_returning boolean,
    num_ebikes_available bigint"""
STG_STATION_STATUS = _register_table(
    "silver.stg_station_status",
    _parse_columns(
        f"station_id string, observed_at_utc timestamp_ntz, {_READING_COLUMNS}"
    )
    | schemas.LINEAGE_FIELDS,
    _OBSERVED_DATE_PARTITION,
)
STATION_HISTORY = _register_table(
    "silver.station_snapshot_scd2",
    schemas.STATION_FIELDS
    | _parse_columns(
        "_batch_id string, valid_from timestamp_ntz, valid_to timestamp_ntz"
    ),
)
STATION_XREF = _register_table(
    "silver.station_xref",
    "code string, method string, station_id string, distance_km double",
)

# Gold: the star schema and the marts.

DIM_STATION = _register_table(
    "gold.dim_station",
    """station_key string, station_id string, short_name string, station_name string, lat double,
    lng double, capacity bigint, valid_from timestamp_ntz, valid_to timestamp_ntz,
    is_current boolean""",
)
DIM_DATE = _register_table(
    "gold.dim_date",
    """date_key int, date_day date, year bigint, month bigint, day bigint, day_of_week bigint,
    day_name string, is_weekend boolean""",
)
DIM_TIME = _register_table(
    "gold.dim_time", "time_key bigint, hour_of_day bigint, period_of_day string"
)
DIM_MEMBER_TYPE = _register_table("gold.dim_member_type", "member_type string")
DIM_RIDEABLE_TYPE = _register_table("gold.dim_rideable_type", "rideable_type string")

FCT_TRIP = _register_table(
    "gold.fct_trip",
    """ride_id string, trip_date date, started_at_utc timestamp_ntz, ended_at_utc timestamp_ntz,
    start_station_key string, end_station_key string, start_date_key int, end_date_key int,
    start_time_key bigint, end_time_key bigint, member_type string, rideable_type string,
    trip_duration_sec bigint, distance_km double""",
    DatePartition("trip_date", "trip_date"),
    indexed_by="ride_id",
    clustered_by="start_station_key",
)
FCT_TRIP_MERGED, FCT_TRIP_INCREMENTAL = (
    _register_table(
        name,
        FCT_TRIP.schema | {"run_month": "date"},
        FCT_TRIP.partition,
        indexed_by="ride_id",
    )
    for name in ("gold.fct_trip_merged", "gold.fct_trip_incremental")
)
FCT_STATION_STATUS = _register_table(
    "gold.fct_station_status",
    f"""station_key string, station_id string, observed_at_utc timestamp_ntz, date_key int,
    time_key bigint, {_READING_COLUMNS}, gap_minutes double, _ingested_at timestamp_ntz, _batch_id string,
    ingestion_lag_minutes double""",
    _OBSERVED_DATE_PARTITION,
    clustered_by="station_id",
)
STATION_FLOW_HOURLY = _register_table(
    "gold.station_flow_hourly",
    """station_id string, hour_utc timestamp_ntz, trips_out bigint, trips_in bigint,
    net_flow_trips bigint, net_flow_observed bigint, unexplained_delta bigint, has_gap boolean""",
)
STATION_STATUS_CURRENT = _register_table(
    "gold.station_status_current",
    """station_id string, station_name string, capacity bigint, observed_at_utc timestamp_ntz,
    num_bikes_available bigint, num_docks_available bigint, fill_ratio double,
    station_status string""",
)
RECOMMENDATIONS = _register_table(
    "gold.rebalancing_recommendations",
    """station_id string, run_at timestamp_ntz, bikes_available bigint, capacity bigint,
    expected_demand double, fill_ratio double, projected_ratio double, priority_score double,
    action string""",
    _partition_by_day("run_date", "run_at"),
)
PLATFORM_HEALTH = _register_table(
    "gold.mart_platform_health",
    """invocation_id string, recorded_at timestamp_ntz, tests_total bigint, tests_passed bigint,
    tests_warned bigint, tests_failed bigint, test_error_rate double,
    p95_ingestion_lag_minutes double, max_ingestion_lag_minutes double,
    station_observations_last_hour bigint, trips_total bigint,
    station_observations_total bigint""",
)
DAILY_SUMMARY = _register_table(
    "public.daily_summary",
    """day_utc date, trips bigint, mean_duration_sec double, readings bigint,
    stations_reporting bigint, late_readings bigint, tests_failed bigint""",
)

# Forecasts: model predictions.

NET_FLOW_FORECAST = _register_table(
    "forecast.net_flow_forecast",
    """station_id string, hour_local timestamp_ntz, actual_net_flow bigint,
    predicted_net_flow double""",
)
FORECAST_ERRORS = _register_table(
    "forecast.forecast_errors",
    """level string, station_id string, hours bigint, zero_mae double, baseline_mae double,
    model_mae double, model_wins boolean""",
)
DEMAND_FORECAST = _register_table(
    "forecast.demand_forecast",
    """station_id string, block_start timestamp_ntz, actual_departures bigint,
    predicted_departures double""",
)
STOCKOUT_RISK = _register_table(
    "forecast.stockout_risk",
    "station_id string, hour_utc timestamp_ntz, went_empty boolean, risk double",
)

# Live: streaming output tables and their state tables.

STATION_BOARD = _register_table(
    "live.station_board",
    """station_id string, observed_at_utc timestamp_ntz, num_bikes_available bigint,
    num_docks_available bigint, is_renting boolean, station_status string""",
)
READING_GAPS = _register_table(
    "live.reading_gaps",
    """station_id string, observed_at_utc timestamp_ntz, num_bikes_available bigint,
    gap_minutes double, ingestion_lag_minutes double, _ingested_at timestamp_ntz""",
    _OBSERVED_DATE_PARTITION,
)
READING_GAP_DAYS = _register_table(
    "live.reading_gap_days", REPORTING_DAYS.schema, REPORTING_DAYS.partition
)
LAG_WINDOWS = _register_table(
    "live.lag_windows",
    """window_start timestamp_ntz, deliveries bigint, on_time bigint, max_lag_minutes double,
    slo_met boolean""",
)
MESSAGES_PER_MINUTE = _register_table(
    "live.messages_per_minute",
    "minute_utc timestamp_ntz, messages bigint, invalid bigint, fresh bigint, duplicates bigint",
    _partition_by_day("day_utc", "minute_utc"),
)
FIRST_DELIVERIES = _register_table(
    "live.first_deliveries",
    "station_id string, last_reported bigint, minute_utc timestamp_ntz, observed_date date",
    DatePartition("observed_date", "observed_date"),
)
COVERAGE_SESSIONS = _register_table(
    "live.coverage_sessions",
    "station_id string, session_start timestamp_ntz, session_end timestamp_ntz, readings bigint",
    _partition_by_day("end_date", "session_end"),
)
COVERED_READINGS = _register_table(
    "live.covered_readings",
    "station_id string, observed_at_utc timestamp_ntz",
    _OBSERVED_DATE_PARTITION,
)
TRIP_FLOW = _register_table(
    "live.trip_flow",
    "code string, hour_utc timestamp_ntz, trips_out bigint, trips_in bigint",
    _partition_by_month("month", "hour_utc"),
)
COUNTED_RIDES = _register_table(
    "live.counted_rides",
    """ride_id string, _ingested_at timestamp_ntz, rideable_type string, started_at timestamp_ntz,
    ended_at timestamp_ntz, start_station_name string, start_station_id string,
    end_station_name string, end_station_id string""",
    _START_MONTH_PARTITION,
    indexed_by="ride_id",
)
