"""Small test cases with hand-computed expected results. All rows are synthetic."""

from datetime import date, datetime, time, timedelta

import pytest

from flowlake.plans import manifest
from flowlake.plans.freshness import Downtime
from flowlake.plans.rebalancing import backtest
from flowlake.queries import monitoring, operations, star_schema
from flowlake.queries.operations import RecommendationWindow
from flowlake.schemas import INGESTION_MANIFEST
from tests.support.awkward import WEEK_START, WEEK_START_EPOCH
from tests.support.tables import make_df, write_tables

# The test week starts on Saturday, 22 March 2025, at midnight UTC, when New York is on UTC-4.


def at(minute):
    return WEEK_START + timedelta(minutes=minute)


def make_station(station_id, code="1", loaded=0, **overrides):
    defaults = {
        "station_id": station_id,
        "short_name": code,
        "capacity": 10,
        "_ingested_at": at(loaded),
    }
    return defaults | overrides


def make_reading(station_id, minute, bikes=5, docks=5):
    counts = {"num_bikes_available": bikes, "num_docks_available": docks}
    timestamps = {
        "last_reported": WEEK_START_EPOCH + 60 * minute,
        "_ingested_at": at(minute),
    }
    return {"station_id": station_id} | counts | timestamps


def make_trip(ride_id, start_code="1", end_code="", minute=0, lasts=5, **overrides):
    timestamps = {
        "started_at": at(minute),
        "ended_at": at(minute + lasts),
        "_ingested_at": WEEK_START,
    }
    return (
        {
            "ride_id": str(ride_id),
            "start_station_id": start_code,
            "end_station_id": end_code,
        }
        | timestamps
        | overrides
    )


@pytest.fixture
def result(spark, tmp_path):
    """Return a helper that runs a query on given tables and collects selected columns, sorted."""

    def run_query(query, columns, *args, **tables):
        df = query(spark, write_tables(tmp_path, tables), *args).select(
            *columns.split()
        )
        return [tuple(row) for row in df.orderBy(*columns.split()).collect()]

    return run_query


def test_fct_trip_keeps_latest_ride_record_and_joins_current_station_version(result):
    loads = [make_station("x"), make_station("x", loaded=1, capacity=20)]
    _, (_, current_key) = result(
        star_schema.dim_station, "capacity station_key", station_loads=loads
    )
    duplicate_trips = [
        make_trip("r", lasts=5),
        make_trip("r", lasts=7, _ingested_at=at(60)),
    ]
    columns = "trip_duration_sec start_station_key end_station_key distance_km"
    actual = result(
        star_schema.fct_trip, columns, station_loads=loads, bronze_trips=duplicate_trips
    )
    assert actual == [(420, current_key, None, None)]


def test_gaps_between_distinct_readings(result):
    readings = [make_reading("a", minute) for minute in (0, 0, 2, 7)] + [
        make_reading("b", 5)
    ]
    query = star_schema.fct_station_status
    columns = "station_id gap_minutes"
    actual = result(query, columns, bronze_station_status=readings)
    assert actual == [("a", None), ("a", 2), ("a", 5), ("b", None)]


def test_scd2_adds_version_only_on_change_and_does_not_expire_missing_stations(result):
    loads = [
        make_station("s", loaded=n, capacity=capacity)
        for n, capacity in enumerate((20, 25, 25))
    ]
    query = star_schema.station_snapshot_scd2
    columns = "station_id valid_from valid_to capacity"
    assert result(query, columns, station_loads=[*loads, make_station("gone")]) == [
        ("gone", at(0), None, 10),
        ("s", at(0), at(1), 20),
        ("s", at(1), None, 25),
    ]


@pytest.mark.parametrize(("known", "status"), [(120, "pass"), (119, "fail")])
def test_match_rate_threshold(result, known, status):
    tables = {
        "bronze_trips": [make_trip(n, str(n)) for n in range(126)],
        "station_loads": [make_station(str(n), str(n)) for n in range(known)],
    }
    actual = result(monitoring.station_match_rate, "match_rate status", **tables)
    assert actual == [(pytest.approx(known / 126), status)]


def test_platform_health_counts_only_latest_run(result):
    statuses = ["pass"] * 8 + ["warn", "fail"]
    test_results = [
        {"invocation_id": "new", "status": status, "recorded_at": at(1)}
        for status in statuses
    ]
    test_results.append(
        {"invocation_id": "old", "status": "fail", "recorded_at": at(0)}
    )
    columns = "invocation_id tests_total tests_failed test_error_rate"
    actual = result(monitoring.mart_platform_health, columns, test_results=test_results)
    assert actual == [("new", 10, 1, 0.1)]


def test_republished_file_is_downloaded_again_and_keeps_previous_row_count(spark):
    entry = {"source_key": "k", "etag": "e1", "size_bytes": 100, "row_count": 10}
    manifest_df = make_df(spark, INGESTION_MANIFEST, [entry | {"status": "loaded"}])
    listing_df = make_df(
        spark,
        "source_key string, source_url string, etag string, size_bytes bigint, period string",
        [("k", "url", "e2", 200, "2025-01")],
    ).selectExpr("*", "'resolved' AS status")
    load_plan_df = manifest.plan_loads(listing_df, manifest_df).withColumnRenamed(
        "needs_download", "downloaded"
    )
    actual = (
        manifest.upsert_downloads(manifest_df, load_plan_df, WEEK_START)
        .select(*entry, "status")
        .collect()
    )
    assert actual == [("k", "e2", 200, 10, "downloaded")]


def test_unknown_codes_fall_back_to_name_and_distance_matching(result):
    def make_trip_from(code, name, lat):
        return make_trip(
            code, code, start_station_name=name, start_lat=lat, start_lng=0.0
        )

    # 0.001 degrees of latitude is about 111 metres.
    trips = [
        make_trip_from("1", "any", 9.0),
        make_trip_from("2", "MAIN st.", 0.001),
        make_trip_from("3", "Main St", 0.002),
    ]
    tables = {
        "bronze_trips": [*trips, make_trip_from("4", "Maín St", 0.0)],
        "station_loads": [make_station("s", name="Main St", lat=0.0, lon=0.0)],
    }
    assert result(
        star_schema.station_xref, "code method station_id distance_km", **tables
    ) == [
        ("1", "code", "s", None),
        ("2", "name_distance", "s", pytest.approx(0.1112, abs=1e-4)),
        ("3", "none", None, None),
        ("4", "none", None, None),
    ]


def test_load_audit_reports_partial_load(result):
    loads = [make_station("a"), make_station("a"), make_station("b", "2")]
    loads += [make_station("c", "3", 1), make_station(None, "1", 1)]
    tables = {"station_loads": loads, "bronze_trips": [make_trip("r", "1", "2")]}
    columns = "loaded_at row_count stations added removed match_rate"
    actual = result(monitoring.station_load_audit, columns, **tables)
    assert actual == [(at(0), 3, 2, 2, 0, 1.0), (at(1), 2, 1, 1, 2, 0.5)]


def test_occupancy_is_split_at_midnight_and_readings_expire_after_one_hour(result):
    tables = {
        "bronze_station_status": [
            make_reading("a", -10, bikes=0),
            make_reading("a", 20, bikes=8, docks=0),
        ],
        "station_loads": [make_station("a")],
    }
    columns = "day_utc covered_seconds empty_seconds full_seconds mean_bikes occupancy"
    assert result(operations.station_occupancy_daily, columns, **tables) == [
        (date(2025, 3, 21), 600, 600, 0, 0, 0),
        (date(2025, 3, 22), 4_800, 1_200, 3_600, 6, 0.6),
    ]


def test_lost_rentals_are_prorated_by_empty_duration(result):
    tables = {
        "bronze_trips": [make_trip(n, minute=8 * 60) for n in range(6)],
        "bronze_station_status": [
            make_reading("a", 12 * 60 + 45, bikes=0),
            make_reading("a", 13 * 60 + 5),
        ],
        "station_loads": [make_station("a")],
    }
    actual = result(
        operations.unmet_demand, "hour_utc empty_seconds lost_rentals", **tables
    )
    assert actual == [(at(12 * 60), 900, 1.5), (at(13 * 60), 300, 0)]


def test_inventory_projection_does_not_carry_over_unmet_demand(result):
    # Five trips depart on Friday at 20:00 local time, and two arrive in the following hour.
    trips = [make_trip(n, minute=-240) for n in range(5)] + [
        make_trip(n, "", "1", -180) for n in (5, 6)
    ]
    tables = {
        "bronze_station_status": [make_reading("a", -5, bikes=3)],
        "station_loads": [make_station("a")],
    }
    columns = "hours_ahead projected_bikes outlook"
    actual = result(
        operations.inventory_projection,
        columns,
        WEEK_START,
        bronze_trips=trips,
        **tables,
    )
    assert actual == [(1, 0, "empty"), *((hour, 2, "ok") for hour in range(2, 25))]


def test_recommendations_support_custom_window(result):
    july_offset_minutes = 101 * 24 * 60
    tables = {
        "bronze_station_status": [make_reading("a", july_offset_minutes - 5, 9)],
        "station_loads": [make_station("a")],
    }
    args = operations.RebalancingPolicy(), RecommendationWindow(
        at(july_offset_minutes), at(july_offset_minutes + 120)
    )
    actual = result(
        operations.rebalancing_recommendation, "run_at action", *args, **tables
    )
    assert actual == [(datetime(2025, 7, 1), "REMOVE_BIKES")]


def test_backtest_excludes_hours_with_gaps(spark):
    hourly_rows = [("a", -5, False), ("b", -4, False), ("c", -7, False)]
    hourly_rows += [("d", -9, True), ("e", None, False)]
    flow_df = make_df(
        spark,
        "station_id string, unexplained_delta bigint, has_gap boolean",
        hourly_rows,
    )
    recommendations_df = flow_df.selectExpr(
        "station_id", "0 AS run_at", "'REMOVE_BIKES' AS action"
    )
    confusion_matrix = backtest(
        recommendations_df, flow_df.selectExpr("*", "0 AS hour_utc")
    ).collect()
    assert len(confusion_matrix) == 9
    assert sorted(row[1:] for row in confusion_matrix if row.share is not None) == [
        ("NONE", 1, 4, 1 / 3),
        ("REDISTRIBUTE_BIKES", 0, 0, 0),
        ("REMOVE_BIKES", 2, 12, 2 / 3),
    ]


def test_feed_age_excludes_planned_downtime(result):
    # Minutes 10-40 are planned downtime, so feed age reaches 15 at minute 45 and 60 at minute 90.
    downtime = Downtime(
        [(at(10), at(30)), (at(100), at(104))], [(time(0, 20), time(0, 40))]
    )
    columns = (
        "planned_checks passed_checks warned_checks error_checks alerts availability"
    )
    query = monitoring.collection_availability
    readings = [make_reading("a", 0)]
    actual = result(
        query, columns, at(0), at(120), downtime, bronze_station_status=readings
    )
    assert actual == [(17, 8, 23, 13, 1, pytest.approx(8 / 44))]
