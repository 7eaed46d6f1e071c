"""Tests that batch jobs are idempotent and restartable, and the quality gate protects gold."""

from datetime import date, datetime
from pathlib import Path

import pytest

from flowlake.jobs import runs
from flowlake.jobs.build import build, select_models
from flowlake.jobs.marts import record_recommendations
from flowlake.jobs.models import BuildOptions
from flowlake.jobs.retention import expire_partitions
from flowlake.jobs.stations import merge_station_loads
from flowlake.jobs.trip_fact import merge_new_trips
from flowlake.jobs.trip_ingest import backfill, ingest_trip_files, list_month_periods
from flowlake.plans.demand import demand_baseline
from flowlake.plans.rebalancing import RebalancingPolicy
from flowlake.queries import ingestion, monitoring, star_schema
from flowlake.queries.data import DataLoader
from flowlake.queries.operations import RecommendationWindow
from flowlake.schemas import BRONZE_TRIPS
from tests.support import plain
from tests.support.interruptions import (
    SimulatedCrash,
    reopen_warehouse,
    run_with_crashes,
    crash_after_commit_to,
)
from tests.support.tables import (
    assert_has_rows,
    assert_same_rows,
    make_df,
    read_table,
    collect_rows,
    run_statement,
    write_tables,
)


@pytest.fixture
def data(spark, awkward):
    return DataLoader(spark, awkward)


@pytest.fixture
def bucket(data):
    return data.read("bucket_listings"), data.read("trip_archives")


def make_trip(ride_id, ingested_at, started_at=None):
    lineage = {
        "_source_file": "file",
        "_ingested_at": ingested_at,
        "_batch_id": "batch",
    }
    timestamps = {"started_at": started_at, "ended_at": datetime(2025, 1, 9)}
    return {"ride_id": ride_id} | timestamps | lineage


def test_ingest_recovers_from_crash_after_each_commit(warehouse, awkward, bucket):
    crash_tables = "trip_archives", "last_trip_load", "manifest", "trips"
    last_run = run_with_crashes(
        warehouse, lambda w: ingest_trip_files(w, *bucket), *crash_tables
    )
    assert last_run.filter("downloaded OR outcome = 'loaded'").isEmpty()

    loads = plain.simulate_file_loads(awkward, [])
    expected_trips = [record for load in loads for record in load["records"]]
    assert_has_rows(warehouse.read("trips").drop("_ingested_at"), expected_trips)
    expected_manifest = [
        load | {"row_count": load["rows_loaded"]}
        for load in loads
        if load["outcome"] == "loaded"
    ]
    assert_has_rows(
        warehouse.read("manifest")
        .filter("status = 'loaded'")
        .drop("status", "ingested_at"),
        expected_manifest,
    )
    downloaded_keys = {load["source_key"] for load in loads if load["downloaded"]}
    expected_archives = [
        row
        for row in read_table(awkward, "trip_archives")
        if row["source_key"] in downloaded_keys
    ]
    assert_has_rows(
        warehouse.read("trip_archives").drop("etag", "landed_at"), expected_archives
    )


def test_ingest_filters_by_group_and_period(warehouse, bucket):
    outcomes = collect_rows(
        ingest_trip_files(
            warehouse, *bucket, groups=["A", "NEW"], periods=["2024-10", "2023-01"]
        )
    )
    assert {(row["file_group"], row["period"], row["outcome"]) for row in outcomes} == {
        ("A", "2024-10", "ambiguous"),
        ("A", "2023-01", "not_found"),
        ("NEW", "2024-10", "not_found"),
        ("NEW", "2023-01", "not_found"),
    }


def test_repeated_backfill_duplicates_bronze_but_not_silver(spark, warehouse, bucket):
    far_future = datetime(2999, 1, 1)
    warehouse.table("trips").append(
        make_df(spark, BRONZE_TRIPS, [make_trip("HOT", far_future)])
    )
    first_run = collect_rows(backfill(warehouse, *bucket, "2024-11", "2025-01"))
    second_run = backfill(warehouse, *bucket, "2024-11", "2025-01")
    assert_same_rows(
        second_run, [row | {"bronze_rows": 2 * row["bronze_rows"]} for row in first_run]
    )
    load_times = {row["_ingested_at"] for row in collect_rows(warehouse.read("trips"))}
    assert (min(load_times), len(load_times)) == (far_future, 3)
    assert warehouse.read("last_trip_load").filter("downloaded").isEmpty()


def test_list_month_periods():
    assert list_month_periods("2024-11", "2025-01") == ["2024-11", "2024-12", "2025-01"]
    with pytest.raises(ValueError, match="later than"):
        list_month_periods("2025-02", "2025-01")


def test_bootstrap_recovers_from_crash_and_is_idempotent(warehouse, data, bucket):
    feeds = (
        data.read("feed_discovery"),
        data.read("information_polls"),
        data.stream("status_polls"),
    )
    run_with_crashes(
        warehouse, lambda w: runs.bootstrap(w, *bucket, *feeds), "station_status"
    )
    expected = plain.compute_bootstrap_counts(data.folder)
    assert dict(warehouse.row_counts(expected).collect()) == expected


def test_monthly_batch_ride_counts_reconcile_after_crash(data, bucket):
    warehouse = data.warehouse("bronze_trips", "station_loads")
    report = run_with_crashes(
        warehouse, lambda w: runs.run_monthly_batch(w, *bucket), "dim_station"
    )
    counts = dict(warehouse.row_counts(["fct_trip", "rejected_trips"]).collect())
    assert (
        sum(counts.values())
        == warehouse.read("trips").select("ride_id").distinct().count()
    )
    assert all(counts.values()) and not report.skipped
    check_results = warehouse.read("test_results").filter(
        f"invocation_id = '{report.invocation_id}'"
    )
    assert check_results.count() == len(report.checks)


def test_failed_quality_gate_skips_gold_but_records_check_results(data):
    warehouse = data.warehouse("bronze_trips")
    report = build(warehouse, "dim_member_type")
    assert (report.built, report.skipped) == (["stg_trips"], ["dim_member_type"])
    assert not warehouse.table("dim_member_type").exists()
    assert warehouse.read("test_results").count() == 7


def test_gold_only_build_is_skipped_when_silver_checks_fail(data):
    warehouse = data.warehouse("bronze_trips")
    build(warehouse, "stg_trips")
    assert build(warehouse, "gold").skipped == select_models("gold")
    assert not warehouse.folder.exists("gold")


def test_interrupted_station_refresh_keeps_latest_load(
    spark, awkward, warehouse, monkeypatch
):
    monkeypatch.setattr(DataLoader, "warehouse", lambda _: warehouse)
    with crash_after_commit_to("station_information"), pytest.raises(SimulatedCrash):
        ingestion.station_information_refresh(spark, awkward)
    loads = read_table(awkward, "station_loads")
    latest_load_time = max(row["_ingested_at"] for row in loads)
    stored_df = warehouse.read("station_information").drop("system_id", "poll_id")
    assert_same_rows(
        stored_df, [row for row in loads if row["_ingested_at"] == latest_load_time]
    )


def test_quarantine_passes_quality_gate_and_default_build_reverts_it(data):
    warehouse = data.warehouse("bronze_trips")
    assert build(
        warehouse, "stg_trips", options=BuildOptions(quarantine=True)
    ).succeeded
    assert not warehouse.read("rejected_trips").isEmpty()
    initial_folders = warehouse.table("stg_trips").snapshot().folders
    assert not build(warehouse, "stg_trips").succeeded
    assert warehouse.read("rejected_trips").isEmpty()
    assert (
        len(warehouse.table("stg_trips").unused_folders()) == len(initial_folders) > 0
    )


def test_select_models_resolves_layers_and_upstream_dependencies():
    assert select_models("silver") == [
        "stg_trips",
        "stg_station_status",
        "station_snapshot_scd2",
    ]
    assert select_models("dim_station") == ["station_snapshot_scd2", "dim_station"]
    assert len(select_models()) == 11
    with pytest.raises(ValueError, match="neither a layer"):
        select_models("dim_bike")


def test_health_mart_only_warns_when_test_results_are_missing(spark, tmp_path, caplog):
    data_dir = write_tables(tmp_path, {})
    (tmp_path / "test_results.parquet").unlink()
    health = monitoring.mart_platform_health(spark, data_dir).first()
    assert (health.invocation_id, health.tests_total, health.test_error_rate) == (
        None,
        0,
        None,
    )
    assert "invocation_id_not_null" in caplog.text


def test_station_scd2_merge_is_incremental_and_idempotent(warehouse, data):
    loads = data.read("station_loads")
    for condition in (
        "year(_ingested_at) = 2024",
        "_ingested_at < TIMESTAMP_NTZ '2025-03-22'",
        "true",
        "true",
    ):
        merge_station_loads(warehouse, loads.filter(condition))
    assert_same_rows(
        warehouse.read("station_snapshot_scd2"),
        run_statement(data.folder, "station_snapshot_scd2"),
    )


@pytest.mark.parametrize(
    ("table", "statement", "high_water_mark"),
    [
        ("fct_trip_merged", "fct_trip_merge", False),
        ("fct_trip_incremental", "fct_trip_incremental", True),
    ],
)
def test_trip_fact_merge_is_resumable_and_idempotent(
    warehouse, data, table, statement, high_water_mark
):
    def run_merge(target_warehouse):
        merge_new_trips(
            target_warehouse.table(table),
            data.read("bronze_trips"),
            data.stations(),
            high_water_mark,
        )

    run_with_crashes(warehouse, run_merge, table)
    completed_snapshot = warehouse.table(table).snapshot()
    run_merge(reopen_warehouse(warehouse))
    assert warehouse.table(table).snapshot() == completed_snapshot
    assert_same_rows(warehouse.read(table), run_statement(data.folder, statement))


def test_incremental_load_is_unfiltered_while_high_water_mark_is_null(spark, tmp_path):
    february, march, april = (datetime(2025, month, 1) for month in (2, 3, 4))
    at_9am, at_10am, at_11am = (datetime(2025, 1, 1, hour) for hour in (9, 10, 11))
    bronze = [make_trip("timeless", february), make_trip("mark", march, at_10am)]
    bronze += [
        make_trip("early", april, at_9am),
        make_trip("tied", april, at_10am),
        make_trip("later", april, at_11am),
    ]
    fact = star_schema.fct_trip_incremental(
        spark, write_tables(tmp_path, {"bronze_trips": bronze})
    )
    assert dict(fact.selectExpr("ride_id", "month(run_month)").collect()) == {
        "timeless": 3,
        "mark": 3,
        "later": 4,
    }


def test_recommendation_rerun_overwrites_only_that_run(warehouse, data):
    baseline = demand_baseline(data.trips(), data.stations())
    inputs = warehouse, data.status(), data.stations(), baseline
    first_run, last_run = RecommendationWindow()
    record_recommendations(*inputs, first_run, last_run)
    rows_before = collect_rows(warehouse.read("rebalancing_recommendations"))
    record_recommendations(
        *inputs, first_run, first_run, RebalancingPolicy(bring_below=100)
    )
    expected = [
        row | {"action": "REDISTRIBUTE_BIKES"} if row["run_at"] == first_run else row
        for row in rows_before
    ]
    assert expected != rows_before
    assert_same_rows(warehouse.read("rebalancing_recommendations"), expected)


def test_retention_preserves_unexpired_partitions_and_files_from_other_runs(
    spark, warehouse, tmp_path
):
    trips = [
        make_trip("old", datetime(2024, 12, 16, 23)),
        make_trip("kept", datetime(2024, 12, 17)),
    ]
    warehouse.table("trips").append(make_df(spark, BRONZE_TRIPS, trips))
    files_before = sorted(tmp_path.rglob("*.parquet"))

    bronze = reopen_warehouse(warehouse).table("trips")
    assert expire_partitions(bronze, date(2025, 6, 15)).filter("expired").count() == 1
    snapshot_after_expiry = bronze.snapshot()
    assert expire_partitions(bronze, date(2025, 6, 15)).filter("expired").count() == 0
    assert bronze.snapshot() == snapshot_after_expiry and bronze.partitions() == [
        "2024-12-17"
    ]
    assert sorted(tmp_path.rglob("*.parquet")) == files_before
    assert [Path(url).name for url in bronze.unused_folders()] == [
        "ingest_date=2024-12-16"
    ]
