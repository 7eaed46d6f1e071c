"""Tests that incremental jobs process only new data and match the result of a full rebuild."""

from datetime import date, datetime, timedelta

import pytest

from flowlake.jobs import runs
from flowlake.jobs.build import build, check
from flowlake.jobs.compaction import cluster_fact
from flowlake.jobs.marts import recommend_hour
from flowlake.jobs.replay import audit_landing, replay_landing
from flowlake.jobs.retention import expire_partitions
from flowlake.plans.demand import demand_baseline
from flowlake.plans.rebalancing import recommendations
from flowlake.queries.data import DataLoader
from flowlake.schemas import BRONZE_STATION_STATUS, BRONZE_TRIPS, STATION_LOADS
from flowlake.session import run_concurrently
from tests.support.awkward import WEEK_START, WEEK_START_EPOCH
from tests.support.interruptions import (
    pieces,
    reopen_warehouse,
    run_with_crashes,
    unreadable,
)
from tests.support.replayed import simulate_replay, get_valid_fact_rows
from tests.support.tables import (
    assert_same_rows,
    make_df,
    read_table,
    collect_rows,
    run_statement,
)
from tests.test_physical_plans import configured

STATIONS = [
    {"station_id": "a", "short_name": "1", "capacity": 9, "_ingested_at": WEEK_START}
]


def make_reading(day, minute=0, bikes=1, station="a"):
    offset = timedelta(days=day, minutes=minute)
    return {
        "station_id": station,
        "last_reported": WEEK_START_EPOCH + int(offset.total_seconds()),
        "num_bikes_available": bikes,
        "_ingested_at": WEEK_START + offset,
    }


@pytest.fixture
def receive(spark, warehouse):
    """Return a function that appends readings to bronze and builds as if in a new process."""
    warehouse.table("station_information").replace(
        make_df(spark, STATION_LOADS, STATIONS)
    )

    def append_and_build(*readings):
        warehouse.table("station_status").append(
            make_df(spark, BRONZE_STATION_STATUS, readings)
        )
        return runs.build_status_models(reopen_warehouse(warehouse))

    return append_and_build


def test_incremental_cycle_skips_old_partitions_and_appends_without_rewrite(
    warehouse, awkward, receive
):
    silver = warehouse.table("stg_station_status")
    fact = warehouse.table("fct_station_status")
    receive(
        make_reading(-90, station="b"),
        make_reading(-40),
        make_reading(0, bikes=-1),
        make_reading(1),
        make_reading(2),
    )
    # Simulate a daily station refresh with no changes.
    build(warehouse, "dim_station")
    folders_before = fact.snapshot().folders
    old_partitions = fact.partitions()[:-1]
    with unreadable(silver, old_partitions), unreadable(fact, old_partitions):
        report = receive(make_reading(2, 5, bikes=99), make_reading(2, 5, station="b"))
    assert set(folders_before) < set(fact.snapshot().folders)

    def get_failure_counts(results):
        return {(r.model, r.check_name): r.failures for r in results if r.failures}

    assert get_failure_counts(report.checks) == get_failure_counts(
        check(warehouse, "fct_station_status").checks
    )
    assert (
        get_failure_counts(report.checks)["fct_station_status", "within_capacity"] == 2
    )

    # Add a late-arriving reading, a correction, and a reading with a null timestamp.
    receive(
        make_reading(0, 30),
        make_reading(2, 5, bikes=100),
        make_reading(2, 6) | {"last_reported": None},
    )
    inputs = {"bronze_station_status": collect_rows(warehouse.read("station_status"))}
    expected = run_statement(
        awkward, "fct_station_status", station_loads=STATIONS, **inputs
    )
    assert_same_rows(fact.read(), expected)


def test_date_dimension_extends_after_silver_partitions_expire(warehouse, receive):
    receive(make_reading(0), make_reading(8))
    expire_partitions(
        warehouse.table("stg_station_status"), date(2025, 3, 31), keep_days=2
    )
    receive(make_reading(9))
    date_keys = sorted(row.date_key for row in warehouse.read("dim_date").collect())
    assert date_keys == list(range(20250322, 20250332))


def test_hourly_recommendations_do_not_rescan_old_readings_or_trips(
    spark, warehouse, receive
):
    trip = {
        "ride_id": "r",
        "start_station_id": "1",
        "started_at": datetime(2025, 3, 17, 9, 30),
    }
    warehouse.table("stg_trips").replace(make_df(spark, BRONZE_TRIPS, [trip]))
    receive(make_reading(0), make_reading(2, 12 * 60 + 30))
    first_run_at = datetime(2025, 3, 24, 12)
    second_run_at = datetime(2025, 3, 24, 13)
    recommend_hour(warehouse, first_run_at)
    with (
        unreadable(warehouse.table("stg_trips"), ["2025-03-01"]),
        unreadable(warehouse.table("stg_station_status"), ["2025-03-22"]),
    ):
        actual = collect_rows(
            recommend_hour(reopen_warehouse(warehouse), second_run_at)
        )
    status = warehouse.read("stg_station_status")
    stations = warehouse.read("dim_station")
    assert [row["expected_demand"] for row in actual] == [-1]
    baseline = demand_baseline(warehouse.read("stg_trips"), stations)
    assert_same_rows(
        actual,
        recommendations(status, stations, baseline, second_run_at, second_run_at),
    )


def test_monthly_merges_match_full_rebuild_without_rewriting_other_partitions(
    spark, awkward
):
    warehouse = DataLoader(spark, awkward).warehouse("station_loads")
    bronze = warehouse.table("trips")
    fact = warehouse.table("fct_trip")
    first_batch, second_batch = pieces(read_table(awkward, "bronze_trips"), 2)
    bronze.append(make_df(spark, BRONZE_TRIPS, first_batch))
    runs.build_trip_models(warehouse)
    bronze.append(make_df(spark, BRONZE_TRIPS, second_batch))
    run_with_crashes(warehouse, runs.build_trip_models, "stg_trips")

    folders_before = fact.snapshot().folders
    late_trip = {
        "ride_id": "late",
        "started_at": WEEK_START,
        "ended_at": WEEK_START + timedelta(minutes=9),
    }
    bronze.append(
        make_df(spark, BRONZE_TRIPS, [late_trip | {"_ingested_at": WEEK_START}])
    )
    runs.build_trip_models(warehouse)
    assert set(folders_before) < set(fact.snapshot().folders)
    assert_same_rows(
        fact.read(), get_valid_fact_rows(awkward, collect_rows(bronze.read()))
    )


def test_interrupted_replay_completes_on_rerun(spark, awkward):
    tables = "trip_archives", "ingestion_manifest", "bronze_trips", "station_loads"
    warehouse = DataLoader(spark, awkward).warehouse(*tables)
    report = run_with_crashes(warehouse, replay_landing, "manifest")
    assert report.filter("rides_added > 0 OR bronze_before != bronze_after").isEmpty()
    assert_same_rows(warehouse.read("fct_trip"), simulate_replay(awkward).fact)


def test_concurrent_cycle_and_monthly_batch_keep_landing_zone_consistent(
    spark, awkward
):
    data = DataLoader(spark, awkward)
    warehouse = data.warehouse("station_loads")
    bucket = data.read("bucket_listings"), data.read("trip_archives")
    monthly_report, cycle_report = run_concurrently(
        spark,
        [
            lambda: runs.run_monthly_batch(reopen_warehouse(warehouse), *bucket),
            lambda: runs.run_status_cycle(
                reopen_warehouse(warehouse), data.stream("status_polls")
            ),
        ],
    )
    assert warehouse.read("test_results").count() == len(monthly_report.checks) + len(
        cycle_report.build.checks
    )
    fact_date_keys = warehouse.read("fct_station_status").select("date_key").dropna()
    fact_date_keys = fact_date_keys.union(
        warehouse.read("fct_trip").select("start_date_key")
    )
    assert fact_date_keys.subtract(
        warehouse.read("dim_date").select("date_key")
    ).isEmpty()
    # Sizes in the synthetic bucket listing do not match the actual archive sizes.
    assert {row.finding for row in audit_landing(warehouse).collect()} <= {
        "ok",
        "size_differs",
    }


def test_clustering_splits_hot_key_across_files_and_skips_recompaction(
    spark, warehouse
):
    fact = warehouse.table("fct_station_status")
    fact.replace(
        spark.range(900).selectExpr(
            "CASE WHEN id % 3 = 0 THEN 'hub' WHEN id % 2 = 0 THEN 'z' END AS station_id",
            "TIMESTAMP_NTZ '2025-03-22' + make_dt_interval(id DIV 600, 0, id) AS observed_at_utc",
        )
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        layout = (
            cluster_fact(fact, ["2025-03-22"])
            .filter("day_utc = '2025-03-22'")
            .drop("day_utc")
        )
    expected = [(None, 200, 1, 200), ("hub", 200, 201, 400), ("z", 200, 401, 600)]
    assert layout.orderBy("first_place").collect() == expected
    assert len(fact.read_folders(fact.snapshot().folders[-1:]).inputFiles()) > 3
    clustered_snapshot = fact.snapshot()
    fact.compact(["2025-03-22"])
    assert fact.snapshot() == clustered_snapshot
