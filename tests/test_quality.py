"""Test that data quality checks detect violations, run independently and record their results."""

from datetime import datetime, timedelta

import pytest

from flowlake.lake import catalog
from flowlake.plans.freshness import source_freshness
from flowlake.quality import checks, suites
from flowlake.quality.alerts import check_freshness
from flowlake.queries.monitoring import silver_checks
from tests.support.tables import make_df, collect_rows, write_tables


@pytest.fixture
def things(spark):
    return make_df(spark, "name string", zip(["a", "a", "a", "b", "b", "", None, None]))


def test_failure_counts_per_check_type(things):
    all_checks = [
        checks.unique("name"),
        checks.not_null("name"),
        checks.accepted_values("name", ["b"]),
    ]
    all_checks.append(checks.Check("is_not_a", "name = 'a'"))
    assert checks.count_failures(things, all_checks) == [2, 2, 2, 3]
    assert [checks.violations(things, check).count() for check in all_checks] == [
        2,
        2,
        2,
        3,
    ]


def test_check_error_is_isolated_and_all_results_are_recorded(spark, warehouse, things):
    broken_check = checks.Check("broken", "no_such_column" * 30 + " > 0")
    suite = checks.Suite(
        "things",
        [
            broken_check,
            checks.not_null("name").as_warning(),
            checks.Check("fine", "false"),
        ],
    )
    results = checks.run_suites(
        spark, [suite], checks.make_scan_counter(lambda _: things)
    )
    assert [result.status for result in results] == ["error", "warn", "pass"]
    assert not checks.all_checks_passed(results) and checks.all_checks_passed(
        results[1:]
    )

    checks.record_results(warehouse, results, "run")
    stored_results = {
        row["test_name"]: row for row in collect_rows(warehouse.read("test_results"))
    }
    assert len(stored_results["things.broken"]["message"]) == 200
    assert stored_results["things.name_not_null"]["failures"] == 2
    assert all(None not in row.values() for row in stored_results.values())


def test_checks_raise_on_unreadable_table(spark, tmp_path):
    data_dir = write_tables(tmp_path, {})
    (tmp_path / "bronze_trips.parquet").write_bytes(b"made up: not a Parquet file")
    with pytest.raises(checks.ChecksFailed, match="stg_trips"):
        silver_checks(spark, data_dir)


def test_enforce_suite_raises_on_failure(things):
    with pytest.raises(checks.ChecksFailed, match="name_unique"):
        checks.enforce_suite(
            checks.Suite("things", [checks.unique("name")]), lambda _: things
        )


def test_suites_detect_corrupted_star_schema(spark):
    # Synthetic data: two current versions of a station, and a duplicate trip with an orphaned key.
    version = {"station_id": "s", "short_name": "1", "is_current": True}
    tables = {
        "dim_station": [
            version | {"station_key": "k1"},
            version | {"station_key": "k2"},
        ],
        "fct_trip": [
            {"ride_id": "r", "start_station_key": "lost", "end_station_key": "k1"}
        ]
        * 2,
        "stg_trips": [{"start_station_id": "1", "end_station_id": "2"}],
    }

    def read_table(name):
        return make_df(spark, catalog.TABLES[name].schema, tables[name])

    selected_suites = suites.suites_for(["dim_station", "fct_trip"])
    results = checks.run_suites(
        spark, selected_suites, checks.make_scan_counter(read_table)
    )
    assert {
        result.check_name: result.failures for result in results if result.message
    } == {
        "station_id_one_current": 1,
        "ride_id_unique": 1,
        "start_station_known": 2,
        "station_match_rate": 1,
    }


def test_freshness_thresholds_are_exclusive(spark):
    ingested_at = datetime(2025, 1, 1)
    bronze_df = make_df(spark, "_ingested_at timestamp_ntz", [(ingested_at,)])
    freshness_df = source_freshness(
        bronze_df,
        ingested_at - timedelta(minutes=1),
        ingested_at + timedelta(minutes=61),
        60,
    )
    status_by_age = dict(freshness_df.select("age_minutes", "status").collect())
    assert [
        status_by_age[age] for age in (None, 0, 15, 16, 60, 61)
    ] == "error pass pass warn warn error".split()
    status, alerts = check_freshness(
        bronze_df, ingested_at + timedelta(hours=1, microseconds=1)
    )
    assert (status, [alert.subject for alert in alerts]) == ("error", ["stale_source"])
