"""End-to-end tests for the command-line interface."""

import pytest

from flowlake.cli import EXIT_TEMPFAIL, main
from tests.support import plain
from tests.support.tables import assert_same_rows, run_statement


def test_end_to_end_from_raw_sources_to_sql(spark, dataset, tmp_path, capsys, caplog):
    def run_cli(*args):
        return main([*args, "--warehouse", str(tmp_path / "warehouse")], spark)

    assert run_cli("bootstrap", "--data", dataset("sf0.001")) == 0
    assert run_cli("freshness", "--as-of", "2025-03-30T16:10") == 0
    assert run_cli("freshness", "--as-of", "2025-04-30") == 1
    downtime_args = "--downtime", "2025-03-30T16:20", "2025-04-29T23:00"
    downtime_args += "--daily-downtime", "23:00", "00:00"
    assert run_cli("freshness", "--as-of", "2025-04-30", *downtime_args) == 0
    assert run_cli("audit") == 0
    # One station in this feed has no station code (short_name).
    assert run_cli("build", "dim_station") == 1
    assert "fail dim_station.short_name_not_null" in caplog.text
    assert run_cli("build", "stg_trips", "--quarantine") == 0
    assert run_cli("check", "stg_trips") == 0
    assert run_cli("marts") == 0
    assert run_cli("recommend", "--as-of", "2025-03-30T17:00") == 0
    assert run_cli("merge-trips") == 0
    assert run_cli("live", "station_board") == 0
    assert (
        run_cli("forecast", "2025-03-22", "2025-03-23", "--data", dataset("sf0.001"))
        == 0
    )
    assert run_cli("drain") == 0
    assert run_cli("dead-letters") == 0
    assert run_cli("expire", "station_status", "--as-of", "2030-01-01") == 0
    assert run_cli("compact", "trips") == 0
    messages = plain.validate_messages(plain.get_published_messages(dataset("sf0.001")))
    reporting_station_ids = {
        message["station_id"] for message in messages if not message["reason"]
    }
    statement = f"""SELECT array(
        (SELECT count(*) FROM station_status) = 0,
        (SELECT sum(trips) FROM daily_summary) = (SELECT count(*) FROM stg_trips),
        (SELECT count(ride_id) FROM fct_trip_merged) = (SELECT count(DISTINCT ride_id) FROM trips),
        (SELECT count(*) FROM station_board) = {len(reporting_station_ids)}) AS holds"""
    assert run_cli("sql", statement) == 0
    assert "[true, true, true, true]" in capsys.readouterr().out


def test_query_writes_result_to_output_path(spark, awkward, tmp_path):
    args = ["query", "peak_hours", "--data", awkward, "--output", str(tmp_path / "out")]
    assert main(args, spark) == 0
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")), run_statement(awkward, "peak_hours")
    )


def test_concurrent_cycle_exits_with_tempfail(spark, warehouse, awkward):
    with warehouse.exclusive("status-cycle"):
        args = ["cycle", "--data", awkward, "--warehouse", warehouse.folder.location]
        assert main(args, spark) == EXIT_TEMPFAIL


def test_unknown_query_is_rejected_before_spark_starts():
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--data", "anywhere"])
