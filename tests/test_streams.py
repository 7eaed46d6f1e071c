"""Streaming jobs produce the same tables regardless of batching, input order or restarts."""

import json
from datetime import datetime, timedelta
from functools import partial
from random import Random

import pytest

from flowlake.jobs.live import LIVE_TABLES, maintain_live_table
from flowlake.jobs.runs import run_status_cycle
from flowlake.lake.lease import LeaseHeldError
from flowlake.lake.warehouse import Warehouse
from flowlake.queries import streams
from flowlake.queries.data import DataLoader
from flowlake.schemas import STATION_LOADS
from flowlake.session import run_concurrently
from flowlake.streaming import monitors, readings
from flowlake.streaming.consume import consume_messages, drain_dead_letters
from flowlake.streaming.landing import land_polls, stream_landed_polls
from flowlake.streaming.publish import publish_changes
from flowlake.streaming.trip_flow import maintain_trip_flow
from tests.support import plain
from tests.support.awkward import WEEK_START, WEEK_START_EPOCH
from tests.support.interruptions import (
    Inbox,
    SimulatedCrash,
    pieces,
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
)


@pytest.fixture
def in_three_files(spark, tmp_path, awkward):
    def stream_table(table):
        inbox = Inbox(spark, tmp_path, table)
        inbox.deliver(*pieces(read_table(awkward, table), 3))
        return inbox.stream()

    return stream_table


def test_gaps_are_recomputed_across_batches(warehouse, awkward, in_three_files):
    bronze = in_three_files("bronze_station_status")
    run_with_crashes(
        warehouse,
        lambda w: readings.maintain_gaps(w, bronze),
        "reading_gaps",
        "reading_gap_days",
    )
    result = warehouse.read("reading_gaps").drop("_ingested_at")
    assert_same_rows(result, run_statement(awkward, "stream_station_gaps"))


def test_late_reading_rewrites_only_own_and_next_reading_partitions(
    spark, warehouse, tmp_path
):
    def make_reading(day):
        return {
            "station_id": "a",
            "last_reported": WEEK_START_EPOCH + day * 86_400,
            "_ingested_at": WEEK_START,
        }

    inbox = Inbox(spark, tmp_path, "bronze_station_status")
    table = warehouse.table("reading_gaps")
    inbox.deliver(
        [make_reading(0), make_reading(5), make_reading(6)], [make_reading(2)]
    )
    readings.maintain_gaps(warehouse, inbox.stream())
    gaps = [
        row["gap_minutes"]
        for row in collect_rows(table.read().orderBy("observed_at_utc"))
    ]
    assert gaps == [None, 2 * 1440, 3 * 1440, 1440]
    assert table.partitions_written_since(table.snapshot().version - 1) == {
        "2025-03-24",
        "2025-03-27",
    }


def test_station_board_keeps_latest_status(spark, warehouse, awkward, in_three_files):
    bronze = in_three_files("bronze_station_status")
    stations = DataLoader(spark, awkward).stations
    run_with_crashes(
        warehouse,
        lambda w: readings.maintain_board(w, bronze, stations),
        "station_board",
    )
    assert_same_rows(
        warehouse.read("station_board"), run_statement(awkward, "stream_current_status")
    )


def test_late_readings_merge_sessions(warehouse, awkward, in_three_files):
    bronze = in_three_files("bronze_station_status")
    crash_points = "covered_readings", "coverage_sessions"
    run_with_crashes(
        warehouse, lambda w: readings.maintain_coverage(w, bronze), *crash_points
    )
    assert_same_rows(
        warehouse.read("coverage_sessions"),
        run_statement(awkward, "stream_coverage_sessions"),
    )


def test_lag_windows_include_late_rows(warehouse, awkward, in_three_files):
    bronze = in_three_files("bronze_station_status")
    run_with_crashes(
        warehouse, lambda w: monitors.maintain_lag_windows(w, bronze), "lag_windows"
    )
    assert_same_rows(
        warehouse.read("lag_windows"), run_statement(awkward, "stream_lag_slo")
    )


def test_message_counts_treat_earliest_delivery_as_original(
    warehouse, awkward, in_three_files
):
    messages = in_three_files("status_messages")
    crash_points = "first_deliveries", "messages_per_minute"
    run_with_crashes(
        warehouse,
        lambda w: monitors.maintain_message_counts(w, messages),
        *crash_points,
    )
    assert_same_rows(
        warehouse.read("messages_per_minute"), plain.messages_per_minute(awkward)
    )


def test_trip_flow_retracts_corrected_rides_and_ignores_duplicate_file(
    spark, warehouse, awkward, tmp_path
):
    inbox = Inbox(spark, tmp_path, "bronze_trips")
    files = pieces(read_table(awkward, "bronze_trips"), 2)
    inbox.deliver(*files, files[0])
    run_with_crashes(
        warehouse,
        lambda w: maintain_trip_flow(w, inbox.stream()),
        "counted_rides",
        "trip_flow",
    )
    assert_same_rows(
        warehouse.read("trip_flow"), run_statement(awkward, "stream_trip_flow")
    )


def make_poll(poll_id, **last_reported):
    """Build a synthetic poll fetched `poll_id` minutes into the fourth day of the test week."""
    entries = [
        {"station_id": station_id, "last_reported": ts}
        for station_id, ts in last_reported.items()
    ]
    fetched_at = WEEK_START + timedelta(days=3, minutes=poll_id)
    body = json.dumps({"data": {"stations": entries}})
    return {
        "poll_id": poll_id,
        "system_id": "city",
        "fetched_at": fetched_at,
        "body": body,
    }


def test_late_poll_is_published_without_overwriting_newer_state(
    spark, warehouse, tmp_path
):
    inbox = Inbox(spark, tmp_path, "status_polls")
    for polls in (
        [make_poll(1, a=100), make_poll(3, a=200)],
        [make_poll(2, a=150), make_poll(4, a=200)],
    ):
        inbox.deliver(polls)
        publish_changes(warehouse, inbox.stream())
    assert sorted(
        row.poll_id for row in warehouse.status_changes().read().collect()
    ) == [1, 2, 3]
    assert warehouse.read("status_seen").collect() == [
        ("a", 200, make_poll(3)["fetched_at"])
    ]


def test_polls_land_exactly_once_and_unchanged(warehouse, awkward, in_three_files):
    polls = in_three_files("status_polls")
    run_with_crashes(warehouse, lambda w: land_polls(w, polls), "status_polls")
    assert all(
        url.endswith(".json.gz") for url in warehouse.read("status_polls").inputFiles()
    )
    replica = Warehouse.temporary(warehouse.spark)
    land_polls(replica, stream_landed_polls(warehouse))
    assert_same_rows(replica.read("status_polls"), read_table(awkward, "status_polls"))


def test_changes_are_published_exactly_once_from_unordered_files(
    spark, warehouse, awkward, tmp_path
):
    inbox = Inbox(spark, tmp_path, "status_polls")
    polls = read_table(awkward, "status_polls")
    inbox.deliver(*pieces(Random(0).sample(polls, len(polls)), 3))
    crash_points = "pending_polls", "status_seen"
    run_with_crashes(
        warehouse, lambda w: publish_changes(w, inbox.stream()), *crash_points
    )
    assert_has_rows(
        warehouse.status_changes().read().drop("message_id", "payload"),
        plain.get_published_messages(awkward),
    )
    assert_same_rows(warehouse.read("status_seen"), plain.get_seen_state(awkward))
    unusable = [
        poll
        for poll in plain.detect_poll_changes(awkward)[0]
        if poll["entries"] is None
    ]
    assert_has_rows(warehouse.read("unusable_polls"), unusable)


def test_live_tables_consume_warehouse_topic(spark, warehouse, awkward):
    publish_changes(warehouse, DataLoader(spark, awkward).stream("status_polls"))
    run_concurrently(
        spark, [partial(maintain_live_table, warehouse, name) for name in LIVE_TABLES]
    )
    messages = plain.validate_messages(plain.get_published_messages(awkward))
    inputs = {
        "bronze_station_status": [row for row in messages if not row["reason"]],
        "station_loads": [],
    }
    statements = {
        "station_board": "stream_current_status",
        "reading_gaps": "stream_station_gaps",
        "coverage_sessions": "stream_coverage_sessions",
        "lag_windows": "stream_lag_slo",
    }
    for table, statement in statements.items():
        actual_df = warehouse.read(table).drop("_ingested_at")
        assert_same_rows(actual_df, run_statement(awkward, statement, **inputs))
    minute_counts = collect_rows(warehouse.read("messages_per_minute"))
    assert sum(row["messages"] for row in minute_counts) == len(messages)


def test_every_delivery_is_consumed_exactly_once(warehouse, awkward, in_three_files):
    messages = in_three_files("status_messages")
    run_with_crashes(
        warehouse,
        lambda w: consume_messages(w, messages),
        "station_status",
        "dead_letters",
    )
    valid_rows = [
        row
        for row in plain.validate_messages(read_table(awkward, "status_messages"))
        if not row["reason"]
    ]
    assert_has_rows(warehouse.read("station_status").drop("_batch_id"), valid_rows)
    assert_has_rows(warehouse.read("dead_letters"), plain.dead_letters(awkward))
    assert consume_messages(warehouse, messages) == 0


def test_interrupted_drain_does_not_lose_or_duplicate_dead_letters(
    spark, warehouse, tmp_path
):
    def make_invalid_messages(first_id):
        # Synthetic payloads: one with an invalid optional field, and one with unparseable JSON.
        payloads = ['{"station_id": "a", "last_reported": 1, "is_renting": "n/a"}', "{"]
        return [
            {"message_id": first_id + i, "received_at": WEEK_START, "payload": payload}
            for i, payload in enumerate(payloads)
        ]

    def get_message_ids(table):
        return sorted(row["message_id"] for row in collect_rows(warehouse.read(table)))

    inbox = Inbox(spark, tmp_path, "status_messages")
    inbox.deliver(make_invalid_messages(10))
    assert consume_messages(warehouse, inbox.stream()) == 0
    with crash_after_commit_to("station_status"), pytest.raises(SimulatedCrash):
        drain_dead_letters(warehouse)
    assert get_message_ids("dead_letters") == [10, 11]

    inbox.deliver(make_invalid_messages(20))
    consume_messages(warehouse, inbox.stream())
    assert drain_dead_letters(reopen_warehouse(warehouse)).count() == 4
    assert drain_dead_letters(warehouse).count() == 0
    assert get_message_ids("station_status") == [10, 20]
    assert get_message_ids("dead_letter_archive") == [11, 21]
    assert get_message_ids("dead_letters") == []


def status_fact_after_all_polls(data_dir, **table_overrides):
    valid_rows = [
        row
        for row in plain.validate_messages(plain.get_published_messages(data_dir))
        if not row["reason"]
    ]
    bronze = read_table(data_dir, "bronze_station_status") + valid_rows
    return run_statement(
        data_dir, "fct_station_status", bronze_station_status=bronze, **table_overrides
    )


def test_status_cycle_run(spark, data_dir):
    assert_has_rows(
        streams.status_cycle_run(spark, data_dir), status_fact_after_all_polls(data_dir)
    )


def test_incremental_cycles_match_full_rebuild(spark, awkward, tmp_path):
    warehouse = DataLoader(spark, awkward).warehouse(
        "bronze_station_status", "station_loads"
    )
    fact_table = warehouse.table("fct_station_status")
    inbox = Inbox(spark, tmp_path, "status_polls")
    first_half, second_half = pieces(
        plain.read_in_fetch_order(awkward, "status_polls", "poll_id"), 2
    )

    inbox.deliver(first_half[:2])
    report = run_status_cycle(
        warehouse, inbox.stream(), as_of=WEEK_START + timedelta(hours=1)
    )
    assert report.freshness == "pass"
    assert {result.model for result in report.build.checks}.isdisjoint(
        {"stg_trips", "fct_trip"}
    )

    version = fact_table.snapshot().version
    inbox.deliver(first_half[2:] + second_half)
    report = run_with_crashes(
        warehouse, lambda w: run_status_cycle(w, inbox.stream()), "stg_station_status"
    )
    assert {alert.subject for alert in report.alerts} == {
        "dead_letters",
        "stale_source",
        "failed_checks",
    }
    assert_has_rows(
        fact_table.read().drop("_batch_id"), status_fact_after_all_polls(awkward)
    )
    assert "2025-03-29" in set(
        fact_table.partitions()
    ) - fact_table.partitions_written_since(version)

    capacity_updates = [
        {"station_id": "hub", "capacity": 99, "_ingested_at": datetime(2025, 4, 1)}
    ]
    warehouse.table("station_information").replace(
        make_df(spark, STATION_LOADS, capacity_updates)
    )
    assert run_status_cycle(warehouse, inbox.stream()).loaded == 0
    loads = read_table(awkward, "station_loads") + capacity_updates
    assert_has_rows(
        fact_table.read().drop("_batch_id"),
        status_fact_after_all_polls(awkward, station_loads=loads),
    )


def test_lease_prevents_concurrent_cycles(spark, warehouse, tmp_path):
    with warehouse.exclusive("status-cycle"), pytest.raises(LeaseHeldError):
        run_status_cycle(
            reopen_warehouse(warehouse), Inbox(spark, tmp_path, "status_polls").stream()
        )
