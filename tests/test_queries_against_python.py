"""Test document, archive and graph queries against row-by-row Python reference implementations."""

import hashlib
import json
import math
from collections import Counter, defaultdict

import pytest

from flowlake.queries import ingestion, monitoring, operations, ridership, streams
from flowlake.schemas import STATUS_FIELDS
from tests.support import plain
from tests.support.replayed import simulate_replay
from tests.support.tables import (
    assert_has_rows,
    assert_same_rows,
    project,
    read_table,
    collect_rows,
    run_statement,
)


def test_bucket_listing_scan(spark, data_dir):
    assert_same_rows(
        ingestion.bucket_listing_scan(spark, data_dir),
        plain.get_listed_objects(data_dir),
    )


def test_resolve_period_files(spark, data_dir):
    assert_same_rows(
        ingestion.resolve_period_files(spark, data_dir),
        plain.resolve_period_files(data_dir),
    )


def test_pending_trip_files(spark, data_dir):
    status_by_file = {
        (row["source_key"], row["etag"]): row["status"]
        for row in read_table(data_dir, "ingestion_manifest")
    }
    expected = [
        file | {"needs_download": status != "downloaded"}
        for file in plain.resolve_period_files(data_dir)
        if file["source_key"]
        and (status := status_by_file.get((file["source_key"], file["etag"])))
        != "loaded"
    ]
    assert_has_rows(ingestion.pending_trip_files(spark, data_dir), expected)


def test_archive_validation(spark, data_dir):
    expected = []
    for archive in read_table(data_dir, "trip_archives"):
        verdict, members, records = plain.read_archive(archive["content"])
        count = len(records) if verdict == "ok" else None
        expected.append(
            archive | {"verdict": verdict, "csv_members": members, "row_count": count}
        )
    assert_has_rows(ingestion.archive_validation(spark, data_dir), expected)


def test_status_feed_landing(spark, data_dir):
    expected = []
    for poll in read_table(data_dir, "status_polls"):
        entries = plain.parse_json(poll["body"], "data", "stations")
        poll["entries"] = len(entries) if isinstance(entries, list) else 0
        poll |= {
            "fetch_date": poll["fetched_at"].date(),
            "body_bytes": None,
            "body_md5": None,
        }
        if poll["body"] is not None:
            body = poll["body"].encode()
            poll |= {"body_bytes": len(body), "body_md5": hashlib.md5(body).hexdigest()}
        expected.append(poll)
    assert_has_rows(streams.status_feed_landing(spark, data_dir), expected)


def test_landing_replay(spark, data_dir):
    assert_same_rows(
        ingestion.landing_replay(spark, data_dir), simulate_replay(data_dir).report
    )


def test_trip_archive_scan(spark, data_dir):
    expected = [
        record | {"_source_file": archive["source_key"]}
        for archive in read_table(data_dir, "trip_archives")
        for record in plain.read_archive(archive["content"])[2]
    ]
    result = ingestion.trip_archive_scan(spark, data_dir)
    assert_same_rows(result.drop("_batch_id"), expected)
    batch_ids = {row["_batch_id"] for row in collect_rows(result)}
    assert len(batch_ids) <= 1 and None not in batch_ids


def test_trip_files_ingest(spark, data_dir):
    loads = plain.simulate_file_loads(
        data_dir, read_table(data_dir, "ingestion_manifest")
    )
    resolved_loads = [load for load in loads if load["source_key"]]
    assert_has_rows(ingestion.trip_files_ingest(spark, data_dir), resolved_loads)


def test_manifest_upsert(spark, data_dir):
    initial_manifest = read_table(data_dir, "ingestion_manifest")
    result = ingestion.manifest_upsert(spark, data_dir)
    run_time = result.selectExpr("max(ingested_at)").first()[0]
    manifest = {row["source_key"]: row for row in initial_manifest}
    for load in plain.simulate_file_loads(data_dir, initial_manifest):
        key = load["source_key"]
        if load["downloaded"]:
            existing_row = manifest.get(key, {"row_count": None})
            manifest[key] = (
                existing_row | load | {"status": "downloaded", "ingested_at": run_time}
            )
        if load["outcome"] == "loaded":
            manifest[key] |= {"status": "loaded", "row_count": load["rows_loaded"]}
    assert_has_rows(result, manifest.values())


def test_trip_backfill(spark, data_dir):
    periods = ["2024-10", "2024-11", "2024-12", "2025-01", "2025-02", "2025-03"]
    loads_by_key = {
        (load["file_group"], load["period"]): load
        for load in plain.simulate_file_loads(data_dir, [])
    }
    not_found = {"outcome": "not_found", "source_key": None, "records": []}
    loads = [
        loads_by_key.get(
            (group, period), not_found | {"file_group": group, "period": period}
        )
        for group in {group for group, _ in loads_by_key}
        for period in periods
    ]
    bronze = read_table(data_dir, "bronze_trips") + [
        row for load in loads for row in load["records"]
    ]
    silver = run_statement(data_dir, "stg_trips", bronze_trips=bronze)
    bronze_counts, silver_counts = (
        Counter(row["_source_file"] for row in rows) for rows in (bronze, silver)
    )
    for load in loads:
        load["rows_appended"] = len(load["records"])
        load["bronze_rows"] = bronze_counts[load["source_key"]]
        load["silver_rows"] = silver_counts[load["source_key"]]
    assert_has_rows(ingestion.trip_backfill(spark, data_dir), loads)


def test_trips_monthly_run(spark, data_dir):
    loads = plain.simulate_file_loads(
        data_dir, read_table(data_dir, "ingestion_manifest")
    )
    bronze = read_table(data_dir, "bronze_trips") + [
        row for load in loads for row in load["records"]
    ]
    quarantined_ids = {
        row["ride_id"]
        for row in run_statement(data_dir, "trips_quarantine", bronze_trips=bronze)
    }
    fact_rows = run_statement(data_dir, "fct_trip", bronze_trips=bronze)
    expected = [row for row in fact_rows if row["ride_id"] not in quarantined_ids]
    assert_same_rows(ingestion.trips_monthly_run(spark, data_dir), expected)


def test_feed_url_discovery(spark, data_dir):
    expected = []
    for fetch in read_table(data_dir, "feed_discovery"):
        for name in ("station_information", "station_status"):
            status, url = plain.extract_feed_url(fetch["body"], name)
            expected.append(fetch | {"feed_name": name, "status": status, "url": url})
    assert_has_rows(ingestion.feed_url_discovery(spark, data_dir), expected)


def test_station_information_refresh(spark, data_dir):
    result = ingestion.station_information_refresh(spark, data_dir)
    assert_same_rows(result, plain.get_current_station_list(data_dir))


def test_station_information_scan(spark, data_dir):
    polls = read_table(data_dir, "information_polls")
    expected = [
        poll | station
        for poll in polls
        for station in plain.parse_valid_stations(poll["body"])
    ]
    assert_has_rows(ingestion.station_information_scan(spark, data_dir), expected)


def test_status_feed_scan(spark, data_dir):
    expected = []
    for poll in read_table(data_dir, "status_polls"):
        entries = plain.parse_json(poll["body"], "data", "stations")
        for index, entry in enumerate(entries if isinstance(entries, list) else []):
            expected.append(
                poll | {"entry_index": index} | plain.parse_status_fields(entry)[0]
            )
    assert_has_rows(ingestion.status_feed_scan(spark, data_dir), expected)


def test_warehouse_bootstrap(spark, data_dir):
    expected = [
        {"table_name": name, "row_count": n}
        for name, n in plain.compute_bootstrap_counts(data_dir).items()
    ]
    assert_same_rows(ingestion.warehouse_bootstrap(spark, data_dir), expected)


def test_change_filter_savings(spark, data_dir):
    polls_by_system_hour = defaultdict(list)
    for poll in plain.detect_poll_changes(data_dir)[0]:
        hour = poll["fetched_at"].replace(minute=0, second=0, microsecond=0)
        polls_by_system_hour[poll["system_id"], hour].append(poll)
    expected = []
    for (system_id, hour), polls in polls_by_system_hour.items():
        entry_count = sum(len(poll["entries"] or []) for poll in polls)
        change_count = sum(len(poll["changes"]) for poll in polls)
        expected.append(
            {
                "system_id": system_id,
                "hour_utc": hour,
                "polls": len(polls),
                "unusable_polls": sum(poll["entries"] is None for poll in polls),
                "entries": entry_count,
                "published": change_count,
                "published_share": change_count / entry_count if entry_count else None,
            }
        )
    assert_same_rows(ingestion.change_filter_savings(spark, data_dir), expected)


def test_status_poll_publish(spark, data_dir):
    def normalize_payloads(rows):
        return [
            row | {"payload": json.dumps(json.loads(row["payload"]), sort_keys=True)}
            for row in rows
        ]

    result = streams.status_poll_publish(spark, data_dir)
    expected = project(plain.get_published_messages(data_dir), result.columns)
    assert_same_rows(
        normalize_payloads(collect_rows(result)), normalize_payloads(expected)
    )


def test_status_seen_state(spark, data_dir):
    assert_same_rows(
        streams.status_seen_state(spark, data_dir), plain.get_seen_state(data_dir)
    )


def test_status_consume(spark, data_dir):
    validated = plain.validate_messages(read_table(data_dir, "status_messages"))
    result = streams.status_consume(spark, data_dir)
    assert_has_rows(
        result.drop("_batch_id"), [row for row in validated if not row["reason"]]
    )
    assert result.filter("_batch_id IS NULL").isEmpty()


def test_status_dead_letters(spark, data_dir):
    assert_has_rows(
        streams.status_dead_letters(spark, data_dir), plain.dead_letters(data_dir)
    )


def test_dead_letter_alert(spark, data_dir, caplog):
    queue = plain.dead_letters(data_dir)
    queue.sort(key=lambda row: (row["received_at"], row["message_id"], row["payload"]))
    oldest = [
        row | {"place": n + 1, "queue_size": len(queue)}
        for n, row in enumerate(queue[:10])
    ]
    assert_has_rows(streams.dead_letter_alert(spark, data_dir), oldest)
    assert (f"{len(queue)} are waiting" in caplog.text) == bool(queue)


def test_dead_letter_replay(spark, data_dir):
    validated = plain.validate_messages(
        plain.dead_letters(data_dir), {"station_id", "last_reported"}
    )
    archived = {"outcome": "archived"} | dict.fromkeys(STATUS_FIELDS)
    expected = [
        row | (archived if row["reason"] else {"outcome": "recovered"})
        for row in validated
    ]
    assert_has_rows(streams.dead_letter_replay(spark, data_dir), expected)


def test_stream_messages_per_minute(spark, data_dir):
    result = streams.stream_messages_per_minute(spark, data_dir)
    assert_same_rows(result, plain.messages_per_minute(data_dir))


def test_bike_drift_equilibrium(spark, data_dir):
    endpoints = [
        (row["start_station_id"], row["end_station_id"])
        for row in run_statement(data_dir, "stg_trips")
    ]
    route_counts = Counter(route for route in endpoints if all(route))
    departures = Counter(start for start, _ in route_counts.elements())
    codes = {code for route in route_counts for code in route}
    shares = {code: 1 / len(codes) for code in codes}
    for _ in range(20):
        inflow = {code: 0.0 if departures[code] else shares[code] for code in codes}
        for (start, end), trip_count in route_counts.items():
            inflow[end] += shares[start] * trip_count / departures[start]
        shares = {code: 0.15 / len(codes) + 0.85 * inflow[code] for code in codes}
    expected = [
        {"code": code, "departures": departures[code], "share": shares[code]}
        for code in codes
    ]
    assert_same_rows(ridership.bike_drift_equilibrium(spark, data_dir), expected)


def test_rebalancing_zones(spark, data_dir):
    current_stations = [
        row for row in run_statement(data_dir, "dim_station") if row["is_current"]
    ]
    assert_same_rows(
        operations.rebalancing_zones(spark, data_dir),
        plain.compute_zones(current_stations),
    )


def test_truck_transfer_pairs(spark, data_dir):
    recommendations, stations = (
        run_statement(data_dir, name)
        for name in ("rebalancing_recommendation", "dim_station")
    )
    assert_same_rows(
        operations.truck_transfer_pairs(spark, data_dir),
        plain.plan_transfers(recommendations, stations),
    )


def assert_estimates_quantiles(
    result, key, groups, count_column, quantiles, rank_error
):
    rows = collect_rows(result)
    assert sorted(row[key] for row in rows) == sorted(groups)
    for row in rows:
        values = sorted(groups[row[key]])
        assert row[count_column] == len(values)
        for column, quantile in quantiles.items():
            min_rank = max(math.floor((quantile - rank_error) * len(values)), 1)
            max_rank = min(
                math.ceil((quantile + rank_error) * len(values)) + 1, len(values)
            )
            assert values[min_rank - 1] <= row[column] <= values[max_rank - 1]


def test_approx_lag_percentiles(spark, data_dir):
    lags = defaultdict(list)
    for row in run_statement(data_dir, "latest_readings"):
        if row["lag_minutes"] is not None:
            lags[row["_ingested_at"].date()].append(row["lag_minutes"])
    quantiles = {"p50_minutes": 0.5, "p95_minutes": 0.95, "p99_minutes": 0.99}
    result = monitoring.approx_lag_percentiles(spark, data_dir)
    assert_estimates_quantiles(
        result, "ingest_date", lags, "readings", quantiles, 0.002
    )


def test_approx_duration_percentiles(spark, data_dir):
    durations = defaultdict(list)
    for row in run_statement(data_dir, "measured_trips"):
        if row["start_station_id"] and row["trip_duration_sec"] is not None:
            durations[row["start_station_id"]].append(row["trip_duration_sec"])
    quantiles = {"p50_seconds": 0.5, "p90_seconds": 0.9}
    result = ridership.approx_duration_percentiles(spark, data_dir)
    assert_estimates_quantiles(result, "code", durations, "trips", quantiles, 0.01)


def test_approx_distinct_rides(spark, data_dir):
    bronze = read_table(data_dir, "bronze_trips")
    rows = collect_rows(ingestion.approx_distinct_rides(spark, data_dir))
    levels = {("all", None)} | {("batch", trip["_batch_id"]) for trip in bronze}
    assert Counter((row["level"], row["_batch_id"]) for row in rows) == Counter(levels)
    for row in rows:
        trips = [
            trip for trip in bronze if row["_batch_id"] in (None, trip["_batch_id"])
        ]
        ride_ids = {trip["ride_id"] for trip in trips} - {None}
        routes = set(
            filter(
                all,
                ((trip["start_station_id"], trip["end_station_id"]) for trip in trips),
            )
        )
        assert row["bronze_rows"] == len(trips)
        assert row["rides"] == pytest.approx(len(ride_ids), rel=0.05, abs=2)
        assert row["routes"] == pytest.approx(len(routes), rel=0.05, abs=2)
