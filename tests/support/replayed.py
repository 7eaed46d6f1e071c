"""Row-by-row reference implementation of replaying the archives in a data directory."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from typing import NamedTuple

from tests.support import plain
from tests.support.tables import read_table, run_statement


class ReplayResult(NamedTuple):
    report: list[dict]
    fact: list[dict]


def get_valid_ride_files(data_dir: str, bronze: list[dict]) -> dict[str, str]:
    """Map each non-quarantined ride ID to its source file."""
    ride_files = {}
    for name in ("stg_trips", "trips_quarantine"):
        rows = run_statement(data_dir, name, bronze_trips=bronze)
        ride_files[name] = {(row["ride_id"], row["_source_file"]) for row in rows}
    return dict(ride_files["stg_trips"] - ride_files["trips_quarantine"])


def get_valid_fact_rows(data_dir: str, bronze: list[dict]) -> list[dict]:
    valid_rides = get_valid_ride_files(data_dir, bronze)
    fact_rows = run_statement(data_dir, "fct_trip", bronze_trips=bronze)
    return [row for row in fact_rows if row["ride_id"] in valid_rides]


def simulate_replay(data_dir: str) -> ReplayResult:
    bronze_before, bronze_after = read_table(data_dir, "bronze_trips"), []
    outcomes = {row["_source_file"]: "not_landed" for row in bronze_before}
    for archive in read_table(data_dir, "trip_archives"):
        validation_status, _, records = plain.read_archive(archive["content"])
        outcomes[archive["source_key"]] = (
            "replayed" if validation_status == "ok" else "rejected"
        )
        lineage = {
            "_source_file": archive["source_key"],
            "_ingested_at": datetime(9000, 1, 1),
        }
        bronze_after += [record | lineage for record in records]
    bronze_after += [
        row for row in bronze_before if outcomes[row["_source_file"]] != "replayed"
    ]

    rides_before = get_valid_ride_files(data_dir, bronze_before)
    rides_after = get_valid_ride_files(data_dir, bronze_after)
    counts = {
        "bronze_before": Counter(row["_source_file"] for row in bronze_before),
        "bronze_after": Counter(row["_source_file"] for row in bronze_after),
        "fact_before": Counter(rides_before.values()),
        "fact_after": Counter(rides_after.values()),
        "rides_added": Counter(
            file for ride_id, file in rides_after.items() if ride_id not in rides_before
        ),
        "rides_dropped": Counter(
            file for ride_id, file in rides_before.items() if ride_id not in rides_after
        ),
    }
    findings = {
        row["source_key"]: row["finding"]
        for row in run_statement(data_dir, "landing_audit")
    }
    report = [
        {"source_key": key, "outcome": outcome, "finding": findings.get(key)}
        | {name: counter[key] for name, counter in counts.items()}
        for key, outcome in outcomes.items()
    ]
    return ReplayResult(report, get_valid_fact_rows(data_dir, bronze_after))
