"""Pure-Python reference implementations that compute the expected output of sources and jobs."""

from __future__ import annotations

import csv
import io
import json
import math
import re
import zipfile
import zlib
from collections import defaultdict
from datetime import datetime
from itertools import combinations
from xml.etree import ElementTree

from flowlake.schemas import STATION_FIELDS, STATUS_FIELDS, TRIP_FIELDS
from tests.support.tables import read_table

UNCONVERTIBLE = object()


def read_in_fetch_order(data_dir: str, table: str, id_column: str) -> list[dict]:
    return sorted(
        read_table(data_dir, table), key=lambda row: (row["fetched_at"], row[id_column])
    )


def get_listed_objects(data_dir: str) -> list[dict]:
    objects = {}
    for page in read_in_fetch_order(data_dir, "bucket_listings", "page_id"):
        try:
            entries = ElementTree.fromstring(page["body"] or "").findall("{*}Contents")
        except ElementTree.ParseError:
            continue
        for entry in entries:
            key, etag, size = (
                entry.findtext(f"{{*}}{tag}", "") for tag in ("Key", "ETag", "Size")
            )
            size = int(size) if size.isdigit() else 0
            objects[key] = {
                "source_key": key,
                "etag": etag.strip('"'),
                "size_bytes": size,
            }
    return [row for key, row in objects.items() if key]


def resolve_period_files(data_dir: str) -> list[dict]:
    files_by_period = defaultdict(list)
    for row in get_listed_objects(data_dir):
        match = re.fullmatch(
            r"([A-Z]+-|)(\d{4})(\d\d)-bikeshare-tripdata(\.csv)?\.zip",
            row["source_key"],
        )
        if match and 1 <= int(match[3]) <= 12:
            url = f"https://tripdata.example/{row['source_key']}"
            files_by_period[match[1].rstrip("-"), f"{match[2]}-{match[3]}"].append(
                row | {"source_url": url}
            )
    return [
        {"file_group": group, "period": period, "matches": len(files)}
        | (
            {"status": "resolved"} | files[0]
            if len(files) == 1
            else {"status": "ambiguous"} | dict.fromkeys(files[0])
        )
        for (group, period), files in files_by_period.items()
    ]


def read_archive(content: bytes) -> tuple[str, int | None, list[dict]]:
    """Return the archive's validation status, CSV member count and parsed records."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = {name: archive.read(name) for name in archive.namelist()}
    except (zipfile.BadZipFile, zlib.error, EOFError):
        return "bad_zip", None, []
    csv_names = [
        name
        for name in members
        if name.endswith(".csv") and not name.startswith("__MACOSX/")
    ]
    if len(csv_names) != 1:
        return "member_count", len(csv_names), []
    text = members[csv_names[0]].decode("utf-8-sig", "surrogateescape")
    header, *lines = [
        line for line in csv.reader(io.StringIO(text, newline="")) if line
    ] or [[]]
    if sorted(header) != sorted(TRIP_FIELDS):
        return "bad_header", 1, []
    try:
        text.encode()
        pairs = [zip(header, line, strict=True) for line in lines]
        return (
            "ok",
            1,
            [
                {name: _parse_csv_value(name, value) for name, value in line}
                for line in pairs
            ],
        )
    except ValueError:
        return "bad_row", 1, []


def _parse_csv_value(column: str, text: str):
    if TRIP_FIELDS[column] == "string":
        return text
    if not text:
        return None
    if TRIP_FIELDS[column] == "double":
        return float(text if set(text) <= set("0123456789+-.eE") else "no number")
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S" + (".%f" if "." in text else ""))


def simulate_file_loads(
    data_dir: str, manifest: list[dict], reload: bool = False
) -> list[dict]:
    """Return each period file with its expected `outcome`, `downloaded` flag and `records`."""
    contents = {
        row["source_key"]: row["content"]
        for row in read_table(data_dir, "trip_archives")
    }
    manifest_statuses = {
        (row["source_key"], row["etag"]): row["status"] for row in manifest
    }
    loads = []
    for file in resolve_period_files(data_dir):
        key = file["source_key"]
        batch_id = f"{file['period']}-01"
        status, records = manifest_statuses.get((key, file["etag"])), []
        if key is None:
            outcome = "ambiguous"
        elif status == "loaded" and not reload:
            outcome = "skipped"
        elif key not in contents:
            outcome = "missing"
        else:
            validation_status, _, records = read_archive(contents[key])
            outcome = "loaded" if validation_status == "ok" else "rejected"
        lineage = {
            "_source_file": key,
            "_ingested_at": datetime.max,
            "_batch_id": batch_id,
        }
        file["downloaded"] = outcome in ("loaded", "rejected") and status not in (
            "downloaded",
            "loaded",
        )
        file["records"] = [record | lineage for record in records]
        loads.append(
            file
            | {"batch_id": batch_id, "outcome": outcome, "rows_loaded": len(records)}
        )
    return loads


def parse_json(text: str | None, *path: str):
    """Parse strict JSON and return the value at `path`, or None if malformed or missing."""
    try:
        value = json.loads(text or "", parse_constant=int)
    except ValueError:
        return None
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def extract_feed_url(body: str | None, name: str) -> tuple[str, str | None]:
    feeds = parse_json(body, "data", "en", "feeds")
    if not isinstance(feeds, list):
        return "bad_document", None
    for feed in feeds:
        if (
            isinstance(feed, dict)
            and feed.get("name") == name
            and isinstance(feed.get("url"), str)
        ):
            return "found", feed["url"]
    return "not_found", None


def parse_valid_stations(body: str | None) -> list[dict]:
    allowed_types = {"string": (str,), "double": (int, float), "bigint": (int,)}

    def is_valid(entry) -> bool:
        if not isinstance(entry, dict) or entry.get("station_id") is None:
            return False
        non_null_fields = [
            name for name in STATION_FIELDS if entry.get(name) is not None
        ]
        types_match = all(
            type(entry[name]) in allowed_types[STATION_FIELDS[name]]
            for name in non_null_fields
        )
        return types_match and _fits_signed_int(entry.get("capacity") or 0, 64)

    def to_row(entry: dict) -> dict:
        row = {name: entry.get(name) for name in STATION_FIELDS}
        return row | {
            name: float(row[name]) for name in ("lat", "lon") if row[name] is not None
        }

    entries = parse_json(body, "data", "stations")
    return (
        list(map(to_row, entries))
        if isinstance(entries, list) and all(map(is_valid, entries))
        else []
    )


def get_current_station_list(data_dir: str) -> list[dict]:
    urls, stations_by_url = {}, {}
    for fetch in read_in_fetch_order(data_dir, "feed_discovery", "fetch_id"):
        if (
            url := extract_feed_url(fetch["body"], "station_information")[1]
        ) is not None:
            urls[fetch["system_id"]] = url
    for poll in read_in_fetch_order(data_dir, "information_polls", "poll_id"):
        if stations := parse_valid_stations(poll["body"]):
            stations_by_url[poll["url"]] = [
                {"poll_id": poll["poll_id"]} | station for station in stations
            ]
    return [
        {"system_id": system_id} | row
        for system_id, url in urls.items()
        for row in stations_by_url.get(url, [])
    ]


def _fits_signed_int(value, bits: int) -> bool:
    return type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)


def _convert_status_value(sql_type: str, value):
    if value is None:
        return None
    if sql_type == "string":
        return str(value) if type(value) in (str, int) else UNCONVERTIBLE
    if isinstance(value, bool) or (
        isinstance(value, str) and re.fullmatch("-?[0-9]+", value)
    ):
        value = int(value)
    elif isinstance(value, float) and math.isfinite(value):
        value = round(value)
    return (
        value
        if _fits_signed_int(value, 32 if sql_type == "int" else 64)
        else UNCONVERTIBLE
    )


def parse_status_fields(entry) -> tuple[dict, set[str]]:
    """Return the ten status fields (null where conversion fails) and the failed field names."""
    entry = entry if isinstance(entry, dict) else {}
    values = {
        name: _convert_status_value(sql_type, entry.get(name))
        for name, sql_type in STATUS_FIELDS.items()
    }
    failed_fields = {name for name, value in values.items() if value is UNCONVERTIBLE}
    return values | dict.fromkeys(failed_fields), failed_fields


def validate_messages(
    messages: list[dict], must_convert=frozenset(STATUS_FIELDS)
) -> list[dict]:
    rows = []
    for message in messages:
        entry = parse_json(message["payload"])
        values, failed_fields = parse_status_fields(entry)
        if not isinstance(entry, dict):
            reason = "not_json_object"
        elif not {"station_id", "last_reported"} <= entry.keys():
            reason = "missing_key"
        else:
            reason = "bad_value" if failed_fields & must_convert else None
        rows.append(
            message
            | values
            | {"reason": reason, "_ingested_at": message["received_at"]}
        )
    return rows


def detect_poll_changes(data_dir: str) -> tuple[list[dict], dict]:
    """Return the polls with their `entries` (None if invalid) and `changes`, plus the final state."""

    def has_valid_keys(entry) -> bool:
        is_object = isinstance(entry, dict)
        return (
            is_object
            and type(entry.get("station_id")) is str
            and _fits_signed_int(entry.get("last_reported"), 64)
        )

    polls, state = read_in_fetch_order(data_dir, "status_polls", "poll_id"), {}
    for poll in polls:
        entries = parse_json(poll["body"], "data", "stations")
        poll["entries"] = (
            entries
            if isinstance(entries, list) and all(map(has_valid_keys, entries))
            else None
        )
        poll["changes"] = [
            {
                "poll_id": poll["poll_id"],
                "entry_index": index,
                "station_id": entry["station_id"],
                "last_reported": entry["last_reported"],
                "payload": json.dumps(entry).replace("Infinity", "1e999"),
                "received_at": poll["fetched_at"],
            }
            for index, entry in enumerate(poll["entries"] or [])
            if state.get(entry["station_id"], {}).get("last_reported")
            != entry["last_reported"]
        ]
        state |= {change["station_id"]: change for change in poll["changes"]}
    return polls, state


def get_published_messages(data_dir: str) -> list[dict]:
    return [
        change
        for poll in detect_poll_changes(data_dir)[0]
        for change in poll["changes"]
    ]


def get_seen_state(data_dir: str) -> list[dict]:
    return [
        {
            "station_id": station_id,
            "last_reported": last_change["last_reported"],
            "seen_at": last_change["received_at"],
        }
        for station_id, last_change in detect_poll_changes(data_dir)[1].items()
    ]


def dead_letters(data_dir: str) -> list[dict]:
    return [
        row
        for row in validate_messages(read_table(data_dir, "status_messages"))
        if row["reason"]
    ]


def messages_per_minute(data_dir: str) -> list[dict]:
    counts_by_minute = defaultdict(
        lambda: dict.fromkeys(["messages", "invalid", "fresh", "duplicates"], 0)
    )
    messages = validate_messages(read_table(data_dir, "status_messages"))
    seen = set()
    for row in sorted(messages, key=lambda row: row["received_at"]):
        counts = counts_by_minute[row["received_at"].replace(second=0, microsecond=0)]
        dedup_key = row["station_id"], row["last_reported"]
        counts["messages"] += 1
        if row["reason"]:
            counts["invalid"] += 1
        else:
            counts["duplicates" if dedup_key in seen else "fresh"] += 1
            seen.add(dedup_key)
    return [
        {"minute_utc": minute} | counts for minute, counts in counts_by_minute.items()
    ]


def compute_bootstrap_counts(data_dir: str) -> dict[str, int]:
    loads = simulate_file_loads(data_dir, [])
    validated_messages = validate_messages(get_published_messages(data_dir))
    return {
        "trips": sum(load["rows_loaded"] for load in loads),
        "manifest": sum(load["downloaded"] for load in loads),
        "station_information": len(get_current_station_list(data_dir)),
        "status_seen": len(get_seen_state(data_dir)),
        "station_status": sum(row["reason"] is None for row in validated_messages),
        "dead_letters": sum(row["reason"] is not None for row in validated_messages),
    }


def is_located(point: dict) -> bool:
    lat, lng = point["lat"], point["lng"]
    return lat is not None and lng is not None and abs(lat) <= 90 and abs(lng) <= 180


def distance_km(origin: dict, destination: dict) -> float:
    lat1, lng1, lat2, lng2 = (
        math.radians(point[axis])
        for point in (origin, destination)
        for axis in ("lat", "lng")
    )
    lng_term = math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lng_term))


def compute_zones(stations: list[dict], walk_km: float = 0.4) -> list[dict]:
    zone_by_station = {station["station_id"]: [station] for station in stations}
    for left, right in combinations(filter(is_located, stations), 2):
        left_zone, right_zone = (
            zone_by_station[left["station_id"]],
            zone_by_station[right["station_id"]],
        )
        if left_zone is not right_zone and distance_km(left, right) <= walk_km:
            left_zone += right_zone
            zone_by_station |= {
                member["station_id"]: left_zone for member in right_zone
            }
    return [
        {
            "station_id": station_id,
            "zone_id": min(member["station_id"] for member in zone),
            "zone_stations": len(zone),
            "zone_capacity": sum(member["capacity"] or 0 for member in zone),
        }
        for station_id, zone in zone_by_station.items()
    ]


def plan_transfers(recommendations: list[dict], stations: list[dict]) -> list[dict]:
    locations = {
        row["station_id"]: row
        for row in stations
        if row["is_current"] and is_located(row)
    }
    imbalances = defaultdict(dict)
    for row in recommendations:
        if row["station_id"] in locations:
            imbalance = abs(
                row["bikes_available"] + row["expected_demand"] - row["capacity"] / 2
            )
            imbalances[row["run_at"], row["action"]][row["station_id"]] = imbalance
    transfers = []
    for run_at in {row["run_at"] for row in recommendations}:
        donors, receivers = (
            imbalances[run_at, "REMOVE_BIKES"],
            imbalances[run_at, "REDISTRIBUTE_BIKES"],
        )
        candidates = [
            (
                math.floor(
                    distance_km(locations[donor], locations[receiver]) * 1000 + 0.5
                ),
                donor,
                receiver,
            )
            for donor in donors
            for receiver in receivers
        ]
        for distance_m, donor, receiver in sorted(candidates):
            if distance_m <= 2000 and donor in donors and receiver in receivers:
                bikes = math.floor(min(donors.pop(donor), receivers.pop(receiver)))
                pair = {
                    "donor_id": donor,
                    "receiver_id": receiver,
                    "distance_m": distance_m,
                }
                transfers.append({"run_at": run_at, "bikes": bikes} | pair)
    return transfers
