"""Small input tables with many ties, nulls, duplicates and boundary values.

All data is synthetic, including the deliberately malformed documents and archives.
"""

from __future__ import annotations

import csv
import io
import json
import zipfile
from datetime import date, datetime, timedelta
from random import Random

from flowlake.schemas import STATUS_FIELDS, TRIP_FIELDS

WEEK_START = datetime(2025, 3, 22)
WEEK_START_EPOCH = 1_742_601_600
STATIONS = ["hub", "a", "b", "B", "é", "𝒳", "～", "1822663031356509142", "late", ""]
CODES = [
    "10.10",
    "10.1",
    "QX1",
    "qx1",
    "20.02",
    "30.03",
    "40.04",
    "50.05",
    " 50.05",
    "60.06",
]
NAMES = ["Main St & 1st", "main st 1st", 'Élm, "Old" Rd', "Elm Old Rd", "--", "", None]
HEADER = ",".join(TRIP_FIELDS)

MALFORMED_JSON = [
    "",
    " ",
    "null",
    "17",
    '"text"',
    "[]",
    "{}",
    "<html>503</html>",
    '{"data": null}',
    '{"data": {"stations": {}, "en": {"feeds": "none"}}}',
    '{"data": {"stations": [{"station_id": "hub", "last_reported": 5}',
    '{"data": {"stations": [{"station_id": "hub", "last_reported": 5}]}} trailing',
    "{'data': {'stations': [{'station_id': 'hub', 'last_reported': 5}]}}",
]
EDGE_CASE_JSON_VALUES = [
    *"null true false 2.5 3.5 -0.5 1.0 1e2 1e999 2147483647.5 2147483648 -2147483649".split(),
    *"9223372036854775807 9223372036854775808 12345678901234567890123 [1] [] {}".split(),
    *'"7" "-007" "+7" "1.5" "true" "" "n/a" "٣" "7\\n" "99999999999999999999"'.split(),
    '" 7"',
    '{"free": 3}',
]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    archives = _make_archives(rng)
    return {
        "bronze_trips": _make_bronze_trips(rng),
        "bronze_station_status": _make_bronze_status(rng),
        "station_loads": _make_station_loads(rng),
        "trip_archives": archives,
        "bucket_listings": _make_listings(
            rng, [archive["source_key"] for archive in archives]
        ),
        "ingestion_manifest": _make_manifest(rng, archives),
        "feed_discovery": _make_discovery(rng),
        "information_polls": _make_information_polls(rng),
        "status_polls": _make_status_polls(rng),
        "status_messages": _make_status_messages(rng),
        "test_results": _make_test_results(rng),
        "weather_days": _make_weather(rng),
    }


def make_zip(members: dict[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_csv(trips: list[dict], columns=tuple(TRIP_FIELDS), **dialect) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, columns, **dialect)
    writer.writeheader()
    writer.writerows(trips)
    return buffer.getvalue()


def make_listing_page(*entries: str) -> str:
    contents = "\n  ".join(f"<Contents>{entry}</Contents>" for entry in entries)
    root = 'ListBucketResult xmlns="urn:made-up"'
    return f'<?xml version="1.0"?>\n<{root}><Name>trips</Name>\n  {contents}\n</ListBucketResult>'


def _skewed_choice(rng: Random, values: list):
    """Pick a random value, forcing the first one in about a third of draws to simulate skew."""
    return values[0] if rng.random() < 0.33 else rng.choice(values)


def _inject_nulls(rng: Random, row: dict, null_rate: float = 0.03) -> dict:
    return {
        name: None if rng.random() < null_rate else value for name, value in row.items()
    }


def _inject_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _make_trip(rng: Random) -> dict:
    dst_transitions = [datetime(2024, 11, 3), datetime(2025, 3, 9)]
    evenings = [
        WEEK_START + timedelta(days=day, hours=-6) for day in (-7, -6, 0, 1, 1, 7, 10)
    ]
    start = rng.choice(dst_transitions + evenings) + timedelta(
        minutes=10 * rng.randrange(48), microseconds=rng.choice([0, 0, 900_000])
    )
    seconds = rng.choice([-600, 0, 0.3, 59, 60, 600, 600, 1200, 3600, 86_400, 86_401])
    trip = {
        "ride_id": _skewed_choice(rng, ["HOT", "hot", "", *map(str, range(900))]),
        "rideable_type": rng.choice(
            ["classic_bike", "electric_bike"] * 9 + ["", "Classic_Bike"]
        ),
        "started_at": start,
        "ended_at": start + timedelta(seconds=seconds),
        "member_casual": rng.choice(["member", "casual"] * 9 + ["member ", ""]),
    }
    for prefix in ("start", "end"):
        trip[f"{prefix}_station_name"] = rng.choice(NAMES)
        trip[f"{prefix}_station_id"] = _skewed_choice(
            rng, [*CODES, "", "old-1", "old-2", "old-3"]
        )
        trip[f"{prefix}_lat"] = 40 + rng.randrange(4) * 0.001
        trip[f"{prefix}_lng"] = rng.choice([-74.0, -74.0, -74.004, 0.0])
    return _inject_nulls(rng, trip)


def _make_bronze_trips(rng: Random) -> list[dict]:
    load_times = [
        datetime(2024, 12, 16, 23),
        datetime(2024, 12, 17),
        datetime(2025, 3, 1),
    ]
    load_times += [datetime(2025, 4, 2, 0, 0, 0, microsecond) for microsecond in (0, 1)]

    def make_lineage() -> dict:
        month = rng.choice(["10", "11", "12"])
        return {
            "_source_file": f"2024{month}-bikeshare-tripdata.zip",
            "_ingested_at": rng.choice(load_times),
            "_batch_id": f"2024-{month}-01",
        }

    return _inject_duplicates(
        rng, [_make_trip(rng) | make_lineage() for _ in range(1500)]
    )


def _make_bronze_status(rng: Random) -> list[dict]:
    def make_reading() -> dict:
        # Timestamps cluster around midnight and fall on, just before and just after hour boundaries.
        offset = rng.choice([0, 1, 5, 7]) * 86_400 + rng.randrange(-15, 30) * 600
        offset += rng.choice([0, 0, 0, 1, -1])
        outlier_epoch = rng.choice([0, -1, 10**12, -(10**12)])
        row = {name: rng.choice([0, 1, 1, 2]) for name in STATUS_FIELDS} | {
            "station_id": _skewed_choice(rng, [*STATIONS, "unlisted"]),
            "num_bikes_available": rng.choice([-1, 0, 0, 0, 2, 5, 10, 18, 20, 21]),
            "last_reported": (
                outlier_epoch if rng.random() < 0.02 else WEEK_START_EPOCH + offset
            ),
            "_batch_id": _skewed_choice(rng, list("wxyz")),
        }
        ingest_offset = timedelta(
            seconds=offset + rng.choice([-30, 0, 299.9, 300, 300, 900, 90_000])
        )
        return _inject_nulls(rng, row) | {"_ingested_at": WEEK_START + ingest_offset}

    return _inject_duplicates(rng, [make_reading() for _ in range(1500)])


def _make_station_loads(rng: Random) -> list[dict]:
    def make_version(index: int) -> dict:
        row = {
            "short_name": rng.choice([CODES[index]] * 6 + [CODES[0], CODES[1], ""]),
            "name": rng.choice(NAMES),
            "lat": rng.choice([40.0, 40.001, 40.003, 40.006, 40.012, 91.0]),
            "lon": rng.choice([-74.0, -74.004]),
            "capacity": rng.choice([20, 20, 20, 20, 8, 0]),
        }
        return {"station_id": STATIONS[index]} | _inject_nulls(rng, row)

    times = [
        datetime(2024, 11, 3, 7),
        datetime(2025, 1, 1),
        datetime(2025, 3, 9, 8, 0, 0, 120_000),
    ]
    snapshot, rows = [make_version(index) for index in range(len(STATIONS))], []
    for loaded_at in [*times, WEEK_START, WEEK_START + timedelta(days=1)]:
        snapshot = [
            make_version(i) if rng.random() < 0.3 else row
            for i, row in enumerate(snapshot)
        ]
        extras = [
            make_version(rng.randrange(len(STATIONS))),
            make_version(0) | {"station_id": None},
        ]
        for row in rng.sample(snapshot, rng.choice([5, 9, 10])) + extras:
            rows.append(
                row
                | {"_ingested_at": loaded_at, "_batch_id": rng.choice(["p", "q", None])}
            )
    return _inject_duplicates(rng, rows)


def _make_archives(rng: Random) -> list[dict]:
    def make_trips_csv(**options) -> str:
        return make_csv(
            [_make_trip(rng) for _ in range(rng.randrange(1, 9))], **options
        )

    def make_single_row_csv(
        time: str = "2025-01-01 10:00:00", lat: str = "40.5", name: str = "A"
    ) -> str:
        return f"{HEADER}\nr,classic_bike,{time},,{name},1.10,B,,{lat},,,,member\n"

    valid_zip = make_zip({"a.csv": make_trips_csv()})
    csv_files = [
        *(make_trips_csv() for _ in range(6)),
        "\ufeff" + make_trips_csv(quoting=csv.QUOTE_ALL, lineterminator="\n"),
        make_trips_csv(columns=sorted(TRIP_FIELDS)),
        "\n" + make_trips_csv().replace("\r\n", "\r\n\r\n").rstrip(),
        HEADER,
        "",
        HEADER + ",extra\n",
        HEADER.replace("end_lat", "start_lat"),
        HEADER.upper(),
        make_trips_csv() + "short,line\n",
        make_trips_csv() + "," * 13,
        make_trips_csv() + "," * 12,
        make_trips_csv() + " \n",
        make_single_row_csv().encode().replace(b"member\n", b"\xff\n"),
        *(
            make_single_row_csv(time=time)
            for time in ("2025-02-30 10:00:00", "2025-01-01", "2025-01-01T10:00:00")
        ),
        *(
            make_single_row_csv(time=f"2025-01-01 {time}")
            for time in ("24:00:00", "10:00:00.5", "10:00:00.1234567")
        ),
        *(
            make_single_row_csv(lat=lat)
            for lat in ("north", "NaN", " 40", "40d", "-.5", "+4e1")
        ),
        *(
            make_single_row_csv(name=name)
            for name in ('"two\r\n\nlines ""x"""', '5" pier', " #pad\\ ", '""')
        ),
    ]
    contents = [
        *(
            make_zip({"__MACOSX/._t.csv": b"\0", "in/t.csv": text, "t.CSV": ""})
            for text in csv_files
        ),
        make_zip({"a.csv": make_trips_csv(), "b.csv": make_trips_csv()}),
        make_zip({"notes.txt": "none"}),
        valid_zip[:-30],
        valid_zip[:60] + bytes(8) + valid_zip[68:],
        b"",
    ]
    rng.shuffle(contents)
    months = ("202409", "202410", "202411", "202412", "202501", "202503")
    keys = [
        f"{group}{month}"
        for group in ("", *(f"{g}-" for g in "ABCDEFG"))
        for month in months
    ]
    return [
        {
            "source_key": f"{key}-bikeshare-tripdata.zip",
            "etag": "e1",
            "content": content,
        }
        for key, content in zip(keys, contents, strict=False)
    ]


def _make_listings(rng: Random, keys: list[str]) -> list[dict]:
    suffix = "-bikeshare-tripdata"
    extra_keys = [
        f"A-202410{suffix}.csv.zip",
        f"Z-202411{suffix}.zip",
        f"2024{suffix}.zip",
        f"202413{suffix}.zip",
    ]
    extra_keys += [
        f"a &amp; b/202410{suffix}.zip",
        f" 202502{suffix}.zip",
        f"202502{suffix}.zip\n",
        "007",
        "",
    ]

    def make_entry(key: str) -> str:
        etag = rng.choice(
            ["<ETag>&quot;e1&quot;</ETag>"] * 6 + ['<ETag>""e"2"</ETag>', "<ETag/>", ""]
        )
        size = rng.choice(
            ["<Size>12</Size>"] * 4
            + ["<Size/>", "<Size>1.5</Size>", "<Size>x</Size>", ""]
        )
        return f"<Key>{key}</Key>{etag}{size}"

    bodies = [
        make_listing_page(*map(make_entry, keys + extra_keys), "<Size>1</Size>"),
        make_listing_page(),
        "",
        None,
    ]
    bodies += [
        make_listing_page(*map(make_entry, rng.choices(keys, k=count)))
        for count in (1, 20, 20)
    ]
    base_page = make_listing_page(
        make_entry(f"Y-202410{suffix}.zip"), make_entry("other")
    )
    bodies += [
        base_page[:-5],
        base_page[:-20],
        base_page[:-40],
        base_page.replace("other", "a & b"),
        "no xml",
    ]
    bodies += [base_page + "<more/>", base_page + "text"]
    return _add_fetch_metadata(rng, "page_id", [{"body": body} for body in bodies])


def _add_fetch_metadata(
    rng: Random, id_column: str, rows: list[dict], minutes: int = 3
) -> list[dict]:
    """Add a unique ID and a `fetched_at` timestamp to each row. Timestamps often tie."""
    return [
        row
        | {
            id_column: index,
            "fetched_at": WEEK_START + timedelta(minutes=rng.randrange(minutes)),
        }
        for index, row in enumerate(rows)
    ]


def _make_manifest(rng: Random, archives: list[dict]) -> list[dict]:
    missing_archive = {"source_key": "201901-bikeshare-tripdata.zip", "content": b""}
    return [
        {
            "source_key": archive["source_key"],
            "source_url": "https://old.example/file",
            "etag": rng.choice(["e1", "e1", "e0"]),
            "size_bytes": len(archive["content"]) + rng.randrange(2),
            "row_count": rng.choice([None, 3]),
            "status": rng.choice(["loaded", "downloaded", "failed"]),
            "batch_id": "old",
            "ingested_at": WEEK_START,
        }
        for archive in [*rng.sample(archives, 18), missing_archive]
    ]


def _make_discovery(rng: Random) -> list[dict]:
    def make_document() -> str:
        names = ["station_information", "station_status", "Station_Status", 5]
        urls = [*(f"https://feeds.example/{index}" for index in range(4)), None, 7]
        feeds = [{"name": rng.choice(names), "url": rng.choice(urls)} for _ in range(4)]
        feeds[:0] = rng.choice([[], [], [None], [3, "text", []]])
        return json.dumps({"data": {rng.choice(["en"] * 5 + ["EN"]): {"feeds": feeds}}})

    bodies = [*(make_document() for _ in range(30)), *MALFORMED_JSON, None]
    rows = [{"system_id": f"sys-{rng.randrange(6)}", "body": body} for body in bodies]
    return _add_fetch_metadata(rng, "fetch_id", rows)


def _make_feed_json(entries: list[str]) -> str:
    return '{"ttl": 60, "data": {"stations": [' + ",\n".join(entries) + "]}}"


def _make_entry_json(rng: Random, values: dict, mutation_rate: float) -> str:
    """Build a JSON object that may have one missing, uppercased, duplicate or edge-case field."""
    pairs = [(name, json.dumps(value)) for name, value in values.items()]
    if rng.random() < mutation_rate:
        name, value = pairs.pop(rng.randrange(len(pairs)))
        mutated = (name, rng.choice(EDGE_CASE_JSON_VALUES))
        pairs += rng.choice(
            [[mutated]] * 4 + [[], [(name.upper(), value)], [mutated, (name, value)]]
        )
    return "{" + ", ".join(f'"{name}": {value}' for name, value in pairs) + "}"


def _make_information_polls(rng: Random) -> list[dict]:
    def make_station() -> str:
        values = {"station_id": rng.choice(STATIONS), "short_name": rng.choice(CODES)}
        values |= {
            "name": rng.choice(NAMES),
            "lat": 40.123456,
            "lon": -74,
            "capacity": 9,
            "x": [1],
        }
        return _make_entry_json(rng, values, 0.3)

    bodies = [
        _make_feed_json([make_station() for _ in range(rng.randrange(5))])
        for _ in range(40)
    ]
    bodies += [
        *MALFORMED_JSON,
        None,
        _make_feed_json([make_station(), "null"]),
        _make_feed_json([make_station(), "3"]),
    ]
    rows = [
        {"url": f"https://feeds.example/{rng.randrange(5)}", "body": body}
        for body in bodies
    ]
    return _add_fetch_metadata(rng, "poll_id", rows)


def _make_status_entry(rng: Random, mutation_rate: float) -> str:
    values = {name: rng.randrange(3) for name in STATUS_FIELDS} | {
        "station_id": _skewed_choice(rng, STATIONS),
        "last_reported": WEEK_START_EPOCH + rng.choice([0, 0, 600, -86_400]),
        "note": {"station_id": None, "share": 0.1},
    }
    return _make_entry_json(rng, values, mutation_rate)


def _make_status_polls(rng: Random) -> list[dict]:
    bodies = [
        _make_feed_json(
            [_make_status_entry(rng, 0.2) for _ in range(rng.randrange(12))]
        )
        for _ in range(150)
    ]
    bodies += [
        *MALFORMED_JSON,
        None,
        *(
            _make_feed_json([invalid_entry, _make_status_entry(rng, 0)])
            for invalid_entry in ("null", "4")
        ),
    ]
    rows = [{"system_id": f"sys-{rng.randrange(3)}", "body": body} for body in bodies]
    return _add_fetch_metadata(rng, "poll_id", rows, minutes=300)


def _make_status_messages(rng: Random) -> list[dict]:
    valid = _make_status_entry(rng, 0)
    payloads = [_make_status_entry(rng, 0.5) for _ in range(200)] + MALFORMED_JSON
    payloads += [
        f"[{valid}]",
        f"{valid} x",
        valid + valid,
        f"{valid},{valid}",
        f"\n {valid} ",
        valid[:-1],
    ]
    payloads += [valid.replace("0.1", "NaN"), valid.replace("}}", "},}")]
    for name in ("station_id", "last_reported", "is_renting"):
        payloads += [
            f'{valid[:-1]}, "{name}": {value}}}' for value in EDGE_CASE_JSON_VALUES
        ]
    rows = [
        {
            "message_id": rng.randrange(100),
            "received_at": WEEK_START + timedelta(seconds=20 * rng.randrange(30)),
            "payload": payload,
        }
        for payload in payloads
    ]
    return _inject_duplicates(rng, rows)


def _make_test_results(rng: Random) -> list[dict]:
    def make_result(run: int) -> dict:
        return {
            "invocation_id": f"run-{run}",
            "test_name": _skewed_choice(rng, ["hot", "b", "c", "d"]),
            "status": rng.choice(
                ["pass", "pass", "warn", "fail", "error", "skipped", "FAIL"]
            ),
            "failures": rng.randrange(3),
            "message": "",
            "execution_time": rng.random(),
            "recorded_at": WEEK_START
            + timedelta(hours=6 * (run // 2 + rng.randrange(2))),
        }

    return _inject_duplicates(rng, [make_result(rng.randrange(60)) for _ in range(300)])


def _make_weather(rng: Random) -> list[dict]:
    def make_hourly_values() -> list | None:
        values = [
            rng.choice([None, 0.0, 2.5, 11.0]) for _ in range(rng.choice([24, 24, 5]))
        ]
        return rng.choice([values, values, None])

    measures = ("temperature_c", "precipitation_mm", "wind_kmh")
    return [
        {"day_utc": date(2025, 3, day)}
        | {name: make_hourly_values() for name in measures}
        for day in range(9, 28)
    ]
