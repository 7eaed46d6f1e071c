"""Test edge cases of the raw source readers that the full-table comparisons don't isolate.

The malformed archives, pages and payloads are synthetic.
"""

import csv
import json
import os
from datetime import datetime
from random import Random
from urllib.parse import quote

import pytest

from flowlake.lake.scratch import ScratchDir
from flowlake.plans.audits import landing_audit
from flowlake.schemas import (
    BUCKET_LISTINGS,
    FEED_DISCOVERY,
    INFORMATION_POLLS,
    INGESTION_MANIFEST,
    STATUS_POLLS,
    TRIP_ARCHIVES,
)
from flowlake.sources import archives, feeds, listing
from flowlake.sources.inputs import read_input, stream_input
from flowlake.sources.messages import validate_messages
from flowlake.sources.unzip import BLOCK_RECORDS
from flowlake.streaming.publish import publish_changes
from tests.support.awkward import (
    WEEK_START,
    WEEK_START_EPOCH,
    make_csv,
    make_listing_page,
    make_zip,
)
from tests.support.tables import assert_has_rows, make_df


def parse_test_archives(spark, **csv_by_key):
    rows = [
        (key, "etag", make_zip({"trips.csv": text})) for key, text in csv_by_key.items()
    ]
    return archives.parse_archives(make_df(spark, TRIP_ARCHIVES, rows))


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_arbitrary_text_round_trips_through_multi_block_archive(spark, quoting):
    random = Random(0)

    def generate_text():
        return "".join(random.choices(',,""\n\r \t\\#\'aé𝒳0.', k=random.randrange(6)))

    trips = [
        {
            "ride_id": generate_text(),
            "end_station_name": generate_text(),
            "member_casual": generate_text(),
            "end_lat": float(n),
        }
        for n in range(2 * BLOCK_RECORDS)
    ]
    records = archives.get_loadable_records(
        parse_test_archives(spark, big=make_csv(trips, quoting=quoting))
    )
    assert_has_rows(records.select(*trips[0]), trips)


def test_bad_record_in_last_block_rejects_whole_archive(spark):
    valid_csv = make_csv([{"ride_id": "r"}] * (BLOCK_RECORDS + 1))
    parsed_df = parse_test_archives(
        spark,
        sound=valid_csv,
        spoiled=valid_csv + "short,line\r\n",
        wide=valid_csv + "," * 30_000,
    )
    assert dict(
        archives.validate_archives(parsed_df)
        .select("source_key", "row_count")
        .collect()
    ) == {
        "sound": BLOCK_RECORDS + 1,
        "spoiled": None,
        "wide": None,
    }
    assert archives.get_loadable_records(parsed_df).count() == BLOCK_RECORDS + 1


def test_unclosed_quote_is_bad_row_at_any_length(spark):
    def make_truncated_csv(station_name):
        trip = {"start_station_name": station_name, "member_casual": "member"}
        return make_csv([trip], quoting=csv.QUOTE_ALL).rstrip().removesuffix('"')

    parsed_df = parse_test_archives(
        spark, short=make_truncated_csv("a"), long=make_truncated_csv("a" * 1_100)
    )
    assert [row.verdict for row in archives.validate_archives(parsed_df).collect()] == [
        "bad_row"
    ] * 2


def write_file_with_mtime(path, content: bytes, seconds=0):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    os.utime(path, (WEEK_START_EPOCH + seconds,) * 2)


def test_reads_zip_files_in_directory_as_archives(spark, tmp_path):
    write_file_with_mtime(
        tmp_path / "trip_archives/202501-city.zip",
        make_zip({"a.csv": make_csv([{"ride_id": "r"}])}),
    )
    write_file_with_mtime(tmp_path / "trip_archives/index.html", b"no archive")
    files = read_input(spark, str(tmp_path), "trip_archives")
    parsed_df = archives.parse_archives(files)
    assert archives.validate_archives(parsed_df).collect() == [
        ("202501-city.zip", "ok", 1, 1)
    ]
    entry = {
        "source_key": "202501-city.zip",
        "etag": "e",
        "size_bytes": len(files.first().content),
    }
    assert (
        landing_audit(files, make_df(spark, INGESTION_MANIFEST, [entry]))
        .first()
        .finding
        == "ok"
    )


def test_reads_downloaded_documents_as_tables(spark, tmp_path):
    url = "https://feeds.example/en/station information.json?key=a+b"
    write_file_with_mtime(
        tmp_path / "information_polls" / quote(url, safe="") / "1.json", b"{\n}"
    )
    polls = read_input(spark, str(tmp_path), "information_polls")
    assert polls.dtypes == list(INFORMATION_POLLS.items())
    assert polls.drop("poll_id").collect() == [(url, WEEK_START, "{\n}")]


def test_downloaded_polls_publish_new_stations_and_newer_or_older_timestamps(
    spark, warehouse, tmp_path
):
    for index, last_reported in enumerate([200, 200, 999, 200]):
        entries = [
            {"station_id": key, "last_reported": ts}
            for key, ts in (("a", 100), ("b", last_reported))
        ]
        body = json.dumps({"data": {"stations": entries}}, indent=1).encode()
        write_file_with_mtime(
            tmp_path / f"status_polls/city/{index}.json", body, seconds=120 * index
        )
    publish_changes(warehouse, stream_input(spark, str(tmp_path), "status_polls"))
    messages = warehouse.status_changes().read().orderBy("received_at", "entry_index")
    changes = messages.select("station_id", "last_reported").collect()
    assert changes == [("a", 100), ("b", 200), ("b", 999), ("b", 200)]


def test_custom_bucket_listing_resolves_files_and_logs_malformed_pages(spark, caplog):
    keys = [
        "202401-city.rides.zip",
        "JC-202401-city.rides.csv.zip",
        "2023-city.rides.zip",
        "202402-cityXrides.zip",
    ]
    bodies = [make_listing_page(*(f"<Key>{key}</Key>" for key in keys)), "<cut"]
    pages = make_df(
        spark,
        BUCKET_LISTINGS,
        [(n, datetime(2025, 1, 1), body) for n, body in enumerate(bodies)],
    )
    bucket = listing.TripBucket("https://rides.example/", "city.rides")
    files = listing.period_files(
        listing.get_listed_objects(pages, ScratchDir(spark)), bucket
    )
    assert dict(files.select("file_group", "source_url").collect()) == {
        "": bucket.url + keys[0],
        "JC": bucket.url + keys[1],
    }
    assert "1 malformed pages" in caplog.text


def test_feed_discovery_supports_non_default_language(spark):
    body = '{"data": {"pt-BR": {"feeds": [{"name": "station_status", "url": "u"}]}}}'
    urls = feeds.extract_feed_urls(
        make_df(spark, FEED_DISCOVERY, [{"body": body}]), language="pt-BR"
    )
    assert dict(urls.select("status", "url").collect()) == {
        "found": "u",
        "not_found": None,
    }


def test_key_with_null_value_counts_as_present(spark):
    expected_reasons = {
        '{"station_id": null, "last_reported": null}': None,
        '{"station_id": "a", "last_reported": 1, "extra": {"k": 1, "k": 2}}': None,
        '{"station_id": "a", "nested": {"last_reported": 1}}': "missing_key",
        '{"station_id": "a", "is_renting": "n/a"}': "missing_key",
        '{"station_id": 1.0, "last_reported": 1}': "bad_value",
        '{"station_id": "a", "last_reported": 1, "is_renting": {"k": 1, "k": 2}}': "bad_value",
        '[{"station_id": "a", "last_reported": 1}]': "not_json_object",
    }
    validated_df = validate_messages(
        make_df(spark, "payload string", zip(expected_reasons))
    )
    assert dict(validated_df.select("payload", "reason").collect()) == expected_reasons


def test_rejects_trailing_content_after_json_value(spark):
    entry = '{"station_id":"a","last_reported":1}'
    suffixes = [
        '],"x":[1',
        '],"complete":true} junk',
        "]}",
        ",{}",
        ',{"a":"',
        f'],"body":[{entry}',
    ]
    messages = make_df(
        spark, "payload string", [(entry + suffix,) for suffix in suffixes]
    )
    assert {row.reason for row in validate_messages(messages).collect()} == {
        "not_json_object"
    }
    bodies = [
        {"body": f'{{"data":{{"stations":[{entry}]}}}}{suffix}'}
        for suffix in [*suffixes, " "]
    ]
    assert feeds.parse_status_entries(make_df(spark, STATUS_POLLS, bodies)).count() == 1
    assert (
        feeds.parse_valid_station_lists(
            make_df(spark, INFORMATION_POLLS, bodies)
        ).count()
        == 1
    )


def test_double_encoded_entry_yields_null_fields(spark):
    entry = {"station_id": 'a"\\', "last_reported": 1}
    body = json.dumps({"data": {"stations": [json.dumps(entry), entry, 7]}})
    polls = make_df(spark, STATUS_POLLS, [{"body": body}])
    parsed_rows = (
        feeds.parse_status_entries(polls)
        .orderBy("entry_index")
        .select(*entry)
        .collect()
    )
    assert parsed_rows == [(None, None), tuple(entry.values()), (None, None)]
