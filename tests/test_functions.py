"""Tests for the column functions, run in a session time zone with a large UTC offset."""

from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from flowlake.functions import temporal
from flowlake.functions.columns import normalise_name, ratio, rounded_ratio
from flowlake.functions.geo import haversine_km
from tests.support.tables import make_df


@pytest.fixture
def evaluate(spark):
    def evaluate_column(column, schema, *rows):
        return [row[0] for row in make_df(spark, schema, rows).select(column).collect()]

    return evaluate_column


def test_ambiguous_and_nonexistent_dst_times_resolve_to_standard_time(evaluate):
    expected = {
        datetime(2024, 7, 1, 12): datetime(2024, 7, 1, 16),
        datetime(2024, 11, 3, 1, 30): datetime(2024, 11, 3, 6, 30),
        datetime(2025, 3, 9, 2, 30): datetime(2025, 3, 9, 7, 30),
        None: None,
    }
    assert evaluate(temporal.to_utc("t"), "t timestamp_ntz", *zip(expected)) == list(
        expected.values()
    )


@pytest.mark.parametrize("zone", ["America/New_York", "Europe/Berlin"])
def test_time_zone_conversions_match_zoneinfo_for_full_year(evaluate, zone):
    timestamps = [
        datetime(2024, 6, 1) + timedelta(minutes=30 * n, microseconds=-(n % 3))
        for n in range(17_520)
    ]
    offsets = [
        [ts.replace(tzinfo=ZoneInfo(zone), fold=fold).utcoffset() for fold in (0, 1)]
        for ts in timestamps
    ]
    expected_utc = [
        ts - min(fold_offsets)
        for ts, fold_offsets in zip(timestamps, offsets, strict=True)
    ]
    assert (
        evaluate(temporal.to_utc("t", zone), "t timestamp_ntz", *zip(timestamps))
        == expected_utc
    )
    expected_local = [
        ZoneInfo(zone).fromutc(ts.replace(tzinfo=ZoneInfo(zone))).replace(tzinfo=None)
        for ts in timestamps
    ]
    assert (
        evaluate(temporal.to_local("t", zone), "t timestamp_ntz", *zip(timestamps))
        == expected_local
    )


def test_seconds_between_truncates_timestamps_before_subtracting(evaluate):
    start = datetime(2025, 1, 1, 0, 0, 0, 900_000)
    end = datetime(2025, 1, 1, 0, 0, 1, 200_000)
    across_epoch = datetime(1969, 12, 31, 23, 59, 59, 900_000), datetime(1970, 1, 1)
    pairs = (start, end), (end, start), across_epoch, (None, end)
    seconds = evaluate(
        temporal.seconds_between("a", "b"), "a timestamp_ntz, b timestamp_ntz", *pairs
    )
    assert seconds == [1, -1, 1, None]


def test_out_of_range_epoch_seconds_return_null(evaluate):
    seconds = [
        temporal.MIN_EPOCH_SECONDS - 1,
        temporal.MIN_EPOCH_SECONDS,
        0,
        temporal.MAX_EPOCH_SECONDS,
        2**63 - 1,
    ]
    timestamps = evaluate(temporal.from_epoch_seconds("s"), "s bigint", *zip(seconds))
    assert timestamps == [
        None,
        datetime.min,
        datetime(1970, 1, 1),
        datetime(9999, 12, 31, 23, 59, 59),
        None,
    ]


def test_date_parts_in_session_time_zone_dst_gap(evaluate):
    extractors = [
        temporal.hour_start,
        temporal.date_key,
        temporal.time_key,
        temporal.day_of_week,
    ]
    actual = evaluate(
        F.struct(*(extract("t") for extract in extractors)),
        "t timestamp_ntz",
        (datetime(2024, 10, 6, 2, 15),),
    )
    assert actual == [(datetime(2024, 10, 6, 2), 20241006, 2, 0)]


def test_haversine(evaluate):
    points = (0, 0, 1, 0), (0, 179.5, 0, -179.5), (0, 0, 0, 180), (1, 2, None, 4)
    distances = evaluate(
        haversine_km(*"abcd"), "a double, b double, c double, d double", *points
    )
    assert distances == pytest.approx([111.19493, 111.19493, 20015.0868, None])


def test_ratios(evaluate):
    inputs = "part bigint, whole bigint", (1, 32), (29, 20_000), (1, 0)
    assert evaluate(rounded_ratio("part", "whole", 4), *inputs) == [
        0.0313,
        0.0015,
        None,
    ]
    assert evaluate(ratio("part", "whole"), *inputs, (1, -1)) == [
        0.03125,
        0.00145,
        None,
        None,
    ]


def test_normalise_name_preserves_accents(evaluate):
    assert evaluate(normalise_name("n"), "n string", (" Élm St. & 1st_",), ("--",)) == [
        "élmst1st",
        "",
    ]
