"""Tests that jobs writing full tables shuffle only keys and rows with conflicting keys."""

import io
import zipfile
from datetime import date, datetime

import pytest

from flowlake.jobs.trip_refresh import refresh_trip_fact, reset_watermarks
from flowlake.lake.scratch import ScratchDir
from flowlake.operators import sieve
from flowlake.operators.dedupe import deduplicate_by_key
from flowlake.operators.differences import find_changed_keys, diff_rows
from flowlake.plans.facts import fct_trip
from flowlake.plans.silver import stg_trips
from flowlake.plans.stations import station_codes
from flowlake.queries import ingestion, star_schema
from flowlake.queries.data import DataLoader
from flowlake.schemas import BUCKET_LISTINGS, INPUT_TABLES, TRIP_ARCHIVES, TRIP_FIELDS
from tests.support.tables import assert_same_rows, make_df
from tests.support.traffic import (
    generate_readings,
    generate_trips,
    measure_shuffle_ratio,
)


def make_data(spark, data_dir, **tables):
    for name, schema in INPUT_TABLES.items():
        tables.get(name, make_df(spark, schema, [])).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return DataLoader(spark, str(data_dir))


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return make_data(
        spark, tmp_path_factory.mktemp("many"), bronze_trips=generate_trips(spark)
    )


def measure_query_shuffle_ratio(query, data, table_name="bronze_trips"):
    return measure_shuffle_ratio(
        data.read(table_name), lambda: query(data.spark, data.folder).count()
    )


def test_replay_shuffles_less_than_input_size(data):
    assert measure_query_shuffle_ratio(ingestion.landing_replay, data) < 1


@pytest.mark.parametrize("blocks", [1, sieve.BLOCKS])
def test_deduplication_is_independent_of_bloom_filter_saturation(
    spark, monkeypatch, blocks
):
    monkeypatch.setattr(sieve, "BLOCKS", blocks)
    df = spark.range(1_000).selectExpr(
        "nullif(id % 900, 7) AS key", "nullif(id % 7, 3) AS value"
    )
    df = df.union(df.where("key = 500"))
    with ScratchDir(spark) as scratch:
        deduplicated_df = deduplicate_by_key(df, ["key"], ["value"], scratch)
        assert_same_rows(
            deduplicated_df, df.groupBy("key").max("value").toDF("key", "value")
        )


def test_diff_detects_moved_rows_swapped_nulls_and_duplicates(spark):
    day1, day2, day3, day4 = (date(2025, 1, day) for day in (1, 2, 3, 4))
    common_rows = [("same", day1, 1, 1), (None, None, 1, 1)]
    old = [
        *common_rows,
        ("moved", day2, 1, 1),
        ("swapped", day4, None, 1),
        ("gone", day4, 1, 1),
    ]
    new = [
        *common_rows,
        ("moved", day3, 1, 1),
        ("swapped", day4, 1, None),
        (None, None, 1, 1),
    ]
    old, new = (
        make_df(spark, "key string, day date, a int, b int", rows)
        for rows in (old, new)
    )
    unmatched = diff_rows(old, new, ["key"]).collect()
    assert {key for key, is_new in unmatched if is_new} == {"moved", "swapped", None}
    assert {key for key, is_new in unmatched if not is_new} == {
        "moved",
        "swapped",
        "gone",
    }
    changed_days = {day for (day,) in find_changed_keys(old, new, ["day"]).collect()}
    assert changed_days == {day2, day3, day4, None}


def test_merge_with_saturated_bloom_filter_does_not_duplicate_or_drop_rides(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(sieve, "BLOCKS", 1)
    trips = stg_trips(generate_trips(spark))
    codes = station_codes(warehouse.read("dim_station"))
    for condition in ("ride_id > '01'", "ride_id < 'ff'"):
        silver = warehouse.store("stg_trips", trips.where(condition))
        reset_watermarks(warehouse)
        refresh_trip_fact(warehouse)
    assert_same_rows(warehouse.read("fct_trip"), fct_trip(silver, codes))


def test_large_tasks_write_in_chunks_without_shuffle(spark, warehouse, monkeypatch):
    monkeypatch.setattr("flowlake.lake.table.MAX_ROWS_PER_TASK", 8_000)
    bronze = warehouse.table("trips")
    trips = generate_trips(spark)
    assert measure_shuffle_ratio(trips, lambda: bronze.copy_from(trips)) < 0.01
    assert len(bronze.read().inputFiles()) == 6
    assert_same_rows(bronze.read(), trips)


def test_merge_into_external_files_copies_them_once(data):
    bronze = data.warehouse("bronze_trips").table("trips")
    trips = data.read("bronze_trips")
    bronze.merge(
        trips.where("_source_file = 'file-1' AND ride_id < '8'"), ["_source_file"]
    )
    assert not bronze.unused_folders()
    assert_same_rows(
        bronze.read(), trips.where("_source_file != 'file-1' OR ride_id < '8'")
    )


def test_unclustered_input_is_written_to_few_files(spark, warehouse):
    silver = warehouse.table("stg_trips")
    trips = generate_trips(spark)
    assert not silver.is_scattered(trips)
    silver.copy_from(trips.repartition(50))
    assert len(silver.read().inputFiles()) <= 4


def test_two_gated_builds_shuffle_less_than_input_size(data):
    assert measure_query_shuffle_ratio(star_schema.warehouse_gated_build, data) < 1


def test_gated_build_shuffles_readings_only_for_gap_detection(spark, tmp_path):
    data = make_data(spark, tmp_path, bronze_station_status=generate_readings(spark))
    assert (
        measure_query_shuffle_ratio(
            star_schema.warehouse_gated_build, data, "bronze_station_status"
        )
        / 2
        < 2
    )


def test_monthly_run_shuffles_new_trips_only_for_parsing(spark, tmp_path):
    # Build a synthetic archive and a matching bucket listing.
    key = "202501-bikeshare-tripdata.zip"
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        trips_pdf = generate_trips(spark).select(*TRIP_FIELDS).toArrow().to_pandas()
        archive.writestr("trips.csv", trips_pdf.to_csv(index=False))
    entry_xml = (
        f"<Key>{key}</Key><ETag>one</ETag><Size>{len(zip_buffer.getvalue())}</Size>"
    )
    listing_xml = (
        f"<ListBucketResult><Contents>{entry_xml}</Contents></ListBucketResult>"
    )
    data = make_data(
        spark,
        tmp_path,
        trip_archives=make_df(
            spark, TRIP_ARCHIVES, [(key, "one", zip_buffer.getvalue())]
        ),
        bucket_listings=make_df(
            spark, BUCKET_LISTINGS, [(1, datetime(2025, 3, 5), listing_xml)]
        ),
    )

    def run_monthly_load():
        assert ingestion.trips_monthly_run(spark, data.folder).count() == 39_900

    assert measure_shuffle_ratio(generate_trips(spark), run_monthly_load) < 2


def test_monthly_merges_avoid_shuffling_new_and_existing_trips(data):
    assert measure_query_shuffle_ratio(star_schema.fct_trip_merge, data) < 0.5


def test_write_and_clustering_shuffle_trips_once(data):
    assert measure_query_shuffle_ratio(star_schema.fact_compaction, data) < 1
