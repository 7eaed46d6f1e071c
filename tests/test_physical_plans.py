"""Test the physical plan properties needed to scale on a large cluster."""

import re
from contextlib import contextmanager

import pytest

from flowlake.lake.files import Folder
from flowlake.lake.key_index import KeyIndex
from flowlake.operators.joins import null_safe_join
from flowlake.queries import monitoring, operations, ridership, star_schema
from flowlake.queries.data import DataLoader


@pytest.fixture
def plan_of(capsys):
    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@contextmanager
def configured(spark, settings):
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


@pytest.mark.parametrize(
    "query", [star_schema.stg_trips, star_schema.stg_station_status]
)
def test_partial_deduplication_precedes_single_shuffle(spark, awkward, plan_of, query):
    _, before_shuffle = plan_of(query(spark, awkward)).split("Exchange")
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)


def test_report_scan_prunes_unused_columns(spark, awkward, plan_of):
    scan_match = re.search(
        r"FileScan parquet \[(.*?)\]", plan_of(ridership.peak_hours(spark, awkward))
    )
    assert (
        re.sub(r"#\d+", "", scan_match[1])
        == "ride_id,rideable_type,started_at,_ingested_at"
    )


def test_subtotals_scan_trips_once(spark, awkward, plan_of):
    assert plan_of(ridership.usage_by_type(spark, awkward)).count("FileScan") == 1


def test_stations_are_broadcast_only_below_threshold(spark, awkward, plan_of):
    loader = DataLoader(spark, awkward)
    assert plan_of(loader.trip_fact(loader.stations())).count("BroadcastHashJoin") == 2
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert "Broadcast" not in plan_of(loader.trip_fact(loader.stations()))


def test_key_lookup_does_not_shuffle_bucketed_index(spark, tmp_path, plan_of):
    index = KeyIndex(spark, Folder(spark, str(tmp_path)))
    index.add(
        spark.range(1_000).selectExpr("id AS key_hash", "string(id DIV 100)"),
        1,
        anew=True,
    )
    with (
        configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        index.matches(spark.range(250, 350).toDF("key_hash")) as matches_df,
    ):
        assert sorted(matches_df.collect()) == [("2",), ("3",)]
        index_plan = re.search(r"Join.*?FileScan.*?\n", plan_of(matches_df), re.DOTALL)[
            0
        ]
    assert "Bucketed: true" in index_plan and "Exchange" not in index_plan


def test_skewed_partition_is_split_when_lookup_is_too_large_to_broadcast(
    spark, plan_of
):
    trips = spark.range(200_000).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS code", "md5(string(id))"
    )
    stations = spark.range(2000).selectExpr("id % 1000 AS code").groupBy("code").count()
    skew_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with configured(spark, skew_settings):
        assert "skew=true" in plan_of(null_safe_join(trips, stations, ["code"]))
        assert "skew=true" not in plan_of(trips.join(stations, "code", "left"))


@pytest.mark.parametrize(
    "query",
    [
        operations.inferred_rebalancing,
        operations.station_occupancy_daily,
        operations.station_stockout_episodes,
        ridership.bike_event_balance,
        monitoring.check_failure_incidents,
        star_schema.trip_station_versions,
    ],
)
def test_sequence_queries_avoid_nested_loop_joins_and_whole_key_windows(
    spark, awkward, plan_of, query
):
    plan = plan_of(query(spark, awkward))
    assert not re.search("NestedLoop|Cartesian|Python|SinglePartition", plan)
    order_columns = re.findall(r"windowspecdefinition\(\w+#\d+, (\w+)#\d+L? ASC", plan)
    # Windows partitioned by a single column may only sort a station's loads or a key's ranges.
    assert set(order_columns) <= {"valid_from", "since", "_range"}
