"""Test truck tour reconstruction against known tours and feasibility constraints."""

from collections import defaultdict
from datetime import datetime, timedelta
from itertools import pairwise

import pytest

from flowlake.plans.tours import TruckAssumptions, truck_tours
from flowlake.queries import operations
from tests.support.tables import assert_has_rows, make_df, collect_rows, run_statement

VISIT_SCHEMA = (
    "station_id string, from_utc timestamp_ntz, to_utc timestamp_ntz, unexplained_delta bigint, "
    "kind string"
)
STATION_SCHEMA = "station_id string, lat double, lng double, is_current boolean"


def collect_tours(stops_df):
    tours = defaultdict(list)
    for stop in sorted(collect_rows(stops_df), key=lambda stop: stop["stop"]):
        tours[stop["tour_id"]].append(stop)
    return list(tours.values())


def test_concurrent_trucks_get_separate_tours(spark):
    def make_visit(station_id, minute, delta):
        observed_at = datetime(2025, 3, 22, 14) + timedelta(minutes=minute)
        return (
            station_id,
            observed_at - timedelta(minutes=4),
            observed_at,
            delta,
            "pickup" if delta < 0 else "delivery",
        )

    stations = [
        (f"{side}{n}", 40 + n * 0.005, lng, True)
        for side, lng in (("w", -74.02), ("e", -74.0))
        for n in range(3)
    ]
    visits = [
        make_visit("w0", 0, -12),
        make_visit("w1", 12, 5),
        make_visit("w2", 25, 7),
        make_visit("w0", 200, 6),
    ]
    visits += [
        make_visit("e2", 1, 5),
        make_visit("e1", 13, -8),
        make_visit("e0", 24, 6),
        make_visit("unlisted", 5, -5),
    ]
    tours = collect_tours(
        truck_tours(
            make_df(spark, VISIT_SCHEMA, visits),
            make_df(spark, STATION_SCHEMA, stations),
        )
    )
    truck_loads = [
        [(stop["station_id"], stop["bikes_on_board"]) for stop in tour]
        for tour in tours
    ]
    assert sorted(truck_loads) == [
        [("e2", 0), ("e1", 8), ("e0", 2)],
        [("unlisted", 5)],
        [("w0", 0)],
        [("w0", 12), ("w1", 7), ("w2", 0)],
    ]


@pytest.mark.parametrize("crowd", [11, 1_000])
def test_stations_with_identical_coordinates_are_linked_into_tours(spark, crowd):
    noon = datetime(2025, 3, 22, 12)
    visits = []
    stations = []
    for kind, delta, minute, lat in (
        ("pickup", -6, 0, 40.0),
        ("delivery", 6, 12, 40.005),
    ):
        observed_at = noon + timedelta(minutes=minute)
        for station_id in (f"{kind}{n:04d}" for n in range(crowd)):
            stations.append((station_id, lat, -74.0, True))
            visits.append(
                (
                    station_id,
                    observed_at - timedelta(minutes=4),
                    observed_at,
                    delta,
                    kind,
                )
            )
    tours = collect_tours(
        truck_tours(
            make_df(spark, VISIT_SCHEMA, visits),
            make_df(spark, STATION_SCHEMA, stations),
        )
    )
    actual = sorted([stop["station_id"] for stop in tour] for tour in tours)
    assert actual == [[f"pickup{n:04d}", f"delivery{n:04d}"] for n in range(crowd)]


def test_each_visit_maps_to_one_feasible_stop(spark, data_dir):
    stops_df = operations.truck_tour_reconstruction(spark, data_dir)
    assumptions = TruckAssumptions()
    assert_has_rows(
        stops_df.select("station_id", "to_utc", "kind"),
        run_statement(data_dir, "inferred_rebalancing"),
    )
    for tour in collect_tours(stops_df):
        assert [stop["stop"] for stop in tour] == list(
            range(1, tour[0]["tour_stops"] + 1)
        )
        assert min(stop["bikes_on_board"] for stop in tour) >= 0
        for prev_stop, next_stop in pairwise(tour):
            assert (
                timedelta()
                < next_stop["to_utc"] - prev_stop["to_utc"]
                <= timedelta(minutes=assumptions.max_leg_minutes)
            )
            assert next_stop["leg_km"] <= assumptions.max_leg_km
            assert next_stop["service_date"] == prev_stop["service_date"]
