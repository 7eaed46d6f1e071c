"""Test the generic operators against brute force, on inputs that span slice and tile boundaries."""

from datetime import datetime, timedelta
from itertools import accumulate, pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowlake.operators.change_filter import filter_changed_entries
from flowlake.operators.components import with_chain_heads
from flowlake.operators.dedupe import deduplicate_by_key
from flowlake.operators.mutual_best import Side, match_tile
from flowlake.operators.nearest_pairs import nearest_pairs, make_distance_cost
from flowlake.operators.percentiles import summarize_distribution
from flowlake.operators.random_walk import random_walk_distribution
from flowlake.operators.sequences import find_state_runs, with_running_total
from flowlake.operators.spatial import join_within_radius
from flowlake.plans.rebalancing import transfer_pairs
from flowlake.plans.stations import rebalancing_zones
from tests.support import plain
from tests.support.tables import (
    assert_has_rows,
    assert_same_rows,
    make_df,
    collect_rows,
)

MIDNIGHT = datetime(2025, 1, 1)
STATION_SCHEMA = (
    "station_id string, lat double, lng double, capacity bigint, is_current boolean"
)
ADVICE_SCHEMA = """station_id string, run_at timestamp_ntz, action string, bikes_available bigint,
    expected_demand double, capacity bigint"""
ENTRY_SCHEMA = (
    "station_id string, fetched_at timestamp_ntz, poll_id bigint, entry_index int, "
    "last_reported bigint"
)

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def make_stations(points):
    ids = Random(0).sample(range(len(points)), len(points))
    return [
        {
            "station_id": f"s{number}",
            "lat": lat,
            "lng": lng,
            "capacity": 20,
            "is_current": True,
        }
        for number, (lat, lng) in zip(ids, points, strict=True)
    ]


def generate_points(random, count):
    """Generate points near a pole, across the date line and in a city, plus some invalid ones."""
    polar = [
        (90 - random.random() * 0.02, random.uniform(-180, 180)) for _ in range(count)
    ]
    date_line = [
        (
            random.random() * 0.02,
            random.choice([1, -1]) * (180 - random.random() * 0.02),
        )
        for _ in range(count)
    ]
    city = [
        (40.7 + random.random() * 0.03, -74 + random.random() * 0.03)
        for _ in range(count)
    ]
    return [
        *polar,
        *date_line,
        *city,
        (None, 1.0),
        (91.0, 0.0),
        (40.7, 286.0),
        (float("nan"), 0.0),
    ]


def test_deduplicate_keeps_max_row_per_key(spark):
    # The keys (null, n) and (n, null) have the same hash.
    random = Random(0)
    keys = [(None, None)] * 100 + [
        key for n in range(100) for key in ((None, n), (n, None))
    ]
    rows = [
        (*random.choice(keys), random.randrange(3), random.randrange(99))
        for _ in range(300)
    ]
    max_by_key = {row[:2]: row for row in sorted(rows, key=lambda row: row[2:])}
    schema = "a int, b int, version int, value int"
    deduped_df = deduplicate_by_key(
        make_df(spark, schema, rows), ["a", "b"], ["version", "value"]
    )
    assert_same_rows(deduped_df, make_df(spark, schema, max_by_key.values()))


@pytest.mark.parametrize("slice_seconds", [None, 300])
def test_change_filter_handles_duplicate_stations_across_many_polls(
    spark, slice_seconds
):
    random = Random(1)
    initial_state = {"s0": 0, "s1": 1}
    entries, expected, state = [], [], dict(initial_state)
    for poll_id in range(300):
        fetched_at = MIDNIGHT + timedelta(minutes=poll_id // 2)
        poll_entries = [
            (f"s{random.randrange(4)}", fetched_at, poll_id, index, random.randrange(3))
            for index in range(random.randrange(20))
        ]
        changes = [entry for entry in poll_entries if state.get(entry[0]) != entry[-1]]
        state |= {entry[0]: entry[-1] for entry in changes}
        entries += poll_entries
        expected += changes
    state_df = make_df(
        spark, "station_id string, last_reported bigint", initial_state.items()
    )
    result = filter_changed_entries(
        make_df(spark, ENTRY_SCHEMA, entries), state_df, slice_seconds
    )
    assert_same_rows(result, make_df(spark, ENTRY_SCHEMA, expected))


@few_examples
@given(
    st.lists(
        st.tuples(
            st.sampled_from([1, 5, 9, 30]), st.sampled_from(["a", "a", "a", "b", None])
        ),
        min_size=20,
    )
)
def test_state_runs_are_merged_across_days(spark, steps):
    hour_offsets = accumulate(gap_hours for gap_hours, _ in steps)
    rows = [
        ("k", MIDNIGHT + timedelta(hours=h), state)
        for h, (_, state) in zip(hour_offsets, steps, strict=True)
    ]
    expected = []
    for key, timestamp, state in rows:
        run = expected[-1] if expected else {}
        if (
            run
            and run["state"] == state
            and timestamp - run["last_at"] <= timedelta(hours=9)
        ):
            run |= {"last_at": timestamp, "rows": run["rows"] + 1}
        else:
            run["next_at"] = timestamp
            expected.append(
                {
                    "key": key,
                    "state": state,
                    "first_at": timestamp,
                    "last_at": timestamp,
                    "rows": 1,
                    "next_at": None,
                }
            )
    events_df = make_df(spark, "key string, at timestamp_ntz, state string", rows)
    assert_same_rows(
        find_state_runs(events_df, "key", "at", "state", max_gap_seconds=9 * 3600),
        expected,
    )


@few_examples
@given(
    st.lists(st.integers(-5, 5) | st.integers(-(10**9), 10**9), min_size=1),
    st.floats(0, 1),
)
def test_percentile_uses_linear_interpolation(spark, values, quantile):
    df = make_df(spark, "v bigint", zip([*values, None]))
    stats = summarize_distribution(df, [], "v", quantile).first()
    assert stats.percentile == pytest.approx(np.quantile(values, quantile), abs=1e-5)
    assert (stats.rows, stats.minimum, stats.maximum) == (
        len(values) + 1,
        min(values),
        max(values),
    )


@pytest.mark.parametrize("quantile", [0.0, 0.31, 0.95, 1.0])
def test_percentile_of_values_within_and_across_buckets(spark, quantile):
    random = Random(4)
    centres = [-(10**9), -3, 0, 70, 10**7]
    values = [
        random.choice(centres) + random.randrange(-400, 400) / 60 for _ in range(2000)
    ]
    stats_df = summarize_distribution(
        make_df(spark, "v double", zip([*values, None])), [], "v", quantile
    )
    assert stats_df.first().percentile == pytest.approx(
        np.quantile(values, quantile), abs=1e-6
    )


def test_every_node_is_assigned_its_chain_head(spark):
    node_ids = iter(Random(5).sample(range(1000), 1000))
    chains = [
        [next(node_ids) for _ in range(length)] for length in (1, 2, 3, 4, 5, 28, 500)
    ]
    edges = [edge for chain in chains for edge in pairwise(chain)]
    expected = [{"id": node, "head": chain[0]} for chain in chains for node in chain]
    nodes_df = make_df(spark, "id int", [(row["id"],) for row in expected])
    result = with_chain_heads(
        nodes_df, "id", make_df(spark, "source int, target int", edges)
    )
    assert_same_rows(result, expected)


def test_running_total_handles_skewed_key(spark):
    random, totals = Random(2), {}
    rows = [
        (random.choice(["hot"] * 8 + ["cold", None]), n, random.randrange(-3, 4))
        for n in range(3000)
    ]
    expected = []
    for key, position, value in rows:
        totals[key] = totals.get(key, 0) + value
        expected.append(
            {"key": key, "place": position, "value": value, "total": totals[key]}
        )
    events_df = make_df(spark, "key string, place int, value int", rows)
    assert_same_rows(
        with_running_total(events_df, "key", ["place"], "value", "total"), expected
    )


def test_radius_join_finds_all_pairs_including_pole_and_date_line(spark):
    stations = make_stations(generate_points(Random(3), 40))
    valid_stations = list(filter(plain.is_located, stations))
    expected = [
        {"station_id": left["station_id"], "other": right["station_id"]}
        for left in valid_stations
        for right in valid_stations
        if plain.distance_km(left, right) <= 0.7
    ]
    left_df = make_df(spark, STATION_SCHEMA, stations)
    right_df = left_df.selectExpr(
        "station_id AS other", "lat AS to_lat", "lng AS to_lng"
    )
    pairs = join_within_radius(
        left_df, ("lat", "lng"), right_df, ("to_lat", "to_lng"), 0.7
    )
    assert_same_rows(pairs.select("station_id", "other"), expected)


def test_zones_stay_connected_across_many_tiles(spark):
    chain = [(-2 + step * 0.0035 + (step > 700) * 0.001, 10.0) for step in range(1100)]
    stations = make_stations(
        [*chain, *generate_points(Random(4), 50), *[(0.0, 0.0)] * 100]
    )
    assert_same_rows(
        rebalancing_zones(make_df(spark, STATION_SCHEMA, stations)),
        plain.compute_zones(stations),
    )


def make_advice(stations, action_fns):
    random = Random(5)
    return [
        station
        | {
            "run_at": MIDNIGHT + timedelta(hours=run),
            "action": action_fn(index, random),
        }
        | {"bikes_available": random.randrange(21), "expected_demand": random.random()}
        for run, action_fn in enumerate(action_fns)
        for index, station in enumerate(stations)
    ]


def alternating(place, _):
    return ["REMOVE_BIKES", "REDISTRIBUTE_BIKES"][place % 2]


def at_random(_, random):
    return random.choice(["REMOVE_BIKES", "REMOVE_BIKES", "REDISTRIBUTE_BIKES", "NONE"])


def test_transfers_are_exact_for_long_dependency_chain(spark):
    # Increasing gaps make each match depend on the previous one, over hundreds of kilometres.
    line = [
        (lat, 10.0) for lat in accumulate(0.009 + step * 0.00002 for step in range(400))
    ]
    stations = make_stations([*line, *generate_points(Random(6), 40)])
    advice = make_advice(stations, [alternating, at_random])
    pairs = transfer_pairs(
        make_df(spark, ADVICE_SCHEMA, advice), make_df(spark, STATION_SCHEMA, stations)
    )
    assert_has_rows(pairs, plain.plan_transfers(advice, stations))


def test_transfers_are_exact_for_colocated_stations(spark):
    # Force distance ties: some locations are under 0.5 m apart, others equidistant from a third.
    random = Random(7)
    locations = [
        (0.0, 0.0),
        (0.000001, 0.0),
        (0.0, 0.005),
        (0.0, -0.005),
        (0.005, 0.0),
        (0.02, 0.0),
        (0.03, 0.0),
    ]
    stations = make_stations(
        [random.choice([locations[0], *locations]) for _ in range(1000)]
    )

    def choose_action_by_location(place, random):
        is_central = (stations[place]["lat"], stations[place]["lng"]) in locations[:2]
        return (
            "REMOVE_BIKES"
            if is_central != (random.random() < 0.1)
            else "REDISTRIBUTE_BIKES"
        )

    advice = make_advice(stations, [alternating, at_random, choose_action_by_location])
    pairs = transfer_pairs(
        make_df(spark, ADVICE_SCHEMA, advice), make_df(spark, STATION_SCHEMA, stations)
    )
    assert_has_rows(pairs, plain.plan_transfers(advice, stations))


def test_colocated_points_are_matched_without_cross_join(spark):
    # A cross join would produce 2.5 billion pairs.
    points_df = spark.range(100_000).selectExpr(
        "1 AS run", "id", "id % 2 = 0 AS is_source", "0D AS lat", "0D AS lng"
    )
    pairs = nearest_pairs(points_df, "run", max_metres=0)
    assert pairs.groupBy(pairs.target.id - pairs.source.id).count().collect() == [
        (1, 50_000)
    ]


def test_transfers_are_exact_between_two_dense_clusters(spark):
    random = Random(8)
    stations = make_stations(
        [
            (40 + random.random() / 500 + n % 2 / 100, random.random() / 500)
            for n in range(700)
        ]
    )
    advice = make_advice(stations, [alternating])
    pairs = transfer_pairs(
        make_df(spark, ADVICE_SCHEMA, advice), make_df(spark, STATION_SCHEMA, stations)
    )
    assert_has_rows(pairs, plain.plan_transfers(advice, stations))


@pytest.mark.parametrize("seed", range(4))
def test_match_tile_equals_greedy_matching_with_many_ties(seed):
    random = np.random.default_rng(seed)
    sources, targets = (
        random.integers(0, 2 + seed, (3, size)) / 100 for size in (400, 300)
    )
    metres = np.floor(
        np.linalg.norm(sources[:, :, None] - targets[:, None], axis=0) * 1000 + 0.5
    )
    expected = {}
    for source, target in zip(
        *np.unravel_index(metres.argsort(None, "stable"), metres.shape)
    ):
        if metres[source, target] <= 20 and source not in expected:
            if target not in expected.values():
                expected[source] = target
    sides = (Side(sources, []), Side(targets, []))
    borders = (np.full(400, 9), np.full(300, 9))
    pairs, unresolved = match_tile(sides, borders, make_distance_cost(20))
    assert {source: target for source, target, _ in pairs} == expected
    assert unresolved == [[], []]


def test_matching_two_dense_clusters_is_subquadratic():
    def count_cost_evaluations(size):
        batch_sizes = []

        def counting_cost_fn(km, *boxes):
            batch_sizes.append(km.size)
            return make_distance_cost(2_000)(km, *boxes)

        clusters = np.random.default_rng(0).random((2, 3, size)) * [[0.2], [0.2], [0]]
        clusters[1, 0] += 1
        sides = [Side(cluster, []) for cluster in clusters]
        pairs, _ = match_tile(sides, np.full((2, size), 9), counting_cost_fn)
        assert len(pairs) == size
        return sum(batch_sizes)

    # With 4x the points there are 16x the pairs, but each lookup costs only 2x as much.
    assert count_cost_evaluations(4_800) < 8 * count_cost_evaluations(1_200)


def test_random_walk_is_the_same_with_and_without_hub_handling(spark):
    # Node 0 is a hub, and the odd nodes are dangling (no outgoing edges).
    routes = [(0, node, node) for node in range(1, 9)] + [
        (node, 0, 1) for node in (2, 4, 6, 8)
    ]
    edges_df = make_df(spark, "source int, target int, weight bigint", routes)
    shares = collect_rows(random_walk_distribution(edges_df, steps=6, damping=0.85))
    assert sum(row["share"] for row in shares) == pytest.approx(1)
    assert_same_rows(
        random_walk_distribution(edges_df, steps=6, damping=0.85, hub_edges=4), shares
    )
