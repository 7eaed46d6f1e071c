"""Tests that trained models beat their baselines on held-out days without leaking future data."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from flowlake.forecasting import trips
from flowlake.forecasting.clusters import cluster_usage_profiles
from flowlake.forecasting.history import (
    build_station_events,
    build_station_series,
    with_weather,
)
from flowlake.forecasting.stockout import predict_stockout_risk
from flowlake.functions.temporal import HOUR, timestamp_ntz_lit
from flowlake.queries import forecasts
from flowlake.queries.data import WEEK_START, DataLoader
from flowlake.schemas import WEATHER_DAYS
from tests.support.tables import (
    assert_has_rows,
    assert_same_rows,
    make_df,
    collect_rows,
    run_statement,
)


@pytest.fixture
def large(dataset):
    return dataset("sf0.1")


def table(result):
    return pd.DataFrame(collect_rows(result))


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors)))


def get_known_trip_ends(data_dir):
    return [
        row
        for row in run_statement(data_dir, "trip_ends")
        if row["station_id"] is not None and row["at_local"]
    ]


def test_net_flow_model_beats_zero_and_seasonal_baselines(spark, large):
    result = forecasts.net_flow_forecast(spark, large)
    seasonal_baseline = run_statement(large, "seasonal_naive_forecast")
    predictions = table(result)
    assert_has_rows(result.drop("predicted_net_flow"), seasonal_baseline)
    model_rmse = rmse(predictions.actual_net_flow - predictions.predicted_net_flow)
    assert (
        model_rmse
        < rmse(table(seasonal_baseline).abs_error)
        < rmse(predictions.actual_net_flow)
    )


def test_demand_model_beats_station_mean_baseline(spark, large):
    predictions = table(forecasts.station_demand_forecast(spark, large))
    events = table(get_known_trip_ends(large))
    departures = events[events.change < 0]
    train_events = events[events.at_local < WEEK_START]
    num_blocks = (WEEK_START - train_events.at_local.min().normalize()) / timedelta(
        hours=3
    )
    means = (
        departures[departures.at_local < WEEK_START].groupby("station_id").size()
        / num_blocks
    )
    counts = (
        departures.groupby(["station_id", departures.at_local.dt.floor("3h")])
        .size()
        .to_dict()
    )
    keys = zip(predictions.station_id, predictions.block_start, strict=True)
    assert list(predictions.actual_departures) == [counts.get(key, 0) for key in keys]
    assert len(predictions) == 80 * train_events.station_id.nunique()
    assert (predictions.predicted_departures >= 0).all()
    baseline_rmse = rmse(
        predictions.actual_departures - predictions.station_id.map(means).fillna(0)
    )
    assert (
        rmse(predictions.actual_departures - predictions.predicted_departures)
        < 0.5 * baseline_rmse
    )


def test_net_flow_forecast_is_robust_to_high_volume_balanced_station(spark, tmp_path):
    rng = np.random.default_rng(0)
    hours = pd.date_range("2025-02-15", "2025-04-01", freq="h")
    seasonality = np.sin(2 * np.pi * hours.hour / 24)
    rates = {
        f"s{n}": (4 + (-1) ** n * 3 * seasonality, 4 - (-1) ** n * 3 * seasonality)
        for n in range(60)
    }
    rates["hub"] = (5000 + 0 * seasonality, 5000 + 0 * seasonality)
    rows = [
        (station_id, hour, int(departures), int(arrivals))
        for station_id, station_rates in rates.items()
        for hour, departures, arrivals in zip(
            hours, *map(rng.poisson, station_rates), strict=True
        )
    ]
    events = make_df(
        spark, "station_id string, at timestamp_ntz, departures int, arrivals int", rows
    )
    inputs = events, make_df(spark, WEATHER_DAYS, []), forecasts.DEFAULT_TIME_SPLIT
    predictions = table(trips.net_flow_forecast(*inputs, str(tmp_path / "model")))
    errors = predictions.actual_net_flow - predictions.predicted_net_flow
    assert rmse(errors) < rmse(predictions.actual_net_flow)


def test_outlier_dates_add_bounded_rows_but_weights_cover_full_history(spark):
    timestamps = [datetime(1, 1, 1), datetime(1970, 1, 1), datetime(2025, 3, 20)]
    schema = "station_id string, at timestamp_ntz, departures int, arrivals int"
    events = make_df(spark, schema, [("s", ts, 1, 0) for ts in timestamps])
    series = table(
        build_station_series(events, "departures", forecasts.DEFAULT_TIME_SPLIT, HOUR)
    )
    assert len(series) == (16 + 16 + 12) * 24
    assert series.target.sum() == len(timestamps)
    assert series.repeats.sum() == (datetime(2025, 4, 1) - timestamps[0]) / timedelta(
        hours=1
    )


def test_stockout_risk_has_high_auc_on_held_out_hours(spark, large):
    labels = defaultdict(bool)
    for row in run_statement(large, "bike_counts"):
        hour = row["observed_at_utc"].replace(minute=0, second=0)
        labels[row["station_id"], hour] |= row["num_bikes_available"] <= 0
    expected = [
        {"station_id": station_id, "hour_utc": hour, "went_empty": went_empty}
        for (station_id, hour), went_empty in labels.items()
        if hour >= datetime(2025, 3, 27)
        and (station_id, hour - timedelta(hours=1)) in labels
    ]
    result = forecasts.stockout_risk(spark, large)
    assert_same_rows(result.drop("risk"), expected)
    scored = table(result)
    positives = scored.went_empty.sum()
    rank_sum = (
        scored.risk.rank()[scored.went_empty].sum() - positives * (positives + 1) / 2
    )
    assert scored.risk.between(0, 1).all()
    assert rank_sum / (positives * (len(scored) - positives)) > 0.9


@pytest.mark.parametrize("forecast", [trips.net_flow_forecast, trips.demand_forecast])
def test_future_trips_do_not_leak_into_forecast(spark, awkward, tmp_path, forecast):
    data = DataLoader(spark, awkward)
    cutoff = timestamp_ntz_lit(datetime(2025, 3, 22, 21))
    events = build_station_events(data.trips(), data.stations())
    perturbed_events = events.withColumn(
        "departures",
        F.col("departures") + F.when(F.col("at") >= cutoff, 50).otherwise(0),
    )

    def predict_until_cutoff(history, model_name):
        df = forecast(
            history,
            data.read("weather_days"),
            forecasts.DEFAULT_TIME_SPLIT,
            str(tmp_path / model_name),
        )
        station_col, time_col, _, prediction_col = df.columns
        return sorted(
            df.where(F.col(time_col) <= cutoff)
            .select(station_col, time_col, prediction_col)
            .collect()
        )

    predictions = predict_until_cutoff(events, "usual")
    assert predictions == predict_until_cutoff(perturbed_events, "surge")
    assert predictions and np.isfinite([row[2] for row in predictions]).all()
    assert PipelineModel.load(str(tmp_path / "usual")).stages[-1].getNumTrees > 1


def test_future_readings_do_not_leak_into_stockout_risk(spark, awkward, tmp_path):
    status = DataLoader(spark, awkward).status()
    cutoff = timestamp_ntz_lit(datetime(2025, 3, 27, 2))
    perturbed_bikes = F.when(F.col("observed_at_utc") >= cutoff, 0).otherwise(
        1
    ) * F.col("num_bikes_available")
    original_risk, perturbed_risk = (
        predict_stockout_risk(
            df, datetime(2025, 3, 27), str(tmp_path / model_name)
        ).where(F.col("hour_utc") <= cutoff)
        for model_name, df in [
            ("usual", status),
            ("emptied", status.withColumn("num_bikes_available", perturbed_bikes)),
        ]
    )
    assert original_risk.count()
    assert_same_rows(
        original_risk.drop("went_empty"), perturbed_risk.drop("went_empty")
    )


def test_error_report_covers_every_station(spark, awkward):
    report = table(forecasts.forecast_error_report(spark, awkward))
    stations = report[report.level == "station"].set_index("station_id").sort_index()
    baseline_by_station = table(
        run_statement(awkward, "seasonal_naive_forecast")
    ).groupby("station_id")
    assert list(stations.baseline_mae) == pytest.approx(
        list(baseline_by_station.abs_error.mean())
    )
    assert list(stations.zero_mae) == pytest.approx(
        [group.actual_net_flow.abs().mean() for _, group in baseline_by_station]
    )
    overall = report[report.level == "all"].squeeze()
    assert (overall.hours, overall.model_mae) == (
        240 * len(stations),
        pytest.approx(stations.model_mae.mean()),
    )
    assert (report.model_wins == (report.model_mae < report.baseline_mae)).all()


def test_weather_is_joined_on_utc_hour(spark):
    weather_days = [
        {
            "day_utc": date(2025, 3, 9),
            "temperature_c": [float(hour) for hour in range(8)],
        }
    ]
    midnight_epoch_hour = (datetime(2025, 3, 9) - datetime(1970, 1, 1)) // timedelta(
        hours=1
    )
    local_hours = spark.range(midnight_epoch_hour, midnight_epoch_hour + 5).toDF(
        "period"
    )
    joined_df = with_weather(
        local_hours, make_df(spark, WEATHER_DAYS, weather_days), HOUR
    ).orderBy("period")
    assert [row.temperature_c for row in joined_df.collect()] == [5, 6, 7, 7, None]


def test_clusters_group_similar_usage_profiles(spark, data_dir):
    counts = defaultdict(Counter)
    for event in get_known_trip_ends(data_dir):
        counts[event["station_id"]][
            event["at_local"].hour + 24 * (event["change"] > 0)
        ] += 1
    rows = collect_rows(forecasts.station_usage_clusters(spark, data_dir))
    assert {row["station_id"]: row["events"] for row in rows} == {
        station_id: counter.total() for station_id, counter in counts.items()
    }
    if not rows:
        return
    profiles = np.array(
        [
            [counts[row["station_id"]][slot] / row["events"] for slot in range(48)]
            for row in rows
        ]
    )
    clusters = np.array([row["cluster"] for row in rows])
    assert set(clusters) == {0, 1, 2}
    centroids = [profiles[clusters == cluster].mean(axis=0) for cluster in range(3)]
    distances = np.array(
        [np.linalg.norm(profiles - centroid, axis=1) for centroid in centroids]
    )
    assert [row["distance"] for row in rows] == pytest.approx(
        list(distances[clusters, range(len(rows))])
    )
    assert np.mean(distances.argmin(axis=0) == clusters) >= 0.95


@pytest.mark.parametrize("kinds", [1, 2, 3])
def test_rare_profiles_form_separate_clusters(spark, kinds):
    profiles = [[1.0, 0.0]] * 200 + [[0.0, 1.0], [0.001, 0.999]][: kinds - 1]
    rows = [(str(index), 1, profile) for index, profile in enumerate(profiles)]
    clustered_df = cluster_usage_profiles(
        make_df(spark, "station_id string, events bigint, profile array<double>", rows)
    )
    assert clustered_df.select("cluster").distinct().count() == kinds


@pytest.mark.parametrize(
    "query",
    [
        forecasts.net_flow_forecast,
        forecasts.stockout_risk,
        forecasts.station_usage_clusters,
    ],
)
def test_models_return_no_rows_for_empty_input(spark, dataset, query):
    assert query(spark, dataset("empty")).count() == 0
