"""Forecast each station's net flow and departures, and evaluate on held-out days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlake.forecasting.history import (
    TimeSplit,
    period_start_time,
    build_station_series,
    with_weather,
)
from flowlake.forecasting.rates import bin_feature_sql, fit_and_predict
from flowlake.functions.temporal import HOUR, hour_start, timestamp_ntz_lit
from flowlake.lake.scratch import stage
from flowlake.operators.joins import union_by_name
from flowlake.plans.demand import mean_per_slot, weekly_totals, with_expected_flow

BLOCK_SECONDS = 3 * HOUR

_STATION_HOUR = ["station_id", "hour_local"]
_CONDITION_FEATURES = {
    "rain_bin": bin_feature_sql("sqrt(abs(precipitation_mm))", 0.5, 0, 4),
    "temperature_bin": bin_feature_sql("temperature_c", 6, -2, 6),
    "size_bin": bin_feature_sql("ln(level)", 1, -3, 6),
    # The previous period's event count relative to its baseline.
    "pace_bin": bin_feature_sql(
        "ln((last_events + 1) / (usual_last_share * level + 1))", 0.4, -4, 4
    ),
}


def forecast_seasonal_baseline(events: DataFrame, split: TimeSplit) -> DataFrame:
    """Forecast each test hour's net flow as the training mean for the same weekly slot."""
    hours = split.test_periods(HOUR)
    # Aggregate training events by slot and test events by hour in a single pass.
    test_hour = F.when(
        F.col("at") >= timestamp_ntz_lit(split.test_from), hour_start("at")
    )
    totals = stage(
        weekly_totals(events.withColumn("hour_local", test_hour), *_STATION_HOUR)
    )
    train_df = totals.filter("hour_local IS NULL")
    station_hour_grid = (
        train_df.select("station_id")
        .distinct()
        .selectExpr(
            "station_id",
            f"explode(sequence({hours.start}L, {hours.stop - 1}L)) AS period",
        )
        .select("station_id", period_start_time(HOUR).alias("hour_local"))
    )
    actuals = station_hour_grid.join(totals, _STATION_HOUR, "left").selectExpr(
        *_STATION_HOUR, "coalesce(arrivals - departures, 0) AS actual_net_flow"
    )
    forecast = with_expected_flow(
        actuals, "hour_local", mean_per_slot(train_df), "forecast"
    )
    return forecast.selectExpr("*", "abs(actual_net_flow - forecast) AS abs_error")


def net_flow_forecast(
    events: DataFrame, weather_days: DataFrame, split: TimeSplit, model_location: str
) -> DataFrame:
    """Forecast each test hour's net flow from station history, calendar and weather features."""
    series = build_station_series(events, "arrivals - departures", split, HOUR)
    series = with_weather(series, weather_days, HOUR)
    features = _CONDITION_FEATURES | {
        "usual_bin": bin_feature_sql("asinh(abs(usual_share) * 4)", 0.4, 0, 10),
        "last_bin": bin_feature_sql(
            "sign(usual_share) * last_target / sqrt(last_events + 1)", 1, -2, 2
        ),
    }
    return fit_and_predict(
        series, features, "usual_share * level", "level", model_location
    ).select(
        "station_id",
        period_start_time(HOUR).alias("hour_local"),
        F.expr("target AS actual_net_flow"),
        F.expr("prediction AS predicted_net_flow"),
    )


def demand_forecast(
    events: DataFrame, weather_days: DataFrame, split: TimeSplit, model_location: str
) -> DataFrame:
    """Forecast each test block's departures as the station's baseline times a learned factor."""
    series = build_station_series(events, "departures", split, BLOCK_SECONDS)
    series = with_weather(series, weather_days, BLOCK_SECONDS)
    features = _CONDITION_FEATURES | {
        "usual_bin": bin_feature_sql("sqrt(usual_share)", 0.3, 0, 6),
        "wind_bin": bin_feature_sql("wind_kmh", 15, 0, 3),
    }
    baseline_sql = "(usual_share + 0.01) * level"
    return fit_and_predict(
        series, features, baseline_sql, baseline_sql, model_location
    ).select(
        "station_id",
        period_start_time(BLOCK_SECONDS).alias("block_start"),
        F.expr("target AS actual_departures"),
        F.expr("greatest(prediction, 0D) AS predicted_departures"),
    )


def build_error_report(
    baseline_forecast: DataFrame, model_forecast: DataFrame
) -> DataFrame:
    """Compute the MAE of a zero forecast, the baseline and the model, per station and overall."""
    errors = {
        "zero_mae": "abs(actual_net_flow)",
        "baseline_mae": "abs_error",
        "model_mae": "abs(actual_net_flow - predicted_net_flow)",
    }
    station_mae = (
        baseline_forecast.join(model_forecast.drop("actual_net_flow"), _STATION_HOUR)
        .groupBy("station_id")
        .agg(
            F.expr("'station' AS level"),
            F.expr("count(*) AS hours"),
            *(F.expr(f"avg({sql}) AS {name}") for name, sql in errors.items()),
        )
    )
    # Every station has the same test hours, so the mean of the station MAEs is the overall MAE.
    overall_mae = station_mae.selectExpr(
        "'all' AS level",
        "coalesce(sum(hours), 0) AS hours",
        *(f"avg({n}) AS {n}" for n in errors),
    )
    return union_by_name(station_mae, overall_mae).selectExpr(
        "level",
        "station_id",
        "hours",
        *errors,
        "model_mae < baseline_mae AS model_wins",
    )
