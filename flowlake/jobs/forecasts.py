"""Train the forecast models and persist both the models and their predictions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from flowlake.forecasting import trips
from flowlake.forecasting.history import TimeSplit
from flowlake.forecasting.stockout import predict_stockout_risk
from flowlake.lake import catalog
from flowlake.lake.scratch import ScratchDir
from flowlake.lake.warehouse import Warehouse
from flowlake.session import run_concurrently


def forecast_net_flow(
    warehouse: Warehouse, events: DataFrame, weather: DataFrame, split: TimeSplit
) -> DataFrame:
    model_location = warehouse.new_model_location("net_flow")
    forecast = trips.net_flow_forecast(events, weather, split, model_location)
    return warehouse.store(catalog.NET_FLOW_FORECAST, forecast)


def evaluate_net_flow(
    warehouse: Warehouse, events: DataFrame, weather: DataFrame, split: TimeSplit
) -> DataFrame:
    """Forecast net flow and store error metrics for both the model and the seasonal baseline."""
    with ScratchDir(warehouse.spark) as scratch:
        events = scratch.stage(events)
        baseline, forecast = run_concurrently(
            warehouse.spark,
            [
                lambda: trips.forecast_seasonal_baseline(events, split),
                lambda: forecast_net_flow(warehouse, events, weather, split),
            ],
        )
        return warehouse.store(
            catalog.FORECAST_ERRORS, trips.build_error_report(baseline, forecast)
        )


def forecast_demand(
    warehouse: Warehouse, events: DataFrame, weather: DataFrame, split: TimeSplit
) -> DataFrame:
    model_location = warehouse.new_model_location("demand")
    forecast = trips.demand_forecast(events, weather, split, model_location)
    return warehouse.store(catalog.DEMAND_FORECAST, forecast)


def score_stockouts(
    warehouse: Warehouse, status: DataFrame, test_from: datetime
) -> DataFrame:
    model_location = warehouse.new_model_location("stockout")
    return warehouse.store(
        catalog.STOCKOUT_RISK, predict_stockout_risk(status, test_from, model_location)
    )
