"""Predict the risk that a station runs out of bikes within the next hour."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlake.functions.frames import preceding_frame
from flowlake.functions.temporal import hour_start, timestamp_ntz_lit
from flowlake.lake.scratch import ScratchDir
from flowlake.plans.availability import IS_EMPTY
from flowlake.plans.silver import bike_counts

# Features use only data from the previous hour (`last`) or earlier.
_FEATURES = {
    "starts_empty": "double(last.closing = 0)",
    "stock": "log1p(last.closing)",
    "lowest_stock": "log1p(last.lowest)",
    "trend": "asinh(last.closing - last.opening)",
    "activity": "log1p(last.readings)",
    "empty_record": "ln((empty_hours + 0.1D) / (earlier_hours + 1))",
    "usual_drop": "log1p(usual_drop)",
    "stock_after_usual_drop": "asinh(last.closing - usual_drop)",
}


def build_hourly_examples(status: DataFrame) -> DataFrame:
    """Build features and a `went_empty` label for station-hours with readings in the prior hour."""
    hourly_stats = (
        bike_counts(status)
        .withColumn("bikes", F.expr("greatest(num_bikes_available, 0)"))
        .groupBy("station_id", hour_start("observed_at_utc").alias("hour_utc"))
        .agg(
            F.expr(f"any({IS_EMPTY}) AS went_empty"),
            F.expr("min_by(bikes, observed_at_utc) AS opening"),
            F.expr("max_by(bikes, observed_at_utc) AS closing"),
            F.expr("min(bikes) AS lowest"),
            F.expr("count(*) AS readings"),
        )
    )
    station_window = Window.partitionBy("station_id").orderBy("hour_utc")
    hour_of_day_window = Window.partitionBy("station_id", F.hour("hour_utc")).orderBy(
        "hour_utc"
    )
    summary = F.struct("hour_utc", "opening", "closing", "lowest", "readings")
    history_columns = {
        "last": F.lag(summary).over(station_window),
        "empty_hours": F.count_if("went_empty").over(preceding_frame(station_window)),
        "earlier_hours": F.count("*").over(preceding_frame(station_window)),
        "usual_drop": F.zeroifnull(
            F.avg(F.expr("opening - lowest")).over(preceding_frame(hour_of_day_window))
        ),
    }
    features = [f"{sql} AS {name}" for name, sql in _FEATURES.items()]
    return (
        hourly_stats.withColumns(history_columns)
        .filter("last.hour_utc + INTERVAL 1 HOUR = hour_utc")
        .selectExpr("station_id", "hour_utc", "went_empty", *features)
    )


def predict_stockout_risk(
    status: DataFrame, test_from: datetime, model_location: str
) -> DataFrame:
    """Fit a logistic regression on the hours before `test_from` (UTC) and score the rest."""
    examples, metrics = ScratchDir(status.sparkSession).stage_measuring(
        build_hourly_examples(status).withColumn(
            "is_test", F.col("hour_utc") >= timestamp_ntz_lit(test_from)
        ),
        training="count_if(NOT is_test)",
        emptied="count_if(went_empty AND NOT is_test)",
    )
    test_df = examples.filter("is_test")
    if 0 < metrics["emptied"] < metrics["training"]:
        assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
        classifier = LogisticRegression(maxIter=20, regParam=0.001, tol=1e-4)
        train_df = examples.filter("NOT is_test").withColumn(
            "label", F.expr("double(went_empty)")
        )
        model = Pipeline(stages=[assembler, classifier]).fit(train_df)
        model.save(model_location)
        test_df = test_df.withColumn("risk", _predict_probability(model.stages[-1]))
    else:
        # Training needs both classes, so fall back to the Laplace-smoothed stockout rate.
        test_df = test_df.withColumn(
            "risk", F.lit((metrics["emptied"] + 1) / (metrics["training"] + 2))
        )
    return test_df.select("station_id", "hour_utc", "went_empty", "risk")


def _predict_probability(model: LogisticRegressionModel) -> Column:
    """Return the predicted probability as a native expression to avoid building feature vectors."""
    terms = zip(_FEATURES, model.coefficients.toArray().tolist(), strict=True)
    margin = sum(
        (F.col(name) * weight for name, weight in terms), F.lit(model.intercept)
    )
    return 1 / (1 + F.exp(-margin))
