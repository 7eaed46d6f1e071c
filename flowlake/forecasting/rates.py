"""Gradient-boosted trees that learn a multiplicative adjustment to a baseline."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlake.lake.scratch import ScratchDir

MAX_BINS = 64
_CELL_PARTITIONS = 4


def bin_feature_sql(sql: str, bin_width: float, min_bin: int, max_bin: int) -> str:
    """Return SQL for a feature's clamped integer bin index. Nulls map to `min_bin - 1`."""
    bin_index = (
        f"int(least(greatest(rint(({sql}) / {bin_width}D), {min_bin}), {max_bin}))"
    )
    return f"IF(({sql}) IS NULL, {min_bin - 1}, {bin_index})"


def fit_and_predict(
    series: DataFrame,
    features: Mapping[str, str],
    baseline_sql: str,
    variance_sql: str,
    model_location: str,
) -> DataFrame:
    """Fit the target-to-baseline ratio on training rows and return test rows with a `prediction`.

    Rows are split by `is_test`. The fit is weighted least squares, with the target's variance given
    by `variance_sql`. Only a multiplier is learned, so a station far larger than any other is still
    predicted at its own scale. `repeats` is used as a frequency weight.

    Features are SQL expressions from `bin_feature_sql`, so the examples fall into a bounded number
    of cells (bin combinations). Training on the cells' weighted means gives the same trees as
    training on individual examples. The examples are therefore scanned once, and the cost of the
    boosting iterations does not grow with the input size.
    """

    def fixed_point_sum(expr: str, name: str) -> Column:
        # Integer addition is order-independent, which keeps the fit reproducible.
        return F.expr(f"sum(bigint(rint(({expr}) * 1e4))) / 1e4 AS {name}")

    # A single groupBy aggregates training examples into cells and keeps test examples separate.
    test_keys = [
        F.expr(f"IF(is_test, {name}, NULL) AS {name}")
        for name in ("station_id", "period")
    ]
    bins = [F.expr(f"{sql} AS {name}") for name, sql in features.items()]
    grouped = (
        series.selectExpr(
            "*", f"{baseline_sql} AS usual", f"{variance_sql} AS variance"
        )
        .groupBy("is_test", *test_keys, *bins)
        .agg(
            F.expr("sum(target) AS target"),
            F.expr("max(usual) AS usual"),
            fixed_point_sum("repeats * usual * usual / variance", "weight"),
            fixed_point_sum("repeats * usual * target / variance", "agreement"),
        )
    )
    train_filter = "NOT is_test AND weight > 0"
    scratch = ScratchDir(series.sparkSession)
    examples, metrics = scratch.stage_measuring(
        grouped, cells=f"count_if({train_filter})"
    )
    test_df = examples.filter("is_test")
    if not metrics["cells"]:
        return test_df.withColumn("prediction", F.col("usual"))
    train_df = (
        examples.filter(train_filter)
        .selectExpr(*features, "weight", "agreement / weight AS factor")
        .repartition(_CELL_PARTITIONS, *features)
        .sortWithinPartitions(*features)
    )
    regressor = GBTRegressor(
        labelCol="factor",
        weightCol="weight",
        predictionCol="learned",
        maxIter=6,
        maxDepth=4,
        stepSize=0.3,
        maxBins=MAX_BINS,
        minWeightFractionPerNode=0.002,
        seed=1,
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model = Pipeline(stages=[assembler, regressor]).fit(train_df)
    model.save(model_location)
    return model.transform(test_df).withColumn("prediction", F.expr("learned * usual"))
