"""Generated and degenerate dimensions of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.functions.temporal import date_key, day_of_week
from flowlake.operators.joins import union_by_name

DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)

# Period labels mapped to inclusive hour ranges. All other hours use OVERNIGHT_PERIOD.
PERIODS_OF_DAY = {"manha": (5, 11), "tarde": (12, 17), "noite": (18, 22)}
OVERNIGHT_PERIOD = "madrugada"

_DATE_COLUMNS = ("started_at_utc", "ended_at_utc", "observed_at_utc", "date_day")


def dim_date(*tables: DataFrame) -> DataFrame:
    """Build the date dimension over the UTC date range of silver tables or a prior `dim_date`."""
    bounds = []
    for table in tables:
        date_exprs = [
            f"date({name})" for name in table.columns if name in _DATE_COLUMNS
        ]
        bounds_sql = ", ".join(
            f"{agg}({date})" for date in date_exprs for agg in ("min", "max")
        )
        bounds.append(table.selectExpr(f"array({bounds_sql}) AS days"))
    date_spine = union_by_name(*bounds).selectExpr(
        "explode(sequence(min(array_min(days)), max(array_max(days)))) AS date_day"
    )
    with_keys = date_spine.withColumns(
        {"key": date_key("date_day"), "weekday": day_of_week("date_day")}
    )
    return with_keys.selectExpr(
        "key AS date_key",
        "date_day",
        *(f"bigint({part}(date_day)) AS {part}" for part in ("year", "month", "day")),
        "bigint(weekday) AS day_of_week",
        f"array{DAY_NAMES}[weekday] AS day_name",
        "weekday IN (0, 6) AS is_weekend",
    )


def dim_time(spark: SparkSession) -> DataFrame:
    """Build the time dimension with one row per hour of the day, keyed by the hour."""
    hour = F.col("id")
    periods = [
        F.when(hour.between(*hours), label) for label, hours in PERIODS_OF_DAY.items()
    ]
    return spark.range(0, 24, numPartitions=1).select(
        hour.alias("time_key"),
        hour.alias("hour_of_day"),
        F.coalesce(*periods, F.lit(OVERNIGHT_PERIOD)).alias("period_of_day"),
    )


def dim_member_type(trips: DataFrame) -> DataFrame:
    return trips.selectExpr("member_casual AS member_type").distinct()


def dim_rideable_type(trips: DataFrame) -> DataFrame:
    return trips.select("rideable_type").distinct()
