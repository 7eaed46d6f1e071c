"""Ridership reports by time, station, route, rider type and bike type."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlake.functions.columns import ratio
from flowlake.functions.temporal import (
    date_of,
    day_of_week,
    hour_start,
    month_start,
    to_local,
)
from flowlake.lake.scratch import stage
from flowlake.operators.dedupe import top_n_per_key
from flowlake.operators.joins import union_by_name
from flowlake.operators.percentiles import summarize_distribution
from flowlake.plans.facts import trip_distance_km, trip_duration_sec
from flowlake.plans.flow import docked_trips

_ROUTE_KEY = ["start_station_id", "end_station_id"]
_USAGE_GROUPING_SETS = {
    "both": ["member_type", "rideable_type"],
    "member": ["member_type"],
    "rideable": ["rideable_type"],
    "all": [],
}


def trips_per_hour(trips: DataFrame) -> DataFrame:
    """Compute trip count and mean duration per UTC hour, labelled with the local date and hour."""
    hourly = (
        _filter_started_trips(trips)
        .groupBy(hour_start("started_at_utc").alias("hour_utc"))
        .agg(
            F.expr("count(*) AS trips"),
            F.avg(trip_duration_sec()).alias("mean_duration_sec"),
        )
    )
    return hourly.withColumn("wall_time", to_local("hour_utc")).selectExpr(
        "hour_utc",
        "date(wall_time) AS local_date",
        "hour(wall_time) AS local_hour",
        "trips",
        "mean_duration_sec",
    )


def top_stations(trips: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top station codes for each measure: 'departures', 'arrivals' and 'total'."""
    code_counts = (
        trips.selectExpr(
            "stack(2, start_station_id, 1L, end_station_id, 0L) AS (code, leaves)"
        )
        .filter("code != ''")
        .groupBy("code")
        .agg(F.expr("sum(leaves) AS departures"), F.expr("count(*) AS total"))
    )
    measures = code_counts.selectExpr(
        "code",
        """stack(3, 'departures', departures, 'arrivals', total - departures, 'total', total)
            AS (measure, trips)""",
    )
    busiest = top_n_per_key(
        measures.filter("trips > 0"), ["measure"], ["trips DESC", "code"], limit
    )
    return busiest.select("measure", "place", "code", "trips")


def peak_hours(trips: DataFrame) -> DataFrame:
    """Compute each local hour's trip share and rank within its day of the week."""
    hourly = (
        _filter_started_trips(trips)
        .groupBy(
            day_of_week("started_at").alias("day_of_week"),
            F.expr("hour(started_at) AS local_hour"),
        )
        .agg(F.expr("count(*) AS trips"))
    )
    weekday_window = Window.partitionBy("day_of_week")
    return hourly.withColumns(
        {
            "share": F.col("trips") / F.sum("trips").over(weekday_window),
            "peak_rank": F.rank().over(weekday_window.orderBy(F.desc("trips"))),
        }
    )


def top_routes(trips: DataFrame, limit: int = 100) -> DataFrame:
    """Return the most frequent routes with their median duration and mean distance.

    Medians are computed only for the top `limit` routes.
    """
    rides = docked_trips(trips).select(
        *_ROUTE_KEY,
        trip_duration_sec().alias("seconds"),
        trip_distance_km().alias("km"),
    )
    rides = stage(rides)
    order_by = [F.desc("trips"), *_ROUTE_KEY]
    ranked_routes = (
        rides.groupBy(*_ROUTE_KEY)
        .agg(F.expr("count(*) AS trips"), F.expr("avg(km) AS mean_distance_km"))
        .orderBy(*order_by)
        .limit(limit)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )
    top_route_rides = rides.join(F.broadcast(ranked_routes), _ROUTE_KEY)
    return summarize_distribution(
        top_route_rides, ranked_routes.columns, "seconds", 0.5
    ).selectExpr(
        "place",
        *_ROUTE_KEY,
        "trips",
        "percentile AS median_duration_sec",
        "mean_distance_km",
    )


def busiest_days(trips: DataFrame) -> DataFrame:
    """Rank local dates by trip count and add a trailing 7-day mean."""
    daily = (
        _filter_started_trips(trips)
        .groupBy(date_of("started_at").alias("local_date"))
        .agg(
            F.expr("count(*) AS trips"),
            F.expr("count(DISTINCT nullif(start_station_id, '')) AS stations_used"),
        )
    )
    # Unpartitioned windows are safe here because there is only one row per calendar day.
    trailing_window = Window.orderBy(F.unix_date("local_date")).rangeBetween(-6, 0)
    return daily.withColumns(
        {
            "day_rank": F.rank().over(Window.orderBy(F.desc("trips"))),
            "trailing_week_mean": F.sum("trips").over(trailing_window) / 7,
        }
    )


def usage_by_type(trips: DataFrame) -> DataFrame:
    """Aggregate trips by rider type, by bike type, by both, and overall.

    Each row has the trip count, share, mean duration and mean distance.
    """
    rides = trips.withColumns(
        {"seconds": trip_duration_sec(), "km": trip_distance_km()}
    )
    pre_aggregated = rides.groupBy(
        F.expr("member_casual AS member_type"), "rideable_type"
    ).agg(
        F.expr("count(*) AS trips"),
        F.expr("sum(double(seconds)) AS seconds"),
        F.expr("count(seconds) AS timed"),
        F.expr("sum(km) AS km"),
        F.expr("count(km) AS measured"),
    )
    agg_exprs = [
        F.expr("coalesce(sum(trips), 0) AS trips"),
        F.expr("try_divide(sum(seconds), sum(timed)) AS mean_duration_sec"),
        F.expr("try_divide(sum(km), sum(measured)) AS mean_distance_km"),
    ]
    # All four grouping sets reuse the shuffle of `pre_aggregated`. Unlike a cube, this returns
    # the 'all' row even for empty input.
    levels = [
        pre_aggregated.groupBy(*keys).agg(F.lit(level).alias("level"), *agg_exprs)
        for level, keys in _USAGE_GROUPING_SETS.items()
    ]
    share = F.try_divide("trips", F.sum("trips").over(Window.partitionBy("level")))
    return union_by_name(*levels).select(
        "level",
        *_USAGE_GROUPING_SETS["both"],
        "trips",
        share.alias("share"),
        "mean_duration_sec",
        "mean_distance_km",
    )


def trip_growth(trips: DataFrame) -> DataFrame:
    """Compute month-over-month trip growth per rider type, using local calendar months."""
    monthly = (
        _filter_started_trips(trips)
        .groupBy(
            month_start("started_at").alias("month_start"),
            F.expr("member_casual AS member_type"),
        )
        .agg(F.expr("count(*) AS trips"))
    )
    prev_month_window = (
        Window.partitionBy("member_type")
        .orderBy(F.expr("year(month_start) * 12 + month(month_start)"))
        .rangeBetween(-1, -1)
    )
    with_prev_month = monthly.withColumn(
        "previous_trips", F.zeroifnull(F.sum("trips").over(prev_month_window))
    )
    return with_prev_month.withColumn(
        "growth_rate", ratio(F.expr("trips - previous_trips"), "previous_trips")
    )


def duration_percentiles(trips: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Compute the approximate median and 90th percentile trip duration per start station code."""
    durations = trips.select(
        F.expr("start_station_id AS code"), trip_duration_sec().alias("seconds")
    )
    percentiles = F.percentile_approx("seconds", [0.5, 0.9], int(1 / rank_error))
    return (
        durations.filter("code != '' AND seconds IS NOT NULL")
        .groupBy("code")
        .agg(
            F.expr("count(*) AS trips"),
            percentiles.cast("array<double>").alias("estimates"),
        )
        .selectExpr(
            "code",
            "trips",
            "estimates[0] AS p50_seconds",
            "estimates[1] AS p90_seconds",
        )
    )


def _filter_started_trips(trips: DataFrame) -> DataFrame:
    return trips.filter("started_at IS NOT NULL")
