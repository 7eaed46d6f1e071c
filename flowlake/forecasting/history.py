"""Dense per-station trip time series in local time, with lag and rolling features."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlake.forecasting.track_record import SCHEMA, build_history_features
from flowlake.functions.temporal import (
    DAY,
    HOUR,
    epoch_seconds,
    from_epoch_seconds,
    add_seconds,
    to_utc,
)
from flowlake.operators.partitioning import repartition_for_fanout
from flowlake.plans.flow import trip_events
from flowlake.plans.stations import resolve_station_ids


@dataclass(frozen=True)
class TimeSplit:
    """A time-based split: train before `test_from`, then test up to `test_until` (exclusive).

    Both bounds must be midnight in local time.
    """

    test_from: datetime
    test_until: datetime

    def __post_init__(self) -> None:
        bounds = self.test_from, self.test_until
        if bounds[0] >= bounds[1] or any(
            bound.time() != datetime.min.time() for bound in bounds
        ):
            raise ValueError(f"{bounds[0]} to {bounds[1]} is not a span of whole days")

    def test_periods(self, period_seconds: int) -> range:
        """Return the test window as a range of period indices since the Unix epoch."""
        epoch = datetime(1970, 1, 1)
        bounds = (
            int((time - epoch).total_seconds())
            for time in (self.test_from, self.test_until)
        )
        return range(*(bound // period_seconds for bound in bounds))


def build_station_events(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each station's `departures` and `arrivals`, with the local timestamp in `at`."""
    return resolve_station_ids(trip_events(trips, local=True), stations)


def build_station_series(
    events: DataFrame, target_sql: str, split: TimeSplit, period_seconds: int
) -> DataFrame:
    """Build a zero-filled series from each station's first day to the end of the test window.

    Only stations with an event before the test window are included. Each `period` has a `target`,
    the sum of `target_sql`, and features derived from the station's earlier periods:

    - `level`: the mean number of events per period over the past week;
    - `usual_share`: the target relative to that level, at the same time on earlier days of the
      same type (weekday or weekend);
    - `last_target`, `last_events` and `usual_last_share`: the previous period's target, event
      count and historical event share.

    Together, level and share capture seasonality and system growth. A task processes one station's
    per-period totals at a time, so group size is bounded by the date range, not by trip volume.

    Long inactive gaps, such as one after an outlier date, are compressed to a single week. The
    `repeats` column holds the number of equivalent periods that each row represents.
    """
    test_periods = split.test_periods(period_seconds)
    period_totals = (
        events.groupBy(
            "station_id", F.floor(epoch_seconds("at") / period_seconds).alias("period")
        )
        .agg(
            F.expr("sum(departures + arrivals) AS events"),
            F.expr(f"sum({target_sql}) AS target"),
        )
        .filter(F.col("period") < test_periods.stop)
    )
    by_station = repartition_for_fanout(period_totals, "station_id").groupBy(
        "station_id"
    )
    series = by_station.applyInArrow(
        lambda table: build_history_features(
            table, DAY // period_seconds, test_periods
        ),
        SCHEMA,
    )
    return series.withColumn("is_test", F.col("period") >= test_periods.start)


def with_weather(
    series: DataFrame, weather_days: DataFrame, period_seconds: int
) -> DataFrame:
    """Add the mean `temperature_c`, `precipitation_mm` and `wind_kmh` of each local period."""
    measures = ("temperature_c", "precipitation_mm", "wind_kmh")
    hourly_weather = weather_days.selectExpr(
        "*", "explode(sequence(0, 23)) AS hour"
    ).select(
        add_seconds(F.col("day_utc").cast("timestamp_ntz"), F.col("hour") * HOUR).alias(
            "utc"
        ),
        *(F.expr(f"get({name}, hour) AS {name}") for name in measures),
    )
    # Try each whole-hour UTC offset and keep the local times that convert back to this UTC hour.
    local_time = add_seconds("utc", F.col("shift") * HOUR)
    period_weather = (
        hourly_weather.selectExpr("*", "explode(sequence(-12, 14)) AS shift")
        .filter(to_utc(local_time) == F.col("utc"))
        .groupBy(F.floor(epoch_seconds(local_time) / period_seconds).alias("period"))
        .agg(*(F.avg(name).alias(name) for name in measures))
    )
    # Safe to broadcast: one row per period, regardless of the number of stations.
    return series.join(F.broadcast(period_weather), "period", "left")


def period_start_time(period_seconds: int) -> Column:
    return from_epoch_seconds(F.col("period") * period_seconds)
