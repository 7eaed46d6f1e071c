"""Demand baseline: each station's mean net flow by day of week and hour."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlake.functions.columns import ColumnOrName
from flowlake.functions.temporal import day_of_week, timestamp_ntz_lit
from flowlake.lake.scratch import stage
from flowlake.plans.flow import trip_events
from flowlake.plans.stations import resolve_station_ids

WEEKLY_SLOT_KEY = ["station_id", "day_of_week", "local_hour"]


def demand_baseline(
    trips: DataFrame, stations: DataFrame, before: datetime | None = None
) -> DataFrame:
    """Compute the baseline from all trip events, or only those before a local-time cutoff."""
    events = trip_events(trips, local=True)
    if before is not None:
        events = events.filter(F.col("at") < timestamp_ntz_lit(before))
    return mean_per_slot(
        stage(resolve_station_ids(weekly_totals(events, "code"), stations))
    )


def weekly_totals(events: DataFrame, *keys: str) -> DataFrame:
    """Sum local-time events by key, day of week and hour, with each group's first and last date."""
    slot_cols = [
        day_of_week("at").alias("day_of_week"),
        F.expr("hour(at) AS local_hour"),
    ]
    return events.groupBy(*keys, *slot_cols).agg(
        F.expr("sum(departures) AS departures"),
        F.expr("sum(arrivals) AS arrivals"),
        F.expr("min(unix_date(date(at))) AS first_day"),
        F.expr("max(unix_date(date(at))) AS last_day"),
    )


def mean_per_slot(totals: DataFrame) -> DataFrame:
    """Average weekly station totals over each weekday's occurrences in the overall date range.

    Days with no events at a station therefore count as zero. `totals` is scanned twice.
    """
    date_range = totals.selectExpr(
        "struct(min(first_day) AS first, max(last_day) AS last)"
    ).scalar()
    weekday_offset = (
        "pmod(day_of_week + 1 - dayofweek(date_from_unix_date(span.first)), 7)"
    )
    day_count = F.expr(f"(span.last - span.first - {weekday_offset}) DIV 7 + 1")
    with_day_count = totals.withColumn("span", date_range).withColumn("days", day_count)
    mean_expr = "(arrivals - departures) / days AS expected_net_flow"
    return with_day_count.selectExpr(
        *WEEKLY_SLOT_KEY, "departures", "arrivals", "days", mean_expr
    )


def with_expected_flow(
    df: DataFrame, local_time: ColumnOrName, baseline: DataFrame, output_col: str
) -> DataFrame:
    """Add the station's baseline net flow at `local_time` as `output_col`, defaulting to 0."""
    with_slot = df.withColumns(
        {"day_of_week": day_of_week(local_time), "local_hour": F.hour(local_time)}
    )
    joined = with_slot.join(
        baseline.select(*WEEKLY_SLOT_KEY, "expected_net_flow"), WEEKLY_SLOT_KEY, "left"
    )
    return joined.selectExpr(
        *df.columns, f"coalesce(expected_net_flow, 0D) AS {output_col}"
    )
