"""Data quality suites for the silver and gold models."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from flowlake.functions.temporal import DAY, MINUTE
from flowlake.operators.joins import null_safe_join
from flowlake.plans.availability import OUTSIDE_CAPACITY
from flowlake.plans.silver import MEMBER_TYPES, REJECTION_RULES, RIDEABLE_TYPES
from flowlake.plans.stations import match_rate
from flowlake.quality.checks import (
    Check,
    ModelReader,
    Suite,
    accepted_values,
    not_null,
    unique,
)


def _with_station_parents(trips: DataFrame, read_model: ModelReader) -> DataFrame:
    keys = read_model("dim_station").select("station_key").distinct()
    for end in ("start", "end"):
        parents = keys.selectExpr(
            f"station_key AS {end}_station_key", f"true AS {end}_has_parent"
        )
        trips = null_safe_join(trips, parents, [f"{end}_station_key"])
    return trips


def _station_relationship_check(end: str) -> Check:
    is_orphan = f"{end}_station_key IS NOT NULL AND {end}_has_parent IS NULL"
    return Check(
        f"{end}_station_known", is_orphan, f"{end}_station_key", "relationship"
    )


def _with_capacity(readings: DataFrame, read_model: ModelReader) -> DataFrame:
    return null_safe_join(
        readings,
        read_model("dim_station").select("station_key", "capacity"),
        ["station_key"],
    )


_READING_KEY_NOT_NULL_CHECKS = [
    not_null("station_id"),
    not_null("observed_at_utc").named("observed_at_not_null"),
]

SILVER_SUITES = [
    Suite(
        "stg_trips",
        [
            unique("ride_id"),
            not_null("ride_id"),
            not_null("started_at"),
            not_null("ended_at"),
            Check("ends_after_start", REJECTION_RULES["not_after_start"]),
            accepted_values("rideable_type", RIDEABLE_TYPES),
            accepted_values("member_casual", MEMBER_TYPES),
        ],
    ),
    Suite(
        "stg_station_status",
        [
            *_READING_KEY_NOT_NULL_CHECKS,
            Check("bikes_not_negative", "num_bikes_available < 0"),
        ],
        row_wise=True,
    ),
]

HISTORY_SUITE = Suite(
    "station_snapshot_scd2",
    [unique("station_id", among="valid_to IS NULL", rule="one_current")],
)

DIMENSION_SUITES = [
    Suite(
        "dim_station",
        [
            unique("station_key"),
            not_null("station_key"),
            not_null("station_id"),
            not_null("short_name"),
            unique("station_id", among="is_current", rule="one_current"),
        ],
    ),
    Suite(
        "dim_date",
        [
            unique("date_key"),
            not_null("date_key"),
            unique("date_day"),
            not_null("date_day"),
        ],
    ),
    Suite("dim_time", [unique("time_key"), not_null("time_key")]),
    Suite("dim_member_type", [unique("member_type"), not_null("member_type")]),
    Suite("dim_rideable_type", [unique("rideable_type"), not_null("rideable_type")]),
]

FACT_SUITES = [
    Suite(
        "fct_trip",
        [
            unique("ride_id"),
            not_null("ride_id"),
            _station_relationship_check("start"),
            _station_relationship_check("end"),
            # Operators force-close rides after about a day, so some long durations are expected.
            Check(
                "duration_in_range", f"trip_duration_sec NOT BETWEEN {MINUTE} AND {DAY}"
            ).as_warning(),
        ],
        _with_station_parents,
        needs=["dim_station"],
    ),
    Suite(
        "fct_station_status",
        [
            *_READING_KEY_NOT_NULL_CHECKS,
            Check("lag_not_negative", "ingestion_lag_minutes < 0"),
            Check("within_capacity", f"station_key IS NOT NULL AND {OUTSIDE_CAPACITY}"),
        ],
        _with_capacity,
        needs=["dim_station"],
        row_wise=True,
    ),
]

# If most station codes in trips are unmatched, the station list is likely incomplete or stale.
MATCH_RATE_SUITE = Suite(
    "fct_trip",
    [Check("station_match_rate", "status = 'fail'")],
    lambda _, read_model: match_rate(
        read_model("stg_trips"), read_model("dim_station")
    ),
    needs=["stg_trips", "dim_station"],
)

# A warehouse's first build has no previous test run, so a null invocation_id is only a warning.
HEALTH_SUITE = Suite(
    "mart_platform_health",
    [
        not_null("invocation_id").as_warning(),
        Check("rate_not_negative", "test_error_rate < 0"),
    ],
)

ALL_SUITES = [
    *SILVER_SUITES,
    HISTORY_SUITE,
    *DIMENSION_SUITES,
    *FACT_SUITES,
    MATCH_RATE_SUITE,
    HEALTH_SUITE,
]


def suites_for(models: Collection[str]) -> list[Suite]:
    return [suite for suite in ALL_SUITES if suite.model in models]
