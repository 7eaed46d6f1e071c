"""Silver layer: deduplicated trips and station readings with UTC timestamps.

Bronze retains all ingested records. Deduplication keeps the most recently ingested one, breaking
ties by the greatest values in schema order. A column's result therefore never depends on later
columns. Callers can pass the last column they need as `through` to prune the rest from the scan
and shuffle. Callers that write the result pass `scratch` so that only rows with duplicate keys are
shuffled; see `deduplicate_by_key`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlake.functions.temporal import from_epoch_seconds, to_utc
from flowlake.lake.scratch import ScratchDir
from flowlake.operators.dedupe import deduplicate_by_key
from flowlake.schemas import BRONZE_STATION_STATUS, BRONZE_TRIPS, Schema

# The accepted bike types and rider types.
RIDEABLE_TYPES = ("classic_bike", "electric_bike")
MEMBER_TYPES = ("member", "casual")

# Conditions that quarantine a trip. A condition that evaluates to null does not reject the row.
REJECTION_RULES = {
    "null_ride_id": "ride_id IS NULL",
    "null_started_at": "started_at IS NULL",
    "null_ended_at": "ended_at IS NULL",
    "not_after_start": "ended_at <= started_at",
    "bad_rideable_type": f"rideable_type NOT IN {RIDEABLE_TYPES}",
    "bad_member_casual": f"member_casual NOT IN {MEMBER_TYPES}",
}

READING_KEY = ("observed_at_utc", "station_id")
_FLAGS = ("is_installed", "is_renting", "is_returning")


def deduplicate_trips(
    bronze: DataFrame,
    through: str = "_batch_id",
    extra_keys: Sequence[str] = (),
    scratch: ScratchDir | None = None,
) -> DataFrame:
    """Deduplicate bronze trips by `ride_id` and `extra_keys`, treating null IDs as equal."""
    keys = ["ride_id", *extra_keys]
    value_columns = _precedence_columns(BRONZE_TRIPS, through, "ride_id")
    return deduplicate_by_key(
        bronze.selectExpr(*keys, *value_columns), keys, value_columns, scratch
    )


def stg_trips(
    bronze: DataFrame, through: str = "_batch_id", scratch: ScratchDir | None = None
) -> DataFrame:
    """Return one row per ride, adding `started_at_utc` and `ended_at_utc`."""
    return with_utc_times(deduplicate_trips(bronze, through, scratch=scratch))


def with_utc_times(trips: DataFrame) -> DataFrame:
    """Select columns in bronze schema order, adding a UTC column after each local timestamp."""
    input_columns = trips.columns
    columns = []
    for name in (name for name in BRONZE_TRIPS if name in input_columns):
        columns.append(name)
        if name in ("started_at", "ended_at"):
            columns.append(to_utc(name).alias(f"{name}_utc"))
    return trips.select(
        *columns, *(name for name in input_columns if name not in BRONZE_TRIPS)
    )


def with_rejection_reasons(trips: DataFrame) -> DataFrame:
    """Add `reasons`: the comma-separated names of violated rules, or null for a valid trip."""
    violations_sql = ", ".join(
        f"IF({rule}, '{name}', NULL)" for name, rule in REJECTION_RULES.items()
    )
    return trips.withColumn(
        "reasons", F.expr(f"nullif(concat_ws(',', {violations_sql}), '')")
    )


def with_observation_time(bronze: DataFrame) -> DataFrame:
    """Add `observed_at_utc`, the event time reported by the station."""
    return bronze.withColumn("observed_at_utc", from_epoch_seconds("last_reported"))


def reading_precedence_columns(through: str) -> list[str]:
    """Return the ordering columns used to deduplicate readings; the greatest row is kept."""
    return _precedence_columns(
        BRONZE_STATION_STATUS, through, "station_id", "last_reported"
    )


def stg_station_status(
    bronze: DataFrame, through: str = "_batch_id", scratch: ScratchDir | None = None
) -> DataFrame:
    """Deduplicate by station and observation time (null-safe) and convert flags to booleans."""
    value_columns = reading_precedence_columns(through)
    readings = with_observation_time(bronze).selectExpr(*READING_KEY, *value_columns)
    return deduplicate_by_key(readings, READING_KEY, value_columns, scratch).selectExpr(
        "station_id",
        "observed_at_utc",
        *(
            f"{name} = 1 AS {name}" if name in _FLAGS else name
            for name in BRONZE_STATION_STATUS
            if name in value_columns
        ),
    )


def bike_counts(status: DataFrame) -> DataFrame:
    """Return readings with a non-null station ID, observation time and bike count."""
    return status.filter(
        "station_id IS NOT NULL AND observed_at_utc IS NOT NULL AND num_bikes_available IS NOT NULL"
    )


def _precedence_columns(schema: Schema, through: str, *keys: str) -> list[str]:
    names = list(schema)
    selected = names[: names.index(through) + 1]
    return [
        "_ingested_at",
        *(name for name in selected if name not in (*keys, "_ingested_at")),
    ]
