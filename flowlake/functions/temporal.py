"""Arithmetic on time-zone-naive (TIMESTAMP_NTZ) timestamps.

Spark's `date_trunc`, `date_format`, `unix_seconds` and `timestampdiff` implicitly cast these values
using the session time zone. These functions avoid that cast, so results are session-independent.
"""

from __future__ import annotations

from datetime import UTC, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlake.functions.columns import ColumnOrName, as_column

# Time zone of the local timestamps in trip files.
LOCAL_ZONE = "America/New_York"

MINUTE = 60
HOUR = 3_600
DAY = 86_400
_MICROS_PER_SECOND = 1_000_000
_PLACEHOLDER_FORMAT = "yyyy"

# Inclusive epoch-second bounds of the years 1 to 9999.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def to_local_datetime(utc_time: datetime, zone: str = LOCAL_ZONE) -> datetime:
    return utc_time.replace(tzinfo=UTC).astimezone(ZoneInfo(zone)).replace(tzinfo=None)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal; `lit` would interpret the value in the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(' ')}'")


def epoch_seconds(time: ColumnOrName) -> Column:
    """Return seconds since the Unix epoch, rounded down to whole seconds."""
    return F.unix_seconds(_to_ltz(time))


def add_seconds(time: ColumnOrName, seconds: Column | int) -> Column:
    offset = seconds.cast("bigint") if isinstance(seconds, Column) else seconds
    return to_ntz(
        F.timestamp_micros(F.unix_micros(_to_ltz(time)) + offset * _MICROS_PER_SECOND)
    )


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC timestamp, or null if outside the years 1 to 9999."""
    seconds = as_column(seconds)
    in_range = seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return F.when(in_range, to_ntz(F.timestamp_seconds(seconds)))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end - start` with both truncated to whole seconds; negative if `end` is earlier."""
    return epoch_seconds(end) - epoch_seconds(start)


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return seconds_between(start, end) / float(MINUTE)


def exact_minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Like `minutes_between`, but with microsecond precision."""
    micros = F.unix_micros(_to_ltz(end)) - F.unix_micros(_to_ltz(start))
    return micros / float(MINUTE * _MICROS_PER_SECOND)


def to_utc(local_time: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Convert local time to UTC, treating times in a DST overlap or gap as standard time.

    Spark resolves an overlap to daylight saving time. Adding an hour before converting and then
    subtracting it gives the later instant in an overlap, and never exceeds the direct conversion
    elsewhere.
    """
    direct_micros, shifted_micros = (
        F.unix_micros(F.to_utc_timestamp(_to_ltz(time), zone))
        for time in (local_time, add_seconds(local_time, HOUR))
    )
    return to_ntz(
        F.timestamp_micros(
            F.greatest(direct_micros, shifted_micros - HOUR * _MICROS_PER_SECOND)
        )
    )


def to_local(utc_time: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    return to_ntz(F.from_utc_timestamp(_to_ltz(utc_time), zone))


def date_of(time: ColumnOrName) -> Column:
    return as_column(time).cast("date")


def month_start(time: ColumnOrName) -> Column:
    return F.trunc(date_of(time), "month")


def period_start(time: ColumnOrName, seconds: int) -> Column:
    """Floor `time` to the start of its fixed-length period; periods are aligned to midnight."""
    return to_ntz(F.timestamp_seconds(F.floor(epoch_seconds(time) / seconds) * seconds))


def hour_start(time: ColumnOrName) -> Column:
    return period_start(time, HOUR)


def date_key(time: ColumnOrName) -> Column:
    """Return the date as a YYYYMMDD integer."""
    day = date_of(time)
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def time_key(time: ColumnOrName) -> Column:
    return F.hour(time).cast("bigint")


def day_of_week(time: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(date_of(time)) - 1


def to_ntz(time: Column) -> Column:
    """Convert an instant to a TIMESTAMP_NTZ in UTC; the inverse of `_to_ltz`."""
    return F.to_timestamp_ntz(time, F.lit(_PLACEHOLDER_FORMAT))


def _to_ltz(time: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ to a TIMESTAMP_LTZ, interpreting it as UTC.

    Given a format, Spark's parsing functions change a timestamp's type but not its value. The
    format itself is unused. Unlike a cast, this ignores the session time zone and has no overhead.
    """
    return F.to_timestamp(time, _PLACEHOLDER_FORMAT)
