"""One station's dense series and its rolling features, computed inside a task."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# This function travels with the tasks, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEMA = """station_id string, period bigint, target bigint, level double, usual_share double,
    last_target bigint, last_events bigint, usual_last_share double, repeats bigint"""

# From this many days after an event on, the rolling features have forgotten it.
_LOOKBACK_DAYS = 9


def build_history_features(
    busy: pa.Table, periods_per_day: int, test: range
) -> pa.Table:
    """Expand a station's `events` and `target` per `period`; see `history.station_series`."""
    period = busy["period"].to_numpy()
    first_test_day = test.start // periods_per_day
    end_day = test.stop // periods_per_day
    busy_days = np.unique(period // periods_per_day)
    days, repeats = _get_weighted_days(
        np.union1d(busy_days, range(first_test_day, end_day)), end_day
    )
    periods = (days[:, None] * periods_per_day + np.arange(periods_per_day)).ravel()
    places = np.searchsorted(periods, period)
    events, target = (
        np.bincount(places, busy[name].to_numpy(), len(periods)).astype(np.int64)
        for name in ("events", "target")
    )
    # Day 0, the first of January 1970, was a Thursday.
    is_weekend = np.isin(days % 7, (2, 3))

    def earlier(values: np.ndarray, steps: int) -> np.ndarray:
        return np.concatenate([np.zeros(steps, values.dtype), values])[: len(values)]

    def sum_on_earlier_days_alike(values: np.ndarray) -> np.ndarray:
        by_day = values.reshape(-1, periods_per_day) * repeats[:, None]
        sums = np.zeros(by_day.shape)
        for alike in (np.flatnonzero(is_weekend), np.flatnonzero(~is_weekend)):
            sums[alike[1:]] = by_day[alike[:-1]].cumsum(axis=0)
        return sums.ravel()

    per_week = 7 * periods_per_day
    last_events = earlier(events, 1)
    events_before = earlier(events.cumsum(), 1)
    level = (events_before - earlier(events_before, per_week) + 1) / per_week
    exposure = sum_on_earlier_days_alike(level) + 1
    series = pa.table(
        {
            "station_id": pa.repeat(busy["station_id"][0], len(periods)),
            "period": periods,
            "target": target,
            "level": level,
            "usual_share": sum_on_earlier_days_alike(target) / exposure,
            "last_target": earlier(target, 1),
            "last_events": last_events,
            "usual_last_share": sum_on_earlier_days_alike(last_events) / exposure,
            "repeats": np.repeat(repeats, periods_per_day),
        }
    )
    return series if busy_days[0] < first_test_day else series.slice(0, 0)


def _get_weighted_days(
    marked: np.ndarray, end_day: int
) -> tuple[np.ndarray, np.ndarray]:
    """The days from each marked one to the next, and how many days each stands for.

    Once the events are forgotten, one quiet week stands for all that follow it.
    """
    offsets = np.arange(_LOOKBACK_DAYS + 7)
    days_left = np.diff(marked, append=end_day)[:, None] - offsets
    repeats = np.where(offsets < _LOOKBACK_DAYS, 1, -(-days_left // 7))
    return (marked[:, None] + offsets)[days_left > 0], repeats[days_left > 0]
