"""Update a warehouse's live tables from its status topic."""

from __future__ import annotations

from functools import partial

from flowlake.lake import catalog
from flowlake.lake.warehouse import Warehouse
from flowlake.streaming import monitors, readings
from flowlake.streaming.consume import to_reading_stream

LIVE_TABLES = (
    "station_board",
    "reading_gaps",
    "coverage_sessions",
    "lag_windows",
    "messages_per_minute",
)


def maintain_live_table(
    warehouse: Warehouse,
    name: str,
    every: str | None = None,
    batch_bytes: int | None = None,
) -> None:
    """Update one of `LIVE_TABLES` from the topic's backlog, or continuously at interval `every`."""
    messages = warehouse.status_changes().stream(batch_bytes)
    bronze = to_reading_stream(messages)
    read_stations = partial(warehouse.read, catalog.DIM_STATION)
    match name:
        case "station_board":
            readings.maintain_board(warehouse, bronze, read_stations, every=every)
        case "reading_gaps":
            readings.maintain_gaps(warehouse, bronze, every)
        case "coverage_sessions":
            readings.maintain_coverage(warehouse, bronze, every)
        case "lag_windows":
            monitors.maintain_lag_windows(warehouse, bronze, every)
        case "messages_per_minute":
            monitors.maintain_message_counts(warehouse, messages, every)
        case _:
            raise ValueError(f"{name!r} is not one of {LIVE_TABLES}")
