"""Refresh the station list and merge it into the SCD Type 2 station history."""

from __future__ import annotations

import logging
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlake.functions.temporal import timestamp_ntz_lit, utc_now
from flowlake.lake import catalog
from flowlake.lake.table import Watermark
from flowlake.lake.warehouse import Warehouse
from flowlake.plans.stations import station_history, station_xref, xref_match_rates
from flowlake.sources.feeds import get_current_station_list

log = logging.getLogger(__name__)


def refresh_station_list(
    warehouse: Warehouse, discovery: DataFrame, polls: DataFrame
) -> int:
    """Overwrite the bronze station list with each system's latest valid list; return the row count.

    The overwrite is atomic, because a partial list would leave trips without a matching station.
    """
    lineage = {
        "_ingested_at": timestamp_ntz_lit(utc_now()),
        "_batch_id": F.lit(uuid4().hex),
    }
    stations = get_current_station_list(discovery, polls).withColumns(lineage)
    loaded_count = warehouse.table(catalog.STATION_INFORMATION).replace(stations)
    log.info("%d stations loaded", loaded_count)
    return loaded_count


def merge_station_loads(
    warehouse: Warehouse, loads: DataFrame, watermark: Watermark | None = None
) -> None:
    """Idempotently merge one or more station list loads into the history table."""
    history = warehouse.table(catalog.STATION_HISTORY).create()
    history.rewrite(lambda existing: station_history(loads, existing), mark=watermark)


def store_station_xref(
    warehouse: Warehouse, trips: DataFrame, stations: DataFrame
) -> DataFrame:
    """Write the trip-code-to-station mapping and log match rates with and without the fallback."""
    xref = warehouse.store(catalog.STATION_XREF, station_xref(trips, stations))
    log.info(
        "match rate %s by code, %s with the fallback", *xref_match_rates(xref).first()
    )
    return xref
