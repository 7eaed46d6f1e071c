"""Load input tables from a data directory and build the base models that most queries use."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from flowlake.lake import catalog
from flowlake.lake.scratch import ScratchDir
from flowlake.lake.table import TableSpec
from flowlake.lake.warehouse import Warehouse
from flowlake.plans import facts, silver
from flowlake.plans.stations import dim_station, station_codes, station_history
from flowlake.sources.inputs import has_input, input_path, read_input, stream_input

# Default reporting week.
WEEK_START = datetime(2025, 3, 22)
WEEK_END = datetime(2025, 3, 29)

_WAREHOUSE_TABLES = {
    "trip_archives": catalog.LANDED_ARCHIVES,
    "bronze_trips": catalog.TRIPS,
    "bronze_station_status": catalog.STATION_STATUS,
    "station_loads": catalog.STATION_INFORMATION,
    "ingestion_manifest": catalog.MANIFEST,
    "test_results": catalog.TEST_RESULTS,
}


@dataclass(frozen=True)
class DataLoader:
    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        return read_input(self.spark, self.folder, table)

    def stream(self, table: str, batch_bytes: int | None = None) -> DataFrame:
        return stream_input(self.spark, self.folder, table, batch_bytes)

    def warehouse(self, *tables: str) -> Warehouse:
        """Create a temporary warehouse seeded with the given input tables, without copying them.

        Missing input tables start empty, as the manifest and test results do on a first run.
        """
        warehouse = Warehouse.temporary(self.spark)
        for table in tables:
            if has_input(self.spark, self.folder, table):
                warehouse.table(_WAREHOUSE_TABLES[table]).adopt(
                    input_path(self.folder, table)
                )
        return warehouse

    def store(self, table: TableSpec, df: DataFrame) -> DataFrame:
        return self.warehouse().store(table, df)

    def trips(
        self, last_column: str = "_batch_id", scratch: ScratchDir | None = None
    ) -> DataFrame:
        """Return silver trips with the bronze columns up to `last_column`."""
        return silver.stg_trips(self.read("bronze_trips"), last_column, scratch)

    def status(
        self, last_column: str = "_batch_id", scratch: ScratchDir | None = None
    ) -> DataFrame:
        """Return silver status readings with the bronze columns up to `last_column`."""
        return silver.stg_station_status(
            self.read("bronze_station_status"), last_column, scratch
        )

    def observations(self) -> DataFrame:
        """Return bronze status readings with their observation time.

        Duplicates share the same observation time, so no deduplication is needed.
        """
        return silver.with_observation_time(self.read("bronze_station_status"))

    def stations(self) -> DataFrame:
        return dim_station(station_history(self.read("station_loads")))

    def trip_fact(
        self, stations: DataFrame, scratch: ScratchDir | None = None
    ) -> DataFrame:
        return facts.fct_trip(
            self.trips("member_casual", scratch), station_codes(stations)
        )

    def status_fact(
        self,
        stations: DataFrame,
        scratch: ScratchDir | None = None,
        in_day_order: bool = False,
    ) -> DataFrame:
        status = self.status(scratch=scratch)
        latest_per_day = facts.last_observation_per_day(self.observations())
        return facts.fct_station_status(
            status, stations, latest_per_day, in_day_order=in_day_order
        )
