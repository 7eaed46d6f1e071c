"""The storage root for all tables, topics, models and streaming checkpoints."""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from flowlake.functions.temporal import utc_now
from flowlake.lake import catalog
from flowlake.lake.files import Folder
from flowlake.lake.lease import lease
from flowlake.lake.scratch import ScratchDir
from flowlake.lake.table import Table, TableSpec
from flowlake.lake.topic import Topic
from flowlake.operators.joins import union_by_name


class Warehouse:
    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, location)
        self._tables: dict[str, Table] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared storage that lasts until the application exits."""
        return cls(spark, ScratchDir(spark).location)

    def table(self, spec: TableSpec | str) -> Table:
        """Return the table for a catalog spec or table name."""
        spec = catalog.TABLES[spec] if isinstance(spec, str) else spec
        if spec.name not in self._tables:
            location = self.folder.url(f"{spec.layer}/{spec.name}")
            self._tables.setdefault(spec.name, Table(self.spark, location, spec))
        return self._tables[spec.name]

    def create(self, *specs: TableSpec) -> list[Table]:
        """Return the given tables, creating any that don't exist as empty tables."""
        return [self.table(spec).create() for spec in specs]

    def read(self, spec: TableSpec | str) -> DataFrame:
        return self.table(spec).read()

    def store(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table and return its new contents."""
        self.table(spec).replace(df)
        return self.read(spec)

    def row_counts(self, table_names: Iterable[str]) -> DataFrame:
        """Return `table_name` and `row_count` for each table, computed from its data files."""
        count_dfs = (
            self.read(name).selectExpr(
                f"'{name}' AS table_name", "count(*) AS row_count"
            )
            for name in table_names
        )
        return union_by_name(*count_dfs)

    def register_views(self, prefix: str = "") -> list[str]:
        """Register the current version of every existing table as a Spark SQL temporary view."""
        table_names = [name for name in catalog.TABLES if self.table(name).exists()]
        for name in table_names:
            self.read(name).createOrReplaceTempView(prefix + name)
        return [prefix + name for name in table_names]

    def status_changes(self) -> Topic:
        return Topic(
            self.spark, self.folder.url("topics/status_changes"), catalog.STATUS_CHANGES
        )

    def checkpoint_location(self, stream_name: str) -> str:
        return self.folder.url(f"_checkpoints/{stream_name}")

    def new_model_location(self, name: str) -> str:
        """Return a path for a new model version. Earlier versions are kept and sort by time."""
        return self.folder.url(
            self.folder.fresh_name(f"models/{name}/{utc_now():%Y%m%dT%H%M%S}-")
        )

    def exclusive(
        self, job_name: str, wait: bool = False
    ) -> AbstractContextManager[None]:
        """Return a context manager that holds a lease to prevent concurrent runs of a job."""
        return lease(self.folder, job_name, wait=wait)

    def vacuum(self, keep_versions: int) -> None:
        """Delete the files of table versions that this run wrote and has since superseded."""
        for table in list(self._tables.values()):
            table.vacuum(keep_versions)
