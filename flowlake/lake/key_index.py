"""Look up the partitions that may contain given keys, without shuffling the stored keys."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from flowlake.lake.files import Folder
from flowlake.lake.journal import Journal
from flowlake.operators.partitioning import get_shuffle_partitions


class KeyIndex:
    """An index from `key_hash` to `partition`, stored as Parquet and bucketed by the hash.

    The index is append-only. A duplicate or stale entry may cost an extra partition scan but does
    not affect results, so the index need not be committed atomically with its table.
    """

    def __init__(self, spark: SparkSession, folder: Folder) -> None:
        self._spark, self._folder = spark, folder
        self._journal = Journal(folder, "_index/progress")

    def version(self) -> int | None:
        """Return the latest fully indexed table version, or None if there is no index yet."""
        return self._state()["version"] if self._journal.latest() else None

    def add(self, entries: DataFrame, version: int, anew: bool) -> None:
        """Add entries up to `version`. With `anew`, rebuild the index from a full set of entries."""
        initial_state = {
            "name": f"_index/entries-{uuid4().hex}",
            "buckets": get_shuffle_partitions(entries),
        }
        state = initial_state if anew else self._state()
        with self._registered(state) as table:
            entries.repartition(state["buckets"], "key_hash").write.insertInto(table)
        self._journal.write(self._journal.latest() + 1, state | {"version": version})

    @contextmanager
    def matches(self, hashes: DataFrame) -> Iterator[DataFrame]:
        """Yield the distinct partitions for the given key hashes. The join shuffles only `hashes`."""
        with self._registered(self._state()) as table:
            matched = self._spark.table(table).join(hashes, "key_hash", "left_semi")
            yield matched.select("partition").distinct()

    def unused_folders(self) -> list[str]:
        used = (
            {"_index/progress", self._state()["name"]}
            if self._journal.latest()
            else set()
        )
        return sorted(
            {f"_index/{name}" for name in self._folder.names("_index")} - used
        )

    def _state(self) -> dict:
        return self._journal.read(self._journal.latest())

    @contextmanager
    def _registered(self, state: dict) -> Iterator[str]:
        """Temporarily register the index as an external table and yield its name.

        Spark supports bucketing only through its catalog. Dropping the table keeps the files.
        """
        table = f"flowlake_index_{uuid4().hex}"
        location = (
            self._folder.make(state["name"]).replace("\\", "\\\\").replace("'", "\\'")
        )
        self._spark.sql(
            f"""
            CREATE TABLE {table} (key_hash bigint, `partition` string) USING parquet
            CLUSTERED BY (key_hash) INTO {state["buckets"]} BUCKETS LOCATION '{location}'"""
        )
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE {table}")
