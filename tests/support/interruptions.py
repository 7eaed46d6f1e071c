"""Helpers for delivering input in micro-batches and injecting failures into running jobs."""

from __future__ import annotations

import os
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from flowlake.lake.table import Table
from flowlake.lake.warehouse import Warehouse
from flowlake.schemas import INPUT_TABLES
from flowlake.sources.inputs import stream_parquet
from tests.support.tables import make_arrow_table


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


class Inbox:
    """A landing directory for an input table, streamed one file per micro-batch."""

    def __init__(self, spark, base_dir: Path, table: str) -> None:
        self._spark = spark
        self._schema = INPUT_TABLES[table]
        self._folder = base_dir / table
        self._folder.mkdir()

    def deliver(self, *batches: list[dict]) -> None:
        for rows in batches:
            file_index = len(list(self._folder.iterdir()))
            path = self._folder / f"{file_index}.parquet"
            pq.write_table(make_arrow_table(self._schema, rows), path)
            os.utime(path, (1_700_000_000 + file_index,) * 2)

    def stream(self) -> DataFrame:
        return stream_parquet(
            self._spark, str(self._folder), self._schema, batch_bytes=1
        )


def pieces(rows: list[dict], num_chunks: int) -> list[list[dict]]:
    return [
        rows[len(rows) * i // num_chunks : len(rows) * (i + 1) // num_chunks]
        for i in range(num_chunks)
    ]


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Open a new warehouse instance at the same location to simulate a process restart."""
    return Warehouse(warehouse.spark, warehouse.folder.location)


@contextmanager
def unreadable(table: Table, partitions: Collection[str]) -> Iterator[None]:
    """Temporarily corrupt the given partitions' files so that any read of them fails."""
    paths = [Path(unquote(urlparse(url).path)) for url in table.read().inputFiles()]
    backups = {
        path: path.read_bytes()
        for path in paths
        if path.parent.name[-10:] in partitions
    }
    assert backups
    for path, content in backups.items():
        path.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for path, content in backups.items():
            path.write_bytes(content)


def crash_after_commit_to(table_name: str):
    """Return a patch that crashes a job right after it commits its first write to the table."""
    original_commit = Table._commit

    def commit_and_crash(table, base, folders, *args):
        original_commit(table, base, folders, *args)
        if table.spec.name == table_name and folders:
            raise SimulatedCrash(table_name)

    return patch.object(Table, "_commit", commit_and_crash)


def run_with_crashes(
    warehouse: Warehouse, job: Callable[[Warehouse], object], *tables: str
):
    """Crash the job after a commit to each table in turn, then rerun it to completion."""
    for table in tables:
        with (
            crash_after_commit_to(table),
            pytest.raises(
                (SimulatedCrash, StreamingQueryException),
                match=rf"(^|Stopped: ){table}",
            ),
        ):
            job(reopen_warehouse(warehouse))
    return job(reopen_warehouse(warehouse))
