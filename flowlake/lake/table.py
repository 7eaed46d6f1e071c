"""Parquet tables with atomic writes.

Spark's overwrite mode deletes a folder's contents before writing, so an interrupted job corrupts
the table. Here every write goes to a new folder, and a small commit file then lists the folders
that make up the table. A commit can include a `Watermark`, which makes the write idempotent.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field, replace
from datetime import date
from hashlib import sha256
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flowlake.lake.files import Folder, write_files
from flowlake.lake.journal import ConcurrentWriteError, Journal
from flowlake.lake.key_index import KeyIndex
from flowlake.lake.scratch import ScratchDir
from flowlake.operators.joins import union_by_name, semi_join, anti_join
from flowlake.operators.sieve import key_hash, split_by_bloom_filter
from flowlake.schemas import Schema, to_ddl

# The folder name that Spark uses for null partition values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Folder prefixes for unclustered and clustered writes.
_PLAIN = "data/write=w"
_CLUSTERED = "data/write=c"

# Rows count as scattered if writing them without a shuffle would average fewer rows per file.
MIN_ROWS_PER_FILE = 1_000
# A task sorts its rows by partition before writing. This many trip records take about 500 MB.
MAX_ROWS_PER_TASK = 1_500_000


class DatePartition(NamedTuple):
    """Partitioning by `expression`. The column is hidden unless it is part of the schema."""

    column: str
    expression: str


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage layout.

    `indexed_by` is a lookup key from which the partition can't be derived. Compaction sorts by
    `clustered_by`.
    """

    layer: str
    name: str
    schema: Schema
    partition: DatePartition | None = None
    write_options: Mapping[str, str] = field(default_factory=dict)
    file_format: str = "parquet"
    indexed_by: str | None = None
    clustered_by: str | None = None


class Watermark(NamedTuple):
    """A writer's progress: a batch ID or any other monotonically increasing position."""

    writer: str
    position: int

    @property
    def label(self) -> str:
        return f"{self.writer}-{self.position:010d}"


class _RowDistribution(NamedTuple):
    """Whether tasks would write small files, and how many splits the largest task needs."""

    is_scattered: bool = False
    turns: int = 1

    def portioned(self, df: DataFrame) -> DataFrame:
        """Split each task into hash buckets. Scanning once per bucket is cheaper than spilling."""
        if self.turns == 1:
            return df
        bucket = F.pmod(F.hash(df.columns[0]), F.lit(self.turns))
        return union_by_name(
            *(df.filter(bucket == bucket_id) for bucket_id in range(self.turns))
        )


@dataclass(frozen=True)
class Snapshot:
    """A table's state at one version: its managed folders and external (`adopted`) files."""

    version: int = 0
    folders: Sequence[str] = ()
    adopted: Sequence[str] = ()
    marks: dict[str, int] = field(default_factory=dict)

    @property
    def content(self) -> str:
        """A fingerprint shared by versions that reference the same files."""
        return sha256(repr([*self.folders, *self.adopted]).encode()).hexdigest()[:16]

    def covers(self, mark: Watermark | None) -> bool:
        if mark is None or mark.writer not in self.marks:
            return False
        return self.marks[mark.writer] >= mark.position


class Table:
    """A versioned table with optimistic concurrency control.

    Appends can run concurrently with any write. Other writes fail, leaving the table unchanged,
    if another writer commits first.

    With `gather`, writes shuffle rows so that each partition has few files. The shuffle uses more
    disk than the output, so large writes disable it unless `is_scattered` shows it is needed.
    """

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec) -> None:
        self.spark = spark
        self.spec = spec
        self._folder = Folder(spark, location)
        self._commits = Journal(self._folder, "_commits")
        self._index = KeyIndex(spark, self._folder)
        self._latest = Snapshot()
        self._superseded: dict[str, int] = {}
        self._last_scan: tuple[Sequence[str], DataFrame | None] = ((), None)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version` (default: latest). Version 0 precedes table creation."""
        if version is None:
            self._latest = self.snapshot(self._commits.latest())
            return self._latest
        if version == self._latest.version:
            return self._latest
        if version == 0:
            return Snapshot()
        commit = self._commits.read(version)
        return Snapshot(version, commit["folders"], commit["adopted"], commit["marks"])

    def exists(self) -> bool:
        return self.snapshot().version > 0

    def has_files(self) -> bool:
        current = self.snapshot()
        return bool(current.folders or current.adopted)

    def position(self, writer: str) -> int | None:
        """Return the position of the writer's last committed watermark."""
        return self.snapshot().marks.get(writer)

    def partitions(self) -> list[str]:
        """Return the sorted ISO dates that have a partition folder."""
        return sorted(
            {_parse_partition_value(name) for name in self.snapshot().folders}
            - {NULL_PARTITION}
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of `df`, at most one per calendar day."""
        partitions_df = df.select(_partition_name(self.spec.partition.expression))
        return {row[0] for row in partitions_df.distinct().collect()}

    def is_scattered(self, df: DataFrame) -> bool:
        """Check if writing without a shuffle would create many small files. Scans `df` once."""
        return self._spread(df).is_scattered

    def read(
        self, partitions: Collection[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the whole table or the given partitions. A missing table reads as empty."""
        return self._read(self.snapshot(version), partitions)

    def read_latest(self, as_of: date = date.max) -> DataFrame:
        """Read a small subset that includes the latest row as of any time on the given day."""
        if self.snapshot().adopted:
            return self.read()
        return self.read(
            [day for day in self.partitions() if day <= as_of.isoformat()][-2:]
        )

    def read_days(self, start: date, end: date = date.max) -> DataFrame:
        """Read the partitions in an inclusive date range. May also return rows outside it."""
        if self.snapshot().adopted:
            return self.read()
        return self.read(
            [day for day in self.partitions() if str(start) <= day <= str(end)]
        )

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        """Read one or more folders, adding `_folder`, `_file` and `_row` (index in the file)."""
        path_parts = [F.lit("data/write="), F.col("write")]
        if self.spec.partition:
            column = self.spec.partition.column
            path_parts += [F.lit(f"/{column}="), _partition_name(column)]
        return self._listed(folders).select(
            *self.spec.schema,
            F.concat(*path_parts).alias("_folder"),
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.row_index").alias("_row"),
        )

    def read_written(self, from_version: int | None, to_version: int) -> DataFrame:
        """Read the files in `to_version`, excluding those in `from_version` if given."""
        return self._read(
            _diff_snapshots(self.snapshot(to_version), self.snapshot(from_version or 0))
        )

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows whose `indexed_by` key occurs in `keys_df`."""
        return semi_join(
            self.read(self._partitions_with(keys_df)), keys_df, [self.spec.indexed_by]
        )

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the table partitions that the rows of `df` belong to."""
        return self.read(self.partitions_of(df) if self._has_partitions() else None)

    def partitions_written_since(self, version: int | None) -> set[str] | None:
        """Return the partitions with files added after `version`, or None for all partitions."""
        if version is None:
            return None
        added = _diff_snapshots(self.snapshot(), self.snapshot(version))
        return (
            None
            if added.adopted
            else {_parse_partition_value(name) for name in added.folders}
        )

    def create(self) -> Table:
        """Create an empty table and record its schema, unless the table already exists."""
        current = self.snapshot()
        if current.version == 0:
            self._commit(current, [], [])
        return self

    def adopt(self, location: str) -> Table:
        """Register external Parquet files as the table's data without copying or changing them."""
        self._commit(self.snapshot(), [], [Folder(self.spark, location).location])
        return self

    def append(
        self, df: DataFrame, mark: Watermark | None = None, gather: bool = True
    ) -> int:
        """Append `df`, matching columns by name, and return the number of rows written."""
        if self.snapshot().covers(mark):
            return 0
        new_folders, row_count = self._store(self._arranged(df, gather))
        while not (current := self.snapshot()).covers(mark):
            with suppress(ConcurrentWriteError):
                self._commit(
                    current, [*current.folders, *new_folders], current.adopted, mark
                )
                return row_count
        return 0

    def replace(
        self, df: DataFrame, mark: Watermark | None = None, gather: bool = True
    ) -> int:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        return self._write(self.snapshot(), self._arranged(df, gather), [], mark)

    def copy_from(self, df: DataFrame, mark: Watermark | None = None) -> int:
        """Overwrite the table with rows read directly from files, shuffling only if scattered."""
        return self._write(self.snapshot(), self._arranged_in_place(df), [], mark)

    def replace_if_different(
        self, df: DataFrame, mark: Watermark | None = None
    ) -> None:
        """Like `replace`, but keep the files and `content` fingerprint if the data is unchanged."""
        current = self.snapshot()
        if current.covers(mark):
            return
        if self.has_files():
            existing_df = self._read(current)
            df = self._conform(df)
            if existing_df.exceptAll(df).union(df.exceptAll(existing_df)).isEmpty():
                self._commit(current, current.folders, current.adopted, mark)
                return
        self.replace(df, mark)

    def forget(self, writer: str) -> None:
        """Reset a writer's watermark so that it restarts from the beginning."""
        current = self.snapshot()
        if writer in current.marks:
            other_marks = {
                name: pos for name, pos in current.marks.items() if name != writer
            }
            self._commit(
                replace(current, marks=other_marks), current.folders, current.adopted
            )

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Collection[str] | None = None,
        mark: Watermark | None = None,
    ) -> int:
        """Apply `transform` to the given partitions (default: all) and overwrite them.

        Output rows that belong to other partitions are appended to those partitions.
        """
        current = self.snapshot() if partitions is None else self.own_all_files()
        retained_folders = _exclude_partitions(current.folders, partitions)
        transformed_df = transform(self._read(current, partitions))
        return self._write(
            current, self._arranged(transformed_df), retained_folders, mark
        )

    def fold_in(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        mark: Watermark | None = None,
    ) -> None:
        """Union `df` with the partitions it affects, apply `combine`, and overwrite them."""
        if not self.snapshot().covers(mark):
            partitions = self.partitions_of(df) if self._has_partitions() else None
            self.rewrite(
                lambda existing_df: combine(existing_df.unionByName(df)),
                partitions,
                mark,
            )

    def merge(
        self,
        source_df: DataFrame,
        keys: Sequence[str],
        mark: Watermark | None = None,
        replacing: DataFrame | None = None,
        within: Collection[str] | None = None,
        gather: bool = True,
    ) -> None:
        """Upsert `source_df`, matching on `keys` with null-safe equality.

        If `replacing` is given, existing rows that match its keys are deleted instead. The search
        is limited to the `within` partitions, or else pruned using the table's index. Only folders
        with deleted rows are rewritten, and their remaining rows are copied without a shuffle.
        `source_df` is evaluated more than once, so stage it if it is expensive to compute.
        """
        if self.snapshot().covers(mark):
            return
        delete_keys_df = source_df if replacing is None else replacing
        if not self._has_partitions():
            retained_df = anti_join(self.read(), delete_keys_df, keys)
            self.replace(retained_df.union(self._conform(source_df)), mark, gather)
            return
        current = self.snapshot()
        if within is None and list(keys) == [self.spec.indexed_by]:
            within = self._partitions_with(delete_keys_df)
        dfs = [self._arranged(source_df, gather)]
        with ScratchDir(self.spark) as scratch:
            if affected_folders := set(current.folders) - set(
                _exclude_partitions(current.folders, within)
            ):
                matched_df = semi_join(
                    self.read_folders(affected_folders), delete_keys_df, keys
                )
                matched_keys_df, metrics = scratch.stage_measuring(
                    matched_df.select(*keys, "_folder").distinct(),
                    folders="collect_set(_folder)",
                )
                affected_folders = set(metrics["folders"])
            if affected_folders:
                existing_df = self.read_folders(affected_folders).select(
                    *self.spec.schema
                )
                retained_df, false_positives_df = _remaining(
                    existing_df, matched_keys_df, keys, scratch
                )
                retained_df = self._spread(retained_df).portioned(retained_df)
                dfs += [
                    self._arranged(retained_df, gather=False),
                    self._arranged(false_positives_df),
                ]
            if current.adopted:
                existing_df = self._read(replace(current, folders=()))
                matched_keys_df = scratch.stage(
                    semi_join(
                        existing_df.select(*keys).distinct(), delete_keys_df, keys
                    )
                )
                retained_df, false_positives_df = _remaining(
                    existing_df, matched_keys_df, keys, scratch
                )
                dfs += [
                    self._arranged_in_place(retained_df),
                    self._arranged(false_positives_df),
                ]
            self._write(
                current,
                union_by_name(*dfs),
                sorted(set(current.folders) - affected_folders),
                mark,
            )

    def drop_partitions(self, partitions: Collection[str]) -> None:
        """Drop the given partitions without rewriting the others."""
        current = self.own_all_files()
        retained_folders = _exclude_partitions(current.folders, partitions)
        if len(retained_folders) < len(current.folders):
            self._commit(current, retained_folders, [])

    def drop_rows_of(self, version: int, mark: Watermark | None = None) -> None:
        """Remove all data from an earlier version, keeping rows appended since then."""
        current = self.snapshot()
        added = _diff_snapshots(current, self.snapshot(version))
        self._commit(current, added.folders, added.adopted, mark)

    def compact(
        self, partitions: Collection[str] | None = None, max_folders: int = 1
    ) -> None:
        """Compact partitions that have more than `max_folders` folders into well-sized files.

        If the table is `clustered_by` a column, each partition's files then hold consecutive ranges
        of that column, which enables data skipping. Compaction is idempotent.
        """
        if self.spec.partition is None:
            self.rewrite(lambda df: df.hint("rebalance"))
            return
        current = self.own_all_files()
        order = self.spec.clustered_by
        # Count unsorted folders twice so that even a single-folder partition gets clustered.
        unsorted = [
            name for name in current.folders if order and name.startswith(_PLAIN)
        ]
        folder_counts = Counter(
            map(_parse_partition_value, [*current.folders, *unsorted])
        )
        to_compact = [
            day
            for day in partitions or folder_counts
            if folder_counts[day] > max_folders
        ]
        if to_compact:
            df = self._arranged(self._read(current, to_compact), order=order)
            new_folders, _ = self._store(df, _CLUSTERED if order else _PLAIN)
            self._commit(
                current,
                [*_exclude_partitions(current.folders, to_compact), *new_folders],
                [],
            )

    def own_all_files(self) -> Snapshot:
        """Copy external files into the partitioned layout that partition operations require."""
        if self.snapshot().adopted:
            self.copy_from(self.read())
        return self.snapshot()

    def vacuum(self, keep_versions: int) -> None:
        """Delete folders written by this instance that the retained versions don't reference."""
        for name, version in list(self._superseded.items()):
            if version + keep_versions <= self._latest.version:
                self._folder.remove_own(name)
                del self._superseded[name]

    def unused_folders(self) -> list[str]:
        """List folders that the current version doesn't reference, for lifecycle rules to delete.

        This includes folders used by in-progress writes or by readers of earlier versions, so the
        storage lifecycle rules should be age-based.
        """
        used = set(self.snapshot().folders)
        write_folders = (f"data/{name}" for name in self._folder.names("data"))
        leaves = (leaf for name in write_folders for leaf in self._leaves(name))
        unused = [
            *(leaf for leaf in leaves if leaf not in used),
            *self._index.unused_folders(),
        ]
        return [self._folder.url(name) for name in unused]

    def _partitions_with(self, keys_df: DataFrame) -> set[str]:
        """Refresh the index and return the partitions that may contain the given keys."""
        if not self.has_files():
            return set()
        current = self.snapshot()
        indexed = self.snapshot(self._index.version() or 0)
        hash_col = F.xxhash64(self.spec.indexed_by).alias("key_hash")
        added = _diff_snapshots(current, indexed)
        if added.folders or added.adopted:
            partition_col = _partition_name(self.spec.partition.expression)
            entries_df = self._read(added).select(hash_col, partition_col)
            self._index.add(
                entries_df, current.version, anew=added.content == current.content
            )
        with self._index.matches(keys_df.select(hash_col)) as matched_df:
            return {partition for (partition,) in matched_df.collect()}

    def _has_partitions(self) -> bool:
        return self.spec.partition is not None and self.has_files()

    def _read(
        self, snapshot: Snapshot, partitions: Collection[str] | None = None
    ) -> DataFrame:
        dfs = []
        if selected := set(snapshot.folders) - set(
            _exclude_partitions(snapshot.folders, partitions)
        ):
            dfs.append(self._scan(snapshot.folders, selected, partitions))
        if snapshot.adopted:
            external_df = self.spark.read.schema(to_ddl(self.spec.schema)).parquet(
                *snapshot.adopted
            )
            if partitions is not None:
                partition_col = _partition_name(self.spec.partition.expression)
                external_df = external_df.filter(partition_col.isin(*partitions))
            dfs.append(external_df)
        return (
            union_by_name(*dfs) if dfs else self._conform(self.spark.range(0).limit(0))
        )

    def _scan(
        self,
        folders: Sequence[str],
        selected: Collection[str],
        partitions: Collection[str] | None,
    ) -> DataFrame:
        """Scan the selected folders. Folders are immutable, so a full file listing is cached."""
        cached_folders, df = self._last_scan
        if cached_folders != folders:
            df = self._listed(selected)
            if len(selected) == len(folders):
                self._last_scan = folders, df
        elif partitions is not None:
            df = df.filter(
                _partition_name(self.spec.partition.column).isin(*partitions)
            )
        return df.selectExpr(*self.spec.schema)

    def _listed(self, folders: Collection[str]) -> DataFrame:
        partition_schema = (
            {self.spec.partition.column: "date"} if self.spec.partition else {}
        )
        reader = self.spark.read.schema(to_ddl(self.spec.schema | partition_schema))
        urls = [self._folder.url(name) for name in sorted(folders)]
        return reader.load(
            urls, self.spec.file_format, basePath=self._folder.url("data")
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        """Cast to the table schema, filling missing columns with null and dropping extra ones."""
        input_columns = set(df.columns)
        return df.selectExpr(
            *(
                f"CAST({name if name in input_columns else 'NULL'} AS {sql_type}) AS {name}"
                for name, sql_type in self.spec.schema.items()
            )
        )

    def _write(
        self,
        base: Snapshot,
        df: DataFrame,
        retained_folders: Sequence[str],
        mark: Watermark | None,
    ) -> int:
        if base.covers(mark):
            return 0
        new_folders, row_count = self._store(df)
        self._commit(base, [*retained_folders, *new_folders], [], mark)
        return row_count

    def _arranged(
        self, df: DataFrame, gather: bool = True, order: str | None = None
    ) -> DataFrame:
        """Apply the table schema, add the partition column and distribute rows for writing."""
        df = self._conform(df)
        if self.spec.partition is None:
            return df
        column, expression = self.spec.partition
        df = df.withColumn(column, F.expr(expression))
        if order:
            # Salt the sort with a row hash so that a skewed value can span several files.
            return df.orderBy(column, order, F.xxhash64(*self.spec.schema))
        # Rebalancing writes a small partition to one file and splits a large one across tasks.
        return df.hint("rebalance", column) if gather else df

    def _arranged_in_place(self, df: DataFrame) -> DataFrame:
        distribution = self._spread(df)
        if distribution.is_scattered:
            return self._arranged(df)
        return self._arranged(distribution.portioned(df), gather=False)

    def _spread(self, df: DataFrame) -> _RowDistribution:
        if self.spec.partition is None:
            return _RowDistribution()
        partition_col = F.expr(self.spec.partition.expression).alias("partition")
        task_partitions_df = df.select(
            F.spark_partition_id().alias("task"), partition_col
        )
        task_stats_df = task_partitions_df.groupBy("task").agg(
            F.expr("count(*) AS rows"),
            F.expr("size(collect_set(struct(`partition`))) AS files"),
        )
        avg_file_rows, max_task_rows = task_stats_df.selectExpr(
            "sum(rows) / sum(files)", "max(rows)"
        ).first()
        if max_task_rows is None:
            return _RowDistribution()
        num_splits = ceil(max_task_rows / MAX_ROWS_PER_TASK)
        return _RowDistribution(
            avg_file_rows / num_splits < MIN_ROWS_PER_FILE, num_splits
        )

    def _store(self, df: DataFrame, prefix: str = _PLAIN) -> tuple[list[str], int]:
        """Write prepared rows to uncommitted folders and return the folders and row count."""
        partition_cols = [self.spec.partition.column] if self.spec.partition else []
        name = self._folder.fresh_name(prefix)
        observation = Observation()
        observed_df = df.observe(observation, F.expr("count(*) AS rows"))
        url = self._folder.url(name)
        write_files(
            observed_df,
            url,
            partition_cols,
            self.spec.file_format,
            **self.spec.write_options,
        )
        if row_count := observation.get["rows"]:
            return self._leaves(name), row_count
        self._folder.remove_own(name)
        return [], 0

    def _leaves(self, name: str) -> list[str]:
        if not self.spec.partition:
            return [name]
        return [f"{name}/{child}" for child in self._folder.names(name) if "=" in child]

    def _commit(
        self,
        base: Snapshot,
        folders: Sequence[str],
        external_paths: Sequence[str],
        mark: Watermark | None = None,
    ) -> None:
        marks = base.marks | dict([mark] if mark else [])
        manifest = {
            "folders": list(folders),
            "adopted": list(external_paths),
            "marks": marks,
        }
        self._commits.write(
            base.version + 1, {"schema": to_ddl(self.spec.schema)} | manifest
        )
        self._latest = Snapshot(base.version + 1, **manifest)
        removed = set(base.folders) - set(folders)
        self._superseded |= {
            name: base.version for name in removed if self._folder.is_own(name)
        }


def _remaining(
    existing_df: DataFrame,
    delete_keys_df: DataFrame,
    keys: Sequence[str],
    scratch: ScratchDir,
) -> tuple[DataFrame, DataFrame]:
    """Return the rows whose keys are not in `delete_keys_df`, as two DataFrames.

    The first holds the Bloom filter negatives, which need no shuffle. The second holds the few
    false positives, which are recovered with an anti join.
    """
    candidates_df, retained_df = split_by_bloom_filter(
        existing_df, keys, delete_keys_df.select(key_hash(keys)), scratch
    )
    return retained_df, anti_join(candidates_df, delete_keys_df, keys)


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _partition_name(date_expr: str) -> Column:
    return F.expr(f"coalesce(string({date_expr}), '{NULL_PARTITION}')")


def _exclude_partitions(
    folders: Iterable[str], partitions: Collection[str] | None
) -> list[str]:
    if partitions is None:
        return []
    return [name for name in folders if _parse_partition_value(name) not in partitions]


def _diff_snapshots(later: Snapshot, earlier: Snapshot) -> Snapshot:
    earlier_paths = {*earlier.folders, *earlier.adopted}
    return Snapshot(
        later.version,
        [name for name in later.folders if name not in earlier_paths],
        [location for location in later.adopted if location not in earlier_paths],
    )
