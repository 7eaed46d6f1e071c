"""Stage intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flowlake.lake.files import Folder, write_files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the checkpoint folder. Only local sessions fall back to the system temp directory."""
    context = spark.sparkContext
    location = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if location:
        return Folder(spark, location)
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return Folder(spark, f"file://{tempfile.gettempdir()}")


class ScratchDir:
    """A temporary directory under the shared folder.

    It is deleted when its `with` block exits, or on application exit if used without one.
    """

    write_options: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._shared = get_shared_folder(spark)
        self._name = self._shared.fresh_name("flowlake-")
        self.location = self._shared.make(self._name)
        self._shared.remove_own(self._name, at_exit=True)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *_: object) -> None:
        self._shared.remove_own(self._name)

    def stage(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize `rows` as Parquet and read them back.

        This truncates the lineage and lets Spark plan downstream joins using the actual data size.
        """
        url = self._shared.url(self._shared.fresh_name(f"{self._name}/"))
        write_files(rows, url, partition_by, **self.write_options)
        return self._spark.read.schema(rows.schema).parquet(url)

    def stage_measuring(
        self, rows: DataFrame, /, **aggregates: str
    ) -> tuple[DataFrame, dict]:
        """Stage `rows`, and evaluate SQL aggregates over them in the same pass."""
        observation = Observation()
        metrics = [F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
        return self.stage(rows.observe(observation, *metrics)), observation.get


def stage(rows: DataFrame) -> DataFrame:
    """Stage rows that must stay readable until the application exits."""
    return ScratchDir(rows.sparkSession).stage(rows)
