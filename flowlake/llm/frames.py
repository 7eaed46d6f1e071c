"""Helpers for applying vectorised functions to text columns and staging intermediate results."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowlake.lake.scratch import ScratchDir
from flowlake.llm.arrays import slice_by_weight

# Process texts in slices small enough for their arrays to fit in the CPU cache.
SLICE_BYTES = 512 * 1024

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_bytes(texts: pa.Array):
    """Return each text's byte length plus one, so that every row has a nonzero weight."""
    return pc.binary_length(texts).fill_null(0).to_numpy() + 1


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size unless it is already set. Does not affect results.

    The 10,000-row default gives large text batches, of which the JVM and Python each hold several
    copies.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 8 * SLICE_BYTES)


def with_computed_columns(
    docs: DataFrame, compute: Callable[[pa.Array], Mapping], schema: str
) -> DataFrame:
    """Apply `compute` to slices of `text` and add its columns, replacing any of the same name."""
    limit_arrow_batch_size(docs.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    @F.arrow_udf(output_schema)
    def compute_batch(texts: pa.Array) -> pa.Array:
        results = [
            pa.record_batch(
                dict(compute(texts[row_slice])), arrow_schema
            ).to_struct_array()
            for row_slice in slice_by_weight(text_bytes(texts), SLICE_BYTES)
        ]
        return pa.concat_arrays(results)

    other_columns = [
        "`" + name.replace("`", "``") + "`"
        for name in docs.drop(*output_schema.names).columns
    ]
    # The generator blocks predicate pushdown, so the UDF is never evaluated twice for a row.
    return docs.select(
        *other_columns, F.inline(F.array(compute_batch(F.col("text").cast("string"))))
    )


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each worker loads it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(model))


class _SelfContainedPickle:
    """Wrapper that unpickles to the wrapped object, even where this package is not installed."""

    def __init__(self, content: object) -> None:
        self._content = content

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._content),)


class Workspace(ScratchDir):
    """Scratch space that deletes each pass's shuffle files as soon as its result is staged.

    Peak shuffle disk usage is then that of the largest pass rather than the sum of all passes.
    """

    write_options = {"compression": "zstd"}

    def stage(self, df: DataFrame, *partition_by: str) -> DataFrame:
        conf = df.sparkSession.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
        conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        try:
            return super().stage(df, *partition_by)
        finally:
            conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)

    def stage_counting(self, df: DataFrame) -> tuple[DataFrame, int]:
        staged, metrics = self.stage_measuring(df, n_rows="count(*)")
        return staged, metrics["n_rows"]
