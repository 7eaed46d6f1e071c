"""Parse and validate zipped trip CSVs.

Zip files are not splittable, so the task that reads one only decompresses it. Its records are then
shuffled in blocks to distribute parsing, casting and writing of large archives across the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.lake.scratch import ScratchDir
from flowlake.operators.evaluation import with_column_once
from flowlake.operators.joins import anti_join
from flowlake.schemas import TRIP_FIELDS
from flowlake.sources import unzip

# Required formats for non-string fields; Spark's casts alone are too permissive.
_TYPE_PATTERNS = {
    "timestamp_ntz": r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?\z",
    "double": r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z",
}
_POSITIONAL_COLUMNS = [f"_{position}" for position in range(len(TRIP_FIELDS))]
_CSV_RECORD_SCHEMA = ", ".join(
    f"{name} string" for name in [*_POSITIONAL_COLUMNS, "problem"]
)
_RECORD_PATTERN = r"\A" + ",".join([unzip.FIELD_PATTERN] * len(TRIP_FIELDS)) + r"\z"
_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "problem"}


def read_archive_files(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read a directory of zip files as an archive table. `etag` is unknown and set to null."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.zip")
        .load(archive_dir)
    )
    return files.selectExpr(
        "substring_index(path, '/', -1) AS source_key",
        "string(NULL) AS etag",
        "content",
    )


def parse_archives(archives: DataFrame) -> DataFrame:
    """Return one typed row per CSV record, with the flags that `validate_archives` aggregates.

    An archive without records yields a row with `is_record` false, so that it is still validated.
    """
    blocks = (
        archives.select("source_key", "content")
        .mapInArrow(unzip.inflate, unzip.BLOCK_SCHEMA)
        .hint("rebalance", "source_key", "block")
    )
    column_positions = F.expr(
        f"array({', '.join(f'int(array_position(header, {n!r}))' for n in TRIP_FIELDS)})"
    )
    blocks = _parse_csv_fields(blocks, "header").withColumn("order", column_positions)
    records = blocks.select(
        "source_key",
        "csv_members",
        F.expr("IF(array_min(order) > 0, order, NULL) AS order"),
        F.explode_outer("records").alias("record"),
    ).withColumn("is_record", F.isnotnull("record"))
    raw_fields = _parse_csv_fields(records, "record").selectExpr(
        "source_key",
        "csv_members",
        "is_record",
        "order IS NOT NULL AS header_ok",
        "record IS NOT NULL AS has_fields",
        *(
            f"coalesce(element_at(record, order[{position}]), '') AS {name}_text"
            for position, name in enumerate(TRIP_FIELDS)
        ),
    )
    all_casts_valid = " AND ".join(
        f"({name} IS NOT NULL OR {name}_text = '')"
        for name, sql_type in TRIP_FIELDS.items()
        if sql_type in _TYPE_PATTERNS
    )
    return raw_fields.withColumns(
        {name: _cast_field(name) for name in TRIP_FIELDS}
    ).selectExpr(
        "source_key",
        "csv_members",
        "header_ok",
        "is_record",
        f"is_record AND NOT (has_fields AND {all_casts_valid}) AS is_bad",
        *TRIP_FIELDS,
    )


def validate_archives(parsed: DataFrame) -> DataFrame:
    """Return each archive's first failed check or 'ok', CSV member count and row count if valid."""
    archive_stats = parsed.groupBy("source_key").agg(
        F.expr(
            "IF(every(csv_members IS NOT NULL), max(csv_members), NULL) AS csv_members"
        ),
        F.expr("every(header_ok) AS header_ok"),
        F.expr("any(is_bad) AS has_bad_row"),
        F.expr("count_if(is_record) AS records"),
    )
    validation_status = F.expr("""
        CASE WHEN csv_members IS NULL THEN 'bad_zip'
             WHEN csv_members != 1 THEN 'member_count'
             WHEN NOT header_ok THEN 'bad_header'
             WHEN has_bad_row THEN 'bad_row'
             ELSE 'ok' END""")
    return archive_stats.withColumn("verdict", validation_status).selectExpr(
        "source_key",
        "verdict",
        "csv_members",
        "IF(verdict = 'ok', records, NULL) AS row_count",
    )


def get_loadable_records(
    parsed: DataFrame, scratch: ScratchDir | None = None
) -> DataFrame:
    """Return the records from valid archives, with a `_source_file` column.

    If `scratch` is given, the invalid archive keys are materialized first, so Spark knows that
    side of the join is small before it shuffles any records.
    """
    invalid_archives = (
        parsed.filter("is_bad OR NOT header_ok").select("source_key").distinct()
    )
    if scratch:
        invalid_archives = scratch.stage(invalid_archives)
    records = anti_join(parsed.filter("is_record"), invalid_archives, ["source_key"])
    return records.selectExpr(*TRIP_FIELDS, "source_key AS _source_file")


def _parse_csv_fields(df: DataFrame, column: str) -> DataFrame:
    """Replace the CSV bytes in `column` with an array of 13 fields, or null if malformed."""
    text = F.try_validate_utf8(F.col(column).cast("string"))
    # Validate first: the CSV parser accepts unclosed quotes and fails the job on too many fields.
    text = F.when(text.rlike(_RECORD_PATTERN), text)
    fields = f"array({', '.join(f'_csv.{name}' for name in _POSITIONAL_COLUMNS)})"
    return (
        with_column_once(df, "_csv", F.from_csv(text, _CSV_RECORD_SCHEMA, _CSV_OPTIONS))
        .withColumn(
            column,
            F.expr(f"IF(_csv IS NOT NULL AND _csv.problem IS NULL, {fields}, NULL)"),
        )
        .drop("_csv")
    )


def _cast_field(name: str) -> Column:
    sql_type = TRIP_FIELDS[name]
    text_col = f"{name}_text"
    if sql_type not in _TYPE_PATTERNS:
        return F.expr(text_col)
    return F.expr(
        f"IF({text_col} RLIKE r'{_TYPE_PATTERNS[sql_type]}', try_cast({text_col} AS {sql_type}), NULL)"
    )
