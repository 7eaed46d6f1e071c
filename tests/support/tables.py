"""Helpers to build, read and compare small tables. Rows are dicts; missing columns are null."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from flowlake.queries.statements import statement
from flowlake.schemas import INPUT_TABLES, Schema, to_ddl

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def make_arrow_table(schema: Schema | str, rows: Iterable[dict | tuple]) -> pa.Table:
    if isinstance(schema, str):
        schema = dict(column.split() for column in schema.split(","))
    records = [
        row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    fields = {name: _ARROW_TYPES[sql_type] for name, sql_type in schema.items()}
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(spark, schema: Schema | str, rows: Iterable[dict | tuple]) -> DataFrame:
    ddl = schema if isinstance(schema, str) else to_ddl(schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), ddl)


def write_tables(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_statement(data_dir: str, name: str, **overrides: list[dict]) -> list[dict]:
    """Run the named SQL statement in DuckDB against `data_dir`, with optional table overrides."""
    with duckdb.connect() as conn:
        for table, schema in INPUT_TABLES.items():
            if table in overrides:
                conn.register(table, make_arrow_table(schema, overrides[table]))
            else:
                conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = conn.sql(statement(name))
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def collect_rows(result: DataFrame | Iterable[dict]) -> list[dict]:
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def project(rows: DataFrame | Iterable[dict], columns: Sequence[str]) -> list[dict]:
    return [{name: row[name] for name in columns} for row in collect_rows(rows)]


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: DataFrame | Iterable[dict]
) -> None:
    """Assert that the rows are equal as multisets, with matching columns and a float tolerance."""
    actual_rows, expected_rows = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows, strict=False):
        rows_match = left.keys() == right.keys() and all(
            _close(left[name], right[name]) for name in left
        )
        assert rows_match, f"first difference:\n  found {left}\n wanted {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_has_rows(actual: DataFrame, expected: Iterable[dict]) -> None:
    """Like `assert_same_rows`, but ignore extra columns in the expected rows."""
    assert_same_rows(actual, project(expected, actual.columns))


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    non_floats = [repr(value) for value in values if not isinstance(value, float)]
    return non_floats, [round(value, 6) for value in values if isinstance(value, float)]


def _close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right
