"""Prevent the optimizer from duplicating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column, such as a parsed document, that is evaluated only once per row.

    With a plain projection, Catalyst would inline the expression into every filter on the column.
    Those filters are not pushed down through a generator.
    """
    return df.withColumn(name, F.explode_outer(F.array(expr)))


def bind_once(name: str, expr: str, body: str) -> str:
    """Return SQL that evaluates `expr` once and binds the result to `name` within `body`."""
    return f"transform(array({expr}), {name} -> {body})[0]"
