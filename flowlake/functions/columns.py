"""Shared helpers for column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is not positive."""
    denominator = as_column(denominator)
    return F.when(denominator > 0, as_column(numerator) / denominator)


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int
) -> Column:
    """Divide two counts and round half up. Decimal division avoids floating-point error on ties."""
    quotient = F.try_divide(as_column(numerator).cast("decimal(19,0)"), denominator)
    return F.round(quotient, decimals).cast("double")


def normalise_name(name: ColumnOrName) -> Column:
    """Lowercase a name and keep only Unicode letters and digits, preserving accents."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]", "")
