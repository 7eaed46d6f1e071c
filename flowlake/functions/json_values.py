"""SQL expression builders that convert JSON values read as variants, for use in SQL lambdas.

Unlike a typed JSON read, a variant distinguishes a missing key (SQL null) from a JSON null, and
the string "7" from the number 7. Conversions evaluate to null for unsupported input.
"""

from __future__ import annotations

_INTEGER_PATTERN = r"r'^-?[0-9]+\z'"


def is_variant_type(value: str, *type_names: str) -> str:
    """Check whether `schema_of_variant` matches any of `type_names`. The result is never null."""
    return f"(schema_of_variant({value}) RLIKE '^({'|'.join(type_names)})') IS TRUE"


def is_missing_or_null(value: str) -> str:
    """Check whether the key is missing or its value is a JSON null."""
    return f"({value} IS NULL OR is_variant_null({value}))"


def parse_identifier(value: str, text: str) -> str:
    """Parse a string or an integer of any size as a string ID. `text` is `value` as a string."""
    return f"IF({is_variant_type(value, 'STRING')} OR {text} RLIKE {_INTEGER_PATTERN}, {text}, NULL)"


def parse_lenient_integer(value: str, text: str, sql_type: str) -> str:
    """Cast a number (rounded half to even), boolean or integer string to `sql_type` if it fits."""
    return f"""
        CASE WHEN {text} RLIKE {_INTEGER_PATTERN} THEN try_cast({text} AS {sql_type})
             WHEN {is_variant_type(value, "BOOLEAN")} THEN CAST({text} = 'true' AS {sql_type})
             WHEN {is_variant_type(value, "DECIMAL", "DOUBLE")}
             THEN try_cast(bround(try_cast({value} AS decimal(38, 18))) AS {sql_type})
        END"""
