"""Strict parsing of text that must contain exactly one well-formed JSON object.

These helpers return SQL expression strings so that they can be nested inside array lambdas.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'problem')"""
# The sentinel key is random so that input data cannot spoof it.
_SENTINEL = f"s{uuid4().hex[-15:]}"


def json_object_expr(
    json_expr: str, fields_ddl: str, result_expr: str = "object"
) -> str:
    """Build SQL that parses a JSON object as `object` and evaluates `result_expr` on it.

    The result is null if the input is not exactly one JSON object or a field has the wrong type.

    `from_json` ignores anything after the first value. To detect trailing content, the input is
    wrapped in an array and followed by a sentinel, which is the second element only if the input is
    a single value with balanced brackets. For duplicate keys, the last value is used.
    """
    envelope = (
        f"""concat('{{"{_SENTINEL}":[', {json_expr}, ',{{"{_SENTINEL}":true}}]}}')"""
    )
    schema = (
        f"{_SENTINEL} array<struct<{fields_ddl}, {_SENTINEL} boolean>>, problem string"
    )
    validated = f"""filter(
        array(from_json({envelope}, '{schema}', {_STRICT_JSON_OPTIONS})),
        read -> read.problem IS NULL
            AND get(read.{_SENTINEL}, 0) IS NOT NULL AND get(read.{_SENTINEL}, 1).{_SENTINEL})"""
    return f"get(transform(slice(get({validated}, 0).{_SENTINEL}, 1, 1), object -> {result_expr}), 0)"


def json_array_expr(json_expr: str, path: Sequence[str], element_type: str) -> str:
    """Build SQL for the array at `path`; null if it is missing or an element has the wrong type."""
    *parent_keys, leaf_key = keys = [f"`{key}`" for key in path]
    fields_ddl = f"{leaf_key} array<{element_type}>"
    for key in reversed(parent_keys):
        fields_ddl = f"{key} struct<{fields_ddl}>"
    return json_object_expr(json_expr, fields_ddl, ".".join(["object", *keys]))


def json_array_texts_expr(json_expr: str, path: Sequence[str]) -> str:
    """Build SQL that extracts the array at `path`, with each object as a JSON string.

    String elements that could be mistaken for objects become null. To detect them, the document is
    reparsed with escaped quotes masked: strings then contain no quotes, but non-empty objects do.

    Spark rewrites numbers that overflow a double as the string "Infinity". These are converted back
    to numbers unless the original document also contains that word.
    """
    masked_json = rf"""regexp_replace({json_expr}, r'\\(["\\]|u0022)', '_')"""
    has_escapes = (
        rf"""contains({json_expr}, r'\"') OR contains({json_expr}, r'\u0022')"""
    )
    masked_elements = (
        f"IF({has_escapes}, {json_array_expr(masked_json, path, 'string')}, array())"
    )
    restored_element = """regexp_replace(element, '"(-?)Infinity"', '$11e999')"""
    return f"""zip_with({json_array_expr(json_expr, path, "string")}, {masked_elements}, (element, shape) -> CASE
        WHEN NOT contains(shape, '"') THEN NULL
        WHEN contains(element, 'Infinity') AND NOT contains({json_expr}, 'Infinity') THEN {restored_element}
        ELSE element END)"""
