"""Validate status messages individually so that an invalid message never fails the batch."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlake.functions.json_values import parse_identifier, parse_lenient_integer
from flowlake.operators.evaluation import bind_once, with_column_once
from flowlake.schemas import STATUS_FIELDS, to_ddl
from flowlake.sources.json_documents import json_object_expr

# Key fields required to identify a reading.
REQUIRED_FIELDS = ("station_id", "last_reported")


def parse_status_entry(
    json_col: str, must_convert: Collection[str] = tuple(STATUS_FIELDS)
) -> Column:
    """Parse `json_col` into a struct of the ten status fields and a failure `reason`.

    Fields that are missing or fail to cast are null. The reason is null for a valid entry, and
    otherwise 'not_json_object', 'missing_key' (a required key is absent; an explicit null is
    allowed) or 'bad_value' (a field in `must_convert` fails to cast).
    """
    return F.expr(
        f"""coalesce(
        {_typed_entry_expr(json_col)},
        {_fallback_entry_expr(json_col, must_convert)},
        {_entry_struct_expr(dict.fromkeys(STATUS_FIELDS, "NULL"), "'not_json_object'")})"""
    )


def validate_messages(
    messages: DataFrame, must_convert: Collection[str] = tuple(STATUS_FIELDS)
) -> DataFrame:
    """Set the status fields and `reason` by applying `parse_status_entry` to each `payload`."""
    envelopes = messages.drop(*STATUS_FIELDS, "reason")
    parsed = with_column_once(
        envelopes, "_entry", parse_status_entry("payload", must_convert)
    )
    return parsed.select("*", "_entry.*").drop("_entry")


def _typed_entry_expr(json_col: str) -> str:
    """Build the fast-path SQL that parses an entry directly with the expected types.

    Nearly all entries match the schema, and this is several times faster than the fallback.
    """
    field_exprs = {name: f"object.{name}" for name in STATUS_FIELDS}
    has_required_fields = "schema_of_variant(object.station_id) = 'STRING' AND isnotnull(object.last_reported)"
    entry = (
        f"IF({has_required_fields}, {_entry_struct_expr(field_exprs, 'NULL')}, NULL)"
    )
    return json_object_expr(
        json_col, to_ddl(STATUS_FIELDS | {"station_id": "variant"}), entry
    )


def _fallback_entry_expr(json_col: str, must_convert: Collection[str]) -> str:
    """Build the fallback SQL that casts and validates each field separately.

    Fields are read as strings (`object`), which never fails, and as variants (`kind`) to get
    their JSON types.
    """
    field_exprs = {
        name: parse_lenient_integer(f"kind.{name}", f"object.{name}", sql_type)
        for name, sql_type in STATUS_FIELDS.items()
    }
    field_exprs["station_id"] = parse_identifier("kind.station_id", "object.station_id")
    has_missing_key = " OR ".join(
        f"(kind.{name} IS NULL AND object.{name} IS NULL)" for name in REQUIRED_FIELDS
    )
    has_failed_cast = " OR ".join(
        f"(typed.{name} IS NULL AND object.{name} IS NOT NULL)" for name in must_convert
    )
    reason = f"CASE WHEN {has_missing_key} THEN 'missing_key' WHEN {has_failed_cast} THEN 'bad_value' END"
    validated = _entry_struct_expr(
        {name: f"typed.{name}" for name in STATUS_FIELDS}, reason
    )
    variants = (
        f"from_json({json_col}, '{to_ddl(dict.fromkeys(STATUS_FIELDS, 'variant'))}')"
    )
    entry = bind_once(
        "kind",
        variants,
        bind_once("typed", _entry_struct_expr(field_exprs, "NULL"), validated),
    )
    return json_object_expr(
        json_col, to_ddl(dict.fromkeys(STATUS_FIELDS, "string")), entry
    )


def _entry_struct_expr(field_exprs: dict[str, str], reason: str) -> str:
    fields = (
        f"'{name}', CAST({field_exprs[name]} AS {sql_type})"
        for name, sql_type in STATUS_FIELDS.items()
    )
    return f"named_struct({', '.join(fields)}, 'reason', string({reason}))"
