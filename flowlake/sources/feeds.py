"""Parsers for bike-share JSON feeds: discovery, station information and station status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlake.functions.json_values import is_missing_or_null, is_variant_type
from flowlake.operators.dedupe import deduplicate_by_key
from flowlake.operators.evaluation import with_column_once
from flowlake.operators.joins import null_safe_join
from flowlake.operators.partitioning import repartition_if_small
from flowlake.schemas import STATION_FIELDS, to_ddl
from flowlake.sources.json_documents import (
    json_array_expr,
    json_object_expr,
    json_array_texts_expr,
)
from flowlake.sources.messages import parse_status_entry

STATION_FEEDS = ("station_information", "station_status")

_STATIONS_PATH = ("data", "stations")
# Variant types accepted for each SQL type in the station schema.
_ACCEPTED_VARIANT_TYPES = {
    "string": ["STRING"],
    "double": ["BIGINT", "DECIMAL", "DOUBLE"],
    "bigint": ["BIGINT"],
}


def extract_feed_urls(
    discovery: DataFrame,
    feed_names: Sequence[str] = STATION_FEEDS,
    language: str = "en",
) -> DataFrame:
    """Return the first matching `url` and a `status` for each discovery document and feed name.

    The status is 'found', 'not_found', or 'bad_document' if there is no list of feeds.
    """
    # Parse elements individually so that a non-object element doesn't invalidate the others.
    elements = json_array_texts_expr("body", ["data", language, "feeds"])
    feeds = F.expr(
        f"transform({elements}, feed -> {json_object_expr('feed', 'name variant, url variant')})"
    )
    parsed = with_column_once(discovery, "_feeds", feeds).drop("body")
    is_match = (
        f"string(feed.name) = feed_name AND {is_variant_type('feed.url', 'STRING')}"
    )
    status = """CASE WHEN _feeds IS NULL THEN 'bad_document'
        WHEN url IS NULL THEN 'not_found' ELSE 'found' END"""
    return (
        parsed.withColumn("feed_name", F.explode(F.lit(list(feed_names))))
        .withColumn(
            "url", F.expr(f"string(get(filter(_feeds, feed -> {is_match}), 0).url)")
        )
        .withColumn("status", F.expr(status))
        .drop("_feeds")
    )


def get_current_feed_urls(
    discovery: DataFrame, feed_name: str, language: str = "en"
) -> DataFrame:
    """Return each system's feed `url` from the latest discovery document that lists it."""
    feed_urls = extract_feed_urls(discovery, [feed_name], language).filter(
        "url IS NOT NULL"
    )
    latest_urls = deduplicate_by_key(
        feed_urls, ["system_id"], ["fetched_at", "fetch_id"]
    )
    return latest_urls.select("system_id", "url")


def parse_valid_station_lists(polls: DataFrame) -> DataFrame:
    """Return the valid station information documents, each with a typed `stations` array.

    A document is valid if it lists at least one station and all have an ID and no type mismatches.
    """
    rules = [is_variant_type("entry.station_id", "STRING")] + [
        f"({is_missing_or_null(f'entry.{name}')} OR {is_variant_type(f'entry.{name}', *_ACCEPTED_VARIANT_TYPES[sql_type])})"
        for name, sql_type in STATION_FIELDS.items()
    ]
    stations = json_array_expr(
        "body",
        _STATIONS_PATH,
        f"struct<{to_ddl(dict.fromkeys(STATION_FIELDS, 'variant'))}>",
    )
    return (
        with_column_once(
            repartition_if_small(polls, "poll_id"), "stations", F.expr(stations)
        )
        .filter(
            f"size(stations) > 0 AND forall(stations, entry -> {' AND '.join(rules)})"
        )
        .withColumn(
            "stations",
            F.expr(f"try_cast(stations AS array<struct<{to_ddl(STATION_FIELDS)}>>)"),
        )
        .drop("body")
    )


def get_current_station_list(discovery: DataFrame, polls: DataFrame) -> DataFrame:
    """Return each system's stations from the latest valid document at its discovered URL."""
    latest_polls = deduplicate_by_key(
        parse_valid_station_lists(polls), ["url"], ["fetched_at", "poll_id"]
    )
    feed_urls = get_current_feed_urls(discovery, "station_information")
    documents = null_safe_join(feed_urls, latest_polls, ["url"], "inner")
    return documents.select("system_id", "poll_id", F.inline("stations"))


def parse_status_entries(polls: DataFrame) -> DataFrame:
    """Explode status documents into one typed row per entry. Values that fail to cast are null."""
    explode_expr = f"posexplode({json_array_texts_expr('body', _STATIONS_PATH)}) AS (entry_index, payload)"
    entries = repartition_if_small(polls, "poll_id").selectExpr(
        "poll_id", "fetched_at", explode_expr
    )
    parsed = with_column_once(entries, "entry", parse_status_entry("payload"))
    return parsed.select("poll_id", "entry_index", "fetched_at", "entry.*").drop(
        "reason"
    )


def entry_count() -> Column:
    """Count the entries that `parse_status_entries` would extract from a poll's `body`."""
    return F.expr(
        f"bigint(coalesce(array_size({json_array_expr('body', _STATIONS_PATH, 'string')}), 0))"
    )


def parse_status_reports(polls: DataFrame, with_payload: bool) -> DataFrame:
    """Parse each poll into a `reports` array of station ID, report time and optional JSON payload.

    `reports` is null for an invalid poll: one without a list of stations, or with an entry that
    lacks a string `station_id` or an integer `last_reported`.
    """
    keys = json_array_expr(
        "body", _STATIONS_PATH, "struct<station_id variant, last_reported variant>"
    )
    is_valid = F.expr(
        """forall(_keys, entry -> schema_of_variant(entry.station_id) <=> 'STRING'
        AND schema_of_variant(entry.last_reported) <=> 'BIGINT')"""
    )
    field_arrays = [
        F.expr("CAST(_keys.station_id AS array<string>) AS station_id"),
        F.expr("CAST(_keys.last_reported AS array<bigint>) AS last_reported"),
    ]
    if with_payload:
        field_arrays.append(
            F.expr(json_array_texts_expr("body", _STATIONS_PATH)).alias("payload")
        )
    parsed = with_column_once(
        repartition_if_small(polls, "poll_id"), "_keys", F.expr(keys)
    )
    reports = F.when(is_valid, F.arrays_zip(*field_arrays))
    return with_column_once(parsed, "reports", reports).drop("body", "_keys")


def explode_reports(polls: DataFrame) -> DataFrame:
    """Explode `parse_status_reports` output to one row per report, indexed by `entry_index`."""
    poll_columns = [name for name in polls.columns if name != "reports"]
    entries = polls.selectExpr(
        *poll_columns, "posexplode(reports) AS (entry_index, report)"
    )
    return entries.select(*poll_columns, "entry_index", "report.*")
