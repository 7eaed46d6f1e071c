"""Station SCD Type 2 history, the station dimension, and mapping of trip codes to stations.

A station has two keys. Readings use the feed's opaque `station_id`. Trips use a code, which the
feed calls `short_name` and which may be reassigned to another station.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlake.functions.columns import normalise_name, ratio
from flowlake.lake.scratch import stage
from flowlake.operators.components import with_proximity_groups
from flowlake.operators.dedupe import deduplicate_by_key, top_n_per_key
from flowlake.operators.joins import null_safe_join, join_summaries
from flowlake.operators.scd2 import merge_versions
from flowlake.operators.spatial import join_within_radius

# A change in any of these columns creates a new SCD2 version of the station.
TRACKED_COLUMNS = ("short_name", "name", "lat", "lon", "capacity")
# Minimum fraction of trip station codes that must match the feed.
MIN_MATCH_RATE = 0.95


def station_history(
    snapshots: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Merge station snapshots into the SCD2 history and return all versions."""
    updates = snapshots.selectExpr(
        "station_id", *TRACKED_COLUMNS, "_batch_id", "_ingested_at"
    )
    return merge_versions(
        updates, "station_id", TRACKED_COLUMNS, "_ingested_at", history
    )


def dim_station(history: DataFrame) -> DataFrame:
    """Return one row per station version, with a surrogate key that is stable across loads."""
    return history.selectExpr(
        "md5(concat(station_id, '|', string(valid_from))) AS station_key",
        "station_id",
        "short_name",
        "name AS station_name",
        "lat",
        "lon AS lng",
        "capacity",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def current_stations(stations: DataFrame, *columns: str) -> DataFrame:
    """Select `station_id` and the given columns or SQL expressions from current versions."""
    return stations.filter("is_current").selectExpr("station_id", *columns)


def latest_version_per_code(
    versions: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the latest station version for each combination of `code` and `extra_keys`.

    Versions are ordered by `valid_from`, with ties broken by the greatest `station_id`.
    """
    with_code = versions.filter("short_name != ''").withColumnRenamed(
        "short_name", "code"
    )
    latest = deduplicate_by_key(
        with_code, ["code", *extra_keys], ["valid_from", "station_id"]
    )
    return latest.select("code", *extra_keys, "station_id", "station_key", "capacity")


def station_codes(stations: DataFrame) -> DataFrame:
    """Map each `code` to its current station."""
    return latest_version_per_code(stations.filter("is_current"))


def resolve_station_ids(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Replace `code` with the current `station_id`, dropping rows with unmatched codes.

    A current station has one code, so rows aggregated by code do not need to be re-aggregated.
    """
    code_lookup = station_codes(stations).select("code", "station_id")
    return null_safe_join(df, code_lookup, ["code"], "inner").drop("code")


def trip_codes(trips: DataFrame) -> DataFrame:
    """Return the distinct non-empty start and end station codes in the trips."""
    codes = trips.selectExpr("explode(array(start_station_id, end_station_id)) AS code")
    return codes.filter("code != ''").distinct()


def match_rate(
    trips: DataFrame, stations: DataFrame, min_rate: float = MIN_MATCH_RATE
) -> DataFrame:
    """Compute the fraction of trip codes found in the feed; `status` is 'fail' below `min_rate`."""
    totals = null_safe_join(
        trip_codes(trips), station_codes(stations), ["code"]
    ).selectExpr("count(*) AS codes", "count(station_id) AS matched")
    rate = ratio("matched", "codes")
    status = F.when(rate < min_rate, "fail").otherwise("pass")
    return totals.withColumns({"match_rate": rate, "status": status})


def station_xref(
    trips: DataFrame, stations: DataFrame, radius_km: float = 0.2
) -> DataFrame:
    """Map each trip code to a station, with match `method` 'code', 'name_distance' or 'none'.

    A code missing from the feed falls back to the nearest current station within `radius_km`
    whose name matches the code's most recently observed name.
    """
    observations = trips.selectExpr("""stack(2,
        start_station_id, started_at, start_station_name, start_lat, start_lng,
        end_station_id, ended_at, end_station_name, end_lat, end_lng
    ) AS (code, seen_at, seen_name, seen_lat, seen_lng)""").filter("code != ''")
    stations = stage(stations.filter("is_current"))
    joined = null_safe_join(
        observations, station_codes(stations).select("code", "station_id"), ["code"]
    )
    # Only unmatched codes need these columns. Null them elsewhere to deduplicate before the sort.
    fallback_columns = ["seen_at", "seen_name", "seen_lat", "seen_lng"]
    use_fallback = " AND ".join(
        ["station_id IS NULL", *(f"{name} IS NOT NULL" for name in fallback_columns)]
    )
    masked = joined.selectExpr(
        "code",
        "station_id",
        *(f"IF({use_fallback}, {name}, NULL) AS {name}" for name in fallback_columns),
    )
    codes = stage(deduplicate_by_key(masked.distinct(), ["code"], fallback_columns))

    unmatched = codes.filter("seen_at IS NOT NULL").select(
        "code", normalise_name("seen_name").alias("name"), "seen_lat", "seen_lng"
    )
    name_lookup = (
        stations.groupBy(normalise_name("station_name").alias("name"), "lat", "lng")
        .agg(F.min("station_id").alias("namesake"))
        .filter("name != ''")
    )
    candidates = join_within_radius(
        unmatched,
        ("seen_lat", "seen_lng"),
        name_lookup,
        ("lat", "lng"),
        radius_km,
        on=["name"],
    )
    nearest = top_n_per_key(candidates, ["code"], ["distance_km", "namesake"], 1)
    return null_safe_join(
        codes, nearest.select("code", "namesake", "distance_km"), ["code"]
    ).selectExpr(
        "code",
        """CASE WHEN station_id IS NOT NULL THEN 'code'
            WHEN namesake IS NOT NULL THEN 'name_distance' ELSE 'none' END AS method""",
        "coalesce(station_id, namesake) AS station_id",
        "distance_km",
    )


def xref_match_rates(xref: DataFrame) -> DataFrame:
    """Compute the fraction of codes matched `by_code` alone and `with_fallback`."""
    return xref.selectExpr(
        "avg(double(method = 'code')) AS by_code",
        "avg(double(method != 'none')) AS with_fallback",
    )


def code_timeline(stations: DataFrame) -> DataFrame:
    """Map each code to its station version over non-overlapping [`since`, `until`) intervals."""
    # Versions start and end only at load times, so the number of loads bounds both sides of the
    # join for each code, regardless of how many stations share it.
    candidates = latest_version_per_code(stations, ["valid_from", "valid_to"])
    boundaries = candidates.selectExpr(
        "code", "explode(array(valid_from, valid_to)) AS since"
    )
    intervals = (
        boundaries.filter("since IS NOT NULL")
        .distinct()
        .withColumn(
            "until", F.lead("since").over(Window.partitionBy("code").orderBy("since"))
        )
    )
    valid = null_safe_join(intervals, candidates, ["code"], "inner").filter(
        "valid_from <= since AND (valid_to IS NULL OR valid_to > since)"
    )
    return latest_version_per_code(
        valid.withColumnRenamed("code", "short_name"), ["since", "until"]
    )


def trip_station_versions(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Look up each trip's start and end station versions with point-in-time joins."""
    timeline = code_timeline(stage(stations))
    for prefix, time_column in (("start", "started_at_utc"), ("end", "ended_at_utc")):
        intervals = timeline.selectExpr(
            "code",
            "since",
            "until",
            f"station_key AS {prefix}_station_key",
            f"capacity AS {prefix}_capacity",
        )
        join_condition = f"{prefix}_station_id = code AND since <= {time_column} AND (until IS NULL OR until > {time_column})"
        trips = trips.join(intervals, F.expr(join_condition), "left").drop(
            "code", "since", "until"
        )
    return trips.select(
        "ride_id",
        "start_station_key",
        "start_capacity",
        "end_station_key",
        "end_capacity",
    )


def load_audit(snapshots: DataFrame, trips: DataFrame) -> DataFrame:
    """Compare each station snapshot with the previous snapshot and with the trip codes.

    A partial load shows up as many `removed` stations and a drop in `match_rate`.
    """
    snapshots = snapshots.selectExpr(
        "_ingested_at AS loaded_at", "station_id", "short_name"
    )
    codes = stage(trip_codes(trips))
    prev_loaded_at = F.lag("loaded_at").over(
        Window.partitionBy("station_id").orderBy("loaded_at")
    )
    counts_by_prev_load = (
        snapshots.groupBy("station_id", "loaded_at")
        .count()
        .withColumn("listed_before", prev_loaded_at)
        .groupBy("loaded_at", "listed_before")
        .agg(F.expr("sum(count) AS row_count"), F.expr("count(station_id) AS stations"))
    )
    load_counts = counts_by_prev_load.groupBy("loaded_at").agg(
        F.expr("sum(row_count) AS row_count"),
        F.expr("sum(stations) AS stations"),
        F.expr("max(struct(listed_before, stations)) AS carried"),
    )
    match_counts = (
        snapshots.selectExpr("loaded_at", "short_name AS code")
        .distinct()
        .join(codes, "code", "left_semi")
        .groupBy("loaded_at")
        .agg(F.expr("count(*) AS known_codes"))
    )
    # An unpartitioned window is safe here because there is only one row per load.
    load_window = Window.orderBy("loaded_at")
    is_consecutive = F.col("carried.listed_before") == F.lag("loaded_at").over(
        load_window
    )
    retained_count = F.when(is_consecutive, F.col("carried.stations")).otherwise(0)
    total_codes = codes.selectExpr("count(*)").scalar()
    return join_summaries(["loaded_at"], load_counts, match_counts).select(
        "loaded_at",
        "row_count",
        "stations",
        (F.col("stations") - retained_count).alias("added"),
        (F.lag("stations", 1, 0).over(load_window) - retained_count).alias("removed"),
        F.try_divide(F.zeroifnull("known_codes"), total_codes).alias("match_rate"),
    )


def rebalancing_zones(stations: DataFrame, walk_km: float = 0.4) -> DataFrame:
    """Group current stations into zones: connected components with edges of at most `walk_km`."""
    locations = current_stations(
        stations, "lat", "lng", "coalesce(capacity, 0) AS capacity"
    )
    members = stage(with_proximity_groups(locations, "lat", "lng", walk_km))
    zones = (
        members.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(
            F.expr("min(station_id) AS id"),
            F.expr("count(*) AS size"),
            F.expr("sum(capacity) AS docks"),
        )
    )
    return null_safe_join(members, zones, ["component"]).selectExpr(
        "station_id",
        "coalesce(id, station_id) AS zone_id",
        "coalesce(size, 1) AS zone_stations",
        "coalesce(docks, capacity) AS zone_capacity",
    )
