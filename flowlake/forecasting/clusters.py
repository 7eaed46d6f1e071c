"""Cluster stations by their hourly departure and arrival patterns."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlake.lake.scratch import ScratchDir
from flowlake.plans.flow import trip_events
from flowlake.plans.stations import resolve_station_ids

_MAX_RESTARTS = 10


def build_usage_profiles(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each station's event count (`events`) and usage `profile`.

    The profile holds the share of events in 24 hourly departure slots, then 24 arrival slots.
    """
    slot_counts = (
        trip_events(trips, local=True)
        .groupBy("code", F.expr("arrivals * 24 + hour(at) AS slot"))
        .count()
        .groupBy("code")
        .agg(
            F.expr("sum(count) AS events"),
            F.expr("map_from_entries(collect_list((slot, count))) AS counts"),
        )
    )
    return resolve_station_ids(slot_counts, stations).selectExpr(
        "station_id",
        "events",
        "transform(sequence(0, 47), slot -> coalesce(counts[slot], 0) / events) AS profile",
    )


def cluster_usage_profiles(profiles: DataFrame, num_clusters: int = 3) -> DataFrame:
    """Return each station's k-means `cluster` and `distance` from that cluster's mean profile."""
    profiles, metrics = ScratchDir(profiles.sparkSession).stage_measuring(
        profiles, stations="count(*)"
    )
    if not metrics["stations"]:
        return profiles.selectExpr(
            "station_id", "events", "0 AS cluster", "0D AS distance"
        )
    points = profiles.withColumn("features", array_to_vector("profile"))
    centroids = _fit_without_empty_cluster(points, num_clusters).clusterCenters()
    centroid_distances = F.array(
        *(
            _distance_to(f"array({'D, '.join(map(str, centroid))}D)")
            for centroid in centroids
        )
    )
    assigned = points.withColumn("to_centres", centroid_distances).withColumn(
        "cluster", F.expr("int(array_position(to_centres, array_min(to_centres))) - 1")
    )
    cluster_means = assigned.groupBy("cluster").agg(
        vector_to_array(Summarizer.mean(F.col("features"))).alias("mean")
    )
    # Safe to broadcast: one row per cluster.
    return assigned.join(F.broadcast(cluster_means), "cluster").select(
        "station_id", "events", "cluster", _distance_to("mean").alias("distance")
    )


def _distance_to(centroid_sql: str) -> Column:
    squared_diffs = (
        f"zip_with(profile, {centroid_sql}, (own, usual) -> pow(own - usual, 2))"
    )
    return F.expr(
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square))"
    )


def _fit_without_empty_cluster(points: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means, using random restarts on the distinct profiles if a cluster ends up empty."""

    def count_nonempty_clusters(model: KMeansModel) -> int:
        return sum(size > 0 for size in model.summary.clusterSizes)

    kmeans = KMeans(k=num_clusters, predictionCol="cluster", maxIter=50, seed=0)
    model = kmeans.fit(points)
    if count_nonempty_clusters(model) < num_clusters:
        distinct_profiles = points.groupBy("profile").agg(
            F.first("features").alias("features"), F.count("*").alias("stations")
        )
        max_clusters = distinct_profiles.limit(num_clusters).count()
        for seed in range(_MAX_RESTARTS):
            if count_nonempty_clusters(model) == max_clusters:
                break
            kmeans.setParams(initMode="random", weightCol="stations", seed=seed)
            model = kmeans.fit(distinct_profiles)
    return model
