"""Cluster zones by their hourly pickup profiles using k-means.

Profiles stay distributed and only the centroids are collected. MLlib's k-means uses a random
initialisation that depends on partitioning, and may leave a cluster empty. Here each new centroid
is the profile with the largest trip-weighted squared distance to its nearest centroid. This is
deterministic and keeps a noisy, low-volume zone from forming its own cluster.
"""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    element_at,
    expr,
    from_json,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    max_by,
    sqrt,
    struct,
)

from cabstand.session import materialize

# 24 weekday hours followed by 24 weekend hours.
_NUM_TIME_SLOTS = 48

# Shares are summed as fixed-point integers at this scale, so centroids do not depend on row order.
_SHARE_SCALE = 2**40

Centroid = list[float]


def build_zone_profiles(trips: DataFrame, min_trips: int = 20) -> DataFrame:
    """Return `trips` and `profile` (pickup share per slot) for zones with at least `min_trips`."""
    slot = col("pickup_hour") + 24 * col("is_weekend").cast("int")
    profile_expr = f"transform(sequence(0, {_NUM_TIME_SLOTS - 1}), slot -> coalesce(counts[slot], 0) / trips)"
    return (
        trips.filter(isnotnull("pickup_location_id"))
        .groupBy(col("pickup_location_id").alias("location_id"), slot.alias("slot"))
        .count()
        .groupBy("location_id")
        .agg(
            F.sum("count").alias("trips"),
            map_from_entries(collect_list(struct("slot", "count"))).alias("counts"),
        )
        .filter(col("trips") >= min_trips)
        .select("location_id", "trips", expr(profile_expr).alias("profile"))
    )


def cluster_zones(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each zone's cluster id (the cluster's minimum zone id) and distance to its centroid."""
    profiles = materialize(profiles, "zone-profiles")
    centroids: list[Centroid] = []
    while True:
        while len(centroids) < num_clusters and (
            next_centroid := _find_next_centroid(profiles, centroids)
        ):
            centroids.append(next_centroid)
        updated_centroids = _compute_centroids(_assign_clusters(profiles, centroids))
        if list(updated_centroids.values()) == centroids:
            break
        centroids = list(updated_centroids.values())

    cluster_ids = lit(list(updated_centroids)).cast("array<bigint>")
    return _assign_clusters(profiles, centroids).select(
        "location_id",
        "trips",
        element_at(cluster_ids, col("cluster")).alias("cluster_id"),
        sqrt("misfit").alias("centre_distance"),
    )


def _assign_clusters(profiles: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """Add the nearest centroid's 1-based index as `cluster` and squared distance as `misfit`."""
    squared_diffs_expr = "zip_with(profile, centre, (a, b) -> (a - b) * (a - b))"
    distances_expr = f"transform(centres, centre -> aggregate({squared_diffs_expr}, 0D, (sum, x) -> sum + x))"
    centroids_literal = from_json(lit(json.dumps(centroids)), "array<array<double>>")
    return (
        profiles.withColumn("centres", centroids_literal)
        .selectExpr("location_id", "trips", "profile", f"{distances_expr} AS distances")
        .selectExpr(
            "*",
            "array_min(distances) AS misfit",
            "CAST(array_position(distances, array_min(distances)) AS int) AS cluster",
        )
    )


def _find_next_centroid(
    profiles: DataFrame, centroids: list[Centroid]
) -> Centroid | None:
    """Return the profile with the largest trip-weighted squared distance to its nearest centroid.

    Return None if every profile already coincides with a centroid.
    """
    priority = struct(col("trips") * coalesce("misfit", lit(1.0)), -col("location_id"))
    is_candidate = isnull("misfit") | (
        col("misfit") > _NUM_TIME_SLOTS / _SHARE_SCALE**2
    )
    return (
        _assign_clusters(profiles, centroids)
        .filter(is_candidate)
        .agg(max_by("profile", priority))
        .first()[0]
    )


def _compute_centroids(assignments: DataFrame) -> dict[int, Centroid]:
    """Return each non-empty cluster's mean profile, in cluster order, keyed by minimum zone id."""
    means_expr = ", ".join(
        f"sum(CAST(rint(profile[{slot}] * {_SHARE_SCALE}) AS bigint)) / count(*)"
        for slot in range(_NUM_TIME_SLOTS)
    )
    clusters = assignments.groupBy("cluster").agg(
        F.min("location_id"), expr(f"array({means_expr})")
    )
    rows = sorted(clusters.collect())
    return {
        cluster_id: [value / _SHARE_SCALE for value in scaled_mean]
        for _, cluster_id, scaled_mean in rows
    }
