"""Cluster stations by their daily aqi profile in local time.

Uses k-means with k-means++ seeding. MLlib samples its seeds per partition; here sampling is based
on hashes of the station id, so the same rows give the same clusters regardless of partitioning.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.numbers import literal_array
from sensorlake.functions.times import parse_time
from sensorlake.operators.shaping import filter_not_null
from sensorlake.session import materialize

_SLOTS = 8
_HOURS_PER_SLOT = 24 // _SLOTS

# K-means has converged when at most this fraction of the stations would change cluster.
_CONVERGENCE_TOLERANCE = 0.005

_SAMPLING_BUCKETS = 2**32

_SQUARED_DISTANCES_EXPR = """transform(centres, centre -> aggregate(
    zip_with(profile, centre, (a, b) -> (a - b) * (a - b)), 0D, (sum, square) -> sum + square))"""

Centroid = list[float]


class _Cluster(NamedTuple):
    """Summary of a centroid's stations; ``moved`` counts those reassigned from another cluster."""

    mean: Centroid
    members: int
    moved: int
    first_idx: int


def build_daily_profiles(readings: DataFrame) -> DataFrame:
    """Compute each station's mean aqi in eight local-time slots, normalized by the slots' average.

    Stations with an empty slot or an average of 0 are excluded.
    """
    local_hour = F.hour(parse_time("measurement_time", "timestamp_ntz"))
    aqi_by_slot = (
        filter_not_null(readings, "idx", "aqi")
        .withColumn("slot", F.floor(local_hour / _HOURS_PER_SLOT))
        .groupBy("idx")
        .pivot("slot", list(range(_SLOTS)))
        .avg("aqi")
    )
    slot_means = [F.col(str(slot)) for slot in range(_SLOTS)]
    profile = F.array([mean / F.col("average") for mean in slot_means]).alias("profile")
    averaged = aqi_by_slot.withColumn("average", sum(slot_means) / _SLOTS)
    return averaged.where("average != 0").select("idx", profile)


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add each profile's ``cluster``, numbered by smallest idx, and ``distance`` to its mean."""
    profiles = materialize(profiles)
    initial_centroids = _seed_centroids(profiles, [], num_clusters)
    if not initial_centroids:
        return profiles.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})
    centroids, clusters = _run_kmeans(profiles, initial_centroids)
    min_station_ids = [cluster.first_idx for cluster in clusters]
    cluster_labels = F.lit(
        [sorted(min_station_ids).index(idx) for idx in min_station_ids]
    )
    assigned = _with_nearest_centroid(profiles, centroids, "group")
    return _with_distances(assigned, [cluster.mean for cluster in clusters]).select(
        "idx",
        "profile",
        F.get(cluster_labels, "group").alias("cluster"),
        F.sqrt(F.get("distances", "group")).alias("distance"),
    )


def _run_kmeans(
    profiles: DataFrame, centroids: list[Centroid]
) -> tuple[list[Centroid], list[_Cluster]]:
    """Update the centroids to their cluster means until the assignments converge."""
    clusters = _summarize_clusters(profiles, centroids, earlier=centroids)
    while True:
        means = [cluster.mean for cluster in clusters]
        if len(clusters) < len(centroids):
            centroids = _seed_centroids(profiles, means, len(centroids))
            clusters = _summarize_clusters(profiles, centroids, earlier=centroids)
            continue
        next_clusters = _summarize_clusters(profiles, means, earlier=centroids)
        num_reassigned = sum(cluster.moved for cluster in next_clusters)
        if num_reassigned <= _CONVERGENCE_TOLERANCE * sum(
            cluster.members for cluster in next_clusters
        ):
            return centroids, clusters
        centroids, clusters = means, next_clusters


def _seed_centroids(
    profiles: DataFrame, centroids: list[Centroid], num_clusters: int
) -> list[Centroid]:
    """Sample more centroids from the profiles, weighted by squared distance to the nearest one."""
    centroids = list(centroids)
    while len(centroids) < num_clusters:
        weight = F.coalesce(F.array_min("distances"), F.lit(1.0))
        uniform = (
            F.pmod(F.xxhash64("idx", F.lit(len(centroids))), _SAMPLING_BUCKETS) + 0.5
        ) / _SAMPLING_BUCKETS
        sampling_key = F.struct(-F.ln(uniform) / weight, "idx")
        candidates = _with_distances(profiles, centroids).where(weight > 0)
        sampled_profile = candidates.agg(F.min_by("profile", sampling_key)).first()[0]
        if sampled_profile is None:
            break
        centroids.append(sampled_profile)
    return centroids


def _summarize_clusters(
    profiles: DataFrame, centroids: list[Centroid], earlier: list[Centroid]
) -> list[_Cluster]:
    """Return a summary of each non-empty cluster, in the order of ``centroids``."""
    assigned = _with_nearest_centroid(
        _with_nearest_centroid(profiles, centroids, "group"), earlier, "earlier"
    )
    cluster_stats = assigned.groupBy("group").agg(
        F.array([F.avg(F.get("profile", slot)) for slot in range(_SLOTS)]),
        F.count("*"),
        F.count_if(assigned.group != assigned.earlier),
        F.min("idx"),
    )
    return [_Cluster(*summary) for _, *summary in sorted(cluster_stats.collect())]


def _with_nearest_centroid(
    profiles: DataFrame, centroids: list[Centroid], output_col: str
) -> DataFrame:
    nearest_index = F.expr("int(array_position(distances, array_min(distances))) - 1")
    return _with_distances(profiles, centroids).withColumn(output_col, nearest_index)


def _with_distances(profiles: DataFrame, centroids: list[Centroid]) -> DataFrame:
    with_centroids = profiles.withColumn(
        "centres", literal_array(centroids, "array<double>")
    )
    return with_centroids.withColumn("distances", F.expr(_SQUARED_DISTANCES_EXPR))
