"""Cluster equipment into typical risk profiles that the single weighted score does not reveal.

Runs k-means on the distinct points, weighted by equipment count. All initializations share each
pass over the data. The aggregated sums are integers, so, unlike with MLlib's k-means, the clusters
do not depend on row order or partitioning.
"""

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    log,
    row_number,
    sequence,
    sort_array,
    sqrt,
    transform,
)

from gridtriage.functions.scores import FACTORS
from gridtriage.session import small_frame
from gridtriage.sources.workspace import checkpoint

NUM_INITIALIZATIONS = 64
# Stop once an iteration reduces the best inertia by less than this fraction.
MIN_RELATIVE_IMPROVEMENT = 0.01

Centroids = list[list[float]]


class Clustering(NamedTuple):
    """Result of assigning points to `centres`: the inertia (`spread`) and the cluster `means`."""

    spread: float
    centres: Centroids
    means: Centroids


def cluster_risk_profiles(
    scorecard: DataFrame, num_clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Return fully rated equipment with its 1-based cluster ID and distance to the cluster mean.

    No cluster is empty, so there are fewer than `num_clusters` only if there are fewer distinct
    points than that.
    """
    equipment = checkpoint(scorecard.select("equip", *FACTORS).dropna())
    points = checkpoint(equipment.groupBy(*FACTORS).agg(count("*").alias("weight")))
    best = _fit_best_clustering(
        points, _sample_initial_centroids(points, num_clusters, seed)
    )
    cluster_mean = get(_centroids_literal(best.means), col("profile_id") - 1)
    return equipment.withColumn(
        "profile_id", _nearest_centroid_index(_centroids_literal(best.centres))
    ).withColumn("centre_distance", sqrt(_squared_distance(cluster_mean)))


def _sample_initial_centroids(
    points: DataFrame, num_clusters: int, seed: int
) -> list[Centroids]:
    """Draw centroids for each initialization by weighted sampling without replacement."""
    uniform = (F.hash(lit(seed), "start", *FACTORS) + 0.5) / 2**32 + 0.5
    sampling_window = Window.partitionBy("start").orderBy(
        -log(uniform) / col("weight"), *FACTORS
    )
    sampled = (
        _replicate_per_initialization(points, NUM_INITIALIZATIONS)
        .withColumn("place", row_number().over(sampling_window))
        .filter(col("place") <= num_clusters)
        .groupBy("start")
        .agg(sort_array(collect_list(array(*FACTORS).cast("array<double>"))))
    )
    return sorted(centroids for _, centroids in sampled.collect())


def _fit_best_clustering(
    points: DataFrame, centroid_sets: list[Centroids]
) -> Clustering:
    best = Clustering(float("inf"), [], [])
    while True:
        clusterings = _group(points, centroid_sets)
        previous, best = best, min([best, *clusterings])
        if best.spread >= previous.spread * (1 - MIN_RELATIVE_IMPROVEMENT):
            return best
        centroid_sets = [clustering.means for clustering in clusterings]


def _group(points: DataFrame, centroid_sets: list[Centroids]) -> list[Clustering]:
    """Run one k-means iteration for all initializations, dropping any with an empty cluster."""
    weight = col("weight")
    weighted_sums = [F.sum(col(name) * weight) for name in FACTORS]
    sum_of_squares = F.sum(sum(F.pow(name, 2) for name in FACTORS) * weight)
    # This table and the collected result have at most one row per initialization and cluster.
    centroids_df = small_frame(
        points.sparkSession,
        list(enumerate(centroid_sets)),
        "start int, centres array<array<double>>",
    )
    cluster_stats = (
        _replicate_per_initialization(points, len(centroid_sets))
        .join(broadcast(centroids_df), "start")
        .groupBy("start", _nearest_centroid_index(col("centres")).alias("profile_id"))
        .agg(
            (
                sum_of_squares
                - sum(F.pow(total, 2) for total in weighted_sums) / F.sum(weight)
            ).alias("spread"),
            array(*[total / F.sum(weight) for total in weighted_sums]).alias("mean"),
        )
    )
    clusters_by_init = defaultdict(list)
    for cluster in sorted(cluster_stats.collect()):
        clusters_by_init[cluster.start].append(cluster)
    return [
        Clustering(
            sum(row.spread for row in clusters),
            centroid_sets[init_id],
            [row.mean for row in clusters],
        )
        for init_id, clusters in clusters_by_init.items()
        if len(clusters) == len(centroid_sets[init_id])
    ]


def _replicate_per_initialization(
    points: DataFrame, num_initializations: int
) -> DataFrame:
    return points.withColumn(
        "start", explode(sequence(lit(0), lit(num_initializations - 1)))
    )


def _nearest_centroid_index(centroids: Column) -> Column:
    distances = transform(centroids, _squared_distance)
    return array_position(distances, array_min(distances)).cast("int")


def _squared_distance(centre: Column) -> Column:
    return sum(F.pow(col(name) - centre[i], 2) for i, name in enumerate(FACTORS))


def _centroids_literal(centroids: Centroids) -> Column:
    return lit(centroids).cast("array<array<double>>")
