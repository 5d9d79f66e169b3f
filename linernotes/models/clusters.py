"""Cluster tracks by their audio features."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.functions.aggregates import row_count
from linernotes.models.sound import DIMENSIONS, build_track_vectors
from linernotes.operators.columns import evaluate_once, create_small_df
from linernotes.schemas import FEATURES
from linernotes.scratch import checkpoint
from linernotes.sinks.store import TableStore

CENTROIDS_TABLE = "ClusterCentres"

# Clustering has converged when at most this fraction of tracks is closer to another cluster's centroid.
_CONVERGENCE_TOLERANCE = 0.03
_SEED = 7


def sound_clusters(
    current_tracks: DataFrame, store: TableStore, cluster_count: int = 8
) -> DataFrame:
    """Return each track's k-means cluster and distance to its centroid, and save the centroids to the store."""
    vectors, track_count = build_track_vectors(current_tracks)
    if track_count == 0:
        return vectors.selectExpr("track_id", "0 AS cluster_no", "0D AS distance")
    kmeans = KMeans(k=cluster_count, seed=_SEED, maxIter=15, tol=0.03)
    initial_centroids = np.array(
        kmeans.fit(
            vectors.select(array_to_vector("sound").alias("features"))
        ).clusterCenters()
    )
    assigned, centroids = _refine_clusters(vectors, initial_centroids, cluster_count)

    rows = [
        (cluster_no, *map(float, centroid))
        for cluster_no, centroid in enumerate(centroids)
    ]
    schema = f"cluster_no int, {', '.join(f'{name} double' for name in FEATURES)}"
    store.save(CENTROIDS_TABLE, create_small_df(store.spark, rows, schema).coalesce(1))
    distances = _with_squared_distances(assigned, centroids)
    return distances.selectExpr(
        "track_id", "cluster_no", "sqrt(squares[cluster_no]) AS distance"
    )


def _refine_clusters(
    vectors: DataFrame, centroids: np.ndarray, cluster_count: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the final cluster assignments and the exact means of those clusters.

    Spark's k-means may stop early or leave a cluster empty. This iterates until convergence, seeding a new cluster at
    the farthest track while there are too few clusters and at least one still contains distinct feature vectors.
    """
    while True:
        assigned = _assign_clusters(vectors, centroids)
        sizes, means, splittable = _summarize_clusters(assigned)
        distances = _with_squared_distances(assigned, means)
        if len(means) < cluster_count and splittable:
            candidates = distances.where(F.col("cluster_no").isin(splittable))
            means = np.vstack(
                [
                    means,
                    candidates.agg(F.max_by("sound", F.array_min("squares"))).first()[
                        0
                    ],
                ]
            )
        elif len(means) == len(centroids):
            if distances.where(
                "squares[cluster_no] > array_min(squares)"
            ).count() <= _CONVERGENCE_TOLERANCE * sum(sizes):
                return assigned, means
        centroids = means


def _summarize_clusters(assigned: DataFrame) -> tuple[list[int], np.ndarray, list[int]]:
    """Return the sizes and means of non-empty clusters, and the ids of those with more than one distinct vector."""
    mean = F.expr(
        f"array({', '.join(f'avg(sound[{index}])' for index in range(DIMENSIONS))})"
    )
    is_splittable = F.min(F.xxhash64("sound")) != F.max(F.xxhash64("sound"))
    summary = assigned.groupBy("cluster_no").agg(
        row_count().alias("size"), mean.alias("mean"), is_splittable.alias("mixed")
    )
    rows = sorted(summary.collect())
    return (
        [row.size for row in rows],
        np.array([row.mean for row in rows]),
        [row[0] for row in rows if row.mixed],
    )


def _with_squared_distances(vectors: DataFrame, points: np.ndarray) -> DataFrame:
    """Add a `squares` column with the squared distance from the feature vector to each point."""

    def squared_distance_sql(point: np.ndarray) -> str:
        return " + ".join(
            f"pow(sound[{index}] - {float(value)}D, 2)"
            for index, value in enumerate(point)
        )

    return evaluate_once(
        vectors,
        squares=F.expr(f"array({', '.join(map(squared_distance_sql, points))})"),
    )


def _assign_clusters(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Assign each track to its nearest centroid."""
    nearest_sql = "int(array_position(squares, array_min(squares))) - 1 AS cluster_no"
    return checkpoint(
        _with_squared_distances(vectors, centroids).selectExpr(
            "track_id", "sound", nearest_sql
        )
    )
