"""Cluster offers into broad job families using k-means, initialized from all offers as in k-means|| (Bahmani et al., 2012)."""

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.operators.search.arrays import (
    to_matrix,
    pack_embeddings,
    squared_distances,
    sum_over_chunks,
    with_computed_columns,
)
from offerlake.operators.search.centres import (
    run_lloyd_iteration,
    nearest_centre,
    settle,
    kmeans_plus_plus,
)
from offerlake.runtime import checkpoint, measure

log = logging.getLogger(__name__)

SEEDING_ROUNDS = 3
CANDIDATES_PER_ROUND = 512
NUM_STARTS = 8
MAX_ITERATIONS = 100
# Stop iterating once at most this fraction of offers would change cluster.
CONVERGENCE_THRESHOLD = 0.01


def kmeans_clusters(
    offers: DataFrame,
    num_clusters: int,
    seed: int = 0,
    max_passes: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return ``(id, cluster, distance)`` with each offer's cluster and its distance to the cluster mean.

    The best of several runs on weighted candidates gives the initial centroids, so few passes over all offers are needed.
    Empty clusters are reseeded from the farthest candidate. Logs a warning if not converged after ``max_passes``.
    """
    members = measure(pack_embeddings(offers.select("id", "embedding")))
    if not members.rows:
        return offers.sparkSession.createDataFrame(
            [], "id string, cluster int, distance double"
        )
    members_by_point = members.frame.groupBy("point")
    points = checkpoint(
        members_by_point.agg(
            F.first("embedding").alias("embedding"), F.count("*").alias("weight")
        )
    )

    candidates, weights = _sample_candidates(
        points, max(CANDIDATES_PER_ROUND, 2 * num_clusters), seed
    )
    rng = np.random.default_rng(seed)
    initializations = (
        kmeans_plus_plus(candidates, weights, num_clusters, rng)
        for _ in range(NUM_STARTS)
    )
    solutions = [
        settle(candidates, initial_centroids, MAX_ITERATIONS, weights)
        for initial_centroids in initializations
    ]
    centroids = min(
        solutions,
        key=lambda solution: squared_distances(candidates, solution).min(axis=1)
        @ weights,
    )

    result = run_lloyd_iteration(points, centroids, centroids)
    for _ in range(max_passes):
        next_centroids = _reseed_empty_clusters(
            result.means, result.sizes == 0, candidates
        )
        next_result = run_lloyd_iteration(points, next_centroids, centroids)
        if next_result.moved <= CONVERGENCE_THRESHOLD and result.sizes.all():
            break
        centroids, result = next_centroids, next_result
    else:
        log.warning(
            "k-means hasn't settled after %d passes; some offers lie nearer to another family.",
            max_passes,
        )

    def assign_clusters(chunk: pa.RecordBatch) -> list[np.ndarray]:
        vectors = to_matrix(chunk["embedding"])
        labels = nearest_centre(vectors, centroids)
        return [
            labels.astype(np.int32),
            np.linalg.norm(vectors - result.means[labels], axis=1),
        ]

    return with_computed_columns(
        members.frame,
        "cluster int, distance double",
        assign_clusters,
        drop=["embedding", "point"],
    )


def _sample_candidates(
    points: DataFrame, samples_per_round: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample distinct candidate centroids from ``points`` and return them with the number of offers nearest to each.

    Each round samples points in proportion to their weight times their squared distance to the existing
    candidates, so small, distant groups are still represented.
    """
    candidates = None
    for round_index in range(SEEDING_ROUNDS):
        uniform = (
            F.pmod(F.xxhash64(F.lit(seed), F.lit(round_index), "point"), F.lit(1 << 52))
            + 0.5
        ) / (1 << 52)
        with_distances = (
            points.withColumn("gap", F.lit(1.0))
            if candidates is None
            else _with_min_squared_distance(points, candidates)
        )
        ranked = with_distances.filter("gap > 0").orderBy(
            -F.log(uniform) / (F.col("weight") * F.col("gap")), "point"
        )
        sampled = ranked.limit(samples_per_round).toArrow()["embedding"]
        if len(sampled):
            candidates = (
                to_matrix(sampled)
                if candidates is None
                else np.vstack([candidates, to_matrix(sampled)])
            )

    def count_nearest_offers(chunk: pa.RecordBatch) -> np.ndarray:
        return np.bincount(
            nearest_centre(to_matrix(chunk["embedding"]), candidates),
            chunk["weight"].to_numpy(),
            len(candidates),
        )

    return candidates, np.maximum(
        sum_over_chunks(points, count_nearest_offers, (len(candidates),)), 1
    )


def _min_squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return each vector's squared distance to its nearest centroid, which is exactly 0 if the vector is a centroid."""
    return np.square(vectors - centroids[nearest_centre(vectors, centroids)]).sum(
        axis=1
    )


def _with_min_squared_distance(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    return with_computed_columns(
        points,
        "gap double",
        lambda chunk: [
            _min_squared_distances(to_matrix(chunk["embedding"]), centroids)
        ],
    )


def _reseed_empty_clusters(
    means: np.ndarray, is_empty: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    centroids = means.copy()
    for cluster in np.flatnonzero(is_empty):
        centroids[cluster] = candidates[
            _min_squared_distances(candidates, centroids).argmax()
        ]
    return centroids
