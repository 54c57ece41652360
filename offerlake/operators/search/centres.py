"""K-means centres, initialized from a bounded candidate set and refined by distributed passes over the data.

Unlike MLlib's k-means, the result is independent of how the input is partitioned.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from offerlake.operators.search.arrays import (
    CHUNK_ROWS,
    to_matrix,
    squared_distances,
    sum_over_chunks,
)


def nearest_centre(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centre."""
    offsets = range(0, len(vectors), CHUNK_ROWS)
    return np.concatenate(
        [
            squared_distances(vectors[i : i + CHUNK_ROWS], centres).argmin(axis=1)
            for i in offsets
        ]
    )


def order_by_linkage(centres: np.ndarray) -> np.ndarray:
    """Sort ``centres`` by the leaf order of their average-linkage dendrogram, keeping the first centre first."""
    distances = squared_distances(centres, centres)
    clusters = [[i] for i in range(len(centres))]
    np.fill_diagonal(distances, np.inf)
    for _ in range(len(centres) - 1):
        target, source = sorted(np.unravel_index(distances.argmin(), distances.shape))
        merged = np.average(
            distances[[target, source]],
            axis=0,
            weights=[len(clusters[target]), len(clusters[source])],
        )
        distances[target], distances[:, target] = merged, merged
        distances[source], distances[:, source] = np.inf, np.inf
        clusters[target] += clusters[source]
    return centres[clusters[0]]


def kmeans_plus_plus(
    sample: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Select up to ``k`` distinct rows of ``sample`` using greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
    seed_indices = [rng.choice(len(sample), p=weights / weights.sum())]
    min_distances = np.square(sample - sample[seed_indices[0]]).sum(axis=1)
    while len(seed_indices) < k and min_distances.any():
        candidates = rng.choice(
            len(sample), size=4, p=weights * min_distances / (weights @ min_distances)
        )
        candidate_distances = np.minimum(
            min_distances[:, None], squared_distances(sample, sample[candidates])
        )
        seed_indices.append(candidates[(weights @ candidate_distances).argmin()])
        min_distances = np.minimum(
            min_distances, np.square(sample - sample[seed_indices[-1]]).sum(axis=1)
        )
    return sample[seed_indices]


def settle(
    sample: np.ndarray,
    centres: np.ndarray,
    max_iter: int,
    weights: np.ndarray | None = None,
) -> np.ndarray:
    """Run Lloyd's algorithm on a sample until convergence, for at most ``max_iter`` iterations."""
    weights = np.ones(len(sample)) if weights is None else weights
    for _ in range(max_iter):
        new_centres = _group_means(
            _weighted_group_sums(
                sample, weights, nearest_centre(sample, centres), len(centres)
            ),
            centres,
        )
        if np.array_equal(new_centres, centres):
            break
        centres = new_centres
    return centres


class LloydResult(NamedTuple):
    """Each cluster's mean and total weight, and the fraction of the overall weight that changed cluster."""

    means: np.ndarray
    sizes: np.ndarray
    moved: float


def run_lloyd_iteration(
    points_df: DataFrame, centres: np.ndarray, previous_centres: np.ndarray
) -> LloydResult:
    """Assign ``(embedding, weight)`` rows to ``centres`` and compare with their assignment to ``previous_centres``."""
    centres_bc = points_df.sparkSession.sparkContext.broadcast(
        (centres, previous_centres)
    )
    num_clusters, num_dims = centres.shape

    def aggregate_chunk(chunk: pa.RecordBatch) -> np.ndarray:
        vectors = to_matrix(chunk["embedding"])
        weights = chunk["weight"].to_numpy()
        labels, previous_labels = (
            nearest_centre(vectors, candidates) for candidates in centres_bc.value
        )
        reassigned_weights = np.bincount(
            labels, weights * (labels != previous_labels), num_clusters
        )
        return np.column_stack(
            [
                _weighted_group_sums(vectors, weights, labels, num_clusters),
                reassigned_weights,
            ]
        )

    totals = sum_over_chunks(
        points_df.select("embedding", "weight"),
        aggregate_chunk,
        (num_clusters, num_dims + 2),
    )
    return LloydResult(
        _group_means(totals[:, :-1], centres),
        totals[:, -2],
        totals[:, -1].sum() / totals[:, -2].sum(),
    )


def _weighted_group_sums(
    vectors: np.ndarray, weights: np.ndarray, labels: np.ndarray, num_groups: int
) -> np.ndarray:
    """Return one row per group: the weighted sum of its vectors, followed by their total weight."""
    group_indices = np.split(
        np.argsort(labels, kind="stable"),
        np.cumsum(np.bincount(labels, minlength=num_groups))[:-1],
    )
    return np.column_stack(
        [
            [weights[idx] @ vectors[idx] for idx in group_indices],
            np.bincount(labels, weights, num_groups),
        ]
    )


def _group_means(sums: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    total_weights = sums[:, -1:]
    return np.where(
        total_weights > 0, sums[:, :-1] / np.maximum(total_weights, 1), fallback
    )
