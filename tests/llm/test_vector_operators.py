import math

import numpy as np
import pytest

from offerlake.llm.neighbours import nearest_neighbours
from offerlake.llm.quantised import Quantised
from offerlake.llm.vector_dedup import (
    cluster_near_duplicate_vectors,
    find_similar_pairs,
)
from offerlake.runtime import BROADCAST_BYTES, TILE_ROWS
from tests.llm.corpus import frame, min_id_per_component, with_conflicting_columns
from tests.support import assert_same_rows, collect_by_key, rows

VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"
INVALID_VECTORS = [
    None,
    [],
    [0.0] * 8,
    [None] + [1.0] * 7,
    [math.nan] + [1.0] * 7,
    [math.inf] + [1.0] * 7,
]


@pytest.fixture(scope="module")
def points() -> np.ndarray:
    """Loose clusters with widely varying norms, exact duplicates (one third), and near-duplicates below int8 precision."""
    rng = np.random.default_rng(0)
    clustered = rng.normal(size=(12, 8)).repeat(12, axis=0) + 0.3 * rng.normal(
        size=(144, 8)
    )
    clustered *= 10.0 ** rng.integers(-20, 20, (144, 1))
    base_vector = rng.normal(size=8)
    groups = [
        clustered,
        np.tile(base_vector, (100, 1)),
        base_vector + 1e-5 * rng.normal(size=(56, 8)),
    ]
    return rng.permutation(np.concatenate(groups)).astype(np.float32).astype(np.float64)


@pytest.fixture(scope="module")
def table(spark, points):
    embeddings = enumerate([*points.tolist(), *INVALID_VECTORS, [1.0, 2.0]])
    return with_conflicting_columns(
        frame(
            spark,
            [(i, row, i % 2 if i % 9 else None) for i, row in embeddings],
            VECTOR_SCHEMA,
        ),
        "vector",
    )


@pytest.mark.parametrize("size", [3, 64, 2000])
def test_quantised_dot_products_are_exact_and_rounding_error_is_bounded(size):
    vectors = np.sign(
        np.random.default_rng(size).normal(size=(20, size))
    ) + np.linspace(0, 0.01, size)
    quantised = Quantised.of(vectors)
    dequantised = quantised.codes * quantised.scales[:, None]
    assert (
        quantised.codes.dtype == np.int8
        and (np.linalg.norm(vectors - dequantised, axis=1) < quantised.errors).all()
    )
    np.testing.assert_allclose(
        next(quantised.products(quantised))[1],
        dequantised @ dequantised.T,
        rtol=1e-12,
        atol=1e-10,
    )


def test_pairs_near_similarity_threshold_are_classified_exactly():
    rng = np.random.default_rng(1)
    query, orthogonal = np.linalg.qr(rng.normal(size=(64, 2)))[0].T
    cosines = 0.93 + np.array([-1e-3, -1e-9, 1e-9, 1e-3, 0.06, -0.5])
    candidates = (
        cosines[:, None] * query + np.sqrt(1 - cosines**2)[:, None] * orthogonal
    )
    assert next(find_similar_pairs(query[None], candidates, 0.93))[1].tolist() == [
        2,
        3,
        4,
    ]


@pytest.mark.parametrize("tile_rows", [20, 8192])
def test_nearest_neighbours_match_brute_force(table, points, setting, tile_rows):
    setting(TILE_ROWS.key, tile_rows)
    expected = []
    for query_id in range(0, len(points), 3):
        distances = np.sqrt(np.square(points - points[query_id]).sum(axis=1)).tolist()
        top_k = sorted(
            (score, vec_id)
            for vec_id, score in enumerate(distances)
            if vec_id != query_id
        )[:10]
        expected += [
            {"query_id": query_id, "rank": r, "vec_id": i, "score": s}
            for r, (s, i) in enumerate(top_k, 1)
        ]
    assert_same_rows(
        nearest_neighbours(table.filter("vec_id % 3 = 0"), table), expected
    )


def test_nearest_neighbours_handles_small_input_with_duplicates_and_null_ids(spark):
    vectors = [
        (1, [1.0], 0),
        (1, [1.0], 0),
        (3, [3.0], 0),
        (2, [-1.0], 0),
        (2, [-1.0], 0),
        (None, [1.0], 0),
    ]
    vectors_df = frame(spark, vectors, VECTOR_SCHEMA.replace("float", "double"))
    neighbours_df = nearest_neighbours(vectors_df.filter("vec_id = 1"), vectors_df)
    assert collect_by_key(neighbours_df, "rank", "vec_id", "score") == {
        1: (2, 2.0),
        2: (3, 2.0),
    }
    assert collect_by_key(
        nearest_neighbours(vectors_df, vectors_df, k=1, skip_own_id=False),
        "query_id",
        "vec_id",
    ) == {1: 1, 2: 2, 3: 3}


@pytest.mark.parametrize("tile_rows, broadcast_bytes", [(25, 0), (8192, 1 << 20)])
def test_vector_clusters_match_brute_force(
    table, points, setting, tile_rows, broadcast_bytes
):
    setting(TILE_ROWS.key, tile_rows)
    setting(BROADCAST_BYTES.key, broadcast_bytes)
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    pairs = np.argwhere(unit_vectors @ unit_vectors.T >= 0.93).tolist()
    edges = [(a, b) for a, b in pairs if a != b and a % 9 and b % 9 and a % 2 == b % 2]
    component_ids = min_id_per_component(
        range(len(points) + len(INVALID_VECTORS) + 1), edges
    )
    expected = {
        i: (sum(a == i for a, _ in edges), component_id, component_id == i)
        for i, component_id in component_ids.items()
    }
    assert (
        collect_by_key(
            cluster_near_duplicate_vectors(table, 0.93),
            "vec_id",
            "n_links",
            "component_id",
            "kept",
        )
        == expected
    )


def test_duplicate_rows_are_linked_and_null_id_rows_are_isolated(spark):
    vectors = [
        (5, [1.0, 0.0], 0),
        (5, [1.0, 0.0], 0),
        (2, [2.0, 0.1], 1),
        (None, [1.0, 0.0], 0),
    ]
    actual = rows(
        cluster_near_duplicate_vectors(
            frame(spark, vectors, VECTOR_SCHEMA), 0.9, within=None
        ).orderBy("vec_id")
    )
    expected = [
        (None, 0, None, True),
        (2, 2, 2, True),
        (5, 2, 2, False),
        (5, 2, 2, False),
    ]
    assert [tuple(row.values()) for row in actual] == expected


def test_empty_input_returns_no_rows(spark):
    empty_df = frame(spark, [], VECTOR_SCHEMA)
    assert (
        rows(nearest_neighbours(empty_df, empty_df))
        == rows(cluster_near_duplicate_vectors(empty_df, 0.9))
        == []
    )
