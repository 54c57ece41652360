"""Test nearest neighbours, clustering and categorisation against brute-force reference implementations."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from offerlake.operators.components import local_components
from offerlake.operators.learning import kmeans
from offerlake.operators.learning.density import build_reachability_mst
from offerlake.operators.search import cell_tree, tiles
from offerlake.operators.search.arrays import pack_embeddings
from offerlake.operators.search.cells import EUCLIDEAN, CellIndex
from offerlake.operators.search.ranking import Ranking
from offerlake.plans import recommending, vectors
from offerlake.plans.recommending_sql import CLOSEST_OFFERS
from offerlake.rules import ClusteringRules, Rules
from offerlake.runtime import BROADCAST_BYTES, TASK_EDGES, TILE_ROWS, measure
from tests.support import (
    assert_same_rows,
    collect_by_key,
    md5,
    make_offer,
    rows,
    read_table_rows,
    make_embedding,
)


def read_valid_embeddings(data_dir):
    """Return the sorted ids and corresponding embeddings of offers with a valid embedding."""
    offer_ids = {row["id"] for row in read_table_rows(data_dir, "offres_emploi")}
    embeddings = {
        row["id"]: np.array(row["embedding"] or [], float)
        for row in read_table_rows(data_dir, "offer_vectors")
    }
    ids = sorted(
        id
        for id, values in embeddings.items()
        if id in offer_ids and np.isfinite(values).sum() == len(values) == 384
    )
    return ids, np.array([embeddings[id] for id in ids])


def pairwise_distances(points):
    squared_norms = (points**2).sum(axis=1)
    distances = np.sqrt(
        np.maximum(squared_norms[:, None] + squared_norms - 2 * points @ points.T, 0)
    )
    return np.where(distances < 1e-6, 0, distances)


def exact_fixed_radius(points, radius=0.4):
    within_radius = pairwise_distances(points) <= radius
    is_core = within_radius.sum(axis=1) > 3
    labels = np.full(len(points), -1)
    unvisited = is_core.copy()
    while unvisited.any():
        component = frontier = np.arange(len(points)) == unvisited.argmax()
        while frontier.any():
            frontier = within_radius[frontier].any(axis=0) & is_core & ~component
            component = component | frontier
        unvisited &= ~component
        if component.sum() >= 5:
            labels[component] = labels.max() + 1
    return is_core.tolist(), labels.tolist()


def exact_hdbscan(points, min_size=5):
    """Compute exact HDBSCAN labels by running Prim's algorithm on all pairs, then condensing the tree top-down."""
    distances = pairwise_distances(points)
    core_distances = np.sort(distances, axis=1)[:, 3]
    reachability = np.maximum(
        distances, np.maximum(core_distances[:, None], core_distances)
    )
    min_weights = reachability[0].copy()
    source = np.zeros(len(points), int)
    in_tree = np.arange(len(points)) == 0
    edges = []
    while not in_tree.all():
        next_node = np.where(in_tree, np.inf, min_weights).argmin()
        edges.append((min_weights[next_node], source[next_node], next_node))
        in_tree[next_node] = True
        source[reachability[next_node] < min_weights] = next_node
        min_weights = np.minimum(min_weights, reachability[next_node])

    trees = [([point], None, []) for point in range(len(points))]
    roots = np.arange(len(points))
    for weight, a, b in sorted(edges, key=lambda edge: edge[0]):
        children = [trees[roots[a]], trees[roots[b]]]
        trees.append(
            (
                np.concatenate([child[0] for child in children]),
                1 / max(weight, 1e-30),
                children,
            )
        )
        roots[trees[-1][0]] = len(trees) - 1

    def select(tree, birth_density, is_root=False):
        members, stability = tree[0], 0.0
        while True:
            remaining, density, children = tree
            large_children = [child for child in children if len(child[0]) >= min_size]
            stability += (
                len(remaining)
                - (len(large_children[0][0]) if len(large_children) == 1 else 0)
            ) * (density - birth_density)
            if len(large_children) != 1:
                break
            (tree,) = large_children
        child_results = [select(child, density) for child in large_children]
        if is_root or sum(value for value, _ in child_results) > stability:
            return sum(value for value, _ in child_results), [
                cluster for _, clusters in child_results for cluster in clusters
            ]
        return stability, [members]

    labels = np.full(len(points), -1)
    for label, members in enumerate(select(trees[-1], 0, is_root=True)[1]):
        labels[members] = label
    return labels.tolist()


def cluster_agreement(left, right):
    """Return the mean Jaccard similarity of each point's two clusters, treating noise points as singletons."""
    left, right = (
        [label if label >= 0 else -1 - i for i, label in enumerate(labels)]
        for labels in (left, right)
    )
    left_sizes = Counter(left)
    right_sizes = Counter(right)
    overlap = Counter(zip(left, right))
    return np.mean(
        [
            overlap[a, b] / (left_sizes[a] + right_sizes[b] - overlap[a, b])
            for a, b in zip(left, right)
        ]
    )


@pytest.fixture
def awkward(data):
    """Build a dataset of blobs, a long chain, noise, zero vectors, near-duplicates and one-third exact duplicates."""
    rng = np.random.default_rng(7)
    dim = 24
    blobs = [
        rng.normal(rng.normal(0, 1, dim), std, (25, dim))
        for std in np.linspace(0.01, 0.09, 10)
    ]
    chain = 3 + np.outer(np.arange(120) * 0.17, np.eye(dim)[0])
    near_duplicates = rng.normal(-2, 0.01, (150, dim))
    parts = [
        *blobs,
        chain,
        near_duplicates,
        rng.normal(0, 1, (80, dim)),
        np.zeros((4, dim)),
        np.ones((300, dim)),
    ]
    data.add_points(rng.permutation(np.concatenate(parts)))
    return data


@pytest.fixture
def cramped(setting):
    """Lower the size limits so a few hundred rows exercise the code paths used for billions."""
    setting(BROADCAST_BYTES.key, 0)
    setting(TILE_ROWS.key, 128)
    setting(TASK_EDGES.key, 300)


@pytest.fixture
def deep(setting, monkeypatch):
    """Lower the size limits so a few hundred vectors require a multi-level cell tree."""
    setting(TILE_ROWS.key, 96)
    monkeypatch.setattr(cell_tree, "MAX_BRANCHES", 4)


def check_fixed_radius(spark, data_dir):
    ids, points = read_valid_embeddings(data_dir)
    actual = collect_by_key(
        vectors.cluster_offers_fixed_radius(spark, data_dir), "id", "is_core", "cluster"
    )
    assert actual == dict(zip(ids, zip(*exact_fixed_radius(points))))


def test_fixed_radius_is_exact(spark, sample):
    check_fixed_radius(spark, sample)


def test_fixed_radius_is_exact_over_many_cells_and_tiles(spark, awkward, cramped):
    check_fixed_radius(spark, awkward)


def test_fixed_radius_is_exact_across_split_cell_boundaries(spark, data, deep):
    rng = np.random.default_rng(4)
    data.add_points(
        np.concatenate([rng.uniform(0, 14, (1500, 2)), rng.normal(7, 0.01, (200, 2))])
    )
    assert 0.3 < np.mean(exact_fixed_radius(read_valid_embeddings(data)[1])[0]) < 0.9
    check_fixed_radius(spark, data)


def test_radius_is_inclusive_and_border_points_are_noise(spark, data):
    ids = data.add_points(np.array([[100.0]] * 3 + [[100.5]] * 2 + [[101.0], [101.75]]))
    rules = Rules(clustering=ClusteringRules(radius=0.5))
    actual = collect_by_key(
        vectors.cluster_offers_fixed_radius(spark, data, rules), "id", "cluster"
    )
    assert [actual[id] for id in ids] == [0, 0, 0, 0, 0, -1, -1]


def test_radius_boundary_uses_double_precision(spark, data):
    rng = np.random.default_rng(2)
    starts, directions = rng.normal(size=(2, 60, 384))
    ends = starts + 0.4 * directions / np.linalg.norm(directions, axis=1, keepdims=True)
    data.add_points(np.concatenate([starts] * 3 + [ends] * 2))
    assert 0.2 < np.mean(exact_fixed_radius(read_valid_embeddings(data)[1])[0]) < 0.8
    check_fixed_radius(spark, data)


def test_name_clusters(spark, sample):
    ids, points = read_valid_embeddings(sample)
    titles = {
        row["id"]: row["titre"].strip().lower()
        for row in read_table_rows(sample, "offres_emploi")
    }
    title_counts = defaultdict(Counter)
    for id, cluster in zip(ids, exact_fixed_radius(points)[1]):
        title_counts[cluster][titles[id]] += 1
    expected = {
        cluster: (
            f"Cluster_{cluster}",
            counts.total(),
            *min(counts.items(), key=lambda item: (-item[1], item[0])),
        )
        for cluster, counts in title_counts.items()
        if cluster >= 0
    }
    clusters_df = vectors.name_clusters(spark, sample)
    assert collect_by_key(clusters_df, *clusters_df.columns) == expected


def density_labels(spark, data_dir, rules=Rules()):
    cluster_by_id = collect_by_key(
        vectors.cluster_offers(spark, data_dir, rules), "id", "cluster"
    )
    assert sorted(cluster_by_id) == read_valid_embeddings(data_dir)[0]
    labels = [cluster_by_id[id] for id in sorted(cluster_by_id)]
    sizes = Counter(label for label in labels if label >= 0)
    assert (
        list(sizes) == list(range(len(sizes))) and min(sizes.values(), default=5) >= 5
    )
    return labels


@pytest.mark.parametrize(
    ("visitors", "first_resident", "size"),
    [(1, 0, 1), (1, 1, 2), (60, 0, 60), (50, 30, 90)],
)
def test_tile_returns_minimum_spanning_tree_with_tied_weights(
    visitors, first_resident, size
):
    rng = np.random.default_rng(size)
    points = rng.integers(0, 6, (size, 3)).astype(float)
    core_distances = rng.integers(0, 3, size).astype(float)
    nodes = pa.record_batch(
        {
            "node": np.arange(size),
            "core": core_distances,
            "embedding": list(points),
            "home": [0] * size,
        }
    )
    edges = build_reachability_mst(nodes[:visitors], nodes[first_resident:])
    a = edges["a"].to_numpy()
    b = edges["b"].to_numpy()
    assert len(a) == size - 1 and not local_components(size, a, b).any()

    reachability = np.maximum(
        pairwise_distances(points), np.maximum.outer(core_distances, core_distances)
    )
    components = np.arange(size)
    total_weight = 0.0
    for weight, x, y in sorted(
        (reachability[x, y], x, y)
        for x in range(visitors)
        for y in range(first_resident, size)
    ):
        total_weight += weight * (components[x] != components[y])
        components[components == components[x]] = components[y]
    assert np.allclose(edges["reach"], reachability[a, b]) and reachability[
        a, b
    ].sum() == pytest.approx(total_weight)


def test_density_clusters_agree_with_hdbscan(spark, sample):
    assert (
        cluster_agreement(
            density_labels(spark, sample),
            exact_hdbscan(read_valid_embeddings(sample)[1]),
        )
        >= 0.95
    )


def test_density_clusters_are_independent_of_task_size(spark, awkward, setting):
    baseline = density_labels(spark, awkward)
    assert (
        cluster_agreement(baseline, exact_hdbscan(read_valid_embeddings(awkward)[1]))
        >= 0.95
    )
    setting(TASK_EDGES.key, 120)
    assert density_labels(spark, awkward) == baseline


@pytest.mark.parametrize("tile_rows", [TILE_ROWS.default, 400])
def test_sibling_clusters_merge_when_knn_graph_is_disconnected(
    spark, data, setting, tile_rows
):
    setting(TILE_ROWS.key, tile_rows)
    noise = np.random.default_rng(0).normal
    nested_clusters = (
        noise(0, 1.4, (80, 1, 1, 384))
        + noise(0, 0.2, (80, 2, 1, 384))
        + noise(0, 0.3, (80, 2, 20, 384))
    )
    data.add_points(nested_clusters.reshape(-1, 384) / np.sqrt(768))
    assert (
        cluster_agreement(density_labels(spark, data), np.arange(80).repeat(40)) >= 0.97
    )


def test_density_clusters_over_split_cells(spark, awkward, deep):
    assert (
        cluster_agreement(
            density_labels(spark, awkward),
            exact_hdbscan(read_valid_embeddings(awkward)[1]),
        )
        >= 0.95
    )


def test_leaf_selection_yields_finer_clusters_than_excess_of_mass(spark, data):
    offsets = np.arange(6)[:, None]
    data.add_points(
        np.concatenate([offsets, offsets + 7.5, offsets + 1000]).astype(float)
    )
    assert density_labels(spark, data) == [0] * 12 + [1] * 6
    leaf_rules = Rules(
        clustering=ClusteringRules(cluster_selection_method="leaf", min_samples=1)
    )
    assert density_labels(spark, data, leaf_rules) == [0] * 6 + [1] * 6 + [2] * 6


def check_neighbours(spark, data_dir):
    ids, points = read_valid_embeddings(data_dir)
    is_nonzero = points.any(axis=1)
    index_by_id = {id: i for i, id in enumerate(np.array(ids)[is_nonzero])}
    unit_vectors = points[is_nonzero] / np.linalg.norm(
        points[is_nonzero], axis=1, keepdims=True
    )
    similarities = unit_vectors @ unit_vectors.T - 3 * np.eye(len(unit_vectors))
    kth_scores = np.sort(similarities, axis=1)[:, -10]
    neighbours = defaultdict(list)
    for row in sorted(
        rows(vectors.similar_offers(spark, data_dir)), key=lambda row: row["rank"]
    ):
        assert (
            abs(
                row["score"]
                - similarities[index_by_id[row["id"]], index_by_id[row["neighbour_id"]]]
            )
            < 1e-11
        )
        neighbours[row["id"]].append((-row["score"], row["neighbour_id"]))
        assert row["rank"] == len(neighbours[row["id"]])
    assert neighbours.keys() == index_by_id.keys()
    assert all(
        ranked == sorted(set(ranked)) and len(ranked) == 10
        for ranked in neighbours.values()
    )
    assert (
        np.mean(
            [
                -score >= kth_scores[index_by_id[id]] - 0.01
                for id in neighbours
                for score, _ in neighbours[id]
            ]
        )
        >= 0.95
    )


def test_similar_offers(spark, sample):
    check_neighbours(spark, sample)


def test_similar_offers_over_many_cells_and_tiles(spark, awkward, cramped):
    check_neighbours(spark, awkward)


def test_similar_offers_when_cell_count_exceeds_filter_limit(
    spark, awkward, setting, monkeypatch
):
    setting(TILE_ROWS.key, 1024)
    monkeypatch.setattr(tiles, "NAMED_CELLS", 1)
    check_neighbours(spark, awkward)


def test_index_probes_more_cells_for_unclustered_vectors(spark, data, setting):
    setting(TILE_ROWS.key, 256)
    data.add_points(np.random.default_rng(1).normal(size=(800, 384)))
    check_neighbours(spark, data)


def test_oversized_cells_are_split_and_reloaded_index_probes_few_cells(
    spark, out, deep
):
    distinct_points = (
        np.random.default_rng(5).normal(size=(1200, 3)).astype(np.float32).astype(float)
    )
    points = np.concatenate([distinct_points, distinct_points[:1].repeat(600, axis=0)])
    points_df = spark.createDataFrame(
        pa.table({"id": np.arange(len(points)), "embedding": list(points)})
    )
    measured = measure(pack_embeddings(points_df).drop("point"))
    CellIndex.build(measured, EUCLIDEAN, measured, 5).save(out)
    index = CellIndex.load(spark, out, EUCLIDEAN)
    cell_by_id = collect_by_key(index.points, "id", "cell")
    cell_sizes = Counter(cell_by_id[id] for id in range(len(distinct_points)))
    assert (
        len(index.centres) <= 4
        and len(index.levels) >= 2
        and len(cell_by_id) == len(points)
    )
    assert (
        max(cell_sizes.values()) <= 1.1 * TILE_ROWS.get(spark)
        and index.visits[-1] < len(cell_sizes) / 3
    )

    queries_df = measured.frame.filter(
        f"id < {len(distinct_points)}"
    ).withColumnRenamed("id", "probe")
    actual = rows(
        index.search(
            queries_df, Ranking({"closeness": EUCLIDEAN.signal}, ("probe",), ("id",), 5)
        )
    )
    distances = pairwise_distances(points)
    kth_distances = np.sort(distances, axis=1)[:, 4]
    assert len(actual) == 5 * len(distinct_points)
    assert (
        np.mean(
            [
                distances[row["probe"], row["id"]] <= kth_distances[row["probe"]] + 1e-9
                for row in actual
            ]
        )
        >= 0.9
    )


@pytest.mark.parametrize("tile_rows", [TILE_ROWS.default, 160])
def test_approximate_recommendations(spark, sample, duck, out, setting, tile_rows):
    setting(TILE_ROWS.key, tile_rows)
    exact = duck.execute(
        f"SELECT profile_id, count(*), min(score) FROM ({CLOSEST_OFFERS}) GROUP BY ALL"
    ).fetchall()
    actual = rows(recommending.recommend_semantic_approx(spark, sample, out))
    pairs = {(row["profile_id"], row["id"]) for row in actual}
    assert Counter(key for key, _ in pairs) == {key: n for key, n, _ in exact}
    min_scores = {key: score for key, _, score in exact}
    assert (
        np.mean(
            [row["score"] >= min_scores[row["profile_id"]] - 0.01 for row in actual]
        )
        >= 0.95
    )
    assert_same_rows(
        recommending.recommend_semantic_approx(spark, sample, out, rebuild=False),
        actual,
    )


def test_reaching_max_levels_is_logged_and_preserves_all_points(
    spark, deep, monkeypatch, caplog
):
    monkeypatch.setattr(cell_tree, "MAX_LEVELS", 1)
    points = np.random.default_rng(6).normal(size=(3000, 3))
    measured = measure(
        pack_embeddings(
            spark.createDataFrame(
                pa.table({"id": np.arange(3000), "embedding": list(points)})
            )
        )
    )
    assert CellIndex.build(measured, EUCLIDEAN, measured, 5).points.count() == 3000
    assert "still crowded after 1 levels" in caplog.text


def test_recall_audit_counts_ties_and_near_hits_and_detects_stale_index(
    spark, data, out
):
    def run_audit() -> dict:
        return collect_by_key(
            recommending.audit_index_recall(spark, data, out),
            "profile_id",
            "expected",
            "hits",
            "near_hits",
        )

    data.add_points(np.array([[1, 0.1], [1, 1], [0, 1], [0, 1], [0, 1]]))
    queries = [
        (1, 2, make_embedding(1)),
        (2, 2, make_embedding(0, 1)),
        (3, 9, make_embedding(1)),
        (4, 2, None),
    ]
    profiles = [
        {"profile_id": id, "titre": "baker", "top_k": top_k, "embedding": embedding}
        for id, top_k, embedding in queries
    ]
    data.add("candidate_profiles", profiles)
    assert run_audit() == {1: (2, 2, 2), 2: (2, 2, 2), 3: (5, 5, 5)}
    new_embeddings = {
        "a": make_embedding(1),
        "b": make_embedding(1),
        "c": make_embedding(0, 1),
    }
    data.add("offres_emploi", [make_offer(id) for id in new_embeddings])
    data.add(
        "offer_vectors",
        [{"id": id, "embedding": values} for id, values in new_embeddings.items()],
    )
    assert run_audit() == {1: (2, 0, 1), 2: (2, 2, 2), 3: (8, 5, 5)}


def kmeans_inertia(points, rng):
    """Return the sum of squared errors of one converged k-means run with k-means++ initialisation."""
    centroids = points[[rng.integers(len(points))]]

    def squared_distances():
        return np.maximum(
            (points**2).sum(axis=1)[:, None]
            + (centroids**2).sum(axis=1)
            - 2 * points @ centroids.T,
            0,
        )

    while len(centroids) < 12:
        weights = squared_distances().min(axis=1)
        centroids = np.vstack(
            [centroids, points[rng.choice(len(points), p=weights / weights.sum())]]
        )
    for _ in range(60):
        labels = squared_distances().argmin(axis=1)
        centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in np.unique(labels)]
        )
    return squared_distances().min(axis=1).sum()


def test_kmeans(spark, sample, setting):
    ids, points = read_valid_embeddings(sample)
    actual = collect_by_key(
        vectors.cluster_offers_kmeans(spark, sample), "id", "cluster", "distance"
    )
    labels, actual_distances = (
        np.array(column) for column in zip(*[actual[id] for id in ids])
    )
    centroid_distances = np.array(
        [
            np.linalg.norm(points - points[labels == k].mean(axis=0), axis=1)
            for k in range(12)
        ]
    ).T
    assert np.allclose(
        actual_distances, centroid_distances[np.arange(len(ids)), labels], rtol=1e-9
    )
    assert (centroid_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (actual_distances**2).sum() <= 1.05 * min(
        kmeans_inertia(points, np.random.default_rng(seed)) for seed in range(10)
    )

    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    assert collect_by_key(
        vectors.cluster_offers_kmeans(spark, sample), "id", "cluster"
    ) == dict(zip(ids, labels))


@pytest.mark.parametrize(("copies", "rare_groups"), [(150_000, 0), (0, 5)])
def test_kmeans_uses_all_clusters_with_many_duplicates_or_rare_groups(
    spark, copies, rare_groups
):
    rng = np.random.default_rng(3)
    base_points = rng.normal(size=(500 if copies else 20_000, 6))
    points = np.concatenate(
        [
            np.ones((copies, 6)),
            base_points,
            rng.normal(0, 300, (rare_groups, 6)).repeat(2, axis=0),
        ]
    )
    offers_df = spark.createDataFrame(
        pa.table({"id": np.arange(len(points)).astype(str), "embedding": list(points)})
    )
    actual = kmeans.kmeans_clusters(offers_df, 12).toArrow()
    assert len(actual["cluster"].unique()) == 12
    best_inertia = min(
        kmeans_inertia(points, np.random.default_rng(seed)) for seed in range(2)
    )
    assert np.square(actual["distance"]).sum() <= 1.15 * best_inertia


def test_kmeans_reinitialises_empty_cluster_and_logs_non_convergence(
    spark, caplog, monkeypatch
):
    offers_df = spark.createDataFrame(
        [(str(x), [float(x)]) for x in (0, 1, 2, 50)],
        "id string, embedding array<float>",
    )
    monkeypatch.setattr(kmeans, "settle", lambda *_: np.array([[0.0], [-99.0]]))
    assert collect_by_key(
        kmeans.kmeans_clusters(offers_df, 2, max_passes=1), "id", "cluster"
    ) == {"0": 0, "1": 0, "2": 0, "50": 1}
    assert "hasn't settled after 1 passes" in caplog.text


def test_categories_generalise_to_held_out_offers(spark, sample):
    known_titles = [
        row | {"title": row["title"].strip().lower()}
        for row in read_table_rows(sample, "job_titles")
        if row["category"]
    ]
    known_titles.sort(key=lambda row: (-len(row["title"]), row["title_id"]))
    titles = {
        row["id"]: row["titre"].lower()
        for row in read_table_rows(sample, "offres_emploi")
    }
    actual = rows(vectors.categorize_offers(spark, sample))
    assert sorted(row["id"] for row in actual) == read_valid_embeddings(sample)[0]
    for row in actual:
        matched_categories = (
            k["category"]
            for k in known_titles
            if re.search(rf"(?<!\w){re.escape(k['title'])}(?!\w)", titles[row["id"]])
        )
        assert row["label"] == next(matched_categories, None)
        assert row["held_out"] == (md5(row["id"])[0] in "012")
        assert row["predicted"]
    assert (
        np.mean(
            [
                row["predicted"] == row["label"]
                for row in actual
                if row["held_out"] and row["label"]
            ]
        )
        >= 0.9
    )


def test_vector_plans_handle_tiny_dataset(spark, data):
    ids = data.add_points(np.array([[1.0, 0], [1, 0], [0, 1], [0, 0]]))
    data.add("offer_vectors", [{"id": "no offer", "embedding": make_embedding(1)}]).add(
        "job_titles", []
    )
    neighbours = rows(vectors.similar_offers(spark, data))
    second_offer_neighbours = [
        (row["neighbour_id"], row["score"]) for row in neighbours if row["id"] == ids[1]
    ]
    assert second_offer_neighbours == [(ids[0], 1), (ids[2], 0)]
    assert len(neighbours) == 6
    assert collect_by_key(
        vectors.cluster_offers(spark, data), "id", "cluster"
    ) == dict.fromkeys(ids, -1)
    assert collect_by_key(
        vectors.cluster_offers_kmeans(spark, data), "id", "distance"
    ) == dict.fromkeys(ids, 0)
    assert collect_by_key(
        vectors.categorize_offers(spark, data), "id", "predicted"
    ) == dict.fromkeys(ids)
