"""Test the parallel dendrogram and cluster selection against sequential reference implementations."""

import random
from collections import defaultdict

import pytest

from offerlake.operators.keyed import Lookup
from offerlake.operators.learning import dendrogram, selection
from offerlake.operators.learning.hierarchy import select_clusters
from offerlake.rules import ClusteringRules
from offerlake.runtime import TASK_EDGES
from tests.support import collect_by_key

EDGE_SCHEMA = "a binary, b binary, reach double, distance double, lot long"


def make_random_graph(
    num_points: int, num_extra_edges: int
) -> tuple[dict[bytes, int], list[tuple]]:
    """Return the point sizes and edges of a random connected graph with many tied edge weights."""
    rng = random.Random(num_points)
    sizes = {
        b"%03d" % i: rng.choice([1, 1, 1, 1, 2, 6])
        for i in rng.sample(range(num_points), num_points)
    }
    points = list(sizes)
    pairs = [
        *zip(points, points[1:]),
        *(rng.sample(points, 2) for _ in range(num_extra_edges)),
    ]
    return sizes, [
        (a, b, float(rng.randint(2, 40)), 0.0, tiebreaker)
        for tiebreaker, (a, b) in enumerate(pairs)
    ]


def reference_dendrogram(
    sizes: dict[bytes, int], edges: list[tuple]
) -> dict[frozenset, tuple]:
    """Map each single-linkage cluster to its two children and their merge distance."""
    components = {point: frozenset([point]) for point in sizes}
    merges = {}
    for a, b, reachability, *_ in sorted(edges, key=lambda edge: edge[2:]):
        if components[a] != components[b]:
            merges[cluster := components[a] | components[b]] = (
                components[a],
                components[b],
            ), reachability
            components |= dict.fromkeys(cluster, cluster)
    return merges


def partition(labels: dict) -> set[frozenset]:
    return {
        frozenset(key for key in labels if labels[key] == label)
        for label in labels.values()
        if label
    }


@pytest.fixture(autouse=True)
def few_partitions(setting):
    setting("spark.sql.shuffle.partitions", 2)


def test_giant_component_takes_logarithmic_number_of_rounds(spark, setting):
    setting(TASK_EDGES.key, 40)
    sizes, edges = make_random_graph(200, 100)

    def make_node_id(cluster) -> bytes:
        return min(cluster) + sum(map(sizes.get, cluster)).to_bytes(8)

    edges_df = spark.createDataFrame(
        [
            (make_node_id([a]), make_node_id([b]), *sort_key)
            for a, b, *sort_key in edges
        ],
        EDGE_SCHEMA,
    )
    bucketed = dendrogram.bucket_edges(edges_df)
    table = bucketed.edges.toArrow()
    buckets = [
        table.filter(table["slab"].to_numpy() == bucket_id) for bucket_id in range(8)
    ]
    assert bucketed.waves == 3 and max(map(len, buckets)) <= 40
    actual = {
        merge.group: (set(merge.sides), merge.reach)
        for bucket in buckets
        for merge in dendrogram.iter_merges(bucket)
    }
    expected = reference_dendrogram(sizes, edges)
    assert actual == {
        make_node_id(cluster): (set(map(make_node_id, children)), reachability)
        for cluster, (children, reachability) in expected.items()
    }


@pytest.mark.parametrize(
    "method, task_edges", [("eom", 1000), ("leaf", 1000), ("eom", 60)]
)
def test_selected_clusters_match_full_dendrogram_traversal(
    spark, setting, method, task_edges
):
    setting(TASK_EDGES.key, task_edges)
    sizes, edges = make_random_graph(210, 20)
    merges = reference_dendrogram(sizes, edges)

    def select_in_subtree(
        cluster: frozenset, density: float
    ) -> tuple[float, list[frozenset]]:
        large_clusters, stability = [cluster], 0.0
        while len(large_clusters) == 1:
            children, reachability = merges.get(large_clusters[0], ((), 2.0))
            stability += sum(map(sizes.get, large_clusters[0])) * (
                1 / reachability - density
            )
            large_clusters, density = [
                child for child in children if sum(map(sizes.get, child)) >= 5
            ], 1 / reachability
        child_results = [select_in_subtree(child, density) for child in large_clusters]
        child_stability = sum(score for score, _ in child_results)
        if len(cluster) < len(sizes) and (
            not child_results or (method == "eom" and stability >= child_stability)
        ):
            return stability, [cluster]
        return child_stability, [
            selected
            for _, child_clusters in child_results
            for selected in child_clusters
        ]

    nodes_df = spark.createDataFrame(
        [(*entry, 2.0) for entry in sizes.items()],
        "node binary, size long, core double",
    )
    edges_df = spark.createDataFrame(edges, EDGE_SCHEMA)
    rules = ClusteringRules(cluster_selection_method=method)
    clusters_df = select_clusters(
        nodes_df.selectExpr("node AS id", "node"),
        Lookup(nodes_df, ["node"]),
        edges_df,
        rules,
    )
    assert partition(collect_by_key(clusters_df, "id", "group")) == set(
        select_in_subtree(frozenset(sizes), 0.0)[1]
    )


def test_deep_tree_contracts_in_few_rounds_and_preserves_cluster_selection(
    spark, setting, monkeypatch
):
    setting(TASK_EDGES.key, 40)
    rng, parents, children, leaves = random.Random(7), {0: None}, defaultdict(list), [0]
    while len(parents) < 400:
        parent = leaves.pop(-1 if rng.random() < 0.95 else rng.randrange(len(leaves)))
        children[parent] = [len(parents), len(parents) + 1]
        parents |= dict.fromkeys(children[parent], parent)
        leaves += children[parent]
    # Identical vectors yield a stability so large that smaller terms are lost in a floating-point sum.
    stability = {
        node: float(rng.randrange(60 if node in children else 5)) for node in parents
    }
    stability |= dict.fromkeys(rng.sample(leaves, 6), 1e30)

    def select_in_subtree(node: int) -> tuple[float, dict]:
        child_results = [select_in_subtree(child) for child in children[node]]
        labels = {node: None} | {
            key: label
            for _, child_labels in child_results
            for key, label in child_labels.items()
        }
        child_stability = sum(score for score, _ in child_results)
        return (
            (stability[node], dict.fromkeys(labels, node))
            if node and stability[node] >= child_stability
            else (child_stability, labels)
        )

    contraction_calls = []
    original_fuse_chains = selection._fuse_chains
    monkeypatch.setattr(
        selection,
        "_fuse_chains",
        lambda tree, seed: contraction_calls.append(seed)
        or original_fuse_chains(tree, seed),
    )
    tree_df = spark.createDataFrame(
        [(node, parents[node], stability[node]) for node in parents],
        "n int, p int, s double",
    )
    clusters_df = selection.select_most_stable_clusters(
        tree_df.selectExpr(
            "binary(string(n)) node", "binary(string(p)) parent", "s stability"
        )
    )
    assert (
        collect_by_key(
            clusters_df.selectExpr("int(string(node)) n", "int(string(group)) g"),
            "n",
            "g",
        )
        == select_in_subtree(0)[1]
    )
    assert 2 <= len(contraction_calls) <= 6
