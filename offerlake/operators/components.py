"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.operators.keyed import Lookup
from offerlake.runtime import TASK_EDGES, as_table, checkpoint, measure


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` labels for the graph with undirected edges ``(a, b)``.

    Each component is identified by one of its nodes; nodes with only self-loops are excluded.
    The first pass merges every leaf into its neighbour, which resolves star graphs, by far the most common case.
    Each later pass merges every node into a pseudo-randomly chosen neighbour. This shrinks the graph
    by a constant factor, so even a long chain takes a logarithmic number of passes. The choice uses partial
    aggregation, so the neighbours of a high-degree node are never collected. The remaining edges, at most
    ``spark.offerlake.taskEdges``, are processed in a single task.
    """
    max_task_edges = TASK_EDGES.get(edges.sparkSession)
    mappings: list[DataFrame] = []

    def contract(graph: DataFrame, targets: DataFrame) -> DataFrame:
        target_lookup = Lookup(targets, ["node"])
        mappings.append(target_lookup.table.frame)
        return _normalize_edges(relabel_edges(graph, target_lookup))

    initial_graph = checkpoint(_normalize_edges(edges))
    graph = measure(contract(initial_graph, _leaf_targets(initial_graph)))
    while graph.rows > max_task_edges:
        graph = measure(
            contract(graph.frame, _random_targets(graph.frame, seed=len(mappings))),
            as_table,
        )

    node_type = edges.schema["a"].dataType.simpleString()
    labels = graph.frame.coalesce(1).mapInArrow(
        _label_remaining_components, f"node {node_type}, component {node_type}"
    )
    for mapping in reversed(mappings):
        members = mapping.toDF("member", "node")
        resolved = Lookup(labels, ["node"]).attach(members, ["member"])
        labels = resolved.select(
            F.col("member").alias("node"),
            F.coalesce("component", "node").alias("component"),
        )
    return labels


def join_edge_endpoints(
    edges: DataFrame, nodes: Lookup, how: str = "left"
) -> DataFrame:
    """Join ``nodes``, keyed by ``node``, to both endpoints of ``edges``, suffixing its columns with _a and _b."""
    value_columns = [name for name in nodes.table.frame.columns if name != "node"]
    for endpoint, other_endpoint in ("ab", "ba"):
        joined = nodes.attach(
            edges.withColumn("node", F.col(endpoint)), [other_endpoint], how
        )
        edges = joined.drop("node").withColumnsRenamed(
            {name: f"{name}_{endpoint}" for name in value_columns}
        )
    return edges


def relabel_edges(edges: DataFrame, labels: Lookup) -> DataFrame:
    """Replace the endpoints ``a`` and ``b`` with their ``component`` in ``labels``, if they have one."""
    relabelled = {
        endpoint: F.coalesce(f"component_{endpoint}", endpoint) for endpoint in "ab"
    }
    return (
        join_edge_endpoints(edges, labels)
        .withColumns(relabelled)
        .select(*edges.columns)
    )


def local_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label nodes ``0 .. num_nodes - 1`` of an in-memory graph with the smallest node in their component."""
    root = np.arange(num_nodes)
    while (crosses_components := root[left] != root[right]).any():
        left = root[left[crosses_components]]
        right = root[right[crosses_components]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
    return root


def _normalize_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(F.col("a") != F.col("b"))
    return without_self_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _leaf_targets(edges: DataFrame) -> DataFrame:
    """Map each leaf to its only neighbour, and every other node to itself."""
    edges_by_node = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)").groupBy(
        "node"
    )
    is_leaf = F.min("other") == F.max("other")
    return edges_by_node.agg(
        F.when(is_leaf, F.min("other")).otherwise(F.col("node")).alias("component")
    )


def _random_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    priorities = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"),
            F.col(endpoint).alias("pick"),
        )
        for endpoint in "ab"
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*priorities).alias("choice")
    )
    return candidates.groupBy("node").agg(F.min("choice")["pick"].alias("component"))


def _label_remaining_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        endpoints = pa.concat_arrays(
            [batch[endpoint] for endpoint in "ab" for batch in batches]
        ).dictionary_encode()
        nodes = endpoints.dictionary
        root = local_components(
            len(nodes), *endpoints.indices.to_numpy().reshape(2, -1)
        )
        yield pa.record_batch({"node": nodes, "component": nodes.take(root)})
