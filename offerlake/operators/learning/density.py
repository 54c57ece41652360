"""HDBSCAN* (Campello, Moulavi and Sander, 2013) over the cells of a vector index.

Each point is compared with all points in the cells it probes and in the cell adjacent to its own in a spanning tree
of the centroids. This keeps the graph connected and links each group to its nearest outside point, regardless of
how many closer neighbours lie inside the group. Each tile reduces its pairs, weighted by mutual reachability, to a
minimum spanning tree using Prim's algorithm. :mod:`~offerlake.operators.learning.hierarchy` selects the clusters.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerlake.operators.keyed import Lookup
from offerlake.operators.learning import dendrogram, hierarchy
from offerlake.operators.learning.clusters import distinct_points, number_clusters
from offerlake.operators.search.arrays import (
    CHUNK_ROWS,
    iter_chunks,
    to_matrix,
    squared_distances,
)
from offerlake.operators.search.cell_tree import CellSplitter
from offerlake.operators.search.cells import EUCLIDEAN, CellIndex
from offerlake.operators.search.districts import apply_by_cell_range
from offerlake.operators.search.ranking import Ranking
from offerlake.rules import ClusteringRules
from offerlake.runtime import TASK_EDGES, as_table, checkpoint

EDGE_SCHEMA = "a binary, home int, b binary, distance double, reach double"
# Breaks reachability ties in favour of the shorter edge. Small enough not to reorder any other edges.
TIE_BREAK_EPSILON = 1e-9


def density_clusters(
    offers: DataFrame, rules: ClusteringRules = ClusteringRules()
) -> DataFrame:
    """Return ``(id, cluster)`` for the most stable clusters across all densities, with -1 for noise."""
    members, points = distinct_points(offers, rules)
    if not points.rows:
        return offers.sparkSession.createDataFrame([], "id string, cluster int")
    index = CellIndex.build(
        points, EUCLIDEAN, points, rules.min_samples + rules.min_cluster_size
    )
    routed = checkpoint(index.route(index.points, rules.min_samples + 1))
    nodes = Lookup(_with_core_distance(routed, rules), ["node"])
    edges = _spanning_edges(
        nodes.attach(routed.withColumnRenamed("point", "node"), ["node"]), index
    )
    grouped = hierarchy.select_clusters(
        members.withColumnRenamed("point", "node"), nodes, edges, rules
    )
    return number_clusters(grouped, rules.min_cluster_size).select("id", "cluster")


def _with_core_distance(routed: DataFrame, rules: ClusteringRules) -> DataFrame:
    """Return ``(node, size, core)``, where ``core`` is the smallest radius containing ``min_samples`` other offers."""
    probes = routed.selectExpr("point AS node", "weight AS size", "embedding", "cells")
    ranking = Ranking(
        {"closeness": EUCLIDEAN.signal},
        ("node", "size"),
        ("point", "weight"),
        rules.min_samples + 1,
    )
    preceding_weight = F.sum("weight").over(
        Window.partitionBy("node").orderBy("rank")
    ) - F.col("weight")
    neighbours = ranking.within_districts(probes, routed.drop("cells")).withColumn(
        "nearer", preceding_weight
    )
    neighbours = neighbours.filter(F.col("nearer") <= rules.min_samples)
    return neighbours.groupBy("node", "size").agg(
        F.sqrt(F.abs(F.min("score"))).alias("core")
    )


def _spanning_edges(points: DataFrame, index: CellIndex) -> DataFrame:
    """Build a sparse connected graph on ``points`` from per-tile spanning forests, reduced again per home cell."""
    points = Lookup(_find_connecting_cells(index), ["cell"]).attach(points, ["node"])
    points = checkpoint(
        points.withColumn(
            "cells", F.array_union("cells", F.array_append("onward", F.col("cell")))
        )
    )
    probes = points.select(
        "node", "core", "embedding", "cells", F.col("cell").alias("home")
    )
    candidates = points.select("node", "core", "embedding", "cell")

    max_cell_size = (
        index.levels[-1].agg(F.max("size")).first()[0]
        if index.levels
        else int(index.sizes.max())
    )
    edges_per_cell = (
        2
        * max_cell_size
        * (index.visits[-1] + len(index.visits))
        * (max_cell_size // CHUNK_ROWS + 1)
    )
    edges = apply_by_cell_range(
        probes, candidates, _tile_spanning_forests, StructType.fromDDL(EDGE_SCHEMA)
    ).withColumns(
        {
            "lot": F.xxhash64(F.least("a", "b"), F.greatest("a", "b")),
            "part": F.pmod(
                F.xxhash64("a"),
                F.lit(edges_per_cell // TASK_EDGES.get(points.sparkSession) + 1),
            ),
        }
    )
    return edges.groupBy("home", "part").applyInArrow(
        dendrogram.spanning_forest, edges.schema
    )


def _find_connecting_cells(index: CellIndex) -> DataFrame:
    """Return ``(cell, onward)``: one extra cell to probe per level for each leaf cell, so all leaves are connected.

    Siblings are linked by a spanning tree. Each child also inherits its parent's links and redirects them
    to the nearest child of the target cell.
    """

    def link_siblings(children: pa.Table) -> pa.Table:
        children = children.sort_by("child")
        return _spanning_tree(
            children["child"].to_numpy(), to_matrix(children["embedding"])
        )

    non_empty_cells = np.flatnonzero(index.sizes).astype(np.int32)
    links = index.points.sparkSession.createDataFrame(
        _spanning_tree(non_empty_cells, index.centres[non_empty_cells])
    )
    for children in index.levels:
        probes = children.join(links, "cell").selectExpr(
            "concat_ws('>', child, onward) AS link",
            "child AS heir",
            "embedding",
            "array(onward) AS cells",
        )
        inherited_links = (
            CellSplitter()
            .ranking(("link", "heir"), ("child",), 1)
            .within_cells(as_table(probes), children)
        )
        sibling_links = children.groupBy("cell").applyInArrow(
            link_siblings, "cell int, onward int"
        )
        links = as_table(sibling_links.union(inherited_links.select("heir", "child")))
    return links.groupBy("cell").agg(F.collect_set("onward").alias("onward"))


def _spanning_tree(cells: np.ndarray, centroids: np.ndarray) -> pa.Table:
    """Return each cell and its parent (``onward``) in a minimum spanning tree of the centroids (Prim's algorithm)."""
    unvisited = np.ones(len(cells), bool)
    squared_norms = np.square(centroids).sum(axis=1)
    current = 0
    parents = np.full(len(cells), current)
    min_distances = np.full(len(cells), np.inf)
    while unvisited.any():
        unvisited[current] = False
        distances = (
            squared_norms
            + squared_norms[current]
            - 2 * (centroids @ centroids[current])
        )
        closer = unvisited & (distances < min_distances)
        parents[closer], min_distances[closer] = current, distances[closer]
        current = np.where(unvisited, min_distances, np.inf).argmin()
    return pa.table({"cell": cells, "onward": cells[parents]})


def _tile_spanning_forests(
    visitors: pa.RecordBatch, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for candidates in iter_chunks(batch.sort_by("node") for batch in batches):
        for probes in iter_chunks([visitors.sort_by("node")]):
            yield build_reachability_mst(probes, candidates)


def build_reachability_mst(
    visitors: pa.RecordBatch, candidates: pa.RecordBatch
) -> pa.RecordBatch:
    """Return the bipartite mutual reachability MST of ``visitors`` (probes) and ``candidates`` as ``EDGE_SCHEMA`` rows."""
    probe_vectors = to_matrix(visitors["embedding"])
    candidate_vectors = to_matrix(candidates["embedding"])
    probe_cores = visitors["core"].to_numpy()
    candidate_cores = candidates["core"].to_numpy()
    distances = squared_distances(probe_vectors, candidate_vectors)
    np.sqrt(distances, out=distances)
    weights = np.maximum(distances, probe_cores[:, None])
    np.maximum(weights, candidate_cores, out=weights)
    weights += np.multiply(distances, TIE_BREAK_EPSILON, out=distances)

    # For nodes on both sides, force the self-edge into the tree with a negative weight, then drop it from the result.
    self_indices = (
        pc.index_in(visitors["node"], candidates["node"]).fill_null(-1).to_numpy()
    )
    weights[self_indices >= 0, self_indices[self_indices >= 0]] = -1
    row, column = _bipartite_mst(weights)
    row, column = row[self_indices[row] != column], column[self_indices[row] != column]

    distance = np.linalg.norm(probe_vectors[row] - candidate_vectors[column], axis=1)
    endpoint_columns = (
        visitors["node"].take(row),
        visitors["home"].take(row),
        candidates["node"].take(column),
    )
    reach = np.maximum(distance, np.maximum(probe_cores[row], candidate_cores[column]))
    return pa.record_batch(
        [*endpoint_columns, distance, reach], ["a", "home", "b", "distance", "reach"]
    )


def _bipartite_mst(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the MST of a bipartite weight matrix as row and column indices, reading each row and column only once."""
    num_rows = len(weights)
    num_nodes = sum(weights.shape)
    min_weights = np.full(num_nodes, np.inf)
    parents = np.zeros(num_nodes, np.int64)
    unvisited = np.ones(num_nodes, bool)
    current = 0
    for _ in range(num_nodes - 1):
        min_weights[current], unvisited[current] = np.inf, False
        other_side = slice(num_rows, None) if current < num_rows else slice(num_rows)
        edge_weights = (
            weights[current] if current < num_rows else weights[:, current - num_rows]
        )
        closer = np.flatnonzero(
            (edge_weights < min_weights[other_side]) & unvisited[other_side]
        )
        min_weights[other_side][closer], parents[other_side][closer] = (
            edge_weights[closer],
            current,
        )
        current = min_weights.argmin()
    children = np.arange(1, num_nodes)
    return (
        np.minimum(children, parents[1:]),
        np.maximum(children, parents[1:]) - num_rows,
    )
