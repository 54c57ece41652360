"""Exact DBSCAN* at a fixed radius (Campello, Moulavi and Sander, 2013).

The space is partitioned into Voronoi cells. Two neighbours in different cells lie on opposite sides of the
hyperplane between the centroids, so one of them is within half the radius of it. Each point therefore only
probes cells whose hyperplane is that close, and no pair is missed. When a cell is split, points probing it from
other cells probe its children within the full radius, because their neighbours there might not probe back. The
number of links a tile emits is linear in its point count, regardless of how many pairs are neighbours.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerlake.operators.components import (
    join_edge_endpoints,
    connected_components,
    local_components,
)
from offerlake.operators.keyed import Lookup
from offerlake.operators.learning.clusters import distinct_points, number_clusters
from offerlake.operators.search.arrays import (
    CHUNK_ROWS,
    iter_chunks,
    masked_lists,
    to_matrix,
    rows_by_value,
    group_into_sorted_lists,
    squared_distances,
    true_column_indices,
    with_derived_columns,
)
from offerlake.operators.search.cell_tree import (
    TreeLevel,
    CellSplitter,
    broadcast_children_by_parent,
)
from offerlake.operators.search.districts import apply_by_cell_range
from offerlake.rules import ClusteringRules
from offerlake.runtime import SizedFrame, as_table, checkpoint, measure

# ``a`` and ``b`` are connected if both are core points. ``b`` adds ``support`` to the neighbour count of ``a``.
LINK_SCHEMA = "a binary, b binary, support long"
ROUTE_SCHEMA = "cell int, cells array<int>, central boolean"
STRIP_ROWS = 256
# Larger than the relative rounding error of a directly computed distance.
ROUNDING_TOLERANCE = 1e-10


def fixed_radius_clusters(
    offers: DataFrame, rules: ClusteringRules = ClusteringRules()
) -> DataFrame:
    """Return ``(id, is_core, cluster)``. Large enough connected components of core offers are clusters; the rest is noise.

    An offer is core if at least ``min_samples`` others lie within ``radius`` of it.
    """
    members, points = distinct_points(offers, rules)
    if not points.rows:
        return offers.sparkSession.createDataFrame(
            [], "id string, is_core boolean, cluster int"
        )

    links = checkpoint(
        _build_neighbour_links(points, rules)
        .groupBy("a", "b")
        .agg(F.max("support").alias("support"))
    )
    neighbour_counts = links.groupBy(F.col("a").alias("node")).agg(
        F.sum("support").alias("support")
    )
    core_points = Lookup(
        neighbour_counts.filter(F.col("support") >= rules.min_samples).select("node"),
        ["node"],
    )
    edges = join_edge_endpoints(links.select("a", "b"), core_points, "inner")

    components = core_points.table.frame.join(
        connected_components(edges), "node", "left"
    )
    groups = components.select(
        F.col("node").alias("point"), F.coalesce("component", "node").alias("group")
    )
    grouped = (
        Lookup(groups, ["point"])
        .attach(members, ["id"])
        .withColumn("is_core", F.isnotnull("group"))
    )
    return number_clusters(grouped, rules.min_cluster_size).select(
        "id", "is_core", "cluster"
    )


def _build_neighbour_links(points: SizedFrame, rules: ClusteringRules) -> DataFrame:
    def link_tile(
        probes: pa.RecordBatch, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return (_tile_links(probes, candidates, rules) for candidates in batches)

    routed = _with_hubs(_route_points(points, rules.radius), rules.min_samples)
    probes = routed.drop("cell", "hub")
    candidates = routed.drop("cells", "hub")
    tile_links = apply_by_cell_range(
        probes, candidates, link_tile, StructType.fromDDL(LINK_SCHEMA)
    )
    self_links = routed.selectExpr("point", "point", "weight - 1")
    hub_links = routed.dropna(subset=["hub"]).select(
        "point", "hub", F.lit(rules.min_samples)
    )
    return tile_links.union(self_links).union(hub_links)


def _route_points(points: SizedFrame, radius: float) -> DataFrame:
    """Materialize each point with its home ``cell``, the ``cells`` to probe, and whether it is ``central`` in its cell.

    Centroids within the radius of each other are merged, since their points would probe all of those cells anyway.
    """
    splitter = CellSplitter(gap=radius)
    broadcast_centroids = points.frame.sparkSession.sparkContext.broadcast(
        splitter.top_centres(points)
    )

    def route(chunk: pa.RecordBatch) -> list:
        vectors = to_matrix(chunk["embedding"])
        distances = squared_distances(vectors, broadcast_centroids.value)
        home_cells = distances.argmin(axis=1)
        probe_mask, is_central = _find_candidate_cells(
            vectors,
            broadcast_centroids.value,
            distances,
            home_cells,
            np.ones(len(home_cells), bool),
            radius,
        )
        return [
            home_cells.astype(np.int32),
            true_column_indices(probe_mask),
            is_central,
        ]

    routed = checkpoint(
        with_derived_columns(points.frame, ["embedding"], ROUTE_SCHEMA, route)
    )
    broadcast_levels = ()
    for level in splitter.levels(routed.drop("cells", "central"), points.rows):
        if children := broadcast_children_by_parent(measure(level.children)):
            broadcast_levels = (*broadcast_levels, children)
        else:
            routed = _route_to_child_cells(
                _route_in_place(routed, broadcast_levels, radius), level, radius
            )
            broadcast_levels = ()
    return _route_in_place(routed, broadcast_levels, radius)


def _route_in_place(
    routed: DataFrame, broadcast_levels: Sequence[Broadcast], radius: float
) -> DataFrame:
    """Route points from :func:`_route_points` through all ``broadcast_levels`` in one pass, without a shuffle."""

    def route(chunk: pa.RecordBatch) -> list:
        vectors = to_matrix(chunk["embedding"])
        home_cells = chunk["cell"].to_numpy()
        cells = chunk["cells"]
        for level in broadcast_levels:
            parent_cells, home_cells, is_central, probe_pairs = (
                home_cells,
                np.zeros_like(home_cells),
                np.zeros(len(home_cells), bool),
                [],
            )
            for cell, row_indices in rows_by_value(cells):
                if cell not in level.value:
                    continue
                child_ids = level.value[cell]["child"].to_numpy()
                centroids = to_matrix(level.value[cell]["embedding"])
                in_home_cell = parent_cells[row_indices] == cell
                if len(child_ids) == 1 and not in_home_cell.any():
                    probe_pairs.append(
                        (row_indices, child_ids.repeat(len(row_indices)))
                    )
                    continue
                probe_vectors = vectors[row_indices]
                distances = squared_distances(probe_vectors, centroids)
                nearest = distances.argmin(axis=1)
                probe_mask, central_mask = _find_candidate_cells(
                    probe_vectors, centroids, distances, nearest, in_home_cell, radius
                )
                (
                    home_cells[row_indices[in_home_cell]],
                    is_central[row_indices[central_mask]],
                ) = (child_ids[nearest[in_home_cell]], True)
                row, column = np.nonzero(probe_mask)
                probe_pairs.append((row_indices[row], child_ids[column]))
            cells = group_into_sorted_lists(
                len(home_cells), *map(np.concatenate, zip(*probe_pairs))
            )
        return [home_cells, cells, is_central]

    return (
        checkpoint(
            with_derived_columns(
                routed, ["embedding", "cell", "cells"], ROUTE_SCHEMA, route
            )
        )
        if broadcast_levels
        else routed
    )


def _route_to_child_cells(
    routed: DataFrame, level: TreeLevel, radius: float
) -> DataFrame:
    """Route points from :func:`_route_points` through one level that has too many centroids to broadcast."""

    def route(
        probes: pa.RecordBatch, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for children in batches:
            child_ids = children["child"].to_numpy()
            centroids = to_matrix(children["embedding"])
            for chunk in iter_chunks([probes]):
                vectors = to_matrix(chunk["embedding"])
                home_mask = chunk["home"].to_numpy()[:, None] == child_ids
                distances = squared_distances(vectors, centroids)
                in_home_cell = home_mask.any(axis=1)
                nearest = np.where(
                    in_home_cell, home_mask.argmax(axis=1), distances.argmin(axis=1)
                )
                probe_mask, is_central = _find_candidate_cells(
                    vectors, centroids, distances, nearest, in_home_cell, radius
                )
                cells = masked_lists(
                    np.broadcast_to(child_ids, probe_mask.shape), probe_mask
                )
                yield pa.record_batch(
                    {"point": chunk["point"], "cells": cells, "central": is_central}
                )

    home_cells = level.points.selectExpr("point", "cell AS home")
    probes = as_table(
        routed.select("point", "embedding", "cells").join(home_cells, "point")
    )
    schema = StructType.fromDDL("point binary, cells array<int>, central boolean")
    partial_routes = apply_by_cell_range(probes, level.children, route, schema).groupBy(
        "point"
    )
    routes = partial_routes.agg(
        F.flatten(F.collect_list("cells")).alias("cells"),
        F.max("central").alias("central"),
    )
    return as_table(level.points.join(routes, "point"))


def _find_candidate_cells(
    vectors: np.ndarray,
    centroids: np.ndarray,
    distances: np.ndarray,
    nearest: np.ndarray,
    in_home_cell: np.ndarray,
    radius: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the cells to probe and of the ``in_home_cell`` vectors within half the radius of their centroid."""
    probe_radius = np.where(in_home_cell, radius / 2, radius)[:, None]
    margin = _distance_error_bound(vectors, centroids) + ROUNDING_TOLERANCE
    # Squared distances to two centroids differ by the distance to their hyperplane times twice their separation.
    excess = distances - np.take_along_axis(distances, nearest[:, None], axis=1)
    unique_nearest, inverse = np.unique(nearest, return_inverse=True)
    probe_mask = (
        excess
        <= 2
        * probe_radius
        * np.sqrt(
            squared_distances(centroids[unique_nearest], centroids)[inverse] + margin
        )
        + margin
    )
    is_central = in_home_cell.copy()
    offsets = vectors[in_home_cell] - centroids[nearest[in_home_cell]]
    is_central[in_home_cell] = np.linalg.norm(offsets, axis=1) < radius / 2 * (
        1 - ROUNDING_TOLERANCE
    )
    return probe_mask, is_central


def _with_hubs(routed: DataFrame, min_samples: int) -> DataFrame:
    """Assign a ``hub`` to the central points of dense cells and remove their home cell from the cells they probe.

    A cell's central points are all neighbours of each other. If there are enough of them, they are known to be
    core and connected without pairwise comparison, so each links to one representative, the hub. This avoids
    quadratic cost for large groups of near-duplicates.
    """
    central_by_cell = routed.filter("central").groupBy("cell", "central")
    cell_hubs = central_by_cell.agg(
        F.when(F.sum("weight") > min_samples, F.min("point")).alias("hub")
    )
    cells = F.when(F.isnull("hub"), F.col("cells")).otherwise(
        F.array_except("cells", F.array("cell"))
    )
    hub_lookup = Lookup(cell_hubs, ["cell", "central"])
    joined = hub_lookup.attach(routed, ["point"])
    pruned = joined.select(
        "point", "embedding", "weight", "cell", cells.alias("cells"), "hub"
    )
    return pruned if hub_lookup.table.fits_broadcast else checkpoint(pruned)


def _distance_error_bound(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return an upper bound on the rounding error of each pairwise squared distance at the vectors' precision."""
    relative_error = 2 * (left.shape[1] + 4) * np.finfo(left.dtype).eps
    return np.add.outer(
        relative_error * np.square(left).sum(axis=1),
        relative_error * np.square(right).sum(axis=1),
    )


def _within_radius(left: np.ndarray, right: np.ndarray, radius: float) -> np.ndarray:
    """Return a mask of pairs within ``radius``. Pairs that are ambiguous in float32 are recomputed directly."""

    def compare_block(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        shifted_float32 = [
            (vectors - columns[0]).astype(np.float32) for vectors in (rows, columns)
        ]
        excess = squared_distances(*shifted_float32) - radius**2
        is_neighbour = excess <= 0
        is_ambiguous = ~(np.abs(excess) > _distance_error_bound(*shifted_float32))
        for row in np.flatnonzero(is_ambiguous.any(axis=1)):
            is_neighbour[row, is_ambiguous[row]] = (
                np.linalg.norm(columns[is_ambiguous[row]] - rows[row], axis=1) <= radius
            )
        return is_neighbour

    def split_into_chunks(vectors: np.ndarray) -> list[np.ndarray]:
        return np.split(vectors, range(CHUNK_ROWS, len(vectors), CHUNK_ROWS))

    return np.block(
        [
            [compare_block(rows, columns) for columns in split_into_chunks(right)]
            for rows in split_into_chunks(left)
        ]
    )


def _tile_links(
    probes: pa.RecordBatch, candidates: pa.RecordBatch, rules: ClusteringRules
) -> pa.RecordBatch:
    """Compute the neighbour links for one tile.

    Points with enough neighbours in this tile are known to be core, so their pairwise links are reduced to
    a spanning tree. The remaining points have few neighbours, so their pairs are emitted individually.
    """
    nodes = pa.concat_arrays([probes["point"], candidates["point"]]).dictionary_encode()
    left, right = np.split(nodes.indices.to_numpy(), [probes.num_rows])
    num_nodes = len(nodes.dictionary)
    weights = np.zeros(num_nodes, np.int64)
    weights[left], weights[right] = (
        probes["weight"].to_numpy(),
        candidates["weight"].to_numpy(),
    )

    is_neighbour = _within_radius(
        to_matrix(probes["embedding"]), to_matrix(candidates["embedding"]), rules.radius
    )
    is_neighbour &= left[:, None] != right
    is_known_core = weights > rules.min_samples
    is_known_core[left] |= is_neighbour.sum(axis=1) >= rules.min_samples
    is_known_core[right] |= is_neighbour.sum(axis=0) >= rules.min_samples

    roots, remaining_pairs = np.arange(num_nodes), []
    for start in range(0, len(left), STRIP_ROWS):
        strip = is_neighbour[start : start + STRIP_ROWS]
        strip_nodes = left[start : start + STRIP_ROWS]
        both_core = is_known_core[strip_nodes][:, None] & is_known_core[right]
        row, column = np.nonzero(
            strip & both_core & (roots[strip_nodes][:, None] != roots[right])
        )
        roots = local_components(
            num_nodes, roots[strip_nodes[row]], roots[right[column]]
        )[roots]
        row, column = np.nonzero(strip & ~both_core)
        remaining_pairs.append(np.stack([strip_nodes[row], right[column]]))

    src, dst = np.concatenate(remaining_pairs, axis=1)
    core_nodes = np.flatnonzero(is_known_core)
    return pa.record_batch(
        {
            "a": nodes.dictionary.take(np.concatenate([src, dst, core_nodes])),
            "b": nodes.dictionary.take(np.concatenate([dst, src, roots[core_nodes]])),
            "support": np.concatenate(
                [
                    weights[dst],
                    weights[src],
                    np.full(len(core_nodes), rules.min_samples),
                ]
            ),
        }
    )
