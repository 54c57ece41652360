"""Select clusters from the single-linkage hierarchy, which merges points into groups by increasing edge length.

A cluster ends when two groups of at least the minimum size merge; any other merge extends a cluster. A cluster's
stability is the sum, over its groups, of group size times the density range in which the group exists. Each bucket
of the :mod:`~offerlake.operators.learning.dendrogram` yields cluster segments. Segments that share a group belong to
the same cluster, and :mod:`~offerlake.operators.learning.selection` chooses among the resulting clusters.

All steps are exact, so the clusters don't depend on the bucket boundaries.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.operators.components import (
    join_edge_endpoints,
    connected_components,
    local_components,
)
from offerlake.operators.keyed import Lookup, union_by_name
from offerlake.operators.learning import dendrogram
from offerlake.operators.learning.selection import select_most_stable_clusters
from offerlake.rules import ClusteringRules
from offerlake.runtime import checkpoint

# Density is 1 / distance. Identical vectors are clamped to this distance so that sums stay finite and comparable.
MIN_DISTANCE = 1e-30
SEGMENT_SCHEMA = "name binary, piece binary, outer_piece binary, mass double"


def select_clusters(
    members: DataFrame, nodes: Lookup, edges: DataFrame, rules: ClusteringRules
) -> DataFrame:
    """Add the selected cluster as ``group`` to each ``(id, node)`` row of ``members``, or null if there is none.

    ``edges`` must connect all ``nodes``, which have a ``size`` and a ``core`` distance. The root cluster is never
    selected.
    """
    endpoint_names = {
        endpoint: dendrogram.encode_group_name(endpoint, f"size_{endpoint}")
        for endpoint in "ab"
    }
    named_edges = (
        join_edge_endpoints(edges, nodes)
        .withColumns(endpoint_names)
        .select("a", "b", *dendrogram.EDGE_SORT_KEYS)
    )
    groups = _assign_groups_to_clusters(
        dendrogram.bucket_edges(named_edges), nodes.table.frame, rules.min_cluster_size
    )
    tree = groups.groupBy("node").agg(
        F.max("parent").alias("parent"), F.sum("stability").alias("stability")
    )
    selected = Lookup(
        select_most_stable_clusters(
            tree, leaves_only=rules.cluster_selection_method != "eom"
        ).dropna(),
        ["node"],
    )
    points = selected.attach(
        groups.dropna(subset="point"), ["point"], "inner"
    ).selectExpr("point AS node", "group")
    return Lookup(points, ["node"]).attach(members, ["id"])


def _assign_groups_to_clusters(
    buckets: dendrogram.EdgeBuckets, points: DataFrame, min_size: int
) -> DataFrame:
    """Return one row per group with its cluster (``node``), ``stability`` and, for single-point groups, ``point``.

    The last group of each cluster also records the ``parent`` cluster it merges into.
    """
    segments = buckets.edges.groupBy("slab").applyInArrow(
        lambda bucket: _compute_segments(bucket, min_size), SEGMENT_SCHEMA
    )
    leaf_groups = points.select(
        dendrogram.encode_group_name("node", "size").alias("name"),
        F.col("node").alias("point"),
        F.when(
            F.col("size") >= min_size,
            F.col("size") * (1 / F.greatest("core", F.lit(MIN_DISTANCE))),
        ).alias("mass"),
    )
    aggregations = {
        "node": F.min("piece"),
        "twin": F.max("piece"),
        "parent": F.max("outer_piece"),
        "stability": F.greatest(F.sum("mass"), F.lit(0.0)),
        "point": F.max("point"),
    }
    groups = (
        union_by_name([segments, leaf_groups])
        .groupBy("name")
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
    )
    groups = checkpoint(groups.dropna(subset="node"))
    if buckets.waves:
        segment_edges = groups.selectExpr("node AS a", "twin AS b")
        cluster_lookup = Lookup(
            connected_components(segment_edges).toDF("piece", "cluster"), ["piece"]
        )
        for column in ("node", "parent"):
            joined = cluster_lookup.attach(
                groups.withColumn("piece", F.col(column)), ["name"]
            )
            groups = joined.withColumn(column, F.coalesce("cluster", column)).drop(
                "piece", "cluster"
            )
    return groups


def _compute_segments(bucket: pa.Table, min_size: int) -> pa.Table:
    """Return a ``SEGMENT_SCHEMA`` row for each group that is created or merged into its parent in this bucket.

    A group's ``mass`` is its size times the difference between the densities at which it is created and merged.
    If only one of these events occurs here, the other term comes from another bucket's row or the point's own row.
    """
    child_pairs, merged_groups, merge_distances = zip(*dendrogram.iter_merges(bucket))
    encoded = pa.array(
        [*merged_groups, *(child for pair in child_pairs for child in pair)]
    ).dictionary_encode()
    names = encoded.dictionary
    children = encoded.indices.to_numpy()[len(merged_groups) :]
    parents = np.arange(len(merged_groups)).repeat(2)
    densities = 1 / np.maximum(merge_distances, MIN_DISTANCE)
    sizes = np.array([dendrogram.group_size(name) for name in names.to_pylist()])

    density_spans = np.pad(densities, (0, len(names) - len(merged_groups)))
    density_spans[children] -= densities[parents]
    ends_cluster = (sizes[children] >= min_size).reshape(-1, 2).all(axis=1)[parents]
    segments = local_components(
        len(names), children[~ends_cluster], parents[~ends_cluster]
    )
    parent_segments = np.ma.masked_all(len(names), np.int64)
    parent_segments[children[ends_cluster]] = segments[parents[ends_cluster]]
    mass = np.where(sizes >= min_size, sizes * density_spans, 0.0)
    columns = [names, names.take(segments), names.take(pa.array(parent_segments)), mass]
    return pa.table(columns, ["name", "piece", "outer_piece", "mass"])
