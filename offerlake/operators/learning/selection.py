"""Select the most stable disjoint clusters of a tree using tree contraction (Miller and Reif, 1985).

A cluster's score is the larger of its own stability and the sum of its children's scores. Each row represents this as
``bonus + max(slack, total score of the remaining children)``, and its ``witness`` is selected if ``slack`` is the max.
Both contraction steps preserve this form: rake (merge a leaf into its parent) and compress (merge a parent with its
only child). Even a chain of nested clusters therefore fits in one task after a logarithmic number of rounds.

Each removed node records the node it inherits its cluster from (``heir``) and a ``fallback`` in case that node has
none. The rounds are then replayed in reverse, and a selected ancestor takes precedence over its descendants.
"""

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.operators.keyed import union_by_name
from offerlake.runtime import TASK_EDGES, as_table, measure

NEGATIVE_INFINITY = float("-inf")
TREE_COLUMNS = ("node", "parent", "slack", "witness", "bonus")


def select_most_stable_clusters(
    tree: DataFrame, leaves_only: bool = False
) -> DataFrame:
    """Map each node of the binary tree ``(node, parent, stability)`` to the selected cluster that contains it.

    Returns ``(node, group)``, with a null ``group`` for nodes outside any selected cluster. The root is never
    selected, and ties go to the larger cluster. With ``leaves_only``, the leaves are selected.
    """
    is_candidate = F.isnotnull("parent")
    if leaves_only:
        tree = _with_leaf_flag(tree)
        is_candidate = is_candidate & F.col("is_leaf")
    slack = F.when(is_candidate, F.col("stability")).otherwise(NEGATIVE_INFINITY)
    tree, node_count, _ = measure(
        tree.select("node", "parent", slack, "node", F.lit(0.0)).toDF(*TREE_COLUMNS)
    )
    removed_by_round: list[DataFrame] = []
    while node_count > TASK_EDGES.get(tree.sparkSession):
        contracted = as_table(
            _fuse_chains(tree, seed=len(removed_by_round))
            if len(removed_by_round) % 2
            else _rake_leaves(tree)
        )
        removed_by_round.append(contracted.filter(F.isnull("bonus")))
        tree = contracted.filter(F.isnotnull("bonus")).select(*TREE_COLUMNS)
        node_count = tree.count()

    groups = tree.coalesce(1).mapInArrow(
        _select_remaining_clusters, "node binary, group binary"
    )
    for removed_nodes in reversed(removed_by_round):
        inherited = removed_nodes.join(groups.toDF("heir", "group"), "heir", "left")
        groups = as_table(
            groups.union(inherited.select("node", F.coalesce("group", "fallback")))
        )
    return groups


def _with_leaf_flag(tree: DataFrame) -> DataFrame:
    parents = tree.select(
        F.col("parent").alias("node"), F.lit(False).alias("is_leaf")
    ).distinct()
    return tree.join(parents, "node", "left").fillna(True, "is_leaf")


def _to_removed_nodes(
    nodes: DataFrame, inherit_from: Column, fallback: Column
) -> DataFrame:
    return nodes.select(
        "node", inherit_from.alias("heir"), fallback.cast("binary").alias("fallback")
    )


def _rake_leaves(tree: DataFrame) -> DataFrame:
    """Merge each leaf's score into its parent. Return the contracted tree together with the removed leaves."""
    flagged = _with_leaf_flag(tree)
    leaves = flagged.filter("is_leaf")
    gains = leaves.groupBy(F.col("parent").alias("node")).agg(
        F.expr("sum(bonus + greatest(slack, 0)) AS gain")
    )
    updates = {
        "slack": F.col("slack") - F.zeroifnull("gain"),
        "bonus": F.col("bonus") + F.zeroifnull("gain"),
    }
    internal_nodes = (
        flagged.filter("NOT is_leaf")
        .join(gains, "node", "left")
        .withColumns(updates)
        .select(*TREE_COLUMNS)
    )
    return union_by_name(
        [
            internal_nodes,
            _to_removed_nodes(
                leaves, F.col("parent"), F.when(F.col("slack") >= 0, F.col("witness"))
            ),
        ]
    )


def _fuse_chains(tree: DataFrame, seed: int) -> DataFrame:
    """Merge about a third of the single-child parents into their children.

    Returns the contracted tree together with the removed parents. A parent is removed only if its seeded hash is
    lower than those of both neighbours, so adjacent nodes are never removed in the same round.
    """
    children_by_parent = tree.groupBy(F.col("parent").alias("family")).agg(
        F.collect_list(F.struct(*TREE_COLUMNS)).alias("children")
    )
    only_children = children_by_parent.filter(F.size("children") == 1).selectExpr(
        "family AS node", "children[0] AS child"
    )
    node_hash, parent_hash, child_hash = (
        F.xxhash64(F.lit(seed), name) for name in ("node", "parent", "child.node")
    )
    pairs = tree.join(only_children, "node").filter(
        node_hash < F.least(parent_hash, child_hash)
    )

    prefer_parent = F.expr("slack - child.bonus >= child.slack")
    merged = pairs.select(
        "child.node",
        "parent",
        F.expr("greatest(slack - child.bonus, child.slack)"),
        F.when(prefer_parent, F.col("witness")).otherwise(F.col("child.witness")),
        F.expr("bonus + child.bonus"),
    )
    unchanged = tree.join(
        pairs.select(F.explode(F.array("node", "child.node")).alias("node")),
        "node",
        "left_anti",
    )
    inherit_from = F.when(prefer_parent, F.col("child.node")).otherwise(F.col("parent"))
    return union_by_name(
        [unchanged.union(merged), _to_removed_nodes(pairs, inherit_from, F.lit(None))]
    )


def _select_remaining_clusters(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    children = defaultdict(list)
    child_scores = defaultdict(float)
    groups = {}
    for batch in batches:
        for row in zip(*batch.to_pydict().values()):
            children[row[1]].append(row)
    bfs_order = children.pop(None, [])
    for node, *_ in bfs_order:
        bfs_order += children.pop(node, [])
    for node, parent, slack, _, bonus in reversed(bfs_order):
        child_scores[parent] += bonus + max(slack, child_scores[node])
    for node, parent, slack, witness, _ in bfs_order:
        groups[node] = groups.get(parent) or (
            witness if slack >= child_scores[node] else None
        )
    yield pa.record_batch(
        [pa.array(values, pa.binary()) for values in (groups, groups.values())],
        ["node", "group"],
    )
