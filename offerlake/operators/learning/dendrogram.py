"""Build the single-linkage dendrogram of a graph by divide and conquer on edge rank.

Edges are split at the median. Contracting the components of the lower half within the upper half
makes the two halves independent (Wang, Yu, Gu and Shun, 2021). Each round splits all rank ranges at
once, so after log2(edges / ``spark.offerlake.taskEdges``) rounds every range is a bucket (``slab``) that
fits in one task. All buckets are then processed in parallel, even those of a single giant component.

A group's name is its minimum point followed by its size, so a contraction and the task that later forms the
same group derive the same name without coordination. A group that an edge merges with another no longer exists
in the next range, so no name occurs in two ranges and one connected components run covers all of them.
"""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions.expressions import ColumnOrName
from offerlake.operators.components import connected_components, relabel_edges
from offerlake.operators.keyed import Lookup, keep_first, with_row_numbers
from offerlake.runtime import TASK_EDGES, as_table, measure

# These keys define a total order, so the result doesn't depend on how edges are partitioned.
EDGE_SORT_KEYS = ("reach", "distance", "lot")
SIZE_BYTES = 8


class EdgeBuckets(NamedTuple):
    """``edges`` bucketed by ``slab``, with each endpoint relabelled to its group after merging all lower buckets."""

    edges: DataFrame
    waves: int


class Merge(NamedTuple):
    """Two child groups (``sides``) and the ``group`` they merge into at distance ``reach``."""

    sides: tuple[bytes, bytes]
    group: bytes
    reach: float


def encode_group_name(min_point: ColumnOrName, size: ColumnOrName) -> Column:
    return F.concat(min_point, F.unhex(F.lpad(F.hex(size), 2 * SIZE_BYTES, "0")))


def group_size(name: bytes) -> int:
    return int.from_bytes(name[-SIZE_BYTES:])


def bucket_edges(edges: DataFrame) -> EdgeBuckets:
    """Split ``(a, b, *EDGE_SORT_KEYS)`` edges between group names into independent buckets for :func:`iter_merges`."""
    limit = TASK_EDGES.get(edges.sparkSession)
    graph = measure(_deduplicate_edges(edges))
    num_rounds = (max(graph.rows - 1, 0) // limit).bit_length()
    if not num_rounds:
        return EdgeBuckets(graph.frame.withColumn("slab", F.lit(0)), num_rounds)
    edges = with_row_numbers(graph.frame, EDGE_SORT_KEYS, "slab").withColumn(
        "slab", F.expr(f"slab div {limit}")
    )
    for bit in reversed(range(num_rounds)):
        lower_half, upper_half = (
            edges.filter(F.getbit("slab", F.lit(bit)) == half) for half in (0, 1)
        )
        edges = as_table(
            lower_half.union(
                _deduplicate_edges(
                    relabel_edges(upper_half, _build_group_lookup(lower_half))
                )
            )
        )
    return EdgeBuckets(edges, num_rounds)


def iter_merges(bucket: pa.Table) -> Iterator[Merge]:
    """Yield the dendrogram merges for one bucket of edges, shortest edge first."""
    union_find, names_by_root = _UnionFind(), {}
    for a, b, reach in _iter_tuples(_sort_edges(bucket), "a", "b", "reach"):
        if merged_roots := union_find.join(a, b):
            children = tuple(names_by_root.pop(root, root) for root in merged_roots)
            group = min(child[:-SIZE_BYTES] for child in children) + sum(
                map(group_size, children)
            ).to_bytes(SIZE_BYTES)
            names_by_root[merged_roots[0]] = group
            yield Merge(children, group, reach)


def spanning_forest(edges: pa.Table) -> pa.Table:
    """Return the minimum spanning forest of ``edges``. The longest edge of a cycle can never merge two groups."""
    edges, union_find = _sort_edges(edges), _UnionFind()
    return edges.filter(
        [bool(union_find.join(a, b)) for a, b in _iter_tuples(edges, "a", "b")]
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a != b").withColumns(
        {"a": F.least("a", "b"), "b": F.greatest("a", "b")}
    )
    return keep_first(canonical_edges, ["a", "b"], EDGE_SORT_KEYS)


def _build_group_lookup(edges: DataFrame) -> Lookup:
    """Build a lookup from each endpoint of ``edges`` to the group name of its connected ``component``."""
    members = as_table(connected_components(edges))
    point = F.substring("node", 1, F.length("node") - SIZE_BYTES)
    size = F.conv(F.hex(F.substring("node", -SIZE_BYTES, SIZE_BYTES)), 16, 10).cast(
        "long"
    )
    name_lookup = Lookup(
        members.groupBy("component").agg(
            encode_group_name(F.min(point), F.sum(size)).alias("name")
        ),
        ["component"],
    )
    return Lookup(
        name_lookup.attach(members, ["node"]).selectExpr("node", "name AS component"),
        ["node"],
        as_table,
    )


class _UnionFind:
    """Union-find over the nodes of one task."""

    def __init__(self) -> None:
        self._parent: dict[bytes, bytes] = {}

    def find(self, node: bytes) -> bytes:
        parents = self._parent
        while (parent := parents.get(node)) is not None:
            parents[node] = parents.get(parent, parent)
            node = parents[node]
        return node

    def join(self, a: bytes, b: bytes) -> tuple[bytes, bytes] | None:
        """Merge two nodes' sets and return ``(new_root, old_root)``, or None if they are already in the same set."""
        new_root, old_root = sorted((self.find(a), self.find(b)))
        if new_root == old_root:
            return None
        self._parent[old_root] = new_root
        return new_root, old_root


def _sort_edges(edges: pa.Table) -> pa.Table:
    return edges.sort_by([(name, "ascending") for name in EDGE_SORT_KEYS])


def _iter_tuples(table: pa.Table, *columns: str) -> Iterator[tuple]:
    return zip(*[table[name].to_numpy().tolist() for name in columns])
