"""Compute subtree totals for a forest of arbitrary depth using fixed-height bands.

The forest is stored as top-down paths from a root, in rows of ``(path, depth, owner)``. A node is identified by
its depth and its ``owner``, the single path through the node whose row stores the node's own amounts.

Each node is replicated only to ancestors in the same band, giving every band root its within-band total.
The band roots form a forest that is ``height`` times shallower, which is rolled up recursively. Each final total
is then propagated to the ancestors in the band above. This caps the fan-out at ``height`` rows per input row, and
the number of rounds is logarithmic in the depth. Hot ancestor keys are aggregated map-side before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.runtime import as_table

BAND_HEIGHT = 32
POSITION_COLUMNS = ["path", "depth"]


def subtree_totals(
    paths: DataFrame, amounts: Sequence[str], deepest: int, height: int = BAND_HEIGHT
) -> DataFrame:
    """Return ``(path, depth, *amounts)`` per node, summed over the node and its descendants. ``path`` is its owner.

    ``deepest`` is the maximum depth in ``paths``, which is scanned several times and should be materialized.
    """
    if height < 2:
        raise ValueError("A band must be at least two levels high.")
    band = F.expr(f"depth div {height}")
    band_window = Window.partitionBy("path", band).orderBy("depth")
    with_lineage = paths.withColumn(
        "lineage", F.collect_list("owner").over(band_window)
    )

    def explode_to_ancestors(nodes: DataFrame) -> DataFrame:
        exploded = nodes.select(
            (band * height).alias("top"), F.posexplode("lineage"), *amounts
        )
        return exploded.selectExpr("col AS path", "top + pos AS depth", *amounts)

    def sum_by_node(df: DataFrame) -> DataFrame:
        return df.groupBy(*POSITION_COLUMNS).agg(
            *[F.sum(name).alias(name) for name in amounts]
        )

    band_totals = sum_by_node(explode_to_ancestors(with_lineage.filter("owner = path")))
    if deepest < height:
        return band_totals
    band_totals = as_table(band_totals)
    band_roots = paths.filter(f"depth > 0 AND depth % {height} = 0").select(
        *POSITION_COLUMNS, "owner"
    )
    root_paths = as_table(
        band_roots.join(band_totals, POSITION_COLUMNS, "left").withColumn(
            "depth", band - 1
        )
    )
    root_totals = subtree_totals(root_paths, amounts, deepest // height - 1, height)
    parent_contributions = root_totals.withColumn(
        "depth", (F.col("depth") + 1) * height - 1
    )
    band_ends = with_lineage.filter(f"depth % {height} = {height - 1}").select(
        *POSITION_COLUMNS, "lineage"
    )
    return sum_by_node(
        band_totals.unionByName(
            explode_to_ancestors(parent_contributions.join(band_ends, POSITION_COLUMNS))
        )
    )
