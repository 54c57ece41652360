"""Compare the rows of a group in bounded-size tiles (pairs of blocks) and cluster them by the resulting edges."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.operators.components import connected_components
from offerlake.operators.keyed import Lookup
from offerlake.runtime import checkpoint, measure, get_shuffle_partitions


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint only if its measured size is small enough."""
    measured = measure(df)
    return F.broadcast(measured.frame) if measured.fits_broadcast else measured.frame


def assign_hash_block(key: str, num_blocks: Column | int) -> Column:
    """Distribute rows evenly across ``num_blocks`` blocks by hashing ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(num_blocks))


def explode_tiles(block_column: str, paired_blocks: Column) -> Column:
    """Emit one ``(low, high)`` tile row pairing ``block_column`` with each block in ``paired_blocks``."""

    def build_tile(other_block: Column) -> Column:
        return F.struct(
            F.least(block_column, other_block).alias("low"),
            F.greatest(block_column, other_block).alias("high"),
        )

    return F.inline(F.transform(paired_blocks, build_tile))


def apply_per_tile(
    rows: DataFrame,
    keys: Sequence[str],
    compare: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to each key group. Tiles are compute-heavy for their size, so partitions aren't coalesced."""
    return (
        rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)
        .groupBy(*keys)
        .applyInArrow(compare, schema)
    )


def per_dealt_tile(
    rows: DataFrame, group: str, compare: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Like :func:`apply_per_tile` on ``(group, low, high)``, but partition tiles round-robin to avoid hash skew."""
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    partition_id = F.pmod(
        F.hash(group) + F.expr("high * (high - 1) div 2 + low"), F.lit(num_partitions)
    ).cast("int")
    partitioned = rows.withColumn("task", partition_id).repartitionById(
        num_partitions, "task"
    )
    return partitioned.groupBy("task", group, "low", "high").applyInArrow(
        compare, schema
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component_id)`` for the edges ``(a, b)``, labelling each component with its smallest node id."""
    labels = checkpoint(connected_components(edges))
    component_ids = Lookup(
        labels.groupBy("component").agg(F.min("node").alias("component_id")),
        ["component"],
    )
    return component_ids.attach(labels, ["node"], "inner").select(
        "node", "component_id"
    )


def mark_cluster_representatives(rows: DataFrame, id_column: str) -> DataFrame:
    """Treat rows with no ``component_id`` as singleton clusters, and mark each cluster's smallest id as ``kept``."""
    component_id = F.coalesce("component_id", id_column)
    return rows.withColumns(
        {
            "component_id": component_id,
            "kept": component_id.eqNullSafe(F.col(id_column)),
        }
    )
