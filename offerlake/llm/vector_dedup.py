"""Near-duplicate detection for embeddings, using tiled int8 dot products with rigorous error bounds.

Identical vectors are deduplicated first. Each label's distinct vectors are hash-partitioned into blocks, and each
pair of blocks is compared in one tile. Quantised dot products resolve nearly all pairs; those within the error
bound of the threshold are recomputed in double precision. A tile emits one row per linked vector, not per pair.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.quantised import (
    Quantised,
    infer_embedding_dtype,
    pack_vector,
    exact_pairwise_sums,
    unpack_vectors,
)
from offerlake.llm.tiling import (
    assign_hash_block,
    apply_per_tile,
    find_connected_components,
    explode_tiles,
    mark_cluster_representatives,
)
from offerlake.operators.components import local_components
from offerlake.operators.keyed import Lookup
from offerlake.runtime import TILE_ROWS, as_table, checkpoint


def cluster_near_duplicate_vectors(
    vectors: DataFrame, threshold: float, within: str | None = "label"
) -> DataFrame:
    """Cluster ``(vec_id, embedding)`` rows into connected components by cosine similarity.

    Two rows are linked if and only if their similarity is at least ``threshold`` and, unless ``within`` is None, they
    share a non-null value in that column. ``component_id`` is the smallest ID in the cluster, and that row is ``kept``.
    The cost is quadratic in the number of distinct vectors per label, so labels should be fine-grained clusters.

    Returns ``(vec_id, n_links, component_id, kept)`` for each input row. Rows with a null ID or a null, zero or
    non-finite vector have no links and are kept. Vectors of different dimensions aren't compared. Duplicate rows
    link to each other.
    """
    dtype = infer_embedding_dtype(vectors)
    label = F.col(within) if within else F.lit(0)
    packed = vectors.select(
        F.col("vec_id").cast("long"),
        label.alias("label"),
        pack_vector(dtype).alias("vector"),
    )
    point_hash = F.md5(F.concat(F.md5("vector"), F.col("label").cast("string")))
    packed = as_table(
        packed.withColumn(
            "point", F.when(F.col("vec_id").isNotNull(), F.unhex(point_hash))
        )
    )
    duplicate_groups = packed.filter(F.col("point").isNotNull()).groupBy(
        "label", "point", "vector"
    )
    points = checkpoint(
        duplicate_groups.agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies")
        )
    )

    tile_links = checkpoint(
        apply_per_tile(
            _assign_tiles(points),
            ["label", "width", "low", "high"],
            lambda tile: _compare_tile(tile, threshold, dtype),
            "point binary, node long, n_links long, root long",
        )
    )
    duplicate_links = points.filter("copies > 1").select(
        "point", "node", F.col("copies") - 1
    )
    link_counts = (
        tile_links.drop("root")
        .union(duplicate_links)
        .groupBy("point", "node")
        .agg(F.sum("n_links").alias("n_links"))
    )
    clustered = link_counts.join(
        find_connected_components(tile_links.selectExpr("node AS a", "root AS b")),
        "node",
        "left",
    )
    clustered = clustered.select(
        "point", "n_links", F.coalesce("component_id", "node").alias("component_id")
    )
    result = Lookup(clustered, ["point"]).attach(
        packed.select("vec_id", "point"), ["vec_id"]
    )
    return mark_cluster_representatives(
        result.select(
            "vec_id", F.zeroifnull("n_links").alias("n_links"), "component_id"
        ),
        "vec_id",
    )


def find_similar_pairs(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in chunks, the ``left`` and ``right`` row indices of pairs with cosine similarity of at least ``threshold``."""
    left_norms = np.linalg.norm(left, axis=1)
    right_norms = np.linalg.norm(right, axis=1)
    left_quantised = Quantised.of(left / left_norms[:, None])
    right_quantised = Quantised.of(right / right_norms[:, None])
    for row_slice, products in left_quantised.products(right_quantised):
        rows, columns = np.nonzero(
            products
            >= threshold
            - _dot_product_error_bound(
                left_quantised.errors[row_slice, None], right_quantised.errors.max()
            )
        )
        approx_similarity = products[rows, columns]
        rows += row_slice.start
        error_bound = _dot_product_error_bound(
            left_quantised.errors[rows], right_quantised.errors[columns]
        )
        is_match = approx_similarity - error_bound >= threshold
        borderline = np.flatnonzero(
            ~is_match & (approx_similarity + error_bound >= threshold)
        )
        exact_products = exact_pairwise_sums(
            np.multiply, left, right, rows[borderline], columns[borderline]
        )
        is_match[borderline] = (
            exact_products
            / (left_norms[rows[borderline]] * right_norms[columns[borderline]])
            >= threshold
        )
        yield rows[is_match], columns[is_match]


def _dot_product_error_bound(
    left_error: np.ndarray, right_error: np.ndarray
) -> np.ndarray:
    """Bound the dot product error of two unit vectors, given their quantisation errors (Cauchy-Schwarz)."""
    return left_error + right_error + left_error * right_error


def _assign_tiles(points: DataFrame) -> DataFrame:
    points = points.withColumn("width", F.length("vector"))
    n_blocks = F.ceil(F.count("*") / TILE_ROWS.get(points.sparkSession)).alias("blocks")
    block_counts = Lookup(
        points.groupBy("label", "width").agg(n_blocks), ["label", "width"]
    )
    with_blocks = block_counts.attach(points, ["point"], "inner").withColumn(
        "block", assign_hash_block("point", F.col("blocks"))
    )
    return with_blocks.select(
        "*", explode_tiles("block", F.sequence(F.lit(0), F.col("blocks") - 1))
    ).drop("blocks")


def _compare_tile(tile: pa.Table, threshold: float, dtype: str) -> pa.Table:
    vectors = unpack_vectors(tile["vector"], dtype)
    n_rows = len(tile)
    block_ids, nodes, copy_counts = (
        tile[name].to_numpy() for name in ("block", "node", "copies")
    )
    low_block = tile["low"][0].as_py()
    high_block = tile["high"][0].as_py()
    left_indices = np.flatnonzero(block_ids == low_block)
    right_indices = np.flatnonzero(block_ids == high_block)
    link_counts = np.zeros(n_rows, np.int64)
    roots = np.arange(n_rows)
    if len(left_indices) and len(right_indices):
        for rows, columns in find_similar_pairs(
            vectors[left_indices], vectors[right_indices], threshold
        ):
            unique_pairs = rows < columns if low_block == high_block else slice(None)
            src = left_indices[rows[unique_pairs]]
            dst = right_indices[columns[unique_pairs]]
            np.add.at(link_counts, src, copy_counts[dst])
            np.add.at(link_counts, dst, copy_counts[src])
            roots = local_components(n_rows, roots[src], roots[dst])[roots]
    return pa.table(
        {
            "point": tile["point"],
            "node": nodes,
            "n_links": link_counts,
            "root": nodes[roots],
        }
    ).filter(link_counts > 0)
