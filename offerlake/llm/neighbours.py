"""Exact nearest neighbour search using a block matrix join on int8 codes.

Each tile pairs one block of queries with one block of candidates. Dot products of their codes give lower and
upper bounds on every distance, and only pairs that could be in a query's top k are rescored on the original
vectors. Each tile returns a top-k list per query, and a heap merges the lists across tiles.
The bounds are guaranteed, so the result matches a brute-force search.
"""

import heapq
import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm.batches import segment_starts, list_array, concat_ranges
from offerlake.llm.quantised import (
    Quantised,
    infer_embedding_dtype,
    pack_vector,
    exact_pairwise_sums,
    unpack_vectors,
)
from offerlake.llm.tiling import assign_hash_block, apply_per_tile
from offerlake.runtime import TILE_ROWS, get_shuffle_partitions

_TOP_K_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "scores": pa.list_(pa.float64()),
        "ids": pa.list_(pa.int64()),
    }
)
_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)
_RESULT_BATCH_ROWS = 10_000


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int = 10, skip_own_id: bool = True
) -> DataFrame:
    """Return each query's ``k`` nearest candidates as ``(query_id, rank, vec_id, score)``.

    Both inputs have ``(vec_id, embedding)``. ``score`` is the Euclidean distance in double precision, ranks start
    at 1, and ties go to the smaller id. ``skip_own_id`` excludes the candidate with the same id as the query.

    Rows with a null id or a null, zero or non-finite vector are ignored. Vectors of different dimensions
    aren't compared. Rows are deduplicated by id, keeping the vector whose bytes sort first.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    dtype = infer_embedding_dtype(queries, candidates)
    tile_rows = TILE_ROWS.get(spark)
    num_query_blocks = max(1, math.ceil(queries.count() / tile_rows))
    num_candidate_blocks = max(
        math.ceil(candidates.count() / tile_rows),
        math.ceil(get_shuffle_partitions(spark) / num_query_blocks),
    )

    def assign_tiles(
        df: DataFrame, is_query: bool, tile_row: Column, tile_column: Column
    ) -> DataFrame:
        valid_df = df.select(
            F.col("vec_id").cast("long"), pack_vector(dtype).alias("vector")
        ).dropna()
        tile_key = (
            tile_row.alias("row"),
            tile_column.alias("column"),
            F.length("vector").alias("width"),
        )
        return valid_df.select("*", F.lit(is_query).alias("is_query"), *tile_key)

    def explode_block_ids(num_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

    tiled_df = assign_tiles(
        queries,
        True,
        assign_hash_block("vec_id", num_query_blocks),
        explode_block_ids(num_candidate_blocks),
    ).union(
        assign_tiles(
            candidates,
            False,
            explode_block_ids(num_query_blocks),
            assign_hash_block("vec_id", num_candidate_blocks),
        )
    )
    tile_results = apply_per_tile(
        tiled_df,
        ["row", "column", "width"],
        lambda tile: pa.Table.from_batches(
            _search_tile(tile, k, dtype, skip_own_id), _TOP_K_SCHEMA
        ),
        "query_id long, scores array<double>, ids array<long>",
    )
    by_query = tile_results.repartition("query_id").sortWithinPartitions("query_id")
    return by_query.mapInArrow(
        lambda batches: _merge_top_k(batches, k),
        "query_id long, rank int, vec_id long, score double",
    )


def _unique_vectors_by_id(table: pa.Table, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by([("vec_id", "ascending"), ("vector", "ascending")])
    ids, first_indices = np.unique(table["vec_id"].to_numpy(), return_index=True)
    return ids, unpack_vectors(table["vector"].take(first_indices), dtype)


def _search_tile(
    tile: pa.Table, k: int, dtype: str, skip_own_id: bool
) -> Iterator[pa.RecordBatch]:
    sides = tile.filter(tile["is_query"]), tile.filter(pc.invert(tile["is_query"]))
    if not all(map(len, sides)):
        return
    (query_ids, queries), (candidate_ids, candidates) = (
        _unique_vectors_by_id(side, dtype) for side in sides
    )
    left = Quantised.of(queries)
    right = Quantised.of(candidates)
    left_sq_norms = left.squared_lengths()
    right_sq_norms = right.squared_lengths()
    kth = min(k, len(candidate_ids)) - 1
    for row_slice, products in left.products(right):
        approx_distances = np.sqrt(
            np.maximum(
                left_sq_norms[row_slice, None] + right_sq_norms - 2 * products, 0
            )
        )
        if skip_own_id:
            approx_distances[query_ids[row_slice, None] == candidate_ids] = np.inf
        # By the triangle inequality, exact and approximate distances differ by at most the sum of both errors.
        threshold = (
            np.partition(approx_distances + right.errors, kth)[:, kth]
            + 2 * left.errors[row_slice]
        )
        rows, columns = np.nonzero(
            (approx_distances - right.errors <= threshold[:, None])
            & np.isfinite(approx_distances)
        )
        scores = np.sqrt(
            exact_pairwise_sums(
                lambda a, b: np.square(a - b),
                queries[row_slice],
                candidates,
                rows,
                columns,
            )
        )
        candidate_counts = np.bincount(rows, minlength=len(approx_distances))
        sizes = np.minimum(candidate_counts, k)
        top_k_indices = np.lexsort((columns, scores, rows))[
            concat_ranges(segment_starts(candidate_counts), sizes)
        ]
        top_k_arrays = list_array(sizes, scores[top_k_indices]), list_array(
            sizes, candidate_ids[columns[top_k_indices]]
        )
        yield pa.record_batch([query_ids[row_slice], *top_k_arrays], _TOP_K_SCHEMA)


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge each query's per-tile results using a heap of size ``k``."""
    tile_results = (row for batch in batches for row in batch.to_pylist())
    merged = []
    for query_id, query_rows in groupby(tile_results, itemgetter("query_id")):
        top_k = heapq.nsmallest(
            k, (entry for row in query_rows for entry in zip(row["scores"], row["ids"]))
        )
        merged += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
        if len(merged) >= _RESULT_BATCH_ROWS:
            yield pa.record_batch(list(zip(*merged)), _RESULT_SCHEMA)
            merged = []
    if merged:
        yield pa.record_batch(list(zip(*merged)), _RESULT_SCHEMA)
