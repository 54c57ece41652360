"""Co-partition probes with the cells of a vector index without replicating them once per cell.

With smaller cells, a probe searches more of them, but those cells are close together and so have nearby IDs.
A district is a contiguous range of cells whose rows are buffered by one task. Each probe is shuffled once to
each district it searches and is streamed against the buffered rows.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offerlake.functions.expressions import typed_literal
from offerlake.operators.search import tiles
from offerlake.operators.search.arrays import rebatch, rows_by_value
from offerlake.runtime import TILE_ROWS, limit_arrow_batch_size, measure

# Reduces the results for a block of probes across all the cells it searched in one district.
Combiner = Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]]

# Per-task limits on buffered rows and streamed probes, measured in tiles.
MAX_BUFFERED_TILES = 8
MAX_STREAMED_TILES = 32


def apply_by_cell_range(
    probes_df: DataFrame,
    rows_df: DataFrame,
    kernel: tiles.Kernel,
    schema: StructType,
    combine: Combiner = iter,
) -> DataFrame:
    """Like :func:`~offerlake.operators.search.tiles.apply_in_tiles`, but partition by cell range (district).

    Cell IDs must start at 0, with nearby cells having nearby IDs. Uses the fewest districts that each fit in a
    task while keeping every core busy. A district with too many rows, probes or pairs is split across tasks.
    Falls back to per-cell processing if the cell statistics are too large to broadcast.
    """
    spark = rows_df.sparkSession
    tagged_df = probes_df.selectExpr(
        "explode(cells) AS cell", "true AS is_probe"
    ).union(rows_df.selectExpr("cell", "false"))
    count_exprs = F.count_if("is_probe").alias("visits"), F.count_if(
        ~F.col("is_probe")
    ).alias("size")
    cell_stats = measure(
        tagged_df.groupBy("cell").agg(*count_exprs).filter("visits > 0 AND size > 0")
    )
    if not cell_stats.rows:
        return spark.createDataFrame([], schema)
    if not cell_stats.fits_broadcast:
        return tiles.apply_in_tiles(probes_df, rows_df, kernel, schema)

    cells, visits, sizes = (
        column.to_numpy()
        for column in cell_stats.frame.toArrow().sort_by("cell").columns
    )
    tile_rows = TILE_ROWS.get(spark)
    pair_counts = visits * sizes.astype(float)
    pairs_per_core = pair_counts.sum() / spark.sparkContext.defaultParallelism
    districts = _assign_cell_ranges(
        sizes, pair_counts, MAX_BUFFERED_TILES * tile_rows, pairs_per_core
    )
    district_by_cell = np.full(cells[-1] + 1, -1)
    district_by_cell[cells] = districts
    district_lookup = typed_literal(district_by_cell.tolist(), "array<int>")

    def get_district(cell: Column) -> Column:
        return F.get(district_lookup, cell)

    if len(cells) <= tiles.NAMED_CELLS:
        rows_df = rows_df.filter(f"cell IN ({', '.join(map(str, cells))})")
    routed_rows_df = rows_df.withColumn(
        "_district", get_district(F.col("cell"))
    ).filter("_district >= 0")
    routed_probes_df = probes_df.withColumn(
        "_district", F.explode(F.array_distinct(F.transform("cells", get_district)))
    )
    district_cells = F.filter(
        "cells", lambda cell: get_district(cell) == F.col("_district")
    )
    routed_probes_df = routed_probes_df.filter("_district >= 0").withColumn(
        "cells", district_cells
    )

    probe_counts = dict(routed_probes_df.groupBy("_district").count().collect())
    grids = []
    num_tasks = 0
    for district, (size, num_pairs) in enumerate(
        zip(np.bincount(districts, sizes), np.bincount(districts, pair_counts))
    ):
        row_blocks = ceil(size / (MAX_BUFFERED_TILES * tile_rows))
        probe_tiles = ceil(probe_counts[district] / tile_rows)
        probe_blocks = max(
            ceil(probe_tiles / MAX_STREAMED_TILES),
            min(round(num_pairs / pairs_per_core / row_blocks), probe_tiles),
        )
        grids.append({"first": num_tasks, "probe": probe_blocks, "row": row_blocks})
        num_tasks += probe_blocks * row_blocks
    grid = typed_literal(grids, "array<struct<first: int, probe: int, row: int>>")[
        F.col("_district")
    ]

    def assign_tasks(
        df: DataFrame, side: str, other_side: str, cell: Column
    ) -> DataFrame:
        key = df.columns[0]
        replicated_df = df.withColumn(
            "_block", F.explode(F.sequence(F.lit(0), grid[other_side] - 1))
        )
        block_ids = {
            side: F.pmod(F.xxhash64(key), grid[side]),
            other_side: F.col("_block"),
        }
        return replicated_df.select(
            (grid["first"] + block_ids["probe"] * grid["row"] + block_ids["row"])
            .cast("int")
            .alias("task"),
            (cell + (len(district_by_cell) if side == "probe" else 0)).alias("turn"),
            F.xxhash64(key).alias("lot"),
            F.struct(*df.drop("_district").columns).alias(side),
        )

    limit_arrow_batch_size(spark)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            result.cast(arrow_schema)
            for result in _search_partition(batches, kernel, combine, tile_rows)
        )

    left_df = assign_tasks(routed_probes_df, "probe", "row", F.col("cells")[0])
    right_df = assign_tasks(routed_rows_df, "row", "probe", F.col("cell"))
    partitioned_df = left_df.unionByName(
        right_df, allowMissingColumns=True
    ).repartitionById(num_tasks, "task")
    return (
        partitioned_df.sortWithinPartitions("turn", "lot")
        .select("row", "probe")
        .mapInArrow(process_partition, schema)
    )


def _assign_cell_ranges(
    sizes: np.ndarray, pair_counts: np.ndarray, max_rows: int, target_pairs: float
) -> np.ndarray:
    """Return the district ID of each cell. Only single-cell districts can exceed ``max_rows``."""
    districts = []
    district = 0
    num_rows = 0
    num_pairs = 0.0
    for size, cell_pairs in zip(sizes.tolist(), pair_counts.tolist()):
        if num_rows and (num_rows + size > max_rows or num_pairs >= target_pairs):
            district = district + 1
            num_rows = 0
            num_pairs = 0.0
        num_rows = num_rows + size
        num_pairs = num_pairs + cell_pairs
        districts.append(district)
    return np.array(districts)


def _search_partition(
    batches: Iterable[pa.RecordBatch],
    kernel: tiles.Kernel,
    combine: Combiner,
    tile_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the search results for one partition. All rows must come first, sorted by cell, then the probes."""
    batches_by_cell = defaultdict(list)

    def search_cells(probes: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for cell, probe_indices in rows_by_value(probes["cells"]):
            if cell in batches_by_cell:
                yield from kernel(
                    probes.drop_columns("cells").take(probe_indices),
                    rebatch(batches_by_cell[cell], tile_rows),
                )

    for side, tagged_batches in groupby(_split_rows_and_probes(batches), itemgetter(0)):
        if side == "probe":
            for probes in rebatch(map(itemgetter(1), tagged_batches), tile_rows):
                yield from combine(search_cells(probes))
            continue
        for _, rows in tagged_batches:
            for cell, row_indices in rows_by_value(rows["cell"]):
                batches_by_cell[cell].append(
                    rows.slice(row_indices[0], len(row_indices))
                )


def _split_rows_and_probes(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        split_index = batch["probe"].null_count
        for side, structs in (
            ("row", batch["row"][:split_index]),
            ("probe", batch["probe"][split_index:]),
        ):
            if len(structs):
                yield side, pa.record_batch(
                    structs.flatten(), [field.name for field in structs.type]
                )
