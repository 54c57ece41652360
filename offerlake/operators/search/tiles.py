"""Join probes with rows in tiles of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offerlake.operators.keyed import Lookup
from offerlake.operators.search.arrays import CHUNK_ROWS, iter_chunks
from offerlake.runtime import (
    TILE_ROWS,
    SizedFrame,
    checkpoint,
    limit_arrow_batch_size,
    measure,
    get_shuffle_partitions,
)

# Takes a non-empty block of probes and the row batches to compare them with, and yields result batches.
Kernel = Callable[[pa.RecordBatch, Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]

TILE_KEYS = ("cell", "probe_block", "row_block")
# If at most this many cells are probed, they are also listed in an IN filter so that the scan can skip the rest.
NAMED_CELLS = 16_384


def scan(
    probes: DataFrame,
    rows: DataFrame,
    kernel: Kernel,
    schema: StructType,
    *,
    bounded: bool = False,
) -> DataFrame:
    """Apply ``kernel`` to every probe-row pair exactly once. The first column of each input must be its key.

    If the probes fit within the broadcast limit and a single tile, they are broadcast and the rows are read once
    without a shuffle. Larger probe sets are processed in tiles, because a task buffers results for each probe.

    Set ``bounded`` if the row count has a fixed upper bound regardless of input size. The rows are then broadcast
    instead if they fit, so each probe is shuffled once and produces one result set rather than one per tile.
    """
    sized_probes = measure(probes)
    spark = rows.sparkSession
    if not sized_probes.rows:
        return spark.createDataFrame([], schema)
    if bounded:
        sized_rows = measure(rows)
        if sized_rows.fits_broadcast:
            return _apply_with_broadcast_rows(
                sized_probes, sized_rows.frame, kernel, schema
            )
        rows = sized_rows.frame
    if not sized_probes.fits_broadcast or sized_probes.rows > TILE_ROWS.get(spark):
        single_cell_probes = sized_probes.frame.withColumn("cells", F.array(F.lit(0)))
        rows = rows if bounded else checkpoint(rows)
        return apply_in_tiles(
            single_cell_probes, rows.withColumn("cell", F.lit(0)), kernel, schema
        )
    limit_arrow_batch_size(spark)
    broadcast_probes = spark.sparkContext.broadcast(
        _to_single_batch(sized_probes.frame.toArrow())
    )
    return rows.mapInArrow(
        lambda batches: kernel(broadcast_probes.value, batches), schema
    )


def _apply_with_broadcast_rows(
    probes: SizedFrame, rows: DataFrame, kernel: Kernel, schema: StructType
) -> DataFrame:
    """Broadcast ``rows`` sorted by key, and apply ``kernel`` to them for each chunk of probes."""
    spark = rows.sparkSession
    limit_arrow_batch_size(spark)
    broadcast_rows = spark.sparkContext.broadcast(
        rows.toArrow().sort_by(rows.columns[0])
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield from kernel(chunk, broadcast_rows.value.to_batches())

    num_partitions = min(probes.rows // CHUNK_ROWS + 1, get_shuffle_partitions(spark))
    return probes.frame.repartition(num_partitions, probes.frame.columns[0]).mapInArrow(
        process_partition, schema
    )


def apply_in_tiles(
    probes: DataFrame, rows: DataFrame, kernel: Kernel, schema: StructType
) -> DataFrame:
    """Apply ``kernel`` exactly once to each pair where the row's ``cell`` is in the probe's ``cells``.

    Both inputs are read twice, so they should be materialized. Each cell's probes and rows are counted and
    split into blocks of about ``spark.offerlake.tileRows``; a task gets one block from each side. A
    skewed cell is therefore spread over many tasks, and a cell with no probes is never shuffled.
    """
    spark = rows.sparkSession
    probe_cells = probes.withColumn("cell", F.explode("cells")).drop("cells")
    block_counts = Lookup(
        _blocks_per_cell(probe_cells, rows, TILE_ROWS.get(spark)), ["cell"]
    )
    if not block_counts.table.rows:
        return spark.createDataFrame([], schema)
    num_partitions, cell_filter = get_shuffle_partitions(spark), F.lit(True)
    if block_counts.table.rows <= NAMED_CELLS:
        active_cells = block_counts.table.frame.collect()
        num_partitions = min(
            num_partitions,
            4 * sum(cell.probe_blocks * cell.row_blocks for cell in active_cells),
        )
        cell_filter = F.expr(
            f"cell IN ({', '.join(str(cell.cell) for cell in active_cells)})"
        )

    def partition_by_tile(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> DataFrame:
        key = df.columns[0]
        replicated = block_counts.attach(df.filter(cell_filter), [key], "inner").select(
            *df.columns,
            F.pmod(F.xxhash64(key), f"{block_col}s").alias(block_col),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_block_col}s") - 1)).alias(
                other_block_col
            ),
        )
        # An explicit partition count stops AQE from coalescing tiles that are small but expensive to process.
        return replicated.repartition(num_partitions, *TILE_KEYS)

    empty_table = to_arrow_schema(schema).empty_table()

    def process_tile(probe_tile: pa.Table, row_tile: pa.Table) -> pa.Table:
        if not (probe_tile.num_rows and row_tile.num_rows):
            return empty_table
        results = list(
            kernel(_to_single_batch(probe_tile), [_to_single_batch(row_tile)])
        )
        return (
            pa.Table.from_batches(results).cast(empty_table.schema)
            if results
            else empty_table
        )

    left = partition_by_tile(probe_cells, "probe_block", "row_block")
    # Re-alias the columns; otherwise Spark prunes those shared by both sides of the cogroup from one side.
    right = partition_by_tile(rows.toDF(*rows.columns), "row_block", "probe_block")
    return (
        left.groupBy(*TILE_KEYS)
        .cogroup(right.groupBy(*TILE_KEYS))
        .applyInArrow(process_tile, schema)
    )


def _blocks_per_cell(visits: DataFrame, rows: DataFrame, block_size: int) -> DataFrame:
    """Return ``(cell, probe_blocks, row_blocks)`` for each cell that has both probes and rows."""
    combined = visits.selectExpr("cell", "true AS is_probe").union(
        rows.selectExpr("cell", "false AS is_probe")
    )
    counts = {
        "probe_blocks": F.count_if("is_probe"),
        "row_blocks": F.count_if(~F.col("is_probe")),
    }
    blocks = combined.groupBy("cell").agg(
        *[F.ceil(count / block_size).alias(name) for name, count in counts.items()]
    )
    return blocks.filter("probe_blocks > 0 AND row_blocks > 0")


def _to_single_batch(table: pa.Table) -> pa.RecordBatch:
    return pa.concat_batches(table.to_batches())
