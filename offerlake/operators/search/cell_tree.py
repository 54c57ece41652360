"""Partition a vector space into cells of about a thousand points using hierarchical k-means.

The top level has at most ``MAX_BRANCHES`` centres. Oversized cells are split the same way, level by level,
each by one task on a bounded sample. If a level's centres fit in a broadcast, points are assigned to child
cells without being shuffled or materialized again. Otherwise, points are compared with their cell's child
centres in tiles. On every level, nearby cells have nearby IDs.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.operators.keyed import Lookup, with_row_numbers
from offerlake.operators.search.arrays import (
    sample_by_hash,
    to_matrix,
    rows_by_value,
    squared_distances,
    with_derived_columns,
)
from offerlake.operators.search.centres import order_by_linkage, settle
from offerlake.operators.search.ranking import SCORE_DIGITS, Ranking
from offerlake.runtime import TILE_ROWS, SizedFrame, as_table, measure

log = logging.getLogger(__name__)

MAX_BRANCHES = 512
# Deeper than any table needs. Stops the splitting of a dense cluster that only loses a few outliers per level.
MAX_LEVELS = 4
CELLS_PER_TILE = 8
SAMPLE_PER_CELL = 32
TRAINING_ITERATIONS = 6

# Maps vectors into the space in which distances are computed.
Projection = Callable[[np.ndarray], np.ndarray]


class TreeLevel(NamedTuple):
    """One level of the cell tree.

    ``children`` has one ``(child, cell, embedding, size)`` row per non-empty child cell: its ID, parent, centre
    and point count. An unsplit cell has a single child. In ``points``, ``cell`` holds the assigned child ID.
    """

    children: DataFrame
    points: DataFrame


def broadcast_children_by_parent(children: SizedFrame) -> Broadcast | None:
    """Broadcast a map from parent cell to its sorted batch of ``children``, or return None if it is too large."""
    if not children.fits_broadcast:
        return None
    batch = pa.concat_batches(children.frame.toArrow().sort_by("child").to_batches())
    children_by_parent = {
        cell: batch.take(row_indices)
        for cell, row_indices in rows_by_value(batch["cell"])
    }
    return children.frame.sparkSession.sparkContext.broadcast(children_by_parent)


@dataclass(frozen=True)
class CellSplitter:
    """Fits centres in the space defined by ``project`` and merges those within ``gap`` of each other.

    Points and probes must have their key as the first column and an ``embedding`` column.
    """

    project: Projection = np.asarray
    gap: float = 0.0

    def top_centres(self, points: SizedFrame) -> np.ndarray:
        """Fit the distinct top-level centres of the tree. ``points`` must not be empty."""
        num_cells = max(
            min(points.rows // _rows_per_cell(points.frame.sparkSession), MAX_BRANCHES),
            1,
        )
        sample_df = sample_by_hash(
            points.frame,
            points.rows,
            num_cells * SAMPLE_PER_CELL,
            points.frame.columns[0],
        )
        return self._centres(sample_df.toArrow(), num_cells)

    def levels(self, points: DataFrame, rows: int) -> Iterator[TreeLevel]:
        """Split each ``cell`` of the materialized ``points`` until its distinct vectors fit in one tile.

        A cluster that k-means cannot separate remains one cell and is split into tiles at search time. The same
        applies to cells that are still oversized after the last level, for which a warning is logged.
        """
        key = points.columns[0]
        tile_rows = TILE_ROWS.get(points.sparkSession)
        if rows <= tile_rows:
            return
        base_df, steps = points, ()
        for depth in range(MAX_LEVELS):
            centres = self._finer_centres(points, tile_rows, depth)
            if centres is None:
                return
            if children_bc := broadcast_children_by_parent(centres):
                steps = (*steps, children_bc)
                points = with_derived_columns(
                    base_df,
                    ["embedding", "cell"],
                    "cell int",
                    partial(self._homes, steps),
                )
            else:
                probes_df = points.select(
                    key, "embedding", F.array("cell").alias("cells")
                )
                nearest_df = self.ranking((key,), ("child",), 1).within_cells(
                    probes_df, centres.frame
                )
                points = as_table(
                    points.drop("cell").join(
                        nearest_df.select(key, F.col("child").alias("cell")), key
                    )
                )
                base_df, steps = points, ()
            sizes_df = points.groupBy(F.col("cell").alias("child")).agg(
                F.count("*").alias("size")
            )
            yield TreeLevel(as_table(centres.frame.join(sizes_df, "child")), points)
        counts_df = points.groupBy("cell").agg(
            F.approx_count_distinct(F.xxhash64("embedding")).alias("vectors")
        )
        if num_oversized := counts_df.filter(F.col("vectors") > tile_rows).count():
            log.warning(
                "%d cells are still crowded after %d levels; searching them is slower.",
                num_oversized,
                MAX_LEVELS,
            )

    def ranking(
        self, probe_columns: tuple[str, ...], child_columns: tuple[str, ...], limit: int
    ) -> Ranking:
        """Build a ranking of a level's child cells by the distance from their centres to each probe."""

        def score_children(
            probes: pa.RecordBatch, children: pa.RecordBatch
        ) -> np.ndarray:
            return -squared_distances(
                self.project(to_matrix(probes["embedding"])),
                to_matrix(children["embedding"]),
            )

        return Ranking(
            {"closeness": score_children}, probe_columns, child_columns, limit
        )

    def _homes(
        self, steps: Sequence[Broadcast], points: pa.RecordBatch
    ) -> list[pa.Array]:
        """Assign each point to a cell by selecting the nearest child at each broadcast level in ``steps``."""
        vectors = self.project(to_matrix(points["embedding"]))
        cells = points["cell"]
        for children_bc in steps:
            assignments = np.zeros(len(vectors), np.int32)
            for cell, row_indices in rows_by_value(cells):
                children, nearest = children_bc.value[cell], 0
                if children.num_rows > 1:
                    distances = squared_distances(
                        vectors[row_indices], to_matrix(children["embedding"])
                    )
                    nearest = distances.round(SCORE_DIGITS).argmin(axis=1)
                assignments[row_indices] = children["child"].to_numpy()[nearest]
            cells = pa.array(assignments)
        return [cells]

    def _finer_centres(
        self, points: DataFrame, tile_rows: int, seed: int
    ) -> SizedFrame | None:
        """Return the next level's centres as ``(child, cell, embedding)``, or None if no cell was split."""
        key = points.columns[0]
        vectors_df = points.select(
            key, "cell", "embedding", F.xxhash64(F.lit(seed), "embedding").alias("lot")
        )
        num_distinct = F.approx_count_distinct("lot")
        target_branches = F.least(
            F.floor(num_distinct / _rows_per_cell(points.sparkSession)),
            F.lit(MAX_BRANCHES),
        )
        branches = (
            F.when(num_distinct > tile_rows, target_branches)
            .otherwise(1)
            .alias("branches")
        )
        stats_df = vectors_df.groupBy("cell").agg(
            branches, num_distinct.alias("different"), F.min("lot").alias("lowest")
        )
        cell_stats = Lookup(stats_df, ["cell"])
        if cell_stats.table.frame.filter("branches > 1").isEmpty():
            return None

        def split_cell(sample: pa.Table) -> pa.Table:
            centres = self._centres(
                sample.sort_by("lot"), sample["branches"][0].as_py()
            )
            count = len(centres)
            return pa.table(
                {
                    "cell": sample["cell"][:count],
                    "branch": np.arange(count),
                    "embedding": list(centres),
                }
            )

        is_sampled = F.pmod("lot", "different") < F.col("branches") * SAMPLE_PER_CELL
        samples_df = (
            cell_stats.attach(vectors_df, [key])
            .filter(is_sampled | (F.col("lot") == F.col("lowest")))
            .drop(key)
            .distinct()
        )
        fitted_df = samples_df.groupBy("cell").applyInArrow(
            split_cell, "cell int, branch long, embedding array<double>"
        )
        children_df = with_row_numbers(as_table(fitted_df), ["cell", "branch"], "child")
        centres = measure(
            children_df.select(F.col("child").cast("int"), "cell", "embedding"),
            as_table,
        )
        return centres if centres.rows > cell_stats.table.rows else None

    def _centres(self, sample: pa.Table, count: int) -> np.ndarray:
        vectors = self.project(to_matrix(sample["embedding"]))
        centres = settle(
            vectors, np.unique(vectors[:count], axis=0), TRAINING_ITERATIONS
        )
        merged = []
        while len(centres):
            merge_mask = np.linalg.norm(centres - centres[0], axis=1) <= self.gap
            merged.append(centres[merge_mask].mean(axis=0))
            centres = centres[~merge_mask]
        return order_by_linkage(np.array(merged))


def _rows_per_cell(spark: SparkSession) -> int:
    return max(TILE_ROWS.get(spark) // CELLS_PER_TILE, 1)
