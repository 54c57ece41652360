"""Inverted-file (IVF) vector index for approximate nearest-neighbour search.

Points are assigned to the cell of their nearest centre, and each probe (query vector) searches a few cells.
The cells are the leaves of a :mod:`~offerlake.operators.search.cell_tree`, which probes traverse by following
their nearest centres. The number of cells to search per level depends on the data, so it is tuned on a sample.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlake.operators.keyed import top_per_key
from offerlake.operators.search import signals
from offerlake.operators.search.arrays import (
    iter_chunks,
    sample_by_hash,
    masked_lists,
    to_matrix,
    rows_by_value,
    group_into_sorted_lists,
    squared_distances,
    sum_over_chunks,
    unit_rows,
    with_derived_columns,
)
from offerlake.operators.search.cell_tree import (
    MAX_BRANCHES,
    TreeLevel,
    Projection,
    CellSplitter,
    broadcast_children_by_parent,
)
from offerlake.operators.search.centres import nearest_centre
from offerlake.operators.search.ranking import SCORE_DIGITS, Ranking
from offerlake.runtime import SizedFrame, as_table, checkpoint, measure

TRIAL_PROBES = 256
# Per-level recall target, relative to the top matches that a probe can still reach at that level.
TARGET_RECALL = 0.99


class Metric(NamedTuple):
    """A similarity function, the projection used for clustering, and a tolerance for near-equal scores."""

    signal: signals.Signal
    project: Projection
    nearly: Callable[[np.ndarray], np.ndarray]


COSINE = Metric(signals.cosine, unit_rows, lambda score: score - 0.005)
EUCLIDEAN = Metric(signals.closeness, np.asarray, lambda score: score * 1.04 - 1e-9)


@dataclass(frozen=True)
class CellIndex:
    """The indexed ``points``, each assigned to a leaf ``cell``, and the tree used to route probes.

    ``centres`` and ``sizes`` describe the top level, and ``levels`` holds the child table of each lower level.
    ``visits`` is the number of cells that a probe searches at each level, starting with the top.
    """

    metric: Metric
    points: DataFrame
    centres: np.ndarray
    sizes: np.ndarray
    visits: tuple[int, ...]
    levels: tuple[DataFrame, ...] = ()

    @classmethod
    def build(
        cls, points: SizedFrame, metric: Metric, tuning_probes: SizedFrame, limit: int
    ) -> "CellIndex":
        """Index non-empty ``points``, tuned for high top-``limit`` recall on probes like ``tuning_probes``.

        Both frames must have their key as the first column and an ``embedding`` column.
        If ``tuning_probes`` is empty, the points themselves are used for tuning.
        """
        splitter = CellSplitter(metric.project)
        centres = splitter.top_centres(points)
        centres_bc = points.frame.sparkSession.sparkContext.broadcast(centres)

        def assign_cells(chunk: pa.RecordBatch) -> list[np.ndarray]:
            return [
                nearest_centre(
                    metric.project(to_matrix(chunk["embedding"])), centres_bc.value
                ).astype(np.int32)
            ]

        assigned_df = checkpoint(
            with_derived_columns(points.frame, ["embedding"], "cell int", assign_cells)
        )
        counts = assigned_df.groupBy("cell").count().toArrow()
        sizes = np.bincount(
            counts["cell"].to_numpy(), counts["count"].to_numpy(), len(centres)
        )
        if len(centres) == 1:
            return cls(metric, assigned_df, centres, sizes, (1,))

        trials = _Trials.of(
            tuning_probes if tuning_probes.rows else points, assigned_df, metric, limit
        )
        index = cls(
            metric,
            assigned_df,
            centres,
            sizes,
            (trials.visits_at_top(assigned_df, centres),),
        )
        for level in splitter.levels(assigned_df, points.rows):
            visits = (*index.visits, trials.visits_below(index, level))
            index = replace(
                index,
                points=level.points,
                visits=visits,
                levels=(*index.levels, level.children),
            )
        return index

    def search(self, probes_df: DataFrame, ranking: Ranking) -> DataFrame:
        """Rank the points in the cells that each probe is routed to."""
        return ranking.within_districts(
            checkpoint(self.route(probes_df, ranking.limit)), self.points
        )

    def route(self, probes_df: DataFrame, limit: int) -> DataFrame:
        """Add each probe's nearest ``cells``, including extra cells if they hold fewer than ``limit`` points."""
        key = probes_df.columns[0]
        routed_df = self._route_at_top(probes_df, limit)
        preceding_size = F.sum("size").over(
            Window.partitionBy(key).orderBy("rank")
        ) - F.col("size")
        steps = ()
        for children_df, visits in zip(self.levels, self.visits[1:]):
            if children_bc := broadcast_children_by_parent(measure(children_df)):
                steps = (*steps, (children_bc, visits))
                continue
            parent_df = as_table(self._route_in_place(routed_df, steps, limit))
            steps = ()
            ranking = CellSplitter(self.metric.project).ranking(
                (key,), ("child", "size"), max(visits, limit)
            )
            nearest_df = ranking.within_districts(
                parent_df.select(key, "embedding", "cells"), children_df
            )
            selected_df = nearest_df.withColumn(
                "needed", (F.col("rank") <= visits) | (preceding_size < limit)
            ).filter("needed")
            routed_df = parent_df.drop("cells").join(
                selected_df.groupBy(key).agg(F.collect_list("child").alias("cells")),
                key,
            )
        return self._route_in_place(routed_df, steps, limit)

    def _route_in_place(
        self, df: DataFrame, steps: Sequence[tuple[Broadcast, int]], limit: int
    ) -> DataFrame:
        """Route probes through ``steps``, given as (broadcast level, visits) pairs, in one pass without a shuffle."""
        project = self.metric.project

        def route_chunk(chunk: pa.RecordBatch) -> list[pa.Array]:
            vectors = project(to_matrix(chunk["embedding"]))
            cells = chunk["cells"]
            for children_bc, visits in steps:
                cells = _nearest_children(
                    vectors, cells, children_bc.value, visits, limit
                )
            return [cells]

        return (
            with_derived_columns(
                df, ["embedding", "cells"], "cells array<int>", route_chunk
            )
            if steps
            else df
        )

    def _route_at_top(self, probes_df: DataFrame, limit: int) -> DataFrame:
        nonempty = np.flatnonzero(self.sizes)
        cells_bc = probes_df.sparkSession.sparkContext.broadcast(
            (nonempty, self.centres[nonempty], self.sizes[nonempty])
        )
        project = self.metric.project
        visits = self.visits[0]
        max_visits = min(max(visits, limit), len(nonempty))

        def route_chunk(chunk: pa.RecordBatch) -> list[pa.Array]:
            cells, centres, sizes = cells_bc.value
            nearest = _smallest_k_indices(
                squared_distances(project(to_matrix(chunk["embedding"])), centres),
                max_visits,
            )
            preceding_size = np.cumsum(sizes[nearest], axis=1) - sizes[nearest]
            return [
                masked_lists(
                    cells[nearest],
                    (np.arange(max_visits) < visits) | (preceding_size < limit),
                )
            ]

        return with_derived_columns(
            probes_df, ["embedding"], "cells array<int>", route_chunk
        )

    def save(self, path: str) -> None:
        """Write the index to Parquet, sorting points and children by cell so searches can skip unvisited cells."""
        self.points.orderBy("cell", self.points.columns[0]).write.parquet(
            f"{path}/points"
        )
        for depth, children_df in enumerate(self.levels, 1):
            children_df.orderBy("cell", "child").write.parquet(f"{path}/level_{depth}")
        cells = pa.table(
            {
                "cell": np.arange(len(self.centres)),
                "centre": list(self.centres),
                "size": self.sizes,
            }
        )
        cells_df = self.points.sparkSession.createDataFrame(cells).withColumn(
            "visits", F.lit(list(self.visits))
        )
        cells_df.write.parquet(f"{path}/cells")

    @classmethod
    def load(cls, spark: SparkSession, path: str, metric: Metric) -> "CellIndex":
        cells = spark.read.parquet(f"{path}/cells").toArrow().sort_by("cell")
        visits = tuple(np.atleast_1d(cells["visits"][0].as_py()).tolist())
        levels = tuple(
            spark.read.parquet(f"{path}/level_{depth}")
            for depth in range(1, len(visits))
        )
        points_df = spark.read.parquet(f"{path}/points")
        return cls(
            metric,
            points_df,
            to_matrix(cells["centre"]),
            cells["size"].to_numpy(),
            visits,
            levels,
        )


def _nearest_children(
    vectors: np.ndarray,
    cells: pa.Array,
    children_by_parent: dict[int, pa.RecordBatch],
    visits: int,
    limit: int,
) -> pa.Array:
    """Select the ``visits`` nearest children of each vector's ``cells``, or more to cover ``limit`` points."""
    candidates = []
    for cell, row_indices in rows_by_value(cells):
        children = children_by_parent[cell]
        distances = squared_distances(
            vectors[row_indices], to_matrix(children["embedding"])
        ).round(SCORE_DIGITS)
        top_k = distances.argsort(axis=1, kind="stable")[:, : max(visits, limit)]
        child_columns = (
            children[name].to_numpy()[top_k].ravel() for name in ("child", "size")
        )
        candidates.append(
            (
                row_indices.repeat(top_k.shape[1]),
                np.take_along_axis(distances, top_k, axis=1).ravel(),
                *child_columns,
            )
        )
    probe_ids, distances, child_ids, sizes = map(np.concatenate, zip(*candidates))
    order = np.lexsort((child_ids, distances, probe_ids))
    probe_ids = probe_ids[order]
    child_ids = child_ids[order]
    prefix_sums = np.cumsum(sizes[order]) - sizes[order]
    group_starts = np.searchsorted(probe_ids, probe_ids)
    mask = (np.arange(len(probe_ids)) - group_starts < visits) | (
        prefix_sums - prefix_sums[group_starts] < limit
    )
    return group_into_sorted_lists(len(vectors), probe_ids[mask], child_ids[mask])


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of the ``k`` smallest values in each row, smallest value first."""
    indices = np.argpartition(values, k - 1, axis=1)[:, :k]
    return np.take_along_axis(
        indices, np.take_along_axis(values, indices, axis=1).argsort(axis=1), axis=1
    )


class _Trials(NamedTuple):
    """Sampled probes with ground truth from an exact search, used to tune an index.

    Each probe has its result count ``n`` and lowest result score ``last``. A point counts as a hit for a
    probe if it scores at least ``last``, allowing for the metric's tolerance.
    """

    probes: pa.RecordBatch
    metric: Metric
    limit: int

    @classmethod
    def of(
        cls, probes: SizedFrame, points_df: DataFrame, metric: Metric, limit: int
    ) -> "_Trials":
        key = probes.frame.columns[0]
        sample_df = sample_by_hash(probes.frame, probes.rows, TRIAL_PROBES, key, seed=1)
        ranking = Ranking(
            {"similarity": metric.signal},
            ("_trial", "embedding"),
            (points_df.columns[0],),
            limit,
        )
        by_trial = ranking.over_all(
            sample_df.select(F.col(key).alias("_trial"), "embedding"), points_df
        ).groupBy("_trial")
        stats_df = by_trial.agg(
            F.first("embedding").alias("embedding"),
            F.min("score").alias("last"),
            F.count("*").alias("n"),
        )
        return cls(
            pa.concat_batches(stats_df.toArrow().sort_by("_trial").to_batches()),
            metric,
            limit,
        )

    def visits_at_top(self, points_df: DataFrame, centres: np.ndarray) -> int:
        """Return the minimum number of top-level cells to search to reach the target recall."""
        shape = (len(centres), self.probes.num_rows)

        def count_hits_per_cell(chunk: pa.RecordBatch) -> np.ndarray:
            return self._good_counts(chunk, chunk["cell"].to_numpy(), shape[0])

        counts = sum_over_chunks(
            points_df.select("cell", "embedding"), count_hits_per_cell, shape
        )
        order = squared_distances(
            self.metric.project(to_matrix(self.probes["embedding"])), centres
        ).argsort(axis=1)
        return self._last_needed(np.take_along_axis(counts.T, order, axis=1)) + 1

    def visits_below(self, index: CellIndex, level: TreeLevel) -> int:
        """Return the minimum number of cells to search in a new ``level`` to reach the target recall.

        Only children of the cells that ``index`` routes each trial probe to are considered.
        """

        def count_hits_per_child(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches):
                child_ids, group_ids = np.unique(
                    chunk["cell"].to_numpy(), return_inverse=True
                )
                counts = self._good_counts(chunk, group_ids, len(child_ids))
                group, trial = np.nonzero(counts)
                yield pa.record_batch(
                    {
                        "trial": trial,
                        "child": child_ids[group],
                        "good": counts[group, trial],
                    }
                )

        probes = pa.table(
            {
                "trial": np.arange(self.probes.num_rows),
                "embedding": self.probes["embedding"],
            }
        )
        routed_df = checkpoint(
            index.route(level.points.sparkSession.createDataFrame(probes), self.limit)
        )
        max_candidates = max(index.visits[-1], self.limit) * MAX_BRANCHES
        ranking = CellSplitter(self.metric.project).ranking(
            ("trial",), ("child",), max_candidates
        )
        ranked_df = ranking.within_cells(routed_df, level.children).selectExpr(
            "trial", "child", "rank AS place"
        )
        counts = level.points.select("cell", "embedding").mapInArrow(
            count_hits_per_child, "trial long, child int, good long"
        )
        hits_df = counts.groupBy("trial", "child").agg(F.sum("good").alias("good"))
        # Each joined cell has at least one hit, so the first ``limit`` cells are enough for a trial's results.
        top_cells = top_per_key(
            ranked_df.join(hits_df, ["trial", "child"]),
            ["trial"],
            ["place"],
            self.limit,
        ).toArrow()
        ranks, rank_indices = np.unique(
            top_cells["place"].to_numpy(), return_inverse=True
        )
        hits_by_rank = np.zeros((len(probes), len(ranks)))
        hits_by_rank[top_cells["trial"].to_numpy(), rank_indices] = top_cells[
            "good"
        ].to_numpy()
        return int(ranks[self._last_needed(hits_by_rank)])

    def _good_counts(
        self, points: pa.RecordBatch, group_ids: np.ndarray, num_groups: int
    ) -> np.ndarray:
        counts = np.zeros((num_groups, self.probes.num_rows), np.int64)
        is_hit = self.metric.signal(self.probes, points).T >= self.metric.nearly(
            self.probes["last"].to_numpy()
        )
        np.add.at(counts, group_ids, is_hit)
        return counts

    def _last_needed(self, hit_counts: np.ndarray) -> int:
        """Return the first column index of ``hit_counts`` (trials by visits) at which the target recall is met."""
        recall = np.minimum(
            hit_counts.cumsum(axis=1) / self.probes["n"].to_numpy()[:, None], 1
        ).mean(axis=0)
        return int(np.searchsorted(recall, TARGET_RECALL * recall[-1]))
