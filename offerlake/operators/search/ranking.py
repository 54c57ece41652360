"""Top-k ranking of rows per probe by a weighted sum of signals."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from offerlake.operators.keyed import top_per_key
from offerlake.operators.search.arrays import iter_chunks, rebatch
from offerlake.operators.search.districts import apply_by_cell_range
from offerlake.operators.search.signals import Signal
from offerlake.operators.search.tiles import apply_in_tiles, scan
from offerlake.runtime import checkpoint

# Scores are rounded to this many decimal places so that floating-point noise cannot break a tie.
SCORE_DIGITS = 12
# Number of candidates that a task merges into its top-k lists at a time.
MERGE_BATCH_ROWS = 1 << 17


@dataclass(frozen=True)
class Ranking:
    """Ranks rows for each probe by descending ``score``, breaking ties by ascending row key.

    Attributes:
        signals: Score components. Each is also returned as a column of the same name.
        probe_columns: The probe key, followed by any passthrough columns. If included,
            ``top_k`` lowers ``limit`` and ``floor`` raises ``min_score`` for that probe.
        row_columns: The row key, followed by any passthrough columns.
        limit: Maximum number of rows per probe.
        weights: Weight of each signal, defaulting to 1.
        min_score: Minimum score for a row to qualify.
        digits: Number of decimal places used when comparing scores for ties.
        tally: Also return each probe's number of ``qualifying`` rows and its ``score_sum`` over all rows.
        prepare: Converts a task's row batches into signal inputs, avoiding a separate upstream Python stage.
    """

    signals: Mapping[str, Signal]
    probe_columns: tuple[str, ...]
    row_columns: tuple[str, ...]
    limit: int
    weights: Mapping[str, float] = field(default_factory=dict)
    min_score: float = -np.inf
    digits: int = SCORE_DIGITS
    tally: bool = False
    prepare: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]] = iter

    def over_all(
        self, probes: DataFrame, rows: DataFrame, *, bounded: bool = False
    ) -> DataFrame:
        """Return the exact top k of all ``rows`` for each probe, with a 1-based ``rank``.

        Set ``bounded`` if the row count has a fixed upper bound, which allows the rows to be broadcast.
        """
        return self._merged(
            scan(
                probes, rows, self._leaders, self._schema(probes, rows), bounded=bounded
            )
        )

    def within_cells(
        self, probes: DataFrame, rows: DataFrame, *, repeats: bool = False
    ) -> DataFrame:
        """Return each probe's top k among the rows whose ``cell`` is in its ``cells``.

        Set ``repeats`` to deduplicate matches when a row can appear in multiple cells.
        """
        candidates = apply_in_tiles(
            probes, rows, self._leaders, self._schema(probes, rows)
        )
        return self._merged(candidates.distinct() if repeats else candidates)

    def within_districts(self, probes: DataFrame, rows: DataFrame) -> DataFrame:
        """Like :meth:`within_cells` for a vector index, with a partial top k per cell range instead of per cell."""
        combine = iter if self.tally else self._shortlists
        return self._merged(
            apply_by_cell_range(
                probes, rows, self._leaders, self._schema(probes, rows), combine
            )
        )

    def _schema(self, probes: DataFrame, rows: DataFrame) -> StructType:
        passthrough = [probes.schema[name] for name in self.probe_columns] + [
            rows.schema[n] for n in self.row_columns
        ]
        scores_ddl = ", ".join(
            f"{name} double" for name in (*self.signals, "score", "_order")
        )
        computed = StructType.fromDDL(
            scores_ddl + (", qualifying long, score_sum double" if self.tally else "")
        )
        return StructType(
            [
                *[StructField(column.name, column.dataType) for column in passthrough],
                *computed,
            ]
        )

    def _leaders(
        self, probes: pa.RecordBatch, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffers = [_TopKBuffer(self, chunk) for chunk in iter_chunks([probes])]
        for rows in iter_chunks(self.prepare(batches)):
            rows = rows.sort_by(self.row_columns[0])
            for buffer in buffers:
                buffer.meet(rows)
        return (buffer.result() for buffer in buffers if buffer.best is not None)

    def _shortlists(
        self, candidates: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Reduce a task's ``candidates`` to the top ``limit`` per probe."""
        top_batches = []
        for batch in rebatch(candidates, MERGE_BATCH_ROWS):
            merged = pa.concat_batches([*top_batches, batch])
            probe_idx = merged[self.probe_columns[0]].dictionary_encode().indices
            sort_keys = pa.record_batch(
                {
                    "probe": probe_idx,
                    "order": merged["_order"],
                    "row": merged[self.row_columns[0]],
                }
            )
            order = pc.sort_indices(
                sort_keys,
                [("probe", "ascending"), ("order", "descending"), ("row", "ascending")],
            )
            top_batches = [
                merged.take(
                    order.filter(
                        _rank_within_groups(probe_idx.take(order).to_numpy())
                        < self.limit
                    )
                )
            ]
        yield from top_batches

    def _merged(self, candidates: DataFrame) -> DataFrame:
        key = self.probe_columns[0]
        if self.tally:
            candidates = checkpoint(candidates)
        ranked = top_per_key(
            candidates, [key], [F.desc("_order"), self.row_columns[0]], self.limit
        ).drop("_order")
        if "top_k" in self.probe_columns:
            ranked = ranked.filter(F.col("rank") <= F.col("top_k"))
        if not self.tally:
            return ranked
        sum_cols = ("qualifying", "score_sum")
        return ranked.drop(*sum_cols).join(
            candidates.groupBy(key).agg(*[F.sum(c).alias(c) for c in sum_cols]), key
        )


class _TopKBuffer:
    """Tracks the running top-k rows for a chunk of probes within one task."""

    def __init__(self, ranking: Ranking, probes: pa.RecordBatch):
        self.ranking = ranking
        self.probes = probes
        self.wanted = np.full(probes.num_rows, ranking.limit)
        if "top_k" in ranking.probe_columns:
            self.wanted = np.minimum(self.wanted, probes["top_k"].to_numpy())
        self.floor = np.full(probes.num_rows, float(ranking.min_score))
        if "floor" in ranking.probe_columns:
            self.floor = np.maximum(self.floor, probes["floor"].to_numpy())
        # Each probe's k-th best score, once it has k results. Lower scores can be pruned.
        self.bar = np.full(probes.num_rows, -np.inf)
        self.highest_key = None
        self.best: pa.RecordBatch | None = None
        self.qualifying = np.zeros(probes.num_rows, np.int64)
        self.score_sum = np.zeros(probes.num_rows)

    def meet(self, rows: pa.RecordBatch) -> None:
        """Score ``rows``, which must be sorted by key, and merge them into the running top k."""
        ranking = self.ranking
        components = {
            name: signal(self.probes, rows) for name, signal in ranking.signals.items()
        }
        weighted = (
            values * ranking.weights[name] if name in ranking.weights else values
            for name, values in components.items()
        )
        scores = reduce(np.add, weighted)
        if ranking.tally:
            self.qualifying += (_round_scores(scores) >= ranking.min_score).sum(axis=1)
            self.score_sum += scores.sum(axis=1)

        keys = rows[ranking.row_columns[0]]
        skip_ties = self.highest_key is None or self.highest_key < keys[0].as_py()
        self.highest_key = (
            keys[-1].as_py() if skip_ties else max(self.highest_key, keys[-1].as_py())
        )
        probe_idx, row_idx, pair_scores = self._best_pairs(scores, skip_ties)
        if len(probe_idx):
            candidates = {
                name: rows[name].take(row_idx) for name in ranking.row_columns
            }
            candidates |= {
                name: _round_scores(values[probe_idx, row_idx])
                for name, values in components.items()
            }
            candidates |= {
                "score": pair_scores,
                "_order": pair_scores.round(ranking.digits),
                "_probe": probe_idx,
            }
            self._admit(pa.record_batch(candidates))

    def _best_pairs(
        self, scores: np.ndarray, skip_ties: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the probe indices, row indices and scores of top-k candidates, at most k per probe."""
        tolerance = 2 * 10.0**-self.ranking.digits
        max_k = max(int(self.wanted.max()), 1)
        threshold = (
            np.nextafter(self.bar.astype(scores.dtype), np.inf)
            if skip_ties
            else self.bar - tolerance
        )
        is_candidate = (
            scores
            >= np.maximum(threshold, self.floor - tolerance).astype(scores.dtype)[
                :, None
            ]
        )
        if np.count_nonzero(is_candidate) > 4 * max_k * len(scores):
            is_candidate &= (
                scores >= np.partition(scores, -max_k, axis=1)[:, [-max_k]] - tolerance
            )
        probe_idx, row_idx = np.divmod(np.flatnonzero(is_candidate), scores.shape[1])
        pair_scores = _round_scores(scores[probe_idx, row_idx])

        # The sort is stable, so tied scores stay in row key order.
        order = np.lexsort((-pair_scores.round(self.ranking.digits), probe_idx))
        order = order[pair_scores[order] >= self.floor[probe_idx[order]]]
        selected = order[
            _rank_within_groups(probe_idx[order]) < self.wanted[probe_idx[order]]
        ]
        return probe_idx[selected], row_idx[selected], pair_scores[selected]

    def _admit(self, candidates: pa.RecordBatch) -> None:
        if self.best is not None:
            sort_keys = [
                ("_probe", "ascending"),
                ("_order", "descending"),
                (self.ranking.row_columns[0], "ascending"),
            ]
            candidates = pa.concat_batches([self.best, candidates]).sort_by(sort_keys)
        probe_idx = candidates["_probe"].to_numpy()
        slots_left = self.wanted[probe_idx] - _rank_within_groups(probe_idx)
        self.bar[probe_idx[slots_left == 1]] = candidates["_order"].to_numpy()[
            slots_left == 1
        ]
        self.best = candidates.filter(slots_left > 0)

    def result(self) -> pa.RecordBatch:
        probe_idx = self.best["_probe"].to_numpy()
        columns = {
            name: self.probes[name].take(probe_idx)
            for name in self.ranking.probe_columns
        }
        columns |= {
            name: self.best[name] for name in self.best.column_names if name != "_probe"
        }
        if self.ranking.tally:
            is_first = _rank_within_groups(probe_idx) == 0
            columns |= {
                "qualifying": self.qualifying[probe_idx] * is_first,
                "score_sum": self.score_sum[probe_idx] * is_first,
            }
        return pa.record_batch(columns)


def _round_scores(scores: np.ndarray) -> np.ndarray:
    """Cast scores to double and round off floating-point noise. Adding zero normalizes -0.0 to 0.0."""
    return scores.astype(np.float64).round(SCORE_DIGITS) + 0.0


def _rank_within_groups(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its group. ``group_ids`` must be sorted."""
    sizes = np.bincount(group_ids)
    return np.arange(len(group_ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
