"""Shuffle behavior and task fan-out when routing queries in a vector index. All vectors are synthetic."""

import numpy as np
import pyarrow as pa
from pyspark import SparkContext, TaskContext

from offerlake.operators.search import cell_tree
from offerlake.operators.search.arrays import pack_embeddings
from offerlake.operators.search.cells import EUCLIDEAN, CellIndex
from offerlake.operators.search.ranking import Ranking
from offerlake.runtime import BROADCAST_BYTES, TILE_ROWS, measure
from tests.support import assert_same_rows, collect_by_key, rows


def build_index_and_probes(spark, points: np.ndarray, limit: int):
    """Return an index over ``points`` and a DataFrame of the same points as probes (query vectors)."""
    embeddings_df = spark.createDataFrame(
        pa.table({"id": np.arange(len(points)), "embedding": list(points)})
    )
    measured = measure(pack_embeddings(embeddings_df).drop("point"))
    return CellIndex.build(
        measured, EUCLIDEAN, measured, limit
    ), measured.frame.withColumnRenamed("id", "probe")


def test_broadcast_routing_avoids_shuffle_and_selects_same_cells(
    spark, setting, monkeypatch, capsys
):
    setting(TILE_ROWS.key, 64)
    monkeypatch.setattr(cell_tree, "MAX_BRANCHES", 3)
    index, probes_df = build_index_and_probes(
        spark, np.random.default_rng(5).normal(size=(700, 3)), 5
    )
    routed_df = index.route(probes_df, 70)
    routed_df.explain()
    assert len(index.levels) >= 2 and "Exchange" not in capsys.readouterr().out
    setting(BROADCAST_BYTES.key, 400)
    shuffle_routes = collect_by_key(index.route(probes_df, 70), "probe", "cells")
    assert collect_by_key(routed_df, "probe", "cells") == {
        probe: sorted(cells) for probe, cells in shuffle_routes.items()
    }


def test_search_colocates_cells_of_each_probe_in_few_tasks(spark, setting, monkeypatch):
    def get_partition_ids(probes, points):
        return np.full((len(probes), len(points)), TaskContext.get().partitionId())

    setting(TILE_ROWS.key, 256)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 4)
    index, probes_df = build_index_and_probes(
        spark, np.random.default_rng(6).uniform(size=(3000, 1)), 100
    )
    ranking = Ranking(
        {"closeness": EUCLIDEAN.signal, "task": get_partition_ids},
        ("probe",),
        ("id",),
        100,
        weights={"task": 0},
    )
    probes_df = probes_df.filter("probe < 100")
    results_df = index.search(probes_df, ranking)
    assert len({(row["probe"], row["task"]) for row in rows(results_df)}) < 160
    assert_same_rows(
        results_df.drop("task"),
        ranking.within_cells(index.route(probes_df, 100), index.points).drop("task"),
    )
