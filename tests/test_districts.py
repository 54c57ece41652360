"""Test that each probe is paired with every row in its cells exactly once and is replicated to few tasks."""

import numpy as np
import pyarrow as pa
from pyspark import SparkContext, TaskContext
from pyspark.sql.types import StructType

from offerlake.operators.search.districts import apply_by_cell_range
from offerlake.runtime import TILE_ROWS


def check_pairs_match_join(probes_df, rows_df) -> set[tuple[int, int]]:
    """Assert that the generated pairs match a join on cell, and return the distinct (probe, task) assignments."""

    def generate_pairs(task_probes, batches):
        for batch in batches:
            probe_ids, row_ids = (
                ids.ravel() for ids in np.meshgrid(task_probes["probe"], batch["id"])
            )
            yield pa.record_batch(
                {
                    "probe": probe_ids,
                    "id": row_ids,
                    "task": [TaskContext.get().partitionId()] * len(row_ids),
                }
            )

    actual_pairs = apply_by_cell_range(
        probes_df,
        rows_df,
        generate_pairs,
        StructType.fromDDL("probe long, id long, task int"),
    ).collect()
    expected_df = (
        probes_df.selectExpr("probe", "explode(cells) AS cell")
        .join(rows_df, "cell")
        .select("probe", "id")
    )
    assert sorted(pair[:2] for pair in actual_pairs) == sorted(expected_df.collect())
    return {(pair.probe, pair.task) for pair in actual_pairs}


def test_probe_is_shuffled_once_per_cell_range(spark, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 4)
    probes_df = spark.range(400).selectExpr(
        "id AS probe", "sequence(int(id), int(id) + 9) AS cells"
    )
    assignments = check_pairs_match_join(
        probes_df, spark.range(10, 800).selectExpr("id", "int(id / 2) AS cell")
    )
    assert len(assignments) < 1.1 * 400 and len({task for _, task in assignments}) == 4


def test_skewed_cell_is_split_across_tasks(spark, setting):
    setting(TILE_ROWS.key, 4)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    probes_df = spark.range(150).selectExpr(
        "id AS probe", "array(0, int(1 + id % 9)) AS cells"
    )
    rows_df = spark.range(130).selectExpr("id", "int(if(id < 100, 0, id % 7)) AS cell")
    assert len({task for _, task in check_pairs_match_join(probes_df, rows_df)}) > 8
