"""Tests for cell tree traversal with broadcast and non-broadcast levels. All vectors are synthetic."""

from pathlib import Path

import numpy as np
import pyarrow.dataset as ds
import pytest

from offerlake.operators.search import cell_tree
from offerlake.runtime import BROADCAST_BYTES, TILE_ROWS, as_table
from tests.test_vectors import check_fixed_radius

NUM_POINTS = 700


@pytest.fixture
def plane(data, setting, monkeypatch):
    """A dataset of 2D points that requires two tree levels below the top level."""
    setting(TILE_ROWS.key, 64)
    monkeypatch.setattr(cell_tree, "MAX_BRANCHES", 3)
    data.add_points(np.random.default_rng(4).uniform(0, 9, (NUM_POINTS, 2)))
    return data


def test_splitting_oversized_cells_does_not_rewrite_all_vectors(spark, plane):
    scratch_dir = Path(
        as_table(spark.range(1)).inputFiles()[0].removeprefix("file:")
    ).parents[1]
    existing_paths = set(scratch_dir.glob("*"))
    check_fixed_radius(spark, plane)
    new_tables = map(ds.dataset, set(scratch_dir.glob("*")) - existing_paths)
    assert (
        max(
            table.count_rows()
            for table in new_tables
            if "embedding" in table.schema.names
        )
        < NUM_POINTS / 4
    )


def test_clusters_are_exact_when_only_upper_level_fits_broadcast_limit(
    spark, plane, setting
):
    setting(BROADCAST_BYTES.key, 32_000)
    check_fixed_radius(spark, plane)
