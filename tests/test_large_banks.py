"""Per-task memory for reading and matching resumes stays bounded as the resume bank grows."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from offerlake.operators.matching.resume_bank import match_resume_bank
from offerlake.operators.search.arrays import CHUNK_ROWS
from offerlake.operators.search.overlap import find_top_overlaps
from offerlake.operators.search.tiles import scan
from offerlake.runtime import BROADCAST_BYTES, TILE_ROWS

RESUME_SCHEMA = "resume_id long, titre string, competences array<string>"
OFFER_SCHEMA = "id string, titre string, competences string, description string"


def test_scan_limits_probes_per_task_to_roughly_tile_size(spark, setting):
    def report_sizes(probes, batches):
        return (
            pa.record_batch({"probes": [len(probes)], "rows": [len(batch)]})
            for batch in batches
        )

    setting(TILE_ROWS.key, 200)
    probes_df = spark.range(3000).toDF("probe")
    tile_sizes = scan(
        probes_df,
        spark.range(50),
        report_sizes,
        StructType.fromDDL("probes long, rows long"),
    ).collect()
    assert sum(tile.probes * tile.rows for tile in tile_sizes) == 3000 * 50
    assert max(tile.probes for tile in tile_sizes) < 300


def test_bounded_scan_processes_one_probe_chunk_at_a_time_against_all_rows(spark):
    def report_sizes(probes, batches):
        yield pa.record_batch(
            {"probes": [len(probes)], "rows": [sum(map(len, batches))]}
        )

    probes_df = spark.range(50_000).toDF("probe")
    schema = StructType.fromDDL("probes long, rows long")
    block_sizes = scan(
        probes_df, spark.range(10_000), report_sizes, schema, bounded=True
    ).collect()
    assert {block.rows for block in block_sizes} == {10_000}
    assert sum(block.probes for block in block_sizes) == 50_000
    assert max(block.probes for block in block_sizes) <= CHUNK_ROWS


@pytest.mark.parametrize("fits", [True, False])
def test_top_overlaps_uses_cogroup_only_above_broadcast_threshold(spark, setting, fits):
    setting(TILE_ROWS.key, 50)
    if not fits:
        setting(BROADCAST_BYTES.key, 0)
    rng = random.Random(1)
    probes, rows = (
        [(key, sorted(rng.sample(range(30), 4))) for key in range(size)]
        for size in (120, 200)
    )
    overlaps_df = find_top_overlaps(
        spark.createDataFrame(probes, "probe long, members array<long>"),
        spark.createDataFrame(rows, "row long, members array<long>"),
        limit=3,
    )
    assert (
        "FlatMapCoGroupsInArrow"
        in overlaps_df._jdf.queryExecution().executedPlan().toString()
    ) != fits
    expected = [
        (probe, rank, row, -score)
        for probe, probe_members in probes
        for rank, (score, row) in enumerate(
            sorted(
                (-len({*probe_members} & {*row_members}), row)
                for row, row_members in rows
            )[:3],
            1,
        )
    ]
    assert (
        sorted(
            map(tuple, overlaps_df.select("probe", "rank", "row", "score").collect())
        )
        == expected
    )


def test_match_resume_bank_handles_null_text_duplicate_ids_and_empty_inputs(spark):
    resume_rows = [
        (1, "Data Engineer", ["SQL"]),
        (2, "Data Engineer", ["SQL"]),
        (3, None, ["SQL", None]),
        (4, "", None),
    ]
    duplicate_offers = [("b", "Data Engineer", None, None)] * 2
    resumes_df = spark.createDataFrame(resume_rows, RESUME_SCHEMA)
    offers_df = spark.createDataFrame(
        [*duplicate_offers, ("a", None, "sql", None), ("c", None, None, None)],
        OFFER_SCHEMA,
    )
    expected = [
        (key, *match)
        for key in (1, 2)
        for match in [(1, "b", 2), (2, "b", 2), (3, "a", 1)]
    ]
    assert sorted(map(tuple, match_resume_bank(resumes_df, offers_df).collect())) == [
        *expected,
        (3, 1, "a", 1),
    ]
    assert match_resume_bank(
        resumes_df, spark.createDataFrame([], OFFER_SCHEMA)
    ).isEmpty()
    assert match_resume_bank(
        spark.createDataFrame([], RESUME_SCHEMA), offers_df
    ).isEmpty()
