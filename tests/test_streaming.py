"""Tests that streaming output is independent of micro-batch boundaries, restarts and replays."""

import json
import os
import random
from pathlib import Path

import pytest

from offerlake.streaming.bronze import (
    stream_offer_sightings,
    stream_silver,
    stream_source_volume,
)
from offerlake.streaming.offers import stream_load_offers, stream_recommendations
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_offer,
    run_timestamp,
    read_table_rows,
)


def remove_last_batch_commit(out):
    """Simulate a crash after the last micro-batch is written but before it is committed to the checkpoint."""
    (commits_dir,) = Path(out).glob("streams/*/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "streamed"),
    [
        (stream_silver, "bronze_offers"),
        (stream_source_volume, "bronze_offers"),
        (stream_offer_sightings, "bronze_offers"),
        (stream_recommendations, "offer_vectors"),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_output_is_unaffected_by_batching_restarts_and_replays(
    spark, sample, data, out, job, streamed
):
    for static_table in ("skill_terms", "candidate_profiles", "offres_emploi"):
        data.add(static_table, read_table_rows(sample, static_table))
    incoming_rows = read_table_rows(sample, streamed)
    random.Random(0).shuffle(incoming_rows)

    job(
        spark,
        data.add(streamed, incoming_rows[0::3]).add(streamed, incoming_rows[1::3]),
        out,
        files_per_batch=1,
    )
    remove_last_batch_commit(out)
    result_df = job(
        spark, data.add(streamed, incoming_rows[2::3]), out, files_per_batch=1
    )

    assert len(list(Path(out).glob("streams/*/commits/[0-9]"))) == 3
    assert_same_rows(result_df, job(spark, sample))


def test_deduplication_keeps_first_record_per_id_across_restarts(spark, data, out):
    def add_offer_file(path, content, day):
        os.utime(
            data.add_file(f"offer_files/{path}", content),
            (run_timestamp(day).timestamp(),) * 2,
        )

    data.add("offres_emploi", [make_offer("old", titre="stored")])
    add_offer_file(
        "data/raw/z.json",
        json.dumps(
            [make_offer("old"), make_offer("a", titre="first"), make_offer("a")]
        ),
        101,
    )
    add_offer_file(
        "data/raw/a.json", json.dumps([make_offer("a"), make_offer("b", titre="")]), 102
    )
    add_offer_file("data/raw/cut.json", "[{", 103)
    add_offer_file("bronze/raw/adzuna/x.json", json.dumps(make_offer("lake")), 104)
    add_offer_file("france_travail/offres_1.csv", "id,titre\nb,second\n", 105)
    stream_load_offers(spark, data, out, files_per_batch=2)
    remove_last_batch_commit(out)
    add_offer_file(
        "data/raw/late.json",
        json.dumps([make_offer("a"), make_offer("c", titre="late")]),
        1,
    )

    assert collect_by_key(
        stream_load_offers(spark, data, out), "id", "titre", "origin", "file_path"
    ) == {
        "old": ("stored", "stored", None),
        "a": ("first", "inserted", "data/raw/z.json"),
        "b": ("second", "inserted", "france_travail/offres_1.csv"),
        "c": ("late", "inserted", "data/raw/late.json"),
    }


def test_files_with_equal_mtime_load_in_name_order_across_batches(spark, data):
    for name, offer_ids in {
        **dict.fromkeys("fdbace", ["shared", "other"]),
        "_z": ["other"],
    }.items():
        file = data.add_file(
            f"offer_files/{name}.json",
            json.dumps([make_offer(offer_id) for offer_id in offer_ids]),
        )
        os.utime(file, (run_timestamp(1).timestamp(),) * 2)
    loaded_df = stream_load_offers(spark, data, files_per_batch=1)
    assert collect_by_key(loaded_df, "id", "file_path") == {
        "shared": "a.json",
        "other": "_z.json",
    }
