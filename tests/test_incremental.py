"""Incremental updates to gold, its history, the fact tables and the vector store match a full refresh."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from offerlake.boards.builtin import FRANCE_TRAVAIL
from offerlake.operators.gold import GOLD_TABLES
from offerlake.operators.learning.embeddings import Encoder, hashing_encoder
from offerlake.plans import vectors
from offerlake.plans.daily import daily_run
from offerlake.plans.history import gold_history
from offerlake.plans.history_sql import SNAPSHOT_METRICS
from offerlake.plans.silver import get_silver_table
from offerlake.runtime import BUCKET_ROWS
from offerlake.sources import buckets
from offerlake.sources.buckets import BucketedTable
from offerlake.sources.catalog import read_table, table_path
from offerlake.sources.tables import VersionedFolder
from tests.support import (
    LONG_TEXT,
    DataFolder,
    assert_same_rows,
    collect_by_key,
    make_offer,
    make_page,
    make_bronze_record,
    rows,
    run_timestamp,
)
from tests.test_storage import read_csv_rows

SKILLS = [
    {"term_id": i, "term_list": "hard_skills", "term": term}
    for i, term in enumerate(["SQL", "Cobol"])
]


def list_data_files(*folders: str) -> set[Path]:
    return {
        file
        for folder in folders
        for file in Path(folder.removeprefix("file:")).rglob("part-*")
    }


@contextmanager
def unreadable(*folders: str) -> Iterator[None]:
    """Deliberately corrupt the existing data files in ``folders`` and restore them afterwards."""
    originals = {file: file.read_bytes() for file in list_data_files(*folders)}
    assert originals
    for file, content in originals.items():
        file.write_bytes(b"?" * len(content))
    yield
    for file, content in originals.items():
        file.write_bytes(content)


def make_france_travail_page(page_id: int, day: int, *postings: tuple) -> dict:
    def make_posting(
        id: str | None, contract: str, salary: str, postal_code: str
    ) -> dict:
        location = {"libelle": "Paris", "codePostal": postal_code}
        text_fields = {
            "intitule": "Data engineer",
            "description": LONG_TEXT + " Cobol." * (day - 1),
        }
        nested_fields = {
            "origineOffre": {"urlOrigine": "https://jobs.example"},
            "salaire": {"libelle": salary},
        }
        return {
            "id": id,
            "typeContrat": contract,
            "lieuTravail": location,
            **text_fields,
            **nested_fields,
        }

    return make_page(
        page_id,
        "france_travail",
        {"resultats": [make_posting(*values) for values in postings]},
        run_at=run_timestamp(day),
    )


def test_incremental_snapshots_match_full_recompute(spark, data, out, monkeypatch):
    def fail_commit(*_, **__):
        raise InterruptedError

    common_fields = {"contrat": "CDI", "code_postal": "75001"}
    data.add("skill_terms", SKILLS).add(
        "bronze_offers",
        [
            make_bronze_record(1, titre="x"),
            make_bronze_record(2, run_at=run_timestamp(2)),
        ],
    )
    first_snapshot = rows(gold_history(spark, data, out, until=date(2026, 4, 1)))
    assert sorted((row["value"] for row in first_snapshot), key=str) == [
        0,
        0,
        None,
        None,
    ]
    gold_history(spark, data, out)

    published = {file: file.read_bytes() for file in list_data_files(out)}
    late_record = make_bronze_record(
        3, board="jobicy", landed_at=run_timestamp(4), salaire="40k", **common_fields
    )
    data.add(
        "bronze_offers",
        [
            late_record,
            make_bronze_record(
                4, run_at=run_timestamp(5), salaire="51k", **common_fields
            )
            | {"id": None},
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedFolder, "commit", fail_commit)
        gold_history(spark, data, out)
    recent_data = DataFolder(f"{data}-recent").add("skill_terms", SKILLS)
    recent_data.add(
        "bronze_offers",
        rows(read_table(spark, data, "bronze_offers").filter("record_id > 2")),
    )
    gold_history(spark, recent_data, out)

    with duckdb.connect() as duck:
        for name in ("bronze_offers", "skill_terms"):
            duck.read_parquet(f"{table_path(data, name)}/*").create_view(name)
        result = duck.sql(SNAPSHOT_METRICS)
        assert_same_rows(
            gold_history(spark, data, out),
            [dict(zip(result.columns, row)) for row in result.fetchall()],
        )
    assert published == {file: file.read_bytes() for file in published}
    assert (
        len(
            read_csv_rows(
                f"{out}/exports/gold_history/gold_daily_volume/as_of=2026-04-04"
            )
        )
        == 4
    )
    assert len({file.parent for file in list_data_files(f"{out}/exports")}) == 4 * len(
        GOLD_TABLES
    )


def test_late_arriving_record_is_counted_in_next_snapshot(spark, data, out):
    gold_history(
        spark,
        data.add("skill_terms", []).add("bronze_offers", [make_bronze_record(1)]),
        out,
    )
    data.add(
        "bronze_offers",
        [
            make_bronze_record(2, landed_at=run_timestamp(1, hour=23)),
            make_bronze_record(3, run_at=run_timestamp(2)),
        ],
    )
    totals_df = gold_history(spark, data, out).filter("measure = 'total_offers'")
    assert collect_by_key(totals_df, "as_of", "value") == {
        date(2026, 4, 1): 1,
        date(2026, 4, 2): 3,
    }


def test_merge_appends_rewrites_compacts_and_rebuckets(
    spark, out, setting, monkeypatch
):
    setting(BUCKET_ROWS.key, 20)
    monkeypatch.setattr(buckets, "FEWEST_BUCKETS", 2)
    monkeypatch.setattr(buckets, "FILES_PER_BUCKET", 2)
    table = BucketedTable(spark, out, tallied=["step"])
    expected = {}

    def merge_and_verify(
        step: int, inserted_ids: range, deleted_ids: range
    ) -> list[int]:
        inserts_df, deletes_df = (
            spark.range(ids.start, ids.stop, numPartitions=2)
            for ids in (inserted_ids, deleted_ids)
        )
        table.merge(inserts_df.withColumn("step", F.lit(step)), deletes_df)
        for key in deleted_ids:
            del expected[key]
        expected.update(dict.fromkeys(inserted_ids, step))
        assert collect_by_key(table.read(), "id", "step") == expected
        assert sum(bucket.rows for bucket in table.buckets()) == len(expected)
        assert table.tallies() == Counter(zip(expected.values()))
        return sorted(len(bucket.versions) for bucket in table.buckets())

    assert merge_and_verify(1, range(10), range(0)) == [1, 1]
    assert merge_and_verify(2, range(10, 20), range(0)) == [2, 2]
    assert merge_and_verify(3, range(3, 4), range(3, 4)) == [1, 2]
    assert merge_and_verify(4, range(20, 30), range(0)) == [1, 2]
    assert merge_and_verify(5, range(29, 100), range(25, 30)) == [1] * 8
    assert merge_and_verify(6, range(0), range(29, 100))[-1] == 1
    assert merge_and_verify(7, range(0), range(25)) == [0] * 8


def test_single_offer_update_rewrites_one_bucket_and_failure_leaves_store_unchanged(
    spark, data, out, tmp_path
):
    offers = [make_offer(f"o{i}") for i in range(100)]
    vectors.refresh_embedding_store(spark, data.add("offres_emploi", offers), out)
    store = BucketedTable(spark, f"{out}/offer_vectors")
    files_before = list_data_files(f"{out}/offer_vectors")
    before = collect_by_key(store.read(), "id", "embedding")
    updated_data = DataFolder(tmp_path / "edited").add(
        "offres_emploi", [make_offer("o0", titre="Baker"), *offers[1:]]
    )
    failing_encoder = Encoder(
        "default",
        lambda texts: hashing_encoder(texts.withColumn("text", F.raise_error("id"))),
    )
    with pytest.raises(PySparkException):
        vectors.refresh_embedding_store(spark, updated_data, out, failing_encoder)
    assert collect_by_key(store.read(), "id", "embedding") == before

    actions = collect_by_key(
        vectors.refresh_embedding_store(spark, updated_data, out), "id", "action"
    )
    assert actions == dict.fromkeys(before, "reused") | {"o0": "rebuilt"}
    assert (
        len(files_before) == 16 and len(list_data_files(store.path) - files_before) == 1
    )
    assert [
        id
        for id, vector in collect_by_key(store.read(), "id", "embedding").items()
        if vector != before[id]
    ] == ["o0"]


def test_merge_backfills_missing_group_counts(spark, out):
    numbers_df = spark.range(10).withColumn("is_odd", F.col("id") % 2 == 1)
    BucketedTable(spark, out).merge(numbers_df.filter("id < 7"), numbers_df.limit(0))
    table = BucketedTable(spark, out, tallied=["is_odd"])
    table.merge(numbers_df.filter("id >= 7"), numbers_df.filter("id = 0"))
    with unreadable(out):
        assert table.tallies() == {(False,): 4, (True,): 5}
