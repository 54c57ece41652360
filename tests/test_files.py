"""Test reading and loading offer files against the standard library's JSON and CSV readers."""

import csv
import io
import json
import re
from collections import Counter
from datetime import date

import duckdb
import pyarrow as pa
import pytest

from offerlake.operators import records
from offerlake.plans import silver
from offerlake.plans.silver_sql import SILVER_OFFERS
from offerlake.schema import BRONZE_FIELDS, LEGACY_NAMES, STORED_FIELDS
from offerlake.sources.catalog import table_path
from offerlake.sources.files import offer_files
from offerlake.streaming.offers import stream_load_offers
from tests.support import (
    NOT_SPECIFIED,
    assert_same_rows,
    json_lines,
    collect_by_key,
    make_offer,
    rows,
    run_timestamp,
    read_table_rows,
)

csv.field_size_limit(1 << 30)


def parse_file_records(file, empty_value=None):
    path = file["file_path"]
    try:
        if path.endswith(".json") and "_quality_reports" not in path:
            document = json.loads(
                file["file_bytes"].decode(), parse_int=str, parse_float=str
            )
            return [
                item
                for item in (document if isinstance(document, list) else [document])
                if isinstance(item, dict)
            ]
        if path.endswith(".csv"):
            reader = csv.DictReader(
                io.StringIO(file["file_bytes"].decode("utf-8-sig"), newline=""),
                strict=True,
            )
            return [
                {
                    name: row[name] or (None if name == "id" else empty_value)
                    for name in row
                }
                for row in reader
            ]
    except (ValueError, csv.Error):
        pass
    return []


@pytest.fixture(scope="module")
def files(sample):
    return sorted(
        read_table_rows(sample, "offer_files"), key=lambda file: file["file_path"]
    )


def expected_bronze_records(files):
    return [
        {
            "file_path": file["file_path"],
            "position": position,
            **{name: record.get(name) for name in BRONZE_FIELDS},
        }
        for file in files
        for position, record in enumerate(parse_file_records(file))
    ]


def expected_silver(sample, files, get_board):
    """Compute the expected silver rows by running the silver SQL query on the files' records in DuckDB."""
    bronze_records = expected_bronze_records(files)
    input_rows = [
        row | {"record_id": i, "board": get_board(row["file_path"])}
        for i, row in enumerate(bronze_records)
    ]
    schema = pa.schema(
        {
            "record_id": pa.int64(),
            **dict.fromkeys(("board", "run_at", *BRONZE_FIELDS), pa.string()),
        }
    )
    with duckdb.connect() as conn:
        conn.register("bronze_offers", pa.Table.from_pylist(input_rows, schema))
        conn.read_parquet(table_path(sample, "skill_terms")).create_view("skill_terms")
        cursor = conn.execute(
            f"SELECT * EXCLUDE (_processed_at) FROM ({SILVER_OFFERS})"
        )
        column_names = [column[0] for column in cursor.description][1:]
        return [
            {
                "_bronze_path": bronze_records[i]["file_path"],
                "position": bronze_records[i]["position"],
                **dict(zip(column_names, values)),
            }
            for i, *values in cursor.fetchall()
        ]


def simulate_load(sample, files):
    """Load ``files`` one record at a time and return the resulting offer table and per-file outcome counts."""
    table = {
        row["id"]: row | {"origin": "stored", "file_path": None}
        for row in read_table_rows(sample, "offres_emploi")
    }
    defaults = {
        "entreprise": NOT_SPECIFIED,
        "ville": NOT_SPECIFIED,
        "source": "unknown",
    }
    defaults |= dict.fromkeys(["competences", "description", "url", "scraped_at"], "")
    outcomes = {}
    for file in files:
        path = file["file_path"]
        if path.startswith("bronze/") or not path.endswith((".json", ".csv")):
            continue
        counts = outcomes[path] = Counter(records=0, inserted=0, skipped=0, errors=0)
        is_stub = path.startswith("scrapers/") and len(file["file_bytes"]) <= 100
        for record in [] if is_stub else parse_file_records(file, NOT_SPECIFIED):
            current_fields = record | {"titre": record.get("titre") or None}
            legacy_fields = {
                name: record.get(legacy_name)
                for name, legacy_name in LEGACY_NAMES.items()
            }
            row = {
                name: fields[name]
                for fields in (defaults, legacy_fields, current_fields)
                for name in fields
                if fields[name] is not None
            }
            outcome = "errors"
            if row.get("id") and row.get("titre"):
                outcome = "skipped" if row["id"] in table else "inserted"
            counts.update(["records", outcome])
            if outcome == "inserted":
                table[row["id"]] = row | {"origin": "inserted", "file_path": path}
    return list(table.values()), outcomes


def columns(table, *extra_columns):
    return [
        {name: row.get(name) for name in (*STORED_FIELDS, *extra_columns)}
        for row in table
    ]


def test_read_offer_files(spark, sample, files):
    assert_same_rows(
        silver.read_offer_files(spark, sample), expected_bronze_records(files)
    )


def test_directory_tree_yields_same_records_as_packed_table(spark, data, files):
    for file in files:
        data.add_file(f"offer_files/{file['file_path']}", file["file_bytes"])
    assert_same_rows(
        silver.read_offer_files(spark, data), expected_bronze_records(files)
    )


def lake_board(path):
    return path.split("/")[2]


def test_silver_from_bronze_files(spark, sample, files):
    bronze_files = [
        file for file in files if file["file_path"].startswith("bronze/raw/")
    ]
    assert_same_rows(
        silver.silver_from_bronze_files(spark, sample),
        expected_silver(sample, bronze_files, lake_board),
    )


def test_silver_from_latest_files(spark, sample, files):
    bronze_files = [
        file
        for file in files
        if re.fullmatch(r"bronze/raw/.*\.(json|csv)", file["file_path"])
    ]
    latest_files = {
        lake_board(file["file_path"]): file for file in bronze_files
    }.values()
    assert_same_rows(
        silver.silver_from_latest_files(spark, sample),
        expected_silver(sample, latest_files, lake_board),
    )


def test_silver_from_landing_files(spark, sample, files):
    def get_board(path):
        return (
            path.removeprefix("data/raw/").split("_")[0]
            if path.endswith(".json")
            else "france_travail"
        )

    landing_files = [
        file
        for file in files
        if file["file_path"].startswith(("data/raw/", "france_travail/offres_"))
    ]
    assert_same_rows(
        silver.silver_from_landing_files(spark, sample),
        expected_silver(sample, landing_files, get_board),
    )


def test_stream_load_offers(spark, sample, files):
    table, _ = simulate_load(
        sample, sorted(files, key=lambda file: file["modified_at"])
    )
    assert_same_rows(
        stream_load_offers(spark, sample), columns(table, "origin", "file_path")
    )


def test_unreadable_files_are_reported(spark, data, out):
    data.add_file(
        "offer_files/a b+c%é.json", '[1, {"id": 10.50, "titre": "", "url": null}]'
    )
    data.add_file("offer_files/empty.json", "[]")
    data.add_file("offer_files/leftover.tmp", "[")
    # Deliberately corrupt files.
    data.add_file("offer_files/cut.json", '[{"id": "1"}, {"id"')
    data.add_file("offer_files/latin.csv", "id,ville\n1,Sète\n".encode("latin-1"))

    actual = collect_by_key(
        silver.read_offer_files(spark, data, out),
        "file_path",
        "position",
        "id",
        "titre",
        "url",
    )
    assert actual == {"a b+c%é.json": (0, "10.50", "", None)}
    assert {
        row["file_path"] for row in json_lines(f"{out}/reports/unreadable_files")
    } == {"cut.json", "latin.csv"}


def test_board_and_date_filters_prune_files(spark, data):
    def write_bronze_file(board, day):
        path = f"offer_files/bronze/raw/{board}/2026/04/0{day}/f.json"
        return data.add_file(path, json.dumps(make_offer(f"{board}{day}")))

    write_bronze_file("adzuna", 2)
    excluded_files = [
        write_bronze_file("adzuna", 1),
        write_bronze_file("adzuna", 3),
        write_bronze_file("jobicy", 2),
    ]
    selected_df = records.lake_files(
        offer_files(spark, data), "adzuna", date(2026, 4, 2), date(2026, 4, 2)
    )
    for file in excluded_files:
        file.unlink()
    assert [row["id"] for row in rows(records.parse_files(selected_df))] == ["adzuna2"]


def test_corrupt_latest_file_does_not_fall_back_to_earlier_file(spark, data):
    data.add("skill_terms", [])
    data.add_file(
        "offer_files/bronze/raw/adzuna/2026/04/01/a.json", json.dumps(make_offer("old"))
    )
    data.add_file("offer_files/bronze/raw/adzuna/2026/04/02/a.json", "[{")
    data.add_file(
        "offer_files/bronze/raw/jobicy/2026/04/01/a.json",
        json.dumps(make_offer("current")),
    )
    data.add_file("offer_files/bronze/raw/jobicy/2026/04/02/a.tmp", "")
    assert collect_by_key(
        silver.silver_from_latest_files(spark, data), "id", "_source"
    ) == {"current": "jobicy"}


def test_landing_folders_are_only_a_fallback(spark, data, out):
    data.add("skill_terms", [])
    data.add_file("offer_files/data/raw/adzuna_1.json", json.dumps(make_offer("local")))
    data.add_file(
        "lake/bronze/raw/jobicy/2026/04/01/a.json", json.dumps(make_offer("lake"))
    )

    def build_silver(lake_path):
        return collect_by_key(
            silver.silver_from_landing_files(
                spark, data, out, lake=lake_path, run_at=run_timestamp(3)
            ),
            "id",
            "_source",
        )

    assert build_silver(f"{data}/lake") == {"lake": "jobicy"}
    assert build_silver("nowhere://lake") == {"local": "adzuna"}
    assert collect_by_key(
        silver.get_silver_table(spark, out).read(), "id", "_processed_at"
    ) == {"local": run_timestamp(3)}
