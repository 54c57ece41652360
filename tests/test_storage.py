"""Tests for job outputs, including their state after reruns and failed writes."""

import csv
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from offerlake.plans import gold, profiling, silver, standardizing
from offerlake.schema import DERIVED_FIELDS, STORED_FIELDS
from offerlake.sources.catalog import read_table
from offerlake.sources.exports import read_run_snapshots, write_csv, write_run_snapshots
from offerlake.sources.lake import read_bronze
from offerlake.sources.tables import AppendTable, MissingTable, SnapshotTable
from tests.support import (
    NOT_SPECIFIED,
    DataFolder,
    assert_same_rows,
    json_lines,
    collect_by_key,
    make_offer,
    make_bronze_record,
    rows,
    run_timestamp,
)

EDGE_CASE_STRINGS = [
    " padded\t",
    'a,"b"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "C:\\",
    '\\"',
    "🚀 é",
]
EDGE_CASE_STRINGS += ["007", "N/A", "#1", '""', "x" * 70_000, "", None]


def read_csv_rows(folder) -> list[dict]:
    csv.field_size_limit(1 << 30)
    records = []
    for file in sorted(Path(folder).glob("*.csv")):
        with file.open(newline="", encoding="utf-8-sig") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def inject_failure(df):
    return df.filter(F.raise_error(F.lit("stopped midway")).isNull())


@pytest.mark.parametrize(
    ("kind", "write", "final"),
    [(SnapshotTable, "replace", [2]), (AppendTable, "append", [1, 2])],
)
def test_failed_write_leaves_table_unchanged(spark, out, kind, write, final):
    def write_table(df):
        getattr(kind(spark, out), write)(df)

    def read_ids():
        return sorted(row.id for row in kind(spark, out).read().collect())

    write_table(spark.range(1, 2))
    with pytest.raises(PySparkException):
        write_table(inject_failure(spark.range(9)))
    spark.range(9).write.parquet(kind(spark, out).next_version())
    assert read_ids() == [1]
    write_table(spark.range(2, 3))
    assert read_ids() == final


def test_build_silver_derives_columns_and_retains_snapshots(spark, data, out, tmp_path):
    skills = [
        {"term_id": i, "term_list": "hard_skills", "term": term}
        for i, term in enumerate(["SQL", "Power BI"])
    ]
    min_length_description = "Power BI".ljust(50)
    max_length_title = "x" * 200
    records = [
        make_bronze_record(
            1,
            id=None,
            ville="Paris 06",
            code_postal="75006",
            contrat="CDI",
            salaire="Mensuel de 4500€",
        ),
        make_bronze_record(
            2,
            ville="Lyon, France",
            code_postal="69001",
            contrat="Stage PFE",
            salaire=NOT_SPECIFIED,
            description=min_length_description,
        ),
        make_bronze_record(
            3,
            titre=max_length_title,
            ville="Bordeaux",
            code_postal="33000",
            contrat="Indépendant",
            salaire="80k-95k",
        ),
        make_bronze_record(4, titre="x" * 9),
        make_bronze_record(5, titre="x" * 201),
        make_bronze_record(6, description="x" * 49),
        make_bronze_record(7, url="\xa0"),
    ]
    data.add("skill_terms", skills).add("bronze_offers", records)
    expected = {
        1: ("CDI", 54000, 54000, "Paris", "75006", "Île-de-France", ["SQL"]),
        2: ("STAGE", None, None, "Lyon", "69001", "Auvergne-Rhône-Alpes", ["Power BI"]),
        3: (
            "FREELANCE",
            80000,
            95000,
            "Bordeaux",
            "33000",
            "Nouvelle-Aquitaine",
            ["SQL"],
        ),
    }
    empty_source = (
        DataFolder(tmp_path / "nothing").add("skill_terms", []).add("bronze_offers", [])
    )
    for source in (data, data, empty_source):
        assert (
            collect_by_key(
                silver.build_silver(spark, source, out), "record_id", *DERIVED_FIELDS
            )
            == expected
        )
    assert len(silver.get_silver_table(spark, out).versions()) == 2


def test_publish_gold_requires_silver_and_preserves_exports_for_other_dates(
    spark, data, out
):
    data.add("skill_terms", []).add("bronze_offers", [make_bronze_record(1)])
    with pytest.raises(MissingTable):
        gold.publish_gold(spark, data, out, rebuild=False)
    gold.publish_gold(spark, data, out)
    data.add(
        "bronze_offers",
        [make_bronze_record(2, board="jobicy", run_at=run_timestamp(2))],
    )
    for rebuild in (True, False):
        summary_df = gold.publish_gold(spark, data, out, rebuild=rebuild)
        table_stats = collect_by_key(
            summary_df, "table_name", "row_count", "measure_total"
        )
        assert (table_stats["gold_daily_volume"], table_stats["gold_skill_demand"]) == (
            (4, 2),
            (0, 0),
        )
    assert [
        len(read_csv_rows(f"{out}/exports/gold_daily_volume_2026040{day}"))
        for day in (1, 2)
    ] == [1, 4]


def test_write_gold_handles_silver_without_lineage_columns(spark, out):
    schema = (
        "id string, description string, contrat_normalized string, salaire_min double"
    )
    tables = gold.write_gold(
        spark.createDataFrame([("a", "text", "CDI", 1.0)], schema),
        out,
        date(2026, 4, 1),
    )
    assert tables["gold_daily_volume"].collect() == [(date(2026, 4, 1), "unknown", 1)]
    assert tables["gold_regional_distribution"].collect() == [("Non spécifié", 1, 1)]
    assert tables["gold_skill_demand"].isEmpty()


def test_export_does_not_overwrite_unrelated_files(spark, data):
    unrelated_file = data.add_file("documents/budget.xlsx", "figures")
    for target in (unrelated_file, unrelated_file.parent):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), str(target))
    assert unrelated_file.read_text() == "figures"


@pytest.mark.parametrize("file_format", ["json", "csv"])
def test_run_snapshots_round_trip(spark, out, file_format):
    notes = [
        (run_timestamp(day), text)
        for day, text in enumerate(EDGE_CASE_STRINGS, 1)
        if text or file_format == "json"
    ]
    notes_df = spark.createDataFrame(notes, "run_at timestamp, note string")
    write_run_snapshots(notes_df, out, file_format)
    assert_same_rows(
        read_run_snapshots(spark, out, file_format, notes_df.schema), notes_df
    )


def test_array_columns_are_exported_as_json(spark, out):
    write_csv(spark.range(1).select(F.lit(["C#", "é"]).alias("skills")), out)
    assert read_csv_rows(out) == [{"skills": '["C#","é"]'}]


def test_standardization_writes_exports_and_reports(spark, data, out, caplog):
    france_travail_fields = {
        "board": "france_travail",
        "ville": "69 - LYON 03",
        "contrat": "cdi",
    }
    data.add(
        "bronze_offers",
        [
            make_bronze_record(1, **france_travail_fields),
            make_bronze_record(2, **france_travail_fields, titre=" "),
        ],
    )
    data.add(
        "bronze_offers",
        [make_bronze_record(3, board="linkedin", description=NOT_SPECIFIED)],
    )
    standardizing.standardize_france_travail(spark, data, out, run_timestamp(5))
    (exported_row,) = read_csv_rows(f"{out}/exports/france_travail_standardized")
    assert tuple(exported_row) == STORED_FIELDS
    assert (exported_row["ville"], exported_row["scraped_at"]) == (
        "Lyon 03",
        "2026-04-05T08:00:00+00:00",
    )
    assert json_lines(f"{out}/reports/france_travail_contracts") == [
        {"contrat": "CDI", "count": 1}
    ]
    null_counts = json_lines(f"{out}/reports/france_travail_required_nulls")
    assert [row["field"] for row in null_counts if row["null_count"]] == ["titre"]

    assert standardizing.standardize_linkedin(spark, data, out).isEmpty()
    assert "No linkedin offer is usable" in caplog.text
    assert not Path(out, "exports/linkedin_standardized").exists()


def test_enrichment_writes_exports_and_reports(spark, data, out):
    def make_place(place_id, name, latitude, population=None, country="FR"):
        geo_fields = {
            "latitude": latitude,
            "longitude": 1.0,
            "population": population,
            "country": country,
        }
        return {"place_id": place_id, "place_name": name, **geo_fields}

    places = [
        make_place(1, "Saint", 1.0),
        make_place(2, "Saint-Denis", 2.0),
        make_place(3, "Lyon", 3.0),
        make_place(4, " LYON", -4.00005, population=1),
        make_place(5, "Lyon", float("nan"), population=9),
        make_place(6, "Lyon", 6.0, population=9, country="US"),
        make_place(7, " ", 7.0),
        make_place(8, NOT_SPECIFIED, 8.0),
    ]
    data.add("gazetteer", places * 2)
    latitude_by_city = {
        "93 - Saint-Denis": "2.0",
        "Saint-Malo": "1.0",
        "lyon (69)": "-4.0001",
        "(x)": "",
        NOT_SPECIFIED: "",
    }
    data.add(
        "bronze_offers",
        [
            make_bronze_record(i, board="france_travail", ville=city)
            for i, city in enumerate(latitude_by_city)
        ],
    )
    profiling.enrich_offers(spark, data, out)

    assert {
        row["ville"]: row["latitude"]
        for row in read_csv_rows(f"{out}/exports/enriched_offers")
    } == latitude_by_city
    assert {
        row["field"]: row["present_pct"]
        for row in json_lines(f"{out}/reports/enriched_missing")
    }["latitude"] == 60
    top_values = json_lines(f"{out}/reports/enriched_top_values")
    assert {row["value"] for row in top_values if row["facet"] == "skill"} == {
        "python",
        "sql",
    }


def test_snapshot_copies_preserve_file_contents_and_sort_order(spark, out):
    offers_df = spark.createDataFrame(
        [(run_timestamp(1 + n % 2), n * 7 % 500) for n in range(500)],
        "run_at timestamp, n int",
    )
    write_run_snapshots(
        offers_df, f"{out}/first", "json", ["n"], copies=[f"{out}/second"]
    )

    def read_part_files(name):
        return [
            (file.parent.name, file.read_text())
            for file in sorted(Path(out, name).rglob("part-*.json"))
        ]

    assert read_part_files("first") == read_part_files("second")
    assert [row["n"] for row in json_lines(f"{out}/second")] == [
        *range(0, 500, 2),
        *range(1, 500, 2),
    ]
