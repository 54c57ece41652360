"""Successive loads and the downstream jobs that read their output."""

import json
from collections import Counter
from datetime import date

import duckdb
import numpy as np
import pyarrow as pa

from offerlake.boards.builtin import ADZUNA
from offerlake.plans import recommending, reporting, vectors
from offerlake.plans.daily import daily_run
from offerlake.plans.silver import get_silver_table
from tests.support import (
    assert_same_rows,
    json_lines,
    collect_by_key,
    rows,
    run_timestamp,
    read_table_rows,
)
from tests.test_connected_jobs import term_frequency_vector
from tests.test_files import columns, simulate_load


def read_sorted_offer_files(data_dir: str) -> list[dict]:
    return sorted(
        read_table_rows(data_dir, "offer_files"), key=lambda file: file["file_path"]
    )


def test_each_mart_load_matches_silver_as_of_load_date(spark, sample, out, tmp_path):
    full_run_dir = str(tmp_path / "whole")
    daily_run(spark, sample, full_run_dir)
    silver, (first_date, second_date) = (
        rows(get_silver_table(spark, full_run_dir).read()),
        reporting.MART_LOAD_DATES,
    )
    passed_runs = [
        row["run_at"][:19]
        for row in json_lines(f"{full_run_dir}/quality_reports")
        if not row["halted"]
    ]
    cutoff = max(run_at for run_at in passed_runs if run_at[:10] <= str(first_date))
    locations = {
        (row["ville_clean"], row["code_postal_clean"], row["region"]) for row in silver
    }
    city_counts = Counter(location[0] for location in locations if None not in location)

    def make_fact(row: dict, day: date) -> dict:
        passthrough_columns = (
            "page_id",
            "position",
            "titre",
            "entreprise",
            "salaire_min",
            "salaire_max",
            "skills_detected",
            "source",
        )
        contract = row["contrat_normalized"]
        city = row["ville_clean"]
        counts = {
            "source_rows": 1,
            "contract_rows": int(contract is not None),
            "city_rows": city_counts[city],
        }
        date_fields = {"date": day, "annee": 2026, "mois": day.month, "trimestre": "Q2"}
        return (
            {name: row[name] for name in passthrough_columns}
            | {"type_contrat": contract, "ville": city}
            | counts
            | date_fields
        )

    first_load = [
        make_fact(row, first_date)
        for row in silver
        if row["_processed_at"].isoformat()[:19] <= cutoff
    ]
    assert 0 < len(first_load) < len(silver)
    assert_same_rows(
        reporting.daily_mart(spark, sample, out),
        first_load + [make_fact(row, second_date) for row in silver],
    )


def test_live_vector_store_scores_match_brute_force_cosine_similarity(
    spark, sample, out
):
    table, _ = simulate_load(sample, read_sorted_offer_files(sample))
    query_texts = collect_by_key(
        recommending.validate_profiles(spark, sample).filter("status = 'valid'"),
        "profile_id",
        "query_text",
    )
    expected = []
    for stage, offers in [
        ("before", [row for row in table if row["origin"] == "stored"]),
        ("after", table),
    ]:
        texts = (
            " ".join(
                row.get(name) or "" for name in ("titre", "competences", "description")
            )
            for row in offers
        )
        unit_vectors = np.array([term_frequency_vector(text) for text in texts])
        for probe, text in {"default": vectors.DEFAULT_PROBE, **query_texts}.items():
            scores = np.sort(unit_vectors @ term_frequency_vector(text))[::-1].tolist()
            stats = {
                "vector_count": len(offers),
                "dimensions": 384,
                "mean_score": sum(scores) / len(scores),
            }
            top_scores = dict(zip(("max_score", "second_score", "third_score"), scores))
            expected.append(
                {"stage": stage, "probe": str(probe), **stats, **top_scores}
            )
    assert_same_rows(vectors.probe_live_vector_store(spark, sample, out), expected)

    empty_query_df = spark.createDataFrame(
        [("nothing", "")], "probe string, query_text string"
    )
    assert vectors.probe_with_texts(empty_query_df, out).collect() == [
        ("nothing", len(table), 384, 0, 0, 0, 0)
    ]
