"""Integration tests for jobs that consume the output of upstream jobs."""

import json
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from offerlake.boards.builtin import ADZUNA, FRANCE_TRAVAIL
from offerlake.operators.learning.embeddings import MixedEncoders, term_count_encoder
from offerlake.plans import recommending, silver, vectors
from offerlake.plans.daily import daily_run
from offerlake.plans.serving import daily_recommendations
from offerlake.plans.snapshots import load_collected_snapshots
from offerlake.rules import Rules, ScreeningRules
from offerlake.sources.catalog import read_table
from tests.support import (
    LONG_TEXT,
    DataFolder,
    json_lines,
    collect_by_key,
    md5,
    make_offer,
    make_page,
    rows,
    run_timestamp,
    make_embedding,
)
from tests.test_storage import EDGE_CASE_STRINGS


def make_posting(title):
    return {"title": title, "description": LONG_TEXT, "redirect_url": title}


def term_frequency_vector(text):
    buckets = [
        int(md5(term)[:8], 16) % 384 for term in re.findall(r"\w\w+", text.lower())
    ]
    counts = np.bincount(buckets, minlength=384)
    return counts / (np.linalg.norm(counts) or 1)


def test_newly_collected_offers_are_recommended_by_both_matchers(
    spark, data, out, tmp_path
):
    later_page = make_page(
        -5,
        "adzuna",
        {"results": [make_posting("Cobol wizard C")]},
        run_at=run_timestamp(2),
    )
    earlier_pages = [
        make_page(i, "adzuna", {"results": [make_posting(f"Cobol wizard {c}")]})
        for i, c in [(-1, "A"), (16, "B")]
    ]
    data.add("board_pages", [later_page, *earlier_pages]).add("skill_terms", []).add(
        "offres_emploi", [make_offer("old")]
    )
    data.add(
        "candidate_profiles", [{"profile_id": 1, "titre": "cobol wizard", "top_k": 3}]
    )
    daily_run(spark, data, out, boards=[ADZUNA])
    vectors.refresh_embedding_store(spark, data, out, term_count_encoder)

    expected_titles = {
        rank: f"Cobol wizard {letter}" for rank, letter in enumerate("ABC", 1)
    }
    assert (
        collect_by_key(
            recommending.recommend_by_rules(spark, data, out), "rank", "titre"
        )
        == expected_titles
    )
    assert collect_by_key(
        recommending.recommend_semantic(spark, data, out), "titre", "rank"
    ).keys() == set(expected_titles.values())

    new_profiles = [
        {"profile_id": 7, "titre": "engineer", "top_k": 1},
        {"profile_id": 8},
    ]
    profiles_df = read_table(
        spark,
        DataFolder(tmp_path / "new").add("candidate_profiles", new_profiles),
        "candidate_profiles",
    )
    recommendations_df = daily_recommendations(
        spark, "nowhere", out, profiles=profiles_df, rebuild=False
    )
    assert recommendations_df.select(
        "profile_id", "matcher", "id", "is_new"
    ).collect() == [(7, "semantic", "old", False)]
    assert json_lines(f"{out}/reports/rejected_profiles") == [
        {"profile_id": 8, "status": "no_input"}
    ]


def test_mixed_encoder_store_is_reported_and_rejects_search_until_rebuilt(
    spark, data, out
):
    existing_vector = {
        "id": "a",
        "text_md5": md5(f"Data Engineer  {LONG_TEXT}"),
        "embedding": make_embedding(1),
    }
    data.add("offres_emploi", [make_offer("a"), make_offer("b", titre="Baker")]).add(
        "offer_vectors", [existing_vector]
    )
    data.add(
        "candidate_profiles",
        [
            {
                "profile_id": 1,
                "titre": "baker",
                "top_k": 1,
                "embedding": make_embedding(1),
            }
        ],
    )
    for action in ("added", "reused"):
        refreshed = collect_by_key(
            vectors.refresh_embedding_store(spark, data, out), "id", "action", "encoder"
        )
        assert refreshed == {"a": ("reused", "external"), "b": (action, "default")}
    assert len(json_lines(f"{out}/reports/vector_encoders")) == 2
    with pytest.raises(MixedEncoders, match="default, external"):
        recommending.recommend_semantic(spark, data, out)

    rebuilt = collect_by_key(
        vectors.refresh_embedding_store(spark, data, out, rebuild=True),
        "id",
        "action",
        "encoder",
    )
    assert rebuilt == {"a": ("rebuilt", "default"), "b": ("reused", "default")}
    assert collect_by_key(
        recommending.recommend_semantic(spark, data, out), "rank", "id"
    ) == {1: "b"}


def test_snapshots_preserve_text_and_empty_rerun_overwrites_previous_output(
    spark, data, out
):
    france_travail_postings = [
        {"id": str(i), "description": text} for i, text in enumerate(EDGE_CASE_STRINGS)
    ]
    data.add(
        "board_pages",
        [make_page(1, "adzuna", {"results": [make_posting("Data engineer\n")] * 2})],
    )
    data.add(
        "board_pages",
        [make_page(2, "france_travail", {"resultats": france_travail_postings})],
    ).add("skill_terms", [])
    # A deliberately corrupt file that was not written by a collector.
    DataFolder(out).add_file("snapshots/adzuna/stray.json", '{"id": "1"}\n{"id"')

    def load_snapshots(**options):
        loaded_df = load_collected_snapshots(
            spark, data, out, boards=[ADZUNA, FRANCE_TRAVAIL], **options
        )
        return rows(loaded_df.orderBy("board", "offer_no"))

    first_run = load_snapshots()
    assert [(row["outcome"], row["in_silver"]) for row in first_run[:2]] == [
        ("inserted", True),
        ("skipped", True),
    ]
    assert [row["description"] for row in first_run[2:]] == [
        (text or "")[:2000] or None for text in EDGE_CASE_STRINGS
    ]
    assert [row["file_path"] for row in json_lines(f"{out}/reports")] == [
        "adzuna/stray.json"
    ]
    assert Path(out, "offer_files/bronze/raw/adzuna/2026/04/01").is_dir()
    assert silver.read_offer_files(spark, out, json_lines=True).count() == len(
        first_run
    )

    second_run = load_snapshots(
        rules=Rules(screening=ScreeningRules(description_min_length=10_000))
    )
    assert Counter((row["board"], row["outcome"]) for row in second_run) == {
        ("france_travail", "skipped"): len(france_travail_postings)
    }
    assert json_lines(f"{out}/snapshots") == json_lines(f"{out}/offer_files") == []
