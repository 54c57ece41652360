"""Test join-based matching of vocabularies and search terms against brute-force search and list-based matching."""

import random
import re

import pytest
from pyspark.sql import functions as F

from offerlake.operators.dictionary import with_matched_terms
from offerlake.operators.matching.by_rules import match_by_rules
from offerlake.operators.search import overlap
from offerlake.plans import gold, resumes, silver, vectors
from offerlake.runtime import BROADCAST_BYTES, TILE_ROWS
from offerlake.streaming.bronze import stream_silver
from tests.support import assert_same_rows, collect_by_key, rows

TEXT_FRAGMENTS = ["a", "B", "é", "c++", ".", " ", "  ", "\n", "_", "7", "😀", "net"]


@pytest.mark.parametrize("whole_words, broadcast_bytes", [(True, 0), (False, 1 << 20)])
def test_term_join_matches_per_term_regex_search(
    spark, setting, whole_words, broadcast_bytes
):
    setting(BROADCAST_BYTES.key, broadcast_bytes)
    rng = random.Random(9)
    random_terms = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 5))) for _ in range(600)
    ]
    terms = list(
        {term.lower(): term for term in [*random_terms, "a " * 300 + "a"]}.values()
    )
    texts = [
        None,
        "",
        "A " * 2000,
        *["net.a"] * 50,
        *("".join(rng.choices(TEXT_FRAGMENTS, k=30)) for _ in range(200)),
    ]
    pattern = r"(?<!\w){}(?!\w)" if whole_words else "{}"
    matchers = {
        term: re.compile(pattern.format(re.escape(term.lower()))).search
        for term in terms
    }
    expected = {
        i: [term for term in terms if matchers[term]((text or "").lower())]
        for i, text in enumerate(texts)
    }

    texts_df = spark.createDataFrame(list(enumerate(texts)), "key int, text string")
    for vocabulary in (
        terms,
        spark.createDataFrame(list(enumerate(terms)), "order int, term string"),
    ):
        assert (
            collect_by_key(
                with_matched_terms(texts_df, "found", "text", vocabulary, whole_words),
                "key",
                "found",
            )
            == expected
        )


@pytest.mark.parametrize(
    "job",
    [
        silver.silver_from_landing_files,
        stream_silver,
        gold.weekly_skill_demand,
        resumes.parse_resumes,
        resumes.skill_supply_demand,
        vectors.categorize_offers,
    ],
    ids=lambda job: job.__name__,
)
def test_job_output_is_unchanged_when_vocabulary_exceeds_broadcast_threshold(
    spark, sample, setting, job
):
    expected = rows(job(spark, sample))
    setting(BROADCAST_BYTES.key, 20_000)
    assert_same_rows(job(spark, sample), expected)


def test_matching_many_profiles_prunes_most_offers_and_returns_exact_top_k(
    spark, setting, monkeypatch
):
    setting(TILE_ROWS.key, 50)
    monkeypatch.setattr(overlap, "ORDERED_MEMBERS", 20)
    monkeypatch.setattr(overlap, "DISTINCT_LENGTHS", 4)
    rng = random.Random(10)
    skills = [f"s{i}." for i in range(80)]
    candidate_pair_counts = []

    def sample_skills(count: int) -> list[str]:
        return rng.choices(skills, [1 / rank for rank in range(1, 81)], k=count)

    def filter_and_count_pairs(probes, offers, original_filter=overlap._filtered):
        probes, offers = original_filter(probes, offers)
        candidate_pair_counts.append(
            probes.select(F.explode("cells").alias("cell")).join(offers, "cell").count()
        )
        return probes, offers

    offers = [
        (record_id, "".join(sample_skills(6)), rng.choice(["CDI", "CDI ", None]))
        for record_id in range(3000)
    ]
    profiles = [
        (profile_id, 3, None, sample_skills(5), rng.choice(["CDI", "CD", ""]), None)
        for profile_id in range(120)
    ]
    expected = []
    for profile_id, top_k, _, profile_skills, contract, _ in profiles:
        scored = sorted(
            (
                -sum(skill in text for skill in profile_skills)
                - 2 * (offer_contract == contract),
                i,
            )
            for i, text, offer_contract in offers
        )
        expected += [
            (profile_id, rank, i, -score)
            for rank, (score, i) in enumerate(scored[:top_k], 1)
        ]

    monkeypatch.setattr(overlap, "_filtered", filter_and_count_pairs)
    profile_schema = "profile_id int, top_k int, titre string, competences array<string>, contrat string, ville string"
    offers_df = spark.createDataFrame(
        offers, "record_id int, description string, contrat string"
    )
    matches_df = match_by_rules(
        spark.createDataFrame(profiles, profile_schema), offers_df, details=()
    )
    assert (
        sorted(matches_df.select("profile_id", "rank", "record_id", "score").collect())
        == expected
    )
    assert candidate_pair_counts[0] < 0.2 * len(profiles) * len(offers)
