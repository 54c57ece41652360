"""Hand-computed test cases for nulls, ties and boundary values in jobs otherwise validated against reference SQL."""

import math
from datetime import UTC, date, datetime

import pytest

from offerlake.plans import gold, recommending, silver, standardizing, vectors
from tests.support import (
    NOT_SPECIFIED,
    md5,
    make_offer,
    make_bronze_record,
    rows,
    run_timestamp,
    make_embedding,
)

SKILLS = [
    {"term_id": term_id, "term_list": "hard_skills", "term": term}
    for term_id, term in enumerate(["SQL", "Go"])
]


def table(df, *columns):
    return [tuple(row.values()) for row in rows(df.select(*columns).orderBy(*columns))]


def test_rejected_record_is_counted_under_first_failed_check(spark, data):
    missing_fields = [{"url": None, "description": "short"}, {"ville": " "}]
    short_descriptions = [{"description": "é" * 49, "titre": "x"}]
    valid = [{"description": "😀" * 50, "titre": "x" * 10, "ville": NOT_SPECIFIED}]
    cases = (
        missing_fields
        + short_descriptions
        + [{"titre": "x" * 9}, {"titre": "x" * 201}] * 6
        + valid
    )
    data.add(
        "bronze_offers",
        [make_bronze_record(i, **overrides) for i, overrides in enumerate(cases)],
    )
    assert silver.audit_silver_pass_rate(spark, data).collect() == [
        ("adzuna", 16, 2, 1, 12, 1, 6.3)
    ]


def test_dedup_by_id_matches_exactly_and_groups_null_ids(spark, data):
    ids = {7: "a", 2: "a", 3: "A", 4: "a ", 6: None, 5: None}
    data.add(
        "bronze_offers",
        [
            make_bronze_record(i, id=id, salaire=None if i == 2 else f"{i}k")
            for i, id in ids.items()
        ],
    )
    actual = table(
        standardizing.dedup_by_id(spark, data), "record_id", "id", "salaire", "copies"
    )
    assert actual == [
        (2, "a", None, 2),
        (3, "A", "3k", 1),
        (4, "a ", "4k", 1),
        (5, None, "5k", 2),
    ]


def test_dedup_by_content_groups_nulls_separately_from_empty_strings(spark, data):
    duplicates = [
        make_bronze_record(3, entreprise=None),
        make_bronze_record(1, entreprise=None, id=None, board="jobicy"),
    ]
    unique_records = [
        make_bronze_record(4, entreprise=""),
        make_bronze_record(5, entreprise=NOT_SPECIFIED),
        make_bronze_record(6, entreprise=None, ville="paris"),
    ]
    data.add(
        "bronze_offers",
        [*duplicates, make_bronze_record(2, entreprise=None, id="o3"), *unique_records],
    )
    actual = table(
        standardizing.dedup_by_content(spark, data),
        "record_id",
        "id",
        "copies",
        "distinct_ids",
        "boards",
    )
    assert actual == [
        (1, None, 3, 1, 2),
        (4, "o4", 1, 1, 1),
        (5, "o5", 1, 1, 1),
        (6, "o6", 1, 1, 1),
    ]


def test_dedup_by_content_counts_duplicates_without_expand_in_plan(spark, data, capsys):
    boards = ["adzuna", "jobicy", None]
    reposts = [
        make_bronze_record(i, id=f"r{i % 40}" if i else None, board=boards[i % 3])
        for i in range(200)
    ]
    null_record = make_bronze_record(
        200, **dict.fromkeys(["id", "board", "titre", "entreprise", "ville", "url"])
    )
    data.add("bronze_offers", [*reposts[100:], null_record]).add(
        "bronze_offers", [*reposts[:100], reposts[0], null_record]
    )
    deduplicated_df = standardizing.dedup_by_content(spark, data)
    count_columns = ("copies", "distinct_ids", "boards")
    expected = [(0, None, "adzuna", 201, 40, 2), (200, None, None, 2, 0, 0)]
    assert (
        table(deduplicated_df, "record_id", "id", "board", *count_columns) == expected
    )
    assert deduplicated_df.select(*count_columns).dtypes == [
        (name, "bigint") for name in count_columns
    ]

    deduplicated_df.explain()
    assert "Expand" not in capsys.readouterr().out


def test_dedup_by_content_handles_empty_table(spark, data):
    assert (
        standardizing.dedup_by_content(spark, data.add("bronze_offers", [])).collect()
        == []
    )


def test_arbeitnow_offers_are_cleaned_before_validation_and_deduplication(spark, data):
    markup = "<p>a<b>b</b> &amp;\n " + "c" * 41 + " </p>"
    cases = [
        {"description": markup.replace("cc", "c", 1), "ville": "Bad Tölz"},
        {
            "description": markup,
            "ville": " bad TÖLZ ,germany, EU",
            "contrat": "Unbefristet",
            "code_postal": "6120",
        },
        {"ville": "Bad Tölz"},
        {"ville": "Au, France"},
        {"url": ""},
        {"entreprise": "nan", "ville": "Ulm"},
    ]
    data.add(
        "bronze_offers",
        [
            make_bronze_record(i, board="arbeitnow", **overrides)
            for i, overrides in enumerate(cases)
        ],
    )
    first, second = rows(
        standardizing.standardize_arbeitnow(spark, data).orderBy("record_id")
    )
    assert (first["record_id"], first["description"]) == (1, "ab &amp; " + "c" * 41)
    assert (first["ville"], first["contrat"], first["code_postal"]) == (
        "Bad Tölz",
        "CDI",
        "06120",
    )
    assert (second["entreprise"], second["id"]) == (
        None,
        md5("Data EngineerNoneUlmarbeitnow"),
    )


def test_weeks_start_on_monday_and_count_each_id_once(spark, data):
    def make_record(record_id, id, day, skills):
        return make_bronze_record(
            record_id,
            id=id,
            run_at=datetime(2026, 4, day, 23, 59, tzinfo=UTC),
            description=skills.ljust(50),
        )

    cases = [("a", 5, "SQL"), ("b", 5, "none"), ("a", 6, "Go")]
    cases += [("c", 6, "SQL Go"), (None, 6, "Go"), ("d", 20, "Go")]
    data.add("skill_terms", SKILLS).add(
        "bronze_offers", [make_record(i, *values) for i, values in enumerate(cases)]
    )
    assert table(
        gold.weekly_skill_demand(spark, data),
        "week_start",
        "skill",
        "offers",
        "share",
        "offers_change",
    ) == [
        (date(2026, 3, 30), "SQL", 1, 0.5, None),
        (date(2026, 4, 6), "Go", 1, 1.0, 1),
        (date(2026, 4, 6), "SQL", 1, 1.0, 0),
        (date(2026, 4, 20), "Go", 1, 1.0, None),
    ]


def test_salary_benchmarks_include_null_ids_in_average_but_not_count(spark, data):
    valid_fields = {"contrat": "CDI", "code_postal": "75001", "salaire": "40k-90k"}
    cases = [{}, {"salaire": "50k", "id": None}, {"code_postal": "69001", "id": None}]
    cases += [{"salaire": NOT_SPECIFIED}, {"contrat": None}, {"code_postal": "01000"}]
    data.add(
        "bronze_offers",
        [
            make_bronze_record(i, **valid_fields | overrides)
            for i, overrides in enumerate(cases)
        ],
    )
    actual = table(
        gold.gold_salary_benchmarks(spark, data), "region", "avg_salary", "offer_count"
    )
    assert actual == [("Auvergne-Rhône-Alpes", 40000, 0), ("Île-de-France", 45000, 1)]


def test_completeness_counts_sentinels_and_empty_lists_as_present(spark, data):
    # Both rows have 7 populated input fields plus a cleaned city, skill list, source and timestamp. The second has two more.
    sparse_record = make_bronze_record(
        1,
        description="é" * 50,
        experience="N/A",
        competences="",
        date_publication="nan",
    )
    sentinel_record = make_bronze_record(
        2,
        description="x" * 51,
        experience=NOT_SPECIFIED,
        competences=" ",
        board="jobicy",
        run_at=run_timestamp(3),
    )
    data.add("skill_terms", SKILLS).add(
        "bronze_offers",
        [
            sparse_record,
            sentinel_record,
            make_bronze_record(3, titre="x", run_at=run_timestamp(9)),
        ],
    )
    (metrics,) = rows(gold.gold_market_health(spark, data))
    assert list(metrics.values()) == [2, (11 + 13) / 48, 50.5, 2, run_timestamp(3)]


def test_text_scores_are_tf_idf_cosine_similarities(spark, data):
    titles = {"b": "Data data go", "a": "go, DATA data", "c": "go x", "d": "chef"}
    data.add(
        "offres_emploi",
        [make_offer(id, titre=title, description=None) for id, title in titles.items()],
    )
    data.add(
        "candidate_profiles", [{"profile_id": 1, "profile_text": "data x unheard"}]
    )
    data_weight = 2 * (1 + math.log(5 / 3))
    go_weight = 1 + math.log(5 / 4)
    expected_score = pytest.approx(data_weight / math.hypot(data_weight, go_weight))
    actual = table(recommending.recommend_by_text(spark, data), "rank", "id", "score")
    assert actual == [(1, "a", expected_score), (2, "b", expected_score)]


def test_similarity_stats_count_zero_vectors_and_return_null_for_missing_third_score(
    spark, data
):
    embeddings = [make_embedding(3, 4), make_embedding(), None, [1.0]]
    data.add(
        "offer_vectors",
        [{"id": str(i), "embedding": values} for i, values in enumerate(embeddings)],
    )
    data.add(
        "candidate_profiles",
        [{"profile_id": 1, "embedding": make_embedding(-2)}, {"profile_id": 2}],
    )
    assert vectors.similarity_stats(spark, data).collect() == [
        (1, 2, 384, pytest.approx(-0.3), 0.0, -0.6, None)
    ]
