"""End-to-end tests for the daily job."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from offerlake.boards.builtin import ADZUNA, REMOTIVE
from offerlake.plans import daily
from offerlake.plans.daily import daily_run
from offerlake.rules import Rules, ScreeningRules
from tests.support import (
    LONG_TEXT,
    json_lines,
    collect_by_key,
    make_offer,
    make_page,
    run_timestamp,
    read_table_rows,
)
from tests.test_collecting import (
    POSTINGS_KEY_BY_BOARD,
    read_all_postings,
    expected_offers,
)

BOARDS = (ADZUNA, REMOTIVE)
EXPECTED_FINAL_ROW_COUNTS = {
    "bronze": 5,
    "quality_reports": 4,
    "offres_emploi": 4,
    "silver": 4,
    "gold_daily_volume": 4,
    "gold_salary_benchmarks": 0,
    "gold_skill_demand": 1,
    "gold_regional_distribution": 0,
    "gold_market_health": 1,
    "dim_date": 1,
    "dim_ville": 4,
    "dim_contrat": 3,
    "dim_source": 3,
    "fact_offres": 4,
}


@pytest.fixture
def week(data):
    """Input data for four daily runs, of which only the second passes the quality gate."""

    def make_postings(*titles):
        return [
            {
                "title": f"Data engineer {t}",
                "description": LONG_TEXT,
                "url": t,
                "redirect_url": t,
            }
            for t in titles
        ]

    pages = [
        make_page(1, "remotive", {"jobs": make_postings("a")}, run_at=run_timestamp(1)),
        make_page(
            2,
            "adzuna",
            {"results": make_postings("b", "b", "c")},
            run_at=run_timestamp(2),
        ),
        make_page(3, "remotive", {"jobs": make_postings("d")}, run_at=run_timestamp(3)),
        make_page(4, "adzuna", None, run_at=run_timestamp(4), http_status=502),
    ]
    data.add("skill_terms", [{"term_id": 1, "term_list": "hard_skills", "term": "SQL"}])
    return data.add("board_pages", pages).add("offres_emploi", [make_offer("stored")])


def counts(*args, **kwargs):
    return collect_by_key(daily_run(*args, **kwargs), "table_name", "row_count")


def test_sample_data_produces_expected_row_counts(spark, sample):
    postings = list(read_all_postings(sample))
    offers = [
        offer
        for board in POSTINGS_KEY_BY_BOARD.keys() - {"partner"}
        for offer in expected_offers(postings, board)
    ]
    passing_run_times = [
        row["run_at"] for row in offers if row["source"] in ("adzuna", "France Travail")
    ]
    released_offers = [
        row
        for row in offers
        if passing_run_times and row["run_at"] <= max(passing_run_times)
    ]
    ids = {row["id"] for row in read_table_rows(sample, "offres_emploi")} | {
        r["id"] for r in released_offers if r["id"] and r["titre"]
    }
    complete_offers = [
        row
        for row in released_offers
        if all(row[name].strip() for name in ("titre", "ville", "url", "description"))
    ]

    row_counts = counts(spark, sample)
    assert row_counts.keys() == EXPECTED_FINAL_ROW_COUNTS.keys()
    assert row_counts["bronze"] == len(offers)
    assert row_counts["quality_reports"] == len(
        {row["run_at"] for row in read_table_rows(sample, "board_pages")}
    )
    assert row_counts["offres_emploi"] == row_counts["fact_offres"] == len(ids)
    assert row_counts["silver"] == sum(
        len(row["description"]) >= 50 and 10 <= len(row["titre"]) <= 200
        for row in complete_offers
    )


def test_run_failing_quality_gate_is_deferred_until_later_run_passes(spark, week, out):
    first_counts = counts(spark, week, out, run_dates=[date(2026, 4, 1)], boards=BOARDS)
    assert [
        first_counts[name]
        for name in ("bronze", "quality_reports", "offres_emploi", "silver")
    ] == [1, 1, 1, 0]
    assert (
        counts(
            spark,
            week,
            out,
            run_dates=[date(2026, 4, day) for day in (2, 3, 4)],
            boards=BOARDS,
        )
        == EXPECTED_FINAL_ROW_COUNTS
    )


def test_restart_does_not_lose_or_duplicate_rows(spark, week, out, monkeypatch):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(daily, "update_warehouse", interrupt)
        patch.setattr(daily, "update_gold", interrupt)
        daily_run(spark, week, out, boards=BOARDS)
    assert counts(spark, week, out, boards=BOARDS) == EXPECTED_FINAL_ROW_COUNTS
    assert counts(spark, week, out, boards=BOARDS) == EXPECTED_FINAL_ROW_COUNTS


def test_failing_board_does_not_block_other_boards(spark, week, out):
    failing_board = replace(
        REMOTIVE,
        fields={
            **REMOTIVE.fields,
            "url": lambda posting: F.raise_error(posting["url"]),
        },
    )
    assert counts(spark, week, out, boards=[failing_board, ADZUNA])["bronze"] == 3
    assert {
        report["sources"]["remotive"]["status"]
        for report in json_lines(f"{out}/quality_reports")
    } == {"ZERO"}


def test_board_failure_on_rerun_is_reported_and_preserves_ingested_data(
    spark, week, out
):
    failing_board = replace(
        ADZUNA,
        fields={
            **ADZUNA.fields,
            "url": lambda posting: F.raise_error(posting["title"]),
        },
    )
    daily_run(spark, week, out, boards=BOARDS)
    assert (
        counts(spark, week, out, boards=[failing_board, REMOTIVE])
        == EXPECTED_FINAL_ROW_COUNTS
    )
    report = json_lines(f"{out}/quality_reports")[1]
    assert (report["failed_boards"], report["sources"]["adzuna"]["count"]) == (
        ["adzuna"],
        3,
    )


def test_processed_bronze_is_not_reread_unless_its_date_is_reingested(spark, week, out):
    daily_run(
        spark, week, out, run_dates=[date(2026, 4, 1), date(2026, 4, 2)], boards=BOARDS
    )
    for file in Path(out, "bronze").rglob("part-*"):
        file.write_bytes(b"deliberately destroyed")
    assert (
        counts(
            spark,
            week,
            out,
            run_dates=[date(2026, 4, 3), date(2026, 4, 4)],
            boards=BOARDS,
        )
        == EXPECTED_FINAL_ROW_COUNTS
    )

    strict_rules = Rules(screening=ScreeningRules(description_min_length=10_000))
    rerun_counts = counts(spark, week, out, strict_rules, [date(2026, 4, 1)], BOARDS)
    assert [rerun_counts[name] for name in ("bronze", "silver", "offres_emploi")] == [
        4,
        3,
        4,
    ]
