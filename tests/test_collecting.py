"""Test the collectors against a row-by-row reference implementation and verify their snapshots."""

import csv
import json
from collections import Counter
from pathlib import Path

import pytest

from offerlake.boards.builtin import FRANCE_TRAVAIL_CODES, LINKEDIN_CODES
from offerlake.boards.declaration import Board, constant_field, text
from offerlake.plans import collecting
from offerlake.rules import Rules, ScreeningRules
from offerlake.schema import OFFER_FIELDS, REQUIRED_FIELDS
from tests.support import (
    LONG_TEXT,
    NOT_SPECIFIED,
    DataFolder,
    assert_same_rows,
    json_lines,
    collect_by_key,
    md5,
    make_page,
    rows,
    run_timestamp,
    read_table_rows,
)

POSTINGS_KEY_BY_BOARD = {
    **dict.fromkeys(["adzuna", "findwork", "themuse"], "results"),
    **dict.fromkeys(["arbeitnow", "jsearch"], "data"),
    **dict.fromkeys(["remotive", "jobicy"], "jobs"),
    "france_travail": "resultats",
    "partner": "vacancies",
    "linkedin": "",
}


class RawJsonNumber(str):
    """A JSON number preserved as its source text."""


def parse_json(document):
    return json.loads(document, parse_int=RawJsonNumber, parse_float=RawJsonNumber)


class Posting:
    def __init__(self, value):
        self.value = value

    def raw(self, path):
        value = self.value
        for segment in filter(None, path.split(".")):
            if segment == "0":
                value = value[0] if isinstance(value, list) and value else None
            else:
                value = value.get(segment) if isinstance(value, dict) else None
        return value

    def __call__(self, path, default=""):
        return str(value) if isinstance(value := self.raw(path), str) else default

    def given(self, *paths):
        return [value for path in paths if (value := self(path, None)) is not None]

    def listed(self, path, *item_paths):
        items = value if isinstance(value := self.raw(path), list) else []
        return ", ".join(
            item_value
            for item in items
            for item_value in Posting(item).given(*(item_paths or [""]))
        )

    def range(self, separator, min_path, max_path, currency_path):
        return " ".join(
            [separator.join(self.given(min_path, max_path)), *self.given(currency_path)]
        )


def map_posting_fields(board, p):
    """Return a posting's values in ``OFFER_FIELDS`` order. A null id is later replaced with the content hash."""
    match board:
        case "adzuna":
            salary = (
                "–".join(
                    str(round(float(bound)))
                    for bound in p.given("salary_min", "salary_max")
                )
                + "€"
            )
            header = [
                p(path, NOT_SPECIFIED)
                for path in ("title", "company.display_name", "location.display_name")
            ]
            terms = [
                p("contract_type", NOT_SPECIFIED),
                salary if float(p("salary_min", "0")) else NOT_SPECIFIED,
                None,
                "",
            ]
            return [
                None,
                *header,
                None,
                *terms,
                p("description"),
                p("created")[:10],
                p("redirect_url"),
                board,
            ]
        case "france_travail":
            header = [
                p("intitule").strip().title(),
                p("entreprise.nom", NOT_SPECIFIED),
                p("lieuTravail.libelle", NOT_SPECIFIED),
            ]
            contract = FRANCE_TRAVAIL_CODES.get(p("typeContrat"), p("typeContrat"))
            terms = [
                contract,
                p("salaire.libelle", NOT_SPECIFIED),
                p("experienceLibelle", NOT_SPECIFIED),
                p.listed("competences", "libelle"),
            ]
            details = [
                p("description"),
                p("dateCreation")[:10],
                p("origineOffre.urlOrigine"),
                "France Travail",
            ]
            return [p("id"), *header, p("lieuTravail.codePostal"), *terms, *details]
        case "arbeitnow":
            header = [
                p("title").strip().title(),
                p("company_name", NOT_SPECIFIED),
                p("location", NOT_SPECIFIED),
            ]
            terms = [
                "Remote" if p.raw("remote") is True else "CDI",
                NOT_SPECIFIED,
                NOT_SPECIFIED,
                p.listed("tags") if p.raw("tags") else NOT_SPECIFIED,
            ]
            created = (
                NOT_SPECIFIED if p("created_at") in ("", "0") else p("created_at")[:10]
            )
            return [
                p("slug"),
                *header,
                "",
                *terms,
                p("description"),
                created,
                p("url"),
                "Arbeitnow",
            ]
        case "findwork":
            header = [
                p("role") or p("title") or NOT_SPECIFIED,
                p("company_name", NOT_SPECIFIED),
                p("location") or "Remote",
            ]
            terms = [
                "Remote" if p.raw("remote") is True else "N/A",
                NOT_SPECIFIED,
                None,
                p.listed("keywords", "", "name"),
            ]
            return [
                p("id") or None,
                *header,
                None,
                *terms,
                p("text"),
                p("date_posted")[:10],
                p("url"),
                board,
            ]
        case "themuse":
            header = [
                p("name", "N/A"),
                p("company.name", "N/A"),
                p("locations.0.name", "Remote"),
            ]
            details = [
                p("contents"),
                p("publication_date")[:10],
                p("refs.landing_page"),
                board,
            ]
            return [
                None,
                *header,
                None,
                "N/A",
                NOT_SPECIFIED,
                p("levels.0.name"),
                "",
                *details,
            ]
        case "linkedin":
            employer = p("company.name", p("company") or NOT_SPECIFIED)
            city = p("location.city", p("location") or NOT_SPECIFIED)
            salary_paths = ("salary.min", "salary.max")
            salary = (
                p.range(" - ", *salary_paths, "salary.currency")
                if p.given(*salary_paths)
                else NOT_SPECIFIED
            )
            contract = LINKEDIN_CODES.get(p("contract_type"), p("contract_type"))
            terms = [
                contract,
                salary,
                p("experience_level", NOT_SPECIFIED),
                p("skills", p.listed("skills")),
            ]
            details = [p("description"), p("created_at")[:10], p("url"), "LinkedIn"]
            return [
                p("id"),
                p("title").strip().title(),
                employer,
                city,
                "",
                *terms,
                *details,
            ]
        case "jsearch":
            header = [
                p("job_title").strip().title(),
                p("employer_name", NOT_SPECIFIED),
                p("job_city", NOT_SPECIFIED),
            ]
            terms = [
                (
                    "CDI"
                    if p.raw("job_is_remote") is True
                    else p("job_employment_type", NOT_SPECIFIED)
                ),
                " - ".join(p.given("job_min_salary", "job_max_salary")),
                p(
                    "job_required_experience.required_experience_in_months",
                    NOT_SPECIFIED,
                ),
                p.listed("job_required_skills"),
            ]
            details = [
                p("job_description"),
                p("job_posted_at_datetime_utc")[:10],
                p("job_apply_link"),
                "JSearch/Indeed",
            ]
            return [p("job_id"), *header, "", *terms, *details]
        case "remotive":
            header = [
                p("title", "N/A"),
                p("company_name", "N/A"),
                p("candidate_required_location", "Remote"),
            ]
            terms = [
                p("job_type", "N/A"),
                p("salary") or NOT_SPECIFIED,
                None,
                p.listed("tags"),
            ]
            return [
                None,
                *header,
                None,
                *terms,
                p("description"),
                p("publication_date")[:10],
                p("url"),
                board,
            ]
        case "jobicy":
            header = [
                p("jobTitle", "N/A"),
                p("companyName", "N/A"),
                p("jobGeo", "Remote"),
            ]
            salary = (
                p.range("–", "salaryMin", "salaryMax", "salaryCurrency")
                if float(p("salaryMin", "0"))
                else NOT_SPECIFIED
            )
            terms = [p.listed("jobType"), salary, None, p.listed("jobIndustry")]
            return [
                None,
                *header,
                None,
                *terms,
                p("jobExcerpt"),
                p("pubDate")[:10],
                p("url"),
                board,
            ]
    header = [
        p("headline", NOT_SPECIFIED),
        p("employer.label", NOT_SPECIFIED),
        p("site.town", NOT_SPECIFIED),
        p("site.zip", None),
    ]
    details = [p("summary"), p("posted", None) and p("posted")[:10], p("link"), board]
    return [
        p("ref") or None,
        *header,
        p("terms", None),
        None,
        None,
        p.listed("stack"),
        *details,
    ]


def verdict(board, title, description):
    def contains_any(keywords, search_text=f"{title} {description}"):
        return any(keyword in search_text.lower() for keyword in keywords.split("|"))

    on_topic = contains_any(
        "data|analyst|scientist|engineer|ml|ai|machine learning", title
    )
    conditions = {
        "kept": board == "france_travail",
        "off_topic": board == "jobicy" and not on_topic,
        "too_short": len(description) < 50,
        "negative": contains_any("stage non rémunéré|arnaque|spam|formation payante"),
        "no_tech": not contains_any("python|sql|data|cloud|dev|engineer|analyste"),
    }
    return next((name for name, applies in conditions.items() if applies), "kept")


def read_all_postings(data_dir):
    pages = {row["page_id"]: row for row in read_table_rows(data_dir, "board_pages")}
    for _, row in sorted(pages.items()):
        try:
            elements = Posting(parse_json(row["payload"])).raw(
                POSTINGS_KEY_BY_BOARD[row["board"]]
            )
        except (ValueError, TypeError, KeyError):
            continue
        if row["http_status"] in range(200, 300) and isinstance(elements, list):
            for position, element in enumerate(elements):
                if isinstance(element, dict):
                    values = dict(
                        zip(
                            OFFER_FIELDS,
                            map_posting_fields(row["board"], Posting(element)),
                            strict=True,
                        )
                    )
                    screening_verdict = verdict(
                        row["board"], values["titre"], values["description"]
                    )
                    yield {
                        **row,
                        **values,
                        "position": position,
                        "posting": element,
                        "verdict": screening_verdict,
                    }


def expected_offers(postings, board):
    seen = set()
    for row in (row for row in postings if row["board"] == board):
        if board not in ("adzuna", "themuse", "remotive", "jobicy", "partner"):
            if (row["run_at"], row["id"]) in seen:
                continue
            if row["verdict"] == "kept" or board == "findwork":
                seen.add((row["run_at"], row["id"]))
        if row["verdict"] == "kept":
            offer = {
                name: row[name]
                for name in ("page_id", "position", "run_at", *OFFER_FIELDS)
            }
            if offer["id"] is None:
                offer["id"] = md5(
                    row["titre"] + row["entreprise"] + row["ville"] + board
                )
            if board in ("arbeitnow", "linkedin"):
                offer["competences_extraites"] = row["competences"]
            yield offer | {
                "description": row["description"][
                    : 2000 if board == "france_travail" else 500
                ]
            }


@pytest.fixture(scope="module")
def postings(sample):
    return list(read_all_postings(sample))


def pick(records, *columns):
    return [{name: row[name] for name in columns} for row in records]


def test_explode_pages(spark, sample, postings):
    actual = rows(collecting.explode_pages(spark, sample))
    parsed = [row | {"posting": parse_json(row["posting"])} for row in actual]
    assert_same_rows(
        parsed, pick(postings, "page_id", "position", "board", "run_at", "posting")
    )


def test_screen_postings(spark, sample, postings):
    expected = pick(postings, "page_id", "position", "board", "verdict")
    assert_same_rows(collecting.screen_postings(spark, sample), expected)


@pytest.mark.parametrize("board", POSTINGS_KEY_BY_BOARD)
def test_collect(spark, sample, postings, board):
    job = getattr(
        collecting, "collect_custom_board" if board == "partner" else f"collect_{board}"
    )
    assert_same_rows(job(spark, sample), list(expected_offers(postings, board)))


def test_audit_pages_counts_match_postings(spark, sample, postings):
    posting_counts = {
        (row["run_at"], row["board"]): row["postings"]
        for row in rows(collecting.audit_pages(spark, sample))
    }
    assert +Counter(posting_counts) == Counter(
        (row["run_at"], row["board"]) for row in postings
    )


def test_invalid_pages_are_counted_and_skipped(spark, data):
    valid_page = make_page(1, "remotive", {"jobs": ["stray", {}, None, {"title": "x"}]})
    invalid_pages = [
        make_page(2, "remotive", {"jobs": [{}]}, http_status=429),
        make_page(3, "remotive", None, http_status=None),
        make_page(4, "remotive", '{"jobs": [{}, {"title": "cut o'),
        make_page(5, "remotive", {"jobs": {"0": {}}}),
        make_page(6, "unheard_of", {"jobs": [{}]}),
    ]
    data.add("board_pages", [valid_page, valid_page, *invalid_pages])
    assert collect_by_key(
        collecting.explode_pages(spark, data), "position", "posting"
    ) == {1: "{}", 3: '{"title":"x"}'}
    audit_counts = collect_by_key(
        collecting.audit_pages(spark, data),
        "board",
        "pages",
        "failed",
        "unreadable",
        "postings",
    )
    assert audit_counts == {"remotive": (5, 2, 1, 2)}


def test_only_findwork_deduplicates_before_screening(spark, data):
    duplicates = [
        {"id": 7, "slug": "7", "text": body, "description": body}
        for body in ("too short", LONG_TEXT)
    ]
    data.add(
        "board_pages",
        [
            make_page(1, "findwork", {"results": duplicates}),
            make_page(2, "arbeitnow", {"data": duplicates}),
        ],
    )
    assert collecting.collect_findwork(spark, data).isEmpty()
    assert collect_by_key(
        collecting.collect_arbeitnow(spark, data), "id", "position"
    ) == {"7": 1}


def test_screening_uses_full_description_and_configured_rules(spark, data):
    data.add(
        "board_pages",
        [
            make_page(
                1, "remotive", {"jobs": [{"description": LONG_TEXT * 20 + "ARNAQUE"}]}
            )
        ],
    )
    assert collecting.screen_postings(spark, data).first().verdict == "negative"
    custom_rules = Rules(
        screening=ScreeningRules(
            negative_keywords=(), required_tech_keywords=("cobol",)
        )
    )
    assert (
        collecting.screen_postings(spark, data, custom_rules).first().verdict
        == "no_tech"
    )


def test_rerun_overwrites_only_its_own_snapshot_partition(spark, data, out, tmp_path):
    def make_adzuna_page(day, title, salary):
        posting = {"title": title, "description": LONG_TEXT, "salary_min": salary}
        return make_page(
            day, "adzuna", {"results": [posting]}, run_at=run_timestamp(day)
        )

    collecting.collect_adzuna(
        spark,
        data.add(
            "board_pages",
            [make_adzuna_page(1, "one", 44000.5), make_adzuna_page(2, "two", 0)],
        ),
        out,
    )
    rerun_data = DataFolder(tmp_path / "again").add(
        "board_pages", [make_adzuna_page(2, "redone", 44001.5)]
    )
    collecting.collect_adzuna(spark, rerun_data, out)

    first, second = json_lines(f"{out}/snapshots/adzuna")
    assert [(row["titre"], row["salaire"]) for row in (first, second)] == [
        ("one", "44000€"),
        ("redone", "44002€"),
    ]
    assert (first["code_postal"], first["scraped_at"]) == (
        None,
        "2026-04-01T08:00:00+00:00",
    )


def test_csv_snapshots_have_a_header(spark, data, out):
    data.add(
        "board_pages",
        [
            make_page(
                1,
                "france_travail",
                {"resultats": [{"id": "A", "description": 'a,\n"b"'}]},
            )
        ],
    )
    collecting.collect_france_travail(spark, data, out)
    (file,) = Path(out, "snapshots/france_travail/run=20260401_080000").glob("*.csv")
    with file.open(newline="", encoding="utf-8") as lines:
        assert pick(csv.DictReader(lines), "id", "description") == [
            {"id": "A", "description": 'a,\n"b"'}
        ]


def test_custom_board_applies_screening_and_generates_ids(spark, data):
    fields = {name: constant_field("x") for name in REQUIRED_FIELDS} | {
        "description": text("body.text")
    }
    board = Board("campus", "$.page.items", "body struct<text: string>", fields)
    data.add(
        "board_pages",
        [
            make_page(
                1, "campus", {"page": {"items": [{}, {"body": {"text": LONG_TEXT}}]}}
            )
        ],
    )
    assert collect_by_key(
        collecting.collect_board(spark, data, board), "position", "id"
    ) == {1: md5("xxxx")}


@pytest.mark.parametrize("lacking", REQUIRED_FIELDS)
def test_board_rejects_field_map_missing_required_field(lacking):
    with pytest.raises(ValueError, match=lacking):
        Board(
            "campus",
            "$",
            "a string",
            {name: text("a") for name in REQUIRED_FIELDS if name != lacking},
        )
