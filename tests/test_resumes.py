"""Resume text extraction, parsing and offer ranking. All resumes here are synthetic."""

import io
import re
import zipfile
import zlib

import pytest

from offerlake.operators.resumes import to_profiles
from offerlake.plans import recommending, resumes
from offerlake.plans.cleaning_sql import SKILL_VOCABULARY
from offerlake.plans.silver_sql import PASSING_RECORDS
from offerlake.runtime import BROADCAST_BYTES, MAX_DECOMPRESSED_BYTES, TILE_ROWS
from offerlake.sources.documents import docx_text, simple_pdf_text
from tests.support import (
    assert_same_rows,
    json_lines,
    collect_by_key,
    make_bronze_record,
    run_timestamp,
    read_table_rows,
)

SENTENCE = "Data engineer, 4 ans d'expérience en Python"


def make_docx(body: str) -> bytes:
    namespace = "http://schemas.openxmlformats.org/wordprocessingml/2006/main"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(
            "word/document.xml",
            f'<document xmlns="{namespace}"><body>{body}</body></document>',
        )
    return buffer.getvalue()


def make_paragraph(text: str) -> str:
    return f"<p><r><t>{text}</t></r></p>"


def make_pdf(
    *pages: bytes, flate: bool = False, font: bytes = b"/WinAnsiEncoding"
) -> bytes:
    """Build a PDF whose page objects are stored in reverse order."""
    object_ids = [10 + 2 * index for index in range(len(pages))]
    parts = [
        b"%PDF-1.4\n1 0 obj << /Pages 2 0 R >> endobj\n3 0 obj << /Encoding "
        + font
        + b" >> endobj"
    ]
    parts.append(
        b"2 0 obj << /Kids [%s] >> endobj"
        % b" ".join(b"%d 0 R" % object_id for object_id in object_ids)
    )
    for object_id, content in reversed(list(zip(object_ids, pages))):
        stream, entries = (
            (zlib.compress(content), b"/Filter /FlateDecode")
            if flate
            else (content, b"")
        )
        parts.append(
            b"%d 0 obj << /Contents %d 0 R >> endobj" % (object_id, object_id + 1)
        )
        parts.append(
            b"%d 0 obj << /Length %d %s >>" % (object_id + 1, len(stream), entries)
        )
        parts.append(b"stream\n%s\nendstream endobj" % stream)
    return b"\n".join([*parts, b"trailer << /Root 1 0 R >>\n%%EOF\n"])


def make_upload(resume_id, name, content):
    return {
        "resume_id": resume_id,
        "file_name": name,
        "uploaded_at": run_timestamp(1),
        "file_bytes": content,
    }


def test_docx_joins_runs_and_skips_tables_and_blank_paragraphs():
    body = (
        "<p><pPr><tabs><tab/></tabs></pPr><r><t>Da</t></r>"
        "<hyperlink><r><t>ta</t><tab/><t>x</t><br/></r></hyperlink></p>"
        f"{make_paragraph('&#160; ')}<p/><tbl><tr><tc>{make_paragraph('cell')}</tc></tr></tbl>{make_paragraph('R&amp;D')}"
    )
    assert docx_text(make_docx(body)) == "Data\tx\n\nR&D"


@pytest.mark.parametrize("flate", [False, True])
def test_pdf_text_is_extracted_in_page_tree_order(flate):
    first_page = rb"BT (caf\351 \(a\\b\) (nested)) Tj T* (endstream endobj) Tj ET"
    content = make_pdf(first_page, b"", b"(\x96 end)'", flate=flate)
    assert simple_pdf_text(content) == "café (a\\b) (nested)\nendstream endobj\n\n– end"


def test_decompression_bombs_are_rejected_and_flagged(spark, data, out, setting):
    setting(MAX_DECOMPRESSED_BYTES.key, 1000)
    files = [
        ("cv.docx", make_docx(make_paragraph("x" * 1000))),
        ("cv.pdf", make_pdf(b" " * 1001, flate=True)),
        ("cv.pdf", b""),
    ]
    data.add("resume_files", [make_upload(i, *file) for i, file in enumerate(files)])
    resumes.parse_resumes(spark, data.add("job_titles", []).add("skill_terms", []), out)
    reasons = sorted(
        tuple(row.values()) for row in json_lines(f"{out}/reports/rejected_resumes")
    )
    assert reasons == [
        (0, "unreadable", True),
        (1, "unreadable", True),
        (2, "unreadable", False),
    ]


def test_empty_and_underscore_prefixed_uploads_are_not_dropped(spark, data):
    for path, content in {
        "1/cv.pdf": b"",
        "2/cv.docx": make_docx(""),
        "3/_cv.docx": make_docx(make_paragraph(SENTENCE)),
    }.items():
        data.add_file(f"resume_files/{path}", content)
    statuses = collect_by_key(
        resumes.extract_resume_text(spark, data), "resume_id", "status"
    )
    assert statuses == {1: "unreadable", 2: "too_short", 3: "ok"}


def test_every_rejected_file_has_a_reason(spark, data, out):
    valid_docx = make_docx(make_paragraph(SENTENCE))
    page_content = b"(%s) Tj" % SENTENCE.encode("cp1252")
    # Several files are deliberately truncated or given the wrong extension.
    uploads = {
        "ok": [("cv.DOCX", valid_docx), ("cv.pdf", make_pdf(page_content))],
        "unsupported": [("cv.doc", valid_docx), ("pdf", make_pdf(page_content))],
        "too_short": [("cv.docx", make_docx(make_paragraph(" " * 40 + "x" * 29)))],
        "unreadable": [
            ("cv.docx", valid_docx[:-30]),
            ("cv.pdf", valid_docx),
            ("cv.pdf", b""),
            ("cv.pdf", make_pdf(page_content)[:-9]),
            ("cv.pdf", make_pdf(b"[(a) 3 (b)] TJ")),
            ("cv.pdf", make_pdf(page_content, font=b"/MacRomanEncoding")),
        ],
    }
    cases = [(status, file) for status, files in uploads.items() for file in files]
    data.add(
        "resume_files", [make_upload(i, *file) for i, (_, file) in enumerate(cases)] * 2
    )
    data.add(
        "job_titles",
        [{"title_id": 1, "title": " Data Engineer "}, {"title_id": 2, "title": ""}],
    )
    data.add("skill_terms", [{"term_id": 1, "term_list": "builtin", "term": "python"}])

    expected = {
        i: (status, SENTENCE if status == "ok" else None)
        for i, (status, _) in enumerate(cases)
    }
    assert (
        collect_by_key(
            resumes.extract_resume_text(spark, data), "resume_id", "status", "text"
        )
        == expected
    )
    parsed = collect_by_key(
        resumes.parse_resumes(spark, data, out),
        "resume_id",
        "titre",
        "competences",
        "experience",
    )
    assert parsed == dict.fromkeys([0, 1], ("Data Engineer", ["python"], "3-5 ans"))
    assert len(json_lines(f"{out}/reports/rejected_resumes")) == len(cases) - 2


def test_reads_resume_folder_with_custom_pdf_extractor(spark, data):
    data.add_file("resume_files/17/cv.pdf", SENTENCE)
    data.add_file("resume_files/inbox/cv.docx", make_docx(make_paragraph(SENTENCE)))
    extracted_df = resumes.extract_resume_text(
        spark, data, pdf_text=lambda content: content.decode().upper()
    )
    texts = collect_by_key(extracted_df, "resume_id", "text")
    assert texts.pop(17) == SENTENCE.upper()
    assert list(texts.values()) == [SENTENCE]


@pytest.fixture(scope="module")
def texts(spark, sample):
    return collect_by_key(
        resumes.extract_resume_text(spark, sample).filter("status = 'ok'"),
        "resume_id",
        "text",
    )


@pytest.fixture(scope="module")
def vocabulary(duck):
    return [term for _, term, _ in sorted(duck.execute(SKILL_VOCABULARY).fetchall())]


def contains_term(text, term):
    text_lower = (text or "").lower()
    term_lower = term.lower()
    return term_lower in text_lower and bool(
        re.search(rf"(?<!\w){re.escape(term_lower)}(?!\w)", text_lower)
    )


def extract_experience_years(text):
    unit = r"\s*(?:ans?|years?)"
    duration_patterns = [
        rf"(\d+){unit}\s*(?:d['e\s]|of\s+)?exp[ée]rience",
        rf"exp[ée]rience\s+(?:de\s+)?(\d+){unit}",
    ]
    start_year_patterns = [
        r"depuis\s+(20\d\d)",
        r"(20\d\d)\s*[-–]\s*(?:présent|present|aujourd'hui|now|current)",
    ]
    durations = [
        int(number)
        for pattern in duration_patterns
        for number in re.findall(pattern, text.lower())
    ]
    durations += [
        2026 - int(year)
        for pattern in start_year_patterns
        for year in re.findall(pattern, text.lower())
    ]
    return max(
        (duration for duration in durations if duration in range(41)), default=None
    )


def get_experience_band(years):
    return ["Moins d'1 an", "1-2 ans", "1-2 ans", "3-5 ans", "3-5 ans", "5+ ans"][
        min(years or 0, 5)
    ]


@pytest.fixture(scope="module")
def parsed(sample, texts, vocabulary):
    titles = [
        (row["title"].strip().lower(), row["title_id"])
        for row in read_table_rows(sample, "job_titles")
    ]

    def build_profile(resume_id, text):
        text_lower = text.lower()
        title_matches = [
            (title not in text_lower[:500], -len(title), title_id, title)
            for title, title_id in titles
            if title in text_lower
        ]
        return {
            "resume_id": resume_id,
            "titre": min(title_matches)[-1].title() if title_matches else "",
            "competences": [term for term in vocabulary if contains_term(text, term)][
                :12
            ],
            "experience": get_experience_band(extract_experience_years(text)),
            "raw_length": len(text),
        }

    return {
        resume_id: build_profile(resume_id, text) for resume_id, text in texts.items()
    }


def test_most_sample_resumes_are_readable(sample, texts):
    assert len(texts) > 0.8 * len(
        {row["resume_id"] for row in read_table_rows(sample, "resume_files")}
    )


def test_parse_resumes(spark, sample, parsed):
    assert_same_rows(resumes.parse_resumes(spark, sample), list(parsed.values()))


def test_detect_experience(spark, sample, texts):
    expected = {
        resume_id: (
            extract_experience_years(text),
            get_experience_band(extract_experience_years(text)),
        )
        for resume_id, text in texts.items()
    }
    assert (
        collect_by_key(
            resumes.detect_experience(spark, sample), "resume_id", "years", "experience"
        )
        == expected
    )


def test_skill_supply_demand(spark, sample, texts, vocabulary):
    texts_by_source = {
        "offer": [
            row["description"] for row in read_table_rows(sample, "offres_emploi")
        ],
        "resume": texts.values(),
    }
    expected = [{"skill": term} for term in vocabulary]
    for row in expected:
        for source, source_texts in texts_by_source.items():
            count = sum(contains_term(text, row["skill"]) for text in source_texts)
            row |= {f"{source}s": count, f"{source}_share": count / len(source_texts)}
    assert_same_rows(resumes.skill_supply_demand(spark, sample), expected)


def ranked(resume, offers, limit, bonus=lambda key: 0):
    """Return ``(rank, key, score)`` for the top ``offers``, given as lowercased ``(key, title, search text)`` tuples."""
    words = resume["titre"].lower().split()
    skills = [skill.lower() for skill in resume["competences"]]
    scores = [
        (
            sum(word in title for word in words)
            + sum(skill in body for skill in skills)
            + bonus(key),
            key,
        )
        for key, title, body in offers
    ]
    top_matches = sorted((-score, key) for score, key in scores if score)[:limit]
    return [(rank, key, -score) for rank, (score, key) in enumerate(top_matches, 1)]


@pytest.fixture(scope="module")
def bank_matches(duck, parsed):
    offers = duck.execute(
        "SELECT id, lower(titre), lower(concat(competences, chr(1), description)) FROM offres_emploi"
    )
    offers = offers.fetchall()
    return {
        (key, *match)
        for key, resume in parsed.items()
        for match in ranked(resume, offers, 10)
    }


@pytest.mark.parametrize("cramped", [False, True])
def test_match_all_resumes(spark, sample, bank_matches, setting, cramped):
    if cramped:
        setting(BROADCAST_BYTES.key, 0)
        setting(TILE_ROWS.key, 16)
    assert sorted(
        map(tuple, recommending.match_all_resumes(spark, sample).collect())
    ) == sorted(bank_matches)


def test_recommend_from_resumes(spark, sample, duck, parsed):
    select_list = "record_id, lower(titre), lower(concat(competences_extraites, chr(1), description))"
    offers = duck.execute(f"SELECT {select_list} FROM ({PASSING_RECORDS})").fetchall()
    bronze = {row["record_id"]: row for row in read_table_rows(sample, "bronze_offers")}
    expected = []
    for profile in read_table_rows(sample, "candidate_profiles"):
        limit = 10 if profile["top_k"] is None else profile["top_k"]
        contract, city = (profile["contrat"] or "").strip(), (
            profile["ville"] or ""
        ).strip().lower()

        def score_preferences(key, contract=contract, city=city):
            match_flags = [
                contract and contract == bronze[key]["contrat"],
                city and city in bronze[key]["ville"].lower(),
            ]
            return 2 * sum(map(bool, match_flags))

        if profile["resume_id"] in parsed and 1 <= limit <= 50:
            for rank, key, score in ranked(
                parsed[profile["resume_id"]], offers, limit, score_preferences
            ):
                expected.append(
                    {**profile, **bronze[key], "rank": rank, "score": score}
                )
    matches_df = recommending.recommend_from_resumes(spark, sample)
    assert_same_rows(
        matches_df,
        [{name: row[name] for name in matches_df.columns} for row in expected],
    )


def test_requests_without_a_usable_resume_are_reported(spark, data, out):
    data.add(
        "resume_files",
        [
            make_upload(1, "cv.docx", make_docx(make_paragraph(SENTENCE))),
            make_upload(2, "cv.txt", b""),
        ],
    )
    data.add("job_titles", []).add("skill_terms", []).add(
        "bronze_offers", [make_bronze_record(1)]
    )
    requests = [
        {"resume_id": 1, "ville": "paris"},
        {"resume_id": 2},
        {"resume_id": 3},
        {"resume_id": 1, "top_k": 0},
        {},
    ]
    data.add(
        "candidate_profiles",
        [{"profile_id": i, **request} for i, request in enumerate(requests)],
    )

    assert collect_by_key(
        recommending.recommend_from_resumes(spark, data, out), "profile_id", "score"
    ) == {0: 2}
    rejected = {
        row["profile_id"]: row["status"]
        for row in json_lines(f"{out}/reports/rejected_profiles")
    }
    assert rejected == {1: "resume_unsupported", 2: "resume_missing", 3: "bad_top_k"}


def test_job_title_prefers_the_heading(spark):
    padding = " " * 500
    cases = {
        f"director{padding}data engineer": "Cto",
        f"{padding}cto, data engineer": "Data Engineer",
        "cariste": "",
    }
    texts = spark.createDataFrame(
        [(text, text, "ok") for text in cases], ["resume_id", "text", "status"]
    )
    assert (
        collect_by_key(
            to_profiles(texts, ["data engineer", "cto"], [], 2026), "resume_id", "titre"
        )
        == cases
    )
