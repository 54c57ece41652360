"""Test column functions on edge cases and against Python reference implementations on random text."""

import csv
import hashlib
import io
import json
from datetime import UTC, date, datetime
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerlake.functions import csv_values, dates, json_values, locations, resumes, text
from offerlake.functions.contracts import classify_contract
from offerlake.functions.explanations import match_reasons
from offerlake.functions.expressions import typed_literal
from offerlake.functions.identity import ID_FIELDS, content_id
from offerlake.functions.salaries import parse_annual_salary
from offerlake.functions.terms import find_terms
from offerlake.functions.vectors import is_valid_vector
from offerlake.rules import (
    ARBEITNOW_CONTRACTS,
    FRANCE_TRAVAIL_CONTRACTS,
    ExplanationRules,
    SalaryRules,
)
from tests.support import NOT_SPECIFIED, make_embedding

large_example_settings = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def large_lists(elements):
    return st.lists(elements, min_size=40, max_size=80)


@pytest.fixture(scope="module")
def apply(spark):
    def evaluate(function, values, data_type="string"):
        df = spark.range(1).select(
            F.explode(typed_literal(list(values), f"array<{data_type}>")).alias("value")
        )
        return [row[0] for row in df.select(function(F.col("value"))).collect()]

    return evaluate


@pytest.fixture(scope="module")
def check(apply):
    def assert_cases(function, cases):
        assert dict(zip(cases, apply(function, cases))) == cases

    return assert_cases


def test_trimming_handles_unicode_whitespace(check):
    check(
        text.trim,
        {"\t\xa0a b\u2003\n": "a b", "\u200bx": "\u200bx", " ": "", None: None},
    )
    check(text.is_blank, {None: True, "": True, "\xa0\r\n": True, " x": False})
    check(text.words, {" a\xa0b\tc ": ["a", "b", "c"], None: []})
    check(
        text.split_list,
        {
            " SQL ,\xa0Power  BI, ,,SQL\n": ["SQL", "Power  BI", "SQL"],
            " , ": [],
            None: [],
        },
    )


def test_title_case(check):
    check(
        text.title_case,
        {
            "saint-étienne": "Saint-Étienne",
            "2ème (f/h)": "2Ème (F/H)",
            " L'ISLE  ": " L'Isle  ",
        },
    )


@large_example_settings
@given(large_lists(st.text("abÉéZ -'2\t\xa0\u0301🚀", max_size=12)))
def test_title_case_capitalizes_each_letter_sequence(apply, values):
    expected = [
        "".join("".join(part).capitalize() for _, part in groupby(value, str.isalpha))
        for value in values
    ]
    assert apply(text.title_case, values) == expected


def test_strip_html(check):
    check(
        text.strip_html,
        {
            "<p>a</p><p>b &amp;\n c</p>": "ab &amp; c",
            "<br>": None,
            "1 <> 2 < 3": "1 <> 2 < 3",
        },
    )


def test_parse_annual_salary(check):
    check(
        lambda value: F.array(*parse_annual_salary(value)),
        {
            "80k-95k": [80000, 95000],
            "42,5K": [42500, 42500],
            "40\xa0k€ à 45\xa0k": [40000, 45000],
            "50k, voire 60000 - 70000": [50000, 50000],
            "44000–52000€": [44000, 52000],
            "116000–None USD": [116000, 116000],
            "119000.0 - 120000.0 GBP": [119000, 120000],
            "60000 to 50000": [60000, 50000],
            "Annuel de 45000 Euros sur 12 mois": [45000, 45000],
            "2000€/mois": [24000, 24000],
            "Mensuel de 4500€": [54000, 54000],
            "600.0 - 900.0 GBP": [600, 600],
            "35 par mois": [42000, 42000],
            "38.": [3800, 3800],
            "٣٥": [None, None],
            NOT_SPECIFIED: [None, None],
            None: [None, None],
        },
    )


def test_salary_patterns_can_be_disabled(check):
    rules = SalaryRules(range_k=None, range_euro=None, monthly_euro=None)
    check(
        lambda value: F.array(*parse_annual_salary(value, rules)),
        {"80k-95k": [8000, 8000]},
    )


def test_contract_classification_depends_on_rule_set(check):
    def classify_with_each_rule_set(label):
        return F.array(
            classify_contract(label),
            classify_contract(label, FRANCE_TRAVAIL_CONTRACTS),
            classify_contract(label, ARBEITNOW_CONTRACTS),
        )

    check(
        classify_with_each_rule_set,
        {
            "temporary": ["CDD", "INTERIM", "CDD"],
            "Unbefristet": ["CDI", "UNBEFRISTET", "CDI"],
            "CDI Intérimaire": ["CDI", "CDI", "CDI"],
            "\xa0remote ": ["REMOTE", "REMOTE", "REMOTE"],
            "x" * 20: [None, "AUTRE", "X" * 20],
            "x" * 30: [None, "AUTRE", "AUTRE"],
            "\t": [None, None, None],
            None: [None, None, None],
        },
    )


def test_city_normalization(check):
    check(
        lambda city: locations.normalize_city(locations.strip_country_suffix(city)),
        {
            "Paris 06": "Paris",
            "Lyon ou Paris": "Paris",
            " le  mans ,\xa0FRANCE\n": "Le Mans",
            "Basel, Switzerland, France": "Basel",
            "Metz, France, Germany": "Metz, France",
            "Ile-de-France": "Ile-De-",
            "X": None,
            None: None,
        },
    )
    check(
        locations.without_department,
        {" 75 - PARIS 06": "PARIS 06", "2A - Ajaccio": "2A - Ajaccio"},
    )
    check(
        lambda city: locations.strip_area_suffix(city, ["Germany"]),
        {"Ulm, BW,germany\nEU": "Ulm, BW"},
    )


def test_postal_codes(check):
    check(
        locations.postal_code,
        {"75 004": "75004", "6000": None, "75004.0": None, "": None},
    )
    check(
        locations.padded_postal_code,
        {"6000": "06000", "F-75004": "75004", "123": None, "75004.0": None},
    )
    check(locations.region, {"06000": "PACA", "78000": None, None: None})


def test_parse_date(check):
    expected = date(2026, 3, 4)
    unparseable = [
        "2026-02-30",
        "2026-3-4",
        "4/3/2026",
        "1772582400",
        "0000-01-01",
        "hier",
        NOT_SPECIFIED,
        "",
        None,
    ]
    check(
        dates.parse_date,
        {
            "\n2026-03-04T23:30:00-05:00": expected,
            "04/03/2026": expected,
            **dict.fromkeys(unparseable),
        },
    )


def test_utc_helpers_ignore_the_session_time_zone(spark, setting):
    setting("spark.sql.session.timeZone", "Pacific/Auckland")
    timestamp = F.lit(datetime(2026, 4, 5, 23, 30, tzinfo=UTC))
    helpers = dates.utc_date, dates.utc_week_start, dates.iso_text, dates.run_stamp
    actual = spark.range(1).select(*[helper(timestamp) for helper in helpers]).first()
    assert actual == (
        date(2026, 4, 5),
        date(2026, 3, 30),
        "2026-04-05T23:30:00+00:00",
        "20260405_233000",
    )


def test_content_id_hashes_null_as_none_string(spark):
    offers_df = spark.createDataFrame(
        [("Ingénieur", None, " Paris", "x")],
        ", ".join(f"{f} string" for f in ID_FIELDS),
    )
    assert (
        offers_df.select(content_id()).first()[0]
        == hashlib.md5("IngénieurNone Parisx".encode()).hexdigest()
    )


def test_find_terms_matches_whole_words_in_vocabulary_order(check):
    vocabulary = [
        "SQL",
        "R",
        "C",
        "C++",
        ".NET",
        "Google Cloud",
        "Google",
        "Cloud",
        "sql",
    ]
    check(
        lambda value: find_terms(value, vocabulary),
        {
            "PostgreSQL, régression, SQL_Server, ASP.NET": [],
            "c++ dev, T-SQL et R": ["SQL", "R", "C", "C++"],
            "<b>GOOGLE CLOUD</b> .net": [".NET", "Google Cloud", "Google", "Cloud"],
            "google  cloud🚀r": ["R", "Google", "Cloud"],
            "𝐀sql": [],
            None: [],
        },
    )
    check(lambda value: find_terms(value, []), {"sql": []})


@large_example_settings
@given(
    values=large_lists(st.text("ab+ é_", max_size=10)),
    vocabulary=st.lists(
        st.text("ab+ ", min_size=1, max_size=4), min_size=15, unique=True
    ),
)
def test_find_terms_matches_brute_force_search(apply, values, vocabulary):
    def contains_term(value, term):
        padded = f" {value} "
        starts = [
            i
            for i in range(1, len(value) - len(term) + 2)
            if padded.startswith(term, i)
        ]
        return any(
            padded[i - 1] in "+ " and padded[i + len(term)] in "+ " for i in starts
        )

    expected = [
        [term for term in vocabulary if contains_term(value, term)] for value in values
    ]
    assert apply(lambda value: find_terms(value, vocabulary), values) == expected


def test_find_terms_handles_large_vocabulary(check):
    vocabulary = [f"Skill {i:x}" for i in range(20_000)]
    check(
        lambda value: find_terms(value, vocabulary),
        {"skill 4e1f, skill 4e, skill 4e20": ["Skill 4e", "Skill 4e1f"]},
    )


def test_years_of_experience(check):
    def extract_years_and_band(value):
        years = resumes.extract_years_of_experience(value, 2026)
        return F.struct(years, resumes.experience_band(years))

    check(
        extract_years_and_band,
        {
            "3 ans d'expérience": (3, "3-5 ans"),
            "5 years of experience": (5, "5+ ans"),
            "expérience de 1\xa0an, 2024 – aujourd'hui": (2, "1-2 ans"),
            "depuis 2019 et depuis 2031": (7, "5+ ans"),
            "2026 - present": (0, "Moins d'1 an"),
            "3 ans d’expérience": (None, "Moins d'1 an"),
            "50 ans d'expérience, 99999999999999999999 ans d'expérience": (
                None,
                "Moins d'1 an",
            ),
        },
    )


def test_match_reasons(spark):
    cases_df = spark.createDataFrame(
        [(["Python", "Go", "SQL", "sql", "R"], 0.62), (["Go"], 0.55), ([], 0.35)],
        "skills array<string>, cosine double",
    )
    profile_skills = F.lit(["r", "sql", "python"])
    assert [
        row[0]
        for row in cases_df.select(
            match_reasons("skills", profile_skills, "cosine")
        ).collect()
    ] == [
        ["Compétences communes : Python, SQL, sql", "Forte similarité sémantique"],
        ["Forte similarité sémantique"],
        ["Correspondance globale au profil"],
    ]
    single_reason = match_reasons(
        "skills", profile_skills, "cosine", ExplanationRules(max_reasons=1)
    )
    assert len(cases_df.select(single_reason).first()[0]) == 1


def test_is_valid_vector(spark):
    invalid_vectors = [
        [*make_embedding(1)[:-1], value]
        for value in (None, float("nan"), float("inf"), float("-inf"))
    ]
    vectors = [make_embedding(1), make_embedding(), None, [], [1.0], *invalid_vectors]
    df = spark.createDataFrame(
        [(value,) for value in vectors], "embedding array<float>"
    )
    assert [row[0] for row in df.select(is_valid_vector()).collect()] == [
        True,
        True,
    ] + [False] * 7


def test_malformed_json_parses_to_null(check):
    # Deliberately malformed JSON.
    malformed = [
        '{"a":1} x',
        "[1]]",
        '{"a":1},{"b":2}',
        '{"a":',
        "{'a':1}",
        "[01]",
        "[1.]",
        "{1.5:2}",
        "[NaN]",
        "",
        None,
    ]
    cases = {
        ' {"a": [1, "\\"2.0"]}\n': True,
        '{"a": 1, "a": 2}': True,
        **dict.fromkeys(malformed, False),
    }
    check(lambda value: json_values.parse(value).isNotNull(), cases)


def first_item_as_text(document):
    return json_values.as_text(json_values.items(json_values.parse(document))[0])


@pytest.mark.parametrize("escaped", [False, True])
def test_json_strings_round_trip(check, escaped):
    strings = [
        "é 🚀 デ",
        "",
        "#",
        "#1#",
        '{"a": 1}',
        "[1]",
        "true",
        '"#\\',
        "a\x00\u2028",
    ]
    check(
        first_item_as_text,
        {json.dumps([string], ensure_ascii=escaped): string for string in strings},
    )


def test_json_numbers_preserve_original_formatting(check):
    literals = [
        "7",
        "-0",
        "1.50",
        "42000.0",
        "1e3",
        "-2.5E-7",
        "123456789012345678901234567890123456789012",
    ]
    check(first_item_as_text, {f"[{number}]": number for number in literals})
    check(
        lambda value: json_values.dump(json_values.parse(value)),
        {'{"a": [1.50, "1.50"]}': '{"a":[1.50,"1.50"]}'},
    )


def test_json_values_of_unexpected_type_are_null(check):
    schema = StructType.fromDDL(
        "t string, n double, b boolean, l array<string>, o struct<t: string>"
    )
    parsed_row = ("1.0", 2.5, True, ["a", "1", None], ("x",))
    null_row = (None, None, None, None, (None,))
    check(
        lambda value: json_values.as_type(json_values.parse(value), schema),
        {
            '{"t": 1.0, "n": 2.50, "b": true, "l": ["a", 1, {}], "o": {"t": "x"}}': parsed_row,
            '{"t": true, "n": "2", "b": "true", "l": "a", "o": [1]}': null_row,
            '{"t": {"a": 1}, "n": null, "b": 1, "l": {}, "o": "x"}': null_row,
        },
    )


@large_example_settings
@given(
    large_lists(
        st.recursive(
            st.none() | st.integers() | st.floats(-9, 9) | st.text('1.#"\\:'),
            st.lists,
            max_leaves=5,
        )
    )
)
def test_json_parse_and_dump_round_trip(apply, values):
    dumped = apply(
        lambda value: json_values.dump(json_values.parse(value)),
        [json.dumps([value]) for value in values],
    )
    assert [json.loads(document)[0] for document in dumped] == values


def test_parse_csv_records(check):
    # The last four files are deliberately malformed.
    check(
        lambda value: csv_values.parse_records(value, ["a", "b"]),
        {
            '\ufeff"b",x,a\r\n"1,""2""\r\n",,C:\\\r\n\r\n,,5" disk': [
                ["C:\\", '1,"2"\r\n'],
                ['5" disk', ""],
            ],
            "a\n007\n": [["007", None]],
            "a,b\n": [],
            "": [],
            'a,b\n1,"open': None,
            'a,b\n"1"x,2': None,
            "a,b\n1,2,3": None,
            "a,b\n1,2\n3": None,
        },
    )


@large_example_settings
@given(
    large_lists(
        st.lists(
            st.lists(st.text('a,"\n\r\\ é', max_size=4), min_size=2, max_size=2),
            max_size=2,
        )
    )
)
def test_csv_parser_reads_stdlib_writer_output(apply, tables):
    def to_csv(table):
        buffer = io.StringIO()
        csv.writer(buffer).writerows([["a", "b"], *table])
        return buffer.getvalue()

    assert (
        apply(
            lambda value: csv_values.parse_records(value, ["a", "b"]),
            map(to_csv, tables),
        )
        == tables
    )


def test_long_values_are_parsed_without_truncation(apply):
    value = 'line "one",\n' * 50_000
    assert apply(first_item_as_text, [json.dumps([value])]) == [value]
    quoted = '"' + value.replace('"', '""') + '"'
    assert apply(lambda v: csv_values.parse_records(v, ["a"]), [f"a\n{quoted}"]) == [
        [[value]]
    ]
