"""Tests for loading rule files and running the CLI."""

import re
from pathlib import Path

import pytest

from offerlake import cli
from offerlake.config import load_rules
from offerlake.plans.cleaning import skill_vocabulary
from offerlake.plans.silver import build_silver
from offerlake.rules import DEFAULT_RULES
from offerlake.schema import DERIVED_FIELDS
from tests.support import collect_by_key, make_bronze_record

PROJECT_ROOT = Path(__file__).parents[1]

CUSTOM_RULES_YAML = """
contract_mapping:
  volunteer: {keywords: [Bénévolat], output: BENEVOLE}
  default: INCONNU
location_rules:
  postal_code_regex: '^\\d{4}$'
  remove_countries: [Belgique]
  city_aliases: {bxl: bruxelles}
quality_thresholds: {min_title_length: 3}
skill_extraction:
  hard_skills: {databases: [sql], languages: [Python]}
  soft_skills: [Europe]
"""


@pytest.fixture
def rule_file(tmp_path):
    def write_rule_file(text, name="rules.yaml"):
        (tmp_path / name).write_text(text, encoding="utf-8")
        return str(tmp_path / name)

    return write_rule_file


def test_example_file_matches_default_rules():
    assert load_rules(PROJECT_ROOT / "rules.example.yaml") == DEFAULT_RULES


def test_later_rule_files_override_earlier_ones_even_with_falsy_values(rule_file):
    base_file = rule_file(
        "similarity_thresholds: {min_cosine: 0.5, hybrid_weights: {vector: 0.6}}",
        "first.yaml",
    )
    rules = load_rules(
        base_file,
        rule_file("similarity_thresholds: {min_cosine: 0}\nnegative_keywords: []"),
    )
    assert (rules.similarity.min_cosine, rules.similarity.vector_weight) == (0, 0.6)
    assert rules.screening.negative_keywords == ()


@pytest.mark.parametrize(
    "text",
    [
        "a: [",
        "- 1",
        "contract_mapping: {x: {keywords: [a]}}",
        "clustering_config: {metric: taxi}",
    ],
)
def test_rejects_invalid_rule_files(rule_file, text):
    with pytest.raises(ValueError):
        load_rules(rule_file(text))


def test_build_silver_applies_custom_rules(spark, data, rule_file):
    belgian_record = make_bronze_record(
        1,
        titre="Dev",
        ville="BXL Nord, Belgique",
        code_postal="B-1000",
        contrat="bénévolat",
    )
    data.add("bronze_offers", [belgian_record, make_bronze_record(2, contrat="CDI")])
    assert collect_by_key(
        build_silver(spark, data, rules=load_rules(rule_file(CUSTOM_RULES_YAML))),
        "record_id",
        *DERIVED_FIELDS,
    ) == {
        1: (
            "BENEVOLE",
            None,
            None,
            "Bruxelles",
            "1000",
            None,
            ["sql", "Python", "Europe"],
        ),
        2: ("INCONNU", None, None, "Paris", None, None, ["sql", "Python", "Europe"]),
    }


def test_vocabulary_appends_builtin_terms_after_configured_skills(
    spark, data, rule_file
):
    terms = [
        ("builtin", " Go "),
        ("builtin", "SQL"),
        ("hard_skills", "Replaced"),
        ("other", "Ignored"),
    ]
    data.add(
        "skill_terms",
        [
            {"term_id": i, "term_list": name, "term": term}
            for i, (name, term) in enumerate(terms)
        ],
    )
    vocabulary = collect_by_key(
        skill_vocabulary(spark, data, load_rules(rule_file(CUSTOM_RULES_YAML))),
        "position",
        "term",
    )
    assert vocabulary == {1: "sql", 2: "Python", 3: "Europe", 4: "Go"}


def test_cli_runs_job_and_saves_result(spark, data, out, rule_file):
    data.add("bronze_offers", [make_bronze_record(1, contrat="bénévolat")])
    cli.main(
        [
            "build_silver",
            data,
            "--out-dir",
            out,
            "--rules",
            rule_file(CUSTOM_RULES_YAML),
            "--save",
            f"{out}/result",
        ]
    )
    assert collect_by_key(
        spark.read.parquet(f"{out}/result"), "record_id", "contrat_normalized"
    ) == {1: "BENEVOLE"}


def test_readme_lists_every_job():
    assert set(cli.discover_jobs()) <= set(
        re.findall(r"`(\w+)`", (PROJECT_ROOT / "README.md").read_text(encoding="utf-8"))
    )
