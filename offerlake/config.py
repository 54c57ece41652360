"""Load :class:`~offerlake.rules.Rules` from YAML. Omitted settings keep their defaults."""

from collections.abc import Iterator, Mapping
from dataclasses import fields, replace
from pathlib import Path
from typing import Any, TypeVar

import yaml

from offerlake.rules import (
    DEFAULT_RULES,
    OTHER_CONTRACT,
    ContractClass,
    ContractRules,
    ExpectedVolume,
    Rules,
    SkillTerm,
)

Section = Mapping[str, Any]
Group = TypeVar("Group")


def load_rules(*paths: str | Path) -> Rules:
    """Apply the given YAML files to the default rules. Later files override earlier ones."""
    rules = DEFAULT_RULES
    for path in paths:
        try:
            settings = yaml.safe_load(Path(path).read_text(encoding="utf-8")) or {}
            rules = apply_settings(rules, settings)
        except (yaml.YAMLError, AttributeError, KeyError, TypeError) as error:
            raise ValueError(f"{path} is not a valid rules file: {error!r}") from error
    return rules


def apply_settings(rules: Rules, settings: Section) -> Rules:
    """Return a copy of ``rules`` with the overrides from one parsed file applied."""

    def get_section(*path: str) -> Section:
        section = settings
        for key in path:
            section = section.get(key) or {}
        return section

    weights = {
        f"{k}_weight": v
        for k, v in get_section("similarity_thresholds", "hybrid_weights").items()
    }
    templates = {
        f"{k}_template": v
        for k, v in get_section("explainability_rules", "reason_templates").items()
    }
    volumes = tuple(
        ExpectedVolume(board, **limits)
        for board, limits in get_section("expected_volumes").items()
    )
    return Rules(
        contracts=_parse_contract_rules(get_section("contract_mapping"))
        or rules.contracts,
        salary=_apply_overrides(
            rules.salary,
            get_section("salary_parsing"),
            get_section("salary_parsing", "patterns"),
        ),
        location=_apply_overrides(rules.location, get_section("location_rules")),
        quality=_apply_overrides(rules.quality, get_section("quality_thresholds")),
        screening=_apply_overrides(
            rules.screening, settings, get_section("scraping_filters")
        ),
        volumes=volumes or rules.volumes,
        similarity=_apply_overrides(
            rules.similarity, get_section("similarity_thresholds"), weights
        ),
        explanation=_apply_overrides(
            rules.explanation, get_section("explainability_rules"), templates
        ),
        clustering=_apply_overrides(rules.clustering, get_section("clustering_config")),
        skills=tuple(
            _parse_skill_terms(
                get_section("skill_extraction") or get_section("skills_taxonomy")
            )
        )
        or rules.skills,
        current_year=settings.get("current_year", rules.current_year),
    )


def _apply_overrides(rule_group: Group, *sections: Section) -> Group:
    field_names = {field.name for field in fields(rule_group)}
    overrides = {
        k: _list_to_tuple(v)
        for section in sections
        for k, v in section.items()
        if k in field_names
    }
    return replace(rule_group, **overrides)


def _list_to_tuple(value: Any) -> Any:
    if isinstance(value, dict):
        return tuple(value.items())
    return tuple(value) if isinstance(value, list) else value


def _parse_contract_rules(section: Section) -> ContractRules | None:
    if not section:
        return None
    entries = dict(section)
    default = entries.pop("default", None)
    classes = tuple(
        ContractClass(entry["output"], tuple(entry.get("keywords", ())))
        for entry in entries.values()
    )
    # The silver layer stores the catch-all class as null, which excludes it from the salary benchmarks.
    return ContractRules(classes, None if default == OTHER_CONTRACT else default)


def _parse_skill_terms(section: Section) -> Iterator[SkillTerm]:
    for skill_type in ("hard_skills", "soft_skills"):
        entries = section.get(skill_type) or []
        groups = entries if isinstance(entries, dict) else {None: entries}
        yield from (
            SkillTerm(skill_type, group, str(term))
            for group in groups
            for term in groups[group]
        )
