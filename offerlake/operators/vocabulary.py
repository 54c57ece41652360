"""Skill and job title vocabularies. Small ones are inlined as query plan literals; large ones remain tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.expressions import texts
from offerlake.functions.text import trim
from offerlake.operators.dictionary import Vocabulary
from offerlake.operators.keyed import keep_first, with_row_numbers
from offerlake.rules import SkillTerm
from offerlake.runtime import BROADCAST_BYTES, as_table

OFFER_LISTS = ("hard_skills", "soft_skills")
RESUME_LISTS = (*OFFER_LISTS, "builtin")
# Approximate per-task memory footprint of one term after it is compiled into a pattern.
LITERAL_BYTES = 1024


def with_configured_skills(
    skill_terms: DataFrame, skills: Sequence[SkillTerm]
) -> DataFrame:
    """Replace the table's hard and soft skills with the skills from a rules file."""
    configured_df = skill_terms.sparkSession.createDataFrame(
        [(term_id, *skill) for term_id, skill in enumerate(skills)], skill_terms.schema
    )
    return configured_df.unionByName(
        skill_terms.filter(~F.col("term_list").isin(*OFFER_LISTS))
    )


def _filter_terms_by_list(
    skill_terms: DataFrame, list_names: Sequence[str]
) -> DataFrame:
    sort_key = F.struct(
        F.array_position(texts(list_names), F.col("term_list")), "term_id"
    ).alias("order")
    terms_df = skill_terms.filter(F.col("term_list").isin(*list_names)).select(
        sort_key, trim("term").alias("term"), "term_list"
    )
    return terms_df.filter(F.col("term") != "")


def flatten_terms(
    skill_terms: DataFrame, list_names: Sequence[str] = RESUME_LISTS
) -> DataFrame:
    """Merge the given lists into one numbered vocabulary, keeping the first spelling of each term."""
    deduplicated_df = keep_first(
        _filter_terms_by_list(skill_terms, list_names).withColumn(
            "key", F.lower("term")
        ),
        ["key"],
        ["order"],
    )
    numbered_df = with_row_numbers(deduplicated_df, ["order"], "position", start=1)
    return numbered_df.select(F.col("position").cast("int"), "term", "term_list")


def skill_list(
    skill_terms: DataFrame, list_names: Sequence[str] = OFFER_LISTS
) -> Vocabulary:
    """Return the terms of :func:`flatten_terms` as a vocabulary for text matching."""
    return as_vocabulary(_filter_terms_by_list(skill_terms, list_names))


def title_entries(job_titles: DataFrame) -> DataFrame:
    """Return non-blank titles as a lowercase ``term`` and its ``category``; ``order`` sorts the most specific first."""
    title = F.lower(trim("title"))
    sort_key = F.struct((-F.length(title)).alias("brevity"), "title_id").alias("order")
    return job_titles.select(sort_key, title.alias("term"), "category").filter(
        F.col("term") != ""
    )


def as_vocabulary(entries: DataFrame) -> Vocabulary:
    """Deduplicate ``term`` case-insensitively, keeping the first spelling by ``order``.

    Return a list if the entries are small enough to broadcast, and a table otherwise.
    """
    entries, max_literals = (
        entries.select("order", "term"),
        BROADCAST_BYTES.get(entries.sparkSession) // LITERAL_BYTES,
    )
    if len(rows := entries.take(max_literals + 1)) > max_literals:
        return as_table(
            keep_first(
                entries.withColumn("key", F.lower("term")), ["key"], ["order"]
            ).drop("key")
        )
    spellings: dict[str, str] = {}
    for _, term in sorted(rows):
        spellings.setdefault(term.lower(), term)
    return list(spellings.values())
