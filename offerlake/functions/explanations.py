"""Human-readable explanations for recommendations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerlake.functions.expressions import ColumnOrName, as_column
from offerlake.functions.text import join_list
from offerlake.rules import ExplanationRules

MAX_SKILLS_SHOWN = 3


def match_reasons(
    offer_skills: ColumnOrName,
    profile_skills: ColumnOrName,
    cosine_similarity: ColumnOrName,
    rules: ExplanationRules = ExplanationRules(),
) -> Column:
    """Return the reasons for a match: shared skills, then high similarity, or a generic fallback if neither applies."""
    lowercase_profile_skills = F.transform(profile_skills, lambda skill: F.lower(skill))
    shared = F.filter(
        offer_skills,
        lambda skill: F.array_contains(lowercase_profile_skills, F.lower(skill)),
    )
    reason = F.replace(
        F.lit(rules.skill_template),
        F.lit("{skills}"),
        join_list(F.slice(shared, 1, MAX_SKILLS_SHOWN)),
    )
    has_shared_skills = F.array_size(shared) > 0
    is_similar = as_column(cosine_similarity) >= rules.semantic_threshold
    reasons = F.array(
        F.when(has_shared_skills, reason),
        F.when(is_similar, rules.semantic_template),
        F.when(has_shared_skills | is_similar, None).otherwise(rules.fallback_template),
    )
    return F.slice(F.array_compact(reasons), 1, rules.max_reasons)
