"""Validate and prepare candidates' search requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions.expressions import or_else
from offerlake.functions.text import split_list, trim_to_null

DEFAULT_TOP_K = 10
MAX_TOP_K = 50
VALID = "valid"


def top_k_or_default() -> Column:
    """Return the request's ``top_k``, or the default if it is null."""
    return or_else("top_k", DEFAULT_TOP_K)


def has_invalid_top_k() -> Column:
    return ~top_k_or_default().between(1, MAX_TOP_K)


def validate(profiles: DataFrame) -> DataFrame:
    """Add a validation ``status`` to each request, and ``query_text`` to the valid ones.

    The query is the profile's free text if present, and otherwise its title, skills and experience.
    """
    has_input = F.concat_ws("", "profile_text", "titre", "competences") != ""
    status = (
        F.when(has_invalid_top_k(), "bad_top_k")
        .when(has_input, VALID)
        .otherwise("no_input")
    )
    form_text = F.concat_ws(
        " ",
        trim_to_null("titre"),
        split_list("competences"),
        trim_to_null("experience"),
    )
    validated = profiles.withColumns({"status": status, "top_k": top_k_or_default()})
    query = F.coalesce(trim_to_null("profile_text"), form_text)
    return validated.withColumn("query_text", F.when(F.col("status") == VALID, query))


def with_resumes(
    uploads: DataFrame, resume_texts: DataFrame, parsed_resumes: DataFrame
) -> DataFrame:
    """Join upload requests to their resume's title and skills, and add a ``status`` as in :func:`validate`."""
    resumes = resume_texts.select(
        "resume_id", F.col("status").alias("resume_status")
    ).join(parsed_resumes, "resume_id", "left")
    joined = uploads.select(
        "profile_id", "resume_id", "top_k", "contrat", "ville"
    ).join(resumes, "resume_id", "left")
    resume_error = F.concat(F.lit("resume_"), or_else("resume_status", "missing"))
    status = (
        F.when(has_invalid_top_k(), "bad_top_k")
        .when(F.col("resume_status") == "ok", VALID)
        .otherwise(resume_error)
    )
    return joined.withColumns({"status": status, "top_k": top_k_or_default()})


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the requests that passed validation."""
    return validated.filter(F.col("status") == VALID)


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with the reason in ``status``."""
    return validated.filter(F.col("status") != VALID).select("profile_id", "status")
