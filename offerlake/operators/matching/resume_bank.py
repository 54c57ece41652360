"""Rule-based matching for an entire resume bank, where both resumes and offers keep growing.

Parsed resumes use a fixed vocabulary of titles and skills. Each offer is therefore scanned once and reduced to the
set of title words and skills it contains, and the score is the size of the intersection of two small sets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.text import normalize_for_search, words
from offerlake.operators.keyed import Lookup
from offerlake.operators.search.overlap import find_top_overlaps
from offerlake.operators.search.postings import Postings
from offerlake.runtime import checkpoint


def match_resume_bank(
    resumes: DataFrame, offers: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each resume's top ``limit`` offers by title words and skills. Duplicate resumes share one ranking."""
    signature = F.unhex(F.sha2(F.to_json(F.struct("titre", "competences")), 256)).alias(
        "signature"
    )
    keyed_resumes = checkpoint(
        resumes.select("resume_id", signature, "titre", "competences")
    )
    query_terms = {
        "title": words(F.lower("titre")),
        "skills": F.transform("competences", lambda skill: F.lower(skill)),
    }
    search_fields = {
        "title": [normalize_for_search("titre")],
        "skills": [
            normalize_for_search("competences"),
            normalize_for_search("description"),
        ],
    }
    postings = Postings(
        keyed_resumes.withColumns(query_terms)
        .select("signature", *query_terms)
        .distinct(),
        list(query_terms),
    )
    top_matches = find_top_overlaps(
        postings.requests, postings.of_offers(offers, "id", search_fields), limit
    )
    entry = F.struct("rank", "id", F.col("score").cast("int").alias("score"))
    match_lookup = Lookup(
        top_matches.groupBy("signature").agg(F.collect_list(entry).alias("matches")),
        ["signature"],
    )
    return match_lookup.attach(keyed_resumes, ["resume_id"], "inner").select(
        "resume_id", F.inline("matches")
    )
