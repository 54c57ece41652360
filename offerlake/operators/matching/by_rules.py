"""Rule-based matching: one point per matching title word or skill, and two each for contract and city."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.expressions import null_if, or_else
from offerlake.functions.text import (
    normalize_for_comparison,
    normalize_for_search,
    split_list,
    trim,
    words,
)
from offerlake.operators.keyed import Lookup
from offerlake.operators.matching.profiles import MAX_TOP_K
from offerlake.operators.search.overlap import find_top_overlaps
from offerlake.operators.search.postings import Postings
from offerlake.operators.search.ranking import Ranking
from offerlake.operators.search.signals import shared_terms
from offerlake.runtime import measure
from offerlake.schema import add_missing_fields

OFFER_DETAILS = ("id", "titre", "entreprise", "ville", "contrat", "salaire", "url")
# Profile columns that affect the score.
PREFERENCE_FIELDS = ("titre", "competences", "contrat", "ville")
PREFERENCE_POINTS = 2


def match_by_rules(
    profiles: DataFrame,
    offers: DataFrame,
    details: Sequence[str] = OFFER_DETAILS,
    profile_details: Sequence[str] = (),
) -> DataFrame:
    """Return each profile's ``top_k`` offers with a positive ``score``, including their ``details`` columns.

    A profile's ``competences`` may be an array or a comma-separated string. Title words, skills and city match as
    case-insensitive substrings; the contract must match exactly. Ties go to the lower ``record_id``.

    Offers are ranked using posting lists, and details are joined only to the top matches. A small set of profiles
    is scored while scanning the offers. Above ``spark.offerlake.tileRows`` profiles, the posting lists are
    materialized, and each profile prunes those that can't reach its k-th best score or its ``floor`` (if that
    column is in ``profile_details``).
    """
    profile_columns = ("profile_id", "top_k", *profile_details)
    skills = (
        split_list("competences")
        if dict(profiles.dtypes)["competences"] == "string"
        else "competences"
    )
    # Hashing the contract turns the substring match into an exact match.
    query_terms = {
        "title": words(F.lower("titre")),
        "skills": F.transform(skills, lambda skill: F.lower(skill)),
        "contract": F.array_repeat(
            F.md5(null_if(trim("contrat"), "")), PREFERENCE_POINTS
        ),
        "city": F.array_repeat(normalize_for_comparison("ville"), PREFERENCE_POINTS),
    }
    search_fields = {
        "title": [normalize_for_search("titre")],
        "skills": [
            normalize_for_search("competences_extraites"),
            normalize_for_search("description"),
        ],
        "contract": [F.md5(or_else("contrat", ""))],
        "city": [normalize_for_search("ville")],
    }
    postings = Postings(
        profiles.select(
            *profile_columns,
            *[terms.alias(name) for name, terms in query_terms.items()]
        ),
        list(query_terms),
    )
    conformed_offers = add_missing_fields(
        offers, ("titre", "competences_extraites", "description", "contrat", "ville")
    )
    if postings.are_few:
        ranking = Ranking(
            {"shared": shared_terms("members")},
            profile_columns,
            ("record_id",),
            MAX_TOP_K,
            min_score=1,
        )
        ranked = postings.ranked(ranking, conformed_offers, search_fields)
    else:
        requests = postings.requests
        offer_postings = postings.of_offers(
            conformed_offers, "record_id", search_fields
        )
        limit = requests.agg(F.max("top_k")).first()[0] or 1
        ranked = find_top_overlaps(
            requests.select(
                "profile_id", "members", *{"floor"}.intersection(profile_columns)
            ),
            offer_postings,
            limit,
        )
        ranked = ranked.join(requests, "profile_id").filter("rank <= top_k")

    top_matches = measure(
        ranked.select(*profile_columns, "record_id", "rank", F.col("score").cast("int"))
    )
    offer_details = conformed_offers.select("record_id", *details)
    if top_matches.fits_broadcast:
        return offer_details.join(F.broadcast(top_matches.frame), "record_id")
    matched_details = offer_details.join(
        top_matches.frame.select("record_id").distinct(), "record_id"
    )
    return Lookup(matched_details, ["record_id"]).attach(
        top_matches.frame, ["profile_id"]
    )
