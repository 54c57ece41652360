"""Incremental matching: lists persist across daily runs, so existing requests are scored only against new offers.

The overall top-k is a subset of the previous top-k plus the top-k of the new offers. Each list is keyed by
``request``, a hash of all the profile fields its matcher reads. Identical profiles therefore share a list, and an
edited profile gets a new one. Match lists have the schema ``(request, entries)``, with the best entry first.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from offerlake.operators.keyed import Lookup, keep_first, union_by_name
from offerlake.operators.matching.by_text import TIE_DIGITS
from offerlake.runtime import as_table

# Maps requests to to_match_entries rows, at most ``top_k`` each. May omit scores below a request's ``floor``.
Matcher = Callable[[DataFrame], DataFrame]


class PreviousMatches(NamedTuple):
    """Match ``lists`` from a previous run, and a matcher for the offers added since (None if there are none)."""

    lists: DataFrame
    match_new: Matcher | None


def build_requests(profiles: DataFrame, query_columns: Sequence[str]) -> DataFrame:
    """Select ``(profile_id, top_k, *query_columns)`` and add ``request``, a hash of all but ``profile_id``."""
    request_hash = F.sha2(F.to_json(F.struct("top_k", *query_columns)), 256)
    return profiles.select(
        "profile_id", "top_k", *query_columns, request_hash.alias("request")
    )


def to_match_entries(matches: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert matches to ``(request, entry)`` rows.

    Entries sort by descending ``score``, rounded to ``TIE_DIGITS`` decimals, and then by ``columns``.
    """
    score = F.col("score").cast("double")
    entry = F.struct(
        (-F.rint(score * 10.0**TIE_DIGITS)).alias("order"),
        *columns,
        score.alias("score")
    )
    return matches.select("request", entry.alias("entry"))


def drop_stale_lists(
    match_lists: DataFrame, is_withdrawn: Callable[[Column], Column]
) -> DataFrame:
    """Drop lists with a withdrawn entry. They must be recomputed because the next-best match isn't stored."""
    return match_lists.filter(~F.exists("entries", is_withdrawn))


def refresh_match_lists(
    requests: DataFrame, match_all: Matcher, previous: PreviousMatches | None = None
) -> DataFrame:
    """Return a match list, possibly empty, for each distinct request, equivalent to a full run of ``match_all``.

    ``match_all`` receives only the requests without a ``previous`` list, and isn't called if all have one.
    """
    unique_requests = keep_first(requests, ["request"], ["profile_id"]).withColumn(
        "floor", F.lit(-math.inf)
    )
    if previous is None:
        return _merge_new_matches(
            as_table(unique_requests).withColumn("entries", F.array()), match_all
        )

    observation = Observation()
    is_new = F.isnull("entries")
    counts = F.count_if(is_new).alias("first"), F.count("entries").alias("standing")
    # To enter a full list, a new match must at least tie with the last entry.
    min_score = F.coalesce(
        F.get("entries", F.col("top_k") - 1)["score"] - 2 * 10.0**-TIE_DIGITS, "floor"
    )
    unique_requests = as_table(
        unique_requests.join(previous.lists, "request", "left")
        .withColumn("floor", min_score)
        .observe(observation, *counts)
    )
    results = [
        _merge_new_matches(
            unique_requests.filter(~is_new),
            previous.match_new if observation.get.get("standing") else None,
        )
    ]
    if observation.get.get("first"):
        results.append(
            _merge_new_matches(
                unique_requests.filter(is_new).withColumn("entries", F.array()),
                match_all,
            )
        )
    return union_by_name(results)


def explode_match_lists(requests: DataFrame, match_lists: DataFrame) -> DataFrame:
    """Explode each profile's match list into rows with a 1-based ``rank``."""
    profile_lists = Lookup(match_lists, ["request"]).attach(
        requests.select("profile_id", "request"), ["profile_id"], "inner"
    )
    entries = profile_lists.select(
        "profile_id", F.posexplode("entries").alias("place", "entry")
    )
    return entries.selectExpr("profile_id", "place + 1 AS rank", "entry.*").drop(
        "order"
    )


def _merge_new_matches(requests: DataFrame, matcher: Matcher | None) -> DataFrame:
    if matcher is None:
        return requests.select("request", "entries")
    new_matches = (
        matcher(requests.drop("entries"))
        .groupBy("request")
        .agg(F.collect_list("entry").alias("found"))
    )
    top_entries = F.slice(
        F.sort_array(F.concat("entries", F.coalesce("found", F.array()))), 1, "top_k"
    )
    return requests.join(new_matches, "request", "left").select(
        "request", top_entries.alias("entries")
    )
