"""Matching by cosine similarity of text embeddings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions.explanations import match_reasons
from offerlake.functions.text import split_list
from offerlake.functions.vectors import is_valid_vector
from offerlake.operators.keyed import Lookup, top_per_key
from offerlake.operators.matching.profiles import MAX_TOP_K
from offerlake.operators.search.arrays import pack_embeddings
from offerlake.operators.search.cells import COSINE, CellIndex
from offerlake.operators.search.ranking import SCORE_DIGITS, Ranking
from offerlake.operators.search.signals import cosine, shared_terms
from offerlake.rules import ExplanationRules, SimilarityRules
from offerlake.runtime import checkpoint, measure
from offerlake.schema import EMBEDDING_SIZE

REQUEST_COLUMNS = ("profile_id", "top_k")


def with_vectors(offers: DataFrame, vectors: DataFrame) -> DataFrame:
    """Join each offer to its ``embedding``, dropping offers without a valid vector."""
    return (
        vectors.filter(is_valid_vector()).select("id", "embedding").join(offers, "id")
    )


def _select_probes(profiles: DataFrame, *columns: Column | str) -> DataFrame:
    return profiles.filter(is_valid_vector()).select(*columns, "embedding")


def match_by_cosine(
    profiles: DataFrame,
    offers: DataFrame,
    details: Sequence[str] = (),
    profile_details: Sequence[str] = (),
    digits: int = SCORE_DIGITS,
) -> DataFrame:
    """Return each profile's exact ``top_k`` offers by ``cosine``. Ties at ``digits`` decimals go to the lower id."""
    ranking = Ranking(
        {"cosine": cosine},
        (*REQUEST_COLUMNS, *profile_details),
        ("id", *details),
        MAX_TOP_K,
        digits=digits,
    )
    return ranking.over_all(
        _select_probes(profiles, *ranking.probe_columns),
        offers.select(*ranking.row_columns, "embedding"),
    )


def match_above_threshold(
    profiles: DataFrame, offers: DataFrame, rules: SimilarityRules = SimilarityRules()
) -> DataFrame:
    """Return each profile's top offers that meet the similarity threshold, with the total ``qualifying`` count."""
    ranking = Ranking(
        {"cosine": cosine},
        ("profile_id",),
        ("id",),
        rules.max_results,
        min_score=rules.min_cosine,
        tally=True,
    )
    return ranking.over_all(
        _select_probes(profiles, "profile_id"), offers.select("id", "embedding")
    )


def match_hybrid(
    profiles: DataFrame, offers: DataFrame, rules: SimilarityRules = SimilarityRules()
) -> DataFrame:
    """Rank offers by a weighted sum of ``cosine`` and ``overlap``, the fraction of the profile's skills they list."""
    skills = F.array_distinct(split_list(F.lower("competences"))).alias("skills")
    skill_count = F.array_size("skills")
    uniform_weights = F.array_repeat(F.try_divide(F.lit(1), skill_count), skill_count)
    probes = _select_probes(profiles, *REQUEST_COLUMNS, skills).withColumn(
        "shares", uniform_weights
    )
    ranking = Ranking(
        signals={
            "cosine": cosine,
            "overlap": shared_terms("skills", probe_weights="shares"),
        },
        weights={"cosine": rules.vector_weight, "overlap": rules.keyword_weight},
        probe_columns=REQUEST_COLUMNS,
        row_columns=("id",),
        limit=MAX_TOP_K,
    )
    return ranking.over_all(probes, offers.select("id", skills, "embedding"))


def match_with_explanations(
    profiles: DataFrame, offers: DataFrame, rules: ExplanationRules = ExplanationRules()
) -> DataFrame:
    """Run :func:`match_by_cosine` and add human-readable ``reasons`` to each match."""
    renamed_profiles = profiles.withColumnRenamed("competences", "claimed")
    matches = match_by_cosine(
        renamed_profiles, offers, details=["competences"], profile_details=["claimed"]
    )
    reasons = match_reasons(
        split_list("competences"), split_list("claimed"), "cosine", rules
    )
    return matches.withColumn("reasons", reasons)


def match_in_index(profiles: DataFrame, index: CellIndex) -> DataFrame:
    """Return each profile's approximate ``top_k`` offers, scoring only those in the nearest index cells."""
    return index.search(
        _select_probes(profiles, *REQUEST_COLUMNS),
        Ranking({"cosine": cosine}, REQUEST_COLUMNS, ("id",), MAX_TOP_K),
    )


def probe_store(profiles: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return the vector store's size and the mean and top three cosine similarities for each profile vector."""
    probes = _select_probes(profiles, "profile_id")
    ranking = Ranking({"cosine": cosine}, ("profile_id",), ("id",), limit=3, tally=True)
    top_matches = ranking.over_all(
        probes, vectors.filter(is_valid_vector()).select("id", "embedding")
    )
    top_score_columns = ("max_score", "second_score", "third_score")
    return (
        probes.select("profile_id")
        .join(top_matches, "profile_id", "left")
        .groupBy("profile_id")
        .agg(
            F.zeroifnull(F.max("qualifying")).alias("vector_count"),
            F.lit(EMBEDDING_SIZE).alias("dimensions"),
            F.try_divide(F.max("score_sum"), F.max("qualifying")).alias("mean_score"),
            *[
                F.max(F.when(F.col("rank") == rank, F.col("score"))).alias(name)
                for rank, name in enumerate(top_score_columns, 1)
            ],
        )
    )


def find_nearest_offers(offers: DataFrame, limit: int = 10) -> DataFrame:
    """Find each offer's ``limit`` nearest neighbours, excluding itself, using a :class:`CellIndex`.

    Offers with identical vectors share one search, and at most ``limit + 1`` of them are indexed.
    """
    packed_offers = checkpoint(pack_embeddings(offers.select("id", "embedding")))
    capped_offers = top_per_key(packed_offers, ["point"], ["id"], limit + 1)
    points = measure(
        capped_offers.selectExpr(
            "id AS neighbour_id", "embedding", "point", "rank = 1 AS searches"
        )
    )
    if not points.rows:
        return offers.sparkSession.createDataFrame(
            [], "id string, rank int, neighbour_id string, score double"
        )

    ranking = Ranking({"cosine": cosine}, ("point",), ("neighbour_id",), limit + 1)
    index = CellIndex.build(points, COSINE, points, ranking.limit)
    neighbours = index.search(
        points.frame.filter("searches").select("point", "embedding"), ranking
    )
    sorted_neighbours = F.sort_array(
        F.collect_list(F.struct("rank", "neighbour_id", "score"))
    )
    neighbour_lists = neighbours.groupBy("point").agg(sorted_neighbours.alias("all"))
    without_self = F.slice(
        F.filter("all", lambda entry: entry["neighbour_id"] != F.col("id")), 1, limit
    )
    with_neighbours = Lookup(neighbour_lists, ["point"]).attach(
        packed_offers.select("id", "point"), ["id"]
    )
    entries = with_neighbours.select(
        "id", F.posexplode(without_self).alias("place", "entry")
    )
    return entries.selectExpr(
        "id", "place + 1 AS rank", "entry.neighbour_id", "entry.score"
    )
