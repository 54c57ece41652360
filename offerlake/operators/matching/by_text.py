"""TF-IDF matching. Term weights are computed from the offers, so no model is required."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.text import extract_index_terms
from offerlake.operators.keyed import Lookup
from offerlake.operators.matching.profiles import MAX_TOP_K
from offerlake.operators.search.ranking import SCORE_DIGITS, Ranking
from offerlake.operators.search.signals import shared_terms
from offerlake.runtime import get_shuffle_partitions

TIE_DIGITS = 9


def compute_idf(documents: DataFrame) -> DataFrame:
    """Compute the smoothed inverse document frequency ``idf`` of each ``term`` in the ``text`` column."""
    idf = 1 + F.log((1 + documents.count()) / (1 + F.count("*")))
    terms = documents.select(
        F.explode(F.array_distinct(extract_index_terms("text"))).alias("term")
    )
    return terms.groupBy("term").agg(idf.alias("idf"))


def _compute_tfidf_vectors(documents: DataFrame, idf_lookup: Lookup) -> DataFrame:
    """Return each document's in-vocabulary ``terms`` and their L2-normalized TF-IDF ``weights``."""
    keys = [name for name in documents.columns if name != "text"]
    term_counts = (
        documents.select(*keys, F.explode(extract_index_terms("text")).alias("term"))
        .groupBy(*keys, "term")
        .count()
    )
    weighted = idf_lookup.attach(term_counts, keys, "inner").withColumn(
        "weight", F.col("count") * F.col("idf")
    )
    vectors = weighted.groupBy(*keys).agg(
        F.collect_list(F.struct("term", "weight")).alias("entries"),
        F.sqrt(F.sum(F.pow("weight", 2))).alias("length"),
    )
    weights = F.transform("entries.weight", lambda weight: weight / F.col("length"))
    return vectors.select(
        *keys, F.col("entries.term").alias("terms"), weights.alias("weights")
    )


def match_by_text(profiles: DataFrame, offers: DataFrame) -> DataFrame:
    """Return each profile's ``top_k`` offers by TF-IDF cosine similarity between ``query_text`` and offer ``text``.

    Common words would make a join on terms nearly a cross join, so the two sides are compared as sparse vectors
    instead. Offers that share no term with a profile aren't returned.
    """
    documents = offers.select("id", "text")
    idf_lookup = Lookup(compute_idf(documents), ["term"])
    queries = profiles.select("profile_id", "top_k", F.col("query_text").alias("text"))
    ranking = Ranking(
        signals={"cosine": shared_terms("terms", "weights", "weights")},
        probe_columns=("profile_id", "top_k"),
        row_columns=("id",),
        limit=MAX_TOP_K,
        min_score=10.0**-SCORE_DIGITS,
        digits=TIE_DIGITS,
    )
    # Repartitioning the documents once is much cheaper than shuffling their terms for both aggregations.
    partitioned = documents.repartition(
        get_shuffle_partitions(offers.sparkSession), "id"
    )
    return ranking.over_all(
        _compute_tfidf_vectors(queries, idf_lookup),
        _compute_tfidf_vectors(partitioned, idf_lookup),
    )
