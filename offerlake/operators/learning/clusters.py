"""Shared helpers for density-based clustering: deduplicate vectors into weighted points and number the clusters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.expressions import or_else
from offerlake.functions.text import normalize_for_comparison
from offerlake.operators.keyed import Lookup, keep_first, with_row_numbers
from offerlake.operators.search.arrays import pack_embeddings
from offerlake.rules import ClusteringRules
from offerlake.runtime import SizedFrame, checkpoint, measure

NOISE = -1


def distinct_points(
    offers: DataFrame, rules: ClusteringRules
) -> tuple[DataFrame, SizedFrame]:
    """Return the ``(id, point)`` mapping of offers and the distinct points as ``(point, embedding, weight)``.

    Identical vectors are deduplicated into one point weighted by its offer count, so duplicates add no clustering cost.
    """
    members = checkpoint(
        pack_embeddings(
            offers.select("id", "embedding"), normalize=rules.metric == "cosine"
        )
    )
    points = members.groupBy("point").agg(
        F.first("embedding").alias("embedding"), F.count("*").alias("weight")
    )
    return members.select("id", "point"), measure(points)


def number_clusters(members: DataFrame, min_size: int) -> DataFrame:
    """Replace each offer's ``group`` with a zero-based ``cluster`` number, ordered by each group's minimum id.

    Offers with no group, or in a group smaller than ``min_size``, are labelled as noise.
    """
    grouped = members.dropna(subset=["group"])
    groups = grouped.groupBy("group").agg(
        F.min("id").alias("first"), F.count("*").alias("size")
    )
    cluster_ids = with_row_numbers(
        groups.filter(F.col("size") >= min_size), ["first"], "cluster"
    ).select("group", "cluster")
    labelled = Lookup(cluster_ids, ["group"]).attach(members, ["id"])
    return labelled.withColumn("cluster", or_else("cluster", NOISE).cast("int")).drop(
        "group"
    )


def describe_clusters(clustered: DataFrame) -> DataFrame:
    """Return each cluster's name, size and most frequent ``titre``, excluding noise."""
    title_counts = (
        clustered.filter(F.col("cluster") != NOISE)
        .groupBy("cluster", normalize_for_comparison("titre").alias("top_title"))
        .count()
    )
    top_titles = keep_first(
        title_counts, ["cluster"], [-F.col("count"), "top_title"], offers=F.sum("count")
    )
    return top_titles.select(
        "cluster",
        F.format_string("Cluster_%d", "cluster").alias("cluster_name"),
        "offers",
        "top_title",
        F.col("count").alias("top_title_offers"),
    )
