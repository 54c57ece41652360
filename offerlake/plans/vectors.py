"""Embed offers, maintain the vector store, and run similarity search, clustering and classification."""

import logging
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.functions.expressions import typed_literal, or_else
from offerlake.functions.vectors import is_nonzero_vector
from offerlake.operators.learning import (
    categories,
    clusters,
    density,
    embeddings,
    fixed_radius,
    kmeans,
)
from offerlake.operators.learning.embeddings import (
    Encoder,
    hashing_encoder,
    term_count_encoder,
)
from offerlake.operators.matching import by_vectors
from offerlake.plans import inputs
from offerlake.plans.loading import OfferTable
from offerlake.rules import DEFAULT_RULES, Rules
from offerlake.runtime import checkpoint, measure, resolve_output_folder
from offerlake.sources.buckets import BucketedTable
from offerlake.sources.exports import write_report
from offerlake.sources.files import offer_files
from offerlake.sources.tables import SnapshotTable

log = logging.getLogger(__name__)

DEFAULT_PROBE = "Data Engineer Python SQL Spark Airflow"


def get_vector_table(spark: SparkSession, out_dir: str) -> BucketedTable:
    """Return the vector store table under ``out_dir``."""
    return BucketedTable(
        spark, f"{out_dir}/offer_vectors", tallied=("encoder", "usable")
    )


def embed_offers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encoder: Encoder = hashing_encoder,
) -> DataFrame:
    """Encode the text of every stored offer, and store the vectors by id under ``embeddings/``."""
    table = SnapshotTable(spark, f"{resolve_output_folder(spark, out_dir)}/embeddings")
    offers = embeddings.with_offer_text(
        inputs.load_stored_offers(spark, data_dir, out_dir, spread=True)
    )
    table.replace(encoder(offers.select("id", "text")))
    return table.read()


def refresh_embedding_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encoder: Encoder = hashing_encoder,
    rebuild: bool = False,
) -> DataFrame:
    """Refresh the vector store, encoding only new and changed offers, and return the action taken for each id.

    The first refresh seeds the store from ``offer_vectors`` in ``data_dir``, if present, with encoder 'external'.
    Vector counts per encoder are written to ``reports/vector_encoders``. A store with mixed encoders can't be
    searched; ``rebuild`` re-encodes all vectors not produced by ``encoder``. Only changed buckets are written.
    Newly loaded offers are appended without reading existing vectors until their bucket is compacted.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    vector_table = get_vector_table(spark, out_dir)
    offer_table = inputs.find_offer_table(spark, data_dir, out_dir)
    existing_entries = embeddings.to_store_entries(
        inputs.load_vector_store(spark, data_dir, out_dir, or_empty=True)
    )
    offers = inputs.load_stored_offers(spark, data_dir, out_dir, spread=True)
    required_encoder = encoder if rebuild else None
    # Stored offers are immutable, so a valid store built from an earlier table version only needs the offers added since.
    new_offers = offer_table and offer_table.added_since(
        vector_table.notes().get("offers")
    )
    if new_offers is not None and all(
        usable and (name == encoder.name or not rebuild)
        for name, usable in vector_table.tallies()
    ):
        offers = new_offers
        existing_entries = existing_entries.limit(0)

    changes = measure(
        embeddings.pending_changes(offers, existing_entries, required_encoder)
    )
    changes_df = F.broadcast(changes.frame) if changes.fits_broadcast else changes.frame
    upserts = embeddings.encode_offers(
        offers.join(changes_df, "id", "left_semi"), encoder
    )
    stale_entries = changes_df.limit(0)
    if vector_table.exists():
        stale_entries = changes_df.filter("action != 'added'")
    else:
        upserts = upserts.union(existing_entries.join(changes_df, "id", "left_anti"))
    vector_table.merge(
        upserts, stale_entries, offers=offer_table and offer_table.last_name()
    )

    _report_encoders(vector_table, out_dir)
    action = or_else("action", "reused").alias("action")
    return (
        vector_table.read()
        .join(changes.frame, "id", "full")
        .select("id", action, "embedding", "encoder")
    )


def _report_encoders(store: BucketedTable, out_dir: str) -> None:
    counts_by_encoder = Counter()
    for (name, _), count in store.tallies().items():
        counts_by_encoder[name] += count
    entries = [
        {"encoder": name, "vectors": count} for name, count in counts_by_encoder.items()
    ]
    report = F.inline(
        typed_literal(entries, "array<struct<encoder: string, vectors: long>>")
    )
    write_report(
        store.spark.range(1, numPartitions=1).select(report), out_dir, "vector_encoders"
    )
    if len(counts_by_encoder) > 1:
        log.warning(
            "The vector store holds vectors of %d encoders; rebuild it before searching it.",
            len(counts_by_encoder),
        )


def similarity_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the current vector store's size and the top and mean cosine similarities for each candidate's vector."""
    store = inputs.load_vector_store(spark, data_dir, out_dir)
    return by_vectors.probe_store(
        inputs.embed_requests_for_store(
            store, inputs.load_profiles_with_status(spark, data_dir)
        ),
        store,
    )


def probe_with_texts(
    probes: DataFrame, out_dir: str, encoder: Encoder | None = None
) -> DataFrame:
    """Compute :func:`similarity_stats` for ``(probe, query_text)`` rows against the store in ``out_dir``.

    No offers are encoded.
    """
    store = BucketedTable(probes.sparkSession, f"{out_dir}/offer_vectors").read()
    encoded_probes = inputs.embed_requests_for_store(
        store, probes.withColumnRenamed("probe", "profile_id"), encoder
    )
    return by_vectors.probe_store(encoded_probes, store).withColumnRenamed(
        "profile_id", "probe"
    )


def probe_live_vector_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encoder: Encoder = term_count_encoder,
) -> DataFrame:
    """Refresh the vector store and compute similarity statistics 'before' and 'after' loading the offer files.

    The probes are a 'default' query and each valid profile's query text. All vectors are produced by ``encoder``,
    and the second refresh encodes only the newly loaded offers.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    offer_table = OfferTable(spark, data_dir, out_dir)
    profile_queries = inputs.load_valid_profiles(spark, data_dir).selectExpr(
        "string(profile_id) AS probe", "query_text"
    )
    probes = profile_queries.union(
        spark.range(1, numPartitions=1).select(F.lit("default"), F.lit(DEFAULT_PROBE))
    )

    def refresh_and_probe(stage: str) -> DataFrame:
        refresh_embedding_store(spark, out_dir, out_dir, encoder, rebuild=True)
        return checkpoint(
            probe_with_texts(probes, out_dir, encoder).select(
                F.lit(stage).alias("stage"), "*"
            )
        )

    stats_before = refresh_and_probe("before")
    offer_table.load_files(offer_files(spark, data_dir))
    return stats_before.union(refresh_and_probe("after"))


def similar_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each offer, for related-offer recommendations."""
    return by_vectors.find_nearest_offers(
        inputs.load_embedded_offers(spark, data_dir).filter(is_nonzero_vector())
    )


def cluster_offers(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find clusters of varying density in the offer embeddings and label unclustered offers as noise."""
    return density.density_clusters(
        inputs.load_embedded_offers(spark, data_dir), rules.clustering
    )


def cluster_offers_fixed_radius(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run exact fixed-radius clustering, transitively linking neighbouring offers."""
    return fixed_radius.fixed_radius_clusters(
        inputs.load_embedded_offers(spark, data_dir), rules.clustering
    )


def name_clusters(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the name, size and most frequent title of each fixed-radius cluster."""
    titles = inputs.load_stored_offers(spark, data_dir).select("id", "titre")
    return clusters.describe_clusters(
        cluster_offers_fixed_radius(spark, data_dir, rules).join(titles, "id")
    )


def cluster_offers_kmeans(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES, seed: int = 0
) -> DataFrame:
    """Cluster all offers into a fixed number of broad job families using k-means."""
    return kmeans.kmeans_clusters(
        inputs.load_embedded_offers(spark, data_dir), rules.clustering.families, seed
    )


def categorize_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each offer a job category, using the embeddings of offers with known titles as training data."""
    return categories.categorize(
        inputs.load_embedded_offers(spark, data_dir), inputs.job_titles(spark, data_dir)
    )
