"""Near-duplicate text detection using min-max hashing, with every edge verified on the full shingle sets.

Documents whose signatures match in a band share an LSH bucket. Candidate pairs are never materialized as rows.
Instead, bucket members are compared in tiles of bounded size, each of which returns a spanning forest:

1. Each document is compared with its hub (the most central document in its buckets) and with the other
   documents in its tile. This connects a group of near-duplicates of any size in linear time.
2. If a bucket still spans multiple clusters, each document outside its main cluster is compared with all
   its members. A candidate pair is therefore skipped only if it is already connected.

Boilerplate shared by many documents fills buckets with dissimilar documents, which would make the second step
quadratic. Large buckets are therefore first pruned of members that an exact similarity bound proves cannot match.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm.batches import list_array, map_text_batches
from offerlake.llm.shingles import Banding, ShingleSets, find_spanning_edges
from offerlake.llm.tiling import (
    assign_hash_block,
    broadcast_if_small,
    per_dealt_tile,
    find_connected_components,
    explode_tiles,
    mark_cluster_representatives,
)
from offerlake.operators.components import connected_components
from offerlake.operators.keyed import Lookup
from offerlake.runtime import ConfigLimit, as_table, checkpoint, get_shuffle_partitions

BLOCK_SHINGLES = ConfigLimit("spark.offerlake.blockShingles", 500_000)
# Minimum weight of a document in a block, so that the shingle limit also bounds the block's row count.
MIN_DOC_WEIGHT = 128
# Minimum documents per block when splitting a pool for parallelism, so that each tile justifies replicating its rows.
MIN_BLOCK_SIZE = 128
# A bucket pool is large if the rows outside its main cluster exceed this fraction of a block's maximum row count.
# Comparison costs one step per shingle for each such row, so a few long documents are cheaper to compare than to prune.
LARGE_POOL_RATIO = 1 / 16
# A shingle shared across a pool's clusters is common if it occurs in at least this many of the pool's texts.
COMMON_SHINGLE_MIN_COUNT = 16


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Cluster ``(doc_id, text)`` transitively by Jaccard similarity into ``(doc_id, n_shingles, component_id, kept)``.

    Words are split on ASCII whitespace, with A-Z lowercased. ``component_id`` is the smallest id in the
    cluster, and that document is marked ``kept``. No edge is below ``threshold``. A pair exactly at the
    threshold shares no bucket with probability at most ``miss_rate``; more similar pairs are missed far less often.

    Returns one row per input row. Rows with no words or a null id never match and are kept.
    Rows with the same id are treated as one document, which can match through any of its texts.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    threshold_ratio = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signatures = as_table(
        _compute_signatures(
            texts, shingle_words, Banding.for_threshold(threshold, miss_rate)
        )
    )
    eligible = signatures.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )

    fingerprint_groups = eligible.groupBy("fingerprint").agg(
        F.min("doc_id").alias("original"), F.max("doc_id").alias("last")
    )
    with_original = Lookup(
        fingerprint_groups.filter("original < last").drop("last"), ["fingerprint"]
    ).attach(eligible, ["doc_id"])
    candidates = checkpoint(
        _find_bucket_candidates(
            with_original.filter("original IS NULL OR original = doc_id")
        )
    )

    def find_verified_edges(tile_assignments: DataFrame) -> DataFrame:
        return _find_edges_in_tiles(
            texts, tile_assignments, shingle_words, threshold_ratio
        )

    hub_assignments = checkpoint(_assign_hubs(candidates))
    clusters = checkpoint(
        connected_components(
            find_verified_edges(_assign_hub_tiles(hub_assignments))
        ).toDF("doc_id", "class")
    )
    clustered_docs = hub_assignments.join(clusters, "doc_id", "left").withColumn(
        "class", F.coalesce("class", "doc_id")
    )
    pools = _prune_large_pools(
        _pool_unresolved_buckets(clustered_docs), texts, shingle_words, threshold_ratio
    )
    edges = (
        find_verified_edges(_assign_pool_tiles(pools))
        .union(clusters)
        .union(with_original.select("doc_id", "original"))
    )

    labels = broadcast_if_small(
        find_connected_components(edges).withColumnRenamed("node", "doc_id")
    )
    return mark_cluster_representatives(
        signatures.select("doc_id", "n_shingles").join(labels, "doc_id", "left"),
        "doc_id",
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the lowest-id document of each cluster from :func:`cluster_near_duplicates`, with all its columns.

    If a kept id has multiple rows, the one whose text sorts first is retained. All rows with a null id are retained.
    """
    clusters = cluster_near_duplicates(docs, threshold, shingle_words).filter(
        F.col("doc_id").isNotNull()
    )
    id_summary = clusters.groupBy("doc_id").agg(
        F.every("kept").alias("kept"), F.count("*").alias("rows")
    )
    duplicate_ids = checkpoint(id_summary.filter("NOT kept OR rows > 1"))
    rows = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    unique_rows = rows.join(
        broadcast_if_small(duplicate_ids.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_rows = rows.join(
        broadcast_if_small(duplicate_ids.filter("kept").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    deduplicated = repeated_rows.groupBy("doc_id").agg(
        F.min_by("row", F.struct("row.text", F.to_json("row"))).alias("row")
    )
    return unique_rows.union(deduplicated).select("row.*")


def _compute_signatures(
    texts: DataFrame, shingle_words: int, banding: Banding
) -> DataFrame:
    def hash_batch(batch: pa.Array) -> list:
        sets = ShingleSets.of(batch, shingle_words)
        buckets = list_array(
            np.full(len(batch), banding.bands), banding.buckets(sets).ravel()
        )
        return [sets.sizes, pa.array(sets.fingerprints(), pa.binary()), buckets]

    signature = map_text_batches(
        hash_batch, "n_shingles long, fingerprint binary, buckets array<long>"
    )
    return texts.select("doc_id", signature.alias("signature")).select(
        "doc_id", "signature.*"
    )


def _explode_buckets(docs: DataFrame) -> DataFrame:
    return docs.withColumn("bucket", F.explode("buckets")).drop("buckets")


def _aggregate_by_document(members: DataFrame, extra_agg: Column) -> DataFrame:
    base_aggs = F.max("weight").alias("weight"), F.collect_set("bucket").alias(
        "buckets"
    )
    return members.groupBy("doc_id").agg(*base_aggs, extra_agg)


def _find_bucket_candidates(unique_docs: DataFrame) -> DataFrame:
    """Return the documents that share ``buckets``, with the sum of those buckets' sizes as centrality score ``pull``."""
    weight = F.greatest("n_shingles", F.lit(MIN_DOC_WEIGHT)).alias("weight")
    members = _explode_buckets(unique_docs.select("doc_id", weight, "buckets"))
    shared_buckets = Lookup(
        members.groupBy("bucket").count().filter("count > 1"), ["bucket"]
    )
    return _aggregate_by_document(
        shared_buckets.attach(members, ["doc_id"], "inner"),
        F.sum("count").alias("pull"),
    )


def _assign_hubs(candidates: DataFrame) -> DataFrame:
    """Add ``home``: the hub with the highest ``pull`` in any of the document's buckets, and a hash block of that hub."""
    members = _explode_buckets(candidates)
    hubs = members.groupBy("bucket").agg(
        F.max(F.struct("pull", "doc_id", "weight")).alias("hub")
    )
    best_hub = F.max(F.struct("hub", "pull")).alias("best")
    with_best_hub = _aggregate_by_document(
        Lookup(hubs, ["bucket"]).attach(members, ["doc_id"], "inner"), best_hub
    )
    # A hub's ``pull`` is an upper bound on the number of documents assigned to it.
    num_blocks = F.ceil(
        F.col("best.hub.pull")
        / BLOCK_SHINGLES.get(candidates.sparkSession)
        * F.col("best.hub.weight")
    )
    hub_block = F.struct(
        F.col("best.hub.doc_id").alias("hub"),
        assign_hash_block("doc_id", num_blocks).alias("block"),
    )
    return with_best_hub.select(
        "doc_id", "weight", "buckets", "best.pull", hub_block.alias("home")
    )


def _assign_hub_tiles(hub_assignments: DataFrame) -> DataFrame:
    tile_assignments = hub_assignments.select(
        F.explode(F.array("doc_id", "home.hub")).alias("doc_id"), "home.*"
    ).distinct()
    return tile_assignments.selectExpr(
        "doc_id", "doc_id AS class", "hub", "block AS low", "block AS high"
    )


def _pool_unresolved_buckets(clustered_docs: DataFrame) -> DataFrame:
    """Pool the members of buckets that span multiple clusters and hub blocks by the bucket's main cluster, ``hub``."""
    members = _explode_buckets(clustered_docs)
    is_unresolved = (F.min("class") < F.max("class")) & (
        F.min(F.xxhash64("home")) < F.max(F.xxhash64("home"))
    )
    buckets = members.groupBy("bucket").agg(
        F.max_by("class", "pull").alias("hub"), is_unresolved.alias("open")
    )
    pooled = Lookup(buckets.filter("open").drop("open"), ["bucket"]).attach(
        members, ["doc_id"], "inner"
    )
    return checkpoint(pooled.select("hub", "doc_id", "class", "weight").distinct())


def _prune_large_pools(
    pools: DataFrame, texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Drop members of large pools that cannot reach ``threshold`` with any other cluster in their pool.

    A text's intersection with a text from another cluster is at most its shared shingles (those that occur in
    multiple clusters of the pool). Their union contains all of its own shingles plus the other text's uncommon
    shingles, whose count is at least the pool minimum. Only the text's shared but uncommon shingles can be in
    both groups, so they are subtracted to avoid double counting.
    """
    outside_counts = pools.filter("class != hub").groupBy("hub").count()
    is_large = (
        F.col("count")
        > LARGE_POOL_RATIO * BLOCK_SHINGLES.get(pools.sparkSession) / MIN_DOC_WEIGHT
    )
    large_pools = Lookup(
        outside_counts.filter(is_large).select("hub", F.lit(True).alias("crowded")),
        ["hub"],
    )
    if not large_pools.table.rows:
        return pools
    flagged = large_pools.attach(pools, ["doc_id"])
    counts = checkpoint(
        _with_shared_shingle_counts(
            flagged.filter("crowded").drop("crowded"), texts, shingle_words
        )
    )
    size, shared, common = map(F.col, ("size", "shared", "common"))
    min_uncommon = Lookup(
        counts.groupBy("hub").agg(F.min(size - common).alias("fewest_uncommon")),
        ["hub"],
    )
    min_union_size = size + F.greatest(
        F.col("fewest_uncommon") - (shared - common), F.lit(0)
    )
    can_match = shared * threshold.denominator >= min_union_size * threshold.numerator
    candidates = min_uncommon.attach(counts, ["doc_id"], "inner").filter(can_match)
    small_pools = flagged.filter("crowded IS NULL").drop("crowded")
    return checkpoint(
        candidates.select(*pools.columns).distinct().unionByName(small_pools)
    )


def _with_shared_shingle_counts(
    members: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Return ``size``, ``shared`` and ``common`` shingle counts for each distinct member text with shared shingles."""

    def extract_shingles(batch: pa.Array) -> list:
        sets = ShingleSets.of(batch, shingle_words)
        return [sets.sizes, list_array(sets.sizes, sets.values.view(np.int64))]

    shingle_struct = map_text_batches(
        extract_shingles, "size long, shingles array<long>"
    ).alias("found")
    keys = [*members.columns, "version"]
    distinct_texts = texts.join(broadcast_if_small(members), "doc_id").distinct()
    sets = (
        distinct_texts.withColumn("version", F.xxhash64("text"))
        .select(*keys, shingle_struct)
        .select(*keys, "found.*")
    )
    shingles = sets.withColumn("shingle", F.explode("shingles")).drop("shingles")
    shingle_stats = shingles.groupBy("hub", "shingle").agg(
        (F.min("class") < F.max("class")).alias("is_shared"),
        (F.count("*") >= COMMON_SHINGLE_MIN_COUNT).alias("is_common"),
    )
    shared_shingles = Lookup(
        shingle_stats.filter("is_shared").drop("is_shared"), ["hub", "shingle"]
    )
    grouped_by_text = shared_shingles.attach(shingles, ["doc_id"], "inner").groupBy(
        *keys, "size"
    )
    return grouped_by_text.agg(
        F.count("*").alias("shared"), F.count_if("is_common").alias("common")
    )


def _assign_pool_tiles(pools: DataFrame) -> DataFrame:
    """Assign tiles that pair each block outside a pool's main cluster with every other block, one of which may be empty.

    A pool of many short documents would fit in only a few blocks, so it is also split into roughly one tile per task.
    """
    in_main_cluster = F.col("class") == F.col("hub")
    max_shingles = BLOCK_SHINGLES.get(pools.sparkSession)
    num_pairs = F.count_if(~in_main_cluster) * (
        F.count_if(in_main_cluster) + F.count_if(~in_main_cluster) / 2
    )
    rows_per_block = F.greatest(
        F.sqrt(num_pairs / get_shuffle_partitions(pools.sparkSession)),
        F.lit(MIN_BLOCK_SIZE),
    )

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.greatest(
                F.sum(F.when(condition, F.col("weight"))) / max_shingles,
                F.count_if(condition) / rows_per_block,
            )
        )

    aggs = count_blocks(~in_main_cluster).alias("outer"), F.greatest(
        count_blocks(in_main_cluster), F.lit(1)
    ).alias("inner")
    block_counts = pools.groupBy("hub").agg(*aggs)
    num_outer = F.col("outer")
    num_inner = F.col("inner")
    block = F.when(
        in_main_cluster, num_outer + assign_hash_block("doc_id", num_inner)
    ).otherwise(assign_hash_block("doc_id", num_outer))
    with_block = (
        Lookup(block_counts.filter("outer > 0"), ["hub"])
        .attach(pools, ["doc_id"], "inner")
        .withColumn("block", block)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(in_main_cluster, num_outer).otherwise(num_outer + num_inner) - 1,
    )
    return with_block.select(
        "doc_id",
        "class",
        "hub",
        explode_tiles("block", F.array_remove(paired_blocks, F.col("block"))),
    )


def _find_edges_in_tiles(
    texts: DataFrame,
    tile_assignments: DataFrame,
    shingle_words: int,
    threshold: Fraction,
) -> DataFrame:
    """Return spanning forest edges ``(a, b)`` connecting the similar documents in each tile ``(hub, low, high)``."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        sets = ShingleSets.of(
            tile["text"].combine_chunks().fill_null(""), shingle_words
        )
        non_empty = sets.sizes > 0
        doc_ids = tile["doc_id"].to_numpy()[non_empty]
        cluster_ids = tile["class"].to_numpy()[non_empty]
        edges = list(
            find_spanning_edges(
                ShingleSets(sets.values, sets.sizes[non_empty]), cluster_ids, threshold
            )
        )
        a, b = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table({"a": doc_ids[a], "b": doc_ids[b]})

    return per_dealt_tile(
        texts.join(broadcast_if_small(tile_assignments), "doc_id"),
        "hub",
        compare_tile,
        "a long, b long",
    )
