"""Build a trie of shared conversation prefixes and measure how much text deduplicating them saves.

Texts are reduced to digests before any shuffle. A node's key is a 128-bit running sum of the hashes of its
turns and their depths, so even a single very long conversation can be split across many tasks.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from offerlake.functions.expressions import or_else
from offerlake.llm.band_rollup import BAND_HEIGHT, POSITION_COLUMNS, subtree_totals
from offerlake.operators.keyed import Lookup, with_row_numbers, union_by_name
from offerlake.runtime import as_table, get_shuffle_partitions

NODE_ID_COLUMNS = ["conv_id", "depth"]
HASH_KEY_COLUMNS = ["key_high", "key_low"]
METRIC_COLUMNS = ("n_leaves", "saved_tokens")
# Maximum number of ids concatenated into one string. Longer lists are hashed in chunks.
IDS_PER_CHUNK = 4096


class Trie(NamedTuple):
    """The ``nodes`` of a prefix trie, and ``endings``, which maps each ``member`` conversation to its terminal node.

    A node is identified by ``depth`` and ``conv_id``, its smallest member id. It holds its parent's id, its member
    count ``n_convs``, the count ``n_ends`` of members ending there, ``n_children``, and the length ``n_chars`` of its
    last text. ``n_leaves`` and ``saved_tokens`` count the leaf nodes and the duplicate code points in its subtree.

    ``routes`` lists every node on a ``member``'s path, and ``digests`` holds each conversation's turn digest per depth.
    """

    nodes: DataFrame
    endings: DataFrame
    routes: DataFrame
    digests: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    band_height: int = BAND_HEIGHT,
) -> Trie:
    """Build a trie from ``(conv_id, turn, role, text)`` rows, with one node per distinct prefix of turns.

    ``conversations`` may list additional ids that have no turns and end at the root. Null turns sort first, and
    null roles and texts are treated as empty. Rows with the same turn are all kept, ordered deterministically by
    content. Rows with a null ``conv_id`` are ignored. If there are no conversations, the trie has no root.
    """
    keyed_steps = as_table(_with_prefix_keys(_build_sorted_steps(turns, conversations)))
    aggregations = {
        "owner": F.min("conv_id"),
        "n_convs": F.count("*"),
        "n_ends": F.count_if("is_last"),
    }
    node_stats = keyed_steps.groupBy(*HASH_KEY_COLUMNS).agg(
        *[value.alias(name) for name, value in aggregations.items()]
    )
    shared_nodes = Lookup(node_stats.filter("n_convs > 1"), HASH_KEY_COLUMNS, as_table)

    depth_observation = Observation()
    paths = as_table(
        _with_node_attributes(keyed_steps, shared_nodes).observe(
            depth_observation, F.max("depth").alias("deepest")
        )
    )
    totals = subtree_totals(
        paths, METRIC_COLUMNS, depth_observation.get.get("deepest") or 0, band_height
    )
    owned_nodes = paths.filter("owner = path").select(
        *POSITION_COLUMNS, "parent_conv_id", "n_convs", "n_ends", "n_chars"
    )
    parents = owned_nodes.filter("depth > 0").selectExpr(
        "parent_conv_id AS path", "depth - 1 AS depth"
    )
    nodes = owned_nodes.join(totals, POSITION_COLUMNS).join(
        parents.groupBy(*POSITION_COLUMNS).count(), POSITION_COLUMNS, "left"
    )
    node_cols = (
        "depth",
        "parent_conv_id",
        "n_convs",
        "zeroifnull(count) AS n_children",
        *METRIC_COLUMNS,
        "n_ends",
        "n_chars",
    )
    return Trie(
        nodes.selectExpr("path AS conv_id", *node_cols),
        paths.filter("is_last").selectExpr(
            "path AS member", "owner AS conv_id", "depth", "n_ends"
        ),
        paths.selectExpr("path AS member", "owner AS conv_id", "depth"),
        keyed_steps.select(*NODE_ID_COLUMNS, "digest"),
    )


def with_ending_digests(trie: Trie, ids_per_piece: int = IDS_PER_CHUNK) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the SHA-256 of the ascending, comma-joined ids of the members ending there.

    The hash must be computed sequentially. Long lists are sorted and concatenated in chunks across many tasks,
    and the chunks are then hashed incrementally, in order.
    """
    joined_ids = F.array_join(
        F.sort_array(F.collect_list("member")).cast("array<string>"), ","
    )
    fits_one_chunk = F.col("n_ends") <= ids_per_piece
    digests = (
        trie.endings.filter(fits_one_chunk)
        .groupBy(*NODE_ID_COLUMNS)
        .agg(F.sha2(joined_ids, 256).alias("ends_sha256"))
    )
    if not (oversized_df := trie.endings.filter(~fits_one_chunk)).isEmpty():
        numbered_df = with_row_numbers(
            oversized_df, [*NODE_ID_COLUMNS, "member"], "place"
        ).withColumn("piece", F.expr(f"place div {ids_per_piece}"))
        chunks = numbered_df.groupBy(*NODE_ID_COLUMNS, "piece").agg(
            joined_ids.alias("ids")
        )
        sorted_chunks = chunks.repartition(*NODE_ID_COLUMNS).sortWithinPartitions(
            *NODE_ID_COLUMNS, "piece"
        )
        digests = digests.union(
            sorted_chunks.mapInArrow(_hash_id_chunks, digests.schema.toNullable())
        )
    nodes = trie.nodes.join(digests, NODE_ID_COLUMNS, "left")
    return nodes.withColumn(
        "ends_sha256", or_else("ends_sha256", hashlib.sha256().hexdigest())
    )


def with_turn_digest(turns: DataFrame) -> DataFrame:
    """Return ``(conv_id, turn, role, text)`` plus a ``digest`` of role and text. Null roles and texts become empty."""
    role, text = (or_else(F.col(name).cast("string"), "") for name in ("role", "text"))
    digest = F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text)))
    return turns.select(
        "conv_id",
        "turn",
        role.alias("role"),
        text.alias("text"),
        digest.alias("digest"),
    )


def _build_sorted_steps(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Range-partition and sort each conversation's root and turn digests, adding partition id ``_range`` and row id ``_row``."""
    # ``lot`` is a tiebreaker that lets range partitioning split otherwise identical rows.
    added_cols = {
        "n_chars": F.length("text").cast("long"),
        "lot": F.monotonically_increasing_id(),
    }
    turn_digests = as_table(
        with_turn_digest(turns).withColumns(added_cols).drop("role", "text")
    )
    roots = union_by_name(
        df.select("conv_id") for df in (turn_digests, conversations) if df is not None
    ).distinct()
    steps = union_by_name([turn_digests, roots]).dropna(subset="conv_id")

    sort_cols = ("conv_id", "turn", "digest", "lot")
    sorted_steps = steps.repartitionByRange(
        get_shuffle_partitions(turns.sparkSession), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    index_cols = {
        "_range": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    return as_table(sorted_steps.withColumns(index_cols).drop("turn", "lot"))


def _with_prefix_keys(steps: DataFrame) -> DataFrame:
    """Return ``(conv_id, depth, digest, is_last, n_chars)`` per step, with the ``HASH_KEY_COLUMNS`` of its node and parent."""
    numbered_steps = _with_running_sums(steps, {"steps": F.lit(1)}).withColumn(
        "is_last", F.col("steps") == F.col("all_steps")
    )
    terms = {
        name: F.xxhash64(F.lit(name), "steps", "digest").cast("decimal(20)")
        for name in HASH_KEY_COLUMNS
    }
    return _with_running_sums(numbered_steps, terms).select(
        "conv_id",
        (F.col("steps") - 1).alias("depth"),
        "digest",
        "is_last",
        F.zeroifnull("n_chars").alias("n_chars"),
        *HASH_KEY_COLUMNS,
        *[(F.col(name) - term).alias(f"parent_{name}") for name, term in terms.items()],
    )


def _with_running_sums(steps: DataFrame, terms: dict[str, Column]) -> DataFrame:
    """Add each term's running sum within a conversation, and its conversation total as ``all_<name>``.

    Each range is summed independently. Only its first and last conversations can span other ranges, so the
    table of carry-over sums has at most two rows per range.
    """
    partition_cols = ["conv_id", "_range"]
    partial_sums = steps.groupBy(*partition_cols).agg(
        *[F.sum(term).alias(name) for name, term in terms.items()]
    )
    conv_window = Window.partitionBy("conv_id")
    range_window = Window.partitionBy(*partition_cols)
    carry_cols = {"is_cut": F.count("*").over(conv_window) > 1}
    sum_cols = {}
    for name, term in terms.items():
        for output_name, outer_window, inner_window in [
            (name, conv_window.orderBy("_range"), range_window.orderBy("_row")),
            (f"all_{name}", conv_window, range_window),
        ]:
            carry_cols[f"_{output_name}"] = F.sum(name).over(outer_window) - F.col(name)
            sum_cols[output_name] = F.sum(term).over(inner_window) + F.zeroifnull(
                f"_{output_name}"
            )
    carry_df = partial_sums.withColumns(carry_cols).filter("is_cut").drop(*terms)
    return (
        steps.join(F.broadcast(carry_df), partition_cols, "left")
        .withColumns(sum_cols)
        .drop(*carry_cols)
    )


def _with_node_attributes(keyed_steps: DataFrame, shared_nodes: Lookup) -> DataFrame:
    """Add node and parent ids and per-node metrics to every step. A node missing from ``shared_nodes`` has one member."""
    n_convs = F.coalesce("n_convs", F.lit(1))
    n_ends = F.coalesce("n_ends", F.col("is_last").cast("long"))
    attributes = {
        "owner": F.coalesce("owner", "conv_id"),
        "n_convs": n_convs,
        "n_ends": n_ends,
        "n_leaves": (n_ends == n_convs).cast("long"),
        "saved_tokens": (n_convs - 1) * F.col("n_chars"),
    }
    node_struct = F.struct(
        "depth",
        "is_last",
        "n_chars",
        *[value.alias(name) for name, value in attributes.items()],
    ).alias("own")
    parent_key = [F.col(f"parent_{name}").alias(name) for name in HASH_KEY_COLUMNS]
    steps_with_parents = shared_nodes.attach(
        shared_nodes.attach(keyed_steps, ["conv_id"]).select(
            "conv_id", node_struct, *parent_key
        ),
        ["conv_id"],
    )
    parent_id = F.when(F.col("own.depth") > 0, F.coalesce("owner", "conv_id")).alias(
        "parent_conv_id"
    )
    return steps_with_parents.select(F.col("conv_id").alias("path"), parent_id, "own.*")


def _hash_id_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk
        for batch in batches
        for chunk in zip(*batch.select([*NODE_ID_COLUMNS, "ids"]).columns)
    )
    for node, node_chunks in groupby(chunks, itemgetter(0, 1)):
        digest = hashlib.sha256()
        for index, (*_, ids) in enumerate(node_chunks):
            digest.update(b"," * (index > 0) + ids.as_buffer())
        yield pa.record_batch(
            [pa.array([value]) for value in (*node, digest.hexdigest())],
            [*NODE_ID_COLUMNS, "ends_sha256"],
        )
