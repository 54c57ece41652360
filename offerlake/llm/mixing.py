"""Mix sources to target weights, producing shards that are each an unbiased sample of the whole mix.

Each source becomes a stream: its documents in random order, repeated until its target is met. The stream
is split into blocks of equal word count, and the block count is the source's quota. A binary tree divides the
quotas among the shards, with one multivariate hypergeometric draw per node. This matches the distribution of a
global block shuffle, but each shard computes its allocation independently by descending from the root. It then
takes its own range of each source's permuted blocks and shuffles the documents locally.

Sources and their targets are held in a table, so there can be any number of them, such as one per domain.
With more than ``STREAMS`` sources, several are concatenated into one stream.
"""

import logging
import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlake.functions.expressions import typed_literal
from offerlake.llm.batches import (
    segment_starts,
    segment_ids,
    map_text_batches,
    concat_ranges,
)
from offerlake.llm.tiling import broadcast_if_small
from offerlake.llm.words import Words
from offerlake.operators.keyed import Lookup, with_row_numbers
from offerlake.runtime import as_table, measure, get_shuffle_partitions

log = logging.getLogger(__name__)

Weights = Mapping[str | None, float] | Sequence[float]

# Maximum number of quotas split by a single draw in the tree.
STREAMS = 1 << 14
# numpy's hypergeometric sampling requires fewer than a billion items.
MAX_BLOCKS = 900_000_000
DOCUMENTS_PER_RANGE = 2048
# Join key between a row and its ledger entry. The source is wrapped in a struct to make the join null-safe.
UNIT_KEY_COLUMNS = ["lot", "origin"]


class Mix(NamedTuple):
    """The sampled rows and their ledger. The join key is ``lot``, a hash that is unique per input row.

    ``rows`` has one row per sampled copy of a document: the input columns plus ``lot``, ``copy``, ``shard`` and
    ``place`` (the position in the shard), the last three zero-based. Each partition is one shard, in shuffled order.
    ``ledger`` has ``(doc_id, source, lot, size, source_size, target)`` for every input row.
    """

    rows: DataFrame
    ledger: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    shard_words: int = 1 << 22,
    min_shards: int = 16,
    block_words: int = 4096,
    seed: int = 0,
) -> Mix:
    """Sample ``share`` of all words in ``(doc_id, source, text)``, from each source in proportion to its weight.

    ``weights`` either maps sources to weights (0 if omitted) or is a sequence cycled over the sources in code
    point order. Null counts as a source and sorts last. No document is used more than ``max_epochs`` times;
    a source's shortfall is redistributed to the others. Documents are never split, so a source misses its target
    by at most half a document. The result is deterministic for the same rows and ``seed``, regardless of partitioning.

    Texts without words are never sampled. Rows with a duplicate id, source and text are counted and sampled
    independently, and take their other columns from one of the duplicates. Ids may be null.
    """
    spark = docs.sparkSession
    source = F.col("source").cast("string").alias("source")
    key_cols = F.xxhash64(F.lit(seed), "doc_id", source, "text").alias("lot"), F.struct(
        source
    ).alias("origin")
    word_count = map_text_batches(
        lambda texts: [Words.of(texts).counts()], "size long"
    )["size"].alias("size")
    sizes_df = as_table(docs.select("doc_id", *key_cols, word_count))
    payload_df = docs.select(*key_cols, F.struct("*").alias("row"))
    sizes_df, payload_df = _disambiguate_duplicate_rows(sizes_df, payload_df)

    source_plan = Lookup(
        _build_source_plan(sizes_df, weights, share, max_epochs), ["origin"]
    )
    ledger = source_plan.attach(sizes_df, ["lot"], "inner")
    stream_lengths = np.zeros(min(source_plan.table.rows, STREAMS), np.int64)
    for stream, num_words in (
        source_plan.table.frame.groupBy("stream").agg(F.sum("words")).collect()
    ):
        stream_lengths[stream] = num_words
    if block_words < (min_block_words := math.ceil(stream_lengths.sum() / MAX_BLOCKS)):
        log.warning(
            "The mix would have over %d blocks, so they get %d words instead.",
            MAX_BLOCKS,
            min_block_words,
        )
        block_words = min_block_words
    quotas = np.where(stream_lengths > 0, stream_lengths // block_words + 1, 0)
    shards = max(min_shards, math.ceil(stream_lengths.sum() / shard_words))

    samples = _build_source_streams(ledger).withColumn(
        "block", F.expr(f"position DIV {block_words}")
    )
    assignments = samples.join(
        _assign_blocks_to_shards(spark, quotas, shards, seed), ["stream", "block"]
    ).select(*UNIT_KEY_COLUMNS, "copy", "shard")
    sharded_df = payload_df.join(
        broadcast_if_small(assignments), UNIT_KEY_COLUMNS
    ).repartitionById(shards, "shard")
    shard_position = F.monotonically_increasing_id() % (1 << 33)
    added_cols = ["lot", "copy", "shard", "place"]
    input_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_cols
    ]
    rows = (
        sharded_df.sortWithinPartitions(F.xxhash64("lot", "copy"))
        .withColumn("place", shard_position)
        .select(*input_cols, *added_cols)
    )
    return Mix(
        rows,
        ledger.select(
            "doc_id", "origin.source", "lot", "size", "source_size", "target"
        ),
    )


def with_targets(sources: DataFrame, total: float, max_epochs: int) -> DataFrame:
    """Add a ``target`` column to the materialized ``sources``: each source's share of ``total`` by ``weight``.

    Targets are capped at ``max_epochs`` times ``source_size``, and the excess is redistributed. Each iteration
    caps every source over its limit, so the other shares only increase and converge in a few iterations.
    """
    weight = F.col("weight")
    max_target = F.col("source_size") * max_epochs
    weighted_target = F.lit(0.0)
    prev_capped_count = None
    while True:
        is_capped = max_target < weighted_target
        sums = F.sum(F.when(is_capped, max_target)), F.sum(F.when(~is_capped, weight))
        capped_count, capped_total, remaining_weight = sources.agg(
            F.count_if(is_capped), *map(F.zeroifnull, sums)
        ).first()
        if not remaining_weight or (
            prev_capped_count is not None and capped_count <= prev_capped_count
        ):
            return sources.withColumn("target", F.least(weighted_target, max_target))
        weighted_target = float(total - capped_total) * weight / remaining_weight
        prev_capped_count = capped_count


def get_shard_allocation(
    quotas: np.ndarray, shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each source, the number of blocks allocated to earlier shards and to ``shard``."""
    low = 0
    high = shards
    offsets = np.zeros_like(quotas)
    counts = quotas
    total_blocks = int(quotas.sum())
    while high - low > 1:
        middle = (low + high) // 2
        left_blocks = total_blocks * middle // shards - total_blocks * low // shards
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(counts, left_blocks)
        if shard < middle:
            high, counts = middle, left_counts
        else:
            low = middle
            offsets = offsets + left_counts
            counts = counts - left_counts
    return offsets, counts


def _disambiguate_duplicate_rows(
    sizes_df: DataFrame, payload_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Give each duplicate row a unique ``lot`` in both tables. Large groups are numbered across multiple tasks."""
    duplicates = measure(sizes_df.groupBy(sizes_df.columns).count().filter("count > 1"))
    if not duplicates.rows:
        return sizes_df, payload_df
    range_starts = F.explode(
        F.sequence(F.lit(0), F.col("count") - 1, F.lit(DOCUMENTS_PER_RANGE))
    )
    ranges = duplicates.frame.withColumn("first", range_starts).repartition(
        get_shuffle_partitions(sizes_df.sparkSession)
    )
    duplicate_index = F.explode(
        F.sequence("first", F.least(F.col("first") + DOCUMENTS_PER_RANGE, "count") - 1)
    )
    numbered_duplicates = ranges.withColumn("twin", duplicate_index)
    duplicate_keys = broadcast_if_small(duplicates.frame.select(UNIT_KEY_COLUMNS))
    canonical_df = (
        payload_df.join(duplicate_keys, UNIT_KEY_COLUMNS, "left_semi")
        .groupBy(UNIT_KEY_COLUMNS)
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
    )

    def rekey_duplicates(df: DataFrame, numbered_df: DataFrame) -> DataFrame:
        unique_df = df.join(duplicate_keys, UNIT_KEY_COLUMNS, "left_anti")
        return unique_df.union(
            numbered_df.withColumn("lot", F.xxhash64("lot", "twin")).select(
                unique_df.columns
            )
        )

    return as_table(rekey_duplicates(sizes_df, numbered_duplicates)), rekey_duplicates(
        payload_df,
        Lookup(canonical_df, UNIT_KEY_COLUMNS).attach(
            numbered_duplicates, ["twin"], "inner"
        ),
    )


def _build_source_plan(
    sizes_df: DataFrame, weights: Weights, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``number``, sizes and ``target``, and the ``offset`` of its ``words`` in its ``stream``."""
    source_totals = sizes_df.groupBy("origin").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    sources = with_row_numbers(
        source_totals, [F.asc_nulls_last("origin.source")], "number"
    ).withColumn("weight", _weight(weights))
    total_target = share * sources.agg(F.zeroifnull(F.sum("source_size"))).first()[0]
    stream_cols = {
        "words": F.rint("target").cast("long"),
        "stream": F.col("number") % STREAMS,
    }
    offset = F.sum("words").over(
        Window.partitionBy("stream").orderBy("number")
    ) - F.col("words")
    return (
        with_targets(sources, total_target, max_epochs)
        .withColumns(stream_cols)
        .withColumn("offset", offset)
    )


def _weight(weights: Weights) -> Column:
    if any(
        weight < 0
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ):
        raise ValueError("weights must not be negative")
    if not isinstance(weights, Mapping):
        return typed_literal(list(weights), "array<double>")[
            (F.col("number") % len(weights)).cast("int")
        ]
    weight_map = typed_literal(
        {name: weight for name, weight in weights.items() if name is not None},
        "map<string, double>",
    )
    source_weight = F.zeroifnull(F.try_element_at(weight_map, "origin.source"))
    return F.when(F.isnull("origin.source"), float(weights.get(None, 0))).otherwise(
        source_weight
    )


def _build_source_streams(ledger: DataFrame) -> DataFrame:
    """Return one row per sampled copy of a document, with the ``position`` of its first word in its source's stream.

    A source with n documents is sorted in at most sqrt(n) ranges, so no task handles much more than sqrt(n) items.
    """
    num_ranges = F.ceil(
        F.col("documents") / F.greatest(F.sqrt("documents"), F.lit(DOCUMENTS_PER_RANGE))
    )
    range_cols = [
        "number",
        "origin",
        "stream",
        "offset",
        "source_size",
        "words",
        "range",
    ]
    eligible_df = ledger.filter("size > 0 AND words > 0").withColumn(
        "range", F.pmod("lot", num_ranges)
    )
    preceding_window = (
        Window.partitionBy("number")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_starts = eligible_df.groupBy("number", "range").agg(
        F.sum("size").alias("size")
    )
    range_starts = range_starts.select(
        "number",
        "range",
        F.zeroifnull(F.sum("size").over(preceding_window)).alias("start"),
    )
    units = eligible_df.select(*range_cols, "lot", "size").join(
        range_starts, ["number", "range"]
    )
    schema = (
        "stream long, origin struct<source: string>, lot long, copy int, position long"
    )
    return units.groupBy("number", "range").applyInArrow(
        _assign_range_positions, schema
    )


def _assign_range_positions(units: pa.Table) -> pa.Table:
    units = units.sort_by("lot")
    source_size, target_words, start, offset = (
        units[key][0].as_py() for key in ("source_size", "words", "start", "offset")
    )
    sizes = units["size"].to_numpy()
    full_epochs, remainder = divmod(target_words, source_size)
    has_extra_copy = _select_to_target_size(sizes, remainder - start)
    order = np.argsort(~has_extra_copy, kind="stable")
    copy_counts = full_epochs + has_extra_copy[order]
    doc_index = segment_ids(copy_counts)
    copy_index = concat_ranges(0, copy_counts)
    position = (
        offset
        + copy_index * source_size
        + start
        + segment_starts(sizes[order])[doc_index]
    )
    samples = units.select(["stream", "origin", "lot"]).take(order[doc_index])
    return samples.append_column("copy", [copy_index.astype(np.int32)]).append_column(
        "position", [position]
    )


def _select_to_target_size(sizes: np.ndarray, target_size: int) -> np.ndarray:
    """Greedily select documents, in order, whose total size is close to ``target_size``, whether under or over."""
    if not 0 < target_size < sizes.sum():
        return np.full(len(sizes), target_size > 0)

    def first_fit(*required_indices: int) -> np.ndarray:
        selected = np.isin(np.arange(len(sizes)), required_indices)
        remaining = target_size - int(sizes[selected].sum())
        for index, size in enumerate(sizes.tolist()):
            if size <= remaining and not selected[index]:
                selected[index], remaining = True, remaining - size
        return selected

    overflow_index = int(np.searchsorted(np.cumsum(sizes), target_size, side="right"))
    under_target = first_fit()
    over_target = under_target | (
        np.arange(len(sizes)) == np.where(under_target, sizes.max() + 1, sizes).argmin()
    )
    return min(
        under_target,
        first_fit(overflow_index),
        over_target,
        key=lambda mask: abs(target_size - sizes[mask].sum()),
    )


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, shards: int, seed: int
) -> DataFrame:
    """Assign every block of every stream to a shard, returning ``(stream, block, shard)``."""
    sizes = np.maximum(quotas, 1)
    strides, shifts = np.random.default_rng(seed).integers(sizes, size=(2, len(sizes)))
    while (has_common_factor := np.gcd(strides, sizes) > 1).any():
        strides += has_common_factor

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                offsets, counts = get_shard_allocation(quotas, shards, shard, seed)
                stream = segment_ids(counts)
                block = (
                    concat_ranges(offsets, counts) * strides[stream] + shifts[stream]
                ) % sizes[stream]
                yield pa.record_batch(
                    {
                        "stream": stream,
                        "block": block,
                        "shard": np.full(len(block), shard, np.int32),
                    }
                )

    return spark.range(shards).mapInArrow(
        assign_blocks, "stream long, block long, shard int"
    )
