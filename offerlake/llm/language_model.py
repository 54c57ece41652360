"""Train a hashed maximum-entropy language model on a corpus and score texts with it.

Each text is ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token. Exact counts
of all training tokens are stored in a table, and every word is a distinct context. As prediction targets, the
most frequent words get their own symbols in the ``maxent`` model. All other words are hashed into buckets, which
are also symbols, and share their bucket's probability in proportion to their add-one smoothed counts, looked up
with a join. Only the frequent words, bucket totals and weights are broadcast, each bounded by a parameter.
"""

import math
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm import maxent
from offerlake.llm.batches import (
    segment_starts,
    list_array,
    map_text_batches,
    segment_sums,
    iter_text_slices,
)
from offerlake.llm.words import count_words, hash_strings
from offerlake.operators.keyed import SALTS_PER_PARTITION
from offerlake.runtime import as_table, get_scratch_folder, get_shuffle_partitions

SLICE_BYTES = 4 << 20
MAX_SYMBOL_LENGTH = 64
SYMBOLS = BUCKETS = 1 << 17
# The weight table scales with the corpus between these bounds; it takes 48 MiB at the default maximum.
TOKENS_PER_ROW = 2048
FEWEST_ROWS, MOST_ROWS = 1 << 14, 1 << 18
# Run one update step for each doubling of the corpus size beyond this token count.
FEWEST_STEPS, STEP_TOKENS = 3, 1 << 23
# A gradient can be as large as the weight table, so a task should process many tokens before emitting one.
TOKENS_PER_TASK = 16 << 20
ROW_GROUP_BYTES = 2 << 20
SHARD_ROWS = 1024
FAN_IN = 256
HOT_WORDS = 1024
# Weights are clipped to keep every exponential within float32 range.
MAX_WEIGHT = 8


class LanguageModel(NamedTuple):
    """A trained language model and its vocabulary statistics.

    ``vocabulary`` holds ``(word, count)`` for all ``distinct`` training tokens; the end-of-text token is the empty
    string. ``buckets`` holds ``(bucket, mass)``, sorted by bucket, for the non-empty buckets out of
    ``bucket_count``. ``mass`` is the sum of the add-one smoothed counts of the bucket's rare words.
    """

    vocabulary: DataFrame
    tokens: int
    distinct: int
    frequent: pa.RecordBatch
    buckets: pa.RecordBatch
    bucket_count: int
    tree: maxent.ClassTree
    weights: np.ndarray

    def shared(self) -> Broadcast:
        """Broadcast the model to the executors without its vocabulary."""
        return self.vocabulary.sparkSession.sparkContext.broadcast(
            self._replace(vocabulary=None)
        )


def train_language_model(
    docs: DataFrame,
    symbols: int = SYMBOLS,
    steps: int | None = None,
    epochs: int = 1,
    learning_rate: float = 0.7,
    prior: float = 8.0,
    bucket_count: int = BUCKETS,
    most_rows: int = MOST_ROWS,
) -> LanguageModel:
    """Train on the ``text`` column of ``docs``. Duplicate rows count each time; empty input gives an empty model.

    The documents are hash-partitioned by text into ``steps`` splits (by default, more for a larger corpus) and
    written once. In each of the ``epochs``, the executors sum the gradient over one split at a time and the weights
    are updated using ``learning_rate``. Each weight's update is divided by its accumulated feature count plus
    ``prior``, which regularises rare features. Apart from rounding, the model doesn't depend on input partitioning.

    The top ``symbols`` words get their own target symbols, and the rest share ``bucket_count`` buckets. Features
    are hashed into at most ``most_rows`` rows of 192 bytes. Training uses every token regardless of corpus size;
    a larger corpus just has more hash collisions.
    """
    sc = docs.sparkSession.sparkContext
    texts = docs.select(F.col("text").cast("string"))
    vocabulary = as_table(count_words(texts, lambda batch: _tokenize(batch).flatten()))
    num_tokens, vocab_size = vocabulary.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    frequent_words = _get_most_frequent_words(vocabulary, num_tokens, symbols)
    buckets = _count_rare_word_buckets(vocabulary, frequent_words, bucket_count)
    tree = maxent.ClassTree.of(_smoothed_symbol_counts(frequent_words, buckets))

    # Allocate extra rows for rare-word features to limit collisions with frequent-word features.
    base_rows = max(num_tokens // TOKENS_PER_ROW, FEWEST_ROWS)
    weights = maxent.zero_weights(
        min(base_rows + base_rows * len(buckets) // bucket_count, most_rows)
    )
    model = LanguageModel(
        vocabulary,
        num_tokens,
        vocab_size,
        frequent_words,
        buckets,
        bucket_count,
        tree,
        weights,
    )
    running_counts = np.full_like(weights, prior)
    steps = steps or default_steps_per_epoch(num_tokens)
    num_tasks = max(
        sc.defaultParallelism, math.ceil(num_tokens / steps / TOKENS_PER_TASK)
    )
    for split in _write_training_splits(texts, steps) * epochs:
        observed, expected = _aggregate_feature_counts(
            split.coalesce(num_tasks), num_tasks, model
        )
        running_counts += (observed + expected) / 2
        weights = np.clip(
            weights + learning_rate * (observed - expected) / running_counts,
            -MAX_WEIGHT,
            MAX_WEIGHT,
        )
        model = model._replace(weights=weights)
    return model


def default_steps_per_epoch(num_tokens: int) -> int:
    """Return the default number of weight updates per epoch."""
    return max((num_tokens // STEP_TOKENS).bit_length() - 1, FEWEST_STEPS)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, base_score, score)`` for each ``(doc_id, text)`` row, regardless of its id.

    ``score`` is the log10 probability of the whole text under the model, and ``base_score`` is the same under the
    add-one unigram baseline. ``n_known`` counts the tokens seen in training. A text with no words has only its
    end-of-text token. An out-of-vocabulary (OOV) word keeps its add-one probability in any context, and known
    words share the remaining probability mass.
    """
    broadcast_model = model.shared()
    total_mass = model.tokens + model.distinct + 1

    def score_batch(texts: pa.Array) -> list:
        """Score texts treating rare words as OOV, and list each rare word with the context lift to add if known."""
        local_model = broadcast_model.value
        rare_words, symbols, lengths, word_ids = _encode_symbols(texts, local_model)
        is_rare = symbols >= len(local_model.frequent)
        masses = _smoothed_symbol_counts(local_model.frequent, local_model.buckets)
        rare_counts = segment_sums(is_rare, lengths)
        starts = segment_starts(lengths)
        # With no buckets, rare words are OOV and have no symbol. Any symbol works, as their lifts are never used.
        symbols = np.minimum(symbols, len(masses) - 1)
        log_masses = np.log10(masses)[symbols]
        lifts = maxent.log10_probabilities(
            local_model.tree, local_model.weights, symbols, lengths, word_ids
        )
        lifts -= log_masses - math.log10(masses.sum())
        base_scores = np.add.reduceat(
            np.where(is_rare, 0, log_masses) - math.log10(total_mass), starts
        )
        scores = base_scores + np.add.reduceat(np.where(is_rare, 0, lifts), starts)
        rare_lifts = pa.StructArray.from_arrays(
            [rare_words, lifts[is_rare].astype(np.float32)], ["word", "lift"]
        )
        return [
            lengths,
            lengths - rare_counts,
            base_scores,
            scores,
            list_array(rare_counts, rare_lifts),
        ]

    schema = "n_tokens long, n_known long, base_score double, score double, rare array<struct<word:string,lift:float>>"
    scored = docs.select(
        "doc_id", map_text_batches(score_batch, schema, SLICE_BYTES).alias("scores")
    )
    scored = as_table(
        scored.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "scores.*"
        )
    )
    known_rare_words = join_vocabulary_counts(
        scored.select("row", F.inline("rare")), model.vocabulary
    )
    adjustments = known_rare_words.groupBy("row").agg(
        F.count("*").alias("seen"),
        F.sum(F.log10(F.col("count") + 1)).alias("gain"),
        F.sum("lift").alias("lift"),
    )
    return scored.join(adjustments, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("seen")).alias("n_known"),
        (F.col("base_score") + F.zeroifnull("gain")).alias("base_score"),
        (F.col("score") + F.zeroifnull("gain") + F.zeroifnull("lift")).alias("score"),
    )


def join_vocabulary_counts(uses: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Join the materialized word occurrences in ``uses``, each with a ``row`` id, to ``vocabulary``.

    A word the model treats as rare can still skew the join if it is very long or absent from the training data.
    A top-k sketch detects these hot keys, and each is salted across tasks in proportion to its frequency.
    """
    word_hash = F.xxhash64("word")
    total_salts = SALTS_PER_PARTITION * get_shuffle_partitions(uses.sparkSession)
    top_k = F.call_function("approx_top_k", word_hash, F.lit(HOT_WORDS))
    top_counts = uses.agg(F.count("*").alias("uses"), top_k.alias("leading")).select(
        "uses", F.inline("leading")
    )
    hot_keys = as_table(
        top_counts.selectExpr(
            "item AS digest", f"ceil(count / uses * {total_salts}) AS salts"
        ).filter("salts > 1")
    )

    def add_salt(words: DataFrame, salt: Column) -> DataFrame:
        joined = (
            words.withColumn("digest", word_hash)
            .join(F.broadcast(hot_keys), "digest", "left")
            .fillna({"salts": 1})
        )
        return joined.select(*words.columns, salt.alias("salt"))

    salted_vocabulary = add_salt(
        vocabulary, F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    )
    return add_salt(uses, F.pmod(F.xxhash64("row"), "salts")).join(
        salted_vocabulary, ["word", "salt"]
    )


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into lowercase words. Appending a space makes the split emit the empty end-of-text token."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts), pa.scalar("", texts.type), pa.scalar(" ", texts.type)
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))


def _encode_symbols(
    texts: pa.Array, model: LanguageModel
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the rare tokens, each token's symbol, each text's token count, and each token's word id."""
    tokens = _tokenize(texts)
    frequent_words = model.frequent
    flat_tokens = tokens.flatten()
    symbols = (
        pc.index_in(flat_tokens, value_set=frequent_words["word"])
        .fill_null(len(frequent_words))
        .to_numpy()
        .astype(np.int64)
    )
    is_rare = symbols == len(frequent_words)
    word_ids = symbols.copy()
    rare_words = flat_tokens.filter(is_rare)
    hashes = hash_strings(rare_words).view(np.int64)
    word_ids[is_rare] = hashes
    # Only an OOV word can hash to an empty bucket. It uses a neighbouring bucket's symbol.
    symbols[is_rare] += np.searchsorted(
        model.buckets["bucket"].to_numpy()[:-1], hashes % model.bucket_count
    )
    return (
        rare_words,
        symbols,
        tokens.value_lengths().to_numpy().astype(np.int64),
        word_ids,
    )


def _smoothed_symbol_counts(
    frequent_words: pa.RecordBatch, buckets: pa.RecordBatch
) -> np.ndarray:
    """Return the add-one smoothed count of each symbol. An empty model still has one symbol."""
    masses = np.append(
        frequent_words["count"].to_numpy() + 1, buckets["mass"].to_numpy()
    )
    return masses if len(masses) else np.ones(1, np.int64)


def _smoothed_bucket_counts(words: pa.RecordBatch, count: int) -> np.ndarray:
    bucket_ids = hash_strings(words["word"]).view(np.int64) % count
    return np.bincount(bucket_ids, words["count"].to_numpy() + 1, count).astype(
        np.int64
    )


def _nonempty_buckets(masses: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"bucket": np.flatnonzero(masses), "mass": masses[masses > 0]}
    )


def _count_rare_word_buckets(
    vocabulary: DataFrame, frequent_words: pa.RecordBatch, count: int
) -> pa.RecordBatch:
    """Return ``(bucket, mass)`` for rare words by subtracting ``frequent_words`` from the full vocabulary's totals."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _nonempty_buckets(
            sum(
                (_smoothed_bucket_counts(batch, count) for batch in batches),
                np.zeros(count, np.int64),
            )
        )

    sums = (
        vocabulary.mapInArrow(sum_partition, "bucket long, mass long")
        .groupBy("bucket")
        .agg(F.sum("mass").alias("mass"))
    )
    masses = -_smoothed_bucket_counts(frequent_words, count)
    table = sums.toArrow()
    masses[table["bucket"].to_numpy()] += table["mass"].to_numpy()
    return _nonempty_buckets(masses)


def _get_most_frequent_words(
    vocabulary: DataFrame, num_tokens: int, limit: int
) -> pa.RecordBatch:
    # At most 64 * ``limit`` words can reach this count threshold, which bounds the input to the top-k merge.
    candidates = vocabulary.filter(
        (F.col("count") >= num_tokens / (64 * limit))
        & (F.octet_length("word") <= MAX_SYMBOL_LENGTH)
    )
    table = candidates.orderBy(F.desc("count"), "word").limit(limit).toArrow()
    return pa.record_batch(
        {name: table[name].combine_chunks() for name in ("word", "count")}
    )


def _write_training_splits(texts: DataFrame, count: int) -> list[DataFrame]:
    """Hash-partition ``texts`` into ``count`` directories, using small row groups to balance reads across tasks."""
    if count == 1:
        return [texts]
    spark = texts.sparkSession
    output_dir = f"{get_scratch_folder(spark)}/{uuid.uuid4().hex}"
    partitioned = texts.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(count)))
    partitioned.write.option("parquet.block.size", ROW_GROUP_BYTES).partitionBy(
        "part"
    ).parquet(output_dir)
    materialized = spark.read.schema(partitioned.schema).parquet(output_dir)
    return [
        materialized.filter(F.col("part") == split_id).drop("part")
        for split_id in range(count)
    ]


def _aggregate_feature_counts(
    texts: DataFrame, num_tasks: int, model: LanguageModel
) -> np.ndarray:
    """Sum the observed and expected counts for all weights over ``texts``, using a tree aggregation per shard.

    Shards are shuffled in sparse form: ``rows`` holds the indices of rows with an observed feature, and ``values``
    holds their counts.
    """
    broadcast_model = model.shared()
    schema = "shard long, rows binary, values binary"

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = broadcast_model.value
        counts = np.zeros((2, *local_model.weights.shape), np.float32)
        for batch in batches:
            for chunk in iter_text_slices(batch["text"], SLICE_BYTES):
                maxent.accumulate_feature_counts(
                    counts,
                    local_model.tree,
                    local_model.weights,
                    *_encode_symbols(chunk, local_model)[1:],
                )
        row_counts = counts.reshape(2, -1, maxent.WIDTH)
        for offset in range(0, row_counts.shape[1], SHARD_ROWS):
            if (shard := row_counts[:, offset : offset + SHARD_ROWS])[0].any():
                yield _serialize_shard(offset, shard)

    def merge_shards(group: pa.Table) -> pa.Table:
        total = np.zeros((2, SHARD_ROWS, maxent.WIDTH))
        for _, rows, values in _deserialize_shards(group):
            total[:, rows] += values
        return pa.table(
            _serialize_shard(group["shard"][0].as_py(), total)
        ).append_column("task", group["task"][:1])

    partial_sums = texts.mapInArrow(count_features, schema).withColumn(
        "task", F.spark_partition_id()
    )
    while num_tasks > 1:
        num_tasks = math.ceil(num_tasks / FAN_IN)
        groups = partial_sums.withColumn("task", F.col("task") % num_tasks).groupBy(
            "shard", "task"
        )
        partial_sums = groups.applyInArrow(merge_shards, f"{schema}, task int")
    totals = np.zeros((2, *model.weights.shape), np.float32)
    for offset, rows, values in _deserialize_shards(partial_sums.toArrow()):
        totals.reshape(2, -1, maxent.WIDTH)[:, offset + rows] = values
    broadcast_model.destroy()
    return totals


def _serialize_shard(first: int, counts: np.ndarray) -> pa.RecordBatch:
    rows = np.flatnonzero(counts[0].any(axis=1)).astype(np.int32)
    values = counts[:, rows].astype(np.float32)
    return pa.record_batch(
        {"shard": [first], "rows": [rows.tobytes()], "values": [values.tobytes()]}
    )


def _deserialize_shards(
    shards: pa.Table,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for offset, rows, values in zip(
        shards["shard"].to_pylist(), shards["rows"], shards["values"]
    ):
        counts = np.frombuffer(values.as_buffer(), np.float32).reshape(
            2, -1, maxent.WIDTH
        )
        yield offset, np.frombuffer(rows.as_buffer(), np.int32), counts
