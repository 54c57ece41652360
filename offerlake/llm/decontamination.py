"""Detect and remove document passages that overlap with benchmark items.

After lowercasing A-Z, text is tokenized into sequences of digits, a-z and non-ASCII characters, so matching ignores
punctuation and formatting. The benchmark index is broadcast to avoid shuffling the documents. A benchmark
larger than ``spark.offerlake.benchmarkBytes`` is searched one shard at a time, and only the findings are merged.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake.llm import batches
from offerlake.llm.batches import (
    iter_bounded_slices,
    sizes_to_offsets,
    segment_starts,
    list_array,
    segment_ids,
    concat_ranges,
    with_struct_fields,
)
from offerlake.llm.words import Words
from offerlake.llm.wu_manber import Patterns
from offerlake.operators.keyed import Lookup, union_by_name
from offerlake.runtime import ConfigLimit, SizedFrame, as_table, measure

MAX_BENCHMARK_BYTES = ConfigLimit("spark.offerlake.benchmarkBytes", 16 << 20)
WINDOW_WORDS = 10
PAIRS_PER_BATCH = 1 << 20
PASSAGES_SCHEMA = (
    "array<struct<first_word: long, end_word: long, start: long, end: long>>"
)
FINDINGS_SCHEMA = f"n_words long, passages {PASSAGES_SCHEMA}, item_ids array<string>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Search ``text`` for benchmark overlap, adding ``n_words``, the matching ``passages`` and their ``item_ids``.

    ``benchmark`` has columns ``(item_id, text)``. Each item is matched on its n-grams of ``window`` words, or in
    full if it is shorter. Overlapping or adjacent matches are merged into one passage, reported as word and
    code point offsets, both zero-based and end-exclusive. Item IDs are deduplicated and sorted as strings.

    All rows are preserved, including duplicates. Null or empty text has no words, and an item with no words never
    matches. An item with a null ID still produces passages but is omitted from ``item_ids``.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    ).dropna(subset="text")
    shards = list(_split_to_fit(measure(items.distinct())))

    def broadcast_index(shard: SizedFrame) -> Broadcast:
        return docs.sparkSession.sparkContext.broadcast(
            _Benchmark.of(shard.frame.toArrow(), window)
        )

    if len(shards) == 1:
        return with_struct_fields(docs, _search_benchmark(broadcast_index(shards[0])))
    findings = []
    for shard_broadcast in map(broadcast_index, shards):
        shard_findings = docs.select(
            _text_digest(), _search_benchmark(shard_broadcast).alias("found")
        ).select("digest", "found.*")
        findings.append(
            as_table(
                shard_findings.filter(F.size("passages") > 0).dropDuplicates(["digest"])
            )
        )
        shard_broadcast.destroy()
    return _with_merged_findings(docs, union_by_name(findings))


def count_contaminated_words() -> Column:
    """Return the total number of words in ``passages``."""
    return F.aggregate(
        "passages",
        F.lit(0).cast("long"),
        lambda total, p: total + p["end_word"] - p["first_word"],
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_share: float = 0.0,
) -> DataFrame:
    """Drop rows whose fraction of contaminated words exceeds ``max_share``, and remove the passages from the rest.

    By default, any match drops the row. Rows with no match are unchanged, including those with null text.
    """
    findings = find_contamination(
        docs.select("text", F.struct("*").alias("row")), benchmark, window
    )
    starts = F.array_prepend(F.col("passages.end"), 0)
    ends = F.array_append(F.col("passages.start"), F.length("text").cast("long"))
    clean_text = F.array_join(
        F.zip_with(
            starts, ends, lambda start, end: F.substr("text", start + 1, end - start)
        ),
        "\n",
    )
    clean_row = F.col("row").withField(
        "text", F.when(F.size("passages") > 0, clean_text).otherwise(F.col("text"))
    )
    return (
        findings.filter(count_contaminated_words() <= max_share * F.col("n_words"))
        .select(clean_row.alias("row"))
        .select("row.*")
    )


def summarize_contamination_by_item(
    findings: DataFrame, benchmark: DataFrame
) -> DataFrame:
    """Aggregate the output of :func:`find_contamination` into ``n_docs`` and ``first_doc_id`` per ``item_id``.

    Items with no matching documents remain valid for evaluating a model trained on the uncleaned corpus. Duplicate
    documents are counted separately, item IDs are deduplicated, and items with a null ID are excluded.
    """
    hits = findings.select("doc_id", F.explode("item_ids").alias("name")).groupBy(
        "name"
    )
    totals = hits.agg(
        F.count("*").alias("n_docs"), F.min("doc_id").alias("first_doc_id")
    )
    items = (
        benchmark.select("item_id", F.col("item_id").cast("string").alias("name"))
        .dropna()
        .distinct()
    )
    return items.join(totals, "name", "left").drop("name").fillna({"n_docs": 0})


def _split_to_fit(items: SizedFrame, seed: int = 0) -> Iterator[SizedFrame]:
    """Recursively split ``items`` in two by hash until each shard's measured size fits the limit or it has one item."""
    if (
        items.size <= MAX_BENCHMARK_BYTES.get(items.frame.sparkSession)
        or items.rows == 1
    ):
        yield items
        return
    in_first_half = F.xxhash64(F.lit(seed), "item_id", "text") < 0
    for half in (
        measure(items.frame.filter(condition))
        for condition in (in_first_half, ~in_first_half)
    ):
        yield from _split_to_fit(half, seed + 1) if half.rows else ()


def _text_digest() -> Column:
    return F.unhex(F.sha2(F.col("text").cast("string"), 256)).alias("digest")


def _search_benchmark(benchmark: Broadcast) -> Column:
    return batches.map_text_batches(
        lambda texts: benchmark.value.search(texts), FINDINGS_SCHEMA
    )


def _with_merged_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Merge the findings from all benchmark shards and join them to ``docs`` on the text digest."""
    digest_window = Window.partitionBy("digest").orderBy("first_word", "end_word")
    prev_max_end = F.max("end_word").over(
        digest_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = findings.select("digest", F.inline("passages")).withColumn(
        "is_new", F.col("first_word") > prev_max_end
    )
    passage = F.struct(
        F.min("first_word"), F.max("end_word"), F.min("start"), F.max("end")
    ).alias("passage")
    merged_spans = (
        spans.withColumn("number", F.count_if("is_new").over(digest_window))
        .groupBy("digest", "number")
        .agg(passage)
    )
    passages = merged_spans.groupBy("digest").agg(
        F.sort_array(F.collect_list("passage")).cast(PASSAGES_SCHEMA).alias("passages")
    )
    item_ids = F.sort_array(
        F.array_distinct(F.flatten(F.collect_list("item_ids")))
    ).alias("item_ids")
    findings_lookup = Lookup(
        passages.join(findings.groupBy("digest").agg(item_ids), "digest"),
        ["digest"],
        as_table,
    )

    word_counts = batches.map_text_batches(
        lambda texts: [Words.of(texts, _is_separator).counts()], "n_words long"
    )
    keyed_docs = docs.select(F.struct("*").alias("row"), _text_digest()).withColumn(
        "lot", F.hash(F.col("row").cast("string"))
    )
    joined = findings_lookup.attach(keyed_docs, ["lot"]).withColumn(
        "text", F.col("row.text")
    )
    array_columns = [
        F.coalesce(name, F.array()).alias(name) for name in ("passages", "item_ids")
    ]
    return batches.flatten_row_structs(
        joined.select(
            "row",
            F.struct(word_counts["n_words"].alias("n_words"), *array_columns).alias(
                "added"
            ),
        )
    )


def _is_separator(data: np.ndarray) -> np.ndarray:
    return (
        (data < 0x80)
        & (data - np.uint8(ord("0")) > 9)
        & (data - np.uint8(ord("a")) > 25)
    )


class _Benchmark(NamedTuple):
    """Inverted index of distinct benchmark n-grams. N-gram ``w`` maps to ``items[item_bounds[w] : item_bounds[w + 1]]``.

    The shortest pattern limits the Wu-Manber shift distance, so only n-grams of similar length share search tables.
    """

    item_ids: pa.Array
    spellings: pa.Array
    lengths: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray
    classes: list[tuple[np.ndarray, Patterns]]

    @classmethod
    def of(cls, table: pa.Table, window: int) -> "_Benchmark":
        table = table.sort_by("item_id")
        encoded_ids = table["item_id"].combine_chunks().dictionary_encode()
        words = Words.of(table["text"].combine_chunks(), _is_separator)
        tokens = words.spellings()
        word_counts = words.counts()
        ngram_counts = np.where(
            word_counts > 0, np.maximum(word_counts - window + 1, 1), 0
        )
        row_ids, starts = segment_ids(ngram_counts), concat_ranges(
            segment_starts(word_counts), ngram_counts
        ).astype(np.int32)
        lengths = np.minimum(word_counts, window).astype(np.int32)[row_ids]

        token_ids = tokens.dictionary_encode().indices.to_numpy()
        ngram_ids = np.zeros(len(starts), np.int64)
        for offset in range(window):
            next_token_ids = np.where(
                offset < lengths, token_ids.take(starts + offset, mode="clip") + 1, 0
            )
            _, first_indices, ngram_ids = np.unique(
                ngram_ids << 32 | next_token_ids, return_index=True, return_inverse=True
            )
        starts, lengths, item_indices = (
            starts[first_indices],
            lengths[first_indices],
            encoded_ids.indices.fill_null(-1).to_numpy()[row_ids],
        )
        posting_ngrams, posting_items = _distinct_pairs(
            ngram_ids[item_indices >= 0], item_indices[item_indices >= 0]
        )

        length_buckets = np.where(lengths == window, 0, np.frexp(lengths)[1])
        ngrams_by_bucket = [
            np.flatnonzero(length_buckets == bucket).astype(np.int32)
            for bucket in np.unique(length_buckets)
        ]
        pattern_groups = [
            (indices, Patterns.of(words, starts[indices], lengths[indices]))
            for indices in ngrams_by_bucket
        ]
        return cls(
            encoded_ids.dictionary,
            tokens,
            lengths,
            sizes_to_offsets(np.bincount(posting_ngrams, None, len(starts))),
            posting_items,
            pattern_groups,
        )

    def search(self, texts: pa.Array) -> list:
        """Search ``texts`` for benchmark n-grams and return one array per field of ``FINDINGS_SCHEMA``."""
        words = Words.of(texts, _is_separator)
        word_counts = words.counts()
        matches = [np.zeros((2, 0), np.int64)]
        for bucket_ngrams, patterns in self.classes:
            matches += [
                (positions, bucket_ngrams[pattern_ids])
                for positions, pattern_ids in patterns.occurrences(
                    words, self.spellings
                )
            ]
        positions, ngram_ids = np.hstack(matches)
        order = np.argsort(positions)
        positions, ngram_ids = positions[order], ngram_ids[order]
        row_ids = np.searchsorted(np.cumsum(word_counts), positions, "right")
        passages = _merge_word_ranges(
            words, row_ids, positions, positions + self.lengths[ngram_ids]
        )
        return [
            word_counts,
            passages,
            self._item_lists(*_distinct_pairs(row_ids, ngram_ids), len(texts)),
        ]

    def _item_lists(
        self, row_ids: np.ndarray, ngram_ids: np.ndarray, n_texts: int
    ) -> pa.Array:
        starts = self.item_bounds[ngram_ids]
        sizes = self.item_bounds[ngram_ids + 1] - starts
        pairs = [np.zeros((2, 0), np.int32)]
        for batch_slice in iter_bounded_slices(sizes, PAIRS_PER_BATCH):
            item_indices = self.items[
                concat_ranges(starts[batch_slice], sizes[batch_slice])
            ]
            pairs.append(
                _distinct_pairs(
                    np.repeat(row_ids[batch_slice], sizes[batch_slice]), item_indices
                )
            )
        row_ids, item_indices = _distinct_pairs(*np.hstack(pairs))
        return list_array(
            np.bincount(row_ids, minlength=n_texts), self.item_ids.take(item_indices)
        )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique(left.astype(np.int64) << 32 | right)
    return (pairs >> 32).astype(np.int32), pairs.astype(np.int32)


def _merge_word_ranges(
    words: Words, row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Merge overlapping or adjacent word ranges within each text. The ranges must be sorted by ``starts``."""
    running_max_end = np.maximum.accumulate(ends)
    is_new_passage = (starts > np.roll(running_max_end, 1)) | (
        np.diff(row_ids, prepend=-1) > 0
    )
    row_ids = row_ids[is_new_passage]
    starts = starts[is_new_passage]
    ends = running_max_end[np.roll(is_new_passage, -1)]
    continuation_byte_offsets = (
        np.flatnonzero(words.data & 0xC0 == 0x80) if len(row_ids) else row_ids
    )

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_byte_offsets, byte_offsets)

    word_counts = words.counts()
    word_base = segment_starts(word_counts)[row_ids]
    code_point_base = to_code_point_offsets(words.text_starts[row_ids])
    fields = {
        "first_word": starts - word_base,
        "end_word": ends - word_base,
        "start": to_code_point_offsets(words.starts[starts]) - code_point_base,
        "end": to_code_point_offsets(words.ends[ends - 1]) - code_point_base,
    }
    return list_array(
        np.bincount(row_ids, minlength=len(word_counts)),
        pa.record_batch(fields).to_struct_array(),
    )
