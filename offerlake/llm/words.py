"""Vectorised word splitting, hashing and counting for batches of texts."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.batches import (
    binary_array,
    sizes_to_offsets,
    offsets_and_bytes,
    concat_ranges,
    iter_text_slices,
)
from offerlake.runtime import limit_arrow_batch_size

COUNT_BATCH_BYTES = 8 << 20
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which every input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


class Words(NamedTuple):
    """The words in a batch of texts, stored as byte ranges into the ASCII-lowercased buffer ``data``."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        is_separator: Callable[[np.ndarray], np.ndarray] = is_space,
    ) -> "Words":
        # Pad with eight newlines to separate the texts and keep eight-byte reads of any word in bounds.
        empty = pa.scalar("", texts.type)
        padding = pa.scalar("\n" * 8, texts.type)
        offsets, data = offsets_and_bytes(
            pc.binary_join_element_wise(pc.ascii_lower(texts), empty, padding)
        )
        boundaries = np.flatnonzero(np.diff(is_separator(data), prepend=True))
        return cls(data, offsets, boundaries[::2].copy(), boundaries[1::2].copy())

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(np.searchsorted(self.starts, self.text_starts))

    def pick(self, indices: np.ndarray) -> "Words":
        """Select the words at ``indices``, in that order."""
        return self._replace(starts=self.starts[indices], ends=self.ends[indices])

    def spellings(self) -> pa.Array:
        """Return the bytes of each word."""
        lengths = self.ends - self.starts
        return binary_array(
            sizes_to_offsets(lengths), self.data[concat_ranges(self.starts, lengths)]
        )

    def leading_bytes(self) -> np.ndarray:
        """Return the first eight bytes of each word as a little-endian integer."""
        return self._read(self.starts, self.ends)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        lengths = self.ends - self.starts
        hashes = mix64(self.leading_bytes() + lengths.view(np.uint64) * GOLDEN_GAMMA)
        long_word_ids = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_word_ids] - 1) >> 3
        word_ids = np.repeat(long_word_ids, n_tail_chunks)
        chunk_offsets = 8 * concat_ranges(1, n_tail_chunks)
        tail_chunks = self._read(
            self.starts[word_ids] + chunk_offsets, self.ends[word_ids]
        )
        np.add.at(
            hashes,
            word_ids,
            mix64(tail_chunks - chunk_offsets.view(np.uint64) * GOLDEN_GAMMA),
        )
        return hashes

    def _read(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return uint64_view[starts] & _LOW_BYTE_MASKS.take(ends - starts, mode="clip")


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each full string, including empty strings."""
    offsets, data = offsets_and_bytes(values)
    return Words(np.pad(data, (0, 8)), offsets, offsets[:-1], offsets[1:]).hashes()


def count_words(docs: DataFrame, tokenize: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """Split the ``text`` column with ``tokenize`` and return ``(word, count)``, pre-aggregating before the shuffle."""
    limit_arrow_batch_size(docs.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_text_slices(batch["text"], COUNT_BATCH_BYTES):
                words, counts = tokenize(texts).value_counts().flatten()
                yield pa.record_batch({"word": words.cast(texts.type), "count": counts})

    partial_counts = docs.select(F.col("text").cast("string")).mapInArrow(
        count_partition, "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
