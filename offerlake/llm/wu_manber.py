"""Wu-Manber multi-pattern matching (Wu and Manber, 1994), over words instead of characters.

A cursor points at the last word of the search window and hashes only the block of words that ends there.
The shift table gives how far it can advance without missing a match. When the shift is zero, the suffix
hash selects a bucket of patterns, the prefix hash filters it, and the candidates are verified word by word.
Hashes are only used to prune candidates, so the result is exact.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offerlake.llm.batches import iter_bounded_slices, concat_ranges
from offerlake.llm.words import GOLDEN_GAMMA, Words, mix64

BLOCK_WORDS = 3
SLOTS_PER_BLOCK = 8
# The input is split into lanes of this many words. All lane cursors advance in one vectorized operation.
WORDS_PER_LANE = 64
COMPARISON_BATCH_SIZE = 1 << 18
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


class Patterns(NamedTuple):
    """Search tables for the patterns ``words[start : start + length]``.

    The tables index the first ``span`` words of each pattern, where ``span`` is the shortest pattern length.
    ``keys`` is sorted, and ``numbers`` holds the input index of the pattern for each key.
    """

    span: int
    block: int
    shifts: np.ndarray
    keys: np.ndarray
    numbers: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: Words, starts: np.ndarray, lengths: np.ndarray) -> "Patterns":
        span = int(lengths.min())
        block_size = min(BLOCK_WORDS, (span + 1) // 2)
        max_shift = span - block_size + 1
        word_shifts = np.full(
            len(words.starts), max_shift, np.min_scalar_type(max_shift)
        )
        for shift in reversed(range(max_shift)):
            word_shifts[starts + span - 1 - shift] = shift
        block_ends = np.flatnonzero(word_shifts < max_shift)
        shifts = np.full(
            SLOTS_PER_BLOCK * len(block_ends), max_shift, word_shifts.dtype
        )
        np.minimum.at(
            shifts,
            _block_hashes(words, block_ends, block_size) % len(shifts),
            word_shifts[block_ends],
        )

        keys = _bucket_keys(words, starts, span, block_size)
        order = np.argsort(keys).astype(np.int32)
        return cls(
            span, block_size, shifts, keys[order], order, starts[order], lengths[order]
        )

    def stops(self, text: Words) -> np.ndarray:
        """Return the candidate start positions in ``text`` that the shift table cannot rule out."""
        cursors = np.arange(self.span - 1, len(text.starts), WORDS_PER_LANE)
        lane_ends = np.minimum(cursors + WORDS_PER_LANE, len(text.starts))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                _block_hashes(text, cursors, self.block) % len(self.shifts)
            ]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, lane_ends = (
                cursors[cursors < lane_ends],
                lane_ends[cursors < lane_ends],
            )
        return np.concatenate(candidate_ends) - (self.span - 1)

    def occurrences(
        self, text: Words, pattern_words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of start positions and pattern indices for matches that do not cross a text boundary.

        ``pattern_words`` holds the words that the patterns were built from.
        """
        candidates = self.stops(text)
        text_ends = np.cumsum(text.counts())
        remaining_words = (
            text_ends[np.searchsorted(text_ends, candidates, "right")] - candidates
        )
        keys = _bucket_keys(text, candidates, self.span, self.block)
        bucket_starts = np.searchsorted(self.keys, keys)
        sizes = np.searchsorted(self.keys, keys, "right") - bucket_starts
        for batch in iter_bounded_slices(sizes, COMPARISON_BATCH_SIZE):
            positions = np.repeat(candidates[batch], sizes[batch])
            entries = concat_ranges(bucket_starts[batch], sizes[batch])
            lengths = self.lengths[entries]
            is_match = lengths <= np.repeat(remaining_words[batch], sizes[batch])
            for offset in range(lengths.max(initial=0)):
                active = np.flatnonzero(is_match & (offset < lengths))
                expected = pattern_words.take(self.starts[entries[active]] + offset)
                is_match[active] = pc.equal(
                    text.pick(positions[active] + offset).spellings(), expected
                )
            yield positions[is_match], self.numbers[entries[is_match]]


def _block_hashes(words: Words, block_ends: np.ndarray, block_size: int) -> np.ndarray:
    """Hash the ``block_size`` words ending at each position in ``block_ends``. No other words are read."""
    word_hashes = (
        words.pick((block_ends[:, None] - np.arange(block_size)).ravel())
        .hashes()
        .reshape(-1, block_size)
    )
    return mix64(word_hashes @ np.full(block_size, GOLDEN_GAMMA).cumprod())


def _bucket_keys(
    words: Words, starts: np.ndarray, span: int, block_size: int
) -> np.ndarray:
    """Pack the suffix hash, which selects the bucket, into the high 32 bits and the prefix hash into the low 32."""
    suffix_hashes, prefix_hashes = (
        _block_hashes(words, starts + length - 1, block_size)
        for length in (span, block_size)
    )
    return suffix_hashes & ~_LOW_32_BITS_MASK | prefix_hashes & _LOW_32_BITS_MASK
