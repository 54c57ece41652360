"""Word shingle sets, their min-max hash signatures, and exact Jaccard comparison within a single task."""

import math
from collections.abc import Iterator
from fractions import Fraction
from hashlib import md5
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from offerlake.llm.batches import (
    sizes_to_offsets,
    segment_starts,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from offerlake.llm.words import GOLDEN_GAMMA, Words, mix64


class ShingleSets(NamedTuple):
    """The sorted 64-bit hashes of each text's distinct shingles, concatenated into a flat array."""

    values: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build sets of ``width``-word shingles. A shorter text yields one shingle; a text with no words yields none."""
        words = Words.of(texts)
        word_counts = words.counts()
        # Zero-pad each text so that a short one still forms a complete shingle.
        starts = segment_starts(word_counts + width)
        padded = np.zeros(len(words.starts) + width * len(word_counts), np.uint64)
        padded[concat_ranges(starts, word_counts)] = words.hashes()
        rolling_hashes = padded[:-width].copy()
        for step in range(1, width):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded[step : step - width]

        sizes = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
        values = rolling_hashes[concat_ranges(starts, sizes)]
        for start, end in pairwise(sizes_to_offsets(sizes).tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values), bool)
        is_first[1:] = values[1:] != values[:-1]
        is_first[segment_starts(sizes)[sizes > 0]] = True
        return cls(values[is_first], segment_sums(is_first, sizes))

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit digest per set. Identical sets have the same digest."""
        return [
            md5(self.values[start:end]).digest()
            for start, end in pairwise(sizes_to_offsets(self.sizes).tolist())
        ]

    def signatures(self, num_permutations: int) -> np.ndarray:
        """Return one min-max hash signature per set: each permutation's minimum, then each maximum (Ji et al., 2013).

        Two sets agree on any given value with probability equal to their Jaccard similarity.
        Empty sets get all-zero signatures.
        """
        non_empty = self.sizes > 0
        starts = segment_starts(self.sizes)[non_empty]
        keys = (mix64(self.values) >> 32).astype(np.uint32)
        permuted = np.empty_like(keys)
        extrema = np.zeros((2, num_permutations, len(self.sizes)), np.uint32)
        # The keys are already random, so multiplying by an odd number is as good as a random permutation.
        multipliers = (
            mix64(
                np.arange(1, num_permutations + 1, dtype=np.uint64) * GOLDEN_GAMMA
            ).astype(np.uint32)
            | 1
        )
        for i, multiplier in enumerate(multipliers):
            np.multiply(keys, multiplier, out=permuted)
            extrema[0, i, non_empty] = np.minimum.reduceat(permuted, starts)
            extrema[1, i, non_empty] = np.maximum.reduceat(permuted, starts)
        return extrema.reshape(2 * num_permutations, -1).T


class Banding(NamedTuple):
    """LSH banding parameters. Half of the bands hold minima, and the other half the corresponding maxima."""

    bands: int
    rows: int

    @classmethod
    def for_threshold(cls, threshold: float, miss_rate: float) -> "Banding":
        """Choose a banding whose false negative rate is at most ``miss_rate`` for pairs exactly at ``threshold``."""
        rows = max((rows for rows in range(1, 9) if threshold**rows >= 0.25), default=1)
        collision_prob = min(threshold**rows, 0.99)
        return cls(
            2 * math.ceil(math.log(miss_rate) / math.log1p(-collision_prob) / 2), rows
        )

    def buckets(self, sets: ShingleSets) -> np.ndarray:
        """Return one row per set with a 64-bit bucket key for each band."""
        signatures = sets.signatures(self.bands * self.rows // 2).reshape(
            -1, self.bands, self.rows
        )
        keys = np.arange(1, self.bands + 1, dtype=np.uint64) * GOLDEN_GAMMA
        for row in range(self.rows):
            keys = mix64(keys + signatures[:, :, row])
        return keys.view(np.int64)


class _JaccardMatcher:
    """Finds the candidate sets whose exact Jaccard similarity to a query set meets the threshold."""

    def __init__(self, sets: ShingleSets, threshold: Fraction):
        self.sizes = sets.sizes
        self.starts = segment_starts(sets.sizes)
        self.threshold = threshold
        _, self.codes, frequency = np.unique(
            sets.values, return_inverse=True, return_counts=True
        )
        self.marked = np.zeros(len(frequency), bool)
        set_ids = segment_ids(sets.sizes)
        is_shared = frequency[self.codes] > 1
        self.unshared = np.bincount(set_ids[~is_shared], minlength=len(sets.sizes))
        # The Hamming distance between two parity bitmaps is a lower bound on the size of the symmetric difference.
        width = len(sets.values) // len(sets.sizes) // 16 + 1
        codes = self.codes[is_shared]
        bitmaps = np.zeros(len(sets.sizes) * width, np.uint64)
        np.bitwise_xor.at(
            bitmaps,
            set_ids[is_shared] * width + (codes >> 6) % width,
            1 << (codes & 63).astype(np.uint64),
        )
        self.bitmaps = bitmaps.reshape(-1, width)

    def similar_to(self, query: int, candidates: np.ndarray) -> np.ndarray:
        min_difference = np.bitwise_count(
            self.bitmaps[candidates] ^ self.bitmaps[query]
        ).sum(axis=1, dtype=np.int64)
        min_difference += self.unshared[candidates] + self.unshared[query]
        candidates = self._reaching(
            query,
            candidates,
            (self.sizes[candidates] + self.sizes[query] - min_difference) // 2,
        )
        if not len(candidates):
            return candidates
        query_codes = self.codes[self.starts[query] :][: self.sizes[query]]
        sizes = self.sizes[candidates]
        self.marked[query_codes] = True
        intersection_sizes = segment_sums(
            self.marked[self.codes[concat_ranges(self.starts[candidates], sizes)]],
            sizes,
        )
        self.marked[query_codes] = False
        return self._reaching(query, candidates, intersection_sizes)

    def _reaching(
        self, query: int, candidates: np.ndarray, intersection_sizes: np.ndarray
    ) -> np.ndarray:
        union_sizes = self.sizes[candidates] + self.sizes[query] - intersection_sizes
        return candidates[
            intersection_sizes * self.threshold.denominator
            >= union_sizes * self.threshold.numerator
        ]


def find_spanning_edges(
    sets: ShingleSets, cluster_ids: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of the pairs with similarity at or above ``threshold``, with fewer edges than sets.

    Sets with the same value in ``cluster_ids`` are already connected and aren't compared.
    """
    matcher = _JaccardMatcher(sets, threshold)
    unvisited = np.arange(len(cluster_ids))
    frontier = []
    while len(unvisited):
        if frontier:
            node = frontier.pop()
            discovered = matcher.similar_to(node, unvisited)
            yield from ((node, neighbour) for neighbour in discovered.tolist())
        else:
            discovered = unvisited[:1]
        if len(discovered):
            is_reached = np.isin(
                cluster_ids[unvisited], cluster_ids[discovered], kind="sort"
            )
            frontier += unvisited[is_reached].tolist()
            unvisited = unvisited[~is_reached]
