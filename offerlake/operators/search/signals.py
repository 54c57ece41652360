"""Match score components. A signal scores a chunk of probes against a chunk of rows."""

from collections.abc import Callable
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offerlake.operators.search.arrays import to_matrix, squared_distances, unit_rows

# Returns a score matrix with one row per probe.
Signal = Callable[[pa.RecordBatch, pa.RecordBatch], np.ndarray]

# Terms shared by more than this fraction of all pairs are cheaper to score with a dense matrix product.
DENSITY_THRESHOLD = 1 / 1000
# Block sizes: terms per dense product, and pairs expanded from posting lists at a time.
TERMS_PER_BLOCK = 512
PAIRS_PER_BLOCK = 1 << 19
# Single-character needles match very often. Up to this many are searched separately, stopping at the first match.
SINGLE_CHARACTERS = 16


def cosine(probes: pa.RecordBatch, rows: pa.RecordBatch) -> np.ndarray:
    """Return the pairwise cosine similarity of the ``embedding`` columns, or 0 where either vector is zero."""
    return (
        unit_rows(to_matrix(probes["embedding"]))
        @ unit_rows(to_matrix(rows["embedding"])).T
    )


def closeness(probes: pa.RecordBatch, rows: pa.RecordBatch) -> np.ndarray:
    """Return the pairwise negative squared Euclidean distance between the ``embedding`` columns."""
    return -squared_distances(
        to_matrix(probes["embedding"]), to_matrix(rows["embedding"])
    )


def shared_terms(
    terms_col: str, probe_weights: str | None = None, row_weights: str | None = None
) -> Signal:
    """Build a signal that counts the shared terms in ``terms_col``, or sums the products of their weights."""

    def score(probes: pa.RecordBatch, rows: pa.RecordBatch) -> np.ndarray:
        vocab = pc.unique(probes[terms_col].flatten())
        left = _Postings.of(probes, terms_col, vocab, probe_weights)
        right = _Postings.of(rows, terms_col, vocab, row_weights)
        return _sparse_product(left, right, len(vocab))

    return score


def substring_matches(needles_col: str, text_col: str) -> Signal:
    """Build a signal that counts how many of a probe's non-empty needles occur in a row's non-null ``text_col``."""

    def score(probes: pa.RecordBatch, rows: pa.RecordBatch) -> np.ndarray:
        vocab = pc.unique(probes[needles_col].flatten())
        row_idx, needle_idx = NeedleFinder(vocab).occurrences(rows[text_col])
        matches = _Postings(
            rows.num_rows, row_idx, needle_idx, np.ones(len(row_idx), np.float32)
        )
        return _sparse_product(
            _Postings.of(probes, needles_col, vocab), matches, len(vocab)
        )

    return score


class NeedleFinder:
    """Aho-Corasick matcher that searches a text for any number of distinct ``needles`` in a single pass."""

    def __init__(self, needles: pa.Array):
        self._lengths = pc.utf8_length(needles).to_numpy()
        remaining = dict(enumerate(needles.to_pylist()))
        self._apart = {
            i: remaining.pop(i)
            for i in np.flatnonzero(self._lengths == 1)[:SINGLE_CHARACTERS].tolist()
        }
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for needle_idx, needle in remaining.items():
            self._automaton.add_word(needle, needle_idx)
        self._automaton.make_automaton()

    def occurrences(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and needle indices of the distinct matches, sorted by row and then needle."""
        num_needles = len(self._lengths)
        pairs = [np.zeros(0, np.int64)]
        for needle_idx, needle in self._apart.items():
            pairs.append(
                np.flatnonzero(pc.match_substring(column, needle)) * num_needles
                + needle_idx
            )
        if len(self._automaton):
            matches = self._automaton.iter(
                "".join(column.to_numpy(zero_copy_only=False))
            )
            match_ends, needle = (
                np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
            )
            lengths = pc.utf8_length(column).to_numpy()
            row_starts = np.cumsum(lengths, dtype=np.int64) - lengths
            row_idx = np.searchsorted(row_starts, match_ends, side="right") - 1
            is_within_row = (
                match_ends + 1 - self._lengths[needle] >= row_starts[row_idx]
            )
            pairs.append((row_idx * num_needles + needle)[is_within_row])
        return np.divmod(np.unique(np.concatenate(pairs)), num_needles)


class _Postings(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with ``height`` rows and one column per term."""

    height: int
    rows: np.ndarray
    terms: np.ndarray
    amounts: np.ndarray

    @classmethod
    def of(
        cls,
        batch: pa.RecordBatch,
        terms_col: str,
        vocab: pa.Array,
        weights_col: str | None = None,
    ) -> "_Postings":
        """Build postings from ``batch``. Weights default to 1, and the resulting counts are exact in float32."""
        term_lists = batch[terms_col]
        row_idx = np.repeat(
            np.arange(len(term_lists)), term_lists.value_lengths().to_numpy()
        )
        term_idx = pc.index_in(term_lists.flatten(), vocab).fill_null(-1).to_numpy()
        weights = (
            batch[weights_col].flatten().to_numpy()
            if weights_col
            else np.ones(len(row_idx), np.float32)
        )
        return cls(
            len(term_lists),
            *(values[term_idx >= 0] for values in (row_idx, term_idx, weights))
        )

    def columns(self, terms: np.ndarray) -> np.ndarray:
        """Return the columns for the sorted ``terms`` as a dense matrix."""
        mask = np.isin(self.terms, terms)
        dense = np.zeros((self.height, len(terms)), self.amounts.dtype)
        np.add.at(
            dense,
            (self.rows[mask], np.searchsorted(terms, self.terms[mask])),
            self.amounts[mask],
        )
        return dense


def _sparse_product(left: _Postings, right: _Postings, num_terms: int) -> np.ndarray:
    """Compute ``left @ right.T`` in blocks, so intermediate matrices don't grow with the number of terms."""
    counts = np.bincount(right.terms, minlength=num_terms)
    is_dense = (
        np.bincount(left.terms, minlength=num_terms) * counts
        > DENSITY_THRESHOLD * left.height * right.height
    )
    dense_terms = np.flatnonzero(is_dense)
    first_block, *other_blocks = np.split(
        dense_terms, range(TERMS_PER_BLOCK, len(dense_terms), TERMS_PER_BLOCK)
    )
    scores = left.columns(first_block) @ right.columns(first_block).T
    for block in other_blocks:
        scores += left.columns(block) @ right.columns(block).T

    term_order = np.argsort(right.terms, kind="stable")
    ends = np.cumsum(counts)
    sparse_idx = np.flatnonzero(~is_dense[left.terms])
    for entries in np.split(
        sparse_idx,
        np.flatnonzero(
            np.diff(np.cumsum(counts[left.terms[sparse_idx]]) // PAIRS_PER_BLOCK)
        )
        + 1,
    ):
        sizes = counts[left.terms[entries]]
        left_idx = np.repeat(entries, sizes)
        right_idx = term_order[
            np.repeat(ends[left.terms[entries]] - np.cumsum(sizes), sizes)
            + np.arange(len(left_idx))
        ]
        flat_idx = left.rows[left_idx] * right.height + right.rows[right_idx]
        np.add.at(
            scores.ravel(), flat_idx, left.amounts[left_idx] * right.amounts[right_idx]
        )
    return scores
