"""Numerical routines for a hashed maximum-entropy language model with a hierarchical softmax.

Words are grouped into nested frequency classes (Goodman, 2001). A word's probability is the product of the
conditional probabilities along its path from the root class. Each factor is a softmax over ``WIDTH`` children.
Its logits are the children's log frequencies plus one row of weights per context feature, indexed by hashing
the feature with the class (Mikolov et al., 2011). With zero weights this reduces to a unigram model.
"""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from offerlake.llm.batches import concat_ranges
from offerlake.llm.words import GOLDEN_GAMMA, mix64

WIDTH = 16
# Lookback offsets for each feature template: bigram, trigram and skip-bigram.
CONTEXT_TEMPLATES = ((1,), (1, 2), (2,))
BATCH_TOKENS = 16_384


class ClassTree(NamedTuple):
    """Hierarchical softmax tree. Nodes are indexed symbols first, then classes; the last class is the root."""

    parents: np.ndarray
    choices: np.ndarray
    log_shares: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> "ClassTree":
        """Build a ``WIDTH``-ary Huffman tree, so that frequent symbols have the fewest softmax factors."""
        num_classes = max(1, -(-(len(counts) - 1) // (WIDTH - 1)))
        parents, child_indices = np.zeros((2, len(counts) + num_classes), np.int64)
        log_priors = np.full((num_classes, WIDTH), -np.inf, np.float32)
        heap = sorted(zip(counts.tolist(), range(len(counts))))
        for class_id in range(num_classes):
            num_children = (
                WIDTH if class_id else len(counts) - (num_classes - 1) * (WIDTH - 1)
            )
            child_counts, children = map(
                list, zip(*(heapq.heappop(heap) for _ in range(num_children)))
            )
            parents[children], child_indices[children] = class_id, range(num_children)
            log_priors[class_id, :num_children] = np.log(
                np.divide(child_counts, sum(child_counts))
            )
            heapq.heappush(heap, (sum(child_counts), len(counts) + class_id))
        return cls(parents, child_indices, log_priors)

    def paths(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the still-active positions in ``symbols``, their classes and child indices at each level, bottom-up."""
        positions = np.arange(len(symbols))
        nodes = symbols
        root = len(self.log_shares) - 1
        class_offset = len(self.parents) - len(self.log_shares)
        while len(positions):
            classes = self.parents[nodes]
            yield positions, classes, self.choices[nodes]
            non_root = np.flatnonzero(classes != root)
            positions = positions[non_root]
            nodes = classes[non_root] + class_offset


def zero_weights(rows_per_template: int) -> np.ndarray:
    return np.zeros((len(CONTEXT_TEMPLATES), rows_per_template, WIDTH), np.float32)


def log10_probabilities(
    tree: ClassTree,
    weights: np.ndarray,
    symbols: np.ndarray,
    lengths: np.ndarray,
    word_ids: np.ndarray | None = None,
) -> np.ndarray:
    """Return the log10 probability of each token in ``symbols``, a concatenation of texts with the given ``lengths``.

    ``word_ids`` distinguishes context words that share a symbol.
    """
    probs = np.ones(len(symbols))
    for positions, _, targets, exp_logits, normalizers in _iter_softmax_factors(
        tree, weights, symbols, lengths, word_ids
    ):
        probs[positions] *= (
            exp_logits.take(np.arange(0, exp_logits.size, WIDTH) + targets)
            / normalizers
        )
    return np.log10(probs)


def accumulate_feature_counts(
    counts: np.ndarray,
    tree: ClassTree,
    weights: np.ndarray,
    symbols: np.ndarray,
    lengths: np.ndarray,
    word_ids: np.ndarray | None = None,
):
    """Add each weight's observed feature count to ``counts[0]`` and its expected count to ``counts[1]``.

    Their difference is the gradient of the log likelihood.
    """
    last_writes = np.zeros(weights.shape[1], np.min_scalar_type(BATCH_TOKENS))
    for _, rows, targets, probs, normalizers in _iter_softmax_factors(
        tree, weights, symbols, lengths, word_ids
    ):
        probs *= (1 / normalizers).repeat(WIDTH).reshape(probs.shape)
        for observed, expected, template_rows in zip(*counts, rows):
            np.add.at(observed.ravel(), template_rows * WIDTH + targets, np.float32(1))
            _scatter_add_rows(expected, template_rows, probs, last_writes)


def _scatter_add_rows(
    table: np.ndarray, rows: np.ndarray, values: np.ndarray, last_writes: np.ndarray
) -> None:
    """Perform the equivalent of ``np.add.at(table, rows, values)``, using whole-row writes where possible.

    With duplicate row indices only the last write takes effect, so the overwritten updates are then added
    element-wise. ``last_writes`` is a scratch buffer with one entry per table row.
    """
    row_dtype = f"V{table.strides[0]}"
    write_ids = np.arange(len(rows), dtype=last_writes.dtype)
    sums = table.take(rows, axis=0, mode="clip")
    sums += values
    table.view(row_dtype).put(rows, sums.view(row_dtype))
    last_writes.put(rows, write_ids)
    overwritten = np.flatnonzero(last_writes.take(rows) != write_ids)
    # View float pairs as complex numbers to scatter two values per operation.
    pair_indices = np.add.outer(rows[overwritten] * (WIDTH // 2), np.arange(WIDTH // 2))
    np.add.at(
        table.ravel().view(np.complex64),
        pair_indices.ravel(),
        values.take(overwritten, axis=0).ravel().view(np.complex64),
    )


def _hash_contexts(word_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each token's preceding context words for every template, without crossing text boundaries."""
    positions = concat_ranges(0, lengths)
    contexts = np.zeros((len(CONTEXT_TEMPLATES), len(word_ids)), np.uint64)
    for context, offsets in zip(contexts, CONTEXT_TEMPLATES):
        for offset in offsets:
            context *= GOLDEN_GAMMA
            context += np.where(
                positions >= offset, np.roll(word_ids, offset) + 2, 1
            ).astype(np.uint64)
    return mix64(contexts)


def _iter_softmax_factors(
    tree: ClassTree,
    weights: np.ndarray,
    symbols: np.ndarray,
    lengths: np.ndarray,
    word_ids: np.ndarray | None,
) -> Iterator[tuple]:
    """Yield batches of softmax factors as (token positions, weight rows, target children, exp(logits), normalizers).

    Since exp(a + b) = exp(a) * exp(b), the weights are exponentiated once and reused for all tokens.
    """
    contexts = _hash_contexts(symbols if word_ids is None else word_ids, lengths)
    ones = np.ones(WIDTH, np.float32)
    salts = (
        mix64(np.arange(1, len(tree.log_shares) + 1, dtype=np.uint64) * GOLDEN_GAMMA)
        | 1
    )
    priors = np.exp(tree.log_shares)
    exp_weights = np.exp(weights) if weights.any() else ()
    for start in range(0, len(symbols), BATCH_TOKENS):
        for positions, classes, targets in tree.paths(
            symbols[start : start + BATCH_TOKENS]
        ):
            positions = positions + start
            rows = contexts.take(positions, axis=1)
            rows *= salts.take(classes)
            rows >>= 32
            rows *= weights.shape[1]
            rows >>= 32
            exp_logits = priors.take(classes, axis=0, mode="clip")
            for table, template_rows in zip(exp_weights, rows.view(np.int64)):
                exp_logits *= table.take(template_rows, axis=0, mode="clip")
            yield positions, rows.view(np.int64), targets, exp_logits, exp_logits @ ones
