"""Count BPE tokens without materializing them: a word's token count is its symbol count minus its merge count."""

import json
import re
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from offerlake.llm.batches import (
    offsets_and_bytes,
    map_text_batches,
    segment_sums,
    with_struct_fields,
)
from offerlake.llm.tokenizing import (
    SLICE_BYTES,
    WordFunction,
    make_cached_word_mapper,
    load_tokenizer,
)

MergeRanks = dict[tuple[str, str], int]


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for the ``text`` column, without a shuffle.

    ``tokenizer_file`` is a byte-level BPE tokenizer in the ``tokenizers`` JSON format. Counts match that
    library's with no tokens added or truncated, and a special token in the text counts as one token.
    Rows are counted independently, regardless of id. Null and empty texts have 0 bytes and 0 tokens.
    """
    _require_plain_bpe(json.loads(Path(tokenizer_file).read_text(encoding="utf-8")))
    map_words = make_cached_word_mapper(
        docs.sparkSession, tokenizer_file, _make_word_token_counter
    )

    def count_batch(texts: pa.Array) -> list:
        word_values = map_words(texts)
        token_counts = segment_sums(
            np.array(word_values.distinct, np.int64)[word_values.indices],
            word_values.sizes,
        )
        return [np.diff(offsets_and_bytes(texts)[0]), token_counts]

    return with_struct_fields(
        docs, map_text_batches(count_batch, "n_bytes long, n_tokens long", SLICE_BYTES)
    )


def count_merges(symbols: list[str], ranks: MergeRanks) -> int:
    """Repeatedly merge the lowest-ranked adjacent pair, leftmost first, and return the number of merges.

    Uses a doubly linked list of symbols and a min-heap of pairs, so n symbols take O(n log n).
    """
    get_rank = ranks.get
    heap = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, pairwise(symbols)))
        if rank is not None
    ]
    heapify(heap)
    # The trailing None is a sentinel for both ends, at index len(symbols) and at index -1.
    nodes = [*symbols, None]
    next_index = list(range(1, len(nodes)))
    prev_index = list(range(-1, len(symbols)))
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((nodes[left], nodes[right])) != rank:
            continue
        merged = nodes[left] = nodes[left] + nodes[right]
        nodes[right] = None
        successor = next_index[left] = next_index[right]
        prev_index[successor] = left
        num_merges += 1
        if (rank := get_rank((nodes[prev_index[left]], merged))) is not None:
            heappush(heap, (rank, prev_index[left]))
        if (rank := get_rank((merged, nodes[successor]))) is not None:
            heappush(heap, (rank, left))
    return num_merges


def _require_plain_bpe(definition: dict) -> None:
    model = definition["model"]
    if model.get("type") != "BPE" or not all(
        symbol in model["vocab"] for symbol in ByteLevel.alphabet()
    ):
        raise ValueError("Token counting needs a byte-level BPE tokenizer.")
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    for token in definition["added_tokens"]:
        unsupported += [
            name for name in ("single_word", "lstrip", "rstrip") if token[name]
        ]
        unsupported += (
            ["normalized"] if token["normalized"] and definition["normalizer"] else []
        )
    if unsupported:
        raise ValueError(
            f"Token counting doesn't support these tokenizer options: {', '.join(sorted(set(unsupported)))}"
        )


def _make_word_token_counter(definition: str) -> WordFunction:
    """Build a per-word token counter. The library only normalizes and pre-tokenizes, so its Unicode tables apply."""
    tokenizer = load_tokenizer(definition)
    config = json.loads(definition)
    merges = config["model"]["merges"]
    suffix = config["model"].get("end_of_word_suffix") or ""
    ranks = {
        tuple(pair.split(" ") if isinstance(pair, str) else pair): rank
        for rank, pair in enumerate(merges)
    }
    special_tokens = sorted(
        (token["content"] for token in config["added_tokens"]), key=len, reverse=True
    )
    split_on_special_tokens = re.compile(
        "|".join(map(re.escape, special_tokens)) or "(?!)"
    ).split
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str

    def count_word_tokens(word: str) -> int:
        segments = split_on_special_tokens(word)
        num_tokens = len(segments) - 1
        for segment in segments:
            for piece, _ in pre_tokenize(normalize(segment)):
                num_tokens += len(piece) - count_merges(
                    [*piece[:-1], piece[-1] + suffix], ranks
                )
        return num_tokens

    return lambda words: list(map(count_word_tokens, words))
