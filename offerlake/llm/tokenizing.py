"""Tokenize a corpus using a per-worker cache of distinct words.

A BPE tokenizer never merges across word boundaries, and most words in a corpus are repeats. Texts are therefore
split into words with vectorized operations, and only cache misses are passed to the tokenizer.
"""

import os
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from offerlake.llm.batches import binary_array, offsets_and_bytes
from offerlake.llm.words import is_space

SLICE_BYTES = 4 << 20
MAX_CACHED_WORDS = 600_000
MAX_CACHED_WORD_LENGTH = 40

# Bytes that unambiguously start a word. Excludes control characters, spaces, and the leading bytes of
# special tokens and Unicode whitespace.
_STARTS_WORD = np.array(
    [byte > 0x20 and byte not in b"<[\xc2\xe1\xe2\xe3" for byte in range(256)]
)
_PROBE_TEXT = "It's the end.\n\nOf  a line, www.example.com,and so\ton...\r\n   (2,500.75)   \u0301e \n x.\nIn the end"

WordFunction = Callable[[list[str]], list]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return str(Path(folder, name))


def load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly into words, returning the words and the word count per text.

    Splits occur before the last whitespace preceding a word, and between a letter a-z and a full stop or comma.
    """
    offsets, data = offsets_and_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    space_indices = np.flatnonzero(is_space(data[:-1]))
    is_boundary[space_indices] = _STARTS_WORD[data[space_indices + 1]]
    # Don't split on a text's final whitespace byte: the byte after it belongs to the next text.
    is_boundary[offsets - 1] = False
    is_boundary[1:-1] |= ((data[1:] == ord(".")) | (data[1:] == ord(","))) & (
        data[:-1] - np.uint8(ord("a")) < 26
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(boundaries, data), np.diff(np.searchsorted(boundaries, offsets))


def supports_word_splitting(tokenizer: Tokenizer) -> bool:
    """Check whether a probe text containing all special tokens encodes to the same ids word by word and whole."""
    text = "\n\n".join(
        [
            "",
            *(token.content for token in tokenizer.get_added_tokens_decoder().values()),
            _PROBE_TEXT,
        ]
    )
    words = [
        word.decode() for word in split_into_words(pa.array([text]))[0].to_pylist()
    ]
    per_word_encoding = tokenizer.encode(
        words, is_pretokenized=True, add_special_tokens=False
    )
    return per_word_encoding.ids == tokenizer.encode(text, add_special_tokens=False).ids


class WordValues(NamedTuple):
    """Dictionary-encoded values: word ``i`` maps to ``distinct[indices[i]]``; ``sizes`` is the word count per text."""

    distinct: list
    indices: np.ndarray
    sizes: np.ndarray


def make_cached_word_mapper(
    spark: SparkSession,
    tokenizer_file: str,
    make_word_fn: Callable[[str], WordFunction],
) -> Callable[[pa.Array], WordValues]:
    """Build an executor-side function that maps each word in a batch of texts to its value, with caching.

    ``make_word_fn`` builds the word-to-value function from the tokenizer JSON, once per worker. The file is read
    on the driver and broadcast. If the tokenizer doesn't support word splitting, each text is treated as one word.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    can_split = supports_word_splitting(load_tokenizer(definition))
    # Each Python worker reuses its own copy of a broadcast variable, so the cache persists across tasks.
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": definition, "known": {}}
    )

    def map_words(texts: pa.Array) -> WordValues:
        state = broadcast_state.value
        if "compute" not in state:
            state["compute"] = make_word_fn(state["definition"])
        words, sizes = (
            split_into_words(texts)
            if can_split
            else (texts.cast(pa.large_binary()), np.ones(len(texts), int))
        )
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return WordValues(
            _get_or_compute(distinct_words, state["known"], state["compute"]),
            encoded.indices.to_numpy(),
            sizes,
        )

    return map_words


def _get_or_compute(words: list[bytes], cache: dict, compute: WordFunction) -> list:
    values = list(map(cache.get, words))
    miss_indices = [i for i, value in enumerate(values) if value is None]
    # Frequent words tend to be cached early, so evict the newest entries first (LIFO).
    for _ in range(min(len(cache), len(cache) + len(miss_indices) - MAX_CACHED_WORDS)):
        cache.popitem()
    for i, value in zip(
        miss_indices, compute([words[i].decode(errors="replace") for i in miss_indices])
    ):
        values[i] = value
        if len(words[i]) <= MAX_CACHED_WORD_LENGTH:
            cache[words[i]] = value
    return values
