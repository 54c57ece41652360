import json
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from offerlake.llm.packing import (
    plan_packing,
    assemble_sequences,
    karmarkar_karp_partition,
    pack_into_windows,
    pack_documents,
)
from offerlake.llm.token_counts import count_merges, count_tokens
from offerlake.llm.tokenizing import (
    split_into_words,
    supports_word_splitting,
    tokenizer_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    frame,
    generate_random_words,
    physical_plan,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_by_key, rows

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
FRAGMENTS = [
    *" \n\t\r.,'<|>1\u00a0\u2003\u0085\u3000\x1c\u0301éİΣß中😀",
    "  ",
    "the",
    "'s",
    "'LL",
    "<|endoftext|>",
    "A",
]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 40))) for _ in range(600)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "<|startoftext|><|ENDOFTEXT|>",
        " ".join(generate_random_words(rng, 20_000)),
    ]


def reference_token_ids(path: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def write_modified_tokenizer(tmp_path, name: str, **overrides) -> str:
    config = json.loads(Tokenizer.from_file(tokenizer_path(name)).to_str())
    for section, override in overrides.items():
        config[section] = (config[section] or {}) | override
    (tmp_path / name).write_text(json.dumps(config))
    return str(tmp_path / name)


def test_merges_apply_by_rank_then_left_to_right():
    ranks = {("b", "c"): 0, ("a", "b"): 1, ("a", "a"): 2, ("aa", "a"): 3}
    assert [
        count_merges(list(word), ranks)
        for word in ("", "a", "abc", "aaa", "aaaa", "aab")
    ] == [0, 0, 1, 2, 2, 1]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_token_counts_match_reference_tokenizer(spark, texts, name):
    path = tokenizer_path(name)
    assert supports_word_splitting(Tokenizer.from_file(path))
    counts_df = count_tokens(
        with_conflicting_columns(
            frame(spark, list(enumerate(texts))), "N_Tokens"
        ).coalesce(2),
        path,
    )
    expected = [
        (len((text or "").encode()), len(ids), "extra")
        for text, ids in zip(texts, reference_token_ids(path, texts))
    ]
    assert collect_by_key(
        counts_df, "doc_id", "n_bytes", "n_tokens", "with.dot"
    ) == dict(enumerate(expected))
    assert "Exchange" not in physical_plan(counts_df)


def test_word_splitting_is_independent_of_following_text():
    words, word_counts = split_into_words(
        pa.array(["", "one, two\n\n", "x", " ", "three"])
    )
    assert words.to_pylist() == [b"one", b",", b" two\n\n", b"x", b" ", b"three"]
    assert word_counts.tolist() == [0, 3, 1, 1, 1]


def test_falls_back_to_whole_texts_when_word_splitting_is_unsupported(spark, tmp_path):
    path = write_modified_tokenizer(
        tmp_path, BYTE_BPE, pre_tokenizer={"add_prefix_space": True}
    )
    assert not supports_word_splitting(Tokenizer.from_file(path))
    actual = rows(
        count_tokens(frame(spark, [(None, "One, two.\nThree")] * 2).coalesce(1), path)
    )
    assert [row["n_tokens"] for row in actual] == [
        len(reference_token_ids(path, ["One, two.\nThree"])[0])
    ] * 2


def test_rejects_tokenizer_options_that_would_change_counts(spark, tmp_path):
    with pytest.raises(ValueError, match="ignore_merges"):
        count_tokens(
            frame(spark, []),
            write_modified_tokenizer(tmp_path, BYTE_BPE, model={"ignore_merges": True}),
        )


def test_karmarkar_karp_matches_textbook_partitions():
    lengths = np.array([8, 7, 6, 5, 4])
    assert sorted(np.bincount(karmarkar_karp_partition(lengths, 2), lengths)) == [
        14,
        16,
    ]
    assert sorted(np.bincount(karmarkar_karp_partition(lengths, 3), lengths)) == [
        8,
        11,
        11,
    ]


def test_window_count_increases_until_items_fit_capacity():
    lengths = np.array([8, 7, 6, 5, 4])
    assert [
        len(set(pack_into_windows(lengths, capacity, most=5)))
        for capacity in (30, 16, 15, 8)
    ] == [1, 2, 3, 5]
    assert pack_into_windows(lengths, 15, most=2) is None


@settings(deadline=None)
@given(st.lists(st.integers(1, 150), min_size=1, max_size=40), st.integers(1, 64))
def test_chunks_cover_documents_and_sequences_without_gaps_or_overlap(sizes, capacity):
    document, start, length, sequence, offset = plan_packing(
        np.array(sizes), capacity, 0.01
    )
    assert np.bincount(document, length).tolist() == sizes and length.min() > 0
    assert (
        0
        < np.bincount(sequence, length).min()
        <= np.bincount(sequence, length).max()
        <= capacity
    )
    assert sequence.max() <= 1.01 * -(-sum(sizes) // capacity)
    for group_ids, positions in ((document, start), (sequence, offset)):
        assert positions.tolist() == [
            length[(group_ids == g) & (positions < p)].sum()
            for g, p in zip(group_ids, positions)
        ]


def test_documents_are_not_split_unless_padding_exceeds_limit():
    varied_sizes = (
        np.random.default_rng(0).lognormal(6.3, 1, 1500).astype(int).clip(1, 4096)
    )
    for sizes, expect_unsplit in ((varied_sizes, True), (np.full(500, 2100), False)):
        document, _, _, sequence, _ = plan_packing(sizes, 4096, 0.01)
        assert (len(document) == len(sizes)) == expect_unsplit
        assert sizes.sum() / (4096 * (sequence.max() + 1)) > 0.98


def test_packing_round_trips_every_document(spark, texts):
    path = tokenizer_path(WORD_BPE)
    docs_df = with_conflicting_columns(
        frame(spark, list(enumerate(texts))), "start", "ids"
    )
    packed_df = pack_documents(docs_df, path, capacity=100, end_id=2, pool_bytes=60_000)
    chunks = rows(packed_df)
    sequences = collect_by_key(
        assemble_sequences(packed_df, 100, pad_id=7), "sequence_id", "n_tokens", "ids"
    )
    expected = [[*ids, 2] for ids in reference_token_ids(path, texts)]
    reconstructed = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        assert (
            sequences[chunk["sequence_id"]][1][4 * chunk["offset"] :][
                : 4 * chunk["length"]
            ]
            == chunk["ids"]
        )
        assert (chunk["start"], chunk["doc_tokens"]) == (
            len(reconstructed[chunk["doc_id"]]),
            len(expected[chunk["doc_id"]]),
        )
        reconstructed[chunk["doc_id"]] += np.frombuffer(chunk["ids"], "<u4").tolist()
    assert reconstructed == dict(enumerate(expected))
    for n_tokens, ids in sequences.values():
        assert np.frombuffer(ids, "<u4")[n_tokens:].tolist() == [7] * (
            0 if n_tokens.bit_count() == 1 else 100 - n_tokens
        )
    assert sum(map(len, expected)) > 0.97 * 100 * len(sequences)
    assert_same_rows(
        pack_documents(
            docs_df.repartition(3), path, capacity=100, end_id=2, pool_bytes=60_000
        ),
        chunks,
    )


def test_duplicate_and_null_id_rows_are_each_packed_in_bounded_pools(spark):
    docs_df = frame(spark, [(1, "the end")] * 300 + [(None, None)])
    chunks = rows(
        pack_documents(
            docs_df, tokenizer_path(WORD_BPE), capacity=9, end_id=2, pool_bytes=5000
        )
    )
    assert (
        sorted(chunk["doc_tokens"] for chunk in chunks if chunk["start"] == 0)
        == [1] + [3] * 300
    )
    assert len({(chunk["sequence_id"], chunk["offset"]) for chunk in chunks}) == len(
        chunks
    )


def test_count_tokens_returns_no_rows_for_empty_input(spark):
    assert rows(count_tokens(frame(spark, []), tokenizer_path(WORD_BPE))) == []


@given(st.randoms(use_true_random=True), st.integers(1, 40), st.integers(1, 9))
def test_karmarkar_karp_sums_match_reference_implementation(
    rng, num_items, num_windows
):
    lengths = rng.sample(range(1, 1 << 40), num_items)
    partitions = [[0] * (num_windows - 1) + [length] for length in lengths]
    while len(partitions) > 1:
        *partitions, left, right = sorted(
            partitions, key=lambda sums: sums[-1] - sums[0]
        )
        partitions.append(sorted(map(sum, zip(left, reversed(right)))))
    assert (
        sorted(
            np.bincount(
                karmarkar_karp_partition(np.array(lengths), num_windows),
                lengths,
                num_windows,
            )
        )
        == partitions[0]
    )


@given(st.lists(st.integers(1, 150), min_size=1, max_size=40), st.integers(1, 64))
def test_only_oversized_documents_are_split_without_padding_limit(sizes, capacity):
    document, _, length, sequence, _ = plan_packing(np.array(sizes), capacity, None)
    assert np.bincount(document).tolist() == [-(-size // capacity) for size in sizes]
    assert np.bincount(sequence, length).max() <= capacity
