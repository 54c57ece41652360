"""Tests for benchmark contamination detection. All documents and benchmark items are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerlake.llm.decontamination import (
    MAX_BENCHMARK_BYTES,
    _Benchmark,
    decontaminate,
    find_contamination,
    summarize_contamination_by_item,
)
from offerlake.llm.words import Words
from offerlake.llm.wu_manber import Patterns
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    frame,
    generate_random_words,
    physical_plan,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows

ITEM_SCHEMA = "item_id long, text string"
WORD_PATTERN = r"[0-9A-Za-z\x80-\U0010FFFF]+"


def reference_findings(text: str | None, items: list[tuple], window: int) -> dict:
    """Compute the expected matches by comparing every benchmark n-gram at every word position."""

    def tokenize(value: str | None) -> list[bytes]:
        return [word.encode().lower() for word in re.findall(WORD_PATTERN, value or "")]

    words = tokenize(text)
    matched = set()
    item_ids = set()
    for item_id, item in items:
        item_words = tokenize(item)
        for ngram in (
            item_words[start : start + window]
            for start in range(max(len(item_words) - window, 0) + bool(item_words))
        ):
            for pos in (
                pos
                for pos in range(len(words))
                if words[pos : pos + len(ngram)] == ngram
            ):
                matched.update(range(pos, pos + len(ngram)))
                item_ids.update([] if item_id is None else [str(item_id)])
    spans = [word.span() for word in re.finditer(WORD_PATTERN, text or "")]
    bounds = zip(
        sorted(matched - {pos + 1 for pos in matched}),
        sorted(matched - {pos - 1 for pos in matched}),
    )
    passages = [
        {"first_word": a, "end_word": b + 1, "start": spans[a][0], "end": spans[b][1]}
        for a, b in bounds
    ]
    return {"n_words": len(words), "passages": passages, "item_ids": sorted(item_ids)}


small_vocab_strategy = st.lists(
    st.sampled_from(
        ["a ", "A, ", "b_", "é ", "😀", "7\n", "long-winded", "abcdefghij "]
    ),
    max_size=90,
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(small_vocab_strategy.map("".join), min_size=1, max_size=5),
    st.lists(small_vocab_strategy.map("".join)),
    st.integers(1, 11),
)
def test_search_matches_brute_force_reference(texts, items, window):
    item_rows = [
        (None if index == 1 else 11 - index % 4, item)
        for index, item in enumerate(items)
    ]
    table = pa.table(
        {
            "item_id": pa.array([i for i, _ in item_rows]).cast("string"),
            "text": pa.array(items, "string"),
        }
    )
    actual = pa.table(
        _Benchmark.of(table, window).search(pa.array(texts)),
        ["n_words", "passages", "item_ids"],
    )
    assert actual.to_pylist() == [
        reference_findings(text, item_rows, window) for text in texts
    ]


def test_search_skips_hashing_many_words_in_clean_text(monkeypatch):
    rng = random.Random(1)
    hashed_counts = []
    original_hashes = Words.hashes
    items, text = (
        Words.of(pa.array([" ".join(generate_random_words(rng, count))]))
        for count in (2000, 50_000)
    )
    patterns = Patterns.of(items, np.arange(1991), np.full(1991, 10))
    monkeypatch.setattr(
        Words,
        "hashes",
        lambda words: hashed_counts.append(len(words.starts)) or original_hashes(words),
    )
    assert [
        len(positions) for positions, _ in patterns.occurrences(text, items.spellings())
    ] == [0]
    assert sum(hashed_counts) < 0.6 * 50_000


@pytest.mark.parametrize(
    "benchmark_bytes, broadcast_bytes", [(1 << 20, 1 << 20), (900, 0)]
)
def test_edge_cases_match_reference_regardless_of_benchmark_chunking(
    spark, setting, benchmark_bytes, broadcast_bytes
):
    setting(MAX_BENCHMARK_BYTES.key, benchmark_bytes)
    setting("spark.offerlake.broadcastBytes", broadcast_bytes)
    rng = random.Random(2)
    words = generate_random_words(rng, 80)
    items = [(8 + index, " ".join(words[12 * index :][:20])) for index in range(5)]
    items += [
        items[0],
        (100, items[1][1]),
        (None, "One"),
        (5, None),
        (6, "?!"),
        (7, "École"),
    ]
    long_text = " ".join(
        [
            *generate_random_words(rng, 20_000),
            *words[30:45],
            *generate_random_words(rng, 300),
            *words[:9],
        ]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "É " + ", ".join(words).upper(),
        long_text,
        long_text,
        " ".join(words[:5]),
        " ".join(words[5:10]),
    ]
    docs = [(None, words[0]), *enumerate(texts), (7, texts[7])]

    actual = find_contamination(
        with_conflicting_columns(frame(spark, docs), "digest", "passages"),
        frame(spark, items, ITEM_SCHEMA),
    )
    expected = [
        {"doc_id": i, "digest": "extra", **reference_findings(text, items, 10)}
        for i, text in docs
    ]
    assert_same_rows(actual.select(*expected[0]), expected)


def test_find_contamination_avoids_shuffle_and_handles_empty_inputs(spark):
    docs = frame(spark, [(1, "some words")])
    items = frame(spark, [(1, "words")], ITEM_SCHEMA)
    assert "Exchange" not in physical_plan(find_contamination(docs, items))
    assert find_contamination(docs.limit(0), items).collect() == []
    assert find_contamination(docs, items.limit(0)).collect() == [
        (1, "some words", 2, [], [])
    ]


def test_decontaminate_removes_passages_and_drops_documents_over_max_share(spark):
    texts = [
        "Été: what IS two, plus two? Four, I say, and no more.",
        "what is two plus two",
        "clean",
        None,
    ]
    docs = frame(spark, list(enumerate(texts)))
    items = frame(spark, [(1, "What is two plus two")], ITEM_SCHEMA)
    assert [row["text"] for row in rows(decontaminate(docs, items))] == texts[2:]
    cleaned = decontaminate(with_conflicting_columns(docs), items, max_share=0.5)
    assert cleaned.columns == with_conflicting_columns(docs).columns
    assert [row["text"] for row in rows(cleaned)] == [
        "Été: \n? Four, I say, and no more.",
        *texts[2:],
    ]


def test_summary_counts_contaminated_documents_per_item(spark):
    docs = frame(
        spark,
        [(5, "a b, a b"), (5, "a b, a b"), (3, "c d a b"), (None, "e f"), (1, None)],
    )
    items = frame(
        spark,
        [(10, "a b"), (10, "c d"), (9, "e f"), (8, "x y"), (7, None), (None, "a")],
        ITEM_SCHEMA,
    )
    findings = find_contamination(
        with_conflicting_columns(docs, "name", "n_docs"), items
    )
    summary = summarize_contamination_by_item(
        findings, with_conflicting_columns(items, "name", "n_docs")
    )
    assert sorted(summary.collect()) == [
        (7, 0, None),
        (8, 0, None),
        (9, 1, None),
        (10, 3, 3),
    ]
    assert (
        summarize_contamination_by_item(findings.limit(0), items)
        .filter("n_docs = 0")
        .count()
        == 4
    )
