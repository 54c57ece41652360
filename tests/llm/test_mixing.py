import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerlake.llm import mixing
from offerlake.llm.mixing import mix_sources, get_shard_allocation, with_targets
from offerlake.runtime import BROADCAST_BYTES
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    frame,
    with_conflicting_columns,
    split_words,
)
from tests.support import rows

SOURCE_DOCUMENT_SCHEMA = "doc_id long, source string, text string"
OPTIONS = {
    "weights": (5, 2, 1),
    "shard_words": 20_000,
    "min_shards": 4,
    "block_words": 50,
}


@pytest.fixture(scope="module")
def documents() -> list[tuple]:
    """Rows covering a skewed source, one too small for its weight, one with no words, a null source and edge cases."""
    rng = random.Random(0)
    sources = ["hot"] * 7000 + ["Small"] * 20 + ["b"] * 900 + ["é"] * 800 + [None] * 700
    regular_rows = [
        (doc_id, source, "word " * rng.randint(1, 30))
        for doc_id, source in enumerate(sources)
    ]
    edge_case_rows = [
        (-index, "b", text) for index, text in enumerate(EDGE_CASE_TEXTS, 1)
    ]
    return (
        regular_rows
        + edge_case_rows
        + [(-20, "blank", ""), (-21, "hot", "long " * 9000)]
        + [(None, "Small", "no id")] * 2
    )


@pytest.fixture(scope="module")
def mix(spark, documents):
    return mix_sources(
        with_conflicting_columns(
            frame(spark, documents, SOURCE_DOCUMENT_SCHEMA), "shard", "origin"
        ),
        **OPTIONS,
    )


@pytest.fixture(scope="module")
def drawn(mix) -> list[dict]:
    return rows(mix.rows.withColumn("partition", F.spark_partition_id()))


def reference_targets(sizes: list[int], weights: list[int]) -> list[float]:
    """Allocate the total word count by weight, capping each source at 3x its size and redistributing the excess."""
    targets, excess = [Fraction(0)] * len(sizes), Fraction(sum(sizes))
    while excess:
        active_weights = [
            weight * (target < 3 * size)
            for size, weight, target in zip(sizes, weights, targets)
        ]
        targets = [
            min(t + excess * weight / sum(active_weights), 3 * size)
            for size, weight, t in zip(sizes, active_weights, targets)
        ]
        excess = sum(sizes) - sum(targets)
    return list(map(float, targets))


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    def compute_targets(
        sizes: list[int], weights: list[int], total: int, max_epochs: int
    ) -> list[float]:
        sources = frame(
            spark, list(zip(sizes, weights)), "source_size long, weight double"
        )
        return [row["target"] for row in rows(with_targets(sources, total, max_epochs))]

    assert compute_targets([10, 60, 930, 0], [5, 2, 1, 5], 1000, 3) == [30, 180, 790, 0]
    assert compute_targets([10, 10, 10], [1, 0, 3], 20, 3) == [5, 0, 15]
    assert compute_targets([10, 20], [1, 1], 1000, 3) == [30, 60]


def test_shard_allocation_preserves_quotas_and_matches_random_shuffle_variance():
    quotas = np.array([700_000, 290_000, 0, 10_003])
    num_shards = 1001
    offsets, counts = map(
        np.array,
        zip(
            *(
                get_shard_allocation(quotas, num_shards, shard, seed=0)
                for shard in range(num_shards)
            )
        ),
    )
    assert (counts.sum(axis=0) == quotas).all() and (
        offsets == counts.cumsum(axis=0) - counts
    ).all()
    assert np.ptp(counts.sum(axis=1)) == 1
    assert counts[:, 0].var() == pytest.approx(
        quotas.sum() / num_shards * 0.7 * 0.3, rel=0.2
    )


def test_sources_meet_targets_by_sampling_whole_documents_evenly(documents, mix, drawn):
    sizes, sampled_words = Counter(), Counter()
    for _, source, text in documents:
        sizes[source] += len(split_words(text))
    for row in drawn:
        sampled_words[row["source"]] += len(split_words(row["text"]))
    sources = ["Small", "b", "blank", "hot", "é", None]
    targets = dict(
        zip(sources, reference_targets([sizes[s] for s in sources], [5, 2, 1, 5, 2, 1]))
    )
    ledger = rows(mix.ledger)
    assert len(ledger) == len(documents)
    assert {(row["source"], row["source_size"], row["target"]) for row in ledger} == {
        (source, sizes[source], targets[source]) for source in sources
    }
    assert sampled_words["Small"] == 3 * sizes["Small"]
    assert [sampled_words[source] for source in sources] == pytest.approx(
        list(targets.values()), abs=15
    )

    copies = Counter(row["doc_id"] for row in drawn)
    assert copies[None] == 6 and copies[-1] == copies[-2] == copies[-3] == 0
    for doc_id, source, _ in documents[:9420]:
        assert copies[doc_id] - targets[source] // sizes[source] in (0, 1)


def test_each_partition_is_a_shuffled_shard_with_global_source_proportions(drawn):
    assert all(
        row["partition"] == row["shard"] and row["origin"] == row["with.dot"] == "extra"
        for row in drawn
    )
    global_hot_fraction = np.mean([row["source"] == "hot" for row in drawn])
    for shard in range(8):
        is_hot = np.array(
            [row["source"] == "hot" for row in drawn if row["shard"] == shard]
        )
        assert is_hot.mean() == pytest.approx(global_hot_fraction, abs=0.1)
        assert np.diff(is_hot).mean() > 0.4


def test_mix_is_deterministic_across_partitioning_and_join_strategies(
    spark, documents, drawn, setting
):
    setting(BROADCAST_BYTES.key, 0)
    rerun = mix_sources(
        frame(spark, documents[::-1], SOURCE_DOCUMENT_SCHEMA).repartition(3), **OPTIONS
    )
    assert [(row["doc_id"], row["shard"]) for row in rows(rerun.rows)] == [
        (r["doc_id"], r["shard"]) for r in drawn
    ]


def test_named_weights_exclude_unlisted_sources(spark):
    docs = frame(
        spark,
        [(1, "a", "x y"), (2, None, "x y"), (3, "c", "x y")],
        SOURCE_DOCUMENT_SCHEMA,
    )
    assert Counter(
        row["doc_id"] for row in rows(mix_sources(docs, {"a": 2, None: 1}).rows)
    ) == {1: 2, 2: 1}


def test_duplicate_rows_meet_target_within_one_document_and_spread_across_shards(spark):
    documents = [(1, "a", "word " * 10)] * 5000 + [
        (doc_id, "b", "word " * 10) for doc_id in range(2, 5002)
    ]
    sampled = rows(
        mix_sources(
            frame(spark, documents, SOURCE_DOCUMENT_SCHEMA), **OPTIONS
        ).rows.filter("source = 'a'")
    )
    assert 10 * len(sampled) == pytest.approx(100_000 * 5 / 7, abs=5)
    assert max(Counter(row["shard"] for row in sampled).values()) < len(sampled) / 4


def test_targets_are_met_with_more_sources_than_streams(spark, monkeypatch):
    monkeypatch.setattr(mixing, "STREAMS", 7)
    sizes = [3 * (1 + source % 40) for source in range(300)]
    documents = [
        (i, f"{source:03}", "a b c")
        for source, size in enumerate(sizes)
        for i in range(size // 3)
    ]
    sampled = rows(
        mix_sources(frame(spark, documents, SOURCE_DOCUMENT_SCHEMA), **OPTIONS).rows
    )
    doc_counts = Counter(int(row["source"]) for row in sampled)
    assert [3 * doc_counts[source] for source in range(300)] == pytest.approx(
        reference_targets(sizes, [5, 2, 1] * 100), abs=1.5
    )
    for shard in range(4):
        positions = [row["place"] for row in sampled if row["shard"] == shard]
        assert positions == list(range(len(positions)))
