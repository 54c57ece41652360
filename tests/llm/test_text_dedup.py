import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from offerlake.llm import text_dedup
from offerlake.llm.shingles import Banding, ShingleSets, find_spanning_edges
from offerlake.llm.text_dedup import (
    BLOCK_SHINGLES,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from offerlake.runtime import BROADCAST_BYTES, checkpoint
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    frame,
    generate_random_words,
    physical_plan,
    min_id_per_component,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_by_key, rows


def shingles_of(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = split_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_jaccard_pairs(
    shingle_sets: list[set], threshold_percent: int
) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Exact duplicates, near-duplicates around the threshold, a transitive chain, and texts with a shared passage."""
    rng = random.Random(0)
    base_doc = generate_random_words(rng, 150)
    long_doc = generate_random_words(rng, 20_000)
    passage = generate_random_words(rng, 100)

    def replace_random_words(words: list[str], num_edits: int) -> list[str]:
        replacements = dict(
            zip(
                rng.sample(range(len(words)), num_edits),
                generate_random_words(rng, num_edits),
            )
        )
        return [replacements.get(index, word) for index, word in enumerate(words)]

    documents = [base_doc] * 80 + [
        replace_random_words(base_doc, rng.randint(1, 4)) for _ in range(90)
    ]
    documents += [long_doc[6 * step : 6 * step + 100] for step in range(25)]
    documents += [
        passage + generate_random_words(rng, rng.randint(6, 30)) for _ in range(60)
    ]
    documents += [
        long_doc,
        replace_random_words(long_doc, 30),
        long_doc[500:524],
        long_doc[500:521],
        long_doc[600:624],
        long_doc[600:620],
    ]
    all_texts = (
        [" ".join(words) for words in documents]
        + EDGE_CASE_TEXTS * 2
        + ["Two Words", "two\n\twords ", "words two"]
    )
    return rng.sample(all_texts, len(all_texts))


@given(
    st.lists(st.text("abAB \n\u00a0é", max_size=30), min_size=1, max_size=12),
    st.integers(1, 5),
)
def test_shingle_sets_and_spanning_edges_match_python_sets(texts, width):
    shingle_sets = ShingleSets.of(pa.array(["x", *texts])[1:], width)
    reference_sets = [shingles_of(text, width) for text in texts]
    assert shingle_sets.sizes.tolist() == list(map(len, reference_sets))
    if reference_sets := list(filter(None, reference_sets)):
        ids = np.arange(len(reference_sets))
        non_empty_sets = ShingleSets(
            shingle_sets.values, shingle_sets.sizes[shingle_sets.sizes > 0]
        )
        edges = list(find_spanning_edges(non_empty_sets, ids, Fraction(1, 2)))
        assert min_id_per_component(ids, edges) == min_id_per_component(
            ids, find_jaccard_pairs(reference_sets, 50)
        ) and len(edges) < len(ids)


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    rng = random.Random(1)
    pairs = [
        (words[:90], words[10:])
        for words in (generate_random_words(rng, 100) for _ in range(400))
    ]
    shingle_sets = ShingleSets.of(
        pa.array(" ".join(words) for pair in pairs for words in pair), 1
    )
    signatures = shingle_sets.signatures(64)
    banding = Banding.for_threshold(0.8, 1e-6)
    matches = signatures[::2] == signatures[1::2]
    assert [matches[:, :64].mean(), matches[:, 64:].mean()] == pytest.approx(
        [0.8, 0.8], abs=0.01
    )
    assert matches.mean(axis=1).var() < 0.6 * matches[:, :64].mean(axis=1).var()
    buckets = banding.buckets(shingle_sets)
    assert (buckets[::2] == buckets[1::2]).mean() == pytest.approx(
        0.8**banding.rows, abs=0.015
    )
    assert (1 - 0.8**banding.rows) ** banding.bands <= 1e-6


@pytest.mark.parametrize(
    "block_shingles, broadcast_bytes", [(2000, 0), (500_000, 1 << 20)]
)
def test_clusters_match_brute_force(
    spark, texts, setting, block_shingles, broadcast_bytes
):
    setting(BLOCK_SHINGLES.key, block_shingles)
    setting(BROADCAST_BYTES.key, broadcast_bytes)
    shingle_sets = list(map(shingles_of, texts))
    component_ids = min_id_per_component(
        range(len(texts)), find_jaccard_pairs(shingle_sets, 85)
    )
    clusters_df = cluster_near_duplicates(
        with_conflicting_columns(frame(spark, list(enumerate(texts))), "kept"),
        threshold=0.85,
    )
    expected = {
        i: (len(shingle_sets[i]), component_id, component_id == i)
        for i, component_id in component_ids.items()
    }
    assert (
        collect_by_key(clusters_df, "doc_id", "n_shingles", "component_id", "kept")
        == expected
    )


def test_shared_passage_does_not_trigger_all_pairs_comparison(
    spark, setting, monkeypatch
):
    setting(BLOCK_SHINGLES.key, 2000)
    rng = random.Random(2)
    passage = generate_random_words(rng, 100)
    documents = [
        passage + generate_random_words(rng, rng.randint(10, 30)) for _ in range(400)
    ]
    documents += [words + ["again"] for words in documents[:10]]
    texts = [" ".join(words) for words in documents]
    assignment_counts = []
    original_fn = text_dedup.per_dealt_tile
    monkeypatch.setattr(
        text_dedup,
        "per_dealt_tile",
        lambda *args: assignment_counts.append(args[0].count()) or original_fn(*args),
    )

    # Id 20 has a second text, which links it with 21.
    docs_df = frame(spark, [*enumerate(texts), (20, texts[21] + " again")])
    actual = {
        row["doc_id"]: row["component_id"]
        for row in rows(cluster_near_duplicates(docs_df, threshold=0.85))
    }
    edges = [*find_jaccard_pairs(list(map(shingles_of, texts)), 85), (20, 21)]
    assert actual == min_id_per_component(range(len(texts)), edges) and len(edges) == 11
    assert sum(assignment_counts) < 2 * len(texts)


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_all_columns(spark):
    expected = [(None, "a b c"), (1, "a b c"), (3, None), (4, ""), (5, "first text")]
    duplicates = [
        (1, "a b c"),
        (2, "A  B C"),
        (2, "A  B C"),
        (3, None),
        (5, "second text"),
        (6, "second text"),
    ]
    docs_df = with_conflicting_columns(frame(spark, duplicates + expected), "kept")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [
        (row["doc_id"], row["text"]) for row in rows(deduplicated_df.orderBy("doc_id"))
    ] == expected


@pytest.mark.parametrize("outsiders", [20, 1000])
def test_large_pool_is_balanced_across_tasks_and_covers_all_cross_cluster_pairs(
    spark, outsiders
):
    columns = (
        "2999L AS hub",
        "id AS doc_id",
        f"if(id < {outsiders}, id, 2999) AS class",
        "128 AS weight",
    )
    assignments_df = text_dedup._assign_pool_tiles(
        spark.range(3000).selectExpr(*columns)
    )
    tiles = [
        ids
        for *_, ids in assignments_df.groupBy("low", "high")
        .agg(F.collect_list("doc_id"))
        .collect()
    ]
    assert len(tiles) >= 8 and max(map(len, tiles)) < 1200
    shares_tile = np.zeros((3000, 3000), bool)
    for ids in tiles:
        shares_tile[np.ix_(ids, ids)] = True
    assert shares_tile[:outsiders].all()

    tile_tasks_df = text_dedup.per_dealt_tile(
        checkpoint(assignments_df),
        "hub",
        lambda tile: tile.select(["task"])[:1],
        "task int",
    )
    assert physical_plan(tile_tasks_df).count("Exchange") == 1
    assert (
        np.bincount([row["task"] for row in rows(tile_tasks_df)]).max()
        <= 2 * len(tiles) / 8
    )
