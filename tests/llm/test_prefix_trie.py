"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from offerlake.llm import band_rollup
from offerlake.llm.prefix_store import SharedTurns, restore_turns, build_shared_turns
from offerlake.llm.prefix_trie import (
    _build_sorted_steps,
    build_prefix_trie,
    with_ending_digests,
)
from offerlake.runtime import as_table
from tests.llm.corpus import frame, with_conflicting_columns
from tests.support import assert_same_rows, rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[dict]:
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = {
        node: sum(other[:-1] == node for other in ids_by_prefix if other)
        for node in ids_by_prefix
    }

    def build_node_row(node: tuple) -> dict:
        subtree = [other for other in ids_by_prefix if other[: len(node)] == node]
        ending_ids = ",".join(
            str(conv_id)
            for conv_id in ids_by_prefix[node]
            if len(conversations[conv_id]) == len(node)
        )
        return {
            "conv_id": ids_by_prefix[node][0],
            "depth": len(node),
            "parent_conv_id": ids_by_prefix[node[:-1]][0] if node else None,
            "n_convs": len(ids_by_prefix[node]),
            "n_children": child_counts[node],
            "n_leaves": sum(child_counts[other] == 0 for other in subtree),
            "saved_tokens": sum(
                (len(ids_by_prefix[other]) - 1) * len(other[-1][1])
                for other in subtree
                if other
            ),
            "ends_sha256": hashlib.sha256(ending_ids.encode()).hexdigest(),
        }

    return list(map(build_node_row, ids_by_prefix))


def to_turn_rows(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Build rows with non-contiguous turn numbers starting at null. Empty strings become null for odd conversation IDs."""
    return [
        (
            conv_id,
            3 * index - 7 if index else None,
            *[value or (None if conv_id % 2 else "") for value in turn],
        )
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]


@pytest.mark.parametrize("height, broadcast_bytes", [(32, 1 << 20), (3, 0)])
def test_branching_trie_matches_reference(spark, setting, height, broadcast_bytes):
    setting("spark.offerlake.broadcastBytes", broadcast_bytes)
    rng = random.Random(3)
    conversations = {7: [], 1000: []}
    messages = [
        ("user", "hi"),
        ("use", "rhi"),
        ("assistant", "hi"),
        ("", ""),
        ("user", "é😀" * 3000),
    ]
    for conv_id in rng.sample(range(8, 200), 60) + [-5, -40]:
        base_turns = rng.choice(list(conversations.values())[-4:])
        conversations[conv_id] = base_turns[: rng.randint(0, 20)] + rng.choices(
            messages, k=rng.choice([0, 0, 1, 4])
        )
    assert max(map(len, conversations.values())) > 9

    turns = with_conflicting_columns(
        frame(spark, to_turn_rows(conversations), TURN_SCHEMA),
        "depth",
        "digest",
        "owner",
    )
    trie = build_prefix_trie(
        turns,
        frame(spark, [(conv_id,) for conv_id in conversations], "conv_id long"),
        height,
    )
    assert_same_rows(
        with_ending_digests(trie, ids_per_piece=2).drop("n_ends", "n_chars"),
        reference_trie(conversations),
    )

    shared = SharedTurns(*map(as_table, build_shared_turns(trie, turns, span_turns=4)))
    expected_turns = [
        (conv_id, depth, *turn)
        for conv_id, conv_turns in conversations.items()
        for depth, turn in enumerate(conv_turns, 1)
    ]
    assert sorted(restore_turns(shared).collect()) == sorted(expected_turns)
    root, *descendants = rows(shared.nodes.orderBy("depth"))
    assert root["text"] is None
    assert (
        sum(len(turn[-1]) for turn in expected_turns)
        - sum(len(node["text"]) for node in descendants)
        == root["saved_tokens"]
        > 0
    )


def test_long_conversation_spans_partitions_and_needs_few_rollup_rounds(
    spark, monkeypatch
):
    rounds = []
    original_subtree_totals = band_rollup.subtree_totals
    monkeypatch.setattr(
        band_rollup,
        "subtree_totals",
        lambda *args: rounds.append(args[2]) or original_subtree_totals(*args),
    )
    turns = spark.range(30_000).selectExpr(
        "least(id % 3, 1) conv_id", "1 AS turn", "'user' AS role", "'ab' AS text"
    )
    assert (
        _build_sorted_steps(turns, None)
        .groupBy("_range")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 8000
    )

    actual = (
        build_prefix_trie(turns)
        .nodes.selectExpr("depth", "conv_id", "n_convs", "n_leaves", "saved_tokens")
        .collect()
    )
    shared_nodes = [
        (depth, 0, 2, 1, 2 * min(10_000, 10_001 - depth)) for depth in range(10_001)
    ]
    assert sorted(actual) == shared_nodes + [
        (depth, 1, 1, 1, 0) for depth in range(10_001, 20_001)
    ]
    assert rounds == [624, 18]


def test_tied_turns_sort_deterministically_and_null_conv_ids_are_ignored(spark):
    tied_turns = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 5, "user", "b"),
        (2, 5, "user", "a"),
        (None, 0, "user", "c"),
    ]
    nodes = build_prefix_trie(frame(spark, tied_turns, TURN_SCHEMA)).nodes.select(
        "depth", "conv_id", "n_convs", "n_ends"
    )
    assert sorted(nodes.collect()) == [(0, 1, 2, 0), (1, 1, 2, 0), (2, 1, 2, 2)]


def test_empty_input_produces_no_nodes(spark):
    trie = build_prefix_trie(turns := frame(spark, [], TURN_SCHEMA))
    assert (
        with_ending_digests(trie).collect()
        == restore_turns(build_shared_turns(trie, turns)).collect()
        == []
    )
