"""Store conversations with shared prefixes deduplicated, and restore them.

A node is owned by its member with the smallest id, which also owns all deeper nodes on its own path. A conversation
is therefore a few runs of other conversations' nodes followed by its own, and one row encodes a whole run.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.prefix_trie import NODE_ID_COLUMNS, Trie, with_turn_digest
from offerlake.operators.keyed import Lookup
from offerlake.runtime import as_table, get_shuffle_partitions

# Longer runs are split into several spans so that a very long conversation can be restored in parallel.
MAX_SPAN_TURNS = 4096


class SharedTurns(NamedTuple):
    """Trie ``nodes`` with the ``role`` and ``text`` of their last turn (null for the root), and their ``spans``.

    A span maps turns ``first_depth`` to ``last_depth`` of a ``member`` to the nodes owned by ``conv_id``.
    Both are plain tables. The stored text is shorter than the original by the root's ``saved_tokens``.
    """

    nodes: DataFrame
    spans: DataFrame


def build_shared_turns(
    trie: Trie, turns: DataFrame, span_turns: int = MAX_SPAN_TURNS
) -> SharedTurns:
    """Join ``trie`` to the texts of the ``turns`` it was built from. A task shuffles each distinct text only once."""
    text_lookup = Lookup(
        with_turn_digest(turns).select("digest", "role", "text").distinct(),
        ["digest"],
        as_table,
    )
    nodes = text_lookup.attach(
        trie.nodes.join(trie.digests, NODE_ID_COLUMNS), NODE_ID_COLUMNS
    ).drop("digest")
    runs = trie.routes.filter("depth > 0").groupBy(
        "member", "conv_id", F.expr(f"depth div {span_turns}").alias("part")
    )
    spans = runs.agg(
        F.min("depth").alias("first_depth"), F.max("depth").alias("last_depth")
    )
    return SharedTurns(nodes, spans.drop("part"))


def restore_turns(shared_turns: SharedTurns) -> DataFrame:
    """Rebuild ``(conv_id, turn, role, text)`` for the members in ``shared_turns.spans``, numbering turns from 1.

    Null roles and texts are restored as empty strings, and conversations without turns produce no rows.
    """
    spans = shared_turns.spans.repartition(
        get_shuffle_partitions(shared_turns.spans.sparkSession), "member", "first_depth"
    )
    steps = spans.select(
        "member",
        "conv_id",
        F.explode(F.sequence("first_depth", "last_depth")).alias("depth"),
    )
    turns = Lookup(
        shared_turns.nodes.select(*NODE_ID_COLUMNS, "role", "text"),
        NODE_ID_COLUMNS,
        as_table,
    ).attach(steps, ["member"])
    return turns.selectExpr("member AS conv_id", "depth AS turn", "role", "text")
