"""Exact top-k set overlap search for cases where both inputs are large.

Each probe is first scored against a fixed number of the largest sets to establish a score threshold. The remaining
rows are pruned with prefix and length filtering (Xiao, Wang, Lin and Yu, 2008). With members ordered by ascending
frequency, the overlap of two sets is bounded by the shorter of their suffixes starting at the first shared member.
A row is therefore a candidate only if it contains one of the probe's rarest members and its suffix is long enough.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions.expressions import typed_literal
from offerlake.operators.keyed import top_per_key
from offerlake.operators.search.ranking import Ranking
from offerlake.operators.search.signals import shared_terms
from offerlake.runtime import TILE_ROWS, checkpoint

SEED_TILES = 8
# Results are exact for any member ordering, so only the most frequent are sorted by frequency; the rest come first.
ORDERED_MEMBERS = 1024
# Rows with a longer suffix than this share a cell, which bounds the number of cells per probe.
DISTINCT_LENGTHS = 64


def find_top_overlaps(probes: DataFrame, rows: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` rows per probe by number of shared ``members``, requiring at least one.

    Both inputs have a key column followed by ``members``, a sorted array of distinct IDs. Probes may also have a
    ``floor`` column, a per-probe minimum score that allows early pruning.
    Returns both keys, ``score`` and ``rank``. Ties are broken by ascending row key.
    """
    probe_key = probes.columns[0]
    row_key = rows.columns[0]
    floor_cols = ["floor"] if "floor" in probes.columns else []
    ranking = Ranking(
        {"shared": shared_terms("members")},
        (probe_key, *floor_cols),
        (row_key,),
        limit,
        min_score=1,
    )
    # Rows with identical sets always tie, so only the first `limit` by key can reach the top k.
    candidates = checkpoint(
        top_per_key(rows, ["members"], [row_key], limit).drop("rank")
    )
    seeds, remaining = _split_off_largest(
        candidates, SEED_TILES * TILE_ROWS.get(rows.sparkSession)
    )
    seed_matches = ranking.over_all(probes, seeds, bounded=True).drop(
        "shared", *floor_cols
    )
    if remaining is None:
        return seed_matches

    seed_matches = checkpoint(seed_matches)
    kth_scores = seed_matches.filter(F.col("rank") == limit).select(probe_key, "score")
    min_score = F.greatest("score", F.lit(1), *floor_cols)
    probes_with_floor = (
        probes.join(kth_scores, probe_key, "left")
        .withColumn("floor", F.ceil(min_score))
        .drop("score")
    )
    ranking_with_floor = replace(ranking, probe_columns=(probe_key, "floor"))
    prefix_matches = ranking_with_floor.within_cells(
        *_filtered(probes_with_floor, remaining), repeats=True
    )
    all_matches = seed_matches.drop("rank").union(
        prefix_matches.select(probe_key, row_key, "score")
    )
    return top_per_key(all_matches, [probe_key], [F.desc("score"), row_key], limit)


def _split_off_largest(
    rows: DataFrame, num_seeds: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into roughly the ``num_seeds`` largest sets and the remainder, or ``None`` if all rows fit."""
    key = rows.columns[0]
    size = F.array_size("members")
    is_seed, num_selected = None, 0
    for cutoff, count in sorted(rows.groupBy(size).count().collect(), reverse=True):
        if num_selected + count > num_seeds:
            is_sampled = (
                F.pmod(F.xxhash64(key), F.lit(count)) < num_seeds - num_selected
            )
            is_seed = (size > cutoff) | ((size == cutoff) & is_sampled)
            break
        num_selected += count
    seeds, remaining = (
        (rows, None)
        if is_seed is None
        else (rows.filter(is_seed), rows.filter(~is_seed))
    )
    # Most scores here are ties. Sorting by key ensures that a later row never wins the tie-break.
    return seeds.sortWithinPartitions(key), remaining


def _filtered(probes: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add ``cells`` to the probes and explode the rows by ``cell``, which encodes a member and its suffix length."""
    frequencies = (
        rows.select(F.explode("members").alias("member")).groupBy("member").count()
    )
    top_frequencies = frequencies.orderBy(F.desc("count"), "member").take(
        ORDERED_MEMBERS
    )
    frequent_members = typed_literal(
        [member for member, _ in reversed(top_frequencies)], "array<long>"
    )
    max_length = min(
        probes.agg(F.max(F.array_size("members"))).first()[0] or 1, DISTINCT_LENGTHS
    )

    def cell_id(member: Column, suffix_length: Column) -> Column:
        return member * max_length + F.least(suffix_length, F.lit(max_length)) - 1

    ordered = F.concat(
        F.array_except("members", frequent_members),
        F.array_intersect(frequent_members, "members"),
    )
    min_score = F.col("floor").cast("int")
    prefix = F.slice(
        ordered, 1, F.greatest(F.array_size(ordered) - min_score + 1, F.lit(0))
    )
    cells = F.flatten(
        F.transform(
            prefix,
            lambda m: F.sequence(cell_id(m, min_score), cell_id(m, F.lit(max_length))),
        )
    )
    exploded = rows.select("*", F.posexplode(ordered).alias("place", "member"))
    cell_rows = exploded.select(
        *rows.columns,
        cell_id(F.col("member"), F.array_size("members") - F.col("place")).alias("cell")
    )
    return checkpoint(probes.withColumn("cells", cells)), cell_rows
