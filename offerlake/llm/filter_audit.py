"""Audit filter overlap: the rows each filter removes under every ordering, and its Shapley value.

Filtering is modeled as a cooperative game in which a coalition's value v is the number of rows that fail at least
one of its filters. The potential (Hart and Mas-Colell, 1989) is 0 for the empty coalition, and otherwise

    P(S) = (v(S) + sum(P(S - {f}) for f in S)) / |S|.

A filter's Shapley value is P(all) - P(all - {f}), and the number of rows removed at any step is the difference
between two coalition values. Rows are therefore counted once, grouped by the filters they fail, and no ordering is
actually executed. Coalitions are bitmasks. Potentials are scaled by the number of orderings to keep them integers.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions.expressions import (
    ColumnOrName,
    as_column,
    typed_literal,
    case_when,
    let,
    or_else,
)
from offerlake.operators.keyed import Lookup
from offerlake.runtime import as_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MARKUP_PATTERN = "[#$%&*|]"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
# Flag columns produced by flag_quality_issues.
QUALITY_FLAGS = ("too_short", "repetitive", "shouting", "has_markup", "is_copy")


def flag_quality_issues(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return ``doc_id``, the ``keep`` columns, a unique row ID ``lot``, and five quality flags for ``text``.

    The flags are ``too_short`` (under 100 words), ``repetitive`` (under 80% distinct words), ``shouting``
    (over 10% of code points are A-Z), ``has_markup`` (contains any of ``#$%&*|``) and ``is_copy`` (a row with a
    smaller ID has the same text). Null text is treated as empty. Rows tied for the smallest ID of their text and
    rows with a null ID are not flagged as duplicates.
    """
    text = or_else(F.col("text").cast("string"), "")

    def build_word_flags(words: Column) -> Column:
        is_repetitive = F.size(F.array_distinct(words)) * 100.0 < F.size(words) * float(
            MIN_DISTINCT_PERCENT
        )
        return F.struct(
            (F.size(words) < MIN_WORDS).alias("too_short"),
            is_repetitive.alias("repetitive"),
        )

    flagged = docs.select(
        F.struct("doc_id", *keep).alias("row"),
        let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), build_word_flags).alias(
            "words"
        ),
        (
            F.regexp_count(text, F.lit("[A-Z]")) * 100.0
            > F.length(text) * float(MAX_CAPITALS_PERCENT)
        ).alias("shouting"),
        text.rlike(MARKUP_PATTERN).alias("has_markup"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.monotonically_increasing_id().alias("lot"),
    )
    materialized = as_table(flagged)
    id_bounds = materialized.groupBy("digest").agg(
        F.min("row.doc_id").alias("first"), F.max("row.doc_id").alias("last")
    )
    canonical_id_lookup = Lookup(
        id_bounds.filter("first < last").drop("last"), ["digest"], as_table
    )
    is_duplicate = or_else(F.col("row.doc_id") > F.col("first"), False).alias("is_copy")
    return canonical_id_lookup.attach(materialized, ["lot"]).select(
        "row.*", "lot", "words.*", "shouting", "has_markup", is_duplicate
    )


def compute_coalition_values(
    df: DataFrame,
    filters: Sequence[ColumnOrName],
    group_key: ColumnOrName,
    subsets: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Return the ``rows`` count and coalition-indexed ``worth``, ``potential`` and ``marked`` arrays for each group.

    ``filters`` are failure conditions, and ``marked`` holds the coalition values for the rows matching each condition
    in ``subsets``. Null conditions are false. ``group_key`` is returned as ``part``, with null as an empty string.
    """
    failure_mask = sum(
        F.when(as_column(condition), 1 << bit).otherwise(0)
        for bit, condition in enumerate(filters)
    )
    counts = F.array(
        F.count("*"), *[F.count_if(as_column(subset)) for subset in subsets]
    ).alias("tallies")
    mask_counts = df.groupBy(
        or_else(as_column(group_key).cast("string"), "").alias("part"),
        failure_mask.alias("fails"),
    ).agg(counts)
    # The collected list is bounded: each group has at most one entry per coalition.
    group_counts = mask_counts.groupBy("part").agg(
        F.sum(F.col("tallies")[0]).alias("rows"),
        F.collect_list(F.struct("fails", "tallies")).alias("cells"),
    )
    zero = F.lit(0).cast("long")
    grand_coalition = F.lit(2 ** len(filters) - 1)

    def build_value_array(count_index: int) -> Column:
        def count_removed(coalition: Column) -> Column:
            removed = F.filter(
                "cells", lambda cell: cell["fails"].bitwiseAND(coalition) != 0
            )
            return F.aggregate(
                removed, zero, lambda total, cell: total + cell["tallies"][count_index]
            )

        return F.transform(F.sequence(F.lit(0), grand_coalition), count_removed)

    def append_potential(potentials: Column, coalition: Column) -> Column:
        filter_masks = [1 << bit for bit in range(len(filters))]
        subcoalition_sum = sum(
            F.when(
                coalition.bitwiseAND(mask) != 0, potentials[coalition - mask]
            ).otherwise(0)
            for mask in filter_masks
        )
        total = (
            F.col("worth")[coalition] * math.factorial(len(filters)) + subcoalition_sum
        )
        return F.array_append(
            potentials, F.call_function("div", total, F.bit_count(coalition))
        )

    coalition_values = group_counts.select(
        "part",
        "rows",
        build_value_array(0).alias("worth"),
        F.array(*map(build_value_array, range(1, len(subsets) + 1))),
    )
    potential = F.aggregate(
        F.sequence(F.lit(1), grand_coalition), F.array(zero), append_potential
    )
    return coalition_values.toDF("part", "rows", "worth", "marked").withColumn(
        "potential", potential
    )


def audit_filters(
    df: DataFrame,
    filters: Mapping[str, ColumnOrName],
    group_key: ColumnOrName,
    loss_conditions: Mapping[str, ColumnOrName] | None = None,
    separator: str = "",
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and ``step`` for every ordering of the named ``filters``.

    See :func:`compute_coalition_values` for ``filters`` and ``group_key``. Each of the n! orderings is labeled with
    its filter names joined by ``separator``. ``kept`` and ``removed`` count the rows the step's ``filter`` retains
    and drops. Of all rows that fail it, ``redundant`` were removed earlier and ``unique_fails`` fail no other filter.
    ``shapley`` is its removal count summed over all orderings. Each of ``loss_conditions`` adds a column counting
    the removed rows that match it. Duplicate rows are counted separately, and empty input gives an empty result.
    """
    if not filters:
        raise ValueError("An audit needs at least one filter.")
    loss_conditions, filter_masks = loss_conditions or {}, {
        name: 1 << bit for bit, name in enumerate(filters)
    }
    steps = [
        {
            "filter_order": separator.join(order),
            "step": step,
            "filter": name,
            "own": filter_masks[name],
            "after": applied_mask,
        }
        for order in permutations(filters)
        for step, (name, applied_mask) in enumerate(
            zip(order, accumulate(map(filter_masks.get, order))), 1
        )
    ]
    steps_literal = typed_literal(
        steps,
        "array<struct<filter_order: string, step: int, filter: string, own: int, after: int>>",
    )
    step_values = compute_coalition_values(
        df, list(filters.values()), group_key, list(loss_conditions.values())
    ).select("*", F.inline(steps_literal))
    coalition_values = F.col("worth")
    filter_mask = F.col("own")
    applied_mask = F.col("after")
    grand_coalition = F.lit(sum(filter_masks.values()))

    def marginal_contribution(values: Column, coalition: Column) -> Column:
        return values[coalition] - values[coalition - filter_mask]

    return step_values.select(
        "part",
        "filter_order",
        "step",
        (F.col("rows") - coalition_values[applied_mask]).alias("kept"),
        marginal_contribution(coalition_values, applied_mask).alias("removed"),
        (
            coalition_values[filter_mask]
            - marginal_contribution(coalition_values, applied_mask)
        ).alias("redundant"),
        marginal_contribution(coalition_values, grand_coalition).alias("unique_fails"),
        *[
            marginal_contribution(F.col("marked")[index], applied_mask).alias(name)
            for index, name in enumerate(loss_conditions)
        ],
        marginal_contribution(F.col("potential"), grand_coalition).alias("shapley"),
        "filter",
    )


def find_cheapest_filter_orders(
    audit: DataFrame, costs: Mapping[str, float]
) -> DataFrame:
    """Return the cheapest ``filter_order``, its ``cost`` and the ``highest_cost`` per ``part`` of :func:`audit_filters`.

    ``costs`` maps each filter to its cost per input row, defaulting to 1. All orderings retain the same rows,
    so the cheapest is the one to run. Ties are broken by ascending ``filter_order``.
    """
    cost_per_row = case_when(
        [(F.col("filter") == name, float(cost)) for name, cost in costs.items()], 1.0
    )
    order_costs = audit.groupBy("part", "filter_order").agg(
        F.sum(cost_per_row * (F.col("kept") + F.col("removed"))).alias("cost")
    )
    cheapest = F.min(F.struct(F.round("cost", 9).alias("cost"), "filter_order")).alias(
        "best"
    )
    group_costs = order_costs.groupBy("part").agg(
        cheapest, F.round(F.max("cost"), 9).alias("highest_cost")
    )
    return group_costs.select("part", "best.filter_order", "best.cost", "highest_cost")
