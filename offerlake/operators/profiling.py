"""Data profiling: missing values, frequent values and distinct counts. Each function scans its input once."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions.expressions import typed_literal, null_if, percent
from offerlake.functions.text import is_blank
from offerlake.operators.keyed import top_per_key, union_by_name
from offerlake.runtime import checkpoint
from offerlake.schema import NOT_SPECIFIED, REQUIRED_FIELDS

WARN_AT_MISSING_PCT = 30
DISTINCT_COUNT_ERROR = 0.01


def count_required_nulls(
    offers: DataFrame, by: Sequence[str] = (), fields: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Count null and blank values per group and field."""
    field_metrics = [
        F.struct(
            F.lit(name).alias("field"),
            F.count("*").alias("total"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.count_if(F.isnotnull(name) & is_blank(name)).alias("blank_count"),
        )
        for name in fields
    ]
    return (
        offers.groupBy(*by)
        .agg(F.array(*field_metrics).alias("fields"))
        .select(*by, F.inline("fields"))
    )


def count_missing_values(offers: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count null, empty or 'Non précisé' values per field, and flag fields with a high missing rate."""
    types = dict(offers.dtypes)
    values = [
        null_if(name, "", NOT_SPECIFIED) if types[name] == "string" else name
        for name in fields
    ]
    counts = offers.agg(
        F.count("*").alias("rows"),
        *[F.count(v).alias(name) for name, v in zip(fields, values)]
    )
    missing = F.col("rows") - F.col("present")
    return counts.unpivot("rows", list(fields), "field", "present").select(
        "field",
        missing.alias("missing"),
        "present",
        percent(missing, "rows").alias("missing_pct"),
        percent("present", "rows").alias("present_pct"),
        (percent(missing, "rows") >= WARN_AT_MISSING_PCT)
        .eqNullSafe(True)
        .alias("warn"),
    )


class Facet(NamedTuple):
    """A dimension whose values are ranked by frequency. ``values`` is an array column of each row's values."""

    name: str
    values: Column
    limit: int


def top_values(*inputs: tuple[DataFrame, Sequence[Facet]]) -> DataFrame:
    """Return each facet's most frequent values, with the percentage of its input rows that contain them."""

    def explode_facets(df: DataFrame, facets: Sequence[Facet]) -> DataFrame:
        # The empty string is never a real value, so use it as a sentinel for counting rows.
        facet_structs = [
            F.struct(
                F.lit(f.name).alias("facet"),
                F.array_union(F.array_compact(f.values), F.lit([""])).alias("list"),
            )
            for f in facets
        ]
        return df.select(F.inline(F.array(*facet_structs))).select(
            "facet", F.explode("list").alias("value")
        )

    facet_values = union_by_name(explode_facets(df, facets) for df, facets in inputs)
    counts = checkpoint(
        facet_values.groupBy("facet", "value").agg(F.count("*").alias("offers"))
    )
    is_value = F.col("value") != ""
    totals = counts.groupBy("facet").agg(
        F.sum(F.when(~is_value, F.col("offers"))).alias("rows"),
        F.count_if(is_value).alias("distinct_values"),
        F.sum(F.when(is_value, F.col("offers"))).alias("mentions"),
    )
    limits = {facet.name: facet.limit for _, facets in inputs for facet in facets}
    ranked = top_per_key(
        counts.filter(is_value),
        ["facet"],
        [F.desc("offers"), "value"],
        max(limits.values()),
    )
    ranked = ranked.filter(
        F.col("rank") <= typed_literal(limits, "map<string,int>")[F.col("facet")]
    )
    return ranked.join(totals, "facet").select(
        "facet",
        "rank",
        "value",
        "offers",
        percent("offers", "rows").alias("pct"),
        "distinct_values",
        "mentions",
    )


def estimate_distinct_counts(
    offers: DataFrame, measures: Mapping[str, str]
) -> DataFrame:
    """Compute record counts and approximate distinct counts per board and overall.

    ``measures`` maps output names to input columns. Only fixed-size sketches are shuffled. The columns are
    unpivoted so that a single sketch aggregate handles all of them.
    """
    columns = [F.col(column).alias(name) for name, column in measures.items()]
    # A zero-weight placeholder ensures the grand total row exists even when there are no offers.
    placeholder = offers.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("weight")
    )
    weighted = union_by_name(
        [offers.select("board", F.lit(1).alias("weight"), *columns), placeholder]
    )
    unpivoted = weighted.unpivot(
        ["board", "weight"], list(measures), "measure", "value"
    )
    estimates = unpivoted.groupingSets(
        [("measure", "board"), ("measure",)], "measure", "board"
    ).agg(
        F.when(F.grouping("board") == 1, "all").otherwise("board").alias("scope"),
        F.sum("weight").alias("records"),
        F.approx_count_distinct("value", DISTINCT_COUNT_ERROR).alias("estimate"),
    )
    is_overall = F.col("scope") == "all"
    board = F.when(is_overall, "*").otherwise(F.col("board")).alias("board")
    grouped = estimates.filter(is_overall | (F.col("records") > 0)).groupBy(
        "scope", board, "records"
    )
    return grouped.agg(
        *[
            F.max(F.when(F.col("measure") == name, F.col("estimate"))).alias(name)
            for name in measures
        ]
    )
