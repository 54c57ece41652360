"""Gold tables: small market aggregates of the silver layer for dashboards.

Every table is built from totals: partial aggregates of the measures in ``MEASURE_AGGREGATIONS`` by ``GROUPING_KEYS``,
which roll up to any grouping. A row counts offers or, if ``skill`` is set, the offers requiring it. Means, ranks and
zero-filling are deferred to the last step, so merging stored totals with a new day's matches a full recompute.
"""

import operator
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, time
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from offerlake.functions.dates import utc_date
from offerlake.functions.expressions import typed_literal, null_if, texts
from offerlake.operators.keyed import with_pushdown_barrier, ranked
from offerlake.schema import NAN_STRING, NOT_AVAILABLE

TOP_SKILLS = 20
EMPTY_VALUES = ("", NOT_AVAILABLE, NAN_STRING)
ROW_LOCATORS = ("record_id", "page_id", "position")
UNKNOWN_SOURCE = "unknown"
UNKNOWN_REGION = "Non spécifié"
QUARTILE_ACCURACY = 2000

MARKET_DIMENSIONS = ("contrat_normalized", "_source", "region")
GROUPING_KEYS = ("date", *MARKET_DIMENSIONS, "skill")
# Maps each measure to the aggregate function that merges it.
MEASURE_AGGREGATIONS = {
    **dict.fromkeys(("offers", "salaries", "salary_sum", "salaried_ids"), F.sum),
    **dict.fromkeys(
        ("cells", "filled_cells", "descriptions", "description_length"), F.sum
    ),
    "last_updated": F.max,
}


def with_default_columns(silver: DataFrame, run_date: date) -> DataFrame:
    """Add defaults for columns that an external silver table may lack, so that all gold tables can be built."""
    defaults = {
        "_processed_at": F.lit(datetime.combine(run_date, time.min, UTC)),
        "_source": F.lit(UNKNOWN_SOURCE),
        "region": F.lit(UNKNOWN_REGION),
        "skills_detected": texts([]),
    }
    return silver.withColumns(
        {name: value for name, value in defaults.items() if name not in silver.columns}
    )


def compute_offer_measures(
    silver: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row of measures per offer, plus ``passthrough_columns``. Spark prunes measures a table does not use."""
    fields = [
        field for field in silver.schema if field.name not in (*ROW_LOCATORS, "as_of")
    ]
    cells = [
        null_if(f.name, *EMPTY_VALUES) if isinstance(f.dataType, StringType) else f.name
        for f in fields
    ]
    counts = {
        "offers": F.lit(1),
        "salaries": F.isnotnull("salaire_min"),
        "salaried_ids": F.isnotnull("salaire_min") & F.isnotnull("id"),
        "cells": F.lit(len(cells)),
        "filled_cells": reduce(
            operator.add, [F.isnotnull(cell).cast("int") for cell in cells]
        ),
        "descriptions": F.isnotnull("description"),
        "description_length": F.length("description"),
    }
    return silver.select(
        *passthrough_columns,
        utc_date("_processed_at").alias("date"),
        *MARKET_DIMENSIONS,
        F.lit(None).cast("string").alias("skill"),
        *[count.cast("long").alias(name) for name, count in counts.items()],
        F.col("salaire_min").alias("salary_sum"),
        F.col("_processed_at").alias("last_updated"),
    )


def compute_skill_measures(silver: DataFrame) -> DataFrame:
    """Return one row per offer and skill, with only the columns that :func:`skill_demand` needs."""
    # With an inner explode, Spark would search each description a second time to filter out empty arrays.
    return silver.select(
        F.explode_outer("skills_detected").alias("skill"), F.lit(1).alias("offers")
    )


def compute_totals(silver: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the totals for all five gold tables in one pass over ``silver``."""
    offers = with_pushdown_barrier(
        compute_offer_measures(silver, [*by, "skills_detected"])
    )
    exploded = offers.withColumn(
        "skill", F.explode_outer(F.array_prepend("skills_detected", F.col("skill")))
    )
    offer_only_columns = [
        name for name in (*MARKET_DIMENSIONS, *MEASURE_AGGREGATIONS) if name != "offers"
    ]
    masked = exploded.withColumns(
        {name: F.when(F.isnull("skill"), F.col(name)) for name in offer_only_columns}
    )
    return merge_totals(masked, [*by, *GROUPING_KEYS])


def merge_totals(totals: DataFrame, keys: Sequence[str] = GROUPING_KEYS) -> DataFrame:
    """Aggregate ``totals`` to one row per combination of ``keys``."""
    return totals.groupBy(*keys).agg(
        *[agg_fn(name).alias(name) for name, agg_fn in MEASURE_AGGREGATIONS.items()]
    )


def running_totals(
    totals: DataFrame, keys: Sequence[str], days: Sequence[date]
) -> DataFrame:
    """Return cumulative totals by ``keys`` up to and including each ``as_of`` date in ``days``."""
    window = Window.partitionBy(*keys).orderBy("as_of")
    cumulative = {
        name: agg_fn(name).over(window) for name, agg_fn in MEASURE_AGGREGATIONS.items()
    }
    intervals = merge_totals(totals, ["as_of", *keys]).withColumns(
        {**cumulative, "until": F.lead("as_of").over(window)}
    )
    covered_days = F.filter(
        typed_literal(list(map(str, days)), "array<date>"),
        lambda day: (day >= F.col("as_of"))
        & (F.isnull("until") | (day < F.col("until"))),
    )
    return intervals.withColumn("as_of", F.explode(covered_days)).drop("until")


def _filter_offer_totals(totals: DataFrame) -> DataFrame:
    return totals.filter(F.isnull("skill"))


def daily_volume(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count offers per processing day and board, filling in zero where a board had no offers that day."""
    counts = (
        _filter_offer_totals(totals)
        .dropna(subset="_source")
        .groupBy(*by, "date", "_source")
        .agg(F.sum("offers").alias("n"))
    )
    days = counts.groupBy(*by, "date").agg(
        F.map_from_entries(F.collect_list(F.struct("_source", "n"))).alias("counts")
    )
    # The collected data is no larger than the result: one count per calendar day and board.
    grid = days.groupBy(*by).agg(
        F.collect_list(F.struct("date", "counts")).alias("days"),
        F.array_distinct(F.flatten(F.collect_set(F.map_keys("counts")))).alias(
            "sources"
        ),
    )
    cells = grid.select(*by, F.inline("days"), "sources").withColumn(
        "_source", F.explode("sources")
    )
    return cells.select(
        *by,
        "date",
        "_source",
        F.zeroifnull(F.try_element_at("counts", "_source")).alias("job_count"),
    )


def _filter_salary_rows(df: DataFrame, salary_col: str, *columns: str) -> DataFrame:
    """Keep rows with a contract type, region and salary. Most lack a region and are dropped before parsing."""
    with_region = df.filter(F.isnotnull("region")).select(
        "contrat_normalized", "region", salary_col, *columns
    )
    return with_pushdown_barrier(with_region).dropna(
        subset=["contrat_normalized", salary_col]
    )


def salary_benchmarks(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the mean advertised minimum salary by contract type, board and region."""
    groups = _filter_salary_rows(
        totals, "salary_sum", *by, "_source", "salaries", "salaried_ids"
    ).groupBy(*by, *MARKET_DIMENSIONS)
    mean = F.sum("salary_sum") / F.sum("salaries")
    return groups.agg(
        mean.alias("avg_salary"), F.sum("salaried_ids").alias("offer_count")
    )


def salary_quartiles(silver: DataFrame) -> DataFrame:
    """Compute approximate salary quartiles by contract type and region. Quartiles are robust to misparsed amounts."""
    quartiles = F.percentile_approx("salaire_min", [0.25, 0.5, 0.75], QUARTILE_ACCURACY)
    groups = _filter_salary_rows(silver, "salaire_min").groupBy(
        "contrat_normalized", "region"
    )
    return groups.agg(
        F.count("*").alias("offers"),
        *[quartiles[i].alias(name) for i, name in enumerate(("p25", "p50", "p75"))],
    )


def skill_demand(
    totals: DataFrame, by: Sequence[str] = (), limit: int = TOP_SKILLS
) -> DataFrame:
    """Return the top ``limit`` skills, ranked by offer count."""
    counts = (
        totals.dropna(subset="skill")
        .groupBy(*by, "skill")
        .agg(F.sum("offers").alias("count"))
    )
    return ranked(counts, [-F.col("count"), "skill"], limit, by)


def regional_distribution(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank regions by offer count, excluding offers outside the known regions."""
    counts = with_pushdown_barrier(
        totals.groupBy(*by, "region").agg(F.sum("offers").alias("job_count"))
    ).dropna()
    return ranked(counts, [-F.col("job_count"), "region"], by=by)


def market_health(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarize silver in one row per ``by`` group: offer count, completeness, description length and active boards."""
    return (
        _filter_offer_totals(totals)
        .groupBy(*by)
        .agg(
            F.zeroifnull(F.sum("offers")).alias("total_offers"),
            F.round(F.try_divide(F.sum("filled_cells"), F.sum("cells")), 3).alias(
                "data_completeness"
            ),
            F.round(
                F.try_divide(F.sum("description_length"), F.sum("descriptions")), 1
            ).alias("avg_desc_length"),
            # Using collect_set on the few board names keeps this a single pass; a distinct count would regroup all totals.
            F.size(F.collect_set("_source")).cast("long").alias("sources_active"),
            F.max("last_updated").alias("last_updated"),
        )
    )


class GoldTable(NamedTuple):
    """Definition of a published table: its build function, required grouping keys and count column."""

    build: Callable[..., DataFrame]
    keys: tuple[str, ...]
    measure: str


GOLD_TABLES = {
    "gold_daily_volume": GoldTable(
        daily_volume, ("skill", "date", "_source"), "job_count"
    ),
    "gold_salary_benchmarks": GoldTable(
        salary_benchmarks, MARKET_DIMENSIONS, "offer_count"
    ),
    "gold_skill_demand": GoldTable(skill_demand, ("skill",), "count"),
    "gold_regional_distribution": GoldTable(
        regional_distribution, ("region",), "job_count"
    ),
    "gold_market_health": GoldTable(
        market_health, ("skill", "_source"), "total_offers"
    ),
}
