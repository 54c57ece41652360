"""Compute market metrics from silver and publish them for dashboards."""

from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.operators import gold, trends
from offerlake.operators.keyed import union_by_name
from offerlake.operators.silver import filter_valid_records
from offerlake.plans import inputs
from offerlake.plans.bronze import latest_run_date
from offerlake.plans.silver import build_silver, get_silver_table
from offerlake.rules import DEFAULT_RULES, Rules
from offerlake.runtime import checkpoint, run_in_parallel, resolve_output_folder
from offerlake.sources.catalog import read_table
from offerlake.sources.exports import write_csv
from offerlake.sources.tables import DatedTable, SnapshotTable


def gold_daily_volume(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count silver offers per day and board, filling missing combinations with zero."""
    return gold.daily_volume(
        gold.compute_offer_measures(
            inputs.load_silver_without_skills(spark, data_dir, rules)
        )
    )


def gold_salary_benchmarks(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the average advertised salary by contract class, board and region."""
    return gold.salary_benchmarks(
        gold.compute_offer_measures(
            inputs.load_silver_without_skills(spark, data_dir, rules)
        )
    )


def gold_skill_demand(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the top 20 skills by silver offer count."""
    return gold.skill_demand(
        gold.compute_skill_measures(inputs.load_silver(spark, data_dir, rules))
    )


def gold_regional_distribution(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank regions by silver offer count."""
    return gold.regional_distribution(
        gold.compute_offer_measures(
            inputs.load_silver_without_skills(spark, data_dir, rules)
        )
    )


def gold_market_health(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize silver in one row: offer count, completeness, description length and active boards."""
    return gold.market_health(
        gold.compute_offer_measures(inputs.load_silver(spark, data_dir, rules))
    )


def approx_salary_quartiles(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute approximate salary quartiles by contract class and region, as a benchmark robust to outliers."""
    return gold.salary_quartiles(
        inputs.load_silver_without_skills(spark, data_dir, rules)
    )


def weekly_skill_demand(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute weekly skill demand, counting each offer only in the week it first appeared."""
    valid_df = filter_valid_records(
        read_table(spark, data_dir, "bronze_offers"), rules.quality
    )
    return trends.weekly_demand(valid_df, inputs.skills(spark, data_dir, rules))


def write_gold(silver: DataFrame, out_dir: str, run_date: date) -> dict[str, DataFrame]:
    """Publish the five gold tables under ``gold/<name>/<date>``, export each to CSV and return the stored tables."""
    return _publish_tables(
        checkpoint(gold.compute_totals(gold.with_default_columns(silver, run_date))),
        out_dir,
        run_date,
    )


def update_gold(
    silver: DatedTable, out_dir: str, run_date: date
) -> dict[str, DataFrame]:
    """Publish gold like :func:`write_gold`, but read only the new and changed date partitions of silver.

    ``gold_totals`` stores each date's partial aggregates and records the partition version they were computed from.
    """
    if not silver.is_kept_by_day():
        return write_gold(silver.read(), out_dir, run_date)
    totals_table = SnapshotTable(silver.spark, f"{out_dir}/gold_totals")
    current_versions = silver.editions()
    processed_versions = totals_table.notes().get("editions", {})
    changed_dates = [
        day
        for day, version in current_versions.items()
        if processed_versions.get(str(day)) != version
    ]
    if changed_dates:
        unchanged_dfs = (
            [totals_table.read().filter(~F.col("date").isin(changed_dates))]
            if processed_versions
            else []
        )
        totals_df = union_by_name(
            [gold.compute_totals(silver.read_days(changed_dates)), *unchanged_dfs]
        ).hint("rebalance")
        totals_table.replace(
            totals_df,
            editions={str(day): version for day, version in current_versions.items()},
        )
    return _publish_tables(totals_table.read(), out_dir, run_date)


def _publish_tables(
    totals: DataFrame, out_dir: str, run_date: date
) -> dict[str, DataFrame]:
    spark = totals.sparkSession

    def publish(name: str) -> DataFrame:
        table = SnapshotTable(spark, f"{out_dir}/gold/{name}/{run_date:%Y%m%d}")
        table.replace(gold.GOLD_TABLES[name].build(totals))
        stored_df = table.read()
        write_csv(stored_df, f"{out_dir}/exports/{name}_{run_date:%Y%m%d}")
        return stored_df

    return dict(
        zip(
            gold.GOLD_TABLES,
            run_in_parallel(
                spark, *[partial(publish, name) for name in gold.GOLD_TABLES]
            ),
        )
    )


def publish_gold(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    run_date: date | None = None,
    rebuild: bool = True,
) -> DataFrame:
    """Publish the gold tables for a run date (default: the latest) and return a summary of each table.

    The tables are built from the stored silver table, which is rebuilt first by default. If ``rebuild`` is
    false and silver does not exist, the job raises :class:`~offerlake.sources.tables.MissingTable`.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    silver = (
        build_silver(spark, data_dir, out_dir, rules)
        if rebuild
        else get_silver_table(spark, out_dir).read()
    )
    publish_date = run_date or latest_run_date(
        read_table(spark, data_dir, "bronze_offers")
    )
    return union_by_name(
        df.agg(
            F.lit(name).alias("table_name"),
            F.lit(publish_date).cast("date").alias("run_date"),
            F.count("*").alias("row_count"),
            F.zeroifnull(F.sum(gold.GOLD_TABLES[name].measure)).alias("measure_total"),
        )
        for name, df in write_gold(
            silver, out_dir, publish_date or datetime.now(UTC).date()
        ).items()
    )
