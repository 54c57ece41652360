"""Point-in-time history of the gold tables, with one snapshot per bronze ingestion date.

Each call writes one version under ``gold_history/``. A version holds the new snapshots as ``<table>/as_of=<date>``
and the cumulative totals that the next call resumes from, so each record is read and cleaned only once.
"""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.functions.dates import utc_date
from offerlake.operators import gold
from offerlake.operators.keyed import union_by_name
from offerlake.operators.silver import bronze_to_silver
from offerlake.plans import inputs
from offerlake.rules import DEFAULT_RULES, Rules
from offerlake.runtime import checkpoint, run_in_parallel, resolve_output_folder
from offerlake.sources.catalog import read_table
from offerlake.sources.exports import write_csv_folders
from offerlake.sources.tables import VersionedFolder

# Per table: the key columns that form a row's subject, and a mapping from metric columns to measure names.
GOLD_METRICS = {
    "gold_daily_volume": (("date", "_source"), {"job_count": "daily_volume"}),
    "gold_salary_benchmarks": (
        gold.MARKET_DIMENSIONS,
        {name: name for name in ("avg_salary", "offer_count")},
    ),
    "gold_skill_demand": (("skill",), {"count": "skill_demand"}),
    "gold_regional_distribution": (("region",), {"job_count": "regional_distribution"}),
    "gold_market_health": (
        (),
        {
            name: name
            for name in (
                "total_offers",
                "data_completeness",
                "avg_desc_length",
                "sources_active",
            )
        },
    ),
}


def gold_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    until: date | None = None,
) -> DataFrame:
    """Snapshot the five gold tables for each new ingestion date up to ``until`` and return the full metric history.

    A snapshot is immutable and covers the silver rows ingested by its date, each under its own run date.
    Records that arrive after their date's snapshot was written are included from the next snapshot onward. Each
    table is also exported under ``exports/gold_history``. The output columns are ``(as_of, measure, subject, value)``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    history = VersionedFolder(spark, f"{out_dir}/gold_history")
    unprocessed_df, days, high_watermark = _get_unprocessed_records(
        read_table(spark, data_dir, "bronze_offers", spread=True), history, until
    )
    new_totals_df = gold.compute_totals(
        bronze_to_silver(unprocessed_df, inputs.skills(spark, data_dir, rules), rules),
        ["as_of"],
    )
    if days:
        version = _write_gold_snapshots(
            new_totals_df, days, history, f"{out_dir}/exports/gold_history"
        )
        history.commit(version, last_edition=str(days[-1]), last_landing=high_watermark)

    def read_metrics(name: str) -> DataFrame:
        key_columns, measures = GOLD_METRICS[name]
        reader = spark.read.schema(
            gold.GOLD_TABLES[name].build(empty_df, ["as_of"]).schema
        )
        version_dfs = [
            reader.parquet(f"{version}/{name}") for version in history.versions()
        ] or [reader.parquet()]
        value_columns = [
            F.col(column).cast("double").alias(measure)
            for column, measure in measures.items()
        ]
        wide_df = union_by_name(version_dfs).select(
            "as_of", F.concat_ws("|", *key_columns).alias("subject"), *value_columns
        )
        return wide_df.unpivot(["as_of", "subject"], None, "measure", "value")

    empty_df = spark.createDataFrame([], new_totals_df.schema)
    return union_by_name(map(read_metrics, GOLD_METRICS)).select(
        "as_of", "measure", "subject", "value"
    )


def _get_unprocessed_records(
    bronze: DataFrame, history: VersionedFolder, until: date | None
) -> tuple[DataFrame, list[date], int]:
    """Return unprocessed records with ``as_of``, the dates needing a snapshot, and the ``landed_at`` high watermark."""
    metadata = history.notes()
    landed_at = F.col("landed_at")
    if metadata:
        bronze = bronze.filter(
            landed_at > F.timestamp_micros(F.lit(metadata["last_landing"]))
        )
    if until:
        bronze = bronze.filter(landed_at <= datetime.combine(until, time.max, UTC))
    unprocessed_df = bronze.withColumn("as_of", utc_date(landed_at))
    watermark_by_date = dict(
        unprocessed_df.groupBy("as_of").agg(F.unix_micros(F.max(landed_at))).collect()
    )
    days = sorted(
        day for day in watermark_by_date if str(day) > metadata.get("last_edition", "")
    )
    high_watermark = max(watermark_by_date.values(), default=0)
    return (
        unprocessed_df.filter(landed_at <= F.timestamp_micros(F.lit(high_watermark))),
        days,
        high_watermark,
    )


def _write_gold_snapshots(
    new_totals: DataFrame,
    days: Sequence[date],
    history: VersionedFolder,
    export_dir: str,
) -> str:
    """Write the snapshots for ``days`` from the previous totals plus ``new_totals`` and return the new version."""
    spark = new_totals.sparkSession
    version = history.next_version()
    reader = spark.read.schema(new_totals.drop("as_of").schema)
    previous_totals_dfs = [
        reader.parquet(f"{latest_version}/totals")
        for latest_version in history.versions()[-1:]
    ]
    # Add a zero-offer row so that snapshots dated before the first silver row still have market health metrics.
    baseline_df = union_by_name(
        [*previous_totals_dfs, spark.range(1, numPartitions=1).toDF("offers")]
    ).withColumn("as_of", F.lit(days[0]))
    totals_df = checkpoint(union_by_name([new_totals, baseline_df]).hint("rebalance"))

    def publish(name: str, table: gold.GoldTable) -> None:
        snapshots_df = table.build(
            gold.running_totals(totals_df, table.keys, days), ["as_of"]
        )
        snapshots_df = checkpoint(snapshots_df.hint("rebalance", "as_of"))
        snapshots_df.write.partitionBy("as_of").parquet(f"{version}/{name}")
        write_csv_folders(snapshots_df, f"{export_dir}/{name}", "as_of", days)

    publish_tasks = [partial(publish, *entry) for entry in gold.GOLD_TABLES.items()]
    run_in_parallel(
        spark,
        lambda: gold.merge_totals(totals_df).write.parquet(f"{version}/totals"),
        *publish_tasks,
    )
    return version
