"""Normalize individual boards to the standard schema, merge boards, and deduplicate offers."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.operators import duplicates, standardize
from offerlake.operators.profiling import count_required_nulls
from offerlake.runtime import (
    checkpoint,
    run_in_parallel,
    measure,
    resolve_output_folder,
)
from offerlake.schema import OFFER_FIELDS, STORED_FIELDS
from offerlake.sources.catalog import read_table
from offerlake.sources.exports import write_csv, write_report

log = logging.getLogger(__name__)

MERGE_PRIORITY = ("france_travail", "arbeitnow", "jsearch", "linkedin")


def standardize_france_travail(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """France Travail's offers with clean cities, contracts and dates, each job once, also saved as CSV."""
    return _standardize(spark, data_dir, standardize.FRANCE_TRAVAIL, out_dir, run_at)


def standardize_arbeitnow(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Strip HTML and placeholders from Arbeitnow offers, drop incomplete and duplicate rows, and export to CSV."""
    return _standardize(spark, data_dir, standardize.ARBEITNOW, out_dir, run_at)


def standardize_linkedin(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Keep LinkedIn offers that have a description, deduplicate by title and URL, and export to CSV."""
    return _standardize(spark, data_dir, standardize.LINKEDIN, out_dir, run_at)


def _standardize(
    spark: SparkSession,
    data_dir: str,
    standard: standardize.BoardStandardizer,
    out_dir: str | None,
    run_at: datetime | None,
) -> DataFrame:
    out_dir, board = resolve_output_folder(spark, out_dir), standard.board
    bronze = read_table(spark, data_dir, "bronze_offers", spread=True)
    cleaned = standard.clean(bronze.filter(F.col("board") == board))
    offers, _ = run_in_parallel(
        spark,
        lambda: measure(standard.finish(cleaned, run_at or datetime.now(UTC))),
        lambda: write_report(
            count_required_nulls(cleaned), out_dir, f"{board}_required_nulls"
        ),
    )
    if offers.rows:
        run_in_parallel(
            spark,
            lambda: write_csv(
                offers.frame.select(*STORED_FIELDS),
                f"{out_dir}/exports/{board}_standardized",
            ),
            lambda: write_report(
                offers.frame.groupBy("contrat").count(), out_dir, f"{board}_contracts"
            ),
        )
    else:
        log.warning("No %s offer is usable, so nothing was exported.", board)
    return offers.frame.drop("scraped_at")


def merge_sources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the four CSV boards, keep the highest-priority board's record for each id, and export to CSV."""
    out_dir, fields = resolve_output_folder(spark, out_dir), (
        *OFFER_FIELDS,
        "competences_extraites",
    )
    bronze = read_table(spark, data_dir, "bronze_offers").select(
        "record_id", "board", *fields
    )
    merged = checkpoint(duplicates.merge_by_priority([bronze], MERGE_PRIORITY, fields))
    run_in_parallel(
        spark,
        lambda: write_csv(merged.select(*fields), f"{out_dir}/exports/merged_offers"),
        lambda: write_report(
            merged.groupBy("source").count(), out_dir, "merged_sources"
        ),
    )
    return merged


def dedup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record for each offer id across all runs and boards, with its occurrence count."""
    bronze = read_table(spark, data_dir, "bronze_offers")
    return duplicates.deduplicate_by_id(
        bronze.select("record_id", "board", *OFFER_FIELDS)
    )


def dedup_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record for each content key, deduplicating reposts under other ids or on other boards."""
    bronze = read_table(spark, data_dir, "bronze_offers")
    return duplicates.deduplicate_by_content(
        bronze.select("record_id", "board", "id", *duplicates.CONTENT_KEY, "url")
    )


def link_duplicate_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each record to a canonical job by transitively linking records that share an id, content or URL."""
    return duplicates.link_jobs(
        read_table(spark, data_dir, "bronze_offers", spread=True)
    )
