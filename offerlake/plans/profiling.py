"""Enrich offers with skills and coordinates, and profile data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.functions.text import split_list
from offerlake.operators import profiling
from offerlake.operators.enrichment import COORDINATES, geocode, with_data_skills
from offerlake.operators.profiling import Facet
from offerlake.operators.silver import filter_valid_records
from offerlake.rules import DEFAULT_RULES, Rules
from offerlake.runtime import checkpoint, run_in_parallel, resolve_output_folder
from offerlake.schema import OFFER_FIELDS
from offerlake.sources.catalog import read_table
from offerlake.sources.exports import write_csv, write_report

ENRICHED_BOARD = "france_travail"
PROFILED_FIELDS = (
    "titre",
    "entreprise",
    "ville",
    "contrat",
    "salaire",
    "competences_extraites",
    *COORDINATES,
)


def _load_offers_with_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    offers = read_table(spark, data_dir, "bronze_offers", spread=True).filter(
        F.col("board") == ENRICHED_BOARD
    )
    return with_data_skills(offers.select("record_id", *OFFER_FIELDS))


def _load_enriched_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return geocode(
        _load_offers_with_skills(spark, data_dir),
        read_table(spark, data_dir, "gazetteer"),
    ).drop("place_id")


def _enriched_facets() -> list[Facet]:
    return [
        Facet("contrat", F.array("contrat"), 5),
        Facet("ville", F.array("ville"), 10),
        Facet("skill", split_list("competences_extraites"), 10),
    ]


def geocode_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the place ID and coordinates of each bronze record's French city."""
    geocoded = geocode(
        read_table(spark, data_dir, "bronze_offers"),
        read_table(spark, data_dir, "gazetteer"),
    )
    return geocoded.select("record_id", "place_id", *COORDINATES)


def enrich_offers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """France Travail's offers with data skills and coordinates, saved as CSV with two quality reports.

    The missing-value report's latitude line is the geocoding coverage.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    enriched = checkpoint(_load_enriched_offers(spark, data_dir))
    run_in_parallel(
        spark,
        lambda: write_csv(
            enriched.drop("record_id"), f"{out_dir}/exports/enriched_offers"
        ),
        lambda: write_report(
            profiling.count_missing_values(enriched, PROFILED_FIELDS),
            out_dir,
            "enriched_missing",
        ),
        lambda: write_report(
            profiling.top_values((enriched, _enriched_facets())),
            out_dir,
            "enriched_top_values",
        ),
    )
    return enriched


def profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values and geocoding coverage for enriched offers, flagging columns with low completeness."""
    return profiling.count_missing_values(
        _load_enriched_offers(spark, data_dir), PROFILED_FIELDS
    )


def profile_top_values(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the most frequent contracts, cities and skills in enriched offers, and the top sources in silver."""
    silver = filter_valid_records(
        read_table(spark, data_dir, "bronze_offers"), rules.quality
    )
    source_facets = [Facet("source", F.array("source"), 8)]
    return profiling.top_values(
        (_load_offers_with_skills(spark, data_dir), _enriched_facets()),
        (silver, source_facets),
    )


def audit_required_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and blank values in the six required offer fields, per board."""
    return profiling.count_required_nulls(
        read_table(spark, data_dir, "bronze_offers"), ["board"]
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct offer, employer and city counts across all bronze records, per board and overall."""
    measures = {"offers": "id", "employers": "entreprise", "cities": "ville"}
    return profiling.estimate_distinct_counts(
        read_table(spark, data_dir, "bronze_offers"), measures
    )
