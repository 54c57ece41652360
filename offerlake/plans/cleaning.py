"""Jobs that apply a single cleaning rule to all bronze records, to inspect the rule or backfill its columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.functions.contracts import classify_contract
from offerlake.functions.dates import parse_date, utc_date
from offerlake.functions.expressions import null_if
from offerlake.functions.identity import content_id
from offerlake.operators import vocabulary
from offerlake.operators.dictionary import with_matched_terms
from offerlake.operators.silver import with_location, with_salary
from offerlake.plans import inputs
from offerlake.rules import (
    ARBEITNOW_CONTRACTS,
    DEFAULT_RULES,
    FRANCE_TRAVAIL_CONTRACTS,
    Rules,
)
from offerlake.sources.catalog import read_table


def normalize_contracts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Classify each record's contract using the silver rules and the two board-specific rule sets."""
    return read_table(spark, data_dir, "bronze_offers").select(
        "record_id",
        classify_contract("contrat", rules.contracts).alias("contrat_normalized"),
        classify_contract("contrat", FRANCE_TRAVAIL_CONTRACTS).alias("contrat_ft"),
        classify_contract("contrat", ARBEITNOW_CONTRACTS).alias("contrat_an"),
    )


def parse_salaries(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Parse each record's free-text salary into an annual minimum and maximum."""
    parsed_df = with_salary(
        read_table(spark, data_dir, "bronze_offers", spread=True), rules.salary
    )
    return parsed_df.select("record_id", "salaire_min", "salaire_max")


def clean_locations(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each record's normalized city, validated postal code and region."""
    locations_df = with_location(
        read_table(spark, data_dir, "bronze_offers", spread=True), rules.location
    )
    return locations_df.select(
        "record_id", "ville_clean", "code_postal_clean", "region"
    )


def extract_skills(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Extract the configured skills from each record's description using whole-word matching."""
    bronze_df = read_table(spark, data_dir, "bronze_offers", spread=True).select(
        "record_id", "description"
    )
    matched_df = with_matched_terms(
        bronze_df,
        "skills_detected",
        "description",
        inputs.skills(spark, data_dir, rules),
    )
    return matched_df.drop("description")


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's publication date and compute the offer's age in days at collection time."""
    parsed_df = read_table(spark, data_dir, "bronze_offers").withColumn(
        "published_on", parse_date("date_publication")
    )
    return parsed_df.select(
        "record_id",
        "published_on",
        F.datediff(utc_date("run_at"), "published_on").alias("age_days"),
    )


def recompute_offer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's content id, its resolved offer id and the origin of that id."""
    supplied_id = null_if("id", "")
    id_origin = (
        F.when(supplied_id.isNull(), "filled")
        .when(supplied_id == F.col("content_id"), "content")
        .otherwise("supplied")
    )
    hashed_df = read_table(spark, data_dir, "bronze_offers").withColumn(
        "content_id", content_id()
    )
    return hashed_df.select(
        "record_id",
        "content_id",
        F.coalesce(supplied_id, "content_id").alias("offer_id"),
        id_origin.alias("id_origin"),
    )


def skill_vocabulary(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Merge the hard, soft and built-in skills into one ordered, deduplicated vocabulary."""
    return vocabulary.flatten_terms(inputs.skill_terms(spark, data_dir, rules))
