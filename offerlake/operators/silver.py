"""Bronze-to-silver transforms: drop invalid records and derive clean, typed columns without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions.contracts import classify_contract
from offerlake.functions.expressions import any_of, case_when, percent
from offerlake.functions.locations import (
    normalize_city,
    postal_code,
    region,
    strip_country_suffix,
)
from offerlake.functions.salaries import parse_annual_salary
from offerlake.functions.text import is_blank, is_shorter
from offerlake.operators.dictionary import Vocabulary, with_matched_terms
from offerlake.rules import (
    DEFAULT_RULES,
    LocationRules,
    QualityRules,
    Rules,
    SalaryRules,
)
from offerlake.schema import DERIVED_FIELDS, add_missing_fields

SOURCE_FIELDS = ("contrat", "salaire", "ville", "code_postal", "description")


def rejection_conditions(
    columns: Sequence[str], rules: QualityRules
) -> dict[str, Column]:
    """Map each rejection reason to its condition, most severe first. Columns missing from the input are skipped."""
    too_short = is_shorter("description", rules.min_description_length)
    invalid_title = ~F.length("titre").between(
        rules.min_title_length, rules.max_title_length
    )
    return {
        "missing_required": any_of(
            is_blank(name) for name in rules.required_fields if name in columns
        ),
        "short_description": (
            too_short.eqNullSafe(True) if "description" in columns else F.lit(False)
        ),
        "bad_title_length": (
            invalid_title.eqNullSafe(True) if "titre" in columns else F.lit(False)
        ),
    }


def filter_valid_records(
    offers: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the records that pass the silver data quality checks."""
    return offers.filter(~any_of(rejection_conditions(offers.columns, rules).values()))


def with_salary(offers: DataFrame, rules: SalaryRules = SalaryRules()) -> DataFrame:
    """Add the annual ``salaire_min`` and ``salaire_max``."""
    bounds = parse_annual_salary("salaire", rules)
    return offers.withColumns(
        {"salaire_min": bounds.minimum, "salaire_max": bounds.maximum}
    )


def with_location(
    offers: DataFrame, rules: LocationRules = LocationRules()
) -> DataFrame:
    """Add ``ville_clean``, ``code_postal_clean`` and ``region``."""
    staged = offers.withColumns(
        {
            "ville_clean": strip_country_suffix("ville", rules),
            "code_postal_clean": postal_code("code_postal", rules),
        }
    )
    return staged.withColumns(
        {
            "ville_clean": normalize_city("ville_clean", rules),
            "region": region("code_postal_clean"),
        }
    )


def to_silver(
    offers: DataFrame, skills: Vocabulary, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return valid records enriched with contract type, annual salary, normalized location and skills.

    Input columns pass through unchanged and duplicates are kept. Supports streaming when ``skills`` is a list.
    """
    valid = add_missing_fields(
        filter_valid_records(offers, rules.quality), SOURCE_FIELDS
    )
    cleaned = with_location(with_salary(valid, rules.salary), rules.location)
    classified = cleaned.withColumn(
        "contrat_normalized", classify_contract("contrat", rules.contracts)
    )
    enriched = with_matched_terms(classified, "skills_detected", "description", skills)
    return enriched.select(
        *[name for name in offers.columns if name not in DERIVED_FIELDS],
        *DERIVED_FIELDS
    )


def bronze_to_silver(
    bronze: DataFrame, skills: Vocabulary, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Apply :func:`to_silver` to bronze, renaming ``board`` to ``_source`` and ``run_at`` to ``_processed_at``."""
    silver = to_silver(bronze.drop("landed_at"), skills, rules)
    return silver.withColumns(
        {"_source": F.col("board"), "_processed_at": F.col("run_at")}
    ).drop("board", "run_at")


def compute_pass_rates(
    bronze: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute the data quality pass rate per board, counting each rejected record under its first failed check."""
    conditions = rejection_conditions(bronze.columns, rules)
    outcome = case_when(
        [(condition, name) for name, condition in conditions.items()], "rows_kept"
    )
    counts = [
        F.count_if(F.col("outcome") == name).alias(name)
        for name in (*conditions, "rows_kept")
    ]
    labeled = bronze.select("board", outcome.alias("outcome"))
    totals = labeled.groupBy("board").agg(F.count("*").alias("rows_in"), *counts)
    return totals.withColumn("pass_pct", percent("rows_kept", "rows_in"))
