"""Standardize each job board's offers to the common schema, deduplicate them and assign content IDs."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.contracts import classify_contract
from offerlake.functions.dates import iso_text, parse_date
from offerlake.functions.expressions import null_if
from offerlake.functions.identity import content_id
from offerlake.functions.locations import (
    strip_area_suffix,
    padded_postal_code,
    without_department,
)
from offerlake.functions.text import strip_html, title_case, trim, trim_to_null
from offerlake.operators.duplicates import CONTENT_KEY, LINK_KEY
from offerlake.operators.keyed import with_pushdown_barrier, keep_first
from offerlake.rules import ARBEITNOW_CONTRACTS, FRANCE_TRAVAIL_CONTRACTS
from offerlake.schema import (
    NAN_STRING,
    NOT_SPECIFIED,
    OFFER_FIELDS,
    STORED_FIELDS,
    add_missing_fields,
)

PLACEHOLDERS = ("", NAN_STRING, NOT_SPECIFIED)

# Area suffixes that Arbeitnow appends to city names.
ARBEITNOW_AREAS = ("Germany", "France", "Switzerland", "Europe", "Remote")


@dataclass(frozen=True)
class BoardStandardizer:
    """Cleaning, validation and deduplication rules for one job board's offers."""

    board: str
    tidy: Callable[[DataFrame], DataFrame]
    required: tuple[str, ...] = ("titre", "ville", "url")
    min_description_length: int = 0
    identity: tuple[str, ...] = CONTENT_KEY

    def clean(self, offers: DataFrame) -> DataFrame:
        """Conform records to the offer schema and clean their values without dropping any rows."""
        with_all_fields = add_missing_fields(offers, OFFER_FIELDS)
        as_strings = with_all_fields.selectExpr(
            "record_id", *[f"CAST({name} AS string)" for name in OFFER_FIELDS]
        )
        return self.tidy(as_strings).withColumn("source", F.lit(self.board))

    def finish(self, cleaned: DataFrame, run_at: datetime) -> DataFrame:
        """Deduplicate valid offers, keeping the first record of each, and add the content ID and run timestamp."""
        valid = with_pushdown_barrier(cleaned).dropna(subset=list(self.required))
        if self.min_description_length:
            valid = valid.filter(F.length("description") >= self.min_description_length)
        deduplicated = keep_first(valid, self.identity, ["record_id"])
        with_metadata = deduplicated.withColumns(
            {"id": content_id(), "scraped_at": iso_text(F.lit(run_at))}
        )
        return with_metadata.select("record_id", *STORED_FIELDS)


def _normalize_formats(offers: DataFrame) -> DataFrame:
    return offers.withColumns(
        {
            "url": null_if("url", ""),
            "code_postal": padded_postal_code("code_postal"),
            "date_publication": parse_date("date_publication").cast("string"),
        }
    )


def _clean_france_travail(offers: DataFrame) -> DataFrame:
    text_cols = (
        "titre",
        "entreprise",
        "salaire",
        "experience",
        "competences",
        "description",
    )
    return _normalize_formats(offers).withColumns(
        {
            **{name: trim_to_null(name) for name in text_cols},
            "contrat": classify_contract("contrat", FRANCE_TRAVAIL_CONTRACTS),
            "ville": null_if(title_case(without_department("ville")), ""),
        }
    )


def _clean_arbeitnow(offers: DataFrame) -> DataFrame:
    text_cols = (
        "titre",
        "entreprise",
        "ville",
        "contrat",
        "salaire",
        "experience",
        "competences",
    )
    cleaned = _normalize_formats(offers).withColumns(
        {name: null_if(trim(name), *PLACEHOLDERS) for name in text_cols}
    )
    city = strip_area_suffix("ville", ARBEITNOW_AREAS)
    return cleaned.withColumns(
        {
            "description": strip_html("description"),
            "contrat": classify_contract("contrat", ARBEITNOW_CONTRACTS),
            "ville": F.when(F.length(city) >= 3, title_case(city)),
        }
    )


def _clean_linkedin(offers: DataFrame) -> DataFrame:
    return offers.replace(list(PLACEHOLDERS), None, subset=list(OFFER_FIELDS))


FRANCE_TRAVAIL = BoardStandardizer("france_travail", _clean_france_travail)
ARBEITNOW = BoardStandardizer("arbeitnow", _clean_arbeitnow, min_description_length=50)
LINKEDIN = BoardStandardizer(
    "linkedin",
    _clean_linkedin,
    required=LINK_KEY,
    min_description_length=30,
    identity=LINK_KEY,
)
