"""The offer schema. Column names are French because stored files and dashboards depend on them."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Placeholders that job boards and loaders use for missing values.
NOT_SPECIFIED = "Non précisé"
NOT_AVAILABLE = "N/A"
NAN_STRING = "nan"

OFFER_FIELDS = (
    "id",
    "titre",
    "entreprise",
    "ville",
    "code_postal",
    "contrat",
    "salaire",
    "experience",
    "competences",
    "description",
    "date_publication",
    "url",
    "source",
)
REQUIRED_FIELDS = ("titre", "entreprise", "ville", "url", "description", "source")
STORED_FIELDS = (*OFFER_FIELDS, "scraped_at")
BRONZE_FIELDS = (*OFFER_FIELDS, "competences_extraites", "scraped_at")
DERIVED_FIELDS = (
    "contrat_normalized",
    "salaire_min",
    "salaire_max",
    "ville_clean",
    "code_postal_clean",
    "region",
    "skills_detected",
)

# Early snapshots used English names for these fields.
LEGACY_NAMES = {
    "titre": "title",
    "entreprise": "company",
    "ville": "location",
    "contrat": "contract_type",
    "salaire": "salary",
}

EMBEDDING_SIZE = 384


def add_missing_fields(offers_df: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Add a null string column for each of ``fields`` missing from ``offers_df``."""
    existing_columns = set(offers_df.columns)
    missing_columns = {
        name: F.lit(None).cast("string")
        for name in fields
        if name not in existing_columns
    }
    return offers_df.withColumns(missing_columns) if missing_columns else offers_df
