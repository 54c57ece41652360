"""Deterministic content-based identifiers, so an offer has the same id in every run."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerlake.functions.expressions import ColumnOrName, or_else

# Existing stored ids depend on these fields, their order and this null placeholder.
ID_FIELDS = ("titre", "entreprise", "ville", "source")
NULL_PLACEHOLDER = "None"


def content_id() -> Column:
    """Return the MD5 hash of a row's title, employer, city and source."""
    return F.md5(F.concat(*[or_else(field, NULL_PLACEHOLDER) for field in ID_FIELDS]))


def fingerprint(*columns: ColumnOrName) -> Column:
    """Hash string columns into a fixed-size SHA-256 digest that can be shuffled instead of the full strings."""
    return F.unhex(F.sha2(F.to_json(F.array(*columns)), 256))
