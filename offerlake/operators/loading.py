"""Deduplicate records by id for loading into the offer table. Stored rows take precedence, then the earliest record."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions.expressions import null_if, or_else
from offerlake.operators.keyed import keep_first
from offerlake.operators.records import parse_files
from offerlake.operators.sieve import apply_bloom_filter
from offerlake.runtime import checkpoint, measure
from offerlake.schema import LEGACY_NAMES, NOT_SPECIFIED, STORED_FIELDS
from offerlake.sources.files import get_file_size

# A job board's CSV file up to this size contains at most a header.
MAX_EMPTY_FILE_BYTES = 100

# Default values stored in the offer table for missing fields.
DEFAULTS = {
    "entreprise": NOT_SPECIFIED,
    "ville": NOT_SPECIFIED,
    "source": "unknown",
    "competences": "",
    "description": "",
    "url": "",
    "scraped_at": "",
}
FILE_ORDER = ("file_path", "position")
ARRIVAL_ORDER = ("modified_at", *FILE_ORDER)


def parse_local_records(files: DataFrame) -> DataFrame:
    """Parse files outside the lake with :func:`~offerlake.operators.records.parse_files` and normalize the records.

    Empty CSV cells become 'Non précisé', legacy field names are mapped, and missing fields get defaults.
    """
    path = F.col("file_path")
    size = get_file_size(files)
    is_empty_file = path.startswith("scrapers/") & (size <= MAX_EMPTY_FILE_BYTES)
    empty_file_overrides = {
        "file_bytes": F.when(is_empty_file, F.lit(b"")).otherwise(F.col("file_bytes")),
        "file_size": F.when(is_empty_file, 0).otherwise(size),
    }
    parsed = parse_files(
        files.filter(~path.startswith("bronze/")).withColumns(empty_file_overrides),
        NOT_SPECIFIED,
    )
    return completed(parsed).select(*ARRIVAL_ORDER, "readable", *STORED_FIELDS)


def completed(parsed: DataFrame) -> DataFrame:
    """Map legacy field names to the current schema and fill missing fields with defaults."""
    values = {name: F.col(name) for name in (*LEGACY_NAMES, *DEFAULTS)} | {
        "titre": null_if("titre", "")
    }
    values |= {
        name: F.coalesce(values[name], legacy) for name, legacy in LEGACY_NAMES.items()
    }
    values |= {
        name: or_else(values[name], default) for name, default in DEFAULTS.items()
    }
    return parsed.withColumns(values)


def is_loadable() -> Column:
    """Check that a record has the required id and title. Never evaluates to null."""
    return ((F.col("id") != "") & (F.col("titre") != "")).eqNullSafe(True)


def select_new_offers(
    records: DataFrame,
    stored: DataFrame,
    order_by: Sequence[str],
    *,
    sift: bool = False
) -> DataFrame:
    """Return the first loadable record, ordered by ``order_by``, for each id not already in ``stored``.

    Set ``sift`` to prefilter a large ``stored`` table with a Bloom filter, so only ids that may match are shuffled.
    """
    deduplicated = keep_first(records.filter(is_loadable()), ["id"], order_by)
    stored_ids = stored.select("id")
    if sift:
        incoming = measure(deduplicated)
        deduplicated = incoming.frame
        stored_ids = apply_bloom_filter(stored_ids, incoming, "id")
    return deduplicated.join(stored_ids, "id", "left_anti")


def load_counts(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Count inserted, skipped (duplicate) and rejected records per file for :func:`parse_local_records` output."""
    entries = checkpoint(records.select(*FILE_ORDER, "id", "titre"))
    is_record = F.isnotnull("position")
    read_counts = entries.groupBy("file_path").agg(
        F.count_if(is_record).alias("records"),
        F.count_if(is_record & ~is_loadable()).alias("errors"),
    )
    insert_counts = (
        select_new_offers(entries, stored, FILE_ORDER).groupBy("file_path").count()
    )
    counts = read_counts.join(insert_counts, "file_path", "left").withColumn(
        "inserted", F.zeroifnull("count")
    )
    return counts.selectExpr(
        "file_path",
        "records",
        "inserted",
        "records - inserted - errors AS skipped",
        "errors",
    )
