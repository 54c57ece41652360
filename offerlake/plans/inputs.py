"""Input loaders shared by multiple jobs.

Offers, vectors and silver are read from tables written by earlier jobs, checking the output folder first and
then the data folder. If no such table exists, the loaders fall back to the corresponding input table.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.functions.dates import is_on_utc_dates
from offerlake.operators import vocabulary
from offerlake.operators.dictionary import Vocabulary
from offerlake.operators.learning import embeddings
from offerlake.operators.matching import profiles
from offerlake.operators.matching.by_vectors import with_vectors
from offerlake.operators.silver import bronze_to_silver, filter_valid_records
from offerlake.rules import Rules
from offerlake.runtime import checkpoint
from offerlake.sources.buckets import BucketedTable
from offerlake.sources.catalog import read_table, read_table_or_empty
from offerlake.sources.tables import AppendTable, DatedTable, VersionedFolder


def load_pages(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] | None
) -> DataFrame:
    """Load the stored pages for ``run_dates``, or for all runs if it is None."""
    pages = read_table(spark, data_dir, "board_pages", spread=True)
    return (
        pages
        if run_dates is None
        else pages.filter(is_on_utc_dates("run_at", run_dates))
    )


def skill_terms(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    """Load the skill configuration table, overriding its skills with ``rules.skills`` if set."""
    if rules.skills is None:
        return read_table(spark, data_dir, "skill_terms")
    return vocabulary.with_configured_skills(
        read_table_or_empty(spark, data_dir, "skill_terms"), rules.skills
    )


def skills(
    spark: SparkSession,
    data_dir: str,
    rules: Rules,
    list_names: Sequence[str] = vocabulary.OFFER_LISTS,
) -> Vocabulary:
    """Load the vocabulary for skill extraction, using the offer skill lists by default."""
    return vocabulary.skill_list(skill_terms(spark, data_dir, rules), list_names)


def job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the known job titles and their categories, ranked from most to least specific."""
    return vocabulary.title_entries(read_table(spark, data_dir, "job_titles"))


def find_silver_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DatedTable | None:
    """Return the silver table written by an earlier job, or None if it doesn't exist."""
    return _find_existing_table(DatedTable, spark, "silver", out_dir, data_dir)


def load_silver(
    spark: SparkSession, data_dir: str, rules: Rules, out_dir: str | None = None
) -> DataFrame:
    """Load the silver table, or compute it from ``bronze_offers`` if it doesn't exist."""
    if table := find_silver_table(spark, data_dir, out_dir):
        return table.read()
    bronze = read_table(spark, data_dir, "bronze_offers", spread=True)
    return bronze_to_silver(bronze, skills(spark, data_dir, rules), rules)


def load_silver_without_skills(
    spark: SparkSession, data_dir: str, rules: Rules
) -> DataFrame:
    """Like :func:`load_silver`, but omit ``skills_detected`` so no skill configuration is required."""
    table = find_silver_table(spark, data_dir)
    silver = (
        table.read()
        if table
        else bronze_to_silver(read_table(spark, data_dir, "bronze_offers"), [], rules)
    )
    return silver.drop("skills_detected")


def load_profiles_with_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all candidate profiles with their validation status."""
    return profiles.validate(read_table(spark, data_dir, "candidate_profiles"))


def load_valid_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the candidate profiles that pass validation."""
    return profiles.filter_valid(load_profiles_with_status(spark, data_dir))


def find_offer_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> AppendTable | None:
    """Return the operational offer table written by an earlier load, or None if it doesn't exist."""
    return _find_existing_table(AppendTable, spark, "offres_emploi", out_dir, data_dir)


def load_stored_offers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    spread: bool = False,
) -> DataFrame:
    """Load the operational offer table."""
    table = find_offer_table(spark, data_dir, out_dir)
    return (
        table.read()
        if table
        else read_table(spark, data_dir, "offres_emploi", spread=spread)
    )


def load_vector_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    or_empty: bool = False,
) -> DataFrame:
    """Load the offer embeddings. With ``or_empty``, return an empty DataFrame if the store is missing."""
    table = _find_existing_table(
        BucketedTable, spark, "offer_vectors", out_dir, data_dir
    )
    read = read_table_or_empty if or_empty else read_table
    return table.read() if table else read(spark, data_dir, "offer_vectors")


def load_silver_with_record_id(
    spark: SparkSession, data_dir: str, rules: Rules, out_dir: str | None = None
) -> DataFrame:
    """Load silver offers with a ``record_id``, falling back to valid bronze records if there is no silver table."""
    table = find_silver_table(spark, data_dir, out_dir)
    if table is None:
        return filter_valid_records(
            read_table(spark, data_dir, "bronze_offers", spread=True), rules.quality
        )
    return with_record_id(table.read())


def with_record_id(silver: DataFrame) -> DataFrame:
    """Add a string ``record_id`` that sorts in ingestion order, unless the column already exists."""
    if "record_id" in silver.columns:
        return silver

    def to_sortable_hex(number: Column) -> Column:
        return F.format_string("%016x", number.cast("long").bitwiseXOR(-(1 << 63)))

    page_key = [
        to_sortable_hex(F.unix_micros("_processed_at")),
        to_sortable_hex(F.col("page_id")),
    ]
    source_key = page_key if "page_id" in silver.columns else ["_bronze_path"]
    return silver.withColumn(
        "record_id", F.concat_ws("-", *source_key, to_sortable_hex(F.col("position")))
    )


def load_embedded_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored offers that have a valid embedding. Raise if the store mixes multiple encoders."""
    store = load_vector_store(spark, data_dir)
    embeddings.get_encoder_name(store)
    return with_vectors(load_stored_offers(spark, data_dir), store)


def load_search_embeddings(
    requests: DataFrame,
    data_dir: str,
    out_dir: str | None = None,
    encoder: embeddings.Encoder | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return ``requests`` and the stored offers, each with an ``embedding`` from the vector store's encoder."""
    spark = requests.sparkSession
    store = load_vector_store(spark, data_dir, out_dir)
    return embed_requests_for_store(store, requests, encoder), with_vectors(
        load_stored_offers(spark, data_dir, out_dir), store
    )


def embed_requests_for_store(
    store: DataFrame, requests: DataFrame, encoder: embeddings.Encoder | None = None
) -> DataFrame:
    """Return ``requests`` with an ``embedding`` in the same vector space as ``store``.

    Embeddings supplied with the requests are treated as external and reused only if the store's are too.
    Otherwise, ``query_text`` is encoded.
    """
    encoder_name = embeddings.get_encoder_name(store) or (
        encoder.name if encoder else embeddings.EXTERNAL_ENCODER_NAME
    )
    if (
        encoder_name == embeddings.EXTERNAL_ENCODER_NAME
        and "embedding" in requests.columns
    ):
        return requests
    texts = (
        requests.drop("embedding")
        .dropna(subset="query_text")
        .withColumn("text", F.col("query_text"))
    )
    return checkpoint(embeddings.resolve_encoder(encoder_name, encoder)(texts))


def _find_existing_table[Table: VersionedFolder](
    table_cls: type[Table], spark: SparkSession, name: str, *folders: str | None
) -> Table | None:
    tables = (table_cls(spark, f"{folder}/{name}") for folder in folders if folder)
    return next((table for table in tables if table.exists()), None)
