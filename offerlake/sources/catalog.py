"""Input table schemas and readers. Each table is a file or folder named ``<name>.parquet`` in the data folder."""

from pyspark.sql import DataFrame, SparkSession

from offerlake.schema import BRONZE_FIELDS, STORED_FIELDS
from offerlake.sources.filesystem import Location


def _text_columns(names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} string" for name in names)


SCHEMAS = {
    "board_pages": "page_id long, board string, run_at timestamp, stored_at timestamp, search_term string,"
    " page_no int, http_status int, payload string",
    "offer_files": "file_path string, modified_at timestamp, file_bytes binary",
    "bronze_offers": "record_id long, board string, run_at timestamp, landed_at timestamp, "
    + _text_columns(BRONZE_FIELDS),
    "offres_emploi": _text_columns(STORED_FIELDS) + ", created_at timestamp",
    "offer_vectors": "id string, text_md5 string, embedding array<float>",
    "resume_files": "resume_id long, file_name string, uploaded_at timestamp, file_bytes binary",
    "candidate_profiles": "profile_id long, asked_at timestamp, titre string, competences string,"
    " profile_text string, experience string, contrat string, ville string, top_k int, resume_id long,"
    " embedding array<float>",
    "gazetteer": "place_id long, place_name string, country string, latitude double, longitude double,"
    " population int",
    "skill_terms": "term_id long, term_list string, term_group string, term string",
    "job_titles": "title_id long, title string, category string",
    "dim_ville": "id_ville string, ville string, code_postal string",
}

# The first column of every table is its key. These tables may contain duplicate rows.
TABLES_WITH_DUPLICATES = ("board_pages", "resume_files", "gazetteer")
ROW_GROUP_BYTES = 128 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read an input table with its declared schema.

    Set ``spread`` for jobs with expensive per-row processing: it repartitions a table that is too small
    to give every core a row group. Large tables are never shuffled for this.
    """
    path = table_path(data_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return (
        repartition_if_small(df, path, by_key=name not in TABLES_WITH_DUPLICATES)
        if spread
        else df
    )


def read_deduplicated(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, deduplicate it by key and, if it is small, repartition it for expensive per-row processing.

    Deduplicating first avoids shuffling the duplicates.
    """
    df = read_table(spark, data_dir, name)
    return repartition_if_small(
        df.dropDuplicates(df.columns[:1]), table_path(data_dir, name), by_key=False
    )


def read_table_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist yet (e.g. on the first run)."""
    if Location(spark, table_path(data_dir, name)).exists():
        return read_table(spark, data_dir, name)
    return spark.createDataFrame([], SCHEMAS[name])


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
    *,
    spread: bool = False,
) -> DataFrame:
    """Read an input table as a stream that picks up new files."""
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source rejects a path to a single file, but accepts a glob that matches one.
    stream_df = reader.parquet(
        path
        if Location(spark, path).is_folder()
        else table_path(data_dir, f"{{{name}}}")
    )
    return repartition_if_small(stream_df, path) if spread else stream_df


def repartition_if_small(df: DataFrame, path: str, by_key: bool = True) -> DataFrame:
    """Repartition ``df`` only if its source files at ``path`` are too few and too small to use every core."""
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    num_files, total_bytes = Location(spark, path).usage()
    if num_files >= num_cores or total_bytes >= num_cores * ROW_GROUP_BYTES:
        return df
    return (
        df.repartition(num_cores, df.columns[0])
        if by_key
        else df.repartition(num_cores)
    )
