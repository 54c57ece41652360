"""Binary file readers that return one row per file.

Offer files and resumes are stored either as a folder tree (``<data>/offer_files/``) or packed into a table
of the same name (``<data>/offer_files.parquet``), which avoids creating millions of small files.
Both layouts return the same columns. For a tree, filtering on ``file_path`` avoids opening the excluded
files, and no files are opened unless ``file_bytes`` is selected.
"""

import logging

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from offerlake.functions.expressions import or_else
from offerlake.runtime import measure
from offerlake.sources import folders
from offerlake.sources.catalog import read_table, read_deduplicated, stream_table
from offerlake.sources.filesystem import Location
from offerlake.sources.tables import AppendTable

log = logging.getLogger(__name__)

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
LEGACY_REPORTS_PREFIX = "bronze/raw/_quality_reports/"


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file under ``folder``, with its relative ``file_path``, ``modified_at`` and ``file_bytes``.

    If tasks can't access the file system directly, log a warning and fall back to :func:`scan_folder`.
    """
    root = _resolve_readable_root(spark, folder)
    return (
        ensure_file_bytes(folders.list_tree(spark, root))
        if root
        else scan_folder(spark, folder)
    )


def scan_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read a folder like :func:`read_folder`, using Spark's ``binaryFile`` source.

    This source skips empty files and names that start with '_' or '.'.
    """
    return _load_binary_files(spark, spark.read, root)


def is_listing(files_df: DataFrame) -> bool:
    """Return whether ``files_df`` is a file listing, which has ``file_size`` and supports byte-range reads."""
    return "file_root" in files_df.columns


def get_file_size(files_df: DataFrame) -> Column:
    """Return a column with each file's size in bytes. Files in a listing are not opened."""
    return F.col("file_size") if is_listing(files_df) else F.length("file_bytes")


def ensure_file_bytes(files_df: DataFrame) -> DataFrame:
    """Load file contents into ``file_bytes`` unless ``files_df`` already has that column."""
    return (
        files_df if "file_bytes" in files_df.columns else folders.with_content(files_df)
    )


def _resolve_readable_root(spark: SparkSession, folder: str) -> str | None:
    if not (root := folders.resolve_arrow_root(spark, folder)):
        log.warning(
            "Only Spark can open %s: empty files and '_' or '.' names are missed, and none is split.",
            folder,
        )
    return root


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Build a stream reader that processes the oldest files first, with effectively no file age limit."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _stream_from_ledger(
    listing_df: DataFrame, ledger: AppendTable, files_per_batch: int | None
) -> DataFrame:
    """Append the new or modified files in ``listing_df`` to ``ledger``, then read the ledger as a stream."""
    seen_df = ledger.read() if ledger.exists() else listing_df.limit(0)
    new_files = measure(
        listing_df.join(seen_df, folders.LISTING_SCHEMA.names, "left_anti")
    )
    if new_files.rows:
        version = ledger.next_version()
        new_files.frame.write.option("maxRecordsPerFile", files_per_batch or 0).parquet(
            version
        )
        ledger.commit(version)
    return (
        _build_stream_reader(ledger.spark, files_per_batch and 1)
        .schema(listing_df.schema)
        .parquet(f"{ledger.path}/*")
    )


def _load_binary_files(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, root: str
) -> DataFrame:
    files_df = (
        reader.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
        .load(root)
    )
    return files_df.select(
        _relative_path(F.col("_metadata.file_path"), Location(spark, root)).alias(
            "file_path"
        ),
        F.col("modificationTime").alias("modified_at"),
        F.col("content").alias("file_bytes"),
    )


def _relative_path(uri: Column, root: Location) -> Column:
    encoded_path = F.regexp_replace(uri, "^[^:/]+:(//[^/]*)?", "")
    absolute_path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    return F.substr(absolute_path, F.lit(len(root.absolute().rstrip("/")) + 2))


def offer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON snapshots and CSV exports from a data folder."""
    folder = f"{data_dir}/offer_files"
    if Location(spark, folder).exists():
        return read_folder(spark, folder)
    return read_table(spark, data_dir, "offer_files", spread=True)


def stream_offer_files(
    spark: SparkSession,
    data_dir: str,
    ledger_path: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files of :func:`offer_files`. Call :func:`ensure_file_bytes` on each batch to load contents.

    For a folder tree, the table at ``ledger_path`` tracks every file discovered so far.
    """
    folder = f"{data_dir}/offer_files"
    if not Location(spark, folder).exists():
        return stream_table(
            spark, data_dir, "offer_files", files_per_batch, spread=True
        )
    if root := _resolve_readable_root(spark, folder):
        return _stream_from_ledger(
            folders.list_tree(spark, root),
            AppendTable(spark, ledger_path),
            files_per_batch,
        )
    return _load_binary_files(
        spark, _build_stream_reader(spark, files_per_batch), folder
    )


def resume_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per uploaded resume, with ``resume_id``, ``file_name`` and ``file_bytes``.

    In a folder tree, a file at ``<number>/<file name>`` uses that number as its ID; any other file uses a hash
    of its path.
    """
    folder = f"{data_dir}/resume_files"
    if not Location(spark, folder).exists():
        return read_deduplicated(spark, data_dir, "resume_files").drop("uploaded_at")
    id_from_path = F.regexp_substr("file_path", F.lit(r"^\d{1,18}(?=/[^/]+$)")).cast(
        "long"
    )
    return read_folder(spark, folder).select(
        F.coalesce(id_from_path, F.xxhash64("file_path")).alias("resume_id"),
        F.substring_index("file_path", "/", -1).alias("file_name"),
        or_else("file_bytes", b"").alias("file_bytes"),
    )
