"""Distributed file listing and reading on the executors.

Spark's built-in scan lists files through the driver, skips empty files and names starting with '_' or '.',
and can't read a byte range of a binary file. However, a crashed collector leaves empty files, uploads
can have any name, and exports can be any size. Tasks therefore use Arrow's file systems instead, which
support shared mounts, S3, GCS, Azure and HDFS.
"""

import re
from collections import deque
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from offerlake.operators.keyed import union_by_name
from offerlake.runtime import (
    MAX_DECOMPRESSED_BYTES,
    SPLIT_BYTES,
    as_table,
    get_shuffle_partitions,
)
from offerlake.sources.filesystem import Location

# Matches uncommitted writer output and Hadoop checksum files.
TEMP_FILE_PATTERN = re.compile(
    r"_temporary|__magic.*|\.spark-staging-.*|_spark_metadata|.*\._COPYING_|\..*\.crc"
)
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Maximum number of folders a task lists beyond those assigned to it. The rest are deferred to the next round.
EXTRA_FOLDERS = 500
# Estimated cost of opening a file in bytes, and the target sizes of a task and a batch.
OPEN_BYTES = 16 << 10
TASK_BYTES = 64 << 20
BATCH_BYTES = 8 << 20
MAX_CONCURRENT_READS = 8
# A null file_size marks a folder that has not been listed yet.
LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "file_size": pa.int64(),
    }
)


class FileTree:
    """Executor-side access to the files under the URI ``root``, by relative path."""

    def __init__(self, root: str):
        self._system, path = fs.FileSystem.from_uri(root)
        self._base = path.rstrip("/") + "/"

    def exists(self) -> bool:
        return self._system.get_file_info(self._base).type == fs.FileType.Directory

    def entries(self, folder: str) -> Iterator[tuple[str, datetime | None, int | None]]:
        """Yield a ``LISTING_SCHEMA`` row per direct child of ``folder``, which must be "" or end with a slash."""
        for info in self._system.get_file_info(
            fs.FileSelector(self._base + folder, allow_not_found=True)
        ):
            if TEMP_FILE_PATTERN.fullmatch(info.base_name):
                continue
            if info.is_file:
                yield folder + info.base_name, info.mtime, info.size
            elif info.type == fs.FileType.Directory:
                yield f"{folder}{info.base_name}/", None, None

    def open(self, path: str) -> pa.NativeFile:
        return self._system.open_input_file(self._base + path)


class FileTreeCache(dict):
    """Cache of one :class:`FileTree` per root URI, created on first access."""

    def __missing__(self, root: str) -> FileTree:
        return self.setdefault(root, FileTree(root))


def resolve_arrow_root(spark: SparkSession, folder: str) -> str | None:
    """Return the Arrow URI of ``folder``, or None if it is only accessible through Hadoop connectors."""
    scheme, host, path = Location(spark, folder).resolved()
    root = f"{ARROW_SCHEMES.get(scheme, scheme)}://{host}{quote(path)}"
    try:
        return root if FileTree(root).exists() else None
    except (OSError, pa.ArrowException):
        return None


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """Return a materialized listing of the committed files under ``root``: ``LISTING_SCHEMA`` plus ``file_root``.

    Each round distributes the pending folders across tasks. A small tree takes one round, a wide tree a few.
    """
    folders_df = spark.range(1, numPartitions=1).select(F.lit("").alias("file_path"))
    listings = []
    while True:
        observation = Observation()
        entries_df = folders_df.mapInArrow(
            lambda batches: _walk(FileTree(root), batches),
            from_arrow_schema(LISTING_SCHEMA),
        )
        listings.append(
            as_table(
                entries_df.observe(
                    observation, F.count_if(F.isnull("file_size")).alias("folders")
                )
            )
        )
        if not (pending_count := observation.get["folders"]):
            return (
                union_by_name(listings)
                .dropna(subset="file_size")
                .withColumn("file_root", F.lit(root))
            )
        folders_df = (
            listings[-1]
            .filter(F.isnull("file_size"))
            .repartition(min(pending_count, get_shuffle_partitions(spark)))
        )


def with_content(listing_df: DataFrame) -> DataFrame:
    """Repartition the output of :func:`list_tree` based on total file size and add ``file_bytes``.

    A file is opened only if its row passes all filters and the column is used. ``file_bytes`` is null if the
    file no longer exists or is larger than ``spark.offerlake.inflatedBytes``.
    """
    spark = listing_df.sparkSession
    max_file_bytes = MAX_DECOMPRESSED_BYTES.get(listing_df.sparkSession)
    read_cost = F.least("file_size", F.lit(SPLIT_BYTES.get(spark))) + OPEN_BYTES
    file_count, total_cost = listing_df.agg(
        F.count("*"), F.zeroifnull(F.sum(read_cost))
    ).first()
    num_partitions = max(
        total_cost // TASK_BYTES + 1,
        min(file_count, spark.sparkContext.defaultParallelism),
    )

    def read_files(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        trees = FileTreeCache()

        def read_file(entry: tuple[str, str, int]) -> bytes | None:
            root, path, size = entry
            try:
                with trees[root].open(path) as file:
                    return file.read() if size <= max_file_bytes else None
            except FileNotFoundError:
                return None

        with ThreadPoolExecutor(MAX_CONCURRENT_READS) as pool:
            for columns in batches:
                for entries in _batch_by_size(
                    zip(*[column.to_pylist() for column in columns])
                ):
                    yield pa.array(pool.map(read_file, entries), pa.binary())

    file_bytes = F.arrow_udf(read_files, "binary")(
        "file_root", "file_path", "file_size"
    )
    return listing_df.repartition(num_partitions).withColumn("file_bytes", file_bytes)


def _walk(
    tree: FileTree, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(entries: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(
            pa.array(entries, pa.struct(LISTING_SCHEMA))
        )

    pending = deque(
        folder for batch in batches for folder in batch["file_path"].to_pylist()
    )
    for _ in range(len(pending) + EXTRA_FOLDERS):
        if not pending:
            break
        entries = list(tree.entries(pending.popleft()))
        pending += [path for path, _, size in entries if size is None]
        yield to_record_batch([entry for entry in entries if entry[2] is not None])
    yield to_record_batch([(folder, None, None) for folder in pending])


def _batch_by_size(entries: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Group ``entries`` into batches of about ``BATCH_BYTES``. The last element of each entry is its size."""
    batch, batch_cost = [], 0
    for entry in entries:
        batch.append(entry)
        if (batch_cost := batch_cost + entry[-1] + OPEN_BYTES) >= BATCH_BYTES:
            yield batch
            batch, batch_cost = [], 0
    yield from filter(None, [batch])
