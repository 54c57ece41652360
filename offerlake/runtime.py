"""Runtime utilities for jobs: shared storage, reliable checkpoints, size limits and concurrent actions."""

import re
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

Store = Callable[[DataFrame], DataFrame]


class ConfigLimit(NamedTuple):
    """A size limit that can be overridden per session through the Spark config ``key``."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Exceeding one of these thresholds changes the execution strategy. It never changes an exact result or drops a row.
BROADCAST_BYTES = ConfigLimit("spark.offerlake.broadcastBytes", 32 << 20)
TILE_ROWS = ConfigLimit("spark.offerlake.tileRows", 8192)
TASK_EDGES = ConfigLimit("spark.offerlake.taskEdges", 500_000)
BUCKET_ROWS = ConfigLimit("spark.offerlake.bucketRows", 131_072)
SPLIT_BYTES = ConfigLimit("spark.offerlake.splitBytes", 4 << 20)
# A resume or single record larger than this is rejected and reported.
MAX_DECOMPRESSED_BYTES = ConfigLimit("spark.offerlake.inflatedBytes", 256 << 20)

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4_000_000


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, raised to the default parallelism if needed to use every core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at ``BATCH_BYTES``, unless the session already sets a limit.

    Spark's default batch size is tens of megabytes, and each task holds several copies off-heap.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; a local session without one gets a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="offerlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a unique path under the shared folder."""
    return (
        str(out_dir).rstrip("/")
        if out_dir
        else f"{get_shared_folder(spark)}/offerlake-{uuid.uuid4().hex}"
    )


def get_scratch_folder(spark: SparkSession) -> str:
    """Return this application's folder for intermediate tables. It is safe to delete once the application ends."""
    sc = spark.sparkContext
    start_time = datetime.fromtimestamp(sc.startTime / 1000, UTC)
    return f"{get_shared_folder(spark)}/offerlake-scratch/{start_time:%Y%m%d_%H%M%S}-{sc.applicationId}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def as_table(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet in the scratch folder. Use this instead of :func:`checkpoint` in loops.

    A checkpoint inherits its plan's size estimate. Joins multiply estimates, so in a loop they soon have
    millions of digits and query planning stalls. Reading from Parquet resets the estimate to the file size.
    """
    spark = frame.sparkSession
    path = f"{get_scratch_folder(spark)}/{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


class SizedFrame(NamedTuple):
    """A materialized DataFrame with its row count and estimated in-memory size in bytes."""

    frame: DataFrame
    rows: int
    size: int

    @property
    def fits_broadcast(self) -> bool:
        return self.size <= BROADCAST_BYTES.get(self.frame.sparkSession)


def measure(frame: DataFrame, materialize: Store = checkpoint) -> SizedFrame:
    """Materialize ``frame``, collecting its row count and estimated size in the same pass."""
    fields = frame.schema.fields
    row_size = sum(
        (size for size in map(_variable_size, fields) if size is not None),
        F.lit(16 * len(fields)),
    )
    observation = Observation()
    stored_df = materialize(
        frame.observe(
            observation, F.count("*").alias("rows"), F.sum(row_size).alias("size")
        )
    )
    metrics = observation.get
    return SizedFrame(stored_df, metrics["rows"], metrics["size"] or 0)


def _variable_size(field: StructField) -> Column | None:
    match field.dataType:
        case StringType() | BinaryType():
            size = F.octet_length(field.name)
        case ArrayType(elementType=StringType() | StructType()) | StructType():
            size = F.octet_length(F.to_json(field.name))
        case ArrayType():
            size = F.array_size(field.name) * 8
        case _:
            return None
    return F.zeroifnull(size)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently; return their results or raise the first failure."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
