"""Text exports and date-partitioned output. Writes are idempotent: repeating a call overwrites its earlier output."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from offerlake.functions.csv_values import BYTE_ORDER_MARK
from offerlake.functions.dates import run_stamp
from offerlake.runtime import checkpoint
from offerlake.sources.filesystem import Location

TIME_OPTIONS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
FORMAT_OPTIONS = {
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        **TIME_OPTIONS,
    },
    "json": {"ignoreNullFields": False, **TIME_OPTIONS},
    "parquet": {},
}
READ_OPTIONS = {"csv": {"multiLine": True, "lineSep": "\n"}}
EXPORT_FILE_PREFIXES = ("part-", "_", ".")


def _build_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    return (
        df.write.format(file_format)
        .mode("overwrite")
        .options(**FORMAT_OPTIONS[file_format])
    )


def _read(
    spark: SparkSession, path: str, file_format: str, schema: StructType
) -> DataFrame:
    options = FORMAT_OPTIONS[file_format] | READ_OPTIONS.get(file_format, {})
    return spark.read.load(path, file_format, schema, **options)


def _replace_export(df: DataFrame, path: str, file_format: str) -> None:
    """Overwrite the export at ``path``. Raise FileExistsError if ``path`` is a file or contains non-export files."""
    spark = df.sparkSession
    target = Location(spark, path)
    if target.exists():
        file_names = [
            entry.rpartition("/")[2] for entry in Location(spark, f"{path}/*").matches()
        ]
        if not target.is_folder() or not all(
            name.startswith(EXPORT_FILE_PREFIXES) for name in file_names
        ):
            raise FileExistsError(
                f"{path} holds something other than an earlier export."
            )
    _build_writer(df, file_format).save(path)


def write_csv(df: DataFrame, path: str, *, byte_order_mark: bool = True) -> None:
    """Write UTF-8 CSV files with a header, serializing arrays, maps and structs as JSON.

    Spreadsheets need the byte-order mark (BOM) to detect the encoding. It is prepended to the first column
    name, which puts it at the start of every file.
    """
    _replace_export(_prepare_for_csv(df, byte_order_mark), path, "csv")


def write_csv_folders(
    df: DataFrame, path: str, partition_col: str, partition_values: Iterable[object]
) -> None:
    """Write CSV like :func:`write_csv`, partitioned into ``<partition_col>=<value>`` folders.

    Any value in ``partition_values`` that has no rows gets a header-only file.
    """
    csv_df = _prepare_for_csv(
        df.select(*df.drop(partition_col).columns, partition_col), byte_order_mark=True
    )
    replace_partitions(csv_df, path, [partition_col], "csv")
    for partition_path in (
        f"{path}/{partition_col}={value}" for value in partition_values
    ):
        if not Location(df.sparkSession, partition_path).exists():
            _replace_export(csv_df.drop(partition_col).limit(0), partition_path, "csv")


def _prepare_for_csv(df: DataFrame, byte_order_mark: bool) -> DataFrame:
    nested_types = (ArrayType, MapType, StructType)
    flat_df = df.withColumns(
        {
            f.name: F.to_json(f.name)
            for f in df.schema
            if isinstance(f.dataType, nested_types)
        }
    )
    return (
        flat_df.withColumnRenamed(df.columns[0], BYTE_ORDER_MARK + df.columns[0])
        if byte_order_mark
        else flat_df
    )


def read_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read the output of :func:`write_csv` with all columns as strings. Empty cells are read as null."""
    schema = StructType([StructField(name, StringType()) for name in columns])
    return _read(spark, path, "csv", schema)


def write_report(df: DataFrame, out_dir: str, name: str) -> None:
    """Write a job's auxiliary report as JSON Lines under ``reports/<name>``."""
    _replace_export(df.hint("rebalance"), f"{out_dir}/reports/{name}", "json")


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    file_format: str = "parquet",
    redone: Iterable[str] = (),
) -> None:
    """Write ``df`` partitioned by ``partition_cols``, using dynamic partition overwrite.

    An existing partition with no new rows is truncated if it matches a glob in ``redone``, and preserved otherwise.
    """
    spark = df.sparkSession
    old_files = (
        file
        for glob in redone
        for file in Location(spark, f"{path}/{glob}/part-*").matches()
    )
    old_file_by_partition = (
        {file.rpartition("/")[0]: file for file in old_files}
        if Location(spark, path).exists()
        else {}
    )
    _build_writer(df, file_format).option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(*partition_cols).save(path)
    for partition_path, old_file in old_file_by_partition.items():
        if Location(spark, old_file).exists():
            _replace_export(
                df.drop(*partition_cols).limit(0), partition_path, file_format
            )


def repartition_for_write(
    df: DataFrame, partition_cols: Sequence[str], sort_cols: Sequence[str]
) -> DataFrame:
    """Range-partition and sort a stored or checkpointed ``df`` for a partitioned write.

    Range partitioning keeps a small output partition in one file and splits a large one across tasks by ``sort_cols``.
    """
    num_partitions = max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )
    return df.repartitionByRange(
        num_partitions, *partition_cols, *sort_cols
    ).sortWithinPartitions(*partition_cols, *sort_cols)


def get_run_stamps(df: DataFrame) -> list[str]:
    """Return the run stamp of each distinct ``run_at``. Safe to collect, as there are at most a few runs per day."""
    return [
        stamp
        for (stamp,) in df.select("run_at")
        .distinct()
        .select(run_stamp("run_at"))
        .collect()
    ]


def write_run_snapshots(
    df: DataFrame,
    path: str,
    file_format: str,
    sort_cols: Sequence[str] = (),
    run_stamps: Iterable[str] = (),
    copies: Sequence[str] = (),
) -> None:
    """Write one ``run=<stamp>`` partition per ``run_at``, overwriting only the runs in ``df`` or ``run_stamps``.

    The same snapshots are written to each path in ``copies`` without repeating the shuffle.
    """
    snapshot_df = repartition_for_write(
        df.withColumn("run", run_stamp("run_at")), ["run"], sort_cols
    )
    if copies:
        # Spark may not track a checkpoint's sort order, and the writer would then re-sort it by run only.
        snapshot_df = checkpoint(snapshot_df).sortWithinPartitions("run", *sort_cols)
    overwrite_globs = [f"run={stamp}" for stamp in run_stamps]
    for target in (path, *copies):
        replace_partitions(snapshot_df, target, ["run"], file_format, overwrite_globs)


def read_run_snapshots(
    spark: SparkSession, path: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read all snapshots written by :func:`write_run_snapshots`, using ``schema``."""
    return _read(spark, path, file_format, schema).select(*schema.names)
