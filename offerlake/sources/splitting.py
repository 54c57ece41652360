"""Split large CSV and JSON files at record boundaries so that a single file can be parsed in parallel.

Tasks first summarise byte ranges of ``spark.offerlake.splitBytes`` each. A prefix scan over these small
summaries finds the actual record boundaries, and other tasks then read the splits. No file content is shuffled.

Files stored in a binary column don't support range reads. Each is split in one task, and the splits are repartitioned.
"""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from offerlake.runtime import MAX_DECOMPRESSED_BYTES, SPLIT_BYTES
from offerlake.sources import layouts
from offerlake.sources.folders import TASK_BYTES, FileTreeCache
from offerlake.sources.layouts import FileLayout, ScanResult

FILE_COLUMNS = ("file_root", "file_path", "modified_at", "file_size")
SCAN_SUMMARY_SCHEMA = "struct<cut_depth: int, outcomes: array<struct<state: int, depth: long, cut: long, cut_depth: long>>>"


def pieces_of(
    files: DataFrame, total_bytes: int, json_lines: bool = False
) -> DataFrame:
    """Return one row per split of the listed ``files``, with its ``start`` offset and standalone ``file_bytes``.

    A file is valid if and only if all its splits are, and the splits contain its records in order. ``file_bytes``
    is null where a record is longer than ``spark.offerlake.inflatedBytes``.
    """
    spark = files.sparkSession
    split_bytes = SPLIT_BYTES.get(spark)
    max_record_bytes = MAX_DECOMPRESSED_BYTES.get(spark)
    num_partitions = _estimate_task_count(spark, total_bytes)

    def map_ranges(
        ranges: DataFrame,
        output_column: str,
        return_type: str,
        func: Callable[..., Any],
    ) -> DataFrame:
        """Add ``output_column`` by applying ``func`` to each row's open file, layout, ``start`` and ``end``."""
        arrow_type = to_arrow_type(DataType.fromDDL(return_type))

        def process_batches(
            batches: Iterator[tuple[pa.Array, ...]],
        ) -> Iterator[pa.Array]:
            trees = FileTreeCache()
            for columns in batches:
                for root, path, start, end in zip(
                    *[column.to_pylist() for column in columns]
                ):
                    with trees[root].open(path) as file:
                        layout = layouts.detect_layout(
                            file, path, json_lines, max_record_bytes
                        )
                        yield pa.array([func(file, layout, start, end)], arrow_type)

        result = F.arrow_udf(process_batches, return_type)(
            "file_root", "file_path", "start", "end"
        )
        return (
            ranges.repartition(num_partitions)
            .withColumn(output_column, result)
            .drop("end")
        )

    def summarise_range(
        file: pa.NativeFile, layout: FileLayout, start: int, end: int
    ) -> tuple:
        return layout.cut_depth, layouts.scan_range(file, layout, start, end)

    def read_split(
        file: pa.NativeFile, layout: FileLayout, start: int, end: int
    ) -> bytes | None:
        if end - start > max_record_bytes + 2 * split_bytes:
            return None
        return layout.completed(
            file.read_at(end - start, start), start == 0, end == file.size()
        )

    offsets_df = files.select(
        *FILE_COLUMNS,
        F.explode(
            F.sequence(F.lit(0), F.col("file_size") - 1, F.lit(split_bytes))
        ).alias("start")
    )
    ranges = offsets_df.withColumn(
        "end", F.least(F.col("start") + split_bytes, "file_size")
    )
    summaries_df = map_ranges(ranges, "summary", SCAN_SUMMARY_SCHEMA, summarise_range)
    splits_df = summaries_df.groupBy(*FILE_COLUMNS).applyInArrow(
        _align_to_record_boundaries, ranges.schema.toNullable()
    )
    return map_ranges(splits_df, "file_bytes", "binary", read_split)


def pieces_of_cells(
    files: DataFrame, total_bytes: int, json_lines: bool = False
) -> DataFrame:
    """Split files already held in ``file_bytes``, like :func:`pieces_of`. Records of any length are kept intact."""
    spark = files.sparkSession
    split_bytes = SPLIT_BYTES.get(spark)
    max_record_bytes = MAX_DECOMPRESSED_BYTES.get(spark)
    contents_df = files.select(
        *FILE_COLUMNS[1:], F.lit(0).cast("long").alias("start"), "file_bytes"
    )

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            file = pa.BufferReader(row["file_bytes"][0].as_buffer())
            layout = layouts.detect_layout(
                file, row["file_path"][0].as_py(), json_lines, max_record_bytes
            )
            for start, content in layouts.iter_splits(file, layout, split_bytes):
                yield pa.record_batch(
                    [*row.columns[:-2], [start], [content]], row.schema
                )

    return contents_df.mapInArrow(split_files, contents_df.schema).repartition(
        _estimate_task_count(spark, total_bytes)
    )


def _estimate_task_count(spark: SparkSession, total_bytes: int) -> int:
    num_splits = total_bytes // SPLIT_BYTES.get(spark) + 1
    return max(
        total_bytes // TASK_BYTES,
        min(num_splits, spark.sparkContext.defaultParallelism),
    )


def _align_to_record_boundaries(ranges: pa.Table) -> pa.Table:
    """Align the byte ranges of a single file to its record boundaries."""
    summaries = ranges.sort_by("start")["summary"].to_pylist()
    scan_results = [
        [ScanResult(**result) for result in summary["outcomes"]]
        for summary in summaries
    ]
    bounds = pa.array(
        [
            0,
            *layouts.find_split_points(scan_results, summaries[0]["cut_depth"]),
            ranges["file_size"][0].as_py(),
        ]
    )
    file_metadata = ranges.select(FILE_COLUMNS).take([0] * (len(bounds) - 1))
    return file_metadata.append_column("start", bounds[:-1]).append_column(
        "end", bounds[1:]
    )
