"""The bronze layer: raw collected offers, partitioned by board and run date."""

from collections.abc import Sequence
from datetime import date
from itertools import product, starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerlake.functions.dates import utc_date
from offerlake.sources.exports import (
    repartition_for_write,
    read_run_snapshots,
    replace_partitions,
    write_run_snapshots,
)

PARTITION_COLUMNS = ("board", "year", "month", "day")


def _bronze_path(out_dir: str) -> str:
    return f"{out_dir}/bronze/raw"


def _partition_path(board: str, day: date) -> str:
    return f"board={board}/year={day.year}/month={day.month}/day={day.day}"


def get_run_dates(df: DataFrame) -> list[date]:
    """Return the distinct UTC dates of ``run_at`` in ascending order."""
    return sorted(day for (day,) in df.select(utc_date("run_at")).distinct().collect())


def write_bronze(
    offers_df: DataFrame,
    out_dir: str,
    sort_columns: Sequence[str],
    dates: Sequence[date],
    boards: Sequence[str] = ("*",),
) -> None:
    """Write offers partitioned by ``board`` and UTC run date, overwriting all partitions of ``boards`` on ``dates``."""
    run_date = utc_date("run_at")
    dated_df = offers_df.withColumns(
        {"year": F.year(run_date), "month": F.month(run_date), "day": F.day(run_date)}
    )
    overwrite_paths = starmap(_partition_path, product(boards, dates))
    replace_partitions(
        repartition_for_write(dated_df, PARTITION_COLUMNS, sort_columns),
        _bronze_path(out_dir),
        PARTITION_COLUMNS,
        redone=overwrite_paths,
    )


def read_bronze(
    spark: SparkSession,
    out_dir: str,
    schema: StructType,
    dates: Sequence[date] | None = None,
) -> DataFrame:
    """Read the offers written with ``schema`` for ``dates`` (all by default), adding a ``run_date`` column."""
    read_schema = StructType(
        [*schema, *StructType.fromDDL("year int, month int, day int")]
    )
    bronze_df = spark.read.schema(read_schema).parquet(_bronze_path(out_dir))
    bronze_df = bronze_df.select(
        *schema.names, F.make_date("year", "month", "day").alias("run_date")
    )
    return (
        bronze_df
        if dates is None
        else bronze_df.filter(F.col("run_date").isin(list(dates)))
    )


def _reports_path(out_dir: str) -> str:
    """Return the reports path, which is outside the bronze folder so that reports are never read as offers."""
    return f"{out_dir}/quality_reports"


def write_quality_reports(reports_df: DataFrame, out_dir: str) -> None:
    """Write one JSON report per run, replacing earlier reports of the same runs."""
    write_run_snapshots(reports_df, _reports_path(out_dir), "json")


def read_quality_reports(
    spark: SparkSession, out_dir: str, schema: StructType
) -> DataFrame:
    """Read the quality reports of all runs."""
    return read_run_snapshots(spark, _reports_path(out_dir), "json", schema)
