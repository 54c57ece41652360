"""Streaming jobs that incrementally update tables from the bronze layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.operators.silver import bronze_to_silver
from offerlake.operators.volumes import landed_counts
from offerlake.plans import inputs
from offerlake.rules import DEFAULT_RULES, Rules
from offerlake.runtime import resolve_output_folder
from offerlake.schema import DERIVED_FIELDS
from offerlake.sources.catalog import stream_table
from offerlake.sources.tables import AppendTable
from offerlake.streaming.runner import (
    run_available_now,
    materialize_streaming_aggregate,
    state_on_disk,
)


def stream_silver(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally append new bronze records to a silver table and return its derived columns.

    Each micro-batch is committed with its batch id, so a replayed batch is skipped.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    table = AppendTable(spark, f"{out_dir}/silver_stream")
    skills = inputs.skills(spark, data_dir, rules)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.notes().get("batch") != batch_id:
            table.append(bronze_to_silver(batch_df, skills, rules), batch=batch_id)

    bronze_df = stream_table(
        spark, data_dir, "bronze_offers", files_per_batch, spread=True
    )
    run_available_now(
        bronze_df.writeStream.foreachBatch(append_batch), out_dir, "silver"
    )
    silver_df = (
        table.read()
        if table.exists()
        else bronze_to_silver(spark.createDataFrame([], bronze_df.schema), [], rules)
    )
    return silver_df.select(
        "record_id", "id", "titre", *DERIVED_FIELDS, "_source", "_processed_at"
    )


def stream_source_volume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the offer count and status per run and board. Late records update the run they belong to."""
    counts_df = landed_counts(
        stream_table(spark, data_dir, "bronze_offers", files_per_batch), rules.volumes
    )
    return materialize_streaming_aggregate(
        counts_df,
        ["run_at", "board"],
        resolve_output_folder(spark, out_dir),
        "source_volume",
    )


def stream_offer_sightings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain one row per offer id with its first record, first and last seen times, and occurrence count."""
    bronze_df = stream_table(spark, data_dir, "bronze_offers", files_per_batch)
    occurrences_df = (
        bronze_df.dropna(subset=["id"])
        .groupBy("id")
        .agg(
            F.min("record_id").alias("first_record_id"),
            F.min_by("titre", "record_id").alias("titre"),
            F.min("run_at").alias("first_seen"),
            F.max("run_at").alias("last_seen"),
            F.count("*").alias("sightings"),
        )
    )
    with state_on_disk(spark):
        return materialize_streaming_aggregate(
            occurrences_df,
            ["id"],
            resolve_output_folder(spark, out_dir),
            "offer_sightings",
        )
