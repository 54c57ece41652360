"""Run streaming queries over all available input and materialize their results as tables."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from offerlake.operators.keyed import keep_first
from offerlake.sources.tables import AppendTable, SnapshotTable

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def run_available_now(writer: DataStreamWriter, out_dir: str, name: str) -> None:
    """Process all available input and stop. Progress and state are checkpointed under ``streams/<name>``."""
    checkpointed_writer = writer.option(
        "checkpointLocation", f"{out_dir}/streams/{name}"
    )
    checkpointed_writer.trigger(availableNow=True).start().awaitTermination()


def materialize_streaming_aggregate(
    aggregate_df: DataFrame, keys: list[str], out_dir: str, name: str
) -> DataFrame:
    """Run a streaming aggregation over all available input and return its materialized table, one row per key.

    Each micro-batch only appends the new totals of its updated keys to a changelog, so its cost is independent of
    the table size and replays are idempotent. The changelog is merged into the table once, at the end. Each
    table version has its own changelog, so an interrupted merge is simply retried.
    """
    spark = aggregate_df.sparkSession
    table = SnapshotTable(spark, f"{out_dir}/{name}")
    changelog = AppendTable(
        spark, f"{out_dir}/{name}_changes/after-{table.last_number()}"
    )

    def log_batch(batch_df: DataFrame, batch_id: int) -> None:
        changelog.append(batch_df.withColumn("batch", F.lit(batch_id).cast("long")))

    run_available_now(
        aggregate_df.writeStream.outputMode("update").foreachBatch(log_batch),
        out_dir,
        name,
    )
    if changelog.exists():
        table.upsert(
            keep_first(changelog.read(), keys, [-F.col("batch")]).drop("batch"), keys
        )
    return (
        table.read()
        if table.exists()
        else spark.createDataFrame([], aggregate_df.schema)
    )


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for streams started in this context so state can exceed memory, unless a provider is already set."""
    is_configured = spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is not None
    if not is_configured:
        spark.conf.set(STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if not is_configured:
            spark.conf.unset(STATE_STORE_PROVIDER_KEY)
