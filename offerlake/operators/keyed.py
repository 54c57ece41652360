"""Per-key transformations that are robust to data skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.expressions import ColumnOrName, typed_literal
from offerlake.runtime import Store, checkpoint, measure, get_shuffle_partitions

# Salts hash to partitions at random, so several per partition are needed to balance the load.
SALTS_PER_PARTITION = 8


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows but block predicate pushdown, which would re-evaluate expensive expressions."""
    return df.select(F.inline(F.array(F.struct("*"))))


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **aggregates: Column,
) -> DataFrame:
    """Return the first row per key by ``order_by``, plus the named ``aggregates``. Null keys compare equal.

    This uses an aggregation instead of a window, so every task reduces a key to one row before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    first_row = F.min_by(F.struct(*value_columns), F.struct(*order_by)).alias("_first")
    grouped = df.groupBy(*keys).agg(
        first_row, *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    return grouped.select(
        *[name if name in keys else f"_first.{name}" for name in df.columns],
        *aggregates,
    )


def ranked(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    limit: int | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, overall or per ``by`` group, with a 1-based ``rank``.

    Each group is collected in a single task. For large inputs without a limit, use :func:`with_row_numbers`.
    """
    if limit is not None:
        df = (
            top_per_key(df, by, order_by, limit).drop("rank")
            if by
            else df.orderBy(*order_by).limit(limit)
        )
    entry = F.struct(F.struct(*order_by).alias("order"), F.struct("*").alias("row"))
    grouped = df.groupBy(*by).agg(F.sort_array(F.collect_list(entry)).alias("best"))
    return grouped.select(F.posexplode("best").alias("place", "entry")).selectExpr(
        "entry.row.*", "place + 1 AS rank"
    )


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based ``rank``.

    Filtering on a literal lets Spark keep only ``limit`` rows per key in each task before the shuffle.
    """
    ranked_df = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col("rank") <= limit)


def with_row_numbers(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers at any scale by sorting into range partitions and offsetting each partition's ids."""
    partitioned = checkpoint(
        df.orderBy(*order_by).withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    partition_stats = (
        partitioned.groupBy("_range").agg(F.min("_row"), F.count("*")).collect()
    )
    offsets = [0] * (max((stats[0] for stats in partition_stats), default=0) + 1)
    for partition_id, first_row_id, count in sorted(partition_stats):
        offsets[partition_id] = start - first_row_id
        start += count
    row_number = F.col("_row") + typed_literal(offsets, "array<long>")[F.col("_range")]
    return partitioned.withColumn(output_col, row_number).drop("_range", "_row")


class Lookup:
    """A lookup table with one row per key, materialized and measured once to choose a safe join strategy.

    A small table is broadcast. Otherwise the join is salted to spread hot keys over many tasks, and each
    lookup row is replicated only for the salts that occur with its key.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], store: Store = checkpoint
    ):
        self.table = measure(table, store)
        self.keys = list(keys)

    def attach(
        self, df: DataFrame, salt_columns: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join the lookup table to ``df``. ``salt_columns`` should vary between rows that share a join key."""
        if self.table.fits_broadcast:
            return df.join(F.broadcast(self.table.frame), self.keys, how)
        num_salts = F.lit(SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession))
        salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_columns), num_salts))
        salted_lookup = (
            salted.select(*self.keys, "_salt")
            .distinct()
            .join(self.table.frame, self.keys)
        )
        return salted.join(salted_lookup, [*self.keys, "_salt"], how).drop("_salt")
