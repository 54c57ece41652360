"""Utilities for converting vectors between Spark, Arrow and NumPy."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Maximum rows per operand of a matrix multiplication, which bounds a task's working memory.
CHUNK_ROWS = 2048
_SAMPLE_HASH_RANGE = 1 << 50


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_rows: int = CHUNK_ROWS
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices of ``batches`` with at most ``max_rows`` rows each."""
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield batch.slice(start, max_rows)


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Split and concatenate ``batches`` so that all but the last have exactly ``batch_size`` rows."""
    buffer, remaining = [], batch_size
    for batch in batches:
        while batch.num_rows:
            buffer.append(batch[:remaining])
            batch = batch[remaining:]
            remaining = remaining - buffer[-1].num_rows
            if not remaining:
                yield pa.concat_batches(buffer)
                buffer, remaining = [], batch_size
    if buffer:
        yield pa.concat_batches(buffer)


def rows_by_value(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Pair each distinct value in an integer or integer-list column with its sorted row indices."""
    row_indices = np.arange(len(column))
    if pa.types.is_list(column.type):
        row_indices = row_indices.repeat(column.value_lengths().to_numpy())
        column = column.flatten()
    order = np.argsort(column.to_numpy(), kind="stable")
    values, starts = np.unique(column.to_numpy()[order], return_index=True)
    return zip(values.tolist(), np.split(row_indices[order], starts[1:]))


def group_into_sorted_lists(
    num_groups: int, group_ids: np.ndarray, values: np.ndarray
) -> pa.Array:
    """Group integer ``values`` by ``group_ids`` into ``num_groups`` lists, each in ascending order."""
    offsets = np.concatenate(
        [[0], np.cumsum(np.bincount(group_ids, minlength=num_groups))]
    )
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32),
        values[np.lexsort((values, group_ids))].astype(np.int32),
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors (lists or packed bytes) to rows of a float64 matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if pa.types.is_list(vectors.type):
        values = vectors.flatten().to_numpy()
    else:
        values = np.frombuffer(b"".join(vectors.to_numpy(zero_copy_only=False)), "<f4")
    return values.reshape(len(vectors), -1).astype(np.float64)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of ``left`` and ``right``."""
    distances = (-2 * left) @ right.T
    distances += np.square(left).sum(axis=1)[:, None]
    distances += np.square(right).sum(axis=1)
    return np.maximum(distances, 0, out=distances)


def masked_lists(values: np.ndarray, mask: np.ndarray) -> pa.Array:
    """Return one list per row of an integer matrix, containing the values where ``mask`` is true."""
    offsets = np.concatenate([[0], np.cumsum(mask.sum(axis=1))])
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), values[mask].astype(np.int32)
    )


def true_column_indices(mask: np.ndarray) -> pa.Array:
    """Return the column indices of the true entries in each row of a boolean matrix."""
    return masked_lists(np.broadcast_to(np.arange(mask.shape[1]), mask.shape), mask)


def with_computed_columns(
    df: DataFrame,
    columns_ddl: str,
    compute: Callable[[pa.RecordBatch], Iterable],
    drop: Iterable[str] = (),
) -> DataFrame:
    """Add the columns in ``columns_ddl`` by calling ``compute`` on each chunk, and remove those in ``drop``."""
    added_schema = StructType.fromDDL(columns_ddl)
    base_schema = StructType(
        [field for field in df.schema if field.name not in {*drop, *added_schema.names}]
    )

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield pa.record_batch(
                [*chunk.select(base_schema.names).columns, *compute(chunk)],
                base_schema.names + added_schema.names,
            )

    return df.mapInArrow(append_columns, StructType([*base_schema, *added_schema]))


def with_derived_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    columns_ddl: str,
    compute: Callable[[pa.RecordBatch], Sequence],
) -> DataFrame:
    """Like :func:`with_computed_columns`, but transfer only ``input_cols`` to Python and only new columns back."""
    added_schema = StructType.fromDDL(columns_ddl)

    def derive_columns(*arrays: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch(list(arrays), input_cols)])
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(compute(chunk), added_schema.names)
                for chunk in chunks
            ]
        )

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for every filter on its result.
    derived_df = df.withColumn(
        "_derived",
        F.arrow_udf(derive_columns, added_schema).asNondeterministic()(*input_cols),
    )
    return derived_df.select(*df.drop(*added_schema.names).columns, "_derived.*")


def pack_embeddings(df: DataFrame, *, normalize: bool = False) -> DataFrame:
    """Serialize ``embedding`` to bytes and add ``point``, a hash shared by identical vectors.

    Spark copies binary values in bulk but arrays element by element, which adds up over shuffles and passes.
    """

    def pack_chunk(chunk: pa.RecordBatch) -> list[pa.Array]:
        vectors = to_matrix(chunk["embedding"])
        # Adding zero turns -0.0 into 0.0.
        values = (unit_rows(vectors) if normalize else vectors).astype(
            "<f4"
        ) + np.float32(0)
        return [pa.array([row.tobytes() for row in values], pa.binary())]

    return with_computed_columns(df, "embedding binary", pack_chunk).withColumn(
        "point", F.unhex(F.md5("embedding"))
    )


def sample_by_hash(
    df: DataFrame, total_rows: int, sample_size: int, key: str, seed: int = 0
) -> DataFrame:
    """Return a deterministic sample of at most ``sample_size`` rows, selected by a hash of ``key``."""
    key_hash = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(_SAMPLE_HASH_RANGE))
    oversample_fraction = min(1.0, (2 * sample_size + 64) / max(total_rows, 1))
    return (
        df.filter(key_hash < int(oversample_fraction * _SAMPLE_HASH_RANGE))
        .orderBy(key_hash, key)
        .limit(sample_size)
    )


def sum_over_chunks(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Call ``compute`` on each chunk of ``df`` and sum the resulting arrays, which have a fixed ``shape``.

    Each task computes a partial sum, and Spark aggregates the partial sums element-wise.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = sum(map(compute, iter_chunks(batches)), np.zeros(shape)).ravel()
        nonzero_indices = np.flatnonzero(values)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": values[nonzero_indices]}
        )

    partial_sums_df = df.mapInArrow(sum_partition, "cell long, value double")
    sums = partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(prod(shape))
    total[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total.reshape(shape)
