"""Utilities for processing Arrow text batches in size-bounded slices."""

from collections.abc import Callable, Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerlake.runtime import limit_arrow_batch_size

SLICE_BYTES = 1 << 20
# Fixed per-row overhead added to the text size, so slices of empty strings are also bounded.
ROW_OVERHEAD_BYTES = 64


def release_memory() -> None:
    """Release unused Arrow memory at the end of a task. A reused Python worker would otherwise hold it while idle."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def estimate_row_bytes(texts: pa.Array) -> np.ndarray:
    return (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + ROW_OVERHEAD_BYTES
    )


def iter_bounded_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive non-empty slices whose ``weights``, excluding each slice's last, sum to less than ``limit``."""
    starts = np.flatnonzero(np.diff(segment_starts(weights) // limit, prepend=-1))
    return starmap(slice, pairwise([*starts.tolist(), len(weights)]))


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive non-empty slices of about ``limit`` bytes. Nulls become empty strings; no text is split."""
    return (
        texts[row_slice].fill_null("")
        for row_slice in iter_bounded_slices(estimate_row_bytes(texts), limit)
    )


def offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets (including the final end offset) and data bytes of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def binary_array(offsets: np.ndarray, data: np.ndarray | bytes) -> pa.Array:
    """Build a zero-copy binary array by splitting ``data`` at the given byte ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the ``sizes`` of contiguous segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_starts(sizes: np.ndarray) -> np.ndarray:
    return sizes_to_offsets(sizes)[:-1]


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment ``sizes``."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + size - 1``."""
    return np.repeat(starts - segment_starts(sizes), sizes) + np.arange(sizes.sum())


def segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum the integer ``values`` in each segment. Segments may be empty."""
    return np.diff(sizes_to_offsets(values)[sizes_to_offsets(sizes)])


def list_array(sizes: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def map_text_batches(
    func: Callable[[pa.Array], list], schema_ddl: str, slice_bytes: int = SLICE_BYTES
) -> Column:
    """Apply ``func`` to each slice of the ``text`` column and return its output as a struct matching ``schema_ddl``."""
    limit_arrow_batch_size(SparkSession.active())
    schema = StructType.fromDDL(schema_ddl)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_slices(batch, slice_bytes):
                yield pa.StructArray.from_arrays(func(texts), schema.names)
        release_memory()

    # Mark the UDF nondeterministic so Spark doesn't evaluate it again for a filter on its result.
    return F.arrow_udf(process_batches, schema).asNondeterministic()(
        F.col("text").cast("string")
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing existing columns with the same name."""
    return flatten_row_structs(
        df.select(F.struct("*").alias("row"), struct.alias("added"))
    )


def flatten_row_structs(df: DataFrame) -> DataFrame:
    """Flatten the ``row`` and ``added`` structs into columns. ``added`` takes precedence on name conflicts."""
    added_names = {name.lower() for name in df.schema["added"].dataType.names}
    passthrough_columns = [
        F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_names
    ]
    return df.select(*passthrough_columns, "added.*")
