"""Vectors as packed bytes, and as int8 codes with a bound on what the rounding changed."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm.batches import (
    binary_array,
    sizes_to_offsets,
    offsets_and_bytes,
    segment_ids,
)

# The products and the vector components that a task works on at once.
STRIP_CELLS = 1 << 20
# Sums of this many products of int8 codes stay below 2^24, so single precision holds them exactly.
_MAX_EXACT_FLOAT32_DIMS = (1 << 24) // 127**2


def infer_embedding_dtype(*tables: DataFrame) -> str:
    """The narrowest numpy type that holds every ``embedding`` of the tables without loss."""
    kinds = {table.select("embedding").dtypes[0][1] for table in tables}
    return "<f4" if kinds == {"array<float>"} else "<f8"


def pack_vector(dtype: str) -> Column:
    """``embedding`` as bytes; null if it is null, empty or zero, or if a component or its length isn't finite."""

    def pack(embeddings: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(embeddings).fill_null(0).to_numpy()
        values = embeddings.flatten().to_numpy(zero_copy_only=False).astype(dtype)
        squares = np.bincount(
            segment_ids(sizes), np.square(values, dtype=np.float64), len(sizes)
        )
        vectors = binary_array(sizes_to_offsets(sizes) * values.itemsize, values).cast(
            pa.binary()
        )
        return pc.if_else(np.isfinite(squares) & (squares > 0), vectors, None)

    embedding = F.col("embedding").cast(
        "array<float>" if dtype == "<f4" else "array<double>"
    )
    return F.arrow_udf(pack, "binary").asNondeterministic()(embedding)


def unpack_vectors(vectors: pa.ChunkedArray, dtype: str) -> np.ndarray:
    """Packed vectors of one length as rows of doubles."""
    _, data = offsets_and_bytes(vectors.combine_chunks())
    return data.view(dtype).reshape(len(vectors), -1).astype(np.float64)


class Quantised(NamedTuple):
    """Vector ``i`` lies within ``errors[i]`` of ``scales[i] * codes[i]``."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantised":
        scales = np.abs(vectors).max(axis=1) / 127
        codes = np.rint(vectors / scales[:, None]).astype(np.int8)
        # The margin exceeds all floating-point rounding in the bounds that are derived from the errors.
        margin = 1e-6 * np.linalg.norm(vectors, axis=1)
        return cls(
            codes,
            scales,
            np.linalg.norm(vectors - codes * scales[:, None], axis=1) + margin,
        )

    def squared_lengths(self) -> np.ndarray:
        return np.square(self.codes, dtype=np.float64).sum(axis=1) * np.square(
            self.scales
        )

    def products(self, other: "Quantised") -> Iterator[tuple[slice, np.ndarray]]:
        """Strips of rows, with the dot products of their rounded vectors with all those of ``other``."""
        # numpy multiplies integer matrices slowly, so the exact integer products run on the floating-point unit.
        carrier = (
            np.float32 if self.codes.shape[1] <= _MAX_EXACT_FLOAT32_DIMS else np.float64
        )
        columns = other.codes.T.astype(carrier)
        height = max(1, STRIP_CELLS // len(other.codes))
        for start in range(0, len(self.codes), height):
            strip = slice(start, start + height)
            products = (self.codes[strip].astype(carrier) @ columns) * other.scales
            products *= self.scales[strip, None]
            yield strip, products


def exact_pairwise_sums(
    term: Callable,
    left: np.ndarray,
    right: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
) -> np.ndarray:
    """The sum of ``term`` over the components of each pair ``left[row], right[column]``, in double precision."""
    sums = np.empty(len(rows))
    step = max(1, STRIP_CELLS // left.shape[1])
    for start in range(0, len(rows), step):
        pairs = slice(start, start + step)
        sums[pairs] = term(left[rows[pairs]], right[columns[pairs]]).sum(axis=1)
    return sums
