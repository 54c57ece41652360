"""Validation checks for embedding columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerlake.functions.expressions import ColumnOrName
from offerlake.schema import EMBEDDING_SIZE

INFINITY = float("inf")


def is_valid_vector(
    vector: ColumnOrName = "embedding", size: int = EMBEDDING_SIZE
) -> Column:
    """Return whether ``vector`` has exactly ``size`` values, all finite and non-null. The result is never null."""
    # array_contains returns null if there is no match and the array has nulls, and NaN sorts above infinity.
    is_finite = ~F.array_contains(vector, F.lit(-INFINITY).cast("float")) & (
        F.array_max(vector) < INFINITY
    )
    return ((F.array_size(vector) == size) & is_finite).eqNullSafe(True)


def is_nonzero_vector(vector: ColumnOrName = "embedding") -> Column:
    """Return whether ``vector`` has at least one nonzero value."""
    return (F.array_max(vector) != 0) | (F.array_min(vector) != 0)
