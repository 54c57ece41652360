"""Job category classification: label offers by known titles, then train on embeddings to classify the rest."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.operators.dictionary import with_matched_terms
from offerlake.operators.keyed import Lookup, keep_first
from offerlake.operators.search.arrays import (
    to_matrix,
    sum_over_chunks,
    unit_rows,
    with_computed_columns,
)
from offerlake.operators.vocabulary import as_vocabulary
from offerlake.schema import EMBEDDING_SIZE

# Offers whose hashed id starts with one of these digits form the holdout set used to measure accuracy.
HOLDOUT_DIGITS = ("0", "1", "2")
SHRINKAGE = 0.5


class LinearModel(NamedTuple):
    """A linear classifier that assigns a unit vector to the category maximizing ``vector @ weights + offsets``."""

    categories: list[str]
    weights: np.ndarray
    offsets: np.ndarray


def with_labels(offers: DataFrame, titles: Lookup) -> DataFrame:
    """Add ``label``, the category of the first entry of ``titles`` found in ``titre``, and the ``held_out`` flag."""
    matched = with_matched_terms(
        offers, "terms", "titre", as_vocabulary(titles.table.frame)
    )
    labelled = titles.attach(matched.withColumn("term", F.get("terms", 0)), ["id"])
    held_out = F.substring(F.md5("id"), 1, 1).isin(*HOLDOUT_DIGITS)
    return labelled.select(
        *offers.columns, F.col("category").alias("label"), held_out.alias("held_out")
    )


def fit_category_model(
    examples: DataFrame, categories: Sequence[str]
) -> LinearModel | None:
    """Fit linear discriminant analysis (LDA) to predict ``label`` from ``embedding``; ``None`` if there are no examples.

    LDA needs only sums over the examples, so it trains in one pass where gradient methods take dozens.
    """
    class_names = pa.array(categories, pa.string())
    dim, num_classes = EMBEDDING_SIZE, len(categories)

    def compute_sufficient_statistics(chunk: pa.RecordBatch) -> np.ndarray:
        vectors = unit_rows(to_matrix(chunk["embedding"]))
        one_hot = np.eye(num_classes)[
            pc.index_in(chunk["label"], class_names).to_numpy()
        ]
        return np.column_stack([vectors, one_hot]).T @ np.column_stack(
            [vectors, np.ones(len(vectors))]
        )

    stats = sum_over_chunks(
        examples.select("embedding", "label"),
        compute_sufficient_statistics,
        (dim + num_classes, dim + 1),
    )
    has_examples = stats[dim:, dim] > 0
    if not has_examples.any():
        return None
    class_counts = stats[dim:, dim][has_examples]
    means = stats[dim:, :dim][has_examples] / class_counts[:, None]
    scatter = (
        stats[:dim, :dim] - (means.T * class_counts) @ means
    ) / class_counts.sum()
    # Shrinkage towards a scaled identity keeps the covariance well-conditioned with fewer examples than dimensions.
    covariance = (1 - SHRINKAGE) * scatter + (
        SHRINKAGE * scatter.trace() / dim + 1e-9
    ) * np.eye(dim)
    weights = np.linalg.solve(covariance, means.T)
    offsets = (
        np.log(class_counts / class_counts.sum()) - (means * weights.T).sum(axis=1) / 2
    )
    return LinearModel(class_names.filter(has_examples).to_pylist(), weights, offsets)


def with_prediction(offers: DataFrame, model: LinearModel | None) -> DataFrame:
    """Replace ``embedding`` with the ``predicted`` category."""
    if model is None:
        return offers.drop("embedding").withColumn(
            "predicted", F.lit(None).cast("string")
        )

    def predict(chunk: pa.RecordBatch) -> list[pa.Array]:
        scores = (
            unit_rows(to_matrix(chunk["embedding"])) @ model.weights + model.offsets
        )
        return [pa.array(model.categories).take(scores.argmax(axis=1))]

    return with_computed_columns(
        offers, "predicted string", predict, drop=["embedding"]
    )


def categorize(offers: DataFrame, titles: DataFrame) -> DataFrame:
    """Return ``(id, label, held_out, predicted)`` for every offer. ``titles`` has columns ``(order, term, category)``."""
    title_lookup = Lookup(
        keep_first(titles.dropna(subset="category"), ["term"], ["order"]), ["term"]
    )
    labelled = with_labels(
        offers.select("id", "titre", "embedding"), title_lookup
    ).drop("titre")
    categories = title_lookup.table.frame.agg(
        F.sort_array(F.collect_set("category"))
    ).first()[0]
    return with_prediction(
        labelled,
        fit_category_model(
            labelled.filter("label IS NOT NULL AND NOT held_out"), categories
        ),
    )
