"""Precision and recall of recommendations. An offer is relevant if it contains the profile's title or a skill."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerlake.functions.expressions import let, or_else
from offerlake.functions.text import (
    normalize_for_comparison,
    join_with_spaces,
    split_list,
)
from offerlake.operators.search.arrays import iter_chunks
from offerlake.operators.search.signals import substring_matches
from offerlake.operators.search.tiles import scan

CUTOFF = 5
RELEVANCE_FIELDS = ("titre", "description")
# Score tolerances: rounding error, and a difference too small for a candidate to notice.
SAME_SCORE, NEAR_SCORE = 1e-10, 0.01


def profile_keywords() -> Column:
    """Return a profile's full title and skills as a lowercase array, dropping blank values."""
    return F.array_remove(
        F.array_prepend(
            split_list(F.lower("competences")),
            normalize_for_comparison(or_else("titre", "")),
        ),
        "",
    )


def count_relevant(profiles: DataFrame, offers: DataFrame) -> DataFrame:
    """Count the ``relevant`` offers for each profile across all ``offers``."""
    signal = substring_matches("keywords", "text")

    def count_in_batches(
        probes: pa.RecordBatch, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        relevant_counts = np.zeros(probes.num_rows, np.int64)
        for offer_chunk in iter_chunks(batches):
            relevant_counts += np.concatenate(
                [
                    np.count_nonzero(signal(probe_chunk, offer_chunk), axis=1)
                    for probe_chunk in iter_chunks([probes])
                ]
            )
        yield pa.record_batch(
            {"profile_id": probes["profile_id"], "relevant": relevant_counts}
        )

    probes = profiles.select("profile_id", profile_keywords().alias("keywords"))
    documents = offers.select(
        offers.columns[0], F.lower(join_with_spaces(*RELEVANCE_FIELDS)).alias("text")
    )
    partial_counts = scan(
        probes,
        documents,
        count_in_batches,
        StructType.fromDDL("profile_id long, relevant long"),
    )
    return partial_counts.groupBy("profile_id").agg(F.sum("relevant").alias("relevant"))


def precision_and_recall(
    profiles: DataFrame,
    matches: DataFrame,
    offers: DataFrame,
    precision_fields: Sequence[str] = RELEVANCE_FIELDS,
    cutoff: int = CUTOFF,
) -> DataFrame:
    """Compute precision and recall at ``cutoff`` for each profile, including profiles with no matches.

    ``matches`` must include the offer text, and the first column of ``offers`` must be its key. Precision is divided
    by ``cutoff`` even if fewer matches were returned, and may use more fields than recall does.
    """

    def count_hits(fields: Sequence[str]) -> Column:
        is_relevant = let(
            F.lower(join_with_spaces(*fields)),
            lambda text: F.exists("keywords", lambda keyword: text.contains(keyword)),
        )
        return F.count_if((F.col("rank") <= cutoff) & is_relevant)

    profile_matches = profiles.select(
        "profile_id", profile_keywords().alias("keywords")
    ).join(matches, "profile_id", "left")
    metrics = profile_matches.groupBy("profile_id").agg(
        F.count("rank").cast("int").alias("results"),
        (count_hits(precision_fields) / cutoff).alias(f"precision_at_{cutoff}"),
        count_hits(RELEVANCE_FIELDS).cast("int").alias("found"),
    )
    with_totals = metrics.join(count_relevant(profiles, offers), "profile_id", "left")
    recall = F.zeroifnull(F.round(F.try_divide("found", "relevant"), 2))
    return with_totals.withColumns(
        {"relevant": F.zeroifnull("relevant"), f"recall_at_{cutoff}": recall}
    )


def compute_ann_recall(
    approximate: DataFrame, exact: DataFrame, key: str, tolerance: float = NEAR_SCORE
) -> DataFrame:
    """Compute the recall of ``approximate`` against ``exact`` results per ``key``. Both need a ``score`` column.

    ``hits`` counts results that score at least as high as the lowest exact result, so ties are interchangeable.
    ``near_hits`` allows a shortfall of up to ``tolerance``. ``recall`` and ``near_recall`` divide these counts by
    ``expected``, the number of exact results.
    """
    exact_stats = exact.groupBy(key).agg(
        F.count("*").alias("expected"), F.min("score").alias("last")
    )
    shortfall = F.col("last") - F.col("score")
    hit_counts = (
        exact_stats.join(approximate.select(key, "score"), key, "left")
        .groupBy(key, "expected")
        .agg(
            F.count_if(shortfall <= SAME_SCORE).alias("hits"),
            F.count_if(shortfall <= tolerance).alias("near_hits"),
        )
    )
    return hit_counts.selectExpr(
        "*", "hits / expected AS recall", "near_hits / expected AS near_recall"
    )
