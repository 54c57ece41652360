"""Tests that task memory for encoding or scanning vectors does not grow with partition size."""

import numpy as np
import pyarrow as pa
from pyspark.sql.types import StructType

from offerlake.operators.learning.embeddings import (
    TERM_COUNT_BATCH_SIZE,
    term_count_encoder,
)
from offerlake.operators.search.tiles import scan
from offerlake.runtime import BATCH_BYTES, BATCH_SETTING
from tests.support import collect_by_key


def test_vector_scan_limits_arrow_batch_size(spark, setting):
    def get_batch_sizes(_, batches):
        return (
            pa.record_batch({"rows": [batch.num_rows], "size": [batch.nbytes]})
            for batch in batches
        )

    setting(BATCH_SETTING, BATCH_BYTES)
    spark.conf.unset(BATCH_SETTING)
    vectors_df = spark.range(12_000, numPartitions=1).selectExpr(
        "id", "array_repeat(float(id), 384) AS embedding"
    )
    batch_stats = scan(
        spark.range(1),
        vectors_df,
        get_batch_sizes,
        StructType.fromDDL("rows long, size long"),
    ).collect()
    assert sum(batch.rows for batch in batch_stats) == 12_000
    assert max(batch.size for batch in batch_stats) < 1.1 * BATCH_BYTES


def test_term_count_encoder_keeps_vectors_aligned_with_rows_across_batches(spark):
    texts_df = spark.range(3 * TERM_COUNT_BATCH_SIZE + 1, numPartitions=1).selectExpr(
        "id", "repeat('spark ', id % 7) AS text"
    )
    embeddings = collect_by_key(term_count_encoder(texts_df), "id", "embedding")
    assert {text_id: np.sum(counts) for text_id, counts in embeddings.items()} == {
        text_id: text_id % 7 for text_id in range(texts_df.count())
    }
