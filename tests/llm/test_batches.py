from pyspark.sql import functions as F

from offerlake.llm.batches import map_text_batches, estimate_row_bytes
from offerlake.runtime import BATCH_BYTES, BATCH_SETTING, limit_arrow_batch_size
from tests.support import rows


def test_udf_receives_untruncated_texts_in_small_batches(spark):
    text_length = F.when(F.col("id") == 0, 2 * BATCH_BYTES).otherwise(BATCH_BYTES // 10)
    docs_df = spark.range(50, numPartitions=1).select(
        F.repeat(F.lit("x"), text_length).alias("text")
    )
    batch_stats = map_text_batches(
        lambda texts: [estimate_row_bytes(texts), [len(texts)] * len(texts)],
        "weight long, batch long",
        1 << 40,
    )
    results = rows(docs_df.select(batch_stats.alias("seen")).select("seen.*"))
    assert len(results) == 50 and results[0]["weight"] > 2 * BATCH_BYTES
    assert max(row["batch"] for row in results) <= 11


def test_preserves_configured_arrow_batch_size(spark, setting):
    setting(BATCH_SETTING, 123_456)
    limit_arrow_batch_size(spark)
    assert spark.conf.get(BATCH_SETTING) == "123456"
