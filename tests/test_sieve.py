"""Tests for the Bloom filter that checks incoming IDs against a large offer table without shuffling it."""

import json

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.operators.sieve import WORD_BYTES, apply_bloom_filter
from offerlake.runtime import BROADCAST_BYTES, measure
from offerlake.sources.catalog import read_table
from offerlake.sources.tables import AppendTable
from tests.support import make_offer, rows
from tests.test_incremental import unreadable


def ids(spark, *range_args: int) -> DataFrame:
    return spark.range(*range_args).select(
        F.md5(F.col("id").cast("string")).alias("id")
    )


@pytest.mark.parametrize(
    ("words", "others"), [(10_000, 0.01), (125, 0.2), (32, 0.7), (1, 1), (0, 1)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, setting, words, others
):
    setting(BROADCAST_BYTES.key, words * WORD_BYTES)
    lookup_keys = measure(ids(spark, 0, 100_000, 50))
    candidate_ids = {
        row["id"]
        for row in rows(apply_bloom_filter(ids(spark, 100_000), lookup_keys, "id"))
    }
    assert candidate_ids >= {row["id"] for row in rows(lookup_keys.frame)}
    assert len(candidate_ids) - lookup_keys.rows <= others * (
        100_000 - lookup_keys.rows
    )


def test_bloom_filter_handles_duplicate_keys_empty_key_set_and_type_mismatch(spark):
    stored_df = spark.range(300).selectExpr("id % 3 AS id", "id AS _word")
    assert (
        apply_bloom_filter(stored_df, measure(spark.range(1, 2)), "id")
        .filter("id = 1")
        .count()
        == 100
    )
    assert (
        apply_bloom_filter(
            stored_df, measure(spark.range(5).filter("id > 9")), "id"
        ).count()
        == 0
    )
    assert (
        apply_bloom_filter(
            stored_df, measure(spark.range(1).selectExpr("int(id) AS id")), "id"
        ).count()
        == 300
    )


def test_row_count_does_not_read_data_files(spark, out):
    table = AppendTable(spark, out)
    assert table.row_count() == 0
    version = table.next_version()
    spark.range(3).write.parquet(version)
    table.commit(version)
    for batch_size in (4, 0, 5):
        table.append(spark.range(9).filter(F.col("id") < batch_size))
    with unreadable(out):
        assert table.row_count() == 12
