"""Pre-filter a large table by a set of keys without shuffling it.

Implements a blocked Bloom filter (Putze, Sanders and Singler, 2007) as a table: each lookup key sets a few bits
in one 64-bit word. The word count is capped before the table is built, so it can always be broadcast.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.runtime import BROADCAST_BYTES, SizedFrame

WORD_BITS = 64
# Broadcast size of one word and its index.
WORD_BYTES = 32
# These settings give a false positive rate of about 1 in 250.
BITS_PER_KEY, MOST_MARKS = 16, 6


def apply_bloom_filter(df: DataFrame, lookup_keys: SizedFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is in ``lookup_keys``, plus false positives that an exact join must remove.

    Once the filter size is capped by ``spark.offerlake.broadcastBytes``, more keys raise the false positive rate
    until all rows pass. Filtering is also skipped if the key types differ, as equal values would hash differently.
    """
    num_keys = max(lookup_keys.rows, 1)
    num_words = min(
        math.ceil(num_keys * BITS_PER_KEY / WORD_BITS),
        BROADCAST_BYTES.get(df.sparkSession) // WORD_BYTES,
    )
    if (
        num_words * WORD_BITS < num_keys
        or df.schema[key].dataType != lookup_keys.frame.schema[key].dataType
    ):
        return df
    num_hashes = min(round(math.log(2) * num_words * WORD_BITS / num_keys), MOST_MARKS)
    word_idx = F.pmod(F.xxhash64(key), F.lit(num_words))
    mask = _bloom_mask(key, num_hashes)
    bloom_df = lookup_keys.frame.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_idx == bloom_df["_word"]) & (
        mask.bitwiseAND(bloom_df["_bits"]) == mask
    )
    return df.join(F.broadcast(bloom_df), might_contain, "left_semi")


def _bloom_mask(key: str, num_hashes: int) -> Column:
    """Build a 64-bit mask with up to ``num_hashes`` bits set, each selected by six bits of a second hash."""
    mask_hash = F.xxhash64(F.lit("mask"), key)
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftright(mask_hash, 6 * i).bitwiseAND(WORD_BITS - 1).cast("int")
        for i in range(num_hashes)
    )
    return reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", one, position) for position in bit_positions),
    )
