"""A distributed Bloom filter stored as a table, so no single machine has to build or hold it.

All bits for a key fall in one 64-bit word, so building takes one aggregation and probing one join.
At five keys per word, the table uses about three bytes per key with a false positive rate of about 1%.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS_PER_WORD = 5
BITS_PER_KEY = 6


def _word_index(key: str, n_words: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_words))


def _bit_mask(key: str) -> Column:
    """Return the key's 64-bit mask. Each six-bit chunk of a second hash selects one bit to set."""
    digest = F.xxhash64(key, F.lit(1))
    low_bit = F.lit(1).cast("bigint")
    mask = F.lit(0)
    for index in range(BITS_PER_KEY):
        bit_position = (
            F.shiftrightunsigned(digest, 6 * index).bitwiseAND(63).cast("int")
        )
        mask = mask.bitwiseOR(F.call_function("shiftleft", low_bit, bit_position))
    return mask


def build_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter on `key`, with columns word_no, bits and the constant n_words."""
    n_words = max(1, math.ceil(df.count() / KEYS_PER_WORD))
    return (
        df.groupBy(_word_index(key, n_words).alias("word_no"))
        .agg(F.bit_or(_bit_mask(key)).alias("bits"))
        .withColumn("n_words", F.lit(n_words).cast("bigint"))
        .sortWithinPartitions("word_no")
    )


def probe_filter(
    bloom_filter: DataFrame, df: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Return each distinct non-null `key` with a flag, `output_col`, that is false only if it is definitely absent.

    The key must have the same type as the one used to build the filter.
    """
    first_row = bloom_filter.select("n_words").first()
    mask = _bit_mask(key)
    return (
        df.select(key)
        .dropna()
        .distinct()
        .withColumn("word_no", _word_index(key, first_row.n_words if first_row else 1))
        .join(bloom_filter, "word_no", "left")
        .select(key, mask.bitwiseAND(F.col("bits")).eqNullSafe(mask).alias(output_col))
    )
