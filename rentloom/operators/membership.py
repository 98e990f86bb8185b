"""A Bloom filter stored as a table, so that it can scale beyond a single machine.

It is a split-block filter: each key maps to one block of eight 64-bit words and sets one bit per
word. It is built with an aggregation and probed with a join on the block number. At 24 keys per
block it uses 3 bytes per key and has a false positive rate of about 1 in 5,000.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.functions.text import or_default

KEYS_PER_BLOCK = 24
WORDS = tuple(f"word_{index}" for index in range(8))
BITS_PER_DRAW = 6


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a filter of the non-null keys: ``block``, its words and the block count ``blocks``."""
    keys = df.select(key).dropna()
    num_blocks = (
        keys.select(F.approx_count_distinct(key)).first()[0] // KEYS_PER_BLOCK + 1
    )
    num_blocks_col = F.lit(num_blocks).cast("bigint")
    words = [F.bit_or(mask).alias(word) for word, mask in _key_bit_masks(key).items()]
    return (
        keys.groupBy(_block(key, num_blocks_col).alias("block"))
        .agg(*words)
        .withColumn("blocks", num_blocks_col)
    )


def probe_bloom_filter(
    df: DataFrame, key: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Flag rows whose key may be in the filter, with no false negatives. Expects distinct keys."""
    num_blocks = bloom_filter.select(F.max("blocks")).scalar()
    joined_df = df.withColumn("block", _block(key, num_blocks)).join(
        bloom_filter, "block", "left"
    )
    bit_checks = [
        F.col(word).bitwiseAND(mask) != 0 for word, mask in _key_bit_masks(key).items()
    ]
    return joined_df.select(
        *df.columns, or_default(reduce(and_, bit_checks), False).alias(output_col)
    )


def _block(key: str, num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64(key), num_blocks)


def _key_bit_masks(key: str) -> dict[str, Column]:
    """Return the key's bit mask for each word, derived from a second, independent hash."""
    hash_expr = f"xxhash64('bits', `{key}`)"
    return {
        word: F.expr(
            f"shiftleft(1L, int(shiftright({hash_expr}, {index * BITS_PER_DRAW}) & 63))"
        )
        for index, word in enumerate(WORDS)
    }
