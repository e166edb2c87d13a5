"""A blocked Bloom filter made and asked with SQL functions.

Each key sets four bits in one 64-bit block, so a lookup touches one array element. The number of blocks follows the
number of keys up to a known limit; a list that outgrows even that only lets more keys through. Callers must confirm
what passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks of a filter at least and at most: from 8 kB to 8 MB. One block holds four keys with under 2% false positives.
FEWEST_BLOCKS, MOST_BLOCKS = 1 << 10, 1 << 20


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(key, F.lit(blocks)).cast("int")


def _bits(key: Column) -> Column:
    """Four bits of a 64-bit word, from parts of the key that do not choose the block."""
    one = F.lit(1).cast("long")
    mask = F.lit(0).cast("long")
    for start in (16, 28, 40, 52):
        place = F.shiftrightunsigned(key, start).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", one, place))
    return mask


def sized_filter(keys: DataFrame) -> tuple[Column, int]:
    """The filter over the one 64-bit hash column of ``keys``, and its number of blocks, which follows their count."""
    blocks = 1 << max(0, keys.count() // 4).bit_length()
    blocks = min(max(blocks, FEWEST_BLOCKS), MOST_BLOCKS)
    return bloom_filter(keys, blocks), blocks


def bloom_filter(keys: DataFrame, blocks: int) -> Column:
    """The filter with so many ``blocks`` over the one 64-bit hash column of ``keys``, as a scalar subquery."""
    key = F.col(keys.columns[0])
    filled = keys.where(key.isNotNull()).groupBy(_block(key, blocks).alias("block")).agg(F.bit_or(_bits(key)).alias("bits"))
    every = keys.sparkSession.range(blocks).select(F.col("id").cast("int").alias("block"))
    words = every.join(filled, "block", "left").select("block", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))
    return words.agg(F.transform(F.array_sort(F.collect_list(F.struct("block", "bits"))), lambda w: w["bits"])).scalar()


def may_contain(words: Column, blocks: int, key: Column) -> Column:
    """False only if ``key`` was certainly not among the filter's keys."""
    bits = _bits(key)
    return F.get(words, _block(key, blocks)).bitwiseAND(bits) == bits
