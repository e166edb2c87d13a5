"""Balanced shards of whole groups: the smallest feasible capacity over an ordered list of groups.

Groups keep a fixed order, that of a hash of their key, and a shard is a contiguous stretch of it. The smallest
capacity for which a greedy pass fills no more than the wanted number of shards is found by binary search, and the
greedy cuts at that capacity are the shards' borders.

Groups larger than a fair share get shards of their own, and the search shares out the rest among the other shards.
Other large groups are spread over the order so that about enough small ones stand between them to fill up their shards.

The search never sees the groups themselves. It works on sums over blocks of the order, of which there is a fixed
number at first. Greedy passes that assume the most and the least about the inside of a block bound the capacity, and
the blocks where a cut may fall are divided further until the bounds meet. Each round is one aggregation, and what
reaches the Spark driver depends on the number of shards, not of rows.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodcast.llm.staging import stage

#: Bits of the 63-bit order that name a block at first, and bits by which a block is divided.
FIRST_BITS, MORE_BITS, ALL_BITS = 12, 4, 63
#: Groups over one part in so many of a fair share count as large; there are fewer than that for each shard.
LARGE = 8
#: Parts in which the rows of each shard are numbered.
PARTS = 512


def order_of(key: Column) -> Column:
    """A group's place in the order: equal keys share it."""
    return F.shiftrightunsigned(F.xxhash64(key), 1)


def _sums(rows: DataFrame, bits: int) -> dict[int, tuple[int, int, int]]:
    """By first place: last place, size and bits of the blocks that ``rows`` fill."""
    sums = rows.groupBy(F.shiftright("place", ALL_BITS - bits)).agg(F.min("place"), F.max("place"), F.sum("size"))
    return {low: (high, size, bits) for _, low, high, size in sums.collect()}


def _cuts(ends: list[int], whole: list[bool], capacity: int, shards: int, most: bool) -> list[int]:
    """Where greedy shards end, in units of size.

    ``ends`` are the known borders. With ``most``, a shard may end anywhere in a block that is more than one group.
    """
    at, cuts = 0, []
    for _ in range(shards):
        block = bisect_right(ends, at + capacity)
        if block == len(ends):
            return [*cuts, ends[-1]]
        border = ends[block - 1] if block else 0
        at = at + capacity if most and not whole[block] else max(at, border)
        cuts.append(at)
    return cuts


def _smallest(ends: list[int], whole: list[bool], shards: int, most: bool) -> int:
    low, high = -(-ends[-1] // shards), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if _cuts(ends, whole, middle, shards, most)[-1] >= ends[-1]:
            high = middle
        else:
            low = middle + 1
    return low


def shard_borders(rows: DataFrame, shards: int) -> list[int]:
    """The last place of each shard but the last used one; ``rows`` has ``place`` and a positive ``size``."""
    blocks = _sums(rows, FIRST_BITS)
    while blocks:
        starts = sorted(blocks)
        ends = list(accumulate(blocks[s][1] for s in starts))
        whole = [blocks[s][0] == s for s in starts]
        least, enough = (_smallest(ends, whole, shards, most) for most in (True, False))
        if least == enough:
            cuts = _cuts(ends, whole, enough, shards, False)
            return [blocks[starts[bisect_right(ends, cut) - 1]][0] for cut in cuts if cut < ends[-1]]
        unclear = set()
        for early, late in zip(_cuts(ends, whole, least, shards, False), _cuts(ends, whole, enough, shards, True), strict=False):
            unclear.update(range(bisect_right(ends, early), min(bisect_right(ends, late), len(ends) - 1) + 1))
        unclear = [starts[i] for i in unclear if not whole[i]]
        bits = min(blocks[s][2] for s in unclear)
        divided = [s for s in unclear if blocks[s][2] == bits]
        inside = F.shiftright("place", ALL_BITS - bits).isin([s >> (ALL_BITS - bits) for s in divided])
        for s in divided:
            del blocks[s]
        blocks |= _sums(rows.where(inside), min(bits + MORE_BITS, ALL_BITS))
    return []


def large_groups(rows: DataFrame, shards: int) -> tuple[list[int], dict[int, int]]:
    """Places of the groups that need a shard of their own, and old and new places of other large ones."""
    sizes = rows.groupBy("place").agg(F.sum("size").alias("size"))
    top = sizes.orderBy(F.desc("size"), "place").limit(LARGE * shards).collect()
    rest, own = sizes.agg(F.sum("size")).first()[0] or 0, 0
    while own < len(top) and top[own]["size"] * (shards - own) > rest:
        rest -= top[own]["size"]
        own += 1
    share = rest / (shards - own)
    large = [r for r in top[own:] if r["size"] * LARGE > share]
    gaps = [share - r["size"] for r in large]
    room = max(rest - sum(r["size"] for r in large), sum(gaps), 1)
    starts = [int(before / room * (1 << (ALL_BITS - 1))) * 2 for before in accumulate(gaps, initial=0)]
    return [r["place"] for r in top[:own]], {r["place"]: start + i for i, (r, start) in enumerate(zip(large, starts, strict=False))}


def balanced_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", extra_bytes: int = 16) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row; rows with equal texts share a shard.

    A row's size is the UTF-8 length of its text (null: none) plus ``extra_bytes``. Groups larger than a fair share of
    what larger ones leave have the first shards to themselves. For the others, no cut of the same order into as many
    shards has a smaller largest shard. Shards count from 0, and slots from 0 within each without gaps. With fewer groups
    than shards some stay empty; null texts are one group, apart from that of empty ones. An empty table gives an empty
    result. Other columns are not read.
    """
    text = F.col(text_col)
    rows = stage(docs.select(
        F.col(id_col).alias("doc_id"), (F.coalesce(F.octet_length(text), F.lit(0)) + extra_bytes).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"), order_of(text).alias("place")), "shard-sizes")
    own, large = large_groups(rows, shards)
    moved = [*((place, -1 - i) for i, place in enumerate(own)), *large.items()]  # at most LARGE for each shard
    pairs = F.array(*(F.struct(F.lit(old).cast("long").alias("place"), F.lit(new).cast("long").alias("moved")) for old, new in moved))
    listed = rows.sparkSession.range(1).select(F.inline(pairs.cast("array<struct<place:long,moved:long>>")))
    rows = rows.join(F.broadcast(listed), "place", "left").withColumn("place", F.coalesce("moved", "place")).drop("moved")
    shard = F.when(F.col("place") < 0, -1 - F.col("place")).otherwise(len(own))
    for border in shard_borders(rows.where("place >= 0"), shards - len(own)):
        shard = shard + (F.col("place") > border).cast("int")
    placed = rows.select("doc_id", "size", "text_crc32", shard.cast("int").alias("shard"), "place")
    return _numbered(placed).drop("place")


def _numbered(placed: DataFrame) -> DataFrame:
    """Number each shard's rows from 0, in a fixed number of parts so that no task gets a whole shard."""
    parts = placed.withColumn("part", F.pmod(F.xxhash64("doc_id", "place"), F.lit(PARTS)).cast("int"))
    counts = parts.groupBy("shard", "part").agg(F.count("*").alias("rows"))
    before = F.coalesce(F.sum("rows").over(Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = counts.select("shard", "part", before.alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "place")) - 1
    return parts.withColumn("within", within).join(offsets, ["shard", "part"]).withColumn(
        "slot", (F.col("before") + F.col("within")).cast("long")).drop("before", "within", "part")
