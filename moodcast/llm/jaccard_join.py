"""Exact similarity join of texts on word n-grams: all texts whose shingle sets overlap enough, as classes.

Two sets can only be similar if they share a shingle among the first few of each in a common order, the prefix. Here rare
shingles come first, and what a set is indexed by depends on its prefix:

- rare shingles are indexed one by one;
- where common shingles reach into the prefix, it is extended by one and they are indexed in pairs, because a single
  common shingle says little. Long sets, for which pairs would be too many, index common shingles one by one.

Sets are first compared with a few heads of their index entries, which connects most of a large family at a few
comparisons a text. Only sets that are still apart are then compared with each other. A parity bitmap of each set, which
bounds how far two sets differ, removes most false candidates; the shingles of the whole texts decide about the rest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodcast.llm.bloom import may_contain, sized_filter
from moodcast.operators.graphs import connected_components
from moodcast.llm.shingles import mix, shingle_sets
from moodcast.llm.staging import stage

#: A shingle in so many texts is common. Where more than MOST_COMMON shingles are, only the commonest ones count as such.
COMMON, MOST_COMMON = 64, 1 << 20
#: Largest set whose common shingles are indexed in pairs.
PAIRED = 128
#: How often sets are compared with heads of their index entries, and how many heads entries with the same sets choose.
TURNS, HEADS = 2, 8
#: Most sets of an index entry that are compared pair by pair in a join; larger ones are compared in blocks of BLOCK sets.
FEW, BLOCK = 64, 2048
_SKETCH = "doc_id long, text_key long, n_shingles long, set_id binary, keys array<long>, parity binary"


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85, width: int = 4) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Texts are linked if ``100 * intersection >= percent * union`` for their sets of ``width``-word shingles;
    ``component_id`` is the smallest id reachable over links, the own one included. A text with fewer words is one
    shingle. Null, empty and blank texts have none and are linked with nothing. Rows without an id can be linked and
    never give a class its id. An empty table gives an empty result. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).withColumn("text_key", F.xxhash64("text"))
    sketches = stage(rows.mapInArrow(partial(_sketch, common=_common_shingles(rows, width), percent=percent, width=width), _SKETCH), "sketches")
    first = F.min(F.struct("doc_id", "text_key")).alias("source")
    sets = sketches.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("least_id"), first, F.any_value("n_shingles").alias("n"), F.any_value("keys").alias("keys"), F.any_value("parity").alias("parity"))
    sets = stage(sets.withColumn("node", F.monotonically_increasing_id()), "sets")
    links = _links(rows, sets, percent, width)
    groups = connected_components(links)
    named = sets.select("set_id", "least_id", "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("least_id").alias("least"))
    names = named.join(least, "component").select("set_id", "least")
    component_id = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("least"))
    return sketches.select("doc_id", "n_shingles", "set_id").join(names, "set_id", "left").select("doc_id", "n_shingles", component_id.alias("component_id"))


def _common_shingles(rows: DataFrame, width: int) -> np.ndarray:
    """The common ones among the even shingle hashes, sorted. Odd ones are never taken for rare, so they need no count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s[s % np.uint64(2) == 0] for s in shingle_sets(batch.column("text"), width)]
            found, times = np.unique(np.concatenate(sets), return_counts=True) if sets else (np.empty(0, np.uint64), np.empty(0, int))
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times, pa.int32())], ["shingle", "n"])

    counted = rows.select("text").mapInArrow(count, "shingle long, n int").groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= COMMON)
    counted = stage(counted, "common-shingles")
    limit, total = COMMON, 0
    for level, n in counted.groupBy(F.floor(F.log2("n")).alias("level")).count().orderBy(F.desc("level")).collect():  # at most 64 rows
        total += n
        if total > MOST_COMMON:
            limit = 2 ** (level + 1)
            break
    return np.sort(np.array([r[0] for r in counted.where(F.col("n") >= limit).select("shingle").collect()], np.int64).view(np.uint64))


def index_keys(shingles: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """What a set is indexed by: two similar sets have a key in common."""
    n = len(shingles)
    need = -(-percent * n // 100)  # a similar set shares at least so many
    prefix = n - need + 1
    rare = shingles % np.uint64(2) == 0
    if len(common):
        rare &= common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] != shingles
    keys = [shingles[rare][:prefix]]
    left = prefix - len(keys[0])
    if left > 0:
        rest = shingles[~rare]
        if n * percent > PAIRED * 100 or need < 2:
            keys.append(rest[:left])
        if n * percent <= PAIRED * 100 * 100 / percent:
            one, other = np.triu_indices(min(left + 1, len(rest)), 1)
            with np.errstate(over="ignore"):
                keys.append(mix(rest[one] * np.uint64(3) + rest[other]))
    return np.concatenate(keys)


def parity_map(shingles: np.ndarray) -> np.ndarray:
    """Which of two to four bits a shingle are set by an odd number of them, as bytes."""
    bits = max(64, 1 << (2 * len(shingles) - 1).bit_length())
    return np.packbits(np.bincount((shingles >> np.uint64(20)).astype(np.int64) & (bits - 1), minlength=bits).astype(np.uint8) & 1)


def least_difference(one: np.ndarray, other: np.ndarray) -> int:
    """At least so many shingles are in only one of the sets that have these parity maps."""
    while len(one) != len(other):
        one, other = (one, other) if len(one) > len(other) else (other, one)
        one = one[: len(one) // 2] ^ one[len(one) // 2 :]
    return int(np.bitwise_count(one ^ other).sum())


def _sketch(batches: Iterator[pa.RecordBatch], common: np.ndarray, percent: int, width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, names, keys, maps = [], [], [], []
        for shingles in shingle_sets(batch.column("text"), width):
            sizes.append(len(shingles))
            some = len(shingles) > 0
            names.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if some else None)
            keys.append(index_keys(shingles, common, percent).view(np.int64) if some else None)
            maps.append(parity_map(shingles).tobytes() if some else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), pa.array(keys, pa.list_(pa.int64())),
             pa.array(maps, pa.binary())], ["doc_id", "text_key", "n_shingles", "set_id", "keys", "parity"])


def _links(rows: DataFrame, sets: DataFrame, percent: int, width: int) -> DataFrame:
    """Enough confirmed links between sets to connect all that are linked."""
    entries = sets.select("node", "n", F.explode("keys").alias("key"))
    shared = entries.groupBy("key").agg(F.count("*").alias("times")).where("times > 1")
    apart = stage(entries.join(shared, "key").withColumn("component", F.col("node")), "apart")
    links = None
    for turn in range(TURNS):
        pairs = _with_heads(apart, turn, percent)
        close = _perhaps(sets, pairs, percent).groupBy("b").agg(F.min_by("a", F.struct("difference", "a")).alias("a")).select("a", "b")
        new = _surely(rows, sets, close, percent, width)
        links = new if links is None else links.union(new)
        apart = _apart(apart, connected_components(links))
    pairs = _few_by_few(apart, percent).union(_blocks(sets, apart, percent)).distinct()
    return links.union(_surely(rows, sets, _perhaps(sets, pairs, percent), percent, width))


def _near(a: str, b: str, percent: int) -> Column:
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _with_heads(apart: DataFrame, turn: int, percent: int) -> DataFrame:
    """Each set with one set of each of its index entries, of which entries with the same sets choose a few."""
    place = F.xxhash64("node", F.pmod("key", F.lit(HEADS)), F.lit(turn))
    heads = apart.groupBy("key").agg(F.min(F.struct(place.alias("place"), "node", "n", "component")).alias("head"))
    pairs = apart.join(heads, "key").where("component != head.component").where(_near("n", "head.n", percent))
    return pairs.select(F.col("head.node").alias("a"), F.col("node").alias("b")).distinct()


def _apart(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """The index entries whose sets are not all in one component yet."""
    now = entries.drop("component").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = now.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("key")
    return stage(now.join(mixed, "key", "left_semi"), "apart")


def _few_by_few(apart: DataFrame, percent: int) -> DataFrame:
    """All pairs of unconnected sets in index entries of at most FEW sets."""
    few = apart.where(F.col("times") <= FEW)
    a, b = few.alias("a"), few.alias("b")
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.component") < F.col("b.component")) & _near("a.n", "b.n", percent))
    return pairs.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def _blocks(sets: DataFrame, apart: DataFrame, percent: int) -> DataFrame:
    """Pairs of unconnected sets in larger index entries that their parity maps let through.

    Sets that share such entries form a family. All outside its largest component are compared with the whole family,
    each once however many entries they share, in blocks that different tasks take.
    """
    many = apart.where(F.col("times") > FEW)
    held = many.select("key", "component").distinct()  # sets of one component are tied already
    ties = held.join(held.groupBy("key").agg(F.min("component").alias("low")), "key").where("component != low").select("component", "low").distinct()
    family = connected_components(ties).select(F.col("node").alias("component"), F.col("component").alias("family"))
    members = stage(many.select("node", "component").distinct().join(family, "component"), "families")
    sizes = members.groupBy("family", "component").agg(F.count("*").alias("n_sets")).groupBy("family").agg(
        F.max_by("component", F.struct("n_sets", "component")).alias("main"), F.max("n_sets").alias("n_main"), F.sum("n_sets").alias("n_all"))
    down, across = F.ceil((F.col("n_all") - F.col("n_main")) / BLOCK).alias("down"), F.ceil(F.col("n_all") / BLOCK).alias("across")
    placed = members.join(sizes.select("family", "main", down, across), "family").join(sets.select("node", "n", "parity"), "node")
    spread = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n))
    columns = ["family", "node", "component", "n", "parity"]
    strays = placed.where("component != main").select(*columns, own("down").alias("row"), F.explode(spread("across")).alias("column"), F.lit(True).alias("stray"))
    others = placed.where("down > 0").select(*columns, F.explode(spread("down")).alias("row"), own("across").alias("column"), F.lit(False).alias("stray"))
    dealt = strays.union(others).repartition("family", "row", "column").sortWithinPartitions("family", "row", "column")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if cell != (row["family"], row["row"], row["column"]):
                    yield _unconnected(held, percent)
                    cell, held = (row["family"], row["row"], row["column"]), []
                held.append(row)
        yield _unconnected(held, percent)

    return dealt.mapInArrow(compare, "a long, b long")


def _unconnected(held: list[dict], percent: int) -> pa.RecordBatch:
    """Pairs of a stray set and another one in a different component that may be similar."""
    first, second = [], []
    others = {}
    for row in held:
        if not row["stray"]:
            others.setdefault(len(row["parity"]), []).append(row)
    for width, rows in others.items():
        maps = np.frombuffer(b"".join(r["parity"] for r in rows), np.uint8).reshape(-1, width)
        nodes, components, sizes = (np.array([r[c] for r in rows]) for c in ("node", "component", "n"))
        folded = maps[:, : width // 2] ^ maps[:, width // 2 :]
        for stray in held:
            own = np.frombuffer(stray["parity"], np.uint8)
            if not stray["stray"] or not width // 2 <= len(own) <= 2 * width:
                continue
            if len(own) > width:
                own = own[:width] ^ own[width:]
            difference = np.bitwise_count((maps if len(own) == width else folded) ^ own).sum(axis=1, dtype=np.int64)
            both = sizes + stray["n"]
            found = nodes[(components != stray["component"]) & (difference <= both - 2 * -(-percent * both // (100 + percent)))]
            first.extend(np.minimum(found, stray["node"]))
            second.extend(np.maximum(found, stray["node"]))
    return pa.RecordBatch.from_arrays([pa.array(first, pa.int64()), pa.array(second, pa.int64())], ["a", "b"])


def _beside(pairs: DataFrame, table: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``pairs`` with the ``columns`` of both nodes."""
    for end in ("a", "b"):
        pairs = pairs.join(table.select(F.col("node").alias(end), *(F.col(c).alias(f"{c}_{end}") for c in columns)), end)
    return pairs.select("a", "b", *(f"{c}_{end}" for c in columns for end in ("a", "b")))


def _perhaps(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` that may be similar by their parity maps, with the least ``difference``."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = (a + b for a, b in zip(batch.column("n_a").to_pylist(), batch.column("n_b").to_pylist(), strict=True))
            most = pa.array([n - 2 * -(-percent * n // (100 + percent)) for n in both], pa.int64())
            maps = ([np.frombuffer(m, np.uint8) for m in batch.column(c).to_pylist()] for c in ("parity_a", "parity_b"))
            least = pa.array([least_difference(a, b) for a, b in zip(*maps, strict=True)], pa.int64())
            kept = pc.less_equal(least, most)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), least], ["a", "b", "difference"]).filter(kept)

    return _beside(pairs, sets, ("n", "parity")).mapInArrow(check, "a long, b long, difference long")


def _surely(rows: DataFrame, sets: DataFrame, pairs: DataFrame, percent: int, width: int) -> DataFrame:
    """The ``pairs`` that are similar by the shingles of their whole texts."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for one, other in zip(*(shingle_sets(batch.column(c), width) for c in ("text_a", "text_b")), strict=True):
                both = len(np.intersect1d(one, other, assume_unique=True))
                near.append(100 * both >= percent * (len(one) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    pairs = stage(pairs.select("a", "b"), "candidates")
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    wanted = stage(sets.join(nodes, "node").select("node", F.col("source.text_key").alias("text_key"), F.col("source.doc_id").alias("from_id")), "wanted")
    found = rows.where(may_contain(*sized_filter(wanted.select("text_key")), F.col("text_key"))).join(wanted, "text_key").where(F.col("doc_id").eqNullSafe(F.col("from_id")))
    texts = stage(found.dropDuplicates(["node"]).select("node", "text"), "texts")
    return stage(_beside(pairs, texts, ("text",)).mapInArrow(check, "a long, b long"), "links")
