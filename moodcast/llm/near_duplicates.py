"""Near-duplicate documents: an LSH forest finds neighbours, full shingle sets confirm the links.

1. Every text is sketched once: a fingerprint of its shingle set and 64 MinHash values. Texts with equal sets
   count as one from here on, however many copies there are.
2. The forest keeps the sets in several sorted orders of their signatures. Sets that stand next to each other
   share the longest prefix any set offers, so the prefix depth adapts to how dense each region is. Neighbours
   whose signatures roughly agree are candidates; connected candidates form a cluster.
3. Texts of clustered sets are read again, and all sets of a cluster are compared exactly with a matrix product of
   their shingles. Clusters too large for one task are dealt into blocks, and every two blocks are compared.
4. Confirmed links give the connected components.

Pairs are compared inside tasks and only a spanning star of each group of linked sets leaves them, so the rows
between steps grow with the documents and not with the square of a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodcast.llm.bloom import may_contain, sized_filter
from moodcast.operators.graphs import connected_components
from moodcast.llm.rows import parted, without_rows
from moodcast.llm.shingles import shingle_sets
from moodcast.llm.staging import stage

#: Sorted orders, and MinHash values that each begins with. All values together estimate similarity.
ORDERS, DEPTH = 8, 8
VALUES = ORDERS * DEPTH
#: Next neighbours looked at in each order.
REACH = 2
#: How far, in standard deviations, the share of equal MinHash values of candidates may fall below the similarity of
#: links: a linked pair falls further with a chance of 1 in 50,000.
SLACK = 4.5
#: Most sets, and shingles in them, that one comparison holds (about 150 MB).
MOST_SETS, MOST_SHINGLES = 2048, 4_000_000

_FACTORS = np.random.default_rng(7).integers(0, 1 << 31, VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SKETCH = "doc_id long, text_key long, n_shingles long, set_id binary, signature binary"


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Documents are linked if ``100 * intersection >= percent * union`` for their shingle sets. ``component_id`` is the
    smallest id reachable over links, ``kept`` marks the document that has it. Texts without words are linked with
    nothing. Rows without an id can be linked and never give a component its id; where no row has one it stays null
    and the rows are kept. An empty table gives an empty result. Other columns are not read.
    """
    grouped = _grouped(docs, id_col, text_col, percent)
    return grouped.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, as it is; rows whose text has no words all stay.

    The row with the group's smallest id stays. Where several rows have it, or none has an id, the texts' hashes
    decide, and of rows that are alike in both one stays.
    """
    grouped = stage(_grouped(docs, id_col, text_col, percent).where("n_shingles > 0").groupBy("component", "doc_id", "text_key").agg(
        F.count("*").alias("rows")), "grouped")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    first = grouped.groupBy("component").agg(F.min(place).alias("first"), F.sum("rows").alias("all_rows")).where("all_rows > 1")
    stays = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key") == F.col("first")
    listed = stage(grouped.join(first, "component").select("doc_id", "text_key", "rows", stays.alias("stays")).where("rows > 1 or not stays"), "copies")
    repeated = listed.where("stays")
    rest = without_rows(docs, listed, id_col, text_col)
    _, others, same = parted(docs, repeated, id_col, text_col)
    once = others.join(repeated, same, "left_semi").withColumn("_key", F.xxhash64(text_col)).dropDuplicates([id_col, "_key"]).drop("_key")
    return rest.union(once)


def _grouped(docs: DataFrame, id_col: str, text_col: str, percent: int) -> DataFrame:
    """``doc_id, text_key, n_shingles, component, component_id`` for every row."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = rows.withColumn("text_key", F.xxhash64("text"))
    sketches = stage(rows.mapInArrow(_sketch, _SKETCH), "sketches")
    sets = stage(
        sketches.where("set_id is not null").groupBy("set_id", "signature", "n_shingles")
        .agg(F.min("doc_id").alias("least_id"), F.min(F.struct("doc_id", "text_key")).alias("source")), "sets")
    clusters = connected_components(_candidates(sets, percent))
    clustered = stage(sets.join(clusters.withColumnRenamed("node", "set_id"), "set_id"), "clustered")
    links = _confirmed(rows, clustered, percent)
    groups = connected_components(links).select(F.col("node").alias("set_id"), "component")
    named = sets.select("set_id", "least_id").join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    least = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    names = named.join(least, "component").select("set_id", "component", "component_id")
    names = names.withColumnRenamed("component_id", "least")
    component_id = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("least"))
    return sketches.select("doc_id", "text_key", "n_shingles", "set_id").join(names, "set_id", "left").select(
        "doc_id", "text_key", "n_shingles", "component", component_id.alias("component_id"))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, names, signatures = [], [], []
        for shingles in shingle_sets(batch.column("text")):
            sizes.append(len(shingles))
            names.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
            signatures.append(_signature(shingles) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()),
             pa.array(names, pa.binary()), pa.array(signatures, pa.binary())],
            ["doc_id", "text_key", "n_shingles", "set_id", "signature"])


def _signature(shingles: np.ndarray) -> bytes:
    """The low 16 bits of each MinHash value."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    least = np.full(VALUES, 0xFFFFFFFF, np.uint32)
    for low in range(0, len(short), 2048):
        np.minimum(least, (short[low : low + 2048] * _FACTORS).min(axis=0), out=least)
    return least.astype(">u2").tobytes()


def _in_order(signature: Column, order: Column) -> Column:
    """The signature turned so that it begins with the values of one order."""
    start = order * (2 * DEPTH)
    return F.concat(F.substring(signature, start + 1, F.lit(2 * VALUES)), F.substring(signature, F.lit(1), start))


def _forest(sets: DataFrame) -> DataFrame:
    orders = F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1)))
    return sets.withColumn("order", orders).withColumn("signature", _in_order(F.col("signature"), F.col("order")))


def _candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of neighbours in any order whose signatures agree enough for a link at ``percent``."""
    similar = percent / 100
    agreement = similar - SLACK * (similar * (1 - similar) / VALUES) ** 0.5

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _neighbours(batches, agreement)

    trees = _forest(sets.select("set_id", "signature"))
    sorted_trees = trees.repartitionByRange("order", "signature").sortWithinPartitions("order", "signature")
    return sorted_trees.select("order", "signature", "set_id").mapInArrow(neighbours, "a binary, b binary").distinct()


def _neighbours(batches: Iterator[pa.RecordBatch], agreement: float) -> Iterator[pa.RecordBatch]:
    """Pairs of near rows of one order whose signatures agree enough."""
    before: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if before is None else pa.concat_tables([before, table])
        ids = np.array(table.column("set_id").to_pylist(), dtype=object)
        orders = table.column("order").to_numpy()
        values = np.frombuffer(b"".join(table.column("signature").to_pylist()), ">u2").reshape(-1, VALUES)
        first, second = [], []
        for step in range(1, min(REACH, len(ids) - 1) + 1):
            near = (values[step:] == values[:-step]).mean(axis=1) >= agreement
            at = np.flatnonzero(near & (orders[step:] == orders[:-step]))
            first.extend(ids[at])
            second.extend(ids[at + step])
        yield pa.RecordBatch.from_arrays([pa.array(first, pa.binary()), pa.array(second, pa.binary())], ["a", "b"])
        before = table.slice(max(0, table.num_rows - REACH))


def _confirmed(rows: DataFrame, clustered: DataFrame, percent: int) -> DataFrame:
    """Links between the sets of each cluster, as stars."""
    source = F.col("source")
    wanted = clustered.select(source["text_key"].alias("text_key"), source["doc_id"].alias("from_id"), "set_id", "component")
    listed = may_contain(*sized_filter(wanted.select("text_key")), F.col("text_key"))
    found = rows.where(listed).join(wanted, "text_key").where(F.col("doc_id").eqNullSafe(F.col("from_id")))
    sizes = clustered.groupBy("component").agg(F.count("*").alias("n_sets"), F.sum("n_shingles").alias("n_all"))
    filled = F.greatest(F.col("n_sets") / MOST_SETS, F.col("n_all") / MOST_SHINGLES)
    # two blocks fill a comparison; a tenth more of them, as hashes deal unevenly
    blocks = F.when(filled > 1, F.ceil(2.2 * filled)).otherwise(1).cast("long").alias("blocks")
    texts = stage(found.select("set_id", "component", "text").join(sizes.select("component", blocks), "component"), "cluster-texts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _compare(batches, percent)

    whole = texts.where("blocks = 1").repartition("component").sortWithinPartitions("component", "set_id")
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    dealt = texts.where("blocks > 1").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).where("own != other")
    dealt = dealt.withColumn("pair", F.least("own", "other") * F.col("blocks") + F.greatest("own", "other"))
    dealt = dealt.repartition("component", "pair").sortWithinPartitions("component", "pair", "set_id")
    columns = ["component", "set_id", "text"]
    return whole.select(*columns, F.lit(0).cast("long").alias("pair")).mapInArrow(compare, "a binary, b binary").union(
        dealt.select(*columns, "pair").mapInArrow(compare, "a binary, b binary"))


def _compare(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Compare the sets of each run of rows with the same component and pair of blocks."""
    run, names, sets = None, [], []

    def linked() -> pa.RecordBatch:
        pairs = [(names[i], names[j]) for i, j in stars(sets, percent)]
        return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.binary()) for k in (0, 1)], ["a", "b"])

    for batch in batches:
        keys = zip(batch.column("component").to_pylist(), batch.column("pair").to_pylist(), batch.column("set_id").to_pylist(), strict=True)
        for (component, pair, name), shingles in zip(keys, shingle_sets(batch.column("text")), strict=True):
            if (component, pair) != run:
                yield linked()
                run, names, sets = (component, pair), [], []
            if names and names[-1] == name:
                continue
            names.append(name)
            sets.append(shingles)
    yield linked()


def stars(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """For each group of linked sets, pairs of its first member with each other one."""
    count = len(sets)
    if count < 2:
        return []
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = np.repeat(np.arange(count), sizes)[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    by_column = np.argsort(column, kind="stable")
    owner, column = owner[by_column], column[by_column]
    common = np.zeros((count, count), dtype=np.float32)
    step = 4096
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        at = slice(*np.searchsorted(column, (low, low + step)))
        has = np.zeros((count, step), dtype=np.float32)
        has[owner[at], column[at] - low] = 1
        common += has @ has.T
    both = common.astype(np.int64)
    links = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    left, pairs = np.ones(count, dtype=bool), []
    for first in range(count):
        if left[first]:
            left[first] = False
            edge = np.array([first])
            while len(edge):
                edge = np.flatnonzero(links[edge].any(axis=0) & left)
                left[edge] = False
                pairs.extend((first, int(other)) for other in edge)
    return pairs

