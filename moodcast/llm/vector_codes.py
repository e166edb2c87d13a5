"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Every part position has its own codebook, trained with ball k-means. The first assignment gives each part an entry to
start from. When the entries have moved, the parts that started from one entry form its ball:

- other entries farther away than twice the ball's radius are no neighbours, and none of its parts can be theirs;
- parts nearer to their entry than half the way to its nearest neighbour are the stable core and keep it unseen;
- the rest lie in rings, bounded by half the way to the first, second, ... neighbour, and are compared with these only.

All of it is exact integer arithmetic, so results depend neither on partitions nor on the order of sums. Codebooks are
small and travel with the tasks; vectors are written once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodcast.llm.staging import stage

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Components are rounded down to whole steps of 1 / SCALE, at most MOST of them to keep squared distances in 64 bits.
SCALE, MOST = 4096, 1 << 27


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", keep: Sequence[str] = (), parts: int = PARTS,
             entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, the ``keep`` columns, ``code`` and ``error`` of every usable row, and the codebooks.

    Rows whose vector is null or has a null, NaN or infinite component are left out. ``code`` holds one byte a part,
    ``error`` the squared distances to the entries, summed. The codebooks have the shape (part, entry, position) and start
    from the vectors with the smallest ids; with fewer rows than ``entries`` they are as many. Ties go to the lower entry,
    and an entry without parts stays where it is. Vectors shorter than the longest, or than a multiple of ``parts``, count
    as filled up with zeros. Repeated rows count each time; null ids come last. An empty table gives an empty result.
    """
    component = lambda test: F.exists(vector_col, test)
    usable = vectors.where(F.col(vector_col).isNotNull()).where(~component(lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    rows = usable.select(F.col(id_col).cast("long").alias("vec_id"), *keep, F.col(vector_col).cast("array<double>").alias("vector"))
    shortest, longest = rows.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    width = max(1, -(-(longest or 0) // parts)) * parts
    if shortest != width:
        rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), width - F.size("vector"))))
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "vector").select("vector").limit(entries).collect()
    books = _whole_steps(np.array([r["vector"] for r in first], float).reshape(len(first), width)).reshape(-1, parts, width // parts).swapaxes(0, 1)
    started = stage(_started(rows, books), "vectors")
    for _ in range(rounds if len(first) else 0):
        books = _moved(started, books)
    return _coded(started, books), books


def _whole_steps(components: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(components * SCALE), -MOST, MOST).astype(np.int64)


def _started(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """Every vector in whole steps, with the entries that its parts start from."""
    parts, _, length = books.shape

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _whole_steps(batch.column("vector").flatten().to_numpy().reshape(-1, parts, length))
            code = np.empty(points.shape[:2], np.uint8)
            for part, book in enumerate(books):
                distances = np.stack([((points[:, part] - entry) ** 2).sum(axis=1) for entry in book])
                code[:, part] = distances.argmin(axis=0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], _binaries(points.astype(np.int32)), _binaries(code)], [*batch.schema.names[:-1], "vector", "code"])

    schema = rows.drop("vector").schema.add("vector", "binary").add("code", "binary")
    return rows.mapInArrow(start, schema)


def _binaries(values: np.ndarray) -> pa.Array:
    """Each row of ``values`` as bytes."""
    size = values[0].nbytes if len(values) else 0
    offsets = np.arange(len(values) + 1, dtype=np.int32) * size
    return pa.Array.from_buffers(pa.binary(), len(values), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _points(batch: pa.RecordBatch, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors as (row, part, position) and the entries that their parts start from."""
    parts, _, length = books.shape
    points = np.frombuffer(b"".join(batch.column("vector").to_pylist()), np.int32).reshape(-1, parts, length)
    return points.astype(np.int64), np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(-1, parts)


def nearest(points: np.ndarray, start: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point, ties to the lower one, and its squared distance; ``start`` is any entry of each."""
    labels, distances = start.astype(np.int64), np.empty(len(points), np.int64)
    gaps = ((book[:, None] - book[None]) ** 2).sum(axis=2)
    for entry in np.unique(start):
        ball = np.flatnonzero(start == entry)
        own = ((points[ball] - book[entry]) ** 2).sum(axis=1)
        outwards = np.argsort(-own, kind="stable")
        ball, own = ball[outwards], own[outwards]  # from the outermost ring to the core
        best, label = own.copy(), np.full(len(ball), entry)
        inside = points[ball]
        for other in np.argsort(gaps[entry], kind="stable"):
            if other == entry:
                continue
            # half the way to the other entry is no more than the way to the own one: compare fourfold squares
            ring = int(np.searchsorted(-4 * own, -gaps[entry, other], side="right"))
            if not ring:
                break
            away = ((inside[:ring] - book[other]) ** 2).sum(axis=1)
            nearer = (away < best[:ring]) | ((away == best[:ring]) & (other < label[:ring]))
            best[:ring][nearer], label[:ring][nearer] = away[nearer], other
        labels[ball], distances[ball] = label, best
    return labels, distances


def _moved(started: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after each entry has moved to the mean of its parts, rounded down."""
    parts, entries, length = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(books), np.zeros((parts, entries), np.int64)
        for batch in batches:
            points, start = _points(batch, books)
            for part, book in enumerate(books):
                labels, _ = nearest(points[:, part], start[:, part], book)
                np.add.at(sums[part], labels, points[:, part])
                counts[part] += np.bincount(labels, minlength=entries)
        cells = np.arange(books.size)
        yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int32()), pa.array(sums.ravel()), pa.array(counts.ravel().repeat(length))], ["cell", "total", "n"])

    moved = books.copy().ravel()
    cells = started.select("vector", "code").mapInArrow(add, "cell int, total long, n long").groupBy("cell").agg(F.sum("total"), F.sum("n").alias("n"))
    for cell, total, n in cells.where("n > 0").collect():  # one row for each number in the codebooks
        moved[cell] = total // n
    return moved.reshape(books.shape)


def _coded(started: DataFrame, books: np.ndarray) -> DataFrame:
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, start = _points(batch, books)
            found = [nearest(points[:, part], start[:, part], book) for part, book in enumerate(books)]
            codes = np.stack([labels for labels, _ in found], axis=1).astype(np.uint8)
            errors = np.sum([distances for _, distances in found], axis=0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], _binaries(codes), pa.array(errors, pa.int64())], [*batch.schema.names[:-2], "code", "error"])

    return started.mapInArrow(code, started.drop("vector", "code").schema.add("code", "binary").add("error", "long"))
