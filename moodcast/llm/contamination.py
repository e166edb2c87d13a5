"""Benchmark items inside documents: a size-partitioned MinHash containment search with exact counts.

Items are partitioned by the size of their shingle sets. Each partition has its own sketch length: of an item's
``n`` shingle hashes the smallest ``floor((1 - threshold) * upper size) + 1`` are kept. A document that contains at
least ``threshold`` of the item cannot miss all of them, however long it is, so the search loses nothing.
Documents with such a hit are then compared with the whole items. An item of fewer than five words is one shingle of
its own width, and documents are searched for runs of that many words as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodcast.llm.bloom import sized_filter
from moodcast.llm.rows import without_rows
from moodcast.llm.shingles import SHINGLE_WORDS, shingle_sets
from moodcast.llm.staging import stage

WORDS = re.compile(rb"[^\x20\x09-\x0D]+")


def item_shingles(items: DataFrame, percent: int, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """One row for each shingle of each distinct item: ``item_id, item_key, n_shingles, width, shingle, in_sketch``.

    ``item_key`` is the ``xxhash64`` of the text and tells items with the same id apart.
    """
    rows = items.select(F.col(id_col).cast("long").alias("item_id"), F.xxhash64(text_col).alias("item_key"), F.col(text_col).alias("text")).distinct()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for row, shingles in enumerate(shingle_sets(batch.column("text"))):
                count = len(shingles)
                width = min(SHINGLE_WORDS, len(WORDS.findall((texts[row] or "").encode())))
                upper = (1 << count.bit_length()) - 1  # the largest size of this partition
                kept = upper * (100 - percent) // 100 + 1
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(pa.array([row] * count, pa.int32())) for c in ("item_id", "item_key")), pa.array([count] * count, pa.int64()), pa.array([width] * count, pa.int32()),
                     pa.array(shingles.view(np.int64)), pa.array(np.arange(count) < kept)],
                    ["item_id", "item_key", "n_shingles", "width", "shingle", "in_sketch"])

    return rows.mapInArrow(sketch, "item_id long, item_key long, n_shingles long, width int, shingle long, in_sketch boolean")


def find_benchmark_items(docs: DataFrame, items: DataFrame, percent: int = 80, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``doc_id, text_key, item_id, item_key, n_shingles, n_found``: items of which a document holds at least ``percent``.

    ``text_key`` and ``item_key`` are the ``xxhash64`` of the texts and tell documents or items with the same id apart.
    Items of fewer than five words are found wherever these words follow each other. Null and blank texts hold nothing;
    repeated rows give one result. Other columns are not read.
    """
    index = stage(item_shingles(items, percent), "benchmark-shingles")
    # two filters: which shingles are in a sketch, and which are in any item
    filters, sizes = zip(*(sized_filter(keys.select("shingle")) for keys in (index.where("in_sketch"), index)), strict=True)
    sketched, listed = (np.array(words, np.int64) for words in docs.sparkSession.range(1).select(*filters).first())
    widths = sorted(r["width"] for r in index.select("width").distinct().collect())  # five at most
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_of, found = [], []
            for width in widths:
                for row, shingles in enumerate(shingle_sets(batch.column("text"), width)):
                    shingles = shingles.view(np.int64)
                    if _passes(sketched, shingles).any():
                        found.append(shingles[_passes(listed, shingles)])
                        rows_of.append(np.full(len(found[-1]), row))
            at = pa.array(np.concatenate(rows_of) if rows_of else np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(at), batch.column("text_key").take(at),
                 pa.array(np.concatenate(found) if found else np.empty(0, np.int64))], ["doc_id", "text_key", "shingle"])

    hits = rows.mapInArrow(search, "doc_id long, text_key long, shingle long").distinct()
    counted = hits.join(index, "shingle").groupBy("doc_id", "text_key", "item_id", "item_key", "n_shingles").agg(
        F.count("*").alias("n_found"), F.bool_or("in_sketch").alias("candidate"))
    return counted.where(F.col("candidate") & (100 * F.col("n_found") >= percent * F.col("n_shingles"))).drop("candidate")


def _passes(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys the filter lets through; the same test as ``bloom.may_contain``."""
    bits = np.zeros(len(keys), np.int64)
    for start in (16, 28, 40, 52):
        bits |= np.int64(1) << ((keys >> np.int64(start)) & np.int64(63))
    return words[np.mod(keys, len(words))] & bits == bits


def without_benchmark_items(docs: DataFrame, items: DataFrame, percent: int = 80, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """``docs`` without those that hold a benchmark item; all columns stay as they are."""
    found = stage(find_benchmark_items(docs, items, percent, id_col, text_col).select("doc_id", "text_key").distinct(), "contaminated")
    return without_rows(docs, found, id_col, text_col)
