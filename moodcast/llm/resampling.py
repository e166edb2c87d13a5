"""Importance resampling: draw the documents that most resemble a target collection.

Texts are described by hashed counts of runs of one to three words. A bucket that is commoner in the target than in the
documents has a positive gain, and a document's weight is the sum of its features' gains. Noise fixed by each
document's id turns the highest weights into a random draw without replacement in proportion to importance.

Words come from an untrained pre-tokeniser: a pattern splits the lower-cased text and gives each word's place. Texts are
split once; the bucket numbers of their features are kept for the sums, at two bytes each.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import PreTokenizedString, Regex
from tokenizers.pre_tokenizers import Split

from moodcast.llm.staging import stage
from moodcast.operators.ranks import ranked

#: Characters of words: digits, lower-case letters and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RUN = 3
BUCKETS = 10_000
#: Bytes of text that are split at a time; a longer text is cut between words.
PIECE_BYTES = 1 << 20
_GAP = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 5, min_words: int = 20,
             buckets: int = BUCKETS, seed: int = 42) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` for every row of ``docs``; drawn rows have a ``rank`` from 1.

    ``percent`` of the documents with at least ``min_words`` words are drawn, highest ``score`` first, ties to the smaller
    id. ``target`` needs only the text column. Null, empty and wordless texts have no features and the weight 0. Repeated
    rows are documents of their own; a null id draws its noise like the empty string and ranks last among ties. An empty
    target gives every document a weight all the same, an empty table gives an empty result. ``buckets`` is at most 65,536.
    """
    described = stage(_described(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")), buckets), "features")
    wanted = _described(target.select(F.lit(None).cast("long").alias("doc_id"), F.col(text_col).alias("text")), buckets)
    gains = _gains(_counts(described, buckets), _counts(wanted, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [int(gains[np.frombuffer(features, np.uint16)].sum()) for features in batch.column("features").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "n_words", "n_features")), pa.array(weights, pa.int64())],
                                             ["doc_id", "n_words", "n_features", "weight"])

    weighed = described.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    hashed = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((hashed.cast("double") + 0.5) / 2.0**32)))
    long_enough = F.col("n_words") >= min_words
    placed = ranked(weighed.withColumn("score", F.col("weight") + noise), (~long_enough).asc(), F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("n_features"), F.asc("weight"))
    drawn = percent * described.where(long_enough).count() // 100
    return placed.withColumn("rank", F.when(long_enough & (F.col("rank") <= drawn), F.col("rank")))


def _described(texts: DataFrame, buckets: int) -> DataFrame:
    """``doc_id``, the numbers of words and features, and the features' buckets as 16-bit numbers."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = Split(Regex(WORD), "removed", invert=True)
        for batch in batches:
            words, features = [], []
            for text in batch.column("text"):
                n, hashes = text_features(text.as_py() or "", splitter)
                words.append(n)
                features.append((hashes % buckets).astype(np.uint16))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(map(len, features), pa.int64()), pa.array([f.tobytes() for f in features], pa.binary())],
                ["doc_id", "n_words", "n_features", "features"])

    return texts.mapInArrow(describe, "doc_id long, n_words long, n_features long, features binary")


def text_features(text: str, splitter: Split) -> tuple[int, np.ndarray]:
    """The number of words, and the CRC-32 of every run of one to three words joined by single spaces."""
    data = text.encode().lower()  # of bytes, this lowers A-Z only
    count, before, hashes = 0, [], []
    for piece in _pieces(data):
        split = PreTokenizedString(piece.decode())
        splitter.pre_tokenize(split)
        words = before + [piece[start:end] for _, (start, end), _ in split.get_splits("original", "byte")]
        old = len(before)
        count += len(words) - old
        spaced = [b" " + word for word in words]
        runs = list(map(crc32, words))
        hashes.append(runs[old:])
        for length in range(2, RUN + 1):
            runs = list(map(crc32, spaced[length - 1 :], runs))  # each run goes on by one word
            hashes.append(runs[max(0, old - length + 1) :])
        before = words[-(RUN - 1) :]
    return count, np.fromiter(chain.from_iterable(hashes), np.uint32)


def _pieces(data: bytes) -> Iterator[bytes]:
    low = 0
    while low < len(data):
        gap = _GAP.search(data, low + PIECE_BYTES)
        end = gap.start() if gap else len(data)
        yield data[low:end]
        low = end


def _counts(described: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs; every task adds up its own rows first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for features in batch.column("features").to_pylist():
                total += np.bincount(np.frombuffer(features, np.uint16), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    for bucket, n in described.select("features").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():  # one row a bucket
        total[bucket] = n
    return total


def _gains(have: np.ndarray, want: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's share in the target over that in the documents, rounded down."""
    have_all, want_all = int(have.sum()) + len(have), int(want.sum()) + len(want)
    pairs = zip(have.tolist(), want.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((t + 1) * have_all / ((s + 1) * want_all))) for s, t in pairs], np.int64)
