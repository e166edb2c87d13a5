"""Token ids and token counts of whole documents, in Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodcast.llm.bpe import vocabulary
from moodcast.llm.shingles import text_slices


def vocabulary_file(name: str) -> str:
    """The path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _int_lists(rows: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    values = np.concatenate(rows) if rows else np.empty(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int32), kind))


def encode_texts(docs: DataFrame, vocabulary_path: str, text_col: str = "text", decode: bool = False) -> DataFrame:
    """``docs`` without its text, with ``token_ids`` and, if asked for, the text that they decode to.

    A null text has the tokens of an empty one: none. The vocabulary file is read here and travels with the tasks.
    Columns named like the new ones are replaced.
    """
    new = ["token_ids", "decoded"] if decode else ["token_ids"]
    definition = Path(vocabulary_path).read_text(encoding="utf-8")
    rows = docs.select(*(F.col(c) for c in docs.columns if c not in new and c != text_col), F.coalesce(text_col, F.lit("")).alias(text_col))
    kept = rows.columns[:-1]
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("token_ids", T.ArrayType(T.IntegerType()))])
    if decode:
        schema = schema.add("decoded", "string")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(definition)
        for batch in batches:
            low = 0
            for texts in text_slices(batch.column(text_col)):
                ids = [words.encode(text) for text in texts.to_pylist()]
                columns = [batch.column(c).slice(low, len(texts)) for c in kept] + [_int_lists(ids, pa.int32())]
                if decode:
                    columns.append(pa.array([words.decode(i.tolist()) for i in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, [*kept, *new])
                low += len(texts)

    return rows.mapInArrow(encode, schema)


def decode_ids(tokens: DataFrame, vocabulary_path: str, ids_col: str = "token_ids") -> DataFrame:
    """``tokens`` with the text of its ids as ``decoded``; null ids give a null text."""
    definition = Path(vocabulary_path).read_text(encoding="utf-8")
    rows = tokens.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(definition)
        for batch in batches:
            texts = [None if ids is None else words.decode(ids) for ids in batch.column(ids_col).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return rows.mapInArrow(decode, T.StructType([*rows.schema.fields, T.StructField("decoded", T.StringType())]))


def count_tokens(docs: DataFrame, vocabulary_path: str, budget: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``n_within`` of every text; a null text counts as an empty one.

    ``n_within`` is where to cut a text that needs more than ``budget`` tokens: the most leading characters, of the text as
    the vocabulary reads it, that need no more. It is null for texts within the budget. Both numbers are read from the
    counts of all prefixes, which are kept for each word and so need no second encoding.
    """
    definition = Path(vocabulary_path).read_text(encoding="utf-8")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(definition)
        for batch in batches:
            counts, cuts = [], []
            for part in text_slices(batch.column("text")):
                for text in part.to_pylist():
                    counts.append(words.count(text))
                    cuts.append(words.longest_within(text, budget) if counts[-1] > budget else None)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64()), pa.array(cuts, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens", "n_within"])

    return rows.mapInArrow(count, T.StructType([*rows.schema.fields[:2], T.StructField("n_tokens", T.LongType()), T.StructField("n_within", T.LongType())]))


def prefix_token_counts(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, the text as the vocabulary reads it, and the token count of its every prefix (``counts``).

    With these, ``tokens_upto`` and ``longest_within`` answer questions about truncation and budgets without encoding
    anything again. The counts take a number per character; ask for totals with ``count_tokens``.
    """
    definition = Path(vocabulary_path).read_text(encoding="utf-8")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(definition)
        for batch in batches:
            low = 0
            for part in text_slices(batch.column("text")):
                read, counts = zip(*map(words.text_prefix_counts, part.to_pylist()), strict=True)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(low, len(part)), pa.array(read, pa.string()),
                                                  _int_lists(list(counts), pa.int32())], ["doc_id", "text", "counts"])
                low += len(part)

    return rows.mapInArrow(count, T.StructType([*rows.schema.fields, T.StructField("counts", T.ArrayType(T.IntegerType()))]))


def tokens_upto(counts, length):
    """The number of tokens of the first ``length`` characters."""
    return F.when(length < 1, 0).otherwise(F.get(counts, F.least(length, F.size(counts)) - 1))


def longest_within(counts, budget):
    """The most leading characters whose tokens, and those of all shorter prefixes, number at most ``budget``."""
    over = F.array_position(F.transform(counts, lambda n: n > budget), True)
    return F.when(over == 0, F.size(counts)).otherwise(over - 1)
