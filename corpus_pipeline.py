"""Prepare documents for training: five filters and edits, each over all that the one before it kept.

``python corpus_pipeline.py TABLES OUTPUT`` reads ``TABLES/documents.parquet`` and ``TABLES/benchmark.parquet`` and writes
the tokenised documents to ``OUTPUT``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from moodcast.llm.contamination import without_benchmark_items
from moodcast.llm.near_duplicates import one_of_each
from moodcast.llm.personal_data import redact_personal_data
from moodcast.llm.quality import keep_good
from moodcast.llm.staging import stage
from moodcast.llm.tokens import encode_texts, vocabulary_file
from moodcast.session import build_session


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return without_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return redact_personal_data(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents as token ids."""
    return encode_texts(docs, vocabulary_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("personal data", personal_data),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stages in order, each written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    session = build_session(app_name="corpus-pipeline")
    run(session, sys.argv[1]).write.parquet(sys.argv[2])
