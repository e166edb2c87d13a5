"""Runnable jobs over a folder of tables: each takes ``(spark, tables)`` and returns its full result."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodcast.llm.contamination import find_benchmark_items
from moodcast.llm.jaccard_join import similar_texts
from moodcast.llm.near_duplicates import near_duplicates
from moodcast.llm.personal_data import find_personal_data, listed
from moodcast.llm.quality import quality_report
from moodcast.llm.resampling import resample
from moodcast.llm.secrets import find_secrets
from moodcast.llm.sharding import balanced_shards
from moodcast.llm.staging import stage
from moodcast.llm.tokens import count_tokens, encode_texts, vocabulary_file
from moodcast.llm.url_filters import judge_urls
from moodcast.llm.vector_codes import compress

SHARDS = 40
TOKEN_LIMIT = 2048
# Sites to take and to leave out, by host and beginning of the path.
URL_RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block"))


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, with copies of a text in the same one."""
    placed = balanced_shards(_table(spark, tables, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold at least 80% of a benchmark item's five-word shingles."""
    found = find_benchmark_items(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
    return found.select("doc_id", "item_id", "n_shingles", "n_found", (F.col("n_found") / F.col("n_shingles")).alias("containment"))


def duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The component of every document over links at a similarity of 0.85, and whether the document stays."""
    return near_duplicates(_table(spark, tables, "documents"), percent=85)


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts and digest of the base spans, and all spans."""
    found = find_personal_data(_table(spark, tables, "documents").select("doc_id", "text"))
    counts = (F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone"))
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base_spans")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which rule decides about every page's URL, and how."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, tables, "pages"), rules)


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Every document encoded and decoded again, as digests."""
    tokens = encode_texts(_table(spark, tables, "documents").select("doc_id", "text"), vocabulary_file("byte_bpe_50k.json"), decode=True)
    return tokens.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def leaked_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in documents, by position and digest."""
    return find_secrets(_table(spark, tables, "documents"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Measures of every document and whether it passes the quality rules."""
    return quality_report(_table(spark, tables, "documents"))


def token_budgets(spark: SparkSession, tables: str) -> DataFrame:
    """The number of tokens of every document, whether it exceeds 2,048, and where to cut it then."""
    counted = count_tokens(_table(spark, tables, "documents"), vocabulary_file("word_bpe_49k.json"), TOKEN_LIMIT)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"), "n_within")


def similar_text_classes(spark: SparkSession, tables: str) -> DataFrame:
    """The class of every document over links at a similarity of 0.85 in four-word shingles."""
    return similar_texts(_table(spark, tables, "documents"))


def vector_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Every usable vector as eight code bytes with its error, the error of its label, and the codebooks' digest."""
    coded, books = compress(_table(spark, tables, "embeddings"), keep=["label"])
    coded = stage(coded, "codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def benchmark_like_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents with their weight towards the benchmark's texts; the drawn 5% have a rank."""
    sample = resample(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
    return sample.select("doc_id", "n_features", "weight", "score", "rank")
