"""Serving jobs: search documents, bulk lines and the keyed serving table."""

from __future__ import annotations

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodcast.operators import serving
from moodcast.plans.combined import combined_from_tables, combined_rows
from moodcast.session import new_work_dir
from moodcast.sources import lake, tables


def _in_range(df: DataFrame, start: date | str | None, end: date | str | None) -> DataFrame:
    if start is not None:
        df = df.where(F.col("date") >= F.lit(str(start)).cast("date"))
    if end is not None:
        df = df.where(F.col("date") <= F.lit(str(end)).cast("date"))
    return df


def index_daily_documents(spark: SparkSession, root: str, day: date | str | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """One date's search documents; writes bulk NDJSON and replaces the serving set with that date.

    The date defaults to the latest combined date. Returns the documents as
    stored; the bulk files are made from these.
    """
    combined = combined_from_tables(spark, root)
    target = F.lit(str(day)).cast("date") if day is not None else combined.agg(F.max("date")).scalar()
    docs = serving.search_documents(combined.where(F.col("date") == target))
    out_dir = out_dir or new_work_dir(spark, "index")
    docs.write.mode("overwrite").parquet(f"{out_dir}/serving")
    stored = spark.read.schema(docs.schema).parquet(f"{out_dir}/serving")
    serving.bulk_lines(stored).write.mode("overwrite").text(f"{out_dir}/bulk")
    return stored


def reindex_search_documents(spark: SparkSession, root: str, start: date | str | None = None,
                             end: date | str | None = None, out_dir: str | None = None,
                             lake_root: str | None = None) -> DataFrame:
    """Rebuild the whole serving set for a date range; writes bulk files and the serving table.

    Rows come from the combined layer of ``lake_root``, or are scored from the tables without one.
    The serving table is replaced whole: dates outside the range are gone afterwards.
    """
    docs = serving.serving_rows(_in_range(combined_rows(spark, root, lake_root), start, end))
    out_dir = out_dir or new_work_dir(spark, "reindex")
    staged = f"{out_dir}/staged"
    docs.write.mode("overwrite").parquet(staged)
    final = spark.read.parquet(staged)
    serving.bulk_lines(serving.serving_bulk(final)).write.mode("overwrite").text(f"{out_dir}/bulk")
    (final.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("date")
     .parquet(f"{out_dir}/serving"))
    return spark.read.schema(final.schema).parquet(f"{out_dir}/serving").select(*serving.SERVING_COLUMNS)


def upsert_serving(spark: SparkSession, new_docs: DataFrame, serving_path: str, stage_dir: str) -> DataFrame:
    """Upsert documents into a date-partitioned serving table, rewriting only touched dates.

    New documents are staged first; the merged touched dates are staged
    too, so the table is never overwritten while it is being read.
    """
    staged_path = f"{stage_dir}/new"
    new_docs.write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    try:
        current = spark.read.parquet(serving_path)
    except AnalysisException as exc:
        if not lake.never_written(exc):
            raise
        current = None
    if current is None:
        merged = staged
    else:
        touched = staged.select("date").distinct()
        kept = (current.join(touched, "date", "left_semi")
                .join(staged.select("doc_id"), "doc_id", "left_anti"))
        merged = kept.select(*staged.columns).unionByName(staged)
    merged_path = f"{stage_dir}/merged"
    merged.write.mode("overwrite").parquet(merged_path)
    (spark.read.parquet(merged_path).hint("rebalance", "date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(serving_path))
    return spark.read.schema(staged.schema).parquet(serving_path)


def publish_serving_upsert(spark: SparkSession, root: str, existing: DataFrame | None = None,
                           start: date | str | None = None, end: date | str | None = None,
                           serving_path: str | None = None) -> DataFrame:
    """Upsert a date range of documents into a serving table (``existing`` seeds it when given)."""
    work = new_work_dir(spark, "upsert")
    serving_path = serving_path or f"{work}/serving"
    if existing is not None:
        existing.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("date").parquet(serving_path)
    docs = serving.serving_rows(_in_range(combined_from_tables(spark, root), start, end))
    out = upsert_serving(spark, docs, serving_path, f"{work}/stage")
    return out.select("doc_id", "date", "depression_index", "mood_category")


def bulk_result_summary(spark: SparkSession, root: str, sample: int = 3) -> DataFrame:
    """Items sent, failed and the first error texts of each landed bulk response."""
    return serving.bulk_result_summary(tables.bulk_responses(spark, root), sample)


def failed_index_documents(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Documents whose latest indexing attempt failed; writes the resend list."""
    failed = serving.failed_documents(tables.bulk_responses(spark, root))
    out_path = out_path or f"{new_work_dir(spark, 'resend')}/failed"
    failed.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)
