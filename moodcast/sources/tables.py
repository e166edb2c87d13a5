"""Readers for the landed tables, one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Landed tables this library consumes.
LANDED_TABLES = ("city_places", "chart_catalog", "chart_entries", "weather_docs",
                 "landed_payloads", "bulk_responses")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table; column pruning and filters push into the scan."""
    return spark.read.parquet(table_path(root, name))


def chart_entries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chart_entries")


def weather_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_docs")


def city_places(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "city_places")


def chart_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chart_catalog")


def landed_payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_payloads")


def bulk_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bulk_responses")

