"""Data-quality, coverage and profile jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from moodcast.operators import charts, quality, weather
from moodcast.plans.combined import combined_from_tables
from moodcast.sources import tables


def landing_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily duplicates, superseded versions, late arrivals and undecodable rows per landed table."""
    return (quality.chart_landing(tables.chart_entries(spark, root))
            .unionByName(quality.weather_landing(tables.weather_docs(spark, root)))
            .unionByName(quality.payload_landing(tables.landed_payloads(spark, root))))


def chart_landing_delay(spark: SparkSession, root: str) -> DataFrame:
    """Hours between each chart's fetch date and its landing, per source and region."""
    return quality.chart_landing_delay(tables.chart_entries(spark, root))


def layer_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, regions, cities and largest region per date for each lake layer."""
    tracks = charts.format_charts(tables.chart_entries(spark, root), keep=["source", "region", "fetch_date"])
    days = weather.format_weather(tables.weather_docs(spark, root))
    return quality.layer_profile(tracks, days, combined_from_tables(spark, root))


def city_day_coverage(spark: SparkSession, root: str, source: str = "lastfm", start: date | str | None = None,
                      end: date | str | None = None) -> DataFrame:
    """Chart, weather and output presence for every configured city and day."""
    tracks = charts.format_charts(tables.chart_entries(spark, root), source=source,
                                  keep=["source", "region", "fetch_date"])
    own_day = weather.same_day_weather(tables.weather_docs(spark, root))
    combined = combined_from_tables(spark, root, source)
    return quality.city_day_coverage(tables.city_places(spark, root), tracks, own_day, combined, start, end)
