"""City-day scoring jobs over the landed chart and weather tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodcast.functions import columns as C
from moodcast.operators import charts, combine, weather
from moodcast.session import new_work_dir
from moodcast.sources import lake, tables


def combined_from_tables(spark: SparkSession, root: str, source: str = "lastfm",
                         run_date: date | str | None = None) -> DataFrame:
    """Raw chart entries and weather documents to the 25-column combined table."""
    tracks = charts.format_charts(tables.chart_entries(spark, root), source=source, keep=charts.MOOD_INPUTS)
    own_day = weather.same_day_weather(tables.weather_docs(spark, root))
    return combine.combine(tracks, own_day, source=source, run_date=run_date)


def combined_rows(spark: SparkSession, root: str, lake_root: str | None = None, source: str = "lastfm") -> DataFrame:
    """One source's rows of a lake's combined layer, or the same scored from the landed tables if no lake is given."""
    if lake_root is None:
        return combined_from_tables(spark, root, source)
    stored = lake.read_layer(spark, lake_root, lake.COMBINED, source=source)
    return combined_from_tables(spark, root, source).limit(0) if stored is None else stored.select(*combine.COMBINED_COLUMNS)


def city_mood_daily(spark: SparkSession, root: str, source: str = "lastfm",
                    run_date: date | str | None = None, lake_root: str | None = None) -> DataFrame:
    """Flagship: every city-day scored with the City Depression Index.

    Writes the combined table partitioned by source and date (rewriting a date
    replaces only that source's date) and a per-date row-count report next to
    it, then returns the rows written.
    """
    lake_root = lake_root or new_work_dir(spark, "lake")
    lake.write_layer(combined_from_tables(spark, root, source, run_date), lake_root, lake.COMBINED)
    written = lake.read_layer(spark, lake_root, lake.COMBINED, source=source)
    if written is None:
        return combined_from_tables(spark, root, source, run_date).limit(0)
    report = written.groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
    report.coalesce(1).write.mode("overwrite").parquet(f"{lake_root.rstrip('/')}/reports/combined_rows/source={source}")
    return written.select(*combine.COMBINED_COLUMNS)


def city_mood_daily_neutral(spark: SparkSession, root: str, source: str = "lastfm",
                            run_date: date | str | None = None) -> DataFrame:
    """The city-day score with neutral imputation and lower-bound-inclusive bins."""
    tracks = charts.format_charts_neutral(tables.chart_entries(spark, root), run_date, source=source,
                                            keep=charts.MOOD_INPUTS)
    own_day = weather.same_day_weather(tables.weather_docs(spark, root))
    scored = combine.combine(tracks, own_day, source=source, run_date=run_date, closed="left")
    return scored.select("city", "region", "date", "avg_valence", "avg_energy", "avg_danceability",
                         "track_count", "depression_index", "mood_category", "source")


def depression_index_weighted(spark: SparkSession, root: str, rain_weight: float = 0.3,
                              cloud_weight: float = 0.2, humidity_weight: float = 0.1,
                              source: str = "lastfm") -> DataFrame:
    """Recompute CDI and category under caller-given weather weights."""
    tracks = charts.format_charts(tables.chart_entries(spark, root), source=source, keep=charts.MOOD_INPUTS)
    own_day = weather.same_day_weather(tables.weather_docs(spark, root))
    mood = charts.region_mood(tracks)
    scored = combine.score(combine.join_mood_weather(mood, own_day), "right",
                           rain_weight, cloud_weight, humidity_weight)
    return scored.select("city", "date", C.round_half_even("cdi", 4).alias("index"),
                         F.col("mood_category").alias("category"))
