"""Chart jobs over the landed chart entries (and the catalog and city dimension)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from moodcast.operators import charts, weather
from moodcast.plans.lake_jobs import read_back
from moodcast.session import new_work_dir
from moodcast.sources import lake, tables


def format_charts(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Format the landed chart entries and write the formatted layer; returns what was written.

    The layer is partitioned by source and fetch date, and rewriting a date
    replaces only that date. Empty input writes nothing.
    """
    lake_root = lake_root or new_work_dir(spark, "lake")
    lake.write_layer(charts.format_charts(tables.chart_entries(spark, root)), lake_root, lake.FORMATTED_CHARTS)
    return read_back(spark, lake_root, lake.FORMATTED_CHARTS, charts.FORMATTED_COLUMNS,
                     lambda: charts.format_charts(tables.chart_entries(spark, root)))


def format_charts_neutral(spark: SparkSession, root: str, ingestion_date: date | str | None = None,
                          lake_root: str | None = None) -> DataFrame:
    """Formatted track rows under the neutral cleaning profile, written partitioned by fetch date."""
    lake_root = lake_root or new_work_dir(spark, "lake")
    lake.write_layer(charts.format_charts_neutral(tables.chart_entries(spark, root), ingestion_date),
                     lake_root, lake.FORMATTED_NEUTRAL)
    return read_back(spark, lake_root, lake.FORMATTED_NEUTRAL, charts.NEUTRAL_COLUMNS,
                     lambda: charts.format_charts_neutral(tables.chart_entries(spark, root), ingestion_date))


def artist_reach(spark: SparkSession, root: str) -> DataFrame:
    """Entries, regions, days and best position of each lead artist."""
    return charts.artist_reach(tables.chart_entries(spark, root))


def artist_chart_share(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Top-k lead artists of each chart by share of its entries."""
    return charts.artist_chart_share(tables.chart_entries(spark, root), k)


def approx_top_artists(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Lead artists with the most chart entries overall."""
    return charts.top_artists(tables.chart_entries(spark, root), k)


def approx_distinct_tracks_by_region(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct Spotify tracks per region over the whole span."""
    tracks = charts.format_charts(tables.chart_entries(spark, root), source="spotify",
                                  keep=["source", "region", "track_id"])
    return charts.distinct_tracks_by_region(tracks, rsd)


def cross_region_hits(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per day, the Spotify tracks charting in the most regions."""
    tracks = charts.format_charts(tables.chart_entries(spark, root), source="spotify",
                                  keep=["source", "region", "fetch_date", "position", "track_id"])
    return charts.cross_region_hits(tracks, k)


def track_chart_runs(spark: SparkSession, root: str) -> DataFrame:
    """Unbroken daily runs of each Spotify track on each region's chart."""
    tracks = charts.format_charts(tables.chart_entries(spark, root), source="spotify",
                                  keep=["source", "region", "fetch_date", "position", "track_id"])
    return charts.track_chart_runs(tracks)


def listener_weighted_mood(spark: SparkSession, root: str) -> DataFrame:
    """Plain and listener-weighted mean valence of each Last.fm chart."""
    tracks = charts.format_charts(tables.chart_entries(spark, root), source="lastfm",
                                  keep=["source", "region", "fetch_date", "valence", "listeners"])
    return charts.listener_weighted_mood(tracks)


def feature_drift_by_region(spark: SparkSession, root: str, source: str = "lastfm") -> DataFrame:
    """Weekly mean audio features per region and week-over-week valence change."""
    tracks = charts.format_charts(tables.chart_entries(spark, root), source=source,
                                  keep=["source", "region", "fetch_date", "valence", "energy", "tempo"])
    return charts.feature_drift(tracks, source)


def region_mood_rolling(spark: SparkSession, root: str, source: str = "lastfm", window_days: int = 7) -> DataFrame:
    """Trailing-window smoothing of each region's daily chart valence."""
    tracks = charts.format_charts(tables.chart_entries(spark, root), source=source,
                                  keep=["source", "region", "fetch_date", "valence"])
    return charts.rolling_mood(tracks, source, window_days)


def chart_source_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Spotify versus Last.fm mean valence for each region and day charted by both."""
    tracks = charts.format_charts(tables.chart_entries(spark, root), keep=["source", "region", "fetch_date", "valence"])
    return charts.source_agreement(tracks)


def chart_catalog_rows(spark: SparkSession, root: str) -> DataFrame:
    """The static song catalog, one row per country and catalog position."""
    return charts.catalog_rows(tables.chart_catalog(spark, root))


def catalog_chart_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Share of each Last.fm chart's titles found in its region's catalog."""
    tracks = charts.format_charts(tables.chart_entries(spark, root), source="lastfm",
                                  keep=["source", "region", "fetch_date", "name"])
    return charts.catalog_overlap(tracks, tables.chart_catalog(spark, root))


def chart_with_fallback(spark: SparkSession, root: str, source: str = "spotify",
                        fallback: str = "global") -> DataFrame:
    """Every configured city's chart per day, falling back where its region has none."""
    tracks = charts.format_charts(tables.chart_entries(spark, root), source=source,
                                  keep=["source", "region", "fetch_date", "position", "track_id",
                                        "valence", "energy"])
    return charts.chart_with_fallback(tracks, tables.city_places(spark, root), fallback)


def tag_weather_mood(spark: SparkSession, root: str) -> DataFrame:
    """Tag each chart rainy, sunny or without weather from its region's same-day weather."""
    keys = charts.format_charts(tables.chart_entries(spark, root), keep=["source", "region", "fetch_date"])
    own_day = weather.same_day_weather(tables.weather_docs(spark, root))
    return weather.region_weather_tag(keys, own_day)

