"""Dashboard panels and statistics over the combined city-day table.

Panels share a filter, given by keyword: ``start`` and ``end`` (dates, inclusive) and ``cities``. With ``lake_root``,
panels and statistics read the stored combined layer of that lake, where a date range prunes folders; without it they
score the landed tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodcast.functions import columns as C
from moodcast.operators import panels, serving, stats
from moodcast.plans.combined import city_mood_daily, combined_rows
from moodcast.session import new_work_dir
from moodcast.sources import lake


def _panel(spark: SparkSession, root: str, start: date | str | None = None, end: date | str | None = None,
           cities: Sequence[str] | None = None, lake_root: str | None = None) -> DataFrame:
    return panels.panel_rows(combined_rows(spark, root, lake_root), start, end, cities)


def map_points(spark: SparkSession, root: str, bbox: tuple[float, float, float, float] | None = None,
               sigma: float = 3.0, **rows) -> DataFrame:
    """Map points with a colour scaled within mean +- sigma deviations."""
    return panels.map_points(_panel(spark, root, **rows), bbox, sigma)


def index_by_city(spark: SparkSession, root: str, n: int = 5, metric: str = "median", **rows) -> DataFrame:
    """Top cities by median (or mean) CDI plus Other."""
    return panels.index_by_city(_panel(spark, root, **rows), n, metric)


def index_over_time(spark: SparkSession, root: str, n: int = 10, **rows) -> DataFrame:
    """Daily mean CDI per top city plus Other, gaps bridged linearly."""
    return panels.index_over_time(_panel(spark, root, **rows), n)


def index_extremes(spark: SparkSession, root: str, **rows) -> DataFrame:
    """Highest and lowest CDI."""
    return panels.index_extremes(_panel(spark, root, **rows))


def rain_vs_index(spark: SparkSession, root: str, **rows) -> DataFrame:
    """Per day mean CDI and median rainfall."""
    return panels.rain_vs_index(_panel(spark, root, **rows))


def mood_distribution(spark: SparkSession, root: str, n: int = 5, **rows) -> DataFrame:
    """Counts and shares of city-days per mood category."""
    return panels.mood_distribution(_panel(spark, root, **rows), n)


def city_summary(spark: SparkSession, root: str, n: int = 10, **rows) -> DataFrame:
    """Mean CDI, temperature and rain per top city plus Other."""
    return panels.city_summary(_panel(spark, root, **rows), n)


def index_calendar(spark: SparkSession, root: str, dates: Sequence[date | str] | None = None, **rows) -> DataFrame:
    """City-by-date grid of mean CDI."""
    return panels.index_calendar(_panel(spark, root, **rows), dates)


def daily_ranking(spark: SparkSession, root: str, n: int = 10, **rows) -> DataFrame:
    """Per day the gloomiest cities."""
    return panels.daily_ranking(_panel(spark, root, **rows), n)


def mood_category_transitions(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Day-to-day mood category changes per city."""
    return panels.category_transitions(combined_rows(spark, root, lake_root))


def city_mood_weekly(spark: SparkSession, root: str, **rows) -> DataFrame:
    """Weekly mean CDI, rainy-day share and most frequent mood per city, for long trend panels."""
    return panels.weekly_city_mood(_panel(spark, root, **rows))


def approx_median_index_by_city(spark: SparkSession, root: str, accuracy: int = 10000, **rows) -> DataFrame:
    """Approximate median CDI per city; rank error at most rows / accuracy."""
    return panels.approx_median_by_city(_panel(spark, root, **rows), accuracy)


def pearson_table(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Correlation of CDI with each weather and mood measure, with p-values and stars."""
    out = stats.pearson(combined_rows(spark, root, lake_root))
    return out.withColumn("stars", C.significance_stars("p"))


def pearson_by_city(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Per-city correlation of CDI with temperature, clouds and rain."""
    return stats.pearson(combined_rows(spark, root, lake_root),
                         measures=["temp_avg", "clouds_avg", "total_rain_3h"], by=["city"])


def mood_weather_lag(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Correlation of each city-day's CDI with the previous day's rain, clouds, humidity and rain flag."""
    out = stats.lagged_pearson(combined_rows(spark, root, lake_root))
    return out.withColumn("stars", C.significance_stars("p"))


def rainy_vs_dry(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """CDI on rainy versus dry city-days."""
    return stats.rainy_vs_dry(combined_rows(spark, root, lake_root)).drop("var_rainy", "var_dry")


def two_sample_ttest(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Pooled-variance two-sample t test of CDI, rainy versus dry."""
    return stats.pooled_ttest(stats.rainy_vs_dry(combined_rows(spark, root, lake_root))).select("t", "df", "p")


def rainy_vs_dry_by_region(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Rainy versus dry comparison and pooled t per chart region."""
    m = stats.pooled_ttest(stats.rainy_vs_dry(combined_rows(spark, root, lake_root), by=["region"]))
    return m.select("region", "n_rainy", "mean_rainy", "n_dry", "mean_dry", "ratio", "t", "p")


def weather_regression(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """OLS of CDI on five weather measures."""
    return stats.ols(combined_rows(spark, root, lake_root))


def weather_regression_by_city(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """The weather regression fitted per city."""
    return stats.ols(combined_rows(spark, root, lake_root), by=["city"])


def _measures(view: DataFrame, name: str, item: str | None, dated: bool) -> DataFrame:
    """A view in long form: one row per numeric column that is not part of its key."""
    metrics = [f.name for f in view.schema.fields if isinstance(f.dataType, T.NumericType)]
    cells = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]))
    return view.select(F.lit(name).alias("view"), (F.col(item) if item else F.lit("")).alias("item"),
                       (F.col("date") if dated else F.lit(None).cast("date")).alias("date"), cells.alias("cell")).select(
        "view", "item", "date", "cell.*")


def dashboard_refresh(spark: SparkSession, root: str, start: date | str | None = None, end: date | str | None = None,
                      cities: Sequence[str] | None = None, lake_root: str | None = None) -> DataFrame:
    """All dashboard panels and study statistics under one filter, written in long form to ``dashboard`` in the lake.

    Everything comes from the stored combined layer (scored and stored first if no lake is given), of which only the
    dates in range are read. Of a city-day stored by several runs the latest run counts.
    """
    if lake_root is None:
        lake_root = new_work_dir(spark, "lake")
        city_mood_daily(spark, root, lake_root=lake_root)
    stored = panels.in_selection(combined_rows(spark, root, lake_root), start, end, cities)
    rows = serving.latest_by_key(stored, ["city", "date"], [F.col("computation_date")]).persist()
    shown = panels.panel_rows(rows)
    contrast = stats.rainy_vs_dry(rows)
    views = [
        _measures(panels.map_points(shown).drop("color"), "map_points", "doc_id", False),
        _measures(panels.index_by_city(shown), "index_by_city", "city", False),
        _measures(panels.index_over_time(shown), "index_over_time", "series", True),
        _measures(panels.index_extremes(shown), "index_extremes", None, False),
        _measures(panels.rain_vs_index(shown), "rain_vs_index", None, True),
        _measures(panels.mood_distribution(shown), "mood_distribution", "mood_category", False),
        _measures(panels.city_summary(shown), "city_summary", "city", False),
        _measures(panels.index_calendar(shown), "index_calendar", "city", True),
        _measures(stats.pearson(rows), "pearson_table", "measure", False),
        _measures(contrast.drop("var_rainy", "var_dry"), "rainy_vs_dry", None, False),
        _measures(stats.pooled_ttest(contrast).select("t", "df", "p"), "two_sample_ttest", None, False),
        _measures(stats.ols(rows), "weather_regression", "term", False),
    ]
    path = f"{lake_root.rstrip('/')}/dashboard"
    try:
        lake.union_days(views).write.mode("overwrite").partitionBy("view").option("partitionOverwriteMode", "static").parquet(path)
    finally:
        rows.unpersist()
    return spark.read.parquet(path).select("view", "item", "date", "metric", "value")
