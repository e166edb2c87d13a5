"""Weather jobs over the landed weather documents and the city dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodcast.functions.schemas import WEATHER
from moodcast.operators import weather
from moodcast.plans import lake_jobs
from moodcast.plans.lake_jobs import read_back
from moodcast.session import new_work_dir
from moodcast.sources import lake, tables


FORMATTED_WEATHER_COLUMNS = ["city", "country", "region", "lat", "lon", "fetch_date", "weather_date", *WEATHER]


def format_weather(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Land raw weather documents, flatten the newest version of each and write the formatted layer.

    Raw documents are read back with the declared superset schema; the
    formatted layer is partitioned by fetch date. Returns what was written.
    """
    lake_root = lake_root or new_work_dir(spark, "lake")
    lake_jobs.land_weather(spark, root, lake_root)
    lake_jobs.format_weather_layer(spark, lake_root)
    return read_back(spark, lake_root, lake.FORMATTED_WEATHER, FORMATTED_WEATHER_COLUMNS,
                     lambda: weather.format_weather(tables.weather_docs(spark, root)))


def forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Forecast error by city and lead time against each day's own fetch."""
    return weather.forecast_accuracy(weather.format_weather(tables.weather_docs(spark, root)))


def weather_extremes_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Hottest, coldest and wettest own-fetch day of each city."""
    own_day = weather.same_day_weather(tables.weather_docs(spark, root))
    return weather.weather_extremes(own_day)


def weather_dimension_check(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Weather-document cities unknown to, or disagreeing with, the city dimension.

    Lands the raw weather documents and checks them before anything is
    combined; the report is written under the lake's ``reports`` folder.
    """
    lake_root = lake_root or new_work_dir(spark, "lake")
    lake_jobs.land_weather(spark, root, lake_root)
    lake_jobs.check_weather_places(spark, root, lake_root)
    return spark.read.parquet(f"{lake_root.rstrip('/')}/reports/weather_places")
