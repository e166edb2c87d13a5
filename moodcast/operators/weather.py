"""Weather operators: newest document version, flattening, forecast checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodcast.functions import columns as C
from moodcast.functions.schemas import WEATHER

PLACE = ["city", "country", "region", "lat", "lon"]


def city_dimension(places: DataFrame) -> DataFrame:
    """City to country, region, coordinates and chart country name.

    A city without a chart country name falls back to its lower-cased
    country code. Callers may pass any table with these columns.
    """
    return places.select("city", "country", "region", "lat", "lon",
                         F.coalesce(F.col("chart_country"), F.lower("country")).alias("chart_country"))


def rain_flag(rule: str = "code", code: str = "condition_code", precipitation: str = "precipitation") -> Column:
    """Rain rule as a column: ``"code"`` is a condition code below 800, ``"precip"`` more than 0.5 mm."""
    if rule == "code":
        return F.coalesce(F.col(code) < 800, F.lit(False))
    if rule == "precip":
        return F.coalesce(F.col(precipitation), F.lit(0.0)) > 0.5
    raise ValueError(f"unknown rain rule {rule!r}; use 'code' or 'precip'")


def latest_documents(docs: DataFrame, own_day_only: bool = False) -> DataFrame:
    """Keep the newest version (latest ``fetched_at`` instant) of each city and fetch date.

    ``max_by`` keeps one candidate per key and task before the exchange, so
    re-landed copies never travel twice. With ``own_day_only`` the forecast
    array is cut to the fetch day first, so only that element is carried.
    """
    fetch_day = C.text_date("fetch_date")
    days = F.col("forecast_daily")
    if own_day_only:
        days = F.filter(days, lambda d: C.text_date(d["date"]) == fetch_day)
    keyed = docs.select(
        "city", F.col("fetch_date").alias("fetch_text"),
        F.struct(*PLACE, fetch_day.alias("fetch_date"), days.alias("forecast_daily")).alias("doc"),
        C.instant("fetched_at").alias("fetched_ts"))
    newest = keyed.groupBy("city", "fetch_text").agg(F.max_by("doc", "fetched_ts").alias("doc"))
    return newest.select("doc.*")


def format_weather(docs: DataFrame) -> DataFrame:
    """One row per city, fetch date and forecast day of the newest document version."""
    days = latest_documents(docs).select(*PLACE, "fetch_date", F.explode("forecast_daily").alias("day"))
    return days.select(*PLACE, "fetch_date", C.text_date("day.date").alias("weather_date"),
                       *[F.col(f"day.{f}").alias(f) for f in WEATHER])


def same_day_weather(docs: DataFrame) -> DataFrame:
    """Each document's own-day forecast (weather date equal to fetch date).

    The other forecast days are dropped inside the array before the newest
    version is chosen, so they never travel or become rows.
    """
    latest = latest_documents(docs, own_day_only=True)
    days = latest.select(*PLACE, "fetch_date", F.explode("forecast_daily").alias("day"))
    return days.select(*PLACE, "fetch_date", F.col("fetch_date").alias("weather_date"),
                       *[F.col(f"day.{f}").alias(f) for f in WEATHER])


def forecast_accuracy(weather: DataFrame) -> DataFrame:
    """Per city and lead time: error of earlier forecasts against the day's own fetch."""
    reference = weather.where(F.col("fetch_date") == F.col("weather_date")).select(
        "city", "weather_date", F.col("temp_avg").alias("ref_temp"),
        F.col("clouds_avg").alias("ref_clouds"), F.col("is_rainy").alias("ref_rainy"))
    earlier = weather.where(F.col("weather_date") > F.col("fetch_date")).select(
        "city", "weather_date", F.datediff("weather_date", "fetch_date").alias("lead"),
        "temp_avg", "clouds_avg", "is_rainy")
    pairs = earlier.join(reference, ["city", "weather_date"], "inner")
    both_rain = F.col("is_rainy").isNotNull() & F.col("ref_rainy").isNotNull()
    return pairs.groupBy("city", "lead").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.abs(F.col("temp_avg") - F.col("ref_temp"))).alias("mae_temp"),
        F.avg(F.abs(F.col("clouds_avg") - F.col("ref_clouds"))).alias("mae_clouds"),
        F.avg(F.when(both_rain, (F.col("is_rainy") == F.col("ref_rainy")).cast("double"))).alias("rain_agreement"),
    ).select("city", F.col("lead").cast("int"), "pairs", "mae_temp", "mae_clouds", "rain_agreement")


def weather_extremes(own_day: DataFrame) -> DataFrame:
    """Hottest, coldest and wettest own-fetch day per city; ties go to the earliest date."""
    day = F.unix_date("weather_date")

    def pick(value: str, largest: bool):
        key = F.struct(F.col(value) if largest else -F.col(value), -day)
        return F.max_by("weather_date", F.when(F.col(value).isNotNull(), key))

    return own_day.groupBy("city").agg(
        pick("temp_max", True).alias("hottest_date"), F.max("temp_max").alias("temp_max"),
        pick("temp_min", False).alias("coldest_date"), F.min("temp_min").alias("temp_min"),
        pick("total_rain_3h", True).alias("wettest_date"), F.max("total_rain_3h").alias("total_rain_3h"),
    )


def dimension_check(docs: DataFrame, cities: DataFrame) -> DataFrame:
    """Weather-document cities unknown to the city dimension or disagreeing with it."""
    variants = docs.groupBy("city", "country", "region", "lat", "lon").agg(F.count(F.lit(1)).alias("documents"))
    places = cities.select("city", *[F.col(c).alias(f"dim_{c}") for c in ("country", "region", "lat", "lon")],
                           F.lit(True).alias("known"))
    joined = variants.join(places, "city", "left")
    differs = F.lit(False)
    for c in ("country", "region", "lat", "lon"):
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"dim_{c}"))
    per_city = joined.groupBy("city").agg(
        F.sum("documents").alias("documents"),
        F.bool_or(F.col("known").isNull()).alias("unknown"),
        F.bool_or(differs).alias("mismatch"))
    return per_city.where(F.col("unknown") | F.col("mismatch")).select(
        "city", F.when(F.col("unknown"), "unknown_city").otherwise("mismatch").alias("problem"),
        F.col("documents").cast("long"))


def region_weather_tag(charts: DataFrame, own_day: DataFrame) -> DataFrame:
    """Tag each chart '[RAIN]', '[SUN]' or '[NO WX]' from its region's same-day weather."""
    keys = charts.select("source", "region", "fetch_date").distinct()
    wx = own_day.groupBy("region", "fetch_date").agg(
        F.bool_or(F.coalesce("is_rainy", F.lit(False))).alias("rainy"))
    tagged = keys.join(wx, ["region", "fetch_date"], "left")
    return tagged.select("source", "region", "fetch_date",
                         F.when(F.col("rainy"), "[RAIN]").when(F.col("rainy").isNotNull(), "[SUN]")
                         .otherwise("[NO WX]").alias("tag"))
