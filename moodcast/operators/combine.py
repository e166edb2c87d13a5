"""Join chart mood to same-day weather and score each city-day.

The City Depression Index (CDI) is
``(1 - avg_valence) * (1 + rain + clouds_avg/100 * b + humidity_avg/100 * c)``
with ``rain = a`` on rainy days and 0 otherwise; defaults a=0.3, b=0.2, c=0.1.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodcast.functions import columns as C
from moodcast.operators.charts import region_mood
from moodcast.functions.schemas import WEATHER

# Mood labels from happiest to gloomiest, with the four CDI cut points between them.
MOOD_LABELS = ["Happy & Sunny", "Slightly Melancholic", "Moderately Sad", "Quite Depressed", "Deeply Depressed"]
MOOD_CUTS = [0.3, 0.6, 0.9, 1.2]

AVERAGES = ["avg_valence", "avg_energy", "avg_danceability", "avg_acousticness", "avg_tempo", "avg_loudness"]

COMBINED_COLUMNS = ["city", "country", "region", "date", "lat", "lon", *WEATHER, *AVERAGES,
                    "track_count", "depression_index", "mood_category", "computation_date", "source"]


def join_mood_weather(mood: DataFrame, own_day: DataFrame) -> DataFrame:
    """Inner join of region mood to same-day city weather on region and date.

    ``own_day`` holds only weather dates equal to their fetch date, so a
    day forecast by several fetches never multiplies rows; the city-less
    ``global`` chart falls out of the join.
    """
    weather = own_day.drop("fetch_date").withColumnRenamed("weather_date", "date")
    return mood.withColumnRenamed("fetch_date", "date").join(weather, ["region", "date"], "inner")


def depression_index(valence: Column, is_rainy: Column, clouds: Column, humidity: Column,
                     rain_weight: float = 0.3, cloud_weight: float = 0.2,
                     humidity_weight: float = 0.1) -> Column:
    """CDI from unrounded inputs; null when valence, clouds or humidity is null.

    A null rain flag counts as dry. The operation order matches the
    published formula so results agree to the last bit.
    """
    rain = F.when(is_rainy.eqNullSafe(F.lit(True)), F.lit(rain_weight)).otherwise(F.lit(0.0))
    return (F.lit(1.0) - valence) * (F.lit(1.0) + rain + clouds / F.lit(100.0) * F.lit(cloud_weight)
                                     + humidity / F.lit(100.0) * F.lit(humidity_weight))


def mood_category(cdi: Column, closed: str = "right") -> Column:
    """Bin the unrounded CDI at 0.3, 0.6, 0.9, 1.2.

    ``closed="right"`` makes upper bounds inclusive (default);
    ``closed="left"`` makes lower bounds inclusive. Null stays null.
    """
    expr = None
    for cut, label in zip(MOOD_CUTS, MOOD_LABELS):
        cond = (cdi <= F.lit(cut)) if closed == "right" else (cdi < F.lit(cut))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.when(cdi.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(MOOD_LABELS[-1]))


def run_day(run_date: date | str | None) -> Column:
    return F.current_date() if run_date is None else F.lit(str(run_date)).cast("date")


def score(joined: DataFrame, closed: str = "right", rain_weight: float = 0.3,
          cloud_weight: float = 0.2, humidity_weight: float = 0.1) -> DataFrame:
    """Add the unrounded ``cdi`` and its ``mood_category``."""
    cdi = depression_index(F.col("avg_valence"), F.col("is_rainy"), F.col("clouds_avg"),
                           F.col("humidity_avg"), rain_weight, cloud_weight, humidity_weight)
    return joined.withColumn("cdi", cdi).withColumn("mood_category", mood_category(F.col("cdi"), closed))


def finalize_combined(scored: DataFrame, source: str, run_date: date | str | None = None) -> DataFrame:
    """Round averages and CDI to 4 dp (halves to even) and add lineage: the 25 combined columns."""
    rounded = {c: C.round_half_even(c, 4).alias(c) for c in AVERAGES}
    cols = []
    for c in COMBINED_COLUMNS:
        if c in rounded:
            cols.append(rounded[c])
        elif c == "depression_index":
            cols.append(C.round_half_even("cdi", 4).alias(c))
        elif c == "computation_date":
            cols.append(run_day(run_date).alias(c))
        elif c == "source":
            cols.append(F.lit(source).alias(c))
        else:
            cols.append(F.col(c))
    return scored.select(*cols)


def combine(tracks: DataFrame, own_day: DataFrame, source: str = "lastfm",
            run_date: date | str | None = None, closed: str = "right") -> DataFrame:
    """Formatted tracks and same-day weather to the combined city-day table.

    Mood is aggregated before the join, so only one row per region and
    day meets the weather side.
    """
    mood = region_mood(tracks.where(F.col("source") == source))
    return finalize_combined(score(join_mood_weather(mood, own_day), closed), source, run_date)


def index_change_drivers(joined: DataFrame) -> DataFrame:
    """Each city's change of the index since the day before, split into what music, rain, clouds and humidity brought.

    The index is a product of a music and a weather factor. The change of one factor counts at the mean of the other's
    two days, so that the parts add up to the whole change.
    """
    terms = joined.select(
        "city", "date", (1 - F.col("avg_valence")).alias("music"), F.when(F.col("is_rainy"), 0.3).otherwise(0.0).alias("rain"),
        (F.col("clouds_avg") / 100 * 0.2).alias("clouds"), (F.col("humidity_avg") / 100 * 0.1).alias("humidity"))
    terms = terms.withColumn("weather", 1 + F.col("rain") + F.col("clouds") + F.col("humidity")).where("music * weather IS NOT NULL")
    days = Window.partitionBy("city").orderBy("date")
    parts = ("music", "rain", "clouds", "humidity")
    both = terms.select("*", F.lag(F.struct("date", "weather", *parts)).over(days).alias("before")).where("datediff(date, before.date) = 1")
    mean = lambda factor: (F.col(factor) + F.col(f"before.{factor}")) / 2
    moved = {part: (F.col(part) - F.col(f"before.{part}")) * mean("weather" if part == "music" else "music") for part in parts}
    change = F.col("music") * F.col("weather") - F.col("before.music") * F.col("before.weather")
    split = both.select("city", "date", change.alias("change"), *(value.alias(part) for part, value in moved.items()))
    largest = F.greatest(*(F.abs(part) for part in parts))
    driver = F.coalesce(*(F.when((largest > 0) & (F.abs(part) == largest), part) for part in parts))
    return split.withColumn("driver", driver)
