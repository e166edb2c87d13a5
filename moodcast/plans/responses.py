"""The whole daily job from landed API responses to scored and searchable city-days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodcast.functions import columns as C
from moodcast.functions.schemas import WEATHER
from moodcast.operators import charts, combine, serving, weather
from moodcast.plans import ingest
from moodcast.plans.lake_jobs import read_back
from moodcast.session import new_work_dir
from moodcast.sources import lake

OUTPUT = ["city", "country", "region", "date", "temp_avg", "humidity_avg", "clouds_avg", "total_rain_3h", "is_rainy",
          "weather_source", "avg_valence", "avg_energy", "track_count", "depression_index", "mood_category"]


def newest_weather(forecasts: DataFrame, archive: DataFrame) -> DataFrame:
    """Forecast days and archive days in one formatted table.

    Where both have a city's day of the same fetch date, the payload that landed later wins, then the higher id.
    """
    order = F.struct("landed_at", "payload_id").alias("landed")
    days = forecasts.select(*weather.PLACE, "fetch_date", F.struct(F.col("fetched_at").alias("landed_at"), "payload_id").alias("landed"),
                            F.explode("forecast_daily").alias("day")).select(
        *weather.PLACE, "fetch_date", F.col("day.date").alias("weather_date"), "landed",
        *[F.col(f"day.{f}") for f in WEATHER], F.lit("forecast").alias("weather_source"))
    past = archive.select(*weather.PLACE, F.col("date").alias("fetch_date"), F.col("date").alias("weather_date"), order,
                          *WEATHER, F.lit("archive").alias("weather_source"))
    keys = ["city", "fetch_date", "weather_date"]
    both = days.unionByName(past)
    rest = [c for c in both.columns if c not in (*keys, "landed")]
    return both.groupBy(*keys).agg(F.max_by(F.struct(*rest), "landed").alias("d")).select(*keys, "d.*")


def city_mood_from_responses(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Playlists, audio features and weather as the APIs answered, to one scored row per city and date.

    Each stage writes its layer of the lake and replaces only the dates in the responses; a stage that fails stops the
    job. Responses that cannot be decoded go to the quarantine and cost only their own city or page.
    """
    lake_root = lake_root or new_work_dir(spark, "lake")
    chart_rows = ingest.ingest_playlist_charts(spark, root, lake_root=lake_root)
    forecasts = ingest.land_forecasts(spark, root, lake_root)
    archive = ingest.land_archive(spark, root, lake_root)

    path = F.concat_ws("/", F.lit("raw/spotify"), C.iso_day("fetch_date"), F.concat("region", F.lit(".json")))
    tracks = charts.format_charts(chart_rows.select(
        "*", F.lit("spotify").alias("source"), path.alias("file_path"), F.lit(None).cast("long").alias("lastfm_listeners"))
        .withColumn("fetch_date", C.iso_day("fetch_date")))
    lake.write_layer(tracks, lake_root, lake.FORMATTED_CHARTS)
    days = ingest.stage(spark, newest_weather(forecasts, archive), lake_root, "weather")
    lake.write_layer(days.drop("weather_source"), lake_root, lake.FORMATTED_WEATHER)

    own_day = days.where(F.col("weather_date") == F.col("fetch_date"))
    lake.write_layer(combine.combine(tracks, own_day, "spotify"), lake_root, lake.COMBINED)
    scored = read_back(spark, lake_root, lake.COMBINED, combine.COMBINED_COLUMNS,
                       lambda: combine.combine(tracks, own_day, "spotify"), source="spotify")
    origin = own_day.select("city", F.col("fetch_date").alias("date"), "weather_source")
    scored = scored.join(origin, ["city", "date"])

    documents = serving.search_documents(scored.select(*combine.COMBINED_COLUMNS))
    day = F.substring_index("doc_id", "_", -1).alias("date")
    lines = documents.select(F.concat_ws("\n", "action", "document").alias("value"), F.lit("spotify").alias("source"), day)
    lake.write_layer(lines, lake_root, lake.BULK, rebalance=False)
    return scored.select(*OUTPUT)
