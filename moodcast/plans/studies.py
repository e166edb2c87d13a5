"""Studies of music and weather: an outlook on coming days, the effect of rain on valence, scores from matched songs,
where hits start, when moods shift, why an index moved, songs of rainy days and regions with like taste."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodcast.functions import columns as C
from moodcast.operators import charts, combine, levels, listening, nearest, songs, stats, weather
from moodcast.plans.combined import combined_from_tables
from moodcast.session import new_work_dir
from moodcast.sources import tables

RAIN_MEASURES = ["rain", "clouds", "humidity", "temp"]


def _chart_valence(spark: SparkSession, root: str, source: str) -> DataFrame:
    """Unrounded mean valence of each chart: (region, fetch_date, avg_valence)."""
    tracks = charts.format_charts(tables.chart_entries(spark, root), source=source,
                                  keep=["source", "region", "fetch_date", "valence"])
    return tracks.groupBy("region", "fetch_date").agg(C.exact_mean("valence").alias("avg_valence"))


def city_mood_outlook(spark: SparkSession, root: str, source: str = "lastfm") -> DataFrame:
    """Each city's expected index for the days ahead, next to the score each day later got.

    The expectation assumes that a region keeps listening to the chart of the fetch date while the weather turns out as
    forecast. ``today_index`` is the plain guess that nothing changes, so the two can be compared by their errors
    against ``actual_index``, which is null for days without a score yet.
    """
    mood = _chart_valence(spark, root, source)
    days = weather.format_weather(tables.weather_docs(spark, root))
    ahead = days.where(F.col("weather_date") > F.col("fetch_date")).join(mood, ["region", "fetch_date"])
    expected = combine.score(ahead).select(
        "city", "fetch_date", F.col("weather_date").alias("date"),
        F.datediff("weather_date", "fetch_date").alias("lead"),
        C.round_half_even("cdi", 4).alias("expected_index"), F.col("mood_category").alias("expected_category"))
    own_day = weather.same_day_weather(tables.weather_docs(spark, root))
    scored = combine.score(combine.join_mood_weather(mood, own_day)).select(
        "city", "date", C.round_half_even("cdi", 4).alias("index"))
    today = scored.select("city", F.col("date").alias("fetch_date"), F.col("index").alias("today_index"))
    actual = scored.select("city", "date", F.col("index").alias("actual_index"))
    return expected.join(today, ["city", "fetch_date"], "left").join(actual, ["city", "date"], "left").select(
        "city", "fetch_date", "date", "lead", "expected_index", "expected_category", "today_index", "actual_index")


def weather_effect_on_valence(spark: SparkSession, root: str, source: str = "spotify") -> DataFrame:
    """Do people listen to sadder music when it rains? Chart valence regressed on the weather of the same day.

    The index itself contains the weather, so only valence can answer this. Each region has its own intercept: regions
    that always listen to sad music in a wet climate do not count as an effect of rain.
    """
    own_day = weather.same_day_weather(tables.weather_docs(spark, root))
    by_region = own_day.groupBy("region", "fetch_date").agg(
        F.avg(F.col("is_rainy").cast("double")).alias("rain"), F.avg("clouds_avg").alias("clouds"),
        F.avg("humidity_avg").alias("humidity"), F.avg("temp_avg").alias("temp"))
    observed = _chart_valence(spark, root, source).join(by_region, ["region", "fetch_date"])
    return stats.within_groups_ols(observed, "avg_valence", RAIN_MEASURES, "region").withColumnRenamed("groups", "regions")


def city_mood_matched_songs(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """City-days scored from Last.fm charts with the audio features that the same songs have on Spotify.

    Last.fm delivers no features. A song is its title and lead artist, whatever their case and surrounding spaces;
    charted songs that Spotify never charted are counted but do not enter the mean. The table of songs with their
    mean features is written to ``songs`` in the lake.
    """
    entries = tables.chart_entries(spark, root)
    songs_path = f"{(lake_root or new_work_dir(spark, 'lake')).rstrip('/')}/songs"
    charts.song_features(entries).write.mode("overwrite").parquet(songs_path)
    mood = charts.matched_mood(entries, spark.read.parquet(songs_path))
    own_day = weather.same_day_weather(tables.weather_docs(spark, root))
    return combine.score(combine.join_mood_weather(mood, own_day)).select(
        "city", "region", "date", "tracks", "matched", C.round_half_even("avg_valence", 4).alias("avg_valence"),
        C.round_half_even("cdi", 4).alias("depression_index"), "mood_category")


def song_identities(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """One table of songs over all sources, however titles and artists are spelled there.

    Each spelling is named after its song's most frequent one. The table is written to ``song_identities`` in the lake.
    """
    spellings = charts.song_spellings(tables.chart_entries(spark, root), tables.chart_catalog(spark, root))
    spelled = songs.same_songs(spellings)
    entries = F.col("spotify_entries") + F.col("lastfm_entries") + F.col("catalog_entries")
    names = spelled.groupBy("song").agg(F.min(F.struct((-entries).alias("order"), "title", "artist")).alias("name"))
    table = spelled.join(names, "song").select("title", "artist", F.col("name.title").alias("song_title"), F.col("name.artist").alias("song_artist"),
                                               "spotify_entries", "lastfm_entries", "catalog_entries")
    path = f"{(lake_root or new_work_dir(spark, 'lake')).rstrip('/')}/song_identities"
    table.write.mode("overwrite").parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def hit_origins(spark: SparkSession, root: str) -> DataFrame:
    """Which regions chart songs before the others do, and which follow."""
    columns = ["source", "region", "fetch_date", "track_id"]
    return charts.hit_origins(charts.format_charts(tables.chart_entries(spark, root), source="spotify", keep=columns))


def mood_breaks(spark: SparkSession, root: str, source: str = "lastfm", shortest: int = 7) -> DataFrame:
    """The periods in which each city's index kept a level, and by how much it shifted between them."""
    return levels.mood_periods(combined_from_tables(spark, root, source), shortest)


def index_change_drivers(spark: SparkSession, root: str, source: str = "lastfm") -> DataFrame:
    """How much of each day's move of a city's index came from the music and how much from the weather."""
    own_day = weather.same_day_weather(tables.weather_docs(spark, root))
    return combine.index_change_drivers(combine.join_mood_weather(_chart_valence(spark, root, source), own_day))


def complete_city_mood(spark: SparkSession, root: str, source: str = "lastfm") -> DataFrame:
    """Every configured city on every day its region has a chart, with the nearest city's weather where its own is missing."""
    measures = ["is_rainy", "clouds_avg", "humidity_avg"]
    own_day = weather.same_day_weather(tables.weather_docs(spark, root)).where("clouds_avg IS NOT NULL AND humidity_avg IS NOT NULL")
    usable = own_day.select("city", F.col("fetch_date").alias("date"), "lat", "lon", *measures)
    mood = _chart_valence(spark, root, source).withColumnRenamed("fetch_date", "date")
    days = tables.city_places(spark, root).select("city", "region", "lat", "lon").join(mood, "region")
    own = usable.select("city", "date").withColumns({"near_city": F.col("city"), "distance_km": F.lit(0.0)})
    missing = days.select("city", "date", "lat", "lon").join(own, ["city", "date"], "left_anti")
    near = own.union(nearest.nearest_places(missing, usable))
    found = days.join(near, ["city", "date"], "left").withColumnRenamed("near_city", "weather_city").join(
        usable.select(F.col("city").alias("weather_city"), "date", *measures), ["weather_city", "date"], "left")
    return combine.score(found).select("city", "date", "region", "weather_city", "distance_km", *measures,
                                       C.round_half_even("cdi", 4).alias("depression_index"), "mood_category")


def rainy_day_songs(spark: SparkSession, root: str) -> DataFrame:
    """The songs that chart more, or less, when it rains, with p-values adjusted for the number of songs."""
    tracks = charts.format_charts(tables.chart_entries(spark, root), source="spotify", keep=["source", "region", "fetch_date", "track_id", "name"])
    tags = weather.region_weather_tag(tracks, weather.same_day_weather(tables.weather_docs(spark, root)))
    return listening.rainy_day_songs(tracks, tags)


def taste_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of regions that listen alike, and the region whose chart can best stand in for a missing one."""
    columns = ["source", "region", "fetch_date", "track_id"]
    return listening.taste_groups(charts.format_charts(tables.chart_entries(spark, root), source="spotify", keep=columns))
