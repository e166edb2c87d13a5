"""Chart operators: flatten and clean chart entries, region mood, chart analyses.

Input rows are landed chart entries: one row per track of a landed chart
file ``raw/<source>/<yyyy-MM-dd>/<region>.json``. Identical copies of a file
are common, so every operator first keeps one row per (file_path, position).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodcast.functions import columns as C
from moodcast.functions.schemas import FEATURES, NEUTRAL_FEATURES, UNIT_FEATURES


def distinct_entries(entries: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (file_path, position), with region and fetch date path-first.

    Rows equal in (file_path, position) are identical copies, so a hash
    ``distinct`` over the pruned columns removes them: copies collapse in
    each task before the exchange (however many times a file was landed),
    and the exchange hashes on every column, so even one very large chart
    file spreads over many tasks. No sort is needed, unlike ``first()``.
    """
    wanted = ["file_path", "position"] + [c for c in (columns or entries.columns)
                                          if c not in ("file_path", "position")]
    keyed = entries.select(*wanted).distinct()
    if "region" in wanted:
        keyed = keyed.withColumn("region", F.coalesce(C.path_stem("file_path"), F.col("region")))
    if "fetch_date" in wanted:
        keyed = keyed.withColumn("fetch_date", F.coalesce(C.path_date("file_path"), C.text_date("fetch_date")))
    return keyed


def _of_source(entries: DataFrame, source: str | None) -> DataFrame:
    return entries if source is None else entries.where(F.col("source") == source)


# Output columns of the formatted track table and the raw columns each one needs.
_FORMATTED_INPUTS = {
    "source": ["source"], "region": ["region"], "fetch_date": ["fetch_date"], "position": [],
    "track_id": ["track_id"], "name": ["name"], "artists": ["artists"], "artist": ["artists"],
    "listeners": ["source", "lastfm_listeners"], **{f: [f] for f in FEATURES},
}


def _inputs_for(outputs: list[str]) -> list[str]:
    need: list[str] = []
    for out in outputs:
        for c in _FORMATTED_INPUTS.get(out, []):
            if c not in need:
                need.append(c)
    return need


FORMATTED_COLUMNS = ["source", "region", "fetch_date", "position", "track_id", "name", "artists",
                     *FEATURES, "listeners"]
NEUTRAL_COLUMNS = ["source", "region", "fetch_date", "position", "track_id", "name", "artist",
                   *FEATURES, "ingestion_date"]


def format_charts(entries: DataFrame, source: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Default cleaning: unit features null to 0 and clamped to [0, 1], artists joined by ','.

    ``keep`` names the output columns a caller needs; only their inputs are
    read and de-duplicated.
    """
    outputs = keep or FORMATTED_COLUMNS
    rows = distinct_entries(_of_source(entries, source), _inputs_for(outputs))
    exprs = {
        "artists": F.concat_ws(",", "artists"),
        "listeners": F.when(F.col("source") == "lastfm",
                            F.coalesce("lastfm_listeners", F.lit(0)).cast("long")),
        **{f: C.clamp01(f) for f in UNIT_FEATURES},
    }
    return rows.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in outputs])


def format_charts_neutral(entries: DataFrame, ingestion_date: date | str | None = None,
                          source: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Neutral cleaning: danceability, energy, valence null to 0.5, no clamp, first artist only."""
    outputs = keep or NEUTRAL_COLUMNS
    rows = distinct_entries(_of_source(entries, source), _inputs_for(outputs))
    run_day = F.current_date() if ingestion_date is None else F.lit(str(ingestion_date)).cast("date")
    exprs = {
        "artist": F.get("artists", 0),
        "ingestion_date": run_day,
        **{f: F.coalesce(F.col(f), F.lit(0.5)) for f in NEUTRAL_FEATURES},
    }
    return rows.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in outputs])


MOOD_INPUTS = ["source", "region", "fetch_date", "track_id", "valence", "energy", "danceability",
               "acousticness", "tempo", "loudness"]


def region_mood(tracks: DataFrame) -> DataFrame:
    """Per source, region and fetch date: unweighted mood means and track count."""
    return tracks.groupBy("source", "region", "fetch_date").agg(
        C.exact_mean("valence").alias("avg_valence"),
        C.exact_mean("energy").alias("avg_energy"),
        C.exact_mean("danceability").alias("avg_danceability"),
        C.exact_mean("acousticness").alias("avg_acousticness"),
        C.exact_mean("tempo").alias("avg_tempo"),
        C.exact_mean("loudness").alias("avg_loudness"),
        F.count("track_id").alias("track_count"),
    )


def source_agreement(tracks: DataFrame) -> DataFrame:
    """Per region and day charted by both sources: each source's mean valence and track count, and the gap.

    The pivot names its two values, so no extra pass is needed to find them.
    """
    mood = tracks.groupBy("region", "fetch_date").pivot("source", ["spotify", "lastfm"]).agg(
        F.avg("valence").alias("valence"), F.count(F.lit(1)).alias("tracks"))
    both = mood.where(F.col("spotify_valence").isNotNull() & F.col("lastfm_valence").isNotNull())
    return both.select("region", "fetch_date", "spotify_valence", "lastfm_valence",
                       (F.col("spotify_valence") - F.col("lastfm_valence")).alias("valence_gap"),
                       "spotify_tracks", "lastfm_tracks")


def artist_reach(entries: DataFrame) -> DataFrame:
    """Per lead artist: entries, distinct regions and days, best position, share of all entries.

    Counts are first reduced per (artist, region, day), so the hot artist
    that leads a large share of entries is combined map-side.
    """
    rows = distinct_entries(entries.select("file_path", "position", "region", "fetch_date", "artist_id"))
    per_day = rows.groupBy("artist_id", "region", "fetch_date").agg(
        F.count(F.lit(1)).alias("n"), F.min("position").alias("best"))
    total = per_day.agg(F.sum("n")).scalar()
    return per_day.groupBy("artist_id").agg(
        F.sum("n").alias("entries"),
        F.count_distinct("region").alias("regions"),
        F.count_distinct("fetch_date").alias("days"),
        F.min("best").alias("best_position"),
    ).select("artist_id", "entries", "regions", "days", "best_position",
             (F.col("entries") / total).alias("share"))


def artist_chart_share(entries: DataFrame, k: int = 3) -> DataFrame:
    """Per chart (source, region, day): the top-k lead artists by entries and their share."""
    rows = distinct_entries(entries.select("file_path", "position", "source", "region", "fetch_date", "artist_id"))
    counts = rows.groupBy("source", "region", "fetch_date", "artist_id").agg(F.count(F.lit(1)).alias("entries"))
    chart = Window.partitionBy("source", "region", "fetch_date")
    ranked = (counts
              .withColumn("chart_entries", F.sum("entries").over(chart))
              .withColumn("rank", F.row_number().over(chart.orderBy(F.desc("entries"), F.asc("artist_id")))))
    return ranked.where(F.col("rank") <= k).select(
        "source", "region", "fetch_date", F.col("rank").cast("int"), "artist_id", "entries",
        (F.col("entries") / F.col("chart_entries")).alias("share"))


def top_artists(entries: DataFrame, k: int = 10) -> DataFrame:
    """Lead artists with the most chart entries overall, with their share.

    Counts are exact: a partial-then-final aggregate is already a bounded
    heavy-hitter summary per task, so the estimate error is zero.
    """
    rows = distinct_entries(entries.select("file_path", "position", "artist_id"))
    counts = rows.groupBy("artist_id").agg(F.count(F.lit(1)).alias("entries"))
    total = rows.agg(F.count(F.lit(1))).scalar()
    top = counts.orderBy(F.desc("entries"), F.asc("artist_id")).limit(k)
    rank = Window.orderBy(F.desc("entries"), F.asc("artist_id"))
    return top.select(F.row_number().over(rank).cast("int").alias("rank"), "artist_id", "entries",
                      (F.col("entries") / total).alias("share"))


def distinct_tracks_by_region(tracks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct Spotify track ids per region, plus exact entries."""
    rows = tracks.where((F.col("source") == "spotify") & F.col("track_id").isNotNull())
    return rows.groupBy("region").agg(
        F.approx_count_distinct("track_id", rsd).cast("double").alias("distinct_tracks"),
        F.count(F.lit(1)).alias("entries"))


def cross_region_hits(tracks: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the Spotify tracks charting in most regions (ties: mean position, id)."""
    rows = tracks.where((F.col("source") == "spotify") & F.col("track_id").isNotNull()
                        & (F.col("region") != "global"))
    per_track = rows.groupBy("fetch_date", "track_id").agg(
        F.count_distinct("region").alias("regions"), F.avg("position").alias("mean_position"))
    order = Window.partitionBy("fetch_date").orderBy(F.desc("regions"), F.asc("mean_position"), F.asc("track_id"))
    ranked = per_track.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "fetch_date", F.col("rank").cast("int"), "track_id", "regions", "mean_position")


def track_chart_runs(tracks: DataFrame) -> DataFrame:
    """Maximal runs of consecutive days a Spotify track stays on a region's chart."""
    days = (tracks.where((F.col("source") == "spotify") & F.col("track_id").isNotNull())
            .groupBy("region", "track_id", "fetch_date").agg(F.min("position").alias("best")))
    seq = Window.partitionBy("region", "track_id").orderBy("fetch_date")
    islands = days.withColumn("run_key", F.date_sub("fetch_date", F.row_number().over(seq)))
    return islands.groupBy("region", "track_id", "run_key").agg(
        F.min("fetch_date").alias("first_date"), F.max("fetch_date").alias("last_date"),
        F.min("best").alias("best_position"),
    ).select("region", "track_id", "first_date", "last_date",
             (F.datediff("last_date", "first_date") + 1).cast("int").alias("days"),
             F.col("best_position").cast("int"))


def listener_weighted_mood(tracks: DataFrame) -> DataFrame:
    """Plain versus listener-weighted mean valence per Last.fm chart."""
    rows = tracks.where(F.col("source") == "lastfm")
    agg = rows.groupBy("region", "fetch_date").agg(
        F.avg("valence").alias("avg_valence"),
        F.sum(F.col("valence") * F.col("listeners")).alias("wsum"),
        F.sum("listeners").alias("listeners"))
    return agg.select("region", "fetch_date", "avg_valence",
                      F.when(F.col("listeners") != 0, F.col("wsum") / F.col("listeners")).alias("weighted_valence"),
                      F.col("listeners").cast("long"))


def feature_drift(tracks: DataFrame, source: str = "lastfm") -> DataFrame:
    """Weekly (Monday-start) mean features per region and the change from the previous week."""
    rows = tracks.where(F.col("source") == source)
    weekly = rows.groupBy("region", F.to_date(F.date_trunc("week", "fetch_date")).alias("week_start")).agg(
        F.avg("valence").alias("mean_valence"), F.avg("energy").alias("mean_energy"),
        F.avg("tempo").alias("mean_tempo"))
    prev = Window.partitionBy("region").orderBy("week_start")
    return weekly.select(
        "region", "week_start", "mean_valence", "mean_energy", "mean_tempo",
        F.when(F.lag("week_start").over(prev) == F.date_sub("week_start", 7),
               F.col("mean_valence") - F.lag("mean_valence").over(prev)).alias("delta_valence"))


def rolling_mood(tracks: DataFrame, source: str = "lastfm", window_days: int = 7) -> DataFrame:
    """Trailing ``window_days`` calendar-day mean of each region's daily valence."""
    daily = (tracks.where(F.col("source") == source)
             .groupBy("region", "fetch_date").agg(F.avg("valence").alias("avg_valence")))
    trailing = (Window.partitionBy("region").orderBy(F.unix_date("fetch_date"))
                .rangeBetween(-(window_days - 1), 0))
    return daily.select("region", "fetch_date", "avg_valence",
                        F.avg("avg_valence").over(trailing).alias("rolling_valence"),
                        F.count("avg_valence").over(trailing).cast("int").alias("days_in_window"))


def _normalized_title(c) -> F.Column:
    """Trim Unicode white space at both ends and lower-case; accents are kept."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def catalog_rows(catalog: DataFrame) -> DataFrame:
    """Catalog to (country, position, chart id, title, artist), in catalog order."""
    rows = catalog.select("country", F.posexplode("songs").alias("position", "pair"))
    return rows.select(
        "country", F.col("position").cast("int"),
        C.padded_id(F.concat(F.lit("chart_"), F.col("country"), F.lit("_")), "position").alias("track_id"),
        F.get("pair", 0).alias("title"), F.get("pair", 1).alias("artist"))


def catalog_overlap(tracks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Share of each Last.fm chart's titles found in its region's static catalog."""
    titles = (catalog_rows(catalog)
              .select(F.col("country").alias("region"), _normalized_title(F.col("title")).alias("title_key"))
              .distinct().withColumn("in_catalog", F.lit(True)))
    regions = catalog.select(F.col("country").alias("region"))
    charts = (tracks.where(F.col("source") == "lastfm")
              .select("region", "fetch_date", _normalized_title(F.col("name")).alias("title_key"))
              .join(regions, "region", "left_semi"))
    flagged = charts.join(titles, ["region", "title_key"], "left")
    agg = flagged.groupBy("region", "fetch_date").agg(
        F.count(F.lit(1)).alias("chart_rows"), F.count("in_catalog").alias("matched"))
    return agg.select("region", "fetch_date", "chart_rows", "matched",
                      (F.col("matched") / F.col("chart_rows")).alias("share"))


def chart_with_fallback(tracks: DataFrame, cities: DataFrame, fallback: str = "global") -> DataFrame:
    """Every city gets its region's chart each chart day, else the fallback region's chart.

    The days are the (small) set of fetch dates with any chart; they are
    gathered into one array by a scalar subquery and exploded per city.
    """
    charts = tracks.select("region", "fetch_date", "position", "track_id", "valence", "energy")
    chart_days = charts.select("region", "fetch_date").distinct()
    days = chart_days.agg(F.sort_array(F.collect_set("fetch_date"))).scalar()
    city_days = cities.select("city", "region", F.explode(days).alias("fetch_date"))
    own = chart_days.withColumn("has_own", F.lit(True))
    chosen = (city_days.join(own, ["region", "fetch_date"], "left")
              .withColumn("chart_region", F.when(F.col("has_own"), F.col("region")).otherwise(F.lit(fallback))))
    picked = charts.withColumnRenamed("region", "chart_region")
    return chosen.join(picked, ["chart_region", "fetch_date"], "inner").select(
        "city", "region", "fetch_date", "chart_region", "position", "track_id", "valence", "energy")


def _song_key() -> list[F.Column]:
    return [_normalized_title(F.col("name")).alias("title"), _normalized_title(F.get("artists", 0)).alias("artist")]


def song_features(entries: DataFrame) -> DataFrame:
    """Every song charted on Spotify with its mean audio features over all its entries.

    Features between 0 and 1 are clamped; missing ones are left out of the mean, not counted as 0.
    """
    measures = [*UNIT_FEATURES, "tempo", "loudness"]
    rows = distinct_entries(_of_source(entries, "spotify"), ["name", "artists", *measures])
    known = {f: F.when(F.col(f).isNotNull(), C.clamp01(f)) if f in UNIT_FEATURES else F.col(f) for f in measures}
    songs = rows.select(*_song_key(), *[c.alias(f) for f, c in known.items()])
    return songs.where(F.col("title").isNotNull() & F.col("artist").isNotNull()).groupBy("title", "artist").agg(
        F.count(F.lit(1)).alias("entries"), *[C.exact_mean(f).alias(f) for f in measures])


def matched_mood(entries: DataFrame, songs: DataFrame) -> DataFrame:
    """Per Last.fm chart: its tracks, those whose song has a valence in ``songs``, and the mean of these."""
    rows = distinct_entries(_of_source(entries, "lastfm"), ["region", "fetch_date", "name", "artists"])
    matched = rows.select("region", "fetch_date", *_song_key()).join(
        songs.select("title", "artist", "valence"), ["title", "artist"], "left")
    return matched.groupBy("region", "fetch_date").agg(
        F.count(F.lit(1)).alias("tracks"), F.count("valence").alias("matched"), C.exact_mean("valence").alias("avg_valence"))


def hit_origins(tracks: DataFrame) -> DataFrame:
    """Per region, how often it charts a song before other regions do, or after them.

    A song's regions are put in the order of its first day there, so earlier and later ones are counted by rank, not by
    pairing them.
    """
    songs = tracks.where("source = 'spotify' AND track_id IS NOT NULL AND region <> 'global'")
    starts = songs.groupBy("track_id", "region").agg(F.min("fetch_date").alias("start"))
    song = Window.partitionBy("track_id")
    earlier = F.rank().over(song.orderBy("start")) - 1
    later = F.rank().over(song.orderBy(F.desc("start"))) - 1
    placed = starts.select("region", earlier.alias("earlier"), later.alias("later"), F.count("*").over(song).alias("regions"),
                           F.datediff("start", F.min("start").over(song)).alias("delay"))
    sums = placed.groupBy("region").agg(
        F.count("*").alias("songs"), F.count_if((F.col("earlier") == 0) & (F.col("regions") > 1)).alias("firsts"), F.sum("later").cast("long").alias("leads"),
        F.sum("earlier").cast("long").alias("follows"), F.avg("delay").alias("mean_delay"))
    return sums.select("region", "songs", "firsts", "leads", "follows", F.try_divide("leads", F.col("leads") + F.col("follows")).alias("lead_share"), "mean_delay")


def song_spellings(entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every title with its lead artist as charted or listed, and how often each source has it."""
    charted = distinct_entries(entries, ["source", "name", "artists"]).select("source", F.col("name").alias("title"), F.get("artists", 0).alias("artist"))
    listed = catalog_rows(catalog).select(F.lit("catalog").alias("source"), "title", "artist")
    return charted.union(listed).where("title IS NOT NULL AND artist IS NOT NULL").groupBy("title", "artist").agg(
        *(F.count_if(F.col("source") == source).alias(f"{source}_entries") for source in ("spotify", "lastfm", "catalog")))
