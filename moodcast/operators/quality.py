"""Data-quality and coverage reports over the landed tables and lake layers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodcast.functions import columns as C

REPORT_COLUMNS = ["dataset", "date", "rows", "duplicates", "superseded", "late", "bad"]


def _report(grouped: DataFrame, dataset: str) -> DataFrame:
    return grouped.select(F.lit(dataset).alias("dataset"), *[
        F.col(c).cast("long").alias(c) if c != "date" else F.col(c) for c in REPORT_COLUMNS[1:]])


def chart_landing(entries: DataFrame) -> DataFrame:
    """Per fetch date (from the path): rows, re-landed copies and late charts.

    Copies agree on (file_path, position), so counting those keys finds
    duplicates without comparing whole rows.
    """
    keyed = entries.select("file_path", "position", C.instant("fetched_at").alias("ts"),
                           F.coalesce(C.path_date("file_path"), C.text_date("fetch_date")).alias("date"))
    per_key = keyed.groupBy("date", "file_path", "position").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(C.utc_date("ts") > F.col("date"), 1).otherwise(0)).alias("late"))
    g = per_key.groupBy("date").agg(F.sum("n").alias("rows"), F.sum(F.col("n") - 1).alias("duplicates"),
                                    F.lit(0).alias("superseded"), F.sum("late").alias("late"), F.lit(0).alias("bad"))
    return _report(g, "chart_entries")


def weather_landing(docs: DataFrame) -> DataFrame:
    """Per fetch date: rows, identical copies, superseded versions and late documents."""
    keyed = docs.select("city", "fetch_date", "fetched_at", C.instant("fetched_at").alias("ts"),
                        C.text_date("fetch_date").alias("date"))
    versions = keyed.groupBy("city", "fetch_date", "fetched_at", "ts", "date").agg(F.count(F.lit(1)).alias("n"))
    newest = versions.groupBy("city", "fetch_date").agg(F.max("ts").alias("newest"))
    flagged = versions.join(newest, ["city", "fetch_date"], "inner")
    g = flagged.groupBy("date").agg(
        F.sum("n").alias("rows"), F.sum(F.col("n") - 1).alias("duplicates"),
        F.sum(F.when(F.col("ts") < F.col("newest"), F.col("n")).otherwise(0)).alias("superseded"),
        F.sum(F.when(C.utc_date("ts") > F.col("date"), F.col("n")).otherwise(0)).alias("late"),
        F.lit(0).alias("bad"))
    return _report(g, "weather_docs")


def payload_landing(payloads: DataFrame) -> DataFrame:
    """Per fetch date: rows, re-landed bodies, late arrivals and undecodable payloads.

    Bodies are compared by SHA-256 digest so the exchange carries 32-byte
    keys instead of whole responses.
    """
    from moodcast.sources.payloads import classify

    rows = classify(payloads).select(
        "source", "entity", "fetch_date", "page", F.sha2("body", 256).alias("digest"),
        (C.utc_date("landed_at") > F.col("fetch_date")).alias("is_late"),
        F.col("reason").isNotNull().alias("is_bad"))
    per_key = rows.groupBy("fetch_date", "source", "entity", "page", "digest").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_late").alias("late"), F.count_if("is_bad").alias("bad"))
    g = per_key.groupBy(F.col("fetch_date").alias("date")).agg(
        F.sum("n").alias("rows"), F.sum(F.col("n") - 1).alias("duplicates"), F.lit(0).alias("superseded"),
        F.sum("late").alias("late"), F.sum("bad").alias("bad"))
    return _report(g, "landed_payloads")


def chart_landing_delay(entries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per source and region: how long after its fetch date each chart landed, in hours.

    One delay per landed chart file (copies count once). Median and 90th
    percentile come from a mergeable quantile sketch (rank error at most
    charts / accuracy); counts, maximum and the late count are exact.
    """
    charts = entries.select(
        "source", "file_path", F.coalesce(C.path_stem("file_path"), F.col("region")).alias("region"),
        F.coalesce(C.path_date("file_path"), C.text_date("fetch_date")).alias("fetch_day"),
        C.instant("fetched_at").alias("ts")).distinct()
    hours = (F.unix_micros("ts") - F.unix_micros(C.day_start("fetch_day"))) / F.lit(3_600_000_000)
    timed = charts.select("source", "region", "fetch_day", "ts", hours.alias("delay_hours"))
    return timed.groupBy("source", "region").agg(
        F.count(F.lit(1)).alias("charts"),
        F.percentile_approx("delay_hours", 0.5, accuracy).alias("p50_hours"),
        F.percentile_approx("delay_hours", 0.9, accuracy).alias("p90_hours"),
        F.max("delay_hours").alias("max_hours"),
        F.count_if(C.utc_date("ts") > F.col("fetch_day")).alias("late_charts"))


def layer_profile(tracks: DataFrame, weather: DataFrame, combined: DataFrame) -> DataFrame:
    """Rows, distinct regions and cities, and the largest region per date, for each layer."""
    charts = tracks.groupBy("source", "fetch_date", "region").agg(F.count(F.lit(1)).alias("n"))
    chart_prof = charts.groupBy("source", "fetch_date").agg(
        F.sum("n").alias("rows"), F.count("region").alias("regions"), F.max("n").alias("max_tracks_per_region"))
    chart_prof = chart_prof.select(F.concat(F.lit("charts_"), F.col("source")).alias("dataset"),
                                   F.col("fetch_date").alias("date"), "rows", "regions",
                                   F.lit(None).cast("long").alias("cities"), "max_tracks_per_region")

    def plain(df: DataFrame, dataset: str, day: str) -> DataFrame:
        return df.groupBy(F.col(day).alias("date")).agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("region").alias("regions"),
            F.count_distinct("city").alias("cities")).select(
            F.lit(dataset).alias("dataset"), "date", "rows", "regions", "cities",
            F.lit(None).cast("long").alias("max_tracks_per_region"))

    out = chart_prof.unionByName(plain(weather, "weather", "fetch_date")).unionByName(
        plain(combined, "combined", "date"))
    return out.select("dataset", "date", *[F.col(c).cast("long") for c in
                                           ("rows", "regions", "cities", "max_tracks_per_region")])


def _span(value: date | str | None, fallback: Column) -> Column:
    return fallback if value is None else F.lit(str(value)).cast("date")


def city_day_coverage(cities: DataFrame, tracks: DataFrame, own_day: DataFrame, combined: DataFrame,
                      start: date | str | None = None, end: date | str | None = None) -> DataFrame:
    """For every configured city and day: chart, weather and combined output present?"""
    bounds = tracks.agg(F.struct(F.min("fetch_date").alias("lo"), F.max("fetch_date").alias("hi"))).scalar()
    days = F.sequence(_span(start, bounds["lo"]), _span(end, bounds["hi"]))
    grid = cities.select("city", "region", F.explode(days).alias("date"))
    chart_days = tracks.select("region", F.col("fetch_date").alias("date")).distinct().withColumn("c", F.lit(True))
    wx_days = own_day.select("city", F.col("weather_date").alias("date")).distinct().withColumn("w", F.lit(True))
    out_days = combined.select("city", "date").distinct().withColumn("o", F.lit(True))
    joined = (grid.join(chart_days, ["region", "date"], "left").join(wx_days, ["city", "date"], "left")
              .join(out_days, ["city", "date"], "left"))
    return joined.select("city", "date", F.coalesce("c", F.lit(False)).alias("has_chart"),
                         F.coalesce("w", F.lit(False)).alias("has_weather"),
                         F.coalesce("o", F.lit(False)).alias("has_output"))
