"""Jobs that put published results right: city-days whose inputs landed late, and a search index that lost documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodcast.functions import columns as C
from moodcast.operators import charts, combine, serving, weather
from moodcast.plans.combined import combined_from_tables
from moodcast.session import new_work_dir
from moodcast.sources import lake, tables

CHANGE_COLUMNS = ["city", "date", "change", "first_index", "final_index", "mood_category"]


def on_time(rows: DataFrame, fetch_day: F.Column) -> DataFrame:
    """Rows that had landed by the end of their fetch date, in UTC."""
    return rows.where(C.utc_date(C.instant("fetched_at")) <= fetch_day)


def publish_first_results(spark: SparkSession, root: str, lake_root: str, source: str) -> None:
    """Store what the daily runs could score in time: the combined layer and its search documents."""
    entries = on_time(tables.chart_entries(spark, root), F.coalesce(C.path_date("file_path"), C.text_date("fetch_date")))
    docs = on_time(tables.weather_docs(spark, root), C.text_date("fetch_date"))
    tracks = charts.format_charts(entries, source=source, keep=charts.MOOD_INPUTS)
    lake.write_layer(combine.combine(tracks, weather.same_day_weather(docs), source), lake_root, lake.COMBINED)
    _serve(spark, lake_root, source, None)


def _serve(spark: SparkSession, lake_root: str, source: str, dates: DataFrame | None) -> None:
    """Rebuild a source's search documents of ``dates`` (all if None) from the combined layer."""
    rows = lake.read_layer(spark, lake_root, lake.COMBINED, source=source)
    if rows is not None:
        rows = rows if dates is None else rows.join(dates, "date", "left_semi")
        lake.write_layer(serving.serving_rows(rows).withColumn("source", F.lit(source)), lake_root, lake.SERVED)


def restate_late_days(spark: SparkSession, root: str, source: str = "lastfm", lake_root: str | None = None) -> DataFrame:
    """Correct the published city-days that a late chart or a newer weather version has made stale.

    Without ``lake_root``, a lake with the results of punctual runs is made first. Stored rows are compared with the
    score of all rows that have landed by now. Only dates that differ are rewritten, with their search documents, so
    a second run changes nothing; scores from other music sources stay as they are. Returns the city-days whose index was added, removed or changed.
    """
    if lake_root is None:
        lake_root = new_work_dir(spark, "lake")
        publish_first_results(spark, root, lake_root, source)
    final = combined_from_tables(spark, root, source)
    stored = lake.read_layer(spark, lake_root, lake.COMBINED, source=source)
    stored = final.limit(0) if stored is None else stored

    values = [c for c in combine.COMBINED_COLUMNS if c not in ("city", "date", "computation_date")]
    first = stored.select("city", "date", F.struct(*values).alias("first"))
    last = final.select("city", "date", F.struct(*values).alias("final"))
    change = (F.when(F.col("first").isNull(), "added").when(F.col("final").isNull(), "removed")
              .when(~F.col("first.depression_index").eqNullSafe(F.col("final.depression_index")), "changed"))
    differing = first.join(last, ["city", "date"], "full").where(~F.col("first").eqNullSafe(F.col("final"))).select(
        "city", "date", change.alias("change"), F.col("first.depression_index").alias("first_index"),
        F.col("final.depression_index").alias("final_index"), F.col("final.mood_category").alias("mood_category"))
    report = f"{new_work_dir(spark, 'restated')}/city_days"
    differing.write.parquet(report)  # the comparison must be finished before the dates are rewritten

    changes = spark.read.parquet(report)
    dates = changes.select("date").distinct()
    lake.write_layer(final.join(dates, "date", "left_semi"), lake_root, lake.COMBINED)
    emptied = [r["date"] for r in dates.join(final.select("date"), "date", "left_anti").collect()]
    if emptied:
        for dataset in (lake.COMBINED, lake.SERVED):
            lake.clear_withdrawn(spark, lake_root, dataset, emptied, final, source)
    _serve(spark, lake_root, source, dates)
    return changes.where(F.col("change").isNotNull()).select(*CHANGE_COLUMNS)


def repair_search_index(spark: SparkSession, root: str, out_dir: str | None = None,
                        index: str = serving.INDEX_NAME) -> DataFrame:
    """What to send to the search index so that it holds one document per scored city-day and nothing else.

    Documents whose latest attempt failed, or that no response mentions, are sent again; those that were indexed but
    have no city-day any more are deleted. The bulk lines for all this are written to ``bulk``.
    """
    out_dir = out_dir or new_work_dir(spark, "repair")
    expected = serving.search_documents(combined_from_tables(spark, root), index)
    serving.index_repairs(expected, serving.bulk_items(tables.bulk_responses(spark, root)), index).write.mode(
        "overwrite").parquet(f"{out_dir}/repairs")
    repairs = spark.read.parquet(f"{out_dir}/repairs")
    serving.bulk_lines(repairs.select(F.col("line").alias("action"), "document")).write.mode("overwrite").text(f"{out_dir}/bulk")
    return repairs.drop("line")
