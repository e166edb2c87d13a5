"""Lake jobs: partition rewrites, reruns, backfill and copy checks."""

from datetime import date

from pyspark.sql import functions as F

from moodcast.plans import combined
from moodcast.sources import lake


def test_rewrite_replaces_only_its_date(spark, scratch_dir):
    schema = "source string, city string, date date, v double"
    day1 = spark.createDataFrame([("lastfm", "a", date(2026, 5, 1), 1.0)], schema)
    day2 = spark.createDataFrame([("lastfm", "a", date(2026, 5, 2), 2.0), ("lastfm", "b", date(2026, 5, 2), 3.0)], schema)
    lake.write_layer(day1, scratch_dir, lake.COMBINED)
    lake.write_layer(day2, scratch_dir, lake.COMBINED)
    lake.write_layer(day2, scratch_dir, lake.COMBINED)
    lake.write_layer(day2.limit(0), scratch_dir, lake.COMBINED)
    got = sorted((r.city, str(r.date), r.v) for r in lake.read_layer(spark, scratch_dir, lake.COMBINED).collect())
    assert got == [("a", "2026-05-01", 1.0), ("a", "2026-05-02", 2.0), ("b", "2026-05-02", 3.0)]


def _combined_for(spark, root, day):
    return combined.city_mood_daily(spark, root, run_date=day).where(F.col("date") == F.lit(day).cast("date"))


def _tables_without(spark, root, condition):
    """A copy of the tables without the chart entries that meet a condition."""
    import tempfile

    copy = tempfile.mkdtemp(prefix="tables-")
    spark.read.parquet(f"{root}/chart_entries.parquet").where(f"NOT ({condition})").write.parquet(f"{copy}/chart_entries.parquet")
    spark.read.parquet(f"{root}/weather_docs.parquet").write.parquet(f"{copy}/weather_docs.parquet")
    return copy
