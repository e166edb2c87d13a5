"""Alerts on gloomy spells while charts and weather stream in.

The scores of the dates that a micro-batch touches are brought up to date first. Then only spells that can have changed
are looked at again and compared with the alerts known so far. What differs is written as events: an alert is
``raised`` once, ``changed`` when its spell grows or shrinks, and ``withdrawn`` when later data refute it.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodcast.operators.levels import gloomy_spells
from moodcast.session import new_work_dir
from moodcast.streaming.jobs import CityMoodUpsert, batch_writer, charts_and_weather, current_rows, run_available, written

KEY, SPELL = ["city", "first_date"], ["alert_date", "last_date", "days", "peak_index"]
SCHEMA = "city string, first_date date, alert_date date, last_date date, days int, peak_index double"


def standing_alerts(events: DataFrame) -> DataFrame:
    """The alerts that still hold, from the newest event of each."""
    return events.where("event <> 'withdrawn'").select(*KEY, *SPELL)


class GloomAlerts:
    """foreachBatch handler: update the scores, then write the events that follow as ``events/batch_id=<n>``.

    A repeated batch sees only the events of batches before it and writes the same events over its own, so a restart
    repeats no alert.
    """

    def __init__(self, work_dir: str, source: str, k: int):
        self.scores, self.events, self.k = CityMoodUpsert(work_dir, source, None), f"{work_dir}/events", k

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        touched = self.scores.update(batch, batch_id)
        scores = written(spark, self.scores.combined_path)
        if touched and scores is not None:
            batch_writer(self.events)(self.changes(scores, self.known(spark, batch_id), min(touched), max(touched)), batch_id)

    def known(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The alerts that held before a batch."""
        events = current_rows(spark, self.events, KEY, before=batch_id)
        return spark.createDataFrame([], SCHEMA) if events is None else standing_alerts(events)

    def changes(self, scores: DataFrame, known: DataFrame, first: date, last: date) -> DataFrame:
        """Events that follow from new scores between two dates.

        A spell that such a date can change either has an alert that reaches within ``k`` days of it or is shorter than
        ``k`` days. So each city is looked at from ``k`` days before to ``k`` days after, and as far as its alerts there reach.
        """
        start, end = first - timedelta(days=self.k), last + timedelta(days=self.k)
        near = known.where((F.col("last_date") >= F.lit(start)) & (F.col("first_date") <= F.lit(end)))
        reach = near.groupBy("city").agg(F.min("first_date").alias("_from"), F.max("last_date").alias("_to"))
        widest = near.agg(F.min("first_date"), F.max("last_date")).first()
        days = scores.where(F.col("date").between(min(start, widest[0] or start), max(end, widest[1] or end)))
        looked_at = days.join(reach, "city", "left").where(
            (F.col("date") >= F.least(F.lit(start), "_from")) & (F.col("date") <= F.greatest(F.lit(end), "_to")))
        now = gloomy_spells(looked_at, self.k).select(*KEY, F.struct(*SPELL).alias("now"))
        both = now.join(near.select(*KEY, F.struct(*SPELL).alias("before")), KEY, "full")
        event = F.when(F.col("before").isNull(), "raised").when(F.col("now").isNull(), "withdrawn").otherwise("changed")
        return both.where(~F.col("now").eqNullSafe(F.col("before"))).select(
            *KEY, event.alias("event"), F.coalesce("now", "before").alias("spell")).select(*KEY, "event", "spell.*")


def stream_gloom_alerts(spark: SparkSession, root: str, source: str = "lastfm", k: int = 3, work_dir: str | None = None) -> DataFrame:
    """Spells of at least ``k`` gloomy days in a row by city, kept right while charts and weather stream in.

    Nothing is dropped as late. The events that led to the result stay in ``events`` in ``work_dir``.
    """
    work_dir = work_dir or new_work_dir(spark, "stream-gloom-alerts")
    handler = GloomAlerts(work_dir, source, k)
    run_available(charts_and_weather(spark, root).writeStream.foreachBatch(handler), f"{work_dir}/checkpoint")
    events = current_rows(spark, handler.events, KEY)
    return spark.createDataFrame([], SCHEMA) if events is None else standing_alerts(events)
