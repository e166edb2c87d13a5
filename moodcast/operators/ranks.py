"""Exact ranks over a whole table, however large, without one task that sees all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodcast.session import new_work_dir

#: Spark numbers the rows of a partition in the low bits of ``monotonically_increasing_id``.
ROW_BITS = 33


def ranked(df: DataFrame, *order: Column, name: str = "rank") -> DataFrame:
    """``df`` with 1, 2, 3, ... in ``order`` as column ``name``.

    Rows are split by range and sorted within their part; a row's rank is its place there plus the rows of all earlier
    parts. The sorted parts are written to the shared folder first, so ranks do not depend on how often a task runs.
    Rows that tie in the whole ``order`` follow each other in any order. An empty table stays empty.
    """
    path = new_work_dir(df.sparkSession, "ranked")
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    placed.write.parquet(path)
    placed = df.sparkSession.read.schema(placed.schema).parquet(path).withColumn("_part", F.shiftright("_place", ROW_BITS))
    parts = placed.groupBy("_part").agg(F.count("*").alias("_rows"))  # one row for each partition
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_place").bitwiseAND((1 << ROW_BITS) - 1)
    return placed.join(F.broadcast(before), "_part").withColumn(name, F.col("_before") + place + 1).drop("_part", "_place", "_before")
