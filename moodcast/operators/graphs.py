"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodcast.session import new_work_dir


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under ``spark.checkpoint.dir`` and read it back, which also cuts its lineage."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node in the two columns of ``links``.

    Nodes are hung under ever smaller neighbours, in turn for the larger and the smaller neighbours of each node,
    until every component is a star around its smallest node; this takes a logarithmic number of rounds. Each round
    aggregates by node before it joins, and is staged, so neither a node with very many links nor a long chain of
    plans becomes a burden. Links of a node with itself and repeated links change nothing.
    """
    a, b = links.columns
    known = stage(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct(), "links")
    state = None
    while True:
        now = known.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        known = stage(_hang_smaller(_hang_larger(known)), "links")
    return known.select(F.col("high").alias("node"), F.col("low").alias("component")).union(known.select("low", "low").distinct())


def _hang_larger(links: DataFrame) -> DataFrame:
    """Hang the larger neighbours of each node under the smallest of its neighbours and itself."""
    smallest = links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    upper = links.select(F.col("low").alias("node"), "high")
    return upper.join(smallest, "node", "left").select("high", F.coalesce("least", "node").alias("low")).distinct()


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours under the smallest of these."""
    smallest = links.groupBy("high").agg(F.min("low").alias("least"))
    lower = links.join(smallest, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return lower.union(smallest.select("high", "least")).distinct()
