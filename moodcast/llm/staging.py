"""Intermediate tables in the cluster's shared folder, so that a lost executor never costs earlier steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from moodcast.session import new_work_dir


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under ``spark.checkpoint.dir`` and read it back, which also cuts its lineage."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
