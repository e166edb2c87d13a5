"""Spark session and shared-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC days, adaptive execution, no UI server.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "moodcast",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and staged tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). Only a local-mode session without that setting gets a fresh
    private folder, so that tests and single-machine runs work.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:  # sessions without a local SparkContext
            path = None
    if not path:
        master = spark.conf.get("spark.master", "") or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that stage data")
        path = tempfile.mkdtemp(prefix="moodcast-")
        spark.conf.set("spark.checkpoint.dir", path)
        try:
            spark.sparkContext.setCheckpointDir(path)
        except Exception:
            pass
    return path


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


def local_path(uri: str) -> str | None:
    """Filesystem path of a ``file:`` or plain URI, else None."""
    if uri.startswith("file:"):
        return uri[len("file:"):]
    if "://" in uri:
        return None
    return os.path.abspath(uri)
