"""The layered lake: raw JSON documents, formatted and combined Parquet, by date.

Layout under a lake root (any Hadoop URI)::

    raw/charts/source=<s>/fetch_day=<d>/        chart documents, gzipped JSON lines
    raw/weather/producer=<p>/fetch_day=<d>/     weather documents, JSON lines
    raw/payloads/fetch_date=<d>/                landed API responses, Parquet
    raw/quarantine/source=<s>/fetch_date=<d>/   undecodable responses with a reason, Parquet
    formatted/charts/source=<s>/fetch_date=<d>/ formatted tracks, Parquet
    formatted/weather/fetch_date=<d>/           formatted weather days, Parquet
    formatted/charts_neutral/fetch_date=<d>/    tracks under the neutral cleaning, Parquet
    combined/date=<d>/                          scored city-days, Parquet

Every writer replaces only the date partitions present in its input
(dynamic partition overwrite), so a rerun of a date is idempotent and other
dates stay untouched; an empty input writes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodcast.functions import columns as C
from moodcast.functions import schemas as S


class Dataset:
    """One stored dataset: its folder, format, partition columns and compression."""

    def __init__(self, layer: str, name: str, fmt: str, partitions: Sequence[str], date_column: str, compression: str | None = None):
        self.layer, self.name, self.fmt = layer, name, fmt
        self.compression = compression or ("zstd" if fmt == "parquet" else "none")
        self.partitions, self.date_column = list(partitions), date_column

    def path(self, root: str) -> str:
        return f"{root.rstrip('/')}/{self.layer}/{self.name}"


# Chart documents are most of the lake and repeat most of their text.
RAW_CHARTS = Dataset("raw", "charts", "json", ["source", "fetch_day"], "fetch_day", "gzip")
RAW_WEATHER = Dataset("raw", "weather", "json", ["producer", "fetch_day"], "fetch_day")
RAW_PAYLOADS = Dataset("raw", "payloads", "parquet", ["fetch_date"], "fetch_date")
FORMATTED_CHARTS = Dataset("formatted", "charts", "parquet", ["source", "fetch_date"], "fetch_date")
FORMATTED_WEATHER = Dataset("formatted", "weather", "parquet", ["fetch_date"], "fetch_date")
FORMATTED_NEUTRAL = Dataset("formatted", "charts_neutral", "parquet", ["fetch_date"], "fetch_date")
QUARANTINE = Dataset("raw", "quarantine", "parquet", ["source", "fetch_date"], "fetch_date")
# Scores and what is served from them, apart for each music source: a job for one never touches the other's.
COMBINED = Dataset("combined", "combined", "parquet", ["source", "date"], "date")
SERVED = Dataset("serving", "current", "parquet", ["source", "date"], "date")
BULK = Dataset("serving", "bulk", "text", ["source", "date"], "date")

# Stored chart document: the raw chart plus its landed path and each track's position.
STORED_TRACK = T.StructType([T.StructField("position", T.IntegerType())] + list(S.CHART_TRACK.fields))
STORED_CHART = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("region", T.StringType()),
    T.StructField("fetch_date", T.StringType()), T.StructField("fetched_at", T.StringType()),
    T.StructField("track_count", T.IntegerType()), T.StructField("tracks", T.ArrayType(STORED_TRACK)),
    T.StructField("country_name", T.StringType()), T.StructField("weather_mood", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("fetch_day", T.DateType()),
])
STORED_WEATHER = T.StructType(list(S.RAW_WEATHER.fields) + [
    T.StructField("producer", T.StringType()), T.StructField("fetch_day", T.DateType())])


def write_layer(df: DataFrame, root: str, ds: Dataset, max_records_per_file: int = 1_000_000,
                rebalance: bool = True) -> None:
    """Replace only the partitions present in ``df``; other dates stay as they are.

    The rebalance hint clusters rows by the partition columns, so each date
    is written by few tasks instead of every task writing a small file, and
    adaptive execution splits a large date over several tasks. Data that is
    already laid out by date (a copy of a stored dataset) can skip it.
    """
    clustered = df.hint("rebalance", *ds.partitions) if rebalance else df
    writer = (clustered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .option("maxRecordsPerFile", max_records_per_file).partitionBy(*ds.partitions))
    writer.option("compression", ds.compression).format(ds.fmt).save(ds.path(root))


def never_written(exc: AnalysisException) -> bool:
    """Whether a read failed because nothing was written yet; every other failure must stop the job."""
    # UNABLE_TO_INFER_SCHEMA: only empty writes happened
    return "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc)


def clear_withdrawn(spark: SparkSession, root: str, ds: Dataset, dates: Sequence[date | str], current: DataFrame,
                    source: str | None = None) -> None:
    """Empty the stored partitions of ``dates`` that ``current`` has no rows for, as when input was withdrawn.

    With ``source``, only that source's partitions.
    """
    stored = read_layer(spark, root, ds, dates, source)
    if stored is None:
        return
    gone = stored.select(*ds.partitions).distinct().join(current.select(*ds.partitions).distinct(), ds.partitions, "left_anti")
    for row in gone.collect():
        folder = "/".join(f"{p}={row[p]}" for p in ds.partitions)
        stored.limit(0).drop(*ds.partitions).write.mode("overwrite").format(ds.fmt).save(f"{ds.path(root)}/{folder}")


def _read_landed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON files over many lines, with their path; a file that is not valid JSON gives one row of nulls."""
    docs = spark.read.schema(schema).option("multiLine", True).option("recursiveFileLookup", True).json(path)
    return docs.withColumn("file_path", F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))))


def read_landed_charts(spark: SparkSession, path: str) -> DataFrame:
    """Chart documents as they land, one JSON object in each ``<source>/<yyyy-MM-dd>/<region>.json``.

    The result has the shape of the stored raw charts, for ``flatten_charts``. Tracks that carry no position take
    their place in the array.
    """
    fields = [T.StructField("tracks", T.ArrayType(STORED_TRACK)) if f.name == "tracks" else f for f in S.RAW_CHART.fields]
    docs = _read_landed(spark, path, T.StructType(fields))
    source = F.nullif(F.regexp_extract("file_path", r"([^/]+)/[^/]+/[^/]+$", 1), F.lit(""))
    placed = F.transform("tracks", lambda t, i: t.withField("position", F.coalesce(t["position"], i.cast("int"))))
    return docs.withColumns({
        "source": F.coalesce("source", source), "tracks": placed,
        "fetch_day": F.coalesce(C.path_date("file_path"), C.text_date("fetch_date"))}).drop("country", "city")


def read_landed_weather(spark: SparkSession, path: str) -> DataFrame:
    """Weather documents as they land: files that hold one JSON object or an array of them."""
    return weather_for_landing(_read_landed(spark, path, S.RAW_WEATHER))


def read_layer(spark: SparkSession, root: str, ds: Dataset, dates: Sequence[date | str] | None = None,
               source: str | None = None) -> DataFrame | None:
    """Scan a dataset (None if absent); filters on dates and source prune partitions at planning time."""
    path = ds.path(root)
    try:
        if ds is RAW_CHARTS:
            df = spark.read.schema(STORED_CHART).json(path)
        elif ds is RAW_WEATHER:
            df = spark.read.schema(STORED_WEATHER).json(path)
        else:
            df = spark.read.format(ds.fmt).load(path)
    except AnalysisException as exc:
        if never_written(exc):
            return None
        raise
    df = df.withColumn(ds.date_column, F.col(ds.date_column).cast("date"))
    if dates is not None:
        df = df.where(F.col(ds.date_column).isin([F.lit(str(d)).cast("date") for d in dates]))
    return df if source is None else df.where(F.col("source") == source)


def nest_charts(entries: DataFrame) -> DataFrame:
    """Chart entry rows to one chart document per landed file, tracks by position.

    One landed file is one document, as it was when it landed. Its rows are
    brought together once, for dropping identical copies and for nesting.
    """
    envelope = ["source", "file_path", "region", "fetch_date", "fetched_at", "country_name", "weather_mood"]
    track_fields = [f.name for f in STORED_TRACK.fields]
    rows = entries.select(*envelope, *[c for c in track_fields]).repartition(*envelope).distinct()
    docs = rows.groupBy(*envelope).agg(
        F.sort_array(F.collect_list(F.struct(*track_fields))).alias("tracks"))
    return docs.select(
        "file_path", "region", "fetch_date", "fetched_at", F.size("tracks").cast("int").alias("track_count"),
        "tracks", "country_name", "weather_mood", "source",
        F.coalesce(C.path_date("file_path"), C.text_date("fetch_date")).alias("fetch_day"))


def flatten_charts(docs: DataFrame) -> DataFrame:
    """Stored chart documents back to chart entry rows; an empty chart gives no rows."""
    rows = docs.select("source", "file_path", "region", "fetch_date", "fetched_at", "country_name",
                       "weather_mood", "fetch_day", F.posexplode("tracks").alias("pos", "t"))
    fields = [f.name for f in S.CHART_TRACK.fields]
    return rows.select(
        "source", "file_path", "region",
        F.coalesce("fetch_date", F.date_format("fetch_day", "yyyy-MM-dd")).alias("fetch_date"),
        "fetched_at", F.coalesce(F.col("t.position"), F.col("pos")).cast("int").alias("position"),
        *[F.col(f"t.{f}").alias(f) for f in fields], "country_name", "weather_mood")


def weather_for_landing(docs: DataFrame) -> DataFrame:
    """Weather documents with the partition columns of the raw layer.

    Archive and forecast documents of a day are kept apart, so that a job replaces only its own.
    """
    producer = F.when(F.col("source") == "archive", "archive").otherwise("forecast")
    return docs.withColumn("producer", producer).withColumn("fetch_day", C.text_date("fetch_date"))


def union_days(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack daily tables by column name, keeping duplicates; columns missing in one are null.

    Within one lake a single dated scan is cheaper; this is for combining
    tables from different stores or runs.
    """
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def lake_manifest(spark: SparkSession, prefix: str) -> DataFrame:
    """Every stored object under ``prefix`` with its size (file contents are not read)."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(prefix)
             .select("path", "length", "modificationTime"))
    return files.select(F.col("path"), F.col("length").alias("size"), F.col("modificationTime").alias("modified"))
