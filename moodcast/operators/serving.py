"""Search documents, bulk-index lines and the keyed serving table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodcast.functions import columns as C

INDEX_NAME = "city_depression_index"

# Columns of the serving mapping and their types; lat and lon travel inside ``location``.
SERVING_TYPES = [
    ("city", "string"), ("country", "string"), ("region", "string"), ("date", "date"),
    ("temp_avg", "float"), ("humidity_avg", "float"), ("clouds_avg", "float"), ("total_rain_3h", "float"),
    ("is_rainy", "boolean"), ("avg_valence", "float"), ("track_count", "int"),
    ("depression_index", "float"), ("mood_category", "string"), ("computation_date", "date"),
]
SERVING_COLUMNS = ["doc_id", "city", "country", "region", "date", "location",
                   *[c for c, _ in SERVING_TYPES if c not in ("city", "country", "region", "date")]]


def location(lat: str = "lat", lon: str = "lon") -> Column:
    return F.struct(F.col(lat).alias("lat"), F.col(lon).alias("lon"))


def _json_value(field: T.StructField) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, T.DateType):
        return C.iso_day(c).alias(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return F.nanvl(c, F.lit(None)).alias(field.name)
    return c.alias(field.name)


def search_documents(combined: DataFrame, index: str = INDEX_NAME) -> DataFrame:
    """Combined rows to ``(doc_id, action, document)`` bulk-index pairs.

    The document holds every non-null combined column (dates as
    yyyy-MM-dd, NaN dropped like null) plus ``location``.
    """
    fields = [_json_value(f) for f in combined.schema.fields]
    doc = F.struct(*fields, location().alias("location"))
    action = F.struct(F.struct(F.lit(index).alias("_index"), F.col("doc_id").alias("_id")).alias("index"))
    return combined.withColumn("doc_id", C.doc_id("city", "date")).select(
        "doc_id", F.to_json(action).alias("action"),
        F.to_json(doc, {"ignoreNullFields": "true"}).alias("document"))


def latest_by_key(rows: DataFrame, key: str | list[str], order: list[Column]) -> DataFrame:
    """Keep the last row per key by ``order`` (a later write breaks ties when included)."""
    keys = [key] if isinstance(key, str) else key
    w = Window.partitionBy(*keys).orderBy(*[o.desc() for o in order])
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def serving_rows(combined: DataFrame, write_seq: Column | None = None) -> DataFrame:
    """Typed serving documents, one per city and date (latest computation, then latest write)."""
    keyed = combined.withColumn("doc_id", C.doc_id("city", "date"))
    order = [F.col("computation_date")] + ([write_seq] if write_seq is not None else [])
    latest = latest_by_key(keyed, "doc_id", order)
    typed = {c: F.col(c).cast(t).alias(c) for c, t in SERVING_TYPES}
    cols = [location().alias("location") if c == "location" else typed.get(c, F.col(c)) for c in SERVING_COLUMNS]
    return latest.select(*cols)


def bulk_lines(docs: DataFrame) -> DataFrame:
    """One text value per document: its action line, a newline, its document line.

    Keeping the pair in one row means a file split can never separate them.
    """
    return docs.select(F.concat_ws("\n", "action", "document").alias("value"))


def serving_bulk(serving: DataFrame, index: str = INDEX_NAME) -> DataFrame:
    """Bulk pairs for typed serving rows (document = all non-null serving fields)."""
    fields = [_json_value(f) for f in serving.schema.fields if f.name != "doc_id"]
    action = F.struct(F.struct(F.lit(index).alias("_index"), F.col("doc_id").alias("_id")).alias("index"))
    return serving.select("doc_id", F.to_json(action).alias("action"),
                          F.to_json(F.struct(*fields), {"ignoreNullFields": "true"}).alias("document"))


BULK_BODY = T.StructType([
    T.StructField("took", T.LongType()), T.StructField("errors", T.BooleanType()),
    T.StructField("items", T.ArrayType(T.StructType([T.StructField("index", T.StructType([
        T.StructField("_index", T.StringType()), T.StructField("_id", T.StringType()),
        T.StructField("status", T.IntegerType()), T.StructField("error", T.StringType()),
    ]))]))),
])


def bulk_result_summary(responses: DataFrame, sample: int = 3) -> DataFrame:
    """Per bulk response: parsed flag, items, failures and the first ``sample`` error texts."""
    from moodcast.sources.payloads import is_json_object

    ok = is_json_object(F.col("body"))
    items = F.from_json("body", BULK_BODY)["items"]
    errors = F.filter(F.transform(items, lambda it: it["index"]["error"]), lambda e: e.isNotNull())
    return responses.select(
        "batch_id", ok.alias("parsed"),
        F.when(ok & items.isNotNull(), F.size(items).cast("long")).alias("items"),
        F.when(ok & items.isNotNull(), F.size(errors).cast("long")).alias("failures"),
        F.when(ok & items.isNotNull(), F.slice(errors, 1, sample))
         .otherwise(F.array().cast("array<string>")).alias("errors"))


def bulk_items(responses: DataFrame) -> DataFrame:
    """Items of every parseable bulk response with batch, send time and item order."""
    from moodcast.sources.payloads import is_json_object

    parsed = responses.where(is_json_object(F.col("body")))
    items = parsed.select("batch_id", "sent_at",
                          F.posexplode(F.from_json("body", BULK_BODY)["items"]).alias("pos", "it"))
    return items.select("batch_id", "sent_at", "pos", F.col("it.index._id").alias("doc_id"),
                        F.col("it.index.status").alias("status"), F.col("it.index.error").alias("error"))


def failed_documents(responses: DataFrame) -> DataFrame:
    """Document ids whose latest indexing attempt failed, with status and error type."""
    items = bulk_items(responses).where(F.col("doc_id").isNotNull())
    last = items.groupBy("doc_id").agg(F.max_by(
        F.struct("status", "error", "batch_id", "sent_at"), F.struct("sent_at", "batch_id", "pos")).alias("a"))
    return last.where(F.col("a.error").isNotNull()).select(
        "doc_id", F.col("a.status").cast("int").alias("status"),
        F.get_json_object("a.error", "$.type").alias("error_type"),
        F.col("a.batch_id").alias("last_batch_id"), F.col("a.sent_at").alias("last_sent_at"))


def index_repairs(expected: DataFrame, attempts: DataFrame, index: str = INDEX_NAME) -> DataFrame:
    """Documents to index or delete so that the index holds exactly ``expected``, each with its bulk action ``line``.

    ``attempts`` are the items of :func:`bulk_items`; of each document only its latest attempt and whether any
    succeeded are kept before the two sides meet.
    """
    tried = attempts.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max_by(F.col("error").isNotNull(), F.struct("sent_at", "batch_id", "pos")).alias("failed"),
        F.bool_or(F.col("error").isNull()).alias("indexed"))
    reason = (F.when(F.col("action").isNull(), F.when(F.col("indexed"), "orphan"))
              .when(F.col("failed").isNull(), "unconfirmed").when(F.col("failed"), "failed"))
    delete = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), F.col("doc_id").alias("_id")).alias("delete")))
    return expected.join(tried, "doc_id", "full").withColumn("reason", reason).where("reason is not null").select(
        "doc_id", F.when(F.col("reason") == "orphan", "delete").otherwise("index").alias("action"), "reason", "document",
        F.coalesce("action", delete).alias("line"))
