"""Search documents, bulk files, serving upserts and bulk-response reports."""

import json

import pandas as pd
from pyspark.sql import functions as F

from moodcast.operators import serving as ops
from moodcast.plans import combined, serving
from tests.helpers import assert_frames_match


def test_bulk_pairs_stay_adjacent_and_omit_nulls(spark, sf001, scratch_dir):
    docs = serving.index_daily_documents(spark, sf001, "2026-03-10", out_dir=scratch_dir).collect()
    assert docs
    for d in docs:
        action = json.loads(d.action)
        doc = json.loads(d.document)
        assert action == {"index": {"_index": "city_depression_index", "_id": d.doc_id}}
        assert d.doc_id == f"{doc['city']}_2026-03-10" and doc["date"] == "2026-03-10"
        assert set(doc["location"]) == {"lat", "lon"}
        assert all(v is not None for v in doc.values())
    lines = [ln for ln in spark.read.text(f"{scratch_dir}/bulk").toPandas()["value"]]
    assert len(lines) == 2 * len(docs)
    for i in range(0, len(lines), 2):
        assert json.loads(lines[i])["index"]["_id"] == json.loads(lines[i + 1])["city"] + "_2026-03-10"


def test_documents_drop_null_and_nan(spark):
    df = spark.createDataFrame([("a", "2026-05-01", float("nan"), None, 1.0, 2.0)],
                               "city string, date string, x double, y double, lat double, lon double") \
        .withColumn("date", F.col("date").cast("date"))
    doc = json.loads(ops.search_documents(df).first().document)
    assert doc == {"city": "a", "date": "2026-05-01", "lat": 1.0, "lon": 2.0, "location": {"lat": 1.0, "lon": 2.0}}


def test_reindex_one_document_per_id(spark, sf001, scratch_dir):
    out = serving.reindex_search_documents(spark, sf001, "2026-03-01", "2026-03-15", out_dir=scratch_dir)
    n = out.count()
    assert n == out.select("doc_id").distinct().count() > 0
    assert dict(out.dtypes)["depression_index"] == "float" and dict(out.dtypes)["track_count"] == "int"


def test_upsert_keeps_other_documents_and_is_idempotent(spark, sf001, scratch_dir):
    seed = serving.reindex_search_documents(spark, sf001, "2026-03-01", "2026-03-05", out_dir=f"{scratch_dir}/a")
    extra = seed.where(F.col("date") == "2026-03-01").withColumn("depression_index", F.lit(9.0).cast("float"))
    path = f"{scratch_dir}/serving"
    once = serving.publish_serving_upsert(spark, sf001, extra, "2026-03-02", "2026-03-04", serving_path=path).toPandas()
    twice = serving.publish_serving_upsert(spark, sf001, None, "2026-03-02", "2026-03-04", serving_path=path).toPandas()
    assert_frames_match(twice, once, ["doc_id"])
    kept = once[once["date"].astype(str) == "2026-03-01"]
    assert len(kept) == extra.count() and (kept["depression_index"] == 9.0).all()
    assert once["doc_id"].is_unique


def _brute_bulk_summary(root: str) -> pd.DataFrame:
    df = pd.read_parquet(f"{root}/bulk_responses.parquet")
    rows = []
    for bid, body in zip(df["batch_id"], df["body"]):
        try:
            doc = json.loads(body)
        except ValueError:
            rows.append({"batch_id": bid, "parsed": False, "items": None, "failures": None, "errors": []})
            continue
        items = doc["items"]
        errs = [json.dumps(it["index"]["error"]) for it in items if "error" in it["index"]]
        rows.append({"batch_id": bid, "parsed": True, "items": len(items), "failures": len(errs), "errors": errs[:3]})
    return pd.DataFrame(rows)


def test_bulk_result_summary_matches_python(spark, sf001):
    got = serving.bulk_result_summary(spark, sf001).toPandas()
    got["errors"] = got["errors"].map(lambda es: [json.dumps(json.loads(e)) for e in es])
    assert_frames_match(got, _brute_bulk_summary(sf001), ["batch_id"])


def test_failed_documents_match_python(spark, sf001, scratch_dir):
    df = pd.read_parquet(f"{sf001}/bulk_responses.parquet").sort_values(["sent_at", "batch_id"])
    last = {}
    for bid, sent, body in zip(df["batch_id"], df["sent_at"], df["body"]):
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        for it in doc["items"]:
            last[it["index"]["_id"]] = (it["index"], bid, sent)
    rows = [{"doc_id": k, "status": v[0]["status"], "error_type": v[0]["error"]["type"], "last_batch_id": v[1],
             "last_sent_at": pd.Timestamp(v[2]).tz_convert(None)} for k, v in last.items() if "error" in v[0]]
    got = serving.failed_index_documents(spark, sf001, out_path=f"{scratch_dir}/resend").toPandas()
    assert_frames_match(got, pd.DataFrame(rows), ["doc_id"])


def test_search_documents_cover_whole_day(spark, sf001, scratch_dir):
    docs = serving.index_daily_documents(spark, sf001, "2026-03-12", out_dir=scratch_dir).count()
    rows = combined.city_mood_daily(spark, sf001).where(F.col("date") == "2026-03-12").count()
    assert docs == rows


def test_day_without_documents_gives_no_rows(spark, sf001, scratch_dir):
    assert serving.index_daily_documents(spark, sf001, "2030-01-01", out_dir=scratch_dir).count() == 0


def test_empty_range_reindex_and_upsert(spark, sf001, scratch_dir):
    assert serving.reindex_search_documents(spark, sf001, "2030-01-01", "2030-01-02",
                                            out_dir=f"{scratch_dir}/r").count() == 0
    assert serving.publish_serving_upsert(spark, sf001, None, "2030-01-01", "2030-01-02",
                                          serving_path=f"{scratch_dir}/s").count() == 0


def test_reindex_replaces_the_serving_table_whole(spark, sf001, scratch_dir):
    serving.reindex_search_documents(spark, sf001, "2026-03-10", "2026-03-14", out_dir=scratch_dir)
    out = serving.reindex_search_documents(spark, sf001, "2026-03-11", "2026-03-12", out_dir=scratch_dir)
    assert {str(r.date) for r in out.select("date").distinct().collect()} == {"2026-03-11", "2026-03-12"}
