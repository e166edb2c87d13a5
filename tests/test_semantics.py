"""Operator semantics on small literal rows built here (all values are invented for the tests)."""

import json
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodcast.functions import schemas as S
from moodcast.operators import charts, combine, panels, serving, stats, weather


def _features(**values):
    row = {name: None for name in S.FEATURES}
    row.update(values)
    return row


ENTRY_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("file_path", T.StringType()),
    T.StructField("region", T.StringType()), T.StructField("fetch_date", T.StringType()),
    T.StructField("fetched_at", T.StringType()), T.StructField("position", T.IntegerType()),
    T.StructField("track_id", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("artists", T.ArrayType(T.StringType())), T.StructField("artist_id", T.StringType()),
    T.StructField("lastfm_listeners", T.LongType()),
    *[T.StructField(n, t) for n, t in S.FEATURE_FIELDS],
])


def entries(spark, rows):
    full = []
    for r in rows:
        base = {"source": "lastfm", "region": None, "fetch_date": None, "fetched_at": "2026-05-02T01:00:00Z",
                "track_id": "t", "name": "n", "artists": ["A"], "artist_id": "a", "lastfm_listeners": None,
                **_features()}
        base.update(r)
        full.append(base)
    return spark.createDataFrame(full, ENTRY_SCHEMA)


# --- index and category ---------------------------------------------------------

CDI_CASES = [
    (0.9, False, 10.0, 40.0, 0.106, "Happy & Sunny", "Happy & Sunny"),
    (0.7, False, 0.0, 0.0, 0.3, "Slightly Melancholic", "Slightly Melancholic"),
    (0.4, False, 0.0, 0.0, 0.6, "Slightly Melancholic", "Moderately Sad"),
    (0.1, False, 0.0, 0.0, 0.9, "Moderately Sad", "Quite Depressed"),
    (0.433, True, 95.0, 81.3, 0.8909, "Moderately Sad", "Moderately Sad"),
    (0.25, True, 50.0, 60.0, 1.095, "Quite Depressed", "Quite Depressed"),
    (0.0, True, 100.0, 100.0, 1.6, "Deeply Depressed", "Deeply Depressed"),
    (0.5, False, None, 50.0, None, None, None),
]


@pytest.mark.parametrize("valence,rainy,clouds,humidity,cdi,right,left", CDI_CASES)
def test_index_and_category(spark, valence, rainy, clouds, humidity, cdi, right, left):
    df = spark.createDataFrame([(valence, rainy, clouds, humidity)],
                               "v double, r boolean, c double, h double")
    idx = combine.depression_index(F.col("v"), F.col("r"), F.col("c"), F.col("h"))
    row = df.select(F.bround(idx, 4).alias("i"), combine.mood_category(idx).alias("right"),
                    combine.mood_category(idx, "left").alias("left")).first()
    assert (row["i"] is None) == (cdi is None)
    if cdi is not None:
        assert row["i"] == pytest.approx(cdi, abs=1e-4)
    assert row["right"] == right and row["left"] == left


def test_null_rain_flag_counts_as_dry(spark):
    df = spark.createDataFrame([(0.5, None, 50.0, 50.0)], "v double, r boolean, c double, h double")
    assert df.select(combine.depression_index(F.col("v"), F.col("r"), F.col("c"), F.col("h"))).first()[0] == \
        pytest.approx(0.5 * (1 + 0.1 + 0.05))


def test_index_monotone_in_weather(spark):
    rows = [(v / 10, r, c, h) for v in range(0, 11, 5) for r in (False, True) for c in (0.0, 50.0, 100.0)
            for h in (0.0, 100.0)]
    df = spark.createDataFrame(rows, "v double, r boolean, c double, h double")
    out = df.select("v", "r", "c", "h", combine.depression_index(F.col("v"), F.col("r"), F.col("c"),
                                                                  F.col("h")).alias("i")).collect()
    idx = {(r.v, r.r, r.c, r.h): r.i for r in out}
    for (v, r, c, h), i in idx.items():
        assert 0.0 <= i <= 1.6 + 1e-12
        if not r:
            assert idx[(v, True, c, h)] >= i
        if c < 100.0:
            assert idx[(v, r, 100.0, h)] >= i
        if h < 100.0:
            assert idx[(v, r, c, 100.0)] >= i


# --- cleaning profiles --------------------------------------------------------------

def test_cleaning_profiles(spark):
    df = entries(spark, [
        {"file_path": "raw/lastfm/2026-05-02/fr.json", "position": 0, "valence": None, "artists": ["A", "B"]},
        {"file_path": "raw/lastfm/2026-05-02/fr.json", "position": 1, "valence": -0.2, "artists": []},
        {"file_path": "raw/lastfm/2026-05-02/fr.json", "position": 2, "valence": 1.4, "lastfm_listeners": 7},
        # identical copy of the first row, landed twice
        {"file_path": "raw/lastfm/2026-05-02/fr.json", "position": 0, "valence": None, "artists": ["A", "B"]},
    ])
    p2 = {r.position: r for r in charts.format_charts(df).collect()}
    p3 = {r.position: r for r in charts.format_charts_neutral(df, "2026-05-03").collect()}
    assert len(p2) == 3 and len(charts.format_charts(df).collect()) == 3
    assert [p2[i].valence for i in range(3)] == [0.0, 0.0, 1.0]
    assert [p3[i].valence for i in range(3)] == [0.5, -0.2, 1.4]
    assert (p2[0].artists, p2[1].artists) == ("A,B", "")
    assert (p3[0].artist, p3[1].artist) == ("A", None)
    assert p2[0].listeners == 0 and p2[2].listeners == 7
    assert p2[0].region == "fr" and p2[0].fetch_date == date(2026, 5, 2)
    assert p3[0].ingestion_date == date(2026, 5, 3)


def test_path_wins_over_body(spark):
    df = entries(spark, [{"file_path": "raw/spotify/2026-05-02/de.json", "position": 0, "region": "xx",
                          "fetch_date": "2020-01-01", "source": "spotify"},
                         {"file_path": "odd/place.txt", "position": 0, "region": "it", "fetch_date": "2026-05-04",
                          "source": "spotify"}])
    rows = {r.region: r for r in charts.format_charts(df).collect()}
    assert rows["de"].fetch_date == date(2026, 5, 2)
    assert rows["it"].fetch_date == date(2026, 5, 4)
    assert rows["de"].listeners is None


# --- weather decoding ----------------------------------------------------------------

def _payload_frame(spark, rows):
    base = []
    for i, r in enumerate(rows):
        rec = {"payload_id": i, "source": "forecast", "entity": "Paris", "fetch_date": date(2026, 5, 1),
               "page": 0, "landed_at": datetime(2026, 5, 1, 3, 0), "body": ""}
        rec.update(r)
        base.append(rec)
    return spark.createDataFrame(base, "payload_id long, source string, entity string, fetch_date date, "
                                       "page int, landed_at timestamp, body string")


def _slot(dt, temp=10.0, humidity=70.0, clouds=10.0, wind=3.0, rain=None, code=800):
    s = {"dt": dt, "main": {"temp": temp, "humidity": humidity}, "clouds": {"all": clouds},
         "wind": {"speed": wind}, "weather": [{"id": code}]}
    if rain is not None:
        s["rain"] = {"3h": rain}
    return s


CITY = [("Paris", "FR", "fr", "paris", 48.85, 2.35)]


def _cities(spark):
    return spark.createDataFrame(CITY, "city string, country string, region string, chart_country string, "
                                       "lat double, lon double")


# --- joins -------------------------------------------------------------------------

WX_SCHEMA = ("city string, country string, region string, lat double, lon double, fetch_date string, "
             "fetched_at string, forecast_daily array<struct<date:string, temp_avg:double, temp_min:double, "
             "temp_max:double, humidity_avg:double, clouds_avg:double, wind_speed_avg:double, "
             "total_rain_3h:double, is_rainy:boolean>>")


def _day(d, rainy=False, clouds=50.0):
    return (d, 10.0, 5.0, 15.0, 60.0, clouds, 3.0, 0.0, rainy)


def test_join_uses_same_day_fetch_only(spark):
    docs = spark.createDataFrame([
        ("Paris", "FR", "fr", 48.0, 2.0, "2026-05-01", "2026-05-01T01:00:00Z",
         [_day("2026-05-01"), _day("2026-05-02", clouds=99.0)]),
        ("Paris", "FR", "fr", 48.0, 2.0, "2026-05-02", "2026-05-02T01:00:00Z", [_day("2026-05-02", clouds=1.0)]),
    ], WX_SCHEMA)
    ents = entries(spark, [{"file_path": "raw/lastfm/2026-05-02/fr.json", "position": 0, "valence": 0.5},
                           {"file_path": "raw/lastfm/2026-05-02/global.json", "position": 0, "valence": 0.5}])
    out = combine.combine(charts.format_charts(ents), weather.same_day_weather(docs)).collect()
    assert [(r.city, r.date, r.clouds_avg) for r in out] == [("Paris", date(2026, 5, 2), 1.0)]


def test_newest_weather_version_wins(spark):
    docs = spark.createDataFrame([
        ("Paris", "FR", "fr", 48.0, 2.0, "2026-05-01", "2026-05-01T01:00:00Z", [_day("2026-05-01", clouds=10.0)]),
        ("Paris", "FR", "fr", 48.0, 2.0, "2026-05-01", "2026-05-01T05:00:00+00:00", [_day("2026-05-01", clouds=20.0)]),
        ("Paris", "FR", "fr", 48.0, 2.0, "2026-05-01", "2026-05-01T01:00:00Z", [_day("2026-05-01", clouds=10.0)]),
    ], WX_SCHEMA)
    rows = weather.format_weather(docs).collect()
    assert [r.clouds_avg for r in rows] == [20.0]


def test_weather_tags(spark):
    keys = spark.createDataFrame([("lastfm", "a", date(2026, 5, 1)), ("lastfm", "b", date(2026, 5, 1)),
                                  ("lastfm", "c", date(2026, 5, 1))], "source string, region string, fetch_date date")
    own = spark.createDataFrame([("a", date(2026, 5, 1), True), ("a", date(2026, 5, 1), False),
                                 ("b", date(2026, 5, 1), None)], "region string, fetch_date date, is_rainy boolean")
    tags = {r.region: r.tag for r in weather.region_weather_tag(keys, own).collect()}
    assert tags == {"a": "[RAIN]", "b": "[SUN]", "c": "[NO WX]"}


# --- panels and windows ----------------------------------------------------------------

def test_other_bucket_median_from_base_rows(spark):
    rows = spark.createDataFrame([("a", 9.0), ("b", 1.0), ("b", 2.0), ("b", 3.0), ("c", 8.0)],
                                 "city string, depression_index double")
    got = {r.city: (r.value, r.rows) for r in panels.index_by_city(rows, n=1).collect()}
    assert got == {"a": (9.0, 1), "Other": (2.5, 4)}


def test_latest_by_key(spark):
    rows = spark.createDataFrame([("x", 1, "old"), ("x", 2, "new"), ("y", 1, "only")], "k string, seq int, v string")
    got = {r.k: r.v for r in serving.latest_by_key(rows, "k", [F.col("seq")]).collect()}
    assert got == {"x": "new", "y": "only"}


def test_fill_linear(spark):
    vals = [None, 1.0, None, None, 4.0, None]
    rows = spark.createDataFrame([("s", date(2026, 5, i + 1), v) for i, v in enumerate(vals)],
                                 "k string, d date, v double")
    out = [r.f for r in panels.fill_linear(rows, "k", "d", "v", "f").orderBy("d").collect()]
    assert out == [None, 1.0, 2.0, 3.0, 4.0, None]


# --- statistics -----------------------------------------------------------------------

def test_pearson_and_ols_hand_values(spark):
    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip([1, 2, 3, 4, 5], [2, 4, 5, 4, 5])],
                               "x double, depression_index double")
    r = stats.pearson(df, measures=["x"]).first()
    assert r.n == 5 and r.r == pytest.approx(0.774597, abs=1e-6) and r.p == pytest.approx(0.124027, abs=1e-6)
    fit = {row.term: row for row in stats.ols(df, features=["x"]).collect()}
    assert fit["x"].coefficient == pytest.approx(0.6) and fit["intercept"].coefficient == pytest.approx(2.2)
    assert fit["x"].r2 == pytest.approx(0.6)


def test_pearson_constant_side_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 4.0)], "x double, depression_index double")
    r = stats.pearson(df, measures=["x"]).first()
    assert r.r is None and r.p is None


def test_ols_matches_numpy_lstsq(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(40, 5))
    y = x @ np.array([0.5, -1.0, 2.0, 0.0, 0.3]) + 1.5 + rng.normal(scale=0.1, size=40)
    names = ["temp_avg", "humidity_avg", "clouds_avg", "total_rain_3h", "wind_speed_avg"]
    df = spark.createDataFrame([tuple(map(float, row)) + (float(t),) for row, t in zip(x, y)],
                               ", ".join(f"{n} double" for n in names) + ", depression_index double")
    fit = {row.term: row.coefficient for row in stats.ols(df).collect()}
    design = np.column_stack([np.ones(40), x])
    ref = np.linalg.lstsq(design, y, rcond=None)[0]
    assert fit["intercept"] == pytest.approx(ref[0], rel=1e-7)
    for n, b in zip(names, ref[1:]):
        assert fit[n] == pytest.approx(b, rel=1e-7, abs=1e-9)


def test_ols_rank_deficient_gives_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 1.0), (2.0, 4.0, 2.0), (3.0, 6.0, 2.5)], "a double, b double, "
                               "depression_index double")
    assert all(r.coefficient is None and r.r2 is None for r in stats.ols(df, features=["a", "b"]).collect())


def test_rainy_vs_dry_and_pooled_t(spark):
    rows = [(True, 0.8), (True, 0.9), (True, 1.0), (False, 0.4), (False, 0.5), (False, 0.6), (None, 5.0)]
    df = spark.createDataFrame(rows, "is_rainy boolean, depression_index double")
    m = stats.rainy_vs_dry(df)
    r = m.first()
    assert r.std_rainy == pytest.approx(0.1) and r.std_dry == pytest.approx(0.1) and r.ratio == pytest.approx(1.8)
    t = stats.pooled_ttest(m).first()
    assert t.t == pytest.approx(4.898979, abs=1e-6) and t.df == 4 and t.p == pytest.approx(0.008050, abs=1e-6)


def test_ttest_needs_two_per_group(spark):
    df = spark.createDataFrame([(True, 0.8), (False, 0.4), (False, 0.5)], "is_rainy boolean, depression_index double")
    t = stats.pooled_ttest(stats.rainy_vs_dry(df)).first()
    assert t.t is None and t.p is None


def test_city_dimension_falls_back_to_country_code(spark):
    places = spark.createDataFrame([("Paris", "FR", "fr", None, 1.0, 2.0), ("Oslo", "NO", "no", "norway", 3.0, 4.0)],
                                   "city string, country string, region string, chart_country string, "
                                   "lat double, lon double")
    got = {r.city: r.chart_country for r in weather.city_dimension(places).collect()}
    assert got == {"Paris": "fr", "Oslo": "norway"}


def test_rain_rules(spark):
    df = spark.createDataFrame([(741, 0.0), (800, 0.54), (None, None), (500, 0.5)],
                               "condition_code int, precipitation double")
    rows = df.select(weather.rain_flag("code").alias("c"), weather.rain_flag("precip").alias("p")).collect()
    assert [(r.c, r.p) for r in rows] == [(True, False), (False, True), (False, False), (True, False)]
