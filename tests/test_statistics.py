"""Statistics and approximate queries on the sf0.01 tables against numpy and exact counts."""

import math

import numpy as np
import pandas as pd
import pytest

from moodcast.plans import charts, combined, dashboard
from moodcast.plans.sql import reference_sql
from tests.helpers import duckdb_result

MEASURES = ["temp_avg", "humidity_avg", "clouds_avg", "total_rain_3h", "wind_speed_avg",
            "avg_valence", "avg_energy", "avg_danceability"]


@pytest.fixture(scope="module")
def city_days(spark, sf001) -> pd.DataFrame:
    return combined.city_mood_daily(spark, sf001).toPandas()


def test_pearson_r_and_n(spark, sf001, city_days):
    got = {r.measure: r for r in dashboard.pearson_table(spark, sf001).collect()}
    assert set(got) == set(MEASURES)
    for m in MEASURES:
        pair = city_days[[m, "depression_index"]].dropna()
        assert got[m].n == len(pair)
        if len(pair) >= 3 and pair[m].std() > 0:
            assert got[m].r == pytest.approx(np.corrcoef(pair[m], pair["depression_index"])[0, 1], abs=1e-9)
            assert 0.0 <= got[m].p <= 1.0
            stars = "***" if got[m].p < 0.001 else "**" if got[m].p < 0.01 else "*" if got[m].p < 0.05 else ""
            assert got[m].stars == stars


def test_pearson_by_city_matches_numpy(spark, sf001, city_days):
    for r in dashboard.pearson_by_city(spark, sf001).collect():
        pair = city_days[city_days.city == r.city][[r.measure, "depression_index"]].dropna()
        assert r.n == len(pair)
        if len(pair) >= 3 and pair[r.measure].std() > 0 and pair["depression_index"].std() > 0:
            assert r.r == pytest.approx(np.corrcoef(pair[r.measure], pair["depression_index"])[0, 1], abs=1e-9)
        else:
            assert r.r is None and r.p is None


def test_ttest_matches_numpy(spark, sf001, city_days):
    rows = city_days.dropna(subset=["depression_index", "is_rainy"])
    a = rows[rows.is_rainy.astype(bool)]["depression_index"].to_numpy()
    b = rows[~rows.is_rainy.astype(bool)]["depression_index"].to_numpy()
    df = len(a) + len(b) - 2
    pooled = ((len(a) - 1) * a.var(ddof=1) + (len(b) - 1) * b.var(ddof=1)) / df
    t = (a.mean() - b.mean()) / math.sqrt(pooled * (1 / len(a) + 1 / len(b)))
    got = dashboard.two_sample_ttest(spark, sf001).first()
    assert got.df == df and got.t == pytest.approx(t, rel=1e-9)
    assert 0.0 <= got.p <= 1.0


def test_regression_matches_lstsq(spark, sf001, city_days):
    names = ["temp_avg", "humidity_avg", "clouds_avg", "total_rain_3h", "wind_speed_avg"]
    rows = city_days.dropna(subset=["depression_index"])
    x = rows[names].fillna(0.0).to_numpy(dtype=float)
    y = rows["depression_index"].to_numpy(dtype=float)
    design = np.column_stack([np.ones(len(y)), x])
    beta = np.linalg.lstsq(design, y, rcond=None)[0]
    resid = y - design @ beta
    r2 = 1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean()))
    got = {r.term: r for r in dashboard.weather_regression(spark, sf001).collect()}
    for term, b in zip(["intercept", *names], beta):
        assert got[term].coefficient == pytest.approx(b, rel=1e-6, abs=1e-9)
        assert got[term].r2 == pytest.approx(r2, rel=1e-9)


def test_regression_by_city_full_rank_or_null(spark, sf001, city_days):
    names = ["temp_avg", "humidity_avg", "clouds_avg", "total_rain_3h", "wind_speed_avg"]
    got = dashboard.weather_regression_by_city(spark, sf001).toPandas()
    for city, part in got.groupby("city"):
        rows = city_days[(city_days.city == city)].dropna(subset=["depression_index"])
        design = np.column_stack([np.ones(len(rows)), rows[names].fillna(0.0).to_numpy(dtype=float)])
        full = len(rows) >= 6 and np.linalg.matrix_rank(design) == 6
        if not full:
            assert part["coefficient"].isna().all()
        else:
            beta = np.linalg.lstsq(design, rows["depression_index"].to_numpy(dtype=float), rcond=None)[0]
            coef = dict(zip(part.term, part.coefficient))
            for term, b in zip(["intercept", *names], beta):
                assert coef[term] == pytest.approx(b, rel=1e-5, abs=1e-8)


def test_approx_median_rank_bound(spark, sf001, city_days):
    for r in dashboard.approx_median_index_by_city(spark, sf001).collect():
        vals = np.sort(city_days[(city_days.city == r.city)]["depression_index"].dropna().to_numpy())
        assert r.rows == len(vals)
        ranks = np.nonzero(vals == r.median_index)[0] + 1
        assert ranks.size and min(abs(ranks - len(vals) / 2)) <= max(1, 0.01 * len(vals))


def test_approx_distinct_tracks_within_bound(spark, sf001):
    exact = duckdb_result("SELECT region, count(DISTINCT track_id) AS n, count(*) AS entries FROM ("
                          + reference_sql("chart_rows") + ") WHERE source = 'spotify' AND track_id IS NOT NULL "
                          "GROUP BY region", sf001).set_index("region")
    got = charts.approx_distinct_tracks_by_region(spark, sf001).toPandas().set_index("region")
    assert set(got.index) == set(exact.index)
    for region, row in got.iterrows():
        assert abs(row.distinct_tracks - exact.loc[region, "n"]) <= 0.05 * exact.loc[region, "n"]
        assert row.entries == exact.loc[region, "entries"]


def test_map_points_colour_rules(spark, sf001):
    pts = dashboard.map_points(spark, sf001).toPandas().sort_values("depression_index")
    assert pts["doc_id"].is_unique and len(pts) > 0
    assert pts["color"].between(0, 1).all()
    assert (pts["color"].diff().dropna() >= -1e-12).all()
    assert pts["color"].iloc[0] == 0.0 and pts["color"].iloc[-1] == 1.0


def test_index_over_time_series_and_fill(spark, sf001):
    out = dashboard.index_over_time(spark, sf001, n=2).toPandas()
    days = out["date"].nunique()
    assert out.groupby("series").size().eq(days).all()
    for _, part in out.sort_values("date").groupby("series"):
        present = part["mean_index"].notna().to_numpy()
        idx = np.nonzero(present)[0]
        filled = part["filled_index"].to_numpy()
        assert np.all(np.isnan(filled[:idx[0]])) and np.all(np.isnan(filled[idx[-1] + 1:]))
        assert not np.isnan(filled[idx[0]:idx[-1] + 1]).any()


def test_city_mood_weekly_matches_pandas(spark, sf001, city_days):
    rows = city_days.dropna(subset=["depression_index"]).copy()
    rows["week_start"] = (pd.to_datetime(rows["date"]) - pd.to_timedelta(pd.to_datetime(rows["date"]).dt.weekday,
                                                                          unit="D")).dt.date
    got = dashboard.city_mood_weekly(spark, sf001).toPandas().set_index(["city", "week_start"])
    assert len(got) == rows.groupby(["city", "week_start"]).ngroups
    for (city, week), part in rows.groupby(["city", "week_start"]):
        r = got.loc[(city, week)]
        assert r.days == len(part)
        assert r.mean_index == pytest.approx(part["depression_index"].mean())
        flags = part["is_rainy"].dropna().astype(float)
        assert (r.rainy_share is None or np.isnan(r.rainy_share)) if flags.empty else \
            r.rainy_share == pytest.approx(flags.mean())
        counts = part["mood_category"].dropna().value_counts()
        best = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
        assert r.top_category == best


def test_chart_landing_delay(spark, sf001):
    from moodcast.plans import quality

    df = pd.read_parquet(f"{sf001}/chart_entries.parquet").drop_duplicates("file_path")
    df["region"] = df["file_path"].str.extract(r"([^/]+)\.json$")[0]
    day = pd.to_datetime(df["file_path"].str.extract(r"(\d{4}-\d{2}-\d{2})/[^/]+$")[0])
    ts = pd.to_datetime(df["fetched_at"], utc=True).dt.tz_localize(None)
    df["h"] = (ts - day).dt.total_seconds() / 3600
    df["late"] = ts.dt.normalize() > day
    got = quality.chart_landing_delay(spark, sf001).toPandas().set_index(["source", "region"])
    for (src, region), part in df.groupby(["source", "region"]):
        r = got.loc[(src, region)]
        assert r.charts == len(part) and r.late_charts == part["late"].sum()
        assert r.max_hours == pytest.approx(part["h"].max())
        vals = np.sort(part["h"].to_numpy())
        rank = np.searchsorted(vals, r.p50_hours, side="right")
        assert abs(rank - len(vals) / 2) <= max(1, 0.01 * len(vals)) + 1


def test_mood_weather_lag_matches_pandas(spark, sf001, city_days):
    rows = city_days.sort_values(["city", "date"]).copy()
    rows["date"] = pd.to_datetime(rows["date"])
    got = {r.measure: r for r in dashboard.mood_weather_lag(spark, sf001).collect()}
    for m in ["total_rain_3h", "clouds_avg", "humidity_avg", "is_rainy"]:
        prev = rows.groupby("city")[m].shift(1).astype(float)
        gap = rows.groupby("city")["date"].diff().dt.days
        pair = pd.DataFrame({"x": prev.where(gap == 1), "y": rows["depression_index"]}).dropna()
        r = got[f"prev_{m}"]
        assert r.n == len(pair)
        if len(pair) >= 3 and pair.x.std() > 0:
            assert r.r == pytest.approx(np.corrcoef(pair.x, pair.y)[0, 1], abs=1e-9)


def test_rainy_vs_dry_by_region_matches_numpy(spark, sf001, city_days):
    got = {r.region: r for r in dashboard.rainy_vs_dry_by_region(spark, sf001).collect()}
    rows = city_days.dropna(subset=["depression_index"])
    assert set(got) == set(rows["region"].dropna())
    for region, part in rows.groupby("region"):
        flags = part.dropna(subset=["is_rainy"])
        a = flags[flags.is_rainy.astype(bool)]["depression_index"].to_numpy()
        b = flags[~flags.is_rainy.astype(bool)]["depression_index"].to_numpy()
        r = got[region]
        assert (r.n_rainy, r.n_dry) == (len(a), len(b))
        if len(a) >= 2 and len(b) >= 2:
            df = len(a) + len(b) - 2
            pooled = ((len(a) - 1) * a.var(ddof=1) + (len(b) - 1) * b.var(ddof=1)) / df
            if pooled > 0:
                t = (a.mean() - b.mean()) / math.sqrt(pooled * (1 / len(a) + 1 / len(b)))
                assert r.t == pytest.approx(t, rel=1e-9) and 0.0 <= r.p <= 1.0
        else:
            assert r.t is None and r.p is None


def test_chart_source_agreement_matches_pandas(spark, sf001):
    df = pd.read_parquet(f"{sf001}/chart_entries.parquet").drop_duplicates(["file_path", "position"])
    df["region"] = df["file_path"].str.extract(r"([^/]+)\.json$")[0]
    df["fetch_date"] = pd.to_datetime(df["file_path"].str.extract(r"(\d{4}-\d{2}-\d{2})/[^/]+$")[0]).dt.date
    df["v"] = df["valence"].fillna(0.0).clip(0, 1)
    g = df.groupby(["region", "fetch_date", "source"])["v"].agg(["mean", "size"]).unstack("source").dropna()
    got = charts.chart_source_agreement(spark, sf001).toPandas().set_index(["region", "fetch_date"])
    assert len(got) == len(g)
    for key, row in g.iterrows():
        r = got.loc[key]
        assert r.spotify_valence == pytest.approx(row[("mean", "spotify")])
        assert r.lastfm_valence == pytest.approx(row[("mean", "lastfm")])
        assert r.valence_gap == pytest.approx(row[("mean", "spotify")] - row[("mean", "lastfm")])
        assert (r.spotify_tracks, r.lastfm_tracks) == (row[("size", "spotify")], row[("size", "lastfm")])
