"""Top-n-plus-Other panels on the sf0.01 tables against pandas, with n small enough to pool cities."""

import pandas as pd
import pytest

from moodcast.plans import combined, dashboard


@pytest.fixture(scope="module")
def panel(spark, sf001) -> pd.DataFrame:
    rows = combined.city_mood_daily(spark, sf001).toPandas()
    return rows[rows["depression_index"].notna()]


def _top(panel, metric, n):
    per_city = panel.groupby("city")["depression_index"].agg(metric)
    ranked = sorted(per_city.items(), key=lambda kv: (-kv[1], kv[0]))
    return [c for c, _ in ranked[:n]]


@pytest.mark.parametrize("metric", ["median", "mean"])
def test_index_by_city_pools_other_from_rows(spark, sf001, panel, metric):
    top = _top(panel, metric, 2)
    labels = panel["city"].where(panel["city"].isin(top), "Other")
    expected = panel.groupby(labels)["depression_index"].agg([metric, "size"])
    got = {r.city: r for r in dashboard.index_by_city(spark, sf001, n=2, metric=metric).collect()}
    assert set(got) == set(expected.index)
    for city, row in expected.iterrows():
        assert got[city].value == pytest.approx(row[metric]) and got[city].rows == row["size"]


def test_city_summary_pools_other(spark, sf001, panel):
    top = _top(panel, "mean", 2)
    labels = panel["city"].where(panel["city"].isin(top), "Other")
    expected = panel.groupby(labels)[["depression_index", "temp_avg", "total_rain_3h"]].mean()
    got = {r.city: r for r in dashboard.city_summary(spark, sf001, n=2).collect()}
    assert set(got) == set(expected.index)
    for city, row in expected.iterrows():
        assert got[city].mean_index == pytest.approx(row["depression_index"])
        assert got[city].mean_temp == pytest.approx(row["temp_avg"])
        assert got[city].mean_rain == pytest.approx(row["total_rain_3h"])


def test_mood_distribution_pools_other_and_shares_sum_to_one(spark, sf001, panel):
    counts = panel["mood_category"].value_counts()
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    got = {r.mood_category: r for r in dashboard.mood_distribution(spark, sf001, n=1).collect()}
    expected = {ranked[0][0]: ranked[0][1]}
    if len(ranked) > 1:
        expected["Other"] = sum(v for _, v in ranked[1:])
    assert {k: r.rows for k, r in got.items()} == expected
    assert sum(r.share for r in got.values()) == pytest.approx(1.0)


def test_index_over_time_other_series(spark, sf001, panel):
    top = _top(panel, "mean", 1)
    labels = panel["city"].where(panel["city"].isin(top), "Other")
    daily = panel.groupby([labels, "date"])["depression_index"].mean()
    got = dashboard.index_over_time(spark, sf001, n=1).toPandas()
    assert set(got["series"]) == set(labels)
    present = got[got["mean_index"].notna()].set_index(["series", "date"])["mean_index"]
    assert len(present) == len(daily)
    for key, value in daily.items():
        assert present.loc[key] == pytest.approx(value)
