"""Studies, repairs and the dashboard refresh against direct computations in pandas and numpy."""

import json
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from moodcast.operators import serving, stats
from moodcast.plans import combined, dashboard, repairs, responses, studies
from moodcast.sources import lake


def _fit(frame, features):
    """Ordinary least squares with one dummy column per region."""
    x = np.column_stack([frame[features].to_numpy(float), pd.get_dummies(frame["region"]).to_numpy(float)])
    y = frame["y"].to_numpy(float)
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    df = len(y) - x.shape[1]
    variance = np.linalg.inv(x.T @ x) * ((y - x @ beta) ** 2).sum() / df
    return beta[:len(features)], np.sqrt(np.diag(variance))[:len(features)]


def test_within_groups_ols_equals_regression_with_dummies(spark):
    rng = np.random.default_rng(7)
    frame = pd.DataFrame({"region": rng.choice(["a", "b", "c"], 60), "u": rng.normal(size=60), "v": rng.normal(size=60) + 5})
    frame["y"] = 0.3 * frame["u"] - 0.1 * frame["v"] + frame["region"].map({"a": 0, "b": 3, "c": -2}) + rng.normal(size=60)
    beta, err = _fit(frame, ["u", "v"])
    with_null = pd.concat([frame, pd.DataFrame({"region": ["d"], "u": [1.0], "v": [np.nan], "y": [1.0]})])
    got = stats.within_groups_ols(spark.createDataFrame(with_null.astype({"v": float}).replace({np.nan: None}),
                                                        "region string, u double, v double, y double"), "y", ["u", "v"], "region").collect()
    assert [r.coefficient for r in got] == pytest.approx(beta) and [r.std_error for r in got] == pytest.approx(err)
    assert {(r.n, r.groups) for r in got} == {(60, 3)} and all(0 <= r.p <= 1 for r in got)


def test_within_groups_ols_without_a_unique_fit(spark):
    rows = [("a", float(i), 2.0 * i, float(i % 3)) for i in range(9)]
    schema = "region string, u double, v double, y double"
    for data, n in ((rows, 9), ([], 0), (rows[:2], 2)):
        got = stats.within_groups_ols(spark.createDataFrame(data, schema), "y", ["u", "v"], "region").collect()
        assert [(r.measure, r.coefficient, r.std_error, r.t, r.p, r.n) for r in got] == [(m, None, None, None, None, n) for m in "uv"]
    exact = spark.createDataFrame([("a", float(i), 0.5 * i) for i in range(9)], "region string, u double, y double")
    row = stats.within_groups_ols(exact, "y", ["u"], "region").first()
    assert row.coefficient == pytest.approx(0.5) and row.std_error == 0 and row.t is None and row.p is None


def test_effect_of_weather_counts_its_observations(spark, sf001):
    rows = studies.weather_effect_on_valence(spark, sf001).collect()
    assert [r.measure for r in rows] == ["rain", "clouds", "humidity", "temp"]
    assert all(r.n > r.regions > 0 and r.t == pytest.approx(r.coefficient / r.std_error) for r in rows)


def test_restated_layer_equals_final_scores_and_stays(spark, sf001, scratch_dir):
    repairs.publish_first_results(spark, sf001, scratch_dir, "lastfm")
    assert repairs.restate_late_days(spark, sf001, lake_root=scratch_dir).count() > 0
    final = combined.combined_from_tables(spark, sf001).drop("computation_date")
    stored = lake.read_layer(spark, scratch_dir, lake.COMBINED).select(*final.columns)
    assert stored.exceptAll(final).isEmpty() and final.exceptAll(stored).isEmpty()
    served = lake.read_layer(spark, scratch_dir, lake.SERVED)
    indexed = {(r.doc_id, r.mood_category) for r in served.collect()}
    assert indexed == {(f"{r.city}_{r.date}", r.mood_category) for r in final.collect()}
    assert repairs.restate_late_days(spark, sf001, lake_root=scratch_dir).isEmpty()


def test_index_repairs(spark):
    # responses made up for the test: an error, a later success, a success without a city-day, a failure without one
    bodies = [("b1", 1, [("x_1", True), ("x_2", True), ("old_1", False), ("old_2", True)]), ("b2", 2, [("x_2", False), ("x_3", False)]),
              ("b3", 2, [("x_3", True)])]
    body = lambda items: json.dumps({"items": [{"index": {"_id": i, "status": 200, **({"error": {"type": "e"}} if bad else {})}}
                                               for i, bad in items]})
    frame = spark.createDataFrame([(b, datetime(2026, 3, day), body(items)) for b, day, items in bodies]
                                  + [("b4", datetime(2026, 3, 9), '{"items": [{"index"')], "batch_id string, sent_at timestamp, body string")
    expected = spark.createDataFrame([(f"x_{i}", f"action {i}", f"document {i}") for i in (1, 2, 3, 4)],
                                     "doc_id string, action string, document string")
    got = {r.doc_id: (r.action, r.reason, r.document) for r in serving.index_repairs(expected, serving.bulk_items(frame)).collect()}
    assert got == {"x_1": ("index", "failed", "document 1"), "x_3": ("index", "failed", "document 3"),
                   "x_4": ("index", "unconfirmed", "document 4"), "old_1": ("delete", "orphan", None)}


def test_repair_bulk_lines_keep_pairs_together(spark, sf001, scratch_dir):
    out = repairs.repair_search_index(spark, sf001, scratch_dir)
    lines = spark.read.text(f"{scratch_dir}/bulk").count()
    actions = [r.action for r in out.collect()]
    assert lines == 2 * actions.count("index") + actions.count("delete")


def test_refresh_equals_panels_under_the_same_filter(spark, sf001, scratch_dir):
    combined.city_mood_daily(spark, sf001, lake_root=scratch_dir)
    stored = lake.read_layer(spark, scratch_dir, lake.COMBINED)
    some = sorted(r.city for r in stored.select("city").distinct().collect())[:2]
    chosen = {"start": "2026-03-05", "end": "2026-03-20", "cities": some}
    out = dashboard.dashboard_refresh(spark, sf001, **chosen, lake_root=scratch_dir).toPandas()
    assert len(out) == len(out.drop_duplicates(["view", "item", "date", "metric"]))
    summary = out[out.view == "city_summary"].set_index(["item", "metric"])["value"]
    for r in dashboard.city_summary(spark, sf001, **chosen, lake_root=scratch_dir).collect():
        assert summary[r.city, "mean_index"] == pytest.approx(r.mean_index)
    dates = out["date"].dropna().astype(str)
    assert dates.min() >= "2026-03-05" and dates.max() <= "2026-03-20"
    nothing = dashboard.dashboard_refresh(spark, sf001, cities=["no such city"], lake_root=scratch_dir)
    assert nothing.where("view = 'index_extremes' and metric = 'rows'").first().value == 0


def test_later_payload_gives_the_weather_of_a_day(spark):
    measures = "temp_avg double, temp_min double, temp_max double, humidity_avg double, clouds_avg double, wind_speed_avg double, total_rain_3h double, is_rainy boolean"
    place, day, late = ("c", "C", "r", 1.0, 2.0), date(2026, 3, 1), datetime(2026, 3, 1, 9)
    values = lambda t: (t, t, t, 50.0, 50.0, 1.0, 0.0, False)
    forecast = spark.createDataFrame(
        [(*place, day, late, "p5", [(day, *values(1.0)), (date(2026, 3, 2), *values(2.0))])],
        "city string, country string, region string, lat double, lon double, fetch_date date, fetched_at timestamp, payload_id string, "
        f"forecast_daily array<struct<date: date, {measures.replace(' double', ': double').replace(' boolean', ': boolean')}>>")
    for payload, landed, winner in (("p6", late, "archive"), ("p4", late, "forecast"), ("p1", datetime(2026, 3, 2), "archive")):
        archive = spark.createDataFrame([(*place, day, landed, payload, *values(9.0))],
                                        "city string, country string, region string, lat double, lon double, date date, "
                                        f"landed_at timestamp, payload_id string, {measures}")
        got = {r.weather_date.day: r.weather_source for r in responses.newest_weather(forecast, archive).collect()}
        assert got == {1: winner, 2: "forecast"}


def test_rerun_from_responses_keeps_result_and_other_dates(spark, sf0001, scratch_dir):
    first = {tuple(r) for r in responses.city_mood_from_responses(spark, sf0001, scratch_dir).collect()}
    assert first and len({(r[0], r[3]) for r in first}) == len(first)
    assert {tuple(r) for r in responses.city_mood_from_responses(spark, sf0001, scratch_dir).collect()} == first
