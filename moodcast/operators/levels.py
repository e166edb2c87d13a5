"""Periods in which a series keeps its level, by the cheapest cut into stretches around their own means, and gloomy spells."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Moods from which a day counts as gloomy.
GLOOMY = ("Moderately Sad", "Quite Depressed", "Deeply Depressed")
SCHEMA = "city string, first_date date, last_date date, days long, mean_index double, shift double"


def cheapest_cuts(values: np.ndarray, shortest: int) -> list[int]:
    """Where periods of at least ``shortest`` values start, so that the total cost is lowest.

    A period costs its squared deviations from its mean, plus ``ln(n)`` times the mean squared difference of successive
    values. Ties go to fewer periods, then to the earlier first differing cut. Takes a pass over the rest of the series
    for each value, from the last to the first.
    """
    n = len(values)
    noise = float(np.mean(np.diff(values) ** 2)) if n > 1 else 0.0
    if n < 2 * shortest or noise == 0:
        return [0]
    centred = values - values.mean()
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (centred, centred**2))
    cost, periods, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = 0.0
    same = 1e-9 * (squares[n] + noise)  # differences below this are rounding
    for start in range(n - shortest, -1, -1):
        ends = np.arange(start + shortest, n + 1)
        total = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start) + noise * math.log(n) + cost[ends]
        ends = ends[total <= total.min() + same]
        end = ends[np.argmin(periods[ends])]
        cost[start], periods[start], following[start] = total.min(), periods[end] + 1, end
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def mood_periods(scores: DataFrame, shortest: int = 7) -> DataFrame:
    """One row per city and period from ``city, date, depression_index``; days without an index are skipped.

    A city's history, one number a day, is cut in one task; cities are spread over all.
    """

    def cut(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date", ignore_index=True)
        values = days["depression_index"].to_numpy()
        starts = cheapest_cuts(values, shortest)
        ends = [*starts[1:], len(values)]
        means = [float(values[a:b].mean()) for a, b in zip(starts, ends, strict=True)]
        return pd.DataFrame({
            "city": days["city"].iloc[0], "first_date": days["date"].iloc[starts].to_numpy(), "last_date": days["date"].iloc[[e - 1 for e in ends]].to_numpy(),
            "days": [b - a for a, b in zip(starts, ends, strict=True)], "mean_index": means,
            "shift": pd.array([None, *(b - a for a, b in zip(means, means[1:], strict=False))], "Float64")})

    known = scores.select("city", "date", "depression_index").where("depression_index is not null")
    return known.groupBy("city").applyInPandas(cut, SCHEMA)


def gloomy_spells(scores: DataFrame, k: int = 3) -> DataFrame:
    """Runs of at least ``k`` consecutive gloomy dates of a city: first, ``k``-th and last date, length and highest index.

    A date without a row or a mood ends a run.
    """
    city = Window.partitionBy("city").orderBy("date")
    runs = scores.where(F.col("mood_category").isin(*GLOOMY)).withColumn("_run", F.date_sub("date", F.dense_rank().over(city)))
    spells = runs.groupBy("city", "_run").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.max("depression_index").alias("peak_index"))
    days = F.datediff("last_date", "first_date") + 1
    return spells.where(days >= k).select("city", "first_date", F.date_add("first_date", k - 1).alias("alert_date"), "last_date",
                                          days.alias("days"), "peak_index")
