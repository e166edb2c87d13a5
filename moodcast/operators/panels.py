"""Dashboard panel queries over the combined city-day table.

Every panel starts from :func:`panel_rows`. "Top n plus Other" panels rank
keys by an aggregate, broadcast the n winners (a set bounded by n) back to
the base rows, relabel the rest 'Other' and aggregate the base rows again,
so that non-mergeable metrics such as the median stay exact for Other.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodcast.functions import columns as C

OTHER = "Other"


def _day(value: date | str) -> Column:
    return F.lit(str(value)).cast("date")


def in_selection(combined: DataFrame, start: date | str | None = None, end: date | str | None = None,
                 cities: Sequence[str] | None = None) -> DataFrame:
    """Rows in an optional inclusive date range and list of cities."""
    rows = combined
    if start is not None:
        rows = rows.where(F.col("date") >= _day(start))
    if end is not None:
        rows = rows.where(F.col("date") <= _day(end))
    if cities is not None:
        rows = rows.where(F.col("city").isin(list(cities)))
    return rows


def panel_rows(combined: DataFrame, start: date | str | None = None, end: date | str | None = None,
               cities: Sequence[str] | None = None) -> DataFrame:
    """Shared panel filter: CDI present, optional inclusive date range and city list."""
    return in_selection(combined.where(F.col("depression_index").isNotNull()), start, end, cities)


def top_keys(per_key: DataFrame, key: str, metric: str, n: int) -> DataFrame:
    """The n keys with the highest metric, ties by key ascending (at most n rows)."""
    return per_key.orderBy(F.desc(metric), F.asc(key)).limit(n).select(key, F.lit(True).alias("_top"))


def label_top(rows: DataFrame, top: DataFrame, key: str, label: str) -> DataFrame:
    """Label each row with its key if the key is among ``top``, else 'Other'.

    ``top`` holds at most n rows, so broadcasting it is safe at any scale.
    """
    joined = rows.join(F.broadcast(top), key, "left")
    return joined.withColumn(label, F.when(F.col("_top"), F.col(key)).otherwise(F.lit(OTHER))).drop("_top")


def _metric(name: str, column: str) -> Column:
    if name == "median":
        return F.median(column)
    if name == "mean":
        return F.avg(column)
    raise ValueError(f"unknown metric {name!r}; use 'median' or 'mean'")


def index_by_city(rows: DataFrame, n: int = 5, metric: str = "median") -> DataFrame:
    """Top n cities by median (or mean) CDI, plus Other over the remaining rows pooled."""
    rows = rows.where(F.col("city").isNotNull())
    per_city = rows.groupBy("city").agg(_metric(metric, "depression_index").alias("value"))
    labeled = label_top(rows, top_keys(per_city, "city", "value", n), "city", "label")
    return labeled.groupBy(F.col("label").alias("city")).agg(
        _metric(metric, "depression_index").alias("value"), F.count(F.lit(1)).alias("rows"))


def date_spine(rows: DataFrame, column: str = "date") -> Column:
    """Every date from the earliest to the latest value, as one array (scalar subquery)."""
    bounds = rows.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
    return bounds.select(F.sequence("lo", "hi")).scalar()


def fill_linear(series: DataFrame, key: str, order: str, value: str, out: str) -> DataFrame:
    """Bridge interior gaps of ``value`` linearly by date; ends stay null."""
    day = F.unix_date(order)
    seen = F.when(F.col(value).isNotNull(), day)
    back = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    ahead = Window.partitionBy(key).orderBy(order).rowsBetween(0, Window.unboundedFollowing)
    prev_v, prev_d = F.last(value, True).over(back), F.last(seen, True).over(back)
    next_v, next_d = F.first(value, True).over(ahead), F.first(seen, True).over(ahead)
    interp = prev_v + (next_v - prev_v) * (day - prev_d) / (next_d - prev_d)
    return series.withColumn(out, F.when(F.col(value).isNotNull(), F.col(value))
                             .when(prev_d.isNotNull() & next_d.isNotNull() & (next_d > prev_d), interp))


def index_over_time(rows: DataFrame, n: int = 10) -> DataFrame:
    """Daily mean CDI per top-n city (by mean) plus Other, every day kept, gaps bridged."""
    per_city = rows.groupBy("city").agg(F.avg("depression_index").alias("m"))
    labeled = label_top(rows, top_keys(per_city, "city", "m", n), "city", "series")
    daily = labeled.groupBy("series", "date").agg(F.avg("depression_index").alias("mean_index"))
    spine = (labeled.select("series").distinct()
             .select("series", F.explode(date_spine(rows)).alias("date")))
    full = spine.join(daily, ["series", "date"], "left")
    return fill_linear(full, "series", "date", "mean_index", "filled_index").select(
        "series", "date", "mean_index", "filled_index")


def index_extremes(rows: DataFrame) -> DataFrame:
    """Highest and lowest CDI and the row count; one row even when empty."""
    return rows.agg(F.max("depression_index").alias("highest"), F.min("depression_index").alias("lowest"),
                    F.count(F.lit(1)).alias("rows"))


def rain_vs_index(rows: DataFrame) -> DataFrame:
    """Per day from first to last: mean CDI and median rainfall; empty days kept as null."""
    daily = rows.groupBy("date").agg(F.avg("depression_index").alias("mean_index"),
                                     F.median("total_rain_3h").alias("median_rain"))
    spine = rows.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("date"))
    return spine.join(daily, "date", "left").select("date", "mean_index", "median_rain")


def mood_distribution(rows: DataFrame, n: int = 5) -> DataFrame:
    """Count and share of panel rows per mood category; beyond the top n pooled as Other."""
    per_cat = rows.groupBy("mood_category").agg(F.count(F.lit(1)).alias("rows"))
    labeled = label_top(per_cat, top_keys(per_cat, "mood_category", "rows", n), "mood_category", "label")
    total = rows.agg(F.count(F.lit(1))).scalar()
    pooled = labeled.groupBy(F.col("label").alias("mood_category")).agg(F.sum("rows").alias("rows"))
    return pooled.select("mood_category", F.col("rows").cast("long"), (F.col("rows") / total).alias("share"))


def city_summary(rows: DataFrame, n: int = 10) -> DataFrame:
    """Mean CDI, temperature and rain for the top n cities by mean CDI, plus Other."""
    per_city = rows.groupBy("city").agg(F.avg("depression_index").alias("m"))
    labeled = label_top(rows, top_keys(per_city, "city", "m", n), "city", "label")
    return labeled.groupBy(F.col("label").alias("city")).agg(
        F.avg("depression_index").alias("mean_index"), F.avg("temp_avg").alias("mean_temp"),
        F.avg("total_rain_3h").alias("mean_rain"))


def index_calendar(rows: DataFrame, dates: Sequence[date | str] | None = None) -> DataFrame:
    """Long-form city-by-date grid of mean CDI; cells without rows are null."""
    if dates is None:
        days = rows.agg(F.sort_array(F.collect_set("date"))).scalar()
    else:
        days = F.array(*[_day(d) for d in dates])
    grid = rows.select("city").distinct().select("city", F.explode(F.array_distinct(days)).alias("date"))
    cells = rows.groupBy("city", "date").agg(F.avg("depression_index").alias("mean_index"))
    return grid.join(cells, ["city", "date"], "left")


def daily_ranking(rows: DataFrame, n: int = 10) -> DataFrame:
    """Per date the n cities with the highest CDI (ties by city)."""
    order = Window.partitionBy("date").orderBy(F.desc("depression_index"), F.asc("city"))
    ranked = rows.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= n).select(
        "date", F.col("rank").cast("int"), "city", "depression_index", "avg_valence", "is_rainy",
        "clouds_avg", "mood_category")


def map_points(rows: DataFrame, bbox: tuple[float, float, float, float] | None = None,
               sigma: float = 3.0) -> DataFrame:
    """Points inside ``bbox = (lat_min, lat_max, lon_min, lon_max)`` with a [0, 1] colour.

    The scale runs from max(min, mean - sigma*std) to min(max, mean + sigma*std)
    over the points shown; one scalar subquery yields all four statistics.
    """
    lat_min, lat_max, lon_min, lon_max = bbox or (-90.0, 90.0, -180.0, 180.0)
    points = rows.where(F.col("lat").between(lat_min, lat_max) & F.col("lon").between(lon_min, lon_max))
    stats = points.agg(F.struct(
        F.min("depression_index").alias("lo"), F.max("depression_index").alias("hi"),
        F.avg("depression_index").alias("mean"),
        F.coalesce(F.stddev_pop("depression_index"), F.lit(0.0)).alias("std"))).scalar()
    lo = F.greatest(stats["lo"], stats["mean"] - F.lit(sigma) * stats["std"])
    hi = F.least(stats["hi"], stats["mean"] + F.lit(sigma) * stats["std"])
    x = F.col("depression_index")
    color = (F.when(x <= lo, F.lit(0.0)).when(x >= hi, F.lit(1.0))
             .otherwise((x - lo) / (hi - lo)))
    return points.select(C.doc_id("city", "date").alias("doc_id"), "lat", "lon", "depression_index",
                         color.alias("color"))


def weekly_city_mood(rows: DataFrame) -> DataFrame:
    """Per city and Monday-start week: days, mean CDI, share of rainy days and the most frequent mood.

    The rainy share counts days with a known rain flag only; the most
    frequent category breaks ties alphabetically.
    """
    week = F.to_date(F.date_trunc("week", "date")).alias("week_start")
    keyed = rows.select("city", week, "depression_index", "is_rainy", "mood_category")
    stats = keyed.groupBy("city", "week_start").agg(
        F.count(F.lit(1)).alias("days"), F.avg("depression_index").alias("mean_index"),
        F.avg(F.col("is_rainy").cast("double")).alias("rainy_share"))
    per_cat = keyed.where(F.col("mood_category").isNotNull()).groupBy("city", "week_start", "mood_category").agg(
        F.count(F.lit(1)).alias("n"))
    top = per_cat.groupBy("city", "week_start").agg(
        F.min_by("mood_category", F.struct((-F.col("n")).alias("neg_n"), F.col("mood_category"))).alias("c"))
    return stats.join(top, ["city", "week_start"], "left").select(
        "city", "week_start", "days", "mean_index", "rainy_share", F.col("c").alias("top_category"))


def approx_median_by_city(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per city: row count and an approximate median CDI from a mergeable quantile sketch.

    The sketch is bounded per task and merges map-side, so a city holding a
    large share of the rows never gathers its values in one place; the
    returned value's rank is within rows / accuracy of the middle.
    """
    return rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("depression_index", 0.5, accuracy).alias("median_index"))


def category_transitions(combined: DataFrame) -> DataFrame:
    """Per city, counts of day-to-day mood category changes (consecutive days only)."""
    rows = combined.where(F.col("mood_category").isNotNull())
    seq = Window.partitionBy("city").orderBy("date")
    pairs = rows.select("city", "date", F.col("mood_category").alias("to_category"),
                        F.lag("mood_category").over(seq).alias("from_category"),
                        F.lag("date").over(seq).alias("prev_date"))
    return (pairs.where(F.datediff("date", "prev_date") == 1)
            .groupBy("city", "from_category", "to_category").agg(F.count(F.lit(1)).alias("transitions")))
