"""Distributed statistics on the combined table.

Spark computes all moments in one aggregation pass (numerically stable
co-moment updates); only the p-value and a 6x6 solve per group run
afterwards, on already-aggregated rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodcast.functions import columns as C
from moodcast.operators.ranks import ranked

PEARSON_MEASURES = ["temp_avg", "humidity_avg", "clouds_avg", "total_rain_3h", "wind_speed_avg",
                    "avg_valence", "avg_energy", "avg_danceability"]
REGRESSION_FEATURES = ["temp_avg", "humidity_avg", "clouds_avg", "total_rain_3h", "wind_speed_avg"]


def _pearson_moments(target: str, measure: str) -> Column:
    x, y = F.col(measure), F.col(target)
    both = x.isNotNull() & y.isNotNull()
    return F.struct(
        F.lit(measure).alias("measure"),
        F.count(F.when(both, F.lit(1))).alias("n"),
        F.covar_samp(x, y).alias("cov"),
        F.stddev_samp(F.when(both, x)).alias("sx"),
        F.stddev_samp(F.when(both, y)).alias("sy"),
    )


def pearson(df: DataFrame, target: str = "depression_index", measures: Sequence[str] = PEARSON_MEASURES,
            by: Sequence[str] = ()) -> DataFrame:
    """r and two-sided p of ``target`` against each measure, over complete pairs.

    r is null when n < 3 or a side is constant (never an error); p uses
    ``I_{1-r^2}((n-2)/2, 1/2)``, the t-distribution tail with n-2 df.
    """
    wide = df.groupBy(*by).agg(F.array(*[_pearson_moments(target, m) for m in measures]).alias("m"))
    long = wide.select(*by, F.explode("m").alias("m")).select(*by, "m.*")
    r_raw = F.try_divide(F.col("cov"), F.col("sx") * F.col("sy"))
    r = F.when((F.col("n") >= 3) & (F.col("sx") > 0) & (F.col("sy") > 0),
               F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r_raw)))
    with_r = long.withColumn("r", r)
    p = F.when(F.col("r").isNotNull(),
               F.when(F.abs(F.col("r")) >= 1.0, F.lit(0.0)).otherwise(
                   C.regularized_beta(F.lit(1.0) - F.col("r") * F.col("r"), (F.col("n") - 2) / 2.0, F.lit(0.5))))
    return with_r.select(*by, "measure", "n", "r", p.alias("p"))


LAGGED_MEASURES = ["total_rain_3h", "clouds_avg", "humidity_avg", "is_rainy"]


def lagged_pearson(df: DataFrame, target: str = "depression_index", measures: Sequence[str] = LAGGED_MEASURES,
                   key: str = "city", order: str = "date") -> DataFrame:
    """Pearson r and p of ``target`` against the previous day's measures within each key.

    A row pairs with the same key's row of the calendar day before; a gap
    leaves the previous-day values null, so the pair does not count.
    """
    prev = Window.partitionBy(key).orderBy(order)
    consecutive = F.datediff(F.col(order), F.lag(order).over(prev)) == 1
    lagged = df.select(target, *[F.when(consecutive, F.lag(F.col(m).cast("double")).over(prev)).alias(f"prev_{m}")
                                 for m in measures])
    return pearson(lagged, target, [f"prev_{m}" for m in measures])


def _group_moments(flag: str, value: str) -> list[Column]:
    out = []
    for name, cond in (("rainy", F.col(flag) == F.lit(True)), ("dry", F.col(flag) == F.lit(False))):
        v = F.when(cond, F.col(value))
        out += [F.count(v).alias(f"n_{name}"), F.avg(v).alias(f"mean_{name}"),
                F.var_samp(v).alias(f"var_{name}")]
    return out


def rainy_vs_dry(df: DataFrame, flag: str = "is_rainy", value: str = "depression_index",
                 by: Sequence[str] = ()) -> DataFrame:
    """Counts, means, sample deviations and the ratio of means for rainy and dry rows."""
    rows = df.where(F.col(value).isNotNull())
    m = rows.groupBy(*by).agg(*_group_moments(flag, value))
    std = {g: F.when(F.col(f"n_{g}") >= 2, F.sqrt(F.col(f"var_{g}"))) for g in ("rainy", "dry")}
    return m.select(
        *by, "n_rainy", "mean_rainy", std["rainy"].alias("std_rainy"),
        "n_dry", "mean_dry", std["dry"].alias("std_dry"),
        F.when(F.col("mean_dry") != 0, F.try_divide(F.col("mean_rainy"), F.col("mean_dry"))).alias("ratio"),
        "var_rainy", "var_dry")


def pooled_ttest(moments: DataFrame) -> DataFrame:
    """Add pooled-variance Student t, its df and two-sided p to :func:`rainy_vs_dry` output."""
    n1, n2 = F.col("n_rainy"), F.col("n_dry")
    df_ = n1 + n2 - 2
    pooled = ((n1 - 1) * F.col("var_rainy") + (n2 - 1) * F.col("var_dry")) / df_
    valid = (n1 >= 2) & (n2 >= 2) & (pooled > 0)
    t = F.when(valid, (F.col("mean_rainy") - F.col("mean_dry"))
               / F.sqrt(pooled * (F.lit(1.0) / n1 + F.lit(1.0) / n2)))
    out = moments.withColumn("df", df_.cast("long")).withColumn("t", t)
    return out.withColumn("p", F.when(F.col("t").isNotNull(), C.t_two_sided_p("t", "df")))


def _regression_moments(target: str, features: Sequence[str]) -> list[Column]:
    cols = [F.count(F.lit(1)).alias("n"), F.avg(target).alias("mean_y"), F.var_samp(target).alias("syy")]
    for i, a in enumerate(features):
        cols.append(F.avg(a).alias(f"mean_{i}"))
        cols.append(F.covar_samp(a, target).alias(f"sxy_{i}"))
        for j in range(i, len(features)):
            cols.append(F.covar_samp(a, features[j]).alias(f"sxx_{i}_{j}"))
    return cols


def _solver(keys: Sequence[str], features: Sequence[str]):
    k = len(features)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                coef = [None] * (k + 1)
                r2 = None
                n = int(rec["n"])
                sxx = np.array([[rec[f"sxx_{min(i, j)}_{max(i, j)}"] or 0.0 for j in range(k)] for i in range(k)],
                               dtype=float)
                sxy = np.array([rec[f"sxy_{i}"] or 0.0 for i in range(k)], dtype=float)
                scale = np.sqrt(np.clip(np.diag(sxx), 0.0, None))
                if n >= k + 1 and np.all(scale > 0):
                    corr = sxx / np.outer(scale, scale)
                    eig = np.linalg.eigvalsh(corr)
                    if eig.min() > 1e-10 * max(1.0, eig.max()):
                        beta = np.linalg.solve(sxx, sxy)
                        means = np.array([rec[f"mean_{i}"] for i in range(k)], dtype=float)
                        intercept = rec["mean_y"] - float(beta @ means)
                        coef = [intercept] + [float(b) for b in beta]
                        syy = rec["syy"]
                        r2 = None if not syy else float(1.0 - (syy - float(beta @ sxy)) / syy)
                for term, c in zip(["intercept", *features], coef):
                    out.append({**{key: rec[key] for key in keys}, "term": term, "coefficient": c, "r2": r2})
            yield pd.DataFrame(out, columns=[*keys, "term", "coefficient", "r2"])

    return solve


def ols(df: DataFrame, target: str = "depression_index", features: Sequence[str] = REGRESSION_FEATURES,
        by: Sequence[str] = ()) -> DataFrame:
    """Least squares with intercept; null features count as 0; one row per term (and group).

    Centered co-moments come from one distributed pass; each group's 5x5
    system is then solved from its single moment row. A rank-deficient
    design (fewer than k+1 rows, a constant or collinear feature) yields
    null coefficients and r2.
    """
    rows = df.where(F.col(target).isNotNull()).select(
        *by, target, *[F.coalesce(F.col(f), F.lit(0.0)).alias(f) for f in features])
    moments = rows.groupBy(*by).agg(*_regression_moments(target, features))
    key_types = ", ".join(f"{k} {moments.schema[k].dataType.simpleString()}" for k in by)
    schema = (key_types + ", " if key_types else "") + "term string, coefficient double, r2 double"
    return moments.mapInPandas(_solver(list(by), list(features)), schema)


def _within_solver(features: Sequence[str]):
    k = len(features)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                n, groups = int(rec["n"]), int(rec["groups"])
                coef, err = [None] * k, [None] * k
                df = n - groups - k
                if df >= 1:
                    sxx = np.array([[rec[f"sxx_{min(i, j)}_{max(i, j)}"] for j in range(k)] for i in range(k)], dtype=float)
                    sxy = np.array([rec[f"sxy_{i}"] for i in range(k)], dtype=float)
                    scale = np.sqrt(np.diag(sxx))
                    if np.all(scale > 0) and np.linalg.eigvalsh(sxx / np.outer(scale, scale)).min() > 1e-10:
                        beta = np.linalg.solve(sxx, sxy)
                        rest = rec["syy"] - float(beta @ sxy)
                        # what is left of an exact fit is rounding error
                        rest = rest if rest > 1e-13 * rec["syy"] else 0.0
                        coef = [float(b) for b in beta]
                        err = [float(e) for e in np.sqrt(np.diag(np.linalg.inv(sxx)) * rest / df)]
                out += [(f, c, e, n, groups) for f, c, e in zip(features, coef, err)]
            yield pd.DataFrame(out, columns=["measure", "coefficient", "std_error", "n", "groups"])

    return solve


def within_groups_ols(df: DataFrame, target: str, features: Sequence[str], group: str) -> DataFrame:
    """Least squares of ``target`` on ``features`` with an intercept per group: one row per feature.

    Rows with a null are left out. Only deviations from the group's means matter, and their products add up over
    groups, so one aggregated row per group is all that is combined. Without a unique fit, or without spare
    observations, coefficient, error, t and p are null; t and p are null too if the fit is exact.
    """
    rows = df.select(group, target, *features).dropna()
    pairs = {"syy": (target, target)}
    for i, a in enumerate(features):
        pairs[f"sxy_{i}"] = (a, target)
        pairs |= {f"sxx_{i}_{j}": (a, features[j]) for j in range(i, len(features))}
    per_group = rows.groupBy(group).agg(F.count(F.lit(1)).alias("n"), *[
        (F.covar_pop(a, b) * F.count(F.lit(1))).alias(name) for name, (a, b) in pairs.items()])
    total = per_group.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("groups"),
                          *[F.sum(name).alias(name) for name in pairs])
    fit = total.mapInPandas(_within_solver(list(features)),
                            "measure string, coefficient double, std_error double, n bigint, groups bigint")
    with_t = fit.withColumn("t", F.when(F.col("std_error") > 0, F.col("coefficient") / F.col("std_error")))
    return with_t.select("measure", "coefficient", "std_error", "t",
                         C.t_two_sided_p("t", F.col("n") - F.col("groups") - len(features)).alias("p"), "n", "groups")


#: Ranks that one task goes through in order; the minima of all such stretches are a small table.
STRETCH_BITS = 16


def false_discovery_rate(df: DataFrame, p: str = "p", name: str = "q") -> DataFrame:
    """``df`` with ``p`` adjusted for the number of tests (Benjamini-Hochberg) as column ``name``; null stays null.

    The adjusted value is the least of ``p * tests / place`` over this and all larger p-values. Places come from a range
    partition, and minima are carried from stretch to stretch, so no task sees the whole table.
    """
    tested = ranked(df.where(F.col(p).isNotNull()), F.desc(p), name="_rank")
    tests = tested.agg(F.count(F.lit(1))).scalar()
    placed = tested.withColumn("_raw", F.col(p) * tests / (tests - F.col("_rank") + 1)).withColumn("_stretch", F.shiftright("_rank", STRETCH_BITS))
    least = placed.groupBy("_stretch").agg(F.min("_raw").alias("_least"))
    earlier = Window.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = least.select("_stretch", F.min("_least").over(earlier).alias("_carried"))
    so_far = F.min("_raw").over(Window.partitionBy("_stretch").orderBy("_rank").rowsBetween(Window.unboundedPreceding, 0))
    adjusted = placed.withColumn("_so_far", so_far).join(carried, "_stretch")
    return adjusted.select(*df.columns, F.least("_so_far", "_carried").alias(name)).union(
        df.where(F.col(p).isNull()).withColumn(name, F.lit(None).cast("double")))
