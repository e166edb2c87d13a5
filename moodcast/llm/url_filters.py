"""Allow and block rules for URLs: a blocked Bloom filter in front of an exact hash join.

A rule names a host and the beginning of a path. A URL can only match a rule whose host is its own host or a parent
domain, and whose path is one of the beginnings of its own path; only numbers of names and lengths that rules have are
tried. These few combinations are its keys. Keys that the filter lets through are joined with the rules, which removes its false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodcast.llm.bloom import may_contain, sized_filter


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path of a URL; both empty for a null or one without ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.regexp_replace(url, r"(?s)^.*?://", ""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*(/[^?#]*)?", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def _key(host: Column, path: Column) -> Column:
    return F.xxhash64(host, path)


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains if the URL's path begins
    with the rule's. The longest rule wins; among equally long ones that with the longer host, then the verdict that
    sorts last (``block`` before ``allow``). URLs that no rule fits, also null and malformed ones, get ``default``.
    Repeated rules and pages change nothing but their own rows; an empty list of rules gives everything ``default``.
    """
    rules = rules.select("host", "path", "verdict").where("host is not null and path is not null").distinct()
    lengths = rules.agg(F.collect_set(F.char_length("path"))).scalar()
    name_counts = rules.agg(F.collect_set(F.size(F.split("host", r"\.")))).scalar()
    passed = sized_filter(rules.select(_key(F.col("host"), F.col("path"))))
    host, path = host_and_path(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))

    # every distinct address is looked up once, so a page that is linked a million times costs one lookup
    addresses = rows.select("host", "path").distinct().withColumn("lengths", lengths).withColumn("name_counts", name_counts)
    names = F.split("host", r"\.")
    hosts = F.transform(F.filter("name_counts", lambda n: n <= F.size(names)), lambda n: F.array_join(F.slice(names, -n, n), "."))
    starts = F.transform(F.filter("lengths", lambda n: n <= F.char_length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda p: F.struct(h.alias("host"), p.alias("path")))))
    looked_up = addresses.select("host", "path", F.explode(keys).alias("hit")).where(may_contain(*passed, _key(F.col("hit.host"), F.col("hit.path"))))

    rule = F.concat(F.col("r.host"), F.col("r.path"))
    best = looked_up.alias("u").join(rules.alias("r"), (F.col("u.hit.host") == F.col("r.host")) & (F.col("u.hit.path") == F.col("r.path"))).groupBy("u.host", "u.path").agg(
        F.max(F.struct(F.char_length(rule).alias("length"), F.char_length("r.host").alias("host_length"), F.col("r.verdict").alias("verdict"), rule.alias("rule"))).alias("best"))
    return rows.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
