"""What regions listen to: songs that go with rain, and regions with like taste."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodcast.functions import columns as C
from moodcast.operators.graphs import connected_components, stage
from moodcast.operators.stats import false_discovery_rate


def rainy_day_songs(tracks: DataFrame, tags: DataFrame) -> DataFrame:
    """Per song, whether it charts more often when it rains: Mantel-Haenszel odds ratio over regions, with p and q.

    ``tags`` has the weather tag of each chart; charts without weather say nothing. Each region is compared only with
    itself, so a song of a wet country does not pass for a song of rainy days. Only regions that chart a song add to its
    sums, so absences are counted from the regions' totals and never listed.
    """
    observed = tags.where("source = 'spotify' AND region <> 'global' AND tag IN ('[RAIN]', '[SUN]')").select(
        "region", "fetch_date", (F.col("tag") == "[RAIN]").alias("rainy"))
    totals = observed.groupBy("region").agg(F.count_if("rainy").cast("double").alias("rain"), F.count_if(~F.col("rainy")).cast("double").alias("dry"))
    present = tracks.where("source = 'spotify' AND track_id IS NOT NULL").groupBy("region", "fetch_date", "track_id").agg(F.min("name").alias("name"))
    by_region = present.join(observed, ["region", "fetch_date"]).groupBy("region", "track_id").agg(
        F.min("name").alias("name"), F.count_if("rainy").alias("with_rain"), F.count_if(~F.col("rainy")).alias("with_dry"))
    rain, dry, a, c = (F.col(x) for x in ("rain", "dry", "with_rain", "with_dry"))
    n, charted = rain + dry, a + c
    sums = by_region.join(totals, "region").groupBy("track_id").agg(
        F.min("name").alias("name"), F.sum(a).alias("rainy_days"), F.sum(c).alias("dry_days"),
        F.sum(a * (dry - c) / n).alias("_for"), F.sum((rain - a) * c / n).alias("_against"),
        F.sum(F.when(n > 1, a - rain * charted / n)).alias("_excess"),
        F.sum(F.when(n > 1, rain * dry * charted * (n - charted) / (n * n * (n - 1)))).alias("_variance"))
    tested = sums.select("track_id", "name", "rainy_days", "dry_days", F.try_divide("_for", "_against").alias("odds_ratio"),
                         C.chi_square_p(F.try_divide(F.col("_excess") * F.col("_excess"), F.col("_variance"))).alias("p"))
    return false_discovery_rate(stage(tested, "songs-and-rain"))


def taste_similarity(tracks: DataFrame) -> DataFrame:
    """``region, other, similarity`` for both directions of every two regions that share a song not charted everywhere.

    A region's profile weighs each song by the days it charts there and by how few regions ever chart it. That second
    factor depends only on the number of regions, so products of days are added up as whole numbers for each such
    number first: results do not depend on the order of rows, and equal profiles are equally similar.
    """
    songs = tracks.where("source = 'spotify' AND track_id IS NOT NULL AND region <> 'global'")
    days = stage(songs.groupBy("region", "track_id").agg(F.count_distinct("fetch_date").alias("days")), "song-days")
    regions = days.agg(F.count_distinct("region")).scalar()
    # at most one element for each region of the world
    charted = days.groupBy("track_id").agg(F.sort_array(F.collect_list(F.struct("region", "days"))).alias("by"))
    rare = charted.withColumn("spread", F.size("by")).where(F.col("spread") < regions)
    pairs = rare.select("spread", "by", F.posexplode("by").alias("at", "one")).select(
        "spread", "one", F.explode(F.slice("by", F.col("at") + 1, F.col("spread"))).alias("two"))
    products = pairs.groupBy(F.col("one.region").alias("region"), F.col("two.region").alias("other"), "spread").agg(
        F.sum(F.col("one.days") * F.col("two.days")).alias("product")).withColumn("rarity", F.log(regions / F.col("spread")))
    products = products.withColumn("term", F.col("rarity") * F.col("rarity") * F.col("product"))
    terms = F.sort_array(F.collect_list(F.struct("spread", "term")))
    dots = products.groupBy("region", "other").agg(F.aggregate(terms, F.lit(0.0), lambda total, x: total + x["term"]).alias("dot"))
    dots = stage(dots, "taste-products")  # one row for every two regions
    lengths = dots.where("region = other").select("region", F.col("dot").alias("length"))
    close = dots.where("region <> other").join(lengths, "region").join(
        lengths.select(F.col("region").alias("other"), F.col("length").alias("other_length")), "other").select(
        "region", "other", (F.col("dot") / F.sqrt(F.col("length") * F.col("other_length"))).alias("similarity"))
    return close.union(close.select("other", "region", "similarity"))


def taste_groups(tracks: DataFrame) -> DataFrame:
    """Every region with the one that listens most alike, and its group: regions connected through such matches.

    The first region code in order names a group and wins ties. A region that shares no telling song with any other is
    a group of its own without a match.
    """
    songs = tracks.where("source = 'spotify' AND track_id IS NOT NULL AND region <> 'global'")
    best = taste_similarity(tracks).groupBy("region").agg(F.min(F.struct((-F.col("similarity")).alias("order"), "other")).alias("best"))
    matches = stage(songs.select("region").distinct().join(best, "region", "left").select(
        "region", F.col("best.other").alias("closest"), (-F.col("best.order")).alias("similarity")), "taste-matches")
    groups = connected_components(matches.where("closest IS NOT NULL").select("region", "closest"))
    named = matches.join(groups.withColumnRenamed("node", "region"), "region", "left").withColumn("taste_group", F.coalesce("component", "region"))
    sizes = named.groupBy("taste_group").agg(F.count("*").alias("group_size"))
    return named.join(sizes, "taste_group").select("region", "closest", "similarity", "taste_group", "group_size")
