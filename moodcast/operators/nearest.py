"""The nearest place with data, found over a grid of cells instead of by comparing all places."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodcast.operators.graphs import stage

EARTH_KM = 6371.0
#: Edges of the cells, as lengths through a sphere of radius 1: about 320 km, 1,300 km, and everything.
CELLS = (0.05, 0.2, 2.1)


def great_circle_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Distance over the surface of a sphere, by the haversine formula."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    a = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def _cell(edge: float) -> Column:
    x, y, z = F.cos(F.radians("lat")) * F.cos(F.radians("lon")), F.cos(F.radians("lat")) * F.sin(F.radians("lon")), F.sin(F.radians("lat"))
    return F.array(*(F.floor(c / edge) for c in (x, y, z)))


def nearest_places(wanted: DataFrame, offered: DataFrame, day: str = "date") -> DataFrame:
    """``city``, ``day``, ``near_city`` and ``distance_km`` for each row of ``wanted`` that has an offer on its day.

    Both have ``city``, ``day``, ``lat`` and ``lon``. A place is looked for in its own cell of a grid in space and the
    cells around it. What is found within the length of a cell's edge is the nearest; the rest look again in larger cells,
    which at last hold the whole globe. Ties go to the name that sorts first.
    """
    found, left = None, wanted
    steps = F.array(*(F.lit(i) for i in (-1, 0, 1)))
    for edge in CELLS:
        around = left.withColumn("cell", _cell(edge))
        for axis in range(3):
            around = around.withColumn(f"step{axis}", F.explode(steps))
        around = around.withColumn("cell", F.array(*(F.col("cell")[axis] + F.col(f"step{axis}") for axis in range(3))))
        offers = offered.select(F.col("city").alias("near_city"), day, F.col("lat").alias("near_lat"), F.col("lon").alias("near_lon"), _cell(edge).alias("cell"))
        km = great_circle_km(F.col("lat"), F.col("lon"), F.col("near_lat"), F.col("near_lon"))
        best = around.join(offers, [day, "cell"]).groupBy("city", day).agg(F.min(F.struct(km.alias("distance_km"), "near_city")).alias("best"))
        reach = 2 * EARTH_KM * math.asin(min(edge / 2, 1.0))
        best = stage(best.select("city", day, "best.near_city", "best.distance_km").where(F.col("distance_km") <= reach), "nearest")
        found = best if found is None else found.union(best)
        left = left.join(best, ["city", day], "left_anti")
    return found
