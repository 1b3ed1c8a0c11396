"""The nearest destination that is better than one's own, found by narrowing a grid.

Places lie on a sphere inside a cube that is cut into 64 smaller cubes, these again, and so on. Every cube knows the best
share of travel-friendly days inside it for each month. A search starts with the largest cubes that hold a better city.
Such a cube promises one no farther than its farthest corner, so cubes whose nearest corner lies beyond the best promise
are dropped, and the few that are left are cut again. The better city may be next door or across the world: a search only
ever holds a handful of cubes, and only the smallest are compared city by city.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
#: Places that a smallest cube should hold at most, and how often cubes are cut at most (down to about 10 m).
CROWDED, MOST_CUTS = 64, 10
#: Slack for rounding when straight distances are compared (less than a centimetre).
_SLACK = 1e-9
_AXES = ("x", "y", "z")


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance on a sphere between two places given in degrees."""
    a = (F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def _cube(cuts: int) -> Column:
    """Number of the cube that holds a place after so many cuts; dropping its last cut gives the cube around it."""
    number = F.lit(0).cast("long")
    for cut in range(cuts):
        for axis in _AXES:
            steps = F.floor((F.col(axis) + 1) / 2 * 4 ** (cut + 1)).cast("long")
            number = number * 4 + F.pmod(F.least(steps, F.lit(4 ** (cut + 1) - 1)), F.lit(4))
    return number


def _cube_bounds(cuts: int) -> tuple[Column, Column]:
    """Straight distances from a place to the nearest and the farthest point of the cube ``cube``."""
    side, near, far = 2 / 4 ** cuts, F.lit(0.0), F.lit(0.0)
    for i, axis in enumerate(_AXES):
        steps = F.lit(0).cast("long")
        for cut in range(cuts):
            shift = 6 * (cuts - 1 - cut) + 2 * (2 - i)
            steps = steps * 4 + F.shiftright("cube", shift).bitwiseAND(F.lit(3))
        low = steps * side - 1.0
        gap = F.greatest(low - F.col(axis), F.col(axis) - low - side, F.lit(0.0))
        reach = F.greatest(F.abs(F.col(axis) - low), F.abs(low + side - F.col(axis)))
        near, far = near + gap * gap, far + reach * reach
    return F.sqrt(near), F.sqrt(far)


def nearest_better_destination(month_percents: DataFrame, locations: DataFrame) -> DataFrame:
    """For every (city, month), the nearest city with a strictly higher ``travel_friendly_percent`` in that month.

    Only cities that name exactly one location take part. Equal distances (to a thousandth of a millimetre) go to the
    first city in code-point order. A month's best cities give no row.
    """
    placed = locations.groupBy("city").agg(F.count("*").alias("n"), F.first("latitude").alias("latitude"),
                                           F.first("longitude").alias("longitude")).where("n = 1").drop("n")
    lat, lon = F.radians("latitude"), F.radians("longitude")
    placed = placed.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})
    cuts = _cuts_needed(placed)

    rows = month_percents.select("city", "month", "travel_friendly_percent").join(placed, "city")
    rows = rows.withColumn("leaf", _cube(cuts))
    best = {cuts: rows.groupBy("month", F.col("leaf").alias("cube")).agg(F.max("travel_friendly_percent").alias("best"))}
    for cut in range(cuts - 1, 0, -1):
        best[cut] = best[cut + 1].groupBy("month", F.shiftright("cube", 6).alias("cube")).agg(F.max("best").alias("best"))

    search = rows.drop("leaf").withColumn("around", F.lit(0).cast("long"))
    of_one = Window.partitionBy("city", "month")
    for cut in range(1, cuts + 1):
        inner = best[cut].withColumn("around", F.shiftright("cube", 6))
        near, far = _cube_bounds(cut)
        search = (search.join(inner, ["month", "around"]).where(F.col("best") > F.col("travel_friendly_percent"))
                  .withColumns({"near": near, "far": far}).withColumn("promise", F.min("far").over(of_one))
                  .where(F.col("near") <= F.col("promise") + _SLACK)
                  .drop("around", "best", "near", "far", "promise").withColumnRenamed("cube", "around"))

    others = rows.select("month", F.col("leaf").alias("around"), F.col("city").alias("alternative"),
                         F.col("latitude").alias("other_latitude"), F.col("longitude").alias("other_longitude"),
                         F.col("travel_friendly_percent").alias("alternative_percent"))
    distance = great_circle_km(*map(F.col, ("latitude", "longitude", "other_latitude", "other_longitude")))
    met = search.join(others, ["month", "around"]).where(F.col("alternative_percent") > F.col("travel_friendly_percent"))
    nearest = met.withColumn("distance_km", distance).groupBy("city", "month").agg(F.min(F.struct(
        F.round("distance_km", 9).alias("rounded"), "alternative", "distance_km",
        F.col("travel_friendly_percent").alias("city_percent"), "alternative_percent")).alias("n"))
    return nearest.select("city", "month", "n.alternative", "n.distance_km", "n.city_percent", "n.alternative_percent")


def _cuts_needed(placed: DataFrame) -> int:
    """Cuts until no cube is crowded; at least enough for about one place in each if they were spread evenly."""
    total = placed.count()
    cuts = min(MOST_CUTS, max(1, math.ceil(math.log(max(total, 1), 16))))
    while cuts < MOST_CUTS and total > CROWDED:
        if placed.groupBy(_cube(cuts).alias("cube")).count().agg(F.max("count")).first()[0] <= CROWDED:
            break
        cuts += 1
    return cuts
