"""Nearest neighbours on the globe, without comparing all points with each other.

Points lie on the unit sphere, in nested cubes: level 0 is one cube around the sphere, and each level
halves the edges.  The search has two steps.  The smallest cube around a place that holds enough points
gives a distance within which its neighbours must lie.  Then only the few cubes that this distance
reaches, at a level whose cubes are about as large, are searched.  Both steps are joins by cube, so
crowded and empty regions, and any number of points, are spread over tasks alike.

Points of one place are searched for once.  As neighbours, only the first ``n + 1`` of them by id can
count, so thousands of points at one place cost no more than a few.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.session import written

EARTH_RADIUS_M = 6_371_000
# Cubes of the last level have edges of about 190 m.
LAST_LEVEL = 16
AXES = ("x", "y", "z")


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance along the sphere between two positions in degrees, rounded to metres."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2))
    h = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return F.round(F.lit(2.0 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))).cast("bigint")


def _cube(axis: Column, level: Column) -> Column:
    """Number of the cube along one axis, from 0 to 2^level - 1."""
    count = F.pow(F.lit(2.0), level)
    return F.greatest(F.lit(0), F.least(F.floor((axis + 1) / 2 * count), count - 1)).cast("bigint")


def _packed(x: Column, y: Column, z: Column) -> Column:
    """One number for a cube of a level."""
    return (x * (1 << LAST_LEVEL) + y) * (1 << LAST_LEVEL) + z


def _with_cubes(points: DataFrame) -> DataFrame:
    """Each point once for every level, with its cube."""
    levels = points.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LAST_LEVEL))))
    return levels.withColumn("cube", _packed(*(_cube(F.col(a), F.col("level")) for a in AXES)))


def nearest(points: DataFrame, n: int) -> DataFrame:
    """(part, id, neighbour, distance_m): the ``n`` nearest other points of every point, or all if
    there are fewer.

    ``points`` has (part, id, latitude, longitude), ids being unique in a part; only points of the
    same part are neighbours.  At equal distance in metres the smaller id comes first.
    """
    wanted = n + 1  # a point finds itself too
    place = ["part", "latitude", "longitude"]
    lat, lon = F.radians("latitude"), F.radians("longitude")
    in_place = F.row_number().over(Window.partitionBy(*place).orderBy("id"))
    members = written(
        points.select(*place, "id", in_place.alias("in_place")).where(F.col("in_place") <= wanted).withColumns(
            {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}), "points")
    places = members.where("in_place = 1").select(*place, *AXES)
    cubed = _with_cubes(members).select(
        "part", "level", "cube", F.col("id").alias("neighbour"), F.col("latitude").alias("to_lat"), F.col("longitude").alias("to_lon"))
    away = distance_m(F.col("latitude"), F.col("longitude"), F.col("to_lat"), F.col("to_lon"))
    rank = F.row_number().over(Window.partitionBy(*place).orderBy("distance_m", "neighbour"))

    full = cubed.groupBy("part", "level", "cube").agg(F.count("*").alias("held")).where(F.col("held") >= wanted)
    smallest = _with_cubes(places).join(full, ["part", "level", "cube"]).groupBy(*place).agg(
        F.max_by(F.struct("level", "cube"), "level").alias("start")).select(*place, "start.*")
    reach = smallest.join(cubed, ["part", "level", "cube"]).withColumn("distance_m", away).withColumn("rank", rank).where(
        F.col("rank") <= wanted).groupBy(*place).agg(F.max("distance_m").alias("reach"))

    # The straight line through the sphere that belongs to the distance, with a metre to spare.  Parts
    # with too few points have no such distance and are searched whole.
    angle = F.least((F.col("reach") + 1) / F.lit(2.0 * EARTH_RADIUS_M), F.lit(math.pi / 2))
    line = F.coalesce(F.sin(angle), F.lit(1.0)) * 2
    level = F.greatest(F.lit(0), F.least(F.floor(-F.log2("line")), F.lit(LAST_LEVEL))).cast("int")
    searches = places.join(reach, place, "left").withColumn("line", line).withColumn("level", level)
    for axis in AXES:
        low, high = (_cube(F.col(axis) + sign * F.col("line"), F.col("level")) for sign in (-1, 1))
        searches = searches.withColumn(f"cube_{axis}", F.explode(F.sequence(low, high)))
    searches = searches.withColumn("cube", _packed(*(F.col(f"cube_{a}") for a in AXES)))
    found = searches.select(*place, "reach", "level", "cube").join(cubed, ["part", "level", "cube"]).withColumn("distance_m", away)
    near = found.where("reach IS NULL OR distance_m <= reach").withColumn("rank", rank).where(F.col("rank") <= wanted)
    lists = near.groupBy(*place).agg(F.array_sort(F.collect_list(F.struct("distance_m", "neighbour"))).alias("near"))
    others = F.slice(F.filter("near", lambda p: p.neighbour != F.col("id")), 1, n)
    return points.join(lists, place).select("part", "id", F.explode(others).alias("other")).select(
        "part", "id", "other.neighbour", "other.distance_m")
