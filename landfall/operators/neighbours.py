"""Nearest neighbours on a sphere, without comparing every two points.

Points are placed in space on a sphere of radius 1 and in cubes of every size from the
whole sphere down to ``LEVELS`` halvings.  In space there is no date line and no
pole.  For each place the smallest cube is taken that holds enough points: the
nearest ones then lie no further away than that cube's diagonal, so only cubes
within this distance are searched.  Sparse places thus search wide and dense places
near by, and a point is met by few searches of every size.

Points that share a place are compared as one: only as many of them as can be among
anyone's nearest are passed on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from landfall.operators.ranking import top_k_per_group

#: Halvings of the cube around the sphere; the smallest cubes are about a metre wide on Earth.
LEVELS = 24
_AXES = ("x", "y", "z")


def _haversine(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Grows with the great-circle distance, from 0 to 1."""
    half_lat, half_lon = (F.sin(F.radians(F.col(a) - F.col(b)) / 2) for a, b in ((lat, other_lat), (lon, other_lon)))
    return half_lat * half_lat + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half_lon * half_lon


def _cell(position: Column, level: Column) -> Column:
    """Index of the cube along one axis; positions are from -1 to 1."""
    cubes = F.pow(F.lit(2.0), level)
    return F.greatest(F.lit(0), F.least(F.floor((position + 1) / 2 * cubes), cubes - 1)).cast("int")


def nearest(points: DataFrame, key: str, k: int, carry: str) -> DataFrame:
    """``key`` and ``nearest``: its ``k`` nearest other points, equal distances by smaller key.

    ``points`` has unique keys, ``lat`` and ``lon`` in degrees, and a column ``carry`` that comes with
    each neighbour (a struct of ``key`` and ``carry``).  Fewer neighbours come where fewer points exist.
    """
    # One spelling for each place: longitude 180 is -180, and the poles have none.
    lon = F.when(F.abs("lat") == 90, 0.0).when(F.col("lon") == 180, -180.0).otherwise(F.col("lon")) + 0.0
    points = points.select(key, F.col(carry), F.struct((F.col("lat") + 0.0).alias("lat"), lon.alias("lon")).alias("place"))
    # Without the point itself, k others remain of the first k + 1 at a place.
    first = top_k_per_group(points, "place", [F.asc(key)], k + 1, key=key)
    places = first.groupBy("place").agg(F.collect_list(F.struct(key, carry)).alias("here")).select(
        F.col("place.lat").alias("lat"), F.col("place.lon").alias("lon"), "place", "here").withColumns({
            "x": F.cos(F.radians("lat")) * F.cos(F.radians("lon")),
            "y": F.cos(F.radians("lat")) * F.sin(F.radians("lon")), "z": F.sin(F.radians("lat"))}).checkpoint()

    level = F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level")
    cells = places.select("*", level).withColumns({f"c{a}": _cell(F.col(a), F.col("level")) for a in _AXES})
    cell = ["level", *(f"c{a}" for a in _AXES)]
    # The whole sphere counts as full however few points it holds.
    full = cells.groupBy(*cell).agg(F.sum(F.size("here")).alias("held")).where((F.col("held") > k) | (F.col("level") == 0))
    smallest = cells.join(full, cell).groupBy("place").agg(F.max("level").alias("smallest"))
    # Cubes of twice the width are searched, as fewer of them lie within the distance.
    reach = F.when(F.col("smallest") == 0, 2.0).otherwise(2 * 3 ** 0.5 / F.pow(F.lit(2.0), "smallest") * (1 + 1e-9))
    searched = places.drop("here").join(smallest, "place").withColumns({
        "reach": reach, "level": F.greatest(F.col("smallest") - 1, F.lit(0))})
    for a in _AXES:
        searched = searched.withColumn(f"c{a}", F.explode(F.sequence(
            _cell(F.col(a) - F.col("reach"), F.col("level")), _cell(F.col(a) + F.col("reach"), F.col("level")))))
    others = cells.select(*cell, F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"), "here")
    met = (searched.join(others, cell).withColumn("distance", _haversine("lat", "lon", "other_lat", "other_lon"))
           .select("place", "distance", F.inline("here")))
    order = Window.partitionBy("place").orderBy("distance", key)
    ranked = met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k + 1)
    around = ranked.groupBy("place").agg(F.array_sort(F.collect_list(F.struct("rank", key, carry))).alias("around"))
    others = F.slice(F.filter("around", lambda other: other[key] != F.col(key)), 1, k)
    return points.select(key, "place").join(around, "place").select(
        key, F.transform(others, lambda other: F.struct(other[key], other[carry])).alias("nearest"))
