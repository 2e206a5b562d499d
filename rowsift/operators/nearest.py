"""The nearest other points on the globe, by a grid that grows where points are sparse.

Points lie on the unit sphere, in cubes of a given edge. What is nearer than the edge lies
in a point's own cube or one next to it, so the search is complete once k points are that
near. Points that have fewer go on with a larger edge: in crowded places few pairs are
formed, and lonely points still find their neighbours.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsift.session import materialize

#: The first edge is 64 m on the earth; the sphere is 2 wide.
FIRST_EDGE, GROWTH, WIDTH = 1e-5, 4, 2


def nearest_on_globe(points: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest others of each distinct (latitude, longitude), or all if there are fewer.

    Returns latitude, longitude, near_latitude and near_longitude. The earth is a sphere;
    distances that differ by less than a millimetre are equal, and then the smaller latitude
    comes first, then the smaller longitude.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    at = F.array(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    all_points = materialize(points.select("latitude", "longitude").distinct().withColumn("at", at))
    others = all_points.withColumnsRenamed({"latitude": "near_latitude", "longitude": "near_longitude", "at": "near_at"})
    distance = F.round(F.sqrt(F.expr("aggregate(zip_with(at, near_at, (a, b) -> (a - b) * (a - b)), 0D, (s, d) -> s + d)")), 10)
    order = Window.partitionBy("latitude", "longitude").orderBy("distance", "near_latitude", "near_longitude")

    waiting, found, edge = all_points, [], FIRST_EDGE
    while True:
        cell, near_cell = (F.expr(f"transform({c}, x -> cast(floor(x / {edge}D) as long))") for c in ("at", "near_at"))
        steps = "sequence(-1L, 1L)"
        around = F.expr(f"flatten(flatten(transform({steps}, x -> transform({steps}, y -> transform({steps}, z -> "
                        "array(cell[0] + x, cell[1] + y, cell[2] + z))))))")
        pairs = waiting.withColumn("cell", cell).withColumn("cell", F.explode(around)) \
            .join(others.withColumn("cell", near_cell), "cell") \
            .filter("latitude != near_latitude or longitude != near_longitude").withColumn("distance", distance)
        ranked = materialize(pairs.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k)
                             .select("latitude", "longitude", "near_latitude", "near_longitude", "place", "distance"))
        if edge > WIDTH:
            found.append(ranked)
            break
        complete = ranked.filter((F.col("place") == k) & (F.col("distance") < edge)).select("latitude", "longitude")
        found.append(ranked.join(complete, ["latitude", "longitude"], "left_semi"))
        waiting = materialize(waiting.join(complete, ["latitude", "longitude"], "left_anti"))
        if waiting.isEmpty():
            break
        edge *= GROWTH
    return reduce(DataFrame.unionByName, found).select("latitude", "longitude", "near_latitude", "near_longitude")
