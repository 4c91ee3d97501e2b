"""Hot-spot zones: neighbouring places with many crimes close by, joined into one zone each."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatgrid.operators.links import classes_of_links
from beatgrid.operators.merge import SILVER_CRIMES_SQL
from beatgrid.operators.places import half_chord_squared, usable
from beatgrid.sources.tables import stored

EARTH_METRES = 6_371_000
RADIUS_METRES = 250
MIN_CRIMES = 300


def _cell(metres: float) -> list[Column]:
    """Cube of space, ``metres`` wide, that holds a point of the globe; cubes know no date line and no poles."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    places = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(p * (EARTH_METRES / metres)).cast("int") for p in places]


def _neighbours(points: DataFrame, metres: float) -> DataFrame:
    """Pairs (point, other, crimes of the other) at most ``metres`` apart, each point with itself included.

    Every point is sent to the cubes around its own and compared with the
    points there, so the work grows with the pairs that lie close together.
    """
    names = ["x", "y", "z"]
    cubes = points.withColumns(dict(zip(names, _cell(metres * (1 + 1e-6)))))  # wider, to allow for rounding
    around = cubes.select(F.col("point").alias("other"), F.col("crimes").alias("near_crimes"), F.col("latitude").alias("to_lat"),
                          F.col("longitude").alias("to_lon"), *names)
    for name in names:
        around = around.withColumn(name, F.explode(F.array(*[F.col(name) + step for step in (-1, 0, 1)])))
    apart = half_chord_squared(F.col("latitude"), F.col("longitude"), F.col("to_lat"), F.col("to_lon"))
    return (cubes.join(around, names).where(apart <= math.sin(metres / EARTH_METRES / 2) ** 2)
            .select("point", "other", "near_crimes"))


def crime_hot_spots(crimes: DataFrame, metres: float = RADIUS_METRES, min_crimes: int = MIN_CRIMES) -> DataFrame:
    """One row per zone of busy points: its peak, size, commonest category and bounds.

    A point is a distinct pair of usable coordinates. It is busy if at least
    ``min_crimes`` crimes lie at most ``metres`` from it, and busy points at
    most that far apart share a zone, as do those joined by a chain of such
    steps. Crimes are counted per point first, so a busy street costs as much
    as a quiet one. Of equally busy points the one with the smallest latitude,
    then longitude is the peak; of equally common categories the smallest.
    """
    counts = stored(crimes.where(usable(F.col("latitude"), F.col("longitude")))
                    .groupBy("latitude", "longitude", "category").agg(F.count(F.lit(1)).alias("crimes")), "hot_spots")
    # Stored before use: the points must keep their numbers in every step.
    points = stored(counts.groupBy("latitude", "longitude").agg(F.sum("crimes").alias("crimes"))
                    .withColumn("point", F.monotonically_increasing_id()), "hot_spots")
    busy = (_neighbours(points, metres).groupBy("point").agg(F.sum("near_crimes").alias("around"))
            .where(F.col("around") >= min_crimes).select("point"))
    busy = stored(points.join(busy, "point"), "hot_spots")
    links = _neighbours(busy, metres).where("other < point").select(F.col("point").alias("id"), F.col("other").alias("leader"))
    zones = classes_of_links(links).select(F.col("id").alias("point"), "class_id")
    placed = stored(busy.join(zones, "point", "left").withColumn("zone", F.coalesce("class_id", "point")), "hot_spots")

    categories = (counts.join(placed.select("latitude", "longitude", "zone"), ["latitude", "longitude"])
                  .groupBy("zone", "category").agg(F.sum("crimes").alias("n"))
                  .groupBy("zone").agg(F.min(F.struct(-F.col("n"), "category"))["category"].alias("top_category")))
    peak = F.min(F.struct((-F.col("crimes")).alias("order"), "latitude", "longitude"))
    return (placed.groupBy("zone").agg(
        peak.alias("peak"), F.count(F.lit(1)).alias("point_count"), F.sum("crimes").alias("crime_count"),
        F.min("latitude").alias("south"), F.max("latitude").alias("north"),
        F.min("longitude").alias("west"), F.max("longitude").alias("east"))
        .join(categories, "zone")
        .select(F.col("peak.latitude").alias("peak_latitude"), F.col("peak.longitude").alias("peak_longitude"),
                "point_count", "crime_count", "top_category", "south", "north", "west", "east"))


# Equivalent SQL (DuckDB dialect), used by the tests: all points are compared, and zones are all that can be reached.

HOT_SPOTS_SQL = """
WITH RECURSIVE crimes AS ({crimes}),
points AS (SELECT latitude, longitude, count(*) AS n FROM crimes
           WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY ALL),
near AS (
  SELECT p.latitude AS a, p.longitude AS b, q.latitude AS c, q.longitude AS d, q.n
  FROM points p, points q
  WHERE pow(sin(radians(q.latitude - p.latitude) / 2), 2) + cos(radians(p.latitude)) * cos(radians(q.latitude))
        * pow(sin(radians(q.longitude - p.longitude) / 2), 2) <= pow(sin({metres} / 6371000.0 / 2), 2)),
busy AS (SELECT a, b FROM near GROUP BY ALL HAVING sum(n) >= {min_crimes}),
links AS (SELECT a, b, c, d FROM near SEMI JOIN busy USING (a, b) SEMI JOIN (SELECT a AS c, b AS d FROM busy) USING (c, d)),
reached AS (
  SELECT a, b, a AS c, b AS d FROM busy
  UNION SELECT r.a, r.b, l.c, l.d FROM reached r JOIN links l ON r.c = l.a AND r.d = l.b),
zones AS (SELECT a AS latitude, b AS longitude, min((c, d)) AS zone FROM reached GROUP BY ALL),
tops AS (SELECT zone, arg_min(category, (-n, category)) AS top_category
         FROM (SELECT zone, category, count(*) AS n FROM crimes JOIN zones USING (latitude, longitude) GROUP BY ALL) GROUP BY ALL)
SELECT arg_min(latitude, (-n, latitude, longitude)), arg_min(longitude, (-n, latitude, longitude)), count(*), sum(n)::BIGINT,
       any_value(top_category), min(latitude), max(latitude), min(longitude), max(longitude)
FROM points JOIN zones USING (latitude, longitude) JOIN tops USING (zone) GROUP BY zone
"""

CRIME_HOT_SPOTS_SQL = HOT_SPOTS_SQL.format(crimes=SILVER_CRIMES_SQL, metres=RADIUS_METRES, min_crimes=MIN_CRIMES)
