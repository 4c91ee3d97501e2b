"""Which fetched area each crime or stop lies nearest to, by great-circle distance.

Comparing every point with every area would grow with the product of both.
Instead the globe is divided into cells, each level finer than the one
before, and a cell keeps only the areas that can be nearest to some point in
it: with ``d`` the distance from the cell's centre to the area nearest to it
and ``r`` the cell's radius, those within ``d + 2 r`` of the centre. A finer
cell chooses among the areas of the cell around it, so the smallest cells
compare their points with the few areas close by. The result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatgrid.functions.columns import parse_number
from beatgrid.operators.crime_marts import crime_heatmap
from beatgrid.operators.merge import SILVER_CRIMES_SQL

#: Cells of the finest level per degree, and how many of them a cell of each coarser level spans.
CELLS_PER_DEGREE = 25
LEVELS = (750, 125, 25, 5, 1)
#: Allows for rounding in distances, in radians.
SLACK = 1e-9


def usable(lat: Column, lon: Column) -> Column:
    """Whether coordinates are finite and on the globe (false for nulls)."""
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180), F.lit(False))


def half_chord_squared(lat: Column, lon: Column, to_lat: Column, to_lon: Column) -> Column:
    """Grows with the great-circle distance between two points: the squared sine of half its angle."""
    a, b = F.sin(F.radians(to_lat - lat) / 2), F.sin(F.radians(to_lon - lon) / 2)
    return a * a + F.cos(F.radians(lat)) * F.cos(F.radians(to_lat)) * b * b


def _angle(half_chord: Column) -> Column:
    return 2 * F.asin(F.sqrt(F.least(half_chord, F.lit(1.0))))


def _cell(degrees: Column) -> Column:
    return F.floor(degrees * CELLS_PER_DEGREE).cast("int")


def nearest_areas(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Each distinct usable ``latitude, longitude`` of ``points`` with the ``city`` of the nearest usable area.

    Of equally near areas, the smallest city is taken. Without a usable area
    there are no rows.
    """
    points = (points.where(usable(F.col("latitude"), F.col("longitude"))).select("latitude", "longitude").distinct()
              .withColumns({"row": _cell(F.col("latitude") + 90), "column": _cell(F.col("longitude") + 180)}))
    cells = points.select("row", "column").distinct()
    areas = areas.select("city", parse_number("lat").alias("area_lat"), parse_number("lon").alias("area_lon"))
    areas = areas.where(usable(F.col("area_lat"), F.col("area_lon")))

    near = None
    for outer, span in zip((None, *LEVELS), LEVELS):
        own = cells.select(*[F.floor(F.col(c) / span).cast("int").alias(c) for c in ("row", "column")]).distinct()
        if near is None:  # the coarsest cells are few, whatever the data: every area is listed for each
            rows, columns = (range(degrees * CELLS_PER_DEGREE // span + 1) for degrees in (180, 360))
            every = F.array(*[F.struct(F.lit(r).alias("row"), F.lit(c).alias("column")) for r in rows for c in columns])
            listed = areas.select("*", F.inline(every)).join(own, ["row", "column"], "left_semi")
        else:
            around = own.select("*", *[F.floor(F.col(c) / (outer // span)).cast("int").alias(f"outer_{c}") for c in ("row", "column")])
            listed = near.withColumnsRenamed({"row": "outer_row", "column": "outer_column"}).join(around, ["outer_row", "outer_column"])
        size = span / CELLS_PER_DEGREE
        centre = half_chord_squared((F.col("row") + 0.5) * size - 90, (F.col("column") + 0.5) * size - 180,
                                    F.col("area_lat"), F.col("area_lon"))
        reach = F.min("away").over(Window.partitionBy("row", "column")) + 2 * F.radians(F.lit(size)) + SLACK
        near = (listed.withColumn("away", _angle(centre)).withColumn("reach", reach).where("away <= reach")
                .select("row", "column", "city", "area_lat", "area_lon"))

    away = half_chord_squared(F.col("latitude"), F.col("longitude"), F.col("area_lat"), F.col("area_lon"))
    return (points.join(near, ["row", "column"]).groupBy("latitude", "longitude")
            .agg(F.min(F.struct(away.alias("away"), "city"))["city"].alias("city")))


def crimes_by_city(crimes: DataFrame, areas: DataFrame) -> DataFrame:
    """Silver crimes per city, month and category.

    A crime belongs to the nearest area, however far away. Crimes without
    usable coordinates have no city and are counted under null, as are all
    crimes if no area is usable. Crimes are counted per point first, so each
    point is placed once.
    """
    counts = crime_heatmap(crimes)
    placed = counts.join(nearest_areas(counts, areas), ["latitude", "longitude"], "left")
    return placed.groupBy("city", "year", "month_num", "category").agg(F.sum("crime_density").cast("long").alias("crime_count"))


# Equivalent SQL (DuckDB dialect), used by the tests: every point is compared with every area.

NEAREST_CITY_SQL = """
SELECT latitude, longitude, arg_min(city, (away, city)) AS city
FROM (SELECT p.latitude, p.longitude, a.city,
        pow(sin(radians(a.lat - p.latitude) / 2), 2)
          + cos(radians(p.latitude)) * cos(radians(a.lat)) * pow(sin(radians(a.lon - p.longitude) / 2), 2) AS away
      FROM (SELECT DISTINCT latitude, longitude FROM ({points})
            WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180) p,
           (SELECT city, TRY_CAST(lat AS DOUBLE) AS lat, TRY_CAST(lon AS DOUBLE) AS lon FROM areas) a
      WHERE a.lat BETWEEN -90 AND 90 AND a.lon BETWEEN -180 AND 180)
GROUP BY ALL
"""

CRIMES_BY_CITY_SQL = f"""
WITH crimes AS ({SILVER_CRIMES_SQL}), places AS ({NEAREST_CITY_SQL.format(points="SELECT * FROM crimes")})
SELECT p.city, c.year, c.month_num, c.category, count(*) AS crime_count
FROM crimes c LEFT JOIN places p ON c.latitude = p.latitude AND c.longitude = p.longitude
GROUP BY ALL
"""
