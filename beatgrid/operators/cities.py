"""Reports per city over silver crimes and stops, which name no city: each belongs to the area nearest to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatgrid.operators.merge import SILVER_CRIMES_SQL, SILVER_STOPS_SQL
from beatgrid.operators.places import NEAREST_CITY_SQL, nearest_areas

ARREST = "Arrest"
CITY_MONTH = ["city", "year", "month_num"]
POINT = ["latitude", "longitude"]


def _counted_by_city(rows: DataFrame, areas: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per city and ``keys`` (``n``). They are counted per point first, so each point is placed once."""
    counts = rows.groupBy(*POINT, *keys).agg(F.count(F.lit(1)).alias("n"))
    placed = counts.join(nearest_areas(counts, areas), POINT, "left")
    return placed.groupBy("city", *keys).agg(F.sum("n").cast("long").alias("n"))


def _top(counts: DataFrame, name: str) -> DataFrame:
    """The most frequent value of ``name`` per city and month; of equally frequent ones the smallest."""
    totals = counts.groupBy(*CITY_MONTH, name).agg(F.sum("n").alias("n"))
    return totals.groupBy(*CITY_MONTH).agg(F.min(F.struct(-F.col("n"), name))[name].alias(f"top_{name}"))


def city_month_report(crimes: DataFrame, stops: DataFrame, areas: DataFrame) -> DataFrame:
    """One row per city and month with crimes or stops: counts, the year before, commonest category and street, arrests.

    Crimes and stops without a month are left out; those without usable
    coordinates have the city null.
    """
    counted = _counted_by_city(crimes.where("year is not null"), areas, ["year", "month_num", "category", "street_name"])
    stopped = _counted_by_city(
        stops.where("date is not null").select(*POINT, F.year("date").alias("year"), F.month("date").alias("month_num"),
                                               F.coalesce(F.col("outcome") == ARREST, F.lit(False)).alias("arrest")),
        areas, ["year", "month_num", "arrest"])
    monthly = counted.groupBy(*CITY_MONTH).agg(F.sum("n").alias("crime_count"))
    parts = [
        monthly, monthly.select("city", (F.col("year") + 1).alias("year"), "month_num", F.col("crime_count").alias("crimes_year_before")),
        _top(counted, "category"), _top(counted, "street_name").withColumnRenamed("top_street_name", "top_street"),
        stopped.groupBy(*CITY_MONTH).agg(F.sum("n").alias("stop_count"), F.sum(F.when(F.col("arrest"), F.col("n"))).alias("arrest_count")),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    count = lambda name: F.coalesce(F.max(name), F.lit(0)).cast("long").alias(name)
    return rows.groupBy(*CITY_MONTH).agg(
        count("crime_count"), count("crimes_year_before"), F.max("top_category").alias("top_category"),
        F.max("top_street").alias("top_street"), count("stop_count"), count("arrest_count"),
    ).where("crime_count > 0 or stop_count > 0")


def search_disparity(stops: DataFrame, areas: DataFrame, ethnicity: str = "officer_ethnicity") -> DataFrame:
    """Arrests per city and ethnic group, compared with those expected for the same objects of search.

    ``expected_arrests`` is what the group's stops would have brought if each
    had ended in arrest as often as all stops of the city for its object.
    """
    arrest = F.coalesce(F.col("outcome") == ARREST, F.lit(False)).alias("arrest")
    counted = _counted_by_city(stops.select(*POINT, F.col(ethnicity).alias("ethnicity"), "object_of_search", arrest), areas,
                               ["ethnicity", "object_of_search", "arrest"])
    sums = [F.sum("n").alias("stops"), F.coalesce(F.sum(F.when(F.col("arrest"), F.col("n"))), F.lit(0)).alias("arrests")]
    groups = counted.groupBy("city", "ethnicity", "object_of_search").agg(*sums)
    objects = counted.groupBy(F.col("city").alias("_city"), F.col("object_of_search").alias("_object")).agg(
        (sums[1] / sums[0]).alias("rate"))
    same = F.col("city").eqNullSafe(F.col("_city")) & F.col("object_of_search").eqNullSafe(F.col("_object"))
    return groups.join(objects, same).groupBy("city", "ethnicity").agg(
        F.sum("stops").alias("search_count"), F.sum("arrests").alias("arrest_count"),
        F.sum(F.col("stops") * F.col("rate")).alias("expected_arrests"),
    ).withColumn("ratio", F.when(F.col("expected_arrests") > 0, F.col("arrest_count") / F.col("expected_arrests")))


# Equivalent SQL (DuckDB dialect), used by the tests.

_PLACED_SQL = f"""
crimes AS ({SILVER_CRIMES_SQL}), stops AS ({SILVER_STOPS_SQL}),
places AS ({NEAREST_CITY_SQL.format(points="SELECT latitude, longitude FROM crimes UNION ALL SELECT latitude, longitude FROM stops")}),
c AS (SELECT crimes.*, city FROM crimes LEFT JOIN places USING (latitude, longitude)),
s AS (SELECT stops.*, city FROM stops LEFT JOIN places USING (latitude, longitude))"""

CITY_MONTH_REPORT_SQL = f"""
WITH {_PLACED_SQL},
cm AS (SELECT city, year, month_num, count(*) AS n FROM c WHERE year IS NOT NULL GROUP BY ALL),
sm AS (SELECT city, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month_num, count(*) AS n,
              count(*) FILTER (outcome = '{ARREST}') AS arrests FROM s WHERE date IS NOT NULL GROUP BY ALL),
keys AS (SELECT city, year, month_num FROM cm UNION SELECT city, year, month_num FROM sm),
top AS (SELECT city, year, month_num, k, v FROM (
    SELECT city, year, month_num, 'category' AS k, category AS v, count(*) AS n FROM c GROUP BY ALL
    UNION ALL SELECT city, year, month_num, 'street', street_name, count(*) FROM c GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY city, year, month_num, k ORDER BY n DESC, v) = 1)
SELECT k.city, k.year, k.month_num, coalesce(cm.n, 0) AS crime_count, coalesce(b.n, 0) AS crimes_year_before,
       t.v AS top_category, u.v AS top_street, coalesce(sm.n, 0) AS stop_count, coalesce(sm.arrests, 0) AS arrest_count
FROM keys k
LEFT JOIN cm ON cm.city IS NOT DISTINCT FROM k.city AND cm.year = k.year AND cm.month_num = k.month_num
LEFT JOIN cm b ON b.city IS NOT DISTINCT FROM k.city AND b.year = k.year - 1 AND b.month_num = k.month_num
LEFT JOIN sm ON sm.city IS NOT DISTINCT FROM k.city AND sm.year = k.year AND sm.month_num = k.month_num
LEFT JOIN top t ON t.k = 'category' AND t.city IS NOT DISTINCT FROM k.city AND t.year = k.year AND t.month_num = k.month_num
LEFT JOIN top u ON u.k = 'street' AND u.city IS NOT DISTINCT FROM k.city AND u.year = k.year AND u.month_num = k.month_num
"""

SEARCH_DISPARITY_SQL = f"""
WITH {_PLACED_SQL},
rated AS (SELECT city, officer_ethnicity AS ethnicity, (outcome = '{ARREST}')::INT AS arrest,
                 avg((outcome = '{ARREST}')::INT) OVER (PARTITION BY city, object_of_search) AS rate FROM s)
SELECT city, ethnicity, count(*) AS search_count, sum(arrest)::BIGINT AS arrest_count, sum(rate) AS expected_arrests,
       CASE WHEN sum(rate) > 0 THEN sum(arrest) / sum(rate) END AS ratio
FROM rated GROUP BY ALL
"""
