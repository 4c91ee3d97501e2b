"""Gold marts over silver crimes.

Every mart is a grouped count or sum. Spark plans each one as a partial
hash aggregate before the shuffle and a final one after it, so the shuffle
carries one row per group and map task, never the crimes themselves; a
street holding a large share of all crimes costs no more than any other.
Stored marts carry no order: ordering is applied only when presenting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatgrid.functions.columns import month_number, month_year, round_grid
from beatgrid.operators.merge import SILVER_CATEGORIES_SQL, SILVER_CRIMES_SQL


def _count(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def crime_trend(crimes: DataFrame) -> DataFrame:
    """Crimes per year, month and category (``crime_count``)."""
    return _count(crimes, ["year", "month_num", "category"], "crime_count")


def crime_heatmap(crimes: DataFrame) -> DataFrame:
    """Crimes per month, exact point and category (``crime_density``)."""
    return _count(crimes, ["year", "month_num", "latitude", "longitude", "category"], "crime_density")


def heatmap_grid(heatmap: DataFrame, digits: int = 3) -> DataFrame:
    """Heatmap densities summed per ~100 m grid cell and category over all months."""
    cells = heatmap.select(
        round_grid("latitude", digits).alias("lat_round"),
        round_grid("longitude", digits).alias("lon_round"),
        "category",
        "crime_density",
    )
    return cells.groupBy("lat_round", "lon_round", "category").agg(
        F.sum("crime_density").cast("long").alias("total_crimes")
    )


def street_month_counts(crimes: DataFrame) -> DataFrame:
    """Crimes per year, month and exact street name; stored as the street-ranking mart."""
    return _count(crimes, ["year", "month_num", "street_name"], "crime_count")


def sort_street_counts(streets: DataFrame) -> DataFrame:
    """Presentation order of street-month counts: year, month, count, all descending."""
    return streets.orderBy(
        F.col("year").desc_nulls_last(),
        F.col("month_num").desc_nulls_last(),
        F.col("crime_count").desc_nulls_last(),
    )


def top_streets(streets: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` largest street-months with their rank.

    Ties go to the later year, then the later month (nulls last), then the
    smaller street name. ``orderBy().limit()`` plans as a top-k
    (``TakeOrderedAndProject``): each task keeps only its own n best rows,
    so nothing near the input size reaches one task.
    """
    order = [
        F.col("crime_count").desc(),
        F.col("year").desc_nulls_last(),
        F.col("month_num").desc_nulls_last(),
        F.col("street_name").asc_nulls_first(),
    ]
    # The window runs over the n rows left after the top-k, not over the input.
    ranked = streets.orderBy(*order).limit(n).withColumn(
        "rank", F.row_number().over(Window.orderBy(*order))
    )
    return ranked.select(
        F.col("rank").cast("int"), "year", "month_num", "street_name", "crime_count"
    )


def outcome_stats(crimes: DataFrame) -> DataFrame:
    """Crimes per category and recorded outcome (``outcome_count``)."""
    return _count(crimes, ["category", "outcome_category"], "outcome_count")


def sort_by_measure(mart: DataFrame, measure: str) -> DataFrame:
    """Presentation order of a mart: its measure, largest first."""
    return mart.orderBy(F.col(measure).desc())


def street_totals(crimes: DataFrame) -> DataFrame:
    """Crimes per exact street name over all months."""
    return _count(crimes, ["street_name"], "crime_count")


def heatmap_totals(crimes: DataFrame) -> DataFrame:
    """Crimes per exact point and category over all months."""
    return _count(crimes, ["latitude", "longitude", "category"], "crime_density")


def heatmap_points(heatmap: DataFrame) -> DataFrame:
    """Heatmap rows without their month; a point seen in k months gives k rows."""
    return heatmap.select("latitude", "longitude", "category", "crime_density")


def crime_trend_named(trend: DataFrame, categories: DataFrame) -> DataFrame:
    """The trend with each category's display name from the silver category list.

    Silver categories hold one row per url, so the left join never repeats a
    trend row. The list has a fixed size (the API's category list, about
    fifteen entries per month) and is read in full, so Spark broadcasts it.
    """
    names = categories.where(F.col("url") != "N/A").select(
        F.col("url").alias("_url"), F.col("name").alias("category_name")
    )
    joined = trend.join(names, trend["category"] == names["_url"], "left")
    return joined.select("year", "month_num", "category", "category_name", "crime_count")


def outcome_delay(crimes: DataFrame) -> DataFrame:
    """Months from a crime to its latest outcome, per category and outcome.

    Crimes are counted per delay first, so the running counts that give the
    median and the 90th percentile pass over few rows, however many crimes
    share an outcome. Both are delays that occur. Crimes without a valid
    month or outcome month are left out.
    """
    delay = (month_year("outcome_date") - F.col("year")) * 12 + month_number("outcome_date") - F.col("month_num")
    counts = (crimes.select("category", "outcome_category", delay.cast("int").alias("_delay"))
              .where("_delay is not null").groupBy("category", "outcome_category", "_delay").agg(F.count("*").alias("_n")))
    group = Window.partitionBy("category", "outcome_category")
    placed = counts.withColumn("_upto", F.sum("_n").over(group.orderBy("_delay"))).withColumn("_all", F.sum("_n").over(group))

    def reached(percent: int):
        return F.min(F.when(F.col("_upto") * 100 >= F.col("_all") * percent, F.col("_delay")))

    return placed.groupBy("category", "outcome_category").agg(
        F.sum("_n").alias("crime_count"), reached(50).alias("median_months"), reached(90).alias("p90_months"),
        F.max("_delay").alias("longest_months"))


def approx_distinct_streets(crimes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct street names per year and month (HyperLogLog++).

    Each group's sketch has a fixed size, so the shuffle carries one small
    sketch per group and map task whatever the number of streets.
    """
    return crimes.groupBy("year", "month_num").agg(
        F.approx_count_distinct("street_name", rsd).alias("distinct_streets")
    )


def approx_top_streets(crimes: DataFrame, share: float = 0.01) -> DataFrame:
    """Streets holding at least ``share`` of all silver crimes, with their counts.

    The counts per street come from a two-phase aggregate (partial counts
    per task, then a merge), which is exact and bounded by the number of
    streets; the threshold needs only the grand total, evaluated once as a
    scalar subquery.
    """
    counts = street_totals(crimes)
    total = crimes.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("crime_count") >= total * share).select("street_name", "crime_count")


# Equivalent SQL (DuckDB dialect) for the marts, used by the tests.

CRIME_TREND_SQL = f"""
SELECT year, month_num, category, count(*) AS crime_count
FROM ({SILVER_CRIMES_SQL}) GROUP BY ALL
"""

CRIME_HEATMAP_SQL = f"""
SELECT year, month_num, latitude, longitude, category, count(*) AS crime_density
FROM ({SILVER_CRIMES_SQL}) GROUP BY ALL
"""

_GRID_SQL = "CAST(round(CAST({c} AS DECIMAL(12, 6)), 3) AS DOUBLE) + 0.0"

HEATMAP_GRID_SQL = f"""
SELECT {_GRID_SQL.format(c='latitude')} AS lat_round,
       {_GRID_SQL.format(c='longitude')} AS lon_round,
       category, CAST(sum(crime_density) AS BIGINT) AS total_crimes
FROM ({CRIME_HEATMAP_SQL}) GROUP BY ALL
"""

STREET_MONTH_COUNTS_SQL = f"""
SELECT year, month_num, street_name, count(*) AS crime_count
FROM ({SILVER_CRIMES_SQL}) GROUP BY ALL
"""

TOP_STREETS_SQL = f"""
SELECT CAST(row_number() OVER (
         ORDER BY crime_count DESC, year DESC NULLS LAST, month_num DESC NULLS LAST,
                  street_name ASC NULLS FIRST) AS INTEGER) AS rank,
       year, month_num, street_name, crime_count
FROM ({STREET_MONTH_COUNTS_SQL})
QUALIFY rank <= 20
"""

OUTCOME_STATS_SQL = f"""
SELECT category, outcome_category, count(*) AS outcome_count
FROM ({SILVER_CRIMES_SQL}) GROUP BY ALL
"""

STREET_TOTALS_SQL = f"""
SELECT street_name, count(*) AS crime_count FROM ({SILVER_CRIMES_SQL}) GROUP BY ALL
"""

HEATMAP_TOTALS_SQL = f"""
SELECT latitude, longitude, category, count(*) AS crime_density
FROM ({SILVER_CRIMES_SQL}) GROUP BY ALL
"""

HEATMAP_POINTS_SQL = f"""
SELECT latitude, longitude, category, crime_density FROM ({CRIME_HEATMAP_SQL})
"""

CRIME_TREND_NAMED_SQL = f"""
SELECT t.year, t.month_num, t.category, c.name AS category_name, t.crime_count
FROM ({CRIME_TREND_SQL}) t
LEFT JOIN (SELECT url, name FROM ({SILVER_CATEGORIES_SQL}) WHERE url <> 'N/A') c
  ON t.category = c.url
"""

OUTCOME_DELAY_SQL = f"""
SELECT category, outcome_category, count(*) AS crime_count,
       quantile_disc(delay, 0.5) AS median_months, quantile_disc(delay, 0.9) AS p90_months, max(delay) AS longest_months
FROM (SELECT category, outcome_category,
             CAST((CAST(substr(outcome_date, 1, 4) AS INTEGER) - year) * 12
                  + CAST(substr(outcome_date, 6, 2) AS INTEGER) - month_num AS INTEGER) AS delay
      FROM ({SILVER_CRIMES_SQL})
      WHERE year IS NOT NULL AND regexp_full_match(outcome_date, '[0-9]{{4}}-(0[1-9]|1[0-2])'))
GROUP BY ALL
"""
