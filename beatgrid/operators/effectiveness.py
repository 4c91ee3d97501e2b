"""Co-occurrence of stop-and-search and crime on the same street and month.

A stop pairs with a crime when street name, year and month are equal, and
``match_count`` counts (stop, crime) pairs. Joining the rows themselves
would emit every pair: a busy street-month with s stops and c crimes yields
s x c rows, and one street holding a tenth of all records makes that
quadratic in the data. Instead each side is first counted per join key and
output key, and only those counts are joined:

    match_count(o, c, u, v) = sum over (street, year, month) of
                              stops(street, year, month, o, u) x crimes(street, year, month, c, v)

That is exact. Both pre-aggregates are two-phase hash aggregates (reduced
map-side before their shuffle), and the joined rows per street-month are
bounded by the number of distinct (object, outcome) and (category, outcome)
values there, not by the number of records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatgrid.operators.merge import SILVER_CRIMES_SQL, SILVER_STOPS_SQL

JOIN_KEYS = ["street_name", "year", "month_num"]
STOP_MEASURES = ["object_of_search", "outcome"]
CRIME_MEASURES = ["category", "outcome_category"]
EFFECTIVENESS_KEYS = ["object_of_search", "category", "outcome", "outcome_category"]


def stop_join_side(stops: DataFrame, *more: str) -> DataFrame:
    """Stops with the year and month of their date, and columns in ``more``; undated stops never pair."""
    return stops.select(
        "street_name",
        F.year("date").alias("year"),
        F.month("date").alias("month_num"),
        *STOP_MEASURES,
        *more,
    ).where(F.col("year").isNotNull())


def crime_join_side(crimes: DataFrame, *more: str) -> DataFrame:
    """Crimes with their join keys, and columns in ``more``; crimes without a valid month never pair."""
    return crimes.select(*JOIN_KEYS, *CRIME_MEASURES, *more).where(F.col("year").isNotNull())


def _side_counts(side: DataFrame, measures: list[str], name: str) -> DataFrame:
    return side.groupBy(*JOIN_KEYS, *measures).agg(F.count(F.lit(1)).alias(name))


def pair_groups(stops: DataFrame, crimes: DataFrame) -> DataFrame:
    """Joined per-side counts: one row per street-month and both sides' output keys."""
    s = _side_counts(stop_join_side(stops), STOP_MEASURES, "n_stops")
    c = _side_counts(crime_join_side(crimes), CRIME_MEASURES, "n_crimes")
    joined = s.join(c, JOIN_KEYS, "inner")
    return joined.withColumn("pairs", F.col("n_stops") * F.col("n_crimes"))


def search_effectiveness(stops: DataFrame, crimes: DataFrame) -> DataFrame:
    """Stop-crime pairs per search object, crime category and both outcomes."""
    return pair_groups(stops, crimes).groupBy(*EFFECTIVENESS_KEYS).agg(
        F.sum("pairs").cast("long").alias("match_count")
    )


def search_effectiveness_by_month(stops: DataFrame, crimes: DataFrame) -> DataFrame:
    """The same pair counts kept per year and month of the pair."""
    return pair_groups(stops, crimes).groupBy("year", "month_num", *EFFECTIVENESS_KEYS).agg(
        F.sum("pairs").cast("long").alias("match_count")
    )


def effectiveness_for(mart: DataFrame, object_of_search: str = "Controlled drugs") -> DataFrame:
    """The slice of the mart for one object of search (exact match)."""
    return mart.where(F.col("object_of_search") == object_of_search).select(
        *EFFECTIVENESS_KEYS, "match_count"
    )


def stop_crime_pair_counts(stops: DataFrame, crimes: DataFrame) -> DataFrame:
    """Per street-month with both stops and crimes: counts of each and of pairs."""
    s = stop_join_side(stops).groupBy(*JOIN_KEYS).agg(F.count(F.lit(1)).alias("n_stops"))
    c = crime_join_side(crimes).groupBy(*JOIN_KEYS).agg(F.count(F.lit(1)).alias("n_crimes"))
    joined = s.join(c, JOIN_KEYS, "inner")
    return joined.select(
        *JOIN_KEYS, "n_stops", "n_crimes", (F.col("n_stops") * F.col("n_crimes")).alias("pairs")
    )


# Equivalent SQL (DuckDB dialect). It joins the rows themselves, which is the
# plain definition of a pair count, and so checks the pre-aggregated plan.

_PAIRS_SQL = f"""
SELECT s.object_of_search, c.category, s.outcome, c.outcome_category,
       c.year, c.month_num, c.street_name
FROM (SELECT street_name, CAST(year(date) AS INTEGER) AS year,
             CAST(month(date) AS INTEGER) AS month_num, object_of_search, outcome
      FROM ({SILVER_STOPS_SQL})) s
JOIN ({SILVER_CRIMES_SQL}) c
  ON s.street_name = c.street_name AND s.year = c.year AND s.month_num = c.month_num
"""

SEARCH_EFFECTIVENESS_SQL = f"""
SELECT object_of_search, category, outcome, outcome_category, count(*) AS match_count
FROM ({_PAIRS_SQL}) GROUP BY ALL
"""

SEARCH_EFFECTIVENESS_BY_MONTH_SQL = f"""
SELECT year, month_num, object_of_search, category, outcome, outcome_category,
       count(*) AS match_count
FROM ({_PAIRS_SQL}) GROUP BY ALL
"""

EFFECTIVENESS_CONTROLLED_DRUGS_SQL = f"""
SELECT * FROM ({SEARCH_EFFECTIVENESS_SQL}) WHERE object_of_search = 'Controlled drugs'
"""

STOP_CRIME_PAIR_COUNTS_SQL = f"""
SELECT s.street_name, s.year, s.month_num, s.n_stops, c.n_crimes, s.n_stops * c.n_crimes AS pairs
FROM (SELECT street_name, CAST(year(date) AS INTEGER) AS year,
             CAST(month(date) AS INTEGER) AS month_num, count(*) AS n_stops
      FROM ({SILVER_STOPS_SQL}) WHERE date IS NOT NULL GROUP BY ALL) s
JOIN (SELECT street_name, year, month_num, count(*) AS n_crimes
      FROM ({SILVER_CRIMES_SQL}) WHERE year IS NOT NULL GROUP BY ALL) c
  ON s.street_name = c.street_name AND s.year = c.year AND s.month_num = c.month_num
"""
