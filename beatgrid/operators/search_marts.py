"""Gold marts over silver stops: search counts, shares and readable outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatgrid.functions.columns import percent_of
from beatgrid.functions.outcomes import friendly_outcome, friendly_outcome_sql
from beatgrid.operators.merge import SILVER_STOPS_SQL

SEARCH_KEYS = ["gender", "officer_ethnicity", "self_ethnicity", "object_of_search", "outcome"]


def search_counts(stops: DataFrame) -> DataFrame:
    """Stops per gender, officer and self ethnicity, object of search and outcome."""
    return stops.groupBy(*SEARCH_KEYS).agg(F.count(F.lit(1)).alias("total_searches"))


def search_share(counts: DataFrame) -> DataFrame:
    """Each group's percentage of all searches for the same object of search.

    The per-object totals are a second aggregate over the (already grouped)
    counts, joined back on ``object_of_search``. Unlike a window over
    ``object_of_search``, this never gathers all groups of one object into
    a single task: the totals side has one row per object and the join is
    planned from its measured size.
    """
    totals = counts.groupBy("object_of_search").agg(
        F.sum("total_searches").alias("_object_total")
    )
    joined = counts.join(totals, "object_of_search")
    return joined.select(
        *SEARCH_KEYS,
        "total_searches",
        percent_of("total_searches", "_object_total").alias("percent"),
    )


def search_outcome_analysis(stops: DataFrame) -> DataFrame:
    """The search-outcome mart: counts, shares and a readable outcome label."""
    shares = search_share(search_counts(stops))
    return shares.withColumn("outcome_friendly", friendly_outcome("outcome"))


def outcomes_by_gender(mart: DataFrame) -> DataFrame:
    """Roll-up of the search-outcome mart per gender and readable outcome."""
    return mart.groupBy("gender", "outcome_friendly").agg(
        F.sum("total_searches").cast("long").alias("total")
    )


# The roll-up as the catalog query run against the registered mart.
OUTCOMES_BY_GENDER_TABLE_SQL = """
SELECT gender, outcome_friendly, CAST(SUM(total_searches) AS BIGINT) AS total
FROM {table}
GROUP BY gender, outcome_friendly
"""


# Equivalent SQL (DuckDB dialect), used by the tests.

SEARCH_COUNTS_SQL = f"""
SELECT gender, officer_ethnicity, self_ethnicity, object_of_search, outcome,
       count(*) AS total_searches
FROM ({SILVER_STOPS_SQL}) GROUP BY ALL
"""

SEARCH_SHARE_SQL = f"""
SELECT gender, officer_ethnicity, self_ethnicity, object_of_search, outcome, total_searches,
       CAST(((total_searches * 20000 + t) // (2 * t)) / 100.0 AS DOUBLE) AS percent
FROM (SELECT *, sum(total_searches) OVER (PARTITION BY object_of_search) AS t
      FROM ({SEARCH_COUNTS_SQL}))
"""

SEARCH_OUTCOME_ANALYSIS_SQL = f"""
SELECT *, {friendly_outcome_sql('outcome')} AS outcome_friendly FROM ({SEARCH_SHARE_SQL})
"""

OUTCOMES_BY_GENDER_SQL = f"""
SELECT gender, outcome_friendly, CAST(sum(total_searches) AS BIGINT) AS total
FROM ({SEARCH_OUTCOME_ANALYSIS_SQL}) GROUP BY ALL
"""
