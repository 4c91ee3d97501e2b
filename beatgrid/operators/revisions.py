"""How later landings revised the monthly crime counts that earlier ones gave."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatgrid.operators.clean import CLEAN_CRIMES_SQL, MISSING_ID, clean_crimes
from beatgrid.operators.merge import SURVIVING_CRIMES_SQL, crime_key, keep_newest

GROUP = ["year", "month_num", "category"]


def crime_trend_revisions(landed: DataFrame) -> DataFrame:
    """One row per landing and group of the crime trend (year, month, category) whose count it changed.

    A crime counts in the group of its newest landing so far. Each landing
    of a crime is therefore one more crime in its new group and one less in
    that of the landing before; the trend itself is never built again. Rows
    are reduced to one per crime and landing before any window, so windows
    sort no more rows than there are landings.
    """
    keys = [k.alias(f"_crime{i}") for i, k in enumerate(crime_key())]
    landings = keep_newest(clean_crimes(landed), [*crime_key(), F.col("ingestion_time")]).select(
        *keys, F.col("ingestion_time").alias("revised_at"), F.struct(*GROUP).alias("now"))
    of_crime = Window.partitionBy("_crime0", "_crime1").orderBy("revised_at")
    moves = landings.withColumn("before", F.lag("now").over(of_crime)).where(~F.col("now").eqNullSafe(F.col("before")))
    came = F.struct(F.col("now").alias("group"), F.lit(1).alias("change"))
    went = F.struct(F.col("before").alias("group"), F.lit(-1).alias("change"))
    changes = (moves.select("revised_at", F.inline(F.when(F.col("before").isNull(), F.array(came)).otherwise(F.array(came, went))))
               .select("revised_at", "group.*", "change")
               .groupBy("revised_at", *GROUP).agg(F.sum("change").alias("change")).where("change <> 0"))
    of_group = Window.partitionBy(*GROUP).orderBy("revised_at")
    after = F.sum("change").over(of_group)
    return changes.select("revised_at", *GROUP, (F.row_number().over(of_group) - 1).cast("int").alias("revision"),
                          (after - F.col("change")).alias("count_before"), after.alias("count_after"))


# Equivalent SQL (DuckDB dialect), used by the tests: the whole trend at the time of each landing.

CRIME_TREND_REVISIONS_SQL = f"""
WITH clean AS ({CLEAN_CRIMES_SQL.replace(
    "FROM crime_records", "FROM (SELECT * FROM crime_records UNION ALL BY NAME SELECT * FROM crime_corrections)")}),
times AS (SELECT DISTINCT ingestion_time AS upto FROM clean),
silver AS (
  SELECT * FROM times JOIN clean ON ingestion_time <= upto
  QUALIFY row_number() OVER (
    PARTITION BY upto, persistent_id, CASE WHEN persistent_id = '{MISSING_ID}' THEN id END
    ORDER BY {SURVIVING_CRIMES_SQL}) = 1),
trend AS (SELECT upto, year, month_num, category, count(*) AS n FROM silver GROUP BY ALL),
every AS (SELECT * FROM times, (SELECT DISTINCT year, month_num, category FROM trend)),
counts AS (
  SELECT e.*, coalesce(n, 0) AS n
  FROM every e LEFT JOIN trend t ON e.upto = t.upto AND e.year IS NOT DISTINCT FROM t.year
    AND e.month_num IS NOT DISTINCT FROM t.month_num AND e.category IS NOT DISTINCT FROM t.category),
steps AS (SELECT *, coalesce(lag(n) OVER (PARTITION BY year, month_num, category ORDER BY upto), 0) AS before FROM counts)
SELECT upto AS revised_at, year, month_num, category,
       (row_number() OVER (PARTITION BY year, month_num, category ORDER BY upto) - 1)::INT AS revision,
       before AS count_before, n AS count_after
FROM steps WHERE n <> before
"""
