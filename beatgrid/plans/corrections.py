"""What a merge changed in stored silver crimes, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatgrid.operators.merge import SILVER_CRIMES_SQL
from beatgrid.plans.silver import changes_since
from beatgrid.sources import monthly

MEASURES = ["crimes_before", "crimes_after", "added", "moved_in", "moved_out", "updated"]


def month_changes(spark: SparkSession, silver_root: str, before: monthly.Version) -> DataFrame:
    """One row per month with silver crimes in version ``before`` or now: how many came, went and changed since.

    ``added`` counts new crimes, ``moved_in`` and ``moved_out`` those that
    were in another month before or are now, ``updated`` those that stayed in
    their month with another value in any column. One merge at most may lie
    between the two versions.
    """
    one = F.lit(1)
    stored = before.read(spark).groupBy("year", "month_num").agg(F.count(one).alias("crimes_before"))
    changes = changes_since(spark, silver_root, before.number)
    if changes is not None:
        same_month = F.col("before.year").eqNullSafe(F.col("after.year")) & F.col("before.month_num").eqNullSafe(F.col("after.month_num"))
        new = F.col("before").isNull()
        came = changes.select("after.year", "after.month_num", F.when(new, "added").when(same_month, "updated").otherwise("moved_in").alias("how"))
        went = changes.where(~new & ~same_month).select("before.year", "before.month_num", F.lit("moved_out").alias("how"))
        counts = came.unionByName(went).groupBy("year", "month_num").agg(*[F.count_if(F.col("how") == m).alias(m) for m in MEASURES[2:]])
        stored = stored.unionByName(counts, allowMissingColumns=True)
    else:
        stored = stored.withColumns({m: F.lit(0) for m in MEASURES[2:]})
    summed = stored.groupBy("year", "month_num").agg(
        *[F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(m) for m in MEASURES if m != "crimes_after"])
    after = F.expr("crimes_before + added + moved_in - moved_out")
    return summed.withColumn("crimes_after", after).select("year", "month_num", *MEASURES)


# Equivalent SQL (DuckDB dialect), used by the tests: two full merges compared key by key.
_BOTH = "FROM (SELECT * FROM crime_records UNION ALL BY NAME SELECT * FROM crime_corrections)"
_KEYED = "SELECT *, CASE WHEN persistent_id = 'MISSING' THEN id END AS missing_id FROM ({silver})"

MERGE_CORRECTIONS_SQL = f"""
WITH b AS ({_KEYED.format(silver=SILVER_CRIMES_SQL)}),
a AS ({_KEYED.format(silver=SILVER_CRIMES_SQL.replace("FROM crime_records", _BOTH))}),
pairs AS (
  SELECT a.year AS y, a.month_num AS m, b.year AS old_y, b.month_num AS old_m, b.persistent_id IS NULL AS new,
         a.year IS NOT DISTINCT FROM b.year AND a.month_num IS NOT DISTINCT FROM b.month_num AS same, a <> b AS differs
  FROM a LEFT JOIN b ON a.persistent_id = b.persistent_id AND a.missing_id IS NOT DISTINCT FROM b.missing_id),
parts AS (
  SELECT y AS year, m AS month_num, 0 AS before, 1 AS after, new::INT AS added, (NOT new AND NOT same)::INT AS moved_in,
         0 AS moved_out, (NOT new AND same AND differs)::INT AS updated FROM pairs
  UNION ALL SELECT old_y, old_m, 1, 0, 0, 0, (NOT same)::INT, 0 FROM pairs WHERE NOT new)
SELECT year, month_num, sum(before)::BIGINT AS crimes_before, sum(after)::BIGINT AS crimes_after, sum(added)::BIGINT AS added,
       sum(moved_in)::BIGINT AS moved_in, sum(moved_out)::BIGINT AS moved_out, sum(updated)::BIGINT AS updated
FROM parts GROUP BY ALL
"""
