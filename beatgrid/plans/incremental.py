"""Incremental gold: rewrite only the month partitions that new crimes touched.

After a silver refresh, only the months holding a changed crime can have a
different trend: the month of each new survivor and the month of the row it
replaced. Both are found by semi-joining silver before and after the refresh
with the keys of the incoming crimes, which are far fewer than silver. The
trend is recomputed for those months alone and written with dynamic
partition overwrite, so every other stored partition is left as it was.

A touched month can end with no crimes at all (its only crimes were
re-landed under another month). It is then stored as one row with the count
0, which replaces its old rows and which readers leave out. Crimes with a
malformed month form the partition with null year and month, which is
refreshed like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatgrid.operators import crime_marts
from beatgrid.operators.merge import crime_key
from beatgrid.sources.tables import overwrite_partitioned, stored

MONTH_LAYOUT = ["year", "month_num"]
TREND_COLUMNS = ["year", "month_num", "category", "crime_count"]


def crime_keys(rows: DataFrame) -> DataFrame:
    """Distinct hashes of the silver merge keys of crime rows (``_key``).

    A hash is an eighth of a key's size. Should two keys ever share one, a
    month more is recomputed.
    """
    return rows.select(F.xxhash64(*crime_key()).alias("_key")).distinct()


def _with_key(rows: DataFrame, keys: DataFrame) -> DataFrame:
    keyed = rows.select("year", "month_num", F.xxhash64(*crime_key()).alias("_key"))
    return keyed.join(keys, "_key", "left_semi").select("year", "month_num")


def touched_months(before: DataFrame | None, after: DataFrame, incoming: DataFrame) -> DataFrame:
    """(year, month_num) of every silver row whose key received new rows, old or new."""
    keys = stored(crime_keys(incoming), "touched")  # its size is known then, so a short list does not shuffle silver
    months = _with_key(after, keys)
    if before is not None:
        months = months.unionByName(_with_key(before, keys))
    return months.distinct()


def refresh_trend_partitions(spark: SparkSession, trend_path: str, before: DataFrame | None,
                             after: DataFrame, incoming: DataFrame) -> DataFrame:
    """Replace the stored trend's touched month partitions; return the stored trend.

    ``before`` and ``after`` are silver crimes around one refresh and
    ``incoming`` the cleaned crimes that refresh merged. Null year and month
    form one partition, compared null-safely.
    """
    months = touched_months(before, after, incoming)
    cond = [after["year"].eqNullSafe(months["year"]), after["month_num"].eqNullSafe(months["month_num"])]
    trend = crime_marts.crime_trend(after.join(months, cond, "left_semi")).select(*TREND_COLUMNS)
    emptied = months.join(after.select("year", "month_num").distinct(), cond, "left_anti").select(
        "year", "month_num", F.lit(None).cast("string").alias("category"), F.lit(0).cast("long").alias("crime_count"))
    overwrite_partitioned(trend.unionByName(emptied), trend_path, MONTH_LAYOUT, dynamic=True)
    return read_trend(spark, trend_path)


def read_trend(spark: SparkSession, trend_path: str) -> DataFrame:
    """The stored trend, without the rows that mark emptied months."""
    return spark.read.parquet(trend_path).where("crime_count > 0").select(*TREND_COLUMNS)
