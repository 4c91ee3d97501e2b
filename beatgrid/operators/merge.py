"""Keyed merging of cleaned rows into silver: one current row per record key.

The survivor of a key is the row with the newest ``ingestion_time``; among
rows landed at the same time, the smallest by the remaining columns in
column order, ascending, nulls first. That is a total order over distinct
rows, so the result does not depend on how batches are split or ordered,
and merging the same input twice changes nothing.

The survivor is chosen with ``min(struct(...))`` in a grouped aggregate.
Spark runs it as a partial aggregate before the shuffle and a final one
after, so a key holding a large share of all rows is first reduced to one
row per map task: no single task ever receives a hot key's whole group.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatgrid import schemas
from beatgrid.functions.columns import long_id, newest_first, short_id
from beatgrid.operators.clean import (
    CLEAN_CATEGORIES_SQL,
    CLEAN_CRIMES_SQL,
    CLEAN_STOPS_WITH_DATETIME_SQL,
    CRIME_COLUMNS,
    MISSING_ID,
    STOP_COLUMNS,
    clean_categories,
    clean_crimes,
    clean_forces,
    clean_stops,
)
from beatgrid.sources.monthly import LAYOUT, NO_MONTH, month_text
from beatgrid.sources.tables import stored, stored_size

ORDER_FIELD = "_newest_first"
MANY_ROWS = 1000
SENT_BYTES = 24_000_000


def keep_newest(rows: DataFrame, keys: list[Column]) -> DataFrame:
    """One row per key: newest ``ingestion_time``, then smallest remaining columns.

    ``keys`` are grouping expressions; null keys group together. The output
    keeps the input's columns in their order.
    """
    named_keys = [k.alias(f"_key{i}") for i, k in enumerate(keys)]
    best = rows.groupBy(*named_keys).agg(F.min(_packed(rows.columns)).alias("_best"))
    return best.select(*[F.col(f"_best.{c}").alias(c) for c in rows.columns])


def _packed(columns: list[str]) -> Column:
    """A whole row as one value, of which the smallest is the survivor of its key."""
    rest = [c for c in columns if c != "ingestion_time"]
    return F.struct(newest_first("ingestion_time").alias(ORDER_FIELD), *rest, "ingestion_time")


def crime_key() -> list[Column]:
    """``persistent_id``, or the record ``id`` where the persistent id is missing."""
    pid = F.col("persistent_id")
    return [pid, F.when(pid == MISSING_ID, F.col("id"))]


def stop_key() -> list[Column]:
    """Raw date-time text plus cleaned gender, object of search and street."""
    return [F.col(c) for c in ("datetime", "gender", "object_of_search", "street_name")]


def force_key() -> list[Column]:
    """A force's id and the filled fields of one engagement method."""
    return [F.col(c) for c in ("id", "engagement_url", "engagement_title", "engagement_desc")]


def category_key() -> list[Column]:
    """The category url, or its name where the url is missing (``N/A``)."""
    url = F.col("url")
    return [url, F.when(url == "N/A", F.col("name"))]


@dataclass(frozen=True)
class Dataset:
    """How one landed dataset kind becomes silver. ``ids`` are its columns of long hexadecimal text."""

    data_type: str
    clean: Callable[[DataFrame], DataFrame]
    key: Callable[[], list[Column]]
    month: Callable[[], Column] = lambda: F.lit(NO_MONTH)
    ids: tuple[str, ...] = ()

    def merge(self, *parts: DataFrame) -> DataFrame:
        """Union cleaned parts by name and keep one survivor per key."""
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        return keep_newest(rows, self.key())

    def merge_into(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        """Merge cleaned ``incoming`` rows into ``existing`` silver (one row per key).

        Equal to ``merge(existing, incoming)``, but only the keys that
        received rows are aggregated again: existing rows of other keys
        pass through unchanged, selected by an anti join with the incoming
        keys (usually far fewer than silver, so adaptive execution can
        broadcast them). A refresh then shuffles the new rows and the rows
        they compete with, not all of silver. When the incoming keys are
        too many to broadcast, the anti and the semi join share one shuffle
        of silver (Spark reuses the identical exchange), which costs about
        what the full merge did.
        """
        untouched = rows_by_key(existing, incoming, self.key, "left_anti")
        competing = rows_by_key(existing, incoming, self.key, "left_semi")
        return untouched.unionByName(self.merge(competing, incoming))

    def merge_in_months(self, rows: DataFrame) -> DataFrame:
        """``merge(rows)`` with a ``stored_month`` column, dealt out by month: it can be stored without another shuffle.

        Rows are dealt out by month and key, so each task sees all rows that a
        key has in a month. Keys with rows in several months, or with very
        many, are merged beforehand. Whole rows are the bulk of what a first
        load moves, so only a hash of the key goes with them and ids are
        shortened on the way.
        """
        hashed = rows.select(key_hash(self.key).alias("_hash"), F.xxhash64(*self.key()).alias("_long_hash"), F.hash(self.month()).alias("_month"))
        months = hashed.groupBy("_hash", "_long_hash").agg(F.count(F.lit(1)).alias("n"), F.min("_month").alias("first"), F.max("_month").alias("last"))
        spread = stored(months.where((F.col("first") != F.col("last")) | (F.col("n") > MANY_ROWS)).select("_hash"), "merge")
        rows = rows_by_hash(rows, spread, self.key, "left_anti").unionByName(
            self.merge(rows_by_hash(rows, spread, self.key, "left_semi")))
        dealt = (rows.withColumns({LAYOUT: self.month(), "_hash": key_hash(self.key)}).withColumns({c: short_id(c) for c in self.ids})
                 .repartitionByRange(LAYOUT, "_hash").withColumns({c: long_id(c) for c in self.ids}))
        named_keys = [k.alias(f"_key{i}") for i, k in enumerate(self.key())]
        best = dealt.groupBy(LAYOUT, *named_keys, "_hash").agg(F.min(_packed(rows.columns)).alias("_best"))
        return best.select(*[F.col(f"_best.{c}").alias(c) for c in rows.columns], LAYOUT)

    def changes(self, competing: DataFrame, incoming: DataFrame) -> DataFrame:
        """What merging ``incoming`` into silver changes, one row per key.

        ``competing`` are the silver rows of the incoming keys; others may be
        among them. ``before`` and ``after`` are the key's whole silver rows;
        ``before`` is null for a new key. Keys whose row stays the same are
        left out.
        """
        columns = competing.columns
        rows = competing.withColumn("_stored", F.lit(True)).unionByName(incoming.withColumn("_stored", F.lit(False)))
        packed = _packed(columns)
        named_keys = [k.alias(f"_key{i}") for i, k in enumerate(self.key())]
        best = rows.groupBy(*named_keys).agg(F.min(F.when(F.col("_stored"), packed)).alias("_before"), F.min(packed).alias("_after"))

        def unpacked(name: str) -> Column:
            return F.struct(*[F.col(f"{name}.{c}").alias(c) for c in columns])

        return best.where(~F.col("_before").eqNullSafe(F.col("_after"))).select(
            F.when(F.col("_before").isNotNull(), unpacked("_before")).alias("before"), unpacked("_after").alias("after"))


def additions(rows: DataFrame) -> DataFrame:
    """``Dataset.changes`` for rows of new keys, each of which has one row."""
    whole = F.struct(*rows.columns)
    return rows.select(F.when(F.lit(False), whole).alias("before"), whole.alias("after"))


def rows_by_key(rows: DataFrame, incoming: DataFrame, key: Callable[[], list[Column]],
                how: str) -> DataFrame:
    """Rows of ``rows`` whose merge key occurs (``left_semi``) or does not occur
    (``left_anti``) in ``incoming``; keys compare null-safely."""
    keys = key()
    names = [f"_key{i}" for i in range(len(keys))]
    arriving = incoming.select(*[k.alias(f"_in{i}") for i, k in enumerate(keys)]).distinct()
    keyed = rows.select("*", *[k.alias(n) for k, n in zip(keys, names)])
    same_key = [keyed[n].eqNullSafe(arriving[f"_in{i}"]) for i, n in enumerate(names)]
    return keyed.join(arriving, same_key, how).select(*rows.columns)


def key_hash(key: Callable[[], list[Column]]) -> Column:
    """A short stand-in for a merge key; different keys can share one."""
    return F.hash(*key())


def hash_list(hashes: DataFrame, path: str) -> DataFrame:
    """The column ``_hash`` of ``hashes``, stored under ``path`` without repeats.

    Up to a few million hashes are sent to every task that looks them up, so
    that the rows they select are not shuffled.
    """
    found = stored(hashes.select("_hash").distinct(), "hashes", path)
    return F.broadcast(found) if stored_size(found.sparkSession, path)[1] <= SENT_BYTES else found


def rows_by_hash(rows: DataFrame, hashes: DataFrame, key: Callable[[], list[Column]], how: str) -> DataFrame:
    """Rows whose key's hash is (``left_semi``) or is not (``left_anti``) in the column ``_hash`` of ``hashes``."""
    return rows.join(hashes, key_hash(key) == hashes["_hash"], how)


DATASETS = {
    schemas.CRIMES: Dataset(schemas.CRIMES, clean_crimes, crime_key,
                            lambda: month_text(F.col("year"), F.col("month_num")), ("persistent_id",)),
    schemas.STOPS: Dataset(schemas.STOPS, lambda df: clean_stops(df, keep_datetime=True), stop_key,
                           lambda: month_text(F.year("date"), F.month("date"))),
    schemas.FORCES: Dataset(schemas.FORCES, clean_forces, force_key),
    schemas.CATEGORIES: Dataset(schemas.CATEGORIES, clean_categories, category_key),
}


def dataset(data_type: str) -> Dataset:
    """Registry lookup; an unknown dataset kind is an error."""
    try:
        return DATASETS[data_type]
    except KeyError:
        raise ValueError(f"unsupported data type: {data_type!r}") from None


def silver_crimes(landed: DataFrame) -> DataFrame:
    """Silver crimes from landed crime records: one current row per crime."""
    return dataset(schemas.CRIMES).merge(clean_crimes(landed))


def silver_stops(landed: DataFrame) -> DataFrame:
    """Silver stops from landed stops: one row per stop key, raw datetime kept."""
    return dataset(schemas.STOPS).merge(clean_stops(landed, keep_datetime=True))


def silver_forces(landed: DataFrame) -> DataFrame:
    """Silver forces: one row per force engagement method, newest landing winning."""
    return dataset(schemas.FORCES).merge(clean_forces(landed))


def silver_categories(landed: DataFrame) -> DataFrame:
    """Silver categories: one row per url (or per name without url)."""
    return dataset(schemas.CATEGORIES).merge(clean_categories(landed))


def merge_crimes_on_persistent_id(cleaned: DataFrame) -> DataFrame:
    """One row per distinct ``persistent_id`` alone.

    Every crime without a persistent id shares ``MISSING`` and so collapses
    into one row. The survivor follows the usual rule, which keeps every
    column of a group's row together.
    """
    return keep_newest(cleaned, [F.col("persistent_id")])


def stop_key_groups(cleaned_with_datetime: DataFrame) -> DataFrame:
    """Per stop merge key: how many landed rows share it and their newest landing."""
    return cleaned_with_datetime.groupBy(*stop_key()).agg(
        F.count(F.lit(1)).alias("merged_rows"),
        F.max("ingestion_time").alias("newest_ingestion"),
    )


# Equivalent SQL (DuckDB dialect) for the silver tables, used by the tests.

def _survivor_order_sql(columns: tuple[str, ...]) -> str:
    rest = ", ".join(f"{c} ASC NULLS FIRST" for c in columns if c != "ingestion_time")
    return f"ingestion_time DESC, {rest}"


SURVIVING_CRIMES_SQL = _survivor_order_sql(CRIME_COLUMNS)

SILVER_CRIMES_SQL = f"""
SELECT * FROM ({CLEAN_CRIMES_SQL})
QUALIFY row_number() OVER (
  PARTITION BY persistent_id, CASE WHEN persistent_id = '{MISSING_ID}' THEN id END
  ORDER BY {SURVIVING_CRIMES_SQL}) = 1
"""

SILVER_STOPS_SQL = f"""
SELECT * FROM ({CLEAN_STOPS_WITH_DATETIME_SQL})
QUALIFY row_number() OVER (
  PARTITION BY datetime, gender, object_of_search, street_name
  ORDER BY {_survivor_order_sql(STOP_COLUMNS + ('datetime',))}) = 1
"""

SILVER_CATEGORIES_SQL = f"""
SELECT * FROM ({CLEAN_CATEGORIES_SQL})
QUALIFY row_number() OVER (
  PARTITION BY url, CASE WHEN url = 'N/A' THEN name END
  ORDER BY ingestion_time DESC, url ASC NULLS FIRST, name ASC NULLS FIRST) = 1
"""

STOP_MERGE_KEY_GROUPS_SQL = f"""
SELECT datetime, gender, object_of_search, street_name,
       count(*) AS merged_rows, max(ingestion_time) AS newest_ingestion
FROM ({CLEAN_STOPS_WITH_DATETIME_SQL})
GROUP BY ALL
"""
