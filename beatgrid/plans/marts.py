"""Gold marts kept current from silver's changes.

Every mart notes which silver versions it reflects. An update takes what has
changed since: it adds the groups of the new rows, takes off those of the
rows they replaced, and rewrites only the mart's months with a different
count. Updating again without new silver changes nothing. A mart is counted
from the whole of silver when it is new or when changes are no longer stored.

The co-occurrence of searches and crimes counts pairs, so a change on one side
counts once for every partner on the other. With s and c the counts per
street and month after the changes, and ds and dc what changed,

    change of pairs = ds * c + s * dc - ds * dc

and only streets and months with changes take part.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatgrid.functions.outcomes import friendly_outcome
from beatgrid.operators import effectiveness, search_marts
from beatgrid.plans.silver import changes_since
from beatgrid.plans.together import run_together
from beatgrid.sources import monthly


@dataclass(frozen=True)
class CountMart:
    """A count per group of silver rows, stored under ``root``."""

    root: str
    keys: list[str]
    measure: str

    def month(self) -> Column:
        if {"year", "month_num"} <= set(self.keys):
            return monthly.month_text(F.col("year"), F.col("month_num"))
        return F.lit(monthly.NO_MONTH)


def signed_rows(changes: DataFrame) -> DataFrame:
    """Changed silver rows with a ``change``: 1 for each new row, -1 for each row that it replaced."""
    gone = changes.where("before is not null").select("before.*", F.lit(-1).alias("change"))
    return changes.select("after.*", F.lit(1).alias("change")).unionByName(gone)


def net_counts(signed: DataFrame, keys: list[str]) -> DataFrame:
    """Groups of ``keys`` whose count changes, with the ``change``."""
    return signed.groupBy(*keys).agg(F.sum("change").alias("change")).where("change <> 0")


def _apply(spark: SparkSession, mart: CountMart, stored: monthly.Version, change: DataFrame, notes: dict) -> None:
    """Add ``change`` to the stored counts; groups that reach zero leave the mart."""
    touched = [r[0] for r in change.select(mart.month()).distinct().collect()]
    old = stored.read(spark, touched).select(*mart.keys, F.col(mart.measure).alias("change"))
    counts = net_counts(old.unionByName(change), mart.keys).withColumn("change", F.col("change").cast("long"))
    monthly.write_months(spark, mart.root, counts.withColumnRenamed("change", mart.measure), mart.month(), stored, touched, notes)


def _update(spark: SparkSession, mart: CountMart, silver_roots: dict[str, str],
            count: Callable[..., DataFrame], change: Callable[..., DataFrame]) -> None:
    """Bring one mart to the newest silver versions.

    ``count`` makes the mart from whole silver tables; ``change`` what to add
    to it from the silver versions and their changes (None where a table has not changed).
    """
    silver = {name: monthly.newest(spark, root) for name, root in silver_roots.items()}
    notes = {name: version.number for name, version in silver.items()}
    stored = monthly.newest(spark, mart.root)
    if stored and stored.notes == notes:
        return
    if stored:
        moved = {name for name in notes if stored.notes[name] != notes[name]}
        changes = {name: changes_since(spark, root, stored.notes[name]) if name in moved else None
                   for name, root in silver_roots.items()}
        if all(changes[name] is not None for name in moved):
            _apply(spark, mart, stored, change(silver, changes), notes)
            return
    whole = count(*[version.read(spark) for version in silver.values()]).select(*mart.keys, mart.measure)
    monthly.write_months(spark, mart.root, whole, mart.month(), stored, notes=notes)


def update_counts(spark: SparkSession, mart: CountMart, silver_root: str) -> None:
    """Bring a count per group of one silver table up to date."""
    _update(spark, mart, {"silver": silver_root},
            lambda rows: rows.groupBy(*mart.keys).agg(F.count(F.lit(1)).alias(mart.measure)),
            lambda _, changes: net_counts(signed_rows(changes["silver"]), mart.keys))


def read_counts(spark: SparkSession, mart: CountMart) -> DataFrame:
    return monthly.newest(spark, mart.root).read(spark)


def pair_changes(spark: SparkSession, silver: dict[str, monthly.Version], changes: dict[str, DataFrame | None]) -> DataFrame:
    """Changed stop-crime pair counts; ``silver`` and ``changes`` have the keys ``stops`` and ``crimes``."""
    keys = effectiveness.JOIN_KEYS
    sides = {"stops": (effectiveness.stop_join_side, effectiveness.STOP_MEASURES),
             "crimes": (effectiveness.crime_join_side, effectiveness.CRIME_MEASURES)}
    moved = {name: net_counts(sides[name][0](signed_rows(rows), "change"), keys + sides[name][1])
             for name, rows in changes.items() if rows is not None}

    def partners(name: str, of: DataFrame) -> DataFrame:
        """Counts of the other side's silver rows in the streets and months of ``of``."""
        side, measures = sides[name]
        places = of.select(*keys).distinct()
        months = [r[0] for r in places.select(monthly.month_text(F.col("year"), F.col("month_num"))).distinct().collect()]
        rows = side(silver[name].read(spark, months)).join(places, keys, "left_semi")
        return rows.groupBy(*keys, *measures).agg(F.count(F.lit(1)).alias("partners"))

    parts = []
    if "stops" in moved:
        parts.append(moved["stops"].join(partners("crimes", moved["stops"]), keys).withColumn("change", F.col("change") * F.col("partners")))
    if "crimes" in moved:
        parts.append(moved["crimes"].join(partners("stops", moved["crimes"]), keys).withColumn("change", F.col("change") * F.col("partners")))
    if len(parts) == 2:
        both = moved["stops"].join(moved["crimes"].withColumnRenamed("change", "partners"), keys)
        parts.append(both.withColumn("change", -F.col("change") * F.col("partners")))
    pairs = reduce(DataFrame.unionByName, [part.select(*effectiveness.EFFECTIVENESS_KEYS, "change") for part in parts])
    return net_counts(pairs, effectiveness.EFFECTIVENESS_KEYS)


def gold_marts(gold_root: str) -> dict[str, CountMart]:
    """The six marts by name. That of search outcomes stores counts; its shares follow from them."""
    month = ["year", "month_num"]
    return {name: CountMart(f"{gold_root}/{name}", keys, measure) for name, keys, measure in (
        ("crime_trend", [*month, "category"], "crime_count"),
        ("crime_heatmap", [*month, "latitude", "longitude", "category"], "crime_density"),
        ("top_streets", [*month, "street_name"], "crime_count"),
        ("outcome_stats", ["category", "outcome_category"], "outcome_count"),
        ("search_outcome_analysis", search_marts.SEARCH_KEYS, "total_searches"),
        ("search_effectiveness", effectiveness.EFFECTIVENESS_KEYS, "match_count"),
    )}


def update_gold(spark: SparkSession, crimes_root: str, stops_root: str, gold_root: str) -> None:
    """Bring all six marts to the newest silver crimes and stops."""
    marts = gold_marts(gold_root)
    pairs = marts.pop("search_effectiveness")
    searches = marts.pop("search_outcome_analysis")
    run_together(
        spark,
        lambda: _update(spark, pairs, {"stops": stops_root, "crimes": crimes_root}, effectiveness.search_effectiveness,
                        lambda silver, changes: pair_changes(spark, silver, changes)),
        lambda: update_counts(spark, searches, stops_root),
        *[lambda mart=mart: update_counts(spark, mart, crimes_root) for mart in marts.values()])


def read_mart(spark: SparkSession, gold_root: str, name: str) -> DataFrame:
    """A stored mart by name, with the columns of the job that makes it from silver."""
    counts = read_counts(spark, gold_marts(gold_root)[name])
    if name == "search_outcome_analysis":
        return search_marts.search_share(counts).withColumn("outcome_friendly", friendly_outcome("outcome"))
    return counts


def stored_counts(spark: SparkSession, crimes_root: str, stops_root: str, gold_root: str, run: int) -> DataFrame:
    """Rows and total measure of both silver tables and all marts, as stored now."""
    tables = [(name, monthly.newest(spark, root).read(spark), F.lit(1))
              for name, root in (("silver_crimes", crimes_root), ("silver_stops", stops_root))]
    tables += [(name, read_counts(spark, mart), F.col(mart.measure)) for name, mart in gold_marts(gold_root).items()]
    return reduce(DataFrame.unionByName, [rows.agg(
        F.count(F.lit(1)).alias("row_count"), F.coalesce(F.sum(measure), F.lit(0)).cast("long").alias("measure_total"),
    ).select(F.lit(run).alias("run"), F.lit(name).alias("table_name"), "row_count", "measure_total") for name, rows, measure in tables])
