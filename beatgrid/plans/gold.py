"""Gold builds: compute the marts from silver, store them and report what was stored.

Inputs are passed explicitly: crime marts take silver crimes, the search
mart takes silver stops, and the co-occurrence mart takes both. Callers
should pass silver read from its stored table, so every mart scans the
stored silver instead of re-deriving it. Each build reports one row per
stored mart (row count and total of its measure) computed from the stored
files, which proves what a reader of the table will see.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatgrid.operators import crime_marts, effectiveness, search_marts
from beatgrid.plans.together import run_together
from beatgrid.sources.tables import (
    overwrite_merge_schema,
    overwrite_partitioned,
    overwrite_table,
    register_table,
)

MONTH_LAYOUT = ["year", "month_num"]
SEARCH_OUTCOME_TABLE = "gold_search_outcome_analysis"

# Stored name -> measure column of each mart.
MEASURES = {
    "crime_trend": "crime_count",
    "crime_heatmap": "crime_density",
    "top_streets": "crime_count",
    "outcome_stats": "outcome_count",
    "search_outcome_analysis": "total_searches",
    "search_effectiveness": "match_count",
}


def mart_summary(spark: SparkSession, mart: str, path: str) -> DataFrame:
    """One row for a stored mart: its name, row count and measure total (zeros for an empty mart)."""
    stored = spark.read.schema(f"{MEASURES[mart]} long").parquet(path)
    return stored.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum(MEASURES[mart]), F.lit(0)).cast("long").alias("measure_total"),
    ).select(F.lit(mart).alias("mart"), "row_count", "measure_total")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def build_crime_marts(spark: SparkSession, crimes: DataFrame, gold_root: str) -> dict[str, str]:
    """Store trend, heatmap and street-month counts (laid out by month) and outcomes.

    Each write replaces the previous table and its schema. Returns the
    stored path of each mart.
    """
    paths = {m: f"{gold_root}/{m}" for m in ("crime_trend", "crime_heatmap", "top_streets", "outcome_stats")}
    run_together(
        spark,
        lambda: overwrite_partitioned(crime_marts.crime_trend(crimes), paths["crime_trend"], MONTH_LAYOUT),
        lambda: overwrite_partitioned(crime_marts.crime_heatmap(crimes), paths["crime_heatmap"], MONTH_LAYOUT),
        lambda: overwrite_partitioned(crime_marts.street_month_counts(crimes), paths["top_streets"],
                                      MONTH_LAYOUT),
        lambda: overwrite_table(crime_marts.outcome_stats(crimes), paths["outcome_stats"]),
    )
    return paths


def build_search_outcome_mart(spark: SparkSession, stops: DataFrame, path: str, staging: str,
                              table: str = SEARCH_OUTCOME_TABLE) -> DataFrame:
    """Store the search-outcome mart, register it, and roll it up through the catalog.

    The mart replaces earlier rows while keeping earlier columns (null in
    the new rows) and adding new ones. Any earlier catalog entry is dropped
    and the stored location registered anew; the roll-up is a SQL query
    against that catalog table.
    """
    overwrite_merge_schema(spark, search_marts.search_outcome_analysis(stops), path, staging)
    register_table(spark, table, path)
    return spark.sql(search_marts.OUTCOMES_BY_GENDER_TABLE_SQL.format(table=table))


def build_search_effectiveness_mart(spark: SparkSession, stops: DataFrame, crimes: DataFrame,
                                    path: str) -> DataFrame:
    """Store the stop-by-crime co-occurrence mart (no layout) and read it back."""
    overwrite_table(effectiveness.search_effectiveness(stops, crimes), path)
    return spark.read.parquet(path)


# Gold tasks a run can select, and the stored marts each one builds.
GOLD_TASKS = {
    "search_outcome": ["search_outcome_analysis"],
    "crime_heatmap": ["crime_trend", "crime_heatmap", "top_streets", "outcome_stats"],
    "search_effectiveness": ["search_effectiveness"],
}
# The silver tables each gold task reads.
GOLD_INPUTS = {
    "search_outcome": {"stops"},
    "crime_heatmap": {"crimes"},
    "search_effectiveness": {"stops", "crimes"},
}


def selected_tasks(task: str) -> list[str]:
    """The gold tasks of a run: ``all`` or one task name."""
    if task == "all":
        return list(GOLD_TASKS)
    if task in GOLD_TASKS:
        return [task]
    raise ValueError(f"unknown gold task: {task!r}; choose all or one of {sorted(GOLD_TASKS)}")


def build_gold(spark: SparkSession, crimes: DataFrame | None, stops: DataFrame | None,
               gold_root: str, staging: str, task: str = "all") -> DataFrame:
    """Build one gold task, or all of them; one summary row per stored mart.

    ``task`` is ``all`` or a key of ``GOLD_TASKS``: ``search_outcome`` (the
    search-outcome mart, stored and registered), ``crime_heatmap`` (the four
    crime marts) or ``search_effectiveness`` (the co-occurrence mart). Only
    the silver inputs the selected tasks read (``GOLD_INPUTS``) are needed.
    The selected builds are independent and are submitted together.
    """
    selected = selected_tasks(task)
    outcome_path = f"{gold_root}/search_outcome_analysis"
    effectiveness_path = f"{gold_root}/search_effectiveness"

    def search_outcome() -> dict[str, str]:
        build_search_outcome_mart(spark, stops, outcome_path, staging)
        return {"search_outcome_analysis": outcome_path}

    def crime_heatmap() -> dict[str, str]:
        return build_crime_marts(spark, crimes, gold_root)

    def search_effectiveness() -> dict[str, str]:
        build_search_effectiveness_mart(spark, stops, crimes, effectiveness_path)
        return {"search_effectiveness": effectiveness_path}

    builds = {"search_outcome": search_outcome, "crime_heatmap": crime_heatmap,
              "search_effectiveness": search_effectiveness}
    paths: dict[str, str] = {}
    for built in run_together(spark, *[builds[t] for t in selected]):
        paths.update(built)
    return _union([mart_summary(spark, m, paths[m]) for t in selected for m in GOLD_TASKS[t]])


def build_gold_all(spark: SparkSession, crimes: DataFrame, stops: DataFrame, gold_root: str,
                   staging: str) -> DataFrame:
    """One gold run: all six marts, each from its proper input; one summary row per mart."""
    return build_gold(spark, crimes, stops, gold_root, staging, "all")


def crime_marts_summary(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    return _union([mart_summary(spark, m, p) for m, p in paths.items()])
