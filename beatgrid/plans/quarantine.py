"""Quarantine: store the problems found in landed rows and pass the rest on.

The problem rows are written to a quarantine table. Rows without problems
continue unchanged, through the same check expression, so the two outputs
partition the input exactly: no row is both flagged and passed on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from beatgrid.operators.quality import (
    crime_problems,
    crimes_without_problems,
    stop_problems,
    stops_without_problems,
)


def quarantine(spark: SparkSession, landed: DataFrame,
               problems: Callable[[DataFrame], DataFrame],
               flagged: Callable[[DataFrame], DataFrame],
               quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Write ``problems(landed)`` to ``quarantine_path``.

    Returns the stored problem rows and the rows that passed every check.
    """
    problems(landed).write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(quarantine_path), flagged(landed)


def quarantine_crimes(spark: SparkSession, landed: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    return quarantine(spark, landed, crime_problems, crimes_without_problems, path)


def quarantine_stops(spark: SparkSession, landed: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    return quarantine(spark, landed, stop_problems, stops_without_problems, path)
