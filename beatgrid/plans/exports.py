"""CSV exports of the gold marts for BI tools, and a manifest that describes them.

An export loses nothing: null is an empty field and empty text a quoted one,
quotes are doubled, and line breaks, backslashes and outer spaces stay.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatgrid.plans.together import run_together

CSV = {"header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
       "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}


def export_csv(mart: DataFrame, path: str) -> None:
    """Write a mart as CSV files with a header each, in place of an earlier export."""
    mart.write.mode("overwrite").options(**CSV).csv(path)


def read_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """An exported mart with the rows it was written from.

    While reading, a text that no field can hold stands for empty fields, so
    that these stay apart from quoted empty text.
    """
    reading = {"nullValue": uuid.uuid4().hex, "emptyValue": "", "multiLine": "true"}
    return spark.read.schema(schema).options(**CSV | reading).csv(path)


def manifest(export: DataFrame, mart: str) -> DataFrame:
    """One row per column of an export: place, rows, nulls and distinct values."""
    columns = export.columns
    counts = export.agg(F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(f"filled{i}") for i, c in enumerate(columns)],
                        *[F.count_distinct(c).alias(f"distinct{i}") for i, c in enumerate(columns)])
    described = [F.struct(
        F.lit(mart).alias("mart"), F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.col("rows").alias("row_count"),
        (F.col("rows") - F.col(f"filled{i}")).alias("null_count"), F.col(f"distinct{i}").alias("distinct_count"))
        for i, c in enumerate(columns)]
    return counts.select(F.inline(F.array(*described)))


def export_marts(spark: SparkSession, marts: dict[str, DataFrame], export_root: str) -> DataFrame:
    """Export every mart to a folder of its name; returns the manifest of the exports as read back."""
    run_together(spark, *[lambda name=name, mart=mart: export_csv(mart, f"{export_root}/{name}") for name, mart in marts.items()])
    return reduce(DataFrame.unionByName, [manifest(read_export(spark, f"{export_root}/{name}", mart.schema), name)
                                          for name, mart in marts.items()])
