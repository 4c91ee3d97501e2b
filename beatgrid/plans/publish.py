"""Gold marts as catalog tables, so that analysts query them by name.

Marts with a month are laid out by it, and the catalog knows each month's
folder: a query for one month lists and reads only that month's files.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatgrid.plans.gold import MEASURES, MONTH_LAYOUT
from beatgrid.plans.together import run_together
from beatgrid.sources.tables import overwrite_partitioned, overwrite_table


def publish_table(spark: SparkSession, mart: DataFrame, name: str, path: str) -> None:
    """Store a mart in a new folder under ``path`` and register it as table ``name`` in place of an earlier one.

    Queries that still read the earlier publication keep its files. The
    table's columns are declared, so it also exists when the mart is empty.
    """
    path = f"{path}/{uuid.uuid4().hex}"
    by = MONTH_LAYOUT if set(MONTH_LAYOUT) <= set(mart.columns) else []
    if by:
        overwrite_partitioned(mart, path, by)
    else:
        overwrite_table(mart, path)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in mart.schema)
    layout = f"PARTITIONED BY ({', '.join(by)})" if by else ""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {layout} LOCATION '{path}'")
    if by:
        spark.catalog.recoverPartitions(name)


def publish_marts(spark: SparkSession, marts: dict[str, DataFrame], root: str) -> None:
    """Publish every mart under its name; they are stored at the same time."""
    run_together(spark, *[lambda name=name, mart=mart: publish_table(spark, mart, name, f"{root}/{name}")
                          for name, mart in marts.items()])


def published_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """Rows and total measure of the published tables, per month for those laid out by month."""
    def counted(name: str) -> DataFrame:
        table = spark.table(name)
        sums = [F.count(F.lit(1)).alias("row_count"), F.coalesce(F.sum(MEASURES[name]), F.lit(0)).cast("long").alias("measure_total")]
        if set(MONTH_LAYOUT) <= set(table.columns):
            rows = table.groupBy(*MONTH_LAYOUT).agg(*sums)
        else:
            rows = table.agg(*sums).withColumns({c: F.lit(None).cast("int") for c in MONTH_LAYOUT})
        return rows.select(F.lit(name).alias("table_name"), *MONTH_LAYOUT, "row_count", "measure_total")

    return reduce(DataFrame.unionByName, map(counted, names))
