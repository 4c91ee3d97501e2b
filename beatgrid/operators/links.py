"""Classes of things that are linked to each other, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatgrid.sources.tables import stored


def classes_of_links(links: DataFrame) -> DataFrame:
    """Smallest id reachable over ``links`` (id, leader), for every id that has a link.

    Each pass joins every id's neighbours to the smallest of them, first
    those above it, then those below; a chain halves with each pass.
    """
    edges = stored(links.select(F.greatest("id", "leader").alias("u"), F.least("id", "leader").alias("v"))
                   .where("u <> v").distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("w")).withColumn("w", F.least("u", "w"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("w").alias("v")).distinct()
        large = stored(large, "links")
        least = large.groupBy("u").agg(F.min("v").alias("w"))
        small = (large.join(least, "u").select(F.col("v").alias("u"), F.col("w").alias("v")).where("u <> v")
                 .unionByName(least.select("u", F.col("w").alias("v"))).distinct())
        small = stored(small, "links")
        if small.count() == edges.count() and small.join(edges, ["u", "v"], "left_anti").isEmpty():
            return small.select(F.col("u").alias("id"), F.col("v").alias("class_id"))
        edges = small
