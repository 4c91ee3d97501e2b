"""Schema drift in API responses: undeclared fields that records carry, and declared ones that they lack."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatgrid import schemas
from beatgrid.sources.responses import landed_responses


def response_schema_drift(responses: DataFrame) -> DataFrame:
    """Per data type, every field that is declared for it or occurs in its records.

    Records are the objects in landed response bodies, read as variants, so
    no schema hides a field; only top-level names count. ``present_count``
    counts records with the field, ``null_count`` those where it is JSON null.
    ``first_seen`` and ``last_seen`` are the oldest and newest fetch with it.
    """
    fields = F.expr("try_variant_get(record, '$', 'map<string, variant>')")
    named = F.transform(F.map_entries("fields"), lambda e: F.struct(e["key"].alias("field"), F.is_variant_null(e["value"]).alias("is_null")))
    whole = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(False).alias("is_null")))  # counts the record itself
    found = (landed_responses(responses)
             .select("data_type", "fetched_at", F.explode(F.from_json("body", "array<variant>")).alias("record"))
             .select("data_type", "fetched_at", fields.alias("fields")).where("fields is not null")
             .select("data_type", "fetched_at", F.inline(F.concat(whole, named)))
             .groupBy("data_type", "field")
             .agg(F.count(F.lit(1)).alias("n"), F.count_if("is_null").alias("null_count"),
                  F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen")))

    declared = F.array().cast("array<string>")
    for data_type in schemas.DATA_TYPES:
        names = F.array(*[F.lit(n) for n in schemas.record_schema(data_type).names])
        declared = F.when(F.col("data_type") == data_type, names).otherwise(declared)
    records = found.where("field is null").select("data_type", F.col("n").alias("record_count"), declared.alias("names"))
    listed = records.select("data_type", F.explode("names").alias("field"), F.lit(True).alias("declared"))
    present = found.where("field is not null").withColumnRenamed("n", "present_count")
    return (listed.join(present, ["data_type", "field"], "full").join(records, "data_type").select(
        "data_type", "field", F.coalesce("declared", F.lit(False)).alias("declared"), "record_count",
        F.coalesce("present_count", F.lit(0)).alias("present_count"),
        F.coalesce("null_count", F.lit(0)).alias("null_count"), "first_seen", "last_seen"))
