"""Bronze: landed batches appended once each, under the declared schema.

A batch is every landed row sharing one ``ingestion_time``; its id is that
time in UTC microseconds, kept in a ``batch_id`` column. Batches landed as
raw files also have the file's name, which keeps apart those fetched at the
same moment. Every load is a
numbered folder of its own, whose files hold rows as they landed: many fetches
share a file, and writing them moves no rows between executors.

Spark moves a job's files into place one by one, so a load that is stopped
may leave some of them. It has no finish marker then: readers ignore its
folder and the next load replaces it. A batch in a finished load is complete,
so a rerun adds exactly the batches that are missing.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatgrid.sources.raw import read_raw
from beatgrid.sources.tables import committed_versions, stored, version_note, version_path, write_version

BATCH_COLUMN = "batch_id"
NAME_COLUMN = "batch_name"
LAST_BATCH = "last_batch"
MOST_ROWS = "most_rows"
FEW_ROWS = 50_000
FEW_LOADS = 20


class Span(NamedTuple):
    """Ids of the first and the last batch of some landed rows, and how many rows these are."""

    first: int | None
    last: int | None
    rows: int


def batch_id(ts_col: str = "ingestion_time"):
    """A batch's id: its landing time in UTC microseconds."""
    return F.unix_micros(F.col(ts_col))


def finished_loads(spark: SparkSession, bronze_path: str) -> list[int]:
    """Numbers of the loads that finished, oldest first."""
    return committed_versions(spark, bronze_path)


def read_loads(spark: SparkSession, bronze_path: str, loads: list[int]) -> DataFrame:
    """Rows of the given finished loads (at least one), under the schema that the newest one noted."""
    schema = T.StructType.fromJson(json.loads(version_note(spark, bronze_path, loads[-1])))
    rows = spark.read.schema(schema).option("basePath", bronze_path)
    return rows.parquet(*[version_path(bronze_path, n) for n in loads]).select(schema.names)


def last_batch(spark: SparkSession, bronze_path: str, loads: list[int]) -> int | None:
    """The newest batch id in the given finished loads, which are all there are; later loads note it."""
    noted = json.loads(version_note(spark, bronze_path, loads[-1]))
    return noted[LAST_BATCH] if LAST_BATCH in noted else read_loads(spark, bronze_path, loads).agg(F.max(BATCH_COLUMN)).first()[0]


def are_few(spark: SparkSession, bronze_path: str, loads: list[int]) -> bool:
    """Whether the given loads are known to hold few rows together."""
    noted = [json.loads(version_note(spark, bronze_path, n)).get(MOST_ROWS, FEW_ROWS + 1) for n in loads[:FEW_LOADS]]
    return len(loads) <= FEW_LOADS and sum(noted) <= FEW_ROWS


def load_bronze(spark: SparkSession, landed: DataFrame, bronze_path: str,
                collapse_repeats: bool, span: Span | None = None) -> None:
    """Add the batches of ``landed`` that bronze lacks, as one more load.

    Which batches bronze holds is read only from the batch-id range of the
    incoming rows, so a load scans what it adds to, not all of bronze, and
    nothing where all rows landed after the newest batch there. A first
    load without rows still notes the schema; later ones that add nothing leave
    no load.

    ``collapse_repeats`` removes rows repeated with every column equal within
    a batch: for crimes such a repeat is one batch landed twice. Stops keep
    repeats, since identical stop rows can be different people searched
    together.

    ``span`` saves counting the rows where the caller has done so.
    """
    name = F.col("file_name") if "file_name" in landed.columns else F.lit(None)
    rows = landed.withColumns({BATCH_COLUMN: batch_id(), NAME_COLUMN: name.cast("string")}).drop("file_name")
    loads = finished_loads(spark, bronze_path)
    noted = rows.schema.jsonValue()
    if loads:
        span = span or Span(*rows.agg(F.min(BATCH_COLUMN), F.max(BATCH_COLUMN), F.count(F.lit(1))).first())
        if span.first is None:
            return
        newest = last_batch(spark, bronze_path, loads)
        if newest is not None and span.first <= newest:
            loaded = read_loads(spark, bronze_path, loads).where(F.col(BATCH_COLUMN).between(span.first, span.last))
            # Stored, so that Spark knows how short the list is and does not shuffle the rows to join it.
            held = stored(loaded.select(F.col(BATCH_COLUMN).alias("_id"), F.col(NAME_COLUMN).alias("_name")).distinct(), "bronze")
            same = (F.col(BATCH_COLUMN) == F.col("_id")) & F.col(NAME_COLUMN).eqNullSafe(F.col("_name"))
            rows = rows.join(held, same, "left_anti")
            if rows.isEmpty():
                return
        noted[LAST_BATCH] = span.last if newest is None else max(newest, span.last)
    if span:
        noted[MOST_ROWS] = span.rows
    if collapse_repeats:
        rows = rows.distinct() if span and span.rows <= FEW_ROWS else without_repeats(rows)
    write_version(spark, rows, bronze_path, loads[-1] + 1 if loads else 1, note=json.dumps(noted))


def without_repeats(rows: DataFrame) -> DataFrame:
    """Rows that are equal in every column, once.

    Short hashes tell which batches hold repeats; only their rows are compared whole.
    """
    hashed = rows.select(F.col(BATCH_COLUMN).alias("_batch"), F.hash(*rows.columns).alias("_hash"))
    again = stored(hashed.groupBy("_batch", "_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_batch").distinct(), "repeats")
    same = F.col(BATCH_COLUMN).eqNullSafe(F.col("_batch"))
    return rows.join(again, same, "left_anti").unionByName(rows.join(again, same, "left_semi").distinct())


def read_bronze(spark: SparkSession, bronze_path: str, columns: list[str]) -> DataFrame:
    """All bronze rows with the landed columns (layout and batch columns dropped)."""
    return read_loads(spark, bronze_path, finished_loads(spark, bronze_path)).select(*columns)


def landed_from_raw(spark: SparkSession, raw_dataset_path: str, log: DataFrame,
                    data_type: str) -> DataFrame:
    """Records of the raw JSON batches of one dataset, with their file's name and landing time.

    Raw batches sit in ``file_name=...`` folders and are read with the
    dataset's declared schema. Each record's ``ingestion_time`` is the
    ``timestamp_fetched`` of the log row naming its batch; the log has one
    row per landed batch, so the join never repeats a record, and batches
    not in the log (landed but not yet logged) are left for the next load.
    """
    records = read_raw(spark, raw_dataset_path, data_type)
    stamps = log.where(F.col("file_name").isNotNull()).select(
        "file_name", F.col("timestamp_fetched").alias("ingestion_time"))
    fields = [f.name for f in records.schema.fields if f.name != "file_name"]
    return records.join(stamps, "file_name", "inner").select(*fields, "ingestion_time", "file_name")
