"""Silver refresh: landed batches -> bronze -> one current row per record key.

Silver is stored by month (``sources/monthly.py``). A refresh finds the keys
whose row the new batches change and rewrites only the months that hold those
rows, before or after. It never overwrites files that it reads, so a failure
leaves the previous version intact, and a rerun recomputes the same next one.
A version notes the last bronze load it absorbed, so loads that reached bronze
before a stop are merged by the next run, and no refresh scans bronze to find
them. Streams write the same versions and keep that note.

Every version but the first also stores its changes (each changed key's row
before and after), from which marts are kept current.

For crimes, stops and forces the cleaning is row by row, so only the new
loads are read, cleaned and merged into the previous version. Category
cleaning first reduces rows by name across all landings, so categories (a
list of fixed size) are rebuilt from the whole of bronze on every refresh.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatgrid import schemas
from beatgrid.operators.merge import Dataset, additions, dataset, hash_list, key_hash, rows_by_hash, rows_by_key
from beatgrid.plans.bronze import BATCH_COLUMN, FEW_ROWS, NAME_COLUMN, Span, are_few, batch_id, finished_loads, load_bronze, read_loads
from beatgrid.sources import monthly
from beatgrid.sources.tables import COMPRESSION, new_work_dir, path_exists, remove_path, stored

ROW_WISE_CLEANING = {schemas.CRIMES: True, schemas.STOPS: True, schemas.FORCES: True,
                     schemas.CATEGORIES: False}
COLLAPSE_REPEATS = {schemas.CRIMES: True, schemas.STOPS: False, schemas.FORCES: False,
                    schemas.CATEGORIES: False}
LAST_LOAD = "last_bronze_load"


def latest_silver(spark: SparkSession, silver_root: str) -> DataFrame | None:
    """The newest finished silver version, or None before the first load."""
    newest = monthly.newest(spark, silver_root)
    return newest.read(spark) if newest else None


def changes_path(silver_root: str, version: int) -> str:
    return f"{silver_root}/changes/version={version:010d}"


def changes_since(spark: SparkSession, silver_root: str, version: int) -> DataFrame | None:
    """Changes (``before``, ``after``) of all versions after ``version``, or None if some are not stored."""
    newest = monthly.newest(spark, silver_root)
    paths = [changes_path(silver_root, v) for v in range(version + 1, newest.number + 1)]
    if not paths or not all(path_exists(spark, p) for p in paths):
        return None
    return reduce(DataFrame.unionByName, [spark.read.parquet(p) for p in paths])


def _months(rows: DataFrame) -> list[str]:
    """The distinct values of a month column: a few hundred at most."""
    return [r[0] for r in rows.distinct().collect()]


def merge_rows(spark: SparkSession, data_type: str, silver_root: str, incoming: DataFrame,
               notes: dict | None = None, few: bool = False) -> monthly.Version:
    """Merge cleaned rows into stored silver and return the version that holds the result.

    Only the key columns of silver are scanned to find the rows that may
    compete with ``incoming``, by short hashes of the keys. Only rows whose
    hash occurs more than once are brought together to choose survivors; the
    others have new keys and are added as they are. Without any change there
    is no new version, unless ``notes`` differ from those stored; by default
    these stay.

    ``few`` tells that ``incoming`` is short enough to be sent to every task.
    No lists of hashes are stored then: for a small batch, writing them takes
    longer than the merge itself.
    """
    spec = dataset(data_type)
    previous = monthly.newest(spark, silver_root)
    if previous is None:
        return monthly.write_months(spark, silver_root, spec.merge_in_months(incoming), notes=notes)
    notes = previous.notes if notes is None else notes
    lists = new_work_dir(spark, "merge")
    changes = _changes_by_few(spark, spec, previous, incoming) if few else _changes(spark, spec, previous, incoming, lists)
    path = changes_path(silver_root, previous.number + 1)
    changes.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)
    remove_path(spark, lists)
    changes = spark.read.schema(changes.schema).parquet(path)
    changes = changes.coalesce(1) if few else changes
    after, before = changes.select("after.*"), changes.where("before is not null").select("before.*")
    months = after.select(spec.month().alias("month")).unionByName(before.select(spec.month().alias("month")))
    touched = _months(months.coalesce(1) if few else months)
    if not touched:
        return previous if notes == previous.notes else monthly.note(spark, previous, notes)
    rows = previous.read(spark, touched)
    if few:
        kept = rows_by_key(rows, before, spec.key, "left_anti")
    else:
        replaced = hash_list(before.select(key_hash(spec.key).alias("_hash")), f"{lists}/replaced")
        alike = rows_by_hash(rows, replaced, spec.key, "left_semi")
        kept = rows_by_hash(rows, replaced, spec.key, "left_anti").unionByName(rows_by_key(alike, before, spec.key, "left_anti"))
    merged = monthly.write_months(spark, silver_root, after, spec.month(), previous, touched, notes, kept, few, spec.ids)
    remove_path(spark, lists)
    return merged


def _changes(spark: SparkSession, spec: Dataset, previous: monthly.Version, incoming: DataFrame, lists: str) -> DataFrame:
    """What ``incoming`` changes in silver; the hashes that select the rows to compare are stored under ``lists``."""
    arriving = stored(incoming.groupBy(key_hash(spec.key).alias("_hash")).agg((F.count(F.lit(1)) > 1).alias("again")), "arriving", f"{lists}/arriving")
    hashed = previous.read(spark).select(key_hash(spec.key).alias("_hash"), spec.month().alias("month"))
    met = stored(hashed.join(arriving, "_hash", "left_semi").distinct(), "met", f"{lists}/met")
    contested = hash_list(met.select("_hash").unionByName(arriving.where("again").select("_hash")), f"{lists}/contested")
    competing = rows_by_hash(previous.read(spark, _months(met.select("month"))), contested, spec.key, "left_semi")
    return spec.changes(competing, rows_by_hash(incoming, contested, spec.key, "left_semi")).unionByName(
        additions(rows_by_hash(incoming, contested, spec.key, "left_anti")))


def _changes_by_few(spark: SparkSession, spec: Dataset, previous: monthly.Version, incoming: DataFrame) -> DataFrame:
    """``_changes`` for rows that every task can hold."""
    arriving = F.broadcast(incoming.select(key_hash(spec.key).alias("_hash")))
    return spec.changes(rows_by_hash(previous.read(spark), arriving, spec.key, "left_semi"), incoming)


def absorb_loads(spark: SparkSession, data_type: str, bronze_path: str, silver_root: str) -> monthly.Version | None:
    """Merge bronze loads not yet in silver into it; returns the newest silver version."""
    spec = dataset(data_type)
    loads = finished_loads(spark, bronze_path)
    previous = monthly.newest(spark, silver_root)
    absorbed = previous.notes.get(LAST_LOAD, 0) if previous else 0
    new = [n for n in loads if n > absorbed]
    if not new:
        return previous

    row_wise = ROW_WISE_CLEANING[data_type]
    rows = read_loads(spark, bronze_path, new if row_wise else loads).drop(BATCH_COLUMN, NAME_COLUMN)
    notes = {LAST_LOAD: loads[-1]}
    if row_wise:
        return merge_rows(spark, data_type, silver_root, spec.clean(rows), notes, are_few(spark, bronze_path, new))
    return monthly.write_months(spark, silver_root, spec.merge(spec.clean(rows)), spec.month(), previous, notes=notes)


def refresh_silver(spark: SparkSession, landed: DataFrame, data_type: str,
                   bronze_path: str, silver_root: str) -> DataFrame:
    """Load new landed batches into bronze once, then merge them into silver.

    ``landed`` is read with the dataset's declared schema. Rerunning with the
    same input, or after a failure at any step, gives the same silver.
    """
    dataset(data_type)
    load_bronze(spark, landed, bronze_path, COLLAPSE_REPEATS[data_type])
    newest = absorb_loads(spark, data_type, bronze_path, silver_root)
    return newest.read(spark) if newest else None


class Retention:
    """Keeps the two newest versions that one run wrote and retires its older ones.

    Storage then does not grow with the number of steps. Versions from
    earlier runs are never touched.
    """

    def __init__(self, spark: SparkSession, silver_root: str):
        self.spark, self.root = spark, silver_root
        newest = monthly.newest(spark, silver_root)
        self.earlier = [newest] if newest else []
        self.written: list[monthly.Version] = []

    def keep_newest(self) -> None:
        """Note a version written since the last call, if any, and retire what is no longer kept."""
        newest = monthly.newest(self.spark, self.root)
        if newest is None or newest.number in {v.number for v in self.earlier + self.written}:
            return
        self.written.append(newest)
        for old in self.written[:-2]:
            monthly.retire(self.spark, self.root, old.number, self.written[-2:])
            remove_path(self.spark, changes_path(self.root, old.number))
        del self.written[:-2]


def replay_batches(spark: SparkSession, landed: DataFrame, data_type: str,
                   bronze_path: str, silver_root: str) -> DataFrame:
    """Apply landed batches one at a time, oldest first, writing silver after each.

    This is what a schedule of refreshes does. Batches already absorbed by
    the newest silver version are skipped, so after a stop the replay
    resumes from the last written silver. Only the batch ids (one row per
    landing) are brought to the driver to order the steps.

    The landed rows are first stored in landing order, so that each step reads
    little more than its own batch.
    """
    dataset(data_type)
    path = new_work_dir(spark, "replay")
    landed = stored(landed.repartitionByRange("ingestion_time").sortWithinPartitions("ingestion_time"), "replay", path)
    batches = landed.groupBy(batch_id().alias("id")).agg(F.count(F.lit(1)).alias("n")).orderBy("id").collect()
    retention = Retention(spark, silver_root)
    for micros, n in batches:
        # A comparison on the column itself, so the scan skips other batches' pages.
        batch = landed.where(F.col("ingestion_time") == F.timestamp_micros(F.lit(micros)))
        batch = batch.coalesce(1) if n <= FEW_ROWS else batch  # finding repeats takes no shuffle then
        load_bronze(spark, batch, bronze_path, COLLAPSE_REPEATS[data_type], Span(micros, micros, n))
        absorb_loads(spark, data_type, bronze_path, silver_root)
        retention.keep_newest()
    remove_path(spark, path)
    return latest_silver(spark, silver_root)
