"""Reading and writing tables: landed inputs, silver and gold.

Tables are Parquet folders. Jobs that write take explicit paths; the
helpers here only add the conventions:

* Landed tables are read with their declared schema, so a missing column
  is null instead of an error and nothing is inferred.
* A table that is read and replaced in the same job (silver) is written as
  a new version folder and never overwritten in place: Parquet has no
  snapshot isolation, and overwriting a folder that the running plan still
  reads deletes its input.
* Scratch and intermediate tables go under the shared folder named by
  ``spark.checkpoint.dir``, visible to every executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from beatgrid import schemas

COMPRESSION = "zstd"  # ids are long hexadecimal texts, which take half the space of Spark's default

LANDED_SCHEMAS = {
    "crime_records": schemas.landed(schemas.CRIME),
    "crime_corrections": schemas.landed(schemas.CRIME),
    "stop_searches": schemas.landed(schemas.STOP),
    "force_profiles": schemas.landed(schemas.FORCE),
    "crime_categories": schemas.landed(schemas.CATEGORY),
    "fetch_log": schemas.FETCH_LOG,
    "areas": schemas.AREAS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of ``tables_dir`` by name, under its declared schema when it has one."""
    reader = spark.read
    schema = LANDED_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return d.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/beatgrid/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """``df`` written once to ``path``, by default under ``spark.checkpoint.dir``, and read back.

    Later steps read the files: they neither repeat the work that made them
    nor depend on the executors that did it.
    """
    spark = df.sparkSession
    path = path or new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# Hadoop file-system access through the session, so paths work on any store.

def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def folder_names(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """Names in a folder that fit a glob pattern, in order."""
    fs, p = _fs_path(spark, f"{path}/{pattern}")
    return sorted(status.getPath().getName() for status in fs.globStatus(p) or [])


def stored_size(spark: SparkSession, *paths: str) -> tuple[int, int]:
    """Number of files in the given folders, and their bytes."""
    found = [fs.getContentSummary(p) for fs, p in (_fs_path(spark, path) for path in paths)]
    return sum(s.getFileCount() for s in found), sum(s.getLength() for s in found)


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the caller made itself in the same run."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or replace one small file."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(content))
    out.close()


def write_marker(spark: SparkSession, path: str, note: str = "") -> None:
    """Create a marker file that records a finished step, with a short note for later steps."""
    write_file(spark, path, note.encode())


def read_marker(spark: SparkSession, path: str) -> str:
    """The note of a marker file."""
    fs, p = _fs_path(spark, path)
    source = fs.open(p)
    try:
        return bytes(source.readAllBytes()).decode()
    finally:
        source.close()


# Writes ----------------------------------------------------------------------

def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned table, rows and schema."""
    df.write.mode("overwrite").parquet(path)


def overwrite_partitioned(df: DataFrame, path: str, by: list[str], dynamic: bool = False) -> None:
    """Write a table laid out by ``by``.

    Static (the default) replaces the whole table and its schema. Dynamic
    replaces only the partitions that ``df`` holds rows for and leaves the
    others as stored. The ``rebalance`` hint clusters rows by the layout
    columns and lets adaptive execution split oversized and merge small
    partitions, so each folder gets a few well-sized files rather than one
    small file per task.
    """
    mode = "dynamic" if dynamic else "static"
    (df.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", mode)
       .partitionBy(*by).parquet(path))


def merged_schema_frame(spark: SparkSession, df: DataFrame, old_schema: T.StructType | None) -> DataFrame:
    """``df`` widened with the old table's extra columns, as typed nulls.

    Columns of ``df`` come first in their order, then old columns it lacks.
    """
    if old_schema is None:
        return df
    empty_old = spark.createDataFrame([], old_schema)
    widened = df.unionByName(empty_old, allowMissingColumns=True)
    return widened


def overwrite_merge_schema(spark: SparkSession, df: DataFrame, path: str, staging: str) -> None:
    """Replace a table's rows while keeping its earlier columns (as nulls) and adding new ones.

    The new rows are written to ``staging`` first, because the old table's
    schema is read from ``path`` and a plan must never overwrite the folder
    it reads. Then the staged rows replace the table.
    """
    old_schema = spark.read.parquet(path).schema if path_exists(spark, path) else None
    widened = merged_schema_frame(spark, df, old_schema)
    widened.write.mode("overwrite").parquet(staging)
    spark.read.parquet(staging).write.mode("overwrite").parquet(path)


def register_table(spark: SparkSession, name: str, path: str, partitioned: bool = False) -> None:
    """Drop any earlier catalog entry and register ``path`` anew under ``name``."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    if partitioned:
        spark.catalog.recoverPartitions(name)


# Versioned tables --------------------------------------------------------------

VERSION_PREFIX = "version="
DONE_MARKER = "_DONE"


def _version_name(n: int) -> str:
    return f"{VERSION_PREFIX}{n:010d}"


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions of a versioned table whose write finished, oldest first.

    One glob over the finish markers lists them all, so finding the newest
    version costs one listing call however many versions are kept.
    """
    fs, pattern = _fs_path(spark, f"{root}/{VERSION_PREFIX}*/{DONE_MARKER}")
    markers = fs.globStatus(pattern) or []
    out = []
    for status in markers:
        name = status.getPath().getParent().getName()
        digits = name[len(VERSION_PREFIX):]
        if digits.isdigit():
            out.append(int(digits))
    return sorted(out)


def latest_version_path(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """Folder of the newest finished version (optionally older than ``before``)."""
    versions = [v for v in committed_versions(spark, root) if before is None or v < before]
    return f"{root}/{_version_name(versions[-1])}" if versions else None


def version_path(root: str, version: int) -> str:
    return f"{root}/{_version_name(version)}"


def version_note(spark: SparkSession, root: str, version: int) -> str:
    """What ``write_version`` noted in the finish marker of a version."""
    return read_marker(spark, f"{version_path(root, version)}/{DONE_MARKER}")


def write_version(spark: SparkSession, df: DataFrame, root: str, version: int, note: str = "",
                  by: tuple[str, ...] = ()) -> str:
    """Write ``df``, laid out by ``by``, as version ``version`` of a versioned table and mark it finished.

    Writing the same version again (a retried step) replaces it, so a
    restart repeats no work twice; readers only see finished versions.
    """
    path = version_path(root, version)
    (df.write.mode("overwrite").option("compression", COMPRESSION)
       .option("partitionOverwriteMode", "static").partitionBy(*by).parquet(path))
    write_marker(spark, f"{path}/{DONE_MARKER}", note)
    return path


def remove_version(spark: SparkSession, root: str, version: int) -> None:
    """Delete one version folder. Callers only remove versions they wrote in the same run.

    The finish marker goes first, so a version whose files are half deleted
    (a recursive delete is not atomic on object stores) is never taken for
    a finished one.
    """
    path = f"{root}/{_version_name(version)}"
    fs, marker = _fs_path(spark, f"{path}/{DONE_MARKER}")
    fs.delete(marker, False)
    fs.delete(_fs_path(spark, path)[1], True)

