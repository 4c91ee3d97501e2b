"""Tables stored by month, of which a change rewrites only the months that it touches.

Every version is a numbered folder with the months that changed, and a finish
marker that lists for each month of the table which version's folder holds
it. Readers follow the list of one finished version, so they always see a
whole table; a version that was not finished is never read and is replaced by
the next one. Rows without a month share one entry of the list.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatgrid.functions.columns import long_id, short_id
from beatgrid.sources.tables import (
    COMPRESSION,
    DONE_MARKER,
    committed_versions,
    folder_names,
    remove_path,
    stored_size,
    version_note,
    version_path,
    write_marker,
)

LAYOUT = "stored_month"
NO_MONTH = "none"
MANY_FILES = 8
SMALL_FILE = 32_000_000


@dataclass(frozen=True)
class Version:
    """A finished version: its schema, the version that holds each month, and notes of the job that wrote it."""

    root: str
    number: int
    schema: T.StructType
    months: dict[str, int]
    notes: dict = field(default_factory=dict)

    def read(self, spark: SparkSession, months: Iterable[str] | None = None) -> DataFrame:
        """All rows, or those of the given months; only their files are opened."""
        paths = self.folders(months)
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def folders(self, months: Iterable[str] | None = None) -> list[str]:
        wanted = self.months if months is None else sorted(set(months) & set(self.months))
        return [f"{version_path(self.root, self.months[m])}/{LAYOUT}={m}" for m in wanted]

    def crowded(self, spark: SparkSession, months: Iterable[str]) -> bool:
        """Whether the given months lie in many small files."""
        folders = self.folders(months)
        files, size = stored_size(spark, *folders)
        return files > MANY_FILES * len(folders) and size < SMALL_FILE * files


def month_text(year: Column, month: Column) -> Column:
    """``yyyy-MM``, or ``NO_MONTH`` where either part is null."""
    return F.coalesce(F.concat(F.lpad(year.cast("string"), 4, "0"), F.lit("-"), F.lpad(month.cast("string"), 2, "0")),
                      F.lit(NO_MONTH))


def version(spark: SparkSession, root: str, number: int) -> Version:
    noted = json.loads(version_note(spark, root, number))
    return Version(root, number, T.StructType.fromJson(noted["schema"]), noted["months"], noted["notes"])


def newest(spark: SparkSession, root: str) -> Version | None:
    """The newest finished version, or None before the first."""
    finished = committed_versions(spark, root)
    return version(spark, root, finished[-1]) if finished else None


def write_months(spark: SparkSession, root: str, rows: DataFrame, month: Column | None = None, previous: Version | None = None,
                 touched: Iterable[str] | None = None, notes: dict | None = None, kept: DataFrame | None = None,
                 together: bool = False, ids: Iterable[str] = ()) -> Version:
    """Store ``rows`` as the new content of the ``touched`` months and keep the others of ``previous``.

    ``month`` gives each row's month as text; without it, the rows have a
    column ``LAYOUT`` and are already dealt out by it. Without ``touched``,
    they replace the whole table. A touched month without rows leaves the list.

    ``kept`` are further rows, read from the touched months of ``previous``.
    They lie together by month already and are written without a shuffle,
    unless many small files have gathered there. ``together`` tells that
    ``rows`` are few and in one partition, so they need no shuffle either.
    ``ids`` are columns of long hexadecimal text, which a shuffle moves in half
    the space.
    """
    number = previous.number + 1 if previous else 1
    path = version_path(root, number)
    if kept is not None and previous.crowded(spark, touched):
        rows, kept, together = rows.unionByName(kept), None, False
    dealt = rows if month is None else rows.withColumn(LAYOUT, month)
    if month is not None and not together:
        dealt = (dealt.withColumns({c: short_id(c) for c in ids}).hint("rebalance", LAYOUT)
                 .withColumns({c: long_id(c) for c in ids}))
    if kept is not None:
        dealt = dealt.unionByName(kept.withColumn(LAYOUT, month))
    (dealt.write.mode("overwrite").option("compression", COMPRESSION)
          .option("partitionOverwriteMode", "static").partitionBy(LAYOUT).parquet(path))
    written = {name.partition("=")[2]: number for name in folder_names(spark, path, f"{LAYOUT}=*")}
    before = previous.months if previous and touched is not None else {}
    months = {m: v for m, v in before.items() if m not in set(touched or ())} | written
    return _finish(spark, Version(root, number, rows.drop(LAYOUT).schema, months, notes or {}))


def note(spark: SparkSession, previous: Version, notes: dict) -> Version:
    """A version with the same rows and other notes."""
    return _finish(spark, Version(previous.root, previous.number + 1, previous.schema, previous.months, notes))


def _finish(spark: SparkSession, new: Version) -> Version:
    listed = {"schema": new.schema.jsonValue(), "months": new.months, "notes": new.notes}
    write_marker(spark, f"{version_path(new.root, new.number)}/{DONE_MARKER}", json.dumps(listed))
    return new


def retire(spark: SparkSession, root: str, number: int, kept: list[Version]) -> None:
    """Withdraw a version and delete those of its months that no version of ``kept`` lists.

    Callers only retire versions that they wrote in the same run. The finish
    marker goes first, so a half-deleted version is never taken for a
    finished one.
    """
    path = version_path(root, number)
    remove_path(spark, f"{path}/{DONE_MARKER}")
    listed = {m for v in kept for m, holder in v.months.items() if holder == number}
    for name in folder_names(spark, path, f"{LAYOUT}=*"):
        if name.partition("=")[2] not in listed:
            remove_path(spark, f"{path}/{name}")
    if not listed:
        remove_path(spark, path)
