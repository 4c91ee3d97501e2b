"""The plan properties that keep the jobs cheap on large inputs.

Results are checked elsewhere; these tests pin how Spark runs the key jobs:
pair counts join per-side aggregates (never the records themselves),
survivors and counts are reduced before their shuffle, marts read only the
columns they use, and lookups and batch selections reach the Parquet scan.
"""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from beatgrid import jobs, schemas
from beatgrid.functions.columns import long_id, short_id
from beatgrid.operators import merge
from beatgrid.plans import bronze, incremental
from beatgrid.sources import monthly
from tests.conftest import spark_rows, tables_dir

SCALE = "sf0.001"


def _plan(df, mode: str = "formatted") -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), mode)


def _optimized_tree(df) -> list[tuple[int, str]]:
    """(depth, operator name) of each node of the optimized logical plan."""
    nodes = []
    for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines():
        m = re.match(r"^([ :|+\-]*)(\w+)", line)
        if m:
            nodes.append((len(m.group(1)), m.group(2)))
    return nodes


def _join_children(tree: list[tuple[int, str]]) -> list[list[str]]:
    """The operator names directly under each join."""
    out = []
    for i, (depth, name) in enumerate(tree):
        if name != "Join":
            continue
        children = []
        for d, n in tree[i + 1:]:
            if d <= depth:
                break
            if d == depth + 3:
                children.append(n)
        out.append(children)
    return out


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<.*>)", plan)


def test_pair_counts_join_aggregates_not_records(spark):
    for job in (jobs.search_effectiveness, jobs.stop_crime_pair_counts):
        joins = _join_children(_optimized_tree(job(spark, tables_dir(SCALE))))
        assert joins, "expected a join"
        for children in joins:
            assert children == ["Aggregate", "Aggregate"], children


def test_survivors_are_reduced_before_the_shuffle(spark):
    """Final survivor aggregate above the key shuffle, partial one below it (map side)."""
    lines = _plan(jobs.silver_crimes(spark, tables_dir(SCALE)), "simple").splitlines()
    final = next(i for i, line in enumerate(lines) if "functions=[min(struct(" in line)
    shuffle = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(persistent_id" in line)
    partial = next(i for i, line in enumerate(lines) if "functions=[partial_min(struct(" in line)
    assert final < shuffle < partial


def test_marts_read_only_the_columns_they_use(spark):
    for job in (jobs.crime_trend, jobs.street_totals, jobs.outcome_stats):
        schemas = _read_schemas(_plan(job(spark, tables_dir(SCALE))))
        assert schemas
        for schema in schemas:
            assert "context" not in schema, schema


def test_counts_aggregate_map_side(spark):
    plan = _plan(jobs.crime_trend(spark, tables_dir(SCALE)))
    assert "partial_count(1)" in plan


def test_lookup_and_batch_selection_reach_the_scan(spark):
    lookup = _plan(jobs.crime_lookup_by_id(spark, tables_dir(SCALE), 12345))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(id,12345\)", lookup)
    landed = jobs.landed_crimes(spark, tables_dir(SCALE))
    stamp = landed.select(F.max("ingestion_time")).first()[0]
    one_batch = _plan(landed.where(F.col("ingestion_time") == F.lit(stamp)))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(ingestion_time", one_batch)


def test_merging_a_small_batch_does_not_shuffle_existing_silver(spark, scratch):
    """Existing rows of keys without new rows leave through a broadcast anti join."""
    landed = jobs.landed_crimes(spark, tables_dir(SCALE))
    last = landed.select(F.max("ingestion_time")).first()[0]
    spec = merge.dataset(schemas.CRIMES)
    path = f"{scratch}/silver"
    spec.merge(spec.clean(landed.where(F.col("ingestion_time") < last))).write.parquet(path)
    merged = spec.merge_into(spark.read.parquet(path),
                             spec.clean(landed.where(F.col("ingestion_time") == last)))
    merged.collect()
    final = _plan(merged, "simple")
    assert re.search(r"BroadcastHashJoin .*LeftAnti", final)


def test_first_merge_shuffles_whole_rows_once(spark):
    """Survivors are found in the shuffle that also deals them out by month."""
    spec = merge.dataset(schemas.CRIMES)
    lines = _plan(spec.merge_in_months(spec.clean(jobs.landed_crimes(spark, tables_dir(SCALE)))), "simple").splitlines()
    dealt = next(i for i, line in enumerate(lines) if "Exchange rangepartitioning(stored_month" in line)
    assert any("functions=[min(struct(" in line for line in lines[:dealt])
    assert not any("Exchange" in line for line in lines[:dealt])


def test_first_merge_shuffles_each_value_once_and_short_ids(spark):
    """Besides the silver columns only the month and a hash of the key are dealt out, and ids go as bytes."""
    spec = merge.dataset(schemas.CRIMES)
    cleaned = spec.clean(jobs.landed_crimes(spark, tables_dir(SCALE)))
    plan = _plan(spec.merge_in_months(cleaned))
    moved = re.search(r"Exchange\nInput \[(\d+)\]: .*\nArguments: rangepartitioning\(stored_month", plan)
    assert int(moved[1]) == len(cleaned.columns) + 2
    assert "unhex(persistent_id" in plan


def test_short_ids_give_back_the_same_text(spark):
    # Made-up ids: hexadecimal ones take half the bytes, others keep theirs.
    ids = ["0a" * 32, "0A" * 32, "abc", "", " 0a", "MISSING", "Tŷ", "01ff", None]
    rows = spark.createDataFrame([(i,) for i in ids], "id string").withColumn("short", short_id("id"))
    got = rows.select("id", long_id("short").alias("again"), F.length("short").alias("n")).collect()
    assert [r.again for r in got] == ids
    assert [r.n for r in got] == [33, 65, 4, 1, 4, 8, 4, 3, None]


def test_touched_months_shuffle_no_whole_keys(spark):
    """Months with re-landed crimes are found by short hashes, not by the long ids."""
    crimes = jobs.clean_crimes(spark, tables_dir(SCALE))
    plan = _plan(incremental.touched_months(crimes, crimes, crimes), "simple")
    assert "Exchange" in plan
    assert not re.search(r"Exchange hashpartitioning\([^)]*(persistent_id|_pid)", plan)


def test_bronze_compares_whole_rows_only_in_batches_with_repeats(spark):
    """Other rows reach the bronze files without a shuffle, and repeats are removed all the same."""
    landed = jobs.landed_crimes(spark, tables_dir(SCALE)).withColumn(bronze.BATCH_COLUMN, bronze.batch_id())
    first = landed.select(F.min("ingestion_time")).first()[0]
    twice = landed.unionByName(landed.where(F.col("ingestion_time") == first))
    got = bronze.without_repeats(twice)
    assert spark_rows(got) == spark_rows(twice.distinct())
    lines = _plan(got, "simple").splitlines()
    others = lines[:next(i for i, line in enumerate(lines) if "HashAggregate" in line)]
    assert any("LeftAnti" in line for line in others)
    assert not any("Exchange hashpartitioning" in line or "Exchange rangepartitioning" in line for line in others)


def test_a_merge_shuffles_no_kept_rows(spark, scratch):
    """Rows that stay in a rewritten month are copied, until many small files have gathered there."""
    rows = merge.silver_crimes(jobs.landed_crimes(spark, tables_dir(SCALE)))
    month = merge.dataset(schemas.CRIMES).month()
    version = monthly.write_months(spark, f"{scratch}/silver", rows, month)
    assert not version.crowded(spark, version.months)
    none = rows.where("false")
    for _ in range(2):
        version = monthly.write_months(spark, f"{scratch}/silver", none, month, version, version.months, kept=version.read(spark))
        assert spark_rows(version.read(spark)) == spark_rows(rows)
    small = version.read(spark).repartition(monthly.MANY_FILES + 5).withColumn(monthly.LAYOUT, month)
    crowded = monthly.write_months(spark, f"{scratch}/silver", small, None, version)
    assert crowded.crowded(spark, crowded.months)
    tidy = monthly.write_months(spark, f"{scratch}/silver", none, month, crowded, crowded.months, kept=crowded.read(spark))
    assert not tidy.crowded(spark, tidy.months)
    assert spark_rows(tidy.read(spark)) == spark_rows(rows)
