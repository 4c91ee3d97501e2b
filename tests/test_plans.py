"""Storing jobs: reruns, restarts, batch order and the laws of the stored marts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from beatgrid import jobs, schemas
from beatgrid.operators import clean, crime_marts, merge
from beatgrid.plans import bronze, gold, incremental, silver
from beatgrid.sources.tables import read_table
from tests.conftest import assert_same_rows, spark_rows, tables_dir

ODD = "odd"


def test_bronze_loads_each_batch_once(spark, scratch):
    landed = read_table(spark, tables_dir(ODD), "crime_records")
    path = os.path.join(scratch, "bronze")
    bronze.load_bronze(spark, landed, path, collapse_repeats=True)
    bronze.load_bronze(spark, landed, path, collapse_repeats=True)
    stored = bronze.read_bronze(spark, path, landed.columns)
    assert spark_rows(stored) == spark_rows(landed.distinct())


def test_bronze_keeps_identical_stops(spark, scratch):
    landed = read_table(spark, tables_dir(ODD), "stop_searches")
    path = os.path.join(scratch, "bronze")
    bronze.load_bronze(spark, landed, path, collapse_repeats=False)
    bronze.load_bronze(spark, landed, path, collapse_repeats=False)
    assert spark_rows(bronze.read_bronze(spark, path, landed.columns)) == spark_rows(landed)


def test_refresh_in_any_batch_split_equals_full_merge(spark, scratch):
    landed = read_table(spark, tables_dir(ODD), "crime_records")
    want = spark_rows(merge.silver_crimes(landed))
    cut = landed.select(F.percentile_approx(F.unix_micros("ingestion_time"), 0.5)).first()[0]
    late = landed.where(F.unix_micros("ingestion_time") > cut)
    early = landed.where(F.unix_micros("ingestion_time") <= cut)
    root = os.path.join(scratch, "late_first")
    silver.refresh_silver(spark, late, schemas.CRIMES, f"{root}/bronze", f"{root}/silver")
    got = silver.refresh_silver(spark, early, schemas.CRIMES, f"{root}/bronze", f"{root}/silver")
    assert spark_rows(got) == want
    again = silver.refresh_silver(spark, landed, schemas.CRIMES, f"{root}/bronze", f"{root}/silver")
    assert spark_rows(again) == want


@pytest.mark.parametrize("table, data_type", [("crime_records", schemas.CRIMES),
                                              ("stop_searches", schemas.STOPS)])
def test_merging_into_silver_equals_a_full_merge(spark, table, data_type):
    """Only keys with new rows are aggregated again; the result is the full merge's."""
    landed = read_table(spark, tables_dir(ODD), table)
    spec = merge.dataset(data_type)
    cut = landed.select(F.percentile_approx(F.unix_micros("ingestion_time"), 0.5)).first()[0]
    early = landed.where(F.unix_micros("ingestion_time") <= cut)
    late = landed.where(F.unix_micros("ingestion_time") > cut)
    existing = spec.merge(spec.clean(early))
    got = spec.merge_into(existing, spec.clean(late))
    assert got.columns == existing.columns
    assert spark_rows(got) == spark_rows(spec.merge(spec.clean(landed)))
    # Merging the same rows again changes nothing.
    assert spark_rows(spec.merge_into(got, spec.clean(late))) == spark_rows(got)


def test_refresh_resumes_after_bronze_was_written(spark, scratch):
    """A stop after the bronze load but before silver: the next run still merges the batches."""
    landed = read_table(spark, tables_dir(ODD), "stop_searches")
    root = os.path.join(scratch, "resume")
    bronze.load_bronze(spark, landed, f"{root}/bronze", collapse_repeats=False)
    got = silver.refresh_silver(spark, landed, schemas.STOPS, f"{root}/bronze", f"{root}/silver")
    assert spark_rows(got) == spark_rows(merge.silver_stops(landed))


def test_refresh_merges_batches_of_other_months_left_in_bronze(spark, scratch):
    """A stop left old-month batches in bronze only; a refresh with a new month's batch takes both."""
    landed = read_table(spark, tables_dir(ODD), "crime_records")
    stamps = sorted({r[0] for r in landed.select("ingestion_time").distinct().collect()})
    months = sorted({(t.year, t.month) for t in stamps})
    assert len(months) >= 3
    first = [t for t in stamps if (t.year, t.month) == months[0]]
    middle = [t for t in stamps if (t.year, t.month) == months[1]]
    last = [t for t in stamps if (t.year, t.month) == months[-1]]
    root = os.path.join(scratch, "stopped")
    silver.refresh_silver(spark, landed.where(F.col("ingestion_time").isin(first)), schemas.CRIMES,
                          f"{root}/bronze", f"{root}/silver")
    bronze.load_bronze(spark, landed.where(F.col("ingestion_time").isin(middle)), f"{root}/bronze",
                       collapse_repeats=True)
    got = silver.refresh_silver(spark, landed.where(F.col("ingestion_time").isin(last)), schemas.CRIMES,
                                f"{root}/bronze", f"{root}/silver")
    want = merge.silver_crimes(landed.where(F.col("ingestion_time").isin(first + middle + last)))
    assert spark_rows(got) == spark_rows(want)


def test_bronze_load_replaces_what_a_stopped_load_left(spark, scratch):
    """Files of a load without finish marker, few or many, are neither read nor counted as loaded."""
    landed = read_table(spark, tables_dir(ODD), "stop_searches")
    path = os.path.join(scratch, "bronze")
    for number, part in ((1, landed.limit(20)), (2, landed)):
        left = f"{path}/version={number:010d}"
        (part.withColumns({bronze.BATCH_COLUMN: bronze.batch_id(), "landed_month": F.date_format("ingestion_time", "yyyy-MM")})
             .write.partitionBy("landed_month").parquet(left))
    os.makedirs(f"{path}/version=0000000003/_temporary/0")
    bronze.load_bronze(spark, landed, path, collapse_repeats=False)
    bronze.load_bronze(spark, landed, path, collapse_repeats=False)
    assert bronze.finished_loads(spark, path) == [1]
    assert spark_rows(bronze.read_bronze(spark, path, landed.columns)) == spark_rows(landed)


def test_jobs_take_empty_input(spark, scratch):
    landed = read_table(spark, tables_dir(ODD), "crime_records")
    none = landed.where("false")
    first = silver.refresh_silver(spark, none, schemas.CRIMES, f"{scratch}/bronze", f"{scratch}/silver")
    assert first.count() == 0
    marts = gold.crime_marts_summary(spark, gold.build_crime_marts(spark, first, f"{scratch}/gold")).collect()
    assert len(marts) == 4 and all((m.row_count, m.measure_total) == (0, 0) for m in marts)
    silver.refresh_silver(spark, none, schemas.CRIMES, f"{scratch}/bronze", f"{scratch}/silver")
    then = silver.refresh_silver(spark, landed, schemas.CRIMES, f"{scratch}/bronze", f"{scratch}/silver")
    assert spark_rows(then) == spark_rows(merge.silver_crimes(landed))


def test_categories_refresh_from_whole_bronze(spark, scratch):
    landed = read_table(spark, tables_dir(ODD), "crime_categories")
    cut = landed.select(F.max("ingestion_time")).first()[0]
    root = os.path.join(scratch, "cats")
    silver.refresh_silver(spark, landed.where(F.col("ingestion_time") < cut), schemas.CATEGORIES,
                          f"{root}/bronze", f"{root}/silver")
    got = silver.refresh_silver(spark, landed, schemas.CATEGORIES, f"{root}/bronze", f"{root}/silver")
    assert spark_rows(got) == spark_rows(merge.silver_categories(landed))


def test_replay_of_small_batches_equals_full_refresh(spark, scratch):
    landed = read_table(spark, tables_dir("sf0.001"), "crime_records")
    first = sorted({r[0] for r in landed.select("ingestion_time").distinct().collect()})[:6]
    subset = landed.where(F.col("ingestion_time").isin(first))
    root = os.path.join(scratch, "replay")
    got = silver.replay_batches(spark, subset, schemas.CRIMES, f"{root}/bronze", f"{root}/silver")
    assert spark_rows(got) == spark_rows(merge.silver_crimes(subset))
    # One version per batch, numbered from 1; only the two newest are kept.
    assert _stored_versions(f"{root}/silver") == [len(first) - 1, len(first)]


def test_replay_resumes_after_a_stop(spark, scratch):
    """A replay stopped after three batches: the next run applies only the rest."""
    landed = read_table(spark, tables_dir("sf0.001"), "crime_records")
    first = sorted({r[0] for r in landed.select("ingestion_time").distinct().collect()})[:6]
    subset = landed.where(F.col("ingestion_time").isin(first))
    root = os.path.join(scratch, "replay")
    silver.replay_batches(spark, subset.where(F.col("ingestion_time").isin(first[:3])),
                          schemas.CRIMES, f"{root}/bronze", f"{root}/silver")
    assert _stored_versions(f"{root}/silver") == [2, 3]
    got = silver.replay_batches(spark, subset, schemas.CRIMES, f"{root}/bronze", f"{root}/silver")
    assert spark_rows(got) == spark_rows(merge.silver_crimes(subset))
    # The second run wrote versions 4 to 6 and removed only its own version 4.
    assert _stored_versions(f"{root}/silver") == [2, 3, 5, 6]


def test_replay_runs_few_jobs_per_batch(spark, scratch):
    """A small batch is merged without storing lists of its keys, so a long replay is not spent on starting jobs."""
    landed = read_table(spark, tables_dir("sf0.001"), "crime_records")
    first = sorted({r[0] for r in landed.select("ingestion_time").distinct().collect()})[:5]
    args = schemas.CRIMES, f"{scratch}/bronze", f"{scratch}/silver"
    silver.replay_batches(spark, landed.where(F.col("ingestion_time") == first[0]), *args)
    rest = landed.where(F.col("ingestion_time").isin(first[1:]))
    spark.sparkContext.setJobGroup(scratch, "replay")
    got = silver.replay_batches(spark, rest, *args)
    jobs_run = len(spark.sparkContext.statusTracker().getJobIdsForGroup(scratch))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs_run <= 10 * len(first)
    assert spark_rows(got) == spark_rows(merge.silver_crimes(landed.where(F.col("ingestion_time").isin(first))))


def test_refresh_rewrites_only_months_that_change(spark, scratch):
    from tests.fixtures import T0, T1, crime

    # Made-up crimes: p1 moves from March to April, p2 lands again unchanged but later, p3 lands again too early.
    schema = schemas.landed(schemas.CRIME)
    row = lambda pid, month, ts, outcome=None: crime(1, pid, "drugs", month, "51.5", "-0.1", "High St", outcome, ts=ts)
    early = spark.createDataFrame([row("p1", "2024-03", T0), row("p2", "2024-05", T0), row("p3", "2024-06", T1),
                                   row("p4", "2024-07", T0), row("p5", None, T0)], schema)
    late = spark.createDataFrame([row("p1", "2024-04", T1), row("p2", "2024-05", T1), row("p3", "2024-06", T0, "Open")], schema)
    root = f"{scratch}/silver"
    first = silver.merge_rows(spark, schemas.CRIMES, root, clean.clean_crimes(early))
    second = silver.merge_rows(spark, schemas.CRIMES, root, clean.clean_crimes(late))
    assert first.months == {"2024-03": 1, "2024-05": 1, "2024-06": 1, "2024-07": 1, "none": 1}
    assert second.months == {"2024-04": 2, "2024-05": 2, "2024-06": 1, "2024-07": 1, "none": 1}
    assert spark_rows(second.read(spark)) == spark_rows(merge.silver_crimes(early.unionByName(late)))
    assert spark_rows(first.read(spark)) == spark_rows(merge.silver_crimes(early))
    assert silver.merge_rows(spark, schemas.CRIMES, root, clean.clean_crimes(late)) == second


def test_first_merge_of_keys_in_several_months_or_with_many_rows(spark):
    from tests.fixtures import T0, T1, crime

    # Made-up crimes: p1 lies in two months, p2 lands very often, p3 and p4 are ordinary.
    rows = [crime(1, "p1", "drugs", "2024-03", "51.5", "-0.1", "High St", None, ts=T0),
            crime(1, "p1", "drugs", "2024-04", "51.5", "-0.1", "High St", None, ts=T1),
            crime(3, "p3", "drugs", "2024-03", "51.5", "-0.1", "High St", None, ts=T0),
            crime(4, "p4", "drugs", None, "51.5", "-0.1", "High St", None, ts=T0)]
    rows += [crime(2, "p2", "drugs", "2024-03", "51.5", "-0.1", f"Road {i}", None, ts=T0) for i in range(merge.MANY_ROWS + 1)]
    spec = merge.dataset(schemas.CRIMES)
    cleaned = clean.clean_crimes(spark.createDataFrame(rows, schemas.landed(schemas.CRIME)))
    got = spec.merge_in_months(cleaned)
    assert {(r.persistent_id, r.stored_month) for r in got.collect()} == {
        ("p1", "2024-04"), ("p2", "2024-03"), ("p3", "2024-03"), ("p4", "none")}
    assert spark_rows(got.drop("stored_month")) == spark_rows(spec.merge(cleaned))


def _stored_versions(root: str) -> list[int]:
    return sorted(int(n.split("=")[1]) for n in os.listdir(root) if os.path.exists(f"{root}/{n}/_DONE"))


def test_gold_laws(spark, scratch):
    crimes_landed = read_table(spark, tables_dir(ODD), "crime_records")
    stops_landed = read_table(spark, tables_dir(ODD), "stop_searches")
    crimes = merge.silver_crimes(crimes_landed)
    stops = merge.silver_stops(stops_landed)
    summary = {r.mart: r for r in gold.build_gold_all(
        spark, crimes, stops, os.path.join(scratch, "gold"), os.path.join(scratch, "staging")).collect()}
    n_crimes, n_stops = crimes.count(), stops.count()
    for m in ("crime_trend", "crime_heatmap", "top_streets", "outcome_stats"):
        assert summary[m].measure_total == n_crimes
    assert summary["search_outcome_analysis"].measure_total == n_stops
    trend_back = spark.read.parquet(os.path.join(scratch, "gold", "crime_trend"))
    assert spark_rows(trend_back.select("year", "month_num", "category", "crime_count")) == spark_rows(
        crime_marts.crime_trend(crimes))


def test_gold_task_builds_only_its_marts(spark, scratch):
    stops = merge.silver_stops(read_table(spark, tables_dir(ODD), "stop_searches"))
    gold_root = os.path.join(scratch, "gold")
    summary = gold.build_gold(spark, None, stops, gold_root, os.path.join(scratch, "staging"),
                              "search_outcome").collect()
    assert [r.mart for r in summary] == ["search_outcome_analysis"]
    assert summary[0].measure_total == stops.count()
    assert os.listdir(gold_root) == ["search_outcome_analysis"]


def test_gold_job_refreshes_only_the_silver_its_task_reads(spark):
    summary = {r.mart: r for r in jobs.build_gold(spark, tables_dir("sf0.001"), "crime_heatmap").collect()}
    assert set(summary) == {"crime_trend", "crime_heatmap", "top_streets", "outcome_stats"}
    n_crimes = jobs.silver_crimes(spark, tables_dir("sf0.001")).count()
    assert all(r.measure_total == n_crimes for r in summary.values())


def test_unknown_gold_task_fails_before_any_work(spark):
    with pytest.raises(ValueError, match="unknown gold task"):
        jobs.build_gold(spark, "/no/such/folder", "heatmaps")


def test_incremental_trend_equals_full(spark, scratch):
    landed = read_table(spark, tables_dir(ODD), "crime_records")
    cut = landed.select(F.percentile_approx(F.unix_micros("ingestion_time"), 0.5)).first()[0]
    early = landed.where(F.unix_micros("ingestion_time") <= cut)
    late = landed.where(F.unix_micros("ingestion_time") > cut)
    root = scratch
    before = silver.refresh_silver(spark, early, schemas.CRIMES, f"{root}/bronze", f"{root}/silver")
    trend_path = f"{root}/trend"
    gold.overwrite_partitioned(crime_marts.crime_trend(before), trend_path, ["year", "month_num"])
    after = silver.refresh_silver(spark, late, schemas.CRIMES, f"{root}/bronze", f"{root}/silver")
    got = incremental.refresh_trend_partitions(spark, trend_path, before, after, clean.clean_crimes(late))
    assert spark_rows(got) == spark_rows(crime_marts.crime_trend(merge.silver_crimes(landed)))


def test_silver_sql_on_odd_tables(spark):
    from beatgrid.operators.merge import SILVER_CATEGORIES_SQL

    got = merge.silver_categories(read_table(spark, tables_dir(ODD), "crime_categories"))
    assert_same_rows(got, ODD, SILVER_CATEGORIES_SQL)


def test_incremental_trend_clears_a_month_left_empty(spark, scratch):
    from tests.fixtures import T0, T1, crime

    # Made-up crimes: p9 is the only crime of 2024-03 and is re-landed under 2024-04.
    first = [crime(9, "p9", "drugs", "2024-03", "51.5", "-0.1", "High St", None, ts=T0),
             crime(8, "p8", "drugs", "2024-04", "51.5", "-0.1", "High St", None, ts=T0)]
    second = [crime(9, "p9", "drugs", "2024-04", "51.5", "-0.1", "High St", None, ts=T1)]
    schema = schemas.landed(schemas.CRIME)
    early, late = spark.createDataFrame(first, schema), spark.createDataFrame(second, schema)
    before = silver.refresh_silver(spark, early, schemas.CRIMES, f"{scratch}/bronze", f"{scratch}/silver")
    trend_path = f"{scratch}/trend"
    gold.overwrite_partitioned(crime_marts.crime_trend(before), trend_path, ["year", "month_num"])
    after = silver.refresh_silver(spark, late, schemas.CRIMES, f"{scratch}/bronze", f"{scratch}/silver")
    got = incremental.refresh_trend_partitions(spark, trend_path, before, after, clean.clean_crimes(late))
    assert sorted(tuple(r) for r in got.collect()) == [(2024, 4, "drugs", 2)]
