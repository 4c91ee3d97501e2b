"""Approximate marts and the arrest model, checked against exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from beatgrid.operators import crime_marts, merge, model
from beatgrid.sources.tables import read_table
from tests.conftest import tables_dir


def test_distinct_streets_within_five_percent(spark):
    silver = merge.silver_crimes(read_table(spark, tables_dir("sf0.01"), "crime_records"))
    exact = {(r.year, r.month_num): r.n for r in silver.groupBy("year", "month_num")
             .agg(F.countDistinct("street_name").alias("n")).collect()}
    approx = {(r.year, r.month_num): r.distinct_streets
              for r in crime_marts.approx_distinct_streets(silver).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def test_heavy_streets_are_exactly_those_over_the_share(spark):
    silver = merge.silver_crimes(read_table(spark, tables_dir("sf0.01"), "crime_records"))
    n = silver.count()
    totals = {r.street_name: r.crime_count for r in crime_marts.street_totals(silver).collect()}
    got = {r.street_name: r.crime_count for r in crime_marts.approx_top_streets(silver).collect()}
    assert {s for s, c in totals.items() if c >= 0.01 * n} <= set(got)
    assert all(totals[s] >= 0.009 * n and abs(c - totals[s]) <= 0.001 * n for s, c in got.items())


def test_arrest_model_meets_quality_bar(spark):
    stops = merge.silver_stops(read_table(spark, tables_dir("sf0.01"), "stop_searches"))
    report = model.arrest_likelihood_report(stops).collect()
    total = sum(r.stops for r in report)
    assert total == stops.count()
    error = sum(r.stops * abs(r.predicted_rate - r.observed_rate) for r in report) / total
    assert error <= 0.05
    assert all(0.0 <= r.predicted_rate <= 1.0 for r in report)
