"""Hand-sized cases with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from beatgrid import schemas
from beatgrid.operators import clean, crime_marts, effectiveness, merge, search_marts
from tests.fixtures import T1, crime, golden_crimes, golden_stops


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_flatten_and_fill_crimes(spark):
    c = clean.clean_crimes(golden_crimes(spark)).orderBy("id").collect()
    assert [r.persistent_id for r in c] == ["p1", "p2", "MISSING", "MISSING", "MISSING"]
    assert c[4].category == "Unknown" and c[4].street_name == "Unnamed street"
    assert c[4].outcome_category == "Not recorded" and c[4].outcome_date == "Not available"
    assert (c[3].year, c[3].month_num) == (2025, 1)
    assert c[0].location_subtype == "Unknown"


def test_crime_marts(spark):
    silver = merge.silver_crimes(golden_crimes(spark))
    assert rows(crime_marts.crime_trend(silver), "year", "month_num", "category", "crime_count") == sorted([
        (2024, 12, "drugs", 2), (2024, 12, "burglary", 1), (2024, 12, "Unknown", 1), (2025, 1, "drugs", 1)])
    grid = crime_marts.heatmap_grid(crime_marts.crime_heatmap(silver))
    assert sorted(map(tuple, grid.collect()), key=str) == sorted([
        (51.5, -0.118, "drugs", 3), (51.501, -0.118, "burglary", 1), (None, None, "Unknown", 1)], key=str)
    ordered = crime_marts.sort_street_counts(crime_marts.street_month_counts(silver)).collect()
    assert [tuple(r) for r in ordered] == [
        (2025, 1, "High St", 1), (2024, 12, "High St", 3), (2024, 12, "Unnamed street", 1)]
    assert rows(crime_marts.outcome_stats(silver), "*") == sorted([
        ("drugs", "Open", 2), ("drugs", "Not recorded", 1), ("burglary", "Not recorded", 1),
        ("Unknown", "Not recorded", 1)])


def test_search_outcome_mart(spark):
    silver = merge.silver_stops(golden_stops(spark))
    mart = search_marts.search_outcome_analysis(silver)
    got = rows(mart, "gender", "total_searches", "percent", "outcome_friendly")
    # The two identical stops share the silver key and merge into one row.
    assert got == sorted([("MALE", 1, 50.0, "Arrested"), ("FEMALE", 1, 50.0, "Resolved Informally"),
                          ("Not specified", 1, 100.0, "Other")])


def test_search_outcome_mart_without_merge(spark):
    cleaned = clean.clean_stops(golden_stops(spark))
    mart = search_marts.search_outcome_analysis(cleaned)
    assert rows(mart, "gender", "total_searches", "percent", "outcome_friendly") == sorted([
        ("MALE", 2, 66.67, "Arrested"), ("FEMALE", 1, 33.33, "Resolved Informally"),
        ("Not specified", 1, 100.0, "Other")])


def test_effectiveness_counts_pairs(spark):
    stops = clean.clean_stops(golden_stops(spark))
    crimes = clean.clean_crimes(golden_crimes(spark))
    got = rows(effectiveness.search_effectiveness(stops, crimes), "*")
    assert got == sorted([
        ("Controlled drugs", "drugs", "Arrest", "Open", 4),
        ("Controlled drugs", "burglary", "Arrest", "Not recorded", 2),
        ("Not specified", "Unknown", "Not recorded", "Not recorded", 1)])
    pairs = effectiveness.stop_crime_pair_counts(stops, crimes).agg(F.sum("pairs")).first()[0]
    assert pairs == 7


def test_crime_merge_keeps_newest_and_missing_ids_apart(spark):
    resent = [crime(1, "p1", "drugs", "2024-12", "51.500400", "-0.118100", "High St", "Charged", ts=T1)]
    silver = merge.silver_crimes(golden_crimes(spark, resent))
    assert silver.count() == 5
    assert silver.where("id = 1").first().outcome_category == "Charged"
    persistent_only = merge.merge_crimes_on_persistent_id(clean.clean_crimes(golden_crimes(spark, resent)))
    assert persistent_only.count() == 3


def test_stop_merge_and_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        silver = merge.silver_stops(golden_stops(spark))
        assert silver.count() == 3
        dates = {r.date for r in silver.collect()}
        assert dt.date(2024, 12, 31) in dates
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_forces_flatten(spark):
    methods = [("u1", None, "t1"), ("u2", None, "t2")]
    landed = spark.createDataFrame([
        ("a", "A", None, None, None, methods, T1),
        ("b", None, None, None, None, [], T1),
        ("c", None, None, None, None, None, T1),
    ], schemas.landed(schemas.FORCE))
    out = clean.clean_forces(landed).collect()
    assert [(r.id, r.engagement_url, r.engagement_title, r.engagement_desc) for r in out] == [
        ("a", "u1", "t1", "Not provided"), ("a", "u2", "t2", "Not provided")]


def test_malformed_text_becomes_null(spark):
    bad = [crime(9, "p9", "drugs", "2024-13", "", "n/a", "High St", None),
           crime(10, "p10", "drugs", "", "51.5", "-0.1", "High St", None)]
    c = clean.clean_crimes(golden_crimes(spark, bad)).where("id >= 9").orderBy("id").collect()
    assert c[0].latitude is None and c[0].longitude is None and c[0].year is None
    assert c[1].year is None and c[1].month_num is None


def test_percent_rounds_half_up_exactly(spark):
    from beatgrid.functions.columns import percent_of

    rows = [(2, 3), (1, 8), (1, 1), (1, 3), (5, 7), (123456789012, 370370367037), (1, 200000)]
    df = spark.createDataFrame(rows, "n long, t long").select("n", "t", percent_of("n", "t").alias("p"))
    from fractions import Fraction

    for r in df.collect():
        exact = Fraction(r.n * 100, r.t)
        hundredths = (exact * 100 + Fraction(1, 2)).__floor__()
        assert r.p == float(hundredths) / 100.0, (r.n, r.t, r.p)


def test_presented_order_is_by_measure_descending(spark):
    silver = merge.silver_crimes(golden_crimes(spark))
    shown = crime_marts.sort_by_measure(crime_marts.outcome_stats(silver), "outcome_count").collect()
    assert [r.outcome_count for r in shown] == [2, 1, 1, 1]
