"""From landed tables and API responses to gold in two runs, and what merges report, export and publish."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from beatgrid import jobs, schemas
from beatgrid.functions.columns import month_year
from beatgrid.operators import crime_marts, drift, effectiveness, forecast, merge, model, search_marts
from beatgrid.operators.places import CRIMES_BY_CITY_SQL
from beatgrid.plans import bronze, exports, marts, silver
from beatgrid.plans.corrections import MERGE_CORRECTIONS_SQL
from beatgrid.sources import monthly
from tests.conftest import assert_same_rows, spark_rows, tables_dir
from tests.fixtures import T0, T1, crime, stop


def marts_from(stops, crimes):
    return {"crime_trend": crime_marts.crime_trend(crimes), "crime_heatmap": crime_marts.crime_heatmap(crimes),
            "top_streets": crime_marts.street_month_counts(crimes), "outcome_stats": crime_marts.outcome_stats(crimes),
            "search_outcome_analysis": search_marts.search_outcome_analysis(stops),
            "search_effectiveness": effectiveness.search_effectiveness(stops, crimes)}


def test_marts_follow_changes_on_either_side_of_the_pairs(spark, scratch):
    # Made-up records: a crime moves to another month, one changes its outcome, and a stop arrives at both streets.
    crime_rows = [[crime(i, f"p{i}", "drugs", "2024-12", "51.5", "-0.1", street, "Open", ts=T0) for i, street in enumerate(["High St"] * 3 + ["Low Rd"])],
                  [crime(0, "p0", "drugs", "2025-01", "51.5", "-0.1", "High St", "Open", ts=T1),
                   crime(1, "p1", "drugs", "2024-12", "51.5", "-0.1", "High St", "Closed", ts=T1)], []]
    stop_rows = [[stop("2024-12-05T10:00:00+00:00", "Male", "Drugs", "Arrest", "High St")],
                 [stop("2024-12-06T10:00:00+00:00", "Male", "Drugs", "Arrest", s, ts=T1) for s in ("High St", "Low Rd")],
                 [stop("2025-01-06T10:00:00+00:00", "Male", "Drugs", "Arrest", "High St", ts=T1)]]
    roots = f"{scratch}/crimes", f"{scratch}/stops"
    for crimes, stops in zip(crime_rows, stop_rows):
        for rows, kind, data_type, root in ((crimes, schemas.CRIME, schemas.CRIMES, roots[0]), (stops, schemas.STOP, schemas.STOPS, roots[1])):
            silver.merge_rows(spark, data_type, root, merge.dataset(data_type).clean(spark.createDataFrame(rows, schemas.landed(kind))))
        marts.update_gold(spark, *roots, f"{scratch}/gold")
        wanted = marts_from(silver.latest_silver(spark, roots[1]), silver.latest_silver(spark, roots[0]))
        for name, want in wanted.items():
            assert spark_rows(marts.read_mart(spark, f"{scratch}/gold", name)) == spark_rows(want), name


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job, sql", [(jobs.merge_crime_corrections, MERGE_CORRECTIONS_SQL), (jobs.crimes_by_city, CRIMES_BY_CITY_SQL),
                                      ])
def test_matches_sql(spark, job, sql, scale):
    assert_same_rows(job(spark, tables_dir(scale)), scale, sql)


def test_merging_the_same_corrections_again_changes_nothing(spark, scratch):
    jobs.merge_crime_corrections(spark, tables_dir("odd"), scratch)
    number = monthly.newest(spark, f"{scratch}/silver/crimes").number
    again = jobs.merge_crime_corrections(spark, tables_dir("odd"), scratch)
    assert monthly.newest(spark, f"{scratch}/silver/crimes").number == number
    assert again.where("added + moved_in + moved_out + updated > 0 or crimes_before <> crimes_after").count() == 0


def test_exports_lose_nothing(spark, scratch):
    # Made-up texts with everything that CSV gives a meaning to.
    texts = [None, "", " ", "a,b", 'say "x"', '"', "\\", 'back\\"slash', "two\nlines", "cr\r\nlf", "\r", " padded ", "é漢😀", "#x", "NULL", "\\N", "\t"]
    rows = spark.createDataFrame([(t, i, i / 3, t) for i, t in enumerate(texts)], "a string, n long, x double, z string")
    exports.export_csv(rows.limit(1), f"{scratch}/mart")
    exports.export_csv(rows, f"{scratch}/mart")
    back = exports.read_export(spark, f"{scratch}/mart", rows.schema)
    assert spark_rows(back) == spark_rows(rows)
    described = exports.manifest(back, "mart").orderBy("position").collect()
    assert tuple(described[0]) == ("mart", "a", 1, len(texts), 1, len(texts) - 1)
    empty = exports.export_marts(spark, {"none": rows.where("false")}, scratch).collect()
    assert [tuple(r)[2:] for r in empty] == [(i, 0, 0, 0) for i in range(1, 5)]


def test_published_tables_are_read_by_name_and_month(spark, scratch):
    folder = tables_dir("odd")
    got = jobs.publish_gold_tables(spark, folder, scratch)
    assert spark_rows(got) == spark_rows(jobs.publish_gold_tables(spark, folder, scratch))
    crimes = jobs.silver_crimes(spark, folder)
    by_month = crimes.groupBy("year", "month_num").agg(F.count("*").alias("n"))
    assert spark_rows(got.where("table_name = 'crime_trend'").select("year", "month_num", "measure_total")) == spark_rows(by_month)
    other = spark.newSession()
    month = other.sql("SELECT * FROM crime_heatmap WHERE year = 2023 AND month_num = 4")
    assert month.count() and {tuple(f.split("/")[-3:-1]) for f in month.inputFiles()} == {("year=2023", "month_num=4")}
    assert other.table("search_effectiveness").count() == got.where("table_name = 'search_effectiveness'").first().row_count


def test_batches_fetched_at_one_moment_all_load(spark, scratch):
    batch = lambda pid, name: spark.createDataFrame([crime(1, pid, "drugs", "2024-12", "51", "0", "High St", None)],
                                                    schemas.landed(schemas.CRIME)).withColumn("file_name", F.lit(name))
    for part in (batch("p1", "a"), batch("p2", "b"), batch("p1", "a")):
        bronze.load_bronze(spark, part, scratch, collapse_repeats=True)
    assert sorted(r.persistent_id for r in bronze.read_bronze(spark, scratch, ["persistent_id"]).collect()) == ["p1", "p2"]


def test_drift_reports_undeclared_missing_and_null_fields(spark):
    # Made-up responses: one record with an unknown field, elements that are no records, and a failed fetch.
    bodies = [("Crimes", 200, T0, '[{"id": null, "ID": 1}, {"id": 5}, [1], "{}", null]'), ("Crimes", 200, T1, '[{"id": "null"}]'),
              ("Crimes", 500, T1, '[{"other": 1}]'), ("Notes", 200, T0, '[{"a": {"b": null}}]'), ("Forces", 200, T0, "[]")]
    rows = spark.createDataFrame(bodies, "data_type string, status int, fetched_at timestamp, body string")
    got = {(r.data_type, r.field): tuple(r)[2:] for r in drift.response_schema_drift(rows).collect()}
    assert got["Crimes", "id"] == (True, 3, 3, 1, T0, T1)
    assert got["Crimes", "ID"] == (False, 3, 1, 0, T0, T0)
    assert got["Crimes", "month"] == (True, 3, 0, 0, None, None)
    assert got["Notes", "a"] == (False, 1, 1, 0, T0, T0)
    assert {t for t, _ in got} == {"Crimes", "Notes"} and len(got) == len(schemas.CRIME.names) + 2


def test_forecast_beats_last_month_and_ignores_later_crimes(spark):
    crimes = jobs.silver_crimes(spark, tables_dir("sf0.01"))
    got = forecast.street_crime_forecast(crimes, "2024-06").collect()
    error = sum(abs(r.predicted_count - r.actual_count) for r in got)
    assert error <= 0.95 * sum(abs(r.previous_count - r.actual_count) for r in got)
    earlier = crimes.where("year * 12 + month_num < 2024 * 12 + 6")
    assert {r.street_name: r.predicted_count for r in forecast.street_crime_forecast(earlier, "2024-06").collect()} == {
        r.street_name: r.predicted_count for r in got}
    assert forecast.street_crime_forecast(crimes, "2021-01").collect() == []


def test_odd_months_planning_dates_and_missing_stops(spark):
    months = spark.createDataFrame([("2024-01",), ("2024-01\n",)], "month string")
    assert [r[0] for r in months.select(month_year("month")).collect()] == [2024, None]
    assert jobs.plan_requests(spark, tables_dir("odd"), as_of=dt.date(2022, 3, 15)).collect() == []
    stops = jobs.silver_stops(spark, tables_dir("odd"))
    assert model.arrest_likelihood_report(stops.where("false")).collect() == []
