"""City reports against SQL that compares every point with every area."""

from __future__ import annotations

import random

import pytest

from beatgrid import jobs
from beatgrid.operators.cities import CITY_MONTH_REPORT_SQL, SEARCH_DISPARITY_SQL
from beatgrid.operators.places import NEAREST_CITY_SQL, nearest_areas
from tests.conftest import assert_same_rows, duckdb, norm, spark_rows, tables_dir


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job, sql", [(jobs.city_month_report, CITY_MONTH_REPORT_SQL), (jobs.search_disparity, SEARCH_DISPARITY_SQL)])
def test_matches_sql(spark, job, sql, scale):
    assert_same_rows(job(spark, tables_dir(scale)), scale, sql)


def test_nearest_areas_all_over_the_globe(spark):
    # Made-up places: dense and far apart, at the poles and the date line, equal ones and unusable ones.
    chosen = random.Random(2)
    spots = [(chosen.uniform(-90, 90), chosen.uniform(-180, 180)) for _ in range(60)]
    spots += [(51 + chosen.random(), chosen.random()) for _ in range(60)] + [(90.0, 0.0), (-90.0, 5.0), (0.0, 180.0), (0.5, -180.0)]
    areas = [(f"c{i}", str(lat), str(lon)) for i, (lat, lon) in enumerate(spots)]
    areas += [("a", *areas[5][1:]), ("x", "n/a", "1"), ("y", "95", "1"), ("z", None, None)]
    points = [(chosen.uniform(-90, 90), chosen.uniform(-180, 180)) for _ in range(1500)]
    points += [(51 + chosen.random(), chosen.random()) for _ in range(1500)] + spots + [(None, 1.0), (float("nan"), 1.0), (91.0, 0.0)]
    got = nearest_areas(spark.createDataFrame(points, "latitude double, longitude double"),
                        spark.createDataFrame(areas, "city string, lat string, lon string"))
    con = duckdb.connect()
    con.execute("CREATE TABLE areas (city TEXT, lat TEXT, lon TEXT); CREATE TABLE points (latitude DOUBLE, longitude DOUBLE)")
    con.executemany("INSERT INTO areas VALUES (?, ?, ?)", areas)
    con.executemany("INSERT INTO points VALUES (?, ?)", points)
    want = con.execute(NEAREST_CITY_SQL.format(points="SELECT * FROM points")).fetchall()
    assert spark_rows(got) == {norm(r): 1 for r in want}
