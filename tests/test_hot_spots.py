"""Hot-spot zones against SQL that compares all points."""

from __future__ import annotations

import random

from beatgrid import jobs
from beatgrid.operators.hot_spots import CRIME_HOT_SPOTS_SQL, HOT_SPOTS_SQL, crime_hot_spots
from tests.conftest import assert_same_rows, duckdb, norm, spark_rows, tables_dir


def test_matches_sql(spark):
    assert_same_rows(jobs.crime_hot_spots(spark, tables_dir("sf0.01")), "sf0.01", CRIME_HOT_SPOTS_SQL)


def test_chains_date_line_pole_and_unusable_points(spark):
    # Made-up crimes: scattered ones, a long chain of steps, and zones across the date line and around a pole.
    draw = random.Random(4)
    spots = [(51 + draw.random() / 12, draw.random() / 12) for _ in range(400)] + [(40 + i * 0.002, 3.0) for i in range(40)]
    spots += [(0.0, 180.0), (0.0, -180.0), (0.001, -179.999), (90.0, 0.0), (89.9995, 170.0), (89.9995, -20.0)]
    rows = [(*s, draw.choice("abc")) for s in spots for _ in range(draw.randint(1, 3))]
    rows += [(None, 1.0, "a"), (float("nan"), 1.0, "a"), (91.0, 0.0, "a")] * 5
    crimes = spark.createDataFrame(rows, "latitude double, longitude double, category string")
    con = duckdb.connect()
    con.execute("CREATE TABLE made (latitude DOUBLE, longitude DOUBLE, category TEXT)")
    con.executemany("INSERT INTO made VALUES (?, ?, ?)", rows)
    want = con.execute(HOT_SPOTS_SQL.format(crimes="SELECT * FROM made", metres=250, min_crimes=4)).fetchall()
    assert len(want) > 5
    assert spark_rows(crime_hot_spots(crimes, 250, 4)) == {norm(r): 1 for r in want}
    assert crime_hot_spots(crimes.limit(0)).count() == 0
