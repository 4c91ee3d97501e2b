"""Small hand-made landed rows with known results.

All rows here are made up for the tests: they are shaped like landed API
records and include the odd cases the cleaning must handle (blank and
missing ids, malformed months and coordinates, a year boundary, identical
stops, empty and null method lists).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from beatgrid import schemas

T0 = dt.datetime(2025, 1, 10, 12, 0, 0)
T1 = dt.datetime(2025, 2, 10, 12, 0, 0)


def _loc(lat, lon, street):
    if lat is None and lon is None and street is None:
        return None
    return (lat, lon, (None, street))


def crime(id_, pid, category, month, lat, lon, street, outcome, ts=T0):
    return (category, "", id_, _loc(lat, lon, street), None, "Force", month,
            None if outcome is None else (outcome, "2025-01"), pid, ts)


def golden_crimes(spark: SparkSession, extra: list | None = None) -> DataFrame:
    rows = [
        crime(1, "p1", "drugs", "2024-12", "51.500400", "-0.118100", "High St", "Open"),
        crime(2, "p2", "drugs", "2024-12", "51.500400", "-0.118100", "High St", "Open"),
        crime(3, "", "burglary", "2024-12", "51.500500", "-0.118400", "High St", None),
        crime(4, "  ", "drugs", "2025-01", "51.500100", "-0.118200", "High St", None),
        crime(5, None, None, "2024-12", None, None, None, None),
    ] + (extra or [])
    return spark.createDataFrame(rows, schemas.landed(schemas.CRIME))


def stop(dtext, gender, obj, outcome, street, ts=T0):
    loc = None if street is None else ("51.5", "-0.1", (None, street))
    return (None, dtext, gender, None, None, obj, None, None, outcome, None, None, None, loc,
            None, None, None, ts)


def golden_stops(spark: SparkSession) -> DataFrame:
    rows = [
        stop("2024-12-31T23:30:00+00:00", "Male", "Controlled drugs", "Arrest", "High St"),
        stop("2024-12-31T23:30:00+00:00", "Male", "Controlled drugs", "Arrest", "High St"),
        stop("2024-12-05T10:00:00+00:00", "Female", "Controlled drugs", "Community resolution", "Low Rd"),
        stop("2024-12-06T10:00:00+00:00", None, None, None, None),
    ]
    return spark.createDataFrame(rows, schemas.landed(schemas.STOP))
