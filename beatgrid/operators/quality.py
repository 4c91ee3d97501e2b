"""Data-quality checks: profiles, quarantine reports and audits of landed data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatgrid.functions.columns import is_blank, leading_date, month_number, month_year, utc_date
from beatgrid.operators.clean import CLEAN_CRIMES_SQL, MISSING_ID
from beatgrid.operators.merge import SILVER_CRIMES_SQL, SILVER_STOPS_SQL


def null_blank_profile(df: DataFrame) -> DataFrame:
    """One row: per column, the number of null values, or null-or-blank for text.

    A single global aggregate of conditional counts: each task emits one
    partial row, so the cost is one scan whatever the table size.
    """
    counts = []
    for field in df.schema.fields:
        c = F.col(field.name)
        missing = is_blank(c) if isinstance(field.dataType, T.StringType) else c.isNull()
        counts.append(F.count_if(missing).alias(f"{field.name}_null_or_blank"))
    return df.agg(*counts)


def _problems(rows: DataFrame, checks: list[tuple[str, object]], keep: list) -> DataFrame:
    """One row per (input row, failed check); rows passing every check give nothing."""
    flagged = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
        lambda p: p.isNotNull(),
    )
    return rows.select(*keep, F.explode(flagged).alias("problem"))


def _coordinates_invalid() -> object:
    lat, lon = F.col("location.latitude"), F.col("location.longitude")
    return F.col("location").isNotNull() & (
        lat.try_cast("double").isNull() | lon.try_cast("double").isNull()
    )


def crime_checks() -> list[tuple[str, object]]:
    """Named format checks of a landed crime; each is true when the row fails it."""
    return [
        ("id_missing", F.col("id").isNull()),
        ("month_invalid", month_year("month").isNull()),
        ("location_missing", F.col("location").isNull()),
        ("coordinates_invalid", _coordinates_invalid()),
        ("category_missing", is_blank("category")),
    ]


def stop_checks() -> list[tuple[str, object]]:
    """Named checks of a landed stop; each is true when the row fails it."""
    return [
        ("datetime_invalid", leading_date("datetime").isNull()),
        ("location_missing", F.col("location").isNull()),
        ("coordinates_invalid", _coordinates_invalid()),
        ("outcome_missing", F.col("outcome").isNull()),
    ]


def _passes(checks: list[tuple[str, object]]):
    failed = F.lit(False)
    for _, cond in checks:
        failed = failed | F.coalesce(cond, F.lit(False))
    return ~failed


def crimes_without_problems(landed: DataFrame) -> DataFrame:
    """Landed crimes passing every check, unchanged."""
    return landed.where(_passes(crime_checks()))


def stops_without_problems(landed: DataFrame) -> DataFrame:
    """Landed stops passing every check, unchanged."""
    return landed.where(_passes(stop_checks()))


def crime_problems(landed: DataFrame) -> DataFrame:
    """Format problems of landed crimes, one row per (record, problem).

    Checks: ``id_missing``, ``month_invalid``, ``location_missing``,
    ``coordinates_invalid`` and ``category_missing``.
    """
    checks = crime_checks()
    keep = [
        "id", "ingestion_time", "month",
        F.col("location.latitude").alias("latitude"),
        F.col("location.longitude").alias("longitude"),
    ]
    return _problems(landed, checks, keep).select(
        "id", "ingestion_time", "problem", "month", "latitude", "longitude"
    )


def stop_problems(landed: DataFrame) -> DataFrame:
    """Problems of landed stops, one row per (record, problem).

    Checks: ``datetime_invalid``, ``location_missing``,
    ``coordinates_invalid`` and ``outcome_missing``.
    """
    checks = stop_checks()
    keep = [
        "ingestion_time", "datetime",
        F.col("location.latitude").alias("latitude"),
        F.col("location.longitude").alias("longitude"),
        "outcome",
    ]
    return _problems(landed, checks, keep).select(
        "ingestion_time", "problem", "datetime", "latitude", "longitude", "outcome"
    )


def crime_outcome_changes(cleaned: DataFrame) -> DataFrame:
    """Crimes whose recorded outcome changed between landings.

    Grouped by the silver merge key. One two-phase aggregate computes every
    measure: first and latest outcome are ``min`` over (time, outcome) and
    (reversed time, outcome) structs, so ties on time go to the smallest
    outcome, and the distinct-outcome test compares the smallest and largest
    outcome instead of collecting a set per crime.
    """
    pid = F.col("persistent_id")
    grouped = cleaned.groupBy(
        pid.alias("persistent_id"),
        F.when(pid == MISSING_ID, F.col("id")).alias("_key_id"),
    ).agg(
        F.min("id").alias("id"),
        F.min(F.struct(F.unix_micros("ingestion_time"), F.col("outcome_category"))).alias("_first"),
        F.min(F.struct(-F.unix_micros("ingestion_time"), F.col("outcome_category"))).alias("_latest"),
        F.min("outcome_category").alias("_lo"),
        F.max("outcome_category").alias("_hi"),
        F.count(F.lit(1)).alias("landings"),
        F.min("ingestion_time").alias("first_seen"),
        F.max("ingestion_time").alias("last_seen"),
    )
    return grouped.where(F.col("_lo") != F.col("_hi")).select(
        "persistent_id",
        "id",
        F.col("_first.outcome_category").alias("first_outcome"),
        F.col("_latest.outcome_category").alias("latest_outcome"),
        "landings",
        "first_seen",
        "last_seen",
    )


def late_crime_records(landed: DataFrame) -> DataFrame:
    """How many distinct landed crime records arrive how many months late.

    ``lag_months`` is the UTC month of the landing minus the record's month.
    Exact duplicate rows (a batch appended twice) are removed first with a
    two-phase ``distinct``, then a two-phase count.
    """
    distinct = landed.distinct()
    landed_on = utc_date("ingestion_time")
    rows = distinct.select(
        month_year("month").alias("year"),
        month_number("month").alias("month_num"),
        landed_on.alias("_landed_on"),
    ).where(F.col("year").isNotNull())
    lag = (F.year("_landed_on") - F.col("year")) * 12 + (F.month("_landed_on") - F.col("month_num"))
    return rows.groupBy("year", "month_num", lag.cast("int").alias("lag_months")).agg(
        F.count(F.lit(1)).alias("record_count")
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact-duplicate removal over every column, nested fields included."""
    return df.distinct()


def lookup_by_id(landed: DataFrame, record_id: int) -> DataFrame:
    """Every landed version of one record by id (pushed down to the scan)."""
    return landed.where(F.col("id") == F.lit(record_id).cast("long"))


# Equivalent SQL (DuckDB dialect), used by the tests.

def _profile_sql(source_sql: str, columns: list[tuple[str, bool]]) -> str:
    parts = []
    for name, is_text in columns:
        cond = f"{name} IS NULL OR trim({name}, ' ') = ''" if is_text else f"{name} IS NULL"
        parts.append(f"count(*) FILTER (WHERE {cond}) AS {name}_null_or_blank")
    return f"SELECT {', '.join(parts)} FROM ({source_sql})"


NULL_BLANK_PROFILE_CRIMES_SQL = _profile_sql(SILVER_CRIMES_SQL, [
    ("category", True), ("id", False), ("location_subtype", True), ("location_type", True),
    ("persistent_id", True), ("latitude", False), ("longitude", False), ("street_name", True),
    ("outcome_category", True), ("outcome_date", True), ("year", False), ("month_num", False),
    ("ingestion_time", False),
])

NULL_BLANK_PROFILE_STOPS_SQL = _profile_sql(SILVER_STOPS_SQL, [
    ("age_range", True), ("gender", True), ("involved_person", False), ("legislation", True),
    ("object_of_search", True), ("operation_name", True), ("outcome", True),
    ("outcome_linked_to_object_of_search", False), ("removal_of_more_than_outer_clothing", False),
    ("search_type", True), ("latitude", False), ("longitude", False), ("street_name", True),
    ("date", False), ("officer_ethnicity", True), ("self_ethnicity", True), ("outcome_id", True),
    ("outcome_name", True), ("outer_clothing_removed", False), ("ingestion_time", False),
    ("datetime", True),
])

CRIME_QUALITY_REPORT_SQL = """
SELECT id, ingestion_time, problem, month, location.latitude AS latitude,
       location.longitude AS longitude
FROM (
  SELECT *, unnest([
    CASE WHEN id IS NULL THEN 'id_missing' END,
    CASE WHEN month IS NULL OR NOT regexp_matches(month, '^[0-9]{4}-(0[1-9]|1[0-2])$')
         THEN 'month_invalid' END,
    CASE WHEN location IS NULL THEN 'location_missing' END,
    CASE WHEN location IS NOT NULL AND (TRY_CAST(location.latitude AS DOUBLE) IS NULL
              OR TRY_CAST(location.longitude AS DOUBLE) IS NULL) THEN 'coordinates_invalid' END,
    CASE WHEN category IS NULL OR trim(category, ' ') = '' THEN 'category_missing' END
  ]) AS problem FROM crime_records)
WHERE problem IS NOT NULL
"""

STOP_QUALITY_REPORT_SQL = """
SELECT ingestion_time, problem, datetime, location.latitude AS latitude,
       location.longitude AS longitude, outcome
FROM (
  SELECT *, unnest([
    CASE WHEN datetime IS NULL OR NOT regexp_matches(datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
              OR TRY_CAST(substr(datetime, 1, 10) AS DATE) IS NULL THEN 'datetime_invalid' END,
    CASE WHEN location IS NULL THEN 'location_missing' END,
    CASE WHEN location IS NOT NULL AND (TRY_CAST(location.latitude AS DOUBLE) IS NULL
              OR TRY_CAST(location.longitude AS DOUBLE) IS NULL) THEN 'coordinates_invalid' END,
    CASE WHEN outcome IS NULL THEN 'outcome_missing' END
  ]) AS problem FROM stop_searches)
WHERE problem IS NOT NULL
"""

CRIME_OUTCOME_CHANGES_SQL = f"""
SELECT persistent_id, min(id) AS id,
       arg_min(outcome_category, (epoch_us(ingestion_time), outcome_category)) AS first_outcome,
       arg_min(outcome_category, (-epoch_us(ingestion_time), outcome_category)) AS latest_outcome,
       count(*) AS landings, min(ingestion_time) AS first_seen, max(ingestion_time) AS last_seen
FROM ({CLEAN_CRIMES_SQL})
GROUP BY persistent_id, CASE WHEN persistent_id = '{MISSING_ID}' THEN id END
HAVING count(DISTINCT outcome_category) >= 2
"""

LATE_CRIME_RECORDS_SQL = """
SELECT CAST(substr(month, 1, 4) AS INTEGER) AS year, CAST(substr(month, 6, 2) AS INTEGER) AS month_num,
       CAST(12 * (year(ingestion_time AT TIME ZONE 'UTC') - CAST(substr(month, 1, 4) AS INTEGER))
            + (month(ingestion_time AT TIME ZONE 'UTC') - CAST(substr(month, 6, 2) AS INTEGER))
            AS INTEGER) AS lag_months,
       count(*) AS record_count
FROM (SELECT DISTINCT * FROM crime_records)
WHERE regexp_matches(month, '^[0-9]{4}-(0[1-9]|1[0-2])$')
GROUP BY ALL
"""

DEDUP_STOP_ROWS_SQL = "SELECT DISTINCT * FROM stop_searches"

# Bronze holds each landed crime row once (a batch landed twice adds nothing)
# and every landed stop row with its multiplicity.
BRONZE_LOAD_CRIMES_SQL = "SELECT DISTINCT * FROM crime_records"
BRONZE_LOAD_STOPS_SQL = "SELECT * FROM stop_searches"

CRIME_LOOKUP_BY_ID_SQL = "SELECT * FROM crime_records WHERE id = 100000000000"
