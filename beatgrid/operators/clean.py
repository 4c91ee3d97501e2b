"""Flatten and clean landed records into flat silver-shaped rows.

Each function is one projection (plus an ``explode`` for forces), so Catalyst
prunes the nested fields it does not need straight at the Parquet scan and
the whole step runs inside one code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatgrid.functions.columns import (
    blank_to,
    fill,
    flag,
    leading_date,
    month_number,
    month_year,
    newest_first,
    parse_number,
)

MISSING_ID = "MISSING"
UNNAMED_STREET = "Unnamed street"

CRIME_COLUMNS = (
    "category", "id", "location_subtype", "location_type", "persistent_id",
    "latitude", "longitude", "street_name", "outcome_category", "outcome_date",
    "year", "month_num", "ingestion_time",
)

STOP_COLUMNS = (
    "age_range", "gender", "involved_person", "legislation", "object_of_search",
    "operation_name", "outcome", "outcome_linked_to_object_of_search",
    "removal_of_more_than_outer_clothing", "search_type", "latitude", "longitude",
    "street_name", "date", "officer_ethnicity", "self_ethnicity", "outcome_id",
    "outcome_name", "outer_clothing_removed", "ingestion_time",
)

FORCE_COLUMNS = (
    "id", "name", "description", "url", "telephone", "engagement",
    "engagement_url", "engagement_title", "engagement_desc", "ingestion_time",
)


def _location_columns():
    return [
        parse_number(F.col("location.latitude")).alias("latitude"),
        parse_number(F.col("location.longitude")).alias("longitude"),
        fill(F.col("location.street.name"), UNNAMED_STREET).alias("street_name"),
    ]


def clean_crimes(landed: DataFrame) -> DataFrame:
    """One flat row per landed crime; repeats stay.

    Coordinates become doubles (junk gives null), ``year``/``month_num`` come
    from a valid ``yyyy-MM`` month, a blank ``persistent_id`` becomes
    ``MISSING``, and null text gets its display default.
    """
    lat, lon, street = _location_columns()
    return landed.select(
        fill("category", "Unknown").alias("category"),
        F.col("id"),
        blank_to("location_subtype", "Unknown").alias("location_subtype"),
        fill("location_type", "Unknown").alias("location_type"),
        blank_to("persistent_id", MISSING_ID).alias("persistent_id"),
        lat, lon, street,
        fill(F.col("outcome_status.category"), "Not recorded").alias("outcome_category"),
        fill(F.col("outcome_status.date"), "Not available").alias("outcome_date"),
        month_year("month").alias("year"),
        month_number("month").alias("month_num"),
        F.col("ingestion_time"),
    )


def clean_stops(landed: DataFrame, keep_datetime: bool = False) -> DataFrame:
    """One flat row per landed stop; repeats stay.

    Gender and both ethnicities are upper-cased before their nulls are
    filled, so the fills keep their own case (``Not specified`` beside
    ``MALE``). ``keep_datetime`` appends the raw ``datetime`` text, which the
    silver merge key needs.
    """
    lat, lon, street = _location_columns()
    cols = [
        fill("age_range", "Unknown").alias("age_range"),
        fill(F.upper("gender"), "Not specified").alias("gender"),
        F.col("involved_person"),
        fill("legislation", "Unknown").alias("legislation"),
        fill("object_of_search", "Not specified").alias("object_of_search"),
        F.col("operation_name"),
        fill("outcome", "Not recorded").alias("outcome"),
        fill("outcome_linked_to_object_of_search", False).alias("outcome_linked_to_object_of_search"),
        F.col("removal_of_more_than_outer_clothing"),
        fill("type", "Unknown").alias("search_type"),
        lat, lon, street,
        leading_date("datetime").alias("date"),
        fill(F.upper("officer_defined_ethnicity"), "Not specified").alias("officer_ethnicity"),
        fill(F.upper("self_defined_ethnicity"), "Not specified").alias("self_ethnicity"),
        F.col("outcome_object.id").alias("outcome_id"),
        fill(F.col("outcome_object.name"), "Not recorded").alias("outcome_name"),
        flag("removal_of_more_than_outer_clothing").alias("outer_clothing_removed"),
        F.col("ingestion_time"),
    ]
    if keep_datetime:
        cols.append(F.col("datetime"))
    return landed.select(*cols)


def clean_forces(landed: DataFrame) -> DataFrame:
    """One row per engagement method of each landed force.

    A force whose method list is null or empty gives no row (an inner
    ``explode``). A null element still gives a row, with filled fields.
    """
    exploded = landed.select(
        "id", "name", "description", "url", "telephone", "ingestion_time",
        F.explode("engagement_methods").alias("engagement"),
    )
    return exploded.select(
        F.col("id"),
        fill("name", "Unknown").alias("name"),
        fill("description", "Not available").alias("description"),
        fill("url", "N/A").alias("url"),
        fill("telephone", "N/A").alias("telephone"),
        F.col("engagement"),
        fill(F.col("engagement.url"), "N/A").alias("engagement_url"),
        fill(F.col("engagement.title"), "Unknown").alias("engagement_title"),
        fill(F.col("engagement.description"), "Not provided").alias("engagement_desc"),
        F.col("ingestion_time"),
    )


def clean_categories(landed: DataFrame) -> DataFrame:
    """One row per distinct category name, newest landing winning.

    Ties on the landing time go to the smallest url, nulls first. The
    survivor is picked by a two-phase aggregate, so even one huge name group
    is reduced map-side before the shuffle. Null url and name are filled
    after the choice.
    """
    best = landed.groupBy("name").agg(
        F.min(F.struct(
            newest_first("ingestion_time").alias("_order"),
            F.col("url"),
            F.col("ingestion_time"),
        )).alias("_best")
    )
    return best.select(
        fill(F.col("_best.url"), "N/A").alias("url"),
        fill(F.col("name"), "Unknown Category").alias("name"),
        F.col("_best.ingestion_time").alias("ingestion_time"),
    )


# Equivalent SQL (DuckDB dialect) over the landed tables, used by the tests to
# check the Spark results independently.

def _blank_to_sql(column: str, value: str) -> str:
    return f"CASE WHEN {column} IS NULL OR trim({column}, ' ') = '' THEN '{value}' ELSE {column} END"


_VALID_MONTH_SQL = "regexp_matches(month, '^[0-9]{4}-(0[1-9]|1[0-2])$')"

CLEAN_CRIMES_SQL = f"""
SELECT
  coalesce(category, 'Unknown') AS category,
  id,
  {_blank_to_sql('location_subtype', 'Unknown')} AS location_subtype,
  coalesce(location_type, 'Unknown') AS location_type,
  {_blank_to_sql('persistent_id', MISSING_ID)} AS persistent_id,
  TRY_CAST(location.latitude AS DOUBLE) AS latitude,
  TRY_CAST(location.longitude AS DOUBLE) AS longitude,
  coalesce(location.street.name, '{UNNAMED_STREET}') AS street_name,
  coalesce(outcome_status.category, 'Not recorded') AS outcome_category,
  coalesce(outcome_status.date, 'Not available') AS outcome_date,
  CASE WHEN {_VALID_MONTH_SQL} THEN CAST(substr(month, 1, 4) AS INTEGER) END AS year,
  CASE WHEN {_VALID_MONTH_SQL} THEN CAST(substr(month, 6, 2) AS INTEGER) END AS month_num,
  ingestion_time
FROM crime_records
"""

_VALID_DATE_SQL = (
    "CASE WHEN regexp_matches(datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN TRY_CAST(substr(datetime, 1, 10) AS DATE) END"
)

CLEAN_STOPS_SQL = f"""
SELECT
  coalesce(age_range, 'Unknown') AS age_range,
  coalesce(upper(gender), 'Not specified') AS gender,
  involved_person,
  coalesce(legislation, 'Unknown') AS legislation,
  coalesce(object_of_search, 'Not specified') AS object_of_search,
  operation_name,
  coalesce(outcome, 'Not recorded') AS outcome,
  coalesce(outcome_linked_to_object_of_search, false) AS outcome_linked_to_object_of_search,
  removal_of_more_than_outer_clothing,
  coalesce(type, 'Unknown') AS search_type,
  TRY_CAST(location.latitude AS DOUBLE) AS latitude,
  TRY_CAST(location.longitude AS DOUBLE) AS longitude,
  coalesce(location.street.name, '{UNNAMED_STREET}') AS street_name,
  {_VALID_DATE_SQL} AS date,
  coalesce(upper(officer_defined_ethnicity), 'Not specified') AS officer_ethnicity,
  coalesce(upper(self_defined_ethnicity), 'Not specified') AS self_ethnicity,
  outcome_object.id AS outcome_id,
  coalesce(outcome_object.name, 'Not recorded') AS outcome_name,
  CASE WHEN removal_of_more_than_outer_clothing THEN 1 ELSE 0 END AS outer_clothing_removed,
  ingestion_time
FROM stop_searches
"""

CLEAN_STOPS_WITH_DATETIME_SQL = CLEAN_STOPS_SQL.replace(
    "  ingestion_time\nFROM stop_searches", "  ingestion_time,\n  datetime\nFROM stop_searches"
)

CLEAN_FORCES_SQL = """
SELECT
  id,
  coalesce(name, 'Unknown') AS name,
  coalesce(description, 'Not available') AS description,
  coalesce(url, 'N/A') AS url,
  coalesce(telephone, 'N/A') AS telephone,
  engagement,
  coalesce(engagement.url, 'N/A') AS engagement_url,
  coalesce(engagement.title, 'Unknown') AS engagement_title,
  coalesce(engagement.description, 'Not provided') AS engagement_desc,
  ingestion_time
FROM (SELECT *, unnest(engagement_methods) AS engagement FROM force_profiles)
"""

CLEAN_CATEGORIES_SQL = """
SELECT coalesce(url, 'N/A') AS url, coalesce(name, 'Unknown Category') AS name, ingestion_time
FROM crime_categories
QUALIFY row_number() OVER (
  PARTITION BY name ORDER BY ingestion_time DESC, url ASC NULLS FIRST) = 1
"""
