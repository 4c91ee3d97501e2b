"""Declared schemas of the landed datasets, the fetch log and the area list.

Every landed field is nullable. Landed records additionally carry
``ingestion_time``: the moment their batch landed, shared by every row of
one batch. Reading with these schemas (never inferring) keeps a batch whose
values happen to be all null from dropping a column.
"""

from __future__ import annotations

from pyspark.sql import types as T

LOCATION = T.StructType([
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
    T.StructField("street", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
    ])),
])

CRIME = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("context", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("location", LOCATION),
    T.StructField("location_subtype", T.StringType()),
    T.StructField("location_type", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("outcome_status", T.StructType([
        T.StructField("category", T.StringType()),
        T.StructField("date", T.StringType()),
    ])),
    T.StructField("persistent_id", T.StringType()),
])

STOP = T.StructType([
    T.StructField("age_range", T.StringType()),
    T.StructField("datetime", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("involved_person", T.BooleanType()),
    T.StructField("legislation", T.StringType()),
    T.StructField("object_of_search", T.StringType()),
    T.StructField("operation", T.StringType()),
    T.StructField("operation_name", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("outcome_linked_to_object_of_search", T.BooleanType()),
    T.StructField("outcome_object", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
    ])),
    T.StructField("removal_of_more_than_outer_clothing", T.BooleanType()),
    T.StructField("location", LOCATION),
    T.StructField("officer_defined_ethnicity", T.StringType()),
    T.StructField("self_defined_ethnicity", T.StringType()),
    T.StructField("type", T.StringType()),
])

ENGAGEMENT = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("title", T.StringType()),
])

FORCE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("telephone", T.StringType()),
    T.StructField("engagement_methods", T.ArrayType(ENGAGEMENT)),
])

CATEGORY = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("name", T.StringType()),
])

FETCH_LOG = T.StructType([
    T.StructField("year", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("timestamp_fetched", T.TimestampType()),
])

AREAS = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("lat", T.StringType()),
    T.StructField("lon", T.StringType()),
    T.StructField("force_id", T.StringType()),
])

INGESTION_TIME = T.StructField("ingestion_time", T.TimestampType())

# The four dataset kinds, by the names the fetch log and the API plan use.
CRIMES = "Crimes"
STOPS = "Stop_and_Search"
FORCES = "Police_Officers"
CATEGORIES = "Crime_Categories"
DATA_TYPES = (CRIMES, STOPS, FORCES, CATEGORIES)

RECORD_SCHEMAS = {CRIMES: CRIME, STOPS: STOP, FORCES: FORCE, CATEGORIES: CATEGORY}


def landed(schema: T.StructType) -> T.StructType:
    """The declared record schema plus the batch's ``ingestion_time``."""
    return T.StructType(list(schema.fields) + [INGESTION_TIME])


def record_schema(data_type: str) -> T.StructType:
    """Declared record schema of a dataset kind; an unknown kind is an error."""
    try:
        return RECORD_SCHEMAS[data_type]
    except KeyError:
        raise ValueError(f"unsupported data type: {data_type!r}") from None
