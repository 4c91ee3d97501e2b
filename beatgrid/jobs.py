"""Runnable jobs: each takes a session and the folder holding the landed tables.

These are the pipeline's entry points. Each reads the tables it needs from
``tables_dir`` (``crime_records.parquet``, ``stop_searches.parquet``, ...),
builds silver with the same code the refresh jobs use, and returns the
requested result as a lazy DataFrame. Jobs that store tables write under a
fresh folder in the shared ``spark.checkpoint.dir`` and return what they
read back.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatgrid import schemas
from beatgrid.operators import cities as city_ops
from beatgrid.operators import clean as clean_ops
from beatgrid.operators import crime_marts, drift, effectiveness, forecast, hot_spots, merge, places, quality, revisions, search_marts
from beatgrid.operators import requests as request_ops
from beatgrid.plans import bronze as bronze_plan
from beatgrid.plans import corrections as corrections_plan
from beatgrid.plans import exports as exports_plan
from beatgrid.plans import gold as gold_plan
from beatgrid.operators import model as model_ops
from beatgrid.plans import ingest as ingest_plan
from beatgrid.plans import marts as marts_plan
from beatgrid.plans import publish as publish_plan
from beatgrid.plans import quarantine as quarantine_plan
from beatgrid.plans import silver as silver_plan
from beatgrid.plans.together import run_together
from beatgrid.sources import monthly
from beatgrid.sources import raw as raw_source
from beatgrid.sources import responses as response_ops
from beatgrid.sources.tables import new_work_dir, overwrite_partitioned, path_exists, read_table

DEFAULT_LOOKUP_ID = 100000000000


# Inputs -----------------------------------------------------------------------

def landed_crimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crime_records")


def landed_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stop_searches")


def silver_crimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver crimes built from every landed crime record."""
    return merge.silver_crimes(landed_crimes(spark, tables_dir))


def silver_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver stops built from every landed stop."""
    return merge.silver_stops(landed_stops(spark, tables_dir))


# Silver -------------------------------------------------------------------------

def clean_crimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_ops.clean_crimes(landed_crimes(spark, tables_dir))


def clean_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_ops.clean_stops(landed_stops(spark, tables_dir))


def clean_forces(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_ops.clean_forces(read_table(spark, tables_dir, "force_profiles"))


def clean_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_ops.clean_categories(read_table(spark, tables_dir, "crime_categories"))


def merge_crimes_on_persistent_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge.merge_crimes_on_persistent_id(clean_crimes(spark, tables_dir))


def stop_merge_key_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = clean_ops.clean_stops(landed_stops(spark, tables_dir), keep_datetime=True)
    return merge.stop_key_groups(cleaned)


def dedup_stop_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.distinct_rows(landed_stops(spark, tables_dir))


def crime_lookup_by_id(spark: SparkSession, tables_dir: str, record_id: int = DEFAULT_LOOKUP_ID) -> DataFrame:
    return quality.lookup_by_id(landed_crimes(spark, tables_dir), record_id)


# Crime marts ------------------------------------------------------------------------

def crime_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crime_marts.crime_trend(silver_crimes(spark, tables_dir))


def crime_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crime_marts.crime_heatmap(silver_crimes(spark, tables_dir))


def heatmap_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crime_marts.heatmap_grid(crime_heatmap(spark, tables_dir))


def street_month_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crime_marts.street_month_counts(silver_crimes(spark, tables_dir))


def top_streets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crime_marts.top_streets(street_month_counts(spark, tables_dir))


def outcome_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crime_marts.outcome_stats(silver_crimes(spark, tables_dir))


def outcome_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crime_marts.outcome_delay(silver_crimes(spark, tables_dir))


def street_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crime_marts.street_totals(silver_crimes(spark, tables_dir))


def heatmap_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crime_marts.heatmap_totals(silver_crimes(spark, tables_dir))


def heatmap_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crime_marts.heatmap_points(crime_heatmap(spark, tables_dir))


def crime_trend_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    categories = merge.silver_categories(read_table(spark, tables_dir, "crime_categories"))
    return crime_marts.crime_trend_named(crime_trend(spark, tables_dir), categories)


def approx_distinct_streets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crime_marts.approx_distinct_streets(silver_crimes(spark, tables_dir))


def approx_top_streets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crime_marts.approx_top_streets(silver_crimes(spark, tables_dir))


def crime_trend_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    landed = landed_crimes(spark, tables_dir).unionByName(read_table(spark, tables_dir, "crime_corrections"))
    return revisions.crime_trend_revisions(landed)


def crime_hot_spots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_spots.crime_hot_spots(silver_crimes(spark, tables_dir))


def crimes_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return places.crimes_by_city(silver_crimes(spark, tables_dir), read_table(spark, tables_dir, "areas"))


def city_month_report(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Monthly report per city, stored by month under ``root`` (default: a fresh folder) and read back."""
    path = f"{root or new_work_dir(spark, 'city_month_report')}/gold/city_month_report"
    report = city_ops.city_month_report(silver_crimes(spark, tables_dir), silver_stops(spark, tables_dir),
                                        read_table(spark, tables_dir, "areas"))
    overwrite_partitioned(report, path, gold_plan.MONTH_LAYOUT)
    return spark.read.schema(report.schema).parquet(path).select(report.columns)


def search_disparity(spark: SparkSession, tables_dir: str, ethnicity: str = "officer_ethnicity") -> DataFrame:
    return city_ops.search_disparity(silver_stops(spark, tables_dir), read_table(spark, tables_dir, "areas"), ethnicity)


def street_crime_forecast(spark: SparkSession, tables_dir: str, month: str = "2024-06") -> DataFrame:
    return forecast.street_crime_forecast(silver_crimes(spark, tables_dir), month)


# Search marts ---------------------------------------------------------------------------

def search_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_marts.search_counts(silver_stops(spark, tables_dir))


def search_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_marts.search_share(search_counts(spark, tables_dir))


def search_outcome_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_marts.search_outcome_analysis(silver_stops(spark, tables_dir))


def outcomes_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_marts.outcomes_by_gender(search_outcome_analysis(spark, tables_dir))


def search_effectiveness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return effectiveness.search_effectiveness(
        silver_stops(spark, tables_dir), silver_crimes(spark, tables_dir)
    )


def effectiveness_controlled_drugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return effectiveness.effectiveness_for(search_effectiveness(spark, tables_dir))


def stop_crime_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return effectiveness.stop_crime_pair_counts(
        silver_stops(spark, tables_dir), silver_crimes(spark, tables_dir)
    )


def search_effectiveness_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return effectiveness.search_effectiveness_by_month(
        silver_stops(spark, tables_dir), silver_crimes(spark, tables_dir)
    )


# Quality -----------------------------------------------------------------------------------

def null_blank_profile_crimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_blank_profile(silver_crimes(spark, tables_dir))


def null_blank_profile_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_blank_profile(silver_stops(spark, tables_dir))


def crime_outcome_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.crime_outcome_changes(clean_crimes(spark, tables_dir))


def late_crime_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_crime_records(landed_crimes(spark, tables_dir))


# Fetch planning and responses ---------------------------------------------------------------

def plan_requests(spark: SparkSession, tables_dir: str, as_of: dt.date = request_ops.DEFAULT_AS_OF,
                  base_url: str = request_ops.DEFAULT_BASE_URL) -> DataFrame:
    return request_ops.plan_requests(read_table(spark, tables_dir, "areas"), as_of, base_url)


def pending_requests(spark: SparkSession, tables_dir: str, as_of: dt.date = request_ops.DEFAULT_AS_OF,
                     base_url: str = request_ops.DEFAULT_BASE_URL) -> DataFrame:
    return request_ops.pending_requests(
        plan_requests(spark, tables_dir, as_of, base_url), read_table(spark, tables_dir, "fetch_log")
    )


def fetch_coverage(spark: SparkSession, tables_dir: str, as_of: dt.date = request_ops.DEFAULT_AS_OF,
                   base_url: str = request_ops.DEFAULT_BASE_URL, log_table: str | None = None) -> DataFrame:
    """How complete the backfill is, from the log kept as catalog table ``log_table`` (default: a new one)."""
    log_table = log_table or f"fetches_{uuid.uuid4().hex}.fetch_log"
    log = ingest_plan.append_to_log_table(spark, read_table(spark, tables_dir, "fetch_log"), log_table)
    return request_ops.fetch_coverage(plan_requests(spark, tables_dir, as_of, base_url), log)


def latest_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return request_ops.latest_fetch(read_table(spark, tables_dir, "fetch_log"))


def classify_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return response_ops.classify_responses(read_table(spark, tables_dir, "api_responses"))


def response_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drift.response_schema_drift(read_table(spark, tables_dir, "api_responses"))


def _parse(spark: SparkSession, tables_dir: str, data_type: str) -> DataFrame:
    return response_ops.parse_records(read_table(spark, tables_dir, "api_responses"), data_type)


def parse_crime_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parse(spark, tables_dir, "Crimes")


def parse_stop_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parse(spark, tables_dir, "Stop_and_Search")


def parse_force_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parse(spark, tables_dir, "Police_Officers")


def parse_category_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parse(spark, tables_dir, "Crime_Categories")


# Jobs that store tables -------------------------------------------------------------------
# Each run writes under a fresh folder in the shared spark.checkpoint.dir.

def _refresh(spark: SparkSession, tables_dir: str, table: str, data_type: str, job: str) -> DataFrame:
    root = new_work_dir(spark, job)
    landed = read_table(spark, tables_dir, table)
    return silver_plan.refresh_silver(spark, landed, data_type, f"{root}/bronze", f"{root}/silver")


def refresh_silver_crimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _refresh(spark, tables_dir, "crime_records", schemas.CRIMES, "refresh_silver_crimes")


def refresh_silver_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _refresh(spark, tables_dir, "stop_searches", schemas.STOPS, "refresh_silver_stops")


def refresh_silver_forces(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _refresh(spark, tables_dir, "force_profiles", schemas.FORCES, "refresh_silver_forces")


def refresh_silver_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _refresh(spark, tables_dir, "crime_categories", schemas.CATEGORIES, "refresh_silver_categories")


def _bronze(spark: SparkSession, tables_dir: str, table: str, collapse: bool, job: str) -> DataFrame:
    path = f"{new_work_dir(spark, job)}/bronze"
    landed = read_table(spark, tables_dir, table)
    bronze_plan.load_bronze(spark, landed, path, collapse_repeats=collapse)
    return bronze_plan.read_bronze(spark, path, landed.columns)


def bronze_load_crimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bronze(spark, tables_dir, "crime_records", True, "bronze_load_crimes")


def bronze_load_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bronze(spark, tables_dir, "stop_searches", False, "bronze_load_stops")


def incremental_silver_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "incremental_silver_replay")
    return silver_plan.replay_batches(
        spark, landed_crimes(spark, tables_dir), schemas.CRIMES, f"{root}/bronze", f"{root}/silver"
    )


def _stored_silvers(spark: SparkSession, tables_dir: str, root: str,
                    names: tuple[str, ...] = ("crimes", "stops")) -> dict[str, DataFrame]:
    """Refresh the named silver tables (independent, so submitted together)."""
    refresh = {
        "crimes": lambda: silver_plan.refresh_silver(
            spark, landed_crimes(spark, tables_dir), schemas.CRIMES,
            f"{root}/bronze/crimes", f"{root}/silver/crimes"),
        "stops": lambda: silver_plan.refresh_silver(
            spark, landed_stops(spark, tables_dir), schemas.STOPS,
            f"{root}/bronze/stops", f"{root}/silver/stops"),
    }
    ordered = sorted(names)
    return dict(zip(ordered, run_together(spark, *[refresh[n] for n in ordered])))


def _stored_silver(spark: SparkSession, tables_dir: str, root: str) -> tuple[DataFrame, DataFrame]:
    silvers = _stored_silvers(spark, tables_dir, root)
    return silvers["crimes"], silvers["stops"]


def build_crime_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "build_crime_marts")
    crimes = silver_plan.refresh_silver(
        spark, landed_crimes(spark, tables_dir), schemas.CRIMES,
        f"{root}/bronze/crimes", f"{root}/silver/crimes")
    paths = gold_plan.build_crime_marts(spark, crimes, f"{root}/gold")
    return gold_plan.crime_marts_summary(spark, paths)


def build_search_outcome_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "build_search_outcome_mart")
    stops = silver_plan.refresh_silver(
        spark, landed_stops(spark, tables_dir), schemas.STOPS,
        f"{root}/bronze/stops", f"{root}/silver/stops")
    return gold_plan.build_search_outcome_mart(
        spark, stops, f"{root}/gold/search_outcome_analysis", f"{root}/staging/search_outcome_analysis")


def build_search_effectiveness_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "build_search_effectiveness_mart")
    crimes, stops = _stored_silver(spark, tables_dir, root)
    return gold_plan.build_search_effectiveness_mart(
        spark, stops, crimes, f"{root}/gold/search_effectiveness")


def build_gold_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "build_gold_all")
    crimes, stops = _stored_silver(spark, tables_dir, root)
    return gold_plan.build_gold_all(spark, crimes, stops, f"{root}/gold", f"{root}/staging")


def build_gold(spark: SparkSession, tables_dir: str, task: str = "all") -> DataFrame:
    """One gold run for a selected task: ``all``, ``search_outcome``,
    ``crime_heatmap`` or ``search_effectiveness``. Only the silver tables
    the task reads are refreshed."""
    needs = set().union(*[gold_plan.GOLD_INPUTS[t] for t in gold_plan.selected_tasks(task)])
    root = new_work_dir(spark, "build_gold")
    silvers = _stored_silvers(spark, tables_dir, root, tuple(needs))
    return gold_plan.build_gold(spark, silvers.get("crimes"), silvers.get("stops"),
                                f"{root}/gold", f"{root}/staging", task)


def build_gold_task(spark: SparkSession, tables_dir: str, task: str = "search_outcome") -> DataFrame:
    """The marts of one gold task, by default those of search outcomes."""
    return build_gold(spark, tables_dir, task)


def _current_marts(spark: SparkSession, tables_dir: str, root: str) -> dict[str, DataFrame]:
    """The six marts as stored under ``root``, after bringing silver and gold there up to date."""
    _stored_silver(spark, tables_dir, root)
    marts_plan.update_gold(spark, f"{root}/silver/crimes", f"{root}/silver/stops", f"{root}/gold")
    return {name: marts_plan.read_mart(spark, f"{root}/gold", name) for name in gold_plan.MEASURES}


def export_gold_csv(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Export the six marts as CSV to ``root``/export; returns a description of every exported column.

    Silver and gold under ``root`` (default: a fresh folder) are continued.
    """
    root = root or new_work_dir(spark, "export_gold_csv")
    return exports_plan.export_marts(spark, _current_marts(spark, tables_dir, root), f"{root}/export")


def publish_gold_tables(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish the six marts as catalog tables; returns their rows and totals, read by name.

    Silver and gold under ``root`` (default: a fresh folder) are continued.
    """
    root = root or new_work_dir(spark, "publish_gold_tables")
    marts = _current_marts(spark, tables_dir, root)
    publish_plan.publish_marts(spark, marts, f"{root}/published")
    return publish_plan.published_counts(spark, list(marts))


def merge_crime_corrections(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge corrected crimes into stored silver; returns what changed in each month.

    Silver lies under ``root`` (default: a fresh folder) and continues from what is stored there.
    """
    root = root or new_work_dir(spark, "merge_crime_corrections")
    bronze, silver = f"{root}/bronze/crimes", f"{root}/silver/crimes"
    silver_plan.refresh_silver(spark, landed_crimes(spark, tables_dir), schemas.CRIMES, bronze, silver)
    before = monthly.newest(spark, silver)
    silver_plan.refresh_silver(spark, read_table(spark, tables_dir, "crime_corrections"), schemas.CRIMES, bronze, silver)
    return corrections_plan.month_changes(spark, silver, before)


def backfill_to_gold(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Carry landed tables, then a backfill of missing requests, through bronze and silver to gold.

    Both runs continue from what ``root`` (default: a fresh folder) holds, so
    the second adds only new batches, rewrites only the months they change
    and updates the marts from these changes. Returns the rows and totals of
    every table after each run.
    """
    root = root or new_work_dir(spark, "backfill_to_gold")
    log, raw, gold = f"{root}/fetch_log", f"{root}/raw", f"{root}/gold"
    crimes, stops = f"{root}/silver/crimes", f"{root}/silver/stops"

    def run(number: int, landed: dict[str, DataFrame]) -> DataFrame:
        run_together(spark, *[
            lambda data_type=data_type, silver=silver, name=name: silver_plan.refresh_silver(
                spark, landed[data_type], data_type, f"{root}/bronze/{name}", silver)
            for data_type, silver, name in ((schemas.CRIMES, crimes, "crimes"), (schemas.STOPS, stops, "stops"))])
        marts_plan.update_gold(spark, crimes, stops, gold)
        return marts_plan.stored_counts(spark, crimes, stops, gold, number)

    first = run(1, {schemas.CRIMES: landed_crimes(spark, tables_dir), schemas.STOPS: landed_stops(spark, tables_dir)})
    if not path_exists(spark, log):
        read_table(spark, tables_dir, "fetch_log").write.parquet(log)
    ingest_plan.ingest_backfill(spark, plan_requests(spark, tables_dir), read_table(spark, tables_dir, "api_responses"),
                                raw, log, f"{root}/staging/batches")
    landed = {data_type: bronze_plan.landed_from_raw(spark, ingest_plan.raw_dataset_path(raw, data_type),
                                                     ingest_plan.read_fetch_log(spark, log), data_type)
              for data_type in (schemas.CRIMES, schemas.STOPS)}
    return first.unionByName(run(2, landed))


def ingest_backfill(spark: SparkSession, tables_dir: str, as_of: dt.date = request_ops.DEFAULT_AS_OF,
                    base_url: str = request_ops.DEFAULT_BASE_URL) -> DataFrame:
    """Backfill into a fresh raw folder, starting from a copy of the given fetch log."""
    root = new_work_dir(spark, "ingest_backfill")
    log_path = f"{root}/fetch_log"
    read_table(spark, tables_dir, "fetch_log").write.parquet(log_path)
    return ingest_plan.ingest_backfill(
        spark, plan_requests(spark, tables_dir, as_of, base_url), read_table(spark, tables_dir, "api_responses"),
        f"{root}/raw", log_path, f"{root}/staging/batches")


def live_backfill(spark: SparkSession, tables_dir: str, as_of: dt.date = request_ops.DEFAULT_AS_OF,
                  base_url: str = request_ops.DEFAULT_BASE_URL, cities: Sequence[str] | None = None,
                  months: Sequence[str] | None = None,
                  data_types: tuple[str, ...] = schemas.DATA_TYPES) -> DataFrame:
    """Two backfill runs over one log, the second fetching only what the first left missing.

    Recorded responses answer in place of the service; with
    ``fetch_responses`` as the ``fetch`` of ``fetch_and_land`` the same steps
    call it. ``cities`` and ``months`` (``yyyy-MM``) restrict the requests.
    """
    plan = request_ops.plan_requests(read_table(spark, tables_dir, "areas"), as_of, base_url, data_types)
    if cities is not None:
        plan = plan.where(F.col("city").isin(list(cities)))
    if months is not None:
        plan = plan.where(F.concat_ws("-", "year", "month").isin(list(months)))
    root = new_work_dir(spark, "live_backfill")
    before, recording = (read_table(spark, tables_dir, t) for t in ("fetch_log", "api_responses"))
    before.write.parquet(f"{root}/fetch_log")
    runs = [ingest_plan.fetch_and_land(
        spark, plan, lambda pending, run=run: response_ops.recorded_responses(pending, recording, run),
        f"{root}/raw", f"{root}/fetch_log", f"{root}/staging/run-{run}") for run in (1, 2)]
    return ingest_plan.backfill_report(plan, before, runs)


def read_raw_inferred(spark: SparkSession, tables_dir: str, data_type: str = schemas.CRIMES) -> DataFrame:
    """Land the pending responses, then read the raw batches of one dataset by inference."""
    root = new_work_dir(spark, "read_raw_inferred")
    ingest_plan.ingest_backfill(
        spark, plan_requests(spark, tables_dir), read_table(spark, tables_dir, "api_responses"),
        f"{root}/raw", f"{root}/fetch_log", f"{root}/staging/batches")
    return raw_source.read_raw_inferred(spark, ingest_plan.raw_dataset_path(f"{root}/raw", data_type))


def crime_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine problem crimes into a fresh table; return the stored problems."""
    path = f"{new_work_dir(spark, 'crime_quality_report')}/quarantine"
    stored, _passed = quarantine_plan.quarantine_crimes(spark, landed_crimes(spark, tables_dir), path)
    return stored


def stop_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine problem stops into a fresh table; return the stored problems."""
    path = f"{new_work_dir(spark, 'stop_quality_report')}/quarantine"
    stored, _passed = quarantine_plan.quarantine_stops(spark, landed_stops(spark, tables_dir), path)
    return stored


def arrest_likelihood_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_ops.arrest_likelihood_report(silver_stops(spark, tables_dir))


def silver_crimes_from_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End to end from the API: land pending crime responses as raw JSON,
    load the raw batches into bronze under the declared schema, and refresh
    silver crimes from them."""
    root = new_work_dir(spark, "silver_crimes_from_responses")
    log_path = f"{root}/fetch_log"
    read_table(spark, tables_dir, "fetch_log").write.parquet(log_path)
    ingest_plan.ingest_backfill(
        spark, plan_requests(spark, tables_dir), read_table(spark, tables_dir, "api_responses"),
        f"{root}/raw", log_path, f"{root}/staging/batches")
    landed = bronze_plan.landed_from_raw(
        spark, ingest_plan.raw_dataset_path(f"{root}/raw", schemas.CRIMES),
        ingest_plan.read_fetch_log(spark, log_path), schemas.CRIMES)
    return silver_plan.refresh_silver(spark, landed, schemas.CRIMES, f"{root}/bronze", f"{root}/silver")


def fetch_responses_live(spark: SparkSession, tables_dir: str, attempts: int = 3, per_second: float | None = None) -> DataFrame:
    """Fetch every pending request from the executors and store the attempts.

    Each attempt gives one row (status, body, error). Fetching is not
    repeatable, so the responses are written once and the stored copy is
    returned; a request that gets no response is a row with its error.
    """
    path = f"{new_work_dir(spark, 'fetch_responses_live')}/responses"
    fetched = response_ops.fetch_responses(
        pending_requests(spark, tables_dir), response_ops.http_transport(timeout=10.0), attempts=attempts, per_second=per_second)
    fetched.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
