"""Backfill runs that share one log, with a made-up service and made-up responses."""

from __future__ import annotations

import datetime as dt

from beatgrid import jobs, schemas
from tests.conftest import tables_dir

REQUESTS = "city string, year string, month string, data_type string, url string"


def test_recorded_backfill_reports_every_chosen_request(spark):
    rows = jobs.live_backfill(spark, tables_dir("odd"), data_types=(schemas.CRIMES,), months=["2024-01", "2024-02"]).collect()
    assert {r.month for r in rows} == {"01", "02"} and {r.data_type for r in rows} == {"Crimes"}
    assert len(rows) == 2 * spark.read.parquet(f"{tables_dir('odd')}/areas.parquet").count()
    assert all((r.run is not None) == (r.result == "landed") == (r.record_count > 0) for r in rows)
