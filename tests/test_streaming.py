"""Streaming refreshes: any micro-batch split and a stop-and-restart give the batch result."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from beatgrid import schemas
from beatgrid.operators import crime_marts, merge
from beatgrid.plans import silver
from beatgrid.sources import monthly
from beatgrid.sources.tables import read_table
from beatgrid.streaming import silver as silver_stream
from tests.conftest import spark_rows, tables_dir


def _land(landed, folder, cut_micros, upper):
    part = landed.where(F.unix_micros("ingestion_time") <= cut_micros) if upper else \
        landed.where(F.unix_micros("ingestion_time") > cut_micros)
    part.repartition(3).write.mode("append").parquet(folder)


def test_stream_upserts_survive_a_restart(spark, scratch):
    landed = read_table(spark, tables_dir("odd"), "crime_records")
    cut = landed.select(F.percentile_approx(F.unix_micros("ingestion_time"), 0.5)).first()[0]
    source, root = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    trend = silver_stream.CountMart(f"{root}/trend", ["year", "month_num", "category"], "crime_count")

    # First run sees only the earlier landings, then the stream stops.
    _land(landed, source, cut, upper=True)
    silver_stream.run_silver_stream(spark, source, schemas.CRIMES, f"{root}/silver",
                                    f"{root}/checkpoint", files_per_batch=1, marts=(trend,))
    # Later landings arrive; the restarted stream resumes from its checkpoint.
    _land(landed, source, cut, upper=False)
    got = silver_stream.run_silver_stream(spark, source, schemas.CRIMES, f"{root}/silver",
                                          f"{root}/checkpoint", files_per_batch=2, marts=(trend,))

    want = merge.silver_crimes(landed)
    assert spark_rows(got) == spark_rows(want)
    assert spark_rows(silver_stream.latest_counts(spark, trend)) == spark_rows(crime_marts.crime_trend(want))


def test_replayed_epoch_changes_nothing(spark, scratch):
    landed = read_table(spark, tables_dir("odd"), "stop_searches")
    root = os.path.join(scratch, "silver")
    silver_stream.upsert_batch(spark, landed, schemas.STOPS, root)
    silver_stream.upsert_batch(spark, landed, schemas.STOPS, root)
    assert monthly.newest(spark, root).number == 1
    assert spark_rows(silver.latest_silver(spark, root)) == spark_rows(merge.silver_stops(landed))


def test_batches_and_streams_take_turns_on_one_table(spark, scratch):
    landed = read_table(spark, tables_dir("odd"), "crime_records")
    cuts = landed.select(F.percentile_approx(F.unix_micros("ingestion_time"), [0.3, 0.6])).first()[0]
    time = F.unix_micros("ingestion_time")
    first, second, third = landed.where(time <= cuts[0]), landed.where(time.between(cuts[0] + 1, cuts[1])), landed.where(time > cuts[1])
    bronze, root, source = f"{scratch}/bronze", f"{scratch}/silver", f"{scratch}/landing"
    silver.refresh_silver(spark, first, schemas.CRIMES, bronze, root)
    second.write.parquet(source)
    silver_stream.run_silver_stream(spark, source, schemas.CRIMES, root, f"{scratch}/checkpoint")
    got = silver.refresh_silver(spark, third, schemas.CRIMES, bronze, root)
    assert spark_rows(got) == spark_rows(merge.silver_crimes(landed))
