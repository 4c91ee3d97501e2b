"""Streaming silver: upsert each micro-batch of landed records into stored silver.

The source is a folder that landing jobs add Parquet batch files to, read
with the declared schema. Each micro-batch is cleaned and merged into the
newest silver version with the usual key and survivor rule, rewriting only
the months it changes. Batch refreshes write the same versions, so both can
take turns on one table. Progress lives in the checkpoint: after a stop, Spark
replays an unfinished epoch with the same data, and merging rows again changes
nothing. The survivor rule does not depend on arrival order, so any split into
micro-batches gives the same silver.

Optional count marts follow silver's changes after every micro-batch, instead
of recounting all of it. A running stream keeps the two newest versions it
wrote and retires its own older ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from beatgrid import schemas
from beatgrid.operators.merge import dataset
from beatgrid.plans.marts import CountMart, read_counts, update_counts
from beatgrid.plans.silver import Retention, latest_silver, merge_rows

latest_counts = read_counts


def upsert_batch(spark: SparkSession, batch: DataFrame, data_type: str, silver_root: str,
                 marts: tuple[CountMart, ...] = ()) -> None:
    """Merge one micro-batch into silver and bring the marts up to date."""
    merge_rows(spark, data_type, silver_root, dataset(data_type).clean(batch))
    for mart in marts:
        update_counts(spark, mart, silver_root)


def start_silver_stream(spark: SparkSession, source_dir: str, data_type: str, silver_root: str,
                        checkpoint: str, files_per_batch: int = 8,
                        marts: tuple[CountMart, ...] = ()) -> StreamingQuery:
    """Process every landed file available now, in arrival order, then stop."""
    schema = schemas.landed(schemas.record_schema(data_type))
    stream = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))
    retention = Retention(spark, silver_root)

    def each(batch: DataFrame, epoch: int) -> None:
        upsert_batch(batch.sparkSession, batch, data_type, silver_root, marts)
        retention.keep_newest()

    return (stream.writeStream.foreachBatch(each)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def run_silver_stream(spark: SparkSession, source_dir: str, data_type: str, silver_root: str,
                      checkpoint: str, files_per_batch: int = 8,
                      marts: tuple[CountMart, ...] = ()) -> DataFrame:
    """Run the stream to the end of the available input; return the newest silver."""
    query = start_silver_stream(spark, source_dir, data_type, silver_root, checkpoint,
                                files_per_batch, marts)
    query.awaitTermination()
    return latest_silver(spark, silver_root)
