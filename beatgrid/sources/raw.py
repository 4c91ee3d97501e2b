"""Raw landed JSON: one folder per batch, one JSON record per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatgrid import schemas


def read_raw(spark: SparkSession, path: str, data_type: str) -> DataFrame:
    """Raw records under the dataset's declared schema.

    Missing fields become null and unknown fields are ignored, so a batch
    whose values happen to be all null keeps every column. Folder names of
    the form ``file_name=...`` appear as a ``file_name`` column.
    """
    return spark.read.schema(schemas.record_schema(data_type)).json(path)


def read_raw_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Raw records with a schema inferred from the files themselves.

    Inference costs an extra pass over the data and yields only the fields
    present in the files read, so a field that is null everywhere vanishes;
    prefer :func:`read_raw` for loading.
    """
    return spark.read.option("samplingRatio", sampling_ratio).json(path)
