"""From raw documents to packed training sequences.

Four stages, each with the signature (spark, docs, tables_dir): documents of
low quality go, one document of each class of copies stays, sources are mixed
to their weights, and what is left is packed. Every stage is written as
Parquet and read again by the next, so a lost executor costs one stage's
tasks and not the pipeline. ``tables_dir`` also holds the ``labels`` that the
quality model learns from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatgrid.llm import mixing, near_copies, packing, quality, queries
from beatgrid.llm.tables import stored
from beatgrid.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose quality score reaches the threshold."""
    model = quality.fit_on(docs, read_table(spark, tables_dir, "labels"))
    scored = quality.with_scores(docs, model, score_col="_score")
    return scored.where(F.col("_score") >= quality.THRESHOLD).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each class of copies."""
    return near_copies.without_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: none, one or several rows for each."""
    whole = docs.select(F.struct("*").alias("document"), "doc_id", "text", "source")  # keeps columns that mixing replaces
    sized = mixing.with_sizes(whole)
    narrow = stored(sized.select("source", "size", "sample_key"), "mixing")
    mixed = mixing.mix(sized, mixing.alternating_weights(narrow, queries.SOURCE_WEIGHTS), narrow)
    return (mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("document.*"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of packed token sequences."""
    return packing.pack(docs, queries.ranks_path())


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_one_copy),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages applied to the ``documents`` of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus")
    return docs
