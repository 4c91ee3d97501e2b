"""The operators applied to whole tables: each function takes a session and the folder that holds the tables.

Tables are ``documents``, ``pages``, ``labels``, ``embeddings`` and
``conversations``, one Parquet table each.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatgrid.llm import (byte_pairs, html_text, licenses, mixing, near_copies, nearest, packing, perspectives, quality,
                          url_rules)
from beatgrid.llm.tables import stored
from beatgrid.sources.tables import read_table

#: Sources take turns with these weights, in order of their names.
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    ("org/", url_rules.ALLOW),
    ("example.org/es/", url_rules.BLOCK),
    ("example.org/en/1", url_rules.BLOCK),
    ("com/fr/", url_rules.ALLOW),
    ("com/de/", url_rules.BLOCK),
)
#: Vector components are compared in whole steps of one 256th.
VECTOR_STEPS = 256
#: One vector in so many is a query.
QUERY_EVERY = 50
#: One labelled document in so many is kept for judging the model.
HELD_OUT_EVERY = 5


def ranks_path() -> str:
    """Vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS_FILE)


def vocabulary_path() -> str:
    """Vocabulary file with merges in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the whole corpus takes, with its source's target."""
    sized = stored(mixing.with_sizes(read_table(spark, tables_dir, "documents"))
                   .select("doc_id", "source", "size", "sample_key"), "mixing")
    mixed = mixing.mix(sized, mixing.alternating_weights(sized, SOURCE_WEIGHTS))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in all documents."""
    return licenses.license_notices(read_table(spark, tables_dir, "documents"))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = html_text.with_main_text(read_table(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the URL of every page."""
    return url_rules.judge(read_table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def format_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation rendered from each participant's side."""
    return perspectives.perspectives(read_table(spark, tables_dir, "conversations"))


def search_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best partners of every fiftieth vector."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * VECTOR_STEPS))
    vectors = read_table(spark, tables_dir, "embeddings")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = vectors.where(finite).select("vec_id", steps.alias("embedding"))
    return nearest.top_k(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0), 5)


def classify_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of exact and near copies of every document."""
    return near_copies.copy_classes(read_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, by a model that has not seen the labels of every fifth one."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_EVERY == 0
    model = quality.fit_on(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return quality.with_scores(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its tokens."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), ranks_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and checksum of every document's tokens, and the checksum of the text that they decode to."""
    path = vocabulary_path()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = docs.select("doc_id", byte_pairs.encode(F.col("text"), path, byte_pairs.share_lexicon(docs, path)).alias("ids"))
    decoded = encoded.select("doc_id", "ids", byte_pairs.decode(F.col("ids"), path).alias("text"))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
