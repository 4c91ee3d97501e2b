"""Exact top-k search by inner product with bounds from segment statistics.

A vector is summarised by the mean and the deviation of its segments, first
of one segment, then of four and of sixteen. Two summaries bound the inner
product from above (the means multiply exactly, and the deviations at most
multiply), which is the same as bounding the distance from below. For each
query a few promising candidates set the score to beat; the others have to
reach it in their coarse bound, then in the finer ones, and only what is left
is multiplied in full.

Queries and candidates meet in blocks of bounded size, each block pair in a
task of its own, and the best of each block are merged per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS = (1, 4, 16)
CANDIDATE_BLOCK = 8192
QUERY_BLOCK = 1024


def _matrix(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled with zeros."""
    vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), dimensions))
    out[np.arange(dimensions) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _summary(x: np.ndarray, segments: int) -> np.ndarray:
    """Columns whose products over two summaries add up to a bound of the vectors' inner product."""
    ends = np.unique(np.linspace(0, x.shape[1], segments + 1).astype(int))
    columns = []
    for first, last in zip(ends[:-1], ends[1:], strict=True):
        part = x[:, first:last]
        mean = part.mean(axis=1, keepdims=True)
        columns += [mean[:, 0] * np.sqrt(last - first), np.sqrt(((part - mean) ** 2).sum(axis=1))]
    return np.stack(columns, axis=1) if columns else np.zeros((len(x), 1))


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, x: np.ndarray, ids: np.ndarray,
                  k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the ids and scores of its ``k`` best rows of ``x``, ties to the smaller id, without its own id."""
    levels = [(_summary(queries, s), _summary(x, s)) for s in SEGMENTS]
    slack = 1 + 1e-9 * np.sqrt((x ** 2).sum(axis=1).max(initial=0))
    found = []
    for i, query in enumerate(queries):
        alive = np.flatnonzero(ids != query_ids[i])
        for of_query, of_rows in levels:
            if len(alive) <= k:
                break
            bound = of_rows[alive] @ of_query[i]
            probes = alive[np.argpartition(-bound, min(4 * k, len(alive) - 1))[: 4 * k]]
            to_beat = np.partition(x[probes] @ query, -k)[-k] if len(probes) >= k else -np.inf
            alive = alive[bound + slack * (1 + np.abs(query).max(initial=0)) >= to_beat]
        scores = x[alive] @ query
        order = np.lexsort((ids[alive], -scores))[:k]
        found.append((ids[alive][order], scores[order]))
    return found


def top_k(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each query: query_id, rank, vec_id, score.

    Both tables have an id and an array of whole numbers; scores are exact up
    to 2**53. A query never finds its own id. Equal scores go to the smaller
    id, repeated rows count each, and a query gets fewer rows if there are
    fewer. Rows with a null id or vector, and vectors with null or non-finite
    components, take no part. Components that a shorter vector lacks count as
    zero.
    """
    finite = lambda v: ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))

    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
        return rows.where(F.col("id").isNotNull() & F.col("v").isNotNull()).where(finite(F.col("v")))

    rows, asked = usable(vectors), usable(queries)
    blocks = max(1, -(-rows.count() // CANDIDATE_BLOCK))
    query_blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    rows = rows.select("id", "v", part(blocks).alias("block"), every(query_blocks).alias("query_block"))
    asked = asked.select("id", "v", part(query_blocks).alias("query_block"), every(blocks).alias("block"))

    def meet(candidates: pa.Table, wanted: pa.Table) -> pa.Table:
        size = max((np.diff(t["v"].combine_chunks().offsets.to_numpy()).max(initial=0)
                    for t in (candidates, wanted) if len(t)), default=0)
        names = ["query_id", "vec_id", "score"]
        if not len(candidates) or not len(wanted):
            return pa.table([pa.array([], pa.int64())] * 3, names=names)
        query_ids = wanted["id"].to_numpy()
        best = best_of_block(_matrix(wanted["v"], size), query_ids, _matrix(candidates["v"], size),
                             candidates["id"].to_numpy(), k)
        return pa.table([np.repeat(query_ids, [len(ids) for ids, _ in best]),
                         np.concatenate([ids for ids, _ in best]),
                         np.concatenate([scores for _, scores in best]).astype(np.int64)], names=names)

    keys = ["block", "query_block"]
    met = rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(meet, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
