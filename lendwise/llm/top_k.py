"""Exact top-k search by inner product, with pruning by blocks of vectors.

Vectors lie in shards, and in a shard in blocks of neighbours.  A block keeps
the largest and smallest value of every dimension, which bound the score that
any of its vectors can reach.  A query goes through a shard's blocks in
descending order of that bound and stops once its k-th best score is above it.

Every block of queries meets every shard, each pair in a task of its own, so
the memory of a task is bounded by the two sizes below.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHARD_ROWS = 8192
QUERY_ROWS = 4096
BLOCK_ROWS = 64


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Integer vectors as rows; shorter vectors are filled up with zeros."""
    arrays = column.combine_chunks()
    lengths = arrays.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    table = np.zeros((len(lengths), int(lengths.max(initial=0))), np.int64)
    table[np.arange(table.shape[1]) < lengths[:, None]] = arrays.flatten().to_numpy()
    return table


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
           k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row of the query, id, score) of each query's k best vectors with another id than its own."""
    width = max(queries.shape[1], vectors.shape[1])
    queries, vectors = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (queries, vectors))
    largest = int(np.abs(queries).max(initial=0)) * int(np.abs(vectors).max(initial=0)) * max(1, width)
    if largest < 1 << 53:  # then floating-point sums are exact, and faster
        queries, vectors = queries.astype(float), vectors.astype(float)
    # Vectors with the same strongest dimension side by side make tighter blocks.
    order = np.lexsort((ids, np.abs(vectors).argmax(axis=1))) if width else np.argsort(ids)
    vectors, ids = vectors[order], ids[order]
    cuts = np.arange(0, len(ids), BLOCK_ROWS)
    high, low = np.maximum.reduceat(vectors, cuts), np.minimum.reduceat(vectors, cuts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    rows, found, scores = [], [], []
    for row, query in enumerate(queries):
        best_scores, best_ids = np.empty(0, vectors.dtype), np.empty(0, ids.dtype)
        for block in np.argsort(-bounds[row], kind="stable"):
            if len(best_scores) == k and bounds[row, block] < best_scores[-1]:
                break
            part = slice(cuts[block], cuts[block] + BLOCK_ROWS)
            score, other = vectors[part] @ query, ids[part] != query_ids[row]
            if len(best_scores) == k:
                other &= score >= best_scores[-1]
            if other.any():
                best_scores, best_ids = np.append(best_scores, score[other]), np.append(best_ids, ids[part][other])
                keep = np.lexsort((best_ids, -best_scores))[:k]
                best_scores, best_ids = best_scores[keep], best_ids[keep]
        rows.append(np.full(len(best_ids), row))
        found.append(best_ids)
        scores.append(best_scores)
    return np.concatenate(rows), np.concatenate(found), np.concatenate(scores).astype(np.int64)


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and every component is a finite number."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def integer_vector(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding",
          scale: int = 1024) -> DataFrame:
    """The k largest inner products of each query row with all other rows.

    Returns query_id, rank from 1, the found row's ``key`` and the score; ties
    go to the smaller key.  Vectors that are null, or hold a null or non-finite
    component, and rows without a key take no part.  Of repeated query keys one
    vector is searched for; repeated rows are found repeatedly.
    """
    usable = vectors.where(F.col(key).isNotNull() & is_finite(F.col(vector)))
    rows = usable.select(F.col(key).cast("long").alias("id"), integer_vector(F.col(vector), scale).alias("vector"),
                         is_query.alias("is_query"))
    queries = rows.where("is_query").groupBy("id").agg(F.min("vector").alias("vector"))
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    query_blocks = max(1, -(-queries.count() // QUERY_ROWS))

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    asked = queries.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int").alias("query_block"),
                           each(shards).alias("shard"))
    stored = rows.select("id", "vector", F.pmod(F.xxhash64("id", "vector"), F.lit(shards)).cast("int").alias("shard"),
                         each(query_blocks).alias("query_block"))
    schema = T.StructType([T.StructField(name, T.LongType()) for name in ("query_id", key, "score")])

    def searched(asked_part: pa.Table, stored_part: pa.Table) -> pa.Table:
        rows, found, scores = np.empty((3, 0), np.int64)
        query_ids = asked_part["id"].to_numpy()
        if len(asked_part) and len(stored_part):
            rows, found, scores = search(matrix(asked_part["vector"]), query_ids, matrix(stored_part["vector"]),
                                         stored_part["id"].to_numpy(), k)
        return pa.table({"query_id": query_ids[rows], key: found, "score": scores})

    best = (asked.groupBy("query_block", "shard").cogroup(stored.groupBy("query_block", "shard"))
            .applyInArrow(searched, schema))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), key))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", key, "score")
