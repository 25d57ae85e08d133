"""Exact top-k inner products with vector-approximation files.

Vectors lie in blocks. Each block keeps, beside the exact vectors, every component's cell in
a coarse grid. The cells bound each vector's score; exact vectors are read in the order of
their bounds until no unread one can enter the result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOUND = "query_id bigint, vec_id bigint, score bigint"


def scaled_integers(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component; null if the vector is null or has a null or non-finite one."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return F.when(finite, F.transform(vector, lambda x: F.floor(scale * x.cast("double"))))


class ApproximationFile:
    """One block of integer vectors with the cells of a uniform grid of ``2**bits`` per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, bits: int = 4) -> None:
        self.ids, self.vectors = ids, vectors
        self.low = vectors.min(axis=0)
        self.width = -(-(vectors.max(axis=0) - self.low + 1) // 2**bits)
        self.cells = ((vectors - self.low) // self.width).astype(np.uint8)

    def upper_bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and vector, a score that the vector can't exceed."""
        half = (self.width - 1) / 2
        middle = self.low + self.cells * self.width.astype(float) + half
        size = np.abs(queries).astype(float)
        rounding = size @ (np.abs(middle).max(axis=0) + half) * 1e-12
        return queries.astype(float) @ middle.T + (size @ half + rounding)[:, None]

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, read: int = 64) -> pd.DataFrame:
        """Each query's k best vectors but its own, ties to the smaller id."""
        found = []
        for query_id, query, bound in zip(query_ids, queries, self.upper_bounds(queries), strict=True):
            order = np.argsort(-bound)
            order = order[self.ids[order] != query_id]
            best_scores, best_ids = np.empty(0, np.int64), np.empty(0, np.int64)
            for at in range(0, len(order), read):
                if len(best_scores) == k and best_scores[-1] > bound[order[at]]:
                    break
                rows = order[at : at + read]
                scores = np.concatenate([best_scores, self.vectors[rows] @ query])
                ids = np.concatenate([best_ids, self.ids[rows]])
                top = np.lexsort((ids, -scores))[:k]
                best_scores, best_ids = scores[top], ids[top]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": best_ids, "score": best_scores}))
        return pd.concat(found)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, block_rows: int = 4096, query_rows: int = 1024) -> DataFrame:
    """Each query's k vectors of largest inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``vector``, an array of integers. Every block of vectors
    meets every block of queries; a task holds one of each. A vector never answers a query
    with its own id, and only vectors of a query's length are compared with it. Rows with a
    null id or vector take no part. Repeated vectors are all candidates; of repeated query
    ids, the smallest vector asks. With fewer than k candidates, all are returned.
    """
    def numbered(rows: DataFrame, size: int) -> tuple[DataFrame, int]:
        rows = rows.where("vec_id is not null and vector is not null")
        blocks = rows.count() // size + 1
        return rows.select(
            F.col("vec_id").cast("long"), F.col("vector").cast("array<bigint>"), F.size("vector").alias("length"),
            F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)).cast("int").alias("own"),
        ), blocks

    vectors, vector_blocks = numbered(vectors, block_rows)
    queries, query_blocks = numbered(queries.groupBy("vec_id").agg(F.min("vector").alias("vector")), query_rows)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    vectors = vectors.withColumnRenamed("own", "block").withColumn("asked", every(query_blocks))
    queries = queries.withColumnRenamed("own", "asked").withColumn("block", every(vector_blocks))

    def search(part: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if part.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        file = ApproximationFile(part["vec_id"].to_numpy(), np.stack(part["vector"].to_numpy()))
        return file.search(asked["vec_id"].to_numpy(), np.stack(asked["vector"].to_numpy()), k)

    keys = ["block", "asked", "length"]
    found = vectors.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(search, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
