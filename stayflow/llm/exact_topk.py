"""Exact nearest vectors by inner product, with the threshold algorithm.

Rows are cut into blocks.  A block has one list per dimension, sorted by that component.  For a
query the lists are read side by side from their best ends; rows met for the first time are
scored in full.  No unread row can score more than the query does with the last values read,
so reading stops once that bound is below the k-th best score.  Blocks of queries meet blocks of
rows, which bounds the memory of a task, and the best rows of all blocks are ranked at the end.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
BLOCK_QUERIES = 1024
FOUND = "query_id long, vec_id long, score long"


def whole_components(vector: Column, scale: int) -> Column:
    """Components as ``floor(scale * x)``; null for a vector that is null or not wholly finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double"))))


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows, in the smallest number type in which their inner products are exact."""
    flat = vectors.combine_chunks()
    rows = flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)
    largest = float(np.abs(rows.astype(np.float64)).max(initial=0)) ** 2 * rows.shape[1]
    return rows.astype(np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64)


class SortedLists:
    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.rows = ids, rows
        self.order = np.argsort(rows, axis=0)

    def best(self, query: np.ndarray, own: int | None, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows other than ``own``; ties go to the smaller id."""
        n = len(self.ids)
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        seen = self.ids == own if own is not None else np.zeros(n, bool)
        found, scores = np.empty(0, np.int64), np.empty(0, self.rows.dtype)
        depth, step = 0, 8
        while depth < n:
            to = min(n, depth + step)
            fresh = np.zeros(n, bool)
            fresh[self.order[n - to : n - depth, up]] = True
            fresh[self.order[depth:to, down]] = True
            if to == n or np.count_nonzero(seen) > n // 4:  # most rows turn up soon: read the lists to their ends
                to, fresh[:] = n, True
            fresh &= ~seen
            seen |= fresh
            new = np.flatnonzero(fresh)
            found, scores = np.concatenate([found, new]), np.concatenate([scores, self.rows[new] @ query])
            if len(found) > k:
                least = np.partition(scores, len(scores) - k)[len(scores) - k]
                kept = scores >= least
                found, scores = found[kept], scores[kept]
                bound = query[up] @ self.rows[self.order[n - to, up], up] + query[down] @ self.rows[self.order[to - 1, down], down]
                if bound < least:
                    break
            depth, step = to, 2 * step
        best = np.lexsort([self.ids[found], -scores])[:k]
        return self.ids[found[best]], scores[best]


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
    block_rows: int = BLOCK_ROWS, block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k best rows for every query, all if there are fewer.

    Vectors are lists of whole numbers; scores are exact.  A query never finds its own id.  Rows with
    a null id or vector take no part, and vectors meet only those of the same length.  A query given
    more than once is searched once.
    """
    def usable(df: DataFrame) -> DataFrame:
        out = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
        return out.where("id is not null and vector is not null and size(vector) > 0").withColumn("size", F.size("vector"))

    rows, asked = usable(vectors), usable(queries).distinct()
    row_blocks = max(1, math.ceil(rows.count() / block_rows))
    query_blocks = max(1, math.ceil(asked.count() / block_queries))

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """Each row is in one block of its own kind and meets every block of the other."""
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))
        ).groupBy("size", "row_block", "query_block")

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if rows.num_rows and asked.num_rows:
            both = _matrix(pa.chunked_array([*rows["vector"].chunks, *asked["vector"].chunks]))
            lists = SortedLists(rows["id"].to_numpy(), both[: rows.num_rows])
            for own, query in zip(asked["id"].to_pylist(), both[rows.num_rows :]):
                ids, scores = lists.best(query, own, k)
                out += zip([own] * len(ids), ids.tolist(), map(int, scores.tolist()))
        columns = zip(*out) if out else ([], [], [])
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    found = dealt(rows, "row_block", row_blocks, "query_block", query_blocks).cogroup(
        dealt(asked, "query_block", query_blocks, "row_block", row_blocks)
    ).applyInArrow(search, FOUND)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
