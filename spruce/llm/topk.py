"""Exact top-k inner-product search by the threshold algorithm."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries that one task compares.
BLOCK_VECTORS, BLOCK_QUERIES = 16_384, 1_024


def scaled(vector: Column, factor: int) -> Column:
    """``vector`` as integers, ``floor(factor * x)`` each; null where it is null
    or has a null, infinite or NaN component."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(vector, lambda x: F.floor(F.lit(factor) * x.cast("double"))))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros."""
    flat = column.combine_chunks()
    flat = flat.combine_chunks() if isinstance(flat, pa.ChunkedArray) else flat
    sizes = flat.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width), "i8")
    out[np.arange(width) < sizes[:, None]] = flat.flatten().to_numpy(zero_copy_only=False)
    return out


def _threshold_search(query: np.ndarray, vectors: np.ndarray, order: np.ndarray, ids: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of ``vectors`` for ``query``, ties to the smaller id.

    Reads the lists of all dimensions side by side from the end that suits the
    query's sign. No vector still unread can score more than the values at the
    reading depth together; once that is below the k-th score, the search ends.
    """
    used = np.flatnonzero(query)
    lists = np.where(query[used] > 0, order[::-1, used], order[:, used])
    seen = ids == own
    best, scores, depth, step = np.zeros(0, "i8"), np.zeros(0, "i8"), 0, 4 * k
    while depth < len(vectors):
        new = np.zeros(len(vectors), bool)
        new[lists[depth : depth + step].ravel() if len(used) else slice(None)] = True
        new = np.flatnonzero(new & ~seen)
        seen[new] = True
        best, scores = np.r_[best, ids[new]], np.r_[scores, vectors[new] @ query]
        top = np.lexsort((best, -scores))[:k]
        best, scores, depth, step = best[top], scores[top], depth + step, 2 * step
        if not len(used) or depth >= len(vectors):
            break
        bound = (query[used] * vectors[lists[depth], used]).sum()
        if len(top) == k and scores[-1] > bound:
            break
    return best, scores


def top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` largest inner products of
    each row of ``queries(query_id, vector)`` with all of
    ``vectors(vec_id, vector)`` but the one with the query's own id.

    Vectors hold integers; null ones and rows without an id take no part, and
    shorter ones count as ending in zeros. Ties go to the smaller ``vec_id``; fewer than ``k``
    candidates are all returned. Queries meet vectors in blocks of fixed size;
    each block keeps ``k`` results of a query, and a window merges them.
    """
    queries, vectors = (t.select(F.col(i).cast("long").alias(i), F.col("vector").cast("array<long>").alias("vector")).filter(F.col(i).isNotNull() & F.col("vector").isNotNull()) for t, i in ((queries, "query_id"), (vectors, "vec_id")))
    parts = [max(1, -(-t.count() // size)) for t, size in ((queries, BLOCK_QUERIES), (vectors, BLOCK_VECTORS))]

    def place(table: DataFrame, key: str, own: str, parts: int, other: str, others: int) -> DataFrame:
        blocks = F.sequence(F.lit(0), F.lit(others - 1))
        return table.withColumn(own, F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")).withColumn(other, F.explode(blocks))

    left = place(queries, "query_id", "q", parts[0], "v", parts[1])
    right = place(vectors, "vec_id", "v", parts[1], "q", parts[0])

    def search(asked: pa.Table, stored: pa.Table) -> pa.Table:
        out: list[tuple[int, np.ndarray, np.ndarray]] = []
        if len(asked) and len(stored):
            width = max(t["vector"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False).max() for t in (asked, stored))
            rows, ids = _matrix(stored["vector"], width), stored["vec_id"].to_numpy()
            order = rows.argsort(axis=0, kind="stable")
            for own, query in zip(asked["query_id"].to_pylist(), _matrix(asked["vector"], width), strict=True):
                out.append((own, *_threshold_search(query, rows, order, ids, own, k)))
        columns = [np.repeat(np.array([o for o, *_ in out], "i8"), [len(b) for _, b, _ in out])]
        columns += [np.concatenate([o[i] for o in out]) if out else np.zeros(0, "i8") for i in (1, 2)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    found = left.groupBy("q", "v").cogroup(right.groupBy("q", "v")).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
