"""Comparing a stated set of queries with all vectors, block by block.

Queries and vectors are dealt into blocks of bounded size, and each pair of
blocks is one task, so no task grows with the data. Vectors are arrays of whole
numbers in a column ``v``; only those of equal length meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 8_192
QUERY_BLOCK = 4_096
#: Queries whose scores are held at a time.
ROWS_AT_ONCE = 512
#: Lower than any score; it can be negated, unlike the very lowest number.
NONE = -np.iinfo(np.int64).max


def whole_vectors(vectors: DataFrame, scale: int, *columns: str) -> DataFrame:
    """vec_id, v (each component times ``scale``, rounded down) and ``columns``.

    Vectors that are null, empty or hold null or non-finite components are left
    out, as are rows without id. Rows that repeat an id count once (the greatest vector).
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rounded = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    kept = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & usable)
    best = kept.groupBy("vec_id").agg(F.max(F.struct(rounded.alias("v"), *columns)).alias("_row"))
    return best.select("vec_id", "_row.v", *[f"_row.{c}" for c in columns])


def against_all(
    queries: DataFrame, vectors: DataFrame, search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """``search(block of queries, block of vectors)`` for every pair of blocks."""

    def blocks(rows: DataFrame, size: int) -> int:
        return rows.count() // size + 1

    def dealt(rows: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        every: Column = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return rows.withColumns({"_dim": F.size("v"), own: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")}).withColumn(other, every)

    n, q = blocks(vectors, BLOCK), blocks(queries, QUERY_BLOCK)
    keys = ("_dim", "_b", "_q")
    empty = pd.DataFrame({c.split()[0]: [] for c in schema.split(",")}).astype("int64")

    def meet(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        return search(asked, rows) if len(asked) and len(rows) else empty

    asked = dealt(queries, "_q", q, "_b", n).groupBy(*keys)
    return asked.cogroup(dealt(vectors, "_b", n, "_q", q).groupBy(*keys)).applyInPandas(meet, schema)


class Products:
    """Exact inner products of whole-number vectors, as floating point where that is exact."""

    def __init__(self, queries: np.ndarray, vectors: np.ndarray):
        self.size = max(1.0, float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1])
        kind = np.float64 if self.size < 2**53 else np.int64
        self.queries, self.vectors = queries.astype(kind), vectors.astype(kind)

    def of(self, rows: np.ndarray | slice, others: np.ndarray | slice = slice(None)) -> np.ndarray:
        return (self.queries[rows] @ self.vectors[others].T).astype(np.int64)


def scored(asked: pd.DataFrame, rows: pd.DataFrame) -> Iterator[tuple[slice, np.ndarray]]:
    """Scores of some queries at a time with all of ``rows``; a vector has no score with itself."""
    products = Products(np.stack(asked["v"].to_numpy()), np.stack(rows["v"].to_numpy()))
    own, ids = asked["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
    for i in range(0, len(asked), ROWS_AT_ONCE):
        some = slice(i, i + ROWS_AT_ONCE)
        yield some, np.where(own[some, None] == ids, NONE, products.of(some))


def best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest scores in each row, highest first, ties to the first column."""
    least = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(scores), NONE)
    rows, columns = np.nonzero((scores >= least[:, None]) & (scores > NONE))
    order = np.lexsort((columns, -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    first = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[first], columns[first]
