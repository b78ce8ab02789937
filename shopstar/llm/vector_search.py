"""Exact search for the vectors with the largest inner products, by a vector-approximation file.

Each component is replaced by the number of a cell. The cells of two vectors
bound their product from above and below, so a scan of the small approximations
rules out most vectors; the rest are read exactly in the order of their bounds
until no bound can beat the k-th score found.

Queries are taken in blocks of a fixed number and broadcast; every Spark task
scans its own vectors and passes on its k best per query.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 4096
CELLS = 16
ROWS = 4096  # vectors bounded together
FOUND = "query_id bigint, vec_id bigint, score bigint"


def scaled(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``code``, the components as integers floor(scale * x).

    Vectors that are null, empty or hold a null or non-finite component are left
    out, and so are rows without a ``vec_id``.
    """
    exact = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0)).filter(finite)
    return whole.select("vec_id", F.transform(exact, lambda x: F.floor(x * scale)).alias("code"))


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of a batch, by the vectors' length."""
    codes, ids = batch.column("code"), batch.column("vec_id").to_numpy()
    lengths = codes.value_lengths().to_numpy()
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        yield ids[own], codes.take(pa.array(own)).flatten().to_numpy().reshape(-1, length)


class Approximations:
    """Vectors with the lower and upper edge of each component's cell."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        edges = np.quantile(vectors, np.linspace(0, 1, CELLS + 1), axis=0, method="lower")
        cell = np.stack([np.searchsorted(edges[1:-1, d], self.vectors[:, d], "right")
                         for d in range(vectors.shape[1])], 1).astype(np.uint8)
        column = np.arange(vectors.shape[1])
        self.low, self.high = edges[cell, column].astype(float), edges[cell + 1, column].astype(float)

    def best(self, query_id: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple]:
        """Query id, vector ids and scores of each query's ``k`` best, ties to smaller ids."""
        positive, negative = np.maximum(queries, 0).astype(float), np.minimum(queries, 0).astype(float)
        upper = positive @ self.high.T + negative @ self.low.T
        lower = positive @ self.low.T + negative @ self.high.T
        slack = 1 + 1e-9 * np.abs(upper).max(initial=0)  # for rounding in very large products
        own_rows = np.searchsorted(self.ids, query_id, "right") - np.searchsorted(self.ids, query_id)
        few = min(k + int(own_rows.max(initial=0)), len(self.ids))  # the query itself may be among them
        floor = np.partition(lower, len(self.ids) - few, axis=1)[:, len(self.ids) - few] - slack
        for q in range(len(queries)):
            left = np.flatnonzero(upper[q] + slack >= floor[q])
            left = left[np.argsort(-upper[q, left], kind="stable")]
            own, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
            for at in range(0, len(left), 4 * k):
                if len(own) == k and upper[q, left[at]] + slack < scores[-1]:
                    break
                more = left[at : at + 4 * k]
                more = more[self.ids[more] != query_id[q]]
                own = np.concatenate([own, more])
                scores = np.concatenate([scores, self.vectors[more] @ queries[q]])
                top = np.lexsort((self.ids[own], -scores))[:k]
                own, scores = own[top], scores[top]
            yield np.full(len(own), query_id[q]), self.ids[own], scores


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best vectors.

    Both inputs have ``vec_id`` and ``code`` as made by ``scaled``. A query is
    never its own result; ties go to the smaller ``vec_id``. Vectors of another
    length than the query's are not compared with it. Rows that repeat a
    ``vec_id`` are results of their own, but one query: the smallest ``code``
    stands for them.
    """
    queries = queries.groupBy("vec_id").agg(F.min("code").alias("code"))
    spark, parts = vectors.sparkSession, []

    def search(block: list) -> DataFrame:
        shared = spark.sparkContext.broadcast(block)

        def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            asked = [m for q in shared.value for m in _matrices(q)]
            for batch in batches:
                for first in range(0, batch.num_rows, ROWS):
                    for ids, matrix in _matrices(batch.slice(first, ROWS)):
                        cells = Approximations(ids, matrix)
                        found = [x for query_id, query in asked if query.shape[1] == matrix.shape[1]
                                 for at in range(0, len(query), 256)
                                 for x in cells.best(query_id[at : at + 256], query[at : at + 256], k)]
                        if found:
                            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                             names=["query_id", "vec_id", "score"])

        return vectors.mapInArrow(scan, FOUND)

    rows: list = []
    for row in queries.toLocalIterator():
        rows.append(row.asDict())
        if len(rows) == QUERY_BLOCK:
            parts.append(search([pa.RecordBatch.from_pylist(rows)]))
            rows = []
    if rows or not parts:
        parts.append(search([pa.RecordBatch.from_pylist(rows)] if rows else []))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionAll(part)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
