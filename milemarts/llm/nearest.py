"""Exact top-k search by inner product, pruned with multi-resolution segment statistics.

Each vector is cut into 1, 4 and then 16 segments. Of every segment the mean
and the deviation from it bound the distance between two vectors from below
(and so their inner product from above, as their lengths are known): with
segment length n, means m and deviations s, a segment adds at most
n * (m_q * m_x + s_q * s_x) to the product. Candidates whose bound is under
the query's current k-th best score are dropped, coarse to fine, and the exact
integer score is computed for the survivors only.

Queries are worked on in blocks of bounded size; each block goes to all tasks,
which stream through the candidates and return their own top k.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milemarts.sources import tables

#: Components are turned into floor(SCALE * x).
SCALE = 1024
#: Segments at each resolution, coarse to fine.
RESOLUTIONS = (1, 4, 16)
#: Queries sent to the tasks at a time.
QUERY_BLOCK = 8192
#: Candidates compared at a time.
_ROWS = 4096

SCHEMA = "query_id long, vec_id long, score long"


def usable(vector: Column) -> Column:
    """Whether a vector is present and all its components are finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return vector.isNotNull() & F.coalesce(F.forall(vector, finite), F.lit(False))


def integer_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """One row of whole numbers per vector; shorter vectors are filled up with zeros."""
    at = vectors.offsets.to_numpy()
    sizes = np.diff(at)
    width = max(int(sizes.max(initial=0)), width or 0)
    out = np.zeros((len(vectors), width))
    row = np.repeat(np.arange(len(vectors)), sizes)
    out[row, np.arange(at[-1] - at[0]) - np.repeat(at[:-1] - at[0], sizes)] = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return out


def segment_statistics(matrix: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each row's segments, weighted so that a product of two rows is the bound."""
    n, width = matrix.shape
    size = -(-width // segments) or 1
    padded = np.zeros((n, size * segments))
    padded[:, :width] = matrix
    parts = padded.reshape(n, segments, size)
    mean = parts.mean(axis=2)
    spread = np.sqrt(((parts - mean[:, :, None]) ** 2).sum(axis=2))
    return np.concatenate([mean * np.sqrt(size), spread], axis=1)


class TopK:
    """The k best candidates of each query so far; equal scores go to the smaller id."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = query_ids, queries, k
        self.statistics = [segment_statistics(queries, s) for s in RESOLUTIONS]
        self.lengths = np.linalg.norm(queries, axis=1)
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in query_ids]
        self.least = np.full(len(query_ids), -np.inf)

    def _scores(self, candidates: np.ndarray, query: np.ndarray) -> np.ndarray:
        # Whole numbers below 2**53 are exact as doubles; larger sums are made of integers.
        if np.abs(candidates).max(initial=0) * np.abs(query).max(initial=0) * max(1, len(query)) < 2**53:
            return (candidates @ query).astype(np.int64)
        return candidates.astype(np.int64) @ query.astype(np.int64)

    def add(self, ids: np.ndarray, candidates: np.ndarray) -> None:
        coarse, *finer = [segment_statistics(candidates, s) for s in RESOLUTIONS]
        bounds = self.statistics[0] @ coarse.T
        lengths = np.linalg.norm(candidates, axis=1)
        for q, query in enumerate(self.queries):
            # Bounds are rounded in proportion to both vectors' lengths; with that much room no tie is lost.
            least = self.least[q] - 1e-9 * self.lengths[q] * lengths
            left = np.flatnonzero(bounds[q] >= least)
            for level, statistics in enumerate(finer, 1):
                if len(left):
                    left = left[statistics[left] @ self.statistics[level][q] >= least[left]]
            left = left[ids[left] != self.ids[q]]
            if not len(left):
                continue
            scores, found = self.best[q]
            scores, found = np.concatenate([scores, self._scores(candidates[left], query)]), np.concatenate([found, ids[left]])
            order = np.lexsort((found, -scores))[: self.k]
            self.best[q] = scores[order], found[order]
            if len(order) == self.k:
                self.least[q] = scores[order[-1]]


def _search(query_ids: np.ndarray, queries: np.ndarray, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = None
        for batch in batches:
            for start in range(0, len(batch), _ROWS):
                part = batch.slice(start, _ROWS)
                matrix = integer_matrix(part["vector"], queries.shape[1])
                if top is None or matrix.shape[1] > top.queries.shape[1]:
                    wider = np.zeros((len(queries), matrix.shape[1]))
                    wider[:, : queries.shape[1]] = queries
                    before, top = top, TopK(query_ids, wider, k)
                    if before is not None:
                        top.best, top.least = before.best, before.least
                elif matrix.shape[1] < top.queries.shape[1]:
                    matrix = np.pad(matrix, ((0, 0), (0, top.queries.shape[1] - matrix.shape[1])))
                top.add(part["vec_id"].to_numpy(), matrix)
        if top is not None:
            counts = [len(found) for _, found in top.best]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(query_ids, counts)), pa.array(np.concatenate([f for _, f in top.best])), pa.array(np.concatenate([s for s, _ in top.best]))],
                names=["query_id", "vec_id", "score"],
            )

    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k highest-scoring other rows of each query: query_id, rank (from 1), vec_id, score.

    ``vectors`` has vec_id and embedding; ``is_query`` selects the queries.
    Vectors that are null or hold null, NaN or infinite components take no
    part, nor do rows without vec_id. Missing components of a shorter vector
    count as 0. Rows with the query's own id are not its neighbours; of
    queries with equal ids the smallest vector counts. Without queries the
    result is empty.
    """
    spark = vectors.sparkSession
    whole = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    whole = whole.where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    queries = vectors.where(is_query).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    queries = queries.where(F.col("vec_id").isNotNull() & usable(F.col("vector"))).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    path, last = tables.fresh_dir(spark, "nearest"), None
    while True:
        block = (queries if last is None else queries.where(F.col("vec_id") > last)).orderBy("vec_id").limit(QUERY_BLOCK).toArrow()
        if not len(block) and last is not None:
            break
        ids, matrix = block["vec_id"].to_numpy(), integer_matrix(block["vector"].combine_chunks())
        found = whole.mapInArrow(_search(ids, matrix, k), SCHEMA)
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
        found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(path)
        if len(ids) < QUERY_BLOCK:
            break
        last = int(ids[-1])
    return spark.read.parquet(path)
