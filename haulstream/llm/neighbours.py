"""Exact top-k search by inner product, with bounds from segment statistics at several resolutions.

The mean and deviation of a segment of two vectors bound that segment's part of their product. A few
long segments rule out most candidates, short ones most of the rest, and only survivors are multiplied
out. Queries and candidates meet in blocks: a task holds one stripe of the candidates at a time, and all
queries pass by it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulstream.llm.tables import kept, read_corpus

SEGMENTS = (4, 16)
_BLOCK = 1024
_QUERIES = 64
#: Blocks of candidates in a stripe, on average; a task holds one stripe at a time.
_STRIPE_BLOCKS = 8
_COLUMNS = ("stripe", "size", "first", "places", "ids", "vectors")


def _blocks(scale: float):
    """Pack vectors of one length as 64-bit integers, _BLOCK to a row; ``first`` makes every vector's place unique."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            by_size: dict[int, list[tuple[int, np.ndarray]]] = {}
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if vec_id is None or not vector.is_valid or not len(vector.values) or vector.values.null_count:
                    continue
                values = np.floor(scale * vector.values.to_numpy(zero_copy_only=False).astype(np.float64))
                if np.isfinite(values).all():
                    by_size.setdefault(len(values), []).append((vec_id, values.astype(np.int64)))
            for size, rows in by_size.items():
                for at in range(0, len(rows), _BLOCK):
                    ids, vectors = zip(*rows[at: at + _BLOCK], strict=True)
                    yield pa.RecordBatch.from_pylist([{"first": first, "size": size, "ids": np.array(ids, np.int64).tobytes(),
                                                       "vectors": np.array(vectors).tobytes()}])
                    first += len(ids)

    return pack


def _query_blocks(every: int):
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, vectors = _unpacked(row["ids"], row["vectors"])
                chosen = np.flatnonzero(ids % every == 0)
                for at in range(0, len(chosen), _QUERIES):
                    part = chosen[at: at + _QUERIES]
                    yield pa.RecordBatch.from_pylist([{"size": row["size"], "places": (row["first"] + part).tobytes(),
                                                       "ids": ids[part].tobytes(), "vectors": vectors[part].tobytes()}])

    return choose


def _unpacked(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(vectors, np.int64).reshape(len(ids), -1)


def _statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations by segment, scaled so that a product of two rows bounds the vectors' product from above."""
    columns = []
    for part in np.array_split(vectors.astype(np.float64), min(segments, vectors.shape[1]), axis=1):
        columns += [part.mean(axis=1) * np.sqrt(part.shape[1]), part.std(axis=1) * np.sqrt(part.shape[1])]
    return np.column_stack(columns)


def _products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """All inner products, exactly: floats are faster, and as exact as long as no sum can reach 2**53."""
    a, b = queries.astype(np.float64), candidates.astype(np.float64)
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    return queries @ candidates.T


class _Best:
    """The best candidates of a block of queries so far."""

    def __init__(self, places: bytes, queries: bytes, vectors: bytes, k: int):
        self.places = np.frombuffer(places, np.int64)
        self.queries, self.vectors = _unpacked(queries, vectors)
        self.statistics = [_statistics(self.vectors, segments) for segments in SEGMENTS]
        self.k, self.least = k, np.full(len(self.queries), -np.inf)
        self.found = np.empty((0, 3), np.int64)  # query, score, vec_id

    def meet(self, first: int, ids: np.ndarray, vectors: np.ndarray, statistics: list[np.ndarray]) -> None:
        bound = self._bound(0, statistics[0])
        own = self.places - first
        here = (own >= 0) & (own < len(ids))
        bound[np.flatnonzero(here), own[here]] = -np.inf
        if len(ids) > 2 * self.k:  # the most promising ones first: they raise the bar for the others
            likely = np.argpartition(-bound, self.k, axis=1)[:, : self.k]
            query = np.repeat(np.arange(len(bound)), self.k)
            some = np.isfinite(bound[query, likely.ravel()])
            query, other = query[some], likely.ravel()[some]
            self._take(query, np.einsum("ij,ij->i", self.vectors[query], vectors[other]), ids[other])
            np.put_along_axis(bound, likely, -np.inf, axis=1)
        alive = (bound >= self.least[:, None]) & (bound > -np.inf)
        near = np.flatnonzero(alive.any(axis=0))
        alive = alive[:, near] & (self._bound(1, statistics[1][near]) >= self.least[:, None])
        alive, near = alive[:, alive.any(axis=0)], near[alive.any(axis=0)]
        scores = _products(self.vectors, vectors[near])
        query, other = np.nonzero(alive & (scores >= self.least[:, None]))
        self._take(query, scores[query, other], ids[near[other]])

    def _bound(self, level: int, statistics: np.ndarray) -> np.ndarray:
        bound = self.statistics[level] @ statistics.T
        return bound + np.abs(bound) * 1e-9 + 1e-3

    def _take(self, query: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        found = np.concatenate((self.found, np.column_stack((query, scores, ids))))
        found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
        rank = np.arange(len(found)) - np.searchsorted(found[:, 0], found[:, 0])
        self.found = found[rank < self.k]
        full = found[rank == self.k - 1]
        self.least[full[:, 0]] = full[:, 1]

    def rows(self) -> pa.RecordBatch:
        query = self.found[:, 0]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (
            self.places[query], self.queries[query], self.found[:, 2], self.found[:, 1])], ["place", "query_id", "vec_id", "score"])


def _search(k: int):
    """Blocks come by stripe and size of the vectors, candidates (without ``places``) before queries."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, candidates = None, []
        for batch in batches:
            for row in range(batch.num_rows):
                stripe, size, first, places, ids, vectors = (batch.column(name)[row].as_py() for name in _COLUMNS)
                if (stripe, size) != now:
                    now, candidates = (stripe, size), []
                if places is None:
                    ids, vectors = _unpacked(ids, vectors)
                    candidates.append((first, ids, vectors, [_statistics(vectors, segments) for segments in SEGMENTS]))
                    continue
                best = _Best(places, ids, vectors, k)
                for block in candidates:
                    best.meet(*block)
                yield best.rows()

    return search


def top_neighbours(vectors: DataFrame, k: int = 5, every: int = 50, scale: float = 256.0) -> DataFrame:
    """The ``k`` rows of ``vectors`` (vec_id, embedding) with the greatest inner product, for each query.

    Queries are the rows whose vec_id is divisible by ``every``; a query's own row is no candidate, but
    an equal or repeated row is. Components count as floor(scale * x). Ties go to the smaller vec_id.
    Columns: query_id, rank (from 1), vec_id, score. Rows with a null vec_id, or with an embedding that
    is null, empty or holds null or non-finite components, take no part. Only vectors of one length are
    compared. A repeated query row gets results of its own.
    """
    packed = kept(vectors.select("vec_id", "embedding").mapInArrow(_blocks(scale), "first long, size long, ids binary, vectors binary"))
    stripes = max(1, -(-packed.count() // _STRIPE_BLOCKS))
    candidates = packed.withColumn("stripe", F.pmod(F.xxhash64("first"), F.lit(stripes)))
    queries = packed.mapInArrow(_query_blocks(every), "size long, places binary, ids binary, vectors binary")
    queries = queries.withColumn("stripe", F.explode(F.sequence(F.lit(0), F.lit(stripes - 1)).cast("array<long>")))
    blocks = candidates.unionByName(queries, allowMissingColumns=True).repartition("stripe", "size") \
        .sortWithinPartitions("stripe", "size", F.asc_nulls_first("places"))
    found = blocks.mapInArrow(_search(k), "place long, query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return top_neighbours(read_corpus(spark, tables_dir, "embeddings"))
