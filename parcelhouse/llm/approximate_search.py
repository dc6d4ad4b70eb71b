"""Approximate nearest neighbours by inner product: multiprobe p-stable hashing.

One more coordinate brings all vectors to the same length, so that the largest inner
product is the smallest distance. A table hashes a vector by ``HASHES`` random projections, each
cut into ``CELLS`` cells at a random offset; the cells together are its bucket.

A neighbour's projections are normally distributed around the query's, with a spread that
follows from how near neighbours are. That gives each bucket, the query's own and all perturbed
ones, a chance of holding a neighbour. A query visits the buckets in order of that chance until
it has covered ``success``, in each of ``TABLES`` tables, so a neighbour is found with
a chance of ``1 - (1 - success) ** TABLES``. Candidates of all tables are ranked by exact
inner products. A query that finds fewer than k candidates searches all buckets.

How near neighbours are is learned from at most ``SAMPLE`` vectors; every vector is
indexed. All-zero vectors take no part; for other odd rows see ``blocks.finite_vectors``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from math import erf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelhouse.llm.blocks import finite_vectors, matrix, meet
from parcelhouse.llm.text import read_table
from parcelhouse.session import materialize

HASHES, CELLS, TABLES, SUCCESS = 6, 4, 2, 0.75
SAMPLE, SAMPLE_QUERIES = 2048, 256
PARTS = 16  # of a table, each of CELLS ** HASHES / PARTS buckets
_BUCKETS = CELLS**HASHES
_EDGES = np.arange(1, CELLS) - CELLS / 2
_normal = np.vectorize(lambda x: 0.5 * (1 + erf(x / 2**0.5)))


class Hashing:
    """The projections of all tables, for vectors whose greatest squared length is ``longest``."""

    def __init__(self, width: int, longest: float, nearness: float):
        rng = np.random.default_rng(17)
        spread = (width + 1) ** 0.5  # projections of a unit vector then have a variance of about 1
        directions = [rng.normal(size=(width + 1, HASHES)) for _ in range(TABLES)]
        self.projections = np.stack([d / np.linalg.norm(d, axis=0) * spread for d in directions])
        self.offsets = rng.uniform(0, 1, (TABLES, HASHES))
        self.longest, self.nearness = longest, nearness
        self.noise = max(1e-3, 1 - nearness * nearness) ** 0.5

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table."""
        raised = np.column_stack([vectors, np.sqrt(np.maximum(self.longest - (vectors**2).sum(axis=1), 0.0))])
        at = np.einsum("nw,twh->tnh", raised / self.longest**0.5, self.projections) + self.offsets[:, None]
        return (at[..., None] >= _EDGES).sum(axis=-1) @ CELLS ** np.arange(HASHES)[::-1]

    def probes(self, query: np.ndarray, table: int, success: float) -> np.ndarray:
        """Marks the buckets that a query visits, likeliest first, until they hold a neighbour with the chance ``success``."""
        if success >= 1:
            return np.ones(_BUCKETS, bool)
        at = query / np.linalg.norm(query) @ self.projections[table, :-1]
        below = _normal((_EDGES - self.offsets[table][:, None] - self.nearness * at[:, None]) / self.noise)
        cells = np.diff(below, axis=1, prepend=0.0, append=1.0)
        chance = reduce(np.multiply.outer, cells).ravel()
        order = np.argsort(-chance, kind="stable")
        visited = np.zeros(_BUCKETS, bool)
        visited[order[: np.searchsorted(np.cumsum(chance[order]), success) + 1]] = True
        return visited


def _nearness(sample: np.ndarray, longest: float, total: int, k: int) -> float:
    """The cosine between a query and its k-th nearest of ``total`` vectors, judged from a sample."""
    queries = sample[:SAMPLE_QUERIES]
    scores = queries @ sample.T / (np.linalg.norm(queries, axis=1)[:, None] * longest**0.5)
    scores[np.arange(len(queries)), np.arange(len(queries))] = -1.0
    rank = min(max(1, round(k * len(sample) / total)), len(sample))
    return float(np.median(np.partition(scores, -rank, axis=1)[:, -rank]))


def _best(scores: np.ndarray, ids: np.ndarray, vectors: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and exact scores of the k best; ``scores`` may be off by rounding."""
    if len(scores) > k:
        kth = np.partition(scores, -k)[-k]
        likely = np.flatnonzero(scores >= kth - 1e-9 * max(1.0, abs(kth)))
        ids, vectors = ids[likely], vectors[likely]
    exact = (vectors * query).sum(axis=1)
    order = np.lexsort((ids, -exact))[:k]
    return ids[order], exact[order]


def nearest_found(vectors: DataFrame, width: int, every: int, k: int = 20, success: float = SUCCESS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the k best found for each id divisible by ``every``, as ``finite_vectors`` gives them."""
    vectors = materialize(vectors.filter(F.exists("vector", lambda x: x != 0)))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    total, longest = vectors.agg(F.count(F.lit(1)), F.max(length)).first()
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vector").collect()
    nearness = _nearness(np.array([r.vector for r in sample]), longest, total, k) if sample else 0.0
    hashing = Hashing(width, longest or 1.0, nearness)
    size = _BUCKETS // PARTS

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table, bucket in enumerate(hashing.buckets(matrix(batch["vector"], width))):
                columns = [pa.array((table * PARTS + bucket // size).astype(np.int32)), pa.array((bucket % size).astype(np.int32))]
                yield pa.record_batch([batch["vec_id"], batch["vector"], *columns], ["vec_id", "vector", "part", "bucket"])

    def probing(batches: Iterator[pa.RecordBatch], success: float) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                some = batch.slice(start, 512)
                visits = np.stack([[hashing.probes(q, t, success) for t in range(TABLES)] for q in matrix(some["asked"], width)])
                visits = visits.reshape(some.num_rows, TABLES * PARTS, size)
                row, part = np.nonzero(visits.any(axis=2))
                marks = pa.array([bits.tobytes() for bits in np.packbits(visits[row, part], axis=1)], pa.binary())
                yield some.take(pa.array(row)).append_column("part", pa.array(part.astype(np.int32))).append_column("visits", marks)

    def search(queries: pa.Table, members: pa.Table) -> pa.Table:
        ids, bucket, held = members["vec_id"].to_numpy(), members["bucket"].to_numpy(), matrix(members["vector"], width)
        asked, names, found = matrix(queries["asked"], width), queries["query_id"].to_numpy(), []
        visits = np.unpackbits(np.frombuffer(b"".join(queries["visits"].to_pylist()), np.uint8).reshape(len(names), -1), axis=1)
        for start in range(0, len(names), 256):
            scores = asked[start : start + 256] @ held.T
            for i, row in enumerate(scores, start):
                met = np.flatnonzero(visits[i, bucket] & (ids != names[i]))
                near, exact = _best(row[met], ids[met], held[met], asked[i], k)
                found.append((np.full(len(near), names[i]), near, exact))
        query, vec, score = (np.concatenate(c) for c in zip(*found, strict=True))
        return pa.table({"query_id": query, "vec_id": vec, "score": score})

    index = materialize(vectors.mapInArrow(hashed, "vec_id long, vector array<double>, part int, bucket int"))
    asking = vectors.filter(F.col("vec_id") % every == 0).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("asked"))

    def ranked(asking: DataFrame, success: float) -> DataFrame:
        probes = asking.mapInArrow(partial(probing, success=success), "query_id long, asked array<double>, part int, visits binary")
        found = meet(index, probes, asking.count(), search, "query_id long, vec_id long, score double")
        # A candidate that several tables found has the same score in each, and so one rank.
        rank = F.dense_rank().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        best = found.withColumn("rank", rank).filter(F.col("rank") <= k).dropDuplicates(["query_id", "rank"])
        return best.select("query_id", "rank", "vec_id", "score")

    first = materialize(ranked(asking, success))
    full = first.groupBy("query_id").count().filter(F.col("count") >= min(k, total - 1))
    short = materialize(asking.join(full, "query_id", "left_anti"))
    if short.isEmpty():
        return first
    return first.join(short, "query_id", "left_anti").unionByName(ranked(short, 1.0))


def embedding_neighbours_found(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest found for every 20th vector of ``embeddings`` among all others."""
    vectors, width = finite_vectors(read_table(spark, folder, "embeddings"))
    return nearest_found(vectors, width, every=20, k=20)
