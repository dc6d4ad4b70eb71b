"""Exact top-k search by inner product over a pivot-distance index.

Vectors are whole numbers, ``floor(scale * x)``. One more coordinate brings all of
them to the same length, so that the largest inner product is the
smallest distance. Each vector is keyed by its nearest pivot and its distance to it;
sorted by that key they fall into blocks, thin rings around a pivot.

A query first searches the block it lies in. Its k-th best score there is a
radius r, and by the triangle inequality a ring whose distances stay
outside ``d(query, pivot) +- r`` cannot hold a better vector. Only the rings left are searched,
queries and vectors meeting in blocks of bounded size. How a block is cut or a
pivot chosen affects the time and never the result.

Vectors that are NULL or hold a NULL, NaN or infinite component take no part, nor do
rows with a NULL id. Of rows that repeat an id one vector counts. Shorter vectors are filled up with zeros.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelhouse.llm.text import read_table
from parcelhouse.operators.keys import sorted_positions
from parcelhouse.session import materialize

BLOCK_VECTORS, BLOCK_QUERIES = 512, 128
PIVOTS, PIVOT_SAMPLE = 32, 2048


def _matrix(rows: list[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(rows), np.int64).reshape(-1, width)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; floating point is exact, and much faster, below 2**53."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < 2.0**53 else a @ b.T


def _raised(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with the coordinate that gives each the squared length ``longest``."""
    v = vectors.astype(float)
    return np.column_stack([v, np.sqrt(np.maximum(longest - (v * v).sum(axis=1), 0.0))])


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (points**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * points @ pivots.T
    return np.sqrt(np.maximum(squares, 0.0))


def _spread_pivots(points: np.ndarray) -> np.ndarray:
    """Points far from one another, each next one farthest from those chosen."""
    chosen, gap = [0], np.full(len(points), np.inf)
    while len(chosen) < min(PIVOTS, len(points)):
        gap = np.minimum(gap, _distances(points, points[chosen[-1:]])[:, 0])
        chosen.append(int(gap.argmax()))
    return points[chosen]


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    if len(ids) > 4 * k:
        likely = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return likely[np.lexsort((ids[likely], -scores[likely]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def whole_vectors(table: DataFrame, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, int]:
    """``(vec_id, vector)`` with vectors as 64-bit integers in binary, and their number of components."""
    odd = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    valid = table.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
    valid = valid.filter(F.col("vec_id").isNotNull() & F.col("v").isNotNull() & ~odd)
    width = max(1, valid.agg(F.max(F.size("v"))).first()[0] or 1)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for v in batch["v"]:
                whole = np.zeros(width, np.int64)
                whole[: len(v)] = np.floor(scale * v.values.to_numpy(zero_copy_only=False))
                rows.append(whole.tobytes())
            yield pa.record_batch([batch["vec_id"], pa.array(rows, pa.binary())], ["vec_id", "vector"])

    return valid.mapInArrow(convert, "vec_id long, vector binary").groupBy("vec_id").agg(F.min("vector").alias("vector")), width


def nearest_by_product(vectors: DataFrame, width: int, every: int, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the k best other vectors for each id divisible by ``every``."""
    vectors = materialize(vectors)

    def squared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch["vector"].to_pylist(), width).astype(float)
            yield pa.record_batch([pa.array([(v * v).sum(axis=1).max(initial=0.0)])], ["longest"])

    longest = vectors.select("vector").mapInArrow(squared, "longest double").agg(F.max("longest")).first()[0] or 0.0
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(PIVOT_SAMPLE).select("vector").collect()
    pivots = _spread_pivots(_raised(_matrix([r.vector for r in sample], width), longest)) if sample else np.zeros((1, width + 1))
    slack = 1e-6 * (1.0 + longest**0.5)  # for rounding in distances

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = _distances(_raised(_matrix(batch["vector"].to_pylist(), width), longest), pivots)
            nearest = away.argmin(axis=1) if len(away) else np.empty(0, int)
            columns = [pa.array(nearest.astype(np.int32)), pa.array(away[np.arange(len(away)), nearest])]
            yield pa.record_batch([batch["vec_id"], batch["vector"], *columns], ["vec_id", "vector", "pivot", "away"])

    index = vectors.mapInArrow(keyed, "vec_id long, vector binary, pivot int, away double")
    placed = sorted_positions(index, ["pivot", "away", "vec_id"]).withColumn("block", F.floor(F.col("pos") / BLOCK_VECTORS))
    blocks = materialize(
        placed.groupBy("pivot", "block").agg(
            F.min("away").alias("near"), F.max("away").alias("far"), F.collect_list(F.struct("vec_id", "vector")).alias("members")
        )
    )

    def radii(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query with its k-th best score in its own block, and the distances to every pivot it must search."""
        for batch in batches:
            for block, members in zip(batch["block"].to_pylist(), batch["members"].to_pylist(), strict=True):
                ids, v = np.array([m["vec_id"] for m in members]), _matrix([m["vector"] for m in members], width)
                asked = np.flatnonzero(ids % every == 0)
                if not len(asked):
                    continue
                scores = _products(v[asked], v)
                scores[np.arange(len(asked)), asked] = np.iinfo(np.int64).min
                least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(asked), np.iinfo(np.int64).min)
                q = v[asked].astype(float)
                reach = np.sqrt(np.maximum((q * q).sum(axis=1) + longest - 2 * least.astype(float), 0.0)) + slack
                away = _distances(np.column_stack([q, np.zeros(len(q))]), pivots)
                low, high = away - reach[:, None], away + reach[:, None]
                columns = [pa.array(ids[asked]), pa.array([r.tobytes() for r in v[asked]], pa.binary()), pa.array(least), pa.array([*low]), pa.array([*high])]
                yield pa.record_batch([pa.array([block] * len(asked), pa.int64()), *columns], ["block", "query_id", "vector", "least", "low", "high"])

    queries = blocks.select("pivot", "block", "members").mapInArrow(
        radii, "block long, query_id long, vector binary, least long, low array<double>, high array<double>"
    )
    # Blocks are numbered by pivot and distance, so a batch holds queries that need much the same rings.
    queries = sorted_positions(queries, ["block", "query_id"]).withColumn("batch", F.floor(F.col("pos") / BLOCK_QUERIES))
    batches = materialize(
        queries.groupBy("batch").agg(
            F.collect_list(F.struct("query_id", "vector", "least")).alias("queries"),
            F.array(*(F.struct(F.min(F.col("low")[p]).alias("low"), F.max(F.col("high")[p]).alias("high")) for p in range(len(pivots)))).alias("rings"),
        )
    )
    rings = batches.select("batch", F.posexplode("rings").alias("pivot", "ring")).select("batch", "pivot", "ring.*")
    pairs = rings.join(blocks.select("pivot", "block", "near", "far"), "pivot").filter("near <= high AND far >= low")

    def search(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for i in range(batch.num_rows):
                asked, members = batch["queries"][i].as_py(), batch["members"][i].as_py()
                ids = np.array([m["vec_id"] for m in members])
                scores = _products(_matrix([q["vector"] for q in asked], width), _matrix([m["vector"] for m in members], width))
                found = []
                for q, row in zip(asked, scores, strict=True):
                    likely = np.flatnonzero((row >= q["least"]) & (ids != q["query_id"]))
                    found.extend((q["query_id"], int(ids[j]), int(row[j])) for j in likely[_best(ids[likely], row[likely], k)])
                query, vec, score = zip(*found, strict=True) if found else ((), (), ())
                yield pa.record_batch([pa.array(c, pa.int64()) for c in (query, vec, score)], ["query_id", "vec_id", "score"])

    found = (
        pairs.select("batch", "pivot", "block")
        .join(batches.select("batch", "queries"), "batch")
        .join(blocks.select("pivot", "block", "members"), ["pivot", "block"])
        .select("queries", "members")
        .mapInArrow(search, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best inner products for every 50th vector of ``embeddings`` against all others."""
    vectors, width = whole_vectors(read_table(spark, folder, "embeddings"))
    return nearest_by_product(vectors, width, every=50, k=5)
