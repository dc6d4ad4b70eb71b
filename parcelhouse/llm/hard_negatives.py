"""Hard negatives for contrastive training, found in an R-tree packed by sort-tile-recursion.

An anchor's positives are its best-scoring neighbours of the same label. A hard negative
has another label and scores between two shares of a positive's score: close enough to teach,
not so close that its label is doubtful. Scores are inner products of whole numbers,
``floor(scale * x)``, so they are exact.

The tree's first coordinate is the label. Rows are cut into slabs by label and the most varied
component, slabs into nodes by the next, and the rows that a task holds of a node into
leaves. The cuts come from at most ``SAMPLE`` rows; every row is indexed. A node's
bounding box gives an interval for each component and so for the inner product with an
anchor. Nodes whose interval misses all score windows are never searched. Within a node
a queue gives the leaf that may hold the best score first, and ends when what is left lies
strictly below the k-th found. How the rows are cut affects the time and never the result.

Rows with a NULL label take no part; for other odd rows see ``blocks.finite_vectors``. Anchors without
a positive, and positives without a negative in their window, give no row.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelhouse.llm.blocks import finite_vectors, matrix, meet
from parcelhouse.session import materialize

SAMPLE = 16_384
SLABS, TILES = 16, 4
LEAF = 256
_ANY = np.iinfo(np.int64)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole vectors; floating point is exact, and faster, below 2**53."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[-1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < 2.0**53 else a @ b.T


def score_bounds(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest inner product of each query with any point of each box."""
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    return products(up, low) + products(down, high), products(up, high) + products(down, low)


class Leaves:
    """The rows of one task as boxes of up to ``LEAF`` rows, tiled by label and their most varied component."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.lexsort((vectors[:, vectors.std(axis=0).argmax()], labels))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        starts = np.arange(0, len(ids), LEAF)
        self.rows = [slice(at, at + LEAF) for at in starts]
        self.low, self.high = np.minimum.reduceat(self.vectors, starts), np.maximum.reduceat(self.vectors, starts)
        self.first, self.last = self.labels[starts], np.maximum.reduceat(self.labels, starts)

    def best(self, query: int, label: int, same: bool, scores: dict[int, np.ndarray], vector: np.ndarray, bounds: tuple, window: tuple, k: int) -> list[tuple[int, int]]:
        """``(score, vec_id)`` of the k best rows in the window, ties to the smaller id.

        ``scores`` keeps the leaves already scored for this query.
        """
        (least, most), (floor, ceiling) = bounds, window
        fits = (self.first <= label) & (self.last >= label) if same else (self.first != label) | (self.last != label)
        open_leaves = np.flatnonzero(fits & (most >= floor) & (least <= ceiling))
        queue = [(-min(int(most[leaf]), ceiling), int(leaf)) for leaf in open_leaves]
        heapq.heapify(queue)
        found: list[tuple[int, int]] = []
        while queue and (len(found) < k or -queue[0][0] >= found[-1][0]):
            leaf = heapq.heappop(queue)[1]
            rows = self.rows[leaf]
            if leaf not in scores:
                scores[leaf] = products(self.vectors[rows], vector)
            score, ids = scores[leaf], self.ids[rows]
            floor_now = max(floor, found[-1][0]) if len(found) == k else floor
            good = np.flatnonzero((score >= floor_now) & (score <= ceiling) & ((self.labels[rows] == label) == same) & (ids != query))
            good = good[np.lexsort((ids[good], -score[good]))[:k]]
            found = sorted([*found, *zip(score[good].tolist(), ids[good].tolist(), strict=True)], key=lambda r: (-r[0], r[1]))[:k]
        return found


def packed(vectors: DataFrame, width: int) -> DataFrame:
    """``vectors`` with their node of the tree as ``part``."""
    spread = vectors.agg(*(F.var_pop(F.col("vector")[i]) for i in range(width))).first()
    axes = np.argsort([-(s or 0.0) for s in spread], kind="stable")[[0, min(1, width - 1)]].tolist()
    x, y = (F.col("vector")[axis] for axis in axes)
    sample = sorted(tuple(r) for r in vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("label", x, y).collect())
    slabs = [part.tolist() for part in np.array_split(np.array(sample, object).reshape(-1, 3), SLABS)]
    edges = [slab[0][:2] if slab else None for slab in slabs[1:]]
    beyond = [(F.col("label") > e[0]) | ((F.col("label") == e[0]) & (x >= e[1])) for e in edges if e]
    slab = sum((b.cast("int") for b in beyond), F.lit(0))
    tiles = [[part[0] if len(part) else float("inf") for part in np.array_split(sorted(r[2] for r in slab), TILES)[1:]] for slab in slabs]
    tile = sum((y >= F.get(F.array(*(F.lit(float(t[i])) for t in tiles)), "slab")).cast("int") for i in range(TILES - 1))
    return vectors.withColumn("slab", slab).withColumn("part", F.col("slab") * TILES + tile).drop("slab")


def _boxes(index: DataFrame, width: int) -> tuple[np.ndarray, ...]:
    """Number, box and label range of every node; there are at most ``SLABS * TILES``."""
    component = [F.col("vector")[i] for i in range(width)]
    ends = [F.array(*map(end, component)) for end in (F.min, F.max)]
    rows = index.groupBy("part").agg(*ends, F.min("label"), F.max("label")).collect()
    part, low, high, first, last = zip(*rows, strict=True) if rows else ((), (), (), (), ())
    corners = (np.array(c, np.int64).reshape(-1, width) for c in (low, high))
    return np.array(part, int), *corners, np.array(first), np.array(last)


def _ranked(found: DataFrame, group: list[str], k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)


def hard_negatives(
    table: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``anchors`` is a condition on ``vec_id``. ``window`` holds the least and greatest share of the
    positive's score, in percent, that a negative may reach. Labels are whole numbers.
    """
    labelled, width = finite_vectors(table.filter(F.col(label_col).isNotNull()), [F.col(label_col).cast("long").alias("label")], id_col, vector_col)
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("long"))
    index = materialize(packed(labelled.withColumn("vector", whole), width))
    part, low, high, first, last = _boxes(index, width)
    asking = index.filter(anchors).select(F.col("vec_id").alias("query_id"), F.col("label").alias("own"), F.col("vector").alias("asked"))
    asked = asking.count()

    def same_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["own"].to_numpy()
            row, node = np.nonzero((first <= own[:, None]) & (last >= own[:, None]))
            yield batch.take(pa.array(row)).append_column("part", pa.array(part[node].astype(np.int32)))

    def find_positives(queries: pa.Table, members: pa.Table) -> pa.Table:
        leaves = Leaves(members["vec_id"].to_numpy(), members["label"].to_numpy(), matrix(members["vector"], width))
        vectors, found = matrix(queries["asked"], width), []
        least, most = score_bounds(vectors, leaves.low, leaves.high)
        for i, (query, own) in enumerate(zip(queries["query_id"].to_pylist(), queries["own"].to_pylist(), strict=True)):
            best = leaves.best(query, own, True, {}, vectors[i], (least[i], most[i]), (_ANY.min, _ANY.max), positives)
            found.extend((query, vec, score) for score, vec in best)
        return _table(found, ["query_id", "vec_id", "score"])

    routed = asking.mapInArrow(same_label, "query_id long, own long, asked array<long>, part int")
    near = _ranked(meet(index, routed, asked, find_positives, "query_id long, vec_id long, score long"), ["query_id"], positives)
    wanted = near.groupBy("query_id").agg(F.collect_list("vec_id").alias("positives"), F.collect_list("score").alias("scores"))
    asking = materialize(asking.join(wanted, "query_id"))

    def windows(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return -((-window[0] * scores) // 100), (window[1] * scores) // 100

    def in_window(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least, most = score_bounds(matrix(batch["asked"], width), low, high)
            scores = batch["scores"].flatten().to_numpy()
            row = np.repeat(np.arange(batch.num_rows), batch["scores"].value_lengths().to_numpy())
            floor, ceiling = windows(scores)
            fits = (most[row] >= floor[:, None]) & (least[row] <= ceiling[:, None]) & (floor <= ceiling)[:, None]
            reached = np.zeros(least.shape, bool)
            np.logical_or.at(reached, row, fits)
            row, node = np.nonzero(reached)
            yield batch.take(pa.array(row)).append_column("part", pa.array(part[node].astype(np.int32)))

    def find_negatives(queries: pa.Table, members: pa.Table) -> pa.Table:
        leaves = Leaves(members["vec_id"].to_numpy(), members["label"].to_numpy(), matrix(members["vector"], width))
        vectors, found = matrix(queries["asked"], width), []
        least, most = score_bounds(vectors, leaves.low, leaves.high)
        for i, query in enumerate(queries.drop_columns(["asked"]).to_pylist()):
            seen: dict[int, np.ndarray] = {}
            for positive, score in zip(query["positives"], query["scores"], strict=True):
                floor, ceiling = windows(score)
                best = leaves.best(query["query_id"], query["own"], False, seen, vectors[i], (least[i], most[i]), (floor, ceiling), negatives)
                found.extend((query["query_id"], positive, score, vec, negative) for negative, vec in best)
        return _table(found, ["query_id", "positive_id", "positive_score", "vec_id", "score"])

    routed = asking.mapInArrow(in_window, "query_id long, own long, asked array<long>, positives array<long>, scores array<long>, part int")
    schema = "query_id long, positive_id long, positive_score long, vec_id long, score long"
    hard = _ranked(meet(index, routed, asked, find_negatives, schema), ["query_id", "positive_id"], negatives)
    return hard.select(
        F.col("query_id").alias("anchor_id"), "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else ([] for _ in names)
    return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, columns, strict=True)})
