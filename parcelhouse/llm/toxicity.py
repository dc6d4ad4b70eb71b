"""Toxicity scores by FTRL-proximal logistic regression over hashed word features.

Features are a text's distinct words, neighbouring word pairs and pairs that skip one
word, hashed into 2**20 places. Training goes through labelled documents one by one;
each weight has its own learning rate, and the L1 term keeps a weight at zero until
its feature has shown more than chance evidence. The few weights left
are broadcast, and every text is scored where it lies.

At most ``max_examples`` labelled documents are used, those with the smallest hash of
their id. NULL and empty texts have no features and score like the average text.
Without labelled documents nothing is known to be toxic and every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.llm.text import ALPHANUMERIC, hashed_texts, id_and_text, mix, read_table

PLACES = 1 << 20
THRESHOLD = 0.7
_NEXT, _SKIP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def features(words: np.ndarray) -> np.ndarray:
    """Distinct places of a text's words, pairs and skip pairs; place 0 is the constant."""
    found = [words, mix(words[:-1] * _NEXT + words[1:]), mix(words[:-2] * _SKIP + words[2:])]
    return np.union1d(np.concatenate(found) % np.uint64(PLACES - 1) + np.uint64(1), np.zeros(1, np.uint64)).astype(np.int32)


def _example_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places = [features(words).tobytes() for words in hashed_texts(batch["text"].to_pylist(), ALPHANUMERIC)]
        yield pa.record_batch([batch["doc_id"], pa.array(places, pa.binary())], ["doc_id", "places"])


def fit(examples: list[tuple[np.ndarray, int]], rate: float = 5.0, beta: float = 1.0, l1: float = 4.0, l2: float = 0.1, passes: int = 5) -> np.ndarray:
    """Weights by FTRL-proximal updates over ``(places, label)`` examples, in the order given."""
    z, n = np.zeros(PLACES), np.zeros(PLACES)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) > l1, pull / ((beta + np.sqrt(n[at])) / rate + l2), 0.0)

    for _ in range(passes):
        for places, label in examples:
            w = weights(places)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            before = n[places]
            n[places] = before + error * error
            z[places] += error - (np.sqrt(n[places]) - np.sqrt(before)) / rate * w
    return weights(slice(None)).astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, max_examples: int = 10_000) -> np.ndarray | None:
    """Weights learned from ``labels(doc_id, toxic)``, or None if no labelled document exists."""
    known = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    order = F.xxhash64("doc_id")
    chosen = known.orderBy(order, "doc_id", "toxic").limit(max_examples)  # so it is small enough to broadcast
    texts = id_and_text(docs).join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")
    places = texts.mapInArrow(_example_features, "doc_id long, places binary")
    rows = places.join(F.broadcast(chosen), "doc_id").orderBy(order, "doc_id", "toxic", "places").select("places", "toxic").collect()
    return fit([(np.frombuffer(r.places, np.int32), r.toxic) for r in rows]) if rows else None


def toxicity(text: Column, weights: Broadcast) -> Column:
    """Score from 0 to 1 of a text column under broadcast weights."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        w = weights.value
        if w is None:
            return pa.array(np.zeros(len(texts)))
        sums = [w[features(words)].sum(dtype=np.float64) for words in hashed_texts(texts.to_pylist(), ALPHANUMERIC)]
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, np.float64), -35, 35))))

    return score.asNondeterministic()(F.coalesce(text.cast("string"), F.lit("")).cast("binary"))


def training_fold(doc_id: Column) -> Column:
    """False for the third of all ids whose labels stay unseen."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 != 1


def learned_toxicity(docs: DataFrame, labels: DataFrame) -> Column:
    """The score column of ``docs.text``, learned from the training fold of ``labels``."""
    weights = train(docs, labels.filter(training_fold(F.col("doc_id"))))
    return toxicity(F.col("text"), docs.sparkSession.sparkContext.broadcast(weights))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every whole text of ``documents``, learned from ``labels``."""
    docs = read_table(spark, folder, "documents")
    score = learned_toxicity(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", (~training_fold(F.col("doc_id"))).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
