"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard checks.

A document is its set of distinct five-word shingles; a shorter text is one
shingle, and a text without words has none and is linked with nothing. Two
permutations make the whole signature: the first scatters the shingles over a
circle of 2**32 places, the second is read at that place shifted by 0, 1,
2, ..., and each shift yields one coordinate, its minimum over the set.

Documents with equal sets collapse to the one with the smallest id before
anything else, so thousands of exact copies cost one signature's worth of
work. Documents whose signatures agree on a band are candidates:

1. Each band group checks its members against its smallest id, which settles groups of two.
2. Where a larger group still spans several components, the members outside its largest
   one, its strays, are checked against a hub in that component. Each band has its own hub,
   so a stray meets many. Both steps are linear in the group and connect nearly every
   family of near copies, however large.
3. The strays left are compared with all members of their groups, in blocks inside the
   tasks, each pair in the first band it shares. Where signatures agree
   well enough, the full sets decide, and only links leave the task.

Every link is confirmed on the full sets with ``100 * common >= percent * union``.
Bands follow from ``percent``, so that a pair just similar enough shares no band with a chance of at
most 5 in a million: 26 bands of 6 at similarity 0.85, 31 bands of 5 at 0.80.

Rows with a NULL id are left out, since an id is what links and results carry.
Rows that repeat an id are each reported, and a link of one of them counts for that id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.llm.text import hashed_texts, id_and_text, mix, read_table
from parcelhouse.operators.components import linked_components
from parcelhouse.session import materialize

SHINGLE_WORDS = 5
MISSED = 5e-6
COORDINATES = 160
BLOCK = 256
KEY_PARTS = 1024
_WORD_WEIGHTS = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)
# Standard deviations by which a linked pair's agreement may fall short of its similarity.
_SLACK = 5.0


def bands_for(percent: int) -> tuple[int, int]:
    """Bands and rows of each, so that a pair at ``percent`` shares no band with a chance of at most ``MISSED``.

    More rows make fewer chance candidates but need more bands. So these are the
    most rows that make do with ``COORDINATES`` in all.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be above 0 and at most 100, not {percent}")
    found = []
    for rows in range(1, 17):
        agree = (percent / 100) ** rows
        bands = math.ceil(math.log(MISSED) / math.log1p(-agree)) if agree < 1 else 1
        if rows == 1 or bands * rows <= COORDINATES:
            found.append((bands, rows))
    return found[-1]


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Sorted distinct 64-bit shingles of a text given by its word hashes."""
    n = len(words) - SHINGLE_WORDS + 1
    if not len(words):
        return words
    if n < 1:
        return mix((words * _WORD_WEIGHTS[: len(words)]).sum(keepdims=True) + np.uint64(len(words)))
    total = np.zeros(n, np.uint64)
    for at in range(SHINGLE_WORDS):
        total += words[at : at + n] * _WORD_WEIGHTS[at]
    return np.unique(mix(total))


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """Minima from two permutations, the second shifted along its circle."""
    place = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
    shifts = np.arange(coordinates, dtype=np.uint32)[:, None]
    least = np.full(coordinates, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(place), 1024):
        v = place[None, at : at + 1024] + shifts
        v ^= v >> np.uint32(16)
        v *= np.uint32(0x7FEB352D)
        v ^= v >> np.uint32(15)
        v *= np.uint32(0x846CA68B)
        v ^= v >> np.uint32(16)
        np.minimum(least, v.min(axis=1), out=least)
    return least


def _sketches(coordinates: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, signatures = [], [], []
        for words in hashed_texts(batch["text"].to_pylist()):
            s = shingle_set(words)
            sizes.append(len(s))
            keys.append(s.sum(dtype=np.uint64).tobytes() + np.bitwise_xor.reduce(mix(s), initial=0).astype(np.uint64).tobytes())
            signatures.append(signature(s, coordinates).tobytes() if len(s) else None)
        yield pa.record_batch(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(signatures, pa.binary())],
            ["doc_id", "n_shingles", "set_key", "signature"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch["doc_id"].to_pylist(), batch["text"].to_pylist()
        for at, words in zip(ids, hashed_texts(texts), strict=True):
            shingles = pa.array(shingle_set(words).view(np.int64))
            yield pa.record_batch([pa.array([at]), pa.ListArray.from_arrays([0, len(shingles)], shingles)], ["doc_id", "shingles"])


def _block(block: pa.ListScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Ids, components, signatures and sets of a block's members."""
    members = block.values
    signatures = np.frombuffer(b"".join(members.field("signature").to_pylist()), np.uint32)
    sets = [s.values.to_numpy() for s in members.field("shingles")]
    return members.field("id").to_numpy(), members.field("component").to_numpy(), signatures.reshape(len(members), -1), sets


def _links_between_blocks(percent: int):
    """Links from the strays of a block to the members of another that lie in different components.

    Signatures pick the pairs that agree about as a link would, and the full sets decide.
    One link to each component is enough for a stray.
    """
    similar = percent / 100
    bands, rows = bands_for(percent)
    coordinates = bands * rows
    least = coordinates * (similar - _SLACK * (similar * (1 - similar) / coordinates) ** 0.5)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids_a, of_a, a, sets_a = _block(batch["strays"][row])
                ids_b, of_b, b, sets_b = _block(batch["members"][row])
                band, found = batch["band"][row].as_py(), []
                for i in range(len(ids_a)):
                    agree = a[i] == b
                    reached = {of_a[i]}
                    for j in np.flatnonzero((of_b != of_a[i]) & (agree.sum(axis=1) >= least)):
                        if of_b[j] in reached or agree[j].reshape(bands, rows).all(axis=1).argmax() != band:
                            continue  # compared where the two first share a band
                        common = len(np.intersect1d(sets_a[i], sets_b[j], assume_unique=True))
                        if 100 * common >= percent * (len(sets_a[i]) + len(sets_b[j]) - common):
                            found.append((ids_a[i], ids_b[j]))
                            reached.add(of_b[j])
                left, right = zip(*found, strict=True) if found else ((), ())
                yield pa.record_batch([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])

    return compare


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    a = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    b = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (
        pairs.join(a, "a")
        .join(b, "b")
        .select("a", "b", common.alias("common"), (F.size("set_a") + F.size("set_b")).alias("both"))
        .filter(100 * F.col("common") >= percent * (F.col("both") - F.col("common")))
        .select("a", "b")
    )


def _looked_up(rows: DataFrame, found: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` left joined to ``found``, which has one row a key at most.

    The rows of a key are dealt over ``KEY_PARTS`` parts by their id, so that thousands of copies don't meet in one task.
    """
    rows = rows.withColumn("key_part", F.pmod(F.xxhash64("doc_id"), F.lit(KEY_PARTS)))
    parts = rows.select(*keys, "key_part").distinct().join(found, keys)
    return rows.join(parts, [*keys, "key_part"], "left").drop("key_part")


def _open_groups(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Members of all groups of three or more that span several components.

    Adds ``component``, the group's largest component ``main`` with a member ``hub`` of
    it, and the numbers of members and of strays outside ``main``.
    """
    labelled = members.join(labels.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    parts = labelled.groupBy("band", "value", "component").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(F.xxhash64("band", "id").alias("turn"), "id"))["id"].alias("hub")
    )
    groups = (
        parts.groupBy("band", "value")
        .agg(F.sum("n").alias("n_members"), F.max(F.struct("n", "component", "hub")).alias("largest"))
        .filter("n_members > 2 AND largest.n < n_members")
        .select(
            "band", "value", "n_members", (F.col("n_members") - F.col("largest.n")).alias("n_strays"),
            F.col("largest.component").alias("main"), "largest.hub",
        )
    )
    return labelled.join(groups, ["band", "value"])


def _blocks(rows: DataFrame, count: str, name: str) -> DataFrame:
    """The rows of each group in blocks of about ``BLOCK``, numbered by ``name``_part.

    Grouped by exactly the columns on which blocks are joined, so that the members' sets don't move again for the join.
    """
    part = F.pmod(F.xxhash64("id"), F.ceil(F.col(count) / BLOCK)).cast("int")
    members = F.collect_list(F.struct("id", "component", "signature", "shingles"))
    return rows.groupBy("band", "value", part.alias(f"{name}_part")).agg(F.max("n_members").alias("n_members"), members.alias(name))


def near_duplicates(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every document.

    ``component_id`` is the smallest id reachable over links and ``kept``
    marks the document that carries it.
    """
    bands, rows = bands_for(percent)
    texts = id_and_text(docs, id_col, text_col).filter("doc_id IS NOT NULL")
    sketches = texts.mapInArrow(partial(_sketches, bands * rows), "doc_id long, n_shingles long, set_key binary, signature binary")
    sketches = materialize(sketches)
    worded = sketches.filter("n_shingles > 0")
    copies = (
        worded.groupBy("set_key", "n_shingles")
        .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    firsts = _looked_up(sketches.drop("signature"), copies, ["set_key", "n_shingles"])
    firsts = firsts.withColumn("first_id", F.coalesce("first_id", "doc_id"))
    firsts = materialize(firsts.select("doc_id", "n_shingles", "first_id"))

    band = F.posexplode(
        F.transform(
            F.sequence(F.lit(0), F.lit(bands - 1)),
            lambda i: F.xxhash64(i, F.substring("signature", i * (4 * rows) + 1, F.lit(4 * rows))),
        )
    ).alias("band", "value")
    alone = firsts.filter("n_shingles > 0 AND doc_id = first_id").select("doc_id").distinct()
    banded = worded.join(alone, "doc_id", "left_semi").select(F.col("doc_id").alias("id"), band)
    groups = banded.groupBy("band", "value").agg(F.min("id").alias("lead"), F.max("id").alias("last")).filter("lead < last")
    members = materialize(banded.join(groups.drop("last"), ["band", "value"]))

    wanted = members.select(F.col("id").alias("doc_id")).distinct()
    sets = materialize(texts.join(wanted, "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, shingles array<long>"))
    stars = members.filter("id > lead").select(F.col("id").alias("a"), F.col("lead").alias("b")).distinct()
    links = materialize(_confirmed(stars, sets, percent))
    labels = linked_components(links)

    strays = _open_groups(members, labels).filter("component != main")
    hubs = strays.select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
    links = materialize(links.unionByName(_confirmed(hubs, sets, percent)))
    labels = linked_components(links)

    left_open = (
        _open_groups(members, labels)
        .join(worded.select(F.col("doc_id").alias("id"), "signature"), "id")
        .join(sets.withColumnRenamed("doc_id", "id"), "id")
    )
    last_part = F.ceil(F.col("n_members") / BLOCK).cast("int") - 1
    more = (
        _blocks(left_open.filter("component != main"), "n_strays", "strays")
        .withColumn("members_part", F.explode(F.sequence(F.lit(0), last_part)))
        .join(_blocks(left_open, "n_members", "members").drop("n_members"), ["band", "value", "members_part"])
        .select("band", "strays", "members")
        .mapInArrow(_links_between_blocks(percent), "a long, b long")
    )
    labels = linked_components(links.unionByName(more))

    return (
        _looked_up(firsts, labels.withColumnRenamed("node", "first_id"), ["first_id"])
        .withColumn("component_id", F.coalesce("component", "first_id"))
        .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table at similarity 0.85."""
    return near_duplicates(read_table(spark, folder, "documents"), percent=85)


def without_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component left, the one with the smallest ``doc_id``.

    Of equal rows one stays. Different texts that share an id all stay, and so do rows without an id.
    """
    rejected = near_duplicates(docs, percent).filter(~F.col("kept")).select("doc_id")
    text = F.xxhash64("text")
    shared = docs.groupBy("doc_id").agg(F.min(text).alias("a"), F.max(text).alias("b")).filter("a <> b")
    rejected = rejected.join(shared, "doc_id", "left_anti")
    kept = docs.filter("doc_id IS NOT NULL").join(rejected, "doc_id", "left_anti").dropDuplicates()
    return kept.select(docs.columns).unionByName(docs.filter("doc_id IS NULL"))
