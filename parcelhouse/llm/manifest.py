"""A Merkle manifest of a dataset: one root hash for all documents, and a proof for each.

Per source, documents are leaves in order of their ids; every ``FAN_OUT`` consecutive nodes
become one, until a single subroot remains. Subroots, in order of their source,
become the root in the same way. Whoever knows the root can check a single document from
its content and its siblings' hashes.

A leaf's place is found without sorting documents. The ids of a source form a bitmap of 64-bit
words, of which only those with a set bit are kept; partial bitmaps merge by OR. A directory
holds, for each word, how many ids come before it, summed over blocks of words first. An id's rank
is the directory's entry plus the set bits below its own. From its rank follow a node's
parent and its slot there, so a level is one aggregation into arrays of at most ``FAN_OUT`` slots.

Odd rows: a NULL id comes before all others of its source, and a NULL source is one of its own.
Rows that repeat a source and id share a leaf, the smallest of their digests, so a second
content under the same id fails its check. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelhouse.operators.keys import sorted_positions
from parcelhouse.session import materialize

FAN_OUT = 16
BLOCK_WORDS = 1024
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_NULL_WORD = -(1 << 58)  # below the word of any id


def document_digest(fields: Sequence[str] = FIELDS) -> Column:
    """SHA-256 over all fields, each with its length in front, so that no two rows read alike."""
    values = [F.col(f).cast("string") for f in fields]
    framed = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*framed).cast("binary"), 256)


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that follows from a leaf and its siblings, given level by level."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]).cast("binary"), 256))


def _same(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Joins on equal keys, NULL being equal to NULL; the keys are kept once."""
    renamed = right.withColumnsRenamed({k: f"__{k}" for k in keys})
    condition = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys))
    return left.join(renamed, condition, how).drop(*(f"__{k}" for k in keys))


_WORD = f"coalesce(shiftright(doc_id, 6), {_NULL_WORD}L)"
_BIT = "coalesce(shiftleft(1L, cast(doc_id & 63 AS int)), 1L)"


def with_ranks(rows: DataFrame) -> DataFrame:
    """``rows`` with ``place``, the number of distinct ids of the same source below their own, and ``total``, that of all its ids."""
    words = rows.groupBy(F.col("source"), F.expr(_WORD).alias("word")).agg(F.bit_or(F.expr(_BIT)).alias("bits"))
    words = materialize(words.withColumn("block", F.floor(F.col("word") / BLOCK_WORDS)))
    ones = F.bit_count("bits").cast("long")
    blocks = words.groupBy("source", "block").agg(F.sum(ones).alias("ones"))
    source = Window.partitionBy("source")
    earlier = F.sum("ones").over(source.orderBy("block")) - F.col("ones")
    blocks = blocks.select("source", "block", earlier.alias("earlier"), F.sum("ones").over(source).alias("total"))
    before = F.sum(ones).over(Window.partitionBy("source", "block").orderBy("word")) - ones
    directory = _same(words.withColumn("before", before), blocks, ["source", "block"]).drop("block")
    found = _same(rows.withColumn("word", F.expr(_WORD)), directory, ["source", "word"])
    below = F.expr("bit_count(bits & ~shiftleft(-1L, cast(coalesce(doc_id & 63, 0) AS int)))")
    return found.withColumn("place", F.col("before") + F.col("earlier") + below).drop("word", "bits", "before", "earlier")


def _run() -> Column:
    return F.floor(F.col("place") / FAN_OUT)


def reduce_levels(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """``(tree, hash)`` of the last node of each tree over ``nodes(tree, place, total, hash)``, and the runs of all levels.

    The runs go from the leaves up and hold their nodes' hashes as ``slots``. A tree of one node has none.
    """
    last, levels = nodes.filter("total = 1").select("tree", "hash"), []
    slots = F.transform(F.array_sort(F.collect_list(F.struct("place", "hash"))), lambda s: s["hash"]).alias("slots")
    while True:
        nodes = nodes.filter("total > 1")
        runs = materialize(nodes.groupBy("tree", _run().alias("place"), "total").agg(slots))
        if runs.isEmpty():
            return materialize(last), levels
        levels.append(runs)
        parent = F.sha2(F.array_join("slots", "").cast("binary"), 256)
        nodes = runs.select("tree", "place", F.ceil(F.col("total") / FAN_OUT).alias("total"), parent.alias("hash"))
        last = last.unionByName(nodes.filter("total = 1").select("tree", "hash"))


def _path(slot: Column) -> Column:
    """The siblings of the node at ``slot`` of a run, and those further up."""
    before, after = F.slice("slots", F.lit(1), slot), F.slice("slots", slot + 2, F.lit(FAN_OUT))
    return F.concat(F.array(F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))), "upper")


def with_siblings(nodes: DataFrame, levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """``nodes(tree, place, total, ...)`` with their ``siblings`` on the way up, ending in those of their tree, ``above(tree, siblings)``.

    Only runs are joined with what lies above them, so the long paths are never shuffled for every leaf.
    """
    found, upper = _same(nodes.filter("total = 1"), above, ["tree"]), None
    above = above.withColumnRenamed("siblings", "upper")
    for runs in reversed(levels):
        held = _same(runs.filter(F.col("total") <= FAN_OUT), above, ["tree"])
        if upper is not None:
            held = held.unionByName(_same(runs.filter(F.col("total") > FAN_OUT), upper, ["tree", "place"]))
        place = F.col("place") * FAN_OUT + F.col("slot")
        upper = held.select("*", F.posexplode("slots").alias("slot", "hash")).select("tree", place.alias("place"), _path(F.col("slot")).alias("upper"))
    if not levels:
        return found
    runs = held.select("tree", F.col("place").alias("run"), "slots", "upper")
    below = _same(nodes.filter("total > 1").withColumn("run", _run()), runs, ["tree", "run"])
    slot = F.pmod("place", F.lit(FAN_OUT)).cast("int")
    return found.unionByName(below.withColumn("siblings", _path(slot)).select(*nodes.columns, "siblings"))


def audit_copy(docs: DataFrame, copy: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Checks each document of ``copy`` against the manifest of ``docs``; one row per row of ``docs``.

    ``(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified, source)``. ``proof_sha256`` is the hash of all
    siblings from the leaf up. ``folded_root`` follows from the copy's content and the original siblings;
    it is NULL where the copy lacks the document. Both tables need ``doc_id``, ``source`` and all ``fields``.
    """
    key = [F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source")]
    delivered = copy.select(*key, document_digest(fields).alias("digest")).groupBy("doc_id", "source").agg(F.min("digest").alias("delivered"))
    original = docs.select(*key, document_digest(fields).alias("leaf"))
    rows = materialize(with_ranks(_same(original, delivered, ["source", "doc_id"], "left")).withColumnRenamed("source", "tree"))
    leaves = rows.groupBy("tree", "place", "total").agg(F.min("leaf").alias("hash"))
    subroots, levels = reduce_levels(leaves)

    total = subroots.count()
    sources = sorted_positions(subroots.select(F.col("tree").alias("source"), "hash"), ["source"], "place")
    sources = materialize(sources.select(F.lit(0).alias("tree"), "place", F.lit(total).cast("long").alias("total"), "hash", "source"))
    root, upper_levels = reduce_levels(sources.drop("source"))
    no_siblings = F.array().cast("array<struct<before: string, after: string>>")
    placed = with_siblings(sources, upper_levels, root.select("tree", no_siblings.alias("siblings")))
    placed = materialize(placed.join(root.select(F.col("hash").alias("root"), "tree"), "tree").select(F.col("source").alias("tree"), "siblings", F.col("hash").alias("subroot"), "root"))

    found = with_siblings(rows, levels, placed.select("tree", "siblings"))
    proof = F.array_join(F.transform("siblings", lambda s: F.concat(s["before"], s["after"])), "")
    found = found.select("tree", "doc_id", "leaf", F.sha2(proof.cast("binary"), 256).alias("proof_sha256"), fold(F.col("delivered"), F.col("siblings")).alias("folded_root"))
    found = _same(found, placed.select("tree", "subroot", "root"), ["tree"])
    verified = F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
    return found.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", verified.alias("verified"), F.col("tree").alias("source"))
