"""Connected components of records linked through shared keys.

Two records are connected when a chain of shared keys joins them. Each key links
its records to the smallest of them, so a key shared by a large share of the records costs
one aggregation, not a quadratic join, and records that share no key take no part in the search.

The search contracts the graph. Every round merges each node into the smallest name among itself and its
neighbours. Links mostly lead to the smallest node of a group, so the first ``BY_ID`` rounds keep the ids as names
and merge whole groups at once. Later rounds rename the nodes by a hash, which maps different
64-bit numbers to different ones. As the order is then a new one each time, at least a quarter of the linked nodes is expected to go in
every round, however long the chains are; what all rounds write together stays in proportion to the
links. Afterwards the merges are followed back, from the few last nodes to the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelhouse.session import materialize

# Rounds that keep the ids as names.
BY_ID = 2


def connected_components(edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """``edges(node, key)`` -> ``(node, component)`` with component the smallest node id.

    ``node`` must be an integer id; ``key`` any comparable value. Edges without a node or key are left out.
    """
    e = edges.select(F.col(node).alias("n"), F.col(key).alias("k")).filter("n IS NOT NULL AND k IS NOT NULL")
    linked = linked_components(key_links(e, "n", "k")).withColumnRenamed("node", "n")
    return e.select("n").distinct().join(linked, "n", "left").select(
        F.col("n").alias(node), F.coalesce("component", "n").alias("component")
    )


def key_links(edges: DataFrame, node: str, key: str) -> DataFrame:
    """Links ``(a, b)`` from each node to the smallest one that has the same key."""
    shared = edges.groupBy(key).agg(F.min(node).alias("b"), F.max(node).alias("last")).filter("b < last").drop("last")
    return edges.join(shared, key).filter(F.col(node) > F.col("b")).select(F.col(node).alias("a"), "b")


def linked_components(links: DataFrame) -> DataFrame:
    """``links(a, b)`` -> ``(node, component)`` for every node that is linked with another one."""
    links = materialize(links.filter("a <> b").select(F.col("a").cast("long"), F.col("b").cast("long")))
    merges = []
    while not links.isEmpty():
        ends = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("end")
        name = F.col if len(merges) < BY_ID else F.xxhash64
        near = links.select(ends).groupBy(F.col("end.a").alias("node")).agg(F.min(name("end.b")).alias("near"))
        merged = materialize(near.select("node", F.least("near", name("node")).alias("into")))
        merges.append(merged)
        a, b = (merged.select(F.col("node").alias(end), F.col("into").alias(f"{end}_into")) for end in "ab")
        moved = links.join(a, "a").join(b, "b").filter("a_into <> b_into")
        links = materialize(moved.select(F.least("a_into", "b_into").alias("a"), F.greatest("a_into", "b_into").alias("b")).distinct())
    if not merges:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    # A name stands for one component only among those that were complete after the same round.
    found = merges[-1].withColumn("round", F.lit(len(merges)))
    for done in range(len(merges) - 1, 0, -1):
        later = found.select(F.col("node").alias("into"), F.col("into").alias("last"), "round")
        found = merges[done - 1].join(later, "into", "left").select(
            "node", F.coalesce("last", "into").alias("into"), F.coalesce("round", F.lit(done)).alias("round")
        )
    found = materialize(found)
    smallest = found.groupBy("into", "round").agg(F.min("node").alias("component"))
    return found.join(smallest, ["into", "round"]).select("node", "component")
