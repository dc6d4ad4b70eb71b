"""Connected components of links."""
from parcelhouse.operators import components


def test_a_group_linked_to_its_smallest_node_is_merged_at_once(spark, monkeypatch):
    kept, materialize = [], components.materialize
    monkeypatch.setattr(components, "materialize", lambda df: kept.append(df) or materialize(df))
    links = spark.range(2, 2000).selectExpr("id AS a", "id % 2 AS b")
    found = components.linked_components(links).groupBy("component").count().collect()
    assert {r.component: r["count"] for r in found} == {0: 1000, 1: 1000}
    assert len(kept) <= 4


def test_long_chains_are_followed_to_their_end(spark):
    links = spark.range(1, 300).selectExpr("id AS a", "id - 1 AS b").union(spark.range(401, 500).selectExpr("id - 1 AS a", "id AS b"))
    found = components.linked_components(links).collect()
    assert {r.node: r.component for r in found} == {n: 0 for n in range(300)} | {n: 400 for n in range(400, 500)}
