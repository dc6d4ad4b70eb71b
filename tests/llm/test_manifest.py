"""The manifest's roots, proofs and checks equal those of a plain recursive tree."""
import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from parcelhouse.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, place string"


def _digest(text):
    return sha256(text.encode()).hexdigest()


def _leaf(row):
    return _digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def _tree(nodes):
    """The last node, and each first node's siblings and way up."""
    paths, spans = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + 16, len(nodes))) for at in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for leaf in spans[i]:
                    paths[leaf].append(("".join(nodes[run[0] : i]), "".join(nodes[i + 1 : run[-1] + 1])))
        nodes = [_digest("".join(nodes[run[0] : run[-1] + 1])) for run in runs]
        spans = [[leaf for i in run for leaf in spans[i]] for run in runs]
    return nodes[0], paths


def _expected(rows, delivered):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        held = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0))
        trees.append((held, *_tree([_leaf(r) for r in held])))
    root, upper = _tree([t[1] for t in trees])
    out = {}
    for (held, subroot, paths), above in zip(trees, upper, strict=True):
        for row, path in zip(held, paths, strict=True):
            node = _leaf(delivered(row))
            for before, after in path + above:
                node = _digest(before + node + after)
            out[row[0], row[1]] = (_leaf(row), subroot, root, _digest("".join(a + b for a, b in path + above)), node, node == root)
    return out


@pytest.mark.parametrize("shape", ["one large source", "many small sources", "one row"])
def test_manifest_equals_a_plain_tree(spark, shape):
    rng = random.Random(5)
    ids = rng.sample(range(-200_000, 5_000_000), 700)
    names = {"one large source": ["a", "a", "a", "é", None], "many small sources": [f"s{i}" for i in range(300)], "one row": ["x"]}[shape]
    rows = [(i, rng.choice(names), rng.choice(["en", None]), rng.choice([3, None]), rng.choice(["Text É", "low", "", None]), "clash") for i in ids]
    rows = rows[:1] if shape == "one row" else [*rows, (None, names[0], None, None, "No id", "clash"), (2**62, names[0], None, 1, "far", "clash")]
    docs = spark.createDataFrame(rows, SCHEMA)
    copy = docs.withColumn("text", F.lower("text"))
    expected = _expected(rows, lambda r: (*r[:4], r[4] and r[4].lower()))
    found = manifest.audit_copy(docs, copy).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root, r.verified) == expected[r.doc_id, r.source]


def test_repeated_ids_lacking_copies_and_empty_tables(spark):
    rows = [(1, "a", "en", 1, "x", ""), (1, "a", "en", 1, "x", ""), (2, "a", "en", 1, "one", ""), (2, "a", "en", 1, "two", ""), (3, "a", "en", 1, "lost", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = manifest.audit_copy(docs, docs.filter("doc_id < 3")).collect()
    assert sorted((r.doc_id, r.verified) for r in found) == [(1, True), (1, True), (2, True), (2, True), (3, False)]
    assert manifest.audit_copy(docs.filter("doc_id > 9"), docs).count() == 0
