"""Vector search against brute force; archive audits find exactly the planted damage."""
import math
import random

import numpy as np
from pyspark.sql import functions as F

from parcelhouse.llm import vector_search, warc


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(3000, 8)).round(3).tolist()
    vectors[100:700] = [vectors[100]] * 600  # one very common vector
    rows = list(enumerate(vectors)) + [(5000, None), (5050, [1.0, None]), (5100, [math.nan]), (5150, [math.inf]), (None, [1.0]), (5, vectors[5])]
    whole, width = vector_search.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = {}
    for r in vector_search.nearest_by_product(whole, width, every=50, k=5).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    v = np.floor(256 * np.array(vectors)).astype(np.int64)
    assert set(found) == set(range(0, 3000, 50))
    for query, best in found.items():
        scores = v @ v[query]
        order = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:5]
        assert [best[k + 1] for k in range(5)] == [(i, scores[i]) for i in order]


def test_few_or_no_vectors(spark):
    rows = [(0, [1.0, 2.0]), (50, [0.5])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole, width = vector_search.whole_vectors(table)
    assert len(vector_search.nearest_by_product(whole, width, every=50).collect()) == 2
    whole, width = vector_search.whole_vectors(table.filter("vec_id < 0"))
    assert vector_search.nearest_by_product(whole, width, every=50).count() == 0


def _archive(spark, folder, bodies):
    rows = [(i % 2, i, b) for i, b in bodies.items()]
    pages = spark.createDataFrame(rows, "archive int, page long, body string")
    record = warc.response_record(F.col("page").cast("string"), F.lit("http://example.org/a b"), F.lit("2025-01-01T00:00:00Z"), F.col("body"))
    warc.write_archives(pages.select("archive", "page", record.alias("record")), folder, order="page")
    return warc.read_archives(spark, folder)


def test_audit_finds_exactly_the_damage(spark, tmp_path):
    rng = random.Random(1)
    bodies = {i: "".join(rng.choices("ab \r\n<é", k=rng.randrange(9000))) for i in range(1000)} | {1000: None, 1001: ""}
    left = _archive(spark, f"{tmp_path}/left", bodies)
    assert left.count() == 1002
    damaged = bodies | {5: "other", 2000: "new"}  # damaged on purpose for the test
    del damaged[10]
    right = _archive(spark, f"{tmp_path}/right", damaged)
    found = {(r.record_id, r.state) for r in warc.audit_replicas(left, right).collect()}
    assert found == {("5", "changed"), ("10", "missing"), ("2000", "added")}
    assert warc.audit_replicas(left, left).count() == 0


def test_archives_copied_file_by_file_stay_the_same(spark, tmp_path):
    original = _archive(spark, f"{tmp_path}/left", {i: f"body {i}\r\n\r\nmore" for i in range(300)} | {300: ""})
    copied = warc.archived_records(spark, f"{tmp_path}/left")
    warc.write_archives(copied, f"{tmp_path}/right", order="place", dealt=True)
    copy = warc.read_archives(spark, f"{tmp_path}/right")
    assert sorted(copy.collect()) == sorted(original.collect())


def test_empty_archives_do_not_differ(spark, tmp_path):
    empty = _archive(spark, f"{tmp_path}/none", {0: "x"}).filter("length < 0")
    assert warc.audit_replicas(empty, empty).count() == 0
    pages = spark.createDataFrame([], "archive int, page long, record string")
    warc.write_archives(pages, f"{tmp_path}/empty", order="page")
    nothing = warc.read_archives(spark, f"{tmp_path}/empty")
    assert nothing.count() == 0 and warc.audit_replicas(nothing, nothing).count() == 0
