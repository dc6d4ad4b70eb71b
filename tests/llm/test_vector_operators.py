"""Hard negatives equal brute force; approximate search finds nine of ten neighbours with exact scores."""
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelhouse.llm import approximate_search, hard_negatives
from parcelhouse.llm.blocks import finite_vectors

ODD = [(9000, None, 1), (9100, [1.0, None], 1), (9200, [math.nan, 1.0], 1), (9300, [math.inf], 2), (None, [1.0], 2)]


def _expected_negatives(vectors, labels, every, positives, negatives):
    whole = np.floor(256 * vectors).astype(np.int64)
    ids, rows = np.arange(len(vectors)), set()
    for a in range(0, len(vectors), every):
        scores = whole @ whole[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:positives]:
            fit = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            rows |= {(a, int(p), r + 1, int(n), int(scores[p]), int(scores[n])) for r, n in enumerate(fit[:negatives])}
    return rows


@pytest.mark.parametrize("labels", [4, 1, 3000])
def test_hard_negatives_equal_brute_force(spark, labels):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(3000, 6)).round(2)
    vectors[500:1500] = vectors[500]  # one very common vector
    label = rng.integers(0, labels, 3000)
    rows = [(i, v, int(k)) for i, (v, k) in enumerate(zip(vectors.tolist(), label, strict=True))]
    rows += [*ODD, (8000, [1.0] * 6, None), rows[100]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("part", F.lit("clash"))
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 100 == 0, positives=3, negatives=4).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == _expected_negatives(vectors, label, 100, 3, 4)


def test_no_vectors_give_no_negatives(spark):
    table = spark.createDataFrame(ODD, "vec_id long, embedding array<double>, label int")
    assert hard_negatives.hard_negatives(table, F.col("vec_id") % 100 == 0).count() == 0


@pytest.mark.parametrize("clustered", [True, False])
def test_nine_of_ten_neighbours_are_found_with_exact_scores(spark, clustered):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(6000, 24)) + clustered * 3 * rng.normal(size=(40, 24))[rng.integers(0, 40, 6000)]
    vectors *= rng.uniform(0.5, 1.5, 6000)[:, None]
    vectors[1000:1500] = vectors[1000]  # one very common vector
    rows = [*enumerate(vectors.tolist()), *(r[:2] for r in ODD), (9400, [0.0] * 24), (5, vectors[5].tolist())]
    whole, width = finite_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = {}
    for r in approximate_search.nearest_found(whole, width, every=20, k=10).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert set(found) == set(range(0, 6000, 20))
    hits = 0
    for query, best in found.items():
        assert sorted(best) == list(range(1, 11)) and query not in {i for i, _ in best.values()}
        got = [best[rank] for rank in sorted(best)]
        assert got == sorted(got, key=lambda r: (-r[1], r[0]))
        assert all(math.isclose(score, vectors[i] @ vectors[query], rel_tol=1e-9, abs_tol=1e-9) for i, score in got)
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += sum(score >= np.sort(scores)[-10] - 1e-9 for _, score in got)
    assert hits >= 0.9 * 10 * len(found)


def test_few_vectors_are_all_found(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (20, [0.5]), (3, [-9.0, 1.0]), (40, [0.0, 0.0])], "vec_id long, embedding array<double>")
    whole, width = finite_vectors(table)
    found = approximate_search.nearest_found(whole, width, every=20).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found) == [(0, 1, 20, 0.5), (0, 2, 3, -7.0), (20, 1, 0, 0.5), (20, 2, 3, -4.5)]
    whole, width = finite_vectors(table.filter("vec_id < 0"))
    assert approximate_search.nearest_found(whole, width, every=20).count() == 0
