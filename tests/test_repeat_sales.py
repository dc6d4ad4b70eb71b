"""Property identity, repeat pairs and the price index against brute force."""
import math
import os
from decimal import Decimal
from urllib.parse import urlparse

import numpy as np

from parcelhouse.plans.repeat_sales import (
    property_identity_components, repeat_sale_pairs, repeat_sales_price_index, repeat_sales_price_index_by_town,
)
from parcelhouse.plans.staging import staged_sales
from tests.helpers import sales_rows

# Made-up sales: a chain A -(point)- B -(address)- C, a case/padding variant, and a loner.
ROWS = [
    {"town": "Avon", "address": "1 MAIN ST", "location": "POINT (-72.80001 41.70001)", "date_recorded": "01/01/2010", "sale_amount": Decimal("100000")},
    {"town": "avon ", "address": "2 OAK RD", "location": "POINT (-72.80002 41.70002)", "date_recorded": "01/01/2012", "sale_amount": Decimal("121000")},
    {"town": "Avon", "address": " 2  oak rd", "location": None, "date_recorded": "06/01/2014", "sale_amount": Decimal("150000")},
    {"town": "Avon", "address": "1 main st", "location": None, "date_recorded": "06/01/2014", "sale_amount": Decimal("90000")},
    {"town": "Bristol", "address": "1 MAIN ST", "location": "POINT (-72.80001 41.70001)", "date_recorded": "01/01/2011", "sale_amount": Decimal("50000")},
    {"town": None, "address": "9 ELM", "location": None, "date_recorded": "01/01/2011", "sale_amount": Decimal("5")},
    {"town": "Bristol", "address": None, "location": None, "date_recorded": "01/01/2011", "sale_amount": Decimal("5")},
    {"town": "Bristol", "address": "7 PINE", "location": None, "date_recorded": None, "sale_amount": Decimal("5")},
]


def _brute_components(rows):
    def clean_town(t):
        return " ".join(w[:1].upper() + w[1:].lower() for w in " ".join(t.split()).split(" "))

    nodes = []
    for i, r in enumerate(rows, start=1):
        if r["town"] is None:
            continue
        addr = " ".join(r["address"].split()).upper() if r["address"] else None
        pt = None
        if r["location"]:
            lon, lat = r["location"][7:-1].split(" ")
            pt = (round(float(lon), 4), round(float(lat), 4))
        if addr is None and pt is None:
            continue
        nodes.append((i, clean_town(r["town"]), addr, pt))
    parent = {n[0]: n[0] for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a in nodes:
        for b in nodes:
            if a[1] == b[1] and ((a[2] and a[2] == b[2]) or (a[3] and a[3] == b[3])):
                ra, rb = find(a[0]), find(b[0])
                parent[max(ra, rb)] = min(ra, rb)
    return {n[0]: find(n[0]) for n in nodes}


def test_components_match_union_find(spark):
    staged = staged_sales(sales_rows(spark, ROWS))
    got = {r.src_seq: (r.property_id, r.members) for r in property_identity_components(staged).collect()}
    want = _brute_components(ROWS)
    assert {k: v[0] for k, v in got.items()} == want
    sizes = {}
    for c in want.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert all(got[k][1] == sizes[want[k]] for k in want)


def test_pairs_and_index(spark):
    raw = sales_rows(spark, ROWS)
    staged = staged_sales(raw)
    props = property_identity_components(staged)
    pairs = {r.src_seq: r for r in repeat_sale_pairs(staged, props).collect()}
    # Property {1,2,3,4}: dated 2010-01-01 (1), 2012-01-01 (2), 2014-06-01 (3 then 4 by src_seq).
    assert pairs[2].prior_src_seq == 1 and pairs[3].prior_src_seq == 2 and pairs[4].prior_src_seq == 3
    assert pairs[4].days_between == 0
    assert math.isclose(pairs[2].price_ratio, 1.21)
    idx = {r.year: r for r in repeat_sales_price_index(spark, raw, staged, repeat_sale_pairs(staged, props)).collect()}
    # Least squares over the pairs 2010->2012 (1.21) and 2012->2014 (150/121).
    assert idx[2010]["index"] == 100.0
    assert math.isclose(idx[2012]["index"], 121.0, rel_tol=1e-9)
    assert math.isclose(idx[2014]["index"], 150.0, rel_tol=1e-9)
    assert idx[2014].pairs == 1


def test_index_matches_numpy_lstsq(spark, sf001):
    from parcelhouse.sources.raw import RawTables
    raw = RawTables(spark, sf001).property_sales
    staged = staged_sales(raw)
    pairs = repeat_sale_pairs(staged, property_identity_components(staged))
    got = {r.year: r["index"] for r in repeat_sales_price_index(spark, raw, staged, pairs).collect()}
    info = {r.src_seq: r for r in staged.join(raw.select("src_seq", "non_use_code"), "src_seq").collect()}
    obs = []
    for p in pairs.collect():
        a, b = info[p.prior_src_seq], info[p.src_seq]
        if p.days_between > 0 and a.sale_amount >= 2000 and b.sale_amount >= 2000 \
                and a.non_use_code is None and b.non_use_code is None:
            obs.append((a.sale_date.year, b.sale_date.year, math.log(float(b.sale_amount) / float(a.sale_amount))))
    if not obs:
        assert got == {}
        return
    years = sorted(got)
    base = years[0]
    free = years[1:]
    X = np.zeros((len(obs), len(free)))
    y = np.zeros(len(obs))
    for i, (a, b, v) in enumerate(obs):
        if a in got and b in got:
            if b != base:
                X[i, free.index(b)] += 1
            if a != base:
                X[i, free.index(a)] -= 1
            y[i] = v
    beta = np.linalg.lstsq(X, y, rcond=None)[0]
    for j, yr in enumerate(free):
        assert math.isclose(got[yr], 100 * math.exp(beta[j]), rel_tol=1e-6)


def test_town_index_matches_numpy_lstsq_per_town(spark, sf001):
    from parcelhouse.functions.cleaning import clean_town
    from parcelhouse.sources.raw import RawTables
    raw = RawTables(spark, sf001).property_sales
    staged = staged_sales(raw)
    pairs = repeat_sale_pairs(staged, property_identity_components(staged))
    got = {(r.town, r.year): (r.pairs, r["index"])
           for r in repeat_sales_price_index_by_town(raw, staged, pairs).collect()}
    info = {r.src_seq: r for r in staged.withColumn("ct", clean_town("town"))
            .join(raw.select("src_seq", "non_use_code"), "src_seq").collect()}
    by_town = {}
    for p in pairs.collect():
        a, b = info[p.prior_src_seq], info[p.src_seq]
        if p.days_between > 0 and a.sale_amount >= 2000 and b.sale_amount >= 2000 \
                and a.non_use_code is None and b.non_use_code is None:
            by_town.setdefault(b.ct, []).append(
                (a.sale_date.year, b.sale_date.year, math.log(float(b.sale_amount) / float(a.sale_amount))))
    want = {}
    for town, obs in by_town.items():
        base = min(min(a, b) for a, b, _ in obs)
        linked, todo = {base}, [base]
        while todo:
            y = todo.pop()
            for a, b, _ in obs:
                for u, v in ((a, b), (b, a)):
                    if u == y and u != v and v not in linked:
                        linked.add(v)
                        todo.append(v)
        free = sorted(linked - {base})
        use = [o for o in obs if o[0] != o[1] and o[0] in linked and o[1] in linked]
        beta = np.zeros(0)
        if free and use:
            X = np.zeros((len(use), len(free)))
            for i, (a, b, _) in enumerate(use):
                if b != base:
                    X[i, free.index(b)] += 1
                if a != base:
                    X[i, free.index(a)] -= 1
            beta = np.linalg.lstsq(X, np.array([v for _, _, v in use]), rcond=None)[0]
        for yr in [base] + free:
            n = sum(1 for _, b, _ in obs if b == yr)
            want[(town, yr)] = (n, 100.0 if yr == base else 100 * math.exp(beta[free.index(yr)]))
    assert set(got) == set(want)
    for k, (n, v) in want.items():
        assert got[k][0] == n
        assert math.isclose(got[k][1], v, rel_tol=1e-6), k


def test_town_index_on_made_up_rows(spark):
    raw = sales_rows(spark, ROWS)
    staged = staged_sales(raw)
    pairs = repeat_sale_pairs(staged, property_identity_components(staged))
    got = {(r.town, r.year): r for r in repeat_sales_price_index_by_town(raw, staged, pairs).collect()}
    # The only linked pairs are in Avon ("avon " cleans to it): 2010->2012 (1.21), 2012->2014 (150/121).
    assert set(got) == {("Avon", 2010), ("Avon", 2012), ("Avon", 2014)}
    assert got[("Avon", 2010)]["index"] == 100.0
    assert math.isclose(got[("Avon", 2012)]["index"], 121.0, rel_tol=1e-9)
    assert math.isclose(got[("Avon", 2014)]["index"], 150.0, rel_tol=1e-9)


def _stored_bytes(spark, result):
    """What computing ``result()`` writes to the checkpoint folder."""
    def files():
        found = (os.path.join(at, f) for at, _, names in os.walk(urlparse(spark.sparkContext.getCheckpointDir()).path) for f in names)
        return {f: os.path.getsize(f) for f in found}
    before = files()
    result().collect()
    return sum(size for f, size in files().items() if f not in before)


def _lone_sales(spark):
    """Made-up sales of as many properties."""
    return sales_rows(spark, [
        {"town": "Avon", "address": f"{i} MAIN ST", "location": f"POINT (-72.{1000 + i} 41.5)", "date_recorded": "01/01/2010",
         "sale_amount": Decimal("100000")} for i in range(2000)
    ])


def test_sales_that_share_nothing_are_not_stored_to_find_properties(spark):
    staged = staged_sales(_lone_sales(spark))
    assert _stored_bytes(spark, lambda: property_identity_components(staged)) < 20_000


def test_sales_alone_in_their_property_are_not_stored_to_find_pairs(spark):
    staged = staged_sales(_lone_sales(spark))
    assert _stored_bytes(spark, lambda: repeat_sale_pairs(staged, property_identity_components(staged))) < 20_000


def test_pairs_are_found_across_runs(spark, monkeypatch):
    monkeypatch.setattr("parcelhouse.plans.repeat_sales.RUN", 3)
    # Made-up sales of one property.
    staged = staged_sales(sales_rows(spark, [{"town": "Avon", "address": "1 MAIN ST", "date_recorded": f"01/{i:02}/2010"} for i in range(1, 12)]))
    pairs = repeat_sale_pairs(staged, property_identity_components(staged)).collect()
    assert sorted((r.prior_src_seq, r.src_seq, r.days_between) for r in pairs) == [(i, i + 1, 1) for i in range(1, 11)]


def test_the_index_stores_no_sales_without_a_pair(spark):
    raw = _lone_sales(spark)
    staged = staged_sales(raw)
    pairs = lambda: repeat_sale_pairs(staged, property_identity_components(staged))
    assert _stored_bytes(spark, lambda: repeat_sales_price_index(spark, raw, staged, pairs())) < 20_000


def test_the_index_by_town_stores_no_sales_without_a_pair(spark):
    raw = _lone_sales(spark)
    staged = staged_sales(raw)
    pairs = lambda: repeat_sale_pairs(staged, property_identity_components(staged))
    assert _stored_bytes(spark, lambda: repeat_sales_price_index_by_town(raw, staged, pairs())) < 20_000
