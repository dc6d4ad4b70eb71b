"""Sketch-based queries stay within their stated error; geocode distances match brute force."""
import math
from decimal import Decimal

from pyspark.sql import functions as F

from parcelhouse.plans.analytics import (
    EARTH_RADIUS_KM, address_geocode_conflicts, approx_distinct_addresses_by_town,
    approx_price_quantiles_by_town_year,
)
from parcelhouse.plans.measures import enriched_sales
from parcelhouse.plans.staging import staged_sales
from parcelhouse.plans.warehouse import build_warehouse
from parcelhouse.sources.raw import RawTables
from tests.helpers import sales_rows


def test_distinct_estimates_within_error(spark, sf01):
    staged = staged_sales(RawTables(spark, sf01).property_sales)
    exact = {r.town: r.n for r in staged.filter("town IS NOT NULL AND address IS NOT NULL")
             .groupBy("town").agg(F.count_distinct("address").alias("n")).collect()}
    for r in approx_distinct_addresses_by_town(staged).collect():
        n = exact[r.town]
        if n < 100:
            assert r.estimated_addresses == n
        else:
            assert abs(r.estimated_addresses - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, sf01):
    w = build_warehouse(RawTables(spark, sf01))
    e = enriched_sales(w).filter("town_name IS NOT NULL AND year IS NOT NULL AND sales_amount IS NOT NULL")
    groups = {}
    for r in e.select("town_name", "year", "sales_amount").collect():
        groups.setdefault((r.town_name, r.year), []).append(r.sales_amount)
    for r in approx_price_quantiles_by_town_year(w).collect():
        vals = sorted(groups[(r.town_name, r.year)])
        n = len(vals)
        assert r.sales == n and r.p25 <= r.p50 <= r.p75
        for p, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            target = p * (n - 1)
            tol = max(1.0, 0.01 * n)
            ranks = [i for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(i - target) for i in ranks) <= tol


def _hav(a, b):
    lon1, lat1, lon2, lat2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))


def test_geocode_conflicts_brute_force(spark):
    # Made-up addresses: one with three points across case/padding variants, one with a single point.
    rows = [
        {"town": "Avon", "address": "1 MAIN ST", "location": "POINT (-72.80 41.70)"},
        {"town": "AVON ", "address": " 1 main st", "location": "POINT (-72.81 41.71)"},
        {"town": "Avon", "address": "1 Main St", "location": "POINT (-72.90 41.60)"},
        {"town": "Avon", "address": "1 MAIN ST", "location": "POINT (-72.80 41.70)"},
        {"town": "Avon", "address": "2 OAK", "location": "POINT (-72.80 41.70)"},
        {"town": "Avon", "address": "2 OAK", "location": None},
    ]
    out = address_geocode_conflicts(staged_sales(sales_rows(spark, rows))).collect()
    assert len(out) == 1
    r = out[0]
    pts = [(-72.80, 41.70), (-72.81, 41.71), (-72.90, 41.60)]
    want = max(_hav(a, b) for a in pts for b in pts)
    assert (r.clean_town, r.clean_address, r.points, r.rows) == ("Avon", "1 MAIN ST", 3, 4)
    assert math.isclose(r.max_distance_km, want, rel_tol=1e-9)
