"""Comparable sales, ratio studies, map tiles and the town-year regression on worked and generated rows."""
import math
import os
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelhouse.plans import market, panel
from parcelhouse.plans.staging import staged_sales
from parcelhouse.sources.raw import RawTables
from tests.helpers import sales_rows


def _home(date, price, point="-72.105 41.505", **more):
    return {"town": "Avon", "address": "1 MAIN ST", "property_type": "Condo", "date_recorded": date, "sale_amount": Decimal(price),
            "assessed_value": Decimal(price // 2), "location": f"POINT ({point})", **more}


def test_comparables_are_nearby_sales_of_the_past_year(spark):
    rows = [
        _home("01/01/2020", 100_000),
        _home("01/01/2020", 100_000),  # delivered again
        _home("06/01/2020", 400_000, "-72.095 41.515"),  # a neighbouring cell
        _home("06/02/2020", 900_000, "-72.085 41.505"),  # two cells away
        _home("06/02/2020", 900_000, property_type="Apartments"),
        _home("06/02/2020", 900_000, non_use_code="14 - Foreclosure"),
        _home("12/31/2020", 300_000),  # 365 days after the first
        _home("01/01/2021", 500_000),  # 366 days after it
        _home("01/01/2021", 1_999),
    ]
    for i in (0, 1):
        rows[i].update(serial_number=1)
    found = {r.src_seq: (r.comparables, r.typical_price, r.price_ratio) for r in market.comparable_sales(sales_rows(spark, rows)).collect()}
    assert set(found) == {1, 3, 4, 5, 7, 8}
    assert found[1] == (0, None, None) and found[5] == (0, None, None)
    assert found[3][0] == 1 and found[4][0] == 1  # the one in between is next to both
    assert found[7][0] == 2 and math.isclose(found[7][1], 200_000) and math.isclose(found[7][2], 1.5)
    assert found[8][0] == 2 and math.isclose(found[8][1], math.sqrt(400_000 * 300_000))


def test_no_sales_have_no_comparables_ratios_or_tiles(spark):
    none = sales_rows(spark, [_home("01/01/2020", 1)])
    assert market.comparable_sales(none).count() == 0
    assert market.assessment_ratio_study(none).count() == 0
    assert market.sales_map_tiles(staged_sales(none.filter("src_seq < 0"))).count() == 0


def test_ratio_study_on_worked_values(spark):
    ratios = {2019: [0.5], 2020: [0.4, 0.5, 0.7, 0.8]}
    rows = [_home("01/01/2020", 100_000, assessed_value=Decimal(round(100_000 * r)), list_year=year, town=town)
            for year, held in ratios.items() for r, town in zip(held, ["Avon", "AVON ", " avon", "Avon"])]
    found = {r.list_year: r for r in market.assessment_ratio_study(sales_rows(spark, rows)).collect()}
    assert [r.clean_town for r in found.values()] == ["Avon", "Avon"]
    assert (found[2019].prior_ratio, found[2019].cod, found[2019].prd) == (None, 0, 1)
    assert found[2020].sales == 4 and math.isclose(found[2020].median_ratio, 0.6) and math.isclose(found[2020].prior_ratio, 0.5)
    assert math.isclose(found[2020].cod, 100 * 0.15 / 0.6) and math.isclose(found[2020].prd, 1)


def test_doubled_assessments_leave_uniformity_and_bias(spark, sf001):
    raw = RawTables(spark, sf001).property_sales
    once, twice = (
        {(r.clean_town, r.list_year): r for r in market.assessment_ratio_study(raw.withColumn("assessed_value", F.col("assessed_value") * by)).collect()}
        for by in (1, 2)
    )
    assert once and set(once) == set(twice)
    for key, row in once.items():
        assert math.isclose(twice[key].median_ratio, 2 * row.median_ratio)
        assert math.isclose(twice[key].cod, row.cod, abs_tol=1e-9) and math.isclose(twice[key].prd, row.prd)


def test_tiles_add_up_at_every_zoom(spark, sf001):
    tiles = {(r.zoom, r.tile_x, r.tile_y): r for r in market.sales_map_tiles(staged_sales(RawTables(spark, sf001).property_sales), range(3, 9)).collect()}
    sums = {}
    for (zoom, x, y), r in tiles.items():
        if zoom > 3:
            count, volume = sums.get((zoom - 1, x // 2, y // 2), (0, 0))
            sums[zoom - 1, x // 2, y // 2] = count + r.total_transactions, volume + (r.total_sales_volume or 0)
    assert sums == {k: (r.total_transactions, r.total_sales_volume or 0) for k, r in tiles.items() if k[0] < 8}
    # Hartford lies on tile 76/95 at zoom 8.
    hartford = market.sales_map_tiles(staged_sales(sales_rows(spark, [_home("01/01/2020", 10, "-72.6851 41.7637")])), [8]).collect()
    assert [(r.tile_x, r.tile_y) for r in hartford] == [(76, 95)]


def _plain_fit(rows, outcome):
    towns = sorted({r.town for r in rows})
    design = np.array([[r[f] for f in panel.FACTORS] + [float(r.town == t) for t in towns] for r in rows])
    design[:, 3] -= 2010
    y = np.array([r[outcome] for r in rows])
    slopes, _, rank, _ = np.linalg.lstsq(design, y, rcond=None)
    variance = ((y - design @ slopes) ** 2).sum() / (len(y) - rank)
    return slopes[:4], np.sqrt(variance * np.diag(np.linalg.inv(design.T @ design))[:4])


def test_regression_equals_plain_least_squares(spark):
    table = panel.town_year_panel(RawTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")))
    rows = [r for r in table.collect() if None not in [r[f] for f in panel.FACTORS]]
    found = panel.macro_impact_model(spark, table).collect()
    for outcome in panel.OUTCOMES:
        slopes, errors = _plain_fit(rows, outcome)
        fitted = {r.factor: r for r in found if r.outcome == outcome}
        for factor, slope, error in zip(panel.FACTORS, slopes, errors):
            assert fitted[factor].observations == len(rows)
            assert fitted[factor].coefficient == pytest.approx(slope, rel=1e-6) and fitted[factor].standard_error == pytest.approx(error, rel=1e-6)


def test_coefficients_that_the_data_leave_open_are_null(spark):
    schema = "town string, year int, volume double, price double, unemployment double, debt double, affordable double, trend double"
    # Unemployment never changes, debt follows the trend, and only the affordable share moves by itself.
    rows = [(t, y, 1.0 + y, 2.0 * a + k, 5.0, 2.0 * y, a, float(y)) for k, t in enumerate("ab") for y, a in enumerate([1.0, 4.0, 2.0, 8.0])]
    found = {(r.outcome, r.factor): r for r in panel.macro_impact_model(spark, spark.createDataFrame(rows, schema)).collect()}
    assert [found["price", f].coefficient is None for f in panel.FACTORS] == [True, True, False, True]
    assert found["price", "affordable"].coefficient == pytest.approx(2) and found["price", "affordable"].standard_error == pytest.approx(0, abs=1e-6)
    nothing = panel.macro_impact_model(spark, spark.createDataFrame([], schema)).collect()
    assert len(nothing) == 8 and {(r.coefficient, r.standard_error, r.observations) for r in nothing} == {(None, None, 0)}
