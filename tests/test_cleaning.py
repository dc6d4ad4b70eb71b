"""Scalar cleaning on hand-made values, including odd and malformed ones."""
import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from parcelhouse.functions import cleaning as C
from parcelhouse.plans.staging import staged_debt, staged_sales
from parcelhouse.schemas import HOUSEHOLD_DEBT_BOUNDS, PROPERTY_SALES


def _sales(spark, rows):
    base = dict.fromkeys(PROPERTY_SALES.fieldNames())
    full = []
    for i, r in enumerate(rows):
        d = dict(base, src_seq=i + 1, serial_number=1, list_year=2020,
                 ingested_at=dt.datetime(2021, 1, 1))
        d.update(r)
        full.append(tuple(d[k] for k in PROPERTY_SALES.fieldNames()))
    return spark.createDataFrame(full, PROPERTY_SALES)


def test_sale_dates_and_tokens(spark):
    texts = ["01/15/2005", "1/5/2005", "2012-06-07", "2019-02-30", "00/00/0000", "unknown", " 1/5/2005",
             "2012-6-7", "", "NA", None]
    out = staged_sales(_sales(spark, [{"date_recorded": t, "town": t} for t in texts])).orderBy("src_seq").collect()
    assert [r.sale_date for r in out] == [
        dt.date(2005, 1, 15), dt.date(2005, 1, 5), dt.date(2012, 6, 7), None, None, None, None, None, None, None, None]
    # Tokens become NULL; other text, spaces included, is kept.
    assert [r.town for r in out][-3:] == [None, None, None]
    assert out[6].town == " 1/5/2005"


def test_point_parsing(spark):
    locs = ["POINT (-72.68 41.76)", "POINT EMPTY", "POINT (-72.31.5 41.2)", "(41.2, -72.3)",
            "POINT (-73.3 41.4) approx", None]
    out = staged_sales(_sales(spark, [{"location": x} for x in locs])).orderBy("src_seq").collect()
    assert [(r.longitude, r.latitude) for r in out] == [
        (-72.68, 41.76), (None, None), (None, 41.2), (None, None), (-73.3, 41.4), (None, None)]


def test_ratio_rounds_decimal_text_half_up(spark):
    out = staged_sales(_sales(spark, [{"sales_ratio": x} for x in (0.79995, 0.67885, float("nan"), None)])) \
        .orderBy("src_seq").collect()
    assert [r.sales_ratio for r in out] == [Decimal("0.8000"), Decimal("0.6789"), None, None]


def test_market_category_bounds(spark):
    df = spark.createDataFrame([(Decimal(x) if x else None,) for x in ("0.7999", "0.8000", "1.2000", "1.2001", None)],
                               "r decimal(15,4)")
    got = [r[0] for r in df.select(C.market_value_category("r")).collect()]
    assert got == ["Undervalued", "Market Value", "Market Value", "Overvalued", "Overvalued"]


def test_half_even_share(spark):
    df = spark.createDataFrame([(1.015,), (0.125,), (3.125,)], "x double")
    assert [r[0] for r in df.select(C.round_half_even_double("x", 2)).collect()] == [1.01, 0.12, 3.12]


def test_state_code_padding(spark):
    rows = [(2020, 1, "9", 1.5, 1.6), (2020, 3, "09", 1.6, None), (2020, 1, "009", 0.9, 1.1),
            (2021, 5, "9", 1.4, 1.5), (2020, 2, "36", 1.0, 1.0)]
    out = staged_debt(spark.createDataFrame(rows, HOUSEHOLD_DEBT_BOUNDS)).orderBy("year", "qtr").collect()
    assert [(r.year, r.qtr, r.quarter_start) for r in out] == [
        (2020, 1, dt.date(2020, 1, 1)), (2020, 3, dt.date(2020, 7, 1)), (2021, 5, None)]


def test_clean_town(spark):
    df = spark.createDataFrame([("  new   HAVEN ",), ("avon",), ("Avon",), (None,)], "t string")
    assert [r[0] for r in df.select(C.clean_town("t")).collect()] == ["New Haven", "Avon", "Avon", None]
