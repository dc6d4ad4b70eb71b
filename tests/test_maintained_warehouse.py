"""A stored warehouse follows a republished sales source, and its rollup follows appended sales."""
import os

import pytest
from pyspark.sql import functions as F

from parcelhouse.plans.measures import enriched_sales
from parcelhouse.plans.republication import _digested, align_sales
from parcelhouse.plans.rollup import MEASURES, refresh_rollup
from parcelhouse.plans.staging import staged_sales
from parcelhouse.plans.storage import append_sales, read_warehouse, write_warehouse
from parcelhouse.plans.stored import StoredWarehouse
from parcelhouse.plans.warehouse import SALES, build_warehouse, described_sales
from parcelhouse.sources.raw import RawTables
from tests.helpers import sales_rows


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def _stored(spark, folder, root, change):
    raw, before = RawTables(spark, folder), RawTables(spark, folder)
    before.property_sales = change(raw.property_sales)
    write_warehouse(build_warehouse(before), root)
    return raw


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_a_republication_replaces_only_what_changed(spark, tables, tmp_path):
    root = str(tmp_path / "w")
    raw = _stored(spark, os.path.join(os.environ["TEST_DATA_DIR"], tables), root, lambda sales: sales.filter("src_seq % 10 <> 0").withColumn(
        "assessed_value", F.expr("IF(src_seq % 7 = 0, NULL, assessed_value)")))
    old = {r.transaction_id: r for r in read_warehouse(spark, root)[SALES].collect()}
    summary = align_sales(spark, root, raw.property_sales).collect()

    full = enriched_sales(build_warehouse(raw)).drop("transaction_id")
    assert _rows(enriched_sales(StoredWarehouse(spark, root)).drop("transaction_id")) == _rows(full)
    new = {r.transaction_id: r for r in read_warehouse(spark, root)[SALES].collect()}
    kept = old.keys() & new.keys()
    assert all(old[k] == new[k] for k in kept) and min(new.keys() - kept) > max(old)
    assert sum(r.kept for r in summary) == len(kept) and sum(r.removed for r in summary) == len(old) - len(kept) > 0
    assert {r.year: r.kept + r.added for r in summary} == {r.year: r["count"] for r in full.groupBy("year").count().collect()}

    assert all(r.removed == r.added == 0 for r in align_sales(spark, root, raw.property_sales).collect())
    assert {r.transaction_id for r in read_warehouse(spark, root)[SALES].collect()} == set(new)


def test_of_repeated_sales_only_the_surplus_goes(spark, sf001, tmp_path):
    sale = {"town": "Avon", "address": "1 MAIN ST", "date_recorded": "01/02/2020", "serial_number": 5}
    sales = sales_rows(spark, [sale] * 5 + [sale | {"address": "2 MAIN ST"}])
    root = str(tmp_path / "w")
    _stored(spark, sf001, root, lambda _: sales)
    assert [tuple(r) for r in align_sales(spark, root, sales.filter("src_seq < 3")).collect()] == [(2020, 2, 4, 0)]
    assert sorted(r.transaction_id for r in read_warehouse(spark, root)[SALES].collect()) == [0, 1]
    # Keys of removed sales are not given again.
    assert [tuple(r) for r in align_sales(spark, root, sales).collect()] == [(2020, 2, 0, 4)]
    assert sorted(r.transaction_id for r in read_warehouse(spark, root)[SALES].collect()) == [0, 1, 6, 7, 8, 9]


def test_a_refresh_writes_only_months_with_appended_sales(spark, sf001, tmp_path):
    root, rollup = str(tmp_path / "w"), str(tmp_path / "rollup")
    late = F.col("src_seq") % 97 == 0
    raw = _stored(spark, sf001, root, lambda sales: sales.filter(~late))
    first = refresh_rollup(spark, root, rollup, first=True)
    assert first.filter("NOT refreshed").isEmpty()
    assert refresh_rollup(spark, root, rollup).filter("refreshed").isEmpty()

    append_sales(spark, root, raw.property_sales.filter(late))
    result = refresh_rollup(spark, root, rollup)
    afresh = refresh_rollup(spark, root, str(tmp_path / "afresh"), first=True)
    assert _rows(result.drop("refreshed")) == _rows(afresh.drop("refreshed"))
    before = build_warehouse(raw)
    months = enriched_sales(before).filter("transaction_id % 97 = 96").select("year", "month").distinct()  # src_seq starts at 1
    assert _rows(result.filter("refreshed").select("year", "month").distinct()) == _rows(months)
    assert not result.filter("NOT refreshed").isEmpty()
    assert result.columns == ["year", "month", "town_name", "type", *MEASURES, "refreshed"]
    assert result.agg(F.sum("total_transactions")).first()[0] == raw.property_sales.count()


def test_contents_are_compared_by_short_digests(spark):
    sales = described_sales(staged_sales(sales_rows(spark, [{"town": "Avon", "address": a, "serial_number": 5} for a in ("1 MAIN ST", "1 MAIN ST", None)])))
    a, b, other = (bytes(r.content) for r in _digested(sales, "src_seq").orderBy("src_seq").collect())
    assert a == b != other and len(a) == len(other) == 16
