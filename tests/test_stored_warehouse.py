"""Reports and measures over stored tables, free requests, indicator releases and appends after a CSV load."""
import os

import pytest
from pyspark.sql import functions as F

from parcelhouse.plans import storage
from parcelhouse.plans.release import append_indicators
from parcelhouse.plans.requests import metric_request
from parcelhouse.plans.staging import staged_sales
from parcelhouse.plans.stored import REPORTS, StoredWarehouse, deliver_reports
from parcelhouse.plans.warehouse import build_warehouse, stage_all
from parcelhouse.sources.csv import write_csv
from parcelhouse.sources.raw import RawCsvTables, RawTables
from tests.helpers import sales_rows

EVERY = ["total_transactions", "total_sales_volume", "average_sale_price", "total_assessed_value", "average_assessed_value", "average_unemployed_count",
         "unemployment_rate_percentage", "average_lower_bound", "average_upper_bound", "total_census_units", "sum_total_assisted_units", "average_affordable_rate"]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


@pytest.fixture(scope="module")
def built(spark, sf001):
    return build_warehouse(RawTables(spark, sf001))


@pytest.fixture(scope="module")
def root(built, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("stored") / "warehouse")
    storage.write_warehouse(built, folder)
    return folder


def test_reports_over_stored_tables_equal_those_from_raw_ones(spark, built, root, tmp_path):
    stored = StoredWarehouse(spark, root)
    for name, report in REPORTS.items():
        assert report(stored).collect() == report(built).collect(), name
    values = deliver_reports(spark, root, str(tmp_path / "reports"))
    assert values.groupBy("report", "position", "measure").count().filter("count > 1").isEmpty()
    newest = built["dim_date"].join(built.sales, "date_recorded_id").agg(F.max("year")).first()[0]
    first = values.filter("report = 'yearly_sales' AND position = 1").collect()
    assert {r["item"] for r in first} == {str(newest)} and {r.measure for r in first} == {"total_transactions", "avg_sale_price", "total_sales_volume"}
    assert {r["item"] for r in values.filter("report = 'missing_key_audit'").collect()} == {None}
    assert sorted(os.listdir(tmp_path / "reports")) == sorted(REPORTS)


def test_reports_show_appended_sales(spark, sf001, tmp_path):
    raw = RawTables(spark, sf001)
    staged = stage_all(raw)
    staged["sales"] = staged["sales"].filter("src_seq <= 1000")
    storage.write_warehouse(build_warehouse(raw, staged=staged), str(tmp_path / "w"))
    storage.append_sales(spark, str(tmp_path / "w"), raw.property_sales.filter("src_seq > 1000"))
    assert REPORTS["yearly_sales"](StoredWarehouse(spark, str(tmp_path / "w"))).collect() == REPORTS["yearly_sales"](build_warehouse(raw)).collect()


def test_a_measure_alone_equals_the_same_beside_others(spark, root):
    w = StoredWarehouse(spark, root)
    for by in (["year"], []):
        together = metric_request(w, EVERY, by=by)
        assert together.columns == [*by, *EVERY]
        for measure in ("total_transactions", "average_upper_bound", "average_affordable_rate"):
            alone = {tuple(r)[:-1]: r[measure] for r in metric_request(w, [measure], by=by).collect()}
            for row in together.collect():
                assert row[measure] == alone.get(tuple(row)[: len(by)], 0 if measure == "total_transactions" else None)


def test_filters_restrict_only_the_facts_that_have_the_attribute(spark, built):
    measures = ["total_transactions", "average_unemployed_count"]
    free = metric_request(built, measures).first()
    condos = metric_request(built, measures, where={"type": ["Condo", None]}).first()
    assert 0 < condos.total_transactions < free.total_transactions
    assert condos.average_unemployed_count == free.average_unemployed_count
    none = metric_request(built, [*measures, "average_sale_price"], where={"type": [None], "year": [1900]}).first()
    assert tuple(none) == (0, None, None)
    towns = metric_request(built, ["average_affordable_rate", "total_transactions"], by=["town_name", "year"], where={"year": [2020]}).collect()
    assert towns and {r.year for r in towns} == {2020}


@pytest.mark.parametrize("request_", [
    {"measures": ["average_lower_bound"], "by": ["town_name"]},
    {"measures": ["total_transactions", "total_census_units"], "by": ["type"]},
    {"measures": ["no_such_measure"]},
    {"measures": []},
    {"measures": ["total_transactions"], "where": {"colour": ["red"]}},
])
def test_requests_that_cannot_be_answered_fail(built, request_):
    with pytest.raises(ValueError):
        metric_request(built, **request_)


def _split(spark, sf001, tmp_path, change=None):
    """A warehouse with the indicators before 2020, and the rest as CSV."""
    raw, before = RawTables(spark, sf001), RawTables(spark, sf001)
    years = {"unemployment_counts": F.substring("observation_date", 1, 4).cast("int"), "household_debt_bounds": F.col("year"), "affordable_housing_units": F.col("year")}
    for table, year in years.items():
        setattr(before, table, raw.table(table).filter(year < 2020))
        rows = raw.table(table).filter(year >= 2020)
        write_csv((change or (lambda t, df: df))(table, rows.select(*reversed(rows.columns))), str(tmp_path / "release" / table))
    storage.write_warehouse(build_warehouse(before), str(tmp_path / "w"))
    return raw, str(tmp_path / "w"), RawCsvTables(spark, str(tmp_path / "release"))


def test_an_indicator_release_completes_the_warehouse(spark, sf001, tmp_path):
    raw, root, release = _split(spark, sf001, tmp_path)
    old = storage.read_warehouse(spark, root)["fact_household_debt"].collect()
    summary = {r.table_name: r for r in append_indicators(spark, root, release).collect()}
    stored, full = storage.read_warehouse(spark, root), build_warehouse(raw)
    assert set(old) <= set(stored["fact_household_debt"].collect())
    for table, row in summary.items():
        assert row.rows_added > 0 and row.rows_before + row.rows_added == row.last_key == stored[table].count() == full[table].count()
    for table in list(summary)[1:]:
        key = storage.PRIMARY_KEYS[table]
        a, b = (w[table].join(w["dim_date"].select("date_recorded_id", "full_date"), "date_recorded_id", "left").drop("date_recorded_id", key) for w in (stored, full))
        assert _rows(a) == _rows(b), table


def test_a_release_with_a_bad_date_changes_nothing(spark, sf001, tmp_path):
    def damage(table, df):  # made up for the test
        return df.withColumn("observation_date", F.lit("2020-13-45")) if table == "unemployment_counts" else df

    _, root, release = _split(spark, sf001, tmp_path, damage)
    counts = {t: df.count() for t, df in storage.read_warehouse(spark, root).items()}
    with pytest.raises(Exception, match="unparseable observation_date"):
        append_indicators(spark, root, release)
    assert {t: df.count() for t, df in storage.read_warehouse(spark, root).items()} == counts


def test_an_append_after_a_csv_load_neither_loses_nor_doubles_sales(spark, sf001, tmp_path):
    def at(longitude):
        return {"town": "Avon", "address": "1 MAIN ST", "location": f"POINT ({longitude} 41.5)", "date_recorded": "01/02/2020"}

    # The first two points agree to six places, so their export reads alike.
    sales = sales_rows(spark, [at("-72.12345611"), at("-72.12345612"), at("-72.123456"), at("-72.5")])
    staged = stage_all(RawTables(spark, sf001)) | {"sales": staged_sales(sales.filter("src_seq <= 2"))}
    storage.export_csv(build_warehouse(RawTables(spark, sf001), staged=staged).tables, str(tmp_path / "csv"))
    storage.load_csv(spark, str(tmp_path / "csv"), str(tmp_path / "w"))
    totals = {r.table_name: r.total_rows for r in storage.append_sales(spark, str(tmp_path / "w"), sales.filter("src_seq > 2")).collect()}
    assert totals["fact_real_estate_transaction"] == 4 and totals["dim_address"] == 3
