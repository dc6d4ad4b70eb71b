"""CSV round trip, checked loads, refusal of repeated loads, and incremental append."""
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from parcelhouse.plans import storage as ST
from parcelhouse.plans.staging import staged_sales
from parcelhouse.plans.warehouse import build_warehouse, stage_all
from parcelhouse.schemas import WAREHOUSE
from parcelhouse.sources.csv import bind_by_header, read_csv_text, write_csv
from parcelhouse.sources.raw import RawTables
from tests.helpers import sales_rows


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_csv_round_trip_keeps_awkward_text(spark):
    out = tempfile.mkdtemp(prefix="csv-rt-")
    # Made-up addresses with padding, commas, quotes, a line break and Unicode.
    rows = [(1, ' 1 MAIN ST, "REAR" ', 3, None, None), (2, "Ünïcode 東京", None, None, None),
            (3, "line\nbreak", 1, None, None), (4, None, 2, None, None)]
    df = spark.createDataFrame(rows, WAREHOUSE["dim_address"])
    write_csv(df, os.path.join(out, "dim_address"))
    back = bind_by_header(read_csv_text(spark, os.path.join(out, "dim_address"), multiline=True), WAREHOUSE["dim_address"])
    assert _rows(back) == _rows(df)


def test_whole_numbers_are_read_and_fractions_refused(spark):
    def towns(key):
        text = spark.createDataFrame([(key, "Avon")], "town_id string, town_name string")
        return bind_by_header(text, WAREHOUSE["dim_town"]).collect()[0].town_id

    assert [towns("3"), towns("3.0"), towns(None)] == [3, 3, None]
    with pytest.raises(Exception, match="town_id is not a whole number: 3.7"):
        towns("3.7")


def test_export_load_and_refuse_repeat(spark, sf001):
    root = tempfile.mkdtemp(prefix="wh-")
    w = build_warehouse(RawTables(spark, sf001))
    exported = {r.table_name: r.rows_written for r in ST.export_csv(w.tables, os.path.join(root, "csv")).collect()}
    counts = {t: df.count() for t, df in w.tables.items()}
    assert exported == counts
    loaded = {r.table_name: r.total_rows for r in ST.load_csv(spark, os.path.join(root, "csv"), os.path.join(root, "wh")).collect()}
    assert loaded == counts
    stored = ST.read_warehouse(spark, os.path.join(root, "wh"))
    for t in ("dim_address", "fact_real_estate_transaction"):
        assert _rows(stored[t]) == _rows(w[t])
    try:
        ST.load_csv(spark, os.path.join(root, "csv"), os.path.join(root, "wh"))
        raise AssertionError("second load should be refused")
    except ValueError as exc:
        assert "refused" in str(exc)
    again = {t: df.count() for t, df in ST.read_warehouse(spark, os.path.join(root, "wh")).items()}
    assert again == counts


def test_incremental_append_equals_full_build(spark, sf001):
    root = tempfile.mkdtemp(prefix="wh-inc-")
    raw = RawTables(spark, sf001)
    cut = 1000
    staged = stage_all(raw)
    staged["sales"] = staged["sales"].filter(F.col("src_seq") <= cut)
    ST.write_warehouse(build_warehouse(raw, staged=staged), root)
    ST.append_sales(spark, root, raw.property_sales.filter(F.col("src_seq") > cut))
    stored = ST.read_warehouse(spark, root)
    full = build_warehouse(raw)
    for t in ("dim_town", "dim_property_type", "dim_address"):
        assert _rows(stored[t]) == _rows(full[t]), t

    # Date keys of appended sale dates follow the stored maximum, so the fact
    # is compared through the date each key stands for.
    def dated(fact, dates):
        return fact.join(dates.select("date_recorded_id", "full_date"), "date_recorded_id", "left").drop("date_recorded_id")
    assert _rows(dated(stored["fact_real_estate_transaction"], stored["dim_date"])) == \
        _rows(dated(full["fact_real_estate_transaction"], full["dim_date"]))
    assert stored["fact_real_estate_transaction"].count() == raw.property_sales.count()


def test_an_append_looks_up_stored_addresses_by_digest(spark, sf001, tmp_path, monkeypatch):
    at = {"town": "Avon", "date_recorded": "01/02/2020"}
    # The last two differ from the first by a missing point and by the sign of zero only.
    sales = sales_rows(spark, [at | {"address": "1 MAIN ST", "location": "POINT (0 41.5)"}, at | {"address": "1 MAIN ST"},
                               at | {"address": "1 MAIN ST", "location": "POINT (-0 41.5)"}])
    staged = stage_all(RawTables(spark, sf001)) | {"sales": staged_sales(sales.filter("src_seq = 1"))}
    ST.write_warehouse(build_warehouse(RawTables(spark, sf001), staged=staged), str(tmp_path / "w"))
    plans, materialize = [], ST.materialize
    monkeypatch.setattr(ST, "materialize", lambda df: plans.append(df._jdf.queryExecution().toString()) or materialize(df))
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ST.append_sales(spark, str(tmp_path / "w"), sales.filter("src_seq > 1"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    stored = ST.read_warehouse(spark, str(tmp_path / "w"))["fact_real_estate_transaction"]
    assert [r.address_id for r in stored.orderBy("transaction_id").collect()] == [1, 2, 1]
    assert any("Join [place" in plan for plan in plans)
