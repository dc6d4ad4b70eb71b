"""Checks report injected duplicates, orphans and oversized values; a sound build reports none."""
from pyspark.sql import functions as F

from parcelhouse.operators import integrity as I
from parcelhouse.plans.reports import missing_key_audit
from parcelhouse.plans.warehouse import build_warehouse
from parcelhouse.sources.raw import RawTables


def test_clean_build_has_no_violations(spark, sf001):
    t = build_warehouse(RawTables(spark, sf001)).tables
    assert I.primary_key_violations(t).count() == 0
    assert I.foreign_key_violations(t).count() == 0
    assert I.blocking_domain_violations(t).count() == 0


def test_injected_problems_are_reported(spark, sf001):
    t = dict(build_warehouse(RawTables(spark, sf001)).tables)
    towns = t["dim_town"]
    t["dim_town"] = towns.unionByName(towns.limit(1)).unionByName(
        spark.createDataFrame([(None, "x" * 101)], "town_id bigint, town_name string"))
    sales = t["fact_real_estate_transaction"]
    t["fact_real_estate_transaction"] = sales.unionByName(
        sales.limit(1).withColumn("transaction_id", F.lit(10 ** 9).cast("long"))
        .withColumn("address_id", F.lit(10 ** 9).cast("long")))
    pk = {(r.table_name, r.key_value): r.occurrences for r in I.primary_key_violations(t).collect()}
    assert pk[("dim_town", "1")] == 2 and pk[("dim_town", None)] == 1
    fk = I.foreign_key_violations(t).collect()
    assert [(r.table_name, r.column_name, r.key_value) for r in fk] == [
        ("fact_real_estate_transaction", "address_id", 10 ** 9)]
    dom = {(r.table_name, r.column_name): r.violations for r in I.domain_violations(t).collect()}
    assert dom[("dim_town", "town_name")] == 1


def test_decimal_precision_rule(spark):
    df = spark.createDataFrame([("12345.123456",), ("1234.1234567",), ("1.5",), (None,)], "latitude string")
    got = I.domain_violations({"dim_address": df.withColumn("longitude", F.lit(None).cast("string"))
                                .withColumn("address", F.lit("a"))}).collect()
    assert [(r.column_name, r.violations) for r in got] == [("latitude", 2)]


def test_key_audit_counts_sales_whose_address_lookup_failed(spark, sf001):
    w = build_warehouse(RawTables(spark, sf001))
    sales = {r.address_id: r["count"] for r in w.sales.groupBy("address_id").count().collect()}
    broken = build_warehouse(RawTables(spark, sf001))
    broken._cache["address_keys"] = w.address_keys.filter("address_id != 1")
    assert missing_key_audit(broken).first().missing_addresses == sales.get(None, 0) + sales[1]
