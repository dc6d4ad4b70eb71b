"""Dense keys are exact global ranks whatever the partitioning."""
from pyspark.sql import functions as F

from parcelhouse.operators.keys import dense_rank_large
from parcelhouse.plans.warehouse import build_warehouse
from parcelhouse.sources.raw import RawTables


def test_dense_rank_large_matches_sorted_positions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5003).alias("seq"))
    for parts in (1, 3, 17):
        ranked = dense_rank_large(df.repartition(parts), ["seq"], "k", start=0, ranges=9)
        got = sorted((r.seq, r.k) for r in ranked.collect())
        assert [k for _, k in got] == list(range(5000))


def test_dense_rank_large_ties_in_lead_column(spark):
    rows = [(i // 3, i % 3) for i in range(300)]
    df = spark.createDataFrame(rows, "a long, b long")
    ranked = dense_rank_large(df, ["a", "b"], "k", start=1, ranges=7)
    got = sorted((r.a, r.b, r.k) for r in ranked.collect())
    assert [k for *_, k in got] == list(range(1, 301))


def test_a_warehouse_reads_the_sales_without_storing_a_copy(spark, sf001, capsys):
    build_warehouse(RawTables(spark, sf001), match="text").staged_sales.explain()
    assert "FileScan parquet" in capsys.readouterr().out


def test_sales_are_not_shuffled_to_look_up_towns_types_and_dates(spark, sf001, capsys):
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        build_warehouse(RawTables(spark, sf001)).sales.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    plan = capsys.readouterr().out
    assert "hashpartitioning(place" in plan
    assert not any(f"hashpartitioning({column}#" in plan for column in ("town", "property_type", "sale_date", "address"))
