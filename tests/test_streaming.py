"""Streaming jobs over a landing folder equal their batch counterparts, across restarts."""
import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from parcelhouse.plans.audits import CONTENT_COLUMNS
from parcelhouse.plans.staging import staged_sales
from parcelhouse.sources.raw import RawTables
from parcelhouse.streaming import sales_stream as SS
from tests.helpers import sales_rows


def _land(spark, raw, landing, slots, only=None):
    ranked = raw.withColumn("_slot", F.ntile(slots).over(Window.orderBy("ingested_at", "src_seq")))
    for s in (only or range(1, slots + 1)):
        ranked.filter(F.col("_slot") == s).drop("_slot").coalesce(1).write.mode("append").parquet(landing)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_ingest_and_totals_survive_restart(spark, sf001):
    root = tempfile.mkdtemp(prefix="stream-")
    raw = RawTables(spark, sf001).property_sales
    landing = os.path.join(root, "landing")
    _land(spark, raw, landing, 6, only=[1, 2, 3])
    SS.run_staged_ingest(spark, landing, os.path.join(root, "t"), os.path.join(root, "c"))
    SS.run_daily_totals(spark, landing, os.path.join(root, "d"), os.path.join(root, "dc"))
    _land(spark, raw, landing, 6, only=[4, 5, 6])
    # A restart over the same checkpoints picks up only the new files.
    SS.run_staged_ingest(spark, landing, os.path.join(root, "t"), os.path.join(root, "c"))
    SS.run_daily_totals(spark, landing, os.path.join(root, "d"), os.path.join(root, "dc"))
    assert _rows(SS.read_staged_table(spark, os.path.join(root, "t"))) == _rows(staged_sales(raw))
    batch = staged_sales(raw).groupBy("town", "sale_date").agg(
        F.count(F.lit(1)).cast("long").alias("sales"), F.sum("sale_amount").cast("decimal(25,2)").alias("v"))
    assert _rows(SS.current_daily_totals(spark, os.path.join(root, "d"))) == _rows(batch)


def test_dedup_keeps_first_arrival(spark, sf001):
    root = tempfile.mkdtemp(prefix="dedup-")
    raw = RawTables(spark, sf001).property_sales
    landing = os.path.join(root, "landing")
    _land(spark, raw, landing, 5, only=[1, 2])
    SS.run_dedup(spark, landing, os.path.join(root, "t"), os.path.join(root, "c"))
    _land(spark, raw, landing, 5, only=[3, 4, 5])
    SS.run_dedup(spark, landing, os.path.join(root, "t"), os.path.join(root, "c"))
    first = Window.partitionBy(*CONTENT_COLUMNS).orderBy("ingested_at", "src_seq")
    want = raw.withColumn("_r", F.row_number().over(first)).filter("_r = 1").drop("_r")
    assert _rows(SS.read_dedup_table(spark, os.path.join(root, "t"))) == _rows(want)


@pytest.mark.parametrize("limit", [{}, {"files_per_batch": 40}])
def test_dedup_keeps_first_arrival_whatever_the_order_of_files(spark, limit):
    root = tempfile.mkdtemp(prefix="dedup-files-")
    # One file a row: a later delivery in the first file, the earliest one in the last.
    rows = [{"serial_number": 7, "ingested_at": dt.datetime(2021, 6, 2)}, *({} for _ in range(110)),
            {"serial_number": 7, "ingested_at": dt.datetime(2020, 6, 1)}]
    raw = sales_rows(spark, rows)
    landing = os.path.join(root, "landing")
    raw.coalesce(1).write.option("maxRecordsPerFile", 1).parquet(landing)
    assert len([f for f in os.listdir(landing) if f.endswith(".parquet")]) == len(rows)
    SS.run_dedup(spark, landing, os.path.join(root, "t"), os.path.join(root, "c"), **limit)
    assert _rows(SS.read_dedup_table(spark, os.path.join(root, "t"))) == _rows(raw.filter("src_seq > 1"))
