"""Structured Streaming jobs over raw sales arriving as Parquet files.

Files dropped into a landing folder are read in arrival order. A run takes all
files that are new in one micro-batch, unless a number of files per batch is
given; results do not depend on it. Each job keeps its progress (and any aggregation state) in its
own checkpoint folder, so it can be stopped and restarted without losing or
repeating rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.plans.audits import CONTENT_COLUMNS
from parcelhouse.plans.staging import staged_sales
from parcelhouse.schemas import MONEY_SUM, PROPERTY_SALES, STAGED_SALES


def read_sales_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw sales files of ``landing`` as a stream, oldest file first, all new ones at once by default."""
    reader = spark.readStream.schema(PROPERTY_SALES).option("latestFirst", "false")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def run_staged_ingest(spark: SparkSession, landing: str, table: str, checkpoint: str) -> None:
    """Type and parse each arriving sale and append it to the staged sales table.

    The file sink commits each batch once through its metadata log, so a
    restart resumes from the checkpoint without duplicates.
    """
    q = (
        staged_sales(read_sales_stream(spark, landing))
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(table)
    )
    q.awaitTermination()


def read_staged_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(STAGED_SALES).parquet(table)


def run_daily_totals(spark: SparkSession, landing: str, table: str, checkpoint: str) -> None:
    """Keep running sales count and volume per town and sale date in streaming state.

    No watermark: a row years late still updates its own date. Each batch's
    updated totals are written to their own batch folder (rewritten if the
    batch is replayed); the current value of a key is its latest batch.
    """
    totals = (
        staged_sales(read_sales_stream(spark, landing))
        .groupBy("town", "sale_date")
        .agg(
            F.count(F.lit(1)).cast("long").alias("sales"),
            F.sum("sale_amount").cast(MONEY_SUM).alias("total_sales_volume"),
        )
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            os.path.join(table, f"batch_id={batch_id}")
        )

    q = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def current_daily_totals(spark: SparkSession, table: str) -> DataFrame:
    """The latest totals of each (town, sale_date) written by ``run_daily_totals``."""
    t = spark.read.option("basePath", table).parquet(os.path.join(table, "batch_id=*"))
    latest = t.groupBy("town", "sale_date").agg(F.max_by(F.struct("sales", "total_sales_volume"), "batch_id").alias("v"))
    return latest.select("town", "sale_date", "v.sales", "v.total_sales_volume")


def run_dedup(spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Pass on only the first arrival of each sale content.

    Seen content lives in the query's state store, keyed by the content
    columns themselves (grouping treats NULLs as equal and compares text
    exactly), so a batch reads and writes only the state of its own keys
    instead of rescanning earlier output. Each entry keeps the earliest copy
    of its content (``ingested_at``, then ``src_seq``) with the micro-batch
    time it came at, and the latest time the content was seen at; the batch
    time is fixed in the checkpoint's offset log, so a replayed batch sees the
    same value. Update mode emits only the keys a batch touched, and a row is
    written when its earliest copy came in that very batch. Files need not be
    ordered by ``ingested_at``: where an earlier copy comes in a later batch, it
    is written too, and ``read_dedup_table`` prefers it. Each batch rewrites only
    its own output folder, so replays and restarts neither lose nor repeat rows.

    The state grows with the number of distinct contents; on a cluster use
    the RocksDB state store provider
    (``spark.sql.streaming.stateStore.providerClass``) so it is kept on disk.
    """
    cols = [f.name for f in PROPERTY_SALES.fields]
    state = (
        read_sales_stream(spark, landing, files_per_batch)
        .withColumn("_seen_at", F.current_timestamp())
        .groupBy(*CONTENT_COLUMNS)
        .agg(
            F.min(F.struct("ingested_at", "src_seq", "_seen_at")).alias("first"),
            F.max("_seen_at").alias("last_seen"),
        )
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new = batch.filter(F.col("first._seen_at") == F.col("last_seen")).select(
            F.col("first.src_seq").alias("src_seq"),
            *CONTENT_COLUMNS,
            F.col("first.ingested_at").alias("ingested_at"),
        )
        new.select(*cols).withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            os.path.join(table, f"batch_id={batch_id}")
        )

    q = (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_dedup_table(spark: SparkSession, table: str) -> DataFrame:
    """The first arrival of each content written by ``run_dedup``."""
    t = spark.read.option("basePath", table).parquet(os.path.join(table, "batch_id=*"))
    first = t.groupBy(*CONTENT_COLUMNS).agg(F.min(F.struct("ingested_at", "src_seq")).alias("first"))
    return first.select("*", "first.*").select(*[f.name for f in PROPERTY_SALES.fields])
