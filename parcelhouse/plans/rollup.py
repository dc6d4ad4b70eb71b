"""A stored monthly rollup of the sales measures, kept current as sales are appended.

The rollup is partitioned by the last transaction that it covers, then by year and month. A refresh adds
new versions of the months that changed and touches no other file; readers take each month's newest version. So
dashboards can read while a refresh runs, and one that stops half-way is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.plans.storage import read_warehouse
from parcelhouse.plans.warehouse import SALES, looked_up
from parcelhouse.schemas import MONEY_SUM

MEASURES = ("total_transactions", "total_sales_volume", "priced_sales", "total_assessed_value", "assessed_sales")
ROLLUP = f"""town_name string, type string, total_transactions long, total_sales_volume {MONEY_SUM.simpleString()}, priced_sales long,
    total_assessed_value {MONEY_SUM.simpleString()}, assessed_sales long, through long, year int, month int"""


def _of_months(rows: DataFrame, months: DataFrame, *same: str) -> DataFrame:
    """The rows whose year and month, and the columns ``same``, occur in ``months``; NULLs equal."""
    renamed = months.select(*(F.col(c).alias(f"wanted_{c}") for c in ("year", "month", *same)))
    match = F.lit(True)
    for c in ("year", "month", *same):
        match = match & F.col(c).eqNullSafe(F.col(f"wanted_{c}"))
    return rows.join(renamed, match, "left_semi")


def _all_versions(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(ROLLUP).parquet(folder)


def read_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per year, month, town and property type found in the sales, with ``through``, the version of its month."""
    versions = _all_versions(spark, folder)
    newest = versions.groupBy("year", "month").agg(F.max("through").alias("through"))
    return _of_months(versions, newest, "through").select("year", "month", "town_name", "type", *MEASURES, "through")


def refresh_rollup(spark: SparkSession, root: str, folder: str, first: bool = False) -> DataFrame:
    """Brings the rollup in ``folder`` up to date with the warehouse at ``root`` and returns it.

    ``refreshed`` marks the months that were written: those with sales appended since the last refresh, however old their
    date; undated sales count as one more month. ``first`` writes all months into a new folder. Only appended sales
    are noticed: once sales were removed from the warehouse, start a new rollup.
    """
    stored = read_warehouse(spark, root)
    dated = stored[SALES].join(stored["dim_date"].select("date_recorded_id", "year", "month"), "date_recorded_id", "left")
    covered = -1 if first else _all_versions(spark, folder).agg(F.coalesce(F.max("through"), F.lit(-1))).first()[0]
    last = stored[SALES].agg(F.coalesce(F.max("transaction_id"), F.lit(-1))).first()[0]
    if first or last > covered:
        touched = dated if first else _of_months(dated, dated.filter(F.col("transaction_id") > covered).select("year", "month").distinct())
        rolled = looked_up(stored | {SALES: touched}, SALES, ["town_name", "type"]).groupBy("year", "month", "town_name", "type").agg(
            F.count(F.lit(1)).alias("total_transactions"),
            F.sum("sales_amount").cast(MONEY_SUM).alias("total_sales_volume"),
            F.count("sales_amount").alias("priced_sales"),
            F.sum("assessed_value").cast(MONEY_SUM).alias("total_assessed_value"),
            F.count("assessed_value").alias("assessed_sales"),
        )
        # One file a month, which holds no more rows than there are towns and types.
        by_month = rolled.withColumn("through", F.lit(last)).repartition("year", "month")
        by_month.write.mode("error" if first else "append").partitionBy("through", "year", "month").parquet(folder)
    return read_rollup(spark, folder).withColumn("refreshed", F.col("through") > covered).drop("through")
