"""Reports and measures over stored warehouse tables, without the raw sources.

A ``StoredWarehouse`` offers the tables in the same way as one that is being built, so every report and measure
runs over either.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelhouse.plans import reports as R
from parcelhouse.plans.storage import read_warehouse
from parcelhouse.plans.warehouse import SALES, looked_up

REPORTS: dict[str, Callable] = {
    "table_row_counts": R.table_row_counts,
    "missing_key_audit": R.missing_key_audit,
    "yearly_sales": R.yearly_sales,
    "top_towns": R.top_towns,
    "top_sales_ratios": R.top_sales_ratios,
    "yearly_unemployment": R.yearly_unemployment,
}
# What names a report's row, and how its rows are ordered where they carry no position.
_ITEMS = {"table_row_counts": "table_name", "yearly_sales": "year", "top_towns": "town_name", "top_sales_ratios": "transaction_id", "yearly_unemployment": "year"}
VALUE = "decimal(29,4)"


class StoredWarehouse:
    """The eight tables stored under ``root``, as they are when this is created."""

    def __init__(self, spark: SparkSession, root: str):
        self.tables = read_warehouse(spark, root)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    @property
    def sales(self) -> DataFrame:
        return self[SALES]

    def described(self, fact: str, attributes: Collection[str] = ()) -> DataFrame:
        """A fact's rows with the attributes named, joined with only those dimensions that hold them."""
        return looked_up(self.tables, fact, attributes)

    def numbered(self, few: DataFrame) -> DataFrame:
        return few


def _long_form(report: DataFrame, name: str) -> DataFrame:
    """One row per row and measure of a report: ``(report, position, item, measure, value)``."""
    item = _ITEMS.get(name)
    if "position" not in report.columns:
        order = F.desc(item) if item else F.lit(1)
        report = report.withColumn("position", F.row_number().over(Window.orderBy(order)))
    values = [c for c in report.columns if c not in ("position", item)]
    pairs = F.array(*(F.struct(F.lit(c).alias("measure"), F.col(c).cast(VALUE).alias("value")) for c in values))
    named = F.col(item).cast("string") if item else F.lit(None).cast("string")
    return report.select(F.lit(name).alias("report"), F.col("position").cast("int").alias("position"), named.alias("item"), F.inline(pairs))


def deliver_reports(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Writes the six standard reports over the warehouse at ``root`` as tables under ``out``, and returns all their values.

    ``out`` must not hold earlier reports. Only the stored tables are read, and none is changed.
    """
    w = StoredWarehouse(spark, root)
    for name, report in REPORTS.items():
        report(w).write.parquet(os.path.join(out, name))
    written = (_long_form(spark.read.parquet(os.path.join(out, name)), name) for name in REPORTS)
    return reduce(DataFrame.unionByName, written)


