"""Reading the raw sources by column name with their declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.schemas import RAW_REQUIRED, RAW_SCHEMAS
from parcelhouse.sources.csv import bind_by_header, read_csv_text


def read_raw_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one raw Parquet table, binding columns by name to the declared schema.

    A required column missing from the files fails the read instead of
    silently coming back as NULL.
    """
    schema = RAW_SCHEMAS[table]
    present = set(spark.read.parquet(path).columns)
    missing = [c for c in RAW_REQUIRED[table] if c not in present]
    if missing:
        raise ValueError(f"{table}: required columns missing from {path}: {missing}")
    df = spark.read.parquet(path)
    return df.select([
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


@dataclass
class RawTables:
    """The raw inputs of one delivery folder, read lazily by table name."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_raw_parquet(self.spark, os.path.join(self.folder, f"{name}.parquet"), name)

    @cached_property
    def property_sales(self) -> DataFrame:
        return self.table("property_sales")

    @cached_property
    def unemployment_counts(self) -> DataFrame:
        return self.table("unemployment_counts")

    @cached_property
    def labor_force_counts(self) -> DataFrame:
        return self.table("labor_force_counts")

    @cached_property
    def household_debt_bounds(self) -> DataFrame:
        return self.table("household_debt_bounds")

    @cached_property
    def affordable_housing_units(self) -> DataFrame:
        return self.table("affordable_housing_units")


class RawCsvTables(RawTables):
    """The same inputs delivered as headed CSV, one folder or file per table; columns bind by header name."""

    def table(self, name: str) -> DataFrame:
        text = read_csv_text(self.spark, os.path.join(self.folder, name), multiline=True)
        return bind_by_header(text, RAW_SCHEMAS[name], RAW_REQUIRED[name], name)
