"""Loading a new release of the indicator sources into a stored warehouse."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.functions.cleaning import year_start
from parcelhouse.operators import integrity as I
from parcelhouse.operators.keys import dense_rank_small
from parcelhouse.plans.staging import DEFAULT_FIPS, staged_debt, staged_unemployment
from parcelhouse.plans.storage import read_warehouse
from parcelhouse.plans.warehouse import calendar_parts, fact_debt, fact_housing, fact_unemployment, housing_matched
from parcelhouse.schemas import PRIMARY_KEYS
from parcelhouse.session import materialize
from parcelhouse.sources.raw import RawTables

TABLES = ("dim_date", "fact_unemployment_rate", "fact_household_debt", "fact_affordable_housing")


def append_indicators(spark: SparkSession, root: str, release: RawTables, fips: str = DEFAULT_FIPS) -> DataFrame:
    """Appends a release's unemployment, debt and housing rows to the warehouse stored at ``root``.

    The release holds periods that are not stored yet. Its unseen dates join the date dimension first. Keys that the files
    don't carry continue after each table's largest one. Keys, references and precision are checked over stored and
    new rows together; if a check or a date fails, nothing is written. Returns ``(table_name, rows_before, rows_added, last_key)``.
    """
    stored = read_warehouse(spark, root)
    before = {t: stored[t].agg(F.count(F.lit(1)), F.coalesce(F.max(PRIMARY_KEYS[t]), F.lit(0))).first() for t in TABLES}
    unemployment = materialize(staged_unemployment(release.unemployment_counts))
    debt = materialize(staged_debt(release.household_debt_bounds, fips))
    housing = materialize(housing_matched(release.affordable_housing_units, stored["dim_town"]))

    found = unemployment.select(F.col("observation_date").alias("full_date")).union(debt.select("quarter_start")).union(housing.select(year_start("year")))
    unseen = found.dropna().distinct().join(stored["dim_date"], "full_date", "left_anti")
    numbered = dense_rank_small(unseen, ["full_date"], "date_recorded_id", start=before["dim_date"][1] + 1)
    new = {"dim_date": materialize(numbered.select("date_recorded_id", "full_date", *calendar_parts("full_date")))}
    dates = stored["dim_date"].unionByName(new["dim_date"])
    facts = (fact_unemployment(unemployment, dates), fact_debt(debt, dates), fact_housing(housing, dates))
    for table, fact in zip(TABLES[1:], facts, strict=True):
        key = PRIMARY_KEYS[table]
        new[table] = materialize(fact.withColumn(key, F.col(key) + before[table][1]))

    I.assert_sound({t: stored[t].unionByName(new[t]) for t in TABLES} | {"dim_town": stored["dim_town"]})
    rows = []
    for table in TABLES:
        added, last = new[table].agg(F.count(F.lit(1)), F.max(PRIMARY_KEYS[table])).first()
        new[table].write.mode("append").parquet(os.path.join(root, table))
        rows.append((table, before[table][0], added, last or before[table][1]))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_added bigint, last_key bigint")
