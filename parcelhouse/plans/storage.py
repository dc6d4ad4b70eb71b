"""Writing, exporting, loading and extending the stored warehouse."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.operators import integrity as I
from parcelhouse.operators.keys import dense_rank_large, dense_rank_small, first_appearance
from parcelhouse.plans.staging import staged_sales
from parcelhouse.plans.warehouse import NULL_SAFE_ADDRESS, SALES, Warehouse, address_digest, calendar_parts, sales_with_town_id
from parcelhouse.schemas import COORD, DIMENSIONS, FACTS, PRIMARY_KEYS, WAREHOUSE
from parcelhouse.session import materialize, materialize_small
from parcelhouse.sources.csv import bind_by_header, read_csv_text, text_by_header, write_csv

LOAD_ORDER = (*DIMENSIONS, *FACTS)


# The exact points of the address dimension, by which an append recognises stored addresses.
ADDRESS_POINTS = "address_points"
POINT_SCHEMA = "address_id long, longitude double, latitude double"
# Keys of sales that were removed since they were stored. Their rows stay in the files and are left out on reading.
REMOVED_SALES = "removed_sales"
REMOVED_SCHEMA = "transaction_id long"


def _path(root: str, table: str) -> str:
    return os.path.join(root, table)


def read_warehouse(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    tables = {t: spark.read.schema(WAREHOUSE[t]).parquet(_path(root, t)) for t in LOAD_ORDER}
    removed = spark.read.schema(REMOVED_SCHEMA).parquet(_path(root, REMOVED_SALES))
    if not removed.isEmpty():
        sales = tables[SALES]
        tables[SALES] = sales.join(removed, "transaction_id", "left_anti").select(sales.columns)
    return tables


def table_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: row count and smallest and largest value of its key column."""
    parts = [
        df.agg(
            F.count(F.lit(1)).cast("long").alias("total_rows"),
            F.min(PRIMARY_KEYS[name]).cast("long").alias("first_key"),
            F.max(PRIMARY_KEYS[name]).cast("long").alias("last_key"),
        ).select(F.lit(name).alias("table_name"), "total_rows", "first_key", "last_key")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def write_warehouse(w: Warehouse, root: str, strict_text: bool = False) -> DataFrame:
    """Check keys, references and domains of all eight tables, then write them.

    Nothing is written when a check fails. Each table replaces earlier output
    of the same name. Returns the summary of the written tables.
    """
    # Dimensions are already kept by the warehouse; facts are computed once here
    # so the checks and the writes share them.
    tables = {t: materialize(df) if t in FACTS else df for t, df in w.tables.items()}
    I.assert_sound(tables, strict_text)
    for t in LOAD_ORDER:
        tables[t].write.mode("overwrite").parquet(_path(root, t))
    _points(w.address_keys).write.mode("overwrite").parquet(_path(root, ADDRESS_POINTS))
    spark = w.sales.sparkSession
    spark.createDataFrame([], REMOVED_SCHEMA).write.mode("overwrite").parquet(_path(root, REMOVED_SALES))
    return table_summary(read_warehouse(spark, root))


def export_csv(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each table as a headed CSV folder named after it; return rows written."""
    spark = next(iter(tables.values())).sparkSession
    for name, df in tables.items():
        write_csv(df.select([f.name for f in WAREHOUSE[name].fields]), _path(root, name))
    parts = [
        read_csv_text(spark, _path(root, name), multiline=True)
        .agg(F.count(F.lit(1)).cast("long").alias("rows_written"))
        .select(F.lit(name).alias("table_name"), "rows_written")
        for name in tables
    ]
    return reduce(DataFrame.unionByName, parts)


def create_warehouse(spark: SparkSession, root: str) -> None:
    """Create the eight typed tables, empty, where they do not exist yet."""
    for t in LOAD_ORDER:
        p = _path(root, t)
        spark.createDataFrame([], WAREHOUSE[t]).write.mode("ignore").parquet(p)
    spark.createDataFrame([], POINT_SCHEMA).write.mode("ignore").parquet(_path(root, ADDRESS_POINTS))
    spark.createDataFrame([], REMOVED_SCHEMA).write.mode("ignore").parquet(_path(root, REMOVED_SALES))


def load_csv(spark: SparkSession, csv_root: str, root: str, multiline: bool = True,
             strict_text: bool = False) -> DataFrame:
    """Append exported CSV folders into the stored tables, dimensions before facts.

    Columns bind by header name. Before anything is appended, primary keys
    are checked over stored plus new rows, references over the combined
    tables, and domains over the new values as delivered; any violation
    raises and leaves every table unchanged.
    """
    create_warehouse(spark, root)
    stored = read_warehouse(spark, root)
    text = {t: text_by_header(read_csv_text(spark, _path(csv_root, t), multiline), WAREHOUSE[t], t) for t in LOAD_ORDER}
    new = {t: materialize(bind_by_header(text[t], WAREHOUSE[t], name=t)) for t in LOAD_ORDER}
    combined = {t: stored[t].unionByName(new[t]) for t in LOAD_ORDER}
    problems = I.primary_key_violations(combined).select("table_name").unionByName(
        I.foreign_key_violations(combined).select("table_name")).unionByName(
        I.blocking_domain_violations(text, strict_text).select("table_name")).limit(5).collect()
    if problems:
        raise ValueError(f"load refused, nothing appended: {[r.table_name for r in problems]}")
    for t in LOAD_ORDER:
        new[t].write.mode("append").parquet(_path(root, t))
    # An export holds rounded points only; these are then the points by which an append knows the address.
    loaded = new["dim_address"].select("address_id", *(F.col(c).cast("double").alias(c) for c in ("longitude", "latitude")))
    loaded.write.mode("append").parquet(_path(root, ADDRESS_POINTS))
    after = read_warehouse(spark, root)
    return reduce(DataFrame.unionByName, [
        after[t].agg(F.count(F.lit(1)).cast("long").alias("total_rows")).select(F.lit(t).alias("table_name"), "total_rows")
        for t in LOAD_ORDER
    ])


def _next_keys(members: DataFrame, order: list[str], key: str, stored_max: int, large: bool) -> DataFrame:
    rank = dense_rank_large if large else dense_rank_small
    return rank(members, order, key, start=stored_max + 1)


def _max_key(df: DataFrame, key: str, none: int = 0) -> int:
    """Largest stored key, or ``none`` for an empty table."""
    largest = df.agg(F.max(key)).first()[0]
    return none if largest is None else largest


def _points(addresses: DataFrame) -> DataFrame:
    return addresses.select("address_id", F.col("_longitude").alias("longitude"), F.col("_latitude").alias("latitude"))


def append_sales(spark: SparkSession, root: str, new_raw_sales: DataFrame) -> DataFrame:
    """Append a later batch of raw sales to the stored warehouse.

    Existing dimension keys are looked up first; unseen towns, property types,
    sale dates and addresses get keys after the stored maximum in order of
    first appearance; transaction ids continue. Stored rows never change.
    Keys and references are checked over stored plus new rows before
    anything is appended. Returns the row count per table afterwards.
    """
    stored = read_warehouse(spark, root)
    sales = materialize(staged_sales(new_raw_sales))

    towns_new = first_appearance(sales.filter(F.col("town").isNotNull()), ["town"]).join(
        stored["dim_town"].select(F.col("town_name").alias("town")), "town", "left_anti"
    )
    towns_add = _next_keys(towns_new, ["first_seq"], "town_id", _max_key(stored["dim_town"], "town_id"), False) \
        .select("town_id", F.col("town").alias("town_name"))
    towns = materialize_small(stored["dim_town"].unionByName(towns_add))

    types_new = first_appearance(sales.filter(F.col("property_type").isNotNull()), ["property_type"]).join(
        stored["dim_property_type"].select(F.col("type").alias("property_type")), "property_type", "left_anti"
    )
    types_add = _next_keys(types_new, ["first_seq"], "property_type_id",
                           _max_key(stored["dim_property_type"], "property_type_id"), False) \
        .select("property_type_id", F.col("property_type").alias("type"))
    types = materialize_small(stored["dim_property_type"].unionByName(types_add))

    dates_new = first_appearance(sales.filter(F.col("sale_date").isNotNull()), ["sale_date"]).join(
        stored["dim_date"].select(F.col("full_date").alias("sale_date")), "sale_date", "left_anti"
    )
    dates_add = _next_keys(dates_new, ["first_seq"], "date_recorded_id",
                           _max_key(stored["dim_date"], "date_recorded_id"), False).select(
        "date_recorded_id", F.col("sale_date").alias("full_date"), *calendar_parts("sale_date"))
    dates = materialize_small(stored["dim_date"].unionByName(dates_add))

    # Addresses differ by their exact points, which the dimension rounds; so they are looked up
    # among the exact points stored beside it, by digests, which are short.
    with_town = sales_with_town_id(sales.filter(F.col("address").isNotNull()), towns)
    groups = first_appearance(with_town, list(NULL_SAFE_ADDRESS)).withColumns({
        "place": address_digest(),
        "lat6": F.round("latitude", 6).cast(COORD), "lon6": F.round("longitude", 6).cast(COORD),
    })
    points = spark.read.schema(POINT_SCHEMA).parquet(_path(root, ADDRESS_POINTS))
    # Addresses loaded from an export may share a rounded point; a sale then takes the smallest of their keys.
    stored_addr = stored["dim_address"].select("address", "town_id", "address_id").join(points, "address_id").groupBy(
        address_digest().alias("place")).agg(F.min("address_id").alias("s_id"))
    looked_up = materialize(groups.join(stored_addr, "place", "left"))
    addr_add = _next_keys(looked_up.filter(F.col("s_id").isNull()), ["first_seq"], "address_id",
                          _max_key(stored["dim_address"], "address_id"), True)
    addr_add = materialize(addr_add)
    addr_keys = addr_add.select("place", "address_id").unionByName(
        looked_up.filter(F.col("s_id").isNotNull()).select("place", F.col("s_id").alias("address_id")))
    keyed = with_town.withColumn("place", address_digest()).join(addr_keys, "place", "left").select(*sales.columns, "address_id").unionByName(
        sales.filter(F.col("address").isNull()).withColumn("address_id", F.lit(None).cast("long"))
    )
    keyed = keyed.join(types.select("property_type_id", F.col("type").alias("property_type")), "property_type", "left") \
        .join(dates.select("date_recorded_id", F.col("full_date").alias("sale_date")), "sale_date", "left")
    # Keys of removed sales are never given again.
    every_sale = spark.read.schema(WAREHOUSE[SALES]).parquet(_path(root, SALES))
    facts_add = dense_rank_large(keyed, ["src_seq"], "transaction_id", start=_max_key(every_sale, "transaction_id", none=-1) + 1, counted=sales).select(
        "transaction_id", "serial_number", "date_recorded_id", "address_id", "property_type_id",
        "assessed_value", F.col("sale_amount").alias("sales_amount"), "sales_ratio",
    )
    additions = {
        "dim_town": materialize(towns_add),
        "dim_property_type": materialize(types_add),
        "dim_date": materialize(dates_add),
        "dim_address": addr_add.select(
            "address_id", "address", "town_id", F.col("lat6").alias("latitude"), F.col("lon6").alias("longitude")),
        "fact_real_estate_transaction": materialize(facts_add),
    }
    combined = {t: stored[t].unionByName(additions[t]) if t in additions else stored[t] for t in LOAD_ORDER}
    problems = I.primary_key_violations(combined).select("table_name").unionByName(
        I.foreign_key_violations(combined).select("table_name")).limit(5).collect()
    if problems:
        raise ValueError(f"append refused, nothing written: {problems}")
    addr_add.select("address_id", "longitude", "latitude").write.mode("append").parquet(_path(root, ADDRESS_POINTS))
    for t in LOAD_ORDER:
        if t in additions:
            additions[t].write.mode("append").parquet(_path(root, t))
    after = read_warehouse(spark, root)
    return reduce(DataFrame.unionByName, [
        after[t].agg(F.count(F.lit(1)).cast("long").alias("total_rows")).select(F.lit(t).alias("table_name"), "total_rows")
        for t in LOAD_ORDER
    ])
