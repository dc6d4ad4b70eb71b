"""The warehouse reports: row counts, key audit, yearly sales, top towns and ratios."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelhouse.functions.cleaning import exact_mean, market_value_category
from parcelhouse.plans.warehouse import SALES, UNEMPLOYMENT, Warehouse
from parcelhouse.schemas import MONEY_SUM


def table_row_counts(w: Warehouse) -> DataFrame:
    """Row count of each warehouse table, largest first, ties by name."""
    counts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("total_rows")).select(
            F.lit(name).alias("table_name"), "total_rows"
        )
        for name, df in w.tables.items()
    ]
    stacked = reduce(DataFrame.unionByName, counts)
    pos = Window.orderBy(F.desc("total_rows"), F.asc("table_name"))
    return stacked.select(
        F.row_number().over(pos).cast("int").alias("position"), "table_name", "total_rows"
    ).orderBy("position")


def missing_key_audit(w: Warehouse) -> DataFrame:
    """Sales whose date, address or property type key is NULL (0 when none)."""
    return w.sales.agg(
        F.count_if(F.col("date_recorded_id").isNull()).cast("long").alias("missing_dates"),
        F.count_if(F.col("address_id").isNull()).cast("long").alias("missing_addresses"),
        F.count_if(F.col("property_type_id").isNull()).cast("long").alias("missing_property_types"),
    )


def _money_measures(amount: str = "sales_amount") -> list:
    total = F.sum(amount)
    return [
        F.count(F.lit(1)).cast("long").alias("total_transactions"),
        exact_mean(total, F.count(amount), 2).cast(MONEY_SUM).alias("avg_sale_price"),
        total.cast(MONEY_SUM).alias("total_sales_volume"),
    ]


def yearly_sales(w: Warehouse) -> DataFrame:
    """Count, exact mean price and volume of dated sales per year, newest first."""
    dated = w.described(SALES, ["year"]).filter(F.col("year").isNotNull())
    return (
        dated.groupBy("year")
        .agg(*_money_measures())
        .select("year", "total_transactions", "avg_sale_price", "total_sales_volume")
        .orderBy(F.desc("year"))
    )


def sales_through_town(w: Warehouse) -> DataFrame:
    """Sales whose address lies in a known town, with the town's name."""
    return w.described(SALES, ["town_name"]).filter(F.col("town_name").isNotNull())


def top_towns(w: Warehouse, k: int = 5) -> DataFrame:
    """The ``k`` towns with the most sales counted through each sale's address."""
    counts = sales_through_town(w).groupBy("town_name").agg(F.count(F.lit(1)).cast("long").alias("total_sales"))
    top = counts.orderBy(F.desc("total_sales"), F.asc("town_name")).limit(k)
    pos = Window.orderBy(F.desc("total_sales"), F.asc("town_name"))
    return top.select(
        F.row_number().over(pos).cast("int").alias("position"), "town_name", "total_sales"
    ).orderBy("position")


def top_sales_ratios(w: Warehouse, k: int = 10) -> DataFrame:
    """The ``k`` sales with the highest ratio, NULL ratios last, ties by id."""
    order = [F.desc_nulls_last("sales_ratio"), F.asc("src_seq")]  # ids follow the order of delivery
    top = w.numbered(w.described(SALES).orderBy(*order).limit(k))
    position = F.row_number().over(Window.orderBy(*order)).cast("int").alias("position")
    return top.select(position, "transaction_id", "assessed_value", "sales_amount", "sales_ratio").orderBy("position")


def yearly_unemployment(w: Warehouse) -> DataFrame:
    """Mean monthly unemployed headcount per year, two places, newest first."""
    dated = w.described(UNEMPLOYMENT, ["year"]).filter(F.col("year").isNotNull())
    return (
        dated.groupBy("year")
        .agg(exact_mean(F.sum("rate"), F.count("rate"), 2).cast("decimal(24,2)").alias("avg_unemployment_rate"))
        .orderBy(F.desc("year"))
    )


def with_market_category(sales: DataFrame) -> DataFrame:
    return sales.withColumn("market_value_category", market_value_category("sales_ratio"))


def market_value_categories(w: Warehouse) -> DataFrame:
    """Sales counted per market value category of their stored ratio."""
    return (
        with_market_category(w.described(SALES))
        .groupBy("market_value_category")
        .agg(F.count(F.lit(1)).cast("long").alias("total_transactions"))
    )


# Reference SQL (DuckDB) over the warehouse CTEs of ``warehouse_sql``. Means to
# cents use the exact integer form of half-up rounding for non-negative sums.
def _cents_mean_sql(col: str) -> str:
    cents = f"sum(CAST({col} * 100 AS HUGEINT))"
    n = f"count({col})"
    return (f"CASE WHEN {n} > 0 THEN CAST(CAST((2 * {cents} + {n}) // (2 * {n}) AS DECIMAL(25,0)) * 0.01 "
            f"AS DECIMAL(25,2)) END")


TABLE_ROW_COUNTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_rows DESC, table_name) AS INTEGER) AS position, table_name, total_rows
FROM (
  SELECT 'dim_town' AS table_name, CAST(count(*) AS BIGINT) AS total_rows FROM dim_town
  UNION ALL SELECT 'dim_property_type', count(*) FROM dim_property_type
  UNION ALL SELECT 'dim_date', count(*) FROM dim_date
  UNION ALL SELECT 'dim_address', count(*) FROM dim_address
  UNION ALL SELECT 'fact_real_estate_transaction', count(*) FROM fact_sales
  UNION ALL SELECT 'fact_unemployment_rate', count(*) FROM fact_unemployment
  UNION ALL SELECT 'fact_household_debt', count(*) FROM fact_debt
  UNION ALL SELECT 'fact_affordable_housing', count(*) FROM fact_housing)
ORDER BY position
"""

MISSING_KEY_AUDIT_SQL = """
SELECT CAST(count(*) FILTER (WHERE date_recorded_id IS NULL) AS BIGINT) AS missing_dates,
       CAST(count(*) FILTER (WHERE address_id IS NULL) AS BIGINT) AS missing_addresses,
       CAST(count(*) FILTER (WHERE property_type_id IS NULL) AS BIGINT) AS missing_property_types
FROM fact_sales
"""

YEARLY_SALES_SQL = f"""
SELECT d.year, CAST(count(*) AS BIGINT) AS total_transactions,
  {_cents_mean_sql('s.sales_amount')} AS avg_sale_price,
  CAST(sum(s.sales_amount) AS DECIMAL(25,2)) AS total_sales_volume
FROM fact_sales s JOIN dim_date d ON s.date_recorded_id = d.date_recorded_id
GROUP BY d.year
ORDER BY d.year DESC
"""

TOP_TOWNS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, town_name) AS INTEGER) AS position, town_name, total_sales
FROM (SELECT t.town_name, CAST(count(*) AS BIGINT) AS total_sales
      FROM fact_sales s JOIN dim_address a ON s.address_id = a.address_id JOIN dim_town t ON a.town_id = t.town_id
      GROUP BY t.town_name)
ORDER BY total_sales DESC, town_name LIMIT 5
"""

TOP_SALES_RATIOS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY sales_ratio DESC NULLS LAST, transaction_id) AS INTEGER) AS position,
  transaction_id, assessed_value, sales_amount, sales_ratio
FROM fact_sales ORDER BY sales_ratio DESC NULLS LAST, transaction_id LIMIT 10
"""

YEARLY_UNEMPLOYMENT_SQL = """
SELECT d.year,
  CAST(round(CAST(sum(u.rate) AS DECIMAL(38,4)) / count(u.rate), 2) AS DECIMAL(24,2)) AS avg_unemployment_rate
FROM fact_unemployment u JOIN dim_date d ON u.date_recorded_id = d.date_recorded_id
GROUP BY d.year
ORDER BY d.year DESC
"""

MARKET_VALUE_CATEGORY_SQL = """
CASE WHEN sales_ratio < 0.8 THEN 'Undervalued' WHEN sales_ratio BETWEEN 0.8 AND 1.2 THEN 'Market Value'
     ELSE 'Overvalued' END
"""

MARKET_VALUE_CATEGORIES_SQL = f"""
SELECT {MARKET_VALUE_CATEGORY_SQL} AS market_value_category, CAST(count(*) AS BIGINT) AS total_transactions
FROM fact_sales GROUP BY 1
"""
