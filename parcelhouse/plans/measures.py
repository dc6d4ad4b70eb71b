"""Named measures over the warehouse and their comparison across facts.

Each measure is a ``Column`` aggregate evaluated over its own fact, widened
by the attributes it is grouped by; every fact row is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelhouse.functions.cleaning import market_value_category
from parcelhouse.operators.drill import combine_on_grain
from parcelhouse.plans.warehouse import DEBT, HOUSING, SALES, UNEMPLOYMENT, Warehouse
from parcelhouse.schemas import MONEY_SUM

# Labour force that the fixed unemployment percentage divides by.
DEFAULT_LABOR_FORCE = 1_900_000
DATE_PARTS = ("year", "quarter", "month", "day")
ATTRIBUTES = ("full_date", *DATE_PARTS, "address", "latitude", "longitude", "town_name", "type")


def enriched_sales(w: Warehouse, numbered: bool = True) -> DataFrame:
    """Every sale with its date, address, town and property type attributes.

    ``numbered=False`` leaves ``transaction_id`` out and saves the work of numbering.
    """
    e = w.described(SALES, [*ATTRIBUTES, "transaction_id"] if numbered else ATTRIBUTES)
    return e.select(
        *(["transaction_id"] if numbered else []), "serial_number", "full_date", "year", "quarter", "month", "day",
        "address", "latitude", "longitude", "town_name", "type",
        "assessed_value", "sales_amount", "sales_ratio",
        market_value_category("sales_ratio").alias("market_value_category"),
    )


def _exact_avg(c: str) -> Column:
    return F.try_divide(F.sum(c), F.count(c)).cast("double")


def exact_sales_measures() -> list[Column]:
    """The five sales measures with means taken from the exact decimal sums."""
    return [
        F.count(F.lit(1)).cast("long").alias("total_transactions"),
        F.sum("sales_amount").cast(MONEY_SUM).alias("total_sales_volume"),
        _exact_avg("sales_amount").alias("average_sale_price"),
        F.sum("assessed_value").cast(MONEY_SUM).alias("total_assessed_value"),
        _exact_avg("assessed_value").alias("average_assessed_value"),
    ]


def sales_measures_by(enriched: DataFrame, by: Sequence[str], where: Column | None = None) -> DataFrame:
    df = enriched if where is None else enriched.filter(where)
    return df.groupBy(*by).agg(*exact_sales_measures())


def sales_measures_by_town_year(w: Warehouse) -> DataFrame:
    return sales_measures_by(enriched_sales(w, numbered=False), ["town_name", "year"])


def sales_measures_by_property_type(w: Warehouse) -> DataFrame:
    return sales_measures_by(enriched_sales(w, numbered=False), ["type", "year", "quarter"])


def sales_measures_by_market_category(w: Warehouse, types: Sequence[str] | None = None) -> DataFrame:
    where = F.col("type").isin(*types) if types else None
    return sales_measures_by(enriched_sales(w, numbered=False), ["market_value_category", "year"], where)


def unemployment_by_date(w: Warehouse) -> DataFrame:
    return w.described(UNEMPLOYMENT, DATE_PARTS)


def unemployment_measures(labor_force: float = DEFAULT_LABOR_FORCE) -> list[Column]:
    avg = F.avg(F.col("rate").cast("double"))
    return [
        avg.alias("average_unemployed_count"),
        (avg / F.lit(float(labor_force)) * 100).alias("unemployment_rate_percentage"),
    ]


def unemployment_measures_by_year(w: Warehouse, labor_force: float = DEFAULT_LABOR_FORCE) -> DataFrame:
    return unemployment_by_date(w).groupBy("year").agg(*unemployment_measures(labor_force))


def debt_by_date(w: Warehouse) -> DataFrame:
    return w.described(DEBT, DATE_PARTS)


def debt_measures() -> list[Column]:
    return [
        F.avg(F.col("lower_bound").cast("double")).alias("average_lower_bound"),
        F.avg(F.col("upper_bound").cast("double")).alias("average_upper_bound"),
    ]


def debt_measures_by_year(w: Warehouse) -> DataFrame:
    return debt_by_date(w).groupBy("year", "quarter").agg(
        F.count(F.lit(1)).cast("long").alias("debt_rows"), *debt_measures()
    )


def housing_by_date(w: Warehouse) -> DataFrame:
    return w.described(HOUSING, ["year", "town_name"])


def housing_measures() -> list[Column]:
    return [
        F.sum("census_units").cast("long").alias("total_census_units"),
        F.sum("total_assisted_units").cast("long").alias("sum_total_assisted_units"),
        F.avg(F.col("rate").cast("double")).alias("average_affordable_rate"),
    ]


def housing_measures_by_year(w: Warehouse) -> DataFrame:
    return housing_by_date(w).groupBy("year").agg(F.count(F.lit(1)).cast("long").alias("towns"), *housing_measures())


def housing_measures_by_town(w: Warehouse) -> DataFrame:
    return w.described(HOUSING, ["town_name"]).groupBy("town_name").agg(F.count(F.lit(1)).cast("long").alias("years"), *housing_measures())


def warehouse_measure_totals(w: Warehouse, labor_force: float = DEFAULT_LABOR_FORCE) -> DataFrame:
    """All twelve measures, each over its own whole fact, in one row."""
    parts = [
        w.described(SALES).agg(*exact_sales_measures()),
        w.described(UNEMPLOYMENT).agg(*unemployment_measures(labor_force)),
        w.described(DEBT).agg(*debt_measures()),
        w.described(HOUSING).agg(*housing_measures()),
    ]
    # Each part is one global-aggregate row; an equi-join on a constant key
    # lines them up side by side.
    out = parts[0].withColumn("_one", F.lit(1))
    for p in parts[1:]:
        out = out.join(p.withColumn("_one", F.lit(1)), "_one")
    return out.drop("_one")


def _sales_by_date(w: Warehouse) -> DataFrame:
    return w.described(SALES, DATE_PARTS)


def drill_across_by_year(w: Warehouse) -> DataFrame:
    by = ["year"]
    parts = [
        _sales_by_date(w).groupBy(*by).agg(
            F.count(F.lit(1)).cast("long").alias("total_transactions"),
            F.sum("sales_amount").cast(MONEY_SUM).alias("total_sales_volume"),
        ),
        unemployment_by_date(w).groupBy(*by).agg(F.avg(F.col("rate").cast("double")).alias("average_unemployed_count")),
        debt_by_date(w).groupBy(*by).agg(*debt_measures()),
        housing_by_date(w).groupBy(*by).agg(
            F.sum("census_units").cast("long").alias("total_census_units"),
            F.sum("total_assisted_units").cast("long").alias("sum_total_assisted_units"),
        ),
    ]
    return combine_on_grain(parts, by, zero_fill=["total_transactions"])


def drill_across_by_month(w: Warehouse) -> DataFrame:
    by = ["year", "month"]
    parts = [
        _sales_by_date(w).groupBy(*by).agg(
            F.count(F.lit(1)).cast("long").alias("total_transactions"),
            F.sum("sales_amount").cast(MONEY_SUM).alias("total_sales_volume"),
            _exact_avg("sales_amount").alias("average_sale_price"),
        ),
        unemployment_by_date(w).groupBy(*by).agg(F.avg(F.col("rate").cast("double")).alias("average_unemployed_count")),
        debt_by_date(w).groupBy(*by).agg(F.avg(F.col("lower_bound").cast("double")).alias("average_lower_bound")),
    ]
    return combine_on_grain(parts, by, zero_fill=["total_transactions"])


def drill_across_by_town_year(w: Warehouse) -> DataFrame:
    """Sales (town through the address) beside housing per town and year."""
    by = ["town_name", "year"]
    sales, housing = w.described(SALES, by), housing_by_date(w)
    parts = [
        sales.groupBy(*by).agg(
            F.count(F.lit(1)).cast("long").alias("total_transactions"),
            F.sum("sales_amount").cast(MONEY_SUM).alias("total_sales_volume"),
        ),
        housing.groupBy(*by).agg(*housing_measures()),
    ]
    return combine_on_grain(parts, by, zero_fill=["total_transactions"])


def sales_by_date_spine(w: Warehouse) -> DataFrame:
    """Every (year, month) of the date dimension with its sales; empty months give 0."""
    months = w["dim_date"].select("year", "month").distinct()
    sales = (
        _sales_by_date(w).filter(F.col("year").isNotNull())
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).cast("long").alias("total_transactions"),
            F.sum("sales_amount").cast(MONEY_SUM).alias("total_sales_volume"),
        )
    )
    return months.join(sales, ["year", "month"], "left").fillna(0, subset=["total_transactions"])


GRAINS = ("day", "week", "month", "quarter", "year")


def sales_time_buckets(w: Warehouse, grain: str = "week", start: str | None = None, end: str | None = None) -> DataFrame:
    """Dated sales per calendar bucket (weeks start on Monday), within an optional range."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    dated = w.described(SALES, ["full_date"]).filter(F.col("full_date").isNotNull())
    if start is not None:
        dated = dated.filter(F.col("full_date") >= F.to_date(F.lit(start)))
    if end is not None:
        dated = dated.filter(F.col("full_date") <= F.to_date(F.lit(end)))
    return (
        dated.withColumn("bucket_start", F.date_trunc(grain, "full_date").cast("date"))
        .groupBy("bucket_start")
        .agg(
            F.count(F.lit(1)).cast("long").alias("total_transactions"),
            F.sum("sales_amount").cast(MONEY_SUM).alias("total_sales_volume"),
            F.sum("assessed_value").cast(MONEY_SUM).alias("total_assessed_value"),
        )
    )


def sales_by_town_snowflake(w: Warehouse) -> DataFrame:
    """Dated sales per town (through the address) and year, exact mean to cents."""
    from parcelhouse.functions.cleaning import exact_mean
    s = w.described(SALES, ["town_name", "year"]).filter(F.col("town_name").isNotNull() & F.col("year").isNotNull())
    total = F.sum("sales_amount")
    return s.groupBy("town_name", "year").agg(
        F.count(F.lit(1)).cast("long").alias("total_transactions"),
        total.cast(MONEY_SUM).alias("total_sales_volume"),
        exact_mean(total, F.count("sales_amount"), 2).cast(MONEY_SUM).alias("avg_sale_price"),
    )


# Reference SQL (DuckDB) over the warehouse CTEs of ``warehouse_sql``.
ENRICHED_SALES_SQL = """
enriched_sales AS (
  SELECT s.transaction_id, s.serial_number, d.full_date, d.year, d.quarter, d.month, d.day,
    a.address, a.latitude, a.longitude, t.town_name, p.type,
    s.assessed_value, s.sales_amount, s.sales_ratio,
    CASE WHEN s.sales_ratio < 0.8 THEN 'Undervalued' WHEN s.sales_ratio BETWEEN 0.8 AND 1.2 THEN 'Market Value'
         ELSE 'Overvalued' END AS market_value_category
  FROM fact_sales s
  LEFT JOIN dim_date d ON s.date_recorded_id = d.date_recorded_id
  LEFT JOIN dim_address a ON s.address_id = a.address_id
  LEFT JOIN dim_town t ON a.town_id = t.town_id
  LEFT JOIN dim_property_type p ON s.property_type_id = p.property_type_id)
"""

SALES_MEASURES_SQL = """
CAST(count(*) AS BIGINT) AS total_transactions,
CAST(sum(sales_amount) AS DECIMAL(25,2)) AS total_sales_volume,
CAST(avg(sales_amount) AS DOUBLE) AS average_sale_price,
CAST(sum(assessed_value) AS DECIMAL(25,2)) AS total_assessed_value,
CAST(avg(assessed_value) AS DOUBLE) AS average_assessed_value
"""

SALES_MEASURES_BY_TOWN_YEAR_SQL = f"SELECT town_name, year, {SALES_MEASURES_SQL} FROM enriched_sales GROUP BY town_name, year"
SALES_MEASURES_BY_PROPERTY_TYPE_SQL = (
    f"SELECT type, year, quarter, {SALES_MEASURES_SQL} FROM enriched_sales GROUP BY type, year, quarter"
)
SALES_MEASURES_BY_MARKET_CATEGORY_SQL = (
    f"SELECT market_value_category, year, {SALES_MEASURES_SQL} FROM enriched_sales GROUP BY market_value_category, year"
)

UNEMPLOYMENT_MEASURES_BY_YEAR_SQL = """
SELECT d.year, avg(CAST(u.rate AS DOUBLE)) AS average_unemployed_count,
  avg(CAST(u.rate AS DOUBLE)) / 1900000.0 * 100 AS unemployment_rate_percentage
FROM fact_unemployment u LEFT JOIN dim_date d ON u.date_recorded_id = d.date_recorded_id GROUP BY d.year
"""

DEBT_MEASURES_BY_YEAR_SQL = """
SELECT d.year, d.quarter, CAST(count(*) AS BIGINT) AS debt_rows,
  avg(CAST(b.lower_bound AS DOUBLE)) AS average_lower_bound, avg(CAST(b.upper_bound AS DOUBLE)) AS average_upper_bound
FROM fact_debt b LEFT JOIN dim_date d ON b.date_recorded_id = d.date_recorded_id GROUP BY d.year, d.quarter
"""

HOUSING_MEASURES_SQL = """
CAST(sum(census_units) AS BIGINT) AS total_census_units,
CAST(sum(total_assisted_units) AS BIGINT) AS sum_total_assisted_units,
avg(CAST(rate AS DOUBLE)) AS average_affordable_rate
"""

HOUSING_MEASURES_BY_YEAR_SQL = f"""
SELECT d.year, CAST(count(*) AS BIGINT) AS towns, {HOUSING_MEASURES_SQL}
FROM fact_housing h LEFT JOIN dim_date d ON h.date_recorded_id = d.date_recorded_id GROUP BY d.year
"""

HOUSING_MEASURES_BY_TOWN_SQL = f"""
SELECT t.town_name, CAST(count(*) AS BIGINT) AS years, {HOUSING_MEASURES_SQL}
FROM fact_housing h LEFT JOIN dim_town t ON h.town_id = t.town_id GROUP BY t.town_name
"""

WAREHOUSE_MEASURE_TOTALS_SQL = f"""
SELECT * FROM (SELECT {SALES_MEASURES_SQL} FROM fact_sales)
CROSS JOIN (SELECT avg(CAST(rate AS DOUBLE)) AS average_unemployed_count,
                   avg(CAST(rate AS DOUBLE)) / 1900000.0 * 100 AS unemployment_rate_percentage FROM fact_unemployment)
CROSS JOIN (SELECT avg(CAST(lower_bound AS DOUBLE)) AS average_lower_bound,
                   avg(CAST(upper_bound AS DOUBLE)) AS average_upper_bound FROM fact_debt)
CROSS JOIN (SELECT {HOUSING_MEASURES_SQL} FROM fact_housing)
"""

DRILL_ACROSS_BY_YEAR_SQL = """
, s AS (SELECT d.year, CAST(count(*) AS BIGINT) AS total_transactions, CAST(sum(f.sales_amount) AS DECIMAL(25,2)) AS total_sales_volume
        FROM fact_sales f LEFT JOIN dim_date d USING (date_recorded_id) GROUP BY d.year),
u AS (SELECT d.year, avg(CAST(rate AS DOUBLE)) AS average_unemployed_count
      FROM fact_unemployment f LEFT JOIN dim_date d USING (date_recorded_id) GROUP BY d.year),
b AS (SELECT d.year, avg(CAST(lower_bound AS DOUBLE)) AS average_lower_bound, avg(CAST(upper_bound AS DOUBLE)) AS average_upper_bound
      FROM fact_debt f LEFT JOIN dim_date d USING (date_recorded_id) GROUP BY d.year),
h AS (SELECT d.year, CAST(sum(census_units) AS BIGINT) AS total_census_units, CAST(sum(total_assisted_units) AS BIGINT) AS sum_total_assisted_units
      FROM fact_housing f LEFT JOIN dim_date d USING (date_recorded_id) GROUP BY d.year),
y AS (SELECT year FROM s UNION SELECT year FROM u UNION SELECT year FROM b UNION SELECT year FROM h)
SELECT y.year, coalesce(s.total_transactions, 0) AS total_transactions, s.total_sales_volume, u.average_unemployed_count,
  b.average_lower_bound, b.average_upper_bound, h.total_census_units, h.sum_total_assisted_units
FROM y LEFT JOIN s ON y.year IS NOT DISTINCT FROM s.year LEFT JOIN u ON y.year IS NOT DISTINCT FROM u.year
LEFT JOIN b ON y.year IS NOT DISTINCT FROM b.year LEFT JOIN h ON y.year IS NOT DISTINCT FROM h.year
"""

DRILL_ACROSS_BY_MONTH_SQL = """
, s AS (SELECT d.year, d.month, CAST(count(*) AS BIGINT) AS total_transactions, CAST(sum(f.sales_amount) AS DECIMAL(25,2)) AS total_sales_volume,
               CAST(avg(f.sales_amount) AS DOUBLE) AS average_sale_price
        FROM fact_sales f LEFT JOIN dim_date d USING (date_recorded_id) GROUP BY d.year, d.month),
u AS (SELECT d.year, d.month, avg(CAST(rate AS DOUBLE)) AS average_unemployed_count
      FROM fact_unemployment f LEFT JOIN dim_date d USING (date_recorded_id) GROUP BY d.year, d.month),
b AS (SELECT d.year, d.month, avg(CAST(lower_bound AS DOUBLE)) AS average_lower_bound
      FROM fact_debt f LEFT JOIN dim_date d USING (date_recorded_id) GROUP BY d.year, d.month),
y AS (SELECT year, month FROM s UNION SELECT year, month FROM u UNION SELECT year, month FROM b)
SELECT y.year, y.month, coalesce(s.total_transactions, 0) AS total_transactions, s.total_sales_volume, s.average_sale_price,
  u.average_unemployed_count, b.average_lower_bound
FROM y LEFT JOIN s ON y.year IS NOT DISTINCT FROM s.year AND y.month IS NOT DISTINCT FROM s.month
LEFT JOIN u ON y.year IS NOT DISTINCT FROM u.year AND y.month IS NOT DISTINCT FROM u.month
LEFT JOIN b ON y.year IS NOT DISTINCT FROM b.year AND y.month IS NOT DISTINCT FROM b.month
"""

DRILL_ACROSS_BY_TOWN_YEAR_SQL = """
, s AS (SELECT t.town_name, d.year, CAST(count(*) AS BIGINT) AS total_transactions, CAST(sum(f.sales_amount) AS DECIMAL(25,2)) AS total_sales_volume
        FROM fact_sales f LEFT JOIN dim_date d USING (date_recorded_id) LEFT JOIN dim_address a USING (address_id)
        LEFT JOIN dim_town t ON a.town_id = t.town_id GROUP BY t.town_name, d.year),
h AS (SELECT t.town_name, d.year, CAST(sum(census_units) AS BIGINT) AS total_census_units,
             CAST(sum(total_assisted_units) AS BIGINT) AS sum_total_assisted_units, avg(CAST(rate AS DOUBLE)) AS average_affordable_rate
      FROM fact_housing f LEFT JOIN dim_date d USING (date_recorded_id) LEFT JOIN dim_town t ON f.town_id = t.town_id
      GROUP BY t.town_name, d.year),
k AS (SELECT town_name, year FROM s UNION SELECT town_name, year FROM h)
SELECT k.town_name, k.year, coalesce(s.total_transactions, 0) AS total_transactions, s.total_sales_volume,
  h.total_census_units, h.sum_total_assisted_units, h.average_affordable_rate
FROM k LEFT JOIN s ON k.town_name IS NOT DISTINCT FROM s.town_name AND k.year IS NOT DISTINCT FROM s.year
LEFT JOIN h ON k.town_name IS NOT DISTINCT FROM h.town_name AND k.year IS NOT DISTINCT FROM h.year
"""

SALES_BY_DATE_SPINE_SQL = """
SELECT m.year, m.month, coalesce(s.n, 0) AS total_transactions, s.v AS total_sales_volume
FROM (SELECT DISTINCT year, month FROM dim_date) m
LEFT JOIN (SELECT d.year, d.month, CAST(count(*) AS BIGINT) AS n, CAST(sum(f.sales_amount) AS DECIMAL(25,2)) AS v
           FROM fact_sales f JOIN dim_date d USING (date_recorded_id) GROUP BY d.year, d.month) s
  ON m.year = s.year AND m.month = s.month
"""

SALES_TIME_BUCKETS_SQL = """
SELECT CAST(date_trunc('week', d.full_date) AS DATE) AS bucket_start, CAST(count(*) AS BIGINT) AS total_transactions,
  CAST(sum(f.sales_amount) AS DECIMAL(25,2)) AS total_sales_volume, CAST(sum(f.assessed_value) AS DECIMAL(25,2)) AS total_assessed_value
FROM fact_sales f JOIN dim_date d USING (date_recorded_id) GROUP BY 1
"""


def sales_by_town_snowflake_sql() -> str:
    from parcelhouse.plans.reports import _cents_mean_sql
    return f"""
SELECT t.town_name, d.year, CAST(count(*) AS BIGINT) AS total_transactions,
  CAST(sum(f.sales_amount) AS DECIMAL(25,2)) AS total_sales_volume, {_cents_mean_sql('f.sales_amount')} AS avg_sale_price
FROM fact_sales f JOIN dim_date d USING (date_recorded_id) JOIN dim_address a USING (address_id)
JOIN dim_town t ON a.town_id = t.town_id GROUP BY t.town_name, d.year
"""
