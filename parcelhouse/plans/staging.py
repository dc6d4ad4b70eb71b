"""Staging: type and parse each raw table before it is modelled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelhouse.functions.cleaning import (
    NULL_TOKENS,
    finite_or_null,
    null_tokens,
    parse_iso_date_strict,
    parse_sale_date,
    point_token,
    quarter_start,
    round_half_up,
    zero_pad,
)
from parcelhouse.schemas import BOUND, HEADCOUNT, RATIO, SALES_TEXT_COLUMNS

DEFAULT_FIPS = "09"


def detokenize_sales(raw: DataFrame) -> DataFrame:
    """Raw sales with delivery tokens in text columns turned into NULL."""
    return raw.withColumns({c: null_tokens(c) for c in SALES_TEXT_COLUMNS if c in raw.columns})


def staged_sales(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per raw sale: lenient date, 4-place ratio, parsed point.

    Repeated deliveries stay separate rows; text is kept exactly. ``keep`` names
    further raw columns to carry along, with tokens in their text turned into NULL.
    """
    s = detokenize_sales(raw)
    return s.select(
        "src_seq",
        "serial_number",
        parse_sale_date("date_recorded").alias("sale_date"),
        "town",
        "address",
        "assessed_value",
        "sale_amount",
        round_half_up(finite_or_null("sales_ratio"), 4).try_cast(RATIO).alias("sales_ratio"),
        "property_type",
        point_token("location", 1).alias("longitude"),
        point_token("location", 2).alias("latitude"),
        *keep,
    )


def staged_unemployment(raw: DataFrame) -> DataFrame:
    """Monthly headcount with a strict ISO date; a bad date fails the job."""
    return raw.select(
        parse_iso_date_strict("observation_date", "observation_date").alias("observation_date"),
        round_half_up("unemployct", 4).cast(HEADCOUNT).alias("unemployed_count"),
    )


def staged_debt(raw: DataFrame, fips: str = DEFAULT_FIPS) -> DataFrame:
    """One state's quarterly debt bounds, dated at the first day of the quarter."""
    return raw.filter(zero_pad("state_fips", 2) == F.lit(fips)).select(
        "year",
        "qtr",
        quarter_start("year", "qtr").alias("quarter_start"),
        round_half_up("low", 4).cast(BOUND).alias("lower_bound"),
        round_half_up("high", 4).cast(BOUND).alias("upper_bound"),
    )


def _sum_or_zero(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def staged_housing(raw: DataFrame) -> DataFrame:
    """Housing rows summed per year and town name exactly as written."""
    return (
        raw.filter(F.col("year").isNotNull() & F.col("town").isNotNull())
        .groupBy("year", "town")
        .agg(
            _sum_or_zero("census_units").alias("census_units"),
            _sum_or_zero("total_assisted_units").alias("total_assisted_units"),
            F.count(F.lit(1)).alias("source_rows"),
        )
    )


def _sql_tokens_to_null(col: str) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
    return f"CASE WHEN {col} IN ({tokens}) THEN NULL ELSE {col} END AS {col}"


# Reference SQL (DuckDB) for the staged tables, over views named as the raw tables.
STAGED_SALES_SQL = r"""
SELECT src_seq, serial_number,
  CASE WHEN regexp_full_match(date_recorded, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(try_strptime(date_recorded, '%m/%d/%Y') AS DATE)
       WHEN regexp_full_match(date_recorded, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(date_recorded, '%Y-%m-%d') AS DATE) END AS sale_date,
  town, address, assessed_value, sale_amount,
  CASE WHEN isfinite(sales_ratio)
    THEN CAST(round(CAST(CAST(sales_ratio AS VARCHAR) AS DECIMAL(38,12)), 4) AS DECIMAL(15,4)) END AS sales_ratio,
  property_type,
  TRY_CAST(regexp_extract(location, 'POINT \(([0-9.\-]+) ([0-9.\-]+)\)', 1) AS DOUBLE) AS longitude,
  TRY_CAST(regexp_extract(location, 'POINT \(([0-9.\-]+) ([0-9.\-]+)\)', 2) AS DOUBLE) AS latitude
FROM (SELECT src_seq, serial_number, assessed_value, sale_amount, sales_ratio, {tokens} FROM property_sales)
"""

STAGED_UNEMPLOYMENT_SQL = """
SELECT CAST(strptime(observation_date, '%Y-%m-%d') AS DATE) AS observation_date,
       CAST(round(unemployct, 4) AS DECIMAL(14,4)) AS unemployed_count
FROM unemployment_counts
"""

STAGED_DEBT_SQL = """
SELECT year, qtr,
  CASE WHEN qtr BETWEEN 1 AND 4 THEN make_date(year, qtr * 3 - 2, 1) END AS quarter_start,
  CAST(round(low, 4) AS DECIMAL(10,4)) AS lower_bound,
  CAST(round(high, 4) AS DECIMAL(10,4)) AS upper_bound
FROM household_debt_bounds
WHERE (CASE WHEN length(state_fips) < 2 THEN lpad(state_fips, 2, '0') ELSE state_fips END) = '09'
"""

STAGED_HOUSING_SQL = """
SELECT year, town,
  CAST(coalesce(sum(census_units), 0) AS BIGINT) AS census_units,
  CAST(coalesce(sum(total_assisted_units), 0) AS BIGINT) AS total_assisted_units,
  CAST(count(*) AS BIGINT) AS source_rows
FROM affordable_housing_units
WHERE year IS NOT NULL AND town IS NOT NULL
GROUP BY year, town
"""


def staged_sales_sql() -> str:
    cols = ", ".join(_sql_tokens_to_null(c) for c in SALES_TEXT_COLUMNS)
    return STAGED_SALES_SQL.replace("{tokens}", cols)
