"""Table checks that stand in for primary keys, foreign keys and column domains.

Each check returns the violating values as a DataFrame; an empty result
means the tables are sound. Loads run them before writing anything.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelhouse.schemas import DECIMAL_LIMITS, FOREIGN_KEYS, PRIMARY_KEYS, TEXT_LIMITS

PK_COLUMNS = ("table_name", "key_value", "occurrences")
FK_COLUMNS = ("table_name", "column_name", "key_value", "occurrences")
DOMAIN_COLUMNS = ("table_name", "column_name", "rule", "violations")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def primary_key_violations(tables: Mapping[str, DataFrame], keys: Mapping[str, str] = PRIMARY_KEYS) -> DataFrame:
    """Key values that are NULL or occur more than once, per table.

    All tables' keys are stacked and counted in one aggregation.
    """
    stacked = _union([
        df.select(F.lit(name).alias("table_name"), F.col(keys[name]).cast("long").alias("k"))
        for name, df in tables.items()
    ])
    return (
        stacked.groupBy("table_name", "k")
        .agg(F.count(F.lit(1)).cast("long").alias("occurrences"))
        .filter(F.col("k").isNull() | (F.col("occurrences") > 1))
        .select("table_name", F.col("k").cast("string").alias("key_value"), "occurrences")
    )


def foreign_key_violations(tables: Mapping[str, DataFrame], refs=FOREIGN_KEYS) -> DataFrame:
    """Non-NULL references with no row in the referenced table; NULL is allowed.

    All references are stacked and matched against all parent keys in one
    anti-join.
    """
    refs = [r for r in refs if r[0] in tables and r[2] in tables]
    children = _union([
        tables[child].filter(F.col(col).isNotNull()).select(
            F.lit(child).alias("table_name"), F.lit(col).alias("column_name"),
            F.lit(parent).alias("parent"), F.col(col).cast("long").alias("key_value"))
        for child, col, parent, _ in refs
    ]).groupBy("table_name", "column_name", "parent", "key_value").agg(
        F.count(F.lit(1)).cast("long").alias("occurrences"))
    parents = _union([
        tables[parent].select(F.lit(parent).alias("parent"), F.col(pkey).cast("long").alias("key_value"))
        for parent, pkey in sorted({(r[2], r[3]) for r in refs})
    ]).distinct()
    return children.join(parents, ["parent", "key_value"], "left_anti").select(
        "table_name", "column_name", "key_value", "occurrences")


def domain_violations(tables: Mapping[str, DataFrame], text_limits=TEXT_LIMITS, decimal_limits=DECIMAL_LIMITS) -> DataFrame:
    """Counts of values longer than their text limit or outside their decimal precision.

    Length counts characters. A value breaks ``decimal(p,s)`` when it needs
    more than ``p - s`` integer digits or more than ``s`` fraction digits.
    """
    checks: dict[str, list] = {}
    for table, col, limit in text_limits:
        checks.setdefault(table, []).append(
            (col, f"length>{limit}", F.count_if(F.length(F.col(col)) > limit))
        )
    for table, col, p, s in decimal_limits:
        c = F.col(col)
        exact = c.cast("decimal(38,18)")
        too_wide = F.abs(exact) >= F.lit(10 ** (p - s)).cast("decimal(38,18)")
        too_fine = F.round(exact, s) != exact
        bad = c.isNotNull() & (exact.isNull() | too_wide | too_fine)
        checks.setdefault(table, []).append((col, f"decimal({p},{s})", F.count_if(bad)))
    frames = []
    for table, items in checks.items():
        if table not in tables:
            continue
        # One pass per table: every rule's count in one aggregate, then one row per rule.
        row = tables[table].agg(F.array(*[
            F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"), agg.cast("long").alias("violations"))
            for col, rule, agg in items
        ]).alias("rules"))
        frames.append(row.select(F.explode("rules").alias("r")).select(
            F.lit(table).alias("table_name"), "r.column_name", "r.rule", "r.violations"))
    return _union(frames).filter(F.col("violations") > 0)


def blocking_domain_violations(tables: Mapping[str, DataFrame], strict_text: bool = False) -> DataFrame:
    """Domain violations that stop a write.

    Decimal precision always blocks. Text longer than its declared length
    blocks only with ``strict_text``: the delivered data carries long
    addresses, which are kept whole and reported by ``domain_violations``.
    """
    v = domain_violations(tables)
    return v if strict_text else v.filter(~F.col("rule").startswith("length"))


def assert_sound(tables: Mapping[str, DataFrame], strict_text: bool = False) -> None:
    """Raise if a key, reference or blocking domain check finds a violation.

    The three checks run as one query, so the tables are scanned together.
    """
    as_text = [
        primary_key_violations(tables).select(
            F.lit("primary key").alias("check"), "table_name", F.col("key_value").alias("detail"),
            F.col("occurrences").alias("n")),
        foreign_key_violations(tables).select(
            F.lit("foreign key").alias("check"), "table_name",
            F.concat_ws("=", "column_name", F.col("key_value").cast("string")).alias("detail"),
            F.col("occurrences").alias("n")),
        blocking_domain_violations(tables, strict_text).select(
            F.lit("domain").alias("check"), "table_name",
            F.concat_ws(" ", "column_name", "rule").alias("detail"), F.col("violations").alias("n")),
    ]
    found = _union(as_text)
    # One pass over every partition; details are fetched only when something is wrong.
    if found.count():
        raise ValueError(f"integrity check failed: {[tuple(r) for r in found.limit(10).collect()]}")


# Reference SQL (DuckDB) over the warehouse CTEs: fact_sales, fact_housing and the
# dimensions carry their keys there; the two indicator facts are numbered 1..n by
# construction and have no key column in that chain.
PRIMARY_KEY_VIOLATIONS_SQL = """
SELECT table_name, CAST(k AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM (
  SELECT 'dim_town' AS table_name, town_id AS k FROM dim_town
  UNION ALL SELECT 'dim_property_type', property_type_id FROM dim_property_type
  UNION ALL SELECT 'dim_date', date_recorded_id FROM dim_date
  UNION ALL SELECT 'dim_address', address_id FROM dim_address
  UNION ALL SELECT 'fact_real_estate_transaction', transaction_id FROM fact_sales
  UNION ALL SELECT 'fact_affordable_housing', affordable_housing_id FROM fact_housing)
GROUP BY table_name, k HAVING k IS NULL OR count(*) > 1
"""

FOREIGN_KEY_VIOLATIONS_SQL = """
SELECT table_name, column_name, CAST(v AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM (
  SELECT 'dim_address' AS table_name, 'town_id' AS column_name, town_id AS v FROM dim_address
    WHERE town_id IS NOT NULL AND town_id NOT IN (SELECT town_id FROM dim_town)
  UNION ALL SELECT 'fact_real_estate_transaction', 'date_recorded_id', date_recorded_id FROM fact_sales
    WHERE date_recorded_id IS NOT NULL AND date_recorded_id NOT IN (SELECT date_recorded_id FROM dim_date)
  UNION ALL SELECT 'fact_real_estate_transaction', 'address_id', address_id FROM fact_sales
    WHERE address_id IS NOT NULL AND address_id NOT IN (SELECT address_id FROM dim_address)
  UNION ALL SELECT 'fact_real_estate_transaction', 'property_type_id', property_type_id FROM fact_sales
    WHERE property_type_id IS NOT NULL AND property_type_id NOT IN (SELECT property_type_id FROM dim_property_type)
  UNION ALL SELECT 'fact_household_debt', 'date_recorded_id', date_recorded_id FROM fact_debt
    WHERE date_recorded_id IS NOT NULL AND date_recorded_id NOT IN (SELECT date_recorded_id FROM dim_date)
  UNION ALL SELECT 'fact_unemployment_rate', 'date_recorded_id', date_recorded_id FROM fact_unemployment
    WHERE date_recorded_id IS NOT NULL AND date_recorded_id NOT IN (SELECT date_recorded_id FROM dim_date)
  UNION ALL SELECT 'fact_affordable_housing', 'date_recorded_id', date_recorded_id FROM fact_housing
    WHERE date_recorded_id IS NOT NULL AND date_recorded_id NOT IN (SELECT date_recorded_id FROM dim_date)
  UNION ALL SELECT 'fact_affordable_housing', 'town_id', town_id FROM fact_housing
    WHERE town_id IS NOT NULL AND town_id NOT IN (SELECT town_id FROM dim_town))
GROUP BY table_name, column_name, v
"""

# Typed warehouse columns cannot break their decimal precision, so only text
# lengths can be reported here.
DOMAIN_VIOLATIONS_SQL = """
SELECT * FROM (
  SELECT 'dim_town' AS table_name, 'town_name' AS column_name, 'length>100' AS rule,
         CAST(count(*) FILTER (WHERE length(town_name) > 100) AS BIGINT) AS violations FROM dim_town
  UNION ALL SELECT 'dim_property_type', 'type', 'length>100', count(*) FILTER (WHERE length(type) > 100) FROM dim_property_type
  UNION ALL SELECT 'dim_address', 'address', 'length>255', count(*) FILTER (WHERE length(address) > 255) FROM dim_address)
WHERE violations > 0
"""
