"""Free requests for the twelve measures: any grouping and filter, across facts of different grain.

A catalogue says which attributes and measures each fact has. A request is split by fact; each fact is
joined only with the dimensions that the request names, filtered, and aggregated on its own. The results are
then lined up on the grouping, so no fact weights another.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelhouse.functions.cleaning import market_value_category
from parcelhouse.operators.drill import combine_on_grain
from parcelhouse.plans import measures as M
from parcelhouse.plans.stored import StoredWarehouse
from parcelhouse.plans.warehouse import DEBT, HOUSING, SALES, UNEMPLOYMENT, Warehouse

DATE_ATTRIBUTES = ("date_recorded_id", "full_date", "day", "month", "quarter", "year")


@dataclass(frozen=True)
class Fact:
    """A fact's table, the attributes it can be grouped and filtered by, and its measures."""

    table: str
    attributes: tuple[str, ...]
    measures: tuple[str, ...]
    aggregates: Callable[[], list[Column]]


FACTS = (
    Fact(
        SALES,
        (*DATE_ATTRIBUTES, "town_name", "type", "address", "market_value_category"),
        ("total_transactions", "total_sales_volume", "average_sale_price", "total_assessed_value", "average_assessed_value"),
        M.exact_sales_measures,
    ),
    Fact(UNEMPLOYMENT, DATE_ATTRIBUTES, ("average_unemployed_count", "unemployment_rate_percentage"), M.unemployment_measures),
    Fact(DEBT, DATE_ATTRIBUTES, ("average_lower_bound", "average_upper_bound"), M.debt_measures),
    Fact(
        HOUSING,
        (*DATE_ATTRIBUTES, "town_name"),
        ("total_census_units", "sum_total_assisted_units", "average_affordable_rate"),
        M.housing_measures,
    ),
)


def metric_request(
    w: Warehouse | StoredWarehouse,
    measures: Sequence[str],
    by: Sequence[str] = (),
    where: Mapping[str, Sequence] | None = None,
    labor_force: float = M.DEFAULT_LABOR_FORCE,
) -> DataFrame:
    """``by`` and ``measures`` as columns, one row per combination of ``by`` found in any fact asked.

    ``where`` maps attributes to the values allowed; it restricts the facts that have the attribute, and NULL
    matches no value. A fact without rows for a combination has 0 ``total_transactions`` and NULL for all else. Fails if a
    measure or attribute is unknown or a chosen fact cannot be grouped by one of ``by``.
    """
    where = dict(where or {})
    known = {m for fact in FACTS for m in fact.measures}
    if not measures or len(set(measures)) < len(measures) or set(measures) - known:
        raise ValueError(f"choose each measure once, from {sorted(known)}; got {list(measures)}")
    chosen = [fact for fact in FACTS if set(fact.measures) & set(measures)]
    for fact in chosen:
        if lacking := [a for a in by if a not in fact.attributes]:
            raise ValueError(f"{fact.table} cannot be grouped by {lacking}")
    if unknown := set(where) - {a for fact in FACTS for a in fact.attributes}:
        raise ValueError(f"unknown attributes in the filter: {sorted(unknown)}")
    grain, parts = list(dict.fromkeys(by)) or ["whole"], []
    for fact in chosen:
        filters = {a: values for a, values in where.items() if a in fact.attributes}
        rows = w.described(fact.table, {*by, *filters}).withColumn("whole", F.lit(1))
        if fact.table == SALES:
            rows = rows.withColumn("market_value_category", market_value_category("sales_ratio"))
        for attribute, values in filters.items():
            rows = rows.filter(F.col(attribute).isin(*(v for v in values if v is not None)))
        aggregates = partial(fact.aggregates, labor_force) if fact.aggregates is M.unemployment_measures else fact.aggregates
        parts.append(rows.groupBy(*grain).agg(*aggregates()).select(*grain, *(m for m in fact.measures if m in measures)))
    if not by:  # without a grouping there is one row, also where no fact has any
        one = parts[0].sparkSession.range(1).select(F.lit(1).alias("whole"))
        parts.insert(0, one)
    zero = [m for m in measures if m == "total_transactions"]
    return combine_on_grain(parts, grain, zero_fill=zero).select(*dict.fromkeys(by), *measures)


# Reference SQL (DuckDB) over the enriched sales of the warehouse, for a request by year and quarter of two property types.
METRIC_REQUEST_SQL = """
, s AS (SELECT year, quarter, count(*) AS n, CAST(avg(sales_amount) AS DOUBLE) AS price FROM enriched_sales
        WHERE type IN ('Condo', 'Single Family') GROUP BY year, quarter),
u AS (SELECT d.year, d.quarter, avg(CAST(rate AS DOUBLE)) AS v FROM fact_unemployment LEFT JOIN dim_date d USING (date_recorded_id) GROUP BY 1, 2),
b AS (SELECT d.year, d.quarter, avg(CAST(lower_bound AS DOUBLE)) AS v FROM fact_debt LEFT JOIN dim_date d USING (date_recorded_id) GROUP BY 1, 2),
h AS (SELECT d.year, d.quarter, avg(CAST(rate AS DOUBLE)) AS v FROM fact_housing LEFT JOIN dim_date d USING (date_recorded_id) GROUP BY 1, 2),
k AS (SELECT year, quarter FROM s UNION SELECT year, quarter FROM u UNION SELECT year, quarter FROM b UNION SELECT year, quarter FROM h)
SELECT k.year, k.quarter, CAST(coalesce(s.n, 0) AS BIGINT) AS total_transactions, s.price AS average_sale_price,
  u.v AS average_unemployed_count, b.v AS average_lower_bound, h.v AS average_affordable_rate
FROM k LEFT JOIN s ON k.year IS NOT DISTINCT FROM s.year AND k.quarter IS NOT DISTINCT FROM s.quarter
LEFT JOIN u ON k.year IS NOT DISTINCT FROM u.year AND k.quarter IS NOT DISTINCT FROM u.quarter
LEFT JOIN b ON k.year IS NOT DISTINCT FROM b.year AND k.quarter IS NOT DISTINCT FROM b.quarter
LEFT JOIN h ON k.year IS NOT DISTINCT FROM h.year AND k.quarter IS NOT DISTINCT FROM h.quarter
"""
