"""Reference SQL for DuckDB, composed from the constants beside each query.

Each entry is a complete statement over views named as the raw tables. The
tests run it next to the Spark job and compare the two results.
"""

from __future__ import annotations

from parcelhouse.operators import integrity as I
from parcelhouse.plans import analytics as A
from parcelhouse.plans import audits as Q
from parcelhouse.plans import geocodes as G
from parcelhouse.plans import market as MK
from parcelhouse.plans import measures as M
from parcelhouse.plans import reports as R
from parcelhouse.plans import requests as RQ
from parcelhouse.plans import staging as S
from parcelhouse.functions.cleaning import NULL_TOKENS
from parcelhouse.plans.warehouse import FACT_HOUSING_COLUMNS_SQL, warehouse_sql


def _wh(select: str, **kw) -> str:
    return warehouse_sql(**kw) + "\n" + select


def _enriched(select: str) -> str:
    return warehouse_sql() + ",\n" + M.ENRICHED_SALES_SQL + "\n" + select


def _staged(sql: str) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
    return (sql.replace("{staged_sales}", S.staged_sales_sql())
            .replace("{staged_unemployment}", S.STAGED_UNEMPLOYMENT_SQL).replace("{tokens}", tokens))


def reference_statements() -> dict[str, str]:
    return {
        "comparable_sales": _staged(MK.COMPARABLE_SALES_SQL),
        "assessment_ratio_study": _staged(MK.ASSESSMENT_RATIO_STUDY_SQL.replace("{clean_town}", A.clean_town_sql("town"))),
        "missing_geocode_fill": _staged(
            G.MISSING_GEOCODE_FILL_SQL.replace("{clean_town}", A.clean_town_sql("town")).replace("{clean_address}", A.clean_address_sql("address"))),
        "sales_map_tiles": _enriched(MK.SALES_MAP_TILES_SQL),
        "metric_request": _enriched(RQ.METRIC_REQUEST_SQL),
        "repeated_deliveries": Q.REPEATED_DELIVERIES_SQL,
        "late_arrivals": _staged(Q.LATE_ARRIVALS_SQL),
        "unemployment_duplicate_months": _staged(Q.UNEMPLOYMENT_DUPLICATE_MONTHS_SQL),
        "sales_validation_quarantine": _staged(Q.SALES_VALIDATION_QUARANTINE_SQL),
        "housing_town_rejects": _wh(A.HOUSING_TOWN_REJECTS_SQL),
        "repaired_financials": _wh(A.REPAIRED_FINANCIALS_SQL),
        "assessment_trends": _enriched(A.ASSESSMENT_TRENDS_SQL),
        "investment_screen": _enriched(A.INVESTMENT_SCREEN_SQL),
        "undervalued_share_by_town_year": _enriched(A.UNDERVALUED_SHARE_SQL),
        "town_median_price_yoy": _enriched(A.TOWN_MEDIAN_PRICE_YOY_SQL),
        "non_market_sales_flags": _enriched(A.NON_MARKET_SALES_FLAGS_SQL),
        "hot_cold_towns": _enriched(A.HOT_COLD_TOWNS_SQL),
        "unemployment_rate_dynamic": _staged(A.UNEMPLOYMENT_RATE_DYNAMIC_SQL),
        "town_name_standardize": _staged(A.TOWN_NAME_STANDARDIZE_SQL),
        "raw_column_profile": _staged(Q.raw_column_profile_sql()),
        "primary_key_violations": _wh(I.PRIMARY_KEY_VIOLATIONS_SQL),
        "foreign_key_violations": _wh(I.FOREIGN_KEY_VIOLATIONS_SQL),
        "domain_violations": _wh(I.DOMAIN_VIOLATIONS_SQL),
        "housing_standardized_match": _wh(A.HOUSING_STANDARDIZED_MATCH_SQL),
        "macro_correlation": (
            "WITH monthly AS (" + _wh(M.DRILL_ACROSS_BY_MONTH_SQL) + ")\n" + A.MACRO_CORRELATION_SQL),
        "staged_sales": S.staged_sales_sql(),
        "staged_unemployment": S.STAGED_UNEMPLOYMENT_SQL,
        "staged_debt": S.STAGED_DEBT_SQL,
        "staged_housing": S.STAGED_HOUSING_SQL,
        "dim_town": _wh("SELECT * FROM dim_town"),
        "dim_property_type": _wh("SELECT * FROM dim_property_type"),
        "dim_date": _wh("SELECT * FROM dim_date"),
        "dim_address": _wh("SELECT * FROM dim_address"),
        "fact_sales": _wh("SELECT * FROM fact_sales"),
        "fact_sales_text_match": _wh("SELECT * FROM fact_sales", match="text"),
        "fact_housing": _wh(FACT_HOUSING_COLUMNS_SQL),
        "fact_housing_first_seen": _wh(FACT_HOUSING_COLUMNS_SQL, anchor="first_seen"),
        "table_row_counts": _wh(R.TABLE_ROW_COUNTS_SQL),
        "missing_key_audit": _wh(R.MISSING_KEY_AUDIT_SQL),
        "yearly_sales": _wh(R.YEARLY_SALES_SQL),
        "top_towns": _wh(R.TOP_TOWNS_SQL),
        "top_sales_ratios": _wh(R.TOP_SALES_RATIOS_SQL),
        "yearly_unemployment": _wh(R.YEARLY_UNEMPLOYMENT_SQL),
        "market_value_categories": _wh(R.MARKET_VALUE_CATEGORIES_SQL),
        "enriched_sales": _enriched("SELECT * FROM enriched_sales"),
        "sales_measures_by_town_year": _enriched(M.SALES_MEASURES_BY_TOWN_YEAR_SQL),
        "sales_measures_by_property_type": _enriched(M.SALES_MEASURES_BY_PROPERTY_TYPE_SQL),
        "sales_measures_by_market_category": _enriched(M.SALES_MEASURES_BY_MARKET_CATEGORY_SQL),
        "unemployment_measures_by_year": _wh(M.UNEMPLOYMENT_MEASURES_BY_YEAR_SQL),
        "debt_measures_by_year": _wh(M.DEBT_MEASURES_BY_YEAR_SQL),
        "housing_measures_by_year": _wh(M.HOUSING_MEASURES_BY_YEAR_SQL),
        "housing_measures_by_town": _wh(M.HOUSING_MEASURES_BY_TOWN_SQL),
        "warehouse_measure_totals": _wh(M.WAREHOUSE_MEASURE_TOTALS_SQL),
        "drill_across_by_year": _wh(M.DRILL_ACROSS_BY_YEAR_SQL),
        "drill_across_by_month": _wh(M.DRILL_ACROSS_BY_MONTH_SQL),
        "drill_across_by_town_year": _wh(M.DRILL_ACROSS_BY_TOWN_YEAR_SQL),
        "sales_by_date_spine": _wh(M.SALES_BY_DATE_SPINE_SQL),
        "sales_time_buckets": _wh(M.SALES_TIME_BUCKETS_SQL),
        "sales_by_town_snowflake": _wh(M.sales_by_town_snowflake_sql()),
    }
