"""Runnable jobs: each takes a SparkSession and a folder of raw Parquet tables.

Every job reads the raw tables of the folder by name and returns one result
DataFrame; the warehouse is rebuilt from the raw tables inside the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelhouse.plans import analytics as A
from parcelhouse.plans import audits as Q
from parcelhouse.plans import geocodes as G
from parcelhouse.plans import market as MK
from parcelhouse.plans import measures as M
from parcelhouse.plans import models as ML
from parcelhouse.plans import panel as P
from parcelhouse.plans import reports as R
from parcelhouse.plans import repeat_sales as RS
from parcelhouse.plans import requests as RQ
from parcelhouse.plans import staging as S
from parcelhouse.plans import warehouse as W
from parcelhouse.operators import integrity as I
from parcelhouse.plans import storage as ST
from parcelhouse.session import job_output_folder
from parcelhouse.sources.raw import RawTables


def _raw(spark: SparkSession, folder: str) -> RawTables:
    return RawTables(spark, folder)


def _wh(spark: SparkSession, folder: str, **kw) -> W.Warehouse:
    return W.build_warehouse(_raw(spark, folder), **kw)


# Staging ------------------------------------------------------------------

def staged_sales(spark: SparkSession, folder: str) -> DataFrame:
    return S.staged_sales(_raw(spark, folder).property_sales)


def staged_unemployment(spark: SparkSession, folder: str) -> DataFrame:
    return S.staged_unemployment(_raw(spark, folder).unemployment_counts)


def staged_debt(spark: SparkSession, folder: str) -> DataFrame:
    return S.staged_debt(_raw(spark, folder).household_debt_bounds)


def staged_housing(spark: SparkSession, folder: str) -> DataFrame:
    return S.staged_housing(_raw(spark, folder).affordable_housing_units)


# Warehouse tables ------------------------------------------------------------

def dim_town(spark: SparkSession, folder: str) -> DataFrame:
    return W.dim_town(S.staged_sales(_raw(spark, folder).property_sales))


def dim_property_type(spark: SparkSession, folder: str) -> DataFrame:
    return W.dim_property_type(S.staged_sales(_raw(spark, folder).property_sales))


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder)["dim_date"]


def dim_address(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder)["dim_address"]


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).sales


def fact_sales_text_match(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder, match="text").sales


def fact_unemployment(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder)["fact_unemployment_rate"]


def fact_debt(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder)["fact_household_debt"]


def fact_housing(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder)["fact_affordable_housing"]


def fact_housing_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder, anchor="first_seen")["fact_affordable_housing"]


def housing_town_rejects(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return A.housing_town_rejects(S.staged_sales(raw.property_sales), raw.affordable_housing_units)


def housing_standardized_match(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return A.housing_standardized_match(W.build_warehouse(raw), raw.affordable_housing_units)


# Integrity ------------------------------------------------------------------

def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return I.primary_key_violations(_wh(spark, folder).tables)


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return I.foreign_key_violations(_wh(spark, folder).tables)


def domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    return I.domain_violations(_wh(spark, folder).tables)


# Reports ---------------------------------------------------------------------

def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return R.table_row_counts(_wh(spark, folder))


def missing_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    return R.missing_key_audit(_wh(spark, folder))


def yearly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return R.yearly_sales(_wh(spark, folder))


def top_towns(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_towns(_wh(spark, folder))


def top_sales_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_sales_ratios(_wh(spark, folder))


def yearly_unemployment(spark: SparkSession, folder: str) -> DataFrame:
    return R.yearly_unemployment(_wh(spark, folder))


def market_value_categories(spark: SparkSession, folder: str) -> DataFrame:
    return R.market_value_categories(_wh(spark, folder))


# Measures --------------------------------------------------------------------

def enriched_sales(spark: SparkSession, folder: str) -> DataFrame:
    return M.enriched_sales(_wh(spark, folder))


def sales_measures_by_town_year(spark: SparkSession, folder: str) -> DataFrame:
    return M.sales_measures_by_town_year(_wh(spark, folder))


def sales_measures_by_property_type(spark: SparkSession, folder: str) -> DataFrame:
    return M.sales_measures_by_property_type(_wh(spark, folder))


def sales_measures_by_market_category(spark: SparkSession, folder: str) -> DataFrame:
    return M.sales_measures_by_market_category(_wh(spark, folder))


def unemployment_measures_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return M.unemployment_measures_by_year(_wh(spark, folder))


def debt_measures_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return M.debt_measures_by_year(_wh(spark, folder))


def housing_measures_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return M.housing_measures_by_year(_wh(spark, folder))


def housing_measures_by_town(spark: SparkSession, folder: str) -> DataFrame:
    return M.housing_measures_by_town(_wh(spark, folder))


def warehouse_measure_totals(spark: SparkSession, folder: str) -> DataFrame:
    return M.warehouse_measure_totals(_wh(spark, folder))


def drill_across_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return M.drill_across_by_year(_wh(spark, folder))


def drill_across_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return M.drill_across_by_month(_wh(spark, folder))


def drill_across_by_town_year(spark: SparkSession, folder: str) -> DataFrame:
    return M.drill_across_by_town_year(_wh(spark, folder))


def sales_by_date_spine(spark: SparkSession, folder: str) -> DataFrame:
    return M.sales_by_date_spine(_wh(spark, folder))


def sales_time_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return M.sales_time_buckets(_wh(spark, folder))


def sales_by_town_snowflake(spark: SparkSession, folder: str) -> DataFrame:
    return M.sales_by_town_snowflake(_wh(spark, folder))


def metric_request(spark: SparkSession, folder: str) -> DataFrame:
    """Sales of homes beside unemployment, debt and affordable housing, per year and quarter."""
    measures = ["total_transactions", "average_sale_price", "average_unemployed_count", "average_lower_bound", "average_affordable_rate"]
    return RQ.metric_request(_wh(spark, folder), measures, by=["year", "quarter"], where={"type": ["Condo", "Single Family"]})


# Audits ----------------------------------------------------------------------

def sales_validation_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantine and clean sales tables; return the quarantine rows."""
    root = job_output_folder(spark, "sales_validation")
    return Q.write_validated_sales(
        _raw(spark, folder).property_sales, f"{root}/quarantine", f"{root}/clean")


def repeated_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return Q.repeated_deliveries(_raw(spark, folder).property_sales)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return Q.late_arrivals(_raw(spark, folder).property_sales)


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return Q.raw_column_profile(_raw(spark, folder).property_sales)


def unemployment_duplicate_months(spark: SparkSession, folder: str) -> DataFrame:
    return Q.unemployment_duplicate_months(S.staged_unemployment(_raw(spark, folder).unemployment_counts))


# Analytics -------------------------------------------------------------------

def town_name_standardize(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return A.town_name_standardize(raw.property_sales, raw.affordable_housing_units)


def repaired_financials(spark: SparkSession, folder: str) -> DataFrame:
    return A.repaired_financials(_wh(spark, folder))


def macro_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return A.macro_correlation(_wh(spark, folder))


def assessment_trends(spark: SparkSession, folder: str) -> DataFrame:
    return A.assessment_trends(_wh(spark, folder))


def investment_screen(spark: SparkSession, folder: str) -> DataFrame:
    return A.investment_screen(_wh(spark, folder))


def non_market_sales_flags(spark: SparkSession, folder: str) -> DataFrame:
    return A.non_market_sales_flags(_wh(spark, folder))


def unemployment_rate_dynamic(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return A.unemployment_rate_dynamic(raw.unemployment_counts, raw.labor_force_counts)


def undervalued_share_by_town_year(spark: SparkSession, folder: str) -> DataFrame:
    return A.undervalued_share_by_town_year(_wh(spark, folder))


def town_median_price_yoy(spark: SparkSession, folder: str) -> DataFrame:
    return A.town_median_price_yoy(_wh(spark, folder))


def hot_cold_towns(spark: SparkSession, folder: str) -> DataFrame:
    return A.hot_cold_towns(_wh(spark, folder))


def approx_distinct_addresses_by_town(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_distinct_addresses_by_town(S.staged_sales(_raw(spark, folder).property_sales))


def approx_price_quantiles_by_town_year(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_price_quantiles_by_town_year(_wh(spark, folder))


def address_geocode_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return A.address_geocode_conflicts(S.staged_sales(_raw(spark, folder).property_sales))


def missing_geocode_fill(spark: SparkSession, folder: str) -> DataFrame:
    return G.missing_geocode_fill(S.staged_sales(_raw(spark, folder).property_sales))


# Market sales and their surroundings --------------------------------------------

def comparable_sales(spark: SparkSession, folder: str) -> DataFrame:
    return MK.comparable_sales(_raw(spark, folder).property_sales)


def assessment_ratio_study(spark: SparkSession, folder: str) -> DataFrame:
    return MK.assessment_ratio_study(_raw(spark, folder).property_sales)


def sales_map_tiles(spark: SparkSession, folder: str) -> DataFrame:
    return MK.sales_map_tiles(S.staged_sales(_raw(spark, folder).property_sales))


def macro_impact_model(spark: SparkSession, folder: str) -> DataFrame:
    return P.macro_impact_model(spark, P.town_year_panel(_raw(spark, folder)))


# Property identity and repeat sales -------------------------------------------

def property_identity_components(spark: SparkSession, folder: str) -> DataFrame:
    return RS.property_identity_components(S.staged_sales(_raw(spark, folder).property_sales))


def repeat_sale_pairs(spark: SparkSession, folder: str) -> DataFrame:
    staged = S.staged_sales(_raw(spark, folder).property_sales)
    return RS.repeat_sale_pairs(staged, RS.property_identity_components(staged))


def repeat_sales_price_index(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder).property_sales
    staged = S.staged_sales(raw)
    pairs = RS.repeat_sale_pairs(staged, RS.property_identity_components(staged))
    return RS.repeat_sales_price_index(spark, raw, staged, pairs)


def sales_price_index_by_town(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat-sales price index per town and year, each town based at its first year."""
    raw = _raw(spark, folder).property_sales
    staged = S.staged_sales(raw)
    pairs = RS.repeat_sale_pairs(staged, RS.property_identity_components(staged))
    return RS.repeat_sales_price_index_by_town(raw, staged, pairs)


# Models ------------------------------------------------------------------------

def non_market_sale_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return ML.non_market_sale_classifier(_raw(spark, folder).property_sales)


def sale_price_estimator(spark: SparkSession, folder: str) -> DataFrame:
    return ML.sale_price_estimator(_raw(spark, folder).property_sales)


def unemployment_forecast(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return ML.unemployment_forecast(raw.unemployment_counts, raw.labor_force_counts)


def market_segment_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return ML.market_segment_clusters(_wh(spark, folder))


# Stored warehouse ---------------------------------------------------------------

def warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build, check and write the eight tables; summary of what was written."""
    return ST.write_warehouse(_wh(spark, folder), job_output_folder(spark, "warehouse_build"))


def warehouse_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the eight tables as headed CSV folders; rows written per table."""
    return ST.export_csv(_wh(spark, folder).tables, job_output_folder(spark, "warehouse_csv_export"))
