"""Learned jobs: shape of the forecast and sense of the town segments."""
import datetime as dt
import os
from collections import Counter

from parcelhouse import jobs


def test_no_segment_is_a_single_town(spark):
    rows = jobs.market_segment_clusters(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).collect()
    assert len({r.town_name for r in rows}) == len(rows)
    assert min(Counter(r.segment for r in rows).values()) > 1


def test_empty_tables_give_no_rows(spark, sf001, tmp_path):
    for name in ("property_sales", "unemployment_counts", "labor_force_counts", "household_debt_bounds", "affordable_housing_units"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    columns = {
        jobs.non_market_sale_classifier: ["src_seq", "score"],
        jobs.sale_price_estimator: ["src_seq", "predicted_price"],
        jobs.unemployment_forecast: ["forecast_month", "horizon", "forecast_unemployed_count"],
        jobs.market_segment_clusters: ["town_name", "segment", "sales", "mean_log_price", "median_ratio", "sales_per_year"],
    }
    for job, names in columns.items():
        found = job(spark, str(tmp_path))
        assert (found.columns, found.count()) == (names, 0)
