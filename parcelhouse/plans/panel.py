"""How the economy relates to sales: a regression over towns and years.

Every town has a constant of its own, which subtracting the town's means takes out. What is left to
solve are four unknowns from sums of products, so only one row of sums reaches the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelhouse.functions.cleaning import clean_town
from parcelhouse.plans.market import MIN_PRICE, market_sales
from parcelhouse.plans.measures import DEFAULT_LABOR_FORCE
from parcelhouse.plans.staging import DEFAULT_FIPS, staged_debt, staged_housing, staged_unemployment
from parcelhouse.plans.warehouse import housing_rate
from parcelhouse.sources.raw import RawTables

FACTORS = ("unemployment", "debt", "affordable", "trend")
OUTCOMES = ("volume", "price")


def town_year_panel(raw: RawTables, labor_force: float = DEFAULT_LABOR_FORCE, fips: str = DEFAULT_FIPS, min_price: float = MIN_PRICE) -> DataFrame:
    """One row per cleaned town and year with market sales: both outcomes and the four factors, NULL where a source has no value."""
    sales = market_sales(raw.property_sales, min_price).filter("town IS NOT NULL AND sale_date IS NOT NULL")
    panel = sales.groupBy(clean_town("town").alias("town"), F.year("sale_date").alias("year")).agg(
        F.log(F.count(F.lit(1)).cast("double")).alias("volume"), F.avg(F.log(F.col("sale_amount").cast("double"))).alias("price")
    )
    jobless = staged_unemployment(raw.unemployment_counts).groupBy(F.year("observation_date").alias("year")).agg(
        (F.avg(F.col("unemployed_count").cast("double")) / labor_force * 100).alias("unemployment")
    )
    debt = staged_debt(raw.household_debt_bounds, fips).groupBy(F.year("quarter_start").alias("year")).agg(
        F.avg(F.col("lower_bound").cast("double")).alias("debt")
    )
    housing = staged_housing(raw.affordable_housing_units).groupBy(clean_town("town").alias("town"), "year").agg(
        F.sum("census_units").alias("census_units"), F.sum("total_assisted_units").alias("total_assisted_units")
    ).select("town", "year", housing_rate().cast("double").alias("affordable"))
    joined = panel.join(jobless, "year", "left").join(debt, "year", "left").join(housing, ["town", "year"], "left")
    return joined.withColumn("trend", F.col("year").cast("double"))


def solve(products: np.ndarray, sizes: np.ndarray, outcome: np.ndarray, square: float, free: int) -> list[tuple[float | None, float | None]]:
    """Coefficient and classical standard error of each factor, None where the data don't determine them.

    ``products`` and ``outcome`` hold the sums of products of the centred factors among themselves and with the
    centred outcome, ``square`` that of the outcome with itself, ``sizes`` the factors' uncentred squares,
    and ``free`` the observations less the constants.
    """
    spread = np.diag(products)
    varied = spread > 1e-24 * np.maximum(sizes, 1e-300)  # what rounding leaves of a constant is less
    scale = np.where(varied, np.sqrt(np.where(varied, spread, 1.0)), 1.0)
    values, vectors = np.linalg.eigh(np.where(np.outer(varied, varied), products, 0.0) / np.outer(scale, scale))
    kept = values > 1e-10
    determined = (np.abs(vectors[:, ~kept]) < 1e-6).all(axis=1)
    inverse = (vectors[:, kept] / values[kept]) @ vectors[:, kept].T
    slopes = inverse @ (np.where(varied, outcome, 0.0) / scale)
    left = free - int(kept.sum())
    rest = max(0.0, square - float(slopes @ (outcome / scale)))
    errors = np.sqrt(np.maximum(np.diag(inverse), 0.0) * rest / left) if left > 0 else np.full(len(slopes), np.nan)
    return [
        (float(b / s), float(e / s) if left > 0 else None) if known else (None, None)
        for b, e, s, known in zip(slopes, errors, scale, determined, strict=True)
    ]


def macro_impact_model(spark: SparkSession, panel: DataFrame) -> DataFrame:
    """``(outcome, factor, coefficient, standard_error, observations)`` of least squares with one constant per town.

    Rows of ``panel`` that lack a factor are left out.
    """
    names = [*FACTORS, *OUTCOMES]
    town = Window.partitionBy("town")
    whole = panel.dropna(subset=list(FACTORS))
    centred = whole.select("town", *FACTORS, *((F.col(c) - F.avg(c).over(town)).alias(f"{c}_") for c in names))
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    sums = centred.agg(
        F.count(F.lit(1)), F.count_distinct("town"), *(F.sum(F.col(c) * F.col(c)) for c in FACTORS), *(F.sum(F.col(f"{a}_") * F.col(f"{b}_")) for a, b in pairs)
    ).first()
    observations, towns, *numbers = [0.0 if s is None else s for s in sums]
    sizes, k = np.array(numbers[: len(FACTORS)]), len(FACTORS)
    product = np.zeros((len(names), len(names)))
    for (a, b), value in zip(pairs, numbers[k:], strict=True):
        i, j = names.index(a), names.index(b)
        product[i, j] = product[j, i] = value
    rows = []
    for i, outcome in enumerate(OUTCOMES, start=k):
        fitted = solve(product[:k, :k], sizes, product[:k, i], product[i, i], observations - towns)
        rows.extend((outcome, factor, *pair, int(observations)) for factor, pair in zip(FACTORS, fitted, strict=True))
    return spark.createDataFrame(rows, "outcome string, factor string, coefficient double, standard_error double, observations bigint")
