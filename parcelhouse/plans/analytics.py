"""Market analytics over the warehouse: cleaning for joins, trends, screens, flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelhouse.functions.cleaning import (
    UNDERVALUED, MARKET_VALUE, OVERVALUED, clean_address, clean_town, round_half_up, year_start,
)
from parcelhouse.operators.quantiles import exact_percentiles
from parcelhouse.plans.measures import drill_across_by_month, enriched_sales
from parcelhouse.plans.staging import staged_housing, staged_unemployment
from parcelhouse.plans.warehouse import SALES, Warehouse, dim_town, fact_housing
from parcelhouse.schemas import RATIO
from parcelhouse.session import materialize

EARTH_RADIUS_KM = 6371.0088


def town_name_standardize(sales_raw: DataFrame, housing_raw: DataFrame) -> DataFrame:
    """Each raw town spelling of sales and housing with its cleaned name and row count."""
    parts = [
        (sales_raw.select("town"), "sales"),
        (housing_raw.select("town"), "housing"),
    ]
    out = None
    for df, source in parts:
        g = df.filter(F.col("town").isNotNull()).groupBy(F.col("town").alias("raw_town")).agg(
            F.count(F.lit(1)).cast("long").alias("rows")
        ).select(F.lit(source).alias("source"), "raw_town", clean_town("raw_town").alias("clean_town"), "rows")
        out = g if out is None else out.unionByName(g)
    return out


def housing_town_rejects(sales_staged: DataFrame, housing_raw: DataFrame) -> DataFrame:
    """Housing town names that match no sales town exactly, with what they carry."""
    towns = dim_town(sales_staged).select(F.col("town_name").alias("town"))
    h = housing_raw.filter(F.col("town").isNotNull())
    return h.join(towns, "town", "left_anti").groupBy("town").agg(
        F.count(F.lit(1)).cast("long").alias("rejected_rows"),
        F.coalesce(F.sum("census_units"), F.lit(0)).cast("long").alias("census_units"),
        F.coalesce(F.sum("total_assisted_units"), F.lit(0)).cast("long").alias("total_assisted_units"),
        F.min("year").cast("int").alias("first_year"),
        F.max("year").cast("int").alias("last_year"),
    )


def housing_standardized_match(w: Warehouse, housing_raw: DataFrame) -> DataFrame:
    """Housing fact with both sides' town names cleaned before matching."""
    towns = (
        w["dim_town"].groupBy(clean_town("town_name").alias("clean"))
        .agg(F.min("town_id").alias("town_id"))
    )
    matched = (
        staged_housing(housing_raw)
        .withColumn("clean", clean_town("town"))
        .join(towns, "clean")
        .select("year", "town_id", "census_units", "total_assisted_units")
    )
    return fact_housing(matched, w["dim_date"], "year_start")


def repaired_financials(w: Warehouse) -> DataFrame:
    """Ratios filled from assessed value over price, with money and mismatch flags."""
    s = w.described(SALES, ["transaction_id"])
    computed = F.when(
        F.col("sales_amount") != 0, round_half_up(F.try_divide("assessed_value", "sales_amount"), 4)
    ).try_cast(RATIO)
    s = s.withColumn("computed_ratio", computed)
    return s.select(
        "transaction_id",
        "computed_ratio",
        F.coalesce("sales_ratio", "computed_ratio").alias("sales_ratio_repaired"),
        F.when(F.col("sales_ratio").isNotNull(), "given")
        .when(F.col("computed_ratio").isNotNull(), "computed")
        .otherwise("none").alias("ratio_source"),
        (
            F.col("sales_amount").isNull() | F.col("assessed_value").isNull()
            | (F.col("sales_amount") == 0) | (F.col("assessed_value") == 0)
        ).alias("blank_money"),
        F.coalesce(
            F.abs(F.col("sales_ratio") - F.col("computed_ratio")) > F.lit(0.0001).cast("decimal(15,4)"),
            F.lit(False),
        ).alias("ratio_mismatch"),
    )


def _pearson(x: str, y: str) -> F.Column:
    sx, sy = F.stddev_samp(F.col(x).cast("double")), F.stddev_samp(F.col(y).cast("double"))
    cov = F.covar_samp(F.col(x).cast("double"), F.col(y).cast("double"))
    return F.when((F.count(F.lit(1)) >= 2) & (sx > 0) & (sy > 0), cov / (sx * sy))


def macro_correlation(w: Warehouse) -> DataFrame:
    """Pearson correlation of monthly sales measures with the unemployed headcount."""
    monthly = materialize(drill_across_by_month(w))
    out = None
    for m in ("total_transactions", "total_sales_volume", "average_sale_price"):
        pairs = monthly.filter(F.col(m).isNotNull() & F.col("average_unemployed_count").isNotNull())
        r = pairs.agg(
            F.lit(m).alias("measure"),
            F.count(F.lit(1)).cast("long").alias("months"),
            _pearson(m, "average_unemployed_count").alias("correlation"),
        )
        out = r if out is None else out.unionByName(r)
    return out


def _prior_year(df: DataFrame, key: str, value: str, prior: str) -> DataFrame:
    """Attach the same key's ``value`` from the previous calendar year (no gap bridging)."""
    prev = df.select(key, (F.col("year") + 1).alias("year"), F.col(value).alias(prior))
    return df.join(prev, [key, "year"], "left")


def _change_pct(cur: str, prior: str) -> F.Column:
    return F.when(F.col(prior).isNotNull() & (F.col(prior) != 0), (F.col(cur) - F.col(prior)) / F.col(prior) * 100)


def assessment_trends(w: Warehouse) -> DataFrame:
    """Mean assessed value per town and year, with change from the previous year."""
    e = enriched_sales(w, numbered=False).filter(F.col("town_name").isNotNull() & F.col("year").isNotNull())
    g = e.groupBy("town_name", "year").agg(
        F.try_divide(F.sum("assessed_value"), F.count("assessed_value")).cast("double").alias("average_assessed_value")
    )
    return _prior_year(g, "town_name", "average_assessed_value", "prior_average").select(
        "town_name", "year", "average_assessed_value", "prior_average",
        _change_pct("average_assessed_value", "prior_average").alias("change_pct"),
    )


def investment_screen(w: Warehouse, k: int = 5, year: int | None = None) -> DataFrame:
    """Per town, the ``k`` lowest-ratio undervalued sales."""
    e = enriched_sales(w).filter(
        F.col("town_name").isNotNull() & (F.col("market_value_category") == UNDERVALUED)
    )
    if year is not None:
        e = e.filter(F.col("year") == year)
    rank = Window.partitionBy("town_name").orderBy(F.asc("sales_ratio"), F.asc("transaction_id"))
    return (
        e.withColumn("position", F.row_number().over(rank).cast("int"))
        .filter(F.col("position") <= k)
        .select("town_name", "position", "transaction_id", "sales_ratio", "sales_amount", "assessed_value")
    )


def non_market_sales_flags(w: Warehouse) -> DataFrame:
    """Sales whose ratio lies beyond 1.5 interquartile ranges of its town and year."""
    e = enriched_sales(w).filter(
        F.col("sales_ratio").isNotNull() & F.col("town_name").isNotNull() & F.col("year").isNotNull()
    )
    e = materialize(e.select("transaction_id", "town_name", "year", "sales_ratio"))
    q = exact_percentiles(e, ["town_name", "year"], "sales_ratio", {"q1": 0.25, "q3": 0.75})
    j = e.join(q, ["town_name", "year"])
    r = F.col("sales_ratio").cast("double")
    iqr = F.col("q3") - F.col("q1")
    direction = F.when(r < F.col("q1") - 1.5 * iqr, "low").when(r > F.col("q3") + 1.5 * iqr, "high")
    return j.withColumn("direction", direction).filter(F.col("direction").isNotNull()).select(
        "transaction_id", "town_name", "year", "sales_ratio", "q1", "q3", "direction"
    )


def unemployment_rate_dynamic(unemployment_raw: DataFrame, labor_raw: DataFrame) -> DataFrame:
    """Monthly unemployment rate against that month's labour force."""
    u = staged_unemployment(unemployment_raw).groupBy("observation_date").agg(
        F.avg(F.col("unemployed_count").cast("double")).alias("average_unemployed_count")
    )
    lf = labor_raw.select(F.col("observation_date").alias("_d"), "labor_force")
    j = u.join(lf, F.date_format("observation_date", "yyyy-MM-dd") == F.col("_d"), "left")
    return j.select(
        "observation_date", "average_unemployed_count", "labor_force",
        F.when(F.col("labor_force") != 0, F.col("average_unemployed_count") / F.col("labor_force") * 100)
        .alias("unemployment_rate_percentage"),
    )


def undervalued_share_by_town_year(w: Warehouse) -> DataFrame:
    """Share of each town's yearly sales in each market value category."""
    e = enriched_sales(w, numbered=False).filter(F.col("town_name").isNotNull() & F.col("year").isNotNull())
    cat = F.col("market_value_category")
    return e.groupBy("town_name", "year").agg(
        F.count(F.lit(1)).cast("long").alias("total_transactions"),
        F.count_if(cat == UNDERVALUED).cast("long").alias("undervalued"),
        F.count_if(cat == MARKET_VALUE).cast("long").alias("market_value"),
        F.count_if(cat == OVERVALUED).cast("long").alias("overvalued"),
    ).withColumn("undervalued_share", F.col("undervalued") / F.col("total_transactions"))


def town_median_price_yoy(w: Warehouse) -> DataFrame:
    """Exact median sale price per town and year, with change from the previous year."""
    e = enriched_sales(w, numbered=False).filter(F.col("town_name").isNotNull() & F.col("year").isNotNull())
    med = exact_percentiles(e, ["town_name", "year"], "sales_amount", {"median_price": 0.5}, count_name="sales")
    return _prior_year(med, "town_name", "median_price", "prior_median").select(
        "town_name", "year", "sales", "median_price", "prior_median",
        _change_pct("median_price", "prior_median").alias("change_pct"),
    )


def hot_cold_towns(w: Warehouse, year: int | None = None, k: int = 10) -> DataFrame:
    """Towns whose sales count grew (hot) or fell (cold) most from year Y-1 to Y."""
    e = enriched_sales(w, numbered=False).filter(F.col("town_name").isNotNull())
    if year is None:
        year = w.described(SALES, ["year"]).agg(F.max("year")).first()[0]
    if year is None:
        return e.sparkSession.createDataFrame(
            [], "list string, position int, town_name string, sales_y bigint, sales_prior bigint, growth double"
        )
    g = e.filter(F.col("year").isin(year, year - 1)).groupBy("town_name").agg(
        F.count_if(F.col("year") == year).cast("long").alias("sales_y"),
        F.count_if(F.col("year") == year - 1).cast("long").alias("sales_prior"),
    ).withColumn("growth", F.when(F.col("sales_prior") != 0, F.col("sales_y") / F.col("sales_prior") - 1))
    g = g.filter(F.col("growth").isNotNull())
    out = None
    for name, order in (("hot", F.desc("growth")), ("cold", F.asc("growth"))):
        top = g.orderBy(order, F.asc("town_name")).limit(k)
        ranked = top.select(
            F.lit(name).alias("list"),
            F.row_number().over(Window.orderBy(order, F.asc("town_name"))).cast("int").alias("position"),
            "town_name", "sales_y", "sales_prior", "growth",
        )
        out = ranked if out is None else out.unionByName(ranked)
    return out


def approx_distinct_addresses_by_town(sales_staged: DataFrame, lg_size: int = 16) -> DataFrame:
    """Distinct address texts per town from a theta sketch of up to ``2**lg_size`` addresses.

    Sketches are merged map-side, so only they cross the network. A sketch counts exactly until it is
    full; beyond that its relative standard error is ``2**(-lg_size / 2)``.
    """
    s = sales_staged.filter(F.col("town").isNotNull() & F.col("address").isNotNull())
    sketch = F.theta_sketch_estimate(F.theta_sketch_agg("address", lg_size))
    return s.groupBy("town").agg(
        F.count(F.lit(1)).cast("long").alias("exact_rows"), sketch.cast("double").alias("estimated_addresses")
    )


def approx_price_quantiles_by_town_year(w: Warehouse, accuracy: int = 10000) -> DataFrame:
    """Quartiles of sale price per town and year from a mergeable quantile sketch."""
    e = enriched_sales(w, numbered=False).filter(
        F.col("town_name").isNotNull() & F.col("year").isNotNull() & F.col("sales_amount").isNotNull()
    )
    q = F.percentile_approx("sales_amount", [0.25, 0.5, 0.75], accuracy)
    return e.groupBy("town_name", "year").agg(F.count(F.lit(1)).cast("long").alias("sales"), q.alias("q")).select(
        "town_name", "year", "sales",
        F.col("q")[0].cast("decimal(15,2)").alias("p25"),
        F.col("q")[1].cast("decimal(15,2)").alias("p50"),
        F.col("q")[2].cast("decimal(15,2)").alias("p75"),
    )


def _haversine_km(lon1, lat1, lon2, lat2) -> F.Column:
    rad = F.lit(3.141592653589793 / 180.0)
    dlat = (lat2 - lat1) * rad
    dlon = (lon2 - lon1) * rad
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(lat1 * rad) * F.cos(lat2 * rad) * F.pow(F.sin(dlon / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def address_geocode_conflicts(sales_staged: DataFrame) -> DataFrame:
    """Cleaned town and address keys whose records carry two or more distinct points.

    Points are first reduced to the distinct points of each key, so the
    pairwise distance is taken over the few geocodes of one address, never
    over its rows.
    """
    s = sales_staged.filter(
        F.col("town").isNotNull() & F.col("address").isNotNull()
        & F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    ).select(
        clean_town("town").alias("clean_town"), clean_address("address").alias("clean_address"),
        "longitude", "latitude",
    )
    points = s.groupBy("clean_town", "clean_address", "longitude", "latitude").agg(F.count(F.lit(1)).alias("n"))
    per_key = points.groupBy("clean_town", "clean_address").agg(
        F.count(F.lit(1)).cast("long").alias("points"),
        F.sum("n").cast("long").alias("rows"),
        F.collect_list(F.struct("longitude", "latitude")).alias("pts"),
    ).filter(F.col("points") >= 2)
    far = F.aggregate(
        F.col("pts"), F.lit(0.0),
        lambda acc, p: F.greatest(acc, F.aggregate(
            F.col("pts"), F.lit(0.0),
            lambda acc2, q: F.greatest(acc2, _haversine_km(p["longitude"], p["latitude"], q["longitude"], q["latitude"])),
        )),
    )
    return per_key.select("clean_town", "clean_address", "points", "rows", far.alias("max_distance_km"))


# Reference SQL (DuckDB). Statements starting with a comma extend the warehouse
# CTE chain (and ``enriched_sales``); the others stand alone over the raw views.
HOUSING_TOWN_REJECTS_SQL = """
SELECT h.town, CAST(count(*) AS BIGINT) AS rejected_rows,
  CAST(coalesce(sum(h.census_units), 0) AS BIGINT) AS census_units,
  CAST(coalesce(sum(h.total_assisted_units), 0) AS BIGINT) AS total_assisted_units,
  CAST(min(h.year) AS INTEGER) AS first_year, CAST(max(h.year) AS INTEGER) AS last_year
FROM affordable_housing_units h
WHERE h.town IS NOT NULL AND h.town NOT IN (SELECT town_name FROM dim_town)
GROUP BY h.town
"""

REPAIRED_FINANCIALS_SQL = """
SELECT transaction_id, computed_ratio, coalesce(sales_ratio, computed_ratio) AS sales_ratio_repaired,
  CASE WHEN sales_ratio IS NOT NULL THEN 'given' WHEN computed_ratio IS NOT NULL THEN 'computed' ELSE 'none' END AS ratio_source,
  (sales_amount IS NULL OR assessed_value IS NULL OR sales_amount = 0 OR assessed_value = 0) AS blank_money,
  coalesce(abs(sales_ratio - computed_ratio) > 0.0001, false) AS ratio_mismatch
FROM (SELECT *, CASE WHEN sales_amount <> 0
        THEN CAST(round(CAST(assessed_value AS DECIMAL(38,18)) / sales_amount, 4) AS DECIMAL(15,4)) END AS computed_ratio
      FROM fact_sales)
"""

ASSESSMENT_TRENDS_SQL = """
, g AS (SELECT town_name, year, CAST(avg(assessed_value) AS DOUBLE) AS average_assessed_value
        FROM enriched_sales WHERE town_name IS NOT NULL AND year IS NOT NULL GROUP BY town_name, year)
SELECT g.town_name, g.year, g.average_assessed_value, p.average_assessed_value AS prior_average,
  CASE WHEN p.average_assessed_value <> 0
       THEN (g.average_assessed_value - p.average_assessed_value) / p.average_assessed_value * 100 END AS change_pct
FROM g LEFT JOIN g p ON p.town_name = g.town_name AND p.year = g.year - 1
"""

INVESTMENT_SCREEN_SQL = """
SELECT town_name, CAST(position AS INTEGER) AS position, transaction_id, sales_ratio, sales_amount, assessed_value
FROM (SELECT *, row_number() OVER (PARTITION BY town_name ORDER BY sales_ratio, transaction_id) AS position
      FROM enriched_sales WHERE town_name IS NOT NULL AND market_value_category = 'Undervalued')
WHERE position <= 5
"""

UNDERVALUED_SHARE_SQL = """
SELECT town_name, year, CAST(count(*) AS BIGINT) AS total_transactions,
  CAST(count(*) FILTER (WHERE market_value_category = 'Undervalued') AS BIGINT) AS undervalued,
  CAST(count(*) FILTER (WHERE market_value_category = 'Market Value') AS BIGINT) AS market_value,
  CAST(count(*) FILTER (WHERE market_value_category = 'Overvalued') AS BIGINT) AS overvalued,
  count(*) FILTER (WHERE market_value_category = 'Undervalued') / count(*) AS undervalued_share
FROM enriched_sales WHERE town_name IS NOT NULL AND year IS NOT NULL GROUP BY town_name, year
"""

TOWN_MEDIAN_PRICE_YOY_SQL = """
, g AS (SELECT town_name, year, CAST(count(sales_amount) AS BIGINT) AS sales,
               quantile_cont(CAST(sales_amount AS DOUBLE), 0.5) AS median_price
        FROM enriched_sales WHERE town_name IS NOT NULL AND year IS NOT NULL AND sales_amount IS NOT NULL
        GROUP BY town_name, year)
SELECT g.town_name, g.year, g.sales, g.median_price, p.median_price AS prior_median,
  CASE WHEN p.median_price <> 0 THEN (g.median_price - p.median_price) / p.median_price * 100 END AS change_pct
FROM g LEFT JOIN g p ON p.town_name = g.town_name AND p.year = g.year - 1
"""

NON_MARKET_SALES_FLAGS_SQL = """
, e AS (SELECT * FROM enriched_sales WHERE sales_ratio IS NOT NULL AND town_name IS NOT NULL AND year IS NOT NULL),
q AS (SELECT town_name, year, quantile_cont(CAST(sales_ratio AS DOUBLE), 0.25) AS q1,
             quantile_cont(CAST(sales_ratio AS DOUBLE), 0.75) AS q3 FROM e GROUP BY town_name, year)
SELECT * FROM (
  SELECT e.transaction_id, e.town_name, e.year, e.sales_ratio, q.q1, q.q3,
    CASE WHEN CAST(e.sales_ratio AS DOUBLE) < q.q1 - 1.5 * (q.q3 - q.q1) THEN 'low'
         WHEN CAST(e.sales_ratio AS DOUBLE) > q.q3 + 1.5 * (q.q3 - q.q1) THEN 'high' END AS direction
  FROM e JOIN q USING (town_name, year))
WHERE direction IS NOT NULL
"""

HOT_COLD_TOWNS_SQL = """
, y AS (SELECT max(d.year) AS y FROM fact_sales f JOIN dim_date d USING (date_recorded_id)),
g AS (SELECT town_name, CAST(count(*) FILTER (WHERE year = (SELECT y FROM y)) AS BIGINT) AS sales_y,
             CAST(count(*) FILTER (WHERE year = (SELECT y FROM y) - 1) AS BIGINT) AS sales_prior
      FROM enriched_sales WHERE town_name IS NOT NULL AND year IN ((SELECT y FROM y), (SELECT y FROM y) - 1)
      GROUP BY town_name),
r AS (SELECT *, sales_y / sales_prior - 1 AS growth FROM g WHERE sales_prior <> 0)
SELECT 'hot' AS list, CAST(row_number() OVER (ORDER BY growth DESC, town_name) AS INTEGER) AS position,
  town_name, sales_y, sales_prior, growth FROM r QUALIFY position <= 10
UNION ALL
SELECT 'cold', CAST(row_number() OVER (ORDER BY growth, town_name) AS INTEGER) AS position,
  town_name, sales_y, sales_prior, growth FROM r QUALIFY position <= 10
"""

UNEMPLOYMENT_RATE_DYNAMIC_SQL = """
SELECT u.observation_date, u.average_unemployed_count, l.labor_force,
  CASE WHEN l.labor_force <> 0 THEN u.average_unemployed_count / l.labor_force * 100 END AS unemployment_rate_percentage
FROM (SELECT observation_date, avg(CAST(unemployed_count AS DOUBLE)) AS average_unemployed_count
      FROM ({staged_unemployment}) GROUP BY observation_date) u
LEFT JOIN labor_force_counts l ON strftime(u.observation_date, '%Y-%m-%d') = l.observation_date
"""

# Applied to the monthly drill-across statement, wrapped as ``monthly``.
MACRO_CORRELATION_SQL = """
SELECT measure, CAST(count(*) AS BIGINT) AS months,
  CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
       THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS correlation
FROM (
  SELECT 'total_transactions' AS measure, CAST(total_transactions AS DOUBLE) AS x, average_unemployed_count AS y FROM monthly
  UNION ALL SELECT 'total_sales_volume', CAST(total_sales_volume AS DOUBLE), average_unemployed_count FROM monthly
  UNION ALL SELECT 'average_sale_price', average_sale_price, average_unemployed_count FROM monthly)
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY measure
"""


def clean_town_sql(col: str) -> str:
    """DuckDB form of ``clean_town``: collapse white space, trim, capitalise each word."""
    collapsed = f"trim(regexp_replace({col}, '[\\s\\p{{Z}}]+', ' ', 'g'))"
    return (f"array_to_string(list_transform(string_split({collapsed}, ' '), "
            f"lambda w: upper(w[1]) || lower(w[2:])), ' ')")


def clean_address_sql(col: str) -> str:
    """DuckDB form of ``clean_address``."""
    return f"upper(trim(regexp_replace({col}, '[\\s\\p{{Z}}]+', ' ', 'g')))"


TOWN_NAME_STANDARDIZE_SQL = f"""
SELECT 'sales' AS source, town AS raw_town, {clean_town_sql('town')} AS clean_town, CAST(count(*) AS BIGINT) AS rows
FROM ({{staged_sales}}) WHERE town IS NOT NULL GROUP BY town
UNION ALL
SELECT 'housing', town, {clean_town_sql('town')}, CAST(count(*) AS BIGINT)
FROM affordable_housing_units WHERE town IS NOT NULL GROUP BY town
"""

HOUSING_STANDARDIZED_MATCH_SQL = f"""
, std_town AS (SELECT {clean_town_sql('town_name')} AS clean, min(town_id) AS town_id FROM dim_town GROUP BY 1),
std_matched AS (
  SELECT h.year, t.town_id, h.census_units, h.total_assisted_units
  FROM staged_housing h JOIN std_town t ON {clean_town_sql('h.town')} = t.clean),
std_year_town AS (
  SELECT year, town_id, CAST(sum(census_units) AS BIGINT) AS census_units,
    CAST(sum(total_assisted_units) AS BIGINT) AS total_assisted_units FROM std_matched GROUP BY year, town_id)
SELECT CAST(row_number() OVER (ORDER BY g.year, g.town_id) AS BIGINT) AS affordable_housing_id,
  d.date_recorded_id, g.town_id, g.census_units, g.total_assisted_units,
  CASE WHEN g.census_units <> 0 THEN CAST(
    round_even(CAST(g.total_assisted_units AS DOUBLE) * 100 / CAST(g.census_units AS DOUBLE) * 100, 0) / 100
    AS DECIMAL(10,4)) END AS rate
FROM std_year_town g LEFT JOIN dim_date d ON d.full_date = make_date(g.year, 1, 1)
"""
