"""Market sales set against their surroundings: comparable sales, assessment ratios and map tiles.

All three reduce the sales to sums before anything meets: comparable sales to one row per
day and map cell, ratios to one row per town and year, tiles to one row per tile of the deepest zoom.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelhouse.functions.cleaning import UNDERVALUED, clean_town, market_value_category
from parcelhouse.operators.quantiles import exact_percentiles
from parcelhouse.plans.audits import CONTENT_COLUMNS
from parcelhouse.plans.staging import staged_sales
from parcelhouse.schemas import COORD, MONEY_SUM
from parcelhouse.session import materialize

# Below this price a transfer is nominal, not a sale at market value.
MIN_PRICE = 2000
WINDOW_DAYS = 365


def market_sales(raw: DataFrame, min_price: float = MIN_PRICE) -> DataFrame:
    """Staged sales at market terms with their ``list_year``, each counted once however often it was delivered.

    A sale is at market terms when it has no non-use code and costs at least ``min_price``. Of repeated
    deliveries the first to arrive is kept.
    """
    market = raw.filter(F.col("non_use_code").isNull() & (F.col("sale_amount") >= min_price))
    first = market.groupBy(*CONTENT_COLUMNS).agg(F.min(F.struct("ingested_at", "src_seq")).alias("first"))
    return staged_sales(first.withColumn("src_seq", F.col("first.src_seq")), keep=("list_year",))


def comparable_sales(raw: DataFrame, min_price: float = MIN_PRICE) -> DataFrame:
    """Each market sale beside the past year's sales of its property type in its own and the eight cells around it.

    Cells are a hundredth of a degree wide. Sales are first summed per type, cell and day, and a
    day's sums are then added to the neighbouring cells. So a cell has at most one row per day, however
    crowded it is, and no sale is ever paired with another. Logarithms are summed as decimals, which
    makes the result independent of their order.
    """
    s = market_sales(raw, min_price).filter("sale_date IS NOT NULL AND property_type IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL")
    cell = {c: F.floor(F.round(at, 6).try_cast("decimal(24,6)") * 100) for c, at in (("x", "longitude"), ("y", "latitude"))}
    s = materialize(s.withColumns(cell).select("src_seq", "property_type", "sale_date", "x", "y", "sale_amount"))

    log_price = F.log(F.col("sale_amount").cast("double")).cast("decimal(20,15)")
    daily = s.groupBy("property_type", "x", "y", "sale_date").agg(F.count(F.lit(1)).alias("n"), F.sum(log_price).alias("logs"))
    step = F.sequence(F.lit(-1), F.lit(1))
    spread = daily.withColumn("dx", F.explode(step)).withColumn("dy", F.explode(step)).groupBy(
        "property_type", (F.col("x") + F.col("dx")).alias("x"), (F.col("y") + F.col("dy")).alias("y"), "sale_date"
    ).agg(F.sum("n").alias("n"), F.sum("logs").cast("decimal(38,15)").alias("logs"))

    # What was sold up to yesterday less what was sold up to a year before that: two running sums instead of a moving frame.
    days = Window.partitionBy("property_type", "x", "y").orderBy(F.unix_date("sale_date"))
    recent, old = (days.rangeBetween(Window.unboundedPreceding, -back) for back in (1, WINDOW_DAYS + 1))

    def in_window(c: str) -> F.Column:
        return F.coalesce(F.sum(c).over(recent), F.lit(0)) - F.coalesce(F.sum(c).over(old), F.lit(0))

    around = spread.select("property_type", "x", "y", "sale_date", in_window("n").alias("comparables"), in_window("logs").alias("total"))
    typical = F.when(F.col("comparables") > 0, F.exp(F.col("total").cast("double") / F.col("comparables")))
    return s.join(around, ["property_type", "x", "y", "sale_date"], "left").select(
        "src_seq",
        F.coalesce("comparables", F.lit(0)).cast("long").alias("comparables"),
        typical.alias("typical_price"),
        (F.col("sale_amount").cast("double") / typical).alias("price_ratio"),
    )


def assessment_ratio_study(raw: DataFrame, min_price: float = MIN_PRICE) -> DataFrame:
    """Level, uniformity and price bias of assessments per cleaned town and list year.

    ``cod`` is the mean distance of a sale's ratio from the group's median, in percent of it; ``prd`` the mean
    ratio over the ratio of the sums. The exact median comes from one distributed sort, the distances from
    a second pass, so a town with most of the sales is never gathered in one task.
    """
    ratio = F.col("assessed_value").cast("double") / F.col("sale_amount").cast("double")
    s = market_sales(raw, min_price).filter("town IS NOT NULL AND assessed_value > 0")
    s = materialize(s.select(clean_town("town").alias("clean_town"), "list_year", "assessed_value", "sale_amount", ratio.alias("ratio")))
    group = ["clean_town", "list_year"]
    medians = materialize(exact_percentiles(s, group, "ratio", {"median_ratio": 0.5}))
    of_sums = F.sum("assessed_value").cast("double") / F.sum("sale_amount").cast("double")
    studied = s.join(medians, group).groupBy(*group, "median_ratio").agg(
        F.count(F.lit(1)).alias("sales"),
        (100 * F.avg(F.abs(F.col("ratio") - F.col("median_ratio"))) / F.col("median_ratio")).alias("cod"),
        (F.avg("ratio") / of_sums).alias("prd"),
    )
    prior = medians.select("clean_town", (F.col("list_year") + 1).alias("list_year"), F.col("median_ratio").alias("prior_ratio"))
    return studied.join(prior, group, "left").select("clean_town", "list_year", "sales", "median_ratio", "prior_ratio", "cod", "prd")


def sales_map_tiles(staged: DataFrame, zooms: Sequence[int] = range(6, 15)) -> DataFrame:
    """Sales per web map tile (Mercator, as slippy maps number them) at every zoom level of ``zooms``.

    Sales are aggregated once, at the deepest zoom. A tile's parent has half its numbers, so the
    other levels are sums of tiles; sums and counts are kept apart, and means stay exact.
    """
    deepest = max(zooms)
    at = {c: F.round(c, 6).cast(COORD).cast("double") for c in ("latitude", "longitude")}
    s = staged.filter(F.col("address").isNotNull()).withColumns(at)
    s = s.filter(F.col("latitude").between(-85.05, 85.05) & (F.col("longitude") >= -180) & (F.col("longitude") < 180))
    angle, n = F.radians("latitude"), float(2**deepest)
    tiles = s.groupBy(
        F.floor(n * (F.col("longitude") + 180) / 360).alias("x"),
        F.floor(n * (1 - F.log(F.tan(angle) + 1 / F.cos(angle)) / F.pi()) / 2).alias("y"),
    ).agg(
        F.count(F.lit(1)).alias("sales"),
        F.count("sale_amount").alias("priced"),
        F.sum("sale_amount").alias("volume"),
        F.count_if(market_value_category("sales_ratio") == UNDERVALUED).alias("undervalued"),
    )
    levels = tiles.withColumn("zoom", F.explode(F.array(*(F.lit(z) for z in sorted(set(zooms))))))
    up = [F.expr(f"CAST(shiftright({c}, {deepest} - zoom) AS int)").alias(f"tile_{c}") for c in ("x", "y")]
    volume = F.sum("volume").cast(MONEY_SUM)
    return levels.groupBy("zoom", *up).agg(
        F.sum("sales").alias("total_transactions"),
        volume.alias("total_sales_volume"),
        F.try_divide(volume.cast("double"), F.sum("priced")).alias("average_sale_price"),
        F.sum("undervalued").alias("undervalued"),
    )


# Reference SQL (DuckDB) over the raw views; ``{staged_sales}`` is the staged-sales statement.
MARKET_SALES_SQL = f"""
WITH first_deliveries AS (
  SELECT arg_min(src_seq, (ingested_at, src_seq)) AS src_seq, list_year FROM property_sales
  WHERE non_use_code IS NULL AND sale_amount >= {MIN_PRICE} GROUP BY {', '.join(CONTENT_COLUMNS)}),
market AS (SELECT s.*, f.list_year FROM ({{staged_sales}}) s JOIN first_deliveries f USING (src_seq))
"""

COMPARABLE_SALES_SQL = MARKET_SALES_SQL + f""",
candidates AS (
  SELECT *, floor(CAST(round(longitude, 6) AS DECIMAL(24,6)) * 100) AS x, floor(CAST(round(latitude, 6) AS DECIMAL(24,6)) * 100) AS y
  FROM market WHERE sale_date IS NOT NULL AND property_type IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL),
typical AS (
  SELECT a.src_seq, any_value(a.sale_amount) AS sale_amount, CAST(count(b.src_seq) AS BIGINT) AS comparables,
    exp(avg(ln(CAST(b.sale_amount AS DOUBLE)))) AS typical_price
  FROM candidates a LEFT JOIN candidates b ON a.property_type = b.property_type AND abs(a.x - b.x) <= 1 AND abs(a.y - b.y) <= 1
    AND a.sale_date - b.sale_date BETWEEN 1 AND {WINDOW_DAYS}
  GROUP BY a.src_seq)
SELECT src_seq, comparables, typical_price, CAST(sale_amount AS DOUBLE) / typical_price AS price_ratio FROM typical
"""

ASSESSMENT_RATIO_STUDY_SQL = MARKET_SALES_SQL + """,
ratios AS (
  SELECT {clean_town} AS clean_town, list_year, assessed_value, sale_amount, CAST(assessed_value AS DOUBLE) / CAST(sale_amount AS DOUBLE) AS r
  FROM market WHERE town IS NOT NULL AND assessed_value > 0),
medians AS (SELECT clean_town, list_year, quantile_cont(r, 0.5) AS m FROM ratios GROUP BY clean_town, list_year)
SELECT r.clean_town, r.list_year, CAST(count(*) AS BIGINT) AS sales, any_value(m.m) AS median_ratio, any_value(p.m) AS prior_ratio,
  100 * avg(abs(r.r - m.m)) / any_value(m.m) AS cod,
  avg(r.r) / (CAST(sum(assessed_value) AS DOUBLE) / CAST(sum(sale_amount) AS DOUBLE)) AS prd
FROM ratios r JOIN medians m USING (clean_town, list_year) LEFT JOIN medians p ON p.clean_town = r.clean_town AND p.list_year = r.list_year - 1
GROUP BY r.clean_town, r.list_year
"""

# Over the enriched sales of the warehouse.
SALES_MAP_TILES_SQL = """
, located AS (
  SELECT *, CAST(longitude AS DOUBLE) AS lon, radians(CAST(latitude AS DOUBLE)) AS lat FROM enriched_sales
  WHERE abs(latitude) <= 85.05 AND longitude >= -180 AND longitude < 180)
SELECT CAST(zoom AS INTEGER) AS zoom, CAST(floor(2.0 ** zoom * (lon + 180) / 360) AS INTEGER) AS tile_x,
  CAST(floor(2.0 ** zoom * (1 - ln(tan(lat) + 1 / cos(lat)) / pi()) / 2) AS INTEGER) AS tile_y,
  CAST(count(*) AS BIGINT) AS total_transactions, CAST(sum(sales_amount) AS DECIMAL(25,2)) AS total_sales_volume,
  CAST(sum(sales_amount) AS DOUBLE) / nullif(count(sales_amount), 0) AS average_sale_price,
  CAST(count(*) FILTER (WHERE market_value_category = 'Undervalued') AS BIGINT) AS undervalued
FROM located, range(6, 15) z(zoom) GROUP BY 1, 2, 3
"""
