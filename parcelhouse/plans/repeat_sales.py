"""Property identity, repeat-sale pairs and a repeat-sales price index."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelhouse.functions.cleaning import clean_address, clean_town
from parcelhouse.operators.components import key_links, linked_components
from parcelhouse.operators.keys import sorted_positions

# Sales in a row that one task looks through for predecessors.
RUN = 1 << 16


def _digest(*parts: F.Column) -> F.Column:
    return F.unhex(F.md5(F.concat_ws("\u0001", *parts)))


def property_identity_components(staged: DataFrame) -> DataFrame:
    """Group sale records into properties sharing a cleaned address or a 4-place point in one town.

    Addresses and points are compared by their digests, which are shorter. Only records that
    share one are searched for chains; every other record is a property of its own.
    """
    has_point = F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    s = staged.filter(F.col("src_seq").isNotNull() & F.col("town").isNotNull() & (F.col("address").isNotNull() | has_point))
    point = [F.round(c, 4).cast("decimal(20,4)").cast("string") for c in ("longitude", "latitude")]
    by_address, by_point = (
        key_links(s.filter(has).select("src_seq", _digest(clean_town("town"), *parts).alias("key")), "src_seq", "key")
        for has, parts in ((F.col("address").isNotNull(), [clean_address("address")]), (has_point, point))
    )
    linked = linked_components(by_address.unionByName(by_point))
    members = linked.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    linked = linked.join(members, "component").withColumnRenamed("node", "src_seq")
    return s.select("src_seq").distinct().join(linked, "src_seq", "left").select(
        "src_seq", F.coalesce("component", "src_seq").alias("property_id"),
        F.coalesce("members", F.lit(1)).cast("long").alias("members"),
    )


def repeat_sale_pairs(staged: DataFrame, properties: DataFrame) -> DataFrame:
    """Each dated sale paired with the previous dated sale of its property.

    Sales that are alone in their property are left out first. The others are placed in one global order
    (property, date, sequence) and cut into runs of ``RUN`` places. The last sale of a run also
    comes before the next one, so each sale finds its predecessor within its run, and a
    property with very many sales is never gathered into one task.
    """
    dated = staged.filter(F.col("sale_date").isNotNull()).select("src_seq", "sale_date", "sale_amount")
    deliveries = F.count(F.lit(1)).over(Window.partitionBy("src_seq"))
    s = properties.join(dated, "src_seq").withColumn("deliveries", deliveries).filter("members > 1 OR deliveries > 1")
    placed = sorted_positions(s.drop("members", "deliveries"), ["property_id", "sale_date", "src_seq"])
    own_run = F.floor(F.col("pos") / RUN)
    runs = F.when(F.col("pos") % RUN == RUN - 1, F.array(own_run, own_run + 1)).otherwise(F.array(own_run))
    prior = F.lag(F.struct("property_id", "src_seq", "sale_date", "sale_amount")).over(Window.partitionBy("run").orderBy("pos"))
    paired = placed.withColumn("run", F.explode(runs)).withColumn("prior", prior).filter(
        (F.col("run") == own_run) & (F.col("property_id") == F.col("prior.property_id"))
    )
    prior_amount = F.col("prior.sale_amount")
    ratio = F.when(prior_amount != 0, F.col("sale_amount").cast("double") / prior_amount.cast("double"))
    return paired.select(
        "src_seq", "property_id", F.col("prior.src_seq").alias("prior_src_seq"),
        F.datediff("sale_date", "prior.sale_date").cast("int").alias("days_between"),
        ratio.alias("price_ratio"),
    )


def _usable_pairs(raw: DataFrame, staged: DataFrame, pairs: DataFrame, min_price: float) -> DataFrame:
    """Market-to-market pairs over a positive span, both prices at least ``min_price``.

    A pair tells its span and price change, so of the earlier sale nothing but its key is looked up.
    """
    market = raw.filter(F.col("non_use_code").isNull()).select("src_seq")
    usable = staged.filter(F.col("sale_amount") >= min_price).join(market, "src_seq")
    later = usable.select("src_seq", clean_town("town").alias("town"), "sale_date")
    earlier = usable.select(F.col("src_seq").alias("prior_src_seq"))
    return pairs.filter(F.col("days_between") > 0).join(later, "src_seq").join(earlier, "prior_src_seq").select(
        "town", F.year("sale_date").alias("year"), F.year(F.date_sub("sale_date", F.col("days_between"))).alias("prior_year"),
        F.log("price_ratio").alias("change"),
    )


def _solve_index(stats: list[tuple[int, int, int, float]], base_year: int | None = None) -> list[tuple[int, int, float]]:
    """Solve the repeat-sales normal equations from (prior year, year, pairs, sum of log ratios).

    Only years linked to the base through pairs spanning two different years
    get an index; the base year is 100. Returns (year, pairs ending in the
    year, index) rows.
    """
    if not stats:
        return []
    years = sorted({b for _, b, _, _ in stats} | {a for a, _, _, _ in stats})
    base = min(years) if base_year is None else base_year
    adj: dict[int, set[int]] = {y: set() for y in years}
    for a, b, _, _ in stats:
        if a != b:
            adj[b].add(a)
            adj[a].add(b)
    linked, todo = {base}, [base]
    while todo:
        y = todo.pop()
        for z in adj.get(y, ()):
            if z not in linked:
                linked.add(z)
                todo.append(z)
    free = [y for y in sorted(linked) if y != base]
    idx = {y: i for i, y in enumerate(free)}
    k = len(free)
    xtx = np.zeros((k, k))
    xty = np.zeros(k)
    for a, b, n, s in stats:
        if a == b or a not in linked or b not in linked:
            continue
        vec = {}
        if b in idx:
            vec[idx[b]] = vec.get(idx[b], 0) + 1.0
        if a in idx:
            vec[idx[a]] = vec.get(idx[a], 0) - 1.0
        for i, vi in vec.items():
            xty[i] += vi * s
            for j, vj in vec.items():
                xtx[i, j] += vi * vj * n
    beta = np.linalg.lstsq(xtx, xty, rcond=None)[0] if k else np.zeros(0)
    ending: dict[int, int] = {}
    for _, b, n, _ in stats:
        ending[b] = ending.get(b, 0) + n
    rows = [(int(base), int(ending.get(base, 0)), 100.0)]
    rows += [(int(y), int(ending.get(y, 0)), float(100.0 * math.exp(beta[idx[y]]))) for y in free]
    return rows


def repeat_sales_price_index(
    spark: SparkSession, raw: DataFrame, staged: DataFrame, pairs: DataFrame,
    base_year: int | None = None, min_price: float = 2000.0,
) -> DataFrame:
    """Yearly index (base year 100) by least squares on log price changes of repeat sales.

    The pairs are reduced on the cluster to sufficient statistics per
    (prior year, year): pair count and sum of log ratios. Only that table,
    at most years x years rows, reaches the driver, where the small normal
    equations are solved.
    """
    stats = _usable_pairs(raw, staged, pairs, min_price).groupBy("prior_year", "year").agg(
        F.count(F.lit(1)).alias("n"), F.sum("change").alias("s")
    ).collect()
    rows = _solve_index([(r["prior_year"], r["year"], r["n"], r["s"]) for r in stats], base_year)
    return spark.createDataFrame(rows, "year int, pairs bigint, index double")


def repeat_sales_price_index_by_town(
    raw: DataFrame, staged: DataFrame, pairs: DataFrame, min_price: float = 2000.0,
) -> DataFrame:
    """The repeat-sales index of every (cleaned) town, each based at its own first year (100).

    Pairs are first summed per (town, prior year, year), a map-side combined
    aggregate whose output is bounded by towns x years x years. Each town's
    statistics, at most years x years rows whatever the number of sales, are
    then solved in one grouped pandas call, so a town with a third of all
    sales costs no more than any other. Years a town's pairs do not link to
    its base year get no index.
    """
    stats = _usable_pairs(raw, staged, pairs, min_price).groupBy("town", "prior_year", "year").agg(
        F.count(F.lit(1)).alias("n"), F.sum("change").alias("s")
    )

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = _solve_index(list(zip(pdf["prior_year"].astype(int), pdf["year"].astype(int),
                                     pdf["n"].astype(int), pdf["s"].astype(float))))
        out = pd.DataFrame(rows, columns=["year", "pairs", "index"])
        out.insert(0, "town", pdf["town"].iloc[0])
        return out

    return stats.groupBy("town").applyInPandas(solve, "town string, year int, pairs bigint, index double")
