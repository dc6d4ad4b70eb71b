"""Map positions for sales that lack a usable geocode."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelhouse.functions.cleaning import clean_address, clean_town

# What cleaning makes of the town name delivered for an unknown town.
UNKNOWN_TOWN = "***unknown***"
# Numbered houses of a street are searched in blocks of this many numbers, so that no task takes a whole street.
BLOCK_NUMBERS = 1024
_HOUSE = ("clean_town", "street", "number")
# A house without a number has this one.
_UNNUMBERED = -1


def _with_house(staged: DataFrame) -> DataFrame:
    """Sales with their cleaned town, street and house number, and whether their own point is usable."""
    address = clean_address("address")
    number = F.regexp_extract(address, "^([0-9]{1,9})(?: |$)", 1).try_cast("int")
    street = F.regexp_replace(F.regexp_replace(address, "^[0-9]{1,9}(?: |$)", ""), "(?:^| )(?:(?:UNIT|APT)(?: .*)?|#.*)$", "")
    usable = F.col("longitude").between(-180, 180) & F.col("latitude").between(-90, 90)
    s = staged.select(
        "src_seq", clean_town("town").alias("clean_town"), street.alias("street"), F.coalesce(number, F.lit(_UNNUMBERED)).alias("number"),
        "longitude", "latitude", F.coalesce(usable, F.lit(False)).alias("usable"),
    )
    return s.withColumn("has_house", F.coalesce((F.col("clean_town") != UNKNOWN_TOWN) & (F.col("street") != ""), F.lit(False)))


def _house_points(s: DataFrame) -> DataFrame:
    """One row per house, with the mean of its distinct usable points, or NULL without any."""
    points = s.filter("has_house").select(*_HOUSE, *(F.when(F.col("usable"), F.col(c)).alias(c) for c in ("longitude", "latitude"))).distinct()

    def mean(c: str) -> Column:  # decimals add up alike in any order
        return (F.sum(F.col(c).cast("decimal(18,15)")).cast("double") / F.count(c)).alias(c)

    return points.groupBy(*_HOUSE).agg(F.count("longitude").alias("points"), *(F.when(F.count(c) > 0, mean(c)).alias(c) for c in ("longitude", "latitude")))


def _with_neighbours(houses: DataFrame) -> DataFrame:
    """Adds ``lower`` and ``upper``: the nearest houses with a point down and up the street.

    They are looked for within the house's block of numbers first, then among the outermost placed houses of the other blocks.
    """
    place = F.when(F.col("longitude").isNotNull() & (F.col("number") != _UNNUMBERED), F.struct("number", "longitude", "latitude"))
    houses = houses.withColumns({"place": place, "block": F.floor(F.col("number") / BLOCK_NUMBERS)})
    block, street = ["clean_town", "street", "block"], ["clean_town", "street"]

    def last_passed(c: str, within: list[str], order: Column) -> Column:
        way = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.last(c, ignorenulls=True).over(way)

    ends = houses.groupBy(*block).agg(F.min("place").alias("first"), F.max("place").alias("last"))
    outside = ends.select(*block, last_passed("last", street, F.asc("block")).alias("below"), last_passed("first", street, F.desc("block")).alias("above"))
    inside = houses.withColumns({"lower": last_passed("place", block, F.asc("number")), "upper": last_passed("place", block, F.desc("number"))})
    return inside.join(outside, block).withColumns({"lower": F.coalesce("lower", "below"), "upper": F.coalesce("upper", "above")})


def missing_geocode_fill(staged: DataFrame) -> DataFrame:
    """``(src_seq, longitude, latitude, point_source)``: every staged sale with the best position known for it.

    A sale keeps its ``own`` usable point. Else it takes that of its ``house``, the mean of the distinct points that other
    sales of it carry; else one interpolated by house number between the nearest placed houses of the ``street``,
    or that of the nearest if all lie on one side; else ``none``. Towns and addresses compare cleaned, and
    units of a house share it. Only sales without a usable point are joined with the houses.
    """
    s = _with_house(staged)
    houses = _with_neighbours(_house_points(s))
    share = (F.col("number") - F.col("lower.number")) / (F.col("upper.number") - F.col("lower.number"))

    def on_street(c: str) -> Column:
        low, high = F.col(f"lower.{c}"), F.col(f"upper.{c}")
        return F.when(F.col("number") != _UNNUMBERED, F.coalesce(low + share * (high - low), low, high))

    known = houses.select(
        *_HOUSE, *(F.coalesce(F.col(c), on_street(c)).alias(f"known_{c}") for c in ("longitude", "latitude")),
        F.when(F.col("points") > 0, "house").otherwise("street").alias("known_source"),
    ).filter("known_longitude IS NOT NULL")
    lacking = F.col("has_house") & ~F.col("usable")
    filled = s.filter(lacking).join(known, list(_HOUSE), "left").select(
        "src_seq", F.col("known_longitude").alias("longitude"), F.col("known_latitude").alias("latitude"), F.coalesce("known_source", F.lit("none")).alias("point_source"),
    )
    others = s.filter(~lacking).select(
        "src_seq", *(F.when(F.col("usable"), F.col(c)).alias(c) for c in ("longitude", "latitude")), F.when(F.col("usable"), "own").otherwise("none").alias("point_source"),
    )
    return others.unionByName(filled)


# Reference SQL (DuckDB) over the raw views; ``{staged_sales}`` is the staged-sales statement.
MISSING_GEOCODE_FILL_SQL = """
WITH worded AS (
  SELECT src_seq, longitude, latitude, {clean_town} AS town, string_split({clean_address}, ' ') AS words,
    coalesce(longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90, false) AS usable
  FROM ({staged_sales})),
numbered AS (
  SELECT *, CASE WHEN regexp_full_match(words[1], '[0-9]{1,9}') THEN CAST(words[1] AS INTEGER) END AS number,
    CASE WHEN regexp_full_match(words[1], '[0-9]{1,9}') THEN words[2:] ELSE words END AS remaining
  FROM worded),
cut AS (
  SELECT *, coalesce(list_position([w IN ('UNIT', 'APT') OR starts_with(w, '#') FOR w IN remaining], true), 0) AS stop FROM numbered),
s AS (
  SELECT src_seq, longitude, latitude, usable, number, town,
    CASE WHEN town <> '***unknown***' THEN nullif(array_to_string(CASE WHEN stop > 0 THEN remaining[:stop - 1] ELSE remaining END, ' '), '') END AS street
  FROM cut),
houses AS (
  SELECT town, street, number, avg(longitude) AS longitude, avg(latitude) AS latitude
  FROM (SELECT DISTINCT town, street, number, longitude, latitude FROM s WHERE usable AND street IS NOT NULL) GROUP BY ALL),
around AS (
  SELECT s.src_seq, max(h.number) FILTER (WHERE h.number < s.number) AS low, min(h.number) FILTER (WHERE h.number > s.number) AS high
  FROM s JOIN houses h ON h.town = s.town AND h.street = s.street WHERE NOT s.usable GROUP BY s.src_seq),
found AS (
  SELECT s.*, h.longitude AS hx, h.latitude AS hy,
    coalesce(l.longitude + (s.number - l.number) / (u.number - l.number) * (u.longitude - l.longitude), l.longitude, u.longitude) AS sx,
    coalesce(l.latitude + (s.number - l.number) / (u.number - l.number) * (u.latitude - l.latitude), l.latitude, u.latitude) AS sy
  FROM s LEFT JOIN around a USING (src_seq)
  LEFT JOIN houses h ON h.town = s.town AND h.street = s.street AND h.number IS NOT DISTINCT FROM s.number
  LEFT JOIN houses l ON l.town = s.town AND l.street = s.street AND l.number = a.low
  LEFT JOIN houses u ON u.town = s.town AND u.street = s.street AND u.number = a.high)
SELECT src_seq, CASE WHEN usable THEN longitude ELSE coalesce(hx, sx) END AS longitude, CASE WHEN usable THEN latitude ELSE coalesce(hy, sy) END AS latitude,
  CASE WHEN usable THEN 'own' WHEN hx IS NOT NULL THEN 'house' WHEN sx IS NOT NULL THEN 'street' ELSE 'none' END AS point_source
FROM found
"""
