"""The galaxy schema: four keyed dimensions and four facts.

Every builder is a lazy ``DataFrame`` plan. Keys follow first appearance in
the delivery order (``src_seq``) so a rebuild, or the same rows split into
files and partitions differently, gives the same keys.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelhouse.functions.cleaning import round_half_even_double, year_start
from parcelhouse.operators.keys import dense_rank_large, dense_rank_small, first_appearance, range_cuts
from parcelhouse.plans.staging import (
    DEFAULT_FIPS,
    staged_debt,
    staged_housing,
    staged_sales,
    staged_unemployment,
)
from parcelhouse.schemas import BOUND, COORD, DIMENSIONS, FACTS
from parcelhouse.session import materialize, materialize_small
from parcelhouse.sources.raw import RawTables

SALES, UNEMPLOYMENT, DEBT, HOUSING = FACTS
NULL_SAFE_ADDRESS = ("address", "town_id", "longitude", "latitude")


def dim_town(sales: DataFrame) -> DataFrame:
    """Distinct non-NULL town names of staged sales, keyed by first appearance."""
    towns = first_appearance(sales.filter(F.col("town").isNotNull()), ["town"])
    return dense_rank_small(towns, ["first_seq"], "town_id").select(
        "town_id", F.col("town").alias("town_name")
    )


def dim_property_type(sales: DataFrame) -> DataFrame:
    """Distinct non-NULL property types of staged sales, keyed by first appearance."""
    types = first_appearance(sales.filter(F.col("property_type").isNotNull()), ["property_type"])
    return dense_rank_small(types, ["first_seq"], "property_type_id").select(
        "property_type_id", F.col("property_type").alias("type")
    )


def housing_matched(housing_raw: DataFrame, towns: DataFrame) -> DataFrame:
    """Housing year-town sums whose town equals a dimension town exactly."""
    return staged_housing(housing_raw).join(
        towns.select("town_id", F.col("town_name").alias("town")), "town"
    )


def dim_date(
    sales: DataFrame,
    unemployment: DataFrame,
    debt: DataFrame,
    housing_years: DataFrame | None = None,
) -> DataFrame:
    """Observed dates with calendar parts.

    Keys go first to sale dates by first ``src_seq``, then to unseen
    unemployment dates, then unseen debt quarter starts, then unseen
    January 1 of the housing years, each of the last three ascending.
    """
    parts = [
        sales.filter(F.col("sale_date").isNotNull()).select(
            F.col("sale_date").alias("full_date"), F.lit(0).alias("src"), F.col("src_seq").alias("pos")
        ),
        unemployment.filter(F.col("observation_date").isNotNull()).select(
            F.col("observation_date").alias("full_date"), F.lit(1).alias("src"),
            F.unix_date("observation_date").cast("long").alias("pos"),
        ),
        debt.filter(F.col("quarter_start").isNotNull()).select(
            F.col("quarter_start").alias("full_date"), F.lit(2).alias("src"),
            F.unix_date("quarter_start").cast("long").alias("pos"),
        ),
    ]
    if housing_years is not None:
        jan1 = year_start("year")
        parts.append(
            housing_years.filter(F.col("year").isNotNull()).select(
                jan1.alias("full_date"), F.lit(3).alias("src"), F.unix_date(jan1).cast("long").alias("pos")
            )
        )
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    firsts = stacked.groupBy("full_date").agg(F.min(F.struct("src", "pos")).alias("first"))
    keyed = dense_rank_small(firsts, ["first.src", "first.pos"], "date_recorded_id")
    return keyed.select("date_recorded_id", "full_date", *calendar_parts("full_date"))


def calendar_parts(date: str) -> list[F.Column]:
    parts = {"day": F.dayofmonth, "month": F.month, "quarter": F.quarter, "year": F.year}
    return [part(date).alias(name) for name, part in parts.items()]


def sales_with_town_id(sales: DataFrame, towns: DataFrame) -> DataFrame:
    return sales.join(towns.select("town_id", F.col("town_name").alias("town")), "town", "left")


def address_digest() -> F.Column:
    """A short stand-in for an address's exact text, town key and point, NULLs included. Adding 0.0 makes -0.0 and 0.0 one."""
    point = [(F.col(c) + F.lit(0.0)).alias(c) for c in ("longitude", "latitude")]
    return F.unhex(F.md5(F.to_json(F.struct("address", "town_id", *point))))


def dim_address(sales: DataFrame, towns: DataFrame, cuts: list[float] | None = None) -> DataFrame:
    """Distinct (address, town key, point) with exact text, keyed by first appearance.

    Distinctness is decided on the parsed doubles; coordinates are rounded to
    six places only for storage.
    """
    with_town = sales_with_town_id(sales.filter(F.col("address").isNotNull()), towns)
    groups = first_appearance(with_town, list(NULL_SAFE_ADDRESS))
    keyed = dense_rank_large(groups, ["first_seq"], "address_id", cuts=cuts)
    return keyed.select(
        "address_id",
        "address",
        "town_id",
        F.round("latitude", 6).cast(COORD).alias("latitude"),
        F.round("longitude", 6).cast(COORD).alias("longitude"),
        F.col("longitude").alias("_longitude"),
        F.col("latitude").alias("_latitude"),
    )


def public_address(addresses: DataFrame) -> DataFrame:
    return addresses.select("address_id", "address", "town_id", "latitude", "longitude")


def _address_keys(sales: DataFrame, towns: DataFrame, addresses: DataFrame, match: str) -> DataFrame:
    """Attach ``address_id`` to staged sales.

    ``match='full'`` matches text, town key and point (NULLs equal): one row
    per sale. ``match='text'`` matches text alone, giving one row per address
    variant. Sales without an address skip the join, so NULL keys never pile
    up in one shuffle partition.
    """
    cols = sales.columns
    with_addr = sales.filter(F.col("address").isNotNull())
    without = sales.filter(F.col("address").isNull()).withColumn("address_id", F.lit(None).cast("long"))
    if match == "full":
        exact = addresses.select("address_id", "address", "town_id", F.col("_longitude").alias("longitude"), F.col("_latitude").alias("latitude"))
        a = exact.select("address_id", address_digest().alias("place"))
        joined = sales_with_town_id(with_addr, towns).withColumn("place", address_digest()).join(a, "place", "left").select(*cols, "address_id")
    elif match == "text":
        a = addresses.select("address_id", F.col("address").alias("a_address"))
        joined = with_addr.join(a, F.col("address") == F.col("a_address"), "left").select(*cols, "address_id")
    else:
        raise ValueError(f"match must be 'full' or 'text', not {match!r}")
    return joined.unionByName(without)


def fact_sales(
    sales: DataFrame,
    towns: DataFrame,
    types: DataFrame,
    dates: DataFrame,
    addresses: DataFrame,
    match: str = "full",
    cuts: list[float] | None = None,
) -> DataFrame:
    """One row per staged sale (per address variant under ``match='text'``).

    ``transaction_id`` numbers rows from 0 in ``src_seq`` order, then
    ``address_id``.
    """
    keyed = sales.join(
        types.select("property_type_id", F.col("type").alias("property_type")), "property_type", "left"
    ).join(dates.select("date_recorded_id", F.col("full_date").alias("sale_date")), "sale_date", "left")
    keyed = _address_keys(keyed, towns, addresses, match)
    order = ["src_seq", "address_id"] if match == "text" else ["src_seq"]
    counted = sales if match == "full" else None
    numbered = dense_rank_large(keyed, order, "transaction_id", start=0, cuts=cuts, counted=counted)
    return numbered.select(
        "transaction_id",
        "serial_number",
        "date_recorded_id",
        "address_id",
        "property_type_id",
        "assessed_value",
        F.col("sale_amount").alias("sales_amount"),
        "sales_ratio",
    )


def described_sales(sales: DataFrame) -> DataFrame:
    """Staged sales with the attributes that their keys would lead to, taken from the sale itself.

    A sale without an address has no town or point either.
    """
    located = {"town_name": F.col("town"), **{c: F.round(c, 6).cast(COORD) for c in ("latitude", "longitude")}}
    return sales.select(
        "src_seq", "serial_number", F.col("sale_date").alias("full_date"), *calendar_parts("sale_date"),
        "address", *(F.when(F.col("address").isNotNull(), value).alias(name) for name, value in located.items()),
        F.col("property_type").alias("type"), "assessed_value", F.col("sale_amount").alias("sales_amount"), "sales_ratio",
    )


def looked_up(tables: Mapping[str, DataFrame], fact: str, attributes: Collection[str]) -> DataFrame:
    """A fact's rows with the attributes named, joined with only those dimensions that hold them; every row is kept."""
    rows, wanted = tables[fact], set(attributes)
    if fact == SALES:
        rows = rows.withColumn("src_seq", F.col("transaction_id"))
        if wanted & {"address", "latitude", "longitude", "town_name"}:
            rows = rows.join(tables["dim_address"], "address_id", "left")
    if wanted & {"full_date", "day", "month", "quarter", "year"}:
        rows = rows.join(tables["dim_date"], "date_recorded_id", "left")
    if "town_name" in wanted:
        rows = rows.join(tables["dim_town"], "town_id", "left")
    return rows.join(tables["dim_property_type"], "property_type_id", "left") if "type" in wanted else rows


def fact_unemployment(unemployment: DataFrame, dates: DataFrame) -> DataFrame:
    """One row per staged observation with its date key; the headcount is stored as ``rate``."""
    joined = unemployment.join(
        dates.select("date_recorded_id", F.col("full_date").alias("observation_date")),
        "observation_date",
        "left",
    )
    return dense_rank_small(joined, ["observation_date", "unemployed_count"], "rate_id").select(
        "rate_id", "date_recorded_id", F.col("unemployed_count").alias("rate")
    )


def fact_debt(debt: DataFrame, dates: DataFrame) -> DataFrame:
    """One row per staged debt row of the state, dated at its quarter start."""
    joined = debt.join(
        dates.select("date_recorded_id", F.col("full_date").alias("quarter_start")), "quarter_start", "left"
    )
    return dense_rank_small(joined, ["year", "qtr", "lower_bound", "upper_bound"], "debt_id").select(
        "debt_id", "date_recorded_id", "lower_bound", "upper_bound"
    )


def housing_rate(assisted: str = "total_assisted_units", census: str = "census_units") -> F.Column:
    """Assisted share in percent, two places with ties to even; NULL for no stock."""
    pct = F.col(assisted).cast("double") * 100 / F.col(census).cast("double")
    return F.when(F.col(census) != 0, round_half_even_double(pct, 2)).cast(BOUND)


def housing_town_year(matched: DataFrame) -> DataFrame:
    """Sum matched housing rows to one row per year and town key."""
    return matched.groupBy("year", "town_id").agg(
        F.sum("census_units").cast("long").alias("census_units"),
        F.sum("total_assisted_units").cast("long").alias("total_assisted_units"),
    )


def fact_housing(matched: DataFrame, dates: DataFrame, anchor: str = "year_start") -> DataFrame:
    """Housing per year and town, anchored at January 1 or the year's first key.

    ``anchor='first_seen'`` attaches each year to the smallest date key of
    that year, as a date dimension built without housing years allows.
    """
    per_year = housing_town_year(matched)
    if anchor == "year_start":
        dated = per_year.join(
            dates.select("date_recorded_id", F.col("full_date").alias("_jan1")),
            year_start("year") == F.col("_jan1"),
            "left",
        ).drop("_jan1")
    elif anchor == "first_seen":
        firsts = dates.groupBy(F.col("year").alias("_y")).agg(F.min("date_recorded_id").alias("date_recorded_id"))
        dated = per_year.join(firsts, F.col("year") == F.col("_y"), "left").drop("_y")
    else:
        raise ValueError(f"anchor must be 'year_start' or 'first_seen', not {anchor!r}")
    keyed = dense_rank_small(dated, ["year", "town_id"], "affordable_housing_id")
    return keyed.select(
        "affordable_housing_id",
        "date_recorded_id",
        "town_id",
        "census_units",
        "total_assisted_units",
        housing_rate().alias("rate"),
    )


class Warehouse:
    """The eight warehouse tables, each built on first use.

    The town, type and date dimensions are kept for the job and broadcast
    where they are small enough; the address dimension is kept because both it and the
    sales fact read it. Range boundaries for the large keys are sampled once
    from the staged sales' ``src_seq``. The facts stay lazy plans.
    """

    def __init__(self, staged: dict[str, DataFrame], match: str = "full", anchor: str = "year_start",
                 materialized: bool = True):
        self.staged = dict(staged)
        self.match = match
        self.anchor = anchor
        self.materialized = materialized
        self._cache: dict[str, DataFrame] = {}

    def _keep(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self.materialized else df

    def _small(self, df: DataFrame) -> DataFrame:
        return materialize_small(df) if self.materialized else df

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def staged_sales(self) -> DataFrame:
        """The staged sales. They are read anew for each table, of which Spark reads only the columns needed, so no copy is stored."""
        return self.staged["sales"]

    @property
    def cuts(self) -> list[float] | None:
        if "cuts" not in self._cache:
            self._cache["cuts"] = range_cuts(self.staged_sales, "src_seq") if self.materialized else None
        return self._cache["cuts"]

    @property
    def towns(self) -> DataFrame:
        return self._get("dim_town", lambda: self._small(dim_town(self.staged_sales)))

    @property
    def types(self) -> DataFrame:
        return self._get("dim_property_type", lambda: self._small(dim_property_type(self.staged_sales)))

    @property
    def housing(self) -> DataFrame:
        return self._get("housing_matched", lambda: housing_matched(self.staged["housing_raw"], self.towns))

    @property
    def dates(self) -> DataFrame:
        def build():
            years = self.housing.select("year") if self.anchor == "year_start" else None
            return self._small(dim_date(self.staged_sales, self.staged["unemployment"], self.staged["debt"], years))
        return self._get("dim_date", build)

    @property
    def address_keys(self) -> DataFrame:
        return self._get("address_keys", lambda: self._keep(dim_address(self.staged_sales, self.towns, self.cuts)))

    def described(self, fact: str, attributes: Collection[str] = ()) -> DataFrame:
        """A fact's rows with the attributes named, without building the dimensions.

        Attributes come from the staged rows themselves, so a report reads only the columns it needs and stores nothing.
        ``transaction_id`` is numbered where it is named. The keys of dimensions and the optional ways
        of matching addresses and dates need the tables, which are then joined.
        """
        if "date_recorded_id" in attributes or (fact == SALES and self.match != "full") or (fact == HOUSING and self.anchor != "year_start"):
            return looked_up(self, fact, attributes)
        if fact == SALES:
            rows = described_sales(self.staged_sales)
            return dense_rank_large(rows, ["src_seq"], "transaction_id", start=0, cuts=self.cuts) if "transaction_id" in attributes else rows
        if fact == HOUSING:
            rows = self.housing.select(F.col("town").alias("town_name"), "census_units", "total_assisted_units", housing_rate().alias("rate"), year_start("year").alias("full_date"))
        elif fact == UNEMPLOYMENT:
            rows = self.staged["unemployment"].select(F.col("unemployed_count").alias("rate"), F.col("observation_date").alias("full_date"))
        else:
            rows = self.staged["debt"].select("lower_bound", "upper_bound", F.col("quarter_start").alias("full_date"))
        return rows.select("*", *calendar_parts("full_date"))

    def numbered(self, few: DataFrame) -> DataFrame:
        """A few described sales with their ``transaction_id``: one pass counts the sales before each, instead of numbering all."""
        if "transaction_id" in few.columns:
            return few
        few = materialize(few)
        order = [r.src_seq for r in few.select("src_seq").collect()]
        if not order:
            return few.withColumn("transaction_id", F.lit(None).cast("long"))
        before = self.staged_sales.agg(*(F.count_if(F.col("src_seq") < at) for at in order)).first()
        ids = F.create_map(*(F.lit(v) for pair in zip(order, before) for v in pair))
        return few.withColumn("transaction_id", F.element_at(ids, F.col("src_seq")).cast("long"))

    @property
    def sales(self) -> DataFrame:
        return self["fact_real_estate_transaction"]

    def __getitem__(self, name: str) -> DataFrame:
        builders = {
            "dim_town": lambda: self.towns,
            "dim_property_type": lambda: self.types,
            "dim_date": lambda: self.dates,
            "dim_address": lambda: public_address(self.address_keys),
            "fact_real_estate_transaction": lambda: fact_sales(
                self.staged_sales, self.towns, self.types, self.dates, self.address_keys, self.match, self.cuts),
            "fact_unemployment_rate": lambda: fact_unemployment(self.staged["unemployment"], self.dates),
            "fact_household_debt": lambda: fact_debt(self.staged["debt"], self.dates),
            "fact_affordable_housing": lambda: fact_housing(self.housing, self.dates, self.anchor),
        }
        if name not in builders:
            raise KeyError(name)
        return self._get(f"table:{name}", builders[name])

    @property
    def tables(self) -> dict[str, DataFrame]:
        return {name: self[name] for name in (*DIMENSIONS, *FACTS)}


def stage_all(raw: RawTables, fips: str = DEFAULT_FIPS) -> dict[str, DataFrame]:
    return {
        "sales": staged_sales(raw.property_sales),
        "unemployment": staged_unemployment(raw.unemployment_counts),
        "debt": staged_debt(raw.household_debt_bounds, fips),
        "housing_raw": raw.affordable_housing_units,
    }


def build_warehouse(
    raw: RawTables,
    match: str = "full",
    anchor: str = "year_start",
    fips: str = DEFAULT_FIPS,
    staged: dict[str, DataFrame] | None = None,
    materialized: bool = True,
) -> Warehouse:
    """The eight warehouse tables over the raw inputs (built on first use).

    ``match`` picks how sales find their address (``'full'``: text, town
    and point; ``'text'``: text alone, one row per variant). ``anchor``
    dates the yearly housing rows at January 1 (``'year_start'``) or at the
    year's smallest existing date key (``'first_seen'``).
    """
    if match not in ("full", "text"):
        raise ValueError(f"match must be 'full' or 'text', not {match!r}")
    if anchor not in ("year_start", "first_seen"):
        raise ValueError(f"anchor must be 'year_start' or 'first_seen', not {anchor!r}")
    return Warehouse(staged or stage_all(raw, fips), match, anchor, materialized)


# Reference SQL (DuckDB): the warehouse as a chain of CTEs over the raw views.
# ``{staged_sales}`` and friends are filled in by ``warehouse_sql``.
WAREHOUSE_CTES_SQL = """
WITH staged_sales AS ({staged_sales}),
staged_unemployment AS ({staged_unemployment}),
staged_debt AS ({staged_debt}),
staged_housing AS ({staged_housing}),
dim_town AS (
  SELECT CAST(row_number() OVER (ORDER BY f) AS BIGINT) AS town_id, town AS town_name
  FROM (SELECT town, min(src_seq) AS f FROM staged_sales WHERE town IS NOT NULL GROUP BY town)),
dim_property_type AS (
  SELECT CAST(row_number() OVER (ORDER BY f) AS BIGINT) AS property_type_id, property_type AS type
  FROM (SELECT property_type, min(src_seq) AS f FROM staged_sales WHERE property_type IS NOT NULL GROUP BY property_type)),
housing_matched AS (
  SELECT h.year, t.town_id, h.census_units, h.total_assisted_units
  FROM staged_housing h JOIN dim_town t ON h.town = t.town_name),
date_sources AS (
  SELECT sale_date AS full_date, 0 AS src, src_seq AS pos FROM staged_sales WHERE sale_date IS NOT NULL
  UNION ALL SELECT observation_date, 1, date_diff('day', DATE '1970-01-01', observation_date) FROM staged_unemployment WHERE observation_date IS NOT NULL
  UNION ALL SELECT quarter_start, 2, date_diff('day', DATE '1970-01-01', quarter_start) FROM staged_debt WHERE quarter_start IS NOT NULL
  {housing_dates}),
date_firsts AS (
  SELECT full_date, src, min(pos) AS pos FROM date_sources GROUP BY full_date, src
  QUALIFY row_number() OVER (PARTITION BY full_date ORDER BY src) = 1),
dim_date AS (
  SELECT CAST(row_number() OVER (ORDER BY src, pos) AS BIGINT) AS date_recorded_id, full_date,
    CAST(day(full_date) AS INTEGER) AS day, CAST(month(full_date) AS INTEGER) AS month,
    CAST(quarter(full_date) AS INTEGER) AS quarter, CAST(year(full_date) AS INTEGER) AS year
  FROM date_firsts),
sales_town AS (
  SELECT s.*, t.town_id FROM staged_sales s LEFT JOIN dim_town t ON s.town = t.town_name),
address_groups AS (
  SELECT address, town_id, longitude, latitude, min(src_seq) AS f
  FROM sales_town WHERE address IS NOT NULL GROUP BY address, town_id, longitude, latitude),
address_keys AS (
  SELECT CAST(row_number() OVER (ORDER BY f) AS BIGINT) AS address_id, address, town_id, longitude, latitude
  FROM address_groups),
dim_address AS (
  SELECT address_id, address, town_id,
    CAST(round(latitude, 6) AS DECIMAL(10,6)) AS latitude, CAST(round(longitude, 6) AS DECIMAL(10,6)) AS longitude
  FROM address_keys),
fact_sales AS (
  SELECT CAST(row_number() OVER (ORDER BY s.src_seq{text_order}) - 1 AS BIGINT) AS transaction_id,
    s.serial_number, d.date_recorded_id, a.address_id, p.property_type_id,
    s.assessed_value, s.sale_amount AS sales_amount, s.sales_ratio
  FROM sales_town s
  LEFT JOIN address_keys a ON {address_match}
  LEFT JOIN dim_property_type p ON s.property_type = p.type
  LEFT JOIN dim_date d ON s.sale_date = d.full_date),
fact_unemployment AS (
  SELECT d.date_recorded_id, u.unemployed_count AS rate
  FROM staged_unemployment u LEFT JOIN dim_date d ON u.observation_date = d.full_date),
fact_debt AS (
  SELECT d.date_recorded_id, b.lower_bound, b.upper_bound
  FROM staged_debt b LEFT JOIN dim_date d ON b.quarter_start = d.full_date),
housing_year_town AS (
  SELECT year, town_id, CAST(sum(census_units) AS BIGINT) AS census_units,
    CAST(sum(total_assisted_units) AS BIGINT) AS total_assisted_units
  FROM housing_matched GROUP BY year, town_id),
fact_housing AS (
  SELECT CAST(row_number() OVER (ORDER BY g.year, g.town_id) AS BIGINT) AS affordable_housing_id,
    {housing_date_key} AS date_recorded_id, g.town_id, g.census_units, g.total_assisted_units,
    CASE WHEN g.census_units <> 0 THEN CAST(
      round_even(CAST(g.total_assisted_units AS DOUBLE) * 100 / CAST(g.census_units AS DOUBLE) * 100, 0) / 100
      AS DECIMAL(10,4)) END AS rate,
    g.year AS _year
  FROM housing_year_town g {housing_join})
"""

_FULL_MATCH = (
    "s.address = a.address AND s.town_id IS NOT DISTINCT FROM a.town_id "
    "AND s.longitude IS NOT DISTINCT FROM a.longitude AND s.latitude IS NOT DISTINCT FROM a.latitude"
)


def warehouse_sql(match: str = "full", anchor: str = "year_start") -> str:
    """The warehouse CTE chain in DuckDB SQL, for reference checks of the builders."""
    from parcelhouse.plans import staging as S

    housing_dates = (
        "UNION ALL SELECT DISTINCT make_date(year, 1, 1), 3, date_diff('day', DATE '1970-01-01', make_date(year, 1, 1)) "
        "FROM housing_matched"
        if anchor == "year_start" else ""
    )
    if anchor == "year_start":
        key, join = "d.date_recorded_id", "LEFT JOIN dim_date d ON d.full_date = make_date(g.year, 1, 1)"
    else:
        key = "d.date_recorded_id"
        join = ("LEFT JOIN (SELECT year, min(date_recorded_id) AS date_recorded_id FROM dim_date GROUP BY year) d "
                "ON d.year = g.year")
    return (
        WAREHOUSE_CTES_SQL.replace("{staged_sales}", S.staged_sales_sql())
        .replace("{staged_unemployment}", S.STAGED_UNEMPLOYMENT_SQL)
        .replace("{staged_debt}", S.STAGED_DEBT_SQL)
        .replace("{staged_housing}", S.STAGED_HOUSING_SQL)
        .replace("{housing_dates}", housing_dates)
        .replace("{text_order}", ", a.address_id" if match == "text" else "")
        .replace("{address_match}", _FULL_MATCH if match == "full" else "s.address = a.address")
        .replace("{housing_date_key}", key)
        .replace("{housing_join}", join)
    )


FACT_HOUSING_COLUMNS_SQL = (
    "SELECT affordable_housing_id, date_recorded_id, town_id, census_units, total_assisted_units, rate FROM fact_housing"
)
