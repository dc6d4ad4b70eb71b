"""Data-quality audits of the raw deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelhouse.functions.cleaning import NULL_TOKENS, null_tokens, parse_sale_date, point_token
from parcelhouse.plans.staging import staged_sales
from parcelhouse.schemas import PROPERTY_SALES, SALES_TEXT_COLUMNS

# Columns that identify the content of a delivered sale record.
CONTENT_COLUMNS = tuple(f.name for f in PROPERTY_SALES.fields if f.name not in ("src_seq", "ingested_at"))


def _rule_flags(raw: DataFrame) -> DataFrame:
    s = staged_sales(raw, keep=("date_recorded", "location"))
    money_bad = (
        F.col("sale_amount").isNull() | F.col("assessed_value").isNull()
        | (F.col("sale_amount") < 0) | (F.col("assessed_value") < 0)
    )
    return s.select(
        "src_seq",
        F.array_compact(F.array(
            F.when(F.col("date_recorded").isNotNull() & F.col("sale_date").isNull(), F.lit("bad_date")),
            F.when(F.col("date_recorded").isNull(), F.lit("no_date")),
            F.when(F.col("town").isNull(), F.lit("no_town")),
            F.when(F.col("address").isNull(), F.lit("no_address")),
            F.when(
                F.col("location").isNotNull() & (F.col("longitude").isNull() | F.col("latitude").isNull()),
                F.lit("bad_location"),
            ),
            F.when(money_bad, F.lit("bad_money")),
        )).alias("reasons"),
    )


def write_validated_sales(raw: DataFrame, quarantine_path: str, clean_path: str) -> DataFrame:
    """Write failing rows with reasons to ``quarantine_path`` and clean staged rows to ``clean_path``.

    The rule flags are computed once; both outputs replace earlier output at
    their paths. Returns the written quarantine table.
    """
    from parcelhouse.session import materialize
    flags = materialize(_rule_flags(raw))
    flags.select("src_seq", F.explode("reasons").alias("reason")).write.mode("overwrite").parquet(quarantine_path)
    clean_ids = flags.filter(F.size("reasons") == 0).select("src_seq")
    staged_sales(raw).join(clean_ids, "src_seq", "left_semi").write.mode("overwrite").parquet(clean_path)
    return raw.sparkSession.read.parquet(quarantine_path)


def repeated_deliveries(raw: DataFrame) -> DataFrame:
    """Groups of identical content delivered two or more times."""
    return (
        raw.groupBy(*CONTENT_COLUMNS)
        .agg(
            F.count(F.lit(1)).cast("long").alias("copies"),
            F.min(F.struct("ingested_at", "src_seq")).alias("first"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .filter(F.col("copies") >= 2)
        .select(F.col("first.src_seq").alias("first_src_seq"), "copies", "first_ingested_at", "last_ingested_at")
    )


def late_arrivals(raw: DataFrame, min_days: int = 365) -> DataFrame:
    """Sales ingested more than ``min_days`` after their sale date."""
    s = staged_sales(raw, keep=("ingested_at",))
    days = F.datediff(F.to_date("ingested_at"), F.col("sale_date"))
    return s.filter(F.col("sale_date").isNotNull()).select(
        "src_seq", "sale_date", "ingested_at", days.cast("int").alias("days_late")
    ).filter(F.col("days_late") > min_days)


def raw_column_profile(raw: DataFrame) -> DataFrame:
    """Per raw sales column: NULLs delivered, tokens nulled, unparseable values, longest text."""
    location = null_tokens("location")
    s = raw.withColumns({
        "sale_date": parse_sale_date(null_tokens("date_recorded")),
        "longitude": point_token(location, 1),
        "latitude": point_token(location, 2),
    })
    rows = []
    for f in PROPERTY_SALES.fields:
        c = F.col(f.name)
        is_text = f.name in SALES_TEXT_COLUMNS
        token = c.isin(*NULL_TOKENS) if is_text else F.lit(False)
        if f.name == "date_recorded":
            unparsed = c.isNotNull() & ~token & F.col("sale_date").isNull()
        elif f.name == "location":
            unparsed = c.isNotNull() & ~token & (F.col("longitude").isNull() | F.col("latitude").isNull())
        else:
            unparsed = F.lit(False)
        rows.append((f.name, [
            F.count_if(c.isNull()).alias(f"{f.name}__n"),
            F.count_if(token).alias(f"{f.name}__t"),
            F.count_if(unparsed).alias(f"{f.name}__u"),
            (F.max(F.length(c)) if is_text else F.lit(None)).cast("int").alias(f"{f.name}__l"),
        ]))
    wide = s.agg(*[a for _, aggs in rows for a in aggs])
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"{name}__n").cast("long").alias("null_values"),
            F.col(f"{name}__t").cast("long").alias("token_values"),
            F.col(f"{name}__u").cast("long").alias("unparsed"),
            F.col(f"{name}__l").alias("max_length"),
        )
        for name, _ in rows
    ]
    return wide.select(F.inline(F.array(*profiles)))


def unemployment_duplicate_months(unemployment: DataFrame) -> DataFrame:
    """Observation dates delivered more than once, with the values delivered."""
    return (
        unemployment.groupBy("observation_date")
        .agg(
            F.count(F.lit(1)).cast("long").alias("copies"),
            F.count_distinct("unemployed_count").cast("long").alias("distinct_values"),
            F.min("unemployed_count").alias("min_count"),
            F.max("unemployed_count").alias("max_count"),
        )
        .filter(F.col("copies") >= 2)
    )


# Reference SQL (DuckDB) over the raw views; ``{staged_sales}`` is the staged-sales statement.
REPEATED_DELIVERIES_SQL = """
SELECT CAST(arg_min(src_seq, (ingested_at, src_seq)) AS BIGINT) AS first_src_seq, CAST(count(*) AS BIGINT) AS copies,
  min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM property_sales
GROUP BY serial_number, list_year, date_recorded, town, address, assessed_value, sale_amount, sales_ratio,
  property_type, residential_type, non_use_code, remarks, location
HAVING count(*) >= 2
"""

LATE_ARRIVALS_SQL = """
SELECT s.src_seq, s.sale_date, p.ingested_at, CAST(date_diff('day', s.sale_date, CAST(p.ingested_at AS DATE)) AS INTEGER) AS days_late
FROM ({staged_sales}) s JOIN property_sales p USING (src_seq)
WHERE s.sale_date IS NOT NULL AND date_diff('day', s.sale_date, CAST(p.ingested_at AS DATE)) > 365
"""

UNEMPLOYMENT_DUPLICATE_MONTHS_SQL = """
SELECT observation_date, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT unemployed_count) AS BIGINT) AS distinct_values,
  min(unemployed_count) AS min_count, max(unemployed_count) AS max_count
FROM ({staged_unemployment}) GROUP BY observation_date HAVING count(*) >= 2
"""

SALES_VALIDATION_QUARANTINE_SQL = """
WITH s AS MATERIALIZED ({staged_sales}),
t AS (
  SELECT s.*, CASE WHEN p.date_recorded IN ({tokens}) THEN NULL ELSE p.date_recorded END AS date_text,
         CASE WHEN p.location IN ({tokens}) THEN NULL ELSE p.location END AS location_text
  FROM s JOIN property_sales p USING (src_seq))
SELECT src_seq, 'bad_date' AS reason FROM t WHERE date_text IS NOT NULL AND sale_date IS NULL
UNION ALL SELECT src_seq, 'no_date' FROM t WHERE date_text IS NULL
UNION ALL SELECT src_seq, 'no_town' FROM t WHERE town IS NULL
UNION ALL SELECT src_seq, 'no_address' FROM t WHERE address IS NULL
UNION ALL SELECT src_seq, 'bad_location' FROM t WHERE location_text IS NOT NULL AND (longitude IS NULL OR latitude IS NULL)
UNION ALL SELECT src_seq, 'bad_money' FROM t
  WHERE sale_amount IS NULL OR assessed_value IS NULL OR sale_amount < 0 OR assessed_value < 0
"""


def raw_column_profile_sql() -> str:
    """DuckDB statement for ``raw_column_profile``, one UNION branch per raw sales column."""
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
    branches = []
    for f in PROPERTY_SALES.fields:
        c = f.name
        text = c in SALES_TEXT_COLUMNS
        token = f"{c} IN ({tokens})" if text else "false"
        if c == "date_recorded":
            unparsed = f"{c} IS NOT NULL AND NOT ({token}) AND sale_date IS NULL"
        elif c == "location":
            unparsed = f"{c} IS NOT NULL AND NOT ({token}) AND (longitude IS NULL OR latitude IS NULL)"
        else:
            unparsed = "false"
        max_len = f"CAST(max(length({c})) AS INTEGER)" if text else "CAST(NULL AS INTEGER)"
        branches.append(
            f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_values, "
            f"CAST(count(*) FILTER (WHERE {token}) AS BIGINT) AS token_values, "
            f"CAST(count(*) FILTER (WHERE {unparsed}) AS BIGINT) AS unparsed, {max_len} AS max_length FROM j"
        )
    return ("WITH s AS MATERIALIZED ({staged_sales}), j AS (SELECT p.*, s.sale_date, s.longitude, s.latitude "
            "FROM property_sales p JOIN s USING (src_seq))\n" + "\nUNION ALL\n".join(branches))
