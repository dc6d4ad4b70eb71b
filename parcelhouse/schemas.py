"""Declared schemas of the raw inputs and the eight warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)
RATIO = T.DecimalType(15, 4)
COORD = T.DecimalType(10, 6)
BOUND = T.DecimalType(10, 4)
HEADCOUNT = T.DecimalType(14, 4)
MONEY_SUM = T.DecimalType(25, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw inputs, bound by column name when read.
PROPERTY_SALES = _struct(
    ("src_seq", T.LongType()),
    ("serial_number", T.LongType()),
    ("list_year", T.IntegerType()),
    ("date_recorded", T.StringType()),
    ("town", T.StringType()),
    ("address", T.StringType()),
    ("assessed_value", MONEY),
    ("sale_amount", MONEY),
    ("sales_ratio", T.DoubleType()),
    ("property_type", T.StringType()),
    ("residential_type", T.StringType()),
    ("non_use_code", T.StringType()),
    ("remarks", T.StringType()),
    ("location", T.StringType()),
    ("ingested_at", T.TimestampNTZType()),
)

UNEMPLOYMENT_COUNTS = _struct(
    ("observation_date", T.StringType()),
    ("unemployct", T.DoubleType()),
)

LABOR_FORCE_COUNTS = _struct(
    ("observation_date", T.StringType()),
    ("labor_force", T.DoubleType()),
)

HOUSEHOLD_DEBT_BOUNDS = _struct(
    ("year", T.IntegerType()),
    ("qtr", T.IntegerType()),
    ("state_fips", T.StringType()),
    ("low", T.DoubleType()),
    ("high", T.DoubleType()),
)

AFFORDABLE_HOUSING_UNITS = _struct(
    ("year", T.IntegerType()),
    ("town_code", T.LongType()),
    ("town", T.StringType()),
    ("census_units", T.LongType()),
    ("government_assisted", T.LongType()),
    ("tenant_rental_assistance", T.LongType()),
    ("single_family_mortgages", T.LongType()),
    ("deed_restricted_units", T.LongType()),
    ("total_assisted_units", T.LongType()),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "property_sales": PROPERTY_SALES,
    "unemployment_counts": UNEMPLOYMENT_COUNTS,
    "labor_force_counts": LABOR_FORCE_COUNTS,
    "household_debt_bounds": HOUSEHOLD_DEBT_BOUNDS,
    "affordable_housing_units": AFFORDABLE_HOUSING_UNITS,
}

# Columns a raw source must carry; a missing one fails the read.
RAW_REQUIRED: dict[str, tuple[str, ...]] = {
    "property_sales": ("src_seq", "serial_number", "list_year", "ingested_at"),
    "unemployment_counts": ("observation_date",),
    "labor_force_counts": ("observation_date", "labor_force"),
    "household_debt_bounds": ("year", "qtr", "state_fips"),
    "affordable_housing_units": ("year", "town", "census_units"),
}

# Text columns of the raw sales, where delivery tokens become NULL.
SALES_TEXT_COLUMNS = (
    "date_recorded", "town", "address", "property_type", "residential_type",
    "non_use_code", "remarks", "location",
)

STAGED_SALES = _struct(
    ("src_seq", T.LongType()),
    ("serial_number", T.LongType()),
    ("sale_date", T.DateType()),
    ("town", T.StringType()),
    ("address", T.StringType()),
    ("assessed_value", MONEY),
    ("sale_amount", MONEY),
    ("sales_ratio", RATIO),
    ("property_type", T.StringType()),
    ("longitude", T.DoubleType()),
    ("latitude", T.DoubleType()),
)

# The eight warehouse tables; the first column is the primary key.
WAREHOUSE: dict[str, T.StructType] = {
    "dim_town": _struct(("town_id", T.LongType()), ("town_name", T.StringType())),
    "dim_property_type": _struct(("property_type_id", T.LongType()), ("type", T.StringType())),
    "dim_date": _struct(
        ("date_recorded_id", T.LongType()), ("full_date", T.DateType()),
        ("day", T.IntegerType()), ("month", T.IntegerType()),
        ("quarter", T.IntegerType()), ("year", T.IntegerType()),
    ),
    "dim_address": _struct(
        ("address_id", T.LongType()), ("address", T.StringType()),
        ("town_id", T.LongType()), ("latitude", COORD), ("longitude", COORD),
    ),
    "fact_real_estate_transaction": _struct(
        ("transaction_id", T.LongType()), ("serial_number", T.LongType()),
        ("date_recorded_id", T.LongType()), ("address_id", T.LongType()),
        ("property_type_id", T.LongType()), ("assessed_value", MONEY),
        ("sales_amount", MONEY), ("sales_ratio", RATIO),
    ),
    "fact_household_debt": _struct(
        ("debt_id", T.LongType()), ("date_recorded_id", T.LongType()),
        ("lower_bound", BOUND), ("upper_bound", BOUND),
    ),
    "fact_unemployment_rate": _struct(
        ("rate_id", T.LongType()), ("date_recorded_id", T.LongType()), ("rate", HEADCOUNT),
    ),
    "fact_affordable_housing": _struct(
        ("affordable_housing_id", T.LongType()), ("date_recorded_id", T.LongType()),
        ("town_id", T.LongType()), ("census_units", T.LongType()),
        ("total_assisted_units", T.LongType()), ("rate", BOUND),
    ),
}

DIMENSIONS = ("dim_town", "dim_property_type", "dim_date", "dim_address")
FACTS = (
    "fact_real_estate_transaction", "fact_unemployment_rate",
    "fact_household_debt", "fact_affordable_housing",
)

PRIMARY_KEYS = {name: schema.fields[0].name for name, schema in WAREHOUSE.items()}

# (child table, column, parent table, parent key)
FOREIGN_KEYS = (
    ("dim_address", "town_id", "dim_town", "town_id"),
    ("fact_real_estate_transaction", "date_recorded_id", "dim_date", "date_recorded_id"),
    ("fact_real_estate_transaction", "address_id", "dim_address", "address_id"),
    ("fact_real_estate_transaction", "property_type_id", "dim_property_type", "property_type_id"),
    ("fact_household_debt", "date_recorded_id", "dim_date", "date_recorded_id"),
    ("fact_unemployment_rate", "date_recorded_id", "dim_date", "date_recorded_id"),
    ("fact_affordable_housing", "date_recorded_id", "dim_date", "date_recorded_id"),
    ("fact_affordable_housing", "town_id", "dim_town", "town_id"),
)

# Declared text lengths (characters) of the warehouse.
TEXT_LIMITS = (
    ("dim_town", "town_name", 100),
    ("dim_property_type", "type", 100),
    ("dim_address", "address", 255),
)

# Declared decimal precision of the warehouse: (table, column, precision, scale).
DECIMAL_LIMITS = (
    ("dim_address", "latitude", 10, 6),
    ("dim_address", "longitude", 10, 6),
    ("fact_real_estate_transaction", "assessed_value", 15, 2),
    ("fact_real_estate_transaction", "sales_amount", 15, 2),
    ("fact_real_estate_transaction", "sales_ratio", 15, 4),
    ("fact_household_debt", "lower_bound", 10, 4),
    ("fact_household_debt", "upper_bound", 10, 4),
    ("fact_unemployment_rate", "rate", 14, 4),
    ("fact_affordable_housing", "rate", 10, 4),
)
