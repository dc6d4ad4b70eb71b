"""Column expressions that clean and type raw values.

Every function returns a ``Column`` built from ``pyspark.sql.functions`` so
that it stays inside whole-stage code generation; none of them is a UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that a source delivers in place of a missing value.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None", "n/a", "#N/A", "<NA>")

# Sale dates: month/day/year with one or two digit month and day, or ISO.
_US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Geocode text: POINT, a space, then "(lon lat)" with digit/dot/minus tokens.
POINT_PATTERN = r"POINT \(([0-9.\-]+) ([0-9.\-]+)\)"

# Market value bands over the stored 4-place sales ratio.
UNDERVALUED = "Undervalued"
MARKET_VALUE = "Market Value"
OVERVALUED = "Overvalued"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: Column | str) -> Column:
    """NULL for empty text and the delivery tokens; other text unchanged."""
    c = _col(c)
    return F.when(c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def parse_sale_date(c: Column | str) -> Column:
    """Lenient sale date: ``M/d/yyyy`` or ``yyyy-MM-dd`` over the whole text.

    Anything else, impossible calendar dates and surrounding spaces included,
    gives NULL rather than an error.
    """
    c = _col(c)
    return (
        F.when(c.rlike(_US_DATE), F.try_to_date(c, "M/d/yyyy"))
        .when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))
    )


def parse_iso_date_strict(c: Column | str, what: str = "date") -> Column:
    """ISO ``yyyy-MM-dd`` date; a non-NULL value that does not parse fails the job."""
    c = _col(c)
    parsed = F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unparseable {what}: "), c)).cast("date"),
    ).otherwise(parsed)


def point_token(c: Column | str, which: int) -> Column:
    """Longitude (1) or latitude (2) from the first ``POINT (x y)`` in the text."""
    token = F.regexp_extract(_col(c), POINT_PATTERN, which)
    return token.try_cast("double")


def finite_or_null(c: Column | str) -> Column:
    c = _col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def round_half_up(c: Column | str, places: int) -> Column:
    """Round half away from zero (SQL ``ROUND``)."""
    return F.round(_col(c), places)


def round_half_even_double(c: Column | str, places: int) -> Column:
    """Round a double to ``places`` with ties to even after scaling by 10^places.

    1.015 as a double scales to 101.49999..., so it gives 1.01.
    """
    scale = 10 ** places
    return F.rint(_col(c).cast("double") * scale) / scale


def zero_pad(c: Column | str, width: int = 2) -> Column:
    """Left-pad with zeros only when shorter than ``width``; never truncate."""
    c = _col(c)
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def quarter_start(year: Column | str, qtr: Column | str) -> Column:
    """First day of quarter ``qtr`` (1-4) of ``year``; NULL for other quarters."""
    q = _col(qtr)
    return F.when(q.between(1, 4), F.make_date(_col(year), q * 3 - 2, F.lit(1)))


def year_start(year: Column | str) -> Column:
    return F.make_date(_col(year), F.lit(1), F.lit(1))


def market_value_category(ratio: Column | str, low: float = 0.8, high: float = 1.2) -> Column:
    """Band the stored ratio: below ``low`` undervalued, ``low``..``high`` market value.

    Anything else, a NULL ratio included, is overvalued. The bounds are decimal
    literals so that a 4-place decimal ratio compares exactly.
    """
    r = _col(ratio)
    lo = F.lit(low).cast("decimal(15,4)")
    hi = F.lit(high).cast("decimal(15,4)")
    return (
        F.when(r < lo, F.lit(UNDERVALUED))
        .when(r.between(lo, hi), F.lit(MARKET_VALUE))
        .otherwise(F.lit(OVERVALUED))
    )


def clean_town(c: Column | str) -> Column:
    """Town spelling cleaned for matching across sources.

    Trims surrounding white space, collapses inner runs of white space to one
    space, then gives each space-separated word an upper-case first character
    and lower-case rest.
    """
    collapsed = F.trim(F.regexp_replace(_col(c), r"(?U)\s+", " "))
    words = F.split(collapsed, " ")
    capitalised = F.transform(
        words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30)))
    )
    return F.when(collapsed.isNull(), None).otherwise(F.array_join(capitalised, " "))


def clean_address(c: Column | str) -> Column:
    """Address text for matching: trimmed, inner white space collapsed, upper case."""
    return F.upper(F.trim(F.regexp_replace(_col(c), r"(?U)\s+", " ")))


def exact_mean(total: Column, count: Column, places: int) -> Column:
    """``total / count`` rounded half away from zero, from the exact decimal sum."""
    return F.round(F.try_divide(total, count), places)
