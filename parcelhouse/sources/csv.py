"""Headed CSV in a dialect that round-trips text: quotes doubled, spaces kept.

Spark's CSV writer trims white space and escapes quotes with a backslash by
default, and its reader binds a given schema by position; both are changed
here. Columns are read as text, bound by header name and cast afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as one headed CSV folder, replacing earlier output at ``path``."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read a headed CSV folder with every column as text, named by its header.

    ``multiline`` allows line breaks inside quoted fields, at the cost of
    reading each file in one task.
    """
    return spark.read.options(**READ_OPTIONS).option("multiLine", str(multiline).lower()).csv(path)


def _typed(c: str, dt: T.DataType) -> F.Column:
    col = F.col(c)
    if isinstance(dt, (T.LongType, T.IntegerType)):
        # Keys exported from a float column look like "3.0"; go through decimal, but never cut a fraction off.
        number = col.cast("decimal(38,6)")
        refused = F.raise_error(F.concat(F.lit(f"{c} is not a whole number: "), col))
        return F.when(number != F.floor(number), refused).otherwise(number.cast(dt))
    if isinstance(dt, T.TimestampNTZType):
        return F.to_timestamp_ntz(col)
    return col.cast(dt)


def bind_by_header(text: DataFrame, schema: T.StructType, required: tuple[str, ...] | None = None,
                   name: str = "table") -> DataFrame:
    """Select ``schema``'s columns by header name and cast them; missing required columns fail."""
    present = set(text.columns)
    need = required if required is not None else tuple(f.name for f in schema.fields)
    missing = [c for c in need if c not in present]
    if missing:
        raise ValueError(f"{name}: CSV lacks required columns {missing}")
    return text.select([
        (_typed(f.name, f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def text_by_header(text: DataFrame, schema: T.StructType, name: str = "table") -> DataFrame:
    """The CSV columns of ``schema`` in schema order, still as text."""
    missing = [f.name for f in schema.fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"{name}: CSV lacks columns {missing}")
    return text.select([f.name for f in schema.fields])
