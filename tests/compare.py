"""Compare a Spark result with a DuckDB result as multisets of rows."""
from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW = ("property_sales", "unemployment_counts", "labor_force_counts", "household_debt_bounds",
       "affordable_housing_units")


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(folder, t)}.parquet'")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float, int)) and not isinstance(v, bool):
        return float(v)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (round(x, 6) if isinstance(x, float) else str(x))) for x in row)


def same_rows(spark_rows, duck_rows, rel_tol=1e-9):
    a = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_key)
    b = sorted([tuple(_norm(v) for v in r) for r in duck_rows], key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=rel_tol, abs_tol=1e-9):
                    return False, f"row {i}: {x} != {y}"
            elif u != v:
                return False, f"row {i}: {x} != {y}"
    return True, ""
