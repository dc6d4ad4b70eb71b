"""Builders of small raw tables for tests."""
import datetime as dt

from parcelhouse.schemas import PROPERTY_SALES


def sales_rows(spark, rows):
    """Raw sales from partial dicts; unspecified columns are NULL or simple defaults."""
    names = PROPERTY_SALES.fieldNames()
    out = []
    for i, r in enumerate(rows):
        d = dict.fromkeys(names)
        d.update(src_seq=i + 1, serial_number=100 + i, list_year=2020,
                 ingested_at=dt.datetime(2021, 1, 1) + dt.timedelta(hours=i))
        d.update(r)
        out.append(tuple(d[k] for k in names))
    return spark.createDataFrame(out, PROPERTY_SALES)
