"""Exact percentiles that no large group can overload.

The values are put in one global order (group, value) by a range-
partitioned sort, so a group holding a large share of the rows is spread
over many tasks. Each group's size and first position come from a partial
aggregation; the values at the two positions around ``(n - 1) * p`` are
fetched by an equi-join on unique positions and interpolated linearly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelhouse.operators.keys import sorted_positions


def exact_percentiles(
    df: DataFrame, by: Sequence[str], value: str, probs: dict[str, float], count_name: str | None = None
) -> DataFrame:
    """One row per group with ``name -> percentile`` columns (doubles) for each of ``probs``."""
    by = list(by)
    v = df.filter(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("__v"))
    placed = sorted_positions(v, [*by, "__v"], "__pos")
    stats = placed.groupBy(*by).agg(F.count(F.lit(1)).alias("__n"), F.min("__pos").alias("__start"))
    targets = []
    for name, p in probs.items():
        at = (F.col("__n") - 1) * F.lit(p)
        targets.append(F.struct(
            F.lit(name).alias("name"), (F.col("__start") + F.floor(at)).alias("lo"),
            (F.col("__start") + F.ceil(at)).alias("hi"), (at - F.floor(at)).alias("frac"),
        ))
    wanted = stats.select(*by, "__n", F.explode(F.array(*targets)).alias("t")).select(
        *by, "__n", "t.name", "t.frac", "t.lo", "t.hi")
    values = placed.select("__pos", "__v")
    lo = values.select(F.col("__pos").alias("lo"), F.col("__v").alias("v_lo"))
    hi = values.select(F.col("__pos").alias("hi"), F.col("__v").alias("v_hi"))
    picked = wanted.join(lo, "lo").join(hi, "hi").select(
        *by, "__n", "name", (F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo"))).alias("q")
    )
    out = picked.groupBy(*by).agg(
        F.first("__n").alias("__n"),
        *[F.max(F.when(F.col("name") == name, F.col("q"))).alias(name) for name in probs],
    )
    cols = [F.col(c) for c in by]
    if count_name:
        cols.append(F.col("__n").cast("long").alias(count_name))
    return out.select(*cols, *probs.keys())
