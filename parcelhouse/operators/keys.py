"""Dense, ordered surrogate keys without a single-partition sort.

Spark has no row order, so every source row carries a unique sequence number
and keys are ranks over it. Two forms are offered:

* ``dense_rank_small``: a global window, for members of a bounded domain
  (towns, property types, calendar dates) whose count does not grow with
  the data.
* ``dense_rank_large``: for tables that grow with the data (addresses,
  transactions). The ordering column is cut into ranges at sampled
  quantiles; each range is numbered by a window partitioned on the range,
  and a per-range offset (one row per range, so a proven small table) is
  broadcast back. The result is the exact global rank whatever the split
  points are, so it does not depend on how the input is partitioned and a
  recomputed task gives the same keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANGE = "__key_range"
_OFFSET = "__key_offset"


def _order(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def dense_rank_small(df: DataFrame, order: Sequence[str | Column], key: str, start: int = 1) -> DataFrame:
    """Number rows ``start..`` by ``order`` with one global window (bounded domains only)."""
    w = Window.orderBy(*_order(order))
    return df.withColumn(key, (F.row_number().over(w) - 1 + start).cast("long"))


def dense_rank_large(
    df: DataFrame,
    order: Sequence[str],
    key: str,
    start: int = 1,
    ranges: int | None = None,
    cuts: list[float] | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Number rows ``start..`` by ``order`` (unique) across many range partitions.

    ``order[0]`` must be numeric; later columns only break its ties, and rows
    sharing ``order[0]`` always land in the same range. ``cuts`` may give
    range boundaries sampled elsewhere (for example from the source of the
    ordering column); they only affect balance, never the keys. ``counted`` may
    give a source with the same values of ``order[0]``, as often, that is cheaper to count than ``df``.
    """
    lead = order[0]
    if cuts is None:
        cuts = range_cuts(df, lead, ranges)
    splits = [float("-inf"), *sorted(set(cuts) or {0.0}), float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol="__key_lead", outputCol=_RANGE, handleInvalid="keep")

    def in_ranges(rows: DataFrame) -> DataFrame:
        return bucketizer.transform(rows.withColumn("__key_lead", F.col(lead).cast("double"))).drop("__key_lead")

    ranged = in_ranges(df)
    counts = (ranged if counted is None else in_ranges(counted.select(lead))).groupBy(_RANGE).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _RANGE,
        (F.sum("__n").over(Window.orderBy(_RANGE)) - F.col("__n")).alias(_OFFSET),
    )
    within = Window.partitionBy(_RANGE).orderBy(*_order(order))
    return (
        ranged.join(F.broadcast(offsets), _RANGE)
        .withColumn(key, (F.col(_OFFSET) + F.row_number().over(within) - 1 + start).cast("long"))
        .drop(_RANGE, _OFFSET)
    )


def range_cuts(df: DataFrame, col: str, ranges: int | None = None) -> list[float]:
    """Boundaries that cut ``col`` into about ``ranges`` equally filled ranges."""
    if ranges is None:
        ranges = max(8, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))
    probs = [i / ranges for i in range(1, ranges)]
    return sorted(set(q for q in df.approxQuantile(col, probs, 1.0 / (10 * ranges)) if q is not None))


def first_appearance(df: DataFrame, members: Sequence[str], seq: str = "src_seq") -> DataFrame:
    """One row per distinct ``members`` tuple (NULLs equal) with its smallest ``seq``."""
    return df.groupBy(*members).agg(F.min(seq).alias("first_seq"))


def sorted_positions(df: DataFrame, order: Sequence[str], pos: str = "pos") -> DataFrame:
    """Add ``pos``: each row's 0-based position in the global order ``order``.

    The sort range-partitions on all of ``order``, so even one group holding
    a large share of the rows is spread over many tasks. The sorted rows are
    kept, each partition's row count gives its offset (one row per
    partition, broadcast), and a row's position is its partition offset
    plus its index within the partition. Rows tied on ``order`` get distinct
    positions in an unspecified order.
    """
    mask = (1 << 33) - 1
    from parcelhouse.session import materialize

    kept = materialize(df.orderBy(*order).withColumn("__mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("__mid"), 33)
    counts = kept.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select("__part", (F.sum("__n").over(Window.orderBy("__part")) - F.col("__n")).alias("__off"))
    return (
        kept.withColumn("__part", part)
        .join(F.broadcast(offsets), "__part")
        .withColumn(pos, (F.col("__off") + F.col("__mid").bitwiseAND(F.lit(mask))).cast("long"))
        .drop("__part", "__off", "__mid")
    )
