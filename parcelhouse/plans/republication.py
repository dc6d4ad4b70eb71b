"""Bringing a stored warehouse in line with a full republication of the sales source."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.operators.keys import sorted_positions
from parcelhouse.plans.staging import staged_sales
from parcelhouse.plans.storage import REMOVED_SALES, append_sales, read_warehouse
from parcelhouse.plans.warehouse import SALES, described_sales, looked_up
from parcelhouse.session import materialize

# Sales carry no lasting id, so they are compared by all that is known of them.
CONTENT = ("serial_number", "full_date", "address", "latitude", "longitude", "town_name", "type", "assessed_value", "sales_amount", "sales_ratio")


def _digested(sales: DataFrame, key: str) -> DataFrame:
    """Each sale's key, year and a 16-byte digest of its content. JSON names the fields and leaves NULLs out, so different contents never read alike."""
    digest = F.substring(F.unhex(F.sha2(F.to_json(F.struct(*CONTENT)), 256)), 1, 16)
    return materialize(sales.select(key, "year", digest.alias("content")))


def _beyond(sales: DataFrame, key: str, spared: DataFrame) -> DataFrame:
    """The keys of all sales whose content is in ``spared``, except the first ``spared`` sales of each content.

    Places within a content come from one distributed sort, so a content that very many sales share is not gathered in one task.
    """
    sales = materialize(sales.join(spared, "content"))
    placed = sorted_positions(sales.filter("spared > 0"), ["content", key])
    starts = placed.groupBy("content").agg(F.min("pos").alias("start"))
    partly = placed.join(starts, "content").filter("pos - start >= spared")
    return materialize(sales.filter("spared = 0").select(key).unionByName(partly.select(key)))


def align_sales(spark: SparkSession, root: str, release: DataFrame) -> DataFrame:
    """Makes the warehouse at ``root`` hold exactly the sales of ``release``, a full set of raw sales.

    Of each content the stored fact ends with as many sales as the release has. Surplus ones are removed, the newest
    first, and lacking ones appended with new keys; all others keep their keys, and dimension rows stay. A
    corrected sale thus counts as one removed and one added. Keys and references are checked before anything
    changes. Stored files are only ever added to, so a run that stops half-way is completed by the next one.

    Returns ``(year, kept, removed, added)``, with NULL for undated sales.
    """
    stored = _digested(looked_up(read_warehouse(spark, root), SALES, ["year", *CONTENT]), "transaction_id")
    released = _digested(described_sales(staged_sales(release)), "src_seq")
    one, none = F.lit(1), F.lit(0)
    both = stored.select("content", "year", one.alias("stored"), none.alias("released")).unionByName(
        released.select("content", "year", none.alias("stored"), one.alias("released")))
    counts = materialize(both.groupBy("content", "year").agg(F.sum("stored").alias("stored"), F.sum("released").alias("released")))

    lacking = _beyond(released, "src_seq", counts.filter("released > stored").select("content", F.col("stored").alias("spared")))
    surplus = _beyond(stored, "transaction_id", counts.filter("stored > released").select("content", F.col("released").alias("spared")))
    append_sales(spark, root, release.join(lacking, "src_seq", "left_semi"))
    surplus.write.mode("append").parquet(os.path.join(root, REMOVED_SALES))
    return counts.groupBy("year").agg(
        F.sum(F.least("stored", "released")).alias("kept"),
        F.sum(F.greatest(F.col("stored") - F.col("released"), none)).alias("removed"),
        F.sum(F.greatest(F.col("released") - F.col("stored"), none)).alias("added"),
    )
