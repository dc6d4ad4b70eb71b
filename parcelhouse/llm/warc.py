"""Web archives (WARC) as Spark tables, and a Merkle audit that finds damage between replicas.

An archive collection is a folder with one subfolder ``archive=<name>`` per archive.
Spark's text source writes and reads it, so it can lie in any store, and uncompressed archives are
read in parallel pieces.

The audit hashes every record, then the records of each megabyte of an archive, then
every 64 such ranges, and at last each archive. Replicas whose roots agree are done.
Otherwise only the branches that differ are followed, one level at a time, down to
the records, so nearly intact replicas compare few hashes.

An archive that one replica lacks counts as missing or added record by record. Replicas without
any records do not differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelhouse.session import materialize

_END = "\r\n\r\n"
_START = "WARC/1.0\r\n"
# Bytes of archive under one node, per level from the records up; the root covers the archive.
LEVELS = (1 << 20, 1 << 26)


def response_record(record_id: Column, url: Column, date: Column, body: Column) -> Column:
    """A WARC record without its closing line ends; NULL parts count as empty."""
    body = F.coalesce(body, F.lit(""))
    headers = {
        "WARC-Type": F.lit("resource"),
        "WARC-Record-ID": F.concat(F.lit("<urn:"), record_id, F.lit(">")),
        "WARC-Target-URI": F.regexp_replace(url, r"\s", "%20"),
        "WARC-Date": date,
        "Content-Type": F.lit("text/html"),
        "Content-Length": F.octet_length(body).cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), F.coalesce(value, F.lit("")), F.lit("\r\n")) for name, value in headers.items()]
    return F.concat(F.lit(_START), *lines, F.lit("\r\n"), body)


def write_archives(records: DataFrame, folder: str, order: str, dealt: bool = False) -> None:
    """Writes ``records(archive, record)`` as one compressed WARC file per archive, sorted by ``order``.

    With ``dealt``, each archive's records already lie in one partition, as ``archived_records`` reads them, and stay there.
    """
    rows = records if dealt else records.repartition("archive")
    rows = rows.sortWithinPartitions("archive", order).select("archive", "record")
    rows.write.option("lineSep", _END).option("compression", "gzip").partitionBy("archive").text(folder)


def archived_records(spark: SparkSession, folder: str) -> DataFrame:
    """``(archive, place, record)`` of every record, whole and without its closing line ends; ``place`` gives their order."""
    raw = spark.read.option("lineSep", _END + _START).text(folder)
    if "archive" not in raw.columns:  # nothing was archived
        raw = raw.withColumn("archive", F.lit(""))
    # Only byte-wise string functions, so that damaged text is kept as it is.
    opened = F.when(F.col("value").startswith(_START), F.expr(f"substring(value, {len(_START) + 1})")).otherwise(F.col("value"))
    head = F.substring_index("opened", _END, 1)
    declared = F.regexp_extract(head, r"(?i)Content-Length: *(\d+)", 1).try_cast("long")
    # The last record of an archive still has its closing line ends, four bytes more than it declares.
    closes = F.octet_length("opened") - F.octet_length(head) - declared == 2 * len(_END)
    closed = F.when(closes, F.expr("substring(opened, 1, length(opened) - 4)")).otherwise(F.col("opened"))
    place = F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id())
    rows = raw.select(F.col("archive").cast("string").alias("archive"), place.alias("place"), opened.alias("opened"))
    return rows.select("archive", "place", F.concat(F.lit(_START), closed).alias("record"))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``(archive, offset, length, record_id, digest)`` of every record, offsets counting uncompressed bytes.

    Records end where another one starts; line ends that close a record are not part of it, nor is its first line.
    ``record_id`` is NULL if the record's head is damaged. Rereading gives the same rows.
    """
    content = F.expr(f"substring(record, {len(_START) + 1})")
    record_id = F.regexp_extract(F.substring_index("content", _END, 1), r"(?i)WARC-Record-ID: <urn:([^>\r\n]*)>", 1)
    parts = (
        archived_records(spark, folder)
        .select("archive", "place", content.alias("content"))
        .select(
            "archive",
            "place",
            F.octet_length("content").cast("long").alias("length"),
            F.nullif(record_id, F.lit("")).alias("record_id"),
            F.sha2(F.col("content").cast("binary"), 256).alias("digest"),
        )
    )
    before = Window.partitionBy("archive").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.col("length") + len(_START) + len(_END)).over(before), F.lit(0))
    return parts.select("archive", offset.alias("offset"), "length", "record_id", "digest")


def _digest(order: str) -> Column:
    children = F.array_sort(F.collect_list(F.struct(order, "digest")))
    return F.sha2(F.array_join(F.transform(children, lambda c: c["digest"]), "").cast("binary"), 256).alias("digest")


def merkle_levels(records: DataFrame) -> list[DataFrame]:
    """Tree nodes from the roots down to the ranges above the records: ``(archive, start, digest)``."""
    levels, below = [], records.select("archive", F.col("offset").alias("child"), "digest")
    for size in LEVELS:
        start = F.col("child") - F.pmod("child", F.lit(size))
        nodes = materialize(below.groupBy("archive", start.alias("start")).agg(_digest("child")))
        levels.append(nodes)
        below = nodes.withColumnRenamed("start", "child")
    levels.append(below.groupBy("archive").agg(_digest("child")).withColumn("start", F.lit(0).cast("long")))
    return levels[::-1]


def _differing(left: DataFrame, right: DataFrame) -> DataFrame:
    """Nodes that one side lacks or that have different digests."""
    sides = left.select("archive", "start", F.col("digest").alias("a")).join(
        right.select("archive", "start", F.col("digest").alias("b")), ["archive", "start"], "full"
    )
    return materialize(sides.filter(~F.col("a").eqNullSafe(F.col("b"))).select("archive", "start"))


def audit_replicas(left: DataFrame, right: DataFrame) -> DataFrame:
    """Records that differ between two replicas, both as given by ``read_archives``.

    ``(archive, record_id, state, left_offset, right_offset)``, with ``state`` ``changed``, ``missing`` (on the
    right) or ``added``. A record that merely moved does not differ. Records that repeat an
    id are matched in order of offset, and records without an id by their content.
    """
    left, right = materialize(left), materialize(right)
    suspects = None
    sizes = (None, *LEVELS[::-1])
    for size, a, b in zip(sizes, merkle_levels(left), merkle_levels(right), strict=True):
        if suspects is not None:
            above = sizes[sizes.index(size) - 1]
            parent = F.col("start") - F.pmod("start", F.lit(above)) if above else F.lit(0)
            a, b = (x.withColumn("parent", parent).join(suspects, ["archive", "parent"], "left_semi") for x in (a, b))
        suspects = _differing(a, b).withColumnRenamed("start", "parent")

    def records(side: DataFrame, name: str) -> DataFrame:
        start = F.col("offset") - F.pmod("offset", F.lit(LEVELS[0]))
        near = side.withColumn("parent", start).join(suspects, ["archive", "parent"], "left_semi")
        key = F.coalesce("record_id", F.concat(F.lit("digest "), F.col("digest")))
        near = near.withColumn("key", key)
        turn = F.row_number().over(Window.partitionBy("archive", "key").orderBy("offset"))
        return near.select("archive", "key", turn.alias("turn"), F.col("digest").alias(f"{name}_digest"), F.col("offset").alias(f"{name}_offset"))

    found = records(left, "left").join(records(right, "right"), ["archive", "key", "turn"], "full")
    state = F.when(F.col("right_digest").isNull(), "missing").when(F.col("left_digest").isNull(), "added").otherwise("changed")
    differing = found.filter(~F.col("left_digest").eqNullSafe(F.col("right_digest")))
    return differing.select("archive", F.col("key").alias("record_id"), state.alias("state"), "left_offset", "right_offset")
