"""Shards of nearly equal bytes by histogram sort.

Documents are ordered by a hash key whose upper 40 bits come from the text and
whose lower 24 come from the id. Each boundary between shards is a key with the
right number of bytes below it. It is found from counts alone: every round sums
exact bytes below evenly spaced candidate keys, 256 per open boundary, and looks
closer around those boundaries that still miss their target by more than the tolerance.
Candidates are fine enough to part copies of one text only after
40 bits, so copies stay together unless their group is too large for equal
shards. Once all boundaries stand, the rows move once, in groups small enough to sort in one task.

A NULL text counts as empty. Each row has a size of at least 1, repeated rows
count each, and an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from parcelhouse.llm.text import read_table
from parcelhouse.session import job_output_folder, materialize

KEY_BITS, ID_BITS, ROUND_BITS = 64, 24, 8
GROUP_ROWS, GROUP_BYTES = 16_384, 1 << 23


def sort_key(doc_id: Column, text: Column) -> Column:
    low = (1 << ID_BITS) - 1
    return F.xxhash64(text).bitwiseAND(F.lit(~low)).bitwiseOR(F.xxhash64(doc_id).bitwiseAND(F.lit(low)))


def shard_boundaries(keyed: DataFrame, shards: int, tolerance: float = 0.01) -> list[int]:
    """Keys that cut ``keyed(key, size)`` into shards; the i-th is the first key of shard i + 1.

    ``tolerance`` is the share of a mean shard by which a boundary may miss its target.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    targets = {i: total * i / shards for i in range(1, shards)}
    found: dict[int, int] = {}
    # Per open boundary: the leading bits of the keys around it and the bytes below them.
    around, bits = {i: (None, 0) for i in targets}, 0
    while len(found) < len(targets) and total:
        leading = F.shiftright("key", KEY_BITS - bits) if bits else F.lit(0)
        near = keyed.filter(leading.isin([lead for lead, _ in around.values()])) if bits else keyed
        bits += ROUND_BITS
        counted = near.groupBy(F.shiftright("key", KEY_BITS - bits).alias("lead")).agg(F.sum("size").alias("bytes"))
        histogram = sorted(tuple(row) for row in counted.collect())  # at most 256 rows per open boundary
        for i, (outer, below) in list(around.items()):
            for lead, size in histogram:
                if outer is not None and lead >> ROUND_BITS != outer:
                    continue
                if below + size >= targets[i]:
                    break
                below += size
            ends = [(abs(below - targets[i]), lead), (abs(below + size - targets[i]), lead + 1)]
            miss, best = min(ends)
            if miss <= tolerance * total / shards or bits == KEY_BITS:
                found[i] = best << (KEY_BITS - bits)
                del around[i]
            else:
                around[i] = lead, below
    return [found[i] for i in sorted(found)]


def shard_of(key: Column, boundaries: list[int]) -> Column:
    return sum((F.when(key >= b, 1).otherwise(0) for b in boundaries), F.lit(0)).cast("int")


def _bytes(text_col: str) -> Column:
    return F.coalesce(F.col(text_col), F.lit("")).cast("binary")


def _size(text: Column) -> Column:
    return (F.octet_length(text) + 1).cast("long")


def _dealt(rows: DataFrame, keyed: DataFrame, shards: int) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, each moved once.

    Both frames hold ``doc_id`` and ``key`` of the same documents. Only ``keyed``, which has their ``size``, is counted.
    """
    boundaries = shard_boundaries(keyed, shards)
    n_rows, n_bytes = keyed.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    groups = max(1, -(-n_rows // (shards * GROUP_ROWS)), -(-n_bytes // (shards * GROUP_BYTES)))
    place = {"shard": shard_of(F.col("key"), boundaries), "part": F.pmod(F.xxhash64("doc_id"), F.lit(groups))}
    counts = keyed.withColumns(place).groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("key", "doc_id")) - 1
    return (
        rows.withColumns(place)
        .withColumn("row", within)
        .join(counts.select("shard", "part", before.alias("before")), ["shard", "part"])
        .withColumn("slot", (F.col("before") + F.col("row")).cast("long"))
    )


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)``: slots number a shard's rows from 0 without gaps."""
    text = _bytes(text_col)
    keyed = materialize(
        docs.select(
            F.col(id_col).alias("doc_id"),
            _size(text).alias("size"),
            F.crc32(text).alias("text_crc32"),
            sort_key(F.col(id_col), text).alias("key"),
        )
    )
    return _dealt(keyed, keyed, shards).select("doc_id", "size", "text_crc32", "shard", "slot")


def _free_name(name: str, taken: list[str]) -> str:
    while name in {column.lower() for column in taken}:
        name += "_"
    return name


def write_shards(docs: DataFrame, folder: str, shards: int = 16) -> tuple[str, str]:
    """Writes ``docs`` as Parquet with one folder per shard and each row's slot, moving each row once.

    Returns the names of the two columns added: ``shard`` and ``slot``, with underscores behind them where ``docs`` has such a column.
    """
    text = _bytes("text")
    key = sort_key(F.col("doc_id"), text).alias("key")
    keyed = materialize(docs.select("doc_id", _size(text).alias("size"), key))
    rows = docs.select("doc_id", key, F.struct("*").alias("doc"))
    shard, slot = (_free_name(name, docs.columns) for name in ("shard", "slot"))
    placed = _dealt(rows, keyed, shards).select("doc.*", F.col("slot").alias(slot), F.col("shard").alias(shard))
    placed.write.partitionBy(shard).parquet(folder)
    return shard, slot


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the whole ``documents`` table as 16 shards of nearly equal bytes and describes each row as its shard holds it."""
    docs, written = read_table(spark, folder, "documents"), job_output_folder(spark, "shards")
    shard, slot = write_shards(docs, written, shards=16)
    fields = [*docs.schema.fields, StructField(slot, LongType()), StructField(shard, IntegerType())]
    text = _bytes("text")
    return spark.read.schema(StructType(fields)).parquet(written).select(
        "doc_id", _size(text).alias("size"), F.crc32(text).alias("text_crc32"), F.col(shard).alias("shard"), F.col(slot).alias("slot"),
        F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard"),
    )
