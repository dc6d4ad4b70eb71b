"""Vectors as the searches see them, and queries that meet an index in blocks of bounded size.

An index deals its vectors into a bounded number of parts and names the parts in which a
query must look. A part that holds very many vectors, such as thousands of copies of
one, is cut into pieces, so that no task grows with it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 4096


def finite_vectors(table: DataFrame, more: Sequence[Column] = (), id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, int]:
    """``(vec_id, vector, *more)`` with vectors as equally long arrays of doubles, and that length.

    Leaves out rows with a NULL id, a NULL vector or a NULL, NaN or infinite component. Of rows that
    repeat an id one counts. Shorter vectors are filled up with zeros.
    """
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = table.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), *more)
    rows = rows.filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~odd)
    shortest, longest = rows.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    width = max(1, longest or 0)
    if shortest != width:
        places = F.sequence(F.lit(0), F.lit(width - 1))
        rows = rows.withColumn("vector", F.transform(places, lambda i: F.coalesce(F.get("vector", i), F.lit(0.0))))
    kept = F.min(F.struct(*(c for c in rows.columns if c != "vec_id"))).alias("row")
    return rows.groupBy("vec_id").agg(kept).select("vec_id", "row.*"), width


def matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Equally long arrays as the rows of a matrix."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def meet(members: DataFrame, queries: DataFrame, asked: int, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``search(queries, members)`` over blocks, so that each query meets all members of its parts.

    ``members`` has the columns ``part`` and ``vec_id``; ``queries`` has ``part`` and ``query_id``, with one row for
    each part in which a query looks. ``asked`` is the number of distinct queries.
    """
    sizes = {r["part"]: r["count"] for r in members.groupBy("part").count().collect()}
    pieces = F.array(*(F.lit(-(-sizes.get(part, 0) // BLOCK)) for part in range(max(sizes, default=0) + 1)))
    chunks = max(1, -(-asked // BLOCK))
    keys = ["part", "piece", "chunk"]
    members = members.withColumns({
        "piece": F.pmod(F.xxhash64("vec_id"), F.get(pieces, "part")).cast("int"),
        "chunk": F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))),
    })
    queries = queries.filter(F.get(pieces, "part") > 0).withColumns({
        "piece": F.explode(F.sequence(F.lit(0), F.get(pieces, "part") - 1)),
        "chunk": F.pmod(F.xxhash64("query_id"), F.lit(chunks)).cast("int"),
    })
    empty = pa.schema([(f.name, pa.int64() if f.dataType.simpleString() == "bigint" else pa.float64()) for f in _fields(schema)]).empty_table()

    def both(block: pa.Table, asking: pa.Table) -> pa.Table:
        return search(asking, block) if block.num_rows and asking.num_rows else empty

    return members.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(both, schema)


def _fields(schema: str):
    from pyspark.sql.types import StructType

    return StructType.fromDDL(schema).fields
