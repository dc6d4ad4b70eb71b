"""Drill-across: compare facts of different grain without double counting.

Each fact is aggregated to the shared grain on its own, then the aggregates
are combined with a full outer join that treats NULL grain values as equal,
so undated rows form one NULL period and totals are kept. Joining raw facts
first would weight one fact by the row count of another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def combine_on_grain(parts: Sequence[DataFrame], by: Sequence[str], zero_fill: Sequence[str] = ()) -> DataFrame:
    """Full outer join per-fact aggregates on ``by`` (NULL-safe); counts absent from a fact become 0."""
    result = parts[0]
    for nxt in parts[1:]:
        right = nxt.select(*[F.col(c).alias(f"__r_{c}") for c in by], *[c for c in nxt.columns if c not in by])
        cond = None
        for c in by:
            term = F.col(c).eqNullSafe(F.col(f"__r_{c}"))
            cond = term if cond is None else cond & term
        joined = result.join(right, cond, "full_outer")
        result = joined.select(
            *[F.coalesce(F.col(c), F.col(f"__r_{c}")).alias(c) for c in by],
            *[c for c in joined.columns if c not in by and not c.startswith("__r_")],
        )
    return result.fillna(0, subset=list(zero_fill)) if zero_fill else result
