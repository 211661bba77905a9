"""Size checks that gate broadcast joins.

A table is broadcast with an explicit hint only after a row count has shown
it to be small. The count is taken on the cheapest table that bounds it: a
lookup built from the lexicon and override lists has at most as many rows as
those two inputs together, so their rows are counted instead of running the
plan that builds the lookup. Above the limit the hint is left off and the
planner's own size check decides (a shuffle join with adaptive skew handling
beyond ``spark.sql.autoBroadcastJoinThreshold``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Default row limit for broadcasting a lookup table.
BROADCAST_ROW_LIMIT = 200_000


def row_count_at_most(tables: Sequence[DataFrame], max_rows: int) -> bool:
    """True when the tables together hold at most ``max_rows`` rows (one small job)."""
    ones = [t.select(F.lit(1).alias("_one")) for t in tables]
    union = ones[0]
    for o in ones[1:]:
        union = union.unionByName(o)
    return union.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, bound: Sequence[DataFrame] | None = None
) -> DataFrame:
    """``df`` with a broadcast hint when it, or the ``bound`` tables that cap its
    row count, hold at most ``max_rows`` rows; otherwise ``df`` unchanged."""
    return F.broadcast(df) if row_count_at_most(list(bound) if bound else [df], max_rows) else df
