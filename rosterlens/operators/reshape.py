"""Reshaping helpers: long to wide with fixed columns, value counts, stacking."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def pivot_wide(
    df: DataFrame,
    index: Sequence[str],
    column: str,
    values: dict[str, str],
    value: str,
    fill: float | int | None = 0,
) -> DataFrame:
    """Long rows to one row per ``index``, one output column per listed value.

    ``values`` maps a value of ``column`` to its output column name, so the
    output schema is fixed and no job is needed to discover it. An absent or
    null cell becomes ``fill``. Two rows for the same index and value raise
    an error instead of being merged silently.
    """
    aggs = []
    for i, (v, out) in enumerate(values.items()):
        hit = F.col(column) == v
        aggs += [F.max(F.when(hit, F.col(value))).alias(out), F.count_if(hit).alias(f"_n{i}")]
    wide = df.groupBy(*index).agg(*aggs)
    cols = [F.col(c) for c in index]
    for i, out in enumerate(values.values()):
        cell = F.coalesce(F.col(out), F.lit(fill)) if fill is not None else F.col(out)
        # The check sits inside each output cell so that column pruning keeps it.
        failed = F.raise_error(F.lit(f"duplicate cell in pivot of {column}: {out}"))
        cols.append(F.when(F.col(f"_n{i}") > 1, failed).otherwise(cell).alias(out))
    return wide.select(*cols)


def value_counts(df: DataFrame, column: str, out: str = "count") -> DataFrame:
    """How often each value occurs, most frequent first, then by value."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(out)).orderBy(F.col(out).desc(), F.col(column).asc_nulls_last())


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack frames by column name, keeping duplicates; missing columns are null."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN into null in every floating-point column."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.when(~F.isnan(F.col(f.name)), F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)
