"""Composition counts and shares per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COUNT_COLUMNS = ("n_total", "n_female", "n_unknown")


def composition_counts(people: DataFrame, keys: Sequence[str], label: str = "label") -> DataFrame:
    """``n_total``, ``n_female`` and ``n_unknown`` per group, null keys dropped.

    One aggregate with conditional counts, computed partially before the
    shuffle, so a hot group costs one row per map task.
    """
    lab = F.col(label)
    non_null = F.lit(True)
    for k in keys:
        non_null = non_null & F.col(k).isNotNull()
    return (
        people.where(non_null)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n_total"),
            F.count_if(lab == "female").alias("n_female"),
            F.count_if(lab == "unknown").alias("n_unknown"),
        )
    )


def sum_counts(counts: DataFrame, keys: Sequence[str], columns: Sequence[str] = COUNT_COLUMNS) -> DataFrame:
    """Roll finer counts up to ``keys`` by summing each count column."""
    return counts.groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in columns])


def part_of_whole(df: DataFrame, part: str, group: Sequence[str], out: str = "pct") -> DataFrame:
    """Add ``part / sum(part) over group * 100``, unrounded.

    The group total comes from a partitioned window, so the parts need not
    add up to anything in particular.
    """
    total = F.sum(F.col(part)).over(Window.partitionBy(*group))
    return df.withColumn(out, F.when(total != 0, F.col(part).cast("double") / total.cast("double")) * F.lit(100))


def group_subtotal(df: DataFrame, value: str, group: Sequence[str], where: Column | None = None, out: str = "subtotal") -> DataFrame:
    """Put the group's sum of ``value`` (optionally only where ``where``) on every row."""
    v = F.col(value) if where is None else F.when(where, F.col(value))
    return df.withColumn(out, F.sum(v).over(Window.partitionBy(*group)))


def with_min_size(df: DataFrame, minimum: int = 10, total: str = "n_total") -> DataFrame:
    """Hide groups smaller than ``minimum`` people (default: 9 or fewer are hidden)."""
    return df.where(F.col(total) >= minimum)
