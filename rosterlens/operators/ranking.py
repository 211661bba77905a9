"""Ordering helpers for report tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.session import checkpoint_root


def with_position(df: DataFrame, order: Sequence[Column], out: str = "position") -> DataFrame:
    """Number rows from 1 in the given order.

    Meant for report tables whose size is bounded by the number of groups
    (areas, roles, names), not by the number of input rows.
    """
    return df.withColumn(out, F.row_number().over(Window.orderBy(*order)))


def ordered_position(df: DataFrame, order: Sequence[Column], out: str = "position", partitions: int | None = None) -> DataFrame:
    """Number rows from 1 in the given order without sending them to one task.

    Rows are range-partitioned by the order (so partition ``i`` holds only
    rows sorting before those of partition ``i + 1``), the assignment is
    pinned with a reliable checkpoint, rows are numbered within their range,
    and each range adds the number of rows in the ranges before it; those
    offsets come from a table with one row per partition. The order must be
    total (ties broken) for the numbering to be unique.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))
    )
    return (
        local.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
        .withColumn(out, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_part", "_local", "_offset")
    )


def list_position(c: Column, values: Sequence[str]) -> Column:
    """1-based position of ``c`` in ``values`` (0 when absent), as an int."""
    return F.array_position(F.array(*[F.lit(v) for v in values]), c).cast("int")


def sort_rows(df: DataFrame, keys: Sequence[str], descending: bool = False, nulls_first: bool = False) -> DataFrame:
    """Sort by ``keys`` with the null placement spelled out."""
    cols = []
    for k in keys:
        c = F.col(k)
        if descending:
            cols.append(c.desc_nulls_first() if nulls_first else c.desc_nulls_last())
        else:
            cols.append(c.asc_nulls_first() if nulls_first else c.asc_nulls_last())
    return df.orderBy(*cols)
