"""Erasing people from the stored history when they ask for it."""

from __future__ import annotations

import functools
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.plans.refresh import rebuild_derived
from rosterlens.session import RunTables
from rosterlens.warehouse import Warehouse, replace_partitions

#: Folder below an export stream's checkpoint that keeps roster rows by batch.
STREAM_ROWS = "exports"


def erase_people(
    warehouse: Warehouse, person_ids: Collection[str], lexicon: DataFrame, overrides: DataFrame, stream_checkpoints: Collection[str] = ()
) -> DataFrame:
    """Erase the rows of ``person_ids`` and rebuild the derived tables; returns what was erased, by table and month.

    Roster rows without an id are erased too if their e-mail address stands on
    a row of a listed id. Self-reported answers are erased by id. Each month is
    replaced whole. Rows without an id go first: as long as a listed row is
    left, a run that follows a stopped one still knows its address. Rows that
    export streams keep below ``stream_checkpoints`` are erased as well; stop
    the streams before. The state of an area count stream is Spark's own and
    can't be edited, so start that stream anew with a fresh checkpoint.

    The result has a row for every month that a table held: table_name, month,
    n_erased, n_left.
    """
    spark, ids = warehouse.spark, list(person_ids)
    by_id = F.coalesce(F.col("person_id").isin(ids), F.lit(False))
    roster = warehouse.read("roster")
    kept = {f"{checkpoint}/{STREAM_ROWS}": spark.read.parquet(f"{checkpoint}/{STREAM_ROWS}") for checkpoint in stream_checkpoints}
    addresses = functools.reduce(DataFrame.unionByName, [table.select("person_id", "email") for table in (roster, *kept.values())])
    # a few addresses for each person who asks
    emails = [r["email"] for r in addresses.where(by_id & F.col("email").isNotNull()).select("email").distinct().collect()]
    nameless = F.col("person_id").isNull() & F.coalesce(F.col("email").isin(emails), F.lit(False))

    erased = {"roster": nameless | by_id}
    if warehouse.exists("self_reported_gender"):
        erased["self_reported_gender"] = by_id
    parts = [
        warehouse.read(name).groupBy("month").agg(F.count_if(gone).alias("n_erased"), F.count_if(~gone).alias("n_left"))
        .select(F.lit(name).alias("table_name"), "month", "n_erased", "n_left")
        for name, gone in erased.items()
    ]
    counts = RunTables(spark, "erasure").store(functools.reduce(DataFrame.unionByName, parts), "counts")

    for gone, names in ((nameless, ["roster"]), (by_id, list(erased))):
        for path in kept:
            _erase(spark.read.parquet(path), path, "batch", gone)
        for name in names:
            _erase(warehouse.read(name), warehouse.path(name), "month", gone)
    rebuild_derived(warehouse, lexicon, overrides)
    return counts


def _erase(table: DataFrame, path: str, partition: str, gone: Column) -> None:
    """Rewrite the partitions of the stored ``table`` that hold a row to erase, without those rows."""
    touched = [row[partition] for row in table.where(gone).select(partition).distinct().collect()]
    if touched:
        left = table.where(F.col(partition).isin(touched) & ~gone)
        replace_partitions(left.write.partitionBy(partition), table.sparkSession, path, [f"{partition}={value}" for value in touched])
