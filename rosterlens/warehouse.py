"""A folder of stored parquet tables: the roster history and derived tables.

``roster``, ``people``, ``area_stats``, ``area_role_stats`` and
``role_stats`` are partitioned by ``month`` so that a month can be replaced
on its own (dynamic partition overwrite) and read with partition pruning.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from rosterlens import schemas

PARTITIONED_BY_MONTH = ("roster", "people", "area_stats", "area_role_stats", "role_stats", "self_reported_gender")


def replace_partitions(writer: DataFrameWriter, spark: SparkSession, path: str, expected: Collection[str] = ()) -> None:
    """Write the rows of ``writer`` (with its partition columns) in place of the partitions that they belong to.

    Each partition is replaced whole. Those of ``expected``, such as
    ``month=2024-01-01``, that there are no rows for become empty.
    """

    def files() -> set[str]:
        try:
            return set(spark.read.parquet(path).inputFiles()) if expected else set()
        except AnalysisException:  # nothing is stored yet
            return set()

    before = files()
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    # Every write names its files anew, so a partition that keeps its files had no rows.
    kept = before & files()
    for part in expected:
        if any(f"/{part}/" in file for file in kept):
            spark.read.parquet(f"{path}/{part}").limit(0).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{path}/{part}")


@dataclass(frozen=True)
class Warehouse:
    """Stored tables under one root folder."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def exists(self, name: str) -> bool:
        """Whether the table's folder exists (a listing; no data is read)."""
        try:
            self.read(name)
        except AnalysisException:
            return False
        return True

    def declare(self, names=PARTITIONED_BY_MONTH) -> None:
        """Create the named tables empty, with their declared schemas, where absent."""
        for name in names:
            if not self.exists(name):
                empty = self.spark.createDataFrame([], schemas.STORED_TABLES[name])
                self._writer(empty, name).mode("ignore").parquet(self.path(name))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Read a stored table with its declared schema, columns in declared order."""
        schema = schema or schemas.STORED_TABLES.get(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(self.path(name))
        return df.select(schema.fieldNames()) if schema is not None else df

    def _writer(self, df: DataFrame, name: str, gathered: bool = False):
        schema = schemas.STORED_TABLES.get(name)
        if schema is not None:
            df = schemas.conform(df, schema)
        if name in PARTITIONED_BY_MONTH:
            # Unless few tasks hold a month already: rebalance by month before a partitioned write: adaptive execution
            # splits a large month over several tasks and merges small ones, so
            # each month gets a few files of sensible size. Without adaptive
            # execution the hint would put each month in one task, so it is
            # left out.
            if not gathered and self.spark.conf.get("spark.sql.adaptive.enabled", "true").lower() == "true":
                df = df.hint("rebalance", "month")
            return df.write.partitionBy("month")
        return df.write

    def replace(self, df: DataFrame, name: str, gathered: bool = False) -> DataFrame:
        """Replace the whole table with ``df``; returns the table read back.

        ``gathered`` says that few tasks of ``df`` hold rows of one month, so
        that its rows are written where they are.
        """
        self._writer(df, name, gathered).mode("overwrite").option("partitionOverwriteMode", "static").parquet(self.path(name))
        return self.read(name)

    def replace_months(self, df: DataFrame, name: str, months: Collection[dt.date] = (), gathered: bool = False) -> DataFrame:
        """Replace the month partitions present in ``df``; others stay.

        Those of ``months`` that ``df`` has no rows for become empty. For
        ``gathered`` see :meth:`replace`.
        """
        replace_partitions(self._writer(df, name, gathered), self.spark, self.path(name), [f"month={m}" for m in months])
        return self.read(name)

    def append(self, df: DataFrame, name: str) -> DataFrame:
        """Append ``df`` to the table; returns the table read back."""
        self._writer(df, name).mode("append").parquet(self.path(name))
        return self.read(name)

    def register(self, database: str) -> None:
        """Make the stored tables known by name, as ``database.table``, in the session's catalog.

        A catalog kept in a metastore shows them to every session; Spark's
        built-in one only to this application.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{self.root}'")
        for name in PARTITIONED_BY_MONTH:
            if self.exists(name):
                columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.STORED_TABLES[name].fields)
                self.spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({columns}) USING parquet PARTITIONED BY (month) LOCATION '{self.path(name)}'")
                self.spark.sql(f"MSCK REPAIR TABLE {database}.{name} SYNC PARTITIONS")
                self.spark.sql(f"REFRESH TABLE {database}.{name}")

    def publish(self, df: DataFrame, database: str, name: str) -> DataFrame:
        """Replace the table ``database.name`` by ``df`` in one step and read it by name.

        The rows go to a folder of their own, and only then does the table
        point to it: readers see the old rows or the new ones, and a run that
        stops leaves the old ones. Earlier folders stay until you delete them.
        """
        folder = f"{self.path(name)}/{uuid.uuid4().hex}"
        df.write.parquet(folder)
        if self.spark.catalog.tableExists(f"{database}.{name}"):
            self.spark.sql(f"ALTER TABLE {database}.{name} SET LOCATION '{folder}'")
            self.spark.sql(f"REFRESH TABLE {database}.{name}")
        else:
            self.spark.sql(f"CREATE TABLE {database}.{name} ({df.schema.simpleString()[7:-1].replace(':', ' ')}) USING parquet LOCATION '{folder}'")
        return self.spark.table(f"{database}.{name}")
