"""Reading a folder of input tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rosterlens import schemas


def table_path(folder: str, name: str) -> str:
    """Path of the parquet table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``folder/name.parquet`` with its declared schema (no inference).

    Columns are put in the declared order, so a partition column that parquet
    moves to the end comes back in place. Raises ``ValueError`` when the files
    lack a declared column, which would otherwise read as nulls.
    """
    schema = schema or schemas.INPUT_TABLES[name]
    check_columns(spark, table_path(folder, name), schema)
    df = spark.read.schema(schema).parquet(table_path(folder, name))
    return df.select(schema.fieldNames())


def check_columns(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Raise ``ValueError`` naming the columns of ``schema`` that the parquet files at ``path`` lack."""
    there = set(spark.read.parquet(path).columns)
    if missing := [c for c in schema.fieldNames() if c not in there]:
        raise ValueError(f"{path} lacks the columns {missing}")
