"""Queries kept as SQL text, run over DataFrames bound by name."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def load_sql(path: str | Path) -> str:
    """The text of a ``.sql`` file (UTF-8)."""
    return Path(path).read_text(encoding="utf-8")


def run_sql(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Run SQL text whose ``{name}`` placeholders refer to the given DataFrames.

    The tables are bound as arguments of ``spark.sql`` rather than as
    session-wide views, so concurrent jobs in one session do not clash.
    """
    return spark.sql(text, **tables)
