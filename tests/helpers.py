"""Writing small, hand-made tables as a folder of parquet files."""

from __future__ import annotations

import datetime as dt

from rosterlens import schemas


def write_tables(spark, folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write each table's rows with its declared input schema to ``folder/<name>.parquet``."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.INPUT_TABLES[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet"
        )
    return folder


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def rows_of(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: [(v is not None, v) for v in t])
