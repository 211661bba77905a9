"""Small helpers shared by the corpus operators: reading tables, storing steps, slicing batches."""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession

from rosterlens.session import new_run_folder

#: Text bytes handled at once in a task; a single longer text is handled alone.
SLICE_BYTES = 2 << 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a fresh folder on the cluster's shared storage and read back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_file_system(path: str):
    """File system and plain path of a shared folder, for tasks that write or read files themselves."""
    from pyarrow import fs

    if "://" in path and not path.startswith("file:"):
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")


def vocabulary_folder(folder: str | None) -> str:
    """The folder of tokenizer files: the argument, or the environment's ``TOKENIZER_DIR``."""
    return folder or os.environ["TOKENIZER_DIR"]


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the texts of ``column`` in one piece stay near ``most`` bytes."""
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column(column)).fill_null(0).to_pylist()
        start = total = 0
        for i, size in enumerate(sizes):
            if i > start and total + size > most:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        if start < len(sizes):
            yield batch.slice(start)


def own_names(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """Let a stage that keeps all columns name its own with a leading underscore, whatever the documents' are called."""

    @functools.wraps(stage)
    def renamed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        names = [f"column{i}_" if c.startswith("_") else c for i, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*names), folder).toDF(*docs.columns)

    return renamed
