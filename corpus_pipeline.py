"""Preparing the ``documents`` table for training a language model, stage by stage.

Each stage reads what the one before it stored and decides on every document
of it. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlens.llm.near_duplicates import drop_near_duplicates
from rosterlens.llm.packing import pack_documents
from rosterlens.llm.quality_rules import drop_low_quality
from rosterlens.llm.repeated_text import drop_repeated_text
from rosterlens.llm.toxicity import drop_toxic
from rosterlens.session import RunTables

#: Name and function of (spark, docs, folder of tables) of each stage, in order.
STAGES = [
    ("quality_rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_text", drop_repeated_text),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``: the packed token pieces."""
    tables = RunTables(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = tables.store(stage(spark, docs, sf_dir), name)
    return docs
