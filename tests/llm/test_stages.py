"""Stages that keep all columns of the documents, whatever these are called."""

import pytest
from pyspark.sql import functions as F

from rosterlens.llm import near_duplicates, quality_rules, repeated_text, toxicity


@pytest.mark.parametrize("stage", [quality_rules.drop_low_quality, toxicity.drop_toxic, near_duplicates.drop_near_duplicates, repeated_text.drop_repeated_text])
def test_clashing_columns_stay_as_they_are(spark, sf0001, stage):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    docs = docs.withColumns({name: F.col("doc_id") for name in ("_row", "_quality", "_severity", "_ranges")})
    got = stage(spark, docs, sf0001)
    assert got.columns == docs.columns
    rows = got.select("doc_id", "_row", "_quality", "_severity", "_ranges").collect()
    assert rows and all(len(set(row)) == 1 for row in rows)
