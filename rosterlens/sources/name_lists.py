"""Plain-text name lists: one name per line, UTF-8."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.functions.text import strip_space


def read_name_lists(spark: SparkSession, files: Mapping[str, str]) -> DataFrame:
    """``name, label`` from one text file (or folder) per label.

    Each line is one name, stripped of surrounding white space; repeated
    names collapse to one row per (name, label).
    """
    parts = [
        spark.read.text(path).select(strip_space(F.col("value")).alias("name"), F.lit(label).alias("label"))
        for label, path in files.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()
