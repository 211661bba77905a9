"""Gender label estimated from a first name.

The label is a guess for group statistics, never a fact about a person: it
comes from forced override lists, then a caller-supplied first-name lexicon,
and is ``unknown`` otherwise. Uncertain lexicon classes count as unknown, and
unknowns stay in every divisor so that the uncertainty remains visible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.sizing import broadcast_if_small
from rosterlens.functions.text import first_name, strip_space

#: Lexicon classes reported as ``unknown``.
UNCERTAIN_LABELS = ("mostly_male", "mostly_female", "andy")
#: Label sources, in order of precedence.
SOURCES = ("male_list", "female_list", "lexicon", "none")


def override_names(overrides: DataFrame) -> DataFrame:
    """One row per stripped override name: ``name, on_female, on_male, label``.

    ``overrides`` holds raw list lines (``name``) and the list they come from
    (``label``, ``female`` or ``male``). The male list wins for a name on both.
    """
    stripped = overrides.select(strip_space(F.col("name")).alias("name"), F.col("label"))
    return (
        stripped.groupBy("name")
        .agg(
            F.max(F.col("label") == "female").alias("on_female"),
            F.max(F.col("label") == "male").alias("on_male"),
        )
        .withColumn("label", F.when(F.col("on_male"), F.lit("male")).otherwise(F.lit("female")))
    )


def name_lookup(lexicon: DataFrame, overrides: DataFrame) -> DataFrame:
    """Resolved label per known name: ``first_name, label, source``.

    Override names take precedence over lexicon names; the lexicon label is
    kept raw here (uncertain classes are collapsed by :func:`collapse_label`).
    """
    forced = override_names(overrides).select(
        F.col("name").alias("first_name"),
        F.col("label"),
        F.when(F.col("on_male"), F.lit("male_list")).otherwise(F.lit("female_list")).alias("source"),
    )
    listed = lexicon.select("first_name", "label").join(forced.select("first_name"), "first_name", "left_anti")
    return forced.unionByName(listed.withColumn("source", F.lit("lexicon")))


def collapse_label(label: Column) -> Column:
    """Map the uncertain classes and a missing label to ``unknown``."""
    return F.when(label.isNull() | label.isin(*UNCERTAIN_LABELS), F.lit("unknown")).otherwise(label)


def attach_labels(
    df: DataFrame, lexicon: DataFrame, overrides: DataFrame, name_col: str = "first_name", with_source: bool = False
) -> DataFrame:
    """Add ``label`` (and optionally ``source``) from the first name in ``name_col``.

    Lookup is exact and case-sensitive. The lookup has at most as many rows
    as the lexicon and override lines together; when those are few it is
    broadcast, so the join is map-side however skewed the names are.
    """
    lookup = broadcast_if_small(
        name_lookup(lexicon, overrides).select(
            F.col("first_name").alias("_name"), F.col("label").alias("_label"), F.col("source").alias("_source")
        ),
        bound=[lexicon, overrides],
    )
    out = df.join(lookup, F.col(name_col) == F.col("_name"), "left").withColumn("label", collapse_label(F.col("_label")))
    if with_source:
        out = out.withColumn("source", F.coalesce(F.col("_source"), F.lit("none")))
    return out.drop("_name", "_label", "_source")


def with_first_name(df: DataFrame, given_names: str = "given_names") -> DataFrame:
    """Add ``first_name``: text before the first space or hyphen."""
    return df.withColumn("first_name", first_name(F.col(given_names)))
