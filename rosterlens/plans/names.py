"""Reports on first names: a spelling model for names the lexicon lacks, label error."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterlens.functions.shares import ratio_pct
from rosterlens.functions.sizing import broadcast_if_small
from rosterlens.functions.text import first_name
from rosterlens.operators.labels import collapse_label, override_names, with_first_name
from rosterlens.operators.name_model import fit_name_model, predict_names, training_rows
from rosterlens.operators.people import RosterInputs, build_people
from rosterlens.plans.inputs import roster_inputs
from rosterlens.sources.tables import read_table


def name_label_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted label and probability of female for roster first names the lookups lack."""
    inputs = roster_inputs(spark, folder)
    model = fit_name_model(training_rows(inputs.lexicon))
    names = with_first_name(inputs.roster.select("given_names")).where(F.col("first_name").isNotNull())
    known = inputs.lexicon.select("first_name").unionByName(
        override_names(inputs.overrides).select(F.col("name").alias("first_name"))
    )
    known = broadcast_if_small(known, bound=[inputs.lexicon, inputs.overrides])
    unknown = names.select("first_name").distinct().join(known, "first_name", "left_anti")
    return predict_names(model, unknown).select("first_name", "predicted", "p_female")


def label_estimate_error(spark: SparkSession, folder: str) -> DataFrame:
    """How often the lexicon label misstates people's gender, per month and area.

    The labels are held against what people report about themselves, so the
    share is measured on the people with both a label and an answer
    (``n_answered``), and is null where there are none. ``n_labelled`` and
    ``n_unknown`` count everybody. A label is wrong for everyone who reports
    another gender, nonbinary included. This follows the quality of the labels
    over time; it is no verdict on any person.
    """
    inputs = roster_inputs(spark, folder)
    no_overrides = inputs.overrides.limit(0)
    people = build_people(RosterInputs(inputs.roster, inputs.lexicon, no_overrides)).where(F.col("area").isNotNull())
    answers = latest_answers(read_table(spark, folder, "self_reported_gender"))
    labelled = F.col("label").isin("female", "male")
    out = with_answers(people, answers).groupBy("month", "area").agg(
        F.count_if(labelled).alias("n_labelled"),
        F.count_if(F.col("label") == "unknown").alias("n_unknown"),
        F.count_if(labelled & F.col("gender").isNotNull()).alias("n_answered"),
        F.count_if(labelled & (F.col("gender") != F.col("label"))).alias("n_misstated"),
    )
    return out.withColumn("misstated_pct", ratio_pct(F.col("n_misstated"), F.nullif(F.col("n_answered"), F.lit(0))))


def with_answers(people: DataFrame, answers: DataFrame) -> DataFrame:
    """``people`` with the gender each reports, null without an answer. People without an id stay out of the join."""
    named = F.col("person_id").isNotNull()
    found = people.where(named).join(answers, "person_id", "left")
    return found.unionByName(people.where(~named).withColumn("gender", F.lit(None).cast("string")))


def latest_answers(reports: DataFrame) -> DataFrame:
    """``person_id, gender``: each person's newest answer; people who gave two different ones that month are left out."""
    given = reports.where(F.col("person_id").isNotNull() & F.col("month").isNotNull() & F.col("gender").isNotNull())
    monthly = given.groupBy("person_id", "month").agg(F.min("gender").alias("gender"), F.max("gender").alias("other"))
    newest = monthly.groupBy("person_id").agg(F.max_by(F.struct("gender", "other"), "month").alias("answer"))
    return newest.where("answer.gender = answer.other").select("person_id", "answer.gender")


def name_spelling_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Unlisted first names that equal a lexicon name but for case, leading spaces or letter composition.

    ``written`` is the name as it stands without leading white space. Accents
    count: a name without its accent is another name. Python's Unicode tables
    compose the letters, once for each distinct name.
    """
    inputs = roster_inputs(spark, folder)
    people = build_people(inputs, with_source=True, keep=("given_names",))
    unlisted = people.where((F.col("source") == "none") & F.col("given_names").isNotNull())
    written = first_name(F.regexp_replace("given_names", r"(?U)^\s+", ""))
    names = unlisted.groupBy(written.alias("written")).agg(F.count("*").alias("n"))
    plain = names.select("written", "n", composed_lower("written").alias("_plain"))
    lexicon = inputs.lexicon.select(
        F.col("first_name").alias("lexicon_name"), collapse_label(F.col("label")).alias("label"), composed_lower("first_name").alias("_plain")
    )
    matches = plain.join(broadcast_if_small(lexicon, bound=[inputs.lexicon]), "_plain")
    return matches.select("written", "lexicon_name", "label", "n")


@F.pandas_udf(T.StringType())
def composed_lower(names: pd.Series) -> pd.Series:
    """Names in Unicode composed form (NFC) and lower case."""
    return names.str.normalize("NFC").str.lower()
