"""Team composition: open memberships with labels, crosstabs and histograms."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.sources.sql_files import run_sql

#: Label columns of a team crosstab, in order.
CROSSTAB_LABELS = ("female", "male", "unknown")


def team_members_sql() -> str:
    """The stored team-members query text (placeholders ``{roster}``, ``{people}``)."""
    return resources.files("rosterlens.operators").joinpath("team_members.sql").read_text(encoding="utf-8")


def team_members(spark: SparkSession, roster: DataFrame, people: DataFrame) -> DataFrame:
    """Run the stored query over the given roster and people tables.

    The tables are bound to the query text as DataFrame arguments of
    ``spark.sql``, so no session-wide view names are taken.
    """
    return run_sql(spark, team_members_sql(), roster=roster, people=people)


def label_crosstab(rows: DataFrame, keys: list[str], labels=CROSSTAB_LABELS) -> DataFrame:
    """Rows per key and label as columns, 0 when absent; null keys and labels dropped.

    Written as conditional counts in one aggregate (partial before the
    shuffle) rather than a pivot, so the label columns are fixed and no
    extra job is needed to find them.
    """
    cond = F.col("label").isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return rows.where(cond).groupBy(*keys).agg(*[F.count_if(F.col("label") == v).alias(v) for v in labels])


def value_histogram(df: DataFrame, column: str, value_name: str, count_name: str) -> DataFrame:
    """How many rows have each value of ``column``."""
    return df.groupBy(F.col(column).alias(value_name)).agg(F.count(F.lit(1)).alias(count_name))


def label_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per key and label, both non-null (the long form of the crosstab)."""
    cond = F.col("label").isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return rows.where(cond).groupBy(*keys, "label").agg(F.count(F.lit(1)).alias("n"))


def open_memberships_by_month(roster: DataFrame, people: DataFrame) -> DataFrame:
    """Open memberships of every month joined to that month's people rows.

    Rows without a person id can never match, so they skip the join and get a
    null label directly; however many there are, they do not pile up in the
    one shuffle partition that null keys hash to.
    """
    open_rows = roster.where(F.col("end_date").isNull()).select("month", "team", "person_id")
    labels = people.where(F.col("person_id").isNotNull()).select("month", "person_id", "label")
    keyed = open_rows.where(F.col("person_id").isNotNull()).join(labels, ["month", "person_id"], "left")
    unkeyed = open_rows.where(F.col("person_id").isNull()).withColumn("label", F.lit(None).cast("string"))
    return keyed.unionByName(unkeyed)
