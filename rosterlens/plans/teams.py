"""Team reports over the newest roster month, and over every month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.operators.teams import (
    label_counts,
    label_crosstab,
    open_memberships_by_month,
    team_members as run_team_members,
    value_histogram,
)
from rosterlens.plans.inputs import roster_inputs
from rosterlens.plans.roster import newest_active_month, people_of_month, stored_people
from rosterlens.warehouse import Warehouse

#: Role string used by the single-role team histogram.
DEFAULT_TEAM_ROLE = "Utvikler"


def team_members(spark: SparkSession, folder: str) -> DataFrame:
    """Open memberships of the newest month with each person's label.

    Only the newest people month takes part, so only that month's roster
    rows are cleaned and labelled.
    """
    inputs = roster_inputs(spark, folder)
    people = people_of_month(inputs, newest_active_month(inputs.roster))
    return run_team_members(spark, inputs.roster, people)


def team_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Per team, open memberships labelled female, male and unknown."""
    return label_crosstab(team_members(spark, folder), ["team"])


def women_per_team(spark: SparkSession, folder: str) -> DataFrame:
    """How many teams have 0, 1, 2, ... women among their open memberships."""
    return value_histogram(team_crosstab(spark, folder), "female", "n_female", "n_teams")


def women_per_team_by_role(spark: SparkSession, folder: str, role: str = DEFAULT_TEAM_ROLE) -> DataFrame:
    """The women-per-team histogram over memberships whose role string is exactly ``role``."""
    rows = team_members(spark, folder).where(F.col("roles") == role)
    return value_histogram(label_crosstab(rows, ["team"]), "female", "n_female", "n_teams")


def team_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Open memberships per team and label (long form)."""
    return label_counts(team_members(spark, folder), ["team"])


def team_crosstab_history(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Team composition by label for every month, from that month's people rows."""
    inputs = roster_inputs(spark, folder)
    people = stored_people(spark, inputs, warehouse)
    return label_crosstab(open_memberships_by_month(inputs.roster, people), ["month", "team"])


def team_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many teams have 1, 2, 3, ... open memberships in the newest month."""
    rows = team_members(spark, folder).where(F.col("team").isNotNull())
    sizes = rows.groupBy("team").agg(F.count(F.lit(1)).alias("n_members"))
    return value_histogram(sizes, "n_members", "n_members", "n_teams")
