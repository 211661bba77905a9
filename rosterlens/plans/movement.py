"""Reports on people over time: stays in a team, how long joiners remain, moves between areas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlens.operators.ingest import stored_month_list
from rosterlens.operators.people import build_people
from rosterlens.operators.roster import active_at_snapshot
from rosterlens.plans.inputs import roster_inputs
from rosterlens.session import RunTables


def months_between(later: Column, earlier: Column) -> Column:
    """Calendar months between two dates, whatever their days."""
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def membership_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Each person's continuous stays in a team, over successive stored months.

    A stay is a longest run of stored months with an active membership; a
    calendar month that was never stored doesn't break it. ``n_months`` counts
    its stored months, and ``ongoing`` tells whether it reaches the newest one.
    A person's months in a team are gathered as positions in the list of
    stored months, so one shuffle of distinct positions is all it takes.
    """
    roster = roster_inputs(spark, folder).roster
    months = stored_month_list(roster)
    active = active_at_snapshot(roster).where(F.col("person_id").isNotNull() & F.col("team").isNotNull())
    places = F.sort_array(F.collect_set(F.array_position(months, F.col("month")).cast("int")))
    held = active.groupBy("person_id", "team").agg(places.alias("held"))
    first = F.filter("held", lambda at: ~F.array_contains("held", at - 1))
    last = F.filter("held", lambda at: ~F.array_contains("held", at + 1))
    stays = held.select("person_id", "team", F.inline(F.arrays_zip(first.alias("first"), last.alias("last"))).alias("first", "last"))
    return stays.select(
        "person_id", "team",
        F.get(months, F.col("first") - 1).alias("first_month"),
        F.get(months, F.col("last") - 1).alias("last_month"),
        (F.col("last") - F.col("first") + 1).cast("long").alias("n_months"),
        (F.col("last") == F.size(months)).alias("ongoing"),
    )


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the people who joined in a month, how many are there in each later month, by label.

    People of the oldest month are left out, since they may have joined
    earlier. The grid of cohorts and months is made from the counts, so it
    costs cohorts times months and not people times months.
    """
    people = build_people(roster_inputs(spark, folder)).where(F.col("person_id").isNotNull())
    joined = people.groupBy("person_id").agg(F.min(F.struct("month", "label")).alias("joined"), F.collect_set("month").alias("present"))
    present = joined.select(F.col("joined.month").alias("cohort"), F.col("joined.label").alias("label"), F.explode("present").alias("month"))
    counts = RunTables(spark, "retention").store(present.groupBy("cohort", "label", "month").agg(F.count("*").alias("n")), "counts")
    months = counts.select(F.sort_array(F.collect_set("month"))).scalar()
    cohorts = counts.where((F.col("month") == F.col("cohort")) & (F.col("cohort") > F.get(months, F.lit(0))))
    grid = cohorts.select("cohort", "label", F.col("n").alias("n_joined"), F.explode(months).alias("month")).where("month >= cohort")
    there = F.coalesce("n", F.lit(0))
    return grid.join(counts, ["cohort", "label", "month"], "left").select(
        "cohort", "label", months_between(F.col("month"), F.col("cohort")).alias("months_since"), "n_joined",
        there.cast("long").alias("n_present"), (100 * there / F.col("n_joined")).alias("retained_pct"),
    )


def area_moves(spark: SparkSession, folder: str) -> DataFrame:
    """People whose area differs from that of the previous stored month, counted by both areas and label.

    People are followed by e-mail address. Someone missing in either month,
    or without an area there, hasn't moved.
    """
    inputs = roster_inputs(spark, folder)
    at = F.array_position(stored_month_list(inputs.roster), F.col("month"))
    people = build_people(inputs, keep_email=True).where(F.col("email").isNotNull() & F.col("area").isNotNull())
    person = Window.partitionBy("email").orderBy("month")
    placed = people.select("email", "month", "area", "label", at.alias("at"))
    placed = placed.withColumns({"from_area": F.lag("area").over(person), "before": F.lag("at").over(person)})
    moved = placed.where((F.col("before") == F.col("at") - 1) & (F.col("from_area") != F.col("area")))
    return moved.groupBy("month", "from_area", F.col("area").alias("to_area"), "label").agg(F.count("*").alias("n_moved"))
