"""Roster reports: people, counts by area, role and member type, and shares.

Every function takes the session and the folder of input tables. The
functions that replace a stored table write it to ``warehouse`` (by default a
fresh folder under the session's checkpoint folder) and return the table as
read back, so later steps start from the stored copy instead of recomputing
the cleaning plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlens.functions.sizing import broadcast_if_small
from rosterlens.functions.shares import pct_of_rounded_ratio, ratio_pct, scaled_pct
from rosterlens.operators.composition import composition_counts, part_of_whole, sum_counts, with_min_size
from rosterlens.operators.people import RosterInputs, build_people
from rosterlens.operators.ingest import stored_month_list
from rosterlens.operators.ranking import list_position, ordered_position, with_position
from rosterlens.operators.roles import (
    area_role_counts,
    newest_matched_month,
    person_role_pairs,
    role_holders,
    role_vocabulary as vocabulary_of,
)
from rosterlens.operators.roster import with_validity, active_at_snapshot
from rosterlens.plans.inputs import roster_inputs, run_warehouse
from rosterlens.session import checkpoint_root
from rosterlens.warehouse import Warehouse

#: Roles followed by the share trend, in display order.
DEFAULT_TREND_ROLES = ("Jurist", "Designer", "Data scientist", "Data engineer", "Utvikler", "Tech lead")


# ---------------------------------------------------------------- building blocks


def area_stats_of(people: DataFrame) -> DataFrame:
    """Counts per (month, area); people with no area are left out."""
    return composition_counts(people, ["month", "area"])


def with_area_shares(area_stats: DataFrame) -> DataFrame:
    """Add ``female_pct`` and ``unknown_pct`` as ``round(100 * n / total, 1)``."""
    return area_stats.withColumn("female_pct", scaled_pct(F.col("n_female"), F.col("n_total"), 1)).withColumn(
        "unknown_pct", scaled_pct(F.col("n_unknown"), F.col("n_total"), 1)
    )


def chart_shares(df: DataFrame, unknown: bool = True) -> DataFrame:
    """Add ``female_pct`` (and ``unknown_pct``) as ``round(n / total, 2) * 100``."""
    out = df.withColumn("female_pct", pct_of_rounded_ratio(F.col("n_female"), F.col("n_total"), 2))
    if unknown:
        out = out.withColumn("unknown_pct", pct_of_rounded_ratio(F.col("n_unknown"), F.col("n_total"), 2))
    return out


def newest_active_month(roster: DataFrame, with_area: bool = False) -> Column:
    """Scalar subquery: the newest month with an active membership (with an area, if asked).

    People rows are month-local, so this is the newest month of ``people``
    (or of the area counts) without running the deduplication over the whole
    history: a membership is active in a month exactly when that month has a
    people row, and a month has a people row with an area exactly when one of
    its active memberships has an area, since the greatest area wins.
    """
    active = active_at_snapshot(roster)
    if with_area:
        active = active.where(F.col("area").isNotNull())
    return active.select(F.max("month")).scalar()


def people_of_month(inputs: RosterInputs, month: Column) -> DataFrame:
    """People rows of one month, built from that month's roster rows only."""
    return build_people(RosterInputs(inputs.roster.where(F.col("month") == month), inputs.lexicon, inputs.overrides))


def stored_people(spark: SparkSession, inputs: RosterInputs, warehouse: Warehouse | None = None) -> DataFrame:
    """Build ``people``, replace the stored table and return it read back."""
    wh = run_warehouse(spark, warehouse)
    return wh.replace(build_people(inputs, gathered=True), "people", gathered=True)


# ---------------------------------------------------------------- reports


def active_memberships(spark: SparkSession, folder: str) -> DataFrame:
    """Roster rows active on their snapshot date, with parsed start and end."""
    roster = roster_inputs(spark, folder).roster
    return active_at_snapshot(with_validity(roster)).select(
        "month", "person_id", "email", "area", "team", "roles", "given_names", "member_type", "start", "end"
    )


def clean_roster(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build and store ``people``: active, deduplicated, labelled rows per month."""
    return stored_people(spark, roster_inputs(spark, folder), warehouse)


def area_stats(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Store and return people, women and unknown labels per month and area."""
    wh = run_warehouse(spark, warehouse)
    return wh.replace(area_stats_of(build_people(roster_inputs(spark, folder))), "area_stats")


def area_share_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Area counts with the shares of women and unknown labels, one decimal."""
    return with_area_shares(area_stats_of(build_people(roster_inputs(spark, folder))))


def monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-organisation counts and shares per month, null areas included."""
    people = build_people(roster_inputs(spark, folder))
    return with_area_shares(composition_counts(people, ["month"]))


def member_type_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per month and member type."""
    return composition_counts(build_people(roster_inputs(spark, folder)), ["month", "member_type"])


def label_mix_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Each label's part of the month-and-area total, in percent."""
    people = build_people(roster_inputs(spark, folder)).where(F.col("area").isNotNull())
    counts = people.groupBy("month", "area", "label").agg(F.count(F.lit(1)).alias("n"))
    return part_of_whole(counts, "n", ["month", "area"])


def latest_area_shares(spark: SparkSession, folder: str, minimum: int = 10) -> DataFrame:
    """Newest month's areas of ``minimum`` or more people, ordered for a bar chart.

    The month is chosen before the size filter; ``position`` orders by the
    female plus unknown share, then area.
    """
    inputs = roster_inputs(spark, folder)
    stats = area_stats_of(people_of_month(inputs, newest_active_month(inputs.roster, with_area=True)))
    shares = chart_shares(with_min_size(stats, minimum))
    ranked = with_position(shares, [(F.col("female_pct") + F.col("unknown_pct")).asc(), F.col("area").asc()])
    return ranked.select("month", "area", "n_total", "female_pct", "unknown_pct", "position")


def area_share_trend(spark: SparkSession, folder: str, minimum: int = 10) -> DataFrame:
    """Share of women per month for areas of ``minimum`` or more people."""
    stats = area_stats_of(build_people(roster_inputs(spark, folder)))
    return chart_shares(with_min_size(stats, minimum)).select("month", "area", "n_total", "female_pct", "unknown_pct")


def area_share_change(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month change of each area's share of women."""
    summary = with_area_shares(area_stats_of(build_people(roster_inputs(spark, folder))))
    w = Window.partitionBy("area").orderBy("month")
    return (
        summary.select("month", "area", "female_pct")
        .withColumn("prev_month", F.lag("month").over(w))
        .withColumn("prev_female_pct", F.lag("female_pct").over(w))
        .withColumn("change", F.col("female_pct") - F.col("prev_female_pct"))
    )


# ---------------------------------------------------------------- roles


def _stored_role_tables(
    spark: SparkSession, folder: str, warehouse: Warehouse | None, mode: str = "regex"
) -> tuple[Warehouse, DataFrame, DataFrame]:
    wh = run_warehouse(spark, warehouse)
    # people feeds both the vocabulary and the counts; the two branches share
    # the cleaning plan's shuffle (exchange reuse), so it is not stored first.
    people = build_people(roster_inputs(spark, folder))
    arc = wh.replace(area_role_counts(people, vocabulary_of(people), mode), "area_role_stats")
    return wh, people, arc


def area_role_stats(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Store and return counts per month, area and role (roles matched as patterns)."""
    return _stored_role_tables(spark, folder, warehouse)[2]


def role_stats(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Store and return counts per month and role, summed over areas."""
    wh, _, arc = _stored_role_tables(spark, folder, warehouse)
    return wh.replace(sum_counts(arc, ["month", "role"]), "role_stats")


def _role_stats_lazy(spark: SparkSession, folder: str, mode: str = "regex") -> DataFrame:
    # people is read twice (vocabulary and counts); Spark reuses the shared
    # shuffle of the cleaning plan, so it is not materialised.
    people = build_people(roster_inputs(spark, folder))
    return sum_counts(area_role_counts(people, vocabulary_of(people), mode), ["month", "role"])


def role_stats_substring(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per month and role, a role matching strings that contain it literally."""
    return _role_stats_lazy(spark, folder, "substring")


def role_stats_token(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per month and role, a role held only if it is a piece of the string."""
    people = build_people(roster_inputs(spark, folder))
    people = people.where(F.col("area").isNotNull() & F.col("roles").isNotNull())
    return sum_counts(area_role_counts(people, vocabulary_of(people), "token"), ["month", "role"])


def role_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct role pieces, the people rows holding each, in code-point order."""
    holders = role_holders(build_people(roster_inputs(spark, folder)))
    return ordered_position(holders, [F.col("role").asc()])


def person_role_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Each people row with every vocabulary role its role string matches."""
    people = stored_people(spark, roster_inputs(spark, folder))
    pairs = person_role_pairs(people, vocabulary_of(people))
    return pairs.select("month", "person_id", "area", "roles", "label", "role")


def role_share_change(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month change of each role's share of women (one decimal shares).

    The role counterpart of :func:`area_share_change`: the previous month is
    the latest earlier month with a row for the same role.
    """
    stats = _role_stats_lazy(spark, folder)
    shares = stats.select("month", "role", scaled_pct(F.col("n_female"), F.col("n_total"), 1).alias("female_pct"))
    w = Window.partitionBy("role").orderBy("month")
    return (
        shares.withColumn("prev_month", F.lag("month").over(w))
        .withColumn("prev_female_pct", F.lag("female_pct").over(w))
        .withColumn("change", F.col("female_pct") - F.col("prev_female_pct"))
    )


def role_share_trend(
    spark: SparkSession, folder: str, roles: Sequence[str] = DEFAULT_TREND_ROLES, minimum: int = 10
) -> DataFrame:
    """Share of women per month for the chosen roles, groups of ``minimum`` or more."""
    stats = _role_stats_lazy(spark, folder).where(F.col("role").isin(*roles))
    out = chart_shares(with_min_size(stats, minimum), unknown=False)
    return out.select("month", "role", "n_total", "female_pct", list_position(F.col("role"), roles).alias("role_order"))


def _latest_area_role_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per area and role of the newest month that has any; the vocabulary spans all months."""
    people = stored_people(spark, roster_inputs(spark, folder))
    vocabulary = vocabulary_of(people)
    newest = people.where(F.col("month") == newest_matched_month(people, vocabulary))
    return area_role_counts(newest, vocabulary)


def latest_role_shares(spark: SparkSession, folder: str, minimum: int = 10) -> DataFrame:
    """Newest month's roles of ``minimum`` or more people with their shares."""
    stats = sum_counts(_latest_area_role_counts(spark, folder), ["month", "role"])
    return chart_shares(with_min_size(stats, minimum)).select("month", "role", "n_total", "female_pct", "unknown_pct")


def latest_area_role_shares(spark: SparkSession, folder: str, minimum: int = 10) -> DataFrame:
    """Newest month's area-and-role groups of ``minimum`` or more people."""
    stats = with_min_size(_latest_area_role_counts(spark, folder), minimum)
    return chart_shares(stats, unknown=False).select("month", "area", "role", "n_total", "female_pct")


# ---------------------------------------------------------------- names and labels


def name_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label and label source of every first name in the roster, with row counts."""
    from rosterlens.operators.labels import attach_labels, with_first_name

    inputs = roster_inputs(spark, folder)
    names = (
        with_first_name(inputs.roster.select("given_names"))
        .where(F.col("first_name").isNotNull())
        .groupBy("first_name")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    labelled = attach_labels(names, inputs.lexicon, inputs.overrides, with_source=True)
    return labelled.select("first_name", "label", "source", "n_rows")


def lexicon_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, people labelled by each override list, the lexicon or nothing."""
    people = build_people(roster_inputs(spark, folder), with_source=True)
    counts = people.groupBy("month", "source").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == "unknown").alias("n_unknown")
    )
    month_total = F.sum("n").over(Window.partitionBy("month"))
    return counts.withColumn("pct", ratio_pct(F.col("n"), month_total))


def unknown_first_names(spark: SparkSession, folder: str) -> DataFrame:
    """First names most often left unknown, most frequent first."""
    people = build_people(roster_inputs(spark, folder))
    names = (
        people.where((F.col("label") == "unknown") & F.col("first_name").isNotNull())
        .groupBy("first_name")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("month").alias("n_months"))
    )
    # Distinct names grow with the roster, so they are numbered without a
    # single-task window.
    checkpoint_root(spark)
    return ordered_position(names, [F.col("n").desc(), F.col("first_name").asc()])


def override_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Override names on both lists, or forced against a different lexicon label."""
    from rosterlens.operators.labels import override_names
    from rosterlens.sources.tables import read_table

    names = override_names(read_table(spark, folder, "name_overrides"))
    lexicon = read_table(spark, folder, "name_lexicon").select(
        F.col("first_name").alias("name"), F.col("label").alias("lexicon_label")
    )
    joined = names.join(lexicon, "name", "left")
    own_label = F.when(F.col("on_male"), F.lit("male")).otherwise(F.lit("female"))
    conflict = (F.col("on_female") & F.col("on_male")) | (
        F.col("lexicon_label").isNotNull() & (F.col("lexicon_label") != own_label)
    )
    return joined.where(conflict).select("name", "on_female", "on_male", "lexicon_label", F.col("label").alias("effective"))


# ---------------------------------------------------------------- movement over time


def joiners_leavers(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, area and label: people who joined or left since the previous stored month.

    A month is stored if the roster has any row of it, so a month in which
    nobody is active has leavers, and the next one joiners.
    """
    inputs = roster_inputs(spark, folder)
    people = build_people(inputs, keep_email=True).where(F.col("email").isNotNull())
    months = stored_month_list(inputs.roster)
    person = Window.partitionBy("email").orderBy("month")
    at = F.array_position(months, F.col("month")).cast("int")
    placed = people.select("email", "month", "area", "label", at.alias("at"))
    placed = placed.withColumns({"before": F.lag("at").over(person), "after": F.lead("at").over(person)})
    joined = (F.col("at") > 1) & (F.coalesce("before", F.lit(0)) < F.col("at") - 1)
    left = (F.col("at") < F.size(months)) & (F.coalesce("after", F.lit(1 << 30)) > F.col("at") + 1)
    moves = F.array(
        F.when(joined, F.struct("month", F.lit(1).alias("joined"), F.lit(0).alias("left"))),
        F.when(left, F.struct(F.get(months, F.col("at")).alias("month"), F.lit(0).alias("joined"), F.lit(1).alias("left"))),
    )
    rows = placed.where(F.col("area").isNotNull()).select("area", "label", F.inline(F.array_compact(moves)))
    return rows.groupBy("month", "area", "label").agg(F.sum("joined").alias("joined"), F.sum("left").alias("left"))


def approx_people_per_area(spark: SparkSession, folder: str, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct people per month and area, over all roster rows."""
    roster = roster_inputs(spark, folder).roster
    return (
        roster.where(F.col("area").isNotNull() & F.col("person_id").isNotNull())
        .groupBy("month", "area")
        .agg(F.approx_count_distinct("person_id", relative_error).alias("n_people"))
    )
