"""Reports on equal chances and on publishing small groups safely."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlens.functions.dates import parse_dotted_date, year_of
from rosterlens.functions.shares import ratio_pct
from rosterlens.functions.text import split_roles
from rosterlens.operators.labels import attach_labels, with_first_name
from rosterlens.operators.people import build_people
from rosterlens.operators.recruitment import best_applicant_row
from rosterlens.operators.roster import active_at_snapshot
from rosterlens.plans.inputs import roster_inputs
from rosterlens.plans.movement import months_between
from rosterlens.plans.names import latest_answers, with_answers
from rosterlens.plans.recruitment import recruitment_yearly
from rosterlens.plans.roster import area_stats_of, monthly_totals
from rosterlens.plans.statistics import stat_cube_rows
from rosterlens.sources.tables import read_table

#: Groups of fewer people are never shown or left to be worked out.
SMALLEST_GROUP = 10


def publishable_area_stats(spark: SparkSession, folder: str, smallest: int = SMALLEST_GROUP) -> DataFrame:
    """Area counts that can stand beside the month's headcount: small groups hidden, and enough others with them.

    Were only one small area hidden, its size would follow from the total. So
    in each month with a small area the smallest areas are hidden until there
    are two of them, with ``smallest`` people or more together.
    """
    stats = area_stats_of(build_people(roster_inputs(spark, folder)))
    month = Window.partitionBy("month")
    smaller = month.orderBy("n_total", "area").rowsBetween(Window.unboundedPreceding, -1)
    small = F.col("n_total") < smallest
    not_enough = (F.count("*").over(smaller) < 2) | (F.coalesce(F.sum("n_total").over(smaller), F.lit(0)) < smallest)
    marked = stats.withColumns({
        "month_total": F.sum("n_total").over(month),
        "hidden": F.bool_or(small).over(month) & (small | not_enough),
    })
    shown = [F.when(~F.col("hidden"), F.col(c)).alias(c) for c in ("n_total", "n_female", "n_unknown")]
    return marked.select("month", "area", "hidden", *shown, "month_total")


def answer_adjusted_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Each area's share of women by people's own answers; who gave none counts by the answers of their label.

    Everyone without an answer weighs as much as the share of ``female`` among
    the answers of people with the same first-name label. Without any such
    answer the estimate is null.
    """
    people = build_people(roster_inputs(spark, folder)).where(F.col("area").isNotNull())
    people = with_answers(people, latest_answers(read_table(spark, folder, "self_reported_gender")))
    groups = people.groupBy("month", "area", "label").agg(
        F.count("*").alias("n"), F.count("gender").alias("answered"), F.count_if(F.col("gender") == "female").alias("female")
    )
    of_label = Window.partitionBy("label")  # a row for each month, area and label
    rate = F.try_divide(F.sum("female").over(of_label), F.sum("answered").over(of_label))
    silent = F.col("n") - F.col("answered")
    weighed = groups.withColumn("estimate", F.when(silent == 0, F.col("female").cast("double")).otherwise(F.col("female") + silent * rate))
    complete = F.count("estimate") == F.count("*")
    sums = weighed.groupBy("month", "area").agg(
        F.sum("n").alias("n_total"), F.sum("answered").alias("n_answered"), F.when(complete, F.sum("estimate")).alias("est_female")
    )
    return sums.withColumn("est_female_pct", 100 * F.col("est_female") / F.col("n_total"))


def hiring_odds(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, how the odds of being hired compare between women and men who applied to the same postings.

    The Mantel-Haenszel ratio weighs each posting on its own, so it isn't
    misled by women applying to postings with more applicants. Above 1, women
    are hired more often. Postings with missing or contradictory counts, or
    without a hire row or a valid date, take no part.
    """
    named = F.col("posting_id").isNotNull()
    best = best_applicant_row(read_table(spark, folder, "applicants").where(named))
    known = F.count_if(F.col("n_total").isNull() | F.col("n_female").isNull()) == 0
    hires = read_table(spark, folder, "hires").where(named).groupBy("posting_id").agg(
        F.when(known, F.sum("n_total")).alias("hired"), F.when(known, F.sum("n_female")).alias("a"), F.max(parse_dotted_date(F.col("published_until"))).alias("until")
    )
    date = F.when(F.col("deadline").isNull(), F.col("until")).otherwise(parse_dotted_date(F.col("deadline")))
    tables = best.join(hires, "posting_id").select(
        year_of(date).alias("year"), F.col("n_total").alias("n"), "a",
        (F.col("n_female") - F.col("a")).alias("b"), (F.col("hired") - F.col("a")).alias("c"),
        (F.col("n_total") - F.col("n_female") - F.col("hired") + F.col("a")).alias("d"),
    )
    # a null count fails the comparison too
    valid = tables.where(F.col("year").isNotNull() & (F.col("n") > 0) & (F.least("a", "b", "c", "d") >= 0) & (F.col("a") + F.col("b") + F.col("c") + F.col("d")).isNotNull())
    odds = F.try_divide(F.sum(F.col("a") * F.col("d") / F.col("n")), F.sum(F.col("b") * F.col("c") / F.col("n")))
    return valid.groupBy("year").agg(
        F.count("*").alias("n_postings"), F.sum("a").alias("n_women_hired"), F.sum("c").alias("n_men_hired"), odds.alias("odds_ratio")
    )


def developer_to_lead(spark: SparkSession, folder: str, from_role: str = "Utvikler", to_role: str = "Tech lead") -> DataFrame:
    """By label, how soon people who start in one role reach another one (Kaplan-Meier).

    People are followed from the first month with ``from_role`` to the first
    one with ``to_role``, or to their last month, when they leave the count
    without a promotion. Those who start in the oldest month may have started
    earlier and are left out, as are those who hold ``to_role`` by then.
    """
    inputs = roster_inputs(spark, folder)
    active = active_at_snapshot(inputs.roster).where(F.col("person_id").isNotNull())
    oldest = active.select(F.min("month")).scalar()
    rows = attach_labels(with_first_name(active), inputs.lexicon, inputs.overrides)
    pieces = split_roles(F.col("roles"))
    first = lambda role: F.min(F.when(F.array_contains(pieces, role), F.col("month")))
    people = rows.groupBy("person_id").agg(
        first(from_role).alias("start"), first(to_role).alias("reached"), F.max("month").alias("last"), F.collect_set(F.struct("month", "label")).alias("labels")
    )
    people = people.where((F.col("start") > oldest) & (F.col("reached").isNull() | (F.col("reached") > F.col("start"))))
    at_start = F.filter("labels", lambda x: x["month"] == F.col("start"))
    times = people.select(
        F.array_min(at_start)["label"].alias("label"),
        months_between(F.coalesce("reached", "last"), F.col("start")).alias("months"), F.col("reached").isNotNull().alias("promoted"),
    )
    counts = times.groupBy("label", "months").agg(F.count("*").alias("n"), F.count_if("promoted").alias("n_promoted"))
    label = Window.partitionBy("label")  # a row for each number of months
    steps = counts.withColumn("at_risk", F.sum("n").over(label.orderBy(F.desc("months")))).where("n_promoted > 0")
    stays = F.product(1 - F.col("n_promoted") / F.col("at_risk")).over(label.orderBy("months"))
    return steps.select("label", "months", "at_risk", "n_promoted", (100 * (1 - stays)).alias("promoted_pct"))


def yearly_share_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Our share of women beside that of applicants, hires, study offers and the labour market, year by year.

    Staff are counted in the year's newest month; the labour market in its
    first quarter, over all statistics documents that have both counts.
    """
    monthly = monthly_totals(spark, folder).withColumn("year", year_of(F.col("month")))
    staff = monthly.groupBy("year").agg(F.max_by("n_female", "month").alias("n_female"), F.max_by("n_total", "month").alias("n_total"))
    yearly = recruitment_yearly(spark, folder)
    offers = read_table(spark, folder, "admissions").where("n_total IS NOT NULL").distinct().groupBy("year").agg(F.sum("n_female").alias("n_female"), F.sum("n_total").alias("n_total"))
    cells = stat_cube_rows(spark, folder).where(F.col("quarter").endswith("K1") & (F.col("age") == "Alle aldre"))
    of_sex = lambda sex: F.sum(F.when(F.col("sex") == sex, F.col("value")))
    documents = cells.groupBy("doc_id", F.substring("quarter", 1, 4).alias("year")).agg(of_sex("Kvinner").alias("n_female"), of_sex("Begge kjønn").alias("n_total"))
    market = documents.dropna(subset=["n_female", "n_total"]).groupBy("year").agg(F.sum("n_female").alias("n_female"), F.sum("n_total").alias("n_total"))
    series = {
        "staff": staff,
        "applicants": yearly.select("year", F.col("n_female_applicants").alias("n_female"), F.col("n_total_applicants").alias("n_total")),
        "hires": yearly.select("year", F.col("n_female_hired").alias("n_female"), F.col("n_total_hired").alias("n_total")),
        "admissions": offers,
        "workforce": market,
    }
    number = lambda name: F.col(name).cast("double").alias(name)
    rows = [df.select(F.lit(name).alias("series"), F.col("year").cast("int").alias("year"), number("n_female"), number("n_total")) for name, df in series.items()]
    return functools.reduce(DataFrame.unionByName, rows).withColumn("female_pct", ratio_pct(F.col("n_female"), F.col("n_total")))
