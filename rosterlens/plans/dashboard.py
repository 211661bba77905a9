"""The figures behind the dashboard's charts, published as one table after the monthly update."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.operators.composition import with_min_size
from rosterlens.plans.recruitment import recruitment_yearly
from rosterlens.plans.refresh import monthly_refresh, workbook_refresh
from rosterlens.plans.roster import DEFAULT_TREND_ROLES, chart_shares
from rosterlens.plans.statistics import admission_share, occupation_share_by_age
from rosterlens.session import RunTables
from rosterlens.sources.tables import read_table
from rosterlens.warehouse import Warehouse

#: Name of the published table, and the charts that are about staff.
DASHBOARD, STAFF_CHARTS = "dashboard", ("areas", "roles")


def _points(rows: DataFrame, chart: str, x: Column, **series: Column) -> DataFrame:
    """A point of ``chart`` per row and series: chart, x, series, value."""
    points = F.array(*[F.struct(F.lit(name).alias("series"), value.cast("double").alias("value")) for name, value in series.items()])
    return rows.select(F.lit(chart).alias("chart"), x.cast("string").alias("x"), F.inline(points))


def staff_points(area_stats: DataFrame, role_stats: DataFrame, minimum: int = 10) -> DataFrame:
    """Points of the staff charts from the stored counts: the newest month's areas, and the chosen roles by month.

    Groups of fewer than ``minimum`` people are left out; the newest month is
    chosen before that.
    """
    newest = area_stats.where(F.col("month") == area_stats.select(F.max("month")).scalar())
    areas = chart_shares(with_min_size(newest, minimum))
    roles = chart_shares(with_min_size(role_stats.where(F.col("role").isin(*DEFAULT_TREND_ROLES)), minimum), unknown=False)
    return _points(areas, "areas", F.col("area"), female_pct=F.col("female_pct"), unknown_pct=F.col("unknown_pct")).unionByName(
        roles.select(F.lit("roles").alias("chart"), F.col("month").cast("string").alias("x"), F.col("role").alias("series"), F.col("female_pct").alias("value"))
    )


def dashboard_points(spark: SparkSession, folder: str, area_stats: DataFrame, role_stats: DataFrame, doc_id: int | None = None) -> DataFrame:
    """Points of every chart: chart, x, series, value.

    Staff figures come from the stored counts, all others from the tables in
    ``folder``. ``doc_id`` names the statistics document to show, by default
    the one with the smallest id.
    """
    documents = read_table(spark, folder, "stat_documents")
    shown = F.lit(doc_id) if doc_id is not None else documents.select(F.min("doc_id")).scalar()
    occupation = occupation_share_by_age(spark, folder).where(F.col("doc_id") == shown)
    yearly, year = recruitment_yearly(spark, folder), F.col("year")
    charts = [
        staff_points(area_stats, role_stats),
        occupation.select(F.lit("occupation").alias("chart"), F.col("quarter").alias("x"), F.col("age").alias("series"), F.col("female_pct").alias("value")),
        admission_share(spark, folder).select(F.lit("admissions").alias("chart"), year.cast("string").alias("x"), "series", F.col("female_pct").alias("value")),
        _points(yearly, "hires", year, n_female_hired=F.col("n_female_hired"), n_male_hired=F.col("n_male_hired")),
        _points(yearly, "recruitment", year, hired_pct=F.col("hired_pct"), applicant_pct=F.col("applicant_pct")),
    ]
    return functools.reduce(DataFrame.unionByName, charts)


def publish_dashboard(warehouse: Warehouse, folder: str, database: str, doc_id: int | None = None) -> DataFrame:
    """Publish the dashboard's figures as ``database.dashboard``, replaced in one step; returns the table."""
    spark = warehouse.spark
    warehouse.register(database)
    counts = (spark.table(f"{database}.{name}") for name in ("area_stats", "role_stats"))
    return warehouse.publish(dashboard_points(spark, folder, *counts, doc_id=doc_id), database, DASHBOARD)


def monthly_publication(warehouse: Warehouse, exports: DataFrame, folder: str, database: str) -> DataFrame:
    """The monthly update from roster exports to the published dashboard; returns the points that it changed.

    The dashboard is replaced last, so it stays as it was if a step before
    fails. chart, x, series, old_value, new_value: a point that is new or gone
    has a null on the other side.
    """
    return _published_after(functools.partial(monthly_refresh, warehouse, exports), warehouse, folder, database)


def workbook_publication(warehouse: Warehouse, workbooks: str, folder: str, database: str) -> DataFrame:
    """As :func:`monthly_publication`, from a folder of roster workbooks."""
    return _published_after(functools.partial(workbook_refresh, warehouse, workbooks), warehouse, folder, database)


def _published_after(refresh: Callable[[DataFrame, DataFrame], DataFrame], warehouse: Warehouse, folder: str, database: str) -> DataFrame:
    spark = warehouse.spark
    if spark.catalog.tableExists(f"{database}.{DASHBOARD}"):
        points = spark.table(f"{database}.{DASHBOARD}").where(F.col("chart").isin(*STAFF_CHARTS))
    else:
        points = spark.createDataFrame([], "chart string, x string, series string, value double")
    before = RunTables(spark, "publication").store(points, "before")
    refresh(read_table(spark, folder, "name_lexicon"), read_table(spark, folder, "name_overrides"))
    after = publish_dashboard(warehouse, folder, database).where(F.col("chart").isin(*STAFF_CHARTS))
    keys = ["chart", "x", "series"]
    old = before.select(*keys, F.col("value").alias("old_value"), F.lit(True).alias("_old"))
    new = after.select(*keys, F.col("value").alias("new_value"), F.lit(True).alias("_new"))
    changed = F.col("_old").isNull() | F.col("_new").isNull() | ~F.col("old_value").eqNullSafe(F.col("new_value"))
    return old.join(new, keys, "full").where(changed).select(*keys, "old_value", "new_value")
