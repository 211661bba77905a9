"""The monthly jobs: ingest new exports, rebuild or refresh the derived tables.

The roster history and the derived tables live in a :class:`Warehouse`, all
partitioned by month. New months are written with dynamic partition
overwrite: Spark stages each month's files and moves every month directory
into place whole, so a stopped job leaves whole months or none, and a rerun
only replaces what it writes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens import schemas
from rosterlens.functions.sizing import broadcast_if_small
from rosterlens.operators.composition import sum_counts
from rosterlens.operators.ingest import MONTH_LIST_LIMIT, new_month_rows, stamp_exports, stored_months
from rosterlens.operators.labels import attach_labels
from rosterlens.operators.people import RosterInputs, build_people
from rosterlens.operators.roles import area_role_counts, role_vocabulary
from rosterlens.plans.roster import area_stats_of
from rosterlens.session import RunTables
from rosterlens.sources.workbooks import check_headers, read_first_sheets, workbook_months
from rosterlens.warehouse import Warehouse

#: Tables written by a full refresh, in the order they are written.
REFRESHED_TABLES = ("roster", "people", "area_stats", "area_role_stats", "role_stats")


def stored_roster(warehouse: Warehouse) -> DataFrame | None:
    """The roster history, or None before the first ingest."""
    return warehouse.read("roster") if warehouse.exists("roster") else None


def ingest_exports(warehouse: Warehouse, exports: DataFrame) -> DataFrame:
    """Append export rows of months not yet stored; returns the appended rows.

    A month that the roster already holds is skipped whole, so running the
    job twice appends nothing.
    """
    roster = stored_roster(warehouse)
    stamped = stamp_exports(exports)
    # The list of new months is tiny (months, not rows). Fixing it before the
    # write keeps the roster out of the write's own plan, and lets the
    # appended rows be found again afterwards.
    fresh = new_month_rows(stamped, stored_months(roster))
    months = [r["month"] for r in fresh.select("month").distinct().collect()]
    if not months:
        return stamped.limit(0)
    warehouse.replace_months(stamped.where(F.col("month").isin(months)), "roster")
    return warehouse.read("roster").where(F.col("month").isin(months))


def rebuild_derived(warehouse: Warehouse, lexicon: DataFrame, overrides: DataFrame) -> dict[str, DataFrame]:
    """Replace people and the three count tables from the whole stored roster.

    Each table is computed from the stored copy of the one before it, so the
    cleaning plan runs once.
    """
    inputs = RosterInputs(warehouse.read("roster"), lexicon, overrides)
    people = warehouse.replace(build_people(inputs, gathered=True), "people", gathered=True)
    area = warehouse.replace(area_stats_of(people), "area_stats")
    return {"people": people, "area_stats": area} | rebuild_role_tables(warehouse)


def rebuild_role_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Replace both role tables by the counts of all stored people."""
    people = warehouse.read("people")
    area_role = warehouse.replace(area_role_counts(people, role_vocabulary(people)), "area_role_stats")
    return {"area_role_stats": area_role, "role_stats": warehouse.replace(sum_counts(area_role, ["month", "role"]), "role_stats")}


def _months(df: DataFrame) -> set:
    return {r["month"] for r in df.select("month").distinct().collect()}


def refresh_pending_months(warehouse: Warehouse, lexicon: DataFrame, overrides: DataFrame, changed: Iterable[dt.date] = ()) -> list:
    """Bring the derived tables up to date by recomputing only the months they lack and the ``changed`` ones.

    A month is pending when the roster holds it and any derived table does
    not, so a run that stopped half-way is completed by the next one. People
    and area counts are month-local and are written for pending months only.
    The role tables also get rows in older months for role pieces that only
    the pending ones have (see :func:`extend_role_tables`). Returns the months recomputed. The month lists are
    metadata (one value per stored month), read with partition pruning.
    """
    roster_months = _months(warehouse.read("roster"))
    derived = ("people", "area_stats", "area_role_stats", "role_stats")
    if not all(warehouse.exists(t) for t in derived):
        rebuild_derived(warehouse, lexicon, overrides)
        return sorted(roster_months)
    done = set(roster_months)
    for t in derived:
        done &= _months(warehouse.read(t))
    pending = sorted(roster_months - done | roster_months & set(changed))
    if not pending:
        return []
    _refresh_people(warehouse, lexicon, overrides, pending)
    extend_role_tables(warehouse, pending)
    return pending


def _refresh_people(warehouse: Warehouse, lexicon: DataFrame, overrides: DataFrame, months: list[dt.date]) -> None:
    """Replace ``months`` of people and of the area counts from the stored roster."""
    given = F.col("month").isin(months)
    inputs = RosterInputs(warehouse.read("roster").where(given), lexicon, overrides)
    warehouse.replace_months(build_people(inputs, gathered=True), "people", months, gathered=True)
    warehouse.replace_months(area_stats_of(warehouse.read("people").where(given)), "area_stats", months)


def _outdated_months(warehouse: Warehouse, lexicon: DataFrame, overrides: DataFrame) -> set:
    """Months that only the roster or only derived tables hold, or whose people the name lists now label otherwise."""
    roster = _months(warehouse.read("roster"))
    derived = [_months(warehouse.read(name)) for name in REFRESHED_TABLES[1:]]
    people = warehouse.read("people").select("month", "first_name", F.col("label").alias("stored"))
    relabelled = _months(attach_labels(people, lexicon, overrides).where("label <> stored"))
    return roster - set.intersection(*derived) | set.union(*derived) - roster | relabelled


def extend_role_tables(warehouse: Warehouse, months: list[dt.date]) -> DataFrame:
    """Bring both role tables up to date after ``months`` of people were written; returns the new area counts.

    The given months are counted for the whole vocabulary. Roles that only
    they have can match older role strings too, so those rows, and no others,
    are added to the older months. What is stored there already stays as it
    is, and a run that follows a stopped one adds nothing twice.
    """
    people, given = warehouse.read("people"), F.col("month").isin(months)
    tables = RunTables(warehouse.spark, "role-update")
    new, old = people.where(given), people.where(~given)
    added = tables.store(role_vocabulary(new).join(role_vocabulary(old), "role", "left_anti"), "roles")
    older = area_role_counts(old, added).join(warehouse.read("area_role_stats"), ["month", "area", "role"], "left_anti")
    older = tables.store(older.select(schemas.AREA_ROLE_STATS.fieldNames()), "older")
    warehouse.append(older, "area_role_stats")
    warehouse.replace_months(area_role_counts(new, role_vocabulary(people)), "area_role_stats", months)

    counts = warehouse.read("area_role_stats")
    of_added = sum_counts(counts.where(~given).join(added, "role", "left_semi"), ["month", "role"])
    missing = of_added.join(warehouse.read("role_stats"), ["month", "role"], "left_anti")
    warehouse.append(tables.store(missing.select(schemas.ROLE_STATS.fieldNames()), "older-roles"), "role_stats")
    warehouse.replace_months(sum_counts(counts.where(given), ["month", "role"]), "role_stats", months)
    return older.unionByName(warehouse.read("area_role_stats").where(given))


def role_tables_update(warehouse: Warehouse, exports: DataFrame, lexicon: DataFrame, overrides: DataFrame) -> DataFrame:
    """Ingest new exports and add what they bring to people and the role tables; returns the new area-and-role counts."""
    appended = ingest_exports(warehouse, exports)
    stored = _months(warehouse.read("roster"))
    done = _months(warehouse.read("people")) & _months(warehouse.read("area_role_stats")) & _months(warehouse.read("role_stats"))
    months = sorted(_months(appended) | stored - done)
    if not months:
        return warehouse.read("area_role_stats").limit(0)
    inputs = RosterInputs(warehouse.read("roster").where(F.col("month").isin(months)), lexicon, overrides)
    warehouse.replace_months(build_people(inputs, gathered=True), "people", months, gathered=True)
    return extend_role_tables(warehouse, months)


def ingest_workbooks(warehouse: Warehouse, folder: str) -> DataFrame:
    """Append the months not yet stored from roster workbooks; returns the appended rows.

    The workbooks of a month lie in ``folder/month=yyyy-MM-01``. Every header
    is checked first: a workbook that lacks a column is named in an error, and
    nothing is written.
    """
    check_headers(warehouse.spark, folder, schemas.ROSTER_EXPORT_COLUMNS)
    held = _months(warehouse.read("roster")) if warehouse.exists("roster") else set()
    months = sorted(workbook_months(warehouse.spark, folder) - held)
    if months:
        warehouse.replace_months(read_first_sheets(warehouse.spark, folder, schemas.ROSTER_EXPORT_COLUMNS, months), "roster")
    elif not held:
        warehouse.declare(["roster"])
    return warehouse.read("roster").where(F.col("month").isin(months))


def workbook_refresh(warehouse: Warehouse, folder: str, lexicon: DataFrame, overrides: DataFrame) -> DataFrame:
    """The monthly job over roster workbooks: append new months and rebuild the derived tables; returns the appended rows."""
    appended = ingest_workbooks(warehouse, folder)
    rebuild_derived(warehouse, lexicon, overrides)
    return appended


def correct_month(warehouse: Warehouse, exports: DataFrame, lexicon: DataFrame, overrides: DataFrame, month: dt.date | None = None) -> DataFrame:
    """Replace a stored month by its re-export and refresh the derived tables; returns its area counts before and after.

    ``month`` defaults to the newest one that both the roster and the exports
    hold; if either lacks it, nothing changes and no row is returned. All
    export rows of the month count together. People and area counts of other
    months are only recomputed where they are out of date: a table lacks the
    month, or the name lists have changed. The role tables are rebuilt whole,
    since a role may be gone from the vocabulary.
    """
    stamped, counts = stamp_exports(exports), ("n_total", "n_female", "n_unknown")
    both = _months(stamped) & _months(warehouse.read("roster"))
    chosen = month or max(both, default=None)
    of_month = lambda: warehouse.read("area_stats").where(F.col("month") == F.lit(chosen))
    side = lambda df, name: df.select("month", "area", *[F.col(c).alias(f"{c}_{name}") for c in counts])
    if chosen in both:
        before = RunTables(warehouse.spark, "correction").store(side(of_month(), "before"), "before")
        # Without its role counts, which are written last, the month is out of date for any run that follows a stopped one.
        warehouse.replace_months(warehouse.read("role_stats").limit(0), "role_stats", [chosen])
        warehouse.replace_months(stamped.where(F.col("month") == chosen), "roster")
        _refresh_people(warehouse, lexicon, overrides, sorted({chosen} | _outdated_months(warehouse, lexicon, overrides)))
        rebuild_role_tables(warehouse)
    else:
        before = side(warehouse.read("area_stats").limit(0), "before")
        of_month = lambda: warehouse.read("area_stats").limit(0)
    joined = before.join(side(of_month(), "after"), ["month", "area"], "full").fillna(0)
    return joined.select("month", "area", *[f"{c}_{name}" for c in counts for name in ("before", "after")])


def table_row_counts(warehouse: Warehouse, names=REFRESHED_TABLES) -> DataFrame:
    """``table_name, n_rows`` for the stored tables."""
    parts = [warehouse.read(n).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(n).alias("table_name"), "n_rows") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def monthly_refresh(
    warehouse: Warehouse, exports: DataFrame, lexicon: DataFrame, overrides: DataFrame, incremental: bool = False
) -> DataFrame:
    """Ingest new exports, then rebuild the derived tables from the whole history.

    The derived tables are rebuilt even when no month was new, so a run that
    failed half-way heals on the next one. With ``incremental`` only the
    months the derived tables lack are recomputed (see
    :func:`refresh_pending_months`); use the full rebuild after changing the
    lexicon or the override lists, which affect every month.
    """
    ingest_exports(warehouse, exports)
    if incremental:
        refresh_pending_months(warehouse, lexicon, overrides)
    else:
        rebuild_derived(warehouse, lexicon, overrides)
    return table_row_counts(warehouse)


def refresh_single_month(
    warehouse: Warehouse, lexicon: DataFrame, overrides: DataFrame, month: dt.date | None = None
) -> DataFrame:
    """Recompute people and area counts of one month and replace only that month.

    ``month`` defaults to the newest month of the roster. Returns the new
    area count rows of the month.
    """
    roster = warehouse.read("roster")
    chosen = month or roster.agg(F.max("month")).first()[0]
    inputs = RosterInputs(roster.where(F.col("month") == chosen), lexicon, overrides)
    people = build_people(inputs, gathered=True)
    warehouse.replace_months(people, "people", [chosen], gathered=True)
    stored_people = warehouse.read("people").where(F.col("month") == chosen)
    warehouse.replace_months(area_stats_of(stored_people), "area_stats", [chosen])
    return warehouse.read("area_stats").where(F.col("month") == chosen)


def months_to_load(spark: SparkSession, folder: str) -> DataFrame:
    """Export months in ``folder`` and whether the roster there already holds them."""
    from rosterlens.operators.ingest import months_to_load as plan
    from rosterlens.sources.tables import read_table

    return plan(read_table(spark, folder, "roster_export"), read_table(spark, folder, "roster"))


def reexport_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that a re-export would add to or remove from a month already stored.

    Compares the distinct export rows of each month held on both sides with
    its distinct roster rows, on every column, nulls equal to nulls. A changed
    value shows as one removed and one added row.
    """
    from rosterlens.sources.tables import read_table

    stored = read_table(spark, folder, "roster")
    exported = stamp_exports(read_table(spark, folder, "roster_export"))
    again = broadcast_if_small(stored_months(exported).join(stored_months(stored), "month", "left_semi"), MONTH_LIST_LIMIT)
    sides = stored.withColumn("_new", F.lit(False)).unionByName(exported.withColumn("_new", F.lit(True)))
    rows = sides.join(again, "month", "left_semi").groupBy(schemas.ROSTER.fieldNames())
    once = rows.agg(F.min("_new").alias("_all_new"), F.max("_new").alias("_any_new")).where("_all_new = _any_new")
    status = F.when(F.col("_any_new"), F.lit("added")).otherwise(F.lit("removed"))
    return once.select("month", status.alias("status"), *schemas.ROSTER_EXPORT_COLUMNS)
