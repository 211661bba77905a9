"""Roster cleaning: validity dates, the active filter and one row per person.

A roster snapshot lists team memberships, including some that have not yet
started or have already ended. ``people`` keeps, per month, the memberships
active on the snapshot date and then one row per e-mail address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.functions.dates import OPEN_END, parse_iso_date

#: Tie-break columns after the greatest area, ascending with nulls last.
DEDUP_TIE_BREAK = ("team", "person_id", "roles", "given_names", "member_type")


def with_validity(roster: DataFrame) -> DataFrame:
    """Add ``start`` and ``end`` dates parsed from the text columns."""
    return roster.withColumn("start", parse_iso_date(F.col("start_date"))).withColumn(
        "end", parse_iso_date(F.col("end_date"))
    )


def active_at_snapshot(roster: DataFrame, snapshot: str = "month") -> DataFrame:
    """Keep memberships whose interval strictly contains the snapshot date.

    A membership starting or ending on the snapshot date is not active; a
    missing start excludes the row and a missing end counts as open.
    """
    df = roster if "start" in roster.columns else with_validity(roster)
    at = F.col(snapshot)
    return df.where(
        F.col("start").isNotNull()
        & (at > F.col("start"))
        & (at < F.coalesce(F.col("end"), F.lit(OPEN_END)))
    )


def keep_first_per_email(active: DataFrame, keys: tuple[str, ...] = ("month", "email")) -> DataFrame:
    """One row per (month, e-mail): the greatest area wins, a null area loses.

    Remaining ties are broken by team, person id, roles, given names and
    member type, ascending with nulls last, so the result does not depend on
    row order. All null e-mails of a month form one group.

    The filter on ``row_number() == 1`` lets Spark plan a partial group limit
    before the shuffle, so a hot key reaches the final window as at most one
    row per map task.
    """
    order = [F.col("area").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in DEDUP_TIE_BREAK]
    w = Window.partitionBy(*keys).orderBy(*order)
    return active.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def active_by_month(roster: DataFrame) -> DataFrame:
    """The active memberships in ranges of month and e-mail, so that few tasks hold rows of one month.

    :func:`keep_first_per_email` and a write by month then need no exchange of
    their own. Rows without an e-mail are one group a month, however many they
    are, so only the one that the deduplication keeps is sent.
    """
    missing = F.col("email").isNull()
    nameless = keep_first_per_email(active_at_snapshot(roster.where(missing)))
    return active_at_snapshot(roster.where(~missing)).unionByName(nameless).repartitionByRange("month", "email")
