"""People over time, re-exports and name spelling: rows worked out by hand, and reference SQL over generated tables."""

import datetime as dt
import os

import pytest

from rosterlens.plans import movement, movement_sql, names, refresh, roster
from tests.helpers import d, rows_of, write_tables
from tests.oracle import assert_same_rows

JAN, FEB, APR, MAY = (d(f"2024-{m:02}-01") for m in (1, 2, 4, 5))


def member(person, month, area="North", team="T1", name="Kari", start="2020-01-01", end=None):
    email = person and f"{person}@example.org".lower()
    return (None, area, None, team, person, name, None, "INTERNAL", "Utvikler", None, email, start, end, month)


#: Made-up memberships; March was never stored, and in April nobody is active.
ROSTER = [
    member("A", JAN), member("A", FEB), member("A", FEB), member("A", APR, end="2024-02-15"), member("A", MAY),
    member("B", FEB, name=" kari"), member("B", MAY, area="South", name="KARI"), member("B", MAY, area="North", team="T2", name="KARI"),
    member("C", JAN, area=None), member("C", FEB, area="North", name="Andre"), member(None, FEB),
    member("D", JAN, name="José-Luis"), member("D", FEB, area="South", name="José-Luis"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    export = lambda when, row: (when, *row[:13])
    late, new = dt.datetime(2024, 2, 29, 23, 30), dt.datetime(2024, 6, 1)
    return write_tables(spark, str(tmp_path_factory.mktemp("tables")), {
        "roster": ROSTER,
        "roster_export": [export(late, r) for r in ROSTER if r[13] == FEB and r[4] in ("A", "B")] + [export(late, member("B", FEB, team="T9"))] * 2 + [export(new, member("Z", FEB))],
        "name_lexicon": [("Kari", "female"), ("José", "mostly_male"), ("André", "male")],
        "name_overrides": [],
    })


def test_stays_in_a_team(spark, folder):
    got = rows_of(movement.membership_spells(spark, folder), "person_id", "team", "first_month", "last_month", "n_months", "ongoing")
    assert got == [
        ("A", "T1", JAN, FEB, 2, False), ("A", "T1", MAY, MAY, 1, True),
        ("B", "T1", FEB, FEB, 1, False), ("B", "T1", MAY, MAY, 1, True), ("B", "T2", MAY, MAY, 1, True),
        ("C", "T1", JAN, FEB, 2, False), ("D", "T1", JAN, FEB, 2, False),
    ]


def test_joiners_and_leavers_around_a_month_without_anybody(spark, folder):
    got = rows_of(roster.joiners_leavers(spark, folder), "month", "area", "label", "joined", "left")
    assert got == [
        (FEB, "North", "unknown", 1, 0),
        (APR, "North", "female", 0, 1), (APR, "North", "unknown", 0, 2), (APR, "South", "unknown", 0, 1),
        (MAY, "North", "female", 1, 0), (MAY, "South", "unknown", 1, 0),
    ]


def test_retention_and_moves(spark, folder):
    got = rows_of(movement.cohort_retention(spark, folder), "cohort", "label", "months_since", "n_joined", "n_present", "retained_pct")
    assert got == [(FEB, "unknown", 0, 1, 1, 100.0), (FEB, "unknown", 3, 1, 1, 100.0)]
    got = rows_of(movement.area_moves(spark, folder), "month", "from_area", "to_area", "label", "n_moved")
    assert got == [(FEB, "North", "South", "unknown", 1)]


def test_changes_of_a_reexported_month(spark, folder):
    got = rows_of(refresh.reexport_changes(spark, folder), "month", "status", "person_id", "team")
    assert got == [(FEB, "added", "B", "T9"), (FEB, "removed", None, "T1"), (FEB, "removed", "C", "T1"), (FEB, "removed", "D", "T1")]


def test_names_that_miss_the_lexicon_by_spelling(spark, folder):
    got = rows_of(names.name_spelling_fixes(spark, folder), "written", "lexicon_name", "label", "n")
    assert got == [("José", "José", "unknown", 2), ("KARI", "Kari", "female", 1), ("kari", "Kari", "female", 1)]


CASES = {
    "membership_spells": (movement.membership_spells, movement_sql.MEMBERSHIP_SPELLS_SQL),
    "cohort_retention": (movement.cohort_retention, movement_sql.COHORT_RETENTION_SQL),
    "area_moves": (movement.area_moves, movement_sql.AREA_MOVES_SQL),
    "reexport_changes": (refresh.reexport_changes, movement_sql.REEXPORT_CHANGES_SQL),
    "name_spelling_fixes": (names.name_spelling_fixes, movement_sql.NAME_SPELLING_FIXES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, name):
    query, sql = CASES[name]
    for tables in ("sf0.001", "odd"):
        folder = os.path.join(data_root, tables)
        assert_same_rows(query(spark, folder), folder, sql)
