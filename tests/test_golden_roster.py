"""Hand-checked roster cases: active filter, deduplication, labels, roles, teams.

All names and rows are made up for the test.
"""

import pytest

from rosterlens.plans import roster, teams
from tests.helpers import d, rows_of, write_tables

COLS = ["month", "person_id", "email", "area", "team", "given_names", "roles", "start_date", "end_date"]
ROWS = [
    ("2024-02-01", "P1", "p1", "A", "T1", "Ada Marie", "Utvikler", "2020-01-01", None),
    ("2024-03-01", "P1", "p1", "A", "T1", "Ada Marie", "Utvikler, Tech lead", "2020-01-01", None),
    ("2024-03-01", "P1", "p1", "B", "T2", "Ada Marie", "Utvikler", "2020-01-01", None),
    ("2024-03-01", "P2", "p2", "A", "T1", "Cato-Finn", "Utvikler", "2020-01-01", None),
    ("2024-03-01", "P3", "p3", "A", "T1", "Dina", "Utviklerstøtte", "2020-01-01", "2030-01-01"),
    ("2024-03-01", "P4", "p4", "A", "T1", "Eli", "Designer (UX)", "2020-01-01", None),
    ("2024-03-01", "P5", "p5", "B", "T2", "Gry", "Utvikler, Tech lead", "2020-01-01", None),
    ("2024-03-01", "P6", "p6", None, "T3", "Ada", "Utvikler", "2020-01-01", None),
    ("2024-03-01", "P7", "p7", "B", "T2", "Ada", "Utvikler", "2024-03-01", None),
    ("2024-03-01", "P8", "p8", "B", "T2", "Cato", "Utvikler", "2020-01-01", "2024-03-01"),
    ("2024-03-01", "P9", "p9", "B", "T2", "Cato", "Utvikler", None, None),
    ("2024-03-01", "P10", None, "B", "T2", "ada", None, "2020-01-01", None),
    ("2024-03-01", "P11", None, "A", "T1", "Cato", "Utvikler", "2020-01-01", None),
]


def _roster_row(r):
    v = dict(zip(COLS, r))
    return (None, v["area"], None, v["team"], v["person_id"], v["given_names"], None, None, v["roles"], None,
            v["email"], v["start_date"], v["end_date"], d(v["month"]))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")), {
        "roster": [_roster_row(r) for r in ROWS],
        "name_lexicon": [("Ada", "female"), ("Bo", "andy"), ("Cato", "male"), ("Dina", "mostly_female"), ("Eli", "male")],
        "name_overrides": [("Eli", "female"), ("Gry ", "female"), ("\tGry", "male")],
    })


def test_people_exact(spark, folder):
    got = {(r.month, r.person_id): (r.area, r.first_name, r.label) for r in roster.clean_roster(spark, folder).collect()}
    assert got == {
        (d("2024-02-01"), "P1"): ("A", "Ada", "female"),
        (d("2024-03-01"), "P1"): ("B", "Ada", "female"),
        (d("2024-03-01"), "P2"): ("A", "Cato", "male"),
        (d("2024-03-01"), "P3"): ("A", "Dina", "unknown"),
        (d("2024-03-01"), "P4"): ("A", "Eli", "female"),
        (d("2024-03-01"), "P5"): ("B", "Gry", "male"),
        (d("2024-03-01"), "P6"): (None, "Ada", "female"),
        (d("2024-03-01"), "P10"): ("B", "ada", "unknown"),
    }


def test_area_stats(spark, folder):
    got = rows_of(roster.area_stats(spark, folder), "month", "area", "n_total", "n_female", "n_unknown")
    assert got == [(d("2024-02-01"), "A", 1, 1, 0), (d("2024-03-01"), "A", 3, 1, 1), (d("2024-03-01"), "B", 3, 1, 1)]


def test_area_role_stats_regex(spark, folder):
    got = rows_of(roster.area_role_stats(spark, folder), "month", "area", "role", "n_total", "n_female", "n_unknown")
    assert got == sorted([
        (d("2024-02-01"), "A", "Utvikler", 1, 1, 0),
        (d("2024-03-01"), "A", "Utvikler", 2, 0, 1),
        (d("2024-03-01"), "A", "Utviklerstøtte", 1, 0, 1),
        (d("2024-03-01"), "B", "Utvikler", 2, 1, 0),
        (d("2024-03-01"), "B", "Tech lead", 1, 0, 0),
    ])


def test_role_stats_regex_and_token(spark, folder):
    march = d("2024-03-01")
    regex = {r.role: (r.n_total, r.n_female, r.n_unknown) for r in roster.role_stats(spark, folder).collect() if r.month == march}
    assert regex == {"Utvikler": (4, 1, 1), "Utviklerstøtte": (1, 0, 1), "Tech lead": (1, 0, 0)}
    token = {r.role: (r.n_total, r.n_female, r.n_unknown) for r in roster.role_stats_token(spark, folder).collect() if r.month == march}
    assert token == {"Utvikler": (3, 1, 0), "Utviklerstøtte": (1, 0, 1), "Tech lead": (1, 0, 0), "Designer (UX)": (1, 1, 0)}
    substring = {r.role: r.n_total for r in roster.role_stats_substring(spark, folder).collect() if r.month == march}
    assert substring == {"Utvikler": 4, "Utviklerstøtte": 1, "Tech lead": 1, "Designer (UX)": 1}


def test_team_queries(spark, folder):
    members = teams.team_members(spark, folder).collect()
    assert len(members) == 10
    assert sum(1 for r in members if r.label is None) == 3
    cross = rows_of(teams.team_crosstab(spark, folder), "team", "female", "male", "unknown")
    assert cross == [("T1", 2, 1, 0), ("T2", 1, 1, 1), ("T3", 1, 0, 0)]
    assert rows_of(teams.women_per_team(spark, folder), "n_female", "n_teams") == [(1, 2), (2, 1)]
    assert rows_of(teams.women_per_team_by_role(spark, folder), "n_female", "n_teams") == [(0, 1), (1, 2)]
    long = rows_of(teams.team_label_counts(spark, folder), "team", "label", "n")
    assert sum(n for _, _, n in long) == 7


def test_latest_area_shares_hides_small_groups(spark, folder):
    assert roster.latest_area_shares(spark, folder).count() == 0
    got = rows_of(roster.latest_area_shares(spark, folder, minimum=3), "area", "n_total", "female_pct", "unknown_pct", "position")
    assert got == [("A", 3, 33.0, 33.0, 1), ("B", 3, 33.0, 33.0, 2)]


def test_sources_and_conflicts(spark, folder):
    sources = {r.first_name: (r.label, r.source) for r in roster.name_labels(spark, folder).collect()}
    assert sources["Eli"] == ("female", "female_list")
    assert sources["Gry"] == ("male", "male_list")
    assert sources["Dina"] == ("unknown", "lexicon")
    assert sources["ada"] == ("unknown", "none")
    conflicts = {r.name: (r.on_female, r.on_male, r.lexicon_label, r.effective) for r in roster.override_conflicts(spark, folder).collect()}
    assert conflicts == {"Eli": (True, False, "male", "female"), "Gry": (True, True, None, "male")}


def test_role_share_trend_parameters(spark, folder):
    got = rows_of(roster.role_share_trend(spark, folder, roles=["Tech lead", "Utvikler"], minimum=1),
                  "month", "role", "n_total", "female_pct", "role_order")
    assert got == [
        (d("2024-02-01"), "Utvikler", 1, 100.0, 2),
        (d("2024-03-01"), "Tech lead", 1, 0.0, 1),
        (d("2024-03-01"), "Utvikler", 4, 25.0, 2),
    ]
    assert roster.role_share_trend(spark, folder).count() == 0


def test_monthly_totals_and_member_types(spark, folder):
    totals = rows_of(roster.monthly_totals(spark, folder), "month", "n_total", "n_female", "n_unknown", "female_pct")
    assert totals == [(d("2024-02-01"), 1, 1, 0, 100.0), (d("2024-03-01"), 7, 3, 2, 42.9)]
    assert roster.member_type_stats(spark, folder).count() == 0
