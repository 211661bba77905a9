"""Roster reports on a few made-up rows, with results worked out by hand."""

import pytest
from pyspark.sql import functions as F

from rosterlens.operators.composition import group_subtotal
from rosterlens.operators.ranking import sort_rows
from rosterlens.plans import quality, roster
from tests.helpers import d, rows_of, write_tables

JAN, FEB = d("2024-01-01"), d("2024-02-01")


def member(person, month, name, area="North", email="", roles="Utvikler", start="2020-1-1", end=None):
    return (None, area, None, "T1", person, name, None, "INTERNAL", roles, None, f"{person}@example.org" if email == "" else email, start, end, month)


ROWS = [
    member("A", JAN, "Kari"), member("A", JAN, "Kari"), member("A", FEB, "Kari", email="a2@example.org"), member("A", FEB, "Kari"),
    member("B", JAN, "Ola"), member("B", FEB, "Ola", area=None), member("C", JAN, "Qxz", roles="Tech lead, Utvikler"), member("C", FEB, "Qxz"),
    member("D", FEB, "Sam", end="2019-12-31"), member(None, FEB, "Sam", email=None, start="soon"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("tables")), {
        "roster": ROWS, "name_lexicon": [("Kari", "female"), ("Sam", "andy")], "name_overrides": [(" Ola\t", "male")],
    })


def test_quality_reports(spark, folder):
    failing = rows_of(quality.roster_validation(spark, folder), "month", "person_id", "reasons")
    assert failing == [(FEB, None, ["null_person_id", "null_email", "bad_start"]), (FEB, "B", ["null_area"]), (FEB, "D", ["end_before_start"])]
    assert rows_of(quality.duplicate_roster_rows(spark, folder), "month", "person_id", "n_copies") == [(JAN, "A", 2)]
    several = quality.person_multi_email(spark, folder).collect()
    assert [(r["month"], r["person_id"]) for r in several] == [(FEB, "A")]


def test_shares_by_area(spark, folder):
    # January: Kari, Ola and Qxz in North; February: Kari twice, by two addresses, and Qxz
    got = rows_of(roster.area_share_summary(spark, folder), "month", "area", "n_total", "n_female", "n_unknown", "female_pct", "unknown_pct")
    assert got == [(JAN, "North", 3, 1, 1, 33.3, 33.3), (FEB, "North", 3, 2, 1, 66.7, 33.3)]
    changes = rows_of(roster.area_share_change(spark, folder), "month", "prev_month", "prev_female_pct")
    assert changes == [(JAN, None, None), (FEB, JAN, 33.3)]
    mix = rows_of(roster.label_mix_by_area(spark, folder), "month", "label", "n")
    assert mix == [(JAN, "female", 1), (JAN, "male", 1), (JAN, "unknown", 1), (FEB, "female", 2), (FEB, "unknown", 1)]


def test_names_and_roles(spark, folder):
    coverage = rows_of(roster.lexicon_coverage(spark, folder), "month", "source", "n", "n_unknown", "pct")
    assert coverage[:3] == [(JAN, "lexicon", 1, 0, pytest.approx(100 / 3)), (JAN, "male_list", 1, 0, pytest.approx(100 / 3)), (JAN, "none", 1, 1, pytest.approx(100 / 3))]
    assert coverage[3:] == [(FEB, "lexicon", 2, 0, 50.0), (FEB, "male_list", 1, 0, 25.0), (FEB, "none", 1, 1, 25.0)]
    assert rows_of(roster.unknown_first_names(spark, folder), "first_name", "n", "n_months") == [("Qxz", 2, 2)]
    assert rows_of(roster.role_vocabulary(spark, folder), "role", "n_rows") == [("Tech lead", 1), ("Utvikler", 7)]
    matches = rows_of(roster.person_role_matches(spark, folder).where(F.col("month") == JAN), "person_id", "role")
    assert matches == [("A", "Utvikler"), ("B", "Utvikler"), ("C", "Tech lead"), ("C", "Utvikler")]


def test_subtotals_and_sorting(spark):
    df = spark.createDataFrame([("a", "x", 1), ("a", "y", 2), ("b", "y", 5), (None, "x", 7)], "k string, c string, n long")
    assert rows_of(group_subtotal(df, "n", ["k"], F.col("c") == "x"), "k", "n", "subtotal") == [(None, 7, 7), ("a", 1, 1), ("a", 2, 1), ("b", 5, None)]
    order = lambda **how: [r.k for r in sort_rows(df, ["k", "n"], **how).collect()]
    assert order() == ["a", "a", "b", None] and order(nulls_first=True) == [None, "a", "a", "b"]
    assert order(descending=True) == ["b", "a", "a", None]
