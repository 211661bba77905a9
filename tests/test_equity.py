"""Equal chances, small groups and corrected months: rows worked out by hand."""

import pytest

from rosterlens.plans import equity, refresh
from rosterlens.warehouse import Warehouse
from tests.helpers import d, rows_of, write_tables
from tests.test_stored_history import exports, stored_schema

JAN, FEB, MAR, APR, JUN = (d(f"2024-{m:02}-01") for m in (1, 2, 3, 4, 6))


def member(person, month, roles="Utvikler", area="North", name="Kari"):
    return (None, area, None, "T1", person, name, None, "INTERNAL", roles, None, f"{person}@example.org", "2020-01-01", None, month)


#: Made-up careers: A leads after 2 months, B leaves after 1, C leads after 4, D started in the oldest month, E leads from the start.
CAREERS = [
    member("D", JAN), member("D", FEB, "Tech lead"),
    member("A", FEB), member("A", MAR), member("A", APR, "Arkitekt, Tech lead"), member("B", FEB), member("B", MAR),
    member("C", FEB), member("C", JUN, "Tech lead, Utvikler"), member("E", FEB, "Utvikler, Tech lead"), member("O", MAR, name="Ola"), member("O", JUN, name="Ola"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("tables")), {
        "roster": CAREERS,
        "name_lexicon": [("Kari", "female"), ("Ola", "male")], "name_overrides": [],
        "self_reported_gender": [("A", JAN, "female"), ("B", JAN, "nonbinary"), ("C", JAN, "female"), (None, JAN, "male")],
        "applicants": [(1, "1.2.2023", 10, 4), (2, None, 6, 2), (3, "1.2.2023", 5, 5), (4, "bad", 5, 1), (5, "1.2.2023", None, 1), (6, "1.1.2023", 3, 1)],
        "hires": [(1, "1.3.2023", 1, 1), (1, "1.3.2023", 1, 0), (2, "1.3.2022", 1, 0), (2, "1.5.2023", 1, 1), (3, None, 1, 0), (4, None, 1, 1), (5, None, 1, 1)],
        "admissions": [(2023, 1, 4), (2023, 1, 4), (2023, 2, 4), (2022, 3, None)],
        "stat_documents": [],
    })


def test_promotions(spark, folder):
    got = rows_of(equity.developer_to_lead(spark, folder), "label", "months", "at_risk", "n_promoted", "promoted_pct")
    assert got == [("female", 2, 2, 1, 50.0), ("female", 4, 1, 1, 100.0)]


def test_hiring_odds(spark, folder):
    # posting 1: a 1, b 3, c 1, d 5, n 10; posting 2: a 1, b 1, c 1, d 3, n 6
    (year, postings, women, men, odds), = rows_of(equity.hiring_odds(spark, folder), "year", "n_postings", "n_women_hired", "n_men_hired", "odds_ratio")
    assert (year, postings, women, men) == (2023, 2, 2, 2) and odds == pytest.approx((5 / 10 + 3 / 6) / (3 / 10 + 1 / 6))


def test_answers_count_before_labels(spark, folder):
    got = {r.month: r for r in equity.answer_adjusted_shares(spark, folder).collect()}
    # answers of people labelled female, by month: February 2 of 3, March 1 of 2, April 1 of 1, June 1 of 1
    rate = 5 / 7
    assert (got[FEB].n_total, got[FEB].n_answered) == (5, 3)
    assert got[FEB].est_female == pytest.approx(2 + 2 * rate) and got[FEB].est_female_pct == pytest.approx(20 * (2 + 2 * rate))
    # nobody labelled male has answered
    assert got[MAR].est_female is None and got[APR].est_female == 1.0


def test_yearly_shares(spark, folder):
    got = rows_of(equity.yearly_share_comparison(spark, folder), "series", "year", "n_female", "n_total", "female_pct")
    assert ("admissions", 2023, 3.0, 8.0, 37.5) in got and ("staff", 2024, 1.0, 2.0, 50.0) in got
    assert not [r for r in got if r[0] == "workforce" or r[:2] == ("admissions", 2022)]


def test_small_areas_take_others_with_them(spark, tmp_path):
    sizes = {JAN: {"a": 3, "b": 12, "c": 15}, FEB: {"a": 4, "b": 5, "c": 11, "d": 12}, MAR: {"a": 10, "b": 11}}
    rows = [member(f"{area}{i}", month, area=area) for month, areas in sizes.items() for area, n in areas.items() for i in range(n)]
    folder = write_tables(spark, str(tmp_path), {"roster": rows, "name_lexicon": [], "name_overrides": []})
    got = rows_of(equity.publishable_area_stats(spark, folder), "month", "area", "hidden", "n_total", "month_total")
    assert got == [
        (JAN, "a", True, None, 30), (JAN, "b", True, None, 30), (JAN, "c", False, 15, 30),
        (FEB, "a", True, None, 32), (FEB, "b", True, None, 32), (FEB, "c", True, None, 32), (FEB, "d", False, 12, 32),
        (MAR, "a", False, 10, 21), (MAR, "b", False, 11, 21),
    ]


def test_a_corrected_month(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "stored"))
    warehouse.replace(spark.createDataFrame([member("A", JAN), member("B", JAN), member("A", FEB)], stored_schema("roster")), "roster")
    lookups = spark.createDataFrame([("Kari", "female")], "first_name string, label string"), spark.createDataFrame([], "name string, label string")
    refresh.rebuild_derived(warehouse, *lookups)
    again = exports(spark, [member("A", JAN, area="South"), member("C", JAN), member("X", MAR)])
    run = lambda **month: rows_of(refresh.correct_month(warehouse, again, *lookups, **month), "month", "area", "n_total_before", "n_total_after", "n_female_before", "n_female_after")
    assert run() == [(JAN, "North", 2, 1, 2, 1), (JAN, "South", 0, 1, 0, 1)]
    assert run(month=MAR) == []
    assert rows_of(warehouse.read("roster"), "person_id", "month") == [("A", JAN), ("A", FEB), ("C", JAN)]


def test_a_corrected_month_leaves_the_people_of_other_months(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "stored"))
    rows = [member("A", JAN, roles="Cook"), member("B", JAN, roles="Cook, Baker"), member("A", FEB, roles="Baker")]
    warehouse.replace(spark.createDataFrame(rows, stored_schema("roster")), "roster")
    names = lambda label: (spark.createDataFrame([("Kari", label)], "first_name string, label string"), spark.createDataFrame([], "name string, label string"))
    refresh.rebuild_derived(warehouse, *names("female"))
    files = lambda month: {f for f in warehouse.read("people").inputFiles() if f"month={month}" in f}
    derived = lambda: {t: sorted(map(str, warehouse.read(t).collect())) for t in refresh.REFRESHED_TABLES[1:]}

    def check(label, stays):
        before = files(JAN)
        refresh.correct_month(warehouse, exports(spark, [member("A", FEB, roles="Smith")]), *names(label)).collect()
        assert (files(JAN) == before) == stays
        got = derived()
        refresh.rebuild_derived(warehouse, *names(label))
        assert got == derived()

    check("female", stays=True)
    check("male", stays=False)


def test_a_month_whose_correction_stopped_is_completed_by_the_next(spark, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, str(tmp_path / "stored"))
    warehouse.replace(spark.createDataFrame([member("A", JAN), member("A", FEB)], stored_schema("roster")), "roster")
    lookups = spark.createDataFrame([("Kari", "female")], "first_name string, label string"), spark.createDataFrame([], "name string, label string")
    refresh.rebuild_derived(warehouse, *lookups)
    again = exports(spark, [member("B", JAN), member("C", FEB)])
    with monkeypatch.context() as stopped:
        stopped.setattr(refresh, "build_people", lambda *args, **kwargs: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.correct_month(warehouse, again, *lookups, month=JAN)
    refresh.correct_month(warehouse, again, *lookups, month=FEB)
    assert rows_of(warehouse.read("people"), "person_id", "month") == [("B", JAN), ("C", FEB)]
