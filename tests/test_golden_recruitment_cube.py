"""Hand-checked recruitment and statistics-cube cases (made-up rows)."""

import json

import pytest

from rosterlens.plans import recruitment, statistics
from rosterlens.sources.jsonstat import flatten_cells, validate_documents
from tests.helpers import rows_of, write_tables

CUBE = {
    "version": "2.0", "class": "dataset",
    "id": ["Alder", "Kjonn", "Tid"], "size": [1, 3, 3],
    "dimension": {
        "Alder": {"label": "alder", "category": {"index": {"999D": 0}, "label": {"999D": "Alle aldre"}}},
        "Kjonn": {"label": "kjønn", "category": {"index": {"0": 0, "1": 1, "2": 2},
                  "label": {"0": "Begge kjønn", "1": "Menn", "2": "Kvinner"}}},
        "Tid": {"label": "kvartal", "category": {"index": {"2023K1": 0, "2023K2": 1, "2024K1": 2},
                "label": {"2023K1": "2023K1", "2023K2": "2023K2", "2024K1": "2024K1"}}},
    },
    "value": [800, 820, 900, 615, 620, 900, 185, 200, None],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    import datetime as dt

    return write_tables(spark, str(tmp_path_factory.mktemp("golden_recruitment")), {
        "applicants": [(1, "15.03.2020", 10, 2), (1, "15.03.2020", 40, 8), (2, None, 20, 5), (3, "01.06.2022", 30, 3), (4, None, 5, 1)],
        "hires": [(1, "15.03.2020", 2, 1), (2, "1.11.2020", 1, 0), (2, "1.11.2020", 1, 1)],
        "stat_documents": [
            (1, dt.datetime(2025, 1, 1), json.dumps(CUBE, ensure_ascii=False)),
            (2, dt.datetime(2025, 1, 1), "{not json"),
        ],
        "admissions": [(2020, 30, 100), (2021, 1, 3), (2022, 5, 0)],
        "companies": [("Kestrel Rail", 1, 2), (None, 1, 4), ("CO_1", 2, 0), ("CO_2", 1, 3), ("CO_2", 1, 3)],
    })


def test_best_row_and_merge(spark, folder):
    best = rows_of(recruitment.best_applicant_row(spark, folder), "posting_id", "n_total")
    assert best == [(1, 40), (2, 20), (3, 30), (4, 5)]
    merged = recruitment.recruitment_merge(spark, folder).collect()
    assert len(merged) == 5
    assert sorted(r.n_total_hired for r in merged if r.posting_id == 2) == [1, 1]


def test_yearly(spark, folder):
    got = rows_of(
        recruitment.recruitment_yearly(spark, folder),
        "year", "n_total_applicants", "n_female_applicants", "n_total_hired", "n_female_hired",
        "applicant_pct", "hired_pct", "n_male_hired",
    )
    assert got == [
        (2020, 80, 18, 4, 2, 22.5, 50.0, 2),
        (2021, 0, 0, 0, 0, None, None, 0),
        (2022, 30, 3, 0, 0, 10.0, None, 0),
    ]


def test_csv_round_trip_keeps_rows(spark, folder):
    a = sorted(map(tuple, recruitment.recruitment_merge(spark, folder).collect()), key=str)
    b = sorted(map(tuple, recruitment.recruitment_csv_round_trip(spark, folder).collect()), key=str)
    assert a == b


def test_cube_rows_and_shares(spark, folder):
    cells = statistics.stat_cube_rows(spark, folder).collect()
    assert len(cells) == 9
    assert all(c.doc_id == 1 for c in cells)
    shares = rows_of(statistics.occupation_share_by_age(spark, folder), "quarter", "female_pct", "age_order")
    assert shares == [("2023K1", 23.12, 4), ("2024K1", 0.0, 4)]
    checks = {r.doc_id: (r.parses, r.ok) for r in statistics.stat_document_validation(spark, folder).collect()}
    assert checks == {1: (True, True), 2: (False, False)}


def test_comparisons(spark, folder):
    adm = rows_of(statistics.admission_share(spark, folder), "year", "female_pct")
    assert adm == [(2020, 30.0), (2021, 33.3), (2022, None)]
    comp = rows_of(statistics.company_comparison(spark, folder), "company", "female_pct")
    assert sorted(comp, key=str) == sorted([(None, 25.0), ("CO_1", None), ("CO_2", 100 / 3), ("CO_2", 100 / 3)], key=str)


def test_cube_slice_parameters(spark, folder):
    # The made-up cube has no occupation or measure dimension, so their codes are null.
    assert statistics.cube_slice(spark, folder).count() == 0
    women = statistics.cube_slice(spark, folder, occupations="all", measures="all", sexes=["2"]).collect()
    assert sorted((r.quarter, r.value) for r in women) == [("2023K1", 185.0), ("2023K2", 200.0), ("2024K1", None)]
    assert statistics.cube_slice(spark, folder, occupations="all", measures="all", ages=["-39"]).count() == 0


def test_admission_vs_workforce_for_a_chosen_document(spark, folder):
    rows = {r.year: r for r in statistics.admission_vs_workforce(spark, folder, doc_id=1).collect()}
    assert rows[2023].workforce_pct == 23.12 and rows[2023].admission_year is None
    assert rows[2020].admission_pct == 30.0 and rows[2020].workforce_year is None


def test_documents_with_a_mark_for_a_number_and_without_dimensions(spark):
    # made-up documents
    age = '"dimension": {"Alder": {"category": {"index": {"a": 0, "b": 1}, "label": {"a": "Young", "b": "Old"}}}}'
    docs = [(1, f'{{"id": ["Alder"], "size": [2], {age}, "value": [3.5, ":"]}}'), (2, '{"id": [], "size": [], "dimension": {}, "value": [7]}')]
    table = spark.createDataFrame(docs, "doc_id long, body string")
    checked = validate_documents(table)
    assert rows_of(checked, "doc_id", "n_cells", "n_values", "n_null", "ok") == [(1, 2, 2, 0, True), (2, 1, 1, 0, True)]
    assert rows_of(flatten_cells(table), "doc_id", "age", "value") == [(1, "Old", None), (1, "Young", 3.5), (2, None, 7.0)]
