"""Documents, postings and roles that break the usual shape."""

import json

from pyspark.sql import functions as F

from rosterlens.operators.recruitment import best_applicant_row, merge_hires
from rosterlens.operators.roles import match_role_strings
from rosterlens.plans import recruitment
from rosterlens.plans.inputs import run_warehouse
from rosterlens.schemas import APPLICANTS, HIRES
from rosterlens.sources.jsonstat import flatten_cells, validate_documents
from tests.helpers import write_tables


def dataset(index, size=2, value=(1, None)):
    return json.dumps({"id": ["Tid"], "size": [size], "dimension": {"Tid": {"category": {"index": index}}}, "value": list(value)})


def test_validation_gives_one_row_for_any_document(spark):
    bodies = {
        "array": dataset(["a", "b"]),
        "object": dataset({"b": 1, "a": 0}),
        "empty index": dataset([]),
        "repeated code": dataset(["a", "a"]),
        "repeated position": dataset({"a": 0, "b": 0}),
        "gap": dataset({"a": 0, "b": 2}),
        "text cell": dataset(["a", "b"], value=(1, "x")),
        "large size": dataset(["a", "b"], size=2**62),
        "no JSON": "{",
        "null": None,
    }
    docs = spark.createDataFrame(list(bodies.items()), "doc_id string, body string")
    checked = validate_documents(docs)
    got = {r.doc_id: (r.ok, r.n_values, r.n_null) for r in checked.collect()}
    assert got.keys() == bodies.keys()
    assert {k for k, v in got.items() if v[0]} == {"array", "object", "text cell"}
    assert got["array"] == (True, 2, 1) and got["text cell"] == (True, 2, 0)
    cells = flatten_cells(checked.where("ok")).select("doc_id", "quarter", "value").collect()
    assert {tuple(r) for r in cells} == {(k, *cell) for k in ("array", "object", "text cell") for cell in (("a", 1.0), ("b", None))}


def test_hires_without_a_posting_meet_the_posting_without_an_id(spark):
    applicants = [(1, "1.2.2021", 5, 2), (None, "2.2.2021", 4, 1), (2, None, 3, 1)]
    hires = [(1, None, 1, 1), (3, None, 1, 0)] + [(None, "5.5.2021", 2, 1)] * 4

    def merged(a, h):
        out = merge_hires(best_applicant_row(spark.createDataFrame(a, APPLICANTS)), spark.createDataFrame(h, HIRES))
        return sorted(((r.posting_id, r.n_total_applicants, r.n_total_hired) for r in out.collect()), key=str)

    assert merged(applicants, hires) == [(1, 5, 1), (2, 3, None)] + [(None, 4, 2)] * 4
    assert merged(applicants, hires[:2]) == [(1, 5, 1), (2, 3, None), (None, 4, None)]
    assert merged(applicants[:1], hires) == [(1, 5, 1)]


def test_rows_that_pass_keep_their_own_columns(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "in"), {
        "applicants": [(1, "1.2.2021", 5, 2), (2, "31.2.2021", 5, 6)],
        "hires": [(1, " 1.3.2021", 1, 1), (1, None, 1, 0), (9, None, None, 0)],
    })
    warehouse = run_warehouse(spark, None, "validation")
    failed = recruitment.applicant_validation(spark, folder, warehouse).collect()
    assert {(r.source, r.posting_id, tuple(r.reasons)) for r in failed} == {
        ("applicants", 2, ("female_over_total", "bad_date")),
        ("hires", 1, ("bad_date",)),
        ("hires", 9, ("null_total", "orphan_hire")),
    }
    assert [tuple(r) for r in spark.read.parquet(warehouse.path("applicants_passed")).collect()] == [(1, "1.2.2021", 5, 2)]
    hires = spark.read.parquet(warehouse.path("hires_passed"))
    assert hires.columns == HIRES.fieldNames() and [tuple(r) for r in hires.collect()] == [(1, None, 1, 0)]


def test_roles_match_as_patterns_or_text(spark):
    strings = spark.createDataFrame([("Designer (UX), C++",), ("Designer UX",), (None,)], "roles string")
    vocabulary = spark.createDataFrame([("Designer (UX)",), ("Designer",), ("D.s",), ("",)], "role string")
    got = {mode: {tuple(r) for r in match_role_strings(strings, vocabulary, mode).collect()} for mode in ("regex", "substring")}
    both = {(s, r) for s in ("Designer (UX), C++", "Designer UX") for r in ("Designer", "")}
    assert got["regex"] == both | {(s, "D.s") for s, _ in both} | {("Designer UX", "Designer (UX)")}
    assert got["substring"] == both | {("Designer (UX), C++", "Designer (UX)")}
    assert match_role_strings(strings, vocabulary).where(F.col("roles").isNull()).isEmpty()
