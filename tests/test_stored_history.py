"""Jobs that change the stored history: workbooks, erasure, growing role tables and the published dashboard."""

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from rosterlens.operators import people
from rosterlens.plans import dashboard, erasure, refresh
from rosterlens.warehouse import Warehouse
from tests.helpers import d, rows_of, write_tables

JAN, FEB, MAR = d("2024-01-01"), d("2024-02-01"), d("2024-03-01")
EXPORT = ["affiliation", "area", "cluster", "team", "person_id", "given_names", "surname", "member_type", "roles", "other", "email", "start_date", "end_date"]


def member(person, month, roles="Utvikler", area="North", email=None):
    return (None, area, None, "T1", person, "Kari", None, "INTERNAL", roles, None, email or f"{person}@example.org", "2020-01-01", None, month)


#: Made-up memberships; the row without an id carries the address of A.
ROSTER = [member("A", JAN), member("B", JAN, "Tech lead, Utvikler"), member(None, FEB, email="A@example.org"), member("B", FEB), member(None, FEB, email="x@example.org")]


@pytest.fixture()
def warehouse(spark, tmp_path):
    stored = Warehouse(spark, str(tmp_path / "stored"))
    stored.replace(spark.createDataFrame(ROSTER, stored_schema("roster")), "roster")
    return stored


def stored_schema(name):
    from rosterlens import schemas

    return schemas.STORED_TABLES[name]


@pytest.fixture(scope="module")
def lookups(spark):
    return spark.createDataFrame([("Kari", "female")], "first_name string, label string"), spark.createDataFrame([], "name string, label string")


def workbook(path, rows):
    """Write made-up rows as a workbook with two sheets; the first one counts."""
    main, links = "http://schemas.openxmlformats.org/spreadsheetml/2006/main", "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    cell = lambda r, c, v: f'<c r="{chr(65 + c)}{r}" t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>'
    lines = "".join(f'<row r="{r}">{"".join(cell(r, c, v) for c, v in enumerate(row) if v is not None)}</row>' for r, row in enumerate(rows, 1))
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{links}"><sheets><sheet name="Any" r:id="a"/><sheet name="Other" r:id="b"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="a" Target="worksheets/one.xml"/><Relationship Id="b" Target="worksheets/two.xml"/></Relationships>')
        z.writestr("xl/worksheets/one.xml", f'<worksheet xmlns="{main}"><sheetData>{lines}</sheetData></worksheet>')
        z.writestr("xl/worksheets/two.xml", f'<worksheet xmlns="{main}"><sheetData><row r="1">{cell(1, 0, "note")}</row></sheetData></worksheet>')
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(out.getvalue())


def test_workbooks_bring_new_months_once(spark, warehouse, lookups, tmp_path):
    folder, columns = tmp_path / "exports", EXPORT[::-1]
    row = lambda person, **values: [({"person_id": person, "email": f"{person}@example.org", "area": " North ", "given_names": "Kari", "start_date": "2020-1-1"} | values).get(c) for c in columns]
    workbook(folder / "month=2024-03-01/a.xlsx", [columns, row("C"), row("C"), [None] * 13, row("D", area="")])
    workbook(folder / "month=2024-03-01/b.xlsx", [columns, row("E")])
    workbook(folder / "month=2024-02-01/late.xlsx", [columns, row("F")])
    appended = refresh.workbook_refresh(warehouse, str(folder), *lookups)
    assert rows_of(appended, "person_id", "area", "month") == [("C", " North ", MAR), ("C", " North ", MAR), ("D", None, MAR), ("E", " North ", MAR)]
    assert rows_of(warehouse.read("area_stats").where("month = '2024-03-01'"), "area", "n_total") == [(" North ", 2)]
    assert refresh.ingest_workbooks(warehouse, str(folder)).count() == 0
    workbook(folder / "month=2024-04-01/short.xlsx", [columns[1:], row("G")[1:]])
    with pytest.raises(ValueError, match="short.xlsx lacks end_date"):
        refresh.ingest_workbooks(warehouse, str(folder))
    assert warehouse.read("roster").count() == len(ROSTER) + 4


def test_erased_people_leave_every_table(spark, warehouse, lookups, tmp_path):
    answers = [("A", JAN, "female"), ("B", JAN, "male"), ("A", FEB, None)]
    warehouse.replace(spark.createDataFrame(answers, stored_schema("self_reported_gender")), "self_reported_gender")
    # a stream has kept A's rows of one batch, and B's too in another
    checkpoint = str(tmp_path / "stream")
    spark.createDataFrame([member("A", MAR)], stored_schema("roster")).write.parquet(f"{checkpoint}/exports/batch=0")
    spark.createDataFrame([member("A", MAR), member("B", MAR)], stored_schema("roster")).write.parquet(f"{checkpoint}/exports/batch=1")
    erase = lambda: rows_of(erasure.erase_people(warehouse, ["A"], *lookups, stream_checkpoints=[checkpoint]), "table_name", "month", "n_erased", "n_left")
    assert erase() == [("roster", JAN, 1, 1), ("roster", FEB, 1, 2), ("self_reported_gender", JAN, 1, 1), ("self_reported_gender", FEB, 1, 0)]
    assert rows_of(warehouse.read("roster"), "person_id", "email") == [(None, "x@example.org"), ("B", "B@example.org"), ("B", "B@example.org")]
    assert rows_of(warehouse.read("people"), "month", "person_id") == [(JAN, "B"), (FEB, None), (FEB, "B")]
    assert rows_of(spark.read.parquet(f"{checkpoint}/exports"), "person_id", "batch") == [("B", 1)]
    assert erase() == [("roster", JAN, 0, 1), ("roster", FEB, 0, 2), ("self_reported_gender", JAN, 0, 1)]


def exports(spark, rows):
    moved = [(row[13], *row[:13]) for row in rows]
    return spark.createDataFrame(moved, "exported_at date, " + ", ".join(f"{c} string" for c in EXPORT)).selectExpr("timestamp(exported_at) AS exported_at", *EXPORT)


def test_role_tables_grow_by_new_months_and_new_roles(spark, warehouse, lookups):
    refresh.rebuild_derived(warehouse, *lookups)
    update = lambda: refresh.role_tables_update(warehouse, exports(spark, [member("C", MAR, "lead, Utvikler")]), *lookups)
    # "lead" is new and also matches B's "Tech lead" of January
    assert rows_of(update(), "month", "role", "n_total") == [(JAN, "lead", 1), (MAR, "Utvikler", 1), (MAR, "lead", 1)]
    grown = {name: rows_of(warehouse.read(name), *stored_schema(name).fieldNames()) for name in ("people", "area_role_stats", "role_stats")}
    assert update().count() == 0
    refresh.rebuild_derived(warehouse, *lookups)
    assert grown == {name: rows_of(warehouse.read(name), *stored_schema(name).fieldNames()) for name in grown}


def test_publication_shows_what_changed(spark, warehouse, lookups, tmp_path):
    folder = write_tables(spark, str(tmp_path / "inputs"), {
        "name_lexicon": [("Kari", "female")], "name_overrides": [], "applicants": [(1, "1.2.2023", 4, 1)], "hires": [(1, "1.3.2023", 1, 1)],
        "stat_documents": [], "admissions": [(2020, 1, 4)],
    })
    team = lambda month, area, many: [member(f"{area}{i}", month, area=area) for i in range(many)]
    warehouse.replace(spark.createDataFrame(team(FEB, "North", 10) + team(FEB, "South", 12), stored_schema("roster")), "roster")
    refresh.rebuild_derived(warehouse, *lookups)
    published = dashboard.publish_dashboard(warehouse, folder, "figures_of_test")
    assert rows_of(published, "chart", "x", "series", "value") == [
        ("admissions", "2020", published.where("chart = 'admissions'").first()["series"], 25.0),
        ("areas", "North", "female_pct", 100.0), ("areas", "North", "unknown_pct", 0.0), ("areas", "South", "female_pct", 100.0), ("areas", "South", "unknown_pct", 0.0),
        ("hires", "2023", "n_female_hired", 1.0), ("hires", "2023", "n_male_hired", 0.0),
        ("recruitment", "2023", "applicant_pct", 25.0), ("recruitment", "2023", "hired_pct", 100.0),
        ("roles", "2024-02-01", "Utvikler", 100.0),
    ]
    run = lambda: rows_of(dashboard.monthly_publication(warehouse, exports(spark, team(MAR, "South", 11)), folder, "figures_of_test"), "chart", "x", "series", "old_value", "new_value")
    assert run() == [("areas", "North", "female_pct", 100.0, None), ("areas", "North", "unknown_pct", 0.0, None), ("roles", "2024-03-01", "Utvikler", None, 100.0)]
    assert run() == []


def test_stored_people_are_exchanged_once(spark, warehouse, lookups, monkeypatch):
    # made-up memberships: shared addresses, and many rows without one
    rows = [member(f"P{i}", month, area=f"Area {i % 5}")[:10] + (None if i % 3 == 0 else f"{i % 40}@example.org", "2020-01-01", None, month) for month in (JAN, FEB, MAR) for i in range(200)]
    roster = warehouse.replace(spark.createDataFrame(rows, stored_schema("roster")), "roster")
    inputs = people.RosterInputs(roster, *lookups)
    gathered = people.build_people(inputs, gathered=True)
    parts = gathered.select("month", F.spark_partition_id()).distinct().count()
    assert parts <= 3 + gathered.rdd.getNumPartitions() - 1

    hinted, hint = [], type(gathered).hint
    monkeypatch.setattr(type(gathered), "hint", lambda df, *given: hinted.append(df.columns) or hint(df, *given))
    refresh.rebuild_derived(warehouse, *lookups)
    assert hinted and stored_schema("people").fieldNames() not in hinted
    columns = stored_schema("people").fieldNames()
    stored = rows_of(warehouse.read("people"), *columns)
    assert stored == rows_of(people.build_people(inputs), *columns) and len(stored) == 3 * (40 + 1)
