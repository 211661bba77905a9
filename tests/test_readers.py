"""Readers and writers: name lists, semicolon CSV, workbooks, approximate counts."""

import os
import zipfile

from pyspark.sql import functions as F

from rosterlens import schemas
from rosterlens.plans import roster
from rosterlens.sources.csv_files import read_semicolon_csv, write_semicolon_csv
from rosterlens.sources.name_lists import read_name_lists


def test_name_lists(spark, tmp_path):
    # Made-up names; the last line has no final newline.
    (tmp_path / "f.txt").write_text(" Ada\nEli\t\nAda", encoding="utf-8")
    (tmp_path / "m.txt").write_text("Gry", encoding="utf-8")
    got = sorted(map(tuple, read_name_lists(spark, {"female": str(tmp_path / "f.txt"), "male": str(tmp_path / "m.txt")}).collect()))
    assert got == [("Ada", "female"), ("Eli", "female"), ("Gry", "male")]


def test_csv_round_trip_odd_text(spark, tmp_path):
    # Made-up rows with separators, quotes, a line break, nulls and an empty string.
    rows = [(1, "a;b", 1, 0, 'say "hi"', 2, 1), (None, None, None, None, "line\nbreak", None, None), (3, "x", 5, 2, "", 0, 0)]
    df = spark.createDataFrame(rows, schemas.RECRUITMENT_MERGE)
    write_semicolon_csv(df, str(tmp_path / "out"))
    back = read_semicolon_csv(spark, str(tmp_path / "out"), schemas.RECRUITMENT_MERGE)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    text = "".join(open(os.path.join(tmp_path / "out", f), encoding="utf-8").read() for f in os.listdir(tmp_path / "out") if f.endswith(".csv"))
    assert text.startswith("posting_id;deadline;")


def _tiny_workbook(path):
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    rows = ['<row r="1"><c r="A1" t="inlineStr"><is><t>Title</t></is></c></row>']
    rows.append('<row r="8"><c r="A8" t="s"><v>0</v></c><c r="B8" t="s"><v>1</v></c><c r="C8" t="s"><v>2</v></c></row>')
    rows.append('<row r="9"><c r="A9"><v>17</v></c><c r="B9" t="inlineStr"><is><t>1.2.2021</t></is></c><c r="C9"><v>4</v></c></row>')
    rows.append('<row r="10"><c r="C10"><v>2</v></c></row>')
    rows.append('<row r="11"><c r="A11"><v>18</v></c><c r="B11"><v>44562</v></c></row>')
    sheet = f'<worksheet xmlns="{main}"><sheetData>{"".join(rows)}</sheetData></worksheet>'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="applicants" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{pkg}"><Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}"><si><t>posting_id</t></si><si><t>deadline</t></si><si><t>n_total</t></si></sst>')
        z.writestr("xl/worksheets/sheet1.xml", sheet)


def test_approx_people_within_five_percent(spark, sf001):
    approx = {(r.month, r.area): r.n_people for r in roster.approx_people_per_area(spark, sf001).collect()}
    r = spark.read.parquet(os.path.join(sf001, "roster.parquet")).where("area is not null and person_id is not null")
    exact = {(x.month, x.area): x.n for x in r.groupBy("month", "area").agg(F.count_distinct("person_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
