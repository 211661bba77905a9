"""The command-line runner."""

from rosterlens.__main__ import main, reports
from tests.test_stored_history import EXPORT, workbook


def test_lists_reports(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "latest_area_shares" in listed and "team_crosstab" in listed
    assert set(listed) == set(reports())


def test_runs_a_report(spark, sf0001, tmp_path):
    out = str(tmp_path / "shares")
    assert main(["company_comparison", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["company", "n_total", "n_female", "female_pct"]


def test_monthly_update_from_workbooks_to_the_dashboard(spark, sf0001, tmp_path):
    # made-up staff of one area
    rows = [[f"P{i}", "North", "Kari", f"p{i}@example.org", "2020-01-01"] for i in range(10)]
    given = ["person_id", "area", "given_names", "email", "start_date"]
    others = [c for c in EXPORT if c not in given]
    workbook(tmp_path / "exports/month=2024-01-01/roster.xlsx", [given + others, *rows])
    command = ["monthly_update", sf0001, "--workbooks", str(tmp_path / "exports"), "--warehouse", str(tmp_path / "stored"), "--database", "monthly_of_test"]
    assert main([*command, "--out", str(tmp_path / "changed")]) == 0
    changed = {(r.chart, r.x, r.series): (r.old_value, r.new_value) for r in spark.read.parquet(str(tmp_path / "changed")).collect()}
    assert changed.keys() == {("areas", "North", "female_pct"), ("areas", "North", "unknown_pct")}
    assert spark.table("monthly_of_test.people").count() == 10
