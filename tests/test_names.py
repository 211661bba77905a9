"""The first-name spelling model: held-out accuracy and which names it scores."""

from rosterlens.operators.labels import override_names
from rosterlens.operators.name_model import held_out_accuracy
from rosterlens.plans import names
from rosterlens.sources.tables import read_table
from rosterlens.warehouse import Warehouse
from tests.helpers import d, write_tables


def test_held_out_accuracy(spark, sf001):
    lexicon = read_table(spark, sf001, "name_lexicon")
    for seed in (42, 7):
        assert held_out_accuracy(lexicon, share=0.8, seed=seed) >= 0.7


def test_scores_only_unlisted_names(spark, sf001):
    out = names.name_label_model(spark, sf001)
    rows = out.collect()
    assert len({r.first_name for r in rows}) == len(rows)
    assert all(r.predicted in ("female", "male") and 0.0 <= r.p_female <= 1.0 for r in rows)
    listed = {r.first_name for r in read_table(spark, sf001, "name_lexicon").collect()}
    listed |= {r.name for r in override_names(read_table(spark, sf001, "name_overrides")).collect()}
    assert not listed & {r.first_name for r in rows}


def test_scores_names_after_a_month_was_replaced(spark, sf0001, tmp_path):
    # the fitted model carries the session, so nothing that a refresh leaves in it may block sending it
    warehouse = Warehouse(spark, str(tmp_path / "stored"))
    roster = read_table(spark, sf0001, "roster")
    newest = roster.agg({"month": "max"}).first()[0]
    warehouse.replace_months(roster.where(roster.month == newest), "roster", [newest])
    assert names.name_label_model(spark, sf0001).count() > 0


def test_label_error_is_the_share_that_reports_another_gender(spark, tmp_path):
    # people, names and answers are made up for the test: 2 of 8 answers differ from the label
    month = d("2024-01-01")

    def member(i: int, name: str) -> tuple:
        return (None, "Area", None, "Team", f"P{i}", name, None, "INTERNAL", "Utvikler", None, f"p{i}@example.org", "2020-01-01", None, month)

    answers = [(f"P{i}", month, "female") for i in range(6)] + [("P6", month, "male"), ("P7", month, "nonbinary")]
    answers += [("P0", d("2023-01-01"), "male"), ("P8", month, "male"), ("P8", month, "female"), ("P9", month, None), (None, month, "male")]
    folder = write_tables(spark, str(tmp_path), {
        "roster": [member(i, "Kari") for i in range(12)] + [member(20, "Qzx")],
        "name_lexicon": [("Kari", "female")],
        "name_overrides": [("Kari", "male")],
        "self_reported_gender": answers,
    })
    got = names.label_estimate_error(spark, folder).collect()
    assert [tuple(r) for r in got] == [(month, "Area", 12, 1, 8, 2, 25.0)]
