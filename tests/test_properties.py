"""Properties over small generated rosters with odd rows (all values made up)."""

import datetime as dt
import os
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rosterlens.operators.people import RosterInputs, build_people
from rosterlens.operators.composition import sum_counts
from rosterlens.operators.roles import area_role_counts, role_vocabulary
from rosterlens.plans import roster_sql
from rosterlens.plans.roster import area_stats_of
from tests.helpers import write_tables
from tests.oracle import assert_same_rows

MONTHS = [dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)]
names = st.sampled_from(["Ada", "Ada Marie", " Ada", "ada", "Cato-Finn", "Dina", "Eli", "Gry", "Bo  Li", None])
roles = st.sampled_from(["Utvikler", "Utvikler, Tech lead", "Tech lead,Jurist", "Designer (UX)", "Utvikler, ", "Jurist, Jurist", None])
dates = st.sampled_from(["2020-01-01", "2023-12-15", "2024-2-1", "2024-02-01", "2030-01-01", "", "2024-13-01", None])
row = st.tuples(
    st.sampled_from(MONTHS),
    st.sampled_from(["P1", "P2", "P3", None]),
    st.sampled_from(["a@x", "A@x", "b@x", None]),
    st.sampled_from(["Area A", "Area A ", "Area B", None]),
    st.sampled_from(["T1", "T2", None]),
    names, roles, dates, dates,
)
LEXICON = [("Ada", "female"), ("Bo", "andy"), ("Cato", "male"), ("Dina", "mostly_female"), ("Eli", "male")]
OVERRIDES = [("Eli", "female"), (" Gry", "female"), ("Gry\t", "male")]


def _roster(rows):
    return [(None, area, None, team, pid, given, None, None, role, None, email, start, end, month)
            for month, pid, email, area, team, given, role, start, end in rows]


def _inputs(spark, rows, partitions=1):
    from rosterlens import schemas

    roster = spark.createDataFrame(_roster(rows), schemas.ROSTER).repartition(partitions)
    return RosterInputs(roster, spark.createDataFrame(LEXICON, schemas.NAME_LEXICON),
                        spark.createDataFrame(OVERRIDES, schemas.NAME_OVERRIDES))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40))
def test_count_laws_and_partition_independence(spark, rows):
    one = _inputs(spark, rows, 1)
    people = build_people(one)
    stats = area_stats_of(people).collect()
    assert all(r.n_female + r.n_unknown <= r.n_total for r in stats)
    with_area = people.where("area is not null").groupBy("month").count().collect()
    assert {r.month: r["count"] for r in with_area} == {
        m: sum(r.n_total for r in stats if r.month == m) for m in {r.month for r in stats}
    }
    arc = area_role_counts(people, role_vocabulary(people)).collect()
    role = _rows(sum_counts(area_role_counts(people, role_vocabulary(people)), ["month", "role"]))
    summed = {}
    for r in arc:
        t = summed.setdefault((r.month, r.role), [0, 0, 0])
        t[0] += r.n_total
        t[1] += r.n_female
        t[2] += r.n_unknown
    assert role == sorted(((m, k, *v) for (m, k), v in summed.items()), key=str)
    many = _inputs(spark, list(reversed(rows)), 4)
    assert _rows(build_people(many)) == _rows(people)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40))
def test_people_match_reference_sql(spark, tmp_path_factory, rows):
    folder = str(tmp_path_factory.mktemp("prop") / uuid.uuid4().hex)
    os.makedirs(folder)
    write_tables(spark, folder, {"roster": _roster(rows), "name_lexicon": LEXICON, "name_overrides": OVERRIDES})
    inputs = _inputs(spark, rows)
    assert_same_rows(build_people(inputs), folder, roster_sql.PEOPLE_SQL)
