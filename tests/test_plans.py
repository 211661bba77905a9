"""Plan shape: pruned scans, partial top-1 before the shuffle, no Python in the hot path."""

from rosterlens.plans import recruitment, roster, teams


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_people_plan_prunes_and_limits_before_shuffle(spark, sf001):
    plan = plan_text(roster.area_share_summary(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "roster.parquet" in line][0]
    assert "other" not in scan.split("ReadSchema")[1] and "surname" not in scan.split("ReadSchema")[1]
    assert "WindowGroupLimit" in plan
    assert "BroadcastHashJoin" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_node not in plan


def test_role_matching_runs_on_distinct_strings(spark, sf001):
    from rosterlens.operators.people import build_people
    from rosterlens.operators.roles import area_role_counts, role_vocabulary
    from rosterlens.plans.inputs import roster_inputs

    people = build_people(roster_inputs(spark, sf001))
    plan = plan_text(area_role_counts(people, role_vocabulary(people)))
    assert "BroadcastNestedLoopJoin" in plan
    assert "Python" not in plan


def test_no_python_in_reports(spark, sf001):
    for df in (teams.team_crosstab(spark, sf001), recruitment.recruitment_yearly(spark, sf001)):
        assert "Python" not in plan_text(df)


def test_month_filter_prunes_stored_partitions(spark, sf0001, tmp_path):
    import datetime as dt

    from pyspark.sql import functions as F

    from rosterlens.sources.tables import read_table
    from rosterlens.warehouse import Warehouse

    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.replace(read_table(spark, sf0001, "roster"), "roster")
    one = wh.read("roster").where(F.col("month") == F.lit(dt.date(2024, 12, 1))).select("person_id")
    plan = plan_text(one)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PartitionFilters: [isnotnull(month" in scan and "2024-12-01" in scan
    assert "ReadSchema: struct<person_id:string>" in scan


def test_vocabulary_is_broadcast_without_adaptive_execution(spark, sf0001):
    from rosterlens.operators.people import build_people
    from rosterlens.operators.roles import area_role_counts, role_vocabulary
    from rosterlens.plans.inputs import roster_inputs

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        people = build_people(roster_inputs(spark, sf0001))
        plan = plan_text(area_role_counts(people, role_vocabulary(people)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "BroadcastNestedLoopJoin" in plan and "CartesianProduct" not in plan
