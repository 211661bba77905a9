"""Reshaping helpers and table declaration."""

import pytest

from rosterlens.operators.reshape import nan_to_null, pivot_wide, union_all, value_counts
from rosterlens.warehouse import Warehouse


def test_pivot_fills_and_refuses_duplicates(spark):
    df = spark.createDataFrame([("a", "x", 1.0), ("a", "y", None), ("b", "x", 2.0)], "k string, c string, v double")
    got = sorted(map(tuple, pivot_wide(df, ["k"], "c", {"x": "x", "y": "y", "z": "z"}, "v").collect()))
    assert got == [("a", 1.0, 0.0, 0.0), ("b", 2.0, 0.0, 0.0)]
    dup = df.unionByName(spark.createDataFrame([("a", "x", 5.0)], "k string, c string, v double"))
    with pytest.raises(Exception, match="duplicate cell"):
        pivot_wide(dup, ["k"], "c", {"x": "x"}, "v").collect()


def test_value_counts_union_nan(spark):
    df = spark.createDataFrame([("a",), ("b",), ("a",), (None,)], "v string")
    assert [tuple(r) for r in value_counts(df, "v").collect()] == [("a", 2), ("b", 1), (None, 1)]
    u = union_all([spark.createDataFrame([(1,)], "a int"), spark.createDataFrame([(2, "x")], "a int, b string")])
    assert sorted(map(tuple, u.collect()), key=str) == [(1, None), (2, "x")]
    n = nan_to_null(spark.createDataFrame([(float("nan"),), (1.0,)], "x double"))
    assert [r.x for r in n.collect()] == [None, 1.0]


def test_declare_tables(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.declare()
    assert wh.read("people").count() == 0
    assert wh.read("area_stats").columns == ["month", "area", "n_total", "n_female", "n_unknown"]


def test_ordered_position_matches_a_global_sort(spark):
    from pyspark.sql import functions as F

    from rosterlens.operators.ranking import ordered_position

    # Made-up names with many ties on n, numbered by n descending then name.
    rows = [(f"name{i:04d}", i % 7) for i in range(1000)]
    df = spark.createDataFrame(rows, "first_name string, n long")
    got = {r.first_name: r.position for r in ordered_position(df, [F.col("n").desc(), F.col("first_name").asc()], partitions=5).collect()}
    want = {name: i + 1 for i, (name, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == want
