"""Column functions: exact half-to-even shares, date parsing, first names."""

import numpy as np
from pyspark.sql import functions as F

from rosterlens.functions.dates import parse_dotted_date, parse_iso_date
from rosterlens.functions.shares import pct_of_rounded_ratio, pct_rounded, scaled_pct
from rosterlens.functions.text import first_name, split_roles, strip_space


def test_shares_match_numpy_rounding(spark):
    pairs = [(n, t) for t in range(1, 161) for n in range(0, t + 1)]
    df = spark.createDataFrame(pairs, "n long, t long").select(
        "n", "t",
        scaled_pct(F.col("n"), F.col("t"), 1).alias("a"),
        pct_of_rounded_ratio(F.col("n"), F.col("t"), 2).alias("b"),
        pct_rounded(F.col("n"), F.col("t"), 2).alias("c"),
    )
    for r in df.collect():
        assert r.a == np.round(100 * r.n / r.t, 1)
        assert r.b == np.round(r.n / r.t, 2) * 100
        assert r.c == np.round(r.n / r.t * 100, 2)


def test_zero_divisor_gives_null(spark):
    r = spark.range(1).select(scaled_pct(F.lit(1), F.lit(0)).alias("a"), pct_rounded(F.lit(1), F.lit(None).cast("long")).alias("b")).first()
    assert r.a is None and r.b is None


def test_date_parsing(spark):
    rows = spark.createDataFrame(
        [("2021-3-5", "5.3.2021"), ("2021-03-05", "05.03.2021"), ("", ""), (None, None), ("2021-02-30", "30.2.2021"), ("21-3-5", "1.11.20")],
        "iso string, dotted string",
    ).select(parse_iso_date(F.col("iso")).alias("i"), parse_dotted_date(F.col("dotted")).alias("d")).collect()
    got = [(r.i and r.i.isoformat(), r.d and r.d.isoformat()) for r in rows]
    assert got == [("2021-03-05", "2021-03-05"), ("2021-03-05", "2021-03-05"), (None, None), (None, None), (None, None), (None, None)]


def test_text_functions(spark):
    rows = spark.createDataFrame([(" Ada", "a, b, "), ("Cato-Finn Ole", "A,B"), (None, None), ("Åse  Marie", "")], "g string, r string").select(
        first_name(F.col("g")).alias("f"), split_roles(F.col("r")).alias("s"), strip_space(F.lit(" \tx y\t ")).alias("t")
    ).collect()
    assert [r.f for r in rows] == ["", "Cato", None, "Åse"]
    assert [r.s for r in rows] == [["a", "b", ""], ["A,B"], None, [""]]
    assert rows[0].t == "x y"
