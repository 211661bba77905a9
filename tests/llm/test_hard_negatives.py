"""Hard negatives against scoring every row, on small made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterlens.llm import hard_negatives


def expected(rows, anchor_every, positives=5, negatives=3):
    """Every row scored for every anchor."""
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows if label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for anchor, (label, vector) in usable.items():
        if anchor % anchor_every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, (other, v) in usable.items() if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:negatives]
            out += [(anchor, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("shard_rows", [10_000, 60])
def test_equals_scoring_every_row(spark, shard_rows):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 20))
    vectors = centres[rng.integers(0, 6, 400)] + rng.normal(size=(400, 20)) * rng.choice([0.0, 0.3, 2.0], (400, 1))
    rows = [(i, (v / np.linalg.norm(v)).tolist(), int(rng.integers(0, 4))) for i, v in enumerate(vectors)]
    # odd rows: no vector, no label, a null, an infinite component, all zero, shorter, and a copy of an anchor
    rows += [(500, None, 1), (501, rows[0][1], None), (502, [None] * 20, 1), (503, [math.inf] + [0.0] * 19, 1), (504, [], 1)]
    rows += [(505, [0.0] * 20, 1), (506, [0.5, 0.5], 2), (507, rows[10][1], rows[10][2])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    narrow = [(r.vec_id, r.embedding, r.label) for r in table.collect()]
    got = hard_negatives.hard_negatives(hard_negatives.whole_number_vectors(table), F.col("vec_id") % 5 == 0, shard_rows=shard_rows)
    assert sorted(map(tuple, got.collect())) == expected(narrow, 5)


def test_no_rows(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.hard_negatives(hard_negatives.whole_number_vectors(table), F.lit(True)).count() == 0
