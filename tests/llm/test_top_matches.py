from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from promptkiln.llm.top_matches import top_matches

SCHEMA = "vec_id long, embedding array<float>"


def by_hand(rows, k):
    usable = {i: [math.floor(64 * x) for x in v] for i, v in rows
              if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q, v in usable.items():
        if q % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in usable.items() if i != q)
            out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.0, 1.0])
def test_matches_equal_a_full_comparison(spark, spread):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(4, 6))
    vectors = [(centres[i % 4] * spread + rng.normal(size=6) * rng.uniform(0.1, 1)).astype(np.float32).tolist() for i in range(400)]
    vectors[100:180] = [vectors[100]] * 80  # equal vectors tie
    rows = [*enumerate(vectors), (500, None), (505, [1.0, None, 0.0]), (510, [float("nan")] * 6),
            (515, [float("inf")] * 6), (520, [0.0] * 6), (525, [0.5, 0.25])]
    got = top_matches(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 5 == 0, k=9, pivots=5)
    assert sorted(tuple(r) for r in got.collect()) == by_hand(rows, 9)


def test_small_and_empty_tables(spark):
    rows = [(0, [1.0, 2.0]), (1, [0.5, 0.5])]
    got = top_matches(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    assert [tuple(r) for r in got.collect()] == by_hand(rows, 20)
    assert top_matches(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
