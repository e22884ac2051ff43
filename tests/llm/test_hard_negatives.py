"""Hard negatives against full comparison in plain Python."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.llm import hard_negatives as hn

SCHEMA = "vec_id bigint, label int, embedding array<bigint>"


def brute(rows: list[tuple], step: int) -> set[tuple]:
    rows = [r for r in rows if r[1] is not None and r[2] and None not in r[2]]
    out = set()
    for anchor, label, vector in (r for r in rows if r[0] % step == 0):
        near = sorted((-sum(a * b for a, b in zip(vector, v)), i, own) for i, own, v in rows if i != anchor and len(v) == len(vector))
        for score, positive, _ in [r for r in near if r[2] == label][:hn.POSITIVES]:
            inside = [r for r in near if r[2] != label and 50 * -score <= 100 * -r[0] <= 95 * -score]
            out |= {(anchor, positive, n + 1, i, -score, -s) for n, (s, i, _) in enumerate(inside[:hn.NEGATIVES])}
    return out


def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumn("group", F.lit("x")).withColumn("score", F.lit(1))


def test_equals_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(hn, "ANCHORS", 20)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(4, 12)) * 40
    rows = [(i, int(c), (centres[c] + rng.normal(size=12) * rng.choice([5, 20])).astype(int).tolist())
            for i, c in enumerate(rng.integers(0, 4, 700))]
    rows += [(700 + i, i % 2, [9, 9, 0] + [0] * 9) for i in range(300)]  # many equal vectors under two labels
    rows += [(2000, None, [1] * 12), (2010, 1, None), (2020, 1, [1, None] + [1] * 10), (2030, 1, []), (2040, 1, [3, 4]), (2050, 1, [6, 4]), (2055, 2, [4, 4])]
    found = [tuple(r) for r in hn.hard_negatives(table(spark, rows), F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute(rows, 10)


def test_scores_beyond_exact_doubles(spark):
    big = 2 ** 30
    rows = [(0, 1, [big, 3]), (1, 1, [big, 1]), (2, 1, [big, 2]), (3, 2, [big * 3 // 4, 5]), (4, 2, [big * 3 // 4, 6])]
    found = {tuple(r) for r in hn.hard_negatives(table(spark, rows), F.col("vec_id") == 0).collect()}
    assert found == brute(rows, 5)


def test_empty_table(spark):
    assert hn.hard_negatives(table(spark, []), F.lit(True)).count() == 0


@pytest.mark.parametrize("spread, most", [(0.05, 0.5), (1.0, 1.0)])
def test_tree_leaves_out_far_rows(spread, most):
    """Clustered rows need few comparisons; nothing is missed either way."""
    rng = np.random.default_rng(4)
    vectors = ((rng.normal(size=(40, 16)).repeat(100, 0) + rng.normal(size=(4000, 16)) * spread) * 1000).astype(np.int64)
    asked = pd.DataFrame({"id": range(0, 4000, 40), "label": 0, "positive": 0, "low": -2 ** 62, "high": 2 ** 62, "embedding": list(vectors[::40])})
    search = hn.Searches(asked, True, 5)
    search.take(pd.DataFrame({"id": range(4000), "label": 0, "embedding": list(vectors)}))
    full = vectors[::40] @ vectors.T
    full[np.arange(100), np.arange(0, 4000, 40)] = -2 ** 62  # an anchor is no candidate of its own
    assert (search.scores == -np.sort(-full, 1)[:, :5]).all()
    assert search.compared <= most * full.size
