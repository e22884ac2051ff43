from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import nearest_vectors as near


def exact(rows: list, step: int, count: int) -> dict:
    table = [(i, np.array(v, float)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    out = {}
    for i, v in table:
        if i % step == 0:
            scores = [(-float(v @ w / (np.linalg.norm(v) * np.linalg.norm(w))), j) for j, w in table if j != i and len(w) == len(v)]
            out[i] = [(j, -s) for s, j in sorted((round(s, 12), j) for s, j in scores)[:count]]
    return out


def got(frame) -> dict:
    out = {}
    for r in sorted(frame.collect()):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_odd_vectors_and_ties(spark):
    rows = [(i, [1.0, 2.0, 3.0]) for i in range(40)] + [(40, [1.0, 0.0, 0.0]), (41, None), (42, []), (43, [0.0, 0.0, 0.0]),
            (44, [1.0, None, 1.0]), (45, [math.nan, 1.0, 1.0]), (50, [math.inf, 1.0, 1.0]), (None, [1.0, 1.0, 1.0]), (60, [1.0, 1.0])]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, name string")
    found = got(near.nearest(frame, F.col("vec_id") % 10 == 0))
    assert [j for j, _ in found[0]] == [1, 2, 3, 4, 5] and [j for j, _ in found[10]] == [0, 1, 2, 3, 4]
    want = exact(rows, 10, 5)
    assert {i: [j for j, _ in v] for i, v in found.items()} == {i: [j for j, _ in v] for i, v in want.items() if v}
    assert near.nearest(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_recall_and_scores(spark, data_root, monkeypatch):
    monkeypatch.setattr(near, "BLOCK", 700)  # several cells
    frame = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    found = got(near.nearest(frame, F.col("vec_id") % near.QUERY_STEP == 0))
    want = exact([(r.vec_id, list(r.embedding)) for r in frame.collect()], near.QUERY_STEP, 5)
    assert found.keys() == want.keys() and all(len(v) == 5 for v in found.values())
    hits = sum(len({j for j, _ in found[i]} & {j for j, _ in want[i]}) for i in want)
    assert hits / sum(map(len, want.values())) >= 0.9
    truth = {(i, j): s for i, v in want.items() for j, s in v}
    assert all(abs(s - truth[i, j]) < 1e-9 for i, v in found.items() for j, s in v if (i, j) in truth)
    print("recall", hits / sum(map(len, want.values())))
