"""The bucketed sequence helpers against a plain per-key walk."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tessera.operators.sequences import with_latest_source, with_next, with_previous
from tessera.operators.telemetry import numbered_within


def rows(seed: int = 3, keys: int = 6, per_key: int = 60):
    rng = random.Random(seed)
    out = []
    for k in range(keys):
        times = rng.sample(range(10_000), per_key)
        for t in times:
            out.append((k, t, t // 500, rng.choice("ABC"), rng.random() < 0.3))
    return out


def frame(spark, data):
    return spark.createDataFrame(data, "k int, t int, b int, v string, src boolean").repartition(4)


def test_previous_and_next_across_buckets(spark):
    data = rows()
    df = frame(spark, data)
    prev = with_previous(df, ["k"], "b", [F.col("t")], F.col("v"), "p")
    nxt = with_next(prev, ["k"], "b", [F.col("t")], F.col("v"), "n")
    got = {(r["k"], r["t"]): (r["p"], r["n"]) for r in nxt.collect()}
    for k in {d[0] for d in data}:
        seq = sorted((d for d in data if d[0] == k), key=lambda d: d[1])
        for i, d in enumerate(seq):
            p = seq[i - 1][3] if i else None
            n = seq[i + 1][3] if i + 1 < len(seq) else None
            assert got[(k, d[1])] == (p, n)


def test_latest_source_at_or_before(spark):
    data = rows(seed=5)
    df = frame(spark, data)
    got = with_latest_source(df, ["k"], "b", [F.col("t")], F.col("src"), F.col("v"), "s")
    got = {(r["k"], r["t"]): r["s"] for r in got.collect()}
    for k in {d[0] for d in data}:
        seq = sorted((d for d in data if d[0] == k), key=lambda d: d[1])
        last = None
        for d in seq:
            if d[4]:
                last = d[3]
            assert got[(k, d[1])] == last


def test_numbering_spans_buckets(spark):
    data = rows(seed=9)
    df = frame(spark, data)
    got = numbered_within(df, ["k"], "b", [F.col("t")], "step")
    got = {(r["k"], r["t"]): r["step"] for r in got.collect()}
    for k in {d[0] for d in data}:
        seq = sorted(d[1] for d in data if d[0] == k)
        assert [got[(k, t)] for t in seq] == list(range(1, len(seq) + 1))
