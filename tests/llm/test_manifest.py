"""Roots and proofs against trees built level by level in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tessera.llm import manifest


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root, and for each leaf the digests left and right of its ancestors."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, i in zip(proofs, at):
            run = nodes[i // 3 * 3:i // 3 * 3 + 3]
            proof += ["".join(run[:i % 3]), "".join(run[i % 3 + 1:])]
        nodes, at = [digest("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)], [i // 3 for i in at]
    return nodes[0], proofs


def expected(rows: list[tuple]) -> dict:
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0])):
        groups.setdefault(row[1], []).append(row)
    subtrees = {g: tree([r[2] for r in own]) for g, own in groups.items()}
    root, above = tree([subtrees[g][0] for g in groups])
    return {r[0]: (subtrees[g][0], root, own + above[n])
            for n, g in enumerate(groups) for r, own in zip(groups[g], subtrees[g][1])}


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 4, None: 3, "": 2, "é": 1, "z": 9}, {"hot": 800, "b": 243, "c": 244}])
def test_every_proof_equals_the_plain_tree(spark, sizes):
    rows = [(1000 * n + i, g, digest(f"{g}{i}")) for n, (g, size) in enumerate(sizes.items()) for i in range(size)]
    found = manifest.proofs(spark.createDataFrame(rows[::-1], "id bigint, origin string, leaf string"), "origin", "id")
    result = found.withColumn("wrong", F.sha2("leaf", 256)).select(
        "*", (manifest.folded("leaf") == F.col("root")).alias("same"), (manifest.folded("wrong") == F.col("root")).alias("other")).collect()
    assert {r["id"]: (r["subroot"], r["root"], r["proof"]) for r in result} == expected(rows)
    assert all(r["same"] for r in result)
    assert not any(r["other"] for r in result)


def test_thousands_of_groups(spark):
    rows = [(i, f"g{i:05d}", digest(str(i))) for i in range(1500)]
    found = manifest.proofs(spark.createDataFrame(rows, "id bigint, origin string, leaf string"), "origin", "id").collect()
    assert {r["id"]: (r["subroot"], r["root"], r["proof"]) for r in found} == expected(rows)


def test_empty_table_nulls_and_repeated_rows(spark):
    schema = "id bigint, origin string, leaf string, tree string"  # ``tree`` clashes with a name used inside
    assert manifest.proofs(spark.createDataFrame([], schema), "origin", "id").count() == 0
    rows = [(None, None, digest("x"), "t"), (None, None, digest("x"), "t"), (1, None, digest("y"), None)]
    found = manifest.proofs(spark.createDataFrame(rows, schema), "origin", "id").withColumn("ok", manifest.folded("leaf") == F.col("root"))
    assert [r["ok"] for r in found.collect()] == [True] * 3
    assert len({r["root"] for r in found.collect()}) == 1


def test_row_digest_marks_lengths_and_nulls(spark):
    row = spark.sql("select 12 as n, 'é' as t, cast(null as string) as u").select(
        manifest.row_digest(F.col("n"), F.col("t"), F.col("u"))).first()
    assert row[0] == digest("2:122:é-")
