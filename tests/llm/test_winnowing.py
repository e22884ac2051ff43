"""Winnowing against a plain loop over words, and its match guarantee."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from tessera.llm import winnowing
from tessera.llm.winnowing import GRAM, GUARANTEE, SHIFT, WINDOW


def brute(text: str | None) -> list[tuple[int, int]]:
    words = [w for w in (text or "").lower().translate({c: " " for c in range(9, 14)}).split(" ") if w]
    hashes = [xxhash.xxh64_intdigest(w.encode(), seed=42) for w in words]
    hashes += [0] * (GRAM - len(hashes)) if hashes else []
    grams = []
    for i in range(len(hashes) - GRAM + 1):
        gram = hashes[i]
        for h in hashes[i + 1:i + GRAM]:
            gram = (gram << SHIFT) % 2 ** 64 ^ h
        grams.append(gram >> 32 & 0x7FFFFFFF)
    kept = []
    for i in range(max(1, len(grams) - WINDOW + 1) if grams else 0):
        window = grams[i:i + WINDOW]
        at = max(j for j, g in enumerate(window) if g == min(window)) + i
        if (grams[at], at) not in kept:
            kept.append((grams[at], at))
    return kept


def marked(documents, texts: list) -> dict[int, list]:
    rows = documents(texts).select("doc_id", winnowing.marks(F.col("text")).alias("m")).collect()
    return {r["doc_id"]: [tuple(m) for m in r["m"]] for r in rows}


def test_marks_equal_a_plain_loop(documents, odd_texts):
    rng = random.Random(3)
    texts = [*odd_texts, "a b c d", "a b c d e", "x " * 40, *(" ".join(rng.choices("abc", k=n)) for n in range(5, 40))]
    found = marked(documents, texts)
    assert found == {i: brute(t) for i, t in enumerate(texts)}


def test_long_shared_passages_share_a_mark_inside(documents):
    rng = random.Random(5)
    def some(n: int) -> list:
        return [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    cases = [(some(GUARANTEE), some(rng.randrange(30)), some(rng.randrange(30))) for _ in range(20)]
    found = marked(documents, [" ".join(w) for shared, one, two in cases for w in (one + shared + some(9), two + shared + some(4))])
    for i, (_, one, two) in enumerate(cases):
        inside = [{h for h, at in found[2 * i + j] if len(before) <= at < len(before) + WINDOW}
                  for j, before in enumerate((one, two))]
        assert inside[0] & inside[1]


@pytest.mark.parametrize("one, other, like", [
    ("", None, 1.0), ("", "a b", 0.0), ("A  b\nc", "a b c", 1.0), ("one two three four five", "six seven eight nine ten", 0.0)])
def test_likeness_of_small_texts(documents, one, other, like):
    texts = documents([one]).select("text").withColumn("other", F.lit(other).cast("string"))
    a, b = (texts.select(winnowing.marks(F.col(c)).alias(c)) for c in ("text", "other"))
    row = a.crossJoin(b).select(winnowing.likeness(F.col("text"), F.col("other")).alias("l"),
                                winnowing.as_text(F.col("text")).alias("f"),
                                winnowing.shared_marks(F.col("text"), F.col("other")).alias("s")).first()
    assert row["l"] == like
    assert (row["f"] == "") == (not (one or "").strip())
    assert bool(row["s"]) == (like == 1.0 and bool(one))
