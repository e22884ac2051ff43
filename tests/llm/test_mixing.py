from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.llm import mixing
from tessera.llm.encoding import tokenizer_path


PATH = ["domain", "origin"]


def fill(capacity: dict[tuple, float], weights: dict[tuple, float], budget: float) -> dict[tuple, float]:
    """Budgets by raising the level below each node step by step, from the root down."""
    def below(node: tuple, budget: float) -> dict[tuple, float]:
        if node in capacity:
            return {node: budget}
        children = {leaf[:len(node) + 1] for leaf in capacity if leaf[:len(node)] == node}
        room = {c: sum(n for leaf, n in capacity.items() if leaf[:len(c)] == c) for c in children}
        given, left = dict.fromkeys(children, 0.0), min(budget, sum(room.values()))
        while left > 1e-9:
            hungry = [c for c in children if room[c] - given[c] > 1e-9]
            step = min(left / sum(weights.get(c, 1) for c in hungry), min((room[c] - given[c]) / weights.get(c, 1) for c in hungry))
            for c in hungry:
                given[c] += step * weights.get(c, 1)
                left -= step * weights.get(c, 1)
        return {leaf: n for c in children for leaf, n in below(c, given[c]).items()}

    return below((), budget) if capacity else {}


def shared(spark, capacity, weights, budget):
    rows = [(*leaf, budget / len(capacity), float(n)) for leaf, n in capacity.items()]
    leaves = spark.createDataFrame(rows, "domain string, origin string, tokens double, room double")
    return {(r.domain, r.origin): r.budget for r in mixing.share_budget(leaves, PATH, weights).collect()}


def test_shortage_goes_to_siblings_before_other_branches(spark):
    capacity = {("a", "x"): 10, ("a", "y"): 1000, ("b", "z"): 1000}
    assert shared(spark, capacity, {}, 400) == pytest.approx({("a", "x"): 10, ("a", "y"): 190, ("b", "z"): 200})
    capacity[("a", "y")] = 50
    assert shared(spark, capacity, {("a",): 3.0}, 400) == pytest.approx({("a", "x"): 10, ("a", "y"): 50, ("b", "z"): 340})
    assert shared(spark, capacity, {}, 10 ** 6) == capacity


def test_budgets_equal_filling_step_by_step(spark):
    draw = random.Random(5)
    capacity = {(d, o): draw.choice([0, 5, 40, 300]) for d in ("a", "b", None) for o in (None, *"uvwxyz")}
    weights = {("a",): 2.5, (None,): 0.5, ("a", "u"): 4.0, (None, None): 3.0, ("b", "w"): 0.1}
    for budget in (7, 300, 1200):
        assert shared(spark, capacity, weights, budget) == pytest.approx(fill(capacity, weights, budget))


def test_mixture_meets_its_budgets(documents):
    text = lambda i: " ".join(["word"] * (1 + i % 7))
    rows = [(i, text(i), lang, source) for i, (lang, source) in enumerate(
        [("en", "src1")] * 400 + [("en", "src12")] * 300 + [("de", "src1")] * 40 + [(None, None)] * 20)]
    docs = documents(rows).withColumn("domain", F.lit("clash"))
    levels = mixing.source_levels()
    plan = mixing.plan_mixture(docs, levels, mixing.WEIGHTS, tokenizer_path(mixing.TOKENIZER))
    found = mixing.mix(docs, plan, levels).collect()
    held = defaultdict(int)
    for i, _, lang, source in rows:
        held["curated" if source == "src12" else "crawl", lang, source] += 1 + i % 7
    budgets = fill({k: 4 * n for k, n in held.items()}, mixing.WEIGHTS, 0.6 * sum(held.values()))
    taken, times = defaultdict(int), Counter()
    for r in found:
        taken["curated" if r.source == "src12" else "crawl", r.lang, r.source] += 1 + r.doc_id % 7
        times[r.doc_id, r.epoch] += 1
    for leaf, budget in budgets.items():
        assert abs(budget - taken[leaf]) < 7  # less than a document
    assert 0 <= 0.6 * sum(held.values()) - sum(taken.values()) < 7
    assert set(times.values()) == {1}
    assert all((i, e - 1) in times for i, e in times if e)


@pytest.mark.parametrize("sources, epochs", [(20_000, 4), (1000, 1), (1, 1), (2, 4)])
def test_many_small_sources_give_their_share(documents, sources, epochs):
    docs = documents([(i, "word " * (1 + i % 5), "en", f"src{i}") for i in range(sources)])
    found = mixing.mix_documents(docs, max_epochs=epochs).collect()
    size = lambda i: 1 + i % 5
    total = sum(map(size, range(sources)))
    assert 0 <= 0.6 * total - sum(size(r.doc_id) for r in found) < 5


def test_odd_rows(documents, odd_texts):
    docs = documents(odd_texts)
    docs = docs.union(docs).withColumn("epoch", F.lit("replaced"))
    assert {r.epoch for r in mixing.mix_documents(docs).collect()} <= {0, 1, 2, 3}
    assert mixing.mix_documents(docs.limit(0)).count() == 0
