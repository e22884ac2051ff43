from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import near_duplicates as near
from tessera.llm.components import components


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(1, i) for i in range(2, 20)] + [(50, 51), (51, 52), (52, 50), (7, 7)]
    got = {r.id: r.label for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 141)} | {i: 1 for i in range(1, 20)} | {50: 50, 51: 50, 52: 50}


def test_samples_agree_as_often_as_documents_are_alike():
    rng = np.random.default_rng(2)
    hashes = rng.integers(0, 2 ** 63, (60, 80)).astype(np.uint64)
    agree, alike = [], []
    for row in hashes:
        weight = rng.uniform(0.5, 9, 80).astype(np.float32)
        one, two = row[:70], row[10:]
        u, v = weight[:70], weight[10:] * np.where(np.arange(70) % 5, 1, 2).astype(np.float32)
        drawn = near.sample(np.concatenate([one, two]), np.log(np.concatenate([u, v])), np.array([0, 70]))
        agree.append((drawn[0] == drawn[1]).mean())
        both = np.minimum(u[10:], v[:60]).sum()
        alike.append(both / (u.sum() + v.sum() - both))
    assert abs(np.mean(agree) - np.mean(alike)) < 0.03


def similarity(one: str, two: str) -> float:
    a, b = ({tuple(t.split()[i:i + 5]) for i in range(max(1, len(t.split()) - 4))} for t in (one, two))
    return len(a & b) / len(a | b)


def test_classes_equal_all_pairs(documents, odd_texts):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    texts = []
    for size in (1, 1, 1, 2, 3, 5, 30):
        base = [word() for _ in range(rng.randint(200, 300))]
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randint(0, 1)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [texts[5], texts[5].upper(), "two words", "two words", " ".join(texts[0].split()[:150] + texts[1].split()[:150])]
    class_of = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if similarity(texts[i].lower(), texts[j].lower()) >= 0.8:
                old, new = class_of[i], class_of[j]
                class_of = [min(old, new) if c in (old, new) else c for c in class_of]
    got = {r.doc_id: r.class_id for r in near.near_duplicate_classes(documents(texts)).collect()}
    assert got == dict(enumerate(class_of))


def test_similarities_equal_set_arithmetic():
    rng = np.random.default_rng(3)
    texts = [rng.integers(0, 3, n) for n in (0, 3, 40, 60, 60, 9000)]
    texts.append(texts[4][:50])
    idf = rng.uniform(1, 1.25, near.FREQUENCY_BUCKETS).astype(np.float32)
    got = near.similarities(texts, idf)
    bags = [dict(zip(*map(np.ndarray.tolist, near.shingles(t)))) for t in texts]
    for i, one in enumerate(bags):
        for j, two in enumerate(bags):
            weigh = lambda pick: sum(pick(one.get(h, 0), two.get(h, 0)) * float(idf[h % near.FREQUENCY_BUCKETS]) for h in one.keys() | two.keys())
            plain = len(one.keys() & two.keys()) / max(1, len(one.keys() | two.keys()))
            assert i == j or abs(got[i, j] - max(plain, weigh(min) / max(weigh(max), 1e-9))) < 1e-4


def test_chain_of_edits_is_one_class(documents, monkeypatch):
    """Each text is alike only to its neighbours, so one leader per bucket can't link them all; blocks are small here."""
    monkeypatch.setattr(near, "BLOCK", 4)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words[8 * i:8 * i + 160]) for i in range(30)]
    assert {r.class_id for r in near.near_duplicate_classes(documents(texts)).collect()} == {0}


def test_set_samples_agree_as_often_as_sets_are_alike():
    hashes = np.random.default_rng(5).integers(0, 2 ** 63, (200, 90)).astype(np.uint64)
    agree = []
    for row in hashes:
        drawn = near.sample_sets(np.concatenate([row[:80], row[10:]]), np.array([0, 80]))
        agree.append((drawn[0] == drawn[1]).mean())
    assert abs(np.mean(agree) - 70 / 90) < 0.02


def test_repeats_do_not_part_texts_alike_as_sets(documents):
    texts = []
    for k in range(4):
        body, line = (" ".join(f"{kind}{k}x{i}" for i in range(n)) for kind, n in (("w", 204), ("line", 12)))
        texts += [f"{body} {line}", " ".join([body, *[line] * 100])]
    got = {r.doc_id: r.class_id for r in near.near_duplicate_classes(documents(texts)).collect()}
    assert got == {i: i - i % 2 for i in range(8)}


def test_odd_rows_and_filter(documents, odd_texts):
    docs = documents([(i, t, "en", "web") for i, t in enumerate(odd_texts)] + [(3, "one", "en", "web"), (None, "one", "en", "web")])
    docs = docs.withColumn("words", F.lit(1)).withColumn("class", F.lit(2))
    classes = defaultdict(set)
    for r in near.near_duplicate_classes(docs).collect():
        classes[r.doc_id].add(r.class_id)
    assert classes == {i: {i} for i in range(len(odd_texts))} | {4: {3}, None: {3}}
    kept = near.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.filter("doc_id is not null").collect()) == [0, 1, 2, 3, 5, 6, 7]
    assert near.near_duplicate_classes(docs.limit(0)).count() == 0
