from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from tessera.llm import quality_rules as rules
from tessera.llm.text_statistics import with_statistics


def brute(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    passages = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times, covered = Counter(passages), set()
    for i, passage in enumerate(passages):
        if times[passage] > 1:
            covered.update(range(i, i + 8))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_statistics_equal_a_direct_count(documents, odd_texts):
    loop = "a b c d e f g h "
    texts = [*odd_texts, loop * 3, loop + "x " + loop, "same\n\nsame\n same\nsame", "#*$ %&| <> a|b", loop[:-2], "z " * 40]
    rows = with_statistics(documents(texts)).collect()
    got = {r["doc_id"]: tuple(r[c] for c in rules.FEATURES) for r in rows}
    assert got == {i: brute(t) for i, t in enumerate(texts)}


def test_binomial_tail_is_exact(spark):
    cases = [(k, n, p) for n in (1, 5, 40, 300, 5000) for k in (0, 1, 3, 30) if k <= n for p in (0.02,)]
    df = spark.createDataFrame([(k, n) for k, n, _ in cases], "k long, n long")
    got = {(r.k, r.n): r.p for r in df.select("k", "n", rules.binomial_tail(F.col("k"), F.col("n"), 0.02).alias("p")).collect()}
    for k, n, p in cases:
        want = math.fsum(math.comb(n, i) * p ** i * (1 - p) ** (n - i) for i in range(k + 1))
        assert math.isclose(got[k, n], want if k < n * p else 1.0, rel_tol=1e-9)


def test_cutoffs_keep_the_false_rejection_limit(spark):
    good = [("en", 0.0, True)] * 990 + [("en", 0.6, True)] * 5 + [("xx", 0.0, True)] * 30 + [("en", None, True)]
    bad = [("en", 0.5, False)] * 50 + [("en", 1.5, False)] * 50 + [("xx", 1.0, False)] * 5 + [("en", 9.0, None)]
    df = spark.createDataFrame(good + bad, "lang string, score double, good boolean")
    rows = {r.stratum: r for r in rules.choose_cutoffs(df, "lang", "score", "good").collect()}
    assert set(rows) == {"en"}  # 30 labels guarantee nothing
    assert (rows["en"].cutoff, rows["en"].false_rejected, rows["en"].n_good) == (0.5, 5, 995)


def test_filter_keeps_clean_rows_and_columns(spark, documents):
    clean = [" ".join(f"word{i}n{j}" for j in range(30)) for i in range(400)]
    junk = [" ".join(f"word{i}n{j}***" for j in range(30)) for i in range(40)]
    docs = documents(clean + junk + [None, "", "short text"]).withColumn("score", F.lit("kept as it is"))
    labels = spark.createDataFrame([(i, int(i < 400)) for i in range(440)] + [(1, None), (None, 1)], "doc_id long, quality int")
    kept = rules.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(400))
    assert rules.keep_good_documents(docs.limit(0), labels.limit(0)).count() == 0
