from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import quality_classifier as classifier
from tessera.llm.boosted_trees import fit
from tessera.llm.text_statistics import with_statistics


def walk(trees, row) -> float:
    """One row through the trees, node by node."""
    total = trees.base
    for feature, threshold, value in zip(trees.feature, trees.threshold, trees.value):
        node = 0
        while node < len(feature):
            node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
        total += value[node - len(feature)]
    return 1 / (1 + np.exp(-total))


def test_trees_learn_and_vector_walk_equals_node_walk():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(4000, 4))
    y = ((x[:, 0] > 0.3) ^ (x[:, 1] * x[:, 2] > 0)).astype(int)
    trees = fit(x[:3000], y[:3000])
    p = trees.probability(x[3000:])
    assert ((p > 0.5) == y[3000:]).mean() > 0.93
    assert np.allclose(p[:50], [walk(trees, r) for r in x[3000:3050]])


def test_degenerate_training_tables():
    assert fit(np.zeros((0, 2)), np.zeros(0)).probability(np.zeros((2, 2))).tolist() == [0.5, 0.5]
    assert fit(np.ones((8, 2)), np.ones(8)).probability(np.array([[np.nan, np.inf]])).round(9).tolist() == [0.9]


def test_held_out_accuracy_on_sample_documents(spark, data_root):
    big = f"{data_root}/sf0.1"
    rows = classifier.quality_scores(spark, big).join(spark.read.parquet(f"{big}/labels.parquet"), "doc_id")
    table = rows.filter("held_out").toPandas()
    bad = table[table.quality == 0]
    assert (table.predicted == table.quality).mean() > 0.95
    assert (bad.predicted == 0).mean() > 0.8
    assert all(zlib.crc32(str(i).encode()) % 5 == 0 for i in table.doc_id)


def test_odd_documents_get_a_score(spark, documents, odd_texts):
    docs = documents(odd_texts).withColumn("label", F.lit("x"))
    labels = spark.createDataFrame([(None, 1), (1, None)], "doc_id long, quality int")
    statistics = with_statistics(docs)
    model = classifier.train(statistics, labels)
    scores = [r[0] for r in statistics.select(classifier.score_with(model)).collect()]
    assert len(scores) == len(odd_texts) and all(0 <= s <= 1 for s in scores)
