from __future__ import annotations

import re

import corpus_pipeline


def test_stages_pass_on_the_documents_they_keep(spark, small):
    docs = source = spark.read.parquet(f"{small}/documents.parquet")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small)
        assert docs.columns == source.columns
        docs = docs.persist()
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3] > sizes[4] > 0
    assert docs.select("doc_id").distinct().count() == sizes[4]
    assert not any(re.search(r"@mail\d+\.example", r.text) for r in docs.collect())


def test_run_packs_what_is_left(spark, small):
    pieces = corpus_pipeline.run(spark, small)
    used = {r["sum(length)"] for r in pieces.groupBy("sequence_id").sum("length").collect()}
    assert used and max(used) <= 2048
