from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import token_counts as counts
from tessera.llm.encoding import ChunkEncoder, tokenizer_path

TEXTS = ["The naïve dogs' café's we're!'s 12 it'll''s", "a <|endoftext|>b\n\nÀÉ ́x y\tz", "中文字 é İI ΑΣ", "x" * 300 + "***!?" * 9]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(counts.TOKENIZER))


def test_chunk_encoding_equals_the_library(library, odd_texts):
    texts = [t or "" for t in odd_texts] + TEXTS
    encoder = ChunkEncoder(tokenizer_path(counts.TOKENIZER), entries=10)
    for _ in range(2):  # the second time from a table that has started over
        got = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)]
        assert got == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_every_prefix_count_is_exact(library):
    counter = counts.PrefixCounter(ChunkEncoder(tokenizer_path(counts.TOKENIZER)))
    for text, found in zip(TEXTS, counter.counts(TEXTS)):
        assert found.tolist() == [len(library.encode(text[:k], add_special_tokens=False).ids) for k in range(len(text) + 1)]


def test_lookups_and_odd_rows(documents, odd_texts, library):
    docs = documents([*odd_texts, *TEXTS]).withColumn("prefix_tokens", F.lit("replaced"))
    c = F.col("prefix_tokens")
    rows = counts.count_prefixes(docs, tokenizer_path(counts.TOKENIZER)).select(
        "text", counts.tokens_of(c).alias("n"), counts.tokens_before(c, F.lit(5)).alias("five"),
        counts.characters_within(c, 4).alias("fit")).collect()
    size = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    for r in rows:
        text = r.text or ""
        assert (r.n, r.five) == (size(text), size(text[:5]))
        if len(text) < 1000:
            assert r.fit == max(k for k in range(len(text) + 1) if size(text[:k]) <= 4)
    assert counts.count_prefixes(docs.limit(0), tokenizer_path(counts.TOKENIZER)).count() == 0
