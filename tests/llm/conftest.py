"""Small document tables for the corpus operators; every text here is made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def documents(spark: SparkSession):
    """Build a documents table from texts, or from (doc_id, text, lang, source) rows."""
    def build(rows: list) -> DataFrame:
        full = [(i, r, "en", "web", len(r or "")) if r is None or isinstance(r, str) else (*r, len(r[1] or ""))
                for i, r in enumerate(rows)]
        return spark.createDataFrame(full, DOCUMENTS)
    return build


@pytest.fixture(scope="session")
def odd_texts() -> list:
    """Null, empty, blank, repeated, very long and non-Latin texts."""
    long = " ".join(f"w{i % 997}x{i}" for i in range(30_000))
    return [None, "", " \n\t ", "one", "one", "naïve Ünïcode — 中文 текст ١٢ <|endoftext|>", "don't\x0bstop\x0c\r now", long]
