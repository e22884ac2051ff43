"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, stored as Parquet:
low-quality documents go, one document of each group of near copies stays,
personal data is replaced, sources are mixed to their target weights, and the
rest is packed into sequences. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.encoding import tokenizer_path
from tessera.llm.mixing import mix_documents
from tessera.llm.near_duplicates import drop_near_duplicates
from tessera.llm.packing import TOKENIZER, packed_pieces
from tessera.llm.quality_rules import keep_good_documents
from tessera.llm.surrogates import replace_entities, surrogate_key
from tessera.session import checkpoint_root, run_id


def reject_low_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return keep_good_documents(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return replace_entities(docs, surrogate_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Each document is used once at most, so that its id stays unique."""
    return mix_documents(docs, max_epochs=1).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return packed_pieces(docs, tokenizer_path(TOKENIZER))


STAGES = [
    ("quality rules", reject_low_quality),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", replace_personal_data),
    ("source mixture", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``; returns the packed pieces."""
    folder = f"{checkpoint_root(spark)}/corpus-{run_id()}"
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
