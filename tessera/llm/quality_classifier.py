"""Document quality scores learned from labelled documents.

Gradient-boosted trees over whole-text statistics: the statistics are built-in
expressions over all documents, the trees are fitted on a bounded sample of
labelled ones, and scoring runs in Arrow batches.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.boosted_trees import BoostedTrees, fit
from tessera.llm.text_statistics import with_statistics
from tessera.session import materialize

TRAINING_ROWS = 50_000  # most labelled documents that one machine fits the trees on
THRESHOLD = 0.3  # a document is predicted good from this score on


def inputs() -> dict[str, Column]:
    """What the trees see of a document: counts and shares of its statistics."""
    share = lambda part, whole: F.col(part) / F.greatest(whole, F.lit(1))
    return {
        "n_words": F.col("n_words").cast("double"),
        "word_length": share("word_chars", "n_words"),
        "symbols": share("n_symbols", "n_words"),
        "marks": share("n_marks", "n_words"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "line_length": share("n_words", "n_lines"),
        "upper": share("n_upper", "n_chars_all"),
        "digits": share("n_digits", "n_chars_all"),
    }


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that training never sees; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 5 == 0


def train(statistics: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> BoostedTrees:
    """Fit trees on labelled documents outside the held-out fifth.

    With more than ``rows`` of them, a share chosen by a hash of the id is
    taken, so that about ``rows`` reach the driver whatever the table's size.
    Null labels are left out; of repeated labels the larger counts.
    """
    marks = labels.filter(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("label"))
    marks = marks.filter(~held_out())
    share = min(1.0, rows / max(1, marks.count()))
    chosen = marks.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    table = (statistics.select("doc_id", *[c.alias(n) for n, c in inputs().items()])
             .join(chosen, "doc_id").toPandas().sort_values("doc_id"))
    return fit(table[list(inputs())].to_numpy(float), table["label"].to_numpy(float))


def score_with(model: BoostedTrees) -> Column:
    """Probability that a document with these statistics is good."""
    @F.pandas_udf("double")
    def score(x: pd.DataFrame) -> pd.Series:
        return pd.Series(model.probability(x.to_numpy(np.float64)))

    return score(F.struct(*[c.alias(n) for n, c in inputs().items()]))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document; null and empty texts are scored by their zero statistics."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    statistics = materialize(with_statistics(docs).drop("text"))
    model = train(statistics, spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", "quality"))
    scored = statistics.select("doc_id", held_out().alias("held_out"), score_with(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
