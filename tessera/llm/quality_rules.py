"""Quality rules whose cutoffs come with a guarantee on labelled documents.

Fixed rules reject documents that are too short or mostly repeat themselves.
A junk score then rejects more, per stratum (language): its cutoff is chosen on
labelled documents so that, with the stated confidence for all strata at once,
at most a stated share of good documents is rejected.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text_statistics import free_name, with_statistics
from tessera.session import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
FALSE_REJECTIONS = 0.02  # largest share of a stratum's good documents that may be rejected
ERROR_RATE = 0.05  # chance that any stratum's cutoff breaks that limit
CUTOFFS = [round(2.0 - 0.05 * i, 2) for i in range(40)]  # from lenient to strict

FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
USED = (*FEATURES, "n_lines", "n_marks")


def base_failed() -> Column:
    """True for texts below MIN_WORDS words or with too many words in repeated passages."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def junk_score() -> Column:
    """Symbols and surplus marks per word, plus the share of repeated lines; 0 for clean prose."""
    per_word = lambda c: F.col(c) / F.greatest("n_words", F.lit(1))
    return per_word("n_symbols") + per_word("n_marks") + F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))


def _log_factorial(x: Column) -> Column:
    """ln x! by Stirling's series, shifted by 8 so that it is exact to 12 digits from 0 on."""
    z = x + 9.0
    series = ((z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi)
              + 1 / (12 * z) - 1 / (360 * z ** 3) + 1 / (1260 * z ** 5))
    for k in range(1, 9):
        series = series - F.log(x + float(k))
    return series


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed down from k until the terms vanish."""
    k, n = k.cast("double"), n.cast("double")
    log_term = lambda i: (_log_factorial(n) - _log_factorial(i) - _log_factorial(n - i)
                          + i * math.log(p) + (n - i) * math.log1p(-p))
    # Below the mean the terms fall faster than a normal density: 40 standard deviations hold them all.
    lowest = F.greatest(F.lit(0.0), F.floor(k - 40 * F.sqrt(n * p * (1 - p)) - 40)).cast("bigint")
    total = F.aggregate(F.sequence(lowest, k.cast("bigint")), F.lit(0.0), lambda a, i: a + F.exp(log_term(i.cast("double"))))
    return F.when(k >= n * p, 1.0).otherwise(total)


def choose_cutoffs(scored: DataFrame, stratum: str, score: str, good: str,
                   max_false: float = FALSE_REJECTIONS, error_rate: float = ERROR_RATE) -> DataFrame:
    """One row per stratum with the cutoff at or above which documents are rejected.

    ``scored`` holds labelled documents: stratum, score and a boolean ``good``;
    rows with a null label or score take no part. A cutoff is admissible if an
    exact binomial test rejects "more than ``max_false`` of the good documents
    score this high" at level ``error_rate`` / number of strata. Counts only grow
    from lenient to strict cutoffs, so testing them in that order needs no
    further correction. Of the admissible ones the cutoff that best separates
    bad from good is taken, the most lenient on a tie. Strata with too few
    labels for any guarantee get no row: nothing is rejected there.
    """
    known = scored.filter(F.col(good).isNotNull() & F.col(score).isNotNull())
    # The number of cutoffs a score reaches; one count per stratum and step, then running totals.
    reached = sum((F.col(score) >= c).cast("int") for c in CUTOFFS)
    steps = (known.groupBy(F.col(stratum).alias("stratum"), reached.alias("reached"))
             .agg(F.count_if(F.col(good)).alias("good"), F.count_if(~F.col(good)).alias("bad")))
    counted = steps.groupBy("stratum").agg(
        F.sum("good").alias("n_good"), F.sum("bad").alias("n_bad"),
        *[F.sum(F.when(F.col("reached") >= len(CUTOFFS) - i, F.col(label)).otherwise(0)).alias(f"{label}_{i}")
          for i in range(len(CUTOFFS)) for label in ("good", "bad")])
    options = counted.select("stratum", "n_good", "n_bad", F.inline(F.array(*[
        F.struct(F.lit(c).alias("cutoff"), F.col(f"good_{i}").alias("false_rejected"), F.col(f"bad_{i}").alias("rejected"))
        for i, c in enumerate(CUTOFFS)])))
    strata = counted.agg(F.count(F.lit(1)).alias("strata"))
    tested = options.crossJoin(F.broadcast(strata)).filter(  # one row
        binomial_tail(F.col("false_rejected"), F.col("n_good"), max_false) <= error_rate / F.col("strata"))
    gain = (F.col("rejected") / F.greatest("n_bad", F.lit(1)) - F.col("false_rejected") / F.greatest("n_good", F.lit(1)))
    best = F.max_by(F.struct("cutoff", "false_rejected", "n_good"), F.struct(gain, F.col("cutoff")))
    return tested.groupBy("stratum").agg(best.alias("best")).select("stratum", "best.*")


def label_documents(features: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Join document statistics that pass the fixed rules with their quality labels."""
    marks = labels.filter(F.col("quality").isNotNull()).groupBy("doc_id").agg((F.max("quality") == 1).alias("good"))
    return (features.filter(~base_failed())
            .select("doc_id", F.col(stratum).alias("stratum"), junk_score().alias("score")).join(marks, "doc_id"))


def judge(features: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to documents that carry their statistics."""
    limit, own = free_name(features, "_cutoff"), free_name(features, "_stratum")
    limits = cutoffs.select(F.col("stratum").alias(own), F.col("cutoff").alias(limit))
    return (features.drop("base_failed", "kept").join(limits, F.col(stratum).eqNullSafe(F.col(own)), "left")
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & (F.col(limit).isNull() | (junk_score() < F.col(limit))))
            .drop(limit, own))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass all rules, with the columns they came with.

    Null and empty texts have no words and go. Repeated rows share their fate.
    An empty table, or one without labels, is judged by the fixed rules alone.
    """
    # The verdict depends on text and language only, so they name a document whatever its other columns hold.
    name = free_name(docs, "_document")
    document = F.xxhash64("text", "lang").alias(name)
    features = materialize(with_statistics(docs.select("doc_id", "lang", document, "text"), names=USED).drop("text"))
    cutoffs = choose_cutoffs(label_documents(features, labels), "stratum", "score", "good")
    rejected = materialize(judge(features, cutoffs).filter("not kept").select(name).distinct())
    return docs.withColumn(name, document).join(rejected, name, "left_anti").select(*docs.columns)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: the statistics behind the rules, whether a fixed rule failed, and the verdict."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "lang", "text")
    features = materialize(with_statistics(docs, names=USED).drop("text"))
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", "quality")
    cutoffs = choose_cutoffs(label_documents(features, labels), "stratum", "score", "good")
    return judge(features, cutoffs).select("doc_id", *FEATURES, "base_failed", "kept")
