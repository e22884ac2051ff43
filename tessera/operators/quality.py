"""Data-quality checks. Each returns a DataFrame of violations; ``fail_if_any`` raises.

Checks scan the data once with built-in aggregates and never collect rows,
only a count or a handful of sample rows for the error message.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class QualityError(RuntimeError):
    """A check found violations; the message holds a sample of them."""


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: rows and nulls, computed in a single aggregate pass."""
    columns = list(columns or df.columns)
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
                                  for i, c in enumerate(columns)]))
    return (counts.select(F.col("_rows").alias("rows"), stacked.alias("s"))
                  .select(F.col("s.column_name").alias("column_name"), F.col("rows").cast("bigint"),
                          F.col("s.nulls").cast("bigint").alias("nulls")))


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Columns among ``columns`` that hold nulls, with how many."""
    return null_profile(df, columns).where(F.col("nulls") > 0)


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that occur more than once."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def with_rule_violations(df: DataFrame, rules: Sequence[tuple[str, Column]],
                         name: str = "violations") -> DataFrame:
    """Add an array of the names of rules that hold, in rule order.

    A rule states the *violation*; one that evaluates to null is not broken.
    """
    hits = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(rule)) for rule, cond in rules])
    return df.withColumn(name, F.filter(hits, lambda x: x.isNotNull()))


def check_rules(df: DataFrame, rules: Sequence[tuple[str, Column]], name: str = "violations") -> DataFrame:
    """Rows breaking at least one rule, with the names of the rules they break."""
    return with_rule_violations(df, rules, name).where(F.size(name) > 0)


def select_probe_rows(df: DataFrame, probes: Sequence[dict[str, object]]) -> DataFrame:
    """Rows matching any probe; a probe is a dict of column -> value, all of which must hold."""
    cond = F.lit(False)
    for probe in probes:
        match = F.lit(True)
        for col, value in probe.items():
            match = match & (F.col(col) == F.lit(value))
        cond = cond | match
    return df.where(cond)


def check_row_count(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """One row when the two frames differ in row count, else none."""
    a = actual.agg(F.count(F.lit(1)).alias("actual_rows"))
    e = expected.agg(F.count(F.lit(1)).alias("expected_rows"))
    return a.crossJoin(e).where(F.col("actual_rows") != F.col("expected_rows"))


def check_columns(spark: SparkSession, df: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Positions where the column names differ from the declared list; types are not compared.

    Works on the schema alone, so no data is read.
    """
    actual = list(df.columns)
    width = max(len(actual), len(expected))
    rows = []
    for i in range(width):
        exp = expected[i] if i < len(expected) else None
        act = actual[i] if i < len(actual) else None
        rows.append((i + 1, exp, act, exp == act))
    schema = T.StructType([T.StructField("position", T.IntegerType()),
                           T.StructField("expected", T.StringType()),
                           T.StructField("actual", T.StringType()),
                           T.StructField("matches", T.BooleanType())])
    return spark.createDataFrame(rows, schema)


def check_references(child: DataFrame, parent: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Child rows with no parent row on ``keys`` (what an inner join would drop)."""
    return child.join(parent.select(*keys).distinct(), on=list(keys), how="left_anti")


def sample_violations(violations: DataFrame, order: Sequence[Column | str], n: int = 20) -> DataFrame:
    """The first ``n`` offending rows in a stable order, for an error report."""
    return violations.orderBy(*order).limit(n)


def fail_if_any(violations: DataFrame, what: str, sample: int = 20) -> None:
    """Raise QualityError when ``violations`` has rows; the message shows a sample."""
    rows = violations.limit(sample).collect()
    if rows:
        shown = "\n".join(str(r.asDict()) for r in rows)
        raise QualityError(f"{what}: violations found, first {len(rows)}:\n{shown}")
