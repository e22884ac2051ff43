"""Ordered-sequence lookups that stay balanced when one key is huge.

A plain ``Window.partitionBy(key).orderBy(time)`` sends every row of a key to
one task, so a single busy user or account (a third of the data, say) becomes
one enormous sort. These helpers split each key into time buckets (an hour or
a day), do the row-level window inside ``(key, bucket)``, and stitch the
bucket borders together through a one-row-per-bucket summary. The summary is
small (keys x buckets) and its window per key only sees bucket rows, never
event rows.

``order`` columns must all sort ascending; put a tie-breaker last so the
result is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _order_key(order: Sequence[ColumnLike]) -> Column:
    return F.struct(*[_col(c).alias(f"o{i}") for i, c in enumerate(order)])


def with_previous(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[ColumnLike],
                  value: Column, name: str) -> DataFrame:
    """Add ``name``: ``value`` of the previous row of the same key in ``order``.

    Null for the first row of a key. Rows of one key are compared across
    buckets, so the previous row may sit in an earlier bucket.
    """
    inner = Window.partitionBy(*keys, bucket).orderBy(*order)
    rows = (df.withColumn("_seq_cur", F.struct(value.alias("v")))
              .withColumn("_seq_in", F.lag("_seq_cur").over(inner)))
    buckets = (rows.groupBy(*keys, bucket)
                   .agg(F.max_by("_seq_cur", _order_key(order)).alias("_seq_last")))
    across = Window.partitionBy(*keys).orderBy(bucket)
    buckets = buckets.select(*keys, bucket, F.lag("_seq_last").over(across).alias("_seq_before"))
    return (rows.join(buckets, on=[*keys, bucket], how="inner")
                .withColumn(name, F.coalesce("_seq_in", "_seq_before")["v"])
                .drop("_seq_cur", "_seq_in", "_seq_before"))


def with_next(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[ColumnLike],
              value: Column, name: str) -> DataFrame:
    """Add ``name``: ``value`` of the next row of the same key in ``order``; null for the last."""
    inner = Window.partitionBy(*keys, bucket).orderBy(*order)
    rows = (df.withColumn("_seq_cur", F.struct(value.alias("v")))
              .withColumn("_seq_in", F.lead("_seq_cur").over(inner)))
    buckets = (rows.groupBy(*keys, bucket)
                   .agg(F.min_by("_seq_cur", _order_key(order)).alias("_seq_first")))
    across = Window.partitionBy(*keys).orderBy(bucket)
    buckets = buckets.select(*keys, bucket, F.lead("_seq_first").over(across).alias("_seq_after"))
    return (rows.join(buckets, on=[*keys, bucket], how="inner")
                .withColumn(name, F.coalesce("_seq_in", "_seq_after")["v"])
                .drop("_seq_cur", "_seq_in", "_seq_after"))


def with_latest_source(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[ColumnLike],
                       is_source: Column, value: Column, name: str) -> DataFrame:
    """Add ``name``: ``value`` of the latest source row at or before each row.

    Rows where ``is_source`` holds are the sources; every row (source or not)
    gets the value of the last source ordered at or before it. Order sources
    before probes at equal times to make "at or before" inclusive. A source
    whose value is null still counts (the result is then null).
    """
    upto = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = (df.withColumn("_seq_src", F.when(is_source, F.struct(value.alias("v"))))
              .withColumn("_seq_in", F.last("_seq_src", ignorenulls=True).over(upto)))
    buckets = (rows.groupBy(*keys, bucket)
                   .agg(F.max_by("_seq_src", F.when(is_source, _order_key(order))).alias("_seq_last")))
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(*keys, bucket,
                             F.last("_seq_last", ignorenulls=True).over(before).alias("_seq_before"))
    return (rows.join(buckets, on=[*keys, bucket], how="inner")
                .withColumn(name, F.coalesce("_seq_in", "_seq_before")["v"])
                .drop("_seq_src", "_seq_in", "_seq_before"))


def with_latest_sources(df: DataFrame, keys: Sequence[str], bucket: str, time: str, tie: Sequence[ColumnLike],
                        sources: Sequence[tuple[Column, Column, str]]) -> DataFrame:
    """Add, for each ``(is_source, value, name)``, the value of the latest source at or before each row.

    Every row is both a probe and possibly a source: a RANGE frame on
    ``time`` includes all rows of the same instant, so a source at a row's
    own instant counts for it, and among sources the greatest ``(time, *tie)``
    wins. All values share one sort, one bucket summary and one join, and
    no probe rows are added.
    """
    order = F.struct(F.col(time).alias("t"), *[_col(c).alias(f"o{i}") for i, c in enumerate(tie)])
    upto = (Window.partitionBy(*keys, bucket).orderBy(time)
                  .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    rows = df
    for i, (is_source, value, _) in enumerate(sources):
        rows = rows.withColumn(f"_src{i}", F.when(is_source, F.struct(value.alias("v"))))
        rows = rows.withColumn(f"_ord{i}", F.when(is_source, order))
    rows = rows.select("*", *[F.max_by(f"_src{i}", f"_ord{i}").over(upto).alias(f"_in{i}")
                              for i in range(len(sources))])
    summary = rows.groupBy(*keys, bucket).agg(
        *[F.max_by(f"_src{i}", f"_ord{i}").alias(f"_last{i}") for i in range(len(sources))])
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, bucket, *[F.last(f"_last{i}", ignorenulls=True).over(before).alias(f"_before{i}")
                                              for i in range(len(sources))])
    out = rows.join(summary, on=[*keys, bucket], how="inner")
    for i, (_, _, name) in enumerate(sources):
        out = out.withColumn(name, F.coalesce(f"_in{i}", f"_before{i}")["v"])
    drop = [f"_{p}{i}" for i in range(len(sources)) for p in ("src", "ord", "in", "before")]
    return out.drop(*drop)
