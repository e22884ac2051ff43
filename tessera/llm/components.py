"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize


def components(links: DataFrame) -> DataFrame:
    """One row per vertex of ``links`` (a, b: bigint) with the smallest vertex it is connected to.

    Each round a vertex takes the smallest label among its neighbours, then the
    label of that label, so the rounds needed grow with the logarithm of the
    longest chain. Labels are stored between rounds.
    """
    both = materialize(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = materialize(both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("id"), F.least("a", "m").alias("label")))
    while True:
        near = both.join(labels.select(F.col("id").alias("b"), "label"), "b").groupBy(F.col("a").alias("id")).agg(F.min("label").alias("near"))
        closer = labels.join(near, "id").select("id", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = labels.select(F.col("id").alias("label"), F.col("label").alias("further"))
        labels = materialize(closer.join(jump, "label", "left").select("id", "old", F.least("label", "further").alias("label")))
        if labels.filter("label < old").isEmpty():
            return labels.select("id", "label")
        labels = labels.drop("old")
