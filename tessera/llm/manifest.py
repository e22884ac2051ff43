"""Merkle manifest of a dataset: one root for all rows, one per group, and a proof for every row.

Each group's leaves form a tree in which every FANOUT consecutive nodes hash to
one node above; the groups' roots form a tree of the same kind. Builders work on
aligned runs of SPAN leaves: each appends a node to its log as soon as the node is
complete, so a log is in postorder. The size of every subtree follows from its place,
so a node's position in the log is a closed formula, and proofs are read off the logs
without searching. The roots of the builders are the leaves of the next tier.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType
from pyspark.sql.window import Window

from tessera.session import materialize

FANOUT = 3
LEVELS = 5  # tree levels within one builder
SPAN = FANOUT ** LEVELS
ROW_BITS = 33  # monotonically_increasing_id keeps the row's number within its partition in these


def row_digest(*values: Column) -> Column:
    """SHA-256 in hexadecimal of the values, each as its length in UTF-8 bytes, a colon and its text, or - if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def append_log(leaves: list[str], levels: int) -> list[str]:
    """All nodes above and including ``leaves`` in order of completion; the last is the root."""
    log, runs = [], [[] for _ in range(levels)]

    def add(level: int, digest: str) -> None:
        log.append(digest)
        if level < levels:
            runs[level].append(digest)
            if len(runs[level]) == FANOUT:
                close(level)

    def close(level: int) -> None:
        digest = sha256("".join(runs[level]).encode()).hexdigest()
        runs[level].clear()
        add(level + 1, digest)

    for leaf in leaves:
        add(0, leaf)
    for level in range(levels):  # the last node of a level may have fewer below it
        if runs[level]:
            close(level)
    return log


def log_position(level: int, index: str) -> str:
    """SQL for the place in a log of ``leaves`` leaves at which node ``index`` of a level stands.

    Before it stand all lower nodes up to its end, the earlier nodes of its level, and the higher ones they complete.
    """
    end = f"least(({index} + 1) * {FANOUT ** level}, leaves)"
    lower = [f"({end} + {FANOUT ** k - 1}) div {FANOUT ** k}" for k in range(level)]
    higher = [f"({index}) div {FANOUT ** k}" for k in range(1, LEVELS - level + 1)]
    return " + ".join([f"({index})", *lower, *higher])


def _siblings(level: int) -> str:
    """SQL for the digests left and right of leaf ``i``'s ancestor at ``level``, among those hashed with it."""
    own, nodes = f"(i div {FANOUT ** level})", f"((leaves + {FANOUT ** level - 1}) div {FANOUT ** level})"
    run = [f"({own} - {own} % {FANOUT} + {k})" for k in range(FANOUT)]
    left = ", ".join(f"if({at} < {own}, log[int({log_position(level, at)})], '')" for at in run[:-1])
    right = ", ".join(f"if({at} > {own} and {at} < {nodes}, log[int({log_position(level, at)})], '')" for at in run[1:])
    return f"if({level} < levels, array(concat({left}), concat({right})), array())"


@F.pandas_udf(ArrayType(StringType()))
def _log(leaves: pd.Series, levels: pd.Series) -> pd.Series:
    return pd.Series([append_log(list(a), n) for a, n in zip(leaves, levels)], dtype=object)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``position`` (from 0, in ``order``) and ``size``, both within ``tree``, without sorting a tree in one task."""
    ranged = materialize(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order))
    number = F.monotonically_increasing_id()
    rows = ranged.withColumns({"part": F.shiftright(number, ROW_BITS), "at": number.bitwiseAND(F.lit(2 ** ROW_BITS - 1))})
    parts = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("tree")
    earlier = F.coalesce(F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("tree", "part", (earlier - F.col("first")).alias("offset"), F.sum("rows").over(tree).alias("size"))
    return rows.join(parts, ["tree", "part"]).withColumn("position", F.col("at") + F.col("offset")).drop("part", "at", "offset")


def _grow(items: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Build the trees of ``items`` (tree, position, size, digest, row): the logs of each tier, and the roots."""
    tiers = []
    while True:
        levels = sum(((F.col("size") > FANOUT ** k).cast("int") for k in range(LEVELS)), F.lit(0))
        gathered = items.groupBy("tree", F.floor(F.col("position") / SPAN).alias("segment")).agg(
            F.sort_array(F.collect_list(F.struct("position", "digest", "row"))).alias("items"), F.max("size").alias("size"))
        tiers.append(materialize(gathered.withColumn("levels", levels).withColumn("log", _log("items.digest", "levels"))))
        items = tiers[-1].select("tree", F.col("segment").alias("position"), F.ceil(F.col("size") / SPAN).alias("size"),
                                 F.element_at("log", -1).alias("digest"), F.lit(None).alias("row"))
        if (tiers[-1].agg(F.max("size")).first()[0] or 0) <= SPAN:
            return tiers, items


def _extract(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """Each leaf's row, digest, ``roots`` and ``proof``, given those of its tree's root."""
    own = f"transform(sequence(0, leaves - 1), i -> flatten(array({', '.join(map(_siblings, range(LEVELS)))})))"
    for tier in reversed(tiers):
        found = tier.withColumn("leaves", F.size("items")).withColumn("own", F.expr(own)).join(above, ["tree", "segment"])
        each = found.select("tree", "roots", "proof", F.inline(F.arrays_zip("items", "own")))
        leaves = each.select("tree", "items.*", "roots", F.concat("own", "proof").alias("proof"))
        above = leaves.select("tree", F.col("position").alias("segment"), "roots", "proof")
    return leaves


def proofs(leaves: DataFrame, group: str, order: str, digest: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that have a digest.

    Rows ascend by ``order`` within a group, nulls first; rows equal in it go by digest.
    Groups ascend by their UTF-8 bytes, null first. A proof holds two texts per level,
    from the leaf up through the group's tree to the root: the digests left and right
    of its ancestor, joined. An empty table gives no rows.
    """
    # The prefix keeps the null group apart from the empty one, and before it.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = leaves.select(tree.alias("tree"), F.col(order).alias("key"), F.col(digest).alias("digest"), F.struct("*").alias("row"))
    tiers, subroots = _grow(numbered(rows, ["key", "digest"]))
    groups = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", F.col("tree").alias("row"))
    top_tiers, top = _grow(numbered(groups, ["key"]))
    whole = top.select("tree", F.lit(0).alias("segment"), F.array("digest").alias("roots"), F.array().cast("array<string>").alias("proof"))
    above = _extract(top_tiers, whole).select(
        F.col("row").alias("tree"), F.lit(0).alias("segment"), F.concat(F.array("digest"), "roots").alias("roots"), "proof")
    return _extract(tiers, above).select("row.*", F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"), "proof")


def folded(leaf: str, proof: str = "proof") -> Column:
    """The root that follows from a leaf's digest and its proof."""
    step = f"if(i % 2 = 0, concat({proof}[i], digest), sha2(concat(digest, {proof}[i]), 256))"
    return F.expr(f"if(size({proof}) = 0, {leaf}, aggregate(sequence(0, size({proof}) - 1), {leaf}, (digest, i) -> {step}))")
