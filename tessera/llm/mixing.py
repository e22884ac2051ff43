"""Mix sources to target weights within a token budget.

Sources form a tree (domain, language, source). A budget is shared among the
children of a node by their weights; what a child cannot use, because its
documents run out even when repeated, goes to its siblings first and to other
branches only if all siblings are full. Each source then gives its documents in
a seeded order, epoch after epoch, until its budget is used: whole epochs, and of
the last one a prefix.

A source's prefix is described by one number, the order key at which it ends. So
documents are chosen by a comparison, and their texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.encoding import shared_encoder, tokenizer_path
from tessera.llm.text_statistics import free_name
from tessera.session import checkpoint_root, materialize, run_id

TOKENIZER = "word_bpe_49k.json"
SEED = 17
SHARE = 0.6  # of all tokens that the mixture takes
MAX_EPOCHS = 4  # how often a document may be used at most
SLICES = 4096  # parts of a source's order that are summed before single documents are looked at
BATCH_ROWS = 512

# Target weights below each node, all above 0; nodes that are not listed weigh 1.
DOMAIN_WEIGHTS = {("curated",): 2.0, ("crawl",): 1.0}
LANGUAGE_WEIGHTS = {(domain, lang): weight for domain in ("curated", "crawl")
                    for lang, weight in {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}.items()}
WEIGHTS = DOMAIN_WEIGHTS | LANGUAGE_WEIGHTS


def domain_of(source: Column) -> Column:
    """Domain of a source: those numbered 10 and above are curated collections, the others crawls."""
    return F.when(F.regexp_extract(source, "([0-9]+)$", 1).try_cast("bigint") >= 10, "curated").otherwise("crawl")


def _same(a: str, b: str, path: Sequence[str]) -> Column:
    return reduce(lambda x, y: x & y, [F.col(f"{a}.{n}").eqNullSafe(F.col(f"{b}.{n}")) for n in path], F.lit(True))


def _stored(df: DataFrame) -> DataFrame:
    """``df`` as a stored table, whose size Spark knows, so that it broadcasts it only if it is small."""
    folder = f"{checkpoint_root(df.sparkSession)}/mixture-{run_id()}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def share_budget(leaves: DataFrame, path: Sequence[str], weights: Mapping[tuple, float], share: float = 1.0) -> DataFrame:
    """Add ``budget`` to leaves with ``tokens`` and ``room``, the most that they can use. In all, it is ``share`` of the tokens.

    Below a node, each child gets its weight times one level, or its room if that is
    less. Taking the children in order of room by weight as full, what is left per
    weight is greatest just before the first child that isn't full: that is the level.
    """
    given = leaves.agg(F.least(share * F.sum("tokens"), F.sum("room")).alias("budget"))
    known = [F.create_map(*[part for node, weight in weights.items() for part in (F.array(*map(F.lit, node)), F.lit(float(weight)))])] if weights else []
    for depth in range(1, len(path) + 1):
        node, parent = list(path[:depth]), list(path[:depth - 1])
        weight = F.coalesce(*[F.try_element_at(m, F.array(*node)) for m in known], F.lit(1.0))
        children = leaves.groupBy(*node).agg(F.sum("room").alias("room")).withColumn("weight", weight)
        siblings = Window.partitionBy(*[f"c.{n}" for n in parent])
        order = siblings.orderBy(F.col("room") / F.col("weight"), *[f"c.{n}" for n in node])
        left = F.col("budget") - F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        level = left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        given = (children.alias("c").join(given.alias("g"), _same("c", "g", parent)).withColumn("level", level)
                 .select(*[f"c.{n}" for n in node], F.least("room", F.col("weight") * F.max("level").over(siblings)).alias("budget")))
    return leaves.alias("l").join(given.alias("g"), _same("l", "g", path)).select("l.*", "budget")


def spend_rests(leaves: DataFrame, path: Sequence[str]) -> DataFrame:
    """The leaves whose next document is paid for by what they and others have left.

    ``leaves`` have ``spare`` tokens of their budget, and a next document of ``size``
    tokens, which is more. Siblings put together what they have, and it buys their next
    documents in a seeded order. What remains goes up the tree with the first document
    that it doesn't pay for.
    """
    bought, offers = [], leaves.select("spare", "size", F.struct(*path).alias("leaf"))
    for depth in range(len(path) - 1, -1, -1):
        siblings = Window.partitionBy(*[F.col("leaf")[n] for n in path[:depth]])
        order = siblings.orderBy(F.xxhash64(F.lit(SEED), "leaf"), "leaf").rowsBetween(Window.unboundedPreceding, 0)
        offers = _stored(offers.withColumns({"pool": F.sum("spare").over(siblings), "cost": F.sum("size").over(order)}))
        paid = F.col("cost") <= F.col("pool")
        bought.append(offers.where(paid).select("leaf.*"))
        spent = F.coalesce(F.max(F.when(paid, F.col("cost"))), F.lit(0))
        first = F.min_by(F.struct("size", "leaf"), F.when(~paid, F.col("cost")))
        offers = (offers.groupBy(*[F.col("leaf")[n].alias(f"_{n}") for n in path[:depth]]).agg((F.max("pool") - spent).alias("spare"), first.alias("first"))
                  .where("first is not null").select("spare", "first.*"))
    return reduce(DataFrame.union, bought)


def _order_key(epoch: Column, text: str) -> Column:
    """Place of a document in an epoch; null ids are told apart by their text."""
    return F.xxhash64(F.lit(SEED), epoch.cast("int"), "doc_id", F.xxhash64(text))


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Replace the last column, a text, by its number of tokens; null texts have none."""
    names = [*docs.columns[:-1], "tokens"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                some = batch.slice(at, BATCH_ROWS)
                tokens = [len(ids) // 4 for ids in encoder.encode([t or "" for t in some.columns[-1].to_pylist()])]
                yield pa.RecordBatch.from_arrays([*some.columns[:-1], pa.array(tokens, pa.int64())], names)

    return docs.mapInArrow(run, docs.drop(docs.columns[-1]).withColumn("tokens", F.lit(0).cast("bigint")).schema)


def plan_mixture(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[tuple, float], tokenizer: str,
                 share: float = SHARE, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """One row per source: its path, whole epochs to take, and the order key at which the next one ends (null: before it begins)."""
    keys = F.array(*[_order_key(F.lit(e), "text") for e in range(max_epochs)])
    rows = materialize(count_tokens(docs.select(*[c.alias(n) for n, c in levels.items()], keys.alias("keys"), "text"), tokenizer))
    path = list(levels)
    held = rows.groupBy(*path).agg(F.sum("tokens").alias("tokens")).withColumn("room", F.col("tokens") * F.lit(float(max_epochs)))
    some = F.col("tokens") > 0
    leaves = _stored(share_budget(materialize(held), path, weights, share).select(
        *path, F.when(some, F.floor(F.col("budget") / F.col("tokens"))).otherwise(1).cast("int").alias("epochs"),
        F.when(some, F.col("budget") % F.col("tokens")).otherwise(0.0).alias("rest")))
    key = F.get("keys", F.least("epochs", F.lit(max_epochs - 1)))
    ordered = rows.alias("d").join(leaves.alias("p"), _same("d", "p", path)).filter("rest > 0").select(
        "d.*", "rest", key.alias("key"), F.shiftright(key, 52).alias("slice"))  # 4096 slices in key order
    before = Window.partitionBy(*path).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = ordered.groupBy(*path, "slice", "rest").agg(F.sum("tokens").alias("n")).withColumn(
        "before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    # The slice in which the budget runs out; all before it are taken whole.
    last = slices.filter("before <= rest and before + n > rest")
    within = Window.partitionBy(*[f"d.{n}" for n in path]).orderBy("key")
    fits = F.col("total") <= F.col("rest")
    used = F.coalesce(F.max(F.when(fits, F.col("total"))), F.first("before"))
    ends = _stored(ordered.drop("rest").alias("d").join(last.alias("s"), _same("d", "s", path) & (F.col("d.slice") == F.col("s.slice")))
                   .withColumn("total", F.col("before") + F.sum("tokens").over(within)).groupBy(*[F.col(f"d.{n}").alias(n) for n in path])
                   .agg(F.min(F.when(~fits, F.col("key"))).alias("next"), (F.first("rest") - used).alias("spare"),
                        (F.min(F.when(~fits, F.col("total"))) - used).alias("size")))
    bought = spend_rests(ends, path).withColumn("bought", F.lit(True))
    return (leaves.alias("l").join(ends.alias("e"), _same("l", "e", path), "left").join(bought.alias("b"), _same("l", "b", path), "left")
            .select(*[f"l.{n}" for n in path], "epochs", F.when(F.col("bought"), F.col("next")).otherwise(F.try_subtract("next", F.lit(1))).alias("end")))


def mix(docs: DataFrame, plan: DataFrame, levels: Mapping[str, Column], max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The planned documents with all their columns and ``epoch``, from 0; repeated ones once per epoch."""
    columns = [c for c in docs.columns if c.lower() != "epoch"]
    row, path = free_name(docs, "_row"), list(levels)
    placed = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias(row), *[c.alias(f"_{n}") for n, c in levels.items()],
                         F.array(*[_order_key(F.lit(e), "text") for e in range(max_epochs)]).alias("_keys"))
    joined = placed.join(plan, [F.col(f"_{n}").eqNullSafe(F.col(n)) for n in path])
    taken = F.filter(F.sequence(F.lit(0), F.lit(max_epochs - 1)),
                     lambda e: (e < F.col("epochs")) | (e == F.col("epochs")) & (F.get("_keys", e) <= F.col("end")))
    return joined.select(row, F.explode(taken).alias("_epoch")).select(f"{row}.*", F.col("_epoch").alias("epoch"))


def source_levels() -> dict[str, Column]:
    """Path of a document in the tree of sources."""
    return {"domain": domain_of(F.col("source")), "language": F.col("lang"), "origin": F.col("source")}


def mix_documents(docs: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Mix documents to WEIGHTS; an empty table gives an empty one."""
    plan = plan_mixture(docs, source_levels(), WEIGHTS, tokenizer_path(TOKENIZER), max_epochs=max_epochs)
    return mix(docs, _stored(plan), source_levels(), max_epochs)


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents of the mixture, each with the epoch it is used in."""
    return mix_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
