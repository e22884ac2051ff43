"""Nearest vectors by cosine, through low-dimensional stable projections.

Unit vectors are projected on DIMENSIONS random Gaussian directions. For two
vectors at distance d, the squared distance of their projections divided by d**2
follows a chi-square law. So neighbours are taken in order of projected distance,
found through kd-trees, and compared exactly, until the chance that a vector still
unseen is nearer than the ones found is below 1 - CONFIDENCE.

A kd-tree fitted on a bounded sample cuts the projected space into cells; all
vectors are stored in blocks of a cell. A query first searches its own cell, which
bounds how far its neighbours are, and then only the cells that the chi-square
test cannot exclude. Inside a block a small kd-tree gives the order.

Equal vectors are searched once and named by their smallest ids, so their number
does not matter.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.session import materialize

NEIGHBOURS = 5
QUERY_STEP = 50  # every row whose id is divisible by this is a query
DIMENSIONS = 8  # even, so that the chi-square law has a closed form
CONFIDENCE = 0.99
BLOCK = 4096  # vectors compared with QUERIES queries in one step
QUERIES = 1024
LEAF = 64  # vectors in a leaf of a block's kd-tree
SAMPLE = 50_000  # most vectors that the cells are fitted on
MAX_CELLS = 4096  # larger cells are stored as several blocks
SEED = 11


def still_possible(ratio: np.ndarray) -> np.ndarray:
    """Chance that a vector at distance d projects at least as far as ``ratio`` ** 0.5 times d."""
    half = np.minimum(ratio, 1e4) / 2
    return np.exp(-half) * sum(half ** i / math.factorial(i) for i in range(DIMENSIONS // 2))


def project(vectors: np.ndarray) -> np.ndarray:
    """Project the directions of vectors of one length."""
    directions = np.random.default_rng(SEED).normal(size=(vectors.shape[1], DIMENSIONS))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ directions


def split_points(points: np.ndarray, leaf: int) -> list[np.ndarray]:
    """Leaves of a kd-tree as positions in ``points``: the widest side is halved until leaves are small."""
    todo, leaves = [np.arange(len(points))], []
    while todo:
        own = todo.pop()
        if len(own) <= leaf:
            leaves.append(own)
            continue
        side = np.ptp(points[own], axis=0).argmax()
        half = len(own) // 2
        order = np.argpartition(points[own, side], half)
        todo += [own[order[:half]], own[order[half:]]]
    return leaves


def boxes(points: np.ndarray, leaves: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper corners of each leaf."""
    return np.array([points[own].min(0) for own in leaves]), np.array([points[own].max(0) for own in leaves])


def box_distances(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each box."""
    gap = np.maximum(np.maximum(low[None] - points[:, None], points[:, None] - high[None]), 0)
    return (gap ** 2).sum(2)


def search(queries: np.ndarray, vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and cosines of the ``count`` nearest vectors of each query; position -1 where there are fewer."""
    low, high = boxes(points := project(vectors), leaves := split_points(points, LEAF))
    far = box_distances(project(queries), low, high)
    order = far.argsort(1)
    far = np.take_along_axis(far, order, 1)
    members = np.full((len(leaves), LEAF), -1)
    for i, own in enumerate(leaves):
        members[i, :len(own)] = own
    norms, query_norms = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    best, found = np.full((len(queries), count), -np.inf), np.full((len(queries), count), -1)
    active = np.arange(len(queries))
    for step in range(len(leaves)):
        reach = np.maximum(2 - 2 * best[active, -1], 1e-12)  # squared distance of unit vectors
        active = active[still_possible(far[active, step] / reach) > 1 - CONFIDENCE]
        if not len(active):
            break
        near = members[order[active, step]]
        cosines = np.einsum("qd,qld->ql", queries[active], vectors[near]) / (query_norms[active, None] * norms[near])
        both = np.concatenate([best[active], np.where(near < 0, -np.inf, cosines)], 1)
        ids = np.concatenate([found[active], near], 1)
        top = np.argsort(-both, axis=1, kind="stable")[:, :count]
        best[active], found[active] = np.take_along_axis(both, top, 1), np.take_along_axis(ids, top, 1)
    return np.where(np.isfinite(best), found, -1), best


def distinct_vectors(vectors: DataFrame, keep: int) -> DataFrame:
    """Usable vectors without repeats: embedding and its ``keep`` smallest ids. Each vector's first id names it.

    Vectors that are null, empty or zero, or hold null or non-finite values, take no part; nor do null ids.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.filter(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    rank = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    some = usable.select("vec_id", "embedding").withColumn("rank", rank).filter(F.col("rank") <= keep)
    return some.groupBy("embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")).withColumn("name", F.get("ids", F.lit(0)))


def _packed(rows: DataFrame, size: int, out: str) -> DataFrame:
    """Gather the rows of a cell in lists of about ``size``."""
    counts = rows.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / size).alias("parts"))
    part = F.pmod(F.xxhash64("name"), F.col("parts"))
    return (rows.join(counts, "cell").groupBy("cell", part.alias(f"{out}_part"))
            .agg(F.collect_list("name").alias(f"{out}_names"), F.collect_list("embedding").alias(f"{out}_vectors")))


def _search_cells(queries: DataFrame, blocks: DataFrame, count: int) -> DataFrame:
    """The nearest vectors of each query in each block of the cells it asks for: query, name, score."""
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                asked, held = (np.stack(v).astype(np.float64) for v in (row.q_vectors, row.b_vectors))
                found, cosines = search(asked, held, count)
                which, rank = np.nonzero(found >= 0)
                yield pd.DataFrame({"query": np.asarray(row.q_names)[which], "name": np.asarray(row.b_names)[found[which, rank]],
                                    "score": cosines[which, rank]})

    return (_packed(queries, QUERIES, "q").join(blocks, "cell").select("q_names", "q_vectors", "b_names", "b_vectors")
            .mapInPandas(run, "query bigint, name bigint, score double"))


def fit_cells(distinct: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per vector length the centres and corners of the cells, from about SAMPLE vectors."""
    total = max(1, distinct.count())
    some = distinct.filter(F.pmod(F.xxhash64("name"), F.lit(1_000_000)) < max(1, int(1e6 * min(1.0, SAMPLE / total))))
    table, cells = some.select("name", "embedding").toPandas().sort_values("name"), {}
    for length, rows in table.groupby(table["embedding"].map(len)):
        points = project(np.stack(rows["embedding"]).astype(np.float64))
        wanted = min(MAX_CELLS, math.ceil(total / BLOCK))
        leaves = split_points(points, max(LEAF, math.ceil(len(points) / wanted)))
        cells[int(length)] = (np.array([points[own].mean(0) for own in leaves]), *boxes(points, leaves))
    return cells


def nearest(vectors: DataFrame, is_query: Column, count: int = NEIGHBOURS) -> DataFrame:
    """For each query row its ``count`` nearest other rows: query_id, rank from 1, vec_id, score.

    Scores are cosines of the original vectors; ties go to the smaller id. Vectors
    of different lengths are not compared. Ids are unique.
    """
    distinct = materialize(distinct_vectors(vectors, count + 1))
    lengths = {r[0] for r in distinct.select(F.size("embedding")).distinct().limit(1000).collect()}
    fitted = fit_cells(distinct)
    middle = {n: fitted.get(n, (np.zeros((1, DIMENSIONS)),))[0] for n in lengths}
    first_cell = dict(zip(sorted(lengths), np.cumsum([0, *(len(middle[n]) for n in sorted(lengths))]).tolist()))

    @F.pandas_udf("int")
    def cell_of(embedding: pd.Series) -> pd.Series:
        out = pd.Series(0, index=embedding.index, dtype="int32")
        for n, rows in embedding.groupby(embedding.map(len)):
            points = project(np.stack(rows).astype(np.float64))
            far = (points ** 2).sum(1)[:, None] - 2 * points @ middle[n].T + (middle[n] ** 2).sum(1)
            out[rows.index] = (first_cell[n] + far.argmin(1)).astype("int32")
        return out

    placed = materialize(distinct.withColumn("cell", cell_of("embedding")))
    blocks = materialize(_packed(placed, BLOCK, "b"))
    asked = vectors.filter(is_query).select("vec_id", "embedding").join(placed.select("embedding", "name", "cell"), "embedding")
    asked = materialize(asked.select("vec_id", "name"))
    queries = materialize(placed.join(asked.select("name").distinct(), "name", "left_semi").select("name", "embedding", "cell"))
    home = materialize(_search_cells(queries, blocks, count + 1))

    # Corners of the cells as they are stored: every vector lies in the box of its cell.
    corners = _corners(placed)

    @F.pandas_udf("array<int>")
    def open_cells(embedding: pd.Series, own: pd.Series, worst: pd.Series) -> pd.Series:
        out = []
        for vector, cell, score in zip(embedding, own, worst.fillna(-1.0)):
            n = len(vector)
            cells, low, high = corners[n]
            far = box_distances(project(np.asarray(vector, float)[None]), low, high)[0]
            out.append(cells[(still_possible(far / max(2 - 2 * score, 1e-12)) > 1 - CONFIDENCE) & (cells != cell)].tolist())
        return pd.Series(out)

    reach = home.groupBy(F.col("query").alias("name")).agg(
        F.when(F.count(F.lit(1)) > count, F.get(F.sort_array(F.collect_list("score"), asc=False), F.lit(count))).alias("worst"))
    visits = queries.join(reach, "name", "left").select(
        "name", "embedding", F.explode(open_cells("embedding", "cell", "worst")).alias("cell"))
    found = home.union(_search_cells(visits, blocks, count + 1))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "name")
    best = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count + 1)
    # Each vector found stands for the rows that hold it; one more than asked for, as the query's own row may be among them.
    rows = best.join(placed.select("name", "ids"), "name").select("query", "score", F.explode("ids").alias("vec_id"))
    lists = rows.groupBy(F.col("query").alias("name")).agg(
        F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id"))).alias("near"))
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, count)
    return (asked.select(F.col("vec_id").alias("query_id"), "name").join(lists, "name")
            .select("query_id", F.posexplode(others).alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.order")).alias("score")))


def _corners(placed: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per vector length the numbers of its cells and their corners; at most MAX_CELLS rows per length."""
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (length, cell), rows in batch.groupby([batch["embedding"].map(len), "cell"]):
                points = project(np.stack(rows["embedding"]).astype(np.float64))
                yield pd.DataFrame({"length": length, "cell": cell, "side": range(DIMENSIONS), "low": points.min(0), "high": points.max(0)})

    found = (placed.select("cell", "embedding").mapInPandas(run, "length int, cell int, side int, low double, high double")
             .groupBy("length", "cell", "side").agg(F.min("low").alias("low"), F.max("high").alias("high"))
             .toPandas().sort_values(["length", "cell", "side"]))
    return {int(n): (t["cell"].to_numpy()[::DIMENSIONS], *(t[c].to_numpy().reshape(-1, DIMENSIONS) for c in ("low", "high")))
            for n, t in found.groupby("length")}


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nearest rows of every QUERY_STEP-th embedding among all others."""
    return nearest(spark.read.parquet(f"{source_dir}/embeddings.parquet"), F.col("vec_id") % QUERY_STEP == 0)
