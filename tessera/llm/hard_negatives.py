"""Hard negatives by inner product: for an anchor and a positive, the best rows of another label within a band.

Candidates get one more component, which gives them all the same length. Then a larger
inner product is a smaller angle, and a cover tree applies: every node has a centre and
a covering radius, the largest angle to a row below it. Centre and radius bound the
inner products of all rows below, so a search opens the most promising leaves first,
skips nodes outside its window and stops when no leaf can improve its result. Rows in
opened leaves are compared exactly, in integers.

Anchors are held in groups of about ANCHORS while the candidates stream past, in
batches that each get a tree. So no task holds more than a group and a batch, and the
rows sent grow with the number of groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.session import materialize

POSITIVES, NEGATIVES = 5, 3
FROM_PERCENT, TO_PERCENT = 50, 95  # of the positive's score
ANCHORS = 4096  # searches held in one task
SLICE = 100_000  # candidates that stream past a group in one task
LEAF, CHILDREN = 64, 8
SLACK = 1e-6  # angles are rounded, so nodes count as slightly larger
EXACT = 2 ** 53  # doubles are exact integers up to here
NONE, LAST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
FOUND = "anchor bigint, positive bigint, candidate bigint, score bigint"


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows; results must fit 64 bits."""
    largest = [float(np.abs(x.astype(np.float64)).max(initial=0)) for x in (a, b)]
    if largest[0] * largest[1] * a.shape[1] < EXACT:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return (a.astype(object) @ b.astype(object).T).astype(np.int64)


@dataclass
class CoverTree:
    """Nodes level by level: centres (rows of the unit sphere), covering radii and parents; leaves hold row numbers."""

    length: float
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)
    leaves: list[np.ndarray] = field(default_factory=list)


def _angles(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(points @ centre, -1, 1))


def _children(points: np.ndarray, own: np.ndarray) -> list[np.ndarray]:
    """Split rows among CHILDREN centres, each the row farthest from those before; its rows are the nearest ones.

    So centres lie at least as far apart as the radius that covers all rows.
    """
    nearest, which = np.full(len(own), np.inf), np.zeros(len(own), int)
    centre = 0
    for child in range(CHILDREN):
        far = _angles(points[own], points[own[centre]])
        which[far < nearest] = child
        nearest = np.minimum(nearest, far)
        centre = int(nearest.argmax())
        if nearest[centre] <= SLACK:
            break
    return [own[which == child] for child in range(CHILDREN) if (which == child).any()]


def cover_tree(vectors: np.ndarray) -> CoverTree:
    """The tree over integer rows, lengthened to the longest one."""
    real = vectors.astype(np.float64)
    squares = (real ** 2).sum(1)
    tree = CoverTree(math.sqrt(squares.max(initial=0)) or 1.0)
    points = np.column_stack([real, np.sqrt(np.maximum(tree.length ** 2 - squares, 0))]) / tree.length
    nodes = [(0, np.arange(len(points)))]
    while nodes:
        centres = np.array([points[own[0]] for _, own in nodes])
        radii = np.array([_angles(points[own], points[own[0]]).max() for _, own in nodes])
        leaf, below = np.full(len(nodes), -1), []
        for number, (_, own) in enumerate(nodes):
            parts = _children(points, own) if len(own) > LEAF else [own]
            if len(parts) > 1:
                below += [(number, part) for part in parts]
            else:
                leaf[number] = len(tree.leaves)
                tree.leaves.append(own)
        tree.levels.append((centres, radii, np.array([parent for parent, _ in nodes]), leaf))
        nodes = below
    return tree


def _reachable(tree: CoverTree, asked: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The largest score each search can meet in each leaf, -inf where its window lies outside the leaf or a node above."""
    lengths = np.linalg.norm(asked, axis=1)
    points = np.column_stack([asked / np.maximum(lengths, 1e-300)[:, None], np.zeros(len(asked))])
    scale, best = (lengths * tree.length)[:, None], np.full((len(asked), len(tree.leaves)), -np.inf)
    above = np.ones((len(asked), 1), bool)
    for centres, radii, parents, leaf in tree.levels:
        angles, margin = np.arccos(np.clip(points @ centres.T, -1, 1)), scale * SLACK + 0.5
        most = scale * np.cos(np.maximum(angles - radii - SLACK, 0)) + margin
        least = scale * np.cos(np.minimum(angles + radii + SLACK, np.pi)) - margin
        above = above[:, parents] & (most >= low[:, None]) & (least <= high[:, None])
        best[:, leaf[leaf >= 0]] = np.where(above, np.minimum(most, high[:, None]), -np.inf)[:, leaf >= 0]
    return best


@dataclass
class Searches:
    """A group of searches and the best candidates found so far, best first; ties go to the smaller id."""

    rows: pd.DataFrame
    same_label: bool
    count: int

    def __post_init__(self) -> None:
        self.vectors = np.stack(self.rows["embedding"]).astype(np.int64)
        self.anchors, self.labels = self.rows["id"].to_numpy(), self.rows["label"].to_numpy()
        self.low, self.high = self.rows["low"].to_numpy(), self.rows["high"].to_numpy()
        self.scores = np.full((len(self.rows), self.count), NONE)
        self.ids = np.full((len(self.rows), self.count), LAST)
        self.compared = 0

    def take(self, candidates: pd.DataFrame) -> None:
        for label, rows in candidates.groupby("label"):
            asking = np.flatnonzero((self.labels == label) == self.same_label)
            if len(asking):
                self._search(asking, np.stack(rows["embedding"]).astype(np.int64), rows["id"].to_numpy())

    def _search(self, asking: np.ndarray, vectors: np.ndarray, ids: np.ndarray) -> None:
        tree = cover_tree(vectors)
        reach = _reachable(tree, self.vectors[asking].astype(np.float64), self.low[asking], self.high[asking])
        order = (-reach).argsort(1)
        for step in range(len(tree.leaves)):
            leaves = order[:, step]
            bound = reach[np.arange(len(asking)), leaves]
            going = (bound > -np.inf) & (bound >= self.scores[asking, -1])
            asking, order, reach, leaves = asking[going], order[going], reach[going], leaves[going]
            if not len(asking):
                return
            for leaf in np.unique(leaves):
                self._verify(asking[leaves == leaf], vectors[tree.leaves[leaf]], ids[tree.leaves[leaf]])

    def _verify(self, asking: np.ndarray, vectors: np.ndarray, ids: np.ndarray) -> None:
        scores = products(self.vectors[asking], vectors)
        self.compared += scores.size
        fits = (scores >= self.low[asking, None]) & (scores <= self.high[asking, None]) & (ids != self.anchors[asking, None])
        scores = np.concatenate([self.scores[asking], np.where(fits, scores, NONE)], 1)
        names = np.concatenate([self.ids[asking], np.broadcast_to(ids, fits.shape)], 1)
        top = np.lexsort((names, np.where(scores == NONE, LAST, -scores)))[:, :self.count]
        self.scores[asking], self.ids[asking] = np.take_along_axis(scores, top, 1), np.take_along_axis(names, top, 1)

    def result(self) -> pd.DataFrame:
        which, rank = np.nonzero(self.scores != NONE)
        return pd.DataFrame({"anchor": self.anchors[which], "positive": self.rows["positive"].to_numpy()[which],
                             "candidate": self.ids[which, rank], "score": self.scores[which, rank]})


def _best(searches: DataFrame, candidates: DataFrame, same_label: bool, count: int) -> DataFrame:
    """The ``count`` best candidates of each search (id, positive, label, embedding, low, high), with their rank."""
    groups = max(1, math.ceil(searches.count() / ANCHORS))
    slices = max(1, math.ceil(candidates.count() / SLICE), candidates.sparkSession.sparkContext.defaultParallelism // groups)
    own_group, own_slice = (F.pmod(F.xxhash64("id"), F.lit(n)).cast("int") for n in (groups, slices))
    columns = ["size", "group", "slice", "kind", "label", "id", "positive", "embedding", "low", "high"]
    sent = [side.withColumns({"kind": F.lit(kind), "size": F.size("embedding"), "group": group, "slice": part}).select(columns)
            for kind, side, group, part in (
                (0, searches, own_group, F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))),
                (1, candidates.withColumns({c: F.lit(0).cast("bigint") for c in ("positive", "low", "high")}),
                 F.explode(F.sequence(F.lit(0), F.lit(groups - 1))), own_slice))]

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, waiting, current = None, [], None
        for batch in batches:
            for part, rows in batch.groupby(["size", "group", "slice", "kind"]):
                if part[:3] != key:
                    if current:
                        yield current.result()
                    key, waiting, current = part[:3], [], None
                if part[3] == 0:
                    waiting.append(rows)
                elif waiting or current:
                    current = current or Searches(pd.concat(waiting, ignore_index=True), same_label, count)
                    waiting = []
                    current.take(rows)
        if current:
            yield current.result()

    dealt = sent[0].union(sent[1]).repartition(groups * slices, "size", "group", "slice")
    found = dealt.sortWithinPartitions("size", "group", "slice", "kind", "label").mapInPandas(run, FOUND)
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "candidate")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """For each anchor row and each of its positives, the first NEGATIVES rows of another label within the band.

    ``vectors`` holds vec_id, label and embedding, a list of integers. An anchor's positives
    are the POSITIVES other rows of its label with the largest inner products. The band runs
    from FROM_PERCENT to TO_PERCENT of the positive's score, so positives with a negative
    score have no negatives. Ties go to the smaller id. Returns anchor_id, positive_id, rank
    (from 1), negative_id, positive_score and negative_score. Rows with a null id or label, or
    with a null, empty or partly null vector take no part; vectors of different lengths are not
    compared; other columns are ignored. An id that stands twice counts once per vector.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull()) & (F.size("embedding") > 0)
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & whole)
    anchors = usable.filter(is_anchor)
    # Equal rows of a label differ only by id, and no search returns more than POSITIVES of them beside its own anchor.
    place = F.row_number().over(Window.partitionBy("label", "embedding").orderBy("vec_id"))
    columns = [F.col("vec_id").cast("bigint").alias("id"), "label", F.col("embedding").cast("array<bigint>").alias("embedding")]
    candidates = materialize(usable.select("vec_id", "label", "embedding").withColumn("place", place)
                             .filter(F.col("place") <= max(POSITIVES + 1, NEGATIVES)).select(columns))
    anchors = materialize(anchors.select(columns))
    open_end = F.lit(2 ** 62)
    first = anchors.withColumns({"positive": F.lit(0).cast("bigint"), "low": -open_end, "high": open_end})
    positives = materialize(_best(first, candidates, True, POSITIVES).select(
        F.col("anchor").alias("id"), F.col("candidate").alias("positive"), F.col("score").alias("positive_score")))
    percent = F.col("positive_score").cast("decimal(20,0)") / 100
    band = {"low": F.ceil(percent * FROM_PERCENT).cast("bigint"), "high": F.floor(percent * TO_PERCENT).cast("bigint")}
    second = positives.withColumns(band).filter("low <= high").join(anchors, "id")
    return (_best(second, candidates, False, NEGATIVES)
            .join(positives.select(F.col("id").alias("anchor"), "positive", "positive_score"), ["anchor", "positive"])
            .select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
                    F.col("candidate").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
