"""Hard negatives by cover trees.

For an anchor the positives are the rows of its label with the largest inner
products; hard negatives are rows of other labels that score nearly as high.
Inner products have no triangle inequality, distances do: with one more
coordinate all rows of a tree get the same length, and a smaller distance then
means a larger product.  Each node of a tree has a centre and the radius that
covers all rows below it, which bounds their scores.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.corpus import stored

_TREE = 2_048  # rows in one tree, on average
_TREES = 32  # trees in one task at most, on average
_ANCHORS = 4_096  # anchors in one task, on average
_LONGEST = 2.0**26  # length of a scaled vector up to which sums of products are exact in doubles

_TREE_SCHEMA = ("shard int, ids array<long>, rows array<long>, labels array<string>, vectors binary, width int, "
                "centres array<int>, radii array<double>, first array<int>, last array<int>")


@dataclass
class CoverTree:
    """Rows as a tree of nodes, each with a centre and the radius that covers all rows below it.

    Node 0 is the root, and the children of a node are those from ``first`` up
    to ``last``.  The first child has the same centre as its parent.
    """
    vectors: np.ndarray  # whole numbers, held as doubles
    centres: np.ndarray
    radii: np.ndarray
    first: np.ndarray
    last: np.ndarray


def build_cover_tree(vectors: np.ndarray) -> CoverTree:
    """Splits nodes level by level, into centres further apart than half the radius, until only equal rows are left."""
    squares = np.einsum("ij,ij->i", vectors, vectors)
    height = np.sqrt(squares.max(initial=0) - squares)  # the coordinate that gives all rows the same length
    distances = np.sqrt(np.maximum(2 * (squares.max(initial=0) - vectors @ vectors.T - np.outer(height, height)), 0))
    distances[distances < 0.5] = 0  # different whole numbers are at least 1 apart
    centres, radii, first, last, below = [0], [0.0], [0], [0], [np.arange(1, len(vectors))]
    for node, members in enumerate(below):  # grows meanwhile
        first[node] = last[node] = len(centres)
        if not len(members):
            continue
        apart = distances[centres[node], members]
        radii[node] = apart.max()
        near = (apart <= radii[node] / 2) & (radii[node] > 0)
        groups, left = [(centres[node], members[near])], members[~near]
        while len(left):
            near = (distances[left[0], left] <= radii[node] / 2) & (radii[node] > 0)
            near[0] = True
            groups.append((left[0], left[near][1:]))
            left = left[~near]
        centres += [centre for centre, _ in groups]
        below += [held for _, held in groups]
        for column in (radii, first, last):
            column += [0] * len(groups)
        last[node] = len(centres)
    return CoverTree(vectors, *map(np.array, (centres, radii, first, last)))


@dataclass
class Found:
    """The best rows of a window so far, as (-score, id, row), in order."""
    low: float
    high: float
    count: int
    best: list[tuple]

    def least(self) -> float:
        """The score from which a row can still be among the best."""
        return max(self.low, -self.best[-1][0]) if len(self.best) == self.count else self.low

    def offer(self, scores: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        fits = (scores >= self.least()) & (scores <= self.high)
        if fits.any():
            self.best = sorted([*self.best, *zip(-scores[fits], ids[fits], rows[fits])])[:self.count]


class Descent:
    """Searches of one tree for one anchor; the scores of opened nodes are kept between them."""

    def __init__(self, tree: CoverTree, anchor: np.ndarray, ids: np.ndarray, rows: np.ndarray, allowed: np.ndarray):
        self.tree, self.ids, self.rows, self.allowed = tree, ids, rows, allowed
        width = min(len(anchor), tree.vectors.shape[1])
        self.anchor = np.zeros(tree.vectors.shape[1])
        self.anchor[:width] = anchor[:width]
        longest = np.einsum("ij,ij->i", tree.vectors, tree.vectors).max(initial=0)
        self.squares = self.anchor @ self.anchor + longest
        self.opened: dict[int, tuple] = {}

    def open(self, node: int, children: slice) -> tuple:
        """The scores of the children's centres, and the least and largest score that a row below can have."""
        if node not in self.opened:
            scores = self.tree.vectors[self.tree.centres[children]] @ self.anchor
            away, radii = np.sqrt(np.maximum(self.squares - 2 * scores, 0)), self.tree.radii[children]
            slack = 1e-6 * self.squares + 1e-6  # for rounded distances
            self.opened[node] = (scores, (self.squares - (away + radii) ** 2) / 2 - slack,
                                 (self.squares - np.maximum(away - radii, 0) ** 2) / 2 + slack)
        return self.opened[node]

    def search(self, found: Found) -> None:
        """Adds the allowed rows of the tree to ``found``.

        The node that can hold the largest score comes first.  Nodes whose
        scores all lie outside the window are never opened.
        """
        waiting = [(0.0, -1, slice(0, 1))]
        while waiting:
            bound, node, children = heapq.heappop(waiting)
            if node >= 0 and -bound < found.least():
                break
            scores, lowest, highest = self.open(node, children)
            seen = int(node >= 0)  # the first centre is that of the parent
            new = self.tree.centres[children][seen:]
            allowed = self.allowed[new]
            found.offer(scores[seen:][allowed], self.ids[new[allowed]], self.rows[new[allowed]])
            first, last = self.tree.first[children], self.tree.last[children]
            for i in np.flatnonzero((last > first) & (lowest <= found.high) & (highest >= found.least())):
                heapq.heappush(waiting, (-highest[i], children.start + int(i), slice(first[i], last[i])))


def scaled_vectors(vectors: DataFrame, id: str, vector: str, label: str, anchor: Column, scale: int) -> DataFrame:
    """``row``, ``id``, ``label``, ``anchor`` and ``vector`` in whole numbers, for the rows that take part."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.filter(F.col(id).isNotNull() & F.col(label).isNotNull() & finite)
            .select(F.monotonically_increasing_id().alias("row"), F.col(id).cast("long").alias("id"),
                    F.col(label).cast("string").alias("label"), F.coalesce(anchor, F.lit(False)).alias("anchor"),
                    whole.alias("vector"))
            .filter(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x) <= _LONGEST**2))


def cover_trees(rows: DataFrame, trees: int, shards: int, tasks: int) -> DataFrame:
    """All rows dealt into ``trees`` cover trees, a row for each, and these into ``shards``."""
    def build(group: pd.DataFrame) -> pd.DataFrame:
        vectors = np.zeros((len(group), group["vector"].map(len).max()))
        for place, vector in zip(vectors, group["vector"]):
            place[:len(vector)] = vector
        tree = build_cover_tree(vectors)
        return pd.DataFrame({
            "shard": [group["tree"].iloc[0] % shards], "ids": [group["id"].to_numpy()], "rows": [group["row"].to_numpy()],
            "labels": [group["label"].to_numpy()], "vectors": [vectors.tobytes()], "width": [vectors.shape[1]],
            "centres": [tree.centres], "radii": [tree.radii], "first": [tree.first], "last": [tree.last]})

    return (rows.select("row", "id", "label", "vector", F.pmod(F.xxhash64("row"), F.lit(trees)).alias("tree"))
            .repartition(tasks, "tree").groupBy("tree").applyInPandas(build, _TREE_SCHEMA))


def search_trees(trees: DataFrame, shards: int, anchors: DataFrame, blocks: int, tasks: int, count: int,
                 same_label: bool) -> DataFrame:
    """The first ``count`` rows of each window of every anchor, among those of its label or of all others.

    ``anchors`` have ``row``, ``label``, ``vector``, ``lows`` and ``highs``;
    the result has ``anchor`` (its row), ``window`` (from 1), ``rank``, ``id``
    and ``score``.  Every block of anchors meets every shard of trees in one
    group, which passes on ``count`` rows of a window at most.
    """
    def search(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = {(row, i): Found(low, high, count, []) for row, lows, highs in zip(asked["row"], asked["lows"], asked["highs"])
                 for i, (low, high) in enumerate(zip(lows, highs), 1)}
        for t in held.itertuples():
            tree = CoverTree(np.frombuffer(t.vectors).reshape(-1, t.width), t.centres, t.radii, t.first, t.last)
            for a in asked.itertuples():
                allowed = ((t.labels == a.label) == same_label) & (t.rows != a.row)
                descent = Descent(tree, a.vector, t.ids, t.rows, allowed)
                for i in range(1, len(a.lows) + 1):
                    descent.search(found[a.row, i])
        flat = [(*key, id, row, -score) for key, window in found.items() for score, id, row in window.best]
        return pd.DataFrame(flat, columns=["anchor", "window", "id", "row", "score"]).astype("int64")

    def everywhere(df: DataFrame, name: str, n: int) -> DataFrame:
        return (df.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
                .repartition(tasks, "shard", "block").groupBy("shard", "block"))

    block = F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int")
    hits = (everywhere(trees, "block", blocks).cogroup(everywhere(anchors.withColumn("block", block), "shard", shards))
            .applyInPandas(search, "anchor long, window long, id long, row long, score long"))
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id", "row")
    return hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count).drop("row")


def _hundredths_up(value: Column) -> Column:
    """``value`` / 100, rounded up, in whole numbers."""
    return F.call_function("div", value + F.when(value > 0, 99).otherwise(0), F.lit(100).cast("long"))


def hard_negatives(vectors: DataFrame, anchor: Column, id: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives the rows of other labels that score nearly as high.

    ``anchor`` says which rows are anchors.  Components are multiplied by
    ``scale`` and rounded down; a score is the inner product of these numbers,
    and among equal ones the smaller id comes first.  The positives are the
    first ``positives`` other rows of the anchor's label.  The negatives are the
    first ``negatives`` rows of other labels with ``low`` to ``high`` percent
    of the positive's score.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows without an id, a label or
    a vector take no part, nor do those with a component that is NULL or not
    finite, or with a length over 2**26 after scaling.  Rows that share an id are rows of
    their own.  A shorter vector counts as if it went on with zeros.
    """
    spark = vectors.sparkSession
    rows = stored(scaled_vectors(vectors, id, vector, label, anchor, scale), "scaled-vectors")
    counts = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("anchor").alias("anchors")).first()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    trees, blocks = counts["rows"] // _TREE + 1, counts["anchors"] // _ANCHORS + 1
    shards = min(trees, max(tasks, trees // _TREES))
    built = stored(cover_trees(rows, trees, shards, tasks), "cover-trees")

    anchors = rows.filter("anchor").select("row", F.col("id").alias("anchor_id"), "label", "vector")
    everything = anchors.withColumns({"lows": F.array(F.lit(float("-inf"))), "highs": F.array(F.lit(float("inf")))})
    likes = stored(search_trees(built, shards, everything, blocks, tasks, positives, True), "positives")
    windows = likes.groupBy(F.col("anchor").alias("row")).agg(
        F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("likes"))
    asked = anchors.join(windows, "row").select(
        "row", "label", "vector", F.transform("likes", lambda p: _hundredths_up(p["score"] * low).cast("double")).alias("lows"),
        F.transform("likes", lambda p: -_hundredths_up(-p["score"] * high).cast("double")).alias("highs"))
    others = search_trees(built, shards, asked, blocks, tasks, negatives, False)
    return (others.select("anchor", F.col("window").alias("place"), "rank", F.col("id").alias("negative_id"),
                          F.col("score").alias("negative_score"))
            .join(likes.select("anchor", F.col("rank").cast("long").alias("place"), F.col("id").alias("positive_id"),
                               F.col("score").alias("positive_score")), ["anchor", "place"])
            .join(anchors.select(F.col("row").alias("anchor"), "anchor_id"), "anchor")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
