"""Near-duplicates by consistent weighted sampling.

A text is a bag of shingles, five words each, weighted by TF-IDF.  Improved
consistent weighted sampling draws a signature from the bag: two texts agree
in each value with a probability equal to their weighted Jaccard similarity.
Texts that agree in a whole band of values are candidates, and the weighted
Jaccard similarity of their full texts decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.corpus import ROW, stored

_BANDS, _BAND = 10, 3  # bands, and values in each
_COMMON = 0.01  # share of documents from which a shingle weighs less
_FEW = 10  # documents that are too few to call a shingle common
_SMALL = 64  # texts in a band up to which pairs of them become rows
_GROUP = 1_000  # texts of a band that one task gets when bands are joined, on average
_TOGETHER = 512  # texts of a larger band that one task compares with as many others
_WINDOW = 4_000_000  # shingles counted together in one task
_BLOCK = 1 << 20  # bytes of text hashed together

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FAMILY = np.random.default_rng(11).integers(1 << 62, 1 << 63, 8, np.uint64) | np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def _word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in ``data`` and where they start."""
    letters = np.frombuffer(data, np.uint8)
    space = np.concatenate([[True], (letters == 32) | ((letters >= 9) & (letters <= 13)), [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    base = 0x100000001B3
    sums = np.concatenate([np.zeros(1, np.uint64),
                           np.cumsum((letters.astype(np.uint64) + np.uint64(1)) * _powers(base, len(letters)))])
    # Dividing by the power at the start makes equal words equal wherever they stand.
    inverse = _powers(pow(base, -1, 2**64), len(letters))
    return _mixed((sums[ends] - sums[starts]) * inverse[starts]), starts


def shingles(texts: pd.Series, words: int = 5) -> Iterator[np.ndarray]:
    """For each text the hashes of its runs of ``words`` words, in order.

    Case doesn't count.  A shorter text is one shingle, one without words none.
    """
    encoded = [text.lower().encode() for text in texts]
    first = 0
    while first < len(encoded):
        last, size = first + 1, len(encoded[first])
        while last < len(encoded) and size + len(encoded[last]) < _BLOCK:
            size += len(encoded[last])
            last += 1
        part = encoded[first:last]
        hashes, starts = _word_hashes(b" ".join(part) + b" ")
        bounds = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in part)]))
        runs = np.zeros(len(hashes), np.uint64)
        for i in range(words):
            runs[:len(hashes) - i] += hashes[i:] * np.uint64(2 * i + 3)
        runs = _mixed(runs)
        for low, high in zip(bounds[:-1], bounds[1:]):
            if high - low >= words:
                yield runs[low:high - words + 1]
            else:
                yield _mixed((hashes[low:high] * np.arange(3, 3 + 2 * (high - low), 2, dtype=np.uint64))
                             .sum(keepdims=True, dtype=np.uint64)) if high > low else hashes[:0]
        first = last


@dataclass(frozen=True)
class ShingleWeights:
    """Inverse document frequencies of the common shingles; all others weigh ``rare``."""
    hashes: np.ndarray
    weights: np.ndarray
    rare: float = 1.0

    def bag(self, run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct shingles of a text in order, and their TF-IDF weights."""
        distinct, counts = np.unique(run, return_counts=True)
        idf = np.full(len(distinct), self.rare)
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, distinct), len(self.hashes) - 1)
            common = self.hashes[at] == distinct
            idf[common] = self.weights[at[common]]
        return distinct, counts * idf

    def elements(self, run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bag with every repeat of a shingle as an element of its own: what two texts share adds up."""
        distinct, weights = self.bag(run)
        counts = np.unique(run, return_counts=True)[1]
        repeat = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
        return np.repeat(distinct, counts) + repeat.astype(np.uint64) * _MIX, np.repeat(weights / counts, counts)

    def similarity(self, a: np.ndarray, b: np.ndarray) -> float:
        """Weighted Jaccard similarity of two texts' shingles."""
        (in_a, weights_a), (in_b, weights_b) = self.bag(a), self.bag(b)
        _, at_a, at_b = np.intersect1d(in_a, in_b, assume_unique=True, return_indices=True)
        shared = np.minimum(weights_a[at_a], weights_b[at_b]).sum()
        return float(shared / max(weights_a.sum() + weights_b.sum() - shared, 1e-9))


def _families(runs: list[np.ndarray]) -> list[np.ndarray]:
    """The distinct shingles of each family of texts that have much in common, from those of each text.

    A text belongs with those that share the most frequent of its least hashes.
    """
    least = np.array([(run * _FAMILY[:, None]).min(axis=1) for run in runs])
    _, at, n = np.unique(least, return_inverse=True, return_counts=True)
    at = at.reshape(least.shape)
    family = at[np.arange(len(runs)), n[at].argmax(axis=1)]
    order = np.argsort(family, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(family[order])) + 1)
    return [runs[g[0]] if len(g) == 1 else np.unique(np.concatenate([runs[i] for i in g])) for g in groups]


def common_shingles(texts: DataFrame) -> ShingleWeights:
    """Inverse document frequencies, counted over all documents.

    Texts that have much in common count as one; else a large group of copies
    would make its own shingles light, and its near-copies seem different.
    Shingles that 1% of the documents hold, or fewer, weigh as if 1% did.
    Each task counts windows of documents and passes on what at least a
    quarter of that share of them hold, so no count is short by more.  Four
    hundred times the shingles of a mean document bounds what a window passes on.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs: list[np.ndarray] = []
        size = 0

        def passed_on() -> pd.DataFrame:
            families = _families(runs)
            found, n = np.unique(np.concatenate(families), return_counts=True)
            often = n >= _COMMON / 4 * len(families)
            # The row without a shingle says how many there are in all.
            return pd.DataFrame({"shingle": pd.array([None, *found[often].view(np.int64)], "Int64"),
                                 "n": np.append(len(families), n[often])})

        for batch in batches:
            for run in shingles(batch["text"]):
                if len(run):
                    runs.append(np.unique(run))
                    size += len(runs[-1])
                if size >= _WINDOW:
                    yield passed_on()
                    runs, size = [], 0
        if runs:
            yield passed_on()

    passed = stored(texts.select("text").mapInPandas(count, "shingle long, n long"), "shingle-counts")
    total = passed.filter("shingle IS NULL").agg(F.sum("n")).first()[0] or 0
    least = max(_COMMON * total, _FEW)
    counted = (passed.filter("shingle IS NOT NULL").groupBy("shingle").agg(F.sum("n").alias("n"))
               .filter(F.col("n") > least).toPandas())  # at most a hundred times the shingles of a mean document
    hashes = counted["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    # A shingle that every document holds still weighs a little.
    idf = np.log1p(total / counted["n"].to_numpy(np.float64))
    return ShingleWeights(hashes[order], idf[order], float(np.log1p(max(total, 1) / least)))


class Sampler:
    """Improved consistent weighted sampling with tabulated random numbers."""

    def __init__(self, values: int, seed: int = 7):
        random = np.random.default_rng(seed)
        self.r = random.gamma(2, 1, 1 << 16)
        self.log_c = np.log(random.gamma(2, 1, 1 << 16))
        self.beta = random.random(1 << 16)
        self.multipliers = random.integers(1 << 62, 1 << 63, values, np.uint64) | np.uint64(1)

    def signature(self, distinct: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """One value per multiplier; equal with the probability of the weighted Jaccard similarity."""
        at = (distinct * self.multipliers[:, None]) >> np.uint64(48)
        r, beta = self.r[at], self.beta[at]
        t = np.floor(np.log(weights) / r + beta)
        least = (self.log_c[at] - r * (t - beta + 1)).argmin(axis=1)
        step = t[np.arange(len(t)), least].astype(np.int64).view(np.uint64)
        return (_mixed(distinct[least] + step * _MIX) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def signatures(texts: DataFrame, weights: ShingleWeights) -> DataFrame:
    """``_row``, ``id``, ``copy`` (equal for texts of the same words) and ``signature``; no signature without words."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sampler = Sampler(_BANDS * _BAND)
        for batch in batches:
            copies, signed = [], []
            for run in shingles(batch["text"]):
                place = np.arange(1, len(run) + 1, dtype=np.uint64)
                copies.append(np.array([(run * _mixed(place * m)).sum(dtype=np.uint64) for m in (_MIX, ~_MIX)]).tobytes())
                signed.append(sampler.signature(*weights.bag(run)) if len(run) else None)
            yield pd.DataFrame({ROW: batch[ROW], "id": batch["id"], "copy": copies, "signature": signed})

    return texts.mapInPandas(sign, f"{ROW} long, id long, copy binary, signature array<int>")


def band_members(distinct: DataFrame) -> DataFrame:
    """``band`` and ``node`` for every band of every distinct text."""
    keys = F.transform(F.sequence(F.lit(0), F.lit(_BANDS - 1)),
                       lambda i: F.xxhash64(i, F.slice("signature", i * _BAND + 1, F.lit(_BAND))))
    return distinct.select("node", F.explode(keys).alias("band"))


def shared_bands(members: DataFrame) -> DataFrame:
    """The members of bands with several texts: ``band``, its ``size``, ``part``, ``node`` and ``degree``.

    The degree sums up the sizes of a node's bands.  The text that all
    others of a group come from shares more bands than its copies do.  Large
    bands are dealt into parts, so that no join takes one into a single task.
    """
    sizes = members.groupBy("band").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    # No more than a thousand bands can hold a thousandth of all members; these go to every task.
    large = F.col("size") > F.greatest(F.lit(_GROUP), F.lit(members.count() / 1_000))
    known = members.join(F.broadcast(sizes.filter(large).select("band", F.col("size").alias("large"))), "band", "left")
    shared = (known.filter("large IS NOT NULL").withColumnRenamed("large", "size")
              .unionByName(known.filter("large IS NULL").drop("large").join(sizes.filter(~large), "band")))
    shared = stored(shared.withColumn("part", F.pmod(F.xxhash64("node"), _parts())), "shared-bands")
    return shared.join(shared.groupBy("node").agg(F.sum("size").alias("degree")), "node")


def _parts() -> Column:
    """Into how many parts a band of a given ``size`` is dealt."""
    return F.ceil(F.col("size") / _GROUP)


def with_band_values(members: DataFrame, values: DataFrame) -> DataFrame:
    """``members`` joined with ``values``, which has one row per ``band`` and its ``size``; each part gets a copy."""
    everywhere = values.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), _parts() - 1))).drop("size")
    return members.join(everywhere, ["band", "part"])


def pairs_with_centre(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of each member of a band and the band's text of the highest degree."""
    centres = members.groupBy("band", "size").agg(F.max(F.struct("degree", "node")).alias("centre"))
    return (with_band_values(members, centres).filter(F.col("node") != F.col("centre.node"))
            .select(F.least("node", "centre.node").alias("a"), F.greatest("node", "centre.node").alias("b")).distinct())


def verified(pairs: DataFrame, texts: DataFrame, weights: ShingleWeights, similarity: float) -> DataFrame:
    """Those of the distinct ``pairs`` (a, b) whose texts are similar enough."""
    @F.pandas_udf("double")
    def measure(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([weights.similarity(x, y) for x, y in zip(shingles(a), shingles(b))], dtype=float)

    def side(name: str) -> DataFrame:
        return texts.select(F.col(ROW).alias(name), F.col("text").alias(f"text_{name}"))

    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .filter(measure("text_a", "text_b") >= similarity).select("a", "b"))


def joining_pairs(runs: list[np.ndarray], classes: np.ndarray, some: np.ndarray, others: np.ndarray,
                  weights: ShingleWeights, similarity: float) -> Iterator[tuple[int, int]]:
    """Pairs of similar texts, one of ``some`` and one of ``others``, that join all classes which such pairs connect.

    Every text of ``some`` is compared with all ``others`` at once, through
    the list of texts that hold each shingle.  ``classes`` is kept up to date.
    """
    if not len(some) or not len(others):
        return
    bags = [weights.elements(runs[i]) for i in others]
    totals = np.array([w.sum() for _, w in bags])
    held = np.concatenate([e for e, _ in bags])
    order = np.argsort(held)
    held, holders = held[order], np.repeat(np.arange(len(others)), [len(e) for e, _ in bags])[order]
    for i in some:
        if (classes[others] == classes[i]).all():
            continue
        own, own_weights = weights.elements(runs[i])
        ends = np.searchsorted(held, own, "right")
        n = ends - np.searchsorted(held, own)
        at = np.repeat(ends - np.cumsum(n), n) + np.arange(n.sum())
        shared = np.bincount(holders[at], np.repeat(own_weights, n), len(others))
        similar = shared / np.maximum(own_weights.sum() + totals - shared, 1e-9)
        # Sums in another order differ in their last digits; the plain measure decides.
        near = np.flatnonzero((similar > similarity - 1e-9) & (classes[others] != classes[i]))
        for j in others[near[np.argsort(-similar[near])]]:
            if classes[i] != classes[j] and weights.similarity(runs[i], runs[j]) >= similarity:
                yield i, j
                classes[classes == classes[j]] = classes[i]


def links_in_bands(placed: DataFrame, texts: DataFrame, weights: ShingleWeights, similarity: float) -> DataFrame:
    """Links (a, b) between all components of a band that similar texts connect.

    All texts of different components are compared.  A large band is dealt
    into blocks, and each task compares two of them, so no pair becomes a row.
    """
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        runs, classes = list(shingles(group["text"])), group["component"].to_numpy().copy()
        # Texts of one component needn't be compared with each other; the largest saves most.
        found, n = np.unique(classes, return_counts=True)
        apart, first = classes != found[n.argmax()], (group["block"] == group["x"]).to_numpy()
        if first.all():
            rounds = [(apart, first)]
        else:
            rounds = [(apart & first, ~first), (apart & ~first, ~apart & first)]
        links = [pair for some, others in rounds
                 for pair in joining_pairs(runs, classes, np.flatnonzero(some), np.flatnonzero(others), weights, similarity)]
        nodes = group["node"].to_numpy()[np.array(links, int).reshape(-1, 2)]
        return pd.DataFrame({"a": nodes.min(axis=1), "b": nodes.max(axis=1)})

    blocks = F.ceil(F.col("size") / _TOGETHER)
    return (placed.select("band", "node", "component", blocks.alias("blocks"), F.pmod(F.xxhash64("node"), blocks).alias("block"))
            .join(texts.select(F.col(ROW).alias("node"), "text"), "node")
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .select("band", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"),
                    "block", "node", "component", "text")
            .groupBy("band", "x", "y").applyInPandas(compare, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", similarity: float = 0.8,
                    row: str | None = None) -> DataFrame:
    """The class of near-duplicates that every document belongs to.

    Returns id, ``_row``, class_id, class_size and kept for every row.
    Classes are connected by similarities of at least ``similarity``; the row
    with the smallest id is kept and names the class (rows without id come
    last, rows that share an id go by row number).  Texts of the same words
    are one text here, up to case and white space.  A text without words is a
    class of its own.

    In every band each text is compared with the band's centre.  All texts of
    a band that are in different classes after that are compared with each other.
    """
    place = F.col(row) if row else F.monotonically_increasing_id()
    texts = docs.select(place.alias(ROW), F.col(id).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    if not row:
        texts = stored(texts, "texts")
    weights = common_shingles(texts)
    signed = stored(signatures(texts, weights), "signatures")
    copies = signed.filter("signature IS NOT NULL").groupBy("copy")
    distinct = stored(copies.agg(F.min(ROW).alias("node"), F.first("signature").alias("signature")), "distinct")
    members = stored(shared_bands(stored(band_members(distinct), "bands")), "band-members")
    links = stored(verified(pairs_with_centre(members), texts, weights, similarity), "links")

    classes = connected_components(links)
    placed = stored(members.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node")), "placed")
    first = placed.groupBy("band", "size").agg(F.max(F.struct("degree", "node", "component"))["component"].alias("first"))
    left = with_band_values(placed, first).filter(F.col("component") != F.col("first")).drop("first")
    large = F.col("size") > _SMALL
    x, y = left.filter(~large).alias("x"), placed.filter(~large).alias("y")
    apart = (F.col("x.band") == F.col("y.band")) & (F.col("x.component") != F.col("y.component"))
    crossing = x.join(y, apart).select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
    crossing = stored(crossing.distinct(), "crossing-pairs")
    mixed = with_band_values(placed.filter(large), left.filter(large).select("band", "size").distinct())
    links = (links.union(stored(verified(crossing, texts, weights, similarity), "crossing-links"))
             .union(stored(links_in_bands(mixed, texts, weights, similarity), "large-band-links")))

    nodes = distinct.select("copy", "node").join(connected_components(links), "node", "left")
    grouped = stored(signed.join(nodes, "copy", "left")
                     .select(ROW, "id", F.coalesce("component", "node", ROW).alias("class")), "classes")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", ROW))
    named = grouped.groupBy("class").agg(first.alias("first"), F.count(F.lit(1)).alias("class_size"))
    return (grouped.join(named, "class")
            .select("id", grouped[ROW], F.col("first.id").alias("class_id"), "class_size",
                    (grouped[ROW] == F.col(f"first.{ROW}")).alias("kept")))
