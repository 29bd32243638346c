"""Packing texts of similar length into batches with little padding.

Every text of a bucket is padded to the bucket's longest.  Dynamic programming
over the histogram of all lengths finds the bucket boundaries with the least
padding.  Within a bucket, batches take as many texts as the token budget allows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.corpus import stored, text_or_empty

_SLICE = 50_000  # texts of a bucket that are put in order together
_EXACT = 512  # up to here each length has its own bin in the histogram
_STEPS = 128  # bins from one power of two to the next above that


def tokens(text: Column) -> Column:
    """The text cut before each run of white space, so that the parts joined give the text again."""
    filled = text_or_empty(text)
    return F.when(filled == "", F.array().cast("array<string>")).otherwise(F.split(filled, r"(?<=\S)(?=\s)"))


def pieces(docs: DataFrame, text: str, carry: list[str], budget: int) -> DataFrame:
    """Texts with their number of tokens; those over the budget in several pieces.

    Joined in the order of ``piece`` the pieces give the text again.  NULL and
    empty texts are one piece of no tokens.
    """
    parts = docs.select(*carry, F.col(text).alias("text"), tokens(F.col(text)).alias("tokens"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("tokens"), F.lit(1)), F.lit(budget))
    cut = F.transform(starts, lambda at: F.struct(
        (at - 1).alias("start"), F.least(F.size("tokens") - at + 1, F.lit(budget)).alias("n_tokens"),
        F.when(F.size("tokens") <= budget, F.col("text"))
        .otherwise(F.array_join(F.slice("tokens", at, F.lit(budget)), "")).alias("text")))
    return parts.select(*carry, F.posexplode(cut).alias("piece", "cut")).select(*carry, "piece", "cut.*")


def length_bin(length: Column) -> Column:
    """A bin for each length up to 512, then 128 bins for each doubling."""
    above = F.floor(F.log2(F.greatest(length, F.lit(_EXACT)) / _EXACT) * _STEPS) + _EXACT
    return F.when(length <= _EXACT, length).otherwise(above + 1).cast("int")


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The longest length of each bucket, for the least padding in total.

    ``lengths`` ascend; ``counts`` are the texts of each.  Padded tokens of a
    bucket are its texts times its longest length, and the total of the
    padded tokens is what the dynamic programme minimises.
    """
    n = len(lengths)
    before = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    least = np.full(n + 1, np.inf)
    least[0] = 0.0
    choices = []
    for _ in range(min(buckets, n)):
        # cost[i, j]: the first i lengths in earlier buckets, lengths i to j in this one
        cost = least[:n, None] + np.where(np.arange(n)[:, None] <= np.arange(n)[None, :],
                                          (before[None, 1:] - before[:n, None]) * lengths[None, :], np.inf)
        choices.append(cost.argmin(axis=0))
        least = np.concatenate([[0.0], cost.min(axis=0)])
    bounds, end = [], n
    for choice in reversed(choices):
        if end == 0:
            break
        bounds.append(int(lengths[end - 1]))
        end = int(choice[end - 1])
    return bounds[::-1]


def pack(docs: DataFrame, text: str = "text", carry: tuple[str, ...] = ("doc_id",), buckets: int = 12,
         budget: int = 8_192) -> DataFrame:
    """Every text in a batch of at most ``budget`` tokens, padding included.

    Returns ``carry``, ``piece``, ``start`` and ``n_tokens`` (texts longer than
    the budget are cut into pieces; tokens are words with the white space
    before them), ``text`` (the piece), ``bucket``, ``padded_to``, and the
    batch as ``slice`` and ``batch``: batches fill up within slices of a bucket, so a
    bucket with a large share of the texts is spread over many tasks.  NULL
    and empty texts have no tokens and share batches of the first bucket.
    """
    cut = stored(pieces(docs, text, list(carry), budget), "pieces")
    # At most one bin per length up to 512 and 128 more for each doubling up to the budget.
    bins = (cut.groupBy(length_bin(F.col("n_tokens")).alias("bin"))
            .agg(F.max("n_tokens").alias("longest"), F.count(F.lit(1)).alias("n")).toPandas().sort_values("bin"))
    lengths, counts = bins["longest"].to_numpy(np.int64), bins["n"].to_numpy(np.int64)
    bounds = best_boundaries(lengths, counts, buckets) or [0]
    sizes = np.diff([0, *(counts[lengths <= b].sum() for b in bounds)])

    def per_bucket(values: list[int]) -> Column:
        return F.get(F.array(*map(F.lit, values)), F.col("bucket"))

    fits = [max(budget // max(b, 1), 1) for b in bounds]
    bucket = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b < F.col("n_tokens")))
    spread = F.xxhash64(*carry, "piece", F.length("text"))
    order = Window.partitionBy("bucket", "slice").orderBy("n_tokens", *carry, "piece")
    return (cut.withColumn("bucket", bucket)
            .withColumn("padded_to", per_bucket(bounds))
            .withColumn("slice", F.pmod(spread, per_bucket([int(n) // _SLICE + 1 for n in sizes])).cast("int"))
            .withColumn("batch", F.floor((F.row_number().over(order) - 1) / per_bucket(fits))))
