"""Mixing sources to target weights by pivotal dependent rounding.

Each document of a source should be taken the same fractional number of
times.  Its whole part is taken for certain; the fractions left over are
settled in pairs: words move at random from one document of a pair to the
other, until one of the two is taken wholly or not at all.  A pair's
expected words never change and neither does their sum, so every source
ends within one document of its target.  Documents are settled in small
chunks; what is left of each chunk, one document, goes up a tree of chunks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.corpus import let, stored

_CHUNK = 128  # documents settled together


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """One row per source: ``source_size``, ``n_docs`` and ``target``.

    Sources in code point order (NULL last) take ``weights`` in turn and
    share ``share`` times all sizes by them.  No target exceeds ``most``
    times its source's size; the excess goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sources.withColumns({
        "weight": F.get(F.array(*map(F.lit, weights)), (turn % len(weights)).cast("int")),
        "cap": F.col("source_size") * most,
        "total": F.sum("source_size").over(Window.partitionBy()) * share,
    }).withColumn("full_at", F.col("cap") / F.col("weight"))
    # Sources fill up in the order of cap / weight.  The level is what a weight
    # of 1 gets if exactly the sources before this one are full.
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    levelled = weighed.withColumn("level", (F.col("total") - full) / sharing)
    level = F.max(F.when(F.col("level") < F.col("full_at"), F.col("level"))).over(Window.partitionBy())
    target = F.coalesce(F.least(F.col("cap"), level * F.col("weight")), F.col("cap"))
    return levelled.select("source", "source_size", "n_docs", target.cast("double").alias("target"))


def _settle(held: Column, item: Column) -> Column:
    """One pairing: who is settled, at how many copies, and who stays open with which fraction."""
    held_words, item_words = held["size"], item["size"]
    moves = F.struct(
        F.least((1 - held["x"]) * held_words, item["x"] * item_words).alias("to_held"),
        F.least(held["x"] * held_words, (1 - item["x"]) * item_words).alias("to_item"))

    def draw(m: Column) -> Column:
        gains = item["u"] * (m["to_held"] + m["to_item"]) < m["to_item"]
        return F.struct(
            gains.alias("held_gains"),
            F.when(gains, m["to_held"]).otherwise(-m["to_item"]).alias("moved"),
            F.when(gains, (1 - held["x"]) * held_words <= item["x"] * item_words)
            .otherwise(held["x"] * held_words <= (1 - item["x"]) * item_words).alias("held_ends"))

    def after(d: Column) -> Column:
        def left(of: Column, x: Column) -> Column:
            return of.withField("x", F.greatest(F.lit(0.0), F.least(F.lit(1.0), x)))

        copy = F.when(d["held_gains"] == d["held_ends"], 1).otherwise(0)
        return F.struct(
            F.when(d["held_ends"], left(item, item["x"] - d["moved"] / item_words))
            .otherwise(left(held, held["x"] + d["moved"] / held_words)).alias("held"),
            F.when(d["held_ends"], held).otherwise(item).withField("x", copy.cast("double")).alias("ended"))

    return let(let(moves, draw), after)


def pivotal_copies(docs: DataFrame) -> DataFrame:
    """Rounds fractional copies: returns ``row`` and ``x``, now 0 or 1.

    ``docs`` has the columns ``source``, ``key`` (long, spreads the rows
    evenly), ``size`` (positive), ``x`` (fraction of a copy) and ``row`` (a
    struct that is carried along).
    """
    level, open_, ended = 0, docs, []
    while True:
        counts = open_.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
        most = counts.agg(F.max("n")).first()[0] or 0
        if most <= 1:
            break
        chunks = F.ceil(F.col("n") / _CHUNK)
        uniform = (F.xxhash64("key", F.lit(level), F.lit("draw")).bitwiseAND(2**52 - 1) / 2.0**52)
        dealt = (open_.alias("d").join(counts.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")))
                 .select("d.source", F.pmod(F.xxhash64("key", F.lit(level)), chunks).alias("chunk"),
                         F.struct("key", "size", "x", uniform.alias("u"), "row").alias("doc")))
        in_order = F.sort_array(F.collect_list("doc"))
        chunked = dealt.groupBy("source", "chunk").agg(in_order.alias("docs"))
        nothing = F.filter(F.col("docs"), lambda d: F.lit(False))
        start = F.struct(F.col("docs")[0].alias("held"), nothing.alias("ended"))

        def step(state: Column, item: Column) -> Column:
            return let(_settle(state["held"], item), lambda s: F.struct(
                s["held"].alias("held"), F.concat(state["ended"], F.array(s["ended"])).alias("ended")))

        rest = F.slice("docs", F.lit(2), F.size("docs"))
        settled = stored(chunked.select("source", F.aggregate(rest, start, step).alias("s")), "mixing")
        ended.append(settled.select("source", F.explode("s.ended").alias("d")).select("source", "d.*"))
        open_ = settled.select("source", "s.held.*")
        level += 1
    # One document per source is left; it is taken with the probability it has left.
    uniform = F.xxhash64("key", F.lit("last")).bitwiseAND(2**52 - 1) / 2.0**52
    last = open_.withColumn("x", F.when(uniform < F.col("x"), 1.0).otherwise(0.0))
    columns = ["row", "x"]
    return reduce(DataFrame.union, (e.select(*columns) for e in ended), last.select(*columns))


def mix_sources(docs: DataFrame, id: str, source: str, size: str, weights: tuple[int, ...] = (5, 2, 1),
                share: float = 1.5, most: float = 2.0, draw: str | None = None) -> DataFrame:
    """How many times the mix takes each document.

    ``docs`` should be a stored table with unique ids; ``size`` counts its
    words.  Returns ``id``, ``size``, ``source_size``, ``target`` and
    ``copies`` for every row.  Each source's taken words come within one
    document of its target; documents without words are never taken.  The
    draws depend on ids and sizes only, so a rerun gives the same mix; with
    numbered rows, give the name of a long column to ``draw`` by instead.
    """
    sizes = docs.select(F.col(id).alias("id"), F.col(source).alias("source"),
                        F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"),
                        (F.col(draw) if draw else F.xxhash64(id, F.coalesce(F.col(size), F.lit(0)).cast("long"))).alias("key"))
    targets = stored(source_targets(sizes, weights, share, most), "targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rated = (sizes.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
             .select("d.source", "id", "key", "size", "source_size", "target", rate.alias("rate"))
             .withColumn("whole", F.floor("rate"))
             .withColumn("x", F.col("rate") - F.col("whole")))
    row = F.struct("id", "size", "source_size", "target", "whole").alias("row")
    settled = (F.col("size") == 0) | (F.col("x") == 0)
    fractional = (rated.filter(~settled)
                  .select("source", "key", F.col("size").cast("double").alias("size"),
                          "x", row))
    certain = rated.filter(settled).select(row, F.lit(0.0).alias("x"))
    copies = F.when(F.col("row.size") == 0, 0).otherwise(F.col("row.whole") + F.col("x"))
    return (pivotal_copies(fractional).union(certain)
            .select("row.id", "row.size", "row.source_size", "row.target", copies.cast("long").alias("copies")))
