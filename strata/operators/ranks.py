"""Exact ranks over a whole table without a window in one task.

Rows are first counted by value.  The counts are sorted in ranges and summed
up within each range; only one total per range passes through a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.workspace import ensure_checkpoint_dir


def rows_below(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """``measure``, ``value`` and ``below``: for every value of each measure
    (a bigint column) how many rows have a smaller one.  NULL is smallest."""
    ensure_checkpoint_dir(df.sparkSession)
    values = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("bigint").alias("value"))
                                 for m in measures])).alias("v")
    counts = df.select(values).groupBy("v.measure", "v.value").agg(F.count(F.lit(1)).alias("n"))
    placed = (counts.orderBy("measure", F.col("value").asc_nulls_first()).checkpoint()
              .withColumn("range", F.spark_partition_id()))
    earlier = Window.partitionBy("measure").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("measure", "range").agg(F.sum("n").alias("total")).select(
        "measure", "range", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    within = (Window.partitionBy("measure", "range").orderBy(F.col("value").asc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, -1))
    return (placed.withColumn("within", F.coalesce(F.sum("n").over(within), F.lit(0)))
            .join(F.broadcast(before), ["measure", "range"])
            .select("measure", "value", (F.col("before") + F.col("within")).alias("below")))


def score_columns(df: DataFrame, measures: Sequence[str], scores: int = 5) -> dict[str, Column]:
    """A score from 1 to ``scores`` for each measure: 1 + scores * below / rows, rounded down.

    Equal values get equal scores.  Scores rise with the value, so the
    smallest value of each score says it all: a few numbers per measure.
    """
    n = df.count()
    if not n:
        return {m: F.lit(1) for m in measures}
    score = F.expr(f"{scores} * below div {n}").cast("int")
    least = (rows_below(df, measures).groupBy("measure", score.alias("score"))
             .agg(F.min(F.struct(F.col("value").isNotNull().alias("known"), "value")).alias("least")).collect())

    def column(measure: str) -> Column:
        total = F.lit(1)
        steps = sorted((r["score"], r["least"]["value"]) for r in least if r["measure"] == measure and r["score"])
        for (score, value), last in zip(steps, [0, *(s for s, _ in steps)]):
            total = total + F.when(F.col(measure) >= value, score - last).otherwise(0)
        return total.cast("int")

    return {m: column(m) for m in measures}
