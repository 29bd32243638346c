"""Gap-free surrogate keys without a single-partition window.

``row_number() OVER (ORDER BY ...)`` without a partition moves the whole
table into one task.  Here the table is range-partitioned and sorted on the
full ordering (every column takes part, so a frequent leading value is still
split across partitions), checkpointed so that the partition boundaries are
fixed, and numbered as ``offset of the partition + position inside it``.
The offsets come from one count per partition, a table whose size is the
number of partitions, so broadcasting it is safe at any data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.workspace import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def full_order(df: DataFrame, leading: Sequence[Column]) -> list[Column]:
    """``leading`` then every column of ``df`` ascending, NULL first: a total
    order in which only identical rows tie."""
    return [*leading, *[F.col(c).asc_nulls_first() for c in df.columns]]


def with_surrogate_key(df: DataFrame, order: Sequence[Column], key_name: str) -> DataFrame:
    """Add ``key_name`` numbering the rows 1..N in ``order`` without gaps.

    ``order`` should be total up to identical rows (see ``full_order``).
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.orderBy(*order).checkpoint(eager=True)
    placed = (ranged
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_pos") - F.shiftleft(F.col("_part").cast("bigint"), _ROW_BITS)
    numbered = (placed.join(F.broadcast(offsets), "_part")
                .withColumn(key_name, (F.col("_offset") + local + 1).cast("bigint")))
    return numbered.select(key_name, *df.columns)
