"""Versioned (type 2) history.

Each version of an entity is valid from its start day until one day before
the next version starts; the newest version stays open (NULL end).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.workspace import ensure_checkpoint_dir


def current_versions(df: DataFrame, end_col: str) -> DataFrame:
    """Open-ended versions only, including those that start in the future."""
    return df.filter(F.col(end_col).isNull())


def next_in_order(df: DataFrame, entity: Column, order: Sequence[Column], value: Column,
                  name: str) -> DataFrame:
    """Add ``name``: ``value`` of the next row of the same entity in
    ``order`` (NULL for each entity's last row).

    Unlike ``lead`` over a window partitioned by the entity, this holds up
    when one entity owns a large share of the rows: the table is
    range-partitioned on (entity, order), which splits a large entity across
    partitions, and checkpointed so the boundaries stay fixed.  ``lead``
    then runs inside each partition, and the last row of a partition takes
    its successor from the first row of the next non-empty partition, read
    from a table with one row per partition.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cols = df.columns
    base = df.withColumn("_entity", entity).withColumn("_value", value)
    ranged = base.orderBy(F.col("_entity").asc_nulls_first(), *order).checkpoint(eager=True)
    placed = (ranged.withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    firsts = placed.groupBy("_part").agg(
        F.min_by(F.struct(F.col("_entity").alias("e"), F.col("_value").alias("v")), F.col("_pos"))
        .alias("_first"))
    following = Window.orderBy("_part")
    successors = firsts.select(F.col("_part").alias("_succ_part"),
                               F.lead("_first").over(following).alias("_next_first"))
    segment = Window.partitionBy("_part", "_entity").orderBy("_pos")
    within = (placed.withColumn("_local_next", F.lead("_value").over(segment))
              .withColumn("_is_last", F.lead(F.lit(True)).over(segment).isNull()))
    joined = within.join(F.broadcast(successors), within["_part"] == successors["_succ_part"], "left")
    crossing = F.col("_next_first.e").eqNullSafe(F.col("_entity"))
    result = F.when(~F.col("_is_last"), F.col("_local_next")).when(crossing, F.col("_next_first.v"))
    return joined.select(*cols, result.alias(name))
