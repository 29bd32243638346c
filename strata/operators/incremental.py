"""Incremental loads: high-water-mark appends, upserts and latest-record
refreshes.

The high-water mark is one aggregate value; it is read once and used as a
literal, so the filter on the staged rows reaches the Parquet scan.  The
upsert is a keyed join that rewrites the target; rows whose key is NULL
never match and bypass the join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.dedup import latest_per_key
from strata.operators.lookup import left_lookup

FLOOR_DATE = dt.date(1900, 1, 1)

REASON_NULL_DATE = "null_date"
REASON_ON_MARK = "on_mark"
REASON_LATE = "late"

ACTION_UPDATED = "updated"
ACTION_INSERTED = "inserted"
ACTION_UNCHANGED = "unchanged"


class AmbiguousSourceKey(ValueError):
    """Several source rows match one target row."""


def high_water_mark(target: DataFrame, date_col: str, floor: dt.date = FLOOR_DATE):
    """Latest non-NULL value of ``date_col`` in the target, or ``floor``."""
    value = target.agg(F.max(date_col).alias("m")).first()["m"]
    return floor if value is None else value


def rows_after_mark(staged: DataFrame, date_col: str, mark) -> DataFrame:
    """Staged rows dated strictly after the mark; equal, earlier and NULL
    dates are left out.  No key check: known ids and repeats pass."""
    return staged.filter(F.col(date_col) > F.lit(mark))


def rows_not_after_mark(staged: DataFrame, date_col: str, mark) -> DataFrame:
    """Staged rows the append leaves out, with the mark and the reason."""
    d = F.col(date_col)
    reason = (F.when(d.isNull(), F.lit(REASON_NULL_DATE))
              .when(d == F.lit(mark), F.lit(REASON_ON_MARK))
              .otherwise(F.lit(REASON_LATE)))
    return (staged.filter(d.isNull() | (d <= F.lit(mark)))
            .withColumn("mark", F.lit(mark).cast(staged.schema[date_col].dataType))
            .withColumn("reason", reason))


def check_unambiguous(target: DataFrame, source: DataFrame, key: str) -> None:
    """Raise when a key that matches the target occurs in several source rows."""
    repeated = (source.filter(F.col(key).isNotNull()).groupBy(key)
                .agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select(key))
    clash = repeated.join(target.select(key).filter(F.col(key).isNotNull()).distinct(), key, "left_semi")
    found = clash.limit(1).collect()
    if found:
        raise AmbiguousSourceKey(
            f"source key {found[0][key]!r} occurs in several rows that match the target")


def merge_upsert(target: DataFrame, source: DataFrame, key: str,
                 update_cols: Sequence[str] | None = None, check: bool = True) -> DataFrame:
    """Target after ``MERGE ... WHEN MATCHED UPDATE WHEN NOT MATCHED INSERT``.

    Matched target rows take the source's ``update_cols`` (NULLs included);
    unmatched target rows stay; unmatched source rows are inserted (repeats
    and NULL keys included); nothing is deleted.  Keys compare exactly and
    NULL keys never match.
    """
    if update_cols is None:
        update_cols = [c for c in target.columns if c != key]
    if check:
        check_unambiguous(target, source, key)
    incoming = source.select(F.col(key).alias("_src_key"), F.lit(True).alias("_matched"),
                             *[F.col(c).alias(f"_src_{c}") for c in update_cols])
    joined = left_lookup(target, incoming, F.col(key), "_src_key")
    hit = F.coalesce(F.col("_matched"), F.lit(False))
    updated = joined.select(*[
        (F.when(hit, F.col(f"_src_{c}")).otherwise(F.col(c)) if c in update_cols else F.col(c)).alias(c)
        for c in target.columns])
    target_keys = target.select(F.col(key).alias("_tgt_key")).filter(
        F.col("_tgt_key").isNotNull()).distinct()
    inserted = source.join(target_keys, F.col(key) == F.col("_tgt_key"), "left_anti")
    return updated.unionByName(inserted.select(*target.columns))


def upsert_actions(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Rows the upsert would update, insert and leave unchanged."""
    source_keys = (source.select(F.col(key).alias("_src_key")).filter(F.col("_src_key").isNotNull())
                   .distinct().withColumn("_hit", F.lit(True)))
    target_keys = target.select(F.col(key).alias("_tgt_key")).filter(
        F.col("_tgt_key").isNotNull()).distinct()
    marked = left_lookup(target.select(key), source_keys, F.col(key), "_src_key")
    tgt = marked.agg(F.count_if(F.col("_hit").isNotNull()).alias("u"),
                     F.count_if(F.col("_hit").isNull()).alias("k"))
    ins = source.join(target_keys, F.col(key) == F.col("_tgt_key"), "left_anti").agg(
        F.count(F.lit(1)).alias("i"))
    counts = tgt.select(F.lit(ACTION_UPDATED).alias("action"), F.col("u").alias("rows")) \
        .unionByName(ins.select(F.lit(ACTION_INSERTED).alias("action"), F.col("i").alias("rows"))) \
        .unionByName(tgt.select(F.lit(ACTION_UNCHANGED).alias("action"), F.col("k").alias("rows")))
    return counts.select("action", F.col("rows").cast("bigint").alias("rows"))


def latest_changes(changes: DataFrame, key: str, order_col: str,
                   ties: Sequence[str | Column] | None = None) -> DataFrame:
    """The newest change per non-NULL key (NULL order values lose), plus
    every change whose key is NULL, since those never match anything."""
    keyed = changes.filter(F.col(key).isNotNull())
    unkeyed = changes.filter(F.col(key).isNull())
    return latest_per_key(keyed, [key], order_col, ties).unionByName(unkeyed)


def refresh_latest(current: DataFrame, incoming: DataFrame, key: str, order_col: str,
                   ties: Sequence[str | Column] | None = None) -> DataFrame:
    """Newest row per key (NULL keys one group) over the current table and
    incoming rows, rewriting only the keys that the incoming rows touch.

    Equals ``latest_per_key(current UNION incoming)`` for the same order.
    """
    touched = incoming.select(F.col(key).alias("_touched")).distinct()
    same_key = F.col(key).eqNullSafe(F.col("_touched"))
    untouched = current.join(touched, same_key, "left_anti")
    contenders = current.join(touched, same_key, "left_semi").unionByName(incoming)
    return untouched.unionByName(latest_per_key(contenders, [key], order_col, ties))


def replay_in_order(initial_mark, rows: DataFrame, batch_col: str, date_col: str) -> DataFrame:
    """Rows that high-water-mark appends keep when batches are applied one
    after another in ``batch_col`` order, computed in one pass.

    The mark before batch k is the larger of ``initial_mark`` and every
    earlier batch's latest date, because a batch either appends its latest
    row (raising the mark to it) or lies wholly at or below the mark.  So a
    running maximum over one row per batch replaces the sequential loop.
    """
    per_batch = rows.groupBy(batch_col).agg(F.max(date_col).alias("_batch_max"))
    earlier = Window.orderBy(batch_col).rowsBetween(Window.unboundedPreceding, -1)
    floor = F.lit(initial_mark)
    marks = per_batch.select(
        batch_col, F.greatest(floor, F.coalesce(F.max("_batch_max").over(earlier), floor)).alias("_mark"))
    return (rows.join(marks, batch_col)
            .filter(F.col(date_col) > F.col("_mark"))
            .drop("_mark"))
