"""Keep the newest record per key.

``latest_per_key`` numbers the rows of each key newest first and keeps row
one.  Spark plans this as a partial ``WindowGroupLimit`` before the shuffle,
so each map task forwards at most one row per key: a key that holds a large
share of the table costs no more shuffle than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newest_first(order_col: str, ties: Sequence[str | Column]) -> list[Column]:
    """Sort order: newest date first (NULL dates last), then the tie-break
    values ascending with NULL first, so the winner is deterministic."""
    return [F.col(order_col).desc_nulls_last(),
            *[(F.col(t) if isinstance(t, str) else t).asc_nulls_first() for t in ties]]


def latest_per_key(df: DataFrame, key_cols: Sequence[str], order_col: str,
                   ties: Sequence[str | Column] | None = None) -> DataFrame:
    """One row per key (NULL keys form one group): the row with the latest
    ``order_col``; NULL dates rank below every date.  Ties are broken by
    ``ties``, columns or expressions (default: every other column)."""
    if ties is None:
        ties = [c for c in df.columns if c not in (*key_cols, order_col)]
    w = Window.partitionBy(*key_cols).orderBy(*newest_first(order_col, ties))
    return (df.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1)
            .drop("_rank"))


def superseded_rows(df: DataFrame, key_cols: Sequence[str], order_col: str,
                    ties: Sequence[str | Column] | None = None) -> DataFrame:
    """The rows that ``latest_per_key`` drops, repeats included: every row
    minus one copy of each kept row (a multiset difference, which groups
    by whole rows and so spreads a hot key over its distinct records)."""
    kept = latest_per_key(df, key_cols, order_col, ties)
    return df.exceptAll(kept)
